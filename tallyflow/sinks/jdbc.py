"""Relational tables over JDBC: parallel appends and keyed upserts.

Appends write every row from the executors in batches (``batchsize``).  An
upsert first reduces its input to one row per key, writes those rows to a
staging table in parallel, and then runs one ``MERGE`` statement, so the
database sees a single set-based statement per run instead of one round trip
per row.  Running the same upsert twice leaves the table unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Executor = Callable[[str], None]
# Runs all statements or none.
Transaction = Callable[[list[str]], None]


def append_rows(
    df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 1000
) -> None:
    """Insert every row of ``df`` into ``table``; duplicates are kept."""
    props = {"batchsize": str(batch_size), **properties}
    df.write.jdbc(url, table, mode="append", properties=props)


def _quoted(column: str) -> str:
    return f'"{column}"'


def merge_statement(table: str, staging: str, key: str, values: list[str]) -> str:
    """A standard SQL ``MERGE`` of ``staging`` into ``table`` on ``key``."""
    q = _quoted
    sets = ", ".join(f"{q(v)} = s.{q(v)}" for v in values)
    cols = ", ".join(q(c) for c in [key, *values])
    vals = ", ".join(f"s.{q(c)}" for c in [key, *values])
    return (
        f"MERGE INTO {table} t USING {staging} s ON t.{q(key)} = s.{q(key)} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def upsert_on_duplicate_statement(table: str, staging: str, key: str, values: list[str]) -> str:
    """The MySQL form, for a table with a unique key on ``key``."""
    cols = ", ".join([key, *values])
    sets = ", ".join(f"{v} = VALUES({v})" for v in values)
    return f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} ON DUPLICATE KEY UPDATE {sets}"


def jvm_transaction(spark: SparkSession, url: str, properties: dict[str, str]) -> Transaction:
    """Run statements as one transaction through the JDBC driver on the cluster's classpath."""

    def run(statements: list[str]) -> None:
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(url, props)
        try:
            conn.setAutoCommit(False)
            for text in statements:
                stmt = conn.createStatement()
                stmt.execute(text)
                stmt.close()
            conn.commit()
        except BaseException:
            conn.rollback()
            raise
        finally:
            conn.close()

    return run


def jvm_executor(spark: SparkSession, url: str, properties: dict[str, str]) -> Executor:
    """Run one statement through the JDBC driver already on the cluster's classpath."""

    def run(statement: str) -> None:
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(url, props)
        try:
            stmt = conn.createStatement()
            stmt.execute(statement)
            stmt.close()
        finally:
            conn.close()

    return run


def upsert_rows(
    latest: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    key: str,
    execute: Executor,
    key_type: str = "VARCHAR(255)",
) -> None:
    """Upsert ``latest`` (one row per ``key``) into ``table`` through a staging table.

    The staging table is created by this call under a fresh name and dropped
    afterwards.  Its key column has the type ``key_type``, so that the database can
    compare it with the table's own key.  The URL decides the statement: MySQL and
    MariaDB have no ``MERGE``.
    """
    mysql = url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))
    values = [c for c in latest.columns if c != key]
    staging = f"{table}_staging_{uuid.uuid4().hex[:10]}"
    columns = {"createTableColumnTypes": f"{key} {key_type}"}
    latest.write.jdbc(url, staging, mode="overwrite", properties={**columns, **properties})
    try:
        builder = upsert_on_duplicate_statement if mysql else merge_statement
        execute(builder(table, staging, key, values))
    finally:
        execute(f"DROP TABLE {staging}")


def append_batch(
    rows: DataFrame, url: str, table: str, properties: dict[str, str], ledger: str, job: str, batch: int, transact: Transaction
) -> bool:
    """Append a stream's batch to ``table`` once, however often the batch is run; True if appended.

    ``ledger`` is a table with the columns ``job`` and ``batch`` and a unique key over both.  The
    rows go to a staging table in parallel; one transaction then notes the batch in the ledger
    and copies them.  A batch that the ledger already holds is skipped, and of two runs at the same
    time the unique key stops one.
    """
    spark = rows.sparkSession
    name = job.replace("'", "''")
    noted = spark.read.jdbc(url, f"(SELECT batch FROM {ledger} WHERE job = '{name}' AND batch = {batch}) noted", properties=properties)
    if noted.head(1):
        return False
    staging, columns = f"{table}_staging_{uuid.uuid4().hex[:10]}", ", ".join(_quoted(c) for c in rows.columns)
    rows.write.jdbc(url, staging, mode="error", properties=properties)
    try:
        transact([f"INSERT INTO {ledger} (job, batch) VALUES ('{name}', {batch})", f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}"])
    finally:
        transact([f"DROP TABLE {staging}"])
    return True

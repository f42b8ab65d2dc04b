"""Files read in many splits, and loads through a user's sink that fail half-way."""

from __future__ import annotations

import os
import random
import sqlite3

import pytest
from pyspark.sql import functions as F

from tallyflow.plans.readings import load_readings
from tallyflow.sinks.user import ParquetLoads, Sink, read_loads, save_through
from tallyflow.sources.files import read_line_files

ROW = "name STRING, value BIGINT"


@pytest.fixture()
def small_splits(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1000")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_line_numbers_run_through_the_splits_of_a_file(spark, scratch, small_splits):
    rng, expected = random.Random(3), []
    for name, n, mark, end in [("a", 30_000, "﻿", "\n"), ("b", 20_000, "", ""), ("c", 1, "﻿", ""), ("d", 3, "﻿", "\n"), ("e", 0, "", "")]:
        lines = [rng.choice(["", "a,1,2\r", "é", "x" * 60, "b c"]) for _ in range(n)] + ["end"] * (n > 0)
        lines[:1] = [mark + line for line in lines[:1]]
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + end * (n > 0))
        expected += [(name, i, line) for i, line in enumerate(lines, 1)]
    lines = read_line_files(spark, scratch)
    assert lines.select(F.spark_partition_id()).distinct().count() > 10
    assert sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in lines.collect()) == sorted(expected)


def test_good_readings_are_loaded_and_bad_lines_set_aside(spark, scratch):
    lines = spark.createDataFrame([("f", 1, "a,1,2"), ("f", 2, "n/a"), ("f", 3, "a,1,2")], "file_name STRING, line_no BIGINT, line STRING")
    load_readings(lines, ParquetLoads(f"{scratch}/table"), f"{scratch}/bad")
    load_readings(lines.limit(0), ParquetLoads(f"{scratch}/table"), f"{scratch}/bad")
    assert [tuple(r) for r in read_loads(spark, f"{scratch}/table", "line_no BIGINT, name STRING").orderBy("line_no").collect()] == [(1, "a"), (3, "a")]
    assert [(r.line_no, r.reason) for r in spark.read.parquet(f"{scratch}/bad").collect()] == [(2, "fewer than three fields")]


def test_a_failed_load_leaves_no_rows(spark, scratch):
    rows = spark.range(1000).repartition(4).select(F.lit("a").alias("name"), F.col("id").alias("value"))
    broken = rows.withColumn("value", F.when(F.col("value") == 777, F.raise_error(F.lit("made up")).cast("bigint")).otherwise(F.col("value")))
    with pytest.raises(Exception, match="made up"):
        save_through(broken, ParquetLoads(f"{scratch}/table"))
    assert read_loads(spark, f"{scratch}/table", ROW).count() == 0
    save_through(rows, ParquetLoads(f"{scratch}/table"))
    assert read_loads(spark, f"{scratch}/table", ROW).count() == 1000


class Database(Sink):
    """A database that takes each task's rows into a table of its own and copies them when all are there."""

    def __init__(self, path: str):
        self.path = path

    def open(self, schema):
        db = sqlite3.connect(self.path, timeout=60, isolation_level=None)
        staging = f"staging_{os.getpid()}_{id(db)}_{random.getrandbits(40)}"
        db.execute(f"CREATE TABLE {staging} (name, value)")
        return db, staging

    def write(self, connection, rows):
        db, staging = connection
        db.execute("BEGIN IMMEDIATE")
        db.executemany(f"INSERT INTO {staging} VALUES (?, ?)", [(r["name"], r["value"]) for r in rows.to_pylist()])
        db.execute("COMMIT")

    def close(self, connection):
        connection[0].close()
        return connection[1]

    def cancel(self, connection):
        connection[0].execute(f"DROP TABLE {connection[1]}")

    def publish(self, receipts):
        with sqlite3.connect(self.path, timeout=60) as db:
            for staging in receipts:
                db.execute(f"INSERT INTO target SELECT * FROM {staging}")
                db.execute(f"DROP TABLE {staging}")

    def discard(self, receipts):
        with sqlite3.connect(self.path, timeout=60) as db:
            for staging in receipts:
                db.execute(f"DROP TABLE {staging}")


def test_a_database_with_a_connection_for_each_task(spark, scratch):
    path = f"{scratch}/rows.db"
    with sqlite3.connect(path) as db:
        db.execute("CREATE TABLE target (name, value)")
    rows = spark.range(500).repartition(3).select(F.lit("a").alias("name"), F.col("id").alias("value"))
    save_through(rows, Database(path))
    with sqlite3.connect(path) as db:
        assert db.execute("SELECT count(*) FROM sqlite_master").fetchone() == (1,)
    with pytest.raises(Exception, match="made up"):
        save_through(rows.withColumn("name", F.when(F.col("value") == 400, F.raise_error(F.lit("made up"))).otherwise("b")), Database(path))
    with sqlite3.connect(path) as db:
        assert db.execute("SELECT count(*), sum(value) FROM target").fetchone() == (500, 500 * 499 // 2)

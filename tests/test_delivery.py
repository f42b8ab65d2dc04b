"""Delivery of readings to several targets, with batches that run twice."""

from __future__ import annotations

import json
import sqlite3
from collections import Counter

import pytest

from tallyflow.sinks import jdbc, versions
from tallyflow.streaming import delivery, jobs

LINES = [(1, "f", 1, "a,1,+2"), (2, "f", 2, "n/a"), (3, "f", 3, "a,1,+2"), (4, "f", 4, 'q"é,07,-3,x'), (5, "f", 5, "")]
SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING"


@pytest.mark.parametrize("parts", [1, 3])
def test_batches_that_run_again_leave_no_copies(spark, scratch, parts):
    for i in range(parts):
        spark.createDataFrame(LINES[i::parts], SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{i}")
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
    for attempt in range(2):  # a new checkpoint runs the same batches once more
        jobs.run_to_end(delivery.deliver_readings(stream, delivery.folders(scratch), f"{scratch}/bad", f"{scratch}/checkpoint{attempt}"))
    rows = versions.read_all(spark, f"{scratch}/rows", "line_id BIGINT, name STRING, time BIGINT, value BIGINT")
    assert sorted(map(tuple, rows.collect())) == [(1, "a", 1, 2), (3, "a", 1, 2), (4, 'q"é', 7, -3)]
    documents = {r.line_id: json.loads(r.source) for r in versions.read_all(spark, f"{scratch}/documents", "line_id BIGINT, source STRING").collect()}
    assert documents[4] == {"name": 'q"é', "time": 7, "value": -3} and len(documents) == 3
    messages = versions.read_all(spark, f"{scratch}/messages", "line_id BIGINT, value STRING").collect()
    assert Counter(r.value for r in messages)["SensorReading{name='a', time=1, value=2}"] == 2
    bad = versions.read_all(spark, f"{scratch}/bad", "line_no BIGINT, reason STRING").collect()
    assert sorted(r.line_no for r in bad) == [2, 5]


def test_the_ledger_and_the_rows_are_one_transaction(spark, scratch, monkeypatch):
    """The statements run against an SQLite file that stands in for the JDBC database."""
    from pyspark.sql.readwriter import DataFrameReader, DataFrameWriter

    db = sqlite3.connect(f"{scratch}/target.db", isolation_level=None)
    db.execute("CREATE TABLE readings (name TEXT, value INT CHECK (value < 100))")
    db.execute("CREATE TABLE ledger (job TEXT, batch INT, UNIQUE (job, batch))")

    def write(self, url, table, mode=None, properties=None):
        db.execute(f"CREATE TABLE {table} (name TEXT, value INT)")
        db.executemany(f"INSERT INTO {table} VALUES (?, ?)", [tuple(r) for r in self._df.collect()])

    def read(self, url, table, properties=None):
        return spark.createDataFrame(db.execute(f"SELECT * FROM {table}").fetchall(), "batch BIGINT")

    def transact(statements):
        db.execute("BEGIN")
        try:
            for s in statements:
                db.execute(s)
            db.execute("COMMIT")
        except sqlite3.Error:
            db.execute("ROLLBACK")
            raise

    monkeypatch.setattr(DataFrameWriter, "jdbc", write)
    monkeypatch.setattr(DataFrameReader, "jdbc", read)

    def append(values, batch, job="it's"):
        rows = spark.createDataFrame([("a", v) for v in values], "name STRING, value BIGINT")
        return jdbc.append_batch(rows, "jdbc:x", "readings", {}, "ledger", job, batch, transact)

    assert append([1, 1], 0) and not append([1, 1], 0)
    with pytest.raises(sqlite3.IntegrityError):
        append([5, 500], 1)
    assert append([5, 6], 1) and append([7], 1, job="other")
    assert db.execute("SELECT value FROM readings ORDER BY value").fetchall() == [(1,), (1,), (5,), (6,), (7,)]
    assert db.execute("SELECT count(*) FROM sqlite_master WHERE type = 'table'").fetchone() == (2,)

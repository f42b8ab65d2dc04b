"""Streams and readers lose nothing to disorder, odd records or large batches.  All records are made up."""

from __future__ import annotations

import glob
import os
import uuid

from pyspark.sql import functions as F

from tallyflow.operators import messages
from tallyflow.sinks.console import console_writer
from tallyflow.sources.files import read_line_files
from tallyflow.streaming import jobs
from tests.test_streaming import TOPIC_ARROW, TOPIC_SCHEMA, topic_frame, write_parts


def test_text_after_an_object_is_not_a_message(spark):
    payloads = ['{"timeLong":1}}', '{"timeLong":1}{"x":2}', '{"name":"a"},{"b":1}', '{"timeLong":1', ' {"timeLong": 7, "name":"a}]"} ', "null", None, "[1]"]
    rows = spark.createDataFrame(list(enumerate(payloads)), "kafka_offset long, payload string")
    got = {r.kafka_offset: r.condition for r in messages.classify_payloads(rows).collect()}
    assert got == {0: "bad", 1: "bad", 2: "bad", 3: "bad", 4: "decoded", 5: "json_null", 6: "missing", 7: "bad"}


def test_time_beyond_any_timestamp_is_null(spark):
    row = spark.range(1).select(messages.event_timestamp(F.lit(1772409600000000000)).alias("a"), messages.event_timestamp(F.lit(0)).alias("b")).first()
    assert row.a is None and row.b is not None


def test_window_stream_counts_messages_of_open_windows(spark, scratch):
    # The second batch steps back within a window that is still open and repeats a record;
    # the third holds a time in nanoseconds.
    batches = [
        [(0, 1, None, '{"timeLong":10900,"name":"a"}', 1)],
        [(0, 2, None, '{"timeLong":10100,"name":"a"}', 2), (0, 1, None, '{"timeLong":10900,"name":"a"}', 1)],
        [(0, 3, None, '{"timeLong":10500,"name":"a"}', 3), (0, 4, None, '{"timeLong":1772409600000000000,"name":"a"}', 4)],
        [(0, 5, None, '{"timeLong":3600000,"name":"end"}', 5)],
    ]
    write_parts(f"{scratch}/in", [topic_frame(b) for b in batches], TOPIC_ARROW)
    stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    name = f"open_{uuid.uuid4().hex[:8]}"
    jobs.run_to_end(jobs.message_window_stream(stream).writeStream.format("memory").queryName(name).outputMode("append"))
    assert [(r.name, r.window_start_ms, r["count"]) for r in spark.table(name).collect() if r.name != "end"] == [("a", 10000, 3)]


def test_every_row_of_a_batch_is_printed(spark, scratch):
    spark.range(5000).write.parquet(f"{scratch}/in")
    os.makedirs(f"{scratch}/shown")
    folder = f"{scratch}/shown"

    def show(row):
        with open(f"{folder}/{row.id}", "w") as f:
            f.write("x")

    stream = spark.readStream.schema("id long").parquet(f"{scratch}/in")
    jobs.run_to_end(console_writer(stream, f"{scratch}/checkpoint", show=show))
    assert len(glob.glob(f"{folder}/*")) == 5000


def test_invalid_bytes_do_not_stop_a_file(spark, scratch):
    with open(f"{scratch}/lines.txt", "wb") as f:
        f.write(b"a,1\nb\xff,2\nc,3\n")
    assert [r.line for r in read_line_files(spark, scratch).orderBy("line_no").collect()] == ["a,1", "b�,2", "c,3"]

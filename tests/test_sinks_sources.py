"""Payloads of the external sinks and the shape of the sources, without live services."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from tallyflow.sinks.jdbc import merge_statement, upsert_on_duplicate_statement
from tallyflow.sinks.search import bulk_body, send_bulk
from tallyflow.sinks.topic import topic_messages
from tallyflow.sources.files import read_line_files
from tallyflow.sources.socket import socket_lines
from tallyflow.sources.topic import kafka_options, kafka_records


def test_bulk_body_is_ndjson():
    body = bulk_body([("test", "data", '{"name":"aaa","time":1,"value":119}', None), ("sensor", None, "{}", "7")])
    lines = body.strip().split("\n")
    assert json.loads(lines[0]) == {"index": {"_index": "test", "_type": "data"}}
    assert json.loads(lines[1]) == {"name": "aaa", "time": 1, "value": 119}
    assert json.loads(lines[2]) == {"index": {"_index": "sensor", "_id": "7"}}
    assert body.endswith("\n")


def test_send_bulk_posts_every_document(spark, scratch):
    docs = spark.createDataFrame(
        [(i, "test", "data", json.dumps({"name": f"n{i}", "time": i, "value": i})) for i in range(25)],
        "line_id long, index_name string, doc_type string, source string",
    ).repartition(3)
    out = scratch

    def to_file(url, body):
        # Stands in for the HTTP transport: each bulk request becomes a file.
        import uuid

        with open(f"{out}/{uuid.uuid4().hex}.ndjson", "w") as f:
            f.write(url + "\n" + body)

    send_bulk(docs, "http://index.example:9200", batch_size=4, transport=to_file)
    sources = []
    for name in os.listdir(out):
        with open(f"{out}/{name}") as f:
            url, *rest = f.read().strip().split("\n")
        assert url == "http://index.example:9200"
        sources += [json.loads(x) for x in rest[1::2]]
    assert sorted(s["time"] for s in sources) == list(range(25))


def test_merge_statements():
    stmt = merge_statement("temperatures", "staging", "sensor", ["temp"])
    assert stmt.startswith("MERGE INTO temperatures t USING staging s ON t.\"sensor\" = s.\"sensor\"")
    assert 'UPDATE SET "temp" = s."temp"' in stmt
    assert 'INSERT ("sensor", "temp") VALUES (s."sensor", s."temp")' in stmt
    mysql = upsert_on_duplicate_statement("temperatures", "staging", "sensor", ["temp"])
    assert mysql.endswith("ON DUPLICATE KEY UPDATE temp = VALUES(temp)")


def test_topic_messages_are_keyless_strings(spark):
    df = spark.createDataFrame([(1, "SensorReading{name='aaa', time=1, value=119}")], "line_id long, value string")
    out = topic_messages(df)
    assert out.columns == ["value"]
    keyed = topic_messages(df.withColumn("k", F.col("line_id")), key_col="k")
    assert keyed.columns == ["value", "key"] and keyed.first().key == "1"


def test_kafka_records_layout(spark):
    raw = spark.createDataFrame(
        [(b"k1", b'{"timeLong":1}', "t", 3, 42, 0)],
        "key binary, value binary, topic string, partition int, offset long, ts long",
    ).withColumn("timestamp", F.timestamp_millis("ts"))
    r = kafka_records(raw).first()
    assert (r.topic_partition, r.kafka_offset, r.record_key, r.payload) == (3, 42, "k1", '{"timeLong":1}')
    opts = kafka_options("b1:9092", "input", group="g")
    assert opts["subscribe"] == "input" and opts["startingOffsets"] == "earliest" and opts["kafka.group.id"] == "g"


def test_socket_lines_layout(spark):
    raw = spark.createDataFrame([("hello world", 0)], "value string, ts long").withColumn("timestamp", F.timestamp_millis("ts"))
    assert socket_lines(raw).columns == ["line", "received_at"]


def test_read_line_files_numbers_lines(spark, scratch):
    with open(f"{scratch}/a.txt", "w", newline="") as f:
        f.write("\ufeffx,1,2\r\ny,3,4\n\nz,5,6\n")
    with open(f"{scratch}/empty.txt", "w") as f:
        f.write("")
    rows = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in read_line_files(spark, scratch).collect())
    assert rows == [("a.txt", 1, "\ufeffx,1,2\r"), ("a.txt", 2, "y,3,4"), ("a.txt", 3, ""), ("a.txt", 4, "z,5,6")]


def test_cli_runs_a_batch_job(spark, data_root, scratch):
    from tallyflow import cli

    out = f"{scratch}/word_count"
    cli.main(["job", "word_count", "--data-dir", os.path.join(data_root, "sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["word", "count"] and written.count() > 0
    assert "message_window_counts" in cli.BATCH_JOBS and "append_readings" not in cli.BATCH_JOBS


def test_upsert_rows_stages_merges_and_drops(spark, scratch, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from tallyflow.sinks.jdbc import upsert_rows

    written = {}

    def to_folder(self, url, table, mode=None, properties=None):
        # Stands in for a database: the staged rows land in a folder.
        path = f"{scratch}/{table}"
        self.mode(mode or "error").parquet(path)
        written[table] = (url, path, mode)

    monkeypatch.setattr(DataFrameWriter, "jdbc", to_folder)
    statements = []
    latest = spark.createDataFrame([("1", 15.0), ("2", None)], "sensor string, temp double")
    upsert_rows(latest, "jdbc:test://db", "temperatures", {"user": "u"}, "sensor", statements.append)
    (staging,) = written
    assert staging.startswith("temperatures_staging_") and written[staging][2] == "overwrite"
    assert sorted(tuple(r) for r in spark.read.parquet(written[staging][1]).collect()) == [("1", 15.0), ("2", None)]
    assert statements[0].startswith(f"MERGE INTO temperatures t USING {staging} s")
    assert statements[1] == f"DROP TABLE {staging}"
    # MySQL has no MERGE.
    statements.clear()
    upsert_rows(latest, "jdbc:mysql://db/test", "temperatures", {"user": "u"}, "sensor", statements.append)
    assert statements[0].startswith("INSERT INTO temperatures") and "ON DUPLICATE KEY UPDATE" in statements[0]


def test_append_rows_appends_in_batches(spark, scratch, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from tallyflow.sinks.jdbc import append_rows

    calls = []

    def record(self, url, table, mode=None, properties=None):
        # Stands in for a database table.
        calls.append((url, table, mode, dict(properties)))

    monkeypatch.setattr(DataFrameWriter, "jdbc", record)
    rows = spark.createDataFrame([("aaa", 1, 119), ("aaa", 1, 119)], "name string, time long, value long")
    append_rows(rows, "jdbc:test://db", "temperatures", {"user": "u"}, batch_size=500)
    assert calls == [("jdbc:test://db", "temperatures", "append", {"batchsize": "500", "user": "u"})]


def test_send_bulk_with_ids_and_no_type(spark, scratch):
    docs = spark.createDataFrame(
        [(1, "sensor", "readingdata", '{"id":"4"}'), (2, "sensor", "readingdata", '{"id":"5"}')],
        "line_id long, index_name string, doc_type string, source string",
    ).withColumn("doc_id", F.col("line_id").cast("string"))
    bodies = []
    out = f"{scratch}/bulk"

    def to_file(url, body):
        # Stands in for the HTTP transport.
        import uuid

        with open(f"{out}-{uuid.uuid4().hex}", "w") as f:
            f.write(body)

    send_bulk(docs, "http://index.example:9200", transport=to_file, include_type=False, id_col="doc_id")
    for name in os.listdir(scratch):
        with open(f"{scratch}/{name}") as f:
            bodies += f.read().strip().split("\n")
    actions = sorted(json.loads(b)["index"]["_id"] for b in bodies[0::2])
    assert actions == ["1", "2"]
    assert all("_type" not in json.loads(b)["index"] for b in bodies[0::2])

"""Stream forms equal batch forms, whatever the batch split, and survive restarts."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyflow.operators import parsing, running, tokens
from tallyflow.operators.inactivity import inactivity_alerts
from tallyflow.operators.user import CountWithTimeout, keyed_process
from tallyflow.session import rocksdb_state
from tallyflow.sources.files import stream_line_files
from tallyflow.sinks import versions
from tallyflow.streaming import folds, jobs

LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING"
TEXT_SCHEMA = "line_id BIGINT, line STRING"


def write_parts(folder: str, frames: list[pd.DataFrame], schema: pa.Schema) -> None:
    """Write each frame as one parquet file, in order, with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    base = 1_700_000_000
    existing = len(os.listdir(folder))
    for i, frame in enumerate(frames):
        path = f"{folder}/part-{existing + i:05d}.parquet"
        pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), path)
        os.utime(path, (base + existing + i, base + existing + i))


def chunks(rows: list, sizes: list[int]) -> list[list]:
    out, start = [], 0
    for n in sizes:
        out.append(rows[start : start + n])
        start += n
    if start < len(rows):
        out.append(rows[start:])
    return [c for c in out if c]


READING_ARROW = pa.schema(
    [("line_id", pa.int64()), ("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())]
)
TEXT_ARROW = pa.schema([("line_id", pa.int64()), ("line", pa.string())])


def reading_rows():
    # Made-up probe lines: a hot probe, silent gaps over and under 60 s, a time
    # that steps back, and unparsable lines.
    times = {"hot": [0, 1000, 70000, 71000, 200000, 150000, 300000], "b": [5000, 64999, 125000], "c": [10]}
    rows, lid = [], 0
    for step in range(7):
        for name, ts in times.items():
            if step < len(ts):
                lid += 1
                rows.append((lid, "f", lid, f"{name},{ts[step]},{step}"))
    rows += [(lid + 1, "f", lid + 1, "bad"), (lid + 2, "f", lid + 2, "")]
    return rows


@pytest.mark.parametrize("sizes", [[100], [1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1], [5, 3, 7]])
def test_inactivity_stream_equals_batch(spark, scratch, sizes):
    rows = reading_rows()
    folder = f"{scratch}/in"
    write_parts(folder, [pd.DataFrame(c, columns=READING_ARROW.names) for c in chunks(rows, sizes)], READING_ARROW)
    stream = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    got = jobs.run_inactivity_to_end(stream, f"{scratch}/run")
    batch = spark.createDataFrame(rows, LINES_SCHEMA)
    timed = parsing.keyed_times(batch).good
    expected = inactivity_alerts(timed, "name", ["line_id"], "time")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def text_rows():
    # Made-up text lines with a frequent token, empty tokens and a blank line.
    words = ["a", "b", "a", "c", "a", "", "b"]
    return [(i + 1, " ".join(words[: (i % 7) + 1])) for i in range(40)] + [(41, ""), (42, "  ")]


def test_running_word_count_restarts_without_loss_or_repeat(spark, scratch):
    rows = text_rows()
    folder, run = f"{scratch}/in", f"{scratch}/run"
    parts = chunks(rows, [10, 10, 10])
    write_parts(folder, [pd.DataFrame(c, columns=TEXT_ARROW.names) for c in parts[:2]], TEXT_ARROW)

    def drain():
        stream = spark.readStream.schema(TEXT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
        jobs.run_to_end(jobs.running_word_counts(stream, run))

    drain()
    write_parts(folder, [pd.DataFrame(c, columns=TEXT_ARROW.names) for c in parts[2:]], TEXT_ARROW)
    drain()
    got = versions.read_all(spark, f"{run}/out", folds.RUNNING_COUNT_OUTPUT)
    batch = spark.createDataFrame(rows, TEXT_SCHEMA)
    t = tokens.explode_tokens(batch, tokens.SPACE, token_col="word")
    expected = running.running_count(t, "word", ["line_id", "pos"], "line_id").select("line_id", "pos", "word", "count")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_count_window_stream_equals_batch(spark, scratch):
    rows = text_rows()
    folder = f"{scratch}/in"
    write_parts(folder, [pd.DataFrame(c, columns=TEXT_ARROW.names) for c in chunks(rows, [3, 9, 4, 11])], TEXT_ARROW)
    stream = spark.readStream.schema(TEXT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    toks = tokens.explode_tokens(stream, tokens.SPACE, drop_empty=True)
    jobs.run_to_end(jobs.count_window_sums(toks, f"{scratch}/run"))
    got = versions.read_all(spark, f"{scratch}/run/out", folds.COUNT_WINDOW_OUTPUT)
    batch_tokens = tokens.explode_tokens(spark.createDataFrame(rows, TEXT_SCHEMA), tokens.SPACE, drop_empty=True)
    expected = tokens.count_window_sums(batch_tokens)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_lines_without_numbers_are_counted_in_order_of_arrival(spark, scratch):
    folder = f"{scratch}/in"
    rows = spark.createDataFrame([("a a b  a",), ("a b",)], "line string").withColumn("received_at", F.current_timestamp())
    rows.coalesce(1).write.parquet(folder)
    stream = jobs.with_arrival_order(spark.readStream.schema(rows.schema).parquet(folder))
    jobs.run_to_end(jobs.running_word_counts(stream, f"{scratch}/run"))
    got = versions.read_all(spark, f"{scratch}/run/out", folds.RUNNING_COUNT_OUTPUT).where("word != ''")
    assert [(r["word"], r["count"]) for r in got.orderBy("line_id", "pos").collect()] == [
        ("a", 1), ("a", 2), ("b", 1), ("a", 3), ("a", 4), ("b", 2)
    ]


def test_running_max_by_stream_equals_batch(spark, scratch):
    rows = [r for r in reading_rows() if r[3].count(",") == 2]
    folder = f"{scratch}/in"
    write_parts(folder, [pd.DataFrame(c, columns=READING_ARROW.names) for c in chunks(rows, [2, 5, 1, 6])], READING_ARROW)
    stream = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    readings = parsing.parse_int_readings(stream).good
    jobs.run_to_end(jobs.running_max_by(readings, f"{scratch}/run"))
    got = versions.read_all(spark, f"{scratch}/run/out", folds.MAX_BY_OUTPUT)
    expected = running.running_max_by(parsing.parse_int_readings(spark.createDataFrame(rows, LINES_SCHEMA)).good)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


TOPIC_ARROW = pa.schema(
    [("topic_partition", pa.int32()), ("kafka_offset", pa.int64()), ("record_key", pa.string()),
     ("payload", pa.string()), ("broker_time", pa.timestamp("us", tz="UTC"))]
)
TOPIC_SCHEMA = "topic_partition INT, kafka_offset BIGINT, record_key STRING, payload STRING, broker_time TIMESTAMP"


def topic_frame(records):
    df = pd.DataFrame(records, columns=TOPIC_ARROW.names)
    df["broker_time"] = pd.to_datetime(df["broker_time"], unit="ms", utc=True)
    return df


def test_topic_landing_keeps_each_record_once(spark, scratch):
    # Made-up records; the second file re-reads offset 2 of partition 0.
    first = [(0, 1, "k", '{"timeLong":1}', 1000), (0, 2, None, None, 2000), (1, 7, "k", "null", 1500)]
    second = [(0, 2, None, None, 2000), (0, 3, "k", '{"timeLong":3}', 3000), (1, 9, None, "{bad", 3100)]
    folder, table = f"{scratch}/in", f"{scratch}/table"
    write_parts(folder, [topic_frame(first), topic_frame(second)], TOPIC_ARROW)
    stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)

    def each(batch, epoch):
        jobs.land_batch(spark, batch, table)

    jobs.run_to_end(stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{scratch}/ck"))
    landed = spark.read.parquet(table)
    assert sorted((r.topic_partition, r.kafka_offset) for r in landed.collect()) == [(0, 1), (0, 2), (0, 3), (1, 7), (1, 9)]
    # Replaying a batch after a failure adds nothing.
    jobs.land_batch(spark, spark.createDataFrame(topic_frame(second), TOPIC_SCHEMA), table)
    assert spark.read.parquet(table).count() == 5


def test_upsert_stream_is_replay_safe(spark, scratch):
    # Made-up sensor table and temperature lines, one of them malformed.
    prior = spark.createDataFrame([("1", 10.0), ("9", None)], "sensor string, temp double")
    lines = [(1, "f", 1, "1, 100, 20"), (2, "f", 2, "2, 100, 30"), (3, "f", 3, "1, 90, NaN"), (4, "f", 4, "2, 80, 31.5"), (5, "f", 5, "x")]
    folder, table = f"{scratch}/in", f"{scratch}/table"
    write_parts(folder, [pd.DataFrame(c, columns=READING_ARROW.names) for c in chunks(lines, [2, 3])], READING_ARROW)
    stream = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    jobs.run_to_end(jobs.upsert_temperatures_stream(stream, table, f"{scratch}/ck", prior))
    got = {r.sensor: r.temp for r in jobs.current_snapshot(spark, table).collect()}
    assert got == {"1": None, "2": 31.5, "9": None}
    # Applying the last batch again changes nothing.
    batch = spark.createDataFrame(lines[2:], LINES_SCHEMA)
    jobs.upsert_snapshot(spark, jobs.latest_per_sensor(batch), table, 1, prior)
    assert {r.sensor: r.temp for r in jobs.current_snapshot(spark, table).collect()} == got


def test_file_ingest_exactly_once_across_restart(spark, scratch):
    folder, run = f"{scratch}/files", f"{scratch}/run"
    os.makedirs(folder)
    with open(f"{folder}/a.txt", "w") as f:
        f.write("\ufeffp,1,2\np, 3,4\nq,5,6\r\n")

    def drain():
        lines = stream_line_files(spark, folder, max_files_per_trigger=1)
        good, bad = jobs.ingest_readings(lines, f"{run}/table", f"{run}/quarantine", f"{run}/ck")
        jobs.run_to_end(good)
        jobs.run_to_end(bad)

    drain()
    with open(f"{folder}/b.txt", "w") as f:
        f.write("r,7,8")
    drain()
    drain()
    table = spark.read.parquet(f"{run}/table").collect()
    got = sorted((os.path.basename(r.file_name), r.line_no, r.name, r.time, r.value) for r in table)
    # Integer fields are not trimmed: the carriage return makes line 3 bad.
    assert got == [("a.txt", 1, "\ufeffp", 1, 2), ("b.txt", 1, "r", 7, 8)]
    bad = sorted((os.path.basename(r.file_name), r.line_no) for r in spark.read.parquet(f"{run}/quarantine").collect())
    assert bad == [("a.txt", 2), ("a.txt", 3)]


def test_keyed_process_counts_late_records_and_survives_a_restart(spark, scratch):
    # Made-up messages: a goes silent after 1000 ms, b after 50000 ms; c moves the watermark past
    # both deadlines, and then a late message of b and a copy of its first one arrive.
    first = [[("a", 1000, 1), ("b", 2000, 2)], [("b", 50000, 3)], [("c", 200000, 4)]]
    later = [[("b", 3000, 5), ("b", 2000, 2), ("c", 200001, 6)], [("c", 900000, 7), (None, 900000, 8)], [("d", 2000000, 9)]]
    arrow = pa.schema([("name", pa.string()), ("time_long", pa.int64()), ("at", pa.int64())])
    stream = spark.readStream.schema("name STRING, time_long BIGINT, at BIGINT").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
    timed = stream.withColumn("event_ts", F.timestamp_millis("time_long")).withColumn("part", F.lit(0))
    logic = CountWithTimeout("time_long", ["at"], offset=("part", "at"))
    for i, events in enumerate([first, later]):
        write_parts(f"{scratch}/in/{i}", [pd.DataFrame(e, columns=arrow.names) for e in events], arrow)
        out = keyed_process(timed, ["name"], "event_ts", logic, logic.output_schema)
        with rocksdb_state(spark):
            jobs.run_to_end(out.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck"))
    got = Counter(map(tuple, spark.read.parquet(f"{scratch}/out").collect()))
    assert got == Counter([("a", 1, 61000), ("b", 2, 110000), ("b", 3, 63000), ("c", 2, 260001), ("c", 3, 960000), (None, 1, 960000)])


TIMED_TEXT_ARROW = pa.schema([("line", pa.string()), ("received_at", pa.timestamp("us", tz="UTC"))])


def test_sliding_window_stream_closes_windows_like_batch(spark, scratch):
    # Made-up lines arriving over a few seconds, in order between files; the
    # last file is a far-future marker line that closes every window.
    parts = [
        [("a\tb", 10_000), ("a", 10_400), ("b\t\tc", 11_900)],
        [("a\tc\t", 12_050), ("", 12_500)],
        [("c", 14_999), ("a\ta", 15_000)],
    ]
    end = [("end-of-input", 3_600_000)]
    folder = f"{scratch}/in"

    def frame(rows):
        df = pd.DataFrame(rows, columns=["line", "ms"])
        df["received_at"] = pd.to_datetime(df.pop("ms"), unit="ms", utc=True)
        return df

    write_parts(folder, [frame(p) for p in [*parts, end]], TIMED_TEXT_ARROW)
    stream = spark.readStream.schema("line STRING, received_at TIMESTAMP").option("maxFilesPerTrigger", 1).parquet(folder)
    out = f"{scratch}/{uuid.uuid4().hex[:8]}"
    jobs.run_to_end(jobs.window_token_counts(stream, tokens.TAB, "2 seconds", "1 second", out))
    got = Counter(tuple(r) for r in spark.read.parquet(f"{out}/out").collect() if r.word != "end-of-input")
    batch = spark.createDataFrame([r for p in parts for r in p], "line string, ms long")
    toks = batch.select("ms", F.explode(tokens.java_split("line", tokens.TAB)).alias("token"))
    expected = Counter(tuple(r) for r in tokens.sliding_window_counts(toks, F.col("ms"), 2000, 1000).collect())
    assert got == expected


def test_message_window_stream_counts_in_order_records(spark, scratch):
    # Made-up topic records in event-time order, one re-read copy, one bad
    # payload, and a far-future marker message that closes the windows.
    recs = [
        (0, 1, None, '{"timeLong":10000,"name":"a"}', 1),
        (0, 2, None, '{"timeLong":10500,"name":"b"}', 2),
        (1, 1, None, '{"timeLong":"11999","name":"a"}', 3),
        (1, 2, None, "{bad", 4),
        (0, 3, None, '{"timeLong":12000,"name":"a"}', 5),
    ]
    later = [(0, 3, None, '{"timeLong":12000,"name":"a"}', 5), (1, 3, None, '{"timeLong":14000,"name":null}', 6)]
    end = [(0, 4, None, '{"timeLong":3600000,"name":"end"}', 7)]
    folder = f"{scratch}/in"
    write_parts(folder, [topic_frame(recs), topic_frame(later), topic_frame(end)], TOPIC_ARROW)
    stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    name = f"mw_{uuid.uuid4().hex[:8]}"
    jobs.run_to_end(jobs.message_window_stream(stream).writeStream.format("memory").queryName(name).outputMode("append"))
    got = sorted((r.name or "", r.window_start_ms, r["count"]) for r in spark.table(name).collect() if r.name != "end")
    assert got == [("", 14000, 1), ("a", 10000, 2), ("a", 12000, 1), ("b", 10000, 1)]


def test_reformat_temperature_records(spark):
    # Made-up temperature lines carried in topic records.
    rows = [(0, 5, "4, 1577718250, 30"), (0, 6, "x"), (1, 2, "1, 1577718250, 1.0E7\r"), (1, 3, None)]
    df = spark.createDataFrame(rows, "topic_partition int, kafka_offset long, payload string")
    messages, bad = jobs.reformat_temperature_records(df)
    assert sorted(r.value for r in messages.collect()) == ["SensorReading(1,1577718250,1.0E7)", "SensorReading(4,1577718250,30.0)"]
    assert sorted((r.kafka_offset, r.reason) for r in bad.collect()) == [(3, "empty line"), (6, "fewer than three fields")]


def test_console_rows_are_labelled(spark):
    from tallyflow.sinks.console import labelled

    df = spark.createDataFrame([(1,)], "x int")
    assert labelled(df, "sensor").columns == ["label", "x"] and labelled(df, None).columns == ["x"]


@pytest.mark.parametrize("sizes", [[100], [3, 2, 4, 1, 5]])
def test_name_inactivity_stream_equals_batch(spark, scratch, sizes):
    from tallyflow.operators import messages as msg
    from tallyflow.plans.messages import INACTIVITY_MS

    # Made-up topic records in arrival order: names go silent for more and
    # less than 60 s, one record is read twice in different batches, one
    # payload does not decode, and one name is null.
    recs = [
        (0, 1, None, '{"timeLong":1000,"name":"a"}', 1000),
        (1, 1, None, '{"timeLong":2000,"name":"b"}', 2000),
        (0, 2, None, '{"timeLong":50000,"name":"a"}', 50000),
        (1, 2, None, "{bad", 60000),
        (0, 3, None, '{"timeLong":200000,"name":"a"}', 200000),
        (1, 3, None, '{"timeLong":90000,"name":null}', 200500),
        (0, 2, None, '{"timeLong":50000,"name":"a"}', 50000),
        (1, 4, None, '{"timeLong":"100000","name":"b"}', 201000),
        (0, 4, None, '{"timeLong":230000,"name":"a"}', 230000),
        (1, 5, None, '{"name":null}', 240000),
        (0, 5, None, '{"timeLong":500000,"name":"b"}', 500000),
    ]
    folder, run = f"{scratch}/in", f"{scratch}/run"
    write_parts(folder, [topic_frame(c) for c in chunks(recs, sizes)], TOPIC_ARROW)
    stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    jobs.run_to_end(jobs.name_inactivity_stream(stream, run))
    got = versions.read_all(spark, f"{run}/fired", folds.INACTIVITY_OUTPUT).unionByName(
        folds.flush_inactivity(spark, f"{run}/state")
    )
    batch = spark.createDataFrame(topic_frame(recs), TOPIC_SCHEMA)
    decoded = msg.decode_distinct(batch).good.select(*msg.ARRIVAL_ORDER, "name", "time_long")
    expected = inactivity_alerts(decoded, "name", msg.ARRIVAL_ORDER, "time_long", INACTIVITY_MS, msg.arrival_micros())
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["p", "q", "r"]), st.integers(0, 400_000)), min_size=1, max_size=40),
    st.lists(st.integers(1, 15), min_size=1, max_size=5),
)
def test_folds_compose_over_any_batch_split(spark, events, sizes):
    rows = [(i + 1, name, t, (t // 1000) % 50) for i, (name, t) in enumerate(events)]
    schema = "line_id long, name string, time long, value long"
    batches = [spark.createDataFrame(c, schema) for c in chunks(rows, sizes)]
    whole = spark.createDataFrame(rows, schema)

    def run(fold, state_schema, prep):
        state = spark.createDataFrame([], state_schema)
        outs = []
        for b in batches:
            out, state = fold(prep(b), state)
            state = spark.createDataFrame(state.collect(), state.schema)
            outs += [tuple(r) for r in out.collect()]
        return Counter(outs), state

    fired, state = run(folds.inactivity_fold(60000), folds.INACTIVITY_STATE, lambda b: b)
    flushed = [(r["_k"]["name"], r["count"], r["last_time"] + 60000) for r in state.collect()]
    expected = inactivity_alerts(whole, "name", ["line_id"], "time")
    assert fired + Counter(flushed) == Counter(map(tuple, expected.collect()))

    best, _ = run(folds.running_max_by_fold, folds.MAX_BY_STATE, lambda b: b)
    assert best == Counter(map(tuple, running.running_max_by(whole).collect()))

    def words(b):
        return b.select("line_id", F.lit(0).alias("pos"), F.col("name").alias("word"))

    counts, _ = run(folds.running_count_fold, folds.RUNNING_COUNT_STATE, words)
    expected_counts = running.running_count(words(whole), "word", ["line_id", "pos"], "line_id")
    assert counts == Counter(tuple(r) for r in expected_counts.select("line_id", "pos", "word", "count").collect())

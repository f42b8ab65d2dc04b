"""Operators on small inputs: the bundled sensor and text samples, edge cases and brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyflow.operators import messages as msg
from tallyflow.operators import parsing, routing, running, tokens
from tallyflow.operators.inactivity import inactivity_alerts
from tallyflow.operators.ordering import COUNT, FIRST, MAX, MAX_BEFORE, NEXT, SUM, keyed_scan, with_order_buckets

SENSOR_LINES = ["aaa,1,119", "bbb,2,112", "ccc,3,113", "aaa,4,114", "aaa,5,115", "bbb,6,115"]
TEMP_LINES = [
    "4, 1577718250, 30",
    "1, 1577718250, 20",
    "1, 1577718250, 15",
    "2, 1577718250, 35",
    "2, 1577718250, 40",
    "3, 1577718250, 38",
]
TEXT = ["Who's there?", "I think I hear them. Stand, ho! Who's there?"]


def lines_df(spark, lines):
    rows = [(i + 1, "f1", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


def rows_of(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("line_id").collect()]


def test_int_readings_and_rolling_aggregates(spark):
    readings = parsing.parse_int_readings(lines_df(spark, SENSOR_LINES)).good
    assert readings.count() == 6
    assert rows_of(running.running_max_by(readings), "name", "time", "value") == [
        ("aaa", 1, 119), ("bbb", 2, 112), ("ccc", 3, 113),
        ("aaa", 1, 119), ("aaa", 1, 119), ("bbb", 6, 115),
    ]
    assert rows_of(running.running_max_latest(readings), "name", "time", "value") == [
        ("aaa", 1, 119), ("bbb", 2, 112), ("ccc", 3, 113),
        ("aaa", 4, 119), ("aaa", 5, 119), ("bbb", 6, 115),
    ]


def test_int_parse_edge_cases(spark):
    # Made-up lines, several deliberately malformed.
    parsed = parsing.parse_int_readings(lines_df(spark, ["a,1,2,extra", "a,1", "a, 1,2", "a,1,2.5", "", " "]))
    assert [tuple(r)[1:] for r in parsed.good.collect()] == [("a", 1, 2)]
    reasons = {r.line: r.reason for r in parsed.bad.collect()}
    assert reasons["a,1"] == "fewer than three fields"
    assert reasons["a, 1,2"].startswith("time")
    assert reasons["a,1,2.5"].startswith("value")
    assert reasons[""] == "blank line"


def test_float_readings_fold_sum_and_tags(spark):
    temps = parsing.parse_float_readings(lines_df(spark, TEMP_LINES)).good
    assert rows_of(running.temperature_recurrence(temps), "id", "timestamp", "temperature") == [
        ("4", 1577718250, 30.0), ("1", 1577718250, 20.0), ("1", 157771825000, 16.0),
        ("2", 1577718250, 35.0), ("2", 157771825000, 41.0), ("3", 1577718250, 38.0),
    ]
    sums = [r[1] for r in rows_of(running.running_sum_first(temps), "id", "temperature")]
    assert sums == [30.0, 20.0, 35.0, 35.0, 75.0, 38.0]
    tags = [r[0] for r in rows_of(routing.tag_high_low(temps), "tag")]
    assert tags == ["low", "low", "low", "high", "high", "high"]
    merged = routing.merge_warnings(
        routing.select_tags(routing.tag_high_low(temps), "high"),
        routing.select_tags(routing.tag_high_low(temps), "low"),
    )
    assert rows_of(merged, "id", "temperature", "status")[:2] == [("4", None, "healthy"), ("1", None, "healthy")]
    assert rows_of(merged, "id", "temperature", "status")[3] == ("2", 35.0, "warning")


def test_recurrence_wraps_to_64_bits(spark):
    rows = [(i + 1, "k", 1577718250, 1.0) for i in range(33)]
    df = spark.createDataFrame(rows, "line_id long, id string, timestamp long, temperature double")
    got = [r[0] for r in rows_of(running.temperature_recurrence(df), "timestamp")]
    assert got[4] == 157771825000000000
    assert got[5] == -2669561573709551616
    assert got[32] == 0
    model = [1577718250]
    for n in range(2, 34):
        v = (1577718250 * 100 ** (n - 1)) & (2**64 - 1)
        model.append(v - 2**64 if v >= 2**63 else v)
    assert got == model


def test_running_max_by_ties_keep_earliest(spark):
    df = spark.createDataFrame([(1, "k", 1, 5), (2, "k", 2, 5)], "line_id long, name string, time long, value long")
    assert rows_of(running.running_max_by(df), "time", "value") == [(1, 5), (1, 5)]


def test_word_counts(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXT)], "line_id long, line string")
    plain = {r.word: r["count"] for r in tokens.word_count(df).collect()}
    assert plain == {"Who's": 2, "there?": 2, "I": 2, "think": 1, "hear": 1, "them.": 1, "Stand,": 1, "ho!": 1}
    norm = {r.word: r["count"] for r in tokens.normalized_word_count(df).collect()}
    assert norm == {"who": 2, "s": 2, "there": 2, "i": 2, "think": 1, "hear": 1, "them": 1, "stand": 1, "ho": 1}
    ex = spark.createDataFrame([(0, "Über café")], "line_id long, line string")
    assert sorted(r.word for r in tokens.normalized_word_count(ex).collect()) == ["ber", "caf"]


def test_count_windows_fire_only_complete_groups(spark):
    df = spark.createDataFrame([("a",)] * 25 + [("b",)] * 9, "token string")
    got = sorted(tuple(r) for r in tokens.count_window_sums(df, 10).collect())
    assert got == [("a", 1, 10), ("a", 2, 10)]


def test_sliding_windows_cover_each_time_twice(spark):
    df = spark.createDataFrame([("w", 10000), ("w", 11500)], "token string, t long")
    got = sorted(tuple(r) for r in tokens.sliding_window_counts(df, F.col("t"), 2000, 1000).collect())
    assert got == [("w", 9000, 11000, 1), ("w", 10000, 12000, 2), ("w", 11000, 13000, 1)]


def test_tumbling_window_boundaries(spark):
    df = spark.createDataFrame([(10000,), (11999,), (12000,), (-1,)], "t long")
    got = Counter(r.s for r in df.select(msg.window_start("t", 2000).alias("s")).collect())
    assert got == {10000: 2, 12000: 1, -2000: 1}


@pytest.mark.parametrize(
    "times, expected",
    [
        ([1000, 31000, 200000], [("k", 2, 91000), ("k", 3, 260000)]),
        ([1000, 61000], [("k", 2, 121000)]),
        ([5000, 1000], [("k", 2, 61000)]),
    ],
)
def test_inactivity_alerts(spark, times, expected):
    df = spark.createDataFrame([(i, "k", t) for i, t in enumerate(times)], "line_id long, name string, time long")
    got = sorted(tuple(r) for r in inactivity_alerts(df, "name", ["line_id"], "time").collect())
    assert got == expected


def test_sensor_sample_inactivity(spark):
    timed = parsing.keyed_times(lines_df(spark, SENSOR_LINES)).good
    got = sorted(tuple(r) for r in inactivity_alerts(timed, "name", ["line_id"], "time").collect())
    assert got == [("aaa", 3, 60005), ("bbb", 2, 60006), ("ccc", 1, 60003)]


def test_late_records_under_zero_delay_watermark(spark):
    # Arrival order a 10000, b 10500, a 10200, a 11999, a 11000, a 12000: only a 11000 is late.
    arrivals = [("a", 10000), ("b", 10500), ("a", 10200), ("a", 11999), ("a", 11000), ("a", 12000)]
    rows = [(0, i, i * 1_000_000, n, t) for i, (n, t) in enumerate(arrivals)]
    df = spark.createDataFrame(rows, "topic_partition int, kafka_offset long, micros long, name string, time_long long")
    df = df.withColumn("broker_time", F.timestamp_micros("micros"))
    for n_ranges in (1, 2):
        splits = msg.arrival_splits(df, n_ranges)
        w = msg.with_arrival_watermark(df, splits)
        start = msg.window_start("time_long", 2000)
        flagged = w.select("name", "time_long", msg.is_late(start, F.col("watermark_before_ms"), 2000).alias("late"))
        assert [tuple(r) for r in flagged.where("late").collect()] == [("a", 11000, True)]


def test_decode_messages_conditions(spark):
    # Made-up payloads, several deliberately malformed.
    payloads = [
        None,
        "null",
        " null ",
        "{}",
        "{bad",
        "[1,2]",
        '"text"',
        '{"timeLong":"12","name":"b"}',
        '{"message": "m", "time": "t", "bizID": "B1", "name": "guest", "timeLong": 7}',
        '{"timeLong":1.5,"name":"x"}',
        '{"timeLong":1,"name":"y","extra":true}',
        "",
    ]
    rows = [(0, i, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "topic_partition int, kafka_offset long, payload string")
    c = {r.kafka_offset: r.condition for r in msg.classify_payloads(df).collect()}
    assert [c[i] for i in range(len(payloads))] == [
        "missing", "json_null", "json_null", "decoded", "bad", "bad", "bad",
        "decoded", "decoded", "bad", "decoded", "bad",
    ]
    good = {r.kafka_offset: r for r in msg.decode_messages(df, keep=("kafka_offset",)).good.collect()}
    assert (good[3].time_long, good[3].name) == (0, None)
    assert (good[7].time_long, good[7].name) == (12, "b")
    assert (good[8].time_long, good[8].biz_id, good[8].message) == (7, "B1", "m")


def brute_scan(rows):
    """Per key in order: count, sum, max, max of earlier values, first value, next value."""
    out = {}
    by_key = {}
    for seq, key, v in sorted(rows):
        by_key.setdefault(key, []).append((seq, v))
    for key, items in by_key.items():
        vals = [v for _, v in items]
        for i, (seq, v) in enumerate(items):
            out[seq] = (
                i + 1,
                sum(vals[: i + 1]),
                max(vals[: i + 1]),
                max(vals[:i]) if i else None,
                vals[0],
                vals[i + 1] if i + 1 < len(vals) else None,
            )
    return out


@settings(max_examples=12, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 6))
def test_keyed_scan_matches_brute_force(spark, seed, n_buckets):
    rnd = random.Random(seed)
    # One hot key holds about a third of the rows; a null key is its own group.
    keys = ["hot"] * 6 + ["a", "b", "c", None, "d", "e", "f", "g", "h", "i", "j", "k"]
    rows = [(seq, rnd.choice(keys), rnd.randint(-50, 50)) for seq in range(rnd.randint(1, 120))]
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    staged = with_order_buckets(df, F.col("seq"), n_buckets)
    v = F.col("v")
    specs = {"c": (COUNT, None), "s": (SUM, v), "m": (MAX, v), "mb": (MAX_BEFORE, v), "f": (FIRST, v), "n": (NEXT, v)}
    got = {r.seq: (r.c, r.s, r.m, r.mb, r.f, r.n) for r in keyed_scan(staged, ["key"], ["seq"], specs).collect()}
    assert got == brute_scan(rows)


def test_keyed_scan_keeps_null_values(spark):
    rows = [(0, 5), (1, None), (2, None), (3, 7), (4, None), (5, 1)]
    df = spark.createDataFrame(rows, "seq long, v long").withColumn("key", F.lit("k"))
    for n_ranges in (1, 2, 3, 6):
        for keys in (["key"], []):
            staged = with_order_buckets(df, F.col("seq"), n_ranges)
            v = F.col("v")
            got = keyed_scan(staged, keys, ["seq"], {"s": (SUM, v), "m": (MAX, v), "n": (NEXT, v)}).orderBy("seq").collect()
            assert [r.s for r in got] == [5, 5, 5, 12, 12, 13]
            assert [r.m for r in got] == [5, 5, 5, 7, 7, 7]
            assert [r.n for r in got] == [None, None, 7, None, 1, None]


def test_order_ranges_are_even_despite_outliers_and_bursts(spark):
    # One value far below the others, and half of the rows in a thousandth of the remaining span.
    steady = spark.range(20_000).select((F.col("id") * 1_000_000 + 10**15).alias("t"))
    burst = spark.range(20_000).select((F.col("id") * 1000 + 10**15 + 3 * 10**9).alias("t"))
    df = steady.union(burst).union(spark.createDataFrame([(0,), (None,)], "t long"))
    rows = with_order_buckets(df, F.col("t"), 40).groupBy("_bucket").agg(F.count("*").alias("n"), F.min("t").alias("a"), F.max("t").alias("b"))
    found = rows.orderBy("_bucket").collect()
    assert (found[0]._bucket, found[0].n, found[0].a) == (-1, 1, None)
    assert len(found) >= 40 and max(r.n for r in found) <= 1500
    assert all(x.b < y.a for x, y in zip(found[1:], found[2:]))


def test_order_ranges_end_with_a_value_that_holds_most_rows(spark):
    df = spark.range(3000).select(F.when(F.col("id") % 3 > 0, 1500).otherwise(F.col("id")).alias("t"))
    rows = with_order_buckets(df, F.col("t"), 8).groupBy("_bucket").agg(F.min("t").alias("a"), F.max("t").alias("b"))
    found = rows.orderBy("_bucket").collect()
    assert len(found) >= 3 and all(x.b < y.a for x, y in zip(found, found[1:]))


def test_status_in_one_pass_equals_the_merge(spark):
    readings = parsing.parse_float_readings(lines_df(spark, TEMP_LINES)).good
    tagged = routing.tag_high_low(readings)
    merged = routing.merge_warnings(routing.select_tags(tagged, routing.HIGH), routing.select_tags(tagged, routing.LOW))
    cols = ("line_id", "id", "temperature", "status")
    assert rows_of(routing.with_status(tagged), *cols) == rows_of(merged, *cols)


def test_partitioning_laws(spark):
    readings = parsing.parse_int_readings(lines_df(spark, SENSOR_LINES * 100)).good
    by_key = routing.partition_by_key(readings, 4, "name").collect()
    owners = {}
    for r in by_key:
        owners.setdefault(r.name, set()).add(r.partition_id)
    assert all(len(p) == 1 for p in owners.values())
    even = Counter(r.partition_id for r in routing.partition_evenly(readings, 4).collect())
    total = sum(even.values())
    assert set(even) == {0, 1, 2, 3}
    assert all(0.9 * total / 4 <= n <= 1.1 * total / 4 for n in even.values()), even
    assert {r.partition_id for r in routing.partition_single(readings).collect()} == {0}


def test_tag_partitions_runs_hooks(spark, scratch):
    df = spark.range(20).repartition(3)
    marker = f"{scratch}/closed"

    def setup(pid):
        return pid

    def cleanup(pid):
        with open(f"{marker}-{pid}", "w") as f:
            f.write("done")

    got = routing.tag_partitions(df, setup, cleanup).collect()
    assert len(got) == 20 and all(0 <= r.partition_id < 3 for r in got)
    import os

    assert len([f for f in os.listdir(scratch) if f.startswith("closed-")]) == 3


def test_window_apply_groups_spanning_batches(spark):
    import pandas as pd

    from tallyflow.operators import user

    rows = [("a", t) for t in range(0, 9000, 100)] + [(None, t) for t in range(0, 5000, 250)] + [("b", 1)]
    df = spark.createDataFrame(rows, "name string, t long")

    def count_rows(g: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {"name": [g["name"].iat[0]], "window_start_ms": [g["window_start_ms"].iat[0]], "n": [len(g)]}
        )

    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = sorted(
            (r.name or "", r.window_start_ms, r.n)
            for r in user.window_apply(df, ["name"], "t", 2000, count_rows, "name string, window_start_ms long, n long").collect()
        )
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    expected = Counter((n or "", t - t % 2000) for n, t in rows)
    assert got == sorted((n, w, c) for (n, w), c in expected.items())


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 12_000)), min_size=1, max_size=60),
    st.integers(1, 5),
)
def test_late_flags_match_a_sequential_watermark(spark, arrivals, n_buckets):
    rows = [(i % 3, i, i * 1000, n, t) for i, (n, t) in enumerate(arrivals)]
    df = spark.createDataFrame(rows, "topic_partition int, kafka_offset long, micros long, name string, time_long long")
    df = df.withColumn("broker_time", F.timestamp_micros("micros"))
    splits = msg.arrival_splits(df, n_buckets)
    w = msg.with_arrival_watermark(df, splits)
    start = msg.window_start("time_long", 2000)
    got = {r.kafka_offset: r.late for r in w.select("kafka_offset", msg.is_late(start, F.col("watermark_before_ms"), 2000).alias("late")).collect()}
    expected, mark = {}, None
    for _, off, _, _, t in rows:
        expected[off] = mark is not None and t - t % 2000 + 1999 <= mark
        mark = t if mark is None else max(mark, t)
    assert got == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["p", "q"]), st.integers(0, 300_000)), min_size=1, max_size=50))
def test_inactivity_matches_a_sequential_fold(spark, events):
    rows = [(i, n, t) for i, (n, t) in enumerate(events)]
    df = spark.createDataFrame(rows, "line_id long, name string, time long")
    got = Counter(tuple(r) for r in inactivity_alerts(df, "name", ["line_id"], "time").collect())
    expected = Counter()
    by_key = {}
    for _, n, t in rows:
        by_key.setdefault(n, []).append(t)
    for n, ts in by_key.items():
        for i, t in enumerate(ts):
            if i + 1 == len(ts) or ts[i + 1] > t + 60000:
                expected[(n, i + 1, t + 60000)] += 1
    assert got == expected


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.sampled_from(["a", "b"]), st.integers(0, 20_000), st.integers(0, 5_000)),
        min_size=1,
        max_size=40,
    )
)
def test_partition_watermark_counts_match_a_periodic_model(spark, events):
    import os
    import tempfile

    import pandas as pd

    from tallyflow.plans.messages import partition_watermark_window_counts

    # Made-up topic records: (partition, name, event ms, arrival ms).
    rows = [
        (p, i, None, f'{{"timeLong":{t},"name":"{n}"}}', pd.Timestamp(arrive * 1000, unit="us", tz="UTC"))
        for i, (p, n, t, arrive) in enumerate(events)
    ]
    folder = tempfile.mkdtemp(prefix="tallyflow-test-")
    frame = pd.DataFrame(rows, columns=["topic_partition", "kafka_offset", "record_key", "payload", "broker_time"])
    frame["topic_partition"] = frame["topic_partition"].astype("int32")
    frame.to_parquet(f"{folder}/message_log.parquet", index=False, coerce_timestamps="us")
    got = Counter(
        (r.name, r.window_start_ms, r["count"]) for r in partition_watermark_window_counts(spark, folder).collect()
    )
    parts = {p for p, _, _, _ in events}
    counts = Counter()
    for p, n, t, arrive in events:
        period = arrive * 1000 // 200_000
        maxima = {}
        for q, _, t2, arrive2 in events:
            if arrive2 * 1000 // 200_000 < period:
                maxima[q] = max(maxima.get(q, t2), t2)
        mark = min(maxima.values()) if set(maxima) == parts else None
        start = t - t % 2000
        if mark is None or start + 1999 > mark:
            counts[(n, start)] += 1
    assert got == Counter((n, s, c) for (n, s), c in counts.items())

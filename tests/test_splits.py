"""Streams give the same rows however they are split into batches; hot keys and odd times included."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyflow.operators import episodes
from tallyflow.sinks import versions
from tallyflow.streaming import folds, jobs

LIMIT = 2**63 - 1


def replay(spark, folder, rows, schema, sizes):
    for i, start in enumerate(range(0, len(rows), sizes)):
        spark.createDataFrame(rows[start : start + sizes], schema).coalesce(1).write.parquet(f"{folder}/{i:04d}")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


@pytest.mark.parametrize("size", [3, 100])
def test_change_log_turns_the_old_table_into_the_new_one(spark, scratch, size):
    values = ["1.0", "1", "NaN", "NaN", "2", "x", "2.50", "2.5", "1"]
    rows = [(i, f"{'s' if i % 3 else 't'},{i},{v}") for i, v in enumerate(values)]
    initial = spark.createDataFrame([("s", 1.0), ("u", None)], "sensor STRING, temp DOUBLE")
    stream = replay(spark, f"{scratch}/in", rows, "line_id BIGINT, line STRING", size)
    jobs.run_to_end(jobs.log_temperature_changes(stream, f"{scratch}/t", f"{scratch}/log", f"{scratch}/c", initial))
    log = versions.read_all(spark, f"{scratch}/log", "line_id BIGINT, sensor STRING, change STRING, old_temp DOUBLE, new_temp DOUBLE")
    assert sorted(map(tuple, log.collect())) == [
        (0, "t", "insert", None, 1.0), (2, "s", "update", 1.0, None), (3, "t", "update", 1.0, None), (4, "s", "update", None, 2.0),
        (6, "t", "update", None, 2.5), (7, "s", "update", 2.0, 2.5), (8, "s", "update", 2.5, 1.0),
    ]
    assert {tuple(r) for r in jobs.current_snapshot(spark, f"{scratch}/t").collect()} == {("s", 1.0), ("t", 2.5), ("u", None)}


@pytest.mark.parametrize("size", [2, 100])
def test_every_topic_record_is_delivered_once(spark, scratch, size):
    """The second partition lags hours behind, and the last rows are read a second time."""
    new = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)
    rows = [(p, o, None, f"{p}-{o}", new - timedelta(hours=5 * p)) for o in range(4) for p in range(2)]
    stream = replay(spark, f"{scratch}/in", rows + rows[-3:], "topic_partition INT, kafka_offset BIGINT, record_key STRING, payload STRING, broker_time TIMESTAMP", size)
    jobs.run_to_end(jobs.consume_topic(stream, f"{scratch}/c", lambda df, n: versions.write_version(df, f"{scratch}/out", n)))
    got = versions.read_all(spark, f"{scratch}/out", "payload STRING").collect()
    assert Counter(r.payload for r in got) == Counter(r[3] for r in rows)


@pytest.mark.parametrize("size", [2, 100])
def test_each_minute_is_ranked_once_it_has_closed(spark, scratch, size):
    at = lambda s: datetime(2026, 3, 2, tzinfo=timezone.utc) + timedelta(seconds=s)
    rows = [("b B a", at(1)), ("c a", at(59)), ("late b", at(55)), ("d", at(61)), ("end", at(200))]
    stream = replay(spark, f"{scratch}/in", rows, "line STRING, received_at TIMESTAMP", size)
    jobs.run_to_end(jobs.top_words_stream(stream, f"{scratch}/out", f"{scratch}/c", k=3))
    got = versions.read_all(spark, f"{scratch}/out", "minute_start_ms BIGINT, rank INT, word STRING, count BIGINT").collect()
    first = int(at(0).timestamp() * 1000)
    assert sorted(map(tuple, got)) == [(first, 1, "b", 3), (first, 2, "a", 2), (first, 3, "c", 1), (first + 60_000, 1, "d", 1)]


def test_times_near_the_64_bit_limit(spark):
    rows = spark.createDataFrame([(1, "a", LIMIT - 1), (2, "a", LIMIT), (3, "b", 5)], "line_id BIGINT, name STRING, time BIGINT")
    fired, state = folds.inactivity_fold()(rows, spark.createDataFrame([], folds.INACTIVITY_STATE))
    assert fired.count() == 0 and state.count() == 2
    found = episodes.sessions(rows, "name", "time", 60_000).collect()
    assert {tuple(r) for r in found} == {("a", LIMIT - 1, LIMIT, 2), ("b", 5, 5, 1)}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-40, 60), st.booleans()), min_size=1, max_size=60))
def test_sessions_episodes_and_peaks_equal_plain_models(spark, events):
    rows = spark.createDataFrame([(k, t, i, float(i % 7), high) for i, (k, t, high) in enumerate(events)], "k STRING, t BIGINT, i BIGINT, v DOUBLE, high BOOLEAN").persist()
    by_key = defaultdict(list)
    for i, (k, t, high) in enumerate(events):
        by_key[k].append((t, i, float(i % 7), high))
    spans, runs = Counter(), Counter()
    for k, own in by_key.items():
        own.sort()
        start = n = 0
        for at, (t, *_) in enumerate(own):
            start, n = (t, 0) if not at or t - own[at - 1][0] > 5 else (start, n)
            n += 1
            if at + 1 == len(own) or own[at + 1][0] - t > 5:
                spans[k, start, t, n] += 1
        at = 0
        while at < len(own):
            end = at
            while end < len(own) and own[end][3]:
                end += 1
            if end > at:
                runs[k, own[at][1], own[end][0] if end < len(own) else None, end - at, max(r[2] for r in own[at:end])] += 1
            at = end + 1
    found = episodes.sessions(rows, "k", "t", 5)
    assert Counter(map(tuple, found.collect())) == spans
    got = episodes.episodes(rows, "k", ["t", "i"], F.col("high"), "v")
    assert Counter((r.k, r.first.i, r.after.t if r.after else None, r.rows, r.greatest) for r in got.collect()) == runs
    open_at = {(t // 10, t): sum(a <= t <= b for _, a, b, _ in spans) for _, a, b, _ in spans for t in range(a, b + 1)}
    for r in episodes.most_open(found, "start", "end", 10).collect():
        inside = {t: n for (p, t), n in open_at.items() if p == r.period}
        assert (r.most, r.at) == max(((n, t) for t, n in inside.items()), key=lambda x: (x[0], -x[1]))
        assert r.spans == sum(a // 10 <= r.period <= b // 10 for _, a, b, _ in spans)
    rows.unpersist()

"""Each job against its DuckDB statement over the same sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from tallyflow.plans import messages, text

TABLES = ["message_log", "reading_lines", "temp_lines", "text_lines", "temp_current", "documents"]


def normalize(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return int(value.timestamp() * 1000)
    return value


def multiset(rows):
    return Counter(tuple(normalize(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    return con


def test_active_names_within_five_percent(spark, sf001, duck):
    exact = dict(
        duck.execute(
            f"""SELECT time_long - (((time_long % 60000) + 60000) % 60000) AS w, count(DISTINCT name)
                FROM ({messages.DECODED_RECORDS_SQL}) WHERE name IS NOT NULL GROUP BY w"""
        ).fetchall()
    )
    got = {r.window_start_ms: (r.window_end_ms, r.approx_names) for r in messages.approx_active_names_per_minute(spark, sf001).collect()}
    assert set(got) == set(exact)
    for w, (end, n) in got.items():
        assert end == w + 60000
        assert abs(n - exact[w]) <= 0.05 * exact[w]


def test_top_words_bounds(spark, sf001, duck):
    counts = dict(duck.execute(text.WORD_COUNT_NORMALIZED_SQL).fetchall())
    total = sum(counts.values())
    got = {r.word: r.approx_count for r in text.top_words_approx(spark, sf001).collect()}
    assert len(got) <= 100
    assert {w for w, n in counts.items() if n > total / 100} <= set(got)
    assert all(abs(n - counts[w]) <= total / 1000 for w, n in got.items())


def test_lag_report_against_exact_lags(spark, sf001, duck):
    rows = duck.execute(
        f"""SELECT topic_partition, list(epoch_us(broker_time) // 1000 - time_long ORDER BY epoch_us(broker_time) // 1000 - time_long)
                    FILTER (WHERE time_long <> 0),
                   count(*), count(*) FILTER (WHERE time_long = 0)
            FROM ({messages.DECODED_RECORDS_SQL}) GROUP BY topic_partition"""
    ).fetchall()
    exact = {tp: (lags, n, untimed) for tp, lags, n, untimed in rows}
    got = messages.message_lag_report(spark, sf001).collect()
    assert {r.topic_partition for r in got} == set(exact)
    for r in got:
        lags, n, untimed = exact[r.topic_partition]
        assert (r.records, r.untimed, r.max_lag_ms) == (n, untimed, max(lags))
        assert r.late_over_ms == sum(1 for x in lags if x > 2000)
        for q, est in ((0.5, r.p50_lag_ms), (0.95, r.p95_lag_ms)):
            ranks = [k for k in range(1, len(lags) + 1) if lags[k - 1] == est]
            assert any(abs(k - q * len(lags)) <= 0.002 * len(lags) + 1 for k in ranks)

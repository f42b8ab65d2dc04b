"""Jobs without a DuckDB statement, checked at sf0.01 against plain-Python models and laws."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from tallyflow.plans import readings, streams, text


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in ["reading_lines", "temp_lines", "text_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    return con


def java_double(x: float) -> str:
    """Double.toString: shortest round-trip digits, scientific below 1e-3 and from 1e7."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        r = repr(x)
        return r if "." in r else r + ".0"
    sign, digits, exp = Decimal(repr(x)).normalize().as_tuple()
    ds = "".join(map(str, digits))
    return ("-" if sign else "") + ds[0] + "." + (ds[1:] or "0") + "E" + str(len(ds) - 1 + exp)


def wrap64(v: int) -> int:
    v &= (1 << 64) - 1
    return v - (1 << 64) if v >= 1 << 63 else v


def test_reading_documents_round_trip(spark, sf001, duck):
    rows = {r[0]: r for r in duck.execute(readings.GOOD_READINGS_SQL).fetchall()}
    docs = readings.readings_index_docs(spark, sf001).collect()
    assert len(docs) == len(rows)
    for d in docs:
        _, name, time, value = rows[d.line_id]
        assert (d.index_name, d.doc_type) == ("test", "data")
        assert json.loads(d.source) == {"name": name, "time": time, "value": value}


def test_partitioning_laws_at_scale(spark, sf001, duck):
    total = len(duck.execute(readings.GOOD_READINGS_SQL).fetchall())
    by_key = readings.partition_by_key(spark, sf001).collect()
    owners = {}
    for r in by_key:
        owners.setdefault(r.name, set()).add(r.partition_id)
    assert len(by_key) == total and all(len(p) == 1 for p in owners.values())
    assert all(0 <= r.partition_id < 4 for r in by_key)
    even = Counter(r.partition_id for r in readings.partition_evenly(spark, sf001).collect())
    assert sum(even.values()) == total and set(even) <= {0, 1, 2, 3}
    assert all(0.9 * total / 4 <= n <= 1.1 * total / 4 for n in even.values())
    single = readings.partition_single(spark, sf001).collect()
    assert len(single) == total and {r.partition_id for r in single} == {0}


def test_tag_partition_laws(spark, sf001, duck):
    lines = dict(duck.execute("SELECT line_id, line FROM text_lines").fetchall())
    got = text.tag_partition(spark, sf001).collect()
    assert Counter(r.line_id for r in got) == Counter(lines.keys())
    assert all(r.line == lines[r.line_id] and r.partition_id >= 0 for r in got)


def test_file_ingest_holds_each_good_line_once(spark, sf001, duck):
    expected = duck.execute(
        f"""SELECT r.file_name, r.line_no, g.name, g.time, g.value
            FROM reading_lines r JOIN ({readings.GOOD_READINGS_SQL}) g USING (line_id)"""
    ).fetchall()
    got = streams.reading_files_ingest(spark, sf001).collect()
    assert Counter(map(tuple, got)) == Counter(expected)


def test_keyed_process_example_agrees_with_inactivity_alerts(spark, sf001):
    from tallyflow.plans import messages

    got = Counter(map(tuple, streams.keyed_process_user(spark, sf001).collect()))
    exact = Counter(map(tuple, messages.name_inactivity_alerts(spark, sf001).collect()))
    # Every reported silence is a true one; only each name's last record may
    # still be waiting for the watermark when the input ends.
    assert not got - exact
    waiting = exact - got
    last_counts = {}
    for name, count, _ in exact:
        last_counts[name] = max(count, last_counts.get(name, 0))
    assert all(count == last_counts[name] for name, count, _ in waiting)

"""Inactivity alerts: a key's lifetime count each time it then stays silent.

For every row ``r`` of a key, in arrival order, let ``c`` be the key's rows so
far and ``next`` the key's following row.  The alert ``(key, c, t(r) + timeout)``
fires when there is no next row or the next row's time is more than
``timeout`` later.  A gap of exactly ``timeout`` does not fire (a record comes
before its own watermark), a next row with an earlier time does not fire,
and counts never reset.  This is the batch form of an event-time timer that
each record pushes back; ``tallyflow.streaming`` holds the stream form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.ordering import COUNT, NEXT, OrderRanges, keyed_scan, with_order_buckets


def inactivity_alerts(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    time_col: str,
    timeout_ms: int = 60000,
    bucket_value: Column | None = None,
    splits: OrderRanges | None = None,
) -> DataFrame:
    """``(key, count, fired_at_ms)`` for every silent gap; see the module notes.

    ``bucket_value`` is a numeric column that rises with ``order`` (the first
    order column by default); ``splits`` reuses bucket boundaries computed on a
    cheaper input.
    """
    value = bucket_value if bucket_value is not None else F.col(order[0])
    staged = with_order_buckets(rows, value, splits=splits)
    scanned = keyed_scan(
        staged,
        keys=[key],
        order=list(order),
        specs={"count": (COUNT, None), "_next_time": (NEXT, F.col(time_col))},
    )
    t = F.col(time_col)
    fired = F.try_add(t, F.lit(timeout_ms).cast("bigint"))
    silent = F.col("_next_time").isNull() | (F.col("_next_time") > fired)
    return scanned.where(silent).select(F.col(key).alias("name"), "count", fired.alias("fired_at_ms"))

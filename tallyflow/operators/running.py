"""Running per-key aggregates over ordered readings, one output row per input row.

All of them are associative folds, computed with ``keyed_scan`` so that a hot
key is split into parallel chunks.  The recurrence fold is not associative as
written (each step multiplies the carried timestamp), but it has a closed
form in the row number and the key's first timestamp.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.ordering import (
    COUNT,
    FIRST,
    MAX,
    MAX_BEFORE,
    SUM,
    OrderRanges,
    keyed_scan,
    with_order_buckets,
)


def running_max_by(
    readings: DataFrame, key: str = "name", order: str = "line_id", splits: OrderRanges | None = None
) -> DataFrame:
    """Each row with the time and value of its key's highest reading so far.

    The earliest reading wins ties: the fold keeps the greatest
    ``(value, -order)`` pair.
    """
    rows = with_order_buckets(readings, F.col(order), splits=splits)
    best = F.struct(F.col("value"), (-F.col(order)).alias("_neg_order"), F.col("time"))
    s = keyed_scan(rows, [key], [order], {"_best": (MAX, best)})
    return s.select(order, key, F.col("_best.time").alias("time"), F.col("_best.value").alias("value"))


def running_max_latest(
    readings: DataFrame, key: str = "name", order: str = "line_id", splits: OrderRanges | None = None
) -> DataFrame:
    """Each row's own time with the highest value its key has shown so far."""
    rows = with_order_buckets(readings, F.col(order), splits=splits)
    s = keyed_scan(rows, [key], [order], {"_max": (MAX, F.col("value"))})
    return s.select(order, key, "time", F.col("_max").alias("value"))


def running_sum_first(
    readings: DataFrame,
    key: str = "id",
    order: str = "line_id",
    value: str = "temperature",
    first: str = "timestamp",
    splits: OrderRanges | None = None,
) -> DataFrame:
    """Running sum of ``value``; ``first`` is taken from the key's first row."""
    rows = with_order_buckets(readings, F.col(order), splits=splits)
    s = keyed_scan(
        rows, [key], [order], {"_sum": (SUM, F.col(value)), "_first": (FIRST, F.col(first))}
    )
    return s.select(order, key, F.col("_first").alias(first), F.col("_sum").alias(value))


def _wrap64(v: int) -> int:
    v &= (1 << 64) - 1
    return v - (1 << 64) if v >= 1 << 63 else v


def wrapped_power_product(first: Column, steps: Column, factor: int = 100) -> Column:
    """``first * factor ** steps`` reduced to signed 64-bit two's complement.

    ``factor ** k`` is wrapped to 64 bits for every ``k`` below 64 (a table
    built from the rule); the product of two signed 64-bit numbers fits in
    DECIMAL(38,0), where it is wrapped again.  For ``factor = 100`` every power
    from 32 on wraps to 0, because 2**64 divides 100**32.
    """
    powers = [_wrap64(factor**k) for k in range(64)]
    table = F.array(*[F.lit(p).cast("bigint") for p in powers])
    power = F.element_at(table, (F.least(steps, F.lit(63)) + 1).cast("int"))
    two_63 = F.lit(Decimal(2**63)).cast("decimal(38,0)")
    two_64 = F.lit(Decimal(2**64)).cast("decimal(38,0)")
    product = first.cast("decimal(38,0)") * power.cast("decimal(38,0)")
    wrapped = (F.pmod(product + two_63, two_64) - two_63).cast("bigint")
    return F.when(steps <= 0, first).otherwise(wrapped)


def temperature_recurrence(
    readings: DataFrame, key: str = "id", order: str = "line_id", splits: OrderRanges | None = None
) -> DataFrame:
    """Fold ``(x, y) -> (y.id, x.timestamp * 100, y.temperature + 1)`` per key, every step.

    Row ``n`` of a key has timestamp ``t1 * 100 ** (n - 1)`` (wrapped to 64 bits)
    and temperature ``own + 1``; the key's first row passes through unchanged.
    """
    rows = with_order_buckets(readings, F.col(order), splits=splits)
    s = keyed_scan(
        rows, [key], [order], {"_n": (COUNT, None), "_t1": (FIRST, F.col("timestamp"))}
    )
    n = F.col("_n")
    return s.select(
        order,
        key,
        wrapped_power_product(F.col("_t1"), n - 1).alias("timestamp"),
        F.when(n == 1, F.col("temperature")).otherwise(F.col("temperature") + 1).alias("temperature"),
    )


def disorder_report(
    readings: DataFrame, key: str = "name", order: str = "line_id", splits: OrderRanges | None = None
) -> DataFrame:
    """Per key: readings, readings whose time is below an earlier one, and the largest step back."""
    rows = with_order_buckets(readings, F.col(order), splits=splits)
    s = keyed_scan(rows, [key], [order], {"_before": (MAX_BEFORE, F.col("time"))})
    behind = F.col("time") < F.col("_before")
    return s.groupBy(key).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(behind, 1)).alias("out_of_order"),
        F.max(F.when(behind, F.try_subtract(F.col("_before"), F.col("time")))).alias("max_disorder_ms"),
    )


def running_count(
    rows: DataFrame, key: str, order: list[str], bucket_order: str, splits: OrderRanges | None = None
) -> DataFrame:
    """``count``: occurrences of the row's key so far along ``order``."""
    staged = with_order_buckets(rows, F.col(bucket_order), splits=splits)
    return keyed_scan(staged, [key], order, {"count": (COUNT, None)}).drop("_bucket")

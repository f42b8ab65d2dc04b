"""Order-dependent per-key scans that stay parallel when one key is hot.

A running aggregate ("for each row, the key's total so far") is naturally a
window ``partitionBy(key).orderBy(seq)``.  That puts every row of a key in one
task, and in keyed event data one key can hold a third of all rows.  The
scans here split the order column into contiguous ranges ("buckets") of about
equal row counts, so a hot key is cut into many chunks that run in parallel:

1. inside each (key, bucket) chunk, an ordinary window gives the running value;
2. one row per chunk holds the chunk's total, and a window over the chunk rows
   of a key (at most one per bucket) gives the total of all earlier chunks;
3. a join on (key, bucket) -- the partitioning the chunk window already has --
   combines the two.

The chunk totals come from a second, narrow pass over the input that
aggregates map-side, so only one row per key, bucket and task is shuffled.

This works for every associative fold: counts, sums, maxima, "first" and
"next" values.  The ranges come from counts of rows per cell of the order
column, at most a few hundred at a time, so neither the driver nor a task
receives anything that grows with the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
_KEY = "_scan_key"
_ORDER_VALUE = "_order_value"
_CELL = "_cell"

# Cells of the order column that are counted at a time.
CELLS = 256
# Rows of a range in a large input: a sort of this size fits in a task's memory.
RANGE_ROWS = 4_000_000


class OrderRanges(NamedTuple):
    """A map from order values to range numbers: a straight line within each cell.

    ``start`` holds the smallest value of each cell, ``number`` the range reached there
    (and, last, at the end), ``slope`` the ranges per unit of the order value.
    """

    start: list[float]
    number: list[float]
    slope: list[float]


def ranges_of_cells(cells: Sequence[Row], n_ranges: int) -> OrderRanges:
    """``n_ranges`` ranges of about equal row counts over ``cells`` (``low``, ``high``, ``n``), in order."""
    total, below, number, slope = sum(c.n for c in cells), 0, [0.0], []
    for c in cells:
        below += c.n
        number.append(below * n_ranges / total)
        slope.append((number[-1] - number[-2]) / (c.high - c.low) if c.high > c.low else 0.0)
    return OrderRanges([c.low for c in cells], number, slope)


def crowded(cell: Row, total: int) -> bool:
    """Whether a cell of several values holds over four times its share of ``total`` rows."""
    return cell.low < cell.high and cell.n * CELLS > 4 * total


def finer_cells(cells: Sequence[Row], total: int) -> OrderRanges:
    """Each crowded cell cut into as many equal parts as it has shares of rows; the others as they are.

    The lowest and highest value of a crowded cell fall in different parts, so cutting ends.
    """
    number, slope = [0.0], []
    for c in cells:
        parts = -(-c.n * CELLS // total) if crowded(c, total) else 1
        number.append(number[-1] + parts)
        slope.append((parts - 0.5) / (c.high - c.low) if parts > 1 else 0.0)
    return OrderRanges([c.low for c in cells], number, slope)


def order_ranges(df: DataFrame, order_value: Column, n_ranges: int | None = None) -> OrderRanges:
    """Ranges of ``order_value`` (whole numbers) that hold about equal numbers of rows.

    Rows are counted per cell, and again in finer cells for as long as one cell holds many
    times its share, so outliers and bursts do not unbalance the ranges.  By default there
    are two ranges for each shuffle partition, and one more for every ``RANGE_ROWS`` rows.
    Pass a cheap projection (for example the raw table) as ``df``: only the order column
    counts, not the work that follows.
    """
    values = df.select(order_value.cast("double").alias("value")).where("value IS NOT NULL")
    extent = [F.min("value").alias("low"), F.max("value").alias("high"), F.count("*").alias("n")]
    cells = values.agg(*extent).collect()
    total = cells[0].n
    if not total:
        return OrderRanges([], [0.0], [])

    while any(crowded(c, total) for c in cells):
        counted = bucketize(values, F.col("value"), finer_cells(cells, total)).groupBy(BUCKET).agg(*extent)
        cells = sorted(counted.collect(), key=lambda c: c.low)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges_of_cells(cells, n_ranges or 2 * partitions + total // RANGE_ROWS)


def bucketize(df: DataFrame, order_value: Column, ranges: OrderRanges) -> DataFrame:
    """Add ``_bucket``: the number of the order range each row falls in, -1 without an order value."""
    start, number, slope = ranges
    if not start:
        return df.withColumn(BUCKET, F.lit(0).cast("long"))

    def listed(values: list[float]) -> Column:
        return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")

    staged = df.withColumn(_ORDER_VALUE, order_value.cast("double"))
    if len(start) > 1:
        edges = [float("-inf"), *start[1:], float("inf")]
        staged = Bucketizer(splits=edges, inputCol=_ORDER_VALUE, outputCol=_CELL, handleInvalid="keep").transform(staged)
    else:
        staged = staged.withColumn(_CELL, F.when(F.col(_ORDER_VALUE).isNotNull(), 0).otherwise(1))
    cell, value = F.col(_CELL).cast("int"), F.col(_ORDER_VALUE)
    along = F.greatest(value - F.get(listed(start), cell), F.lit(0.0)) * F.get(listed(slope), cell)
    # Rounding must not carry a value past the start of the next cell.
    reached = F.least(F.get(listed(number), cell) + along, F.get(listed(number), cell + 1))
    bucket = F.when(cell < len(start), F.floor(reached)).otherwise(F.lit(-1))
    return staged.withColumn(BUCKET, bucket.cast("long")).drop(_ORDER_VALUE, _CELL)


def with_order_buckets(
    df: DataFrame,
    order_value: Column,
    n_buckets: int | None = None,
    splits: OrderRanges | None = None,
) -> DataFrame:
    """``bucketize`` with ``splits``, or with ranges taken from ``df`` itself.

    Pass ``splits`` computed on a cheaper input (the raw table's order column,
    say) to avoid a pass over ``df``'s own lineage.
    """
    return bucketize(df, order_value, splits or order_ranges(df, order_value, n_buckets))


# Scan kinds: how a value is folded inside a chunk, summarised per chunk, and
# combined with the summaries of earlier chunks.
COUNT = "count"  # rows so far, this row included
SUM = "sum"  # sum so far, this row included
MAX = "max"  # maximum so far, this row included (works on structs too)
MAX_BEFORE = "max_before"  # maximum over earlier rows only; null for the first
FIRST = "first"  # the key's first value
NEXT = "next"  # the next row's value within the key; null for the last
PREVIOUS = "previous"  # the value of the row before it; null for the first


def keyed_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    specs: dict[str, tuple[str, Column | None]],
) -> DataFrame:
    """Add one column per spec: a running fold of a value along ``order`` within ``keys``.

    ``rows`` must carry ``_bucket`` (see ``with_order_buckets``) whose ranges
    follow ``order``.  ``specs`` maps an output column to ``(kind, value)``.
    Null keys form their own group.  Null values count in no sum or maximum, and are
    kept as first and next values.
    """
    staged = rows.withColumn(_KEY, F.struct(*keys)) if keys else rows
    key = [_KEY] if keys else []
    order_cols = [F.col(c) for c in order]
    order_struct = F.struct(*order_cols)

    w_chunk = Window.partitionBy(*key, BUCKET).orderBy(*order_cols)
    upto = w_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w_chunk.rowsBetween(Window.unboundedPreceding, -1)

    in_cols: list[Column] = []
    chunk_aggs: list[Column] = []
    for name, (kind, value) in specs.items():
        inner, summary = f"_in_{name}", f"_c_{name}"
        if kind == COUNT:
            in_cols.append(F.count(F.lit(1)).over(upto).alias(inner))
            chunk_aggs.append(F.count(F.lit(1)).alias(summary))
        elif kind == SUM:
            in_cols.append(F.sum(value).over(upto).alias(inner))
            chunk_aggs.append(F.sum(value).alias(summary))
        elif kind == MAX:
            in_cols.append(F.max(value).over(upto).alias(inner))
            chunk_aggs.append(F.max(value).alias(summary))
        elif kind == MAX_BEFORE:
            in_cols.append(F.max(value).over(before).alias(inner))
            chunk_aggs.append(F.max(value).alias(summary))
        elif kind == FIRST:
            chunk_aggs.append(F.min_by(value, order_struct).alias(summary))
        elif kind == NEXT:
            # In a struct, a null value differs from the end of the chunk.
            held = F.struct(value.alias("value"))
            in_cols.append(F.lead(held).over(w_chunk).alias(inner))
            chunk_aggs.append(F.min_by(held, order_struct).alias(summary))
        elif kind == PREVIOUS:
            held = F.struct(value.alias("value"))
            in_cols.append(F.lag(held).over(w_chunk).alias(inner))
            chunk_aggs.append(F.max_by(held, order_struct).alias(summary))
        else:
            raise ValueError(f"unknown scan kind {kind!r}")

    # The chunk totals are a partial aggregate over a narrow projection of the
    # same input (key, order and folded values only).
    windowed = staged.select("*", *in_cols)
    chunks = staged.groupBy(*key, BUCKET).agg(*chunk_aggs)
    w_keys = Window.partitionBy(*key).orderBy(BUCKET)
    earlier = w_keys.rowsBetween(Window.unboundedPreceding, -1)
    prefix_cols: list[Column] = []
    for name, (kind, _) in specs.items():
        summary, prefix = f"_c_{name}", f"_p_{name}"
        if kind in (COUNT, SUM):
            prefix_cols.append(F.sum(summary).over(earlier).alias(prefix))
        elif kind in (MAX, MAX_BEFORE):
            prefix_cols.append(F.max(summary).over(earlier).alias(prefix))
        elif kind == FIRST:
            prefix_cols.append(
                F.first(summary).over(w_keys.rowsBetween(Window.unboundedPreceding, 0)).alias(prefix)
            )
        elif kind == NEXT:
            prefix_cols.append(F.lead(summary).over(w_keys).alias(prefix))
        elif kind == PREVIOUS:
            prefix_cols.append(F.lag(summary).over(w_keys).alias(prefix))
    prefixes = chunks.select(*key, BUCKET, *prefix_cols)

    scanned = windowed.join(prefixes, [*key, BUCKET], "inner")
    out_cols: list[Column] = []
    for name, (kind, _) in specs.items():
        inner, prefix = F.col(f"_in_{name}"), F.col(f"_p_{name}")
        if kind == COUNT:
            out = F.coalesce(prefix, F.lit(0)) + inner
        elif kind == SUM:
            out = F.coalesce(prefix + inner, prefix, inner)
        elif kind in (MAX, MAX_BEFORE):
            out = F.greatest(prefix, inner)
        elif kind == FIRST:
            out = prefix
        else:
            out = F.coalesce(inner, prefix)["value"]
        out_cols.append(out.alias(name))
    helper = {_KEY, *[f"_in_{n}" for n in specs], *[f"_p_{n}" for n in specs]}
    keep = [c for c in scanned.columns if c not in helper]
    return scanned.select(*keep, *out_cols)

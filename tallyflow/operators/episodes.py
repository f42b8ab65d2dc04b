"""Rows of a key grouped by what lies between them: sessions, episodes and changes.

Each would be a window over all rows of a key.  These forms spread a hot key over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.operators.ordering import PREVIOUS, SUM, OrderRanges, keyed_scan, with_order_buckets


def sessions(rows: DataFrame, key: str, time: str, gap: int) -> DataFrame:
    """``key``, ``start``, ``end`` and ``rows`` of each run of rows whose times lie at most ``gap`` apart.

    Rows of one stretch of ``gap`` units always share a session, so they are combined first;
    what remains of a key grows with the time that it spans, not with its rows.
    """
    stretch = F.floor((F.col(time) - F.pmod(F.col(time), F.lit(gap))) / gap)
    parts = rows.groupBy(key, stretch.alias("stretch")).agg(F.min(time).alias("start"), F.max(time).alias("end"), F.count("*").alias("rows"))
    in_order = Window.partitionBy(key).orderBy("start")
    # Without a sum in 64 bits no later time can be far enough away.
    new = F.coalesce(F.col("start") > F.try_add(F.lag("end").over(in_order), F.lit(gap)), F.lag("end").over(in_order).isNull())
    numbered = parts.withColumn("new", new.cast("int")).withColumn("session", F.sum("new").over(in_order))
    return numbered.groupBy(key, "session").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("rows").alias("rows")).drop("session")


def most_open(spans: DataFrame, start: str, end: str, period: int) -> DataFrame:
    """For each ``period`` of time, how many spans were open in it, how many at once at most, and when first.

    A span is open at every unit of time from ``start`` to ``end``.  Spans are cut at the periods'
    borders and counted by the unit in which they open or close, so a period holds at most one
    row for each of its units, however many spans there are.
    """
    number = lambda t: F.floor((t - F.pmod(t, F.lit(period))) / period)
    cut = spans.select(start, end, F.explode(F.sequence(number(F.col(start)), number(F.col(end)))).alias("period"))
    opened = F.greatest(F.col(start), F.col("period") * period)
    closed = F.col(end) + 1
    steps = F.array(
        F.struct(opened.alias("at"), F.lit(1).alias("step")),
        F.struct(F.when(closed < (F.col("period") + 1) * period, closed).alias("at"), F.lit(-1).alias("step")),
    )
    changes = (
        cut.select("period", F.inline(steps))
        .where("at IS NOT NULL")
        .groupBy("period", "at")
        .agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("spans"))
    )
    running = changes.withColumn("open", F.sum("step").over(Window.partitionBy("period").orderBy("at")))
    best = F.max(F.struct("open", (-F.col("at")).alias("before")))
    return running.groupBy("period").agg(F.sum("spans").alias("spans"), best.alias("best")).select(
        "period", "spans", F.col("best.open").alias("most"), (-F.col("best.before")).alias("at")
    )


def episodes(rows: DataFrame, key: str, order: Sequence[str], inside: Column, value: str, splits: OrderRanges | None = None) -> DataFrame:
    """Each unbroken run of a key's rows for which ``inside`` holds, along ``order``.

    Returns the key, ``first`` and ``after`` (the order columns of the run's first row and of the
    key's next row, null if none), ``rows`` and the greatest ``value``.  The first order column is a
    number.  The rows outside up to a row tell the runs apart; the one that ends a run joins it.
    """
    flagged = rows.select(key, *order, value, (~inside).cast("long").alias("outside"))
    scanned = keyed_scan(with_order_buckets(flagged, F.col(order[0]), splits=splits), [key], order, {"ended": (SUM, F.col("outside"))})
    place, within = F.struct(*order), F.col("outside") == 0
    runs = scanned.groupBy(key, (F.col("ended") - F.col("outside")).alias("run")).agg(
        F.min(F.when(within, place)).alias("first"),
        F.max(F.when(~within, place)).alias("after"),
        F.count_if(within).alias("rows"),
        F.max(F.when(within, F.col(value))).alias("greatest"),
    )
    return runs.where("rows > 0").drop("run")


def changes(rows: DataFrame, current: DataFrame, key: str, order: str, value: str, splits: OrderRanges | None = None) -> DataFrame:
    """The rows that add their key to the keyed table ``current`` or change its ``value`` there.

    Returns ``order``, ``key``, ``change`` (insert or update), ``old`` and ``new``.  Each row sees the
    key's row before it, or ``current`` if it is the first.  Null equals only null.
    """
    scanned = keyed_scan(
        with_order_buckets(rows.select(order, key, value), F.col(order), splits=splits), [key], [order], {"before": (PREVIOUS, F.struct(value))}
    )
    known = current.select(key, F.struct(value).alias("stored"))
    found = scanned.join(known, key, "left").withColumn("old", F.coalesce("before", "stored"))
    changed = F.col("old").isNull() | ~F.col("old")[value].eqNullSafe(F.col(value))
    change = F.when(F.col("old").isNull(), "insert").otherwise("update")
    return found.where(changed).select(order, key, change.alias("change"), F.col("old")[value].alias("old"), F.col(value).alias("new"))

"""Per-key stream state kept as a table and folded with Spark joins, one batch at a time.

Each micro-batch is folded against the state table of the previous batch:
the batch's own rows are scanned per key with ``keyed_scan`` (parallel even
for a hot key), joined to the stored per-key summary, and the batch writes
its output and the next state table as version ``n`` (see
``tallyflow.sinks.versions``).  Nothing runs per key in Python, so the cost
grows with the rows of a batch, not with the number of keys, and a replayed
batch rewrites nothing.  These folds need the next row of a key to decide a
gap; live event-time timers are in ``tallyflow.streaming.jobs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.ordering import COUNT, FIRST, MAX, NEXT, keyed_scan, with_order_buckets
from tallyflow.sinks import versions

Fold = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]


def fold_batches(
    stream: DataFrame,
    fold: Fold,
    state_root: str,
    out_root: str,
    checkpoint: str,
    state_schema: str,
):
    """A writer that folds each micro-batch into ``state_root`` and appends to ``out_root``."""
    spark = stream.sparkSession

    def each(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            prior = versions.read_latest(spark, state_root, state_schema, below=epoch)
            out, state = fold(batch, prior)
            versions.write_version(out, out_root, epoch)
            versions.write_version(state, state_root, epoch)
        finally:
            batch.unpersist()

    return stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)


RUNNING_COUNT_STATE = "word STRING, total BIGINT"
RUNNING_COUNT_OUTPUT = "line_id BIGINT, pos INT, word STRING, count BIGINT"


def running_count_fold(tokens: DataFrame, prior: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per token occurrence its count so far: stored total plus its rank in the batch."""
    staged = with_order_buckets(tokens.select("line_id", "pos", "word"), F.col("line_id"))
    scanned = keyed_scan(staged, ["word"], ["line_id", "pos"], {"_n": (COUNT, None)})
    out = scanned.join(prior, "word", "left").select(
        "line_id", "pos", "word", (F.coalesce("total", F.lit(0)) + F.col("_n")).alias("count")
    )
    batch_totals = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("_n"))
    state = prior.join(batch_totals, "word", "full").select(
        "word", (F.coalesce("total", F.lit(0)) + F.coalesce("_n", F.lit(0))).alias("total")
    )
    return out, state


COUNT_WINDOW_OUTPUT = "word STRING, window_no BIGINT, count BIGINT"


def count_window_fold(size: int = 10) -> Fold:
    """Per token, a row of ``size`` for every group of ``size`` occurrences completed in the batch."""

    def fold(tokens: DataFrame, prior: DataFrame) -> tuple[DataFrame, DataFrame]:
        batch_totals = tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("_n"))
        joined = batch_totals.join(prior, "word", "left").select(
            "word", F.coalesce("total", F.lit(0)).alias("_before"), "_n"
        )
        first = F.floor(F.col("_before") / size) + 1
        last = F.floor((F.col("_before") + F.col("_n")) / size)
        out = joined.where(last >= first).select(
            "word",
            F.explode(F.sequence(first.cast("bigint"), last.cast("bigint"))).alias("window_no"),
            F.lit(size).cast("bigint").alias("count"),
        )
        state = prior.join(batch_totals, "word", "full").select(
            "word", (F.coalesce("total", F.lit(0)) + F.coalesce("_n", F.lit(0))).alias("total")
        )
        return out, state

    return fold


INACTIVITY_STATE = "_k STRUCT<name: STRING>, count BIGINT, last_time BIGINT"
INACTIVITY_OUTPUT = "name STRING, count BIGINT, fired_at_ms BIGINT"


def _deadline(time: str, timeout_ms: int) -> Column:
    """The time plus the timeout; null where 64 bits cannot hold it, which no later time can pass."""
    return F.try_add(F.col(time), F.lit(timeout_ms).cast("bigint"))


def inactivity_fold(
    timeout_ms: int = 60000,
    order: tuple[str, ...] = ("line_id",),
    time_col: str = "time",
    bucket_value: Column | None = None,
) -> Fold:
    """Lifetime counts after each silent gap; the last row of each key waits in the state table.

    Rows carry ``name``, ``time_col`` (epoch ms) and the ``order`` columns;
    ``bucket_value`` is a number rising with the order (the first order column
    by default).  A gap is decided by the key's next row: inside the batch, or
    between the stored last row and the batch's first row for the key.
    """
    order = list(order)

    def deadline(time: str) -> Column:
        return _deadline(time, timeout_ms)

    def fold(rows: DataFrame, prior: DataFrame) -> tuple[DataFrame, DataFrame]:
        timed = rows.select(*order, "name", F.col(time_col).alias("time")).withColumn("_k", F.struct("name"))
        value = bucket_value if bucket_value is not None else F.col(order[0])
        staged = with_order_buckets(timed, value)
        scanned = keyed_scan(
            staged,
            ["name"],
            order,
            {"_c": (COUNT, None), "_next": (NEXT, F.col("time")), "_first": (FIRST, F.col("time"))},
        )
        with_prior = scanned.join(prior.withColumnRenamed("count", "_count0"), "_k", "left")
        count0 = F.coalesce("_count0", F.lit(0))
        inside = with_prior.where(
            F.col("_next").isNotNull() & (F.col("_next") > deadline("time"))
        ).select("name", (count0 + F.col("_c")).alias("count"), deadline("time").alias("fired_at_ms"))
        firsts = with_prior.where(F.col("_c") == 1)
        across = firsts.where(
            F.col("last_time").isNotNull() & (F.col("_first") > deadline("last_time"))
        ).select("name", F.col("_count0").alias("count"), deadline("last_time").alias("fired_at_ms"))
        batch_state = timed.groupBy("_k").agg(
            F.count(F.lit(1)).alias("_n"), F.max_by("time", F.struct(*order)).alias("_last")
        )
        state = prior.join(batch_state, "_k", "full").select(
            "_k",
            (F.coalesce("count", F.lit(0)) + F.coalesce("_n", F.lit(0))).alias("count"),
            F.coalesce("_last", "last_time").alias("last_time"),
        )
        return inside.unionByName(across), state

    return fold


def flush_inactivity(spark: SparkSession, state_root: str, timeout_ms: int = 60000) -> DataFrame:
    """At the end of the input, every key's last row fires."""
    state = versions.read_latest(spark, state_root, INACTIVITY_STATE)
    return state.select(
        F.col("_k.name").alias("name"), "count", _deadline("last_time", timeout_ms).alias("fired_at_ms")
    )


MAX_BY_STATE = "_k STRUCT<name: STRING>, best STRUCT<value: BIGINT, neg_order: BIGINT, time: BIGINT>"
MAX_BY_OUTPUT = "line_id BIGINT, name STRING, time BIGINT, value BIGINT"


def running_max_by_fold(readings: DataFrame, prior: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per reading, its probe's best reading so far (greatest value, earliest on ties)."""
    rows = readings.select("line_id", "name", "time", "value").withColumn("_k", F.struct("name"))
    best = F.struct(F.col("value"), (-F.col("line_id")).alias("neg_order"), F.col("time"))
    staged = with_order_buckets(rows, F.col("line_id"))
    scanned = keyed_scan(staged, ["name"], ["line_id"], {"_best": (MAX, best)})
    joined = scanned.join(prior.withColumnRenamed("best", "_prior"), "_k", "left")
    overall = F.greatest("_prior", "_best")
    out = joined.select("line_id", "name", overall["time"].alias("time"), overall["value"].alias("value"))
    batch_best = rows.groupBy("_k").agg(F.max(best).alias("_b"))
    state = prior.join(batch_best, "_k", "full").select("_k", F.greatest("best", "_b").alias("best"))
    return out, state

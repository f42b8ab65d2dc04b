"""Splitting, merging and redistributing streams of readings."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

HIGH = "high"
LOW = "low"


def tag_high_low(readings: DataFrame, threshold: float = 30.0, value: str = "temperature") -> DataFrame:
    """Add ``tag``: ``high`` above ``threshold``, else ``low`` (the threshold and NaN are low)."""
    v = F.col(value)
    high = (v > threshold) & ~F.isnan(v)
    return readings.withColumn("tag", F.when(high, F.lit(HIGH)).otherwise(F.lit(LOW)))


def select_tags(tagged: DataFrame, *tags: str) -> DataFrame:
    """The rows of the named tags, the way a consumer selects split outputs."""
    return tagged.where(F.col("tag").isin(list(tags)))


def with_status(tagged: DataFrame, value: str = "temperature") -> DataFrame:
    """Tagged readings as ``merge_warnings`` merges them, in one pass over rows of the same source."""
    high = F.col("tag") == HIGH
    columns = [F.when(high, F.col(value)).alias(c) if c == value else F.col(c) for c in tagged.columns if c != "tag"]
    return tagged.select(*columns, F.when(high, F.lit("warning")).otherwise(F.lit("healthy")).alias("status"))


def merge_warnings(high: DataFrame, low: DataFrame, value: str = "temperature") -> DataFrame:
    """Two differently shaped streams as one: warnings keep the value, healthy rows do not."""
    warnings = high.drop("tag").withColumn("status", F.lit("warning"))
    healthy = low.drop("tag", value).withColumn("status", F.lit("healthy"))
    return warnings.unionByName(healthy, allowMissingColumns=True)


def union_all(*frames: DataFrame) -> DataFrame:
    """Union by column name, duplicates kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def with_partition_id(df: DataFrame) -> DataFrame:
    """Add ``partition_id``: the index of the task that holds each row."""
    return df.withColumn("partition_id", F.spark_partition_id())


def partition_by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """All rows of a key in one of ``n`` partitions (hash of the key)."""
    return with_partition_id(df.repartition(n, *keys))


def partition_evenly(df: DataFrame, n: int) -> DataFrame:
    """Rows dealt round-robin over ``n`` partitions, regardless of key."""
    return with_partition_id(df.repartition(n))


def partition_single(df: DataFrame) -> DataFrame:
    """Every row in partition 0.  Meant for small results, such as a final report."""
    return with_partition_id(df.repartition(1))


def tag_partitions(
    df: DataFrame,
    setup: Callable[[int], object] | None = None,
    cleanup: Callable[[object], None] | None = None,
) -> DataFrame:
    """Add ``partition_id`` with per-task hooks around the rows.

    ``setup(partition_id)`` runs in each task before its first row and its
    result is handed to ``cleanup`` after the last row, also when the task
    fails: the place to open and close a connection or a file.
    """
    schema = StructType([*df.schema.fields, StructField("partition_id", IntegerType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        resource = setup(pid) if setup else None
        try:
            for batch in batches:
                yield batch.assign(partition_id=pid)
        finally:
            if cleanup:
                cleanup(resource)

    return df.mapInPandas(run, schema)

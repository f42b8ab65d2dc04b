"""Versioned folder tables: one immutable version per micro-batch.

A stream job that keeps its state (or its output) as a table writes version
``n`` while processing micro-batch ``n``.  A version is written once: a
replayed batch finds it complete (``_SUCCESS`` present) and skips it, and
every attempt writes a fresh folder, so a failed attempt never leaves a
partial version behind.  Readers take the newest complete version below a
batch, or every version of an output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyflow.sinks.paths import matching_paths


def _complete(spark: SparkSession, root: str, number: str) -> dict[int, str]:
    found: dict[int, str] = {}
    for marker in matching_paths(spark, f"{root}/v={number}-*/_SUCCESS"):
        folder = marker.rsplit("/", 1)[0]
        found.setdefault(int(folder.rsplit("/v=", 1)[1].split("-")[0]), folder)
    return found


def complete_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Version number to folder, for versions whose write finished."""
    return _complete(spark, root, "*")


def write_version(df: DataFrame, root: str, version: int) -> bool:
    """Write ``df`` as version ``version`` unless it is already complete; True if written."""
    if _complete(df.sparkSession, root, f"{version:012d}"):
        return False
    df.write.parquet(f"{root}/v={version:012d}-{uuid.uuid4().hex[:8]}")
    return True


def read_latest(spark: SparkSession, root: str, schema: StructType | str, below: int | None = None) -> DataFrame:
    """The newest complete version (below ``below`` when given), or an empty table."""
    found = complete_versions(spark, root)
    eligible = [v for v in found if below is None or v < below]
    if not eligible:
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(found[max(eligible)])


def read_all(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """Every complete version of an output table, one folder per version."""
    found = complete_versions(spark, root)
    if not found:
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*found.values())

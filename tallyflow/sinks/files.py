"""Folder tables: append-only parquet folders for results and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the parquet folder table at ``path``."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)

"""Parquet tables by name, in batch or as a replayable file stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Column layout of each input table; streams need the schema up front.
SCHEMAS = {
    "message_log": (
        "topic_partition INT, kafka_offset BIGINT, record_key STRING, "
        "payload STRING, broker_time TIMESTAMP"
    ),
    "reading_lines": "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING",
    "temp_lines": "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING",
    "text_lines": "line_id BIGINT, received_at TIMESTAMP, line STRING",
    "temp_current": "sensor STRING, temp DOUBLE",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread: bool = False,
    spread_by: tuple[str, ...] = (),
) -> DataFrame:
    """Read table ``name`` from ``data_dir``; column pruning and filters reach the scan.

    With ``spread``, a scan that arrives in fewer splits than the session has
    task slots (a table written as one large row group, say) is spread over
    the slots before the CPU-heavy parsing that follows: hashed by
    ``spread_by`` when given (so a later grouping on those columns needs no
    shuffle of its own), else dealt round-robin.  A table stored in many
    splits is left as it is, so large inputs pay no extra shuffle.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if spread:
        slots = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < slots:
            df = df.repartition(slots, *spread_by) if spread_by else df.repartition(slots)
    return df


def _stream_glob(path: str) -> str:
    """A file stream needs a folder or a glob; turn a single file into a one-file glob."""
    if os.path.isfile(path.removeprefix("file:")):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Replay table ``name`` as a file stream with its fixed schema.

    New files landing in a table folder become new micro-batches; a finished
    table is read once.  The stream offsets live in the query's checkpoint.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_glob(table_path(data_dir, name)))

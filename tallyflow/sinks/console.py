"""Console output for streams: every row is printed by the task that holds it, optionally labelled.

Nothing passes through the driver and no row is left out, so the lines appear on the
standard output of the executors (in local mode, of the session itself).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def labelled(df: DataFrame, label: str | None) -> DataFrame:
    """Prefix rows with a ``label`` column, the way a printed stream names its source."""
    return df if label is None else df.select(F.lit(label).alias("label"), *df.columns)


def print_row(row: Row) -> None:
    print(*row, sep="\t", flush=True)


def console_writer(
    stream: DataFrame,
    checkpoint: str,
    label: str | None = None,
    output_mode: str = "append",
    trigger_interval: str | None = None,
    show=print_row,
):
    """A writer that calls ``show`` on every row of each micro-batch, in the row's own task."""
    writer = labelled(stream, label).writeStream.foreach(show).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    return writer

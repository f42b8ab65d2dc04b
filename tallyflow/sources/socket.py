"""Lines typed into a text socket, with their arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def socket_lines(raw: DataFrame) -> DataFrame:
    """Socket source rows (``value``, ``timestamp``) as ``(line, received_at)``."""
    return raw.select(F.col("value").alias("line"), F.col("timestamp").alias("received_at"))


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A stream of ``(line, received_at)`` from ``host:port``.

    The socket source cannot replay after a failure; production jobs feed the
    same transforms from a topic or a folder of files instead.
    """
    raw = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .option("numPartitions", 1)  # keeps lines in the order of arrival
        .load()
    )
    return socket_lines(raw)

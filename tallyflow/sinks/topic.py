"""Writing string messages to a topic (Kafka), in batch or from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def topic_messages(df: DataFrame, value_col: str = "value", key_col: str | None = None) -> DataFrame:
    """The ``value`` (and optional ``key``) columns a Kafka writer sends; no key means keyless."""
    cols = [F.col(value_col).cast("string").alias("value")]
    if key_col:
        cols.append(F.col(key_col).cast("string").alias("key"))
    return df.select(*cols)


def write_topic(
    df: DataFrame, brokers: str, topic: str, value_col: str = "value", key_col: str | None = None
) -> None:
    """Send every row as one message; a rerun sends the rows again (at least once)."""
    (
        topic_messages(df, value_col, key_col)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .save()
    )


def stream_to_topic(
    stream: DataFrame,
    brokers: str,
    topic: str,
    checkpoint: str,
    value_col: str = "value",
    key_col: str | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Continuously send a stream's rows as messages, restartable from ``checkpoint``."""
    writer = (
        topic_messages(stream, value_col, key_col)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    if trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    return writer.start()

"""Message topics (Kafka) as tables of topic records.

A topic record is ``(topic_partition, kafka_offset, record_key, payload,
broker_time)``: the same layout as a landed ``message_log`` table, so every
job runs unchanged on a live topic, on a landed table, or on a table replayed
as a stream.  Reading Kafka needs the ``spark-sql-kafka`` package on the
cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_COLUMNS = ["topic_partition", "kafka_offset", "record_key", "payload", "broker_time"]


def kafka_records(raw: DataFrame) -> DataFrame:
    """Kafka source rows (``key``, ``value``, ``partition``, ``offset``, ``timestamp``) as topic records."""
    return raw.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("broker_time"),
    )


def kafka_options(
    brokers: str,
    topic: str,
    starting_offsets: str = "earliest",
    group: str | None = None,
) -> dict[str, str]:
    """Options of a Kafka read: brokers, one topic, where to start, and an optional consumer group."""
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if group:
        opts["kafka.group.id"] = group
    return opts


def read_topic(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting_offsets: str = "earliest",
    group: str | None = None,
    stream: bool = True,
) -> DataFrame:
    """Topic records from Kafka, as a stream (offsets kept in the checkpoint) or a batch.

    The stream form resumes from its checkpoint after a stop; ``starting_offsets``
    only applies to the first start.
    """
    reader = spark.readStream if stream else spark.read
    opts = kafka_options(brokers, topic, starting_offsets, group)
    if not stream:
        opts.pop("failOnDataLoss")
    return kafka_records(reader.format("kafka").options(**opts).load())

"""Stream jobs replayed over the input tables.

Each function replays a table as a file stream through the same streaming
job a live source would feed, drives it to the end of the input with an
available-now trigger, and returns the job's final output.  Checkpoints and
outputs go to a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import messages as msg
from tallyflow.operators import user
from tallyflow.plans.readings import GOOD_READINGS_SQL
from tallyflow.session import new_run_dir, rocksdb_state
from tallyflow.sources.tables import load_table, table_stream
from tallyflow.streaming import jobs
from tallyflow.sinks import versions
from tallyflow.streaming import delivery, folds
from tallyflow.streaming.jobs import run_to_end


def topic_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the message topic as a folder table, each record once."""
    run = new_run_dir(spark, "topic_landing")
    records = table_stream(spark, data_dir, "message_log")

    def each(batch: DataFrame, epoch: int) -> None:
        jobs.land_batch(spark, batch, f"{run}/table")

    run_to_end(records.writeStream.foreachBatch(each).option("checkpointLocation", f"{run}/checkpoint"))
    landed = spark.read.parquet(f"{run}/table")
    return landed.select("topic_partition", "kafka_offset", "record_key", "payload", "broker_time")


def topic_console_print(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the console job prints of the message topic, kept in a table instead: every record once, payload as stored."""
    run = new_run_dir(spark, "topic_console_print")
    records = table_stream(spark, data_dir, "message_log")

    def keep(new: DataFrame, epoch: int) -> None:
        versions.write_version(new.select("topic_partition", "kafka_offset", F.col("payload").alias("value")), f"{run}/printed", epoch)

    run_to_end(jobs.consume_topic(records, f"{run}/checkpoint", keep))
    return versions.read_all(spark, f"{run}/printed", "topic_partition INT, kafka_offset BIGINT, value STRING")


def reading_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading lines ingested as a stream into a folder table of good readings."""
    run = new_run_dir(spark, "reading_files_ingest")
    lines = table_stream(spark, data_dir, "reading_lines").select("file_name", "line_no", "line")
    good, bad = jobs.ingest_readings(lines, f"{run}/table", f"{run}/quarantine", f"{run}/checkpoint")
    run_to_end(good)
    run_to_end(bad)
    return spark.read.parquet(f"{run}/table").select("file_name", "line_no", "name", "time", "value")


def reading_inactivity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 60-second inactivity counts of reading lines, computed as a stream and flushed."""
    run = new_run_dir(spark, "reading_inactivity_stream")
    lines = table_stream(spark, data_dir, "reading_lines")
    return jobs.run_inactivity_to_end(lines, run)


def socket_running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-token counts over text lines arriving as a stream."""
    run = new_run_dir(spark, "socket_running_word_count")
    lines = table_stream(spark, data_dir, "text_lines").select("line_id", "line")
    run_to_end(jobs.running_word_counts(lines, run))
    return versions.read_all(spark, f"{run}/out", folds.RUNNING_COUNT_OUTPUT)


def temps_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed temperature table kept current by a stream of temperature lines."""
    run = new_run_dir(spark, "temps_upsert_stream")
    initial = load_table(spark, data_dir, "temp_current").select("sensor", "temp")
    lines = table_stream(spark, data_dir, "temp_lines")
    run_to_end(jobs.upsert_temperatures_stream(lines, f"{run}/table", f"{run}/checkpoint", initial))
    current = jobs.current_snapshot(spark, f"{run}/table")
    return current if current is not None else initial


def temp_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change that a stream of temperature lines makes to the keyed temperature table, with the old value."""
    run = new_run_dir(spark, "temp_change_log")
    initial = load_table(spark, data_dir, "temp_current").select("sensor", "temp")
    lines = table_stream(spark, data_dir, "temp_lines").select("line_id", "line")
    run_to_end(jobs.log_temperature_changes(lines, f"{run}/table", f"{run}/log", f"{run}/checkpoint", initial))
    return versions.read_all(spark, f"{run}/log", "line_id BIGINT, sensor STRING, change STRING, old_temp DOUBLE, new_temp DOUBLE")


def keyed_process_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """User logic with per-name state and event-time timers over the message stream.

    The example logic counts a name's messages and reports the count once the
    name has been silent for 60 seconds of event time.  Late messages count too, and
    a record that is read again does not count again.
    """
    run = new_run_dir(spark, "keyed_process_user")
    decoded = msg.decode_messages(table_stream(spark, data_dir, "message_log")).good
    timed = decoded.withColumn("event_ts", F.coalesce(msg.event_timestamp(F.col("time_long")), F.timestamp_millis(F.lit(0))))
    logic = user.CountWithTimeout("time_long", msg.ARRIVAL_ORDER, offset=tuple(msg.RECORD_KEY))
    out = user.keyed_process(timed.select(*msg.ARRIVAL_ORDER, "name", "time_long", "event_ts"), ["name"], "event_ts", logic, logic.output_schema)
    with rocksdb_state(spark):
        run_to_end(out.writeStream.format("parquet").option("path", f"{run}/out").option("checkpointLocation", f"{run}/checkpoint"))
    return spark.read.schema(logic.output_schema).parquet(f"{run}/out")


def readings_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the delivery of reading lines leaves in its table, its index and its topic, by line."""
    run = new_run_dir(spark, "readings_delivery_stream")
    lines = table_stream(spark, data_dir, "reading_lines")
    run_to_end(delivery.deliver_readings(lines, delivery.folders(run), f"{run}/quarantine", f"{run}/checkpoint"))
    rows = versions.read_all(spark, f"{run}/rows", "line_id BIGINT, name STRING, time BIGINT, value BIGINT")
    documents = versions.read_all(spark, f"{run}/documents", "line_id BIGINT, source STRING").withColumnRenamed("source", "document")
    messages = versions.read_all(spark, f"{run}/messages", "line_id BIGINT, value STRING").withColumnRenamed("value", "message")
    return rows.join(documents, "line_id").join(messages, "line_id")


# DuckDB statements of what the replays above return (test oracles).

TOPIC_LANDING_SQL = """
SELECT topic_partition, kafka_offset, record_key, payload, broker_time FROM message_log
QUALIFY row_number() OVER (PARTITION BY topic_partition, kafka_offset) = 1
"""

TOPIC_CONSOLE_PRINT_SQL = """
SELECT topic_partition, kafka_offset, payload AS value FROM message_log
QUALIFY row_number() OVER (PARTITION BY topic_partition, kafka_offset) = 1
"""

READINGS_DELIVERY_SQL = f"""
SELECT line_id, name, time, value,
       '{{"name":' || to_json(name) || ',"time":' || time || ',"value":' || value || '}}' AS document,
       'SensorReading{{name=''' || name || ''', time=' || time || ', value=' || value || '}}' AS message
FROM ({GOOD_READINGS_SQL})
"""

"""Restartable streaming jobs.

Every job takes a streaming DataFrame (a topic, a socket, or a folder of
files), writes through a sink that is exactly-once or idempotent, and keeps
its progress in a checkpoint folder, so it resumes after a stop without loss
or duplicates.  ``run_to_end`` drives a job over everything available and
stops, which is how finite inputs are replayed.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tallyflow.operators import messages as msg
from tallyflow.operators import parsing
from tallyflow.operators.episodes import changes
from tallyflow.operators.tokens import normalized_words, top_words_of
from tallyflow.sinks import versions
from tallyflow.sinks.console import console_writer, labelled, print_row
from tallyflow.sinks.files import append_table
from tallyflow.sinks.paths import path_exists
from tallyflow.streaming import folds

CHECKPOINT_INTERVAL = "5 seconds"


def run_to_end(writer) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait until it has drained its input."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# Topic landing -------------------------------------------------------------


OFFSET_BLOCK = 1_000_000


def land_batch(
    spark: SparkSession, batch: DataFrame, table: str, epoch: int | None = None, block: int = OFFSET_BLOCK
) -> DataFrame:
    """Append the batch's records that ``table`` does not hold yet; return the batch's new records.

    The table is laid out by topic partition and block of ``block`` offsets,
    so the check lists and reads only the blocks the batch's offsets fall in,
    however large the table grows.  Because the append skips what is already
    there, replaying a batch after a failure adds nothing twice.  With
    ``epoch`` (the micro-batch number) each row records the batch that landed
    it, and the returned records are those no earlier batch landed, the same
    on a replay of this batch.
    """
    records = batch.dropDuplicates(msg.RECORD_KEY).withColumn(
        "offset_block", F.floor(F.col("kafka_offset") / block).cast("bigint")
    )
    if epoch is not None:
        records = records.withColumn("landed_epoch", F.lit(epoch).cast("bigint"))
    # One row per topic partition and offset block the batch touches.
    touched = records.select("topic_partition", "offset_block").distinct().collect()
    paths = [
        f"{table}/topic_partition={r.topic_partition}/offset_block={r.offset_block}" for r in touched
    ]
    existing = [p for p in paths if path_exists(spark, p)]
    fresh, to_append = records, records
    if existing:
        landed = spark.read.option("basePath", table).parquet(*existing)
        to_append = records.join(landed.select(*msg.RECORD_KEY), msg.RECORD_KEY, "left_anti")
        if epoch is not None:
            earlier = landed.where(F.col("landed_epoch") < epoch).select(*msg.RECORD_KEY)
            fresh = records.join(earlier, msg.RECORD_KEY, "left_anti")
    append_table(to_append, table, partition_by=["topic_partition", "offset_block"])
    return fresh.drop("offset_block", "landed_epoch")


def name_inactivity_stream(records: DataFrame, out_dir: str, timeout_ms: int = 60000):
    """A writer of per-name lifetime counts after each silent gap, over a topic stream.

    Each micro-batch is landed first (``out_dir/landed``), so re-read records
    count once however far apart they arrive; the records new in the batch
    are decoded and folded, in arrival order, into the per-name state table.
    ``flush_inactivity`` gives the last pending row of each name at the end of
    the input.
    """
    spark = records.sparkSession
    fold = folds.inactivity_fold(timeout_ms, tuple(msg.ARRIVAL_ORDER), "time_long", msg.arrival_micros())

    def each(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            fresh = land_batch(spark, batch, f"{out_dir}/landed", epoch)
            decoded = msg.decode_distinct(fresh).good.select(*msg.ARRIVAL_ORDER, "name", "time_long")
            prior = versions.read_latest(spark, f"{out_dir}/state", folds.INACTIVITY_STATE, below=epoch)
            out, state = fold(decoded, prior)
            versions.write_version(out, f"{out_dir}/fired", epoch)
            versions.write_version(state, f"{out_dir}/state", epoch)
        finally:
            batch.unpersist()

    return records.writeStream.foreachBatch(each).option("checkpointLocation", f"{out_dir}/checkpoint")


def land_topic(records: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Continuously land topic records in a folder table, each record exactly once."""
    spark = records.sparkSession

    def each(batch: DataFrame, epoch: int) -> None:
        land_batch(spark, batch, table)

    return (
        records.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=CHECKPOINT_INTERVAL)
        .start()
    )


PRINTED_OFFSETS = "topic_partition INT, kafka_offset BIGINT"


def consume_topic(records: DataFrame, checkpoint: str, deliver: Callable[[DataFrame, int], object]):
    """A writer that hands every record of a topic to ``deliver`` once, a batch at a time.

    Offsets rise in each partition, so a record that is read again is known by the greatest
    offset delivered before its batch: one number for each partition, however late records arrive.
    After a stop in the middle of a batch, ``deliver`` gets the same batch again.
    """
    spark = records.sparkSession

    def each(batch: DataFrame, epoch: int) -> None:
        done = versions.read_latest(spark, f"{checkpoint}/delivered", PRINTED_OFFSETS, below=epoch)
        before = F.broadcast(done.withColumnRenamed("kafka_offset", "before"))
        new = batch.dropDuplicates(msg.RECORD_KEY).join(before, "topic_partition", "left")
        deliver(new.where(F.col("before").isNull() | (F.col("kafka_offset") > F.col("before"))).drop("before"), epoch)
        latest = batch.select(*msg.RECORD_KEY).unionByName(done).groupBy("topic_partition").agg(F.max("kafka_offset").alias("kafka_offset"))
        versions.write_version(latest, f"{checkpoint}/delivered", epoch)

    return records.writeStream.foreachBatch(each).option("checkpointLocation", f"{checkpoint}/progress")


def print_topic(records: DataFrame, checkpoint: str, label: str | None = None, show=print_row):
    """A writer that prints every record's value once, with checkpoints every 5 seconds."""

    def deliver(new: DataFrame, epoch: int) -> None:
        labelled(new.select("topic_partition", "kafka_offset", F.col("payload").alias("value")), label).foreach(show)

    return consume_topic(records, checkpoint, deliver).trigger(processingTime=CHECKPOINT_INTERVAL)


# Windowed message counts ---------------------------------------------------


def decoded_stream(records: DataFrame, delay: str = "0 seconds", window: str | None = None) -> DataFrame:
    """Decoded messages of a topic stream, re-read copies removed, with ``event_ts`` and a watermark.

    Each payload is decoded once: the condition is computed in a projection,
    copies are dropped with state bounded by the watermark (``delay`` behind
    event time), and only then are undecodable records filtered out.
    Undecodable records, and those whose time no timestamp can hold, get time 0,
    so the watermark drops them from state at once.  With ``window``, a column
    of that name is added and a record is late only once its window has closed.
    """
    classified = msg.classify_payloads(records).select(
        *msg.RECORD_KEY,
        *[c for c in msg.ARRIVAL_ORDER if c not in msg.RECORD_KEY],
        "condition",
        "name",
        "time_long",
        F.coalesce(msg.event_timestamp(F.col("time_long")), F.timestamp_millis(F.lit(0))).alias("event_ts"),
    ).withWatermark("event_ts", delay)
    if window is None:
        deduped = classified.dropDuplicates([*msg.RECORD_KEY, "event_ts"])
    else:
        deduped = classified.withColumn("window", F.window("event_ts", window)).dropDuplicates([*msg.RECORD_KEY, "window"])
    return deduped.where(F.col("condition") == msg.DECODED).drop("condition")


def message_window_stream(
    records: DataFrame, window: str = "2 seconds", delay: str = "0 seconds"
) -> DataFrame:
    """Per name counts in event-time windows, closed by a watermark ``delay`` behind event time.

    A record whose window has closed is dropped as late; Spark advances the
    watermark between micro-batches, so lateness is judged per batch, not per
    record, and a record without an event time (time 0) is always late here.
    The batch jobs in ``tallyflow.plans.messages`` apply the per-record rule.
    """
    decoded = decoded_stream(records, delay, window)
    counts = decoded.groupBy("window", "name").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        "name",
        F.unix_millis("window.start").alias("window_start_ms"),
        F.unix_millis("window.end").alias("window_end_ms"),
        "count",
    )


def quarantine_payloads(records: DataFrame, path: str, checkpoint: str):
    """A writer of undecodable payloads with partition, offset and reason (exactly-once file sink)."""
    bad = msg.classify_payloads(records).where(F.col("condition") == msg.BAD)
    return (
        bad.select(*msg.RECORD_KEY, "payload", "reason")
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )


def run_message_window_counts(
    spark: SparkSession,
    brokers: str,
    topic: str,
    group: str,
    checkpoint_dir: str,
    quarantine_path: str,
    start: str = "earliest",
) -> tuple[StreamingQuery, StreamingQuery]:
    """The windowed-count service: read the topic from its ``start`` (earliest or latest), count, print.

    Undecodable payloads are quarantined by a second query on the same topic, which
    reads under a group of its own: queries that share one may each miss records.
    Both queries checkpoint every 5 seconds under ``checkpoint_dir`` and resume
    from there after a stop.
    """
    from tallyflow.sources.topic import read_topic

    records = read_topic(spark, brokers, topic, start, group)
    counts = console_writer(
        message_window_stream(records), f"{checkpoint_dir}/counts", trigger_interval=CHECKPOINT_INTERVAL
    ).start()
    bad = (
        quarantine_payloads(
            read_topic(spark, brokers, topic, start, f"{group}-quarantine"), quarantine_path, f"{checkpoint_dir}/quarantine"
        )
        .trigger(processingTime=CHECKPOINT_INTERVAL)
        .start()
    )
    return counts, bad


# Sliding-window token counts by arrival time ---------------------------------


def window_token_stream(
    lines: DataFrame,
    pattern: str,
    size: str,
    slide: str,
    delay: str = "0 seconds",
) -> DataFrame:
    """Token counts per sliding window of arrival time, each window emitted once it closes.

    ``lines`` holds ``line`` and ``received_at`` (a socket with
    ``includeTimestamp``, or a replay).  The watermark trails arrival time by
    ``delay``; in append mode a window is written when the watermark passes
    its end, and its state is then dropped.
    """
    from tallyflow.functions.text import java_split

    tokens = lines.withWatermark("received_at", delay).select(
        "received_at", F.explode(java_split("line", pattern)).alias("word")
    )
    counts = tokens.groupBy(F.window("received_at", size, slide), "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        "word",
        F.unix_millis("window.start").alias("window_start_ms"),
        F.unix_millis("window.end").alias("window_end_ms"),
        "count",
    )


def window_token_counts(lines: DataFrame, pattern: str, size: str, slide: str, out_dir: str):
    """A writer that adds the token counts of each closed sliding window to ``out_dir``/out."""
    counts = window_token_stream(lines, pattern, size, slide)
    return (
        counts.writeStream.format("parquet")
        .option("path", f"{out_dir}/out")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )


def top_words_stream(lines: DataFrame, out: str, checkpoint: str, window: str = "1 minute", k: int = 10, delay: str = "10 seconds"):
    """A writer of the ``k`` most frequent words of each window, once the window has closed.

    ``lines`` holds ``line`` and ``received_at``.  A window closes when a line arrives that is
    ``delay`` past its end; all its words leave the state in one batch, which ranks them.
    The versioned table ``out`` gets ``minute_start_ms``, ``rank``, ``word`` and ``count``.
    """
    words = lines.withWatermark("received_at", delay).select("received_at", F.explode(normalized_words("line")).alias("word"))
    counts = words.groupBy(F.window("received_at", window), "word").agg(F.count("*").alias("count"))
    closed = counts.select(F.unix_millis("window.start").alias("minute_start_ms"), "word", "count")

    def each(batch: DataFrame, epoch: int) -> None:
        versions.write_version(top_words_of(batch, "minute_start_ms", k), out, epoch)

    return closed.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)


# Topic to topic ---------------------------------------------------------------


def reformat_temperature_records(records: DataFrame):
    """Temperature lines carried as topic records, parsed and rendered as text messages.

    Returns ``(messages, bad)``: ``messages`` holds ``value``
    (``SensorReading(id,timestamp,temperature)``) per good line, ``bad`` the
    records that did not parse, with partition, offset and reason.
    """
    lines = records.select(
        "topic_partition",
        "kafka_offset",
        F.col("kafka_offset").alias("line_id"),
        F.coalesce(F.col("payload"), F.lit("")).alias("line"),
    )
    parsed = parsing.parse_float_readings(lines, keep=("topic_partition", "kafka_offset"))
    messages = parsed.good.select(
        "topic_partition",
        "kafka_offset",
        parsing.temperature_text("id", "timestamp", "temperature").alias("value"),
    )
    bad = parsed.bad.select("topic_partition", "kafka_offset", "line", "reason")
    return messages, bad


def run_reformat_topic(
    spark: SparkSession,
    brokers: str,
    input_topic: str,
    output_topic: str,
    checkpoint_dir: str,
    quarantine_path: str,
    start: str = "earliest",
) -> tuple[StreamingQuery, StreamingQuery]:
    """Read temperature lines from the ``start`` of one topic (earliest or latest) and write their text form to another, keyless.

    Lines that do not parse go to ``quarantine_path``.  Both queries resume
    from ``checkpoint_dir``; the topic write is at least once.
    """
    from tallyflow.sinks.topic import stream_to_topic
    from tallyflow.sources.topic import read_topic

    records = read_topic(spark, brokers, input_topic, start)
    messages, bad = reformat_temperature_records(records)
    out = stream_to_topic(messages, brokers, output_topic, f"{checkpoint_dir}/topic")
    quarantine = (
        bad.writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .start()
    )
    return out, quarantine


# File ingestion -------------------------------------------------------------


def ingest_readings(lines: DataFrame, table: str, quarantine: str, checkpoint_dir: str):
    """Writers that append good readings to ``table`` and bad lines to ``quarantine``.

    ``lines`` is a stream of ``(file_name, line_no, line)``.  Both outputs are
    file sinks, which commit each micro-batch once in their metadata log, so a
    restart neither loses nor repeats a line.
    """
    parsed = parsing.parse_int_readings(lines, keep=("file_name", "line_no"))
    good = (
        parsed.good.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", f"{checkpoint_dir}/table")
    )
    bad = (
        parsed.bad.select("file_name", "line_no", "reason")
        .writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
    )
    return good, bad


# Inactivity counts ----------------------------------------------------------


def run_inactivity_to_end(
    lines: DataFrame, out_dir: str, timeout_ms: int = 60000
) -> DataFrame:
    """Replay a finite stream of reading lines through the inactivity fold and flush.

    Returns the alerts: those decided by later rows during the stream, plus
    every key's last row, which fires at the end of the input.
    """
    spark = lines.sparkSession
    timed = parsing.keyed_times(lines).good
    run_to_end(
        folds.fold_batches(
            timed,
            folds.inactivity_fold(timeout_ms),
            f"{out_dir}/state",
            f"{out_dir}/fired",
            f"{out_dir}/checkpoint",
            folds.INACTIVITY_STATE,
        )
    )
    fired = versions.read_all(spark, f"{out_dir}/fired", folds.INACTIVITY_OUTPUT)
    return fired.unionByName(folds.flush_inactivity(spark, f"{out_dir}/state", timeout_ms))


# Running counts over a socket or a replay -----------------------------------


def running_word_counts(lines: DataFrame, out_dir: str, order_col: str = "line_id"):
    """A writer of per-occurrence running token counts, per-token totals kept as a state table.

    ``lines`` holds ``line`` and an arrival order column.  For a live socket,
    which carries no line number, pass ``with_arrival_order`` output.
    """
    from tallyflow.operators.tokens import SPACE, explode_tokens

    tokens = explode_tokens(lines, SPACE, keep=(order_col,), token_col="word")
    if order_col != "line_id":
        tokens = tokens.withColumnRenamed(order_col, "line_id")
    return folds.fold_batches(
        tokens,
        folds.running_count_fold,
        f"{out_dir}/state",
        f"{out_dir}/out",
        f"{out_dir}/checkpoint",
        folds.RUNNING_COUNT_STATE,
    )


def with_arrival_order(socket_lines: DataFrame) -> DataFrame:
    """A ``line_id`` for socket lines: arrival time in milliseconds, then position in the batch.

    ``read_socket`` reads a single partition, so positions rise with arrival and
    tell lines of the same millisecond apart.
    """

    def number(batches):
        position = 0
        for batch in batches:
            end = position + batch.num_rows
            yield batch.append_column("position", pa.array(range(position, end), pa.int64()))
            position = end

    numbered = socket_lines.mapInArrow(number, StructType([*socket_lines.schema.fields, StructField("position", LongType())]))
    return numbered.withColumn("line_id", F.unix_millis("received_at") * F.lit(1 << 22) + F.col("position")).drop("position")


def count_window_sums(tokens: DataFrame, out_dir: str, size: int = 10):
    """A writer of a row of ``size`` each time a token completes ``size`` more occurrences."""
    return folds.fold_batches(
        tokens,
        folds.count_window_fold(size),
        f"{out_dir}/state",
        f"{out_dir}/out",
        f"{out_dir}/checkpoint",
        folds.RUNNING_COUNT_STATE,
    )


def running_max_by(readings: DataFrame, out_dir: str):
    """A writer of each reading with its probe's best reading so far, the best kept as state."""
    return folds.fold_batches(
        readings,
        folds.running_max_by_fold,
        f"{out_dir}/state",
        f"{out_dir}/out",
        f"{out_dir}/checkpoint",
        folds.MAX_BY_STATE,
    )


# Keyed table upserts --------------------------------------------------------


def latest_per_sensor(batch: DataFrame) -> DataFrame:
    """A batch's last reading per sensor in line order, NaN stored as null."""
    good = parsing.parse_float_readings(batch).good
    last = good.groupBy(F.col("id").alias("sensor")).agg(F.max_by("temperature", "line_id").alias("temp"))
    return last.select("sensor", F.when(F.isnan("temp"), None).otherwise(F.col("temp")).alias("temp"))


def temperature_changes(readings: DataFrame, current: DataFrame) -> DataFrame:
    """What readings change in the keyed table ``current`` (``sensor``, ``temp``), in ``line_id`` order."""
    temp = F.when(~F.isnan("temperature"), F.col("temperature"))
    found = changes(readings.select("line_id", F.col("id").alias("sensor"), temp.alias("temp")), current, "sensor", "line_id", "temp")
    return found.select("line_id", "sensor", "change", F.col("old").alias("old_temp"), F.col("new").alias("new_temp"))


TEMPERATURE_TABLE = "sensor STRING, temp DOUBLE"


def current_snapshot(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of a keyed temperature table, or None if there is none."""
    return versions.read_latest(spark, table, TEMPERATURE_TABLE) if versions.complete_versions(spark, table) else None


def upsert_snapshot(
    spark: SparkSession, batch_latest: DataFrame, table: str, version: int, prior: DataFrame
) -> None:
    """Write version ``version`` of a keyed table: ``prior`` with ``batch_latest`` merged in.

    A version is written once, so a replayed batch changes nothing.
    """
    kept = prior.join(batch_latest.select("sensor"), "sensor", "left_anti")
    merged = batch_latest.unionByName(kept.select("sensor", "temp"))
    versions.write_version(merged, table, version)


def upsert_temperatures_stream(
    lines: DataFrame, table: str, checkpoint: str, initial: DataFrame
):
    """A writer that keeps a keyed ``(sensor, temp)`` snapshot table current, one merge per batch."""
    spark = lines.sparkSession

    def each(batch: DataFrame, epoch: int) -> None:
        earlier = [v for v in versions.complete_versions(spark, table) if v < epoch]
        prior = versions.read_latest(spark, table, TEMPERATURE_TABLE, below=epoch) if earlier else initial
        upsert_snapshot(spark, latest_per_sensor(batch), table, epoch, prior)

    return lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)


def log_temperature_changes(lines: DataFrame, table: str, log: str, checkpoint: str, initial: DataFrame):
    """A writer that keeps the keyed temperature table current and logs what each reading changes in it.

    The table as the batch before left it is where a batch's first readings look up the old value,
    so the log (a versioned table) does not depend on how the stream is split.
    """
    spark = lines.sparkSession

    def each(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            earlier = [v for v in versions.complete_versions(spark, table) if v < epoch]
            prior = versions.read_latest(spark, table, TEMPERATURE_TABLE, below=epoch) if earlier else initial
            versions.write_version(temperature_changes(parsing.parse_float_readings(batch).good, prior), log, epoch)
            upsert_snapshot(spark, latest_per_sensor(batch), table, epoch, prior)
        finally:
            batch.unpersist()

    return lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)


def topic_lines(records: DataFrame) -> DataFrame:
    """Temperature lines carried as records of a topic with one partition, numbered by their offset."""
    return records.select(F.col("kafka_offset").alias("line_id"), F.coalesce("payload", F.lit("")).alias("line"))


def upsert_temperatures_jdbc_stream(
    lines: DataFrame, url: str, table: str, properties: dict[str, str], checkpoint: str, execute
):
    """A writer that merges each batch's latest temperatures into a JDBC table keyed by sensor."""
    from tallyflow.sinks.jdbc import upsert_rows

    def each(batch: DataFrame, epoch: int) -> None:
        upsert_rows(latest_per_sensor(batch), url, table, properties, "sensor", execute)

    return lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)

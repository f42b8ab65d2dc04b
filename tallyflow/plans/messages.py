"""Jobs over the message topic (``message_log``): decoding, event time, windows, reports.

Every job works on records deduplicated by ``(topic_partition, kafka_offset)``:
a consumer that re-reads a range of offsets sees identical copies.  Producer
retries, which repeat a message under a new offset, are separate records.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import messages as msg
from tallyflow.operators import user
from tallyflow.operators.episodes import most_open, sessions
from tallyflow.operators.inactivity import inactivity_alerts
from tallyflow.operators.ordering import (
    MAX_BEFORE,
    bucketize,
    keyed_scan,
    order_ranges,
)
from tallyflow.session import ensure_checkpoint_dir
from tallyflow.sinks.files import append_table
from tallyflow.sources.tables import load_table

WINDOW_MS = 2000
INACTIVITY_MS = 60000
HOUR_MS = 3_600_000


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records for jobs that decode payloads (spread over the task slots if under-split).

    Records are spread by their key, which is also what de-duplication groups on.
    """
    return load_table(spark, data_dir, "message_log", spread=True, spread_by=tuple(msg.RECORD_KEY))


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records as stored, for jobs that never look at payloads."""
    return load_table(spark, data_dir, "message_log")


def decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages, one row per record, with ``broker_time`` for arrival order."""
    return msg.decode_distinct(topic_records(spark, data_dir)).good


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Jobs that read the decoded records twice (per-row scans and their chunk
    totals) would otherwise parse every payload twice; the checkpoint holds
    only the few projected columns and also cuts the lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def decode_messages(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Typed messages; undecodable payloads go to ``quarantine_path`` when one is given."""
    parsed = msg.decode_distinct(topic_records(spark, data_dir))
    if quarantine_path:
        append_table(parsed.bad, quarantine_path)
    return parsed.good.select(*msg.RECORD_KEY, *msg.MESSAGE_COLUMNS)


def payload_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, records by payload condition: missing, JSON null, bad, decoded."""
    classified = msg.classify_payloads(topic_records(spark, data_dir))
    records = msg.distinct_records(classified.select(*msg.RECORD_KEY, "condition"))
    cond = F.col("condition")
    return records.groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(cond == msg.MISSING, 1)).alias("null_payloads"),
        F.count(F.when(cond == msg.JSON_NULL, 1)).alias("null_messages"),
        F.count(F.when(cond == msg.BAD, 1)).alias("bad_payloads"),
        F.count(F.when(cond == msg.DECODED, 1)).alias("decoded"),
    )


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: offset range, distinct records, offsets never seen, re-read rows."""
    r = raw_records(spark, data_dir)
    return (
        r.groupBy("topic_partition")
        .agg(
            F.min("kafka_offset").alias("first_offset"),
            F.max("kafka_offset").alias("last_offset"),
            F.count_distinct("kafka_offset").alias("records"),
            F.count(F.lit(1)).alias("_rows"),
        )
        .select(
            "topic_partition",
            "first_offset",
            "last_offset",
            "records",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
            (F.col("_rows") - F.col("records")).alias("reread_rows"),
        )
    )


def retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """bizIDs written as more than one record, with the first copy in arrival order."""
    d = decoded_records(spark, data_dir).where(F.col("biz_id").isNotNull())
    first = F.min(F.struct(*msg.ARRIVAL_ORDER))
    return (
        d.groupBy("biz_id")
        .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"))
        .where(F.col("copies") >= 2)
        .select(
            "biz_id",
            "copies",
            F.col("_first.topic_partition").alias("first_partition"),
            F.col("_first.kafka_offset").alias("first_offset"),
        )
    )


def message_counts_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records per name over the whole topic; a null name is its own group."""
    return decoded_records(spark, data_dir).groupBy("name").agg(F.count(F.lit(1)).alias("count"))


def _with_watermarks(spark: SparkSession, data_dir: str, n_buckets: int | None = None) -> DataFrame:
    records = raw_records(spark, data_dir)
    splits = msg.arrival_splits(records, n_buckets)
    d = materialized(decoded_records(spark, data_dir).select(*msg.ARRIVAL_ORDER, "name", "time_long"))
    return msg.with_arrival_watermark(d, splits)


def message_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's event time and the running watermark in arrival order."""
    w = _with_watermarks(spark, data_dir)
    return w.select(
        *msg.RECORD_KEY,
        F.col("time_long").alias("event_time_ms"),
        msg.event_timestamp(F.col("time_long")).alias("event_ts"),
        "watermark_ms",
    )


def late_message_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records a zero-delay watermark drops as late for their 2-second window."""
    return _late_flags(spark, data_dir).drop("watermark_before_ms")


def _late_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _with_watermarks(spark, data_dir)
    start = msg.window_start("time_long", WINDOW_MS)
    return w.select(
        *msg.RECORD_KEY,
        "name",
        F.col("time_long").alias("event_time_ms"),
        start.alias("window_start_ms"),
        msg.is_late(start, F.col("watermark_before_ms"), WINDOW_MS).alias("is_late"),
        "watermark_before_ms",
    )


def late_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name: late records and the greatest distance behind the watermark."""
    late = _late_flags(spark, data_dir).where("is_late")
    return late.groupBy("name").agg(
        F.count(F.lit(1)).alias("late_records"),
        F.max(F.col("watermark_before_ms") - F.col("event_time_ms")).alias("max_lateness_ms"),
    )


def _window_counts(flags: DataFrame) -> DataFrame:
    return flags.groupBy("name", "window_start_ms").agg(
        F.count(F.lit(1)).alias("full_count"),
        F.count(F.when(~F.col("is_late"), 1)).alias("streamed_count"),
    )


def message_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name, records in each 2-second event-time window; late records are dropped."""
    flags = _late_flags(spark, data_dir).where(~F.col("is_late"))
    return flags.groupBy("name", "window_start_ms").agg(F.count(F.lit(1)).alias("count")).select(
        "name",
        "window_start_ms",
        (F.col("window_start_ms") + WINDOW_MS).alias("window_end_ms"),
        "count",
    )


def message_window_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name and 2-second window, every record, late or not: the batch correction."""
    d = decoded_records(spark, data_dir)
    start = msg.window_start("time_long", WINDOW_MS)
    return d.groupBy("name", start.alias("window_start_ms")).agg(F.count(F.lit(1)).alias("count")).select(
        "name",
        "window_start_ms",
        (F.col("window_start_ms") + WINDOW_MS).alias("window_end_ms"),
        "count",
    )


def window_count_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose streamed count missed late records, with both counts.

    Both counts come from one aggregation over the flagged records, so no join
    between the streamed and the full result is needed.
    """
    c = _window_counts(_late_flags(spark, data_dir))
    return c.where(F.col("full_count") > F.col("streamed_count")).select(
        "name",
        "window_start_ms",
        (F.col("window_start_ms") + WINDOW_MS).alias("window_end_ms"),
        "streamed_count",
        "full_count",
    )


def name_inactivity_alerts(
    spark: SparkSession, data_dir: str, timeout_ms: int = INACTIVITY_MS, n_buckets: int | None = None
) -> DataFrame:
    """A name's lifetime count each time it then stays silent for ``timeout_ms`` of event time."""
    records = raw_records(spark, data_dir)
    splits = msg.arrival_splits(records, n_buckets)
    d = materialized(decoded_records(spark, data_dir).select(*msg.ARRIVAL_ORDER, "name", "time_long"))
    return inactivity_alerts(
        d, "name", msg.ARRIVAL_ORDER, "time_long", timeout_ms, msg.arrival_micros(), splits
    )


def approx_active_names_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct names per one-minute event-time window (HyperLogLog++, 1% error).

    Copies of a record carry the same name, so no de-duplication is needed;
    the condition is applied inside the aggregate, which keeps the payload
    decoded once per row.
    """
    c = msg.classify_payloads(topic_records(spark, data_dir).select("payload"))
    named = (F.col("condition") == msg.DECODED) & F.col("name").isNotNull()
    start = msg.window_start("time_long", 60000)
    counts = c.groupBy(start.alias("window_start_ms")).agg(
        F.approx_count_distinct(F.when(named, F.col("name")), 0.01).alias("approx_names"),
        F.count(F.when(named, 1)).alias("_named"),
    )
    return counts.where(F.col("_named") > 0).select(
        "window_start_ms",
        (F.col("window_start_ms") + 60000).alias("window_end_ms"),
        "approx_names",
    )


def count_window_rows(group: pd.DataFrame) -> pd.DataFrame:
    """An example window function: the number of messages of a name in a window."""
    return pd.DataFrame(
        {
            "name": [group["name"].iloc[0]],
            "window_start_ms": [group["window_start_ms"].iloc[0]],
            "window_end_ms": [group["window_end_ms"].iloc[0]],
            "count": [len(group)],
        }
    )


def window_apply_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user function applied to all messages of each name and 2-second window."""
    d = decoded_records(spark, data_dir).select("name", "time_long")
    return user.window_apply(
        d,
        ["name"],
        "time_long",
        WINDOW_MS,
        count_window_rows,
        "name STRING, window_start_ms LONG, window_end_ms LONG, count LONG",
    )


def partition_watermark_window_counts(
    spark: SparkSession, data_dir: str, interval_ms: int = 200, n_buckets: int | None = None
) -> DataFrame:
    """Per name 2-second window counts under a watermark that waits for every partition.

    Each topic partition tracks the greatest event time it has delivered; the
    watermark is the smallest of these, and is unset until every partition
    has delivered a record.  It is emitted periodically: records arriving in
    one ``interval_ms`` period of broker time are judged against the watermark
    reached by all earlier periods.  A record is dropped when its window's last
    millisecond is at or below that watermark.

    The per-partition maxima are one row per period (a pivot over the topic's
    partitions), folded over periods with the parallel prefix scan.
    """
    d = materialized(
        decoded_records(spark, data_dir).select("topic_partition", "broker_time", "name", "time_long")
    )
    period = F.floor(msg.arrival_micros() / (interval_ms * 1000)).cast("bigint")
    d = d.withColumn("_period", period)
    per = d.groupBy("_period").pivot("topic_partition").agg(F.max("time_long"))
    parts = [c for c in per.columns if c != "_period"]
    renamed = per.select("_period", *[F.col(f"`{p}`").alias(f"_p{i}") for i, p in enumerate(parts)])
    rows = bucketize(renamed, F.col("_period"), order_ranges(d, F.col("_period"), n_buckets))
    specs = {f"_m{i}": (MAX_BEFORE, F.col(f"_p{i}")) for i in range(len(parts))}
    scanned = keyed_scan(rows, keys=[], order=["_period"], specs=specs)
    maxima = [F.col(f"_m{i}") for i in range(len(parts))]
    every = F.lit(True)
    for m in maxima:
        every = every & m.isNotNull()
    watermark = F.when(every, F.least(*maxima)) if len(maxima) > 1 else maxima[0]
    marks = scanned.select("_period", watermark.alias("_watermark"))
    start = msg.window_start("time_long", WINDOW_MS)
    flagged = d.join(marks, "_period").withColumn("window_start_ms", start)
    kept = flagged.where(~msg.is_late(F.col("window_start_ms"), F.col("_watermark"), WINDOW_MS))
    return kept.groupBy("name", "window_start_ms").agg(F.count(F.lit(1)).alias("count")).select(
        "name",
        "window_start_ms",
        (F.col("window_start_ms") + WINDOW_MS).alias("window_end_ms"),
        "count",
    )


def message_lag_report(spark: SparkSession, data_dir: str, late_ms: int = 2000) -> DataFrame:
    """Per topic partition, how far broker arrival trails event time: the input to a watermark delay.

    Lag is ``broker_time - timeLong`` in milliseconds over decoded records
    that carry an event time (records without one count as ``untimed``).
    Quantiles come from a mergeable sketch (rank error 0.1%); counts and the
    maximum are exact.  ``late_over_ms`` counts records trailing by more than
    ``late_ms``, which a watermark of that delay would still drop.
    """
    d = decoded_records(spark, data_dir)
    timed = F.col("time_long") != 0
    lag = F.when(timed, F.unix_millis("broker_time") - F.col("time_long"))
    q = F.percentile_approx(lag, [0.5, 0.95], 1000)
    return d.groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~timed, 1)).alias("untimed"),
        q.alias("_q"),
        F.max(lag).alias("max_lag_ms"),
        F.count(F.when(lag > late_ms, 1)).alias("late_over_ms"),
    ).select(
        "topic_partition",
        "records",
        "untimed",
        F.col("_q")[0].alias("p50_lag_ms"),
        F.col("_q")[1].alias("p95_lag_ms"),
        "max_lag_ms",
        "late_over_ms",
    )


def user_sessions(spark: SparkSession, data_dir: str, gap_ms: int = INACTIVITY_MS) -> DataFrame:
    """Each name's sessions: runs of messages at most ``gap_ms`` of event time apart."""
    found = sessions(decoded_records(spark, data_dir).select("name", "time_long"), "name", "time_long", gap_ms)
    return found.select("name", F.col("start").alias("session_start_ms"), F.col("end").alias("session_end_ms"), F.col("rows").alias("messages"))


def peak_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, how many user sessions were open, how many at once at most, and when first."""
    found = most_open(user_sessions(spark, data_dir), "session_start_ms", "session_end_ms", HOUR_MS)
    return found.select(F.col("period").alias("hour"), F.col("spans").alias("sessions"), F.col("most").alias("peak"), F.col("at").alias("peak_at_ms"))


def hourly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name and hour of event time, the messages, each counted once however often it was written.

    Of the records that share a ``bizID`` only the earliest in arrival order counts.
    """
    d = decoded_records(spark, data_dir).select(*msg.ARRIVAL_ORDER, "biz_id", "name", "time_long")
    # Records without an id stay apart: their own place in the topic tells them apart.
    alone = F.when(F.col("biz_id").isNull(), F.struct(*msg.RECORD_KEY))
    first = d.groupBy("biz_id", alone.alias("alone")).agg(F.min(F.struct(*msg.ARRIVAL_ORDER, "name", "time_long")).alias("m"))
    t = F.col("m.time_long")
    hour = F.floor((t - F.pmod(t, F.lit(HOUR_MS))) / HOUR_MS)
    return first.groupBy(F.col("m.name").alias("name"), hour.alias("hour")).agg(F.count("*").alias("visits"))


# DuckDB statements of what the jobs above return (test oracles).

# One row per record with its payload condition and decoded fields.
CLASSIFIED_RECORDS_SQL = """
WITH r AS (
  SELECT * FROM message_log
  QUALIFY row_number() OVER (PARTITION BY topic_partition, kafka_offset) = 1),
v AS (
  SELECT *,
         payload IS NOT NULL AND json_valid(payload) AS valid,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload) END AS root_type
  FROM r),
t AS (
  SELECT *,
         CASE WHEN root_type = 'OBJECT' THEN json_type(payload, '$.timeLong') END AS tl_type,
         CASE WHEN root_type = 'OBJECT' THEN json_extract_string(payload, '$.timeLong') END AS tl_text
  FROM v)
SELECT topic_partition, kafka_offset, broker_time,
       CASE WHEN payload IS NULL THEN 'missing'
            WHEN regexp_full_match(payload, '[ \t\n\r]*null[ \t\n\r]*') THEN 'json_null'
            WHEN root_type IS DISTINCT FROM 'OBJECT' THEN 'bad'
            WHEN tl_type IS NULL OR tl_type = 'NULL' THEN 'decoded'
            WHEN tl_type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(tl_text AS BIGINT) IS NOT NULL THEN 'decoded'
            WHEN tl_type = 'VARCHAR' AND regexp_full_match(tl_text, '-?[0-9]+')
                 AND TRY_CAST(tl_text AS BIGINT) IS NOT NULL THEN 'decoded'
            ELSE 'bad' END AS condition,
       CASE WHEN tl_type IS NULL OR tl_type = 'NULL' THEN 0
            ELSE TRY_CAST(tl_text AS BIGINT) END AS time_long,
       CASE WHEN root_type = 'OBJECT' THEN json_extract_string(payload, '$.name') END AS name,
       CASE WHEN root_type = 'OBJECT' THEN json_extract_string(payload, '$.bizID') END AS biz_id,
       CASE WHEN root_type = 'OBJECT' THEN json_extract_string(payload, '$.time') END AS time_text,
       CASE WHEN root_type = 'OBJECT' THEN json_extract_string(payload, '$.message') END AS message
FROM t
"""

DECODED_RECORDS_SQL = f"SELECT * FROM ({CLASSIFIED_RECORDS_SQL}) WHERE condition = 'decoded'"

DECODE_MESSAGES_SQL = f"""
SELECT topic_partition, kafka_offset, time_long, name, biz_id, time_text, message
FROM ({DECODED_RECORDS_SQL})
"""

PAYLOAD_ERROR_REPORT_SQL = f"""
SELECT topic_partition, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE condition = 'missing')::BIGINT AS null_payloads,
       count(*) FILTER (WHERE condition = 'json_null')::BIGINT AS null_messages,
       count(*) FILTER (WHERE condition = 'bad')::BIGINT AS bad_payloads,
       count(*) FILTER (WHERE condition = 'decoded')::BIGINT AS decoded
FROM ({CLASSIFIED_RECORDS_SQL}) GROUP BY topic_partition
"""

OFFSET_GAP_REPORT_SQL = """
SELECT topic_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(DISTINCT kafka_offset)::BIGINT AS records,
       (max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset))::BIGINT AS missing,
       (count(*) - count(DISTINCT kafka_offset))::BIGINT AS reread_rows
FROM message_log GROUP BY topic_partition
"""

RETRY_DUPLICATES_SQL = f"""
SELECT biz_id, count(*)::BIGINT AS copies,
       arg_min(topic_partition, (broker_time, topic_partition, kafka_offset)) AS first_partition,
       arg_min(kafka_offset, (broker_time, topic_partition, kafka_offset)) AS first_offset
FROM ({DECODED_RECORDS_SQL}) WHERE biz_id IS NOT NULL
GROUP BY biz_id HAVING count(*) >= 2
"""

MESSAGE_COUNTS_BY_NAME_SQL = f"SELECT name, count(*)::BIGINT AS count FROM ({DECODED_RECORDS_SQL}) GROUP BY name"

# Window start: floor to a multiple of 2000, also below zero.
_SQL_START = "(time_long - (((time_long % 2000) + 2000) % 2000))"

LATE_FLAGS_SQL = f"""
SELECT topic_partition, kafka_offset, name, time_long AS event_time_ms,
       {_SQL_START} AS window_start_ms,
       coalesce({_SQL_START} + 1999 <= watermark_before_ms, false) AS is_late,
       watermark_before_ms, watermark_ms
FROM (
  SELECT *,
         max(time_long) OVER (ORDER BY broker_time, topic_partition, kafka_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_before_ms,
         max(time_long) OVER (ORDER BY broker_time, topic_partition, kafka_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark_ms
  FROM ({DECODED_RECORDS_SQL}))
"""

MESSAGE_EVENT_TIMES_SQL = f"""
SELECT topic_partition, kafka_offset, event_time_ms, make_timestamp(event_time_ms * 1000) AS event_ts, watermark_ms
FROM ({LATE_FLAGS_SQL})
"""

LATE_MESSAGE_FLAGS_SQL = f"""
SELECT topic_partition, kafka_offset, name, event_time_ms, window_start_ms, is_late FROM ({LATE_FLAGS_SQL})
"""

LATE_MESSAGE_COUNTS_SQL = f"""
SELECT name, count(*)::BIGINT AS late_records, max(watermark_before_ms - event_time_ms)::BIGINT AS max_lateness_ms
FROM ({LATE_FLAGS_SQL}) WHERE is_late GROUP BY name
"""

MESSAGE_WINDOW_COUNTS_SQL = f"""
SELECT name, window_start_ms, window_start_ms + 2000 AS window_end_ms, count(*)::BIGINT AS count
FROM ({LATE_FLAGS_SQL}) WHERE NOT is_late GROUP BY name, window_start_ms
"""

MESSAGE_WINDOW_RECOUNT_SQL = f"""
SELECT name, window_start_ms, window_start_ms + 2000 AS window_end_ms, count(*)::BIGINT AS count
FROM ({LATE_FLAGS_SQL}) GROUP BY name, window_start_ms
"""

WINDOW_COUNT_CORRECTIONS_SQL = f"""
SELECT name, window_start_ms, window_start_ms + 2000 AS window_end_ms,
       count(*) FILTER (WHERE NOT is_late)::BIGINT AS streamed_count, count(*)::BIGINT AS full_count
FROM ({LATE_FLAGS_SQL}) GROUP BY name, window_start_ms
HAVING count(*) > count(*) FILTER (WHERE NOT is_late)
"""

NAME_INACTIVITY_ALERTS_SQL = f"""
SELECT name, count::BIGINT AS count, time_long + 60000 AS fired_at_ms FROM (
  SELECT name, time_long,
         row_number() OVER (PARTITION BY name ORDER BY broker_time, topic_partition, kafka_offset) AS count,
         lead(time_long) OVER (PARTITION BY name ORDER BY broker_time, topic_partition, kafka_offset) AS next_time
  FROM ({DECODED_RECORDS_SQL}))
WHERE next_time IS NULL OR next_time > time_long + 60000
"""

WINDOW_APPLY_USER_SQL = MESSAGE_WINDOW_RECOUNT_SQL

USER_SESSIONS_SQL = f"""
WITH d AS (SELECT name, time_long AS t FROM ({DECODED_RECORDS_SQL})),
s AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY name ORDER BY t) > 60000, true)::INT AS is_new FROM d),
n AS (SELECT *, sum(is_new) OVER (PARTITION BY name ORDER BY t, is_new DESC ROWS UNBOUNDED PRECEDING) AS session FROM s)
SELECT name, min(t) AS session_start_ms, max(t) AS session_end_ms, count(*)::BIGINT AS messages FROM n GROUP BY name, session
"""

PEAK_OPEN_SESSIONS_SQL = f"""
WITH s AS ({USER_SESSIONS_SQL}),
p AS (
  SELECT h AS hour, greatest(session_start_ms, h * 3600000) AS a, least(session_end_ms, h * 3600000 + 3599999) AS b
  FROM s, unnest(range((session_start_ms // 3600000)::BIGINT, (session_end_ms // 3600000)::BIGINT + 1)) AS u(h)),
e AS (SELECT hour, a AS ms, 1 AS step FROM p UNION ALL SELECT hour, b + 1, -1 FROM p),
c AS (SELECT hour, ms, sum(step) AS step, count(*) FILTER (WHERE step = 1) AS opened FROM e GROUP BY hour, ms),
r AS (SELECT *, sum(step) OVER (PARTITION BY hour ORDER BY ms) AS n FROM c)
SELECT hour, sum(opened)::BIGINT AS sessions, max(n)::BIGINT AS peak, arg_max(ms, (n, -ms)) AS peak_at_ms
FROM r GROUP BY hour
"""

HOURLY_VISITS_SQL = f"""
WITH d AS (SELECT * FROM ({DECODED_RECORDS_SQL})),
m AS (
  SELECT name, time_long FROM d
  QUALIFY biz_id IS NULL OR row_number() OVER (PARTITION BY biz_id ORDER BY broker_time, topic_partition, kafka_offset) = 1)
SELECT name, floor(time_long / 3600000)::BIGINT AS hour, count(*)::BIGINT AS visits FROM m GROUP BY ALL
"""

"""Topic records carrying JSON messages: decoding, event time and watermarks.

A topic record is ``(topic_partition, kafka_offset, record_key, payload,
broker_time)``.  The payload should be a JSON object
``{"timeLong": <epoch ms>, "name": ..., "bizID": ..., "time": ..., "message": ...}``.
Every payload falls in exactly one condition:

* ``missing``   -- the payload is null;
* ``json_null`` -- the payload is the JSON value ``null`` (white space allowed);
* ``bad``       -- anything else that is not a JSON object with a usable ``timeLong``;
* ``decoded``   -- a message row.

``timeLong`` may be a JSON integer or a string of digits with an optional
minus sign; absent or null means 0.  Strings are kept exactly as decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.ordering import MAX, MAX_BEFORE, OrderRanges, bucketize, keyed_scan, order_ranges
from tallyflow.operators.parsing import REASON, Parsed

MISSING = "missing"
JSON_NULL = "json_null"
BAD = "bad"
DECODED = "decoded"

# Every field is read as text: a number field then keeps its literal JSON
# form, which is checked before it is cast.
MESSAGE_SCHEMA = "timeLong STRING, name STRING, bizID STRING, time STRING, message STRING"
ENCLOSED_SCHEMA = f"m ARRAY<STRUCT<{MESSAGE_SCHEMA}>>, _end INT, _corrupt STRING"
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_JSON_WS = "[ \\t\\n\\r]*"
RECORD_KEY = ["topic_partition", "kafka_offset"]
ARRIVAL_ORDER = ["broker_time", "topic_partition", "kafka_offset"]


def classify_payloads(records: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``condition``, ``reason`` and the decoded message fields to each record."""
    p = F.col(payload)
    # Inside a list that must close, text after the object (a second object, a stray brace) is an error.
    enclosed = F.from_json(F.concat(F.lit('{"m":['), p, F.lit('],"_end":1}')), ENCLOSED_SCHEMA, JSON_OPTIONS)
    staged = records.withColumn("_enclosed", enclosed).withColumn("_msg", F.get("_enclosed.m", F.lit(0)))
    tl = F.col("_msg.timeLong")
    time_long = F.when(tl.isNull(), F.lit(0).cast("bigint")).when(
        tl.rlike(r"\A-?[0-9]+\z"), tl.try_cast("bigint")
    )
    is_object = (
        F.col("_msg").isNotNull()
        & F.col("_enclosed._corrupt").isNull()
        & (F.size("_enclosed.m") == 1)
        & F.coalesce(F.col("_enclosed._end") == 1, F.lit(False))
        & p.rlike(f"\\A{_JSON_WS}\\{{")
        & p.rlike(f"\\}}{_JSON_WS}\\z")
    )
    condition = (
        F.when(p.isNull(), F.lit(MISSING))
        .when(p.rlike(f"\\A{_JSON_WS}null{_JSON_WS}\\z"), F.lit(JSON_NULL))
        .when(~is_object, F.lit(BAD))
        .when(time_long.isNull(), F.lit(BAD))
        .otherwise(F.lit(DECODED))
    )
    reason = (
        F.when(condition == MISSING, F.lit("null payload"))
        .when(condition == JSON_NULL, F.lit("JSON null message"))
        .when(~is_object, F.lit("not a JSON object"))
        .when(time_long.isNull(), F.lit("timeLong is not an integer"))
    )
    return staged.select(
        *records.columns,
        condition.alias("condition"),
        reason.alias(REASON),
        time_long.alias("time_long"),
        F.col("_msg.name").alias("name"),
        F.col("_msg.bizID").alias("biz_id"),
        F.col("_msg.time").alias("time_text"),
        F.col("_msg.message").alias("message"),
    )


def event_timestamp(time_long: Column) -> Column:
    """Epoch milliseconds as a timestamp; null outside the years 1 to 9999."""
    return F.when(time_long.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(time_long))


MESSAGE_COLUMNS = ["time_long", "name", "biz_id", "time_text", "message"]


def decode_messages(
    records: DataFrame,
    keep: tuple[str, ...] = ("topic_partition", "kafka_offset", "broker_time"),
) -> Parsed:
    """Decoded messages, and undecodable payloads with a reason.

    Null payloads and JSON ``null`` give neither: they are empty messages,
    dropped as such.  Re-read copies of a record are not removed here; see
    ``distinct_records``.
    """
    c = classify_payloads(records)
    good = c.where(F.col("condition") == DECODED).select(*keep, *MESSAGE_COLUMNS)
    bad = c.where(F.col("condition") == BAD).select(*keep, REASON)
    return Parsed(good, bad)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``(topic_partition, kafka_offset)``; re-read rows are identical copies."""
    return df.dropDuplicates(RECORD_KEY)


def decode_distinct(
    records: DataFrame, keep: tuple[str, ...] = ("topic_partition", "kafka_offset", "broker_time")
) -> Parsed:
    """``decode_messages`` with one row per record, each payload decoded once.

    The payload is classified in one projection, copies are removed, and only
    then are rows split by condition.  A filter on the condition cannot move
    below the de-duplicating aggregate, so it never re-parses the payload.
    """
    cols = list(dict.fromkeys([*RECORD_KEY, *keep]))
    c = classify_payloads(records.select(*cols, "payload"))
    d = distinct_records(c.select(*cols, "condition", REASON, *MESSAGE_COLUMNS))
    good = d.where(F.col("condition") == DECODED).select(*keep, *MESSAGE_COLUMNS)
    bad = d.where(F.col("condition") == BAD).select(*keep, REASON)
    return Parsed(good, bad)


def arrival_micros(broker_time: Column | str = "broker_time") -> Column:
    c = F.col(broker_time) if isinstance(broker_time, str) else broker_time
    return F.unix_micros(c)


def arrival_splits(records: DataFrame, n_buckets: int | None = None) -> OrderRanges:
    """Ranges of arrival time, from the ``broker_time`` column alone."""
    return order_ranges(records, arrival_micros(), n_buckets)


def with_arrival_watermark(
    messages: DataFrame, splits: OrderRanges, time_col: str = "time_long"
) -> DataFrame:
    """Add the watermark a zero-delay, per-record watermark assigner would hold.

    ``watermark_before_ms`` is the greatest event time of all earlier records in
    arrival order (null for the first); ``watermark_ms`` includes the record
    itself.  Arrival order is ``broker_time, topic_partition, kafka_offset``;
    ``messages`` must hold one row per record.  The scan is split into arrival
    ranges, so it runs in parallel although the order is global.
    """
    rows = bucketize(messages, arrival_micros(), splits)
    scanned = keyed_scan(
        rows,
        keys=[],
        order=ARRIVAL_ORDER,
        specs={
            "watermark_before_ms": (MAX_BEFORE, F.col(time_col)),
            "watermark_ms": (MAX, F.col(time_col)),
        },
    )
    return scanned.drop("_bucket")


def window_start(t: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``t`` (floor, also below 0)."""
    c = F.col(t) if isinstance(t, str) else t
    return c - F.pmod(c, F.lit(size_ms).cast("bigint"))


def is_late(start: Column, watermark_before: Column, size_ms: int) -> Column:
    """A record is late once the watermark has reached its window's last millisecond."""
    return F.coalesce(start + (size_ms - 1) <= watermark_before, F.lit(False))

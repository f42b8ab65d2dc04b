"""Jobs over integer sensor readings (``reading_lines``: ``name,time,value`` lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.text import is_blank, utf16_length
from tallyflow.operators import parsing, routing, running, user
from tallyflow.operators.inactivity import inactivity_alerts
from tallyflow.operators.ordering import OrderRanges, order_ranges
from tallyflow.operators.tokens import COMMA, explode_tokens
from tallyflow.plans.messages import INACTIVITY_MS
from tallyflow.sinks.files import append_table
from tallyflow.sinks.jdbc import append_rows
from tallyflow.sinks.user import Sink, save_through
from tallyflow.sources.tables import load_table

PARTITIONS = 4


def reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "reading_lines")


def good_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_int_readings(reading_lines(spark, data_dir)).good


def line_splits(spark: SparkSession, data_dir: str, table: str = "reading_lines") -> OrderRanges:
    """Order ranges of ``line_id``, read from that one column of the raw table."""
    raw = load_table(spark, data_dir, table).select("line_id")
    return order_ranges(raw, F.col("line_id"))


def field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every comma-separated field text, names and numbers alike."""
    fields = reading_lines(spark, data_dir).select(F.explode(parsing.comma_fields()).alias("field"))
    return fields.groupBy("field").agg(F.count(F.lit(1)).alias("count"))


def comma_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comma-separated field with its position in the line."""
    return explode_tokens(reading_lines(spark, data_dir), COMMA)


def line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each line in UTF-16 code units."""
    return reading_lines(spark, data_dir).select("line_id", utf16_length("line").alias("length"))


def nonblank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that hold something other than Java white space."""
    return reading_lines(spark, data_dir).where(~is_blank("line")).select("line_id", "line")


def parse_int_readings(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Typed readings; lines that do not parse go to ``quarantine_path`` when given."""
    parsed = parsing.parse_int_readings(reading_lines(spark, data_dir))
    if quarantine_path:
        append_table(parsed.bad.select("line_id", "file_name", "line_no", "reason"), quarantine_path)
    return parsed.good


def bad_reading_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, lines that fail to parse, blank lines."""
    staged = parsing.classify_int_lines(reading_lines(spark, data_dir))
    return staged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.col(parsing.REASON)).alias("bad_lines"),
        F.count(F.when(is_blank("line"), 1)).alias("blank_lines"),
    )


def parse_pairs(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """The first two fields of each line as a key and value pair of strings."""
    parsed = parsing.parse_pairs(reading_lines(spark, data_dir))
    if quarantine_path:
        append_table(parsed.bad.select("line_id", "file_name", "line_no", "reason"), quarantine_path)
    return parsed.good


def partition_by_key(spark: SparkSession, data_dir: str, n: int = PARTITIONS) -> DataFrame:
    """Readings hash-partitioned by probe name into ``n`` partitions."""
    r = good_readings(spark, data_dir).select("line_id", "name")
    return routing.partition_by_key(r, n, "name")


def partition_evenly(spark: SparkSession, data_dir: str, n: int = PARTITIONS) -> DataFrame:
    """Readings dealt round-robin over ``n`` partitions."""
    return routing.partition_evenly(good_readings(spark, data_dir).select("line_id", "name"), n)


def partition_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings gathered into partition 0."""
    return routing.partition_single(good_readings(spark, data_dir).select("line_id", "name"))


def running_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading, the whole reading with its probe's highest value so far."""
    return running.running_max_by(good_readings(spark, data_dir), splits=line_splits(spark, data_dir))


def running_max_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading, its own time with its probe's highest value so far."""
    return running.running_max_latest(good_readings(spark, data_dir), splits=line_splits(spark, data_dir))


def reading_disorder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per probe, readings that step back in time and the largest step."""
    return running.disorder_report(good_readings(spark, data_dir), splits=line_splits(spark, data_dir))


def reading_inactivity_counts(
    spark: SparkSession, data_dir: str, timeout_ms: int = INACTIVITY_MS
) -> DataFrame:
    """A probe's lifetime line count whenever it then stays silent for ``timeout_ms``."""
    timed = parsing.keyed_times(reading_lines(spark, data_dir)).good
    splits = line_splits(spark, data_dir)
    return inactivity_alerts(timed, "name", ["line_id"], "time", timeout_ms, splits=splits)


def readings_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's text form, the value of a keyless topic message."""
    r = good_readings(spark, data_dir)
    return r.select("line_id", parsing.reading_text("name", "time", "value").alias("value"))


def readings_index_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One search document per reading, numbers as JSON numbers, index ``test``, type ``data``."""
    r = good_readings(spark, data_dir)
    return r.select(
        "line_id",
        F.lit("test").alias("index_name"),
        F.lit("data").alias("doc_type"),
        F.to_json(F.struct("name", "time", "value")).alias("source"),
    )


def readings_jdbc_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows one append run puts into an empty ``(name, time, value)`` table.

    Every good line gives a row, repeated lines included; ``append_readings``
    performs the write.
    """
    return good_readings(spark, data_dir).select("name", "time", "value")


def append_readings(
    spark: SparkSession,
    data_dir: str,
    url: str,
    table: str,
    properties: dict[str, str],
    quarantine_path: str,
) -> None:
    """Insert every good reading into the JDBC ``table``; bad lines go to ``quarantine_path``."""
    parsed = parsing.parse_int_readings(reading_lines(spark, data_dir))
    append_table(parsed.bad.select("line_id", "file_name", "line_no", "reason"), quarantine_path)
    append_rows(parsed.good.select("name", "time", "value"), url, table, properties)


def load_readings(lines: DataFrame, sink: Sink, quarantine_path: str, place: tuple[str, ...] = ("file_name", "line_no")) -> None:
    """Load every good reading of ``lines`` through a user's sink, with the columns of its ``place``.

    Bad lines go to ``quarantine_path`` with their place and reason.  After a failure the sink
    holds no row of this load.
    """
    parsed = parsing.parse_int_readings(lines, keep=place)
    append_table(parsed.bad.select(*place, "reason"), quarantine_path)
    save_through(parsed.good, sink)


def keep_latest_time_max_value(acc: tuple, row: tuple) -> tuple:
    """An example fold: the key, the new row's time and the greater value."""
    return (acc[0], row[1], max(acc[2], row[2]))


def running_reduce_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each probe's readings folded in line order with a user function, every step emitted."""
    r = good_readings(spark, data_dir)
    return user.running_reduce(
        r,
        "name",
        ["line_id"],
        ["name", "time", "value"],
        keep_latest_time_max_value,
        "line_id LONG, name STRING, time LONG, value LONG",
    )


# DuckDB statements of what the jobs above return, over the same tables
# registered as views under their names.  They restate the rules in plain
# SQL (one window per probe, no chunking) and serve as test oracles.

# Comma fields of a line, trailing empty fields dropped; an empty line is one empty field.
SQL_COMMA_FIELDS = (
    "CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ','), ',') END"
)
# Java white space: ASCII controls, and Unicode space separators except the no-break ones.
SQL_JAVA_WHITESPACE = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{205F}\\x{3000}]"
)
SQL_INT = "'[+-]?[0-9]+'"

GOOD_READINGS_SQL = f"""
WITH f AS (SELECT line_id, file_name, line_no, line, {SQL_COMMA_FIELDS} AS fields FROM reading_lines)
SELECT line_id, fields[1] AS name, TRY_CAST(fields[2] AS BIGINT) AS time, TRY_CAST(fields[3] AS BIGINT) AS value
FROM f
WHERE len(fields) >= 3
  AND regexp_full_match(fields[2], {SQL_INT}) AND TRY_CAST(fields[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(fields[3], {SQL_INT}) AND TRY_CAST(fields[3] AS BIGINT) IS NOT NULL
"""

FIELD_COUNT_SQL = f"""
SELECT field, count(*)::BIGINT AS count
FROM (SELECT unnest({SQL_COMMA_FIELDS}) AS field FROM reading_lines)
GROUP BY field
"""

COMMA_TOKENS_SQL = f"""
SELECT line_id, (generate_subscripts(fields, 1) - 1)::INT AS pos, unnest(fields) AS token
FROM (SELECT line_id, {SQL_COMMA_FIELDS} AS fields FROM reading_lines)
"""

LINE_LENGTHS_SQL = """
SELECT line_id,
       (length(line) + length(regexp_replace(line, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))::INT AS length
FROM reading_lines
"""

NONBLANK_LINES_SQL = f"""
SELECT line_id, line FROM reading_lines
WHERE NOT regexp_full_match(line, '{SQL_JAVA_WHITESPACE}*')
"""

BAD_READING_LINES_REPORT_SQL = f"""
WITH good AS ({GOOD_READINGS_SQL})
SELECT r.file_name, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE g.line_id IS NULL)::BIGINT AS bad_lines,
       count(*) FILTER (WHERE regexp_full_match(r.line, '{SQL_JAVA_WHITESPACE}*'))::BIGINT AS blank_lines
FROM reading_lines r LEFT JOIN good g USING (line_id)
GROUP BY r.file_name
"""

PARSE_PAIRS_SQL = f"""
SELECT line_id, fields[1] AS key, fields[2] AS value
FROM (SELECT line_id, {SQL_COMMA_FIELDS} AS fields FROM reading_lines)
WHERE len(fields) >= 2
"""

RUNNING_MAX_BY_SQL = f"""
WITH g AS ({GOOD_READINGS_SQL}),
b AS (
  SELECT line_id, name,
         max({{'v': value, 'n': -line_id, 't': time}}) OVER (
           PARTITION BY name ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM g)
SELECT line_id, name, best.t AS time, best.v AS value FROM b
"""

RUNNING_MAX_LATEST_SQL = f"""
WITH g AS ({GOOD_READINGS_SQL})
SELECT line_id, name, time,
       max(value) OVER (PARTITION BY name ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM g
"""

READING_DISORDER_REPORT_SQL = f"""
WITH g AS ({GOOD_READINGS_SQL}),
w AS (
  SELECT name, time,
         max(time) OVER (PARTITION BY name ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM g)
SELECT name, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE time < before)::BIGINT AS out_of_order,
       max(before - time) FILTER (WHERE time < before)::BIGINT AS max_disorder_ms
FROM w GROUP BY name
"""

READING_INACTIVITY_COUNTS_SQL = f"""
WITH f AS (SELECT line_id, {SQL_COMMA_FIELDS} AS fields FROM reading_lines),
t AS (
  SELECT line_id, fields[1] AS name, TRY_CAST(fields[2] AS BIGINT) AS time FROM f
  WHERE len(fields) >= 2 AND regexp_full_match(fields[2], {SQL_INT}) AND TRY_CAST(fields[2] AS BIGINT) IS NOT NULL),
w AS (
  SELECT name, time,
         row_number() OVER (PARTITION BY name ORDER BY line_id) AS count,
         lead(time) OVER (PARTITION BY name ORDER BY line_id) AS next_time
  FROM t)
SELECT name, count::BIGINT AS count, (time + 60000)::BIGINT AS fired_at_ms FROM w
WHERE next_time IS NULL OR next_time > time + 60000
"""

READINGS_TO_TOPIC_SQL = f"""
SELECT line_id, 'SensorReading{{name=''' || name || ''', time=' || time || ', value=' || value || '}}' AS value
FROM ({GOOD_READINGS_SQL})
"""

READINGS_JDBC_APPEND_SQL = f"SELECT name, time, value FROM ({GOOD_READINGS_SQL})"

"""Delimited record lines to typed readings, with rejected lines kept aside.

Each parser returns ``Parsed(good, bad)``: ``good`` holds typed rows, ``bad``
holds the input rows that failed, each with a ``reason``.  Both come from one
projection over the input, so a batch job can write both (quarantine) and a
stream can route them inside ``foreachBatch``.  No CSV reader is used: lines
have no header or quoting, extra fields are ignored, and number syntax is the
strict JVM one (see ``tallyflow.functions.text``).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.text import (
    double_text,
    is_blank,
    java_split,
    java_trim,
    parse_decimal,
    parse_long,
)

REASON = "reason"


class Parsed(NamedTuple):
    """Rows that parsed and rows set aside with a reason."""

    good: DataFrame
    bad: DataFrame


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def comma_fields(line: Column | str = "line") -> Column:
    """The comma-separated fields of a line, trailing empty fields dropped."""
    return java_split(line, ",")


def _split(parsed: DataFrame, reason: Column, good_cols: list[Column], input_cols: list[str]) -> Parsed:
    staged = parsed.withColumn(REASON, reason)
    good = staged.where(F.col(REASON).isNull()).select(*good_cols)
    bad = staged.where(F.col(REASON).isNotNull()).select(*input_cols, REASON)
    return Parsed(good, bad)


def _with_fields(lines: DataFrame) -> DataFrame:
    """The input with ``_f``: its comma fields, computed once per line."""
    return lines.select(*lines.columns, comma_fields().alias("_f"))


def classify_int_lines(lines: DataFrame) -> DataFrame:
    """Input lines with ``name``, ``time``, ``value`` and a ``reason`` (null when good)."""
    f = F.col("_f")
    staged = _with_fields(lines).select(
        *lines.columns,
        F.get(f, 0).alias("name"),
        parse_long(F.get(f, 1)).alias("time"),
        parse_long(F.get(f, 2)).alias("value"),
        F.size(f).alias("_n"),
    )
    reason = (
        F.when(is_blank("line"), F.lit("blank line"))
        .when(F.col("_n") < 3, F.lit("fewer than three fields"))
        .when(F.col("time").isNull(), F.lit("time is not a 64-bit integer"))
        .when(F.col("value").isNull(), F.lit("value is not a 64-bit integer"))
    )
    return staged.withColumn(REASON, reason)


def parse_int_readings(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> Parsed:
    """``name,time,value`` lines to ``(name STRING, time BIGINT, value BIGINT)``.

    A line is good when it has at least three fields and fields 2 and 3 are an
    optional sign and ASCII digits fitting 64 bits.  The name is kept exactly
    as written: no trimming, case kept, a byte-order mark kept.
    """
    staged = classify_int_lines(lines)
    good_cols = [F.col(c) for c in keep] + [F.col("name"), F.col("time"), F.col("value")]
    good = staged.where(F.col(REASON).isNull()).select(*good_cols)
    bad = staged.where(F.col(REASON).isNotNull()).select(*lines.columns, REASON)
    return Parsed(good, bad)


def classify_float_lines(lines: DataFrame) -> DataFrame:
    """Input lines with ``id``, ``timestamp``, ``temperature`` and a ``reason`` (null when good)."""
    f = F.col("_f")
    staged = _with_fields(lines).select(
        *lines.columns,
        java_trim(F.get(f, 0)).alias("id"),
        java_trim(F.get(f, 1)).alias("_ts_text"),
        java_trim(F.get(f, 2)).alias("_temp_text"),
        F.size(f).alias("_n"),
    ).select(
        "*",
        parse_long("_ts_text").alias("timestamp"),
        parse_decimal("_temp_text").alias("temperature"),
    )
    reason = (
        F.when(java_trim("line") == "", F.lit("empty line"))
        .when(F.col("_n") < 3, F.lit("fewer than three fields"))
        .when(F.col("timestamp").isNull(), F.lit("timestamp is not a 64-bit integer"))
        .when(F.col("temperature").isNull(), F.lit("temperature is not a decimal number"))
    )
    return staged.withColumn(REASON, reason)


def parse_float_readings(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> Parsed:
    """``id, timestamp, temperature`` lines to ``(id STRING, timestamp BIGINT, temperature DOUBLE)``.

    The first three fields are trimmed of characters at or below U+0020
    (spaces, tabs, carriage returns).  The timestamp is a 64-bit integer and
    the temperature any decimal ``Double.parseDouble`` reads, NaN included.
    """
    staged = classify_float_lines(lines)
    good_cols = [F.col(c) for c in keep] + [F.col("id"), F.col("timestamp"), F.col("temperature")]
    good = staged.where(F.col(REASON).isNull()).select(*good_cols)
    bad = staged.where(F.col(REASON).isNotNull()).select(*lines.columns, REASON)
    return Parsed(good, bad)


def parse_pairs(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> Parsed:
    """The first two comma-separated fields as a ``(key, value)`` pair of strings."""
    f = F.col("_f")
    staged = _with_fields(lines).select(
        *lines.columns,
        F.get(f, 0).alias("key"),
        F.get(f, 1).alias("value"),
        F.size(f).alias("_n"),
    )
    reason = F.when(F.col("_n") < 2, F.lit("fewer than two fields"))
    good_cols = [F.col(c) for c in keep] + [F.col("key"), F.col("value")]
    return _split(staged, reason, good_cols, lines.columns)


def keyed_times(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> Parsed:
    """A key (field 1, as written) and an integer time (field 2) per line.

    The inactivity jobs need only these two fields, so a line with a bad value
    field still counts.
    """
    f = F.col("_f")
    staged = _with_fields(lines).select(
        *lines.columns,
        F.get(f, 0).alias("name"),
        parse_long(F.get(f, 1)).alias("time"),
        F.size(f).alias("_n"),
    )
    reason = (
        F.when(F.col("_n") < 2, F.lit("fewer than two fields"))
        .when(F.col("time").isNull(), F.lit("time is not a 64-bit integer"))
    )
    good_cols = [F.col(c) for c in keep] + [F.col("name"), F.col("time")]
    return _split(staged, reason, good_cols, lines.columns)


def reading_text(name: Column | str, time: Column | str, value: Column | str) -> Column:
    """The text form of an integer reading: ``SensorReading{name='aaa', time=1, value=119}``."""
    return F.concat(
        F.lit("SensorReading{name='"),
        _c(name),
        F.lit("', time="),
        _c(time).cast("string"),
        F.lit(", value="),
        _c(value).cast("string"),
        F.lit("}"),
    )


def temperature_text(id_: Column | str, timestamp: Column | str, temperature: Column | str) -> Column:
    """The text form of a float reading: ``SensorReading(4,1577718250,30.0)``."""
    return F.concat(
        F.lit("SensorReading("),
        _c(id_),
        F.lit(","),
        _c(timestamp).cast("string"),
        F.lit(","),
        double_text(_c(temperature)),
        F.lit(")"),
    )

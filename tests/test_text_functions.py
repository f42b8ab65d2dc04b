"""JVM string semantics of the column functions, against a plain-Python model."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyflow.functions.text import (
    double_text,
    is_blank,
    java_split,
    java_trim,
    parse_decimal,
    parse_long,
    utf16_length,
)


def py_split(s: str, sep: str) -> list[str]:
    """String.split with trailing empty strings removed."""
    if s == "":
        return [""]
    parts = re.split(sep, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first().r


def test_split_edge_cases(spark):
    cases = {"a,,b,,": ["a", "", "b"], ",a": ["", "a"], ",,": [], "": [""], "a": ["a"]}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.r for r in df.select("v", java_split("v", ",").alias("r")).collect()}
    assert got == cases


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=", \ta", max_size=12), min_size=1, max_size=20))
def test_split_matches_model(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "v string")
    for pattern in [",", " ", "\t"]:
        got = [r.r for r in df.select(java_split("v", pattern).alias("r")).collect()]
        assert got == [py_split(s, pattern) for s in lines]


def test_blank_follows_java_whitespace(spark):
    # U+2003 (em space) is white space; U+00A0, U+2007, U+202F (no-break spaces) are not.
    cases = {"": True, " ": True, "\t": True, "\u2003": True, "\x1c": True, " \t\u2003": True,
             "\u00a0": False, "\u2007": False, "\u202f": False, "a": False, " a ": False}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.r for r in df.select("v", is_blank("v").alias("r")).collect()}
    assert got == cases


def test_utf16_length(spark):
    assert one(spark, utf16_length, "\U0001F600") == 2
    assert one(spark, utf16_length, "aaa,1,119") == 9
    assert one(spark, utf16_length, "\ufeffaaa,1,2") == 8
    assert one(spark, utf16_length, "") == 0


def test_trim_removes_controls_and_spaces(spark):
    assert one(spark, java_trim, " \t 27.5\r") == "27.5"
    assert one(spark, java_trim, "\u00a0x\u00a0") == "\u00a0x\u00a0"


def test_parse_long_is_strict(spark):
    # Made-up number texts, several deliberately malformed.
    cases = {"1": 1, "+7": 7, "-12": -12, "007": 7, " 1": None, "1.0": None, "n/a": None,
             "9223372036854775807": 2**63 - 1, "9223372036854775808": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.r for r in df.select("v", parse_long("v").alias("r")).collect()}
    assert got == cases


def test_parse_decimal_java_syntax(spark):
    good = {"27": 27.0, "27.35": 27.35, "2.74E1": 27.4, "27.": 27.0, ".5": 0.5, "-3e-2": -0.03}
    bad = ["n/a", "", "1,5", "0x10", "27.3.5", "e5"]
    df = spark.createDataFrame([(k,) for k in [*good, *bad]], "v string")
    got = {r.v: r.r for r in df.select("v", parse_decimal("v").alias("r")).collect()}
    assert {k: got[k] for k in good} == good
    assert all(got[k] is None for k in bad)
    assert str(one(spark, parse_decimal, "NaN")) == "nan"


def test_double_text_matches_java(spark):
    cases = [(30.0, "30.0"), (27.35, "27.35"), (1e7, "1.0E7"), (9999999.0, "9999999.0"),
             (0.001, "0.001"), (2.5e-4, "2.5E-4"), (float("nan"), "NaN")]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v double")
    got = [r.r for r in df.select(double_text("v").alias("r")).collect()]
    assert got == [t for _, t in cases]

"""Text and number column expressions with JVM string semantics.

Record lines in this domain were produced and consumed by JVM programs, so
splitting, trimming, blank tests, lengths and number syntax follow
``java.lang.String`` and ``Long``/``Double`` parsing rather than Spark's own
(more lenient) casts.  Everything here is a built-in Spark expression, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only: the text Long.parseLong accepts.
INT_TEXT = r"\A[+-]?[0-9]+\z"

# Decimal text accepted by Double.parseDouble (hexadecimal forms aside):
# optional sign, NaN, Infinity, or digits with an optional point and exponent,
# and an optional float/double suffix letter.
JAVA_DECIMAL_TEXT = (
    r"\A[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?)\z"
)

# Characters String.trim removes: everything at or below U+0020.
_TRIM_EDGES = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Separator patterns that match exactly one character of a fixed set, with
# that set: for these the trailing separators can be trimmed without a regex.
_SINGLE_CHAR_PATTERNS = {
    ",": ",",
    " ": " ",
    "\t": "\t",
    "[ \\t\\n\\x0B\\f\\r]": " \t\n\x0b\x0c\r",
}


def java_split(text: Column | str, pattern: str) -> Column:
    """``String.split(pattern)``: split on every match, drop trailing empty strings.

    An empty input gives ``[""]``; an input made only of separators gives ``[]``.
    Spark's ``split`` keeps trailing empty strings, so the trailing run of
    separators is removed first: with a character-set trim for one-character
    separators, else with a regular expression.  ``pattern`` is a Java regex.
    """
    t = _col(text)
    chars = _SINGLE_CHAR_PATTERNS.get(pattern)
    if chars is not None:
        stripped = F.rtrim(t, F.lit(chars))
    else:
        stripped = F.regexp_replace(t, f"(?:{pattern})+\\z", "")
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def java_trim(text: Column | str) -> Column:
    """``String.trim``: remove leading and trailing characters at or below U+0020.

    Spark's ``trim`` removes spaces only, so tabs and carriage returns would stay.
    """
    return F.regexp_replace(_col(text), _TRIM_EDGES, "")


def is_blank(text: Column | str) -> Column:
    """True for an empty string or one made only of Java white space.

    ``\\p{javaWhitespace}`` is ``Character.isWhitespace``: ASCII controls
    tab..CR and U+001C..U+001F, plus Unicode space, line and paragraph
    separators except the no-break spaces U+00A0, U+2007 and U+202F.
    """
    return _col(text).rlike(r"\A\p{javaWhitespace}*\z")


def utf16_length(text: Column | str) -> Column:
    """``String.length``: the number of UTF-16 code units (a character above U+FFFF counts 2)."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("int")


def parse_long(text: Column | str) -> Column:
    """``Long.parseLong``: an optional sign and ASCII digits fitting 64 bits, else null.

    Spark's cast would also accept surrounding spaces, so the syntax is checked first.
    """
    t = _col(text)
    return F.when(t.rlike(INT_TEXT), t.try_cast("bigint"))


def parse_decimal(text: Column | str) -> Column:
    """``Double.parseDouble`` on already-trimmed text, else null."""
    t = _col(text)
    return F.when(t.rlike(JAVA_DECIMAL_TEXT), t.try_cast("double"))


def double_text(value: Column | str) -> Column:
    """``Double.toString``: ``30.0``, ``27.35``, ``1.0E7``, ``2.5E-4``, ``NaN``.

    Spark renders doubles in this form already; the function names the intent.
    """
    return _col(value).cast("string")

"""Column expressions shared by the operators."""

from tallyflow.functions.text import (
    INT_TEXT,
    JAVA_DECIMAL_TEXT,
    double_text,
    is_blank,
    java_split,
    java_trim,
    parse_decimal,
    parse_long,
    utf16_length,
)

__all__ = [
    "INT_TEXT",
    "JAVA_DECIMAL_TEXT",
    "double_text",
    "is_blank",
    "java_split",
    "java_trim",
    "parse_decimal",
    "parse_long",
    "utf16_length",
]

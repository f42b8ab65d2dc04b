"""Tokenizers and word counts over text lines.

Tokenizers follow ``String.split``: a separator pattern, trailing empty
tokens dropped, an empty line giving one empty token.  The normalized
tokenizer lower-cases and keeps maximal runs of ASCII word characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import java_split

# Separator patterns used by the text jobs (Java regular expressions).
SPACE = " "
TAB = "\t"
COMMA = ","
WHITESPACE_CHAR = "[ \\t\\n\\x0B\\f\\r]"  # one of the six ASCII white-space characters

# Words of the normalized count: runs of ASCII letters, digits and underscore.
ASCII_WORD = "[a-z0-9_]+"


def explode_tokens(
    lines: DataFrame,
    pattern: str,
    line_col: str = "line",
    keep: tuple[str, ...] = ("line_id",),
    token_col: str = "token",
    drop_empty: bool = False,
) -> DataFrame:
    """One row per token with its 0-based position ``pos`` in the line's split."""
    out = lines.select(*keep, F.posexplode(java_split(line_col, pattern)).alias("pos", token_col))
    if drop_empty:
        out = out.where(F.col(token_col) != "")
    return out


def normalized_words(text: Column | str) -> Column:
    """Lower-case (locale-independent), then take maximal runs of ASCII word characters."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(t), F.lit(ASCII_WORD), 0)


def count_tokens(tokens: DataFrame, token_col: str = "token", out_col: str = "word") -> DataFrame:
    """Occurrences per distinct token; the aggregate combines map-side before the shuffle."""
    return tokens.groupBy(F.col(token_col).alias(out_col)).agg(F.count(F.lit(1)).alias("count"))


def word_count(lines: DataFrame, pattern: str = SPACE, line_col: str = "line") -> DataFrame:
    """Count every token of ``pattern``-separated lines, exactly as written."""
    tokens = lines.select(F.explode(java_split(line_col, pattern)).alias("token"))
    return count_tokens(tokens)


def normalized_word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Count lower-cased ASCII words; everything else separates."""
    words = lines.select(F.explode(normalized_words(line_col)).alias("token"))
    return count_tokens(words)


def count_window_sums(tokens: DataFrame, size: int = 10, token_col: str = "token") -> DataFrame:
    """Per token, one row each time ``size`` more occurrences have arrived.

    Each complete group of ``size`` occurrences sums to ``size``, and partial
    groups never fire, so the rows depend only on the token's total count:
    ``floor(k / size)`` rows numbered from 1.  No ordering or state is needed
    in batch; the stream form keeps per-token counts as state.
    """
    counts = count_tokens(tokens, token_col)
    full = counts.where(F.col("count") >= size)
    return full.select(
        "word",
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.floor(F.col("count") / size))).alias("window_no"),
        F.lit(size).cast("bigint").alias("count"),
    )


def sliding_window_counts(
    tokens: DataFrame, time_ms: Column, size_ms: int, slide_ms: int, token_col: str = "token"
) -> DataFrame:
    """Occurrences per token in windows ``[s, s + size)`` for every multiple ``s`` of ``slide``.

    Each occurrence is expanded to the ``size / slide`` windows holding it, and
    the expanded rows are combined map-side before the shuffle.
    """
    per = size_ms // slide_ms
    last = time_ms - F.pmod(time_ms, F.lit(slide_ms).cast("bigint"))
    staged = tokens.select(
        F.col(token_col).alias("word"),
        F.explode(F.sequence(F.lit(0), F.lit(per - 1))).alias("_k"),
        last.alias("_last"),
    )
    start = F.col("_last") - F.col("_k").cast("bigint") * slide_ms
    return staged.groupBy("word", start.alias("window_start_ms")).agg(
        F.count(F.lit(1)).alias("count")
    ).select(
        "word",
        "window_start_ms",
        (F.col("window_start_ms") + size_ms).alias("window_end_ms"),
        "count",
    )


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words (ties broken by word): a distributed top-k."""
    return counts.orderBy(F.col("count").desc(), F.col("word")).limit(k)


def top_words_of(counts: DataFrame, group: str, k: int) -> DataFrame:
    """The ``k`` most frequent words of each group by ``rank`` from 1, equal counts in ASCII order.

    Each task first keeps its own best ``k``, so few rows move.
    """
    rank = F.row_number().over(Window.partitionBy(group).orderBy(F.desc("count"), "word"))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select(group, "rank", "word", "count")

"""Jobs over text lines (``text_lines``) and the document collection (``documents``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.text import java_split
from tallyflow.operators import routing, tokens
from tallyflow.operators.running import running_count
from tallyflow.plans.readings import line_splits
from tallyflow.sources.tables import load_table

COUNT_WINDOW = 10
TOP_WORDS = 10
TOP_K = 100


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "text_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated token, case and punctuation kept."""
    return tokens.word_count(text_lines(spark, data_dir), tokens.SPACE)


def word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of lower-cased ASCII words."""
    return tokens.normalized_word_count(text_lines(spark, data_dir))


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized word counts over every document, whole texts.

    Line feeds separate words like any other non-word character, so the text
    is tokenized whole rather than line by line.
    """
    docs = load_table(spark, data_dir, "documents", spread=True, spread_by=("doc_id",)).select("text")
    return tokens.normalized_word_count(docs, line_col="text")


def nonempty_space_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-separated tokens with their positions, empty tokens dropped."""
    return tokens.explode_tokens(text_lines(spark, data_dir), tokens.SPACE, drop_empty=True)


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token occurrence, how often that token has occurred so far."""
    t = tokens.explode_tokens(text_lines(spark, data_dir), tokens.SPACE, token_col="word")
    splits = line_splits(spark, data_dir, "text_lines")
    counted = running_count(t, "word", ["line_id", "pos"], "line_id", splits=splits)
    return counted.select("line_id", "pos", "word", "count")


def count_window_word_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-empty token, a sum of 10 for each complete group of ten occurrences."""
    lines = text_lines(spark, data_dir)
    t = lines.select(F.explode(java_split("line", tokens.SPACE)).alias("token")).where("token != ''")
    return tokens.count_window_sums(t, COUNT_WINDOW)


def _arrival_ms(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_t", F.unix_millis("received_at"))


def sliding_word_count_2s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tab-separated tokens per 2-second window sliding every second, by arrival time."""
    lines = _arrival_ms(text_lines(spark, data_dir))
    t = lines.select("_t", F.explode(java_split("line", tokens.TAB)).alias("token"))
    return tokens.sliding_window_counts(t, F.col("_t"), 2000, 1000)


def sliding_word_count_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space-separated tokens per 5-second window sliding every second."""
    lines = _arrival_ms(text_lines(spark, data_dir))
    t = lines.select("_t", F.explode(java_split("line", tokens.WHITESPACE_CHAR)).alias("token"))
    return tokens.sliding_window_counts(t, F.col("_t"), 5000, 1000)


def top_words_approx(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent normalized words with their counts.

    Counts are exact (a partial-aggregated ``groupBy``), and the top-k is taken
    per partition before the final merge, so only ``k`` rows per task move.
    """
    counts = tokens.normalized_word_count(text_lines(spark, data_dir))
    return tokens.top_words(counts, k).select("word", F.col("count").alias("approx_count"))


def top_words_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent normalized words of each minute of arrival.

    ``streaming.jobs.top_words_stream`` gives the same rows live, each minute as it closes.
    """
    t = F.unix_millis("received_at")
    minute = (t - F.pmod(t, F.lit(60_000))).alias("minute_start_ms")
    words = text_lines(spark, data_dir).select(minute, F.explode(tokens.normalized_words("line")).alias("word"))
    return tokens.top_words_of(words.groupBy("minute_start_ms", "word").agg(F.count("*").alias("count")), "minute_start_ms", TOP_WORDS)


def tag_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line with the index of the task that handled it."""
    return routing.tag_partitions(text_lines(spark, data_dir).select("line_id", "line"))


# DuckDB statements of what the jobs above return (test oracles).

def _sql_split(sep_chars: str, sep_regex: str) -> str:
    """String.split on a one-character separator set, trailing empty tokens dropped."""
    return (
        f"CASE WHEN line = '' THEN [''] WHEN rtrim(line, {sep_chars}) = '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array(rtrim(line, {sep_chars}), {sep_regex}) END"
    )


SQL_SPACE_TOKENS = _sql_split("' '", "' '")
SQL_TAB_TOKENS = _sql_split("chr(9)", "'\\t'")
SQL_WHITESPACE_TOKENS = _sql_split(
    "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)", "'[ \\t\\n\\x0B\\f\\r]'"
)

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({SQL_SPACE_TOKENS}) AS word FROM text_lines) GROUP BY word
"""

WORD_COUNT_NORMALIZED_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(lower(line), '[a-z0-9_]+')) AS word FROM text_lines) GROUP BY word
"""

DOCUMENT_WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word
"""

NONEMPTY_SPACE_TOKENS_SQL = f"""
SELECT line_id, pos, token FROM (
  SELECT line_id, (generate_subscripts(t, 1) - 1)::INT AS pos, unnest(t) AS token
  FROM (SELECT line_id, {SQL_SPACE_TOKENS} AS t FROM text_lines))
WHERE token <> ''
"""

RUNNING_WORD_COUNT_SQL = f"""
WITH t AS (
  SELECT line_id, (generate_subscripts(t, 1) - 1)::INT AS pos, unnest(t) AS word
  FROM (SELECT line_id, {SQL_SPACE_TOKENS} AS t FROM text_lines))
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos)::BIGINT AS count FROM t
"""

COUNT_WINDOW_WORD_SUM_SQL = f"""
WITH c AS (
  SELECT word, count(*) AS n FROM (SELECT unnest({SQL_SPACE_TOKENS}) AS word FROM text_lines)
  WHERE word <> '' GROUP BY word)
SELECT word, unnest(range(1, n // 10 + 1))::BIGINT AS window_no, 10::BIGINT AS count FROM c WHERE n >= 10
"""


def _sliding_sql(tokens: str, size_ms: int) -> str:
    return f"""
WITH t AS (
  SELECT unnest({tokens}) AS word, epoch_us(received_at) // 1000 AS ms FROM text_lines),
w AS (
  SELECT word, ms - ms % 1000 - k * 1000 AS window_start_ms
  FROM t, range(0, {size_ms // 1000}) AS r(k))
SELECT word, window_start_ms::BIGINT AS window_start_ms, (window_start_ms + {size_ms})::BIGINT AS window_end_ms,
       count(*)::BIGINT AS count
FROM w GROUP BY word, window_start_ms
"""


SLIDING_WORD_COUNT_2S_SQL = _sliding_sql(SQL_TAB_TOKENS, 2000)
SLIDING_WORD_COUNT_5S_SQL = _sliding_sql(SQL_WHITESPACE_TOKENS, 5000)

TOP_WORDS_PER_MINUTE_SQL = """
WITH w AS (SELECT epoch_ms(date_trunc('minute', received_at)) AS minute_start_ms, unnest(regexp_extract_all(lower(line), '[a-z0-9_]+')) AS word FROM text_lines),
c AS (SELECT minute_start_ms, word, count(*)::BIGINT AS count FROM w GROUP BY ALL)
SELECT minute_start_ms, row_number() OVER (PARTITION BY minute_start_ms ORDER BY count DESC, word)::INT AS rank, word, count
FROM c QUALIFY rank <= 10
"""

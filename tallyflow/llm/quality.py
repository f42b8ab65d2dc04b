"""Quality rules: one table of thresholds, compiled into one projection of built-in functions.

Each rule names a measure of a text and the range in which it passes.  A document is kept
if it passes the base test and all rules.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.tables import read_documents, whole_text

# Characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# Frequent words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in that is was for it with as be by on not he his but at are this have from or had an they which you were "
    "le la les de des du et un une que qui en dans pour par sur pas est au avec ce il "
    "der die das und den von zu mit sich auf für ist im dem nicht ein eine als auch es "
    "el los las y una se por con para como más del al su lo"
).split()
LEAST_WORDS = 50
LARGEST_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie between ``low`` and ``high``; None leaves a side open."""

    name: str
    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("word length", "mean_word_length", 2, 12),
    Rule("symbols per word", "symbol_ratio", None, 0.1),
    Rule("stop words", "stop_word_ratio", 0.05, None),
    Rule("repeated lines", "dup_line_ratio", None, 0.4),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    spaced = F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of three words that occur more than once.

    Windows are sorted by their hash, so that equal ones are neighbours.
    """

    def window(i: Column) -> Column:
        return F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("key"), i.alias("at"))

    def shared(windows: Column) -> Column:
        key = lambda j: F.get(windows, j)["key"]
        return F.filter(windows, lambda w, j: F.coalesce(w["key"] == key(j - 1), F.lit(False)) | F.coalesce(w["key"] == key(j + 1), F.lit(False)))

    def covered(found: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.transform(found, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))))

    windows = F.array_sort(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(windows, lambda w: covered(shared(w))))


def text_measures(text: Column) -> Column:
    """Counts and ratios of a text as one struct."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, WHITE_SPACE, "") != "")
    stop_words = F.array(*[F.lit(w) for w in STOP_WORDS])

    def measure(words: Column) -> Column:
        n = F.size(words)
        return F.struct(
            n.cast("long").alias("n_words"),
            F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.size(lines).cast("long").alias("n_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.array_contains(stop_words, F.lower(w)))).cast("long").alias("n_stop_words"),
        )

    return let(words_of(text), measure)


def _ratio(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def passes(rules: tuple[Rule, ...]) -> Column:
    """The rules as one condition on the measures."""
    verdict = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            verdict &= F.col(rule.measure) >= rule.low
        if rule.high is not None:
            verdict &= F.col(rule.measure) <= rule.high
    return verdict


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with a struct ``quality`` of all measures, ``base_failed`` and ``kept``.

    A null text is an empty one, which fails the base test.  Columns of ``docs`` keep their
    names and values, except one named ``quality``, which is replaced.
    """
    others = [F.col(c) for c in docs.columns if c != "quality"]
    measured = docs.select(F.struct(*others).alias("row"), text_measures(whole_text(text)).alias("m")).select("row", "m.*")
    ratios = measured.select(
        "*",
        _ratio("word_chars", "n_words").alias("mean_word_length"),
        _ratio("n_symbols", "n_words").alias("symbol_ratio"),
        _ratio("n_stop_words", "n_words").alias("stop_word_ratio"),
        _ratio("n_dup_lines", "n_lines").alias("dup_line_ratio"),
        ((F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > LARGEST_REPEATED_PERCENT * F.col("n_words"))).alias("base_failed"),
    )
    judged = ratios.withColumn("kept", ~F.col("base_failed") & passes(rules))
    return judged.select("row.*", F.struct(*[c for c in judged.columns if c != "row"]).alias("quality"))


def good_documents(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged in all columns."""
    return judge(docs.select(F.struct("*").alias("doc")), f"doc.`{text}`", rules).where("quality.kept").select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict of every document."""
    return judge(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")],
        *[f"quality.{c}" for c in ("mean_word_length", "symbol_ratio", "stop_word_ratio", "dup_line_ratio")],
    )

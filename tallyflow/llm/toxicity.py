"""Toxic passages: stretches of text whose words speak for toxicity more than chance allows.

A word's score is the log-odds of its longest known beginning between toxic and clean
training texts, drawn towards the overall odds by a Dirichlet prior.  Beginnings carry over
to word forms that training never saw.  Only words at least ``TELLING`` in favour of toxicity
add to a passage, once each per text; every other word costs it ``WORD_COST``.  One scan over
a text finds all passages of maximal score.

Chance passages of clean texts have an extreme-value distribution, whose two parameters are
estimated from the training texts.  It turns a passage's score into evidence that does not
grow with the length of the text, and a logistic curve turns the evidence of all passages
into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.tables import read_documents, stored, whole_text
from tallyflow.sources.tables import table_path

# The model is fitted to at most this many labelled texts.
TRAINING_ROWS = 20_000
# Word beginnings are counted up to this many characters; whole shorter words count as well.
LONGEST_BEGINNING = 14
# Texts that must share a word beginning before it gets a score of its own.
LEAST_TEXTS = 3
# Strength of the prior, in texts.
PRIOR_TEXTS = 3.0
TELLING = 2.0
WORD_COST = 0.05
# Totals no further apart are equal; sums of costs carry rounding errors.
ROUNDING = 1e-9
PREDICTED_FROM = 0.3
WORD = re.compile(r"\w+")
PASSAGES = "array<struct<start:int,end:int,score:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """``scores`` of telling word beginnings, with 0 where a longer beginning is not telling.

    ``decay`` and ``density`` describe chance passages: a clean text of n words holds
    ``density * n * exp(-decay * s)`` passages that score s or more.
    """

    scores: dict[str, float]
    decay: float
    density: float
    intercept: float
    slope: float


def beginnings(word: str) -> list[str]:
    """The beginnings of a word, shortest first; the last one of a short word marks its end."""
    marked = word[:LONGEST_BEGINNING] + " "
    return [marked[:n] for n in range(1, min(len(marked), LONGEST_BEGINNING) + 1)]


def maximal_passages(scored: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal-scoring stretches: first word, last word, score.

    ``scored`` lists the words that add to a score by position; the words between them cost
    ``WORD_COST`` each.  A stretch is maximal if no part of it scores more, and no longer
    stretch with that property contains it.
    """
    found: list[tuple[float, float, int, int, int]] = []
    total, last = 0.0, -1
    for at, score in scored:
        total -= WORD_COST * (at - last - 1)
        left, first, last = total, at, at
        total += score
        before = len(found) - 1
        while True:
            # Nearest earlier stretch that starts from no higher total; each one knows its own.
            while before >= 0 and found[before][0] > left + ROUNDING:
                before = found[before][4]
            if before < 0 or found[before][1] >= total - ROUNDING:
                found.append((left, total, first, at, before))
                break
            left, _, first, _, earlier = found[before]
            del found[before:]
            before = earlier
    return [(first, end, right - left) for left, right, first, end, _ in found]


def word_scorer(scores: dict[str, float]) -> Callable[[str], float]:
    """The score of a word in any case: that of its longest beginning in ``scores``, else 0."""

    heads = {b[:3] for b in scores}

    @lru_cache(maxsize=1 << 16)
    def score(word: str) -> float:
        word = word[:LONGEST_BEGINNING].lower() + " "
        if word[:3] not in heads and word[:2] not in heads and word[:1] not in heads:
            return 0.0
        return next((scores[b] for b in reversed(beginnings(word[:-1])) if b in scores), 0.0)

    return score


def toxic_passages(text: str, score: Callable[[str], float]) -> tuple[int, list[tuple[int, int, float]]]:
    """The number of words of a text, and its passages: start, end (code points), score."""
    n_words, telling, places, seen = 0, [], {}, set()
    for n_words, match in enumerate(WORD.finditer(text), 1):
        added = score(match.group())
        if added and (word := match.group().lower()) not in seen:
            seen.add(word)
            telling.append((n_words, added))
            places[n_words] = match.span()
    return n_words, [(places[a][0], places[b][1], s) for a, b, s in maximal_passages(telling)]


def find_passages(text: Column, scores: dict[str, float]) -> Column:
    """STRUCT of the number of words of a text and its passages."""
    passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = word_scorer(scores)
        for column in columns:
            counts, found = [], []
            for value in column:
                n_words, passages = toxic_passages(value.as_py(), score)
                counts.append(n_words)
                found.append([{"start": a, "end": b, "score": s} for a, b, s in passages])
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, pa.list_(passage))], names=["n_words", "passages"])

    return F.arrow_udf(scan, f"struct<n_words:long,passages:{PASSAGES}>")(F.coalesce(text, F.lit("")))


def telling_beginnings(counts: list[Row], toxic: int, clean: int) -> dict[str, float]:
    """Scores of word beginnings from ``beginning``, ``toxic`` and ``clean`` (texts that hold it).

    Only what changes the score of a word is kept.
    """
    share = toxic / (toxic + clean)
    overall = math.log(share / (1 - share))
    kept: dict[str, float] = {}
    for c in sorted(counts, key=lambda c: len(c.beginning)):
        odds = math.log((c.toxic + PRIOR_TEXTS * share) / (c.clean + PRIOR_TEXTS * (1 - share))) - overall
        score = odds if odds >= TELLING else 0.0
        shorter = next((kept[c.beginning[:n]] for n in range(len(c.beginning) - 1, 0, -1) if c.beginning[:n] in kept), 0.0)
        if score != shorter:
            kept[c.beginning] = score
    return kept


def count_beginnings(texts: DataFrame) -> DataFrame:
    """In how many toxic and clean texts each word beginning occurs; rare ones are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic")):
                words = set(WORD.findall(text.as_py().lower()))
                seen[toxic.as_py()].update({b for w in words for b in beginnings(w)})
        every = list(seen[0] | seen[1])
        numbers = [pa.array([side[b] for b in every], pa.int64()) for side in (seen[1], seen[0])]
        yield pa.RecordBatch.from_arrays([pa.array(every, pa.string()), *numbers], names=["beginning", "toxic", "clean"])

    parts = texts.select("text", "toxic").mapInArrow(count, "beginning string, toxic long, clean long")
    return parts.groupBy("beginning").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") + F.col("clean") >= LEAST_TEXTS)


def evidence(found: Column, decay: float, density: float) -> Column:
    """How far the passages of a text exceed what chance gives a text of its length."""
    expected = F.log(F.greatest(found["n_words"] * density, F.lit(1.0)))
    return F.aggregate(found["passages"], F.lit(0.0), lambda total, p: total + F.greatest(p["score"] * decay - expected, F.lit(0.0)))


def logistic_curve(groups: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Intercept and slope of the probability of a positive row, from (value, rows, positive rows).

    Newton's method; one row of each kind at the average value keeps the curve finite.
    """
    n, positive = sum(g[1] for g in groups), sum(g[2] for g in groups)
    mean = sum(g[0] * g[1] for g in groups) / n if n else 0.0
    groups = [*groups, (mean, 2, 1)]
    a, b = math.log((positive + 1) / (n - positive + 1)), 0.0
    for _ in range(50):
        g0 = g1 = h00 = h01 = h11 = 0.0
        for x, rows, yes in groups:
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, a + b * x))))
            w = rows * p * (1 - p)
            g0, g1 = g0 + yes - rows * p, g1 + (yes - rows * p) * x
            h00, h01, h11 = h00 + w, h01 + w * x, h11 + w * x * x
        det = h00 * h11 - h01 * h01
        if det <= 1e-12 * h00 * h11:
            break
        da, db = (h11 * g0 - h01 * g1) / det, (h00 * g1 - h01 * g0) / det
        a, b = a + max(-2.0, min(2.0, da)), b + max(-2.0, min(2.0, db))
        if abs(da) + abs(db) < 1e-9:
            break
    return a, b


def fit(labelled: DataFrame) -> ToxicityModel:
    """A model from rows of ``text`` and ``toxic`` (0 or 1); equal texts count once.

    Pass at most ``TRAINING_ROWS`` rows.  Without rows of both kinds the model knows no telling
    words, and its probability is the share of toxic rows (one half without any row).
    """
    texts = stored(
        labelled.where("toxic IN (0, 1)").groupBy(whole_text().alias("text")).agg(F.max("toxic").cast("int").alias("toxic")), "labelled"
    )
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    scores = telling_beginnings(count_beginnings(texts).collect(), toxic, clean) if toxic and clean else {}
    scanned = stored(texts.select("toxic", find_passages(F.col("text"), scores).alias("found")), "scanned")

    # Passages of clean texts beyond the least possible score fall off exponentially.
    total = F.aggregate("found.passages", F.lit(0.0), lambda total, p: total + p["score"])
    chance = scanned.where("toxic = 0").select("found.n_words", F.size("found.passages").alias("n"), total.alias("score"))
    words, n, score = chance.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_words", "n", "score")]).first()
    decay = (n + 1) / (score - n * TELLING + 1)
    density = (n + 1) * math.exp(decay * TELLING) / (words + 1)

    # Evidence in tenths, up to 100: a table of at most 1,001 rows.
    step = F.least(F.round(evidence(F.col("found"), decay, density), 1), F.lit(100.0))
    groups = scanned.groupBy(step.alias("value")).agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).collect()
    return ToxicityModel(scores, decay, density, *logistic_curve([tuple(g) for g in groups]))


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``toxicity``: ``score`` (0 to 1), ``n_words`` and ``passages``.

    A null text is an empty one.  Columns of ``docs`` keep their names and values, except one
    named ``toxicity``, which is replaced.
    """
    found = F.col("found")
    amount = F.least(evidence(found, model.decay, model.density), F.lit(100.0))
    score = 1 / (1 + F.exp(-(amount * model.slope + model.intercept)))
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != "toxicity"]).alias("row"), find_passages(F.col(text), model.scores).alias("found"))
    return rows.select("row.*", F.struct(score.alias("score"), found["n_words"].alias("n_words"), found["passages"].alias("passages")).alias("toxicity"))


def held_out() -> Column:
    """Whether a document's label is kept from training, to measure the model on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document by a model of the labels that are not held out."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(F.col("toxic").isNotNull() & ~held_out())
    chosen = labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(TRAINING_ROWS)
    model = fit(docs.join(F.broadcast(chosen), "doc_id"))
    score = F.col("toxicity.score")
    return score_texts(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        score.alias("score"),
        (score >= PREDICTED_FROM).cast("int").alias("predicted"),
        F.size("toxicity.passages").alias("n_passages"),
    )

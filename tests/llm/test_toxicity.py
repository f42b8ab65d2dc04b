"""Toxic passages: the scan against all stretches, and the model on held-out texts.

The texts and their insults are made up for the tests.
"""

from __future__ import annotations

import random

from hypothesis import example, given
from hypothesis import strategies as st

from tallyflow.llm import toxicity

SCHEMA = "doc_id long, text string, toxic int, n_words string, toxicity string"


def made_up_texts(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abdeilmnorstu", k=rng.randrange(2, 9))) for _ in range(3000)]
    rows = []
    for i in range(n):
        text, toxic = rng.choices(words, k=rng.randrange(5, 200)), int(i % 6 == 0)
        for _ in range(4 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["Zwork", "zworks,", "qxfool", "QXFOOLISH"]))
        rows.append((i, " ".join(text), toxic, "own", "old"))
    return rows


def maximal_by_definition(scored, cost):
    """Maximal stretches: split around the best stretch, then look on both sides of it."""
    if not scored:
        return []
    best = None
    for i in range(len(scored)):
        total = 0.0
        for j in range(i, len(scored)):
            total += scored[j][1] - (cost * (scored[j][0] - scored[j - 1][0] - 1) if j > i else 0)
            if best is None or total > best[0] + 1e-9:
                best = (total, i, j)
    total, i, j = best
    inner = [(scored[i][0], scored[j][0], round(total, 6))]
    return maximal_by_definition(scored[:i], cost) + inner + maximal_by_definition(scored[j + 1 :], cost)


@given(st.dictionaries(st.integers(0, 400), st.floats(2, 6).map(lambda x: round(x, 3)), max_size=12))
@example({7: 3.0, 68: 4.0})
def test_scan_finds_all_maximal_passages(scores):
    scored = sorted(scores.items())
    got = [(a, b, round(s, 6)) for a, b, s in toxicity.maximal_passages(scored)]
    assert [g[:2] for g in got] == [m[:2] for m in maximal_by_definition(scored, toxicity.WORD_COST)]


def test_model_finds_toxic_texts_it_has_not_seen(spark):
    model = toxicity.fit(spark.createDataFrame(made_up_texts(600, 1), SCHEMA))
    odd = [(9001, None, 0, "own", "old"), (9002, "", 0, "own", "old"), (9003, "a" * 200_000 + " é " * 100_000, 0, "own", "old"), (9004, "İ zwork qxfool zworks", 1, "own", "old")]
    scored = toxicity.score_texts(spark.createDataFrame(made_up_texts(300, 2) + odd, SCHEMA), model)
    rows = scored.collect()
    assert scored.columns == ["doc_id", "text", "toxic", "n_words", "toxicity"] and len(rows) == 304
    wrong = [r.doc_id for r in rows if (r.toxicity.score >= toxicity.PREDICTED_FROM) != bool(r.toxic)]
    assert len(wrong) <= 6 and not {9001, 9002, 9003, 9004} & set(wrong)
    [found] = [r for r in rows if r.doc_id == 9004]
    assert [(p.start, p.end) for p in found.toxicity.passages] == [(2, 21)]


def test_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "some text", 0, "", "")], SCHEMA)
    for labelled in (docs, docs.limit(0), docs.selectExpr("text", "cast(null as int) as toxic")):
        [row] = toxicity.score_texts(docs, toxicity.fit(labelled)).collect()
        assert 0 <= row.toxicity.score <= 0.5 and row.toxicity.passages == []
    assert toxicity.score_texts(docs.limit(0), toxicity.fit(docs)).count() == 0

"""Whitening against a full eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from tallyflow.llm import whitening


def rotated(values, seed=3):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (turn * values) @ turn.T


@pytest.mark.parametrize(
    "values",
    [np.linspace(12, 21, 40), np.r_[100.0, 30, np.linspace(12, 17, 38)], np.full(12, 5.0), np.r_[5.0, 4, np.zeros(20)], np.array([3.0]), 10.0 ** -np.arange(20), np.zeros(4)],
)
def test_leading_eigenvectors(values):
    matrix = rotated(values)
    found, vectors = whitening.leading_eigenvectors(matrix, 8)
    k = min(8, len(values))
    np.testing.assert_allclose(found, np.sort(values)[::-1][:k], atol=1e-12 * max(values.max(), 1))
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(k), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-11 * max(values.max(), 1))


@pytest.mark.parametrize("bound", [-7.5, -1.5, 0.5, 2.5, 8.0])
def test_count_above_a_bound(bound):
    values = np.array([-7.0, -2, -1, 0, 1, 2, 2, 3, 7])
    assert whitening.count_above(rotated(values), bound) == (values > bound).sum()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((400, 12)) * np.linspace(1, 3, 12) / 10).tolist()
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [0.5] * 11]
    rows = [(i, v, "own") for i, v in enumerate(vectors + odd + [vectors[0]] * 300)]
    whole = whitening.whole_vectors(spark.createDataFrame(rows, "key long, v array<float>, vector string"), "key", "v")
    model = whitening.fit(whole)
    got = whole.select("id", "vector", whitening.whitened(model).alias("w"), whitening.deviation(model).alias("d")).orderBy("id").collect()
    assert [r.id for r in got] == [*range(400), *range(406, 706)]
    x = np.array([r.vector for r in got])
    assert (x == np.floor(1024 * np.array([rows[r.id][1] for r in got], np.float32).astype(float)) + 100_000).all()
    assert [r.d for r in got] == [sum(int(g) ** 2 for g in row) for row in len(x) * x - x.sum(axis=0)]
    w = np.array([r.w for r in got])
    np.testing.assert_allclose(np.cov(w.T, bias=True), np.eye(8), atol=1e-10)
    assert whitening.identity_error(whole.select(whitening.whitened(model).alias("w")), "w", 8) < 1e-10


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.25])], [(1, [0.5, 0.25]), (2, [0.5, 0.25])]])
def test_vectors_without_variance(spark, rows):
    whole = whitening.whole_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    model = whitening.fit(whole)
    assert len(model.values) == 0
    assert [(r.w, r.d) for r in whole.select(whitening.whitened(model).alias("w"), whitening.deviation(model).alias("d")).collect()] == [([], 0)] * len(rows)

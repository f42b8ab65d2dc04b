"""Whitening of vectors onto their leading principal components.

Spark sums the covariance over all vectors, each centred before it is multiplied, and
projects them afterwards; only matrices of the vectors' dimension reach the driver.  There,
an interval that holds the largest eigenvalues is found by counting eigenvalues above a
bound (the signs of a factorised shifted matrix).  Solves with complex shifts on a circle
around the interval, weighted by a quadrature rule, project a block of vectors onto the
interval's eigenvectors; a small eigenproblem within that block separates them.  The count of
eigenvalues in the interval then tells whether any was missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.tables import stored
from tallyflow.sources.tables import table_path

COMPONENTS = 8
# Entries become whole numbers: floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 1024, 100_000
# Shifts on the upper half of the circle; the lower half mirrors them.
SHIFTS = 8
# A projected block gains several digits each time, so this many never run out in practice.
MOST_PROJECTIONS = 60


def count_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``bound``.

    The matrix less the bound is eliminated by pivots of one or two rows, chosen as the largest
    entry left, which keeps the signs reliable for any matrix.
    """
    rest = matrix - bound * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        i = j = int(np.argmax(diagonal))
        r, c = divmod(int(np.argmax(np.abs(rest))), len(rest))
        # 0.64 balances the growth of the two kinds of pivot.
        if diagonal[i] < 0.64 * abs(rest[r, c]):
            i, j = r, c
        if rest[i, j] == 0:
            break
        pivot = sorted({i, j})
        others = np.delete(np.arange(len(rest)), pivot)
        corner, side = rest[np.ix_(pivot, pivot)], rest[np.ix_(others, pivot)]
        # A pivot of two rows has one eigenvalue of each sign.
        above += 1 if len(pivot) == 2 else int(corner[0, 0] > 0)
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(corner, side.T)
        rest = (rest + rest.T) / 2
    return above


def leading_interval(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """An interval with at least the ``wanted`` largest eigenvalues, and how many it holds."""
    high = float(np.abs(matrix).sum(axis=1).max()) * (1 + 1e-9)
    below, above = -high, high
    # The bound ends a little below the last eigenvalue wanted.
    while above - below > 1e-3 * high:
        middle = (below + above) / 2
        if count_above(matrix, middle) >= wanted:
            below = middle
        else:
            above = middle
    low = below - 0.01 * high
    return low, high, count_above(matrix, low)


def leading_eigenvectors(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Each eigenvector's largest entry is positive.
    """
    size = len(matrix)
    wanted = min(wanted, size)
    if not wanted or not matrix.any():
        return np.zeros(wanted), np.eye(size)[:, :wanted]
    low, high, held = leading_interval(matrix, wanted)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(SHIFTS)
    turn = np.exp(1j * math.pi * (nodes + 1) / 2)
    width = min(size, 2 * held + wanted)
    block = np.random.default_rng(0).standard_normal((size, width))
    error = math.inf
    for _ in range(MOST_PROJECTIONS):
        projected = np.zeros_like(block)
        for step, weight in zip(turn, weights):
            solved = np.linalg.solve((centre + radius * step) * np.eye(size) - matrix, block.astype(complex))
            projected += (weight / 2 * radius * step * solved).real
        basis, _ = np.linalg.qr(projected)
        inner = basis.T @ matrix @ basis
        values, vectors = np.linalg.eigh((inner + inner.T) / 2)
        values, block = values[::-1], basis @ vectors[:, ::-1]
        found = block[:, :wanted]
        before, error = error, np.abs(matrix @ found - found * values[:wanted]).max() / high
        # Rounding ends the progress; by then no eigenvalue of the interval may be missing.
        if error < 1e-11 and error >= before / 2 and int((values > low).sum()) == held:
            break
    else:
        raise ArithmeticError(f"eigenvectors not found to full precision: error {error:.1e}")
    largest = found[np.abs(found).argmax(axis=0), np.arange(wanted)]
    return values[:wanted], found * np.where(largest < 0, -1.0, 1.0)


def _matrix_of(column: pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def sums(rows: DataFrame, vector: str, size: int) -> tuple[int, np.ndarray]:
    """The number of vectors and their sum in each dimension; exact for whole numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, None
        for batch in batches:
            if len(batch):
                part = _matrix_of(batch.column(0))
                n, total = n + len(part), part.sum(axis=0) + (0 if total is None else total)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total), pa.array(np.full(size, n))], names=["i", "total", "n"])

    kind = rows.schema[vector].dataType.elementType.simpleString()
    parts = rows.select(vector).mapInArrow(add, f"i long, total {kind}, n long")
    found = sorted(parts.groupBy("i").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect())
    return (found[0].n, np.array([r.total for r in found])) if found else (0, np.zeros(size))


def covariance(rows: DataFrame, vector: str, n: int, total: np.ndarray) -> np.ndarray:
    """The covariance of the vectors, with divisor ``n``, from their number and sums."""
    size = len(total)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                centred = (n * _matrix_of(batch.column(0)) - total) / n
                part += centred.T @ centred
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(part[i, j])], names=["i", "j", "total"])

    parts = rows.select(vector).mapInArrow(multiply, "i long, j long, total double")
    matrix = np.zeros((size, size))
    for r in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        matrix[r.i, r.j] = matrix[r.j, r.i] = r.total / n
    return matrix


@dataclass(frozen=True)
class Whitening:
    """How to whiten a vector, and what the vectors it was fitted to look like."""

    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray


def fit(rows: DataFrame, vector: str = "vector", components: int = COMPONENTS) -> Whitening:
    """Fit to all rows of an ARRAY<LONG> column of equal lengths, without nulls.

    Components without variance are left out, so there may be fewer than asked for.
    """
    size = rows.select(F.max(F.size(vector))).first()[0] or 0
    n, total = sums(rows, vector, size)
    matrix = covariance(rows, vector, n, total) if n else np.zeros((size, size))
    values, vectors = leading_eigenvectors(matrix, components)
    real = values > 1e-12 * max(np.trace(matrix), 1e-300)
    return Whitening(n, total, values[real], vectors[:, real], values[real] / (np.trace(matrix) or 1.0))


def whitened(model: Whitening, vector: str = "vector") -> Column:
    """The vector of a row on the model's components, each with variance 1."""
    n, total, turned = model.n, model.total, model.vectors / np.sqrt(model.values)

    def project(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            if not len(column):
                yield pa.array([], pa.list_(pa.float64()))
                continue
            found = (n * _matrix_of(column) - total) / n @ turned
            offsets = np.arange(len(found) + 1) * found.shape[1]
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.ravel()))

    return F.arrow_udf(project, "array<double>")(F.col(vector))


def whole_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of whole numbers for each row whose vector is complete.

    Null and empty vectors and those with null or non-finite entries are dropped, and so are
    vectors of another length than most have (of two equally common lengths the greater stays).
    """
    entry = F.col(vector)
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    complete = rows.where(entry.isNotNull() & (F.size(entry) > 0) & finite)
    usual = complete.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    whole = F.transform(entry, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)
    return complete.where(F.size(entry) == (usual.size if usual else 0)).select(F.col(key).alias("id"), whole.alias("vector"))


def deviation(model: Whitening, vector: str = "vector") -> Column:
    """The sum of (n * x - S) ** 2 over the dimensions, exactly; null beyond 64 bits."""
    number = "decimal(38,0)"
    gaps = F.zip_with(vector, F.lit(model.total.tolist()).cast("array<long>"), lambda x, s: (x * model.n - s).cast("decimal(19,0)"))
    return F.aggregate(gaps, F.lit(0).cast(number), lambda total, g: (total + g * g).cast(number)).try_cast("long")


def identity_error(rows: DataFrame, vector: str, size: int) -> float:
    """The largest difference between the covariance of whitened vectors and the identity."""
    n, total = sums(rows, vector, size)
    return float(np.abs(covariance(rows, vector, n, total) - np.eye(size)).max()) if n and size else 0.0


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete embedding on its leading components, one row for each component."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = stored(whole_vectors(embeddings, "vec_id", "embedding"), "whole-vectors")
    model = fit(vectors)
    found = stored(vectors.select("id", deviation(model).alias("deviation"), whitened(model).alias("whitened")), "whitened")
    error = identity_error(found, "whitened", len(model.values))
    return found.select("id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        F.col("id").alias("vec_id"),
        (F.col("i") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), F.col("i")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )

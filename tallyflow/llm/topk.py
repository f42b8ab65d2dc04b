"""Exact top-k search by inner product in three phases with a uniform threshold.

The dimensions are cut into ``LISTS`` segments.  Each segment gives every candidate a
partial score, and the score is their sum.

1. Each block of candidates reports, for each query, the best scores among the leaders
   of its segment lists.  The k-th best of all reports is a cutoff that no member of the
   true top k falls below.
2. The cutoff goes back to all blocks.  A score at or above it needs at least one partial
   score at or above ``cutoff / LISTS``, so the entries that pass in some segment suffice.
3. Those entries get their remaining partial scores, and the exact sums are ranked.

Queries meet candidates block against block in numpy.  Candidates are dealt to blocks of
bounded size by a hash of their id, and a block returns at most k entries for a query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.tables import stored
from tallyflow.sources.tables import table_path

LISTS = 2
CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 1024
TOP_K = 20
# For queries with fewer than k candidates: every entry passes.
NO_CUTOFF = -(2**62)


def integer_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: int = 64) -> DataFrame:
    """``id`` and ``vector`` with each component as floor(scale * x).

    Null vectors, and those with a null or non-finite component, are left out, as are null
    ids.  Of rows that share an id, the one with the smallest vector stands for all.
    """
    x = F.col(vector_column).cast("array<double>")
    usable = x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (
        rows.where(F.col(id_column).isNotNull() & usable)
        .select(F.col(id_column).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    flat = table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def _partial_scores(queries: pa.Table, candidates: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Partial scores of each segment, and where a query meets its own row."""
    q, c = _matrix(queries, "query_vector"), _matrix(candidates, "vector")
    largest = float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * q.shape[1]
    if largest < 2**53:  # sums stay exact in floating point, which multiplies much faster
        q, c = q.astype(np.float64), c.astype(np.float64)
    cuts = np.linspace(0, q.shape[1], LISTS + 1).astype(int)
    parts = [q[:, a:b] @ c[:, a:b].T for a, b in zip(cuts, cuts[1:])]
    own = queries.column("query_id").to_numpy()[:, None] == candidates.column("id").to_numpy()
    return parts, own


def top_k(queries: DataFrame, candidates: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k best candidates of each query: query_id, rank, vec_id, score.

    Both sides hold ``id`` and ``vector`` (ARRAY<LONG>) and are read more than once.  A
    candidate with the query's own id does not count; ties go to the smaller id; a query
    with fewer than k candidates gets them all.  Only vectors of equal length are compared.
    """
    n_candidates = -(-candidates.count() // CANDIDATE_BLOCK) or 1
    n_queries = -(-queries.count() // QUERY_BLOCK) or 1
    asked_rows = queries.select(F.col("id").alias("query_id"), F.col("vector").alias("query_vector"))
    keys = ["size", "candidate_block", "query_block"]

    def dealt(rows: DataFrame, key: str, vector: str, own: tuple[str, int], other: tuple[str, int]):
        """Each row in its own block, once for every block of the other side."""
        return rows.select(
            "*",
            F.size(vector).alias("size"),
            F.pmod(F.xxhash64(key), F.lit(own[1])).cast("int").alias(own[0]),
            F.explode(F.sequence(F.lit(0), F.lit(other[1] - 1))).alias(other[0]),
        ).groupBy(*keys)

    candidate_side, query_side = ("candidate_block", n_candidates), ("query_block", n_queries)
    found_blocks = dealt(candidates.select("id", "vector"), "id", "vector", candidate_side, query_side)

    def ask(rows: DataFrame, reply, schema: str) -> DataFrame:
        blocks = dealt(rows, "query_id", "query_vector", query_side, candidate_side)
        return found_blocks.cogroup(blocks).applyInArrow(reply, schema)

    def local_lists(found: pa.Table, asked: pa.Table) -> pa.Table:
        if not found.num_rows or not asked.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        parts, own = _partial_scores(asked, found)
        leaders = np.zeros(own.shape, dtype=bool)
        width = min(k + 1, own.shape[1])
        for part in parts:
            np.put_along_axis(leaders, np.argpartition(-part, width - 1, axis=1)[:, :width], True, axis=1)
        row, column = np.nonzero(leaders & ~own)
        score = sum(part[row, column] for part in parts)
        row, score = _best(k, row, -score, score)
        return pa.table({"query_id": asked.column("query_id").to_numpy()[row], "score": score.astype(np.int64)})

    def sufficient_entries(found: pa.Table, asked: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        if not found.num_rows or not asked.num_rows:
            return schema.empty_table()
        parts, own = _partial_scores(asked, found)
        cutoff = asked.column("cutoff").to_numpy()[:, None]
        enough = np.zeros(own.shape, dtype=bool)
        for part in parts:
            enough |= part * LISTS >= cutoff
        row, column = np.nonzero(enough & ~own)
        score = sum(part[row, column] for part in parts)
        kept = score >= cutoff[row, 0]
        row, score, vec_id = row[kept], score[kept], found.column("id").to_numpy()[column[kept]]
        order = np.lexsort((vec_id, -score))
        row, score, vec_id = _best(k, row[order], np.arange(len(order)), score[order], vec_id[order])
        return pa.table([asked.column("query_id").to_numpy()[row], vec_id, score.astype(np.int64)], schema=schema)

    per_query = Window.partitionBy("query_id")
    lists = ask(asked_rows, local_lists, "query_id long, score long")
    cutoffs = (
        lists.withColumn("place", F.row_number().over(per_query.orderBy(F.desc("score"))))
        .where(F.col("place") <= k)
        .groupBy("query_id")
        .agg(F.min("score").alias("cutoff"), F.count("*").alias("n"))
        .select("query_id", F.when(F.col("n") == k, F.col("cutoff")).alias("cutoff"))
    )
    informed = asked_rows.join(cutoffs, "query_id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(NO_CUTOFF)))
    entries = ask(informed, sufficient_entries, "query_id long, vec_id long, score long")
    ranked = entries.withColumn("rank", F.row_number().over(per_query.orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _best(k: int, row: np.ndarray, order_by: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The first k entries of each row by ``order_by``: their rows and values."""
    order = np.lexsort((order_by, row))
    row = row[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    kept = order[place < k]
    return (row[place < k], *(v[kept] for v in values))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding among all others."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = stored(integer_vectors(rows, "vec_id", "embedding"), "vectors")
    return top_k(vectors.where(F.col("id") % 20 == 0), vectors)

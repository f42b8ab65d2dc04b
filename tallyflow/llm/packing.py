"""Packing token pieces into fixed-length sequences by best fit over the length histogram.

Only the number of pieces of each length matters for a good packing, and there are at
most as many lengths as a sequence has tokens.  The driver therefore plans with counts:
longest lengths first, each into the sequences with the least room that still holds it.
The plan is a list of runs ("pieces 40 to 99 of length 310 go into sequences 7 to 66"),
and each piece finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.chunks import library_encoder, returns_memory, text_groups
from tallyflow.llm.tables import read_documents, stored, whole_text

SEQUENCE_TOKENS = 2048
# Pieces of one length are ranked in this many groups, so that a common length is no single task.
RANK_GROUPS = 1024
RUN = "struct<first_rank:long,per_sequence:long,first_sequence:long,offset:long>"


def plan_runs(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit-decreasing placement of ``histogram[length]`` pieces of each length.

    Returns runs (length, first rank, pieces per sequence, first sequence, offset): the
    pieces from that rank on go side by side from ``offset`` into consecutive sequences.
    """
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    runs, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left, room = 0, histogram[length], length
        while left:
            while room <= capacity and not free[room]:
                room += 1
            if room > capacity:
                opened = -(-left // (capacity // length))
                free[capacity].append((sequences, opened))
                sequences += opened
                room = capacity
            first, count = free[room].pop()
            each = room // length
            placed = min(left, count * each)
            runs.append((length, rank, each, first, capacity - room))
            full, rest = divmod(placed, each)
            if full:
                free[room - each * length].append((first, full))
            if rest:
                free[room - rest * length].append((first + full, 1))
            if untouched := count - full - bool(rest):
                free[room].append((first + full + bool(rest), untouched))
            rank += placed
            left -= placed
    return runs


def pack_pieces(pieces: DataFrame, keys: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``keys`` identify a piece; pieces equal in them and in length may swap places.  The
    input is read three times, so pass a stored table.  No piece is dropped; an empty
    table stays empty.
    """
    spark = pieces.sparkSession
    histogram = {int(r["length"]): r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    by_length: dict[int, list] = {}
    for length, *run in plan_runs(histogram, capacity):
        by_length.setdefault(length, []).append(tuple(run))
    plan = spark.createDataFrame(list(by_length.items()), f"length long, runs array<{RUN}>")

    group = F.pmod(F.xxhash64(*keys), F.lit(RANK_GROUPS)).alias("rank_group")
    earlier = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        pieces.select("length", group)
        .groupBy("length", "rank_group")
        .agg(F.count("*").alias("n"))
        .select("length", "rank_group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("group_start"))
    )
    within = Window.partitionBy("length", "rank_group").orderBy(*keys)
    ranked = (
        pieces.select("*", group)
        .withColumn("rank", F.row_number().over(within) - 1)
        .join(starts, ["length", "rank_group"])
        .withColumn("rank", F.col("rank") + F.col("group_start"))
    )
    # The plan has one row per length and so at most ``capacity`` rows.
    placed = ranked.join(F.broadcast(plan), "length").withColumn(
        "run", F.element_at(F.filter("runs", lambda r: r["first_rank"] <= F.col("rank")), -1)
    )
    step = F.col("rank") - F.col("run.first_rank")
    return placed.select(
        *pieces.columns,
        (F.col("run.first_sequence") + F.floor(step / F.col("run.per_sequence"))).alias("sequence_id"),
        (F.col("run.offset") + (step % F.col("run.per_sequence")) * F.col("length")).alias("offset"),
    )


def token_bytes(text: Column, tokenizer_json: str, end_id: int) -> Column:
    """Ids of a text and the end id after them, as little-endian unsigned 32-bit integers."""

    @returns_memory
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = library_encoder(tokenizer_json)
        end = np.array([end_id], dtype="<u4").tobytes()
        for column in columns:
            out = []
            for _, _, data, at in text_groups(column):
                ids, bounds = encoder.encode(data, at)
                out += [ids[a:b].tobytes() + end for a, b in zip(bounds, bounds[1:])]
            yield pa.array(out, type=pa.binary())

    return F.arrow_udf(encode, "binary")(text)


def cut_pieces(docs: DataFrame, tokens: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut token bytes into pieces of ``capacity`` tokens; the first one takes what is left over.

    Replaces the column ``tokens`` by ``piece``, ``start``, ``length`` and ``piece_ids``.
    """
    n = (F.length(tokens) / 4).cast("long")
    first = (n - 1) % capacity + 1
    numbers = F.sequence(F.lit(0), (F.ceil(n / capacity) - 1).cast("int"))
    others = [c for c in docs.columns if c != tokens]
    return (
        docs.select(*others, tokens, first.alias("first_length"), F.explode(numbers).alias("piece"))
        .withColumn("start", F.when(F.col("piece") == 0, F.lit(0).cast("long")).otherwise(F.col("first_length") + (F.col("piece") - 1) * F.lit(capacity)))
        .withColumn("length", F.when(F.col("piece") == 0, F.col("first_length")).otherwise(F.lit(capacity).cast("long")))
        .withColumn("piece_ids", F.substring(tokens, F.col("start").cast("int") * 4 + 1, F.col("length").cast("int") * 4))
        .select(*others, "piece", "start", "length", "piece_ids")
    )


def pack_texts(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize, cut and pack the texts of ``docs`` (``doc_id``, ``text``).

    One row per piece: doc_id, piece, start, length, the checksum of its ids, and its
    place.  A null text is an empty one, which still has its end id.  Repeated rows are
    packed each on its own.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    tokens = docs.select("doc_id", token_bytes(whole_text(), tokenizer_json, end_id).alias("tokens"))
    pieces = cut_pieces(tokens, "tokens", capacity)
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("piece_ids").alias("ids_crc32"))
    return pack_pieces(stored(narrow, "pieces"), ["doc_id", "piece"], capacity)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_texts(read_documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"))

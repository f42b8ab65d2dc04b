"""Byte-level byte-pair encoding and decoding by a rank file, with a segment tree per piece.

A piece starts as its single bytes.  A segment tree over the byte positions keeps, at
each position, the rank of the pair that begins there; its root is the leftmost pair of
the lowest rank.  A merge changes the pairs of the live neighbours only, each an update
of one leaf and its ancestors.  Short pieces of similar length run through the tree together
as rows of one numpy array; a long piece has a tree of its own.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.chunks import ChunkEncoder, kept_in_worker, ragged_index, text_groups
from tallyflow.llm.tables import read_documents

# The split pattern that the rank files were built with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = (1 << 63) - 1
# Tree cells worked on at once; few enough to stay in a processor's cache.
TREE_CELLS = 1 << 15
# Pieces beyond this many bytes are rare and go through a tree of their own.
SHARED_TREE_BYTES = 64


def read_ranks(rank_lines: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file (base64 token and rank on each line)."""
    return {base64.b64decode(t): int(r) for t, r in map(bytes.split, filter(None, rank_lines.splitlines()))}


class PairMerger:
    """Encodes pieces by merging the leftmost pair of the lowest rank until none is left."""

    def __init__(self, ranks: dict[bytes, int]):
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self._merge_of = pairs
        self._pairs = np.array(sorted(pairs) + [NO_PAIR], dtype=np.int64)
        self._merged = np.array([pairs[p] for p in sorted(pairs)] + [0], dtype=np.int64)

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each piece; an empty piece has none."""
        out: list[list[int]] = [[] for _ in pieces]
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if len(piece) > SHARED_TREE_BYTES:
                out[i] = self._merge_long(piece)
            elif piece:
                by_width.setdefault(max(1, (len(piece) - 1).bit_length()), []).append(i)
        for bits, rows in by_width.items():
            step = max(1, TREE_CELLS >> bits)
            for first in range(0, len(rows), step):
                block = rows[first : first + step]
                for i, ids in zip(block, self._merge([pieces[i] for i in block], 1 << bits)):
                    out[i] = ids
        return out

    def _pair_at(self, ids: np.ndarray, rows: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Tree values of the pairs (left, right): rank, then position; none past the end."""
        inside = right < ids.shape[1]
        second = ids[rows, np.where(inside, right, left)]
        inside &= second >= 0
        key = ids[rows, left] << 32 | np.maximum(second, 0)
        at = np.searchsorted(self._pairs, key)
        found = inside & (self._pairs[at] == key)
        return np.where(found, self._merged[at] << 32 | left, NO_PAIR)

    def _merge(self, pieces: list[bytes], width: int) -> Iterator[list[int]]:
        count = len(pieces)
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=count)
        ids = np.full((count, width), -1, dtype=np.int64)
        filled = np.arange(width) < sizes[:, None]
        ids[filled] = self._byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        after = np.tile(np.arange(1, width + 1), (count, 1))
        before = np.tile(np.arange(-1, width - 1), (count, 1))

        tree = np.full((count, 2 * width), NO_PAIR, dtype=np.int64)
        rows, left = np.nonzero(filled)
        tree[rows, width + left] = self._pair_at(ids, rows, left, left + 1)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        def put(rows: np.ndarray, leaf: np.ndarray, value) -> None:
            node = width + leaf
            tree[rows, node] = value
            while node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        live = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(live):
            best = tree[live, 1]
            left = best & 0xFFFFFFFF
            right = after[live, left]
            beyond = after[live, right]
            ids[live, left] = best >> 32
            ids[live, right] = -1
            after[live, left] = beyond
            inner = beyond < width
            before[live[inner], beyond[inner]] = left[inner]
            put(live, right, NO_PAIR)
            put(live, left, self._pair_at(ids, live, left, beyond))
            has = before[live, left] >= 0
            if has.any():
                rows, first = live[has], before[live[has], left[has]]
                put(rows, first, self._pair_at(ids, rows, first, left[has]))
            live = live[tree[live, 1] != NO_PAIR]
        kept = ids >= 0
        flat, end = ids[kept].tolist(), 0
        for n in kept.sum(axis=1).tolist():
            yield flat[end : end + n]
            end += n

    def _merge_long(self, piece: bytes) -> list[int]:
        """One long piece, by the same tree over plain lists."""
        size = len(piece)
        width = 1 << (size - 1).bit_length()
        ids = self._byte_ids[np.frombuffer(piece, dtype=np.uint8)].tolist()
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        merge_of, tree = self._merge_of, [NO_PAIR] * (2 * width)

        def pair_at(left: int, right: int) -> int:
            rank = merge_of.get(ids[left] << 32 | ids[right]) if right < size else None
            return NO_PAIR if rank is None else rank << 32 | left

        def put(leaf: int, value: int) -> None:
            node = width + leaf
            tree[node] = value
            while node > 1:
                value = min(value, tree[node ^ 1])
                node >>= 1
                if tree[node] == value:
                    return
                tree[node] = value

        tree[width : width + size] = [pair_at(i, i + 1) for i in range(size)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != NO_PAIR:
            ids_left, left = tree[1] >> 32, tree[1] & 0xFFFFFFFF
            right = after[left]
            ids[left], ids[right] = ids_left, -1
            after[left] = after[right]
            if after[left] < size:
                before[after[left]] = left
            put(right, NO_PAIR)
            put(left, pair_at(left, after[left]))
            if before[left] >= 0:
                put(before[left], pair_at(before[left], left))
        return [i for i in ids if i >= 0]


def rank_encoder(rank_lines: bytes, split_pattern: str = SPLIT_PATTERN) -> ChunkEncoder:
    """An encoder of whole texts, one for each worker: each match of the split pattern is encoded separately."""
    name = hashlib.sha256(rank_lines + split_pattern.encode()).hexdigest()
    return kept_in_worker(name, lambda: _new_rank_encoder(rank_lines, split_pattern))


def _new_rank_encoder(rank_lines: bytes, split_pattern: str) -> ChunkEncoder:
    import regex

    ranks = read_ranks(rank_lines)
    merger = PairMerger(ranks)
    pieces_of = regex.compile(split_pattern).findall

    def encode(chunks: list[str]) -> list[list[int]]:
        split = [pieces_of(c) for c in chunks]
        encoded = iter(merger.encode([p.encode("utf-8") for pieces in split for p in pieces]))
        return [[i for _ in pieces for i in next(encoded)] for pieces in split]

    return ChunkEncoder(encode, max(ranks.values()) + 1)


def encode_array(encoder: ChunkEncoder, column: pa.Array) -> pa.ListArray:
    """The ids of each text of a string array."""
    ids, ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for _, _, data, at in text_groups(column):
        group, bounds = encoder.encode(data, at)
        ids.append(group.astype(np.int32))
        ends.append(bounds[1:] + ends[-1][-1])
    return pa.ListArray.from_arrays(np.concatenate(ends).astype(np.int32), np.concatenate(ids))


class Decoder:
    """Turns ids back into bytes."""

    def __init__(self, rank_lines: bytes):
        ranks = read_ranks(rank_lines)
        self._size = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self._size[list(ranks.values())] = list(map(len, ranks))
        self._tokens = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), dtype=np.uint8)
        self._start = np.cumsum(self._size) - self._size

    def decode_array(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids; null stays null."""
        out = []
        for row in range(0, len(ids), 200):
            part = ids.slice(row, 200)
            flat = part.flatten().to_numpy(zero_copy_only=False)
            counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            raw = self._tokens[ragged_index(self._start[flat], self._size[flat])].tobytes()
            ends = np.concatenate([[0], np.cumsum(self._size[flat])])[np.concatenate([[0], np.cumsum(counts)])].tolist()
            valid = part.is_valid().to_pylist()
            out.append(pa.array([raw[a:b] if ok else None for a, b, ok in zip(ends, ends[1:], valid)], type=pa.binary()))
        return pa.concat_arrays(out) if out else pa.array([], type=pa.binary())


def encode_text(text: Column, rank_lines: bytes, split_pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a string column as ARRAY<INT>; an empty text has an empty array, null counts as empty."""

    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = rank_encoder(rank_lines, split_pattern)
        for column in columns:
            yield encode_array(encoder, column)

    return F.arrow_udf(encode, "array<int>")(F.coalesce(text, F.lit("")))


def decode_ids(ids: Column, rank_lines: bytes) -> Column:
    """The bytes that an ARRAY<INT> column of token ids stands for; null stays null."""

    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(rank_lines)
        for column in columns:
            yield decoder.decode_array(column)

    return F.arrow_udf(decode, "binary")(ids)


def round_trip(text: Column, rank_lines: bytes, split_pattern: str = SPLIT_PATTERN) -> Column:
    """STRUCT of a text's ``ids`` and the bytes ``decoded`` from them, in one pass of one worker."""

    def both(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = rank_encoder(rank_lines, split_pattern), Decoder(rank_lines)
        for column in columns:
            ids = encode_array(encoder, column)
            yield pa.StructArray.from_arrays([ids, decoder.decode_array(ids)], names=["ids", "decoded"])

    return F.arrow_udf(both, "struct<ids:array<int>,decoded:binary>")(F.coalesce(text, F.lit("")))


def round_trip_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its token count, and digests of its ids and of the bytes they decode to.

    ``ids_sha256`` is over the decimal ids joined by single spaces.  A null text is
    an empty one: no ids, and the digests of nothing.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        rank_lines = f.read()
    documents = read_documents(spark, data_dir)
    return documents.select("doc_id", round_trip(F.col("text"), rank_lines).alias("trip")).select("doc_id", "trip.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

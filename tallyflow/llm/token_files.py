"""Token ids in binary shard files, with constant-time access by document key.

A shard is two files on shared storage:

- ``<name>.ids``: the token ids of its documents end to end, little-endian unsigned
  integers of ``width`` bytes (2 where every id fits, else 4), in ascending key order;
- ``<name>.idx``: numpy arrays (``numpy.load``) with the keys, the end of each document
  in tokens, and a minimal perfect hash from key to document with stored fingerprints.

Shards hold consecutive key ranges.  A task writes its files under a name of its own and
reports them in one manifest row, so files of failed or repeated attempts are never read.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.chunks import library_encoder, text_groups
from tallyflow.llm.perfect_hash import PerfectHash, fingerprints
from tallyflow.llm.tables import read_documents, scratch_path, stored, whole_text

MANIFEST = "shard long, file string, width long, first_key long, last_key long, n_documents long, n_tokens long"
# Ids read from a shard at once.
READ_TOKENS = 2 << 20


def build_index(keys: np.ndarray, ends: np.ndarray) -> bytes:
    """Index file of documents in ascending key order; equal keys share one entry, the first document's."""
    distinct, first = np.unique(keys, return_index=True)
    table = PerfectHash.build(distinct)
    number = table.number(distinct)
    document, fingerprint = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.uint32)
    document[number], fingerprint[number] = first, fingerprints(distinct)
    out = io.BytesIO()
    np.savez(
        out, keys=keys, ends=ends, document=document, fingerprint=fingerprint,
        words=table.words, before=table.before, level_words=table.level_words,
    )
    return out.getvalue()


class TokenShard:
    """Reads one shard.  ``file`` is the name in the manifest."""

    def __init__(self, file: str, width: int):
        self._fs, self._path = pyarrow.fs.FileSystem.from_uri(file)
        self._width = width
        with self._fs.open_input_file(f"{self._path}.idx") as f:
            index = np.load(io.BytesIO(f.read()))
        self.keys, self.ends = index["keys"], index["ends"]
        self._document, self._fingerprint = index["document"], index["fingerprint"]
        self._table = PerfectHash(index["words"], index["before"], index["level_words"])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of the first document of each key; -1 for a key that is not here."""
        number = self._table.number(keys)
        known = number >= 0
        known[known] = self._fingerprint[number[known]] == fingerprints(keys[known])
        return np.where(known, self._document[np.where(known, number, 0)], -1) if len(self._document) else number

    def read(self, first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the documents from ``first`` to before ``end``, and their bounds."""
        bounds = np.concatenate([[0], self.ends])[first : end + 1]
        with self._fs.open_input_file(f"{self._path}.ids") as f:
            f.seek(int(bounds[0]) * self._width)
            raw = f.read(int(bounds[-1] - bounds[0]) * self._width)
        return np.frombuffer(raw, dtype=f"<u{self._width}").astype("<u4"), bounds - bounds[0]

    def get(self, key: int) -> np.ndarray | None:
        """Token ids of one document, or None."""
        at = int(self.find(np.array([key]))[0])
        return None if at < 0 else self.read(at, at + 1)[0]


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, shards: int) -> DataFrame:
    """Encode ``text`` of each row, add ``end_id``, and write the ids by ascending ``doc_id``.

    Returns the stored manifest, one row per shard.  A null text is an empty one.  Rows
    that share an id are all written, side by side.  Rows without an id cannot be found
    again and are refused.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, counts = library_encoder(tokenizer_json), [], []
        width = 2 if max(encoder.ids_below, end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], dtype=f"<u{width}").tobytes()
        shard = TaskContext.get().partitionId()
        file = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex[:12]}"
        fs, path = pyarrow.fs.FileSystem.from_uri(file)
        fs.create_dir(os.path.dirname(path), recursive=True)
        with fs.open_output_stream(f"{path}.ids") as out:
            for batch in batches:
                keys.append(batch.column(0).to_numpy(zero_copy_only=False))
                for _, _, data, at in text_groups(batch.column(1)):
                    ids, bounds = encoder.encode(data, at)
                    ids = ids.astype(f"<u{width}")
                    out.write(b"".join(ids[a:b].tobytes() + end for a, b in zip(bounds, bounds[1:])))
                    counts.append(np.diff(bounds) + 1)
        if not keys:
            fs.delete_file(f"{path}.ids")
            return
        key, ends = np.concatenate(keys), np.cumsum(np.concatenate(counts))
        with fs.open_output_stream(f"{path}.idx") as out:
            out.write(build_index(key, ends))
        row = [shard, file, width, int(key[0]), int(key[-1]), len(key), int(ends[-1])]
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], names=[c.split()[0] for c in MANIFEST.split(", ")])

    missing = F.raise_error(F.lit("a document without doc_id has no place in token files")).cast("long")
    ordered = (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), missing).alias("doc_id"), whole_text().alias("text"))
        .repartitionByRange(shards, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the shards in the manifest: ``doc_id``, ``start``, ``ids``.

    ``start`` counts the ids of all documents before it, end ids included; ``ids`` are
    little-endian unsigned 32-bit integers.  Each document is looked up by its key in
    the shard's index.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = TokenShard(row["file"], row["width"])
                first = 0
                while first < len(shard.keys):
                    done = shard.ends[first - 1] if first else 0
                    end = max(first + 1, int(np.searchsorted(shard.ends, done + READ_TOKENS, side="right")))
                    ids, bounds = shard.read(first, end)
                    keys = shard.keys[first:end]
                    # Equal keys lie side by side from the position that the index gives.
                    repeat = np.arange(first, end) - np.searchsorted(shard.keys, keys)
                    at = shard.find(keys) + repeat - first
                    texts = [ids[a:b].tobytes() for a, b in zip(bounds[at].tolist(), bounds[at + 1].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array(row["shard_start"] + done + bounds[at]), pa.array(texts, pa.binary())],
                        names=["doc_id", "start", "ids"],
                    )
                    first = end

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard: few enough for one task to add up.
    placed = manifest.withColumn("shard_start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    spread = placed.repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4, "shard")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and describe what was read."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = scratch_path(spark, "tokens")
    manifest = write_token_files(read_documents(spark, data_dir), out, tokenizer_json, 2, shards)
    return read_token_files(manifest).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )

"""Token ids of whole texts, encoding each distinct chunk of white space plus word once.

Byte-pair tokenizers split a text before they merge anything, and no split piece
runs from a visible character into the white space after it, or from a letter or
digit into the punctuation after it.  A text may therefore be cut at every such place
and its chunks encoded on their own; joined, their ids are those of the whole text.  Natural text repeats its chunks, so most of the work
becomes a table lookup over numpy arrays.
"""

from __future__ import annotations

import ctypes
import hashlib
import sys
from array import array
from collections.abc import Callable, Iterator
from functools import wraps
from itertools import islice
from types import ModuleType

import numpy as np
import pandas as pd
import pyarrow as pa

# Texts are handled in groups of about this many bytes, which bounds a task's memory.
GROUP_BYTES = 1 << 20
# Nor are there more than this many in a group, as some results have a fixed size for each text.
GROUP_TEXTS = 1024
# The tokenizer gets this many chunks at once; what it returns is far larger than their ids.
ENCODED_AT_ONCE = 4096
# A full table of known chunks loses its older half; this bounds memory and changes no result.
KNOWN_CHUNKS = 500_000
# Low n bytes of a little-endian word, for n from 0 to 8.
LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
# ASCII letters and digits; ASCII punctuation but the apostrophe, which contractions keep.
WORD_BYTE = np.array([n < 128 and chr(n).isalnum() for n in range(256)])
MARK_BYTE = np.array([0x20 < n < 0x7F and not chr(n).isalnum() and chr(n) != "'" for n in range(256)])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its n texts (n + 1 numbers)."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def text_groups(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive groups of texts: first row, end row, bytes, offsets."""
    if not len(column):
        return
    data, at = text_buffers(column)
    first, rows = 0, len(at) - 1
    while first < rows:
        end = max(first + 1, int(np.searchsorted(at, at[first] + GROUP_BYTES, side="right")) - 1)
        end = min(end, first + GROUP_TEXTS)
        yield first, end, data[at[first] : at[end]], at[first : end + 1] - at[first]
        first = end


def chunk_starts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where chunks begin: at each text, at a space or line feed after a visible character,
    and at ASCII punctuation after an ASCII letter or digit.

    A character whose bytes may spell white space outside ASCII counts as not
    visible; a cut left out only makes a chunk longer.
    """
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[at] = True
    before = data[:-1]
    cut = np.flatnonzero(((data[1:] == 0x20) | (data[1:] == 0x0A)) & (before > 0x20) & (before != 0x7F)) + 1
    wide = data[cut - 1] >= 0x80
    unsure = wide & ((data[cut - 2] == 0xC2) | ((data[np.maximum(cut - 3, 0)] & 0xFC) == 0xE0))
    begins[cut[~unsure]] = True
    begins[1:-1] |= WORD_BYTE[before] & MARK_BYTE[data[1:]]
    return np.flatnonzero(begins[:-1])


def ragged_index(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions of runs laid end to end: ``starts[i]``, ``starts[i] + 1``, ... for each i."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - counts), counts) + np.arange(total)


class ChunkEncoder:
    """Encodes groups of texts, remembering the ids of the chunks it has met.

    ``encode`` maps a list of strings to one list of ids for each; all ids lie below ``ids_below``.
    With ``ignores_case``, ids do not depend on the case of ASCII letters.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], ids_below: int, ignores_case: bool = False):
        self._encode = encode
        self.ids_below = ids_below
        self._ignores_case = ignores_case
        self._known: dict[bytes, bytes] = {}

    def _ids_of(self, chunks: list[bytes]) -> list[bytes]:
        if len(self._known) > KNOWN_CHUNKS:
            self._known = dict(islice(self._known.items(), KNOWN_CHUNKS // 2, None))
        new = list({c for c in chunks if c not in self._known})
        for i in range(0, len(new), ENCODED_AT_ONCE):
            part = new[i : i + ENCODED_AT_ONCE]
            for c, ids in zip(part, self._encode([c.decode("utf-8", "replace") for c in part])):
                self._known[c] = array("I", ids).tobytes()
        return [self._known[c] for c in chunks]

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the bounds of each text in them (n + 1 numbers)."""
        if self._ignores_case:
            data = np.where((data >= 0x41) & (data <= 0x5A), data | 0x20, data).astype(np.uint8)
        starts = chunk_starts(data, at)
        if not len(starts):
            return np.zeros(0, dtype="<u4"), np.zeros(len(at), dtype=np.int64)
        sizes = np.diff(starts, append=len(data))
        codes, example = _distinct(data, starts, sizes)
        raw = data.tobytes()
        runs = self._ids_of([raw[s : s + n] for s, n in zip(starts[example].tolist(), sizes[example].tolist())])
        pool = np.frombuffer(b"".join(runs), dtype="<u4")
        lengths = np.fromiter(map(len, runs), dtype=np.int64, count=len(runs)) // 4
        counts = lengths[codes]
        ids = pool[ragged_index((np.cumsum(lengths) - lengths)[codes], counts)]
        before = np.concatenate([[0], np.cumsum(counts)])
        return ids, before[np.searchsorted(starts, at)]


def _distinct(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each chunk, equal only for equal chunks, and an example of each number.

    Chunks of up to 24 bytes are compared as three machine words; longer ones,
    and the rare ones whose mixed words coincide, stay apart.
    """
    padded = np.concatenate([data, np.zeros(32, np.uint8)])
    words = np.ndarray((len(data) + 25,), dtype="<u8", buffer=padded, strides=(1,))
    key = [words[starts + 8 * k] & LOW_BYTES[np.clip(sizes - 8 * k, 0, 8)] for k in range(3)]
    mixed = sizes.astype(np.uint64)
    for part in key:
        mixed = (mixed ^ part) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    codes, uniques = pd.factorize(mixed)
    example = np.zeros(len(uniques), dtype=np.int64)
    example[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    same = (sizes <= 24) & (sizes == sizes[example][codes])
    for part in key:
        same &= part == part[example][codes]
    apart = np.flatnonzero(~same)
    codes[apart] = len(uniques) + np.arange(len(apart))
    return codes, np.concatenate([example, apart])


def returns_memory(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task``, followed by giving the memory it freed back to the system.

    A worker process outlives its task, and its allocators keep freed memory for themselves
    while the executor's later stages may need it.
    """

    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim is not None:
            trim(0)

    return run


def kept_in_worker(name: str, make: Callable[[], ChunkEncoder]) -> ChunkEncoder:
    """The encoder that an earlier task of this worker process made under ``name``, or a new one.

    Functions reach workers by value, so their module's variables end with the task; an
    entry among the loaded modules does not.
    """
    encoders = sys.modules.setdefault("tallyflow.llm.worker_encoders", ModuleType("worker_encoders")).__dict__
    if name not in encoders:
        encoders[name] = make()
    return encoders[name]


def library_encoder(tokenizer_json: str) -> ChunkEncoder:
    """An encoder that uses the ``tokenizers`` library on a tokenizer's JSON text, one for each worker.

    No special tokens are added, and their spelling inside a text is ordinary text.
    """

    def make() -> ChunkEncoder:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        encode = tokenizer.encode_batch_fast
        return ChunkEncoder(
            lambda texts: [e.ids for e in encode(texts, add_special_tokens=False)],
            tokenizer.get_vocab_size(),
            ignores_case="Lowercase" in str(tokenizer.normalizer),
        )

    return kept_in_worker(hashlib.sha256(tokenizer_json.encode()).hexdigest(), make)

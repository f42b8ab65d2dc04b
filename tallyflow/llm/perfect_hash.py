"""A minimal perfect hash over integer keys: n keys to the numbers 0 to n - 1.

Each level is a bit array.  A key that alone claims its bit stays there; keys that
collide try the next level.  A key's number is the count of set bits before its own.
The function keeps no keys, so it gives a number for foreign keys too; a stored
fingerprint tells those apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS_PER_KEY = 2


def mix(keys: np.ndarray, level: int) -> np.ndarray:
    """64 well-mixed bits of each key, different ones for each level."""
    salt = np.uint64(((level + 1) * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    h = keys.astype(np.int64).view(np.uint64) + salt
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key, independent of its place."""
    return (mix(keys, -2) >> np.uint64(32)).astype(np.uint32)


@dataclass
class PerfectHash:
    """``words`` holds the bits of all levels, ``before`` the set bits before each word."""

    words: np.ndarray
    before: np.ndarray
    level_words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Of distinct keys; an empty array gives a function without numbers."""
        levels = []
        while len(keys):
            size = 64 * -(-BITS_PER_KEY * len(keys) // 64)
            place = (mix(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[place]]
        words = np.concatenate([np.zeros(0, "<u8"), *levels])
        ones = np.bitwise_count(words).astype(np.int64)
        return cls(words, np.cumsum(ones) - ones, np.array(list(map(len, levels)), dtype=np.int64))

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for a key that no level holds."""
        out = np.full(len(keys), -1, dtype=np.int64)
        open_rows, first_word = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_words.tolist()):
            place = mix(keys[open_rows], level) % np.uint64(64 * size)
            word = first_word + (place >> np.uint64(6)).astype(np.int64)
            bit = np.uint64(1) << (place & np.uint64(63))
            found = (self.words[word] & bit) != 0
            lower = np.bitwise_count(self.words[word] & (bit - np.uint64(1)))
            out[open_rows[found]] = (self.before[word] + lower)[found]
            open_rows, first_word = open_rows[~found], first_word + size
        return out

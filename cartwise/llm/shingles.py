"""Hashed word shingles of texts, computed with numpy inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Odd multipliers that give each place in a shingle its own weight.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers, so that all their bits can be used."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


class WordHashes(dict):
    """Word to 64-bit hash, remembering up to ``limit`` words that are not unusually long."""

    def __init__(self, limit: int = 100_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        h = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.limit and len(word) <= 64:
            self[word] = h
        return h

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of the words of ``text``, A-Z in lower case.

        ``bytes.split`` parts at ASCII white space only, which is what a word
        is delimited by here.
        """
        return self.of_bytes((text or "").encode("utf-8", "surrogatepass").lower())

    def of_bytes(self, data: bytes) -> np.ndarray:
        """Hashes of the words of UTF-8 encoded text."""
        words = data.split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; fewer words are one run."""
    if len(words) == 0:
        return words
    if len(words) < width:
        total = np.array([len(words)], np.uint64)
        for w in words:
            total = mixed(total * _STEP + w)
        return total
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total = total * _STEP + words[k:len(words) - width + 1 + k]
    return np.unique(mixed(total))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that keep little in memory at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)

"""Hashing words and runs of words inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

# Odd multipliers of two independent polynomial hashes.
FIRST_BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """The texts one by one, null as empty. Splitting bytes breaks words at ASCII white space only."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, width: int, base: int = FIRST_BASE) -> np.ndarray:
    """A rolling hash of every `width` consecutive word hashes, at a cost that doesn't depend on the width."""
    count = len(hashes) - width + 1
    if count <= 0:
        return hashes[:0]
    sums = np.cumulative_sum(hashes * _powers(base, len(hashes)), include_initial=True)
    return mix64((sums[width:] - sums[:count]) * _powers(pow(base, -1, 1 << 64), count))


def mix64(values: np.ndarray) -> np.ndarray:
    """Let every bit of a 64-bit value depend on all others, by the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a new run of equal rows begins."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(differs)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))

"""Words of UTF-8 texts and the hashes that stand for them.

Texts reach Python as bytes. ``bytes.split()`` cuts at exactly the ASCII white
space 0x20 and 0x09-0x0D, which never occurs inside a UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

ROWS_AT_A_TIME = 256
BASE = np.uint64(0x9E3779B97F4A7C15)
OTHER_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut to a few hundred rows, so that only so many texts are
    Python objects at once. Memory of earlier batches goes back to the system, as
    Python workers live on between tasks."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
            yield batch.slice(start, ROWS_AT_A_TIME)
        pa.default_memory_pool().release_unused()


def row_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of ``small_batches`` as tuples."""
    for batch in small_batches(batches):
        yield list(zip(*(column.to_pylist() for column in batch.columns)))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int, base: np.uint64 = BASE) -> np.ndarray:
    """A hash for each run of ``size`` neighbours; another base gives
    independent hashes. Empty if there are fewer."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, size):
        out *= base
        out += hashes[k : k + count]
    out ^= out >> np.uint64(32)
    out *= base
    out ^= out >> np.uint64(29)
    return out

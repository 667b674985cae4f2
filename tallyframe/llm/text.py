"""Word and shingle kernels shared by the text operators: whole texts in, NumPy arrays out."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)


def batches(records: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller record batches, so that per-batch work stays small."""
    for record in records:
        for start in range(0, record.num_rows, rows):
            yield record.slice(start, rows)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive word hashes, in order of start.

    Runs of 1, 2, 4, ... words are joined, so the work grows with the logarithm of ``length``.
    """
    runs = len(hashes) - length + 1
    if runs <= 0:
        return np.empty(0, np.uint64)
    out, done, block, size = np.full(runs, length, np.uint64), 0, hashes, 1
    while True:
        if length & size:
            out = (out ^ block[done : done + runs]) * _MULTIPLIER
            out ^= out >> _SHIFT
            done += size
        if done == length:
            return out
        block = (block[:-size] * _MULTIPLIER) ^ block[size:]
        block = (block ^ (block >> _SHIFT)) * _MULTIPLIER
        size *= 2


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of a text, A-Z read as a-z.

    A text with fewer words has one shingle, its whole word sequence; a text without words
    has none.
    """
    hashes = word_hashes((text or b"").lower().split())
    return distinct(sequence_hashes(hashes, min(width, len(hashes)) or 1))

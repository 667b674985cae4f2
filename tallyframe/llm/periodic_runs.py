"""Passages that repeat a few words over and over: maximal periodic runs of words.

In a run every word comes back at least as often as the shortest run has periods. So words that
are rarer than that within a stretch of text cannot be in a run there, and split it. The pieces are
counted and split again until they are stable; only what survives is scanned lag by lag.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.text import batches

#: A run has at least so many periods, and at least so many words.
LEAST_PERIODS = 4
LEAST_WORDS = 6
_BASE = np.uint64(0x9E3779B97F4A7C15)


def surviving_segments(words: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the stretches in which every word occurs often enough to be in a run."""
    place, segment = np.arange(len(words)), np.zeros(len(words), np.int64)
    size = int(words.max(initial=0)) + 1
    while len(place):
        _, which, times = np.unique(segment * size + words[place], return_inverse=True, return_counts=True)
        often = times[which] >= LEAST_PERIODS
        if often.all():
            break
        place = place[often]
        segment = np.cumsum(np.diff(place, prepend=-2) != 1) - 1
        long = np.bincount(segment)[segment] >= LEAST_WORDS
        place, segment = place[long], segment[long]
    cuts = np.flatnonzero(np.diff(place) != 1) + 1
    return [(int(p[0]), int(p[-1]) + 1) for p in np.split(place, cuts) if len(p)]


def _stretches(words: np.ndarray, lag: int) -> Iterator[tuple[int, int]]:
    """Bounds of the longest stretches in which words ``lag`` apart are equal."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], words[:-lag] == words[lag:], [False]])))
    starts, ends = edges[::2], edges[1::2] + lag
    long = ends - starts >= max(LEAST_WORDS, LEAST_PERIODS * lag)
    return zip(starts[long].tolist(), ends[long].tolist())


def scan(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in a segment.

    A run of period q holds three equal blocks of q words in a row that start at multiples of q.
    Sums over the words so far give the hashes of all such blocks, so a lag costs only one step per
    block unless it has a run. The run is then taken from the words themselves.
    """
    n = len(words)
    power = np.cumprod(np.full(n, _BASE))
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((mixed ^ mixed >> np.uint64(29)) * power)])
    found: dict[tuple[int, int], int] = {}
    long: list[tuple[int, int, int]] = []
    for lag in range(1, n // LEAST_PERIODS + 1):
        block = np.diff(total[::lag])
        same = block[1:] == block[:-1] * power[lag - 1]
        at = np.flatnonzero(same[1:] & same[:-1]) * lag
        if not len(at):
            continue
        # Blocks within a run whose period divides the lag belong to that run.
        long = [run for run in long if run[1] - run[0] >= 3 * lag]
        for start, end, period in long:
            if lag % period == 0:
                at = at[(at < start) | (at + 3 * lag > end)]
        if len(at):
            for bounds in _stretches(words, lag):
                if bounds not in found:
                    found[bounds] = lag
                    long.append((*bounds, lag))
    return [(start, end - start, period) for (start, end), period in found.items()]


def runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a text's words, by start, then period."""
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    code = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    found = [(a + start, length, period) for a, b in surviving_segments(code) for start, length, period in scan(code[a:b])]
    return sorted(found, key=lambda run: (run[0], run[2]))


def _describe(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for record in batches(records):
        offsets, all_runs, texts = [0], [], []
        for text in record.column(1).to_pylist():
            words = (text or b"").split()
            found = runs(words)
            keep = np.ones(len(words), bool)
            for start, length, period in found:
                keep[start + period : start + length] = False
            all_runs += found
            offsets.append(len(all_runs))
            texts.append(b" ".join([words[i] for i in np.flatnonzero(keep)] if found else words))
        columns = np.array(all_runs, np.int64).reshape(-1, 3).T
        listed = pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [record.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), listed), pa.array(texts, pa.binary()).cast(pa.string())],
            names=["doc_id", "runs", "text"],
        )


def collapse_periodic_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs of words in each document, and its text with one period left of each.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Words are runs without
    ASCII white space, compared exactly. A run is a stretch of words in which words ``period``
    apart are equal, for no smaller period, that neither neighbour continues; it has at least four
    periods and six words. Runs may overlap.

    Returns one row per row: ``doc_id``, ``runs`` (``start`` as word number from 0, ``length``,
    ``period``; by start, then period) and ``text``, the words outside every run or within its
    first period, joined by one space. A null text is empty and has no runs.
    """
    text = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return text.mapInArrow(_describe, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")

"""Removal of passages that already stand earlier in the corpus.

A first pass counts every window of words in a count-min sketch, each window by its anchor,
the run of a few words in it with the smallest hash: equal windows have equal anchors. The
sketches of all partitions merge to one of fixed size that never counts too low. A second
pass groups exactly the windows whose anchor seems to repeat.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.text import batches, sequence_hashes, word_hashes

ANCHOR_WORDS = 6
#: Cells in each of the sketch's two rows, as a power of two. More cells mean fewer windows to
#: group, never another result; the merged sketch takes a quarter of that many bytes.
CELL_BITS = 27
_LAST = (1 << 63) - 1


def _anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor hash of each window, and the hashes of the anchors at their distinct places."""
    runs = sequence_hashes(hashes, min(ANCHOR_WORDS, window))
    views = np.lib.stride_tricks.sliding_window_view(runs, window - min(ANCHOR_WORDS, window) + 1)
    at = np.arange(len(views)) + views.argmin(axis=1)
    return runs[at], runs[at[np.concatenate([[True], at[1:] != at[:-1]])]]


def _cells(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An anchor's cell in either row of the sketch."""
    shift, row = np.uint64(64 - CELL_BITS), np.uint64(1 << CELL_BITS)
    return (anchors >> shift).astype(np.int64), ((anchors * np.uint64(0xC2B2AE3D27D4EB4F) >> shift) + row).astype(np.int64)


def _sketch(window: int):
    def sketch(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches(records, 4096):
            found = [np.empty(0, np.int64)]
            for text in record.column(0).to_pylist():
                words = (text or b"").split()
                if len(words) >= window:
                    found += _cells(_anchors(word_hashes(words), window)[1])
            cells, times = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(np.minimum(times, 2).astype(np.int8))], names=["cell", "times"])

    return sketch


def repeated_cells(text: DataFrame, window: int) -> np.ndarray:
    """One bit per cell of the merged sketch: whether it counts two or more."""
    cells = text.mapInArrow(_sketch(window), "cell int, times tinyint").groupBy("cell").agg(F.sum("times").alias("times")).where("times > 1")
    bit = F.expr("shiftleft(1L, cell & 63)")
    packed = cells.groupBy(F.shiftright("cell", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(2 << CELL_BITS - 6, np.int64)
    bits[packed.column("word").to_numpy()] = packed.column("bits").to_numpy()
    return bits


def _candidates(window: int, sketch):
    def candidates(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        for record in batches(records, 4096):
            parts = [(np.empty(0, np.int64),) * 4]
            ids, contents = record.column(0).to_numpy(), record.column(1).to_numpy()
            for i, text in enumerate(record.column(2).to_pylist()):
                words = (text or b"").split()
                if len(words) < window:
                    continue
                hashes = word_hashes(words)
                again = np.ones(len(words) - window + 1, bool)
                for cells in _cells(_anchors(hashes, window)[0]):
                    again &= (bits[cells >> 6] >> (cells & 63) & 1).astype(bool)
                start = np.flatnonzero(again)
                if len(start):
                    key = sequence_hashes(hashes, window)[start].view(np.int64)
                    check = sequence_hashes(hashes * np.uint64(0xC2B2AE3D27D4EB4F), window)[start] >> np.uint64(33)
                    parts.append((key, check.astype(np.int64), np.full(len(start), ids[i]), contents[i] + start))
            key, check, doc, place = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((place, doc, check, key))
            same = (np.diff(key[order]) == 0) & (np.diff(check[order]) == 0)
            twice = same & (np.diff(doc[order]) == 0) & (np.diff(place[order]) == 0)
            later, keep = order[1:][same], np.ones(len(key), bool)
            keep[order[1:][twice]] = False
            # A window with an earlier one in this batch is settled; its row may go anywhere.
            check[later], key[later] = -1, doc[later] ^ place[later]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[keep]), pa.array(check[keep].astype(np.int32)), pa.array(doc[keep]), pa.array(place[keep])],
                names=["key", "check", "doc", "place"],
            )

    return candidates


def _rest(window: int):
    def rest(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches(records):
            total, removed, texts = [], [], []
            for text, starts in zip(record.column(1).to_pylist(), record.column(2)):
                words = (text or b"").split()
                total.append(len(words))
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, starts.values.to_numpy(), 1)
                    np.add.at(change, starts.values.to_numpy() + window, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                removed.append(total[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [record.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    return rest


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Each document without the words that stand in a window seen earlier in the corpus.

    ``documents`` has ``doc_id`` (long) and ``text``; other columns are ignored. A window is
    ``window`` consecutive words of one document (runs without ASCII white space, compared
    exactly). Earlier means a smaller ``doc_id``, or the same document and an earlier start; a
    null ``doc_id`` comes last. Windows are judged on the input, not on what is left. Rows that
    agree in ``doc_id`` and text are one document, and are treated alike.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words left, joined by one
    space. A null text, and one shorter than a window, loses nothing.
    """
    spark = documents.sparkSession
    text = documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"),
        F.shiftleft(F.hash("text").cast("long"), 32).alias("content"), F.col("text").cast("binary").alias("text"),
    )
    sketch = spark.sparkContext.broadcast(repeated_cells(text.select("text"), window))
    # ``place`` holds the text's hash and the start: rows of one document and text come together.
    windows = text.select("doc", "content", "text").mapInArrow(_candidates(window, sketch), "key long, check int, doc long, place long")
    rank = F.rank().over(Window.partitionBy("key", "check").orderBy("doc", "place"))
    start, content = F.col("place").bitwiseAND((1 << 32) - 1).cast("int"), F.col("place").bitwiseAND(-1 << 32)
    later = windows.withColumn("rank", rank).where("check < 0 or rank > 1").select("doc", content.alias("content"), start.alias("start"))
    starts = later.groupBy("doc", "content").agg(F.collect_list("start").alias("starts"))
    return (
        text.join(starts, ["doc", "content"], "left").select("doc_id", "text", "starts")
        .mapInArrow(_rest(window), "doc_id long, n_words long, n_removed long, text string")
    )

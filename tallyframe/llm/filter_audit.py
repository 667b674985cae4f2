"""How document filters act together: what each removes in every order of application.

One pass over the texts gives each document a mask of the filters it fails. The masks are
counted per part of the corpus, and the counts of one part make a decision diagram with one
level per filter. Exchanging two adjacent levels gives the diagram of the next order; in each,
the path on which every filter passes yields what is kept and removed step by step.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored
from tallyframe.llm.text import batches

#: Filters by name: too few words, too few different words, too many capitals, a sign that
#: prose lacks, and a text that an earlier document has.
FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SIGNS = b"#$%&*|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION = bytes(range(0x80, 0xC0))
_COPY = 1 << FILTERS.index("E")


class Diagram(NamedTuple):
    """Documents below one node: their weights, and where those go that pass or fail its filter.

    ``None`` stands for a branch without documents. At the bottom both branches are ``None``.
    """

    weight: tuple[int, ...]
    passed: Diagram | None = None
    failed: Diagram | None = None


def _joined(passed: Diagram | None, failed: Diagram | None) -> Diagram | None:
    if passed is None or failed is None:
        only = passed or failed
        return only and Diagram(only.weight, passed, failed)
    return Diagram(tuple(a + b for a, b in zip(passed.weight, failed.weight)), passed, failed)


def diagram(weights: dict[int, tuple[int, ...]], levels: int, mask: int = 0, level: int = 0) -> Diagram | None:
    """The diagram of weights by failure mask, where bit k tells whether filter k fails."""
    if level == levels:
        return Diagram(weights[mask]) if mask in weights else None
    return _joined(diagram(weights, levels, mask, level + 1), diagram(weights, levels, mask | 1 << level, level + 1))


def exchanged(top: Diagram | None, level: int) -> Diagram | None:
    """The same documents with the filters of ``level`` and the one below it in exchanged places."""
    if top is None:
        return None
    if level:
        return Diagram(top.weight, exchanged(top.passed, level - 1), exchanged(top.failed, level - 1))
    below = [(x.passed, x.failed) if x else (None, None) for x in (top.passed, top.failed)]
    return _joined(*(_joined(passed, failed) for passed, failed in zip(*below)))


def exchanges(levels: int) -> Iterator[int]:
    """Upper levels of the exchanges that lead through all orders of ``levels`` filters, each once."""
    if levels < 2:
        return
    down = True
    for other in [*exchanges(levels - 1), None]:
        # The last filter moves through all places between two exchanges of the others.
        yield from reversed(range(levels - 1)) if down else range(levels - 1)
        if other is not None:
            yield other + down
        down = not down


def steps(top: Diagram, levels: int) -> list[tuple[tuple[int, ...], tuple[int, ...]]]:
    """Weights kept and removed at each step, along the path on which every filter passes."""
    nothing, node, out = (0,) * len(top.weight), top, []
    for _ in range(levels):
        passed, failed = (node.passed, node.failed) if node else (None, None)
        out.append((passed.weight if passed else nothing, failed.weight if failed else nothing))
        node = passed
    return out


def interactions(weights: dict[int, tuple[int, ...]], filters: str) -> list[tuple]:
    """One row per order and step: order, step, kept, removed, redundant, unique, weights lost, Shapley sum."""
    levels, order, top = len(filters), list(filters), diagram(weights, len(filters))
    orders = {"".join(order): steps(top, levels)}
    for level in exchanges(levels):
        order[level], order[level + 1] = order[level + 1], order[level]
        top = exchanged(top, level)
        orders["".join(order)] = steps(top, levels)
    fails, unique, total = {}, {}, defaultdict(int)
    for name, taken in orders.items():
        fails[name[0]], unique[name[-1]] = taken[0][1][0], taken[-1][1][0]
        for which, (_, removed) in zip(name, taken):
            total[which] += removed[0]
    return [
        (name, k + 1, kept[0], removed[0], fails[name[k]] - removed[0], unique[name[k]], *removed[1:], total[name[k]])
        for name, taken in orders.items()
        for k, (kept, removed) in enumerate(taken)
    ]


def failures(text: bytes) -> int:
    """Mask of the filters that a text fails on its own, without that for copies."""
    words = text.split()
    points, capitals = len(text.translate(None, _CONTINUATION)), len(text) - len(text.translate(None, _CAPITALS))
    failed = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
        100 * capitals > MOST_CAPITALS_PERCENT * points,
        len(text.translate(None, SIGNS)) < len(text),
    )
    return sum(1 << k for k, fails in enumerate(failed) if fails)


def _judge(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for record in batches(records):
        texts = [text or b"" for text in record.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*record.columns[:2], pa.array([failures(t) for t in texts], pa.int32()), pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())],
            names=["doc_id", "part", "mask", "digest"],
        )


def _audit(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for record in batches(records, 64):
        rows = [
            (part, *row)
            for part, masks in zip(record.column(0).to_pylist(), record.column(1).to_pylist())
            for row in interactions({m["mask"]: (m["documents"], m["good"], m["toxic"]) for m in masks}, FILTERS)
        ]
        kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=_COLUMNS)


_COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of ``FILTERS`` keeps and removes at each step of every order, per source.

    ``documents`` has ``doc_id`` (long), ``text`` and ``source``, ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``; other columns are ignored. A null text is empty, and a null source
    is the part ``''``. The last filter fails a document whose text one with a smaller ``doc_id``
    has, in any part; of rows that repeat the smallest ``doc_id`` one passes, and a null ``doc_id``
    is smallest. A document with several labels counts as good or toxic if one says so.

    Returns one row per part, ``filter_order`` and ``step``, zeros included: documents ``kept``
    after the step and ``removed`` by it, ``redundant`` (failing its filter, but removed before),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed here,
    by label), and ``shapley``, what its filter removes summed over all orders. An empty table
    gives no rows.
    """
    text = documents.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), F.col("text").cast("binary"))
    judged = text.mapInArrow(_judge, "doc_id long, part string, mask int, digest binary")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    rows = stored(judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]))
    # Every document counts as a copy at first; then one document of each text is moved.
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "mask", "good", "toxic")).alias("row")).select("row.*")
    copy = F.col("mask").bitwiseOR(_COPY)
    moved = first.withColumn("to", F.explode(F.array(F.struct(copy.alias("mask"), F.lit(-1).alias("n")), F.struct("mask", F.lit(1).alias("n")))))
    counted = rows.select("part", copy.alias("mask"), F.lit(1).alias("n"), "good", "toxic").union(moved.select("part", "to.mask", "to.n", "good", "toxic"))
    masks = counted.groupBy("part", "mask").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )
    parts = masks.where("documents > 0").groupBy("part").agg(F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias("masks"))
    counts = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return parts.mapInArrow(_audit, f"part string, filter_order string, step int, {counts}")

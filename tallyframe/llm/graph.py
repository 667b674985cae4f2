"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored

#: Edges that one task joins at a time; it holds some 150 bytes for each.
BLOCK_EDGES = 500_000


def find(parent: dict[int, int], node: int) -> int:
    """Root of ``node`` in a union-find forest, halving the path on the way."""
    while parent.setdefault(node, node) != node:
        parent[node] = parent[parent[node]]
        node = parent[node]
    return node


def _blocks(records: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for record in records:
        held.append(record)
        rows += record.num_rows
        if rows >= BLOCK_EDGES:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _forest(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of each block as stars: every node with the smallest one that the block ties it to."""
    for block in _blocks(records):
        parent: dict[int, int] = {}
        for a, b in zip(block.column(0).to_pylist(), block.column(1).to_pylist()):
            a, b = find(parent, a), find(parent, b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        nodes = [n for n in parent if find(parent, n) != n]
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array([find(parent, n) for n in nodes], pa.int64())],
            names=["a", "b"],
        )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a"))


def _unfinished(edges: DataFrame) -> bool:
    """Whether some node has two smaller neighbours, or a smaller and a larger one."""
    smaller = F.when(F.col("b") < F.col("a"), F.col("b"))
    nodes = _both_ways(edges).groupBy("a").agg(F.min(smaller).alias("least"), F.max(smaller).alias("most"), F.max("b").alias("largest"))
    return not nodes.where("least < most or (least is not null and largest > a)").isEmpty()


def connected_components(edges: DataFrame, block: int = BLOCK_EDGES) -> DataFrame:
    """Component of every node that has an edge: columns ``node`` and ``component``.

    ``edges`` has two long columns. The component is the smallest node reachable. Each step
    first joins the edges that one task reads, then ties every node's neighbours to the smallest
    among them, first all larger neighbours, then all smaller ones, until each component is a
    star around its smallest node. Edges from a node to itself and repeated edges do no harm; an
    empty table gives an empty one. About ``block`` edges are read by one task.
    """
    a, b = edges.columns
    stars = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").mapInArrow(_forest, "a long, b long")
    while True:
        # Read in parts of one block each: the more edges meet in a task, the fewer steps are left.
        edges = stored(stars)
        stars = stored(edges.coalesce(edges.count() // block + 1).mapInArrow(_forest, "a long, b long"))
        if not _unfinished(stars):
            break
        both = _both_ways(stars)
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        tied = larger.join(smallest, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
        )
        stars = tied.select("e.a", "e.b").where("a != b").distinct()
    stars = stars.distinct()
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

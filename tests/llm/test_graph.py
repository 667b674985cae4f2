"""Connected components against a plain search, with edges met in one task and spread over many."""

from __future__ import annotations

import random

import pytest

from tallyframe.llm.graph import connected_components, find


def shuffled(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    draw = random.Random(5)
    names = list(range(-20, 2000))
    draw.shuffle(names)
    edges = [(names[a], names[b]) for a, b in edges]
    draw.shuffle(edges)
    return edges


@pytest.mark.parametrize("block", [100, 1_000_000])
@pytest.mark.parametrize(
    "edges",
    [
        shuffled([(i, i + 1) for i in range(700)]),
        shuffled([(0, i) for i in range(1, 500)] + [(600, 600), (601, 602), (602, 601), (601, 602)]),
        shuffled([(random.Random(i).randrange(900), random.Random(-i - 1).randrange(900)) for i in range(600)]),
        [],
    ],
    ids=["path", "star", "random", "empty"],
)
def test_components_are_those_of_a_plain_search(spark, edges, block):
    parent: dict[int, int] = {}
    for a, b in edges:
        if a != b:
            a, b = find(parent, a), find(parent, b)
            parent[max(a, b)] = min(a, b)
    found = connected_components(spark.createDataFrame(edges, "x long, y long").repartition(6), block).collect()
    assert sorted(map(tuple, found)) == sorted((node, find(parent, node)) for node in parent)

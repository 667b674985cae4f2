"""SimHash groups against a comparison of all pairs, on small made-up tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyframe.llm import simhash
from tallyframe.llm.simhash import allocate, close_pairs, fingerprint, simhash_components


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").lower().split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("parts", [(2,), (3,), (2, 3)])
def test_every_close_pair_is_found(spark, monkeypatch, parts):
    monkeypatch.setattr(simhash, "PARTS", parts)
    draw, values = random.Random(7), set()
    for _ in range(40):
        # Some bits always agree with others, so that the parts differ in use.
        base = draw.getrandbits(32) | draw.choice([0, 0xFFFF]) << 40 | draw.getrandbits(1) << 63
        values |= {base ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3))) for _ in range(8)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    found = close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 2)
    assert {tuple(r) for r in found.collect()} == want


def test_thresholds_are_the_cheapest_with_their_sum():
    assert allocate([[1, 2, 9], [5, 50, 90], [1, 1, 9]], 0) == (2.0, (0, -1, 1))
    assert allocate([[1, 2, 9], [5, 50, 90]], 1) == (7.0, (1, 0))


def test_groups_with_odd_rows(spark):
    draw = random.Random(3)
    base = [draw.choice("abcdefgh") * draw.randint(1, 5) for _ in range(900)]
    texts = [None, "", " \t", "one", "One", "one two", "ONE two three", " ".join(base), " ".join(base) + " x"]
    texts += [" ".join(base[:k] + ["new"] + base[k:]) for k in range(0, 900, 60)]
    rows = [(i + 10, t) for i, t in enumerate(texts)] + [(11, ""), (None, "one")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit(1)).withColumn("first", F.lit(1))
    prints = [slow_fingerprint(t) for _, t in rows]
    assert [fingerprint(t and t.encode()) for _, t in rows] == prints
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= 2:
                label = [label[j] if x == label[i] else x for x in label]
    smallest = {k: min(rows[i][0] for i in range(len(rows)) if label[i] == k and rows[i][0]) for k in label}
    want = sorted(((r[0], p, smallest[k]) for r, p, k in zip(rows, prints, label)), key=str)
    assert sorted((tuple(r) for r in simhash_components(table).collect()), key=str) == want
    assert simhash_components(table.limit(0)).count() == 0
    assert simhash_components(table.limit(1)).count() == 1

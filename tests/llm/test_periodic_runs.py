"""Periodic runs against a word-by-word search, on small made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyframe.llm.periodic_runs import collapse_periodic_runs, runs
from tallyframe.llm.queries import periodic_run_report


def slow_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda run: (run[0], run[2]))


def made_up_words(seed: int) -> list[bytes]:
    """Random words with repeated stretches, some repeats with a change in the middle."""
    draw = random.Random(seed)
    out: list[str] = []
    while len(out) < draw.choice([5, 40, 300]):
        piece = [draw.choice("abcd"[: draw.randint(1, 4)]) + draw.choice(["", "x"]) for _ in range(draw.randint(1, 9))]
        out += piece * draw.choice([1, 1, 3, 4, 5, 12])
        if draw.random() < 0.3:
            out[draw.randrange(len(out))] = "odd"
    return [w.encode() for w in out]


def test_runs_equal_a_word_by_word_search():
    for seed in range(400):
        words = made_up_words(seed)
        assert runs(words) == slow_runs(words), seed


def test_long_cycles_and_the_sequence_that_fools_polynomial_hashes():
    sequence = [bin(i).count("1") % 2 for i in range(4096)]
    words = [b"ab"[bit : bit + 1] for bit in sequence]
    assert runs(words) == slow_runs(words) == []
    assert runs([b"same"] * 100_000) == [(0, 100_000, 1)]
    cycle = [str(i).encode() for i in range(5000)]
    assert runs([b"start", *cycle * 6, b"end"]) == [(1, 30_000, 5000)]


def test_collapsed_texts_with_odd_rows(spark):
    rows = [
        (1, "go on on on on on on  on\tnow"), (2, None), (3, ""), (4, "a b a b a b a b"), (4, "a b a b a b a b"),
        (None, "a b a b a b a"), (5, "A a A a A a a a a a a a é é é é é é"),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("other"))
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.text) for r in collapse_periodic_runs(table).collect()), key=str)
    assert got == sorted([
        (1, [(1, 7, 1)], "go on now"), (2, [], ""), (3, [], ""), (4, [(0, 8, 2)], "a b"), (4, [(0, 8, 2)], "a b"),
        (0, [], "a b a b a b a"), (5, [(5, 7, 1), (12, 6, 1)], "A a A a A a é"),
    ], key=str)
    report = {r.doc_id: r for r in periodic_run_report(table).collect()}
    assert tuple(report[5])[1:6] == (2, 5, 7, 1, 7000)
    assert tuple(report[2])[1:6] == (0, None, None, None, None)
    assert collapse_periodic_runs(table.limit(0)).count() == 0

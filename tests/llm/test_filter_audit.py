"""The filter audit against filters applied one after the other, on made-up documents."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from tallyframe.llm.filter_audit import audit_filters, exchanges, failures


def test_exchanges_lead_through_every_order():
    order, seen = list("ABCDE"), {"ABCDE"}
    for level in exchanges(5):
        order[level], order[level + 1] = order[level + 1], order[level]
        seen.add("".join(order))
    assert len(seen) == 120 and len(list(exchanges(5))) == 119


def test_failures_at_their_limits():
    prose = [f"w{i}" for i in range(65)] + ["w0"] * 35
    assert failures(" ".join(prose).encode()) == 0
    assert failures(" ".join([*prose[:1], *prose[2:], "w0"]).encode()) == 2
    assert failures(" ".join(f"w{i}" for i in range(49)).encode()) == 1
    assert failures(b"") == 1
    words = "é" * 9 + "x" * 10
    assert failures((words + "A").encode()) == 1 and failures((words[:-1] + "AB").encode()) == 1 | 4
    assert failures(b"a|b") == 1 | 8


def test_audit_equals_filters_applied_in_turn(spark):
    draw = random.Random(5)
    rows = []
    for i in range(120):
        words = [draw.choice(["word", "Word", "WORD", "other"]) + str(draw.randrange(90)) for _ in range(draw.choice([0, 30, 60, 80]))]
        text = " ".join(words) + draw.choice(["", "", " #"]) if words else draw.choice([None, ""])
        rows.append((i, text if i % 4 or not i else rows[draw.randrange(i)][1], draw.choice(["s", "t", None, ""])))
    labels = [(i, draw.randint(0, 1), draw.choice([0, 1, None])) for i in range(0, 120, 2)]
    good, toxic = {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    first: dict[str, int] = {}
    for i, text, _ in rows:
        first.setdefault(text or "", i)
    parts: dict[str, list] = {}
    for i, text, source in rows:
        mask = failures((text or "").encode()) | (16 if first[text or ""] != i else 0)
        parts.setdefault(source or "", []).append((i, {name for k, name in enumerate("ABCDE") if mask >> k & 1}))
    want = set()
    for part, members in parts.items():
        removed, taken = {}, Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order):
                gone, left = [m for m in left if name in m[1]], [m for m in left if name not in m[1]]
                removed[order, step] = gone, len(left)
                taken[name] += len(gone)
        for (order, step), (gone, kept) in removed.items():
            name = order[step]
            fails, only = sum(name in f for _, f in members), sum(f == {name} for _, f in members)
            lost = [len({i for i, _ in gone} & marked) for marked in (good, toxic)]
            want.add((part, "".join(order), step + 1, kept, len(gone), fails - len(gone), only, *lost, taken[name]))
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("part", F.lit("x")).withColumn("good", F.lit(9))
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = [tuple(r) for r in audit_filters(documents, marks.union(marks)).collect()]
    assert len(got) == len(want) and set(got) == want
    assert audit_filters(documents.limit(0), marks).count() == 0
    repeated = audit_filters(spark.createDataFrame([(1, "same", "s"), (1, "same", "s"), (None, None, "s")], "doc_id long, text string, source string"), marks.limit(0))
    assert {(r.kept, r.removed) for r in repeated.where("filter_order = 'EABCD' and step = 1").collect()} == {(2, 1)}

"""Running totals spread over many tasks agree with plain window functions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyframe.operators.scan import prefix_scans, row_number_scan


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    # Made-up rows for the test: a hot group "a", a few small ones and a null group.
    groups = ["a"] * 6 + ["b", "c", None]
    return [(rnd.choice(groups), i, rnd.choice([1, -1, -1, 0, 2])) for i in range(n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_prefix_scans_match_windows(spark, seed):
    df = spark.createDataFrame(_rows(seed, 400), "g string, o long, v long").repartition(7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        got = prefix_scans(df, ["g"], [F.col("o")], {"s": F.col("v"), "c": F.lit(1)}, min_col="m").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("s", F.sum("v").over(w)).withColumn("c", F.count(F.lit(1)).over(w))
    want_rows = want.collect()
    exp = {}
    runs: dict = {}
    for r in sorted(want_rows, key=lambda r: (r.g is None, r.g or "", r.o)):
        lo = min(runs.get(r.g, r.s), r.s)
        runs[r.g] = lo
        exp[(r.g, r.o)] = (r.s, r.c, lo)
    assert {(r.g, r.o): (r.s, r.c, r.m) for r in got} == exp


def test_row_number_scan_single_group_many_tasks(spark):
    df = spark.range(0, 5000).withColumn("g", F.lit(0)).repartition(9)
    got = row_number_scan(df, ["g"], [F.col("id").desc()], "rn")
    assert got.filter(F.col("rn") != 5000 - F.col("id")).count() == 0


def test_long_values_beside_nulls_survive(spark):
    """Neighbouring longs that a double cannot tell apart, as payload and as group key."""
    big = 2**53
    rows = [(big + i % 2, i, None if i % 3 == 0 else big + 1, ["x", None]) for i in range(40)] + [(None, 40, big + 1, None)]
    df = spark.createDataFrame(rows, "g long, o long, v long, tags array<string>")
    got = row_number_scan(df, ["g"], [F.col("o")], "n").collect()
    assert sorted((r.o, r.g, r.v, r.tags, r.n) for r in got) == [(o, g, v, t, o // 2 + 1 if g else 1) for g, o, v, t in rows]

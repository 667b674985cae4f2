"""General operators on small tables built by the tests, including nulls and repeated keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import relational as R


def test_union_distinct(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (None, "y")], "k int, v string")
    b = spark.createDataFrame([("x", 1), ("z", 2)], "v string, k int")
    got = sorted(tuple(r) for r in R.union_distinct(a, b).select("k", "v").collect() if r.k is not None)
    assert got == [(1, "x"), (2, "z")]
    assert R.union_distinct(a, b).count() == 3
    with pytest.raises(ValueError):
        R.union_distinct()
    with pytest.raises(TypeError):
        R.union_distinct(a, [1])


def test_filter_excluding_drops_nulls(spark):
    df = spark.createDataFrame([("Skip",), ("Reduction",), (None,)], "action string")
    assert [r.action for r in R.filter_excluding(df, "action", ["Skip", "Freeze"]).collect()] == ["Reduction"]


def test_join_exists_flag_does_not_multiply(spark):
    df = spark.createDataFrame([(1,), (2,)], "k int")
    other = spark.createDataFrame([(1,), (1,)], "k int")
    got = sorted(tuple(r) for r in R.join_exists_flag(df, other, ["k"], "flag").collect())
    assert got == [(1, "S"), (2, "N")]


def test_join_alternate_key_prefers_primary(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    lookup = spark.createDataFrame([(1, 2, 10), (5, 1, 20)], "a long, b long, v int")
    got = sorted(tuple(r) for r in R.join_alternate_key(df, lookup, "k", "a", "b", "v").collect())
    assert got == [(1, 10), (2, 10), (3, None)]


def test_join_month_fallback(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 15)), (2, dt.date(2024, 1, 3))], "k long, due date")
    series = spark.createDataFrame(
        [(1, dt.date(2024, 1, 30), 5), (1, dt.date(2024, 1, 31), 6), (2, dt.date(2024, 2, 10), 7), (2, dt.date(2024, 2, 11), None)],
        "k long, day date, p int",
    )
    got = sorted(tuple(r) for r in R.join_month_fallback(df, series, "k", "due", "day", "p", "opening").select("k", "opening").collect())
    assert got == [(1, 6), (2, 7)]


def test_first_match_and_month_bounds(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("b", 2, "z")], "name string, row_id int, v string")
    got = sorted(tuple(r) for r in R.first_match(df, ["name"], ["row_id"]).collect())
    assert got == [("a", 1, "y"), ("b", 2, "z")]
    b = R.month_bounds(spark.createDataFrame([(202402, 202402)], "s int, e int"), "s", "e").first()
    assert (b.first_day, b.last_day) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))


def test_audit_columns(spark):
    df = spark.createDataFrame([(1,)], "k int")
    row = R.audit_columns(df, dt.date(2024, 6, 30), F.lit(dt.datetime(2024, 7, 1, 8, 0))).first()
    assert (row.run_date, row.loaded_at, row.reject_type) == (dt.date(2024, 6, 30), dt.datetime(2024, 7, 1, 8, 0), "KEY")


def test_snapshots_and_month_window(spark):
    # Made-up snapshot rows for the test.
    df = spark.createDataFrame(
        [(1, dt.date(2024, 5, 31)), (2, dt.date(2024, 6, 30)), (2, dt.date(2024, 6, 30)), (3, dt.date(2024, 6, 15))],
        "k long, d date",
    )
    assert [r.k for r in R.snapshot_latest(df, "d", ["k"]).collect()] == [2]
    assert [r.k for r in R.snapshot_latest(df, "d", ["k"], as_of=dt.date(2024, 6, 1)).collect()] == [1]
    assert sorted(r.k for r in R.snapshot_month_end(df, "d", 202406).collect()) == [2, 2]
    assert sorted(r.k for r in R.filter_month_window(df, "d", 202406, 1).collect()) == [2, 2, 3]
    assert R.filter_month_window(df, "d", 202406, 2).count() == 4


def test_currency_ratio_and_qualifying_months(spark):
    df = spark.createDataFrame(
        [(1, "1001", 2.0, 0.0), (2, "0001", 3.0, 4.0), (3, None, 5.0, None)], "k long, cur string, amt double, op double"
    )
    got = sorted((r.k, r.conv, r.ratio) for r in R.convert_currency(df, "amt", "cur", {"1001": 4}, "conv")
                 .withColumn("ratio", R.balance_ratio(F.col("amt"), F.col("op"))).collect())
    assert got == [(1, 8.0, None), (2, 3.0, 0.75), (3, 5.0, None)]
    months = spark.createDataFrame(
        [(1, 202401, True), (1, 202402, True), (1, 202402, True), (2, 202401, True), (2, 202402, False)],
        "k long, m int, ok boolean",
    )
    assert [r.k for r in R.agg_qualifying_months(months, ["k"], F.col("ok"), "m", 2).collect()] == [1]

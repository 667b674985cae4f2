"""Properties: radix output decodes to the input, totals equal token counts, the ordered
ledger agrees with batch admission when nothing is cancelled, results ignore partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.functions.radix import radix_columns
from tallyframe.operators import bookings as B
from tallyframe.operators import words as W
from tallyframe.queries import lines as QL
from tests.conftest import data_dir


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-(10**30), max_value=10**30), min_size=1, max_size=40))
def test_radix_decodes_to_input_modulo_width(spark, values):
    df = spark.createDataFrame([(str(v),) for v in values], "raw string")
    b, h = radix_columns(F.col("raw"))
    rows = df.select("raw", b.alias("b"), h.alias("h")).collect()
    for r in rows:
        v = int(r.raw)
        assert int(r.h, 16) == v % (1 << 40)
        assert int(r.b, 2) == v % (1 << 10)


def test_word_totals_equal_token_counts(spark):
    root = data_dir("sf0.01")
    totals = QL.word_totals(spark, root)
    words = totals.filter(~F.col("is_total")).groupBy("dataset").agg(F.sum("n").alias("w"))
    grand = totals.filter(F.col("is_total")).select("dataset", F.col("n").alias("t"))
    tokens = QL.line_tokens(spark, root).groupBy("dataset").count()
    j = grand.join(words, "dataset", "left").join(tokens, "dataset", "left")
    bad = j.filter(F.coalesce(F.col("w"), F.lit(0)) != F.col("t")).filter(F.coalesce(F.col("count"), F.lit(0)) != F.col("t"))
    assert bad.count() == 0
    assert j.filter(F.coalesce(F.col("count"), F.lit(0)) != F.col("t")).count() == 0


def test_ledger_equals_admission_without_cancellations(spark):
    root = data_dir("sf0.01")
    hotels = spark.read.parquet(f"{root}/hotels.parquet")
    res = spark.read.parquet(f"{root}/reservations.parquet")
    log = spark.read.parquet(f"{root}/booking_log.parquet").filter(F.col("op") == "reserve")
    ledger = {r.seq: r.applied for r in B.booking_ledger(hotels, res, log).outcomes.collect()}
    admit = {r.seq: r.applied for r in B.booking_admit(hotels, res, log).outcomes.collect()}
    assert ledger == admit and len(ledger) > 0


def test_word_frequencies_ignore_partitioning(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/text_lines.parquet")
    one = W.word_frequencies(W.line_tokens(lines.coalesce(1)))
    many = W.word_frequencies(W.line_tokens(lines.repartition(13)))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))

"""The statistics matrix and the approximate measures, checked by their values."""

from __future__ import annotations

from tallyframe.functions.numeric import parse_double
from tallyframe.queries import lines as QL
from tests.conftest import data_dir


def test_matrix_holds_the_described_values(spark):
    root = data_dir("odd")
    described = {r.dataset: r for r in QL.line_stats_describe(spark, root).collect()}
    matrix = QL.line_stats_matrix(spark, root).collect()
    assert [r.statistic for r in matrix] == ["lines", "mean", "median", "mode", "stddev", "variance"]
    for row in matrix:
        values = row.asDict()
        assert {name: values[name] for name in described} == {name: d[row.statistic] for name, d in described.items()}


def test_approximations_stay_within_their_error(spark):
    root = data_dir("sf0.01")
    lines = spark.read.parquet(f"{root}/text_lines.parquet")
    values: dict[str, list[float]] = {}
    for r in lines.where("dataset like 'readings_%'").select("dataset", parse_double(lines["raw"]).alias("v")).where("v is not null").collect():
        values.setdefault(r.dataset, []).append(r.v)
    for r in QL.line_stats_approx_median(spark, root).collect():
        ranked = sorted(values[r.dataset])
        low, high = ranked.index(r.approx_median), len(ranked) - ranked[::-1].index(r.approx_median)
        assert low - 1 <= len(ranked) / 2 <= high + 1
    words: dict[str, set[str]] = {}
    for r in QL.line_tokens(spark, root).select("dataset", "token").collect():
        words.setdefault(r.dataset, set()).add(r.token)
    for r in QL.word_distinct_approx(spark, root).collect():
        exact = len(words.get(r.dataset, ()))
        assert abs(r.approx_words - exact) <= max(2, 0.05 * exact)

"""Each query against its DuckDB text, on the sf0.01 tables and on the odd copy."""

from __future__ import annotations

import pytest

from tallyframe.queries import credit as QC
from tallyframe.queries import lines as QL
from tallyframe.queries import sales as QS
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_views

PAIRS = [
    (QS.sales_total, QS.SALES_TOTAL_SQL),
    (QS.purchases_priced, QS.PURCHASES_PRICED_SQL),
    (QS.purchases_unmatched, QS.PURCHASES_UNMATCHED_SQL),
    (QL.numeric_parse, QL.NUMERIC_PARSE_SQL),
    (QL.line_stats_count, QL.LINE_STATS_COUNT_SQL),
    (QL.line_stats_describe, QL.LINE_STATS_DESCRIBE_SQL),
    (QL.line_stats_mean, QL.LINE_STATS_MEAN_SQL),
    (QL.line_stats_median, QL.LINE_STATS_MEDIAN_SQL),
    (QL.line_stats_mode, QL.LINE_STATS_MODE_SQL),
    (QL.line_stats_stddev, QL.LINE_STATS_STDDEV_SQL),
    (QL.line_stats_variance, QL.LINE_STATS_VARIANCE_SQL),
    (QL.radix_encode, QL.RADIX_ENCODE_SQL),
    (QL.line_tokens, QL.LINE_TOKENS_SQL),
    (QL.word_frequencies, QL.WORD_FREQUENCIES_SQL),
    (QL.word_totals, QL.WORD_TOTALS_SQL),
    (QL.word_count_merge, QL.WORD_COUNT_MERGE_SQL),
    (QL.words_first_seen, QL.WORDS_FIRST_SEEN_SQL),
    (QL.words_by_frequency, QL.WORDS_BY_FREQUENCY_SQL),
    (QS.sales_by_product, QS.SALES_BY_PRODUCT_SQL),
    (QL.line_file_quality, QL.LINE_FILE_QUALITY_SQL),
    (QL.line_file_drift, QL.LINE_FILE_DRIFT_SQL),
    (QS.sales_bought_together, QS.SALES_BOUGHT_TOGETHER_SQL),
    (QS.sales_month_report, QS.SALES_MONTH_REPORT_SQL),
    (QC.credit_overdue_migration, QC.CREDIT_OVERDUE_MIGRATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_sql(spark, scale, query, sql):
    root = data_dir(scale)
    got = query(spark, root)
    want = duck_views(root).execute(sql).fetchall()
    assert_same_rows(got, want)

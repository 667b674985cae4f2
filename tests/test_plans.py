"""Physical plans: no cartesian or nested-loop joins, date filters and column pruning reach the scans."""

from __future__ import annotations

import pytest

from tallyframe.operators.lines import numeric_parse
from tallyframe.queries import bookings as QB
from tallyframe.queries import credit as QC
from tallyframe.queries import lines as QL
from tallyframe.queries import sales as QS
from tests.conftest import data_dir

QUERIES = [
    QS.sales_total, QS.purchases_priced, QS.sales_by_product, QL.line_stats_describe, QL.radix_encode,
    QL.words_first_seen, QC.ledger_balance_rollup, QC.credit_zero_balance_cards, QC.credit_cured,
    QC.credit_held_cards, QC.credit_cured_backfill, QB.customer_directory, QB.booking_cancel, QB.booking_listings,
]


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_cartesian_or_nested_loop_join(spark, query):
    plan = _plan(query(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_run_month_filter_and_pruning_reach_the_ledger_scan(spark):
    plan = _plan(QC.ledger_balance_rollup(spark, data_dir("sf0.01")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "ledger_days" in line)
    assert "GreaterThanOrEqual(run_date" in scan and "LessThan(run_date" in scan
    assert "StringStartsWith(ledger_code,14)" in scan
    assert "run_date" in scan and "ReadSchema" in scan
    read_schema = scan.split("ReadSchema:")[1]
    assert "ledger_code" in read_schema and "average_balance" in read_schema


def test_daily_scans_read_only_the_window(spark):
    plan = _plan(QC.credit_cured(spark, data_dir("sf0.01")))
    card_scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "card_days" in line]
    assert card_scans
    assert all("GreaterThanOrEqual(day" in line for line in card_scans)


def test_line_kind_filter_reaches_the_scan(spark):
    plan = _plan(QL.line_stats_describe(spark, data_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "text_lines" in line]
    assert scans and all("StringStartsWith(dataset,readings_)" in line for line in scans)

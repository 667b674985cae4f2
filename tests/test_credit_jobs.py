"""The credit jobs: partition replacement, restartable backfill and range reports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import credit as C
from tallyframe.plans import credit_jobs as J
from tallyframe.sources.tables import SchemaMismatch
from tests.compare import assert_same_rows
from tests.conftest import data_dir

INPUTS = ["benefits", "account_snapshots", "card_days"]


@pytest.fixture(scope="module")
def tables(spark):
    return C.load_credit_tables(spark, data_dir("sf0.01"), INPUTS)


def _files(folder):
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_month_run_replaces_only_its_partition(spark, tables, tmp_path):
    target = str(tmp_path / "cure")
    first = [tuple(r) for r in J.credit_cure_month_run(spark, tables, 202405, target).collect()]
    J.credit_cure_month_run(spark, tables, 202406, target)
    other = _files(f"{target}/process_month=202406")
    again = J.credit_cure_month_run(spark, tables, 202405, target)
    assert _files(f"{target}/process_month=202406") == other
    assert_same_rows(again, first)
    want = C.zero_balance_cards_by_month(tables, [202405], C.DEFAULT).select("process_month", "card_key")
    assert_same_rows(again, [tuple(r) for r in want.collect()])


def test_month_run_fails_on_a_missing_column(spark, tmp_path):
    root = data_dir("sf0.01")
    broken = str(tmp_path / "broken")
    os.makedirs(broken)
    for name in INPUTS:
        df = spark.read.parquet(f"{root}/{name}.parquet")
        if name == "card_days":
            df = df.drop("balance")
        df.write.parquet(f"{broken}/{name}.parquet")
    with pytest.raises(SchemaMismatch):
        C.load_credit_tables(spark, broken, INPUTS)


def test_backfill_resumes_without_redoing_months(spark, tables, tmp_path):
    whole = str(tmp_path / "whole")
    resumed = str(tmp_path / "resumed")
    want = [tuple(r) for r in J.credit_cure_backfill(spark, tables, 202401, 202406, whole, months_per_job=2).collect()]
    J.credit_cure_backfill(spark, tables, 202401, 202403, resumed, months_per_job=2)
    done = {m: _files(f"{resumed}/process_month={m}") for m in (202401, 202402, 202403)}
    assert J.finished_months(spark, resumed) == {202401, 202402, 202403}
    got = J.credit_cure_backfill(spark, tables, 202401, 202406, resumed, months_per_job=2)
    for m, files in done.items():
        assert _files(f"{resumed}/process_month={m}") == files
    assert_same_rows(got, want)
    assert got.select("process_month").distinct().count() <= 6


def test_backfill_of_an_empty_range(spark, tables, tmp_path):
    assert J.credit_cure_backfill(spark, tables, 202406, 202401, str(tmp_path / "x")).count() == 0
    assert J.credit_cure_backfill(spark, tables, None, 202401, str(tmp_path / "y")).count() == 0


def test_summary_has_every_month_and_rule(spark):
    t = C.load_credit_tables(spark, data_dir("sf0.01"))
    got = J.credit_cure_summary(t, 202405, 202406)
    assert got.count() == 8
    assert got.filter(F.col("accounts") < 0).count() == 0

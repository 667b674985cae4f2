"""Cure rules, holds and reports on made-up accounts: for each rule one that cures and a neighbour that just fails."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyframe.functions.periods import first_day, last_day, shift_month
from tallyframe.plans import credit as C
from tallyframe.plans import cure_reports as CR
from tests.compare import assert_same_rows
from tests.conftest import data_dir

M = 202406
#: Benefit action, its day, months with rows before M (M included), the month that is late, closing balance.
LOANS = {
    1: ("Skip", "2023-12-05", 7, None, "900"), 2: ("Skip", "2023-12-05", 7, 202403, "900"),
    3: ("Extension", "2023-12-05", 7, None, "800"), 4: ("Extension", "2023-12-05", 7, None, "800.000001"),
    9: ("Skip", "2023-12-05", 7, None, "0"),
}
CARDS = {
    5: ("Reduction", "2024-01-05", 6, None, None), 6: ("Reduction", "2024-01-05", 5, None, None),
    7: ("Extension", "2022-11-05", 12, None, None), 8: ("Extension", "2022-11-05", 11, None, None),
}


@pytest.fixture(scope="module")
def tables(spark):
    """The rows of the accounts above; loan 1 falls overdue again in October, card 7 in September by a null and 8 days."""

    def frame(name, rows):
        return spark.createDataFrame(rows, C.T.StructType([C.T.StructField(c, k) for c, k in C.REQUIRED_COLUMNS[name].items()]))

    loans, cards, ledger, snapshots, benefits = [], [], [], [], []
    for key, (action, day, months, late, closing) in (LOANS | CARDS).items():
        app = "LOAN" if key in LOANS else "CARD"
        for back in range(months):
            month = shift_month(M, -back)
            overdue = 9 if month == late else 8
            if key in LOANS:
                loans.append((key, last_day(month), overdue, 10 + back, Decimal(closing)))
            else:
                cards.append((key, first_day(month), overdue, Decimal(5)))
        ledger.append((key, 1, "0001", last_day(M), last_day(M), app, "1401010101", 1, "N", f" P{key % 2} ", "s", Decimal(1), Decimal(1)))
        snapshots.append((key, last_day(M), app, "0001"))
        benefits.append((key + 100, key, action, dt.date.fromisoformat(day), dt.date(2023, 1, 10)))
    loans += [(key, dt.date(2023, 1, 31), 0, 20, Decimal(1000)) for key in LOANS]
    loans += [(1, dt.date(2024, 8, 3), 8, 0, None), (1, dt.date(2024, 10, 3), 9, 0, None), (1, dt.date(2024, 10, 3), 9, 0, None), (1, dt.date(2025, 1, 3), 90, 0, None)]
    cards += [(7, dt.date(2024, 9, 1), None, None), (7, dt.date(2024, 9, 2), 8, None)]
    benefits.append((110, 10, "Extension", dt.date(2023, 1, 1), None))
    return C.CreditTables(
        frame("ledger_days", ledger), frame("loan_days", loans), frame("card_days", cards), frame("benefits", benefits),
        frame("account_snapshots", snapshots), frame("parties", [(1, dt.date(2024, 12, 31), "D", "s", "c", "N")]),
    )


def test_each_rule_takes_one_account_and_refuses_its_neighbour(tables):
    cured = {rule: [r.account_id for r in cure(tables, [M], C.DEFAULT).collect()] for rule, cure in C.CURE_RULES_BY_MONTH.items()}
    assert cured == {"loan_standard": [1], "loan_reduced": [3], "card_minimum": [5], "card_full": [7]}


def test_decisions_say_which_condition_failed(tables):
    got = {r.account_id: tuple(r)[1:] for r in CR.credit_cure_decisions(tables, M).collect()}
    assert got == {
        1: ("loan_standard", 6, 0, 0, True, True, True), 2: ("loan_standard", 5, 1, 0, True, True, False),
        3: ("loan_reduced", 6, 0, 0, True, True, True), 4: ("loan_reduced", 6, 0, 0, True, False, False),
        5: ("card_minimum", 6, 0, 0, None, None, True), 6: ("card_minimum", 5, 0, 1, None, None, False),
        7: ("card_full", 12, 0, 0, None, None, True), 8: ("card_full", 11, 0, 1, None, None, False),
        9: ("loan_standard", 6, 0, 0, True, False, False),
    }


def test_other_grace_limits(tables):
    """Loan 2 has one month 9 days overdue; all others that meet every other condition need 8."""
    got = [tuple(r) for r in CR.credit_grace_sensitivity(tables, M).collect()]
    assert sorted(got) == [("card_full", 8, 1, 1), ("card_minimum", 8, 1, 1), ("loan_reduced", 8, 1, 1), ("loan_standard", 8, 1, 1), ("loan_standard", 9, 1, 2)]


def test_a_recent_benefit_holds_a_cured_card(tables):
    assert [(r.account_id, r.release_month) for r in C.credit_held_cards(tables, M).collect()] == [(5, 202501)]


def test_range_report_relapse_and_delivery(spark, tables, tmp_path):
    report = CR.credit_cure_range_report(tables, M, M, str(tmp_path / "a"))
    assert_same_rows(report, [(M, "loan_standard", "P1", 1, 0, 1), (M, "loan_reduced", "P1", 1, 0, 1), (M, "card_minimum", "P1", 1, 1, 0), (M, "card_full", "P1", 1, 0, 1)])
    relapse = CR.credit_cure_relapse(tables, M, shift_month(M, 1), str(tmp_path / "b"))
    assert_same_rows(relapse, [(1, M, 2, 202410), (3, M, 0, None), (5, M, 0, None), (7, M, 1, None)])
    for _ in range(2):
        rows = CR.credit_delivery_job(tables, M, last_day(M), str(tmp_path / "c"))
    status = {r.account_id: (r.status, r.reject_type) for r in rows.collect()}
    assert status == {1: ("released", None), 3: ("released", None), 5: ("held", None), 7: ("released", None), 10: (None, "KEY")} | {k: ("open", None) for k in (2, 4, 6, 8, 9)}
    CR.credit_delivery_job(tables, shift_month(M, 1), last_day(M), str(tmp_path / "c"))
    assert spark.read.parquet(str(tmp_path / "c/accounts")).where(F.col("process_month") == M).where("loaded_at is not null").count() == 9
    for empty in (CR.credit_cure_range_report(tables, 202402, 202401, "-"), CR.credit_cure_relapse(tables, None, 202401, "-")):
        assert empty.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_agree_with_the_stages(spark, tmp_path, folder):
    t = C.load_credit_tables(spark, data_dir(folder))
    months = [202312, 202401]
    cures = CR.store_cures(t, months, str(tmp_path / "cures"))
    assert cures.count() > 0
    report = CR.credit_cure_range_report(t, *months, str(tmp_path / "range")).collect()
    alone = CR.credit_cure_range_report(t, months[1], months[1], str(tmp_path / "one"))
    assert_same_rows(alone, [tuple(r) for r in report if r.month == months[1]])
    decided = CR.credit_cure_decisions(t, months[0]).where("cured").select("rule", "account_id")
    assert_same_rows(decided, [(r.rule, r.account_id) for r in cures.distinct().collect() if r.month == months[0]])
    days = [r for name in ("loan_days", "card_days") for r in t.get(name).select("account_id", "day", "days_overdue").collect()]
    want = []
    first = {}
    for r in cures.collect():
        first[r.account_id] = min(r.month, first.get(r.account_id, r.month))
    seen = {}
    for account, day, overdue in days:
        if account in first:
            seen.setdefault((account, day.year * 100 + day.month), []).append(overdue or 0)
    for account, month in first.items():
        after = [m for m in (shift_month(month, k) for k in range(1, 7)) if (account, m) in seen]
        want.append((account, month, len(after), min((m for m in after if max(seen[account, m]) > 8), default=None)))
    assert_same_rows(CR.credit_cure_relapse(t, *months, str(tmp_path / "relapse")), want)

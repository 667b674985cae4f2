"""Credit-cure queries against their DuckDB texts, on the sf0.01 tables and the odd copy."""

from __future__ import annotations

import pytest

from tallyframe.queries import credit as Q
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_views

PAIRS = [
    (Q.ledger_balance_rollup, Q.LEDGER_BALANCE_ROLLUP_SQL),
    (Q.party_latest_snapshot, Q.PARTY_LATEST_SNAPSHOT_SQL),
    (Q.credit_account_master, Q.CREDIT_ACCOUNT_MASTER_SQL),
    (Q.credit_benefit_accounts, Q.CREDIT_BENEFIT_ACCOUNTS_SQL),
    (Q.credit_latest_benefit, Q.CREDIT_LATEST_BENEFIT_SQL),
    (Q.credit_reduced_accounts, Q.CREDIT_REDUCED_ACCOUNTS_SQL),
    (Q.card_zero_balance_months, Q.CARD_ZERO_BALANCE_MONTHS_SQL),
    (Q.credit_zero_balance_cards, Q.CREDIT_ZERO_BALANCE_CARDS_SQL),
    (Q.loan_monthly_worst_overdue, Q.LOAN_MONTHLY_WORST_OVERDUE_SQL),
    (Q.card_monthly_worst_overdue, Q.CARD_MONTHLY_WORST_OVERDUE_SQL),
    (Q.loan_instalments_paid, Q.LOAN_INSTALMENTS_PAID_SQL),
    (Q.loan_opening_balance, Q.LOAN_OPENING_BALANCE_SQL),
    (Q.credit_rescheduled_master, Q.CREDIT_RESCHEDULED_MASTER_SQL),
    (Q.credit_loan_features, Q.CREDIT_LOAN_FEATURES_SQL),
    (Q.credit_card_features, Q.CREDIT_CARD_FEATURES_SQL),
    (Q.credit_cure_loan_standard, Q.CREDIT_CURE_LOAN_STANDARD_SQL),
    (Q.credit_cure_loan_reduced, Q.CREDIT_CURE_LOAN_REDUCED_SQL),
    (Q.credit_cure_card_minimum, Q.CREDIT_CURE_CARD_MINIMUM_SQL),
    (Q.credit_cure_card_full, Q.CREDIT_CURE_CARD_FULL_SQL),
    (Q.credit_cured, Q.CREDIT_CURED_SQL),
    (Q.credit_hold_initial, Q.CREDIT_HOLD_INITIAL_SQL),
    (Q.credit_released_cards, Q.CREDIT_RELEASED_CARDS_SQL),
    (Q.credit_release_schedule, Q.CREDIT_RELEASE_SCHEDULE_SQL),
    (Q.credit_hold_final, Q.CREDIT_HOLD_FINAL_SQL),
    (Q.credit_held_cards, Q.CREDIT_HELD_CARDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_credit_query_matches_sql(spark, scale, query, sql):
    root = data_dir(scale)
    got = query(spark, root)
    want = duck_views(root).execute(sql).fetchall()
    assert_same_rows(got, want)

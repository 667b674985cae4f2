"""Parameters of the monthly credit-cure job, in one frozen record."""

from __future__ import annotations

import dataclasses
import datetime as dt

# Process month used when a query is run without one.
DEFAULT_MONTH = 202406
# Month range used by the range jobs when run without one.
DEFAULT_RANGE = (202401, 202406)


@dataclasses.dataclass(frozen=True)
class CureConfig:
    """What the credit rules hold fixed.

    Scope of the ledger (source systems, ledger-code prefix, currency key, charge flag),
    the product recoding, the grace days of an on-time month, the cure streaks, the
    instalment and balance thresholds, the hold lengths and the dates that bound them.
    """

    source_systems: tuple[str, ...] = ("LOAN", "CARD")
    ledger_prefix: str = "14"
    currency_key: int = 1
    charge_flag: str = "N"
    # Product codes replaced after trimming: old code -> new code.
    product_recode: tuple[tuple[str, str], ...] = (("CTEORD", "CTAACT"),)
    grace_days: int = 8
    loan_streak: int = 6
    card_minimum_streak: int = 6
    card_full_streak: int = 12
    min_instalments_paid: int = 6
    # Reduced loans cure when closing balance <= ratio x opening balance.
    balance_ratio: str = "0.8"
    # Currency whose balances are multiplied by the rate; others are unchanged.
    foreign_currency: str = "1001"
    foreign_rate: int = 4
    loan_hold_months: int = 6
    card_hold_months: int = 12
    early_release_months: int = 6
    early_release_before: dt.date = dt.date(2022, 10, 1)
    balance_floor: dt.date = dt.date(2021, 1, 1)
    card_app_code: str = "CARD"
    loan_app_code: str = "LOAN"
    reduction_action: str = "Reduction"
    # Benefit actions that do not reduce instalments.
    non_reducing_actions: tuple[str, ...] = ("Skip", "Freeze")

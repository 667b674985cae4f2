"""The monthly credit-cure pipeline: which rescheduled loans and cards are back in good standing.

A *benefit* is a rescheduling of a loan or card; the account may get a new key. For a
process month M the pipeline builds the account master from the month's ledger, finds the
rescheduled accounts, derives per-month delinquency features, applies four cure rules and
checks each cured account against the hold that follows its latest benefit. Separately it
finds rescheduled cards that went a whole month without a positive balance.

Every stage is a lazy DataFrame function ``stage(t, month, cfg)``, backed by a version
``stage_by_month(t, months, cfg)`` that computes many process months in one plan and carries
a ``process_month`` column. All joins are equi-joins on account or party keys (plus the
process month); daily tables are filtered by raw date ranges so Parquet can skip row groups,
and aggregated to (account, month) before any join.
"""

from __future__ import annotations

import dataclasses
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.config import CureConfig
from tallyframe.functions.periods import (
    check_month,
    in_months,
    last_day,
    month_code,
    shift_month,
    shift_months_col,
)
from tallyframe.sources.tables import require_columns, scan_table

DEFAULT = CureConfig()
#: Raised whenever a change to the stages alters their rows, so that stored results are made anew.
PLAN_VERSION = 1

# Columns each credit table must have, with their types.
REQUIRED_COLUMNS: dict[str, dict[str, T.DataType]] = {
    "ledger_days": {
        "account_id": T.LongType(), "party_id": T.LongType(), "currency": T.StringType(),
        "run_date": T.DateType(), "day": T.DateType(), "source_system": T.StringType(),
        "ledger_code": T.StringType(), "currency_key": T.IntegerType(), "charge_flag": T.StringType(),
        "product_code": T.StringType(), "segment": T.StringType(),
        "closing_balance": T.DecimalType(23, 6), "average_balance": T.DecimalType(23, 6),
    },
    "loan_days": {
        "account_id": T.LongType(), "day": T.DateType(), "days_overdue": T.IntegerType(),
        "instalments_pending": T.IntegerType(), "principal": T.DecimalType(23, 6),
    },
    "card_days": {
        "account_id": T.LongType(), "day": T.DateType(), "days_overdue": T.IntegerType(),
        "balance": T.DecimalType(23, 6),
    },
    "benefits": {
        "account_id": T.LongType(), "new_account_id": T.LongType(), "action": T.StringType(),
        "executed_on": T.DateType(), "first_due_on": T.DateType(),
    },
    "account_snapshots": {
        "account_id": T.LongType(), "run_date": T.DateType(), "app_code": T.StringType(),
        "currency": T.StringType(),
    },
    "parties": {
        "party_id": T.LongType(), "snapshot_day": T.DateType(), "debtor_type": T.StringType(),
        "segment": T.StringType(), "client_code": T.StringType(), "is_deleted": T.StringType(),
    },
}


@dataclasses.dataclass(frozen=True)
class CreditTables:
    """The credit inputs; a stage fails if it needs a table that is not loaded."""

    ledger_days: DataFrame | None = None
    loan_days: DataFrame | None = None
    card_days: DataFrame | None = None
    benefits: DataFrame | None = None
    account_snapshots: DataFrame | None = None
    parties: DataFrame | None = None

    def get(self, name: str) -> DataFrame:
        df = getattr(self, name)
        if df is None:
            raise ValueError(f"credit table {name} is not loaded")
        return df


def load_credit_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> CreditTables:
    """Read the credit tables under ``root`` and check their required columns and types."""
    names = names or list(REQUIRED_COLUMNS)
    frames = {n: require_columns(scan_table(spark, root, n), REQUIRED_COLUMNS[n], n) for n in names}
    return CreditTables(**frames)


# --------------------------------------------------------------------------- process months
#
# Every stage below is computed for a list of process months at once and carries a
# ``process_month`` column; the single-month functions call it with one month and drop
# the column. A backfill over many months therefore reads each daily table once,
# aggregates it to (account, month) once, and fans the small monthly rows out to the
# process months whose window holds them, through a spine of (process month, month)
# pairs whose size depends only on the months asked for.


def _months(months: list[int]) -> list[int]:
    if not months:
        raise ValueError("no process months")
    return sorted({check_month(m) for m in months})


def _spine(spark: SparkSession, months: list[int], window: int) -> DataFrame:
    """(process_month, month) for every month of each process month's trailing window."""
    rows = [(p, shift_month(p, -k)) for p in months for k in range(window)]
    return F.broadcast(spark.createDataFrame(rows, "process_month int, month int"))


def _each_month(months: list[int]) -> Column:
    """One output row per process month for each input row (a short literal list)."""
    return F.explode(F.array(*[F.lit(m).cast("int") for m in months]))


def _one(df: DataFrame) -> DataFrame:
    return df.drop("process_month")


# --------------------------------------------------------------------------- ledger


def clean_product(code: Column, cfg: CureConfig = DEFAULT) -> Column:
    """Trim a product code and apply the configured recoding."""
    trimmed = F.trim(code)
    out = trimmed
    for old, new in cfg.product_recode:
        out = F.when(trimmed == F.lit(old), F.lit(new)).otherwise(out)
    return out


def scoped_ledger_by_month(t: CreditTables, months: list[int], cfg: CureConfig = DEFAULT) -> DataFrame:
    """Ledger rows loaded in the process months, for the configured scope, with ``process_month``."""
    months = _months(months)
    return (
        t.get("ledger_days")
        .filter(
            in_months("run_date", months[0], months[-1])
            & F.col("source_system").isin(*cfg.source_systems)
            & F.col("ledger_code").startswith(cfg.ledger_prefix)
            & (F.col("currency_key") == cfg.currency_key)
            & (F.col("charge_flag") == cfg.charge_flag)
        )
        .withColumn("process_month", month_code("run_date"))
        .filter(F.col("process_month").isin(*months))
    )


def scoped_ledger(t: CreditTables, month: int, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Ledger rows loaded in month M for the configured systems, prefix, currency key and flag."""
    return _one(scoped_ledger_by_month(t, [month], cfg))


def party_latest_snapshot(t: CreditTables) -> DataFrame:
    """Distinct (party_id, debtor_type) on the table's latest snapshot day (one day for all)."""
    parties = t.get("parties")
    latest = parties.select(F.max("snapshot_day")).scalar()
    return parties.filter(F.col("snapshot_day") == latest).select("party_id", "debtor_type").distinct()


def client_attributes(t: CreditTables) -> DataFrame:
    """Distinct (party_id, client_segment, client_code) of undeleted client rows."""
    return (
        t.get("parties")
        .filter(F.col("is_deleted") == "N")
        .select("party_id", F.col("segment").alias("client_segment"), "client_code")
        .distinct()
    )


_ROLLUP_KEYS = ["account_id", "currency", "party_id", "day", "source_system", "segment"]


def ledger_balance_rollup_by_month(t: CreditTables, months: list[int], cfg: CureConfig = DEFAULT) -> DataFrame:
    """Scoped ledger rolled up per process month, account, day and party attributes.

    The ledger is aggregated on its own keys first; the party attributes are joined after,
    which gives the same groups (every party-attribute combination is distinct) while the
    join sees one row per account and day. A party holding a large share of the rows is
    split by adaptive execution's skew handling in the sort-merge join.
    """
    pre = scoped_ledger_by_month(t, months, cfg).groupBy("process_month", *_ROLLUP_KEYS).agg(
        F.max(clean_product(F.col("product_code"), cfg)).alias("product"),
        F.sum("closing_balance").alias("closing_sum"),
        F.sum("average_balance").alias("average_sum"),
    )
    enriched = pre.join(party_latest_snapshot(t), "party_id", "left").join(client_attributes(t), "party_id", "left")
    return enriched.select(
        "process_month",
        *_ROLLUP_KEYS,
        "debtor_type",
        "client_segment",
        "client_code",
        "product",
        F.coalesce(F.col("closing_sum").cast("decimal(23,6)"), F.lit(0).cast("decimal(23,6)")).alias("closing_total"),
        F.col("average_sum").alias("average_total"),
    )


def ledger_balance_rollup(t: CreditTables, month: int, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Scoped ledger of month M rolled up per account, day and party attributes."""
    return _one(ledger_balance_rollup_by_month(t, [month], cfg))


def credit_account_master_by_month(t: CreditTables, months: list[int], cfg: CureConfig = DEFAULT) -> DataFrame:
    """Distinct (process_month, account_id, party_id, product) booked in each month's scoped ledger."""
    rolled = ledger_balance_rollup_by_month(t, months, cfg)
    return rolled.select("process_month", "account_id", "party_id", "product").distinct()


def credit_account_master(t: CreditTables, month: int, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Distinct (account_id, party_id, product) booked in the month's scoped ledger."""
    return _one(credit_account_master_by_month(t, [month], cfg))


# --------------------------------------------------------------------------- benefits


def _only_cards(df: DataFrame, t: CreditTables, cfg: CureConfig) -> DataFrame:
    """Rows whose account is a card account.

    Written as a join to the distinct card accounts rather than a semi join: Spark pushes a
    semi join down through unions and aggregates into each cure rule, which makes the
    branches differ and stops their shared exchanges from being reused.
    """
    cards = card_accounts(t, cfg).withColumn("_is_card", F.lit(True))
    return df.join(cards, "account_id", "left").filter(F.col("_is_card")).drop("_is_card")


def card_accounts(t: CreditTables, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Accounts with any snapshot whose app code is exactly the card code."""
    return t.get("account_snapshots").filter(F.col("app_code") == cfg.card_app_code).select("account_id").distinct()


def loan_accounts(t: CreditTables, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Accounts with any snapshot whose app code is exactly the loan code."""
    return t.get("account_snapshots").filter(F.col("app_code") == cfg.loan_app_code).select("account_id").distinct()


def month_end_cards_by_month(t: CreditTables, months: list[int], cfg: CureConfig = DEFAULT) -> DataFrame:
    """Distinct (process_month, account_id) of cards in each month's last-day snapshot."""
    ends = [last_day(m) for m in _months(months)]
    return (
        t.get("account_snapshots")
        .filter((F.col("app_code") == cfg.card_app_code) & F.col("run_date").isin(*ends))
        .select(month_code("run_date").alias("process_month"), "account_id")
        .distinct()
    )


def credit_benefit_accounts_by_month(t: CreditTables, months: list[int], cfg: CureConfig = DEFAULT) -> DataFrame:
    """Each benefit per process month, with each key kept only if in that month's card snapshot."""
    months = _months(months)
    cards = month_end_cards_by_month(t, months, cfg)
    b = t.get("benefits").withColumn("process_month", _each_month(months)).alias("b")
    c1 = cards.select(F.col("process_month").alias("m1"), F.col("account_id").alias("k1"))
    c2 = cards.select(F.col("process_month").alias("m2"), F.col("account_id").alias("k2"))
    return (
        b.join(c1, (F.col("b.account_id") == F.col("k1")) & (F.col("b.process_month") == F.col("m1")), "left")
        .join(c2, (F.col("b.new_account_id") == F.col("k2")) & (F.col("b.process_month") == F.col("m2")), "left")
        .select(
            F.col("b.process_month").alias("process_month"),
            F.col("b.account_id").alias("account_id"),
            F.col("b.new_account_id").alias("new_account_id"),
            F.col("k1").alias("card_key"),
            F.col("k2").alias("new_card_key"),
            F.col("b.action").alias("action"),
            F.col("b.executed_on").alias("executed_on"),
        )
    )


def credit_benefit_accounts(t: CreditTables, month: int, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Each benefit with its old and new keys kept only if in the month-end card snapshot."""
    return _one(credit_benefit_accounts_by_month(t, [month], cfg))


def _key_pairs(benefit_accounts: DataFrame) -> DataFrame:
    """Both (account key, card key, executed_on) pairs of each benefit row, per process month."""
    return benefit_accounts.select(
        "process_month",
        F.inline(
            F.array(
                F.struct(F.col("account_id").alias("account_key"), F.col("card_key"), F.col("executed_on")),
                F.struct(F.col("new_account_id").alias("account_key"), F.col("new_card_key").alias("card_key"),
                         F.col("executed_on")),
            )
        ),
    )


def credit_latest_benefit_by_month(t: CreditTables, months: list[int], cfg: CureConfig = DEFAULT) -> DataFrame:
    """Latest benefit per (process month, account key, card key) and its release month.

    Release is 6 months after the benefit month for loan accounts, otherwise 12.
    """
    pairs = _key_pairs(credit_benefit_accounts_by_month(t, months, cfg))
    groups = pairs.groupBy("process_month", "account_key", "card_key").agg(F.max("executed_on").alias("latest_benefit_on"))
    loans = loan_accounts(t, cfg).select(F.col("account_id").alias("loan_key"))
    g = groups.join(loans, groups.account_key == loans.loan_key, "left")
    hold = F.when(F.col("loan_key").isNotNull(), F.lit(cfg.loan_hold_months)).otherwise(F.lit(cfg.card_hold_months))
    return g.select(
        "process_month",
        "account_key",
        "card_key",
        "latest_benefit_on",
        month_code("latest_benefit_on").alias("benefit_month"),
        month_code(F.add_months("latest_benefit_on", hold)).alias("release_month"),
    )


def credit_latest_benefit(t: CreditTables, month: int, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Latest benefit per (account key, card key) and the month a cure may be released."""
    return _one(credit_latest_benefit_by_month(t, [month], cfg))


def credit_reduced_accounts(t: CreditTables, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Both keys of every benefit whose action is not a skip or a freeze (null excluded)."""
    b = t.get("benefits").filter(F.col("action").isNotNull() & ~F.col("action").isin(*cfg.non_reducing_actions))
    return (
        b.select(F.explode(F.array("account_id", "new_account_id")).alias("account_id"))
        .filter(F.col("account_id").isNotNull())
        .distinct()
    )


def reduction_keys(t: CreditTables, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Both keys of every benefit whose action is exactly the reduction action."""
    b = t.get("benefits").filter(F.col("action") == cfg.reduction_action)
    return (
        b.select(F.explode(F.array("account_id", "new_account_id")).alias("account_id"))
        .filter(F.col("account_id").isNotNull())
        .distinct()
    )


def latest_first_due(t: CreditTables) -> DataFrame:
    """Latest non-null first due date per post-benefit account."""
    return (
        t.get("benefits")
        .filter(F.col("new_account_id").isNotNull() & F.col("first_due_on").isNotNull())
        .groupBy(F.col("new_account_id").alias("account_id"))
        .agg(F.max("first_due_on").alias("first_due_on"))
    )


def credit_rescheduled_master_by_month(t: CreditTables, months: list[int], cfg: CureConfig = DEFAULT) -> DataFrame:
    """Per process month: post-benefit keys matched to that month's master, with month-end currency."""
    months = _months(months)
    keys = (
        t.get("benefits").select(F.col("new_account_id").alias("key")).filter(F.col("key").isNotNull()).distinct()
    ).withColumn("process_month", _each_month(months))
    master = credit_account_master_by_month(t, months, cfg).alias("m")
    ends = [last_day(m) for m in months]
    snap = (
        t.get("account_snapshots")
        .filter(F.col("run_date").isin(*ends))
        .select(F.col("account_id").alias("snap_id"), month_code("run_date").alias("snap_month"), "currency")
    )
    return (
        keys.join(master, (F.col("key") == F.col("m.account_id")) & (keys.process_month == F.col("m.process_month")), "left")
        .join(snap, (F.col("m.account_id") == F.col("snap_id")) & (keys.process_month == F.col("snap_month")), "left")
        .select(
            keys.process_month.alias("process_month"),
            F.col("m.account_id").alias("account_id"),
            F.col("key").alias("new_account_id"),
            F.col("currency"),
            F.col("m.product").alias("product"),
        )
        .distinct()
    )


def credit_rescheduled_master(t: CreditTables, month: int, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Post-benefit keys matched to the month's account master, with month-end currency."""
    return _one(credit_rescheduled_master_by_month(t, [month], cfg))


# --------------------------------------------------------------------------- daily series


def monthly_worst_overdue(daily: DataFrame) -> DataFrame:
    """Worst days overdue and distinct days per (account_id, month) of a daily table."""
    return daily.groupBy("account_id", month_code("day").alias("month")).agg(
        F.max("days_overdue").alias("worst_overdue"), F.count_distinct("day").alias("days")
    )


def card_zero_balance_months(t: CreditTables, cfg: CureConfig = DEFAULT) -> DataFrame:
    """(account_id, month, days) of months with card rows and no positive balance."""
    days = t.get("card_days").filter(F.col("day") >= F.lit(cfg.balance_floor))
    positive = F.coalesce(F.col("balance") > 0, F.lit(False))
    return (
        days.groupBy("account_id", month_code("day").alias("month"))
        .agg(F.max(positive).alias("_any_positive"), F.count_distinct("day").alias("days"))
        .filter(~F.col("_any_positive"))
        .select("account_id", "month", "days")
    )


def loan_instalments_paid_by_month(t: CreditTables, months: list[int]) -> DataFrame:
    """Per process month M and loan: pending instalments at M-6 and at M, and their difference."""
    months = _months(months)
    spark = t.get("loan_days").sparkSession
    pairs = [(p, shift_month(p, -6), "before") for p in months] + [(p, p, "now") for p in months]
    roles = F.broadcast(spark.createDataFrame(pairs, "process_month int, month int, role string"))
    wanted = sorted({m for _, m, _ in pairs})
    monthly = (
        t.get("loan_days")
        .filter(in_months("day", wanted[0], wanted[-1]))
        .withColumn("month", month_code("day"))
        .filter(F.col("month").isin(*wanted))
        .groupBy("account_id", "month")
        .agg(F.max("instalments_pending").alias("_pending"))
    )
    agg = monthly.join(roles, "month").groupBy("process_month", "account_id").agg(
        F.max(F.when(F.col("role") == "before", F.col("_pending"))).alias("pending_before"),
        F.max(F.when(F.col("role") == "now", F.col("_pending"))).alias("pending_now"),
    )
    return agg.withColumn("paid", (F.col("pending_before") - F.col("pending_now")).cast("int"))


def loan_instalments_paid(t: CreditTables, month: int) -> DataFrame:
    """Pending instalments at M-6 and at M per loan, and their difference."""
    return _one(loan_instalments_paid_by_month(t, [month]))


def loan_opening_balance(t: CreditTables) -> DataFrame:
    """Principal at the end of each post-benefit loan's first-due month, else the next month.

    The latest day with a non-null principal counts, the greatest principal if it repeats.
    """
    due = latest_first_due(t).withColumn("_m1", month_code("first_due_on")).withColumn(
        "_m2", month_code(F.add_months("first_due_on", 1))
    )
    loans = t.get("loan_days").select("account_id", "day", "principal")
    j = loans.join(due.select("account_id", "_m1", "_m2"), "account_id").withColumn("_m", month_code("day"))
    has = F.col("principal").isNotNull()
    best = j.groupBy("account_id").agg(
        F.max(F.when(has & (F.col("_m") == F.col("_m1")), F.struct("day", "principal"))).alias("_b1"),
        F.max(F.when(has & (F.col("_m") == F.col("_m2")), F.struct("day", "principal"))).alias("_b2"),
    )
    return due.join(best, "account_id", "left").select(
        "account_id",
        "first_due_on",
        F.coalesce(F.col("_b1.principal"), F.col("_b2.principal")).alias("opening_balance"),
    )


def month_end_principal_by_month(t: CreditTables, months: list[int]) -> DataFrame:
    """Principal of each loan on each process month's last calendar day (greatest if repeated)."""
    ends = [last_day(m) for m in _months(months)]
    return (
        t.get("loan_days")
        .filter(F.col("day").isin(*ends))
        .groupBy(month_code("day").alias("process_month"), "account_id")
        .agg(F.max("principal").alias("closing_balance"))
    )


def month_end_principal(t: CreditTables, month: int) -> DataFrame:
    """Principal of each loan on month M's last calendar day (greatest if the day repeats)."""
    return _one(month_end_principal_by_month(t, [month]))


def _on_time(cfg: CureConfig) -> Column:
    return F.when(
        F.col("first_due_on").isNotNull()
        & (F.col("month") >= month_code("first_due_on"))
        & F.col("days_overdue").between(0, cfg.grace_days),
        F.lit(1),
    ).otherwise(F.lit(0))


def _rescheduled_base(t: CreditTables, months: list[int], cfg: CureConfig) -> DataFrame:
    return credit_rescheduled_master_by_month(t, months, cfg).filter(F.col("account_id").isNotNull()).select(
        "process_month", "account_id", "currency"
    )


def _window_overdue(daily: DataFrame, months: list[int], window: int) -> DataFrame:
    """Worst days overdue per account and month, fanned out to the process months whose
    trailing ``window`` months hold it: (process_month, account_id, month, days_overdue)."""
    months = _months(months)
    start = shift_month(months[0], -(window - 1))
    monthly = (
        daily.filter(in_months("day", start, months[-1]))
        .groupBy("account_id", month_code("day").alias("month"))
        .agg(F.max("days_overdue").alias("days_overdue"))
    )
    return monthly.join(_spine(daily.sparkSession, months, window), "month")


def credit_loan_features_by_month(t: CreditTables, months: list[int], cfg: CureConfig = DEFAULT) -> DataFrame:
    """Per process month, rescheduled loan and month of its trailing window: the loan rule inputs."""
    base = _rescheduled_base(t, months, cfg)
    monthly = _window_overdue(t.get("loan_days"), months, cfg.loan_streak)
    reduced = credit_reduced_accounts(t, cfg).withColumn("_reduced", F.lit(True))
    opening = loan_opening_balance(t).select("account_id", "opening_balance")
    paid = loan_instalments_paid_by_month(t, months).select(
        "process_month", "account_id", F.col("paid").alias("instalments_paid")
    )
    f = (
        base.join(monthly, ["process_month", "account_id"])
        .join(latest_first_due(t), "account_id", "left")
        .join(reduced, "account_id", "left")
        .join(opening, "account_id", "left")
        .join(month_end_principal_by_month(t, months), ["process_month", "account_id"], "left")
        .join(paid, ["process_month", "account_id"], "left")
    )
    return f.select(
        "process_month",
        "account_id",
        "currency",
        F.col("month").cast("int").alias("month"),
        F.coalesce(F.col("_reduced"), F.lit(False)).alias("reduced"),
        "first_due_on",
        "opening_balance",
        "closing_balance",
        "days_overdue",
        _on_time(cfg).alias("on_time"),
        "instalments_paid",
    ).distinct()


def credit_loan_features(t: CreditTables, month: int, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Per rescheduled loan and month of the last ``loan_streak``: the inputs of the loan rules."""
    return _one(credit_loan_features_by_month(t, [month], cfg))


def _converted_closing(cfg: CureConfig) -> Column:
    return F.when(
        F.col("currency") == cfg.foreign_currency, F.col("closing_balance") * F.lit(cfg.foreign_rate)
    ).otherwise(F.col("closing_balance"))


def _loan_cure(rows: DataFrame, cfg: CureConfig) -> DataFrame:
    agg = rows.groupBy("process_month", "account_id").agg(
        F.count_distinct(F.when(F.col("on_time") == 1, F.col("month"))).alias("_streak"),
        F.avg(_converted_closing(cfg)).alias("_avg"),
    )
    return agg.filter(F.col("_streak") == cfg.loan_streak).select(
        F.col("process_month").alias("month"),
        "account_id",
        F.round("_avg", 6).cast("decimal(23,6)").alias("closing_converted"),
    )


def _standard_loans(features: DataFrame, cfg: CureConfig) -> DataFrame:
    f = features.filter(
        ~F.col("reduced")
        & (F.col("closing_balance") > 0)
        & (F.col("instalments_paid") >= cfg.min_instalments_paid)
    )
    return _loan_cure(f, cfg)


def _reduced_loans(features: DataFrame, cfg: CureConfig) -> DataFrame:
    ratio = F.lit(Decimal(cfg.balance_ratio))
    f = features.filter(
        F.col("reduced")
        & (F.col("opening_balance") > 0)
        & (F.col("closing_balance") <= F.col("opening_balance") * ratio)
        & (F.col("instalments_paid") >= cfg.min_instalments_paid)
    )
    return _loan_cure(f, cfg)


def cure_loan_standard_by_month(t: CreditTables, months: list[int], cfg: CureConfig = DEFAULT) -> DataFrame:
    """Loans without reduction cured in each process month: (month, account_id, closing_converted)."""
    return _standard_loans(credit_loan_features_by_month(t, months, cfg), cfg)


def cure_loan_reduced_by_month(t: CreditTables, months: list[int], cfg: CureConfig = DEFAULT) -> DataFrame:
    """Reduced loans cured in each process month: on time, enough instalments, balance down to the ratio."""
    return _reduced_loans(credit_loan_features_by_month(t, months, cfg), cfg)


def credit_cure_loan_standard(t: CreditTables, month: int, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Loans without reduction cured: on time each month, enough instalments, positive balance."""
    return cure_loan_standard_by_month(t, [month], cfg)


def credit_cure_loan_reduced(t: CreditTables, month: int, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Reduced loans cured: on time, enough instalments, closing <= ratio x opening (exact)."""
    return cure_loan_reduced_by_month(t, [month], cfg)


def credit_card_features_by_month(t: CreditTables, months: list[int], cfg: CureConfig = DEFAULT) -> DataFrame:
    """Per process month, rescheduled card and month of its trailing window: the card rule inputs."""
    base = _rescheduled_base(t, months, cfg)
    monthly = _window_overdue(t.get("card_days"), months, cfg.card_full_streak)
    minimum = reduction_keys(t, cfg).withColumn("_minimum", F.lit(True))
    f = (
        base.join(monthly, ["process_month", "account_id"])
        .join(minimum, "account_id", "left")
        .join(latest_first_due(t), "account_id", "left")
    )
    return f.select(
        "process_month",
        "account_id",
        "currency",
        F.col("month").cast("int").alias("month"),
        F.when(F.col("_minimum"), F.lit("minimum")).otherwise(F.lit("full")).alias("payer"),
        "first_due_on",
        "days_overdue",
        _on_time(cfg).alias("on_time"),
    ).distinct()


def credit_card_features(t: CreditTables, month: int, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Per rescheduled card and month of the last ``card_full_streak``: the card rule inputs."""
    return _one(credit_card_features_by_month(t, [month], cfg))


def _cards_on_time(features: DataFrame, payer: str, streak: int) -> DataFrame:
    f = features.filter(
        (F.col("payer") == payer)
        & (F.col("month") >= shift_months_col(F.col("process_month"), -(streak - 1)))
        & (F.col("month") <= F.col("process_month"))
    )
    return (
        f.groupBy("process_month", "account_id")
        .agg(F.count_distinct(F.when(F.col("on_time") == 1, F.col("month"))).alias("_streak"))
        .filter(F.col("_streak") == streak)
        .select(F.col("process_month").alias("month"), "account_id")
    )


def _card_cure(t: CreditTables, months: list[int], cfg: CureConfig, payer: str, streak: int) -> DataFrame:
    return _cards_on_time(credit_card_features_by_month(t, months, cfg), payer, streak)


def cure_card_minimum_by_month(t: CreditTables, months: list[int], cfg: CureConfig = DEFAULT) -> DataFrame:
    """Minimum-payment cards on time in each of the trailing months, per process month."""
    return _card_cure(t, months, cfg, "minimum", cfg.card_minimum_streak)


def cure_card_full_by_month(t: CreditTables, months: list[int], cfg: CureConfig = DEFAULT) -> DataFrame:
    """Full-payment cards on time in each of the trailing months, per process month."""
    return _card_cure(t, months, cfg, "full", cfg.card_full_streak)


def credit_cure_card_minimum(t: CreditTables, month: int, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Minimum-payment cards on time in each of the last ``card_minimum_streak`` months."""
    return cure_card_minimum_by_month(t, [month], cfg)


def credit_cure_card_full(t: CreditTables, month: int, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Full-payment cards on time in each of the last ``card_full_streak`` months."""
    return cure_card_full_by_month(t, [month], cfg)


# Each cure rule over many process months, returning (month, account_id, ...).
CURE_RULES_BY_MONTH = {
    "loan_standard": cure_loan_standard_by_month,
    "loan_reduced": cure_loan_reduced_by_month,
    "card_minimum": cure_card_minimum_by_month,
    "card_full": cure_card_full_by_month,
}


def cures_by_rule(t: CreditTables, months: list[int], cfg: CureConfig = DEFAULT) -> DataFrame:
    """(month, rule, account_id) of every cure in the process months; the features are shared by the rules."""
    loans = credit_loan_features_by_month(t, months, cfg)
    cards = credit_card_features_by_month(t, months, cfg)
    parts = {
        "loan_standard": _standard_loans(loans, cfg),
        "loan_reduced": _reduced_loans(loans, cfg),
        "card_minimum": _cards_on_time(cards, "minimum", cfg.card_minimum_streak),
        "card_full": _cards_on_time(cards, "full", cfg.card_full_streak),
    }
    return reduce(DataFrame.unionByName, [p.select("month", F.lit(rule).alias("rule"), "account_id") for rule, p in parts.items()])


def credit_cured_by_month(t: CreditTables, months: list[int], cfg: CureConfig = DEFAULT) -> DataFrame:
    """Distinct (month, account_id) cured in each process month under any rule."""
    return cures_by_rule(t, months, cfg).select("month", "account_id").distinct()


def credit_cured(t: CreditTables, month: int, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Distinct (month, account_id) cured in month M under any rule."""
    return credit_cured_by_month(t, [month], cfg)


# --------------------------------------------------------------------------- holds


def _hold(cured: DataFrame, schedule: DataFrame) -> DataFrame:
    """Cured rows looked up by account key and by card key of the same process month;
    held while the month is before either release month."""
    by_account = schedule.select(
        F.col("process_month").alias("_bm"), F.col("account_key").alias("_bk"), F.col("release_month").alias("_br")
    )
    by_card = schedule.select(
        F.col("process_month").alias("_cm"), F.col("card_key").alias("_ck"), F.col("release_month").alias("_cr")
    )
    j = cured.join(by_account, (cured.account_id == F.col("_bk")) & (cured.month == F.col("_bm")), "left").join(
        by_card, (cured.account_id == F.col("_ck")) & (cured.month == F.col("_cm")), "left"
    )
    held = F.when(F.col("month") < F.col("_br"), 1).when(F.col("month") < F.col("_cr"), 1).otherwise(0)
    return j.select(
        "month",
        "account_id",
        F.coalesce(F.col("_br"), F.col("_cr")).alias("release_month"),
        held.cast("int").alias("held"),
    )


#
# The hold stages look at the cured accounts several times. Callers that have them stored pass
# them as ``cured``; without it they are computed in the plan.


def hold_initial_by_month(
    t: CreditTables, months: list[int], cfg: CureConfig = DEFAULT, cured: DataFrame | None = None
) -> DataFrame:
    """Cured accounts of each process month, held while before their latest benefit's release."""
    cured = credit_cured_by_month(t, months, cfg) if cured is None else cured
    return _hold(cured, credit_latest_benefit_by_month(t, months, cfg))


def credit_hold_initial(t: CreditTables, month: int, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Cured accounts held while the month is before their latest benefit's release month."""
    return hold_initial_by_month(t, [month], cfg)


def released_cards_by_month(
    t: CreditTables, months: list[int], cfg: CureConfig = DEFAULT, cured: DataFrame | None = None
) -> DataFrame:
    """Cured card accounts not held, per process month: (month, account_id, release_month)."""
    h = hold_initial_by_month(t, months, cfg, cured).filter(F.col("held") == 0)
    return (
        _only_cards(h, t, cfg)
        .groupBy("month", "account_id", "release_month")
        .agg(F.max("month").alias("_latest"))
        .select("month", "account_id", "release_month")
    )


def credit_released_cards(t: CreditTables, month: int, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Cured card accounts no longer held, latest month per (account, release month)."""
    return released_cards_by_month(t, [month], cfg).select("account_id", "release_month", "month")


def release_schedule_by_month(
    t: CreditTables, months: list[int], cfg: CureConfig = DEFAULT, cured: DataFrame | None = None
) -> DataFrame:
    """Release months per process month, revised for released cards benefited before the cutoff."""
    latest = credit_latest_benefit_by_month(t, months, cfg)
    released = released_cards_by_month(t, months, cfg, cured).select(
        F.col("month").alias("_rm"), F.col("account_id").alias("_rk")
    ).distinct()
    loans = loan_accounts(t, cfg).select(F.col("account_id").alias("_lk"))
    j = latest.join(
        released, (latest.card_key == F.col("_rk")) & (latest.process_month == F.col("_rm")), "left"
    ).join(loans, latest.account_key == F.col("_lk"), "left")
    hold = (
        F.when(
            F.col("_rk").isNotNull() & (F.col("latest_benefit_on") < F.lit(cfg.early_release_before)),
            F.lit(cfg.early_release_months),
        )
        .when(F.col("_lk").isNotNull(), F.lit(cfg.loan_hold_months))
        .otherwise(F.lit(cfg.card_hold_months))
    )
    return j.select(
        "process_month",
        "account_key",
        "card_key",
        "latest_benefit_on",
        "benefit_month",
        month_code(F.add_months("latest_benefit_on", hold)).alias("release_month"),
    )


def credit_release_schedule(t: CreditTables, month: int, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Release months revised: early release for released cards benefited before the cutoff."""
    return _one(release_schedule_by_month(t, [month], cfg))


def hold_final_by_month(
    t: CreditTables, months: list[int], cfg: CureConfig = DEFAULT, cured: DataFrame | None = None
) -> DataFrame:
    """The hold check of each process month against its revised release schedule."""
    schedule = release_schedule_by_month(t, months, cfg, cured)
    return _hold(credit_cured_by_month(t, months, cfg) if cured is None else cured, schedule)


def credit_hold_final(t: CreditTables, month: int, cfg: CureConfig = DEFAULT) -> DataFrame:
    """The hold check repeated against the revised release schedule."""
    return hold_final_by_month(t, [month], cfg)


def credit_held_cards(t: CreditTables, month: int, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Cured card accounts still held under the revised schedule."""
    h = credit_hold_final(t, month, cfg).filter(F.col("held") == 1)
    return _only_cards(h, t, cfg)


# --------------------------------------------------------------------------- zero balance


def zero_balance_cards_by_month(t: CreditTables, months: list[int], cfg: CureConfig = DEFAULT) -> DataFrame:
    """(process_month, card_key) of rescheduled cards back at zero balance, for many months at once.

    Only the month-end card snapshot depends on the process month, so one plan serves every
    month: each benefit is paired with the process months (a short list), the snapshot is
    joined on (account, month), and the zero-balance months are computed once. A pair
    qualifies when its account is a card account whose latest zero month is on or after
    the benefit month.
    """
    for m in months:
        check_month(m)
    if not months:
        raise ValueError("no process months")
    ends = [last_day(m) for m in months]
    snap = (
        t.get("account_snapshots")
        .filter((F.col("app_code") == cfg.card_app_code) & F.col("run_date").isin(*ends))
        .select("account_id", month_code("run_date").alias("process_month"))
        .distinct()
    )
    b = t.get("benefits").select(
        "account_id", "new_account_id", "executed_on", F.explode(F.array(*[F.lit(m) for m in months])).alias("process_month")
    )
    s1 = snap.select(F.col("account_id").alias("_k1"), F.col("process_month").alias("_m1"))
    s2 = snap.select(F.col("account_id").alias("_k2"), F.col("process_month").alias("_m2"))
    keyed = b.join(s1, (b.account_id == F.col("_k1")) & (b.process_month == F.col("_m1")), "left").join(
        s2, (b.new_account_id == F.col("_k2")) & (b.process_month == F.col("_m2")), "left"
    )
    pairs = keyed.select(
        "process_month",
        F.inline(
            F.array(
                F.struct(F.col("account_id").alias("account_key"), F.col("_k1").alias("card_key"), "executed_on"),
                F.struct(F.col("new_account_id").alias("account_key"), F.col("_k2").alias("card_key"), "executed_on"),
            )
        ),
    )
    latest = pairs.groupBy("process_month", "account_key", "card_key").agg(
        month_code(F.max("executed_on")).alias("benefit_month")
    )
    last_zero = card_zero_balance_months(t, cfg).groupBy("account_id").agg(F.max("month").alias("_last_zero"))
    cards = card_accounts(t, cfg)
    q = (
        latest.join(cards, latest.account_key == cards.account_id, "left_semi")
        .join(last_zero, latest.account_key == last_zero.account_id)
        .filter(F.col("_last_zero") >= F.col("benefit_month"))
    )
    return q.select(F.col("process_month").cast("int").alias("process_month"), "card_key").distinct()


def credit_zero_balance_cards(t: CreditTables, month: int, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Card keys of rescheduled cards with a whole month at no positive balance since the benefit."""
    return zero_balance_cards_by_month(t, [month], cfg).select("card_key")

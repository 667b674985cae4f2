"""Reports on the cure rules: why accounts were cured or not, what became of them, and the delivery.

Reports over many months write the cured accounts once, by month and rule, and build everything
else on that table, so the rules are not computed again for each use.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.config import CureConfig
from tallyframe.functions.periods import check_month, in_months, month_code, process_months, shift_month, shift_months_col
from tallyframe.operators.relational import audit_columns
from tallyframe.plans import credit as C
from tallyframe.sources.sinks import read_table_or_empty, write_partition
from tallyframe.sources.tables import conform_schema

DEFAULT = CureConfig()


def store_cures(t: C.CreditTables, months: list[int], target: str, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Write (month, rule, account_id) of every cure in ``months`` to ``target`` and read it back."""
    cures = C.cures_by_rule(t, months, cfg)
    cures.write.mode("overwrite").parquet(target)
    return cures.sparkSession.read.schema(cures.schema).parquet(target)


def _trace(rows: DataFrame, rule: Column, window: Column, month: int, cfg: CureConfig) -> DataFrame:
    """Months on time, late and missing per account and rule, within the rule's window."""
    inside = F.col("month").between(shift_months_col(F.lit(month), 1 - window), month)
    return rows.withColumns({"rule": rule, "_window": window}).withColumn("month", F.when(inside, F.col("month"))).groupBy("account_id", "rule").agg(
        F.count_distinct(F.when(F.col("on_time") == 1, F.col("month"))).alias("on_time_months"),
        F.count_distinct(F.when(F.col("days_overdue") > cfg.grace_days, F.col("month"))).alias("late_months"),
        (F.max("_window") - F.count_distinct("month")).cast("long").alias("missing_months"),
        F.max("_window").alias("_window"),
        *(F.max(c).alias(c) for c in ("instalments_ok", "balance_ok")),
    )


def credit_cure_decisions(t: C.CreditTables, month: int, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Each rescheduled account with its rule, how it met each of the rule's conditions, and the outcome.

    ``on_time_months``, ``late_months`` and ``missing_months`` count months of the rule's window;
    ``instalments_ok`` and ``balance_ok`` are null for cards, which have no such condition. An
    account is cured exactly if every month is on time and no condition fails.
    """
    ratio = F.lit(Decimal(cfg.balance_ratio))
    reduced_enough = (F.col("opening_balance") > 0) & (F.col("closing_balance") <= F.col("opening_balance") * ratio)
    loans = C.credit_loan_features(t, month, cfg).withColumns(
        {
            "instalments_ok": F.coalesce(F.col("instalments_paid") >= cfg.min_instalments_paid, F.lit(False)),
            "balance_ok": F.coalesce(F.when(F.col("reduced"), reduced_enough).otherwise(F.col("closing_balance") > 0), F.lit(False)),
        }
    )
    none = F.lit(None).cast("boolean")
    cards = C.credit_card_features(t, month, cfg).withColumns({"instalments_ok": none, "balance_ok": none})
    minimum = F.col("payer") == "minimum"
    traced = _trace(loans, F.when(F.col("reduced"), "loan_reduced").otherwise("loan_standard"), F.lit(cfg.loan_streak), month, cfg).union(
        _trace(
            cards, F.when(minimum, "card_minimum").otherwise("card_full"),
            F.when(minimum, cfg.card_minimum_streak).otherwise(cfg.card_full_streak), month, cfg,
        )
    )
    passed = F.coalesce("instalments_ok", F.lit(True)) & F.coalesce("balance_ok", F.lit(True))
    return traced.withColumn("cured", (F.col("on_time_months") == F.col("_window")) & passed).drop("_window")


def credit_cure_range_report(t: C.CreditTables, start: int | None, end: int | None, target: str, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Accounts cured, still held and released per month of [start, end], cure rule and product.

    An account counts once under each of its products, and under each rule that cures it. The
    cures are stored in ``target``, where the hold checks of all months read them.
    """
    spark, months = t.get("benefits").sparkSession, process_months(start, end)
    if not months:
        return spark.createDataFrame([], "month int, rule string, product string, cured long, held long, released long")
    cures = store_cures(t, months, target, cfg)
    holds = C.hold_final_by_month(t, months, cfg, cures.select("month", "account_id").distinct())
    held = holds.groupBy("month", "account_id").agg(F.max("held").alias("held"))
    products = C.credit_rescheduled_master_by_month(t, months, cfg).select(F.col("process_month").alias("month"), "account_id", "product").distinct()
    counted = cures.join(held, ["month", "account_id"]).join(products, ["month", "account_id"]).groupBy("month", "rule", "product")
    counts = counted.agg(F.count(F.lit(1)).alias("cured"), F.sum("held").cast("long").alias("held"))
    return counts.withColumn("released", F.col("cured") - F.col("held"))


def credit_cure_relapse(
    t: C.CreditTables, start: int | None, end: int | None, target: str, cfg: CureConfig = DEFAULT, follow_up: int = 6
) -> DataFrame:
    """Each account cured in [start, end], and when it first fell overdue again after its first cure.

    ``months_seen`` counts the ``follow_up`` months after ``cured_month`` in which the account has
    balance rows; ``relapse_month`` is the first of them with more days overdue than the grace days.
    """
    spark, months = t.get("benefits").sparkSession, process_months(start, end)
    if not months:
        return spark.createDataFrame([], "account_id long, cured_month int, months_seen long, relapse_month int")
    first = store_cures(t, months, target, cfg).groupBy("account_id").agg(F.min("month").alias("cured_month"))
    span = shift_month(months[0], 1), shift_month(months[-1], follow_up)
    days = [t.get(name).select("account_id", "day", "days_overdue") for name in ("loan_days", "card_days")]
    worst = C.monthly_worst_overdue(days[0].union(days[1]).where(in_months("day", *span)))
    after = first.withColumn("month", F.explode(F.array(*(shift_months_col(F.col("cured_month"), k) for k in range(1, follow_up + 1)))))
    late = F.when(F.col("worst_overdue") > cfg.grace_days, F.col("month"))
    return after.join(worst, ["account_id", "month"], "left").groupBy("account_id", "cured_month").agg(
        F.count("days").alias("months_seen"), F.min(late).alias("relapse_month")
    )


DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("process_month", T.IntegerType()), T.StructField("account_id", T.LongType()),
        T.StructField("status", T.StringType()), T.StructField("release_month", T.IntegerType()),
        T.StructField("reject_type", T.StringType()), T.StructField("run_date", T.DateType()),
    ]
)


def credit_delivery_job(t: C.CreditTables, month: int, run_date: dt.date, target: str, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Write every rescheduled account with its cure status, and return month M's rows as written.

    Accounts go to ``target/accounts``, keys that the month's ledger does not know to
    ``target/rejects`` with ``reject_type`` ``KEY``; both are partitioned by process month, and only
    M's partitions are replaced. Every row is computed and stored before either is touched.
    ``status`` is ``open``, ``held`` or ``released``.
    """
    spark, base = t.get("benefits").sparkSession, target.rstrip("/")
    cures = store_cures(t, [check_month(month)], f"{base}/_cures/process_month={month}", cfg)
    holds = C.hold_final_by_month(t, [month], cfg, cures.select("month", "account_id").distinct())
    held = holds.groupBy(F.col("account_id").alias("_cured")).agg(F.max("held").alias("_held"), F.max("release_month").alias("release_month"))
    keys = C.credit_rescheduled_master(t, month, cfg).groupBy("new_account_id").agg(F.max("account_id").alias("_known"))
    status = F.when(F.col("_cured").isNull(), "open").when(F.col("_held") == 1, "held").otherwise("released")
    known = F.col("_known").isNotNull()
    rows = keys.join(held, F.col("new_account_id") == F.col("_cured"), "left").select(
        F.lit(month).alias("process_month"), F.col("new_account_id").alias("account_id"), F.when(known, status).alias("status"), "release_month", known.alias("_ok")
    )
    tagged = audit_columns(rows, run_date).withColumn("reject_type", F.when(~F.col("_ok"), F.col("reject_type")))
    schema = T.StructType([*DELIVERY_SCHEMA.fields, T.StructField("loaded_at", T.TimestampType())])
    staged = f"{base}/_staged/process_month={month}"
    conform_schema(tagged, schema).write.mode("overwrite").parquet(staged)
    ready = spark.read.schema(schema).parquet(staged)
    write_partition(ready.where("reject_type is null"), f"{base}/accounts", "process_month", month)
    write_partition(ready.where("reject_type is not null"), f"{base}/rejects", "process_month", month)
    parts = [read_table_or_empty(spark, f"{base}/{part}", DELIVERY_SCHEMA) for part in ("accounts", "rejects")]
    return parts[0].union(parts[1]).where(F.col("process_month") == month).select(*DELIVERY_SCHEMA.names)


def credit_grace_sensitivity(t: C.CreditTables, month: int, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Accounts that each cure rule would cure in ``month`` under any other limit of days overdue.

    An account's own limit is its worst days overdue in the rule's window, if it meets all other
    conditions. ``added`` counts the accounts with exactly the limit ``grace_days``, ``accounts``
    those with it or a smaller one.
    """
    # Without a limit, the rules cure every account that some limit cures.
    lenient = dataclasses.replace(cfg, grace_days=2**31 - 1)
    loans, cards = C.credit_loan_features(t, month, lenient), C.credit_card_features(t, month, lenient)
    window = {"loan_standard": cfg.loan_streak, "loan_reduced": cfg.loan_streak, "card_minimum": cfg.card_minimum_streak, "card_full": cfg.card_full_streak}
    days = loans.select(F.lit("loan").alias("kind"), "account_id", "month", "days_overdue").union(
        cards.select(F.lit("card").alias("kind"), "account_id", "month", "days_overdue")
    )
    first = F.element_at(F.create_map(*(F.lit(x) for rule, n in window.items() for x in (rule, shift_month(month, 1 - n)))), F.col("rule"))
    cures = C.cures_by_rule(t, [month], lenient).select("rule", "account_id", F.substring("rule", 1, 4).alias("kind"), first.alias("first"))
    limits = cures.join(days, ["kind", "account_id"]).where("month >= first").groupBy("rule", "account_id").agg(F.max("days_overdue").alias("grace_days"))
    added = limits.groupBy("rule", "grace_days").agg(F.count(F.lit(1)).alias("added"))
    # One row per rule and limit is left, so a rule's rows fit one task.
    return added.withColumn("accounts", F.sum("added").over(Window.partitionBy("rule").orderBy("grace_days")))


def credit_overdue_migration(t: C.CreditTables, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Accounts moving between on time, late and unknown from each month to the next.

    Rescheduled accounts, those made by a benefit no later than the month, are counted apart.
    """
    parts = [C.monthly_worst_overdue(t.get(f"{kind}_days")).withColumn("kind", F.lit(kind)) for kind in ("loan", "card")]
    late = F.col("worst_overdue") > cfg.grace_days
    state = F.when(late, "late").when(F.col("worst_overdue") >= 0, "on_time").otherwise("unknown")
    states = parts[0].union(parts[1]).select("kind", "account_id", "month", state.alias("state"))
    span = F.broadcast(states.groupBy("kind").agg(F.min("month").alias("_first"), F.max("month").alias("_last")))
    # Each month's state stands in that month's row and in the one before.
    here = states.select("kind", "account_id", "month", F.col("state").alias("from_state"), F.lit(None).cast("string").alias("to_state"))
    before = states.select("kind", "account_id", shift_months_col(F.col("month"), -1).alias("month"), F.lit(None).cast("string"), "state")
    moves = here.union(before).groupBy("kind", "account_id", "month").agg(
        *(F.coalesce(F.max(c), F.lit("unknown")).alias(c) for c in ("from_state", "to_state"))
    )
    made = t.get("benefits").where("new_account_id is not null").groupBy(F.col("new_account_id").alias("account_id")).agg(
        month_code(F.min("executed_on")).alias("_made")
    )
    inside = moves.join(span, "kind").where("month >= _first and month < _last").join(made, "account_id", "left")
    rescheduled = F.coalesce(F.col("_made") <= F.col("month"), F.lit(False)).alias("rescheduled")
    return inside.groupBy("kind", "month", rescheduled, "from_state", "to_state").agg(F.count(F.lit(1)).alias("accounts"))

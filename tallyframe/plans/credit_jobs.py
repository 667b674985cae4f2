"""Batch jobs around the credit-cure stages: one month, a restartable backfill, range reports.

The jobs write into a target folder given by the caller. A month is its own partition
folder (``process_month=yyyyMM``) and is replaced as a whole, so reruns never touch other
months. The backfill records finished months in ``_progress`` (a folder Spark's readers
skip), so after a stop it resumes at the first unfinished month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.config import CureConfig
from tallyframe.functions.periods import process_months
from tallyframe.plans import credit as C
from tallyframe.sources.sinks import read_table_or_empty, sink_partition_overwrite, write_partition

DEFAULT = CureConfig()
MONTH_RUN_SCHEMA = T.StructType(
    [T.StructField("card_key", T.LongType(), True), T.StructField("process_month", T.IntegerType(), True)]
)
_PROGRESS_SCHEMA = T.StructType([T.StructField("month", T.IntegerType(), True)])


def _read_months(spark: SparkSession, target: str, months: list[int]) -> DataFrame:
    table = read_table_or_empty(spark, target, MONTH_RUN_SCHEMA)
    return table.filter(F.col("process_month").isin(*months)).select("process_month", "card_key")


def credit_cure_month_run(
    spark: SparkSession, t: C.CreditTables, month: int, target: str, cfg: CureConfig = DEFAULT
) -> DataFrame:
    """Compute month M's zero-balance cards, replace partition M of ``target``, return its rows."""
    rows = C.zero_balance_cards_by_month(t, [month], cfg)
    write_partition(rows, target, "process_month", month)
    return _read_months(spark, target, [month])


def finished_months(spark: SparkSession, target: str) -> set[int]:
    """Months the backfill at ``target`` has recorded as written."""
    progress = read_table_or_empty(spark, f"{target.rstrip('/')}/_progress", _PROGRESS_SCHEMA)
    return {r[0] for r in progress.select("month").distinct().collect()}


def credit_cure_backfill(
    spark: SparkSession,
    t: C.CreditTables,
    start: int | None,
    end: int | None,
    target: str,
    cfg: CureConfig = DEFAULT,
    months_per_job: int = 6,
) -> DataFrame:
    """Run the monthly job for every month of [start, end], resuming after a stop.

    Months are computed ``months_per_job`` at a time in one plan (the card history is
    aggregated once per batch), written with dynamic partition overwrite, and then
    recorded. A month without rows gets an empty partition, so no stale rows survive.
    Any failure raises and stops the run; later months are never skipped silently.
    """
    months = process_months(start, end)
    if not months:
        return spark.createDataFrame([], MONTH_RUN_SCHEMA).select("process_month", "card_key")
    done = finished_months(spark, target)
    todo = [m for m in months if m not in done]
    for i in range(0, len(todo), months_per_job):
        batch = todo[i : i + months_per_job]
        rows = C.zero_balance_cards_by_month(t, batch, cfg)
        sink_partition_overwrite(rows, target, ["process_month"])
        present = {
            r[0] for r in _read_months(spark, target, batch).select("process_month").distinct().collect()
        }
        for m in batch:
            if m not in present:
                write_partition(rows.filter(F.lit(False)), target, "process_month", m)
        marks = spark.createDataFrame([(m,) for m in batch], _PROGRESS_SCHEMA)
        marks.write.mode("overwrite").parquet(f"{target.rstrip('/')}/_progress/batch={batch[0]}")
    return _read_months(spark, target, months)


def credit_cured_backfill(t: C.CreditTables, start: int | None, end: int | None, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Cured (month, account_id) for every month of [start, end], computed in one plan."""
    months = process_months(start, end)
    if not months:
        return _empty_cured(t)
    return C.credit_cured_by_month(t, months, cfg)


def _empty_cured(t: C.CreditTables) -> DataFrame:
    spark = t.get("benefits").sparkSession
    return spark.createDataFrame([], "month int, account_id bigint")


def credit_cure_summary(t: C.CreditTables, start: int | None, end: int | None, cfg: CureConfig = DEFAULT) -> DataFrame:
    """Distinct cured accounts per month and rule over [start, end]; 0 where a rule cures none."""
    spark = t.get("benefits").sparkSession
    months = process_months(start, end)
    if not months:
        return spark.createDataFrame([], "month int, rule string, accounts bigint")
    parts = [
        rule(t, months, cfg).select("month", F.lit(name).alias("rule"), "account_id")
        for name, rule in C.CURE_RULES_BY_MONTH.items()
    ]
    counts = (
        reduce(lambda a, b: a.unionByName(b), parts)
        .groupBy("month", "rule")
        .agg(F.count_distinct("account_id").alias("accounts"))
    )
    grid = spark.createDataFrame([(m, r) for m in months for r in C.CURE_RULES_BY_MONTH], "month int, rule string")
    return grid.join(F.broadcast(counts), ["month", "rule"], "left").select(
        "month", "rule", F.coalesce(F.col("accounts"), F.lit(0)).cast("long").alias("accounts")
    )

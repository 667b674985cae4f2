"""The streaming jobs: word counts, monthly overdue, zero-balance months, ledger master, bookings.

Each ``start_*`` function takes a streaming DataFrame and a state folder (shared by all
executors), starts the query and returns it; the matching ``*_result`` function reads the
current result table from the same folder. The folder holds ``checkpoint`` (the query's
progress and state store) and the output tables.

Aggregations whose value is a maximum or a set of days (monthly overdue, zero-balance
months) are insensitive to rows delivered twice; word counts drop repeated lines by their
key first. Keys keep bounded state: at most one set of a month's days per account and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyframe.config import CureConfig
from tallyframe.functions.periods import month_code
from tallyframe.functions.text import split_tokens
from tallyframe.operators import bookings as B
from tallyframe.operators.lines import TEXT_PREFIX
from tallyframe.plans import credit as C
from tallyframe.sources.sinks import read_table_or_empty
from tallyframe.streaming.updates import latest_rows, replace_partitions, write_batch_updates

DEFAULT = CureConfig()

WORD_COUNT_SCHEMA = T.StructType(
    [T.StructField("dataset", T.StringType()), T.StructField("word", T.StringType()), T.StructField("n", T.LongType())]
)
OVERDUE_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()), T.StructField("month", T.IntegerType()),
        T.StructField("worst_overdue", T.IntegerType()), T.StructField("days", T.LongType()),
    ]
)
ZERO_MONTH_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()), T.StructField("month", T.IntegerType()),
        T.StructField("days", T.LongType()), T.StructField("positive", T.BooleanType()),
    ]
)
MASTER_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()), T.StructField("party_id", T.LongType()),
        T.StructField("product", T.StringType()), T.StructField("month", T.IntegerType()),
    ]
)
OUTCOME_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("op", T.StringType()), T.StructField("applied", T.BooleanType())]
)


def _start(df: DataFrame, state: str, sink, mode: str, trigger: dict | None) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", f"{state.rstrip('/')}/checkpoint")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# --------------------------------------------------------------------------- keyed updates


# Batches between snapshots of a keyed-update table.
COMPACT_EVERY = 20


def start_word_count(lines: DataFrame, state: str, trigger: dict | None = None) -> StreamingQuery:
    """Running word frequencies per text file; a line seen again (same file and line) counts once."""
    text = lines.filter(F.col("dataset").startswith(TEXT_PREFIX)).dropDuplicates(["dataset", "line_no"])
    words = text.select("dataset", F.explode(split_tokens(F.col("raw"))).alias("word"))
    counts = words.groupBy("dataset", "word").agg(F.count(F.lit(1)).alias("n"))
    sink = write_batch_updates(f"{state}/updates", WORD_COUNT_SCHEMA, ["dataset", "word"], COMPACT_EVERY)
    return _start(counts, state, sink, "update", trigger)


def word_count_result(spark: SparkSession, state: str) -> DataFrame:
    return latest_rows(spark, f"{state}/updates", WORD_COUNT_SCHEMA, ["dataset", "word"])


def start_monthly_overdue(daily: DataFrame, state: str, trigger: dict | None = None) -> StreamingQuery:
    """Worst days overdue and distinct days per account and month; late rows update their month."""
    monthly = daily.groupBy("account_id", month_code("day").alias("month")).agg(
        F.max("days_overdue").alias("worst_overdue"), F.collect_set("day").alias("_days")
    )
    out = monthly.select("account_id", "month", "worst_overdue", F.size("_days").cast("long").alias("days"))
    sink = write_batch_updates(f"{state}/updates", OVERDUE_SCHEMA, ["account_id", "month"], COMPACT_EVERY)
    return _start(out, state, sink, "update", trigger)


def monthly_overdue_result(spark: SparkSession, state: str) -> DataFrame:
    return latest_rows(spark, f"{state}/updates", OVERDUE_SCHEMA, ["account_id", "month"])


def start_zero_balance_months(
    cards: DataFrame, state: str, cfg: CureConfig = DEFAULT, trigger: dict | None = None
) -> StreamingQuery:
    """Per card and month: distinct days and whether any balance was positive.

    A month is listed while no positive row has arrived; a later positive row flips the
    key's latest value, which withdraws the month from the result.
    """
    monthly = (
        cards.filter(F.col("day") >= F.lit(cfg.balance_floor))
        .groupBy("account_id", month_code("day").alias("month"))
        .agg(F.collect_set("day").alias("_days"), F.max(F.coalesce(F.col("balance") > 0, F.lit(False))).alias("positive"))
    )
    out = monthly.select("account_id", "month", F.size("_days").cast("long").alias("days"), "positive")
    sink = write_batch_updates(f"{state}/updates", ZERO_MONTH_SCHEMA, ["account_id", "month"], COMPACT_EVERY)
    return _start(out, state, sink, "update", trigger)


def zero_balance_months_result(spark: SparkSession, state: str) -> DataFrame:
    rows = latest_rows(spark, f"{state}/updates", ZERO_MONTH_SCHEMA, ["account_id", "month"])
    return rows.filter(~F.col("positive")).select("account_id", "month", "days")


# --------------------------------------------------------------------------- recomputed partitions


def start_ledger_month_close(
    ledger: DataFrame, parties: DataFrame, state: str, cfg: CureConfig = DEFAULT, trigger: dict | None = None
) -> StreamingQuery:
    """Account master of every run month, recomputed for the run months a batch touches.

    The rows in the master's scope are landed under ``landing/run_month=M/batch_id=N``; the master
    of month M reads only that month's landing partitions, so a late load recomputes just its own
    month. Before they are written, the rows are dealt by month into tasks of bounded size, since
    a write by partition sorts all rows of a task.
    """
    base = state.rstrip("/")

    def apply(batch: DataFrame, batch_id: int) -> None:
        months = sorted(r[0] for r in batch.select(month_code("run_date")).distinct().collect())
        if not months:
            return
        scoped = C.scoped_ledger_by_month(C.CreditTables(ledger_days=batch), months, cfg)
        staged = scoped.withColumnRenamed("process_month", "run_month").withColumn("batch_id", F.lit(batch_id))
        replace_partitions(staged.hint("rebalance", "run_month"), f"{base}/landing", ["run_month", "batch_id"])
        landed = read_table_or_empty(batch.sparkSession, f"{base}/landing", staged.schema).filter(F.col("run_month").isin(*months))
        t = C.CreditTables(ledger_days=landed, parties=parties)
        result = C.credit_account_master_by_month(t, months, cfg).withColumnRenamed("process_month", "month")
        replace_partitions(result, f"{base}/result", ["month"])

    return _start(ledger, state, apply, "append", trigger)


def ledger_month_close_result(spark: SparkSession, state: str) -> DataFrame:
    rows = read_table_or_empty(spark, f"{state.rstrip('/')}/result", MASTER_SCHEMA)
    return rows.select("month", "account_id", "party_id", "product")


_PROGRESS_SCHEMA = T.StructType(
    [T.StructField("hotel_name", T.StringType()), T.StructField("last_seq", T.LongType()), T.StructField("batch_id", T.LongType())]
)


def _latest_per_hotel(table: DataFrame, batch_id: int) -> DataFrame:
    """Rows of each hotel from the latest batch before ``batch_id`` that wrote it."""
    earlier = table.filter(F.col("batch_id") < batch_id)
    latest = earlier.groupBy("hotel_name").agg(F.max("batch_id").alias("batch_id"))
    return earlier.join(latest, ["hotel_name", "batch_id"], "left_semi").drop("batch_id")


def start_booking_log(
    log: DataFrame, hotels: DataFrame, reservations: DataFrame, state: str, trigger: dict | None = None
) -> StreamingQuery:
    """Reservation outcomes settled in seq order as log entries arrive, late ones included.

    Each batch lands its entries. For an existing hotel whose new entries all come after the
    last entry settled for it, the new entries are settled from the hotel's stored state, so
    in-order arrivals cost only their own work. A hotel that receives an entry older than its
    last settled one is re-settled from the start from all its landed entries, since a late
    entry can change later outcomes of its hotel (and of no other). Entries at unknown hotels
    never admit anyone; their cancellations are recomputed for the names in the batch. Each
    batch writes its outcomes as keyed updates, and the state and last settled entry of the
    hotels it settled, all under its batch id.
    """
    base = state.rstrip("/")
    ops = log.filter(F.col("op").isin("reserve", "cancel"))
    known = B.first_hotels(hotels).select(F.col("name").alias("hotel_name"))
    start_state = B.initial_hotel_state(hotels, reservations)
    settle_schema = B.settle_state_schema()

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{base}/landing/batch_id={batch_id}")
        landed = (
            spark.read.parquet(f"{base}/landing")
            .filter(F.col("batch_id") <= batch_id)
            .drop("batch_id")
            .dropDuplicates(["seq"])
            .select("seq", "op", "customer_name", "hotel_name")
        )
        new = spark.read.parquet(f"{base}/landing/batch_id={batch_id}").dropDuplicates(["seq"]).select("seq", "op", "customer_name", "hotel_name")

        progress = _latest_per_hotel(read_table_or_empty(spark, f"{base}/progress", _PROGRESS_SCHEMA), batch_id)
        stored = _latest_per_hotel(
            read_table_or_empty(
                spark, f"{base}/hotel_state",
                T.StructType([*settle_schema.fields, T.StructField("batch_id", T.LongType())]),
            ),
            batch_id,
        )
        touched = (
            new.join(known, "hotel_name", "left_semi")
            .groupBy("hotel_name")
            .agg(F.min("seq").alias("_first_new"), F.max("seq").alias("_last_new"))
            .join(progress, "hotel_name", "left")
            .withColumn("_in_order", F.coalesce(F.col("_first_new") > F.col("last_seq"), F.lit(False)))
        )
        onward = touched.filter("_in_order").select("hotel_name")
        again = touched.filter(~F.col("_in_order")).select("hotel_name")
        begin = stored.join(onward, "hotel_name", "left_semi").unionByName(
            start_state.join(again, "hotel_name", "left_semi")
        )
        entries = new.join(onward, "hotel_name", "left_semi")
        if not again.isEmpty():
            # Only hotels with late entries need what landed before.
            entries = entries.unionByName(landed.join(again, "hotel_name", "left_semi"))
        settled, after = B.settle_hotels(begin, entries)
        settled = settled.checkpoint()

        names = new.select("hotel_name").distinct().join(known, "hotel_name", "left_anti")
        unknown = landed.join(names, landed.hotel_name.eqNullSafe(names.hotel_name), "left_semi")
        outcomes = settled.select("seq", "op", "applied").unionByName(
            B.outcomes_at_unknown_hotels(unknown, reservations).select("seq", "op", "applied")
        )
        outcomes.write.mode("overwrite").parquet(f"{base}/updates/batch_id={batch_id}")
        after.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").partitionBy(
            "batch_id"
        ).option("partitionOverwriteMode", "dynamic").parquet(f"{base}/hotel_state")
        last = touched.select("hotel_name", F.greatest("last_seq", "_last_new").alias("last_seq"))
        last.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").partitionBy(
            "batch_id"
        ).option("partitionOverwriteMode", "dynamic").parquet(f"{base}/progress")

    return _start(ops, state, apply, "append", trigger)


def booking_log_result(spark: SparkSession, state: str) -> DataFrame:
    return latest_rows(spark, f"{state.rstrip('/')}/updates", OUTCOME_SCHEMA, ["seq"])

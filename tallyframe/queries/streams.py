"""Streaming queries over the tables: each reads a table as a stream, runs until every file
present has been processed, and returns the result table the stream maintains.

Each run keeps its checkpoint and outputs in a fresh folder below the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans.credit import REQUIRED_COLUMNS
from tallyframe.queries import credit as QC
from tallyframe.queries import lines as QL
from tallyframe.runtime import new_run_folder
from tallyframe.sources.tables import require_columns, scan_table, table_path
from tallyframe.streaming import jobs as S
from tallyframe.streaming.updates import stream_path

_UNTIL_DONE = {"availableNow": True}


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``root`` read as a stream of its files, with the table's schema."""
    schema = scan_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(table_path(root, name)))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def word_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Word frequencies per text file, maintained as lines arrive."""
    state = new_run_folder(spark, "word_count_stream")
    _run(S.start_word_count(table_stream(spark, root, "text_lines"), state, trigger=_UNTIL_DONE))
    return S.word_count_result(spark, state)


def overdue_monthly_stream(spark: SparkSession, root: str) -> DataFrame:
    """Worst days overdue per loan and month, maintained as daily loan balances arrive."""
    state = new_run_folder(spark, "overdue_monthly_stream")
    daily = table_stream(spark, root, "loan_days")
    require_columns(daily, REQUIRED_COLUMNS["loan_days"], "loan_days")
    _run(S.start_monthly_overdue(daily, state, trigger=_UNTIL_DONE))
    return S.monthly_overdue_result(spark, state)


def card_zero_balance_stream(spark: SparkSession, root: str) -> DataFrame:
    """Zero-balance card months, maintained as daily card balances arrive."""
    state = new_run_folder(spark, "card_zero_balance_stream")
    daily = table_stream(spark, root, "card_days")
    require_columns(daily, REQUIRED_COLUMNS["card_days"], "card_days")
    _run(S.start_zero_balance_months(daily, state, trigger=_UNTIL_DONE))
    return S.zero_balance_months_result(spark, state)


def ledger_month_close_stream(spark: SparkSession, root: str) -> DataFrame:
    """Account master of every run month, maintained as ledger loads arrive."""
    state = new_run_folder(spark, "ledger_month_close_stream")
    ledger = table_stream(spark, root, "ledger_days")
    require_columns(ledger, REQUIRED_COLUMNS["ledger_days"], "ledger_days")
    parties = require_columns(scan_table(spark, root, "parties"), REQUIRED_COLUMNS["parties"], "parties")
    _run(S.start_ledger_month_close(ledger, parties, state, trigger=_UNTIL_DONE))
    return S.ledger_month_close_result(spark, state)


def booking_log_stream(spark: SparkSession, root: str) -> DataFrame:
    """Reservation and cancellation outcomes, settled in order as log entries arrive."""
    state = new_run_folder(spark, "booking_log_stream")
    log = table_stream(spark, root, "booking_log")
    hotels, reservations = scan_table(spark, root, "hotels"), scan_table(spark, root, "reservations")
    _run(S.start_booking_log(log, hotels, reservations, state, trigger=_UNTIL_DONE))
    return S.booking_log_result(spark, state)


# The same results computed in batch, as DuckDB texts.
WORD_COUNT_STREAM_SQL = QL.WORD_FREQUENCIES_SQL
OVERDUE_MONTHLY_STREAM_SQL = QC.LOAN_MONTHLY_WORST_OVERDUE_SQL
CARD_ZERO_BALANCE_STREAM_SQL = QC.CARD_ZERO_BALANCE_MONTHS_SQL
LEDGER_MONTH_CLOSE_STREAM_SQL = QC.LEDGER_MONTH_CLOSE_SQL

"""Streaming jobs: results after all files equal the batch results, with files arriving out of
order, rows delivered twice and a stop and restart in the middle."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyframe.queries import streams as QS
from tallyframe.streaming import jobs as S
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_views

UNTIL_DONE = {"availableNow": True}


def split_into_arrivals(spark, table, folder, parts: int, order_col: str):
    """Write a table as ``parts`` files: rows in a made-up arrival order, a few rows twice.

    Rows are dealt by a hash into files, so every file mixes months and late rows come in
    later files; a sample of rows is written again into the last file.
    """
    df = table.withColumn("_part", F.abs(F.xxhash64(order_col, F.lit("arrival"))) % parts)
    for p in range(parts):
        df.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/arrive-{p:03d}")
    again = table.filter(F.abs(F.xxhash64(order_col, F.lit("again"))) % 20 == 0)
    again.coalesce(1).write.mode("overwrite").parquet(f"{folder}/arrive-{parts:03d}")
    return [f"{folder}/arrive-{p:03d}" for p in range(parts + 1)]


def run_in_two_halves(spark, schema, arrivals, landing, start, state):
    """Run the stream over the first half of the files, stop, add the rest, and restart."""
    os.makedirs(landing, exist_ok=True)
    half = len(arrivals) // 2
    for i, src in enumerate(arrivals):
        if i == half:
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
            q = start(stream, state)
            q.awaitTermination()
        for f in sorted(os.listdir(src)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(landing, f"{i:03d}-{f}"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    q = start(stream, state)
    q.awaitTermination()


@pytest.fixture()
def folders(tmp_path):
    return str(tmp_path / "src"), str(tmp_path / "landing"), str(tmp_path / "state")


def test_word_count_stream_restart(spark, folders):
    src, landing, state = folders
    table = spark.read.parquet(os.path.join(data_dir("sf0.01"), "text_lines.parquet"))
    arrivals = split_into_arrivals(spark, table, src, 4, "line_no")
    run_in_two_halves(spark, table.schema, arrivals, landing,
                      lambda s, st: S.start_word_count(s, st, trigger=UNTIL_DONE), state)
    want = duck_views(data_dir("sf0.01")).execute(QS.WORD_COUNT_STREAM_SQL).fetchall()
    assert_same_rows(S.word_count_result(spark, state), want)


def test_overdue_stream_restart(spark, folders):
    src, landing, state = folders
    table = spark.read.parquet(os.path.join(data_dir("sf0.01"), "loan_days.parquet"))
    arrivals = split_into_arrivals(spark, table, src, 4, "day")
    run_in_two_halves(spark, table.schema, arrivals, landing,
                      lambda s, st: S.start_monthly_overdue(s, st, trigger=UNTIL_DONE), state)
    want = duck_views(data_dir("sf0.01")).execute(QS.OVERDUE_MONTHLY_STREAM_SQL).fetchall()
    assert_same_rows(S.monthly_overdue_result(spark, state), want)


def test_zero_balance_stream_withdraws_months(spark, folders):
    src, landing, state = folders
    table = spark.read.parquet(os.path.join(data_dir("sf0.01"), "card_days.parquet"))
    arrivals = split_into_arrivals(spark, table, src, 4, "day")
    run_in_two_halves(spark, table.schema, arrivals, landing,
                      lambda s, st: S.start_zero_balance_months(s, st, trigger=UNTIL_DONE), state)
    want = duck_views(data_dir("sf0.01")).execute(QS.CARD_ZERO_BALANCE_STREAM_SQL).fetchall()
    assert_same_rows(S.zero_balance_months_result(spark, state), want)


def test_ledger_month_close_stream_restart(spark, folders):
    src, landing, state = folders
    root = data_dir("sf0.01")
    table = spark.read.parquet(os.path.join(root, "ledger_days.parquet"))
    parties = spark.read.parquet(os.path.join(root, "parties.parquet"))
    arrivals = split_into_arrivals(spark, table, src, 3, "run_date")
    run_in_two_halves(spark, table.schema, arrivals, landing,
                      lambda s, st: S.start_ledger_month_close(s, parties, st, trigger=UNTIL_DONE), state)
    want = duck_views(root).execute(QS.LEDGER_MONTH_CLOSE_STREAM_SQL).fetchall()
    assert_same_rows(S.ledger_month_close_result(spark, state), want)


def test_ledger_loads_land_in_one_file_a_month(spark, folders):
    """Small loads of mixed months are dealt by month before they are written, not sorted in each reading task."""
    src, _, state = folders
    loads = spark.range(0, 400, 1, 4).selectExpr(
        "1L AS account_id", "2L AS party_id", "'0001' AS currency", "make_date(2024, 1 + id % 3, 5) AS run_date", "make_date(2024, 1, 5) AS day",
        "'LOAN' AS source_system", "if(id % 100 < 75, '1401', '2101') AS ledger_code", "1 AS currency_key", "'N' AS charge_flag", "'P' AS product_code",
        "'RET' AS segment", "CAST(id AS DECIMAL(23,6)) AS closing_balance", "CAST(id AS DECIMAL(23,6)) AS average_balance",
    )
    loads.write.parquet(src)
    parties = spark.read.parquet(os.path.join(data_dir("sf0.01"), "parties.parquet"))
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")
    try:
        S.start_ledger_month_close(spark.readStream.schema(loads.schema).parquet(src), parties, state, trigger=UNTIL_DONE).awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", cost)
    landed = spark.read.parquet(f"{state}/landing").select("run_month", F.input_file_name().alias("file"))
    files = landed.groupBy("run_month").agg(F.count_distinct("file"), F.count("*")).collect()
    assert sorted(map(tuple, files)) == [(202401, 1, 100), (202402, 1, 100), (202403, 1, 100)]
    assert_same_rows(S.ledger_month_close_result(spark, state), [(m, 1, 2, "P") for m in (202401, 202402, 202403)])


def test_ledger_loads_out_of_scope_give_an_empty_master(spark, folders):
    src, _, state = folders
    table = spark.read.parquet(os.path.join(data_dir("sf0.01"), "ledger_days.parquet"))
    table.filter("charge_flag <> 'N'").write.parquet(src)
    parties = spark.read.parquet(os.path.join(data_dir("sf0.01"), "parties.parquet"))
    S.start_ledger_month_close(spark.readStream.schema(table.schema).parquet(src), parties, state, trigger=UNTIL_DONE).awaitTermination()
    assert S.ledger_month_close_result(spark, state).isEmpty()


def test_booking_log_stream_restart(spark, folders):
    src, landing, state = folders
    root = data_dir("sf0.01")
    table = spark.read.parquet(os.path.join(root, "booking_log.parquet"))
    hotels = spark.read.parquet(os.path.join(root, "hotels.parquet"))
    res = spark.read.parquet(os.path.join(root, "reservations.parquet"))
    arrivals = split_into_arrivals(spark, table, src, 4, "seq")
    run_in_two_halves(spark, table.schema, arrivals, landing,
                      lambda s, st: S.start_booking_log(s, hotels, res, st, trigger=UNTIL_DONE), state)
    from tallyframe.operators.bookings import booking_ledger
    want = [tuple(r) for r in booking_ledger(hotels, res, table).outcomes.collect()]
    assert_same_rows(S.booking_log_result(spark, state), want)


@pytest.mark.parametrize("query,sql", [
    (QS.word_count_stream, QS.WORD_COUNT_STREAM_SQL),
    (QS.overdue_monthly_stream, QS.OVERDUE_MONTHLY_STREAM_SQL),
    (QS.card_zero_balance_stream, QS.CARD_ZERO_BALANCE_STREAM_SQL),
    (QS.ledger_month_close_stream, QS.LEDGER_MONTH_CLOSE_STREAM_SQL),
], ids=["words", "overdue", "zero_balance", "ledger"])
def test_stream_query_on_table(spark, query, sql):
    root = data_dir("odd")
    assert_same_rows(query(spark, root), duck_views(root).execute(sql).fetchall())


def test_overdue_stream_with_snapshots(spark, folders, monkeypatch):
    src, landing, state = folders
    monkeypatch.setattr(S, "COMPACT_EVERY", 2)
    table = spark.read.parquet(os.path.join(data_dir("sf0.01"), "loan_days.parquet"))
    arrivals = split_into_arrivals(spark, table, src, 5, "day")
    run_in_two_halves(spark, table.schema, arrivals, landing,
                      lambda s, st: S.start_monthly_overdue(s, st, trigger=UNTIL_DONE), state)
    assert os.path.isdir(os.path.join(state, "updates", "_snapshots"))
    want = duck_views(data_dir("sf0.01")).execute(QS.OVERDUE_MONTHLY_STREAM_SQL).fetchall()
    assert_same_rows(S.monthly_overdue_result(spark, state), want)


@pytest.mark.parametrize("late", [False, True], ids=["in_order", "with_late_entries"])
def test_booking_log_stream_in_seq_order(spark, folders, late):
    src, landing, state = folders
    root = data_dir("sf0.01")
    table = spark.read.parquet(os.path.join(root, "booking_log.parquet"))
    hotels = spark.read.parquet(os.path.join(root, "hotels.parquet"))
    res = spark.read.parquet(os.path.join(root, "reservations.parquet"))
    bounds = [int(b) for b in table.approxQuantile("seq", [0.25, 0.5, 0.75], 0.0)]
    held_back = F.abs(F.xxhash64("seq", F.lit("late"))) % 10 == 0 if late else F.lit(False)
    arrivals = []
    lo = None
    # Made-up arrival order for the test: files by seq range, optionally some entries held back.
    for i, hi in enumerate([*bounds, None]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > lo)
        if hi is not None:
            cond = cond & (F.col("seq") <= hi)
        path = f"{src}/arrive-{i:03d}"
        table.filter(cond & ~held_back).coalesce(1).write.parquet(path)
        arrivals.append(path)
        lo = hi
    if late:
        table.filter(held_back).coalesce(1).write.parquet(f"{src}/arrive-late")
        arrivals.append(f"{src}/arrive-late")
    run_in_two_halves(spark, table.schema, arrivals, landing,
                      lambda s, st: S.start_booking_log(s, hotels, res, st, trigger=UNTIL_DONE), state)
    from tallyframe.operators.bookings import booking_ledger
    want = [tuple(r) for r in booking_ledger(hotels, res, table).outcomes.collect()]
    assert_same_rows(S.booking_log_result(spark, state), want)

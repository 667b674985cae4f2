"""Report and batch jobs: returned rows against DuckDB texts, written reports read back."""

from __future__ import annotations

import glob
import os

import pytest

from tallyframe.operators import bookings as B
from tallyframe.plans import bookings as PB
from tallyframe.plans import reports as R
from tallyframe.queries import bookings as QB
from tallyframe.queries import lines as QL
from tallyframe.queries import sales as QS
from tallyframe.sources.files import scan_json, scan_lines
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_views
from tests.test_bookings import replay_customers, _pandas

PAIRS = [
    (QL.statistics_report_job, QL.STATISTICS_REPORT_JOB_SQL),
    (QL.word_count_report_job, QL.WORD_COUNT_REPORT_JOB_SQL),
    (QL.radix_report_job, QL.RADIX_REPORT_JOB_SQL),
    (QS.sales_report_job, QS.SALES_REPORT_JOB_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_job_rows_match_sql(spark, scale, query, sql):
    root = data_dir(scale)
    assert_same_rows(query(spark, root), duck_views(root).execute(sql).fetchall())


def _read_report(path):
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            rows = fh.read().splitlines()
        lines.extend(rows[1:])
    return lines


def test_radix_report_is_ordered(spark, tmp_path):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.01"), "text_lines.parquet"))
    R.radix_report_job(lines, str(tmp_path / "radix"))
    rows = [r.split("\t") for r in _read_report(str(tmp_path / "radix"))]
    keys = [(int(r[1]), r[0], int(r[2])) for r in rows]
    assert keys == sorted(keys) and len(keys) > 0


def test_word_report_puts_total_last(spark, tmp_path):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.01"), "text_lines.parquet"))
    R.word_count_report_job(lines, str(tmp_path / "words"))
    rows = [r.split("\t") for r in _read_report(str(tmp_path / "words"))]
    by_file: dict[str, list] = {}
    for r in rows:
        by_file.setdefault(r[1], []).append(r)
    for file_rows in by_file.values():
        assert file_rows[-1][5] == "true"
        ranks = [int(r[2]) for r in file_rows[:-1]]
        assert ranks == sorted(ranks)


def test_statistics_matrix_columns_in_file_order(spark, tmp_path):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.01"), "text_lines.parquet"))
    R.statistics_report_job(lines, str(tmp_path / "stats"))
    with open(sorted(glob.glob(str(tmp_path / "stats" / "part-*")))[0], encoding="utf-8") as fh:
        header = fh.readline().rstrip("\n").split("\t")
    want = [r[0] for r in lines.filter("dataset like 'readings_%'").groupBy("dataset").agg({"dataset_ord": "min"})
            .orderBy("min(dataset_ord)", "dataset").collect()]
    assert header[2:] == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_booking_listings(spark, scale):
    root = data_dir(scale)
    got = QB.booking_listings(spark, root)
    customers = replay_customers(_pandas(spark, root, "booking_log"))
    hotels = _pandas(spark, root, "hotels")
    res = _pandas(spark, root, "reservations")
    want = []
    for kind, rows in (
        ("hotel", [(r.row_id, r.name, r.location, r.capacity, r.rooms_available, None) for r in hotels.itertuples()]),
        ("customer", [(c[0], c[1], c[2], None, None, None) for c in customers]),
        ("reservation", [(r.row_id, r.customer_name, r.hotel_name, None, None, r.num_bedrooms) for r in res.itertuples()]),
    ):
        for pos, r in enumerate(sorted(rows, key=lambda x: x[0]), start=1):
            want.append((kind, pos, *r))
    assert_same_rows(got, want)


def replay_hotels(hotels, reservations, log):
    """Apply hotel and reservation entries one at a time: outcomes, hotels and reservations left."""
    hotels = [list(h) for h in sorted(hotels)]
    booked = sorted(reservations)
    next_hotel, next_booking, out = hotels[-1][0] + 1, booked[-1][0] + 1, []
    for e in sorted(log, key=lambda e: e.seq):
        at = next((h for h in hotels if e.hotel_name is not None and h[1] == e.hotel_name), None)
        ok = at is not None
        if e.op == "create_hotel":
            hotels.append([next_hotel, e.hotel_name, e.location, e.capacity, e.capacity])
            next_hotel, ok = next_hotel + 1, True
        elif e.op == "delete_hotel" and ok:
            hotels.remove(at)
        elif e.op == "modify_hotel" and ok:
            at[2] = at[2] if e.location is None else e.location
            at[3] = at[4] = at[3] if e.capacity is None else e.capacity
        elif e.op == "reserve":
            ok = ok and at[4] is not None and at[4] > 0
            if ok:
                at[4] -= 1
                booked.append((next_booking, e.customer_name, e.hotel_name, e.num_bedrooms))
                next_booking += 1
        elif e.op == "cancel":
            pair = (e.customer_name, e.hotel_name)
            hit = next((r for r in booked if None not in pair and r[1:3] == pair), None)
            if hit:
                booked.remove(hit)
            ok = ok and hit is not None
            if ok and at[4] is not None and (at[3] is None or at[4] < at[3]):
                at[4] += 1
        if not e.op.endswith("customer"):
            out.append((e.seq, e.op, ok))
    return out, [tuple(h) for h in hotels], booked


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_booking_batch_job_matches_a_replay(spark, tmp_path, folder):
    root = data_dir(folder)
    hotels, res, log = (spark.read.parquet(f"{root}/{n}.parquet") for n in ("hotels", "reservations", "booking_log"))
    out = PB.booking_batch_job(spark, hotels, res, log, str(tmp_path / "run"))
    assert out.count() == log.count()
    columns = [tuple(r) for r in hotels.select(*B.HOTEL_COLUMNS).collect()], [tuple(r) for r in res.select(*B.RESERVATION_COLUMNS).collect()]
    outcomes, hotels_left, open_after = replay_hotels(*columns, log.collect())
    assert_same_rows(out.filter("op not like '%customer'"), outcomes)
    written = {n: spark.read.parquet(str(tmp_path / "run" / n)) for n in ("hotels", "reservations", "customers")}
    assert_same_rows(written["hotels"], hotels_left)
    assert_same_rows(written["reservations"], open_after)
    assert_same_rows(written["customers"], replay_customers(_pandas(spark, root, "booking_log")))


def test_customer_outcomes_match_replay(spark):
    root = data_dir("odd")
    log = spark.read.parquet(f"{root}/booking_log.parquet")
    _, outcomes = B.customer_replay(log)
    pdf = _pandas(spark, root, "booking_log").sort_values("seq")
    people, want = [], []
    for e in pdf.itertuples():
        if e.op == "create_customer":
            people.append((e.seq, e.customer_name))
            want.append((e.seq, e.op, True))
        elif e.op in ("modify_customer", "delete_customer"):
            hits = [p for p in people if e.customer_name is not None and p[1] == e.customer_name]
            if hits and e.op == "delete_customer":
                people.remove(min(hits))
            want.append((e.seq, e.op, bool(hits)))
    assert_same_rows(outcomes, want)


def test_scan_lines_numbers_lines_across_splits(spark, tmp_path):
    # Made-up files for the test: one large enough to be read in several splits.
    big = tmp_path / "big.txt"
    big.write_text("".join(f"{i}\n" for i in range(1, 200_001)), encoding="utf-8")
    small = tmp_path / "small.data.txt"
    small.write_text("a\n\n b \n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = scan_lines(spark, [str(big), str(small)])
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    big_rows = [r for r in rows if r.dataset == "big"]
    assert len(big_rows) == 200_000
    assert all(int(r.raw) == r.line_no and r.dataset_ord == 1 for r in big_rows)
    assert sorted((r.line_no, r.raw, r.dataset_ord) for r in rows if r.dataset == "small") == [(1, "a", 2), (2, "", 2), (3, " b ", 2)]


def test_scan_json_keeps_good_fields_of_a_mistyped_row(spark, tmp_path):
    # Made-up sale lines for the test; the second has a mistyped quantity.
    path = tmp_path / "sales.json"
    path.write_text('[{"dataset": "c", "sale_id": 1, "product": "p", "quantity": 2},'
                    ' {"dataset": "c", "sale_id": 2, "product": "q", "quantity": "two"}]', encoding="utf-8")
    rows = sorted(scan_json(spark, str(path), R.PURCHASES_SCHEMA).collect(), key=lambda r: r.sale_id)
    assert [(r.sale_id, r.product, r.quantity) for r in rows] == [(1, "p", 2), (2, "q", None)]
    empty = scan_json(spark, str(tmp_path / "missing.json"), R.PURCHASES_SCHEMA, missing_ok=True)
    assert empty.count() == 0
    with pytest.raises(Exception):
        scan_json(spark, str(tmp_path / "missing.json"), R.PURCHASES_SCHEMA).count()

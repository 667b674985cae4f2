"""The reservation book against a replay that applies every entry and edit one at a time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyframe.plans.bookings import reservation_book_job
from tallyframe.queries import bookings as QB
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.test_bookings import _pandas, replay_customers

LOG = "seq long, op string, hotel_name string, location string, capacity int, customer_name string, email string, phone string, num_bedrooms int"


def replay_book(hotels, reservations, log, guests, edits, emails):
    """Open reservations at the end: row_id, seq, hotel, customer, bedrooms, customer's key and e-mail."""
    places = [[h.name, h.capacity, h.rooms_available] for h in sorted(hotels, key=lambda h: h.row_id)]
    book = [[r.row_id, None, r.hotel_name, r.customer_name, r.num_bedrooms, None] for r in sorted(reservations, key=lambda r: r.row_id)]
    steps = [(e.seq, 0, 0, e) for e in log] + [(e.after_seq, 1, e.edit_no, e) for e in edits]
    for _, is_edit, _, e in sorted(steps, key=lambda s: s[:3]):
        if is_edit:
            for r in book:
                if r[1] == e.reserve_seq:
                    r[3:] = [old if new is None else new for old, new in zip(r[3:], (e.customer_name, e.num_bedrooms, e.customer_id))]
            continue
        at = next((h for h in places if h[0] == e.hotel_name and h[0] is not None), None)
        if e.op == "create_hotel":
            places.append([e.hotel_name, e.capacity, e.capacity])
        elif e.op == "delete_hotel" and at:
            places.remove(at)
        elif e.op == "modify_hotel" and at:
            at[1] = at[2] = at[1] if e.capacity is None else e.capacity
        elif e.op == "reserve" and at and (at[2] or 0) > 0:
            at[2] -= 1
            book.append([None, e.seq, e.hotel_name, e.customer_name, e.num_bedrooms, guests.get(e.seq)])
        elif e.op == "cancel" and e.hotel_name is not None and e.customer_name is not None:
            hit = next((r for r in book if r[2:4] == [e.hotel_name, e.customer_name]), None)
            if hit:
                book.remove(hit)
                if at and at[2] is not None and (at[1] is None or at[2] < at[1]):
                    at[2] += 1
    return [(*r, emails.get(r[5])) for r in book]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_book_equals_a_replay(spark, folder):
    root = data_dir(folder)
    names = ("hotels", "reservations", "booking_log", "booking_guests", "reservation_edits")
    hotels, reservations, log, guests, edits = (spark.read.parquet(f"{root}/{n}.parquet").collect() for n in names)
    emails = {c[0]: c[2] for c in replay_customers(_pandas(spark, root, "booking_log"))}
    want = replay_book(hotels, reservations, log, {g.seq: g.customer_id for g in guests}, edits, emails)
    assert_same_rows(QB.reservation_book_job(spark, root), want)


def test_an_edit_decides_what_a_later_cancellation_removes(spark, tmp_path):
    """Made-up guests: ann's first booking is handed to bob, so ann's cancellation takes her second."""
    log = [(1, "create_customer", None, None, None, "bob", "bob@example.com", None, None)]
    log += [(s, op, "Inn", None, None, who, None, None, 1) for s, op, who in [(2, "reserve", "ann"), (3, "reserve", "ann"), (4, "cancel", "ann"), (5, "cancel", "ann")]]
    hotels = spark.createDataFrame([(1, "Inn", None, 2, 2), (2, None, None, 5, 5)], "row_id long, name string, location string, capacity int, rooms_available int")
    held = spark.createDataFrame([(7, "cat", "Inn", 1), (8, None, None, None)], "row_id long, customer_name string, hotel_name string, num_bedrooms int")
    edits = [(1, 2, 1, "too early", None, None), (2, 2, 3, "bob", 1, None), (3, 2, 3, None, None, 4), (4, 3, 4, "gone", None, None)]
    book = reservation_book_job(
        spark, hotels, held, spark.createDataFrame(log, LOG), spark.createDataFrame([(2, 99)], "seq long, customer_id long"),
        spark.createDataFrame(edits, "edit_no long, reserve_seq long, after_seq long, customer_name string, customer_id long, num_bedrooms int"), str(tmp_path),
    )
    want = [(7, None, "Inn", "cat", 1, None, None), (8, None, None, None, None, None, None), (None, 2, "Inn", "bob", 4, 1, "bob@example.com")]
    assert_same_rows(book, want)
    assert spark.read.parquet(f"{tmp_path}/hotels").where(F.col("row_id") == 1).first().rooms_available == 1

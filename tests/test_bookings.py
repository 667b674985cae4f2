"""Booking queries against DuckDB texts and against a row-by-row replay of the log."""

from __future__ import annotations

import pandas as pd
import pytest

from tallyframe.operators import bookings as B
from tallyframe.queries import bookings as Q
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_views

PAIRS = [
    (Q.hotel_insert, Q.HOTEL_INSERT_SQL),
    (Q.hotel_delete_first, Q.HOTEL_DELETE_FIRST_SQL),
    (Q.hotel_update, Q.HOTEL_UPDATE_SQL),
    (Q.booking_admit, Q.BOOKING_ADMIT_SQL),
    (Q.booking_cancel, Q.BOOKING_CANCEL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_booking_query_matches_sql(spark, scale, query, sql):
    root = data_dir(scale)
    assert_same_rows(query(spark, root), duck_views(root).execute(sql).fetchall())


def replay_customers(log: pd.DataFrame) -> list[tuple]:
    """Apply customer entries one at a time, as a list of records."""
    people: list[dict] = []
    for e in log.sort_values("seq").itertuples():
        if e.op == "create_customer":
            people.append({"row_id": e.seq, "name": e.customer_name, "email": e.email, "phone": e.phone})
            continue
        if e.op not in ("modify_customer", "delete_customer") or e.customer_name is None:
            continue
        hits = [p for p in people if p["name"] == e.customer_name]
        if not hits:
            continue
        target = min(hits, key=lambda p: p["row_id"])
        if e.op == "delete_customer":
            people.remove(target)
        else:
            if e.email is not None:
                target["email"] = e.email
            if e.phone is not None:
                target["phone"] = e.phone
    return [(p["row_id"], p["name"], p["email"], p["phone"]) for p in people]


def replay_ledger(hotels: pd.DataFrame, reservations: pd.DataFrame, log: pd.DataFrame):
    """Settle reservations and cancellations one at a time; returns outcomes and final tables."""
    hotels = hotels.sort_values("row_id").to_dict("records")
    res = reservations.sort_values("row_id").to_dict("records")
    next_id = max([r["row_id"] for r in res], default=0)
    out = []
    for e in log.sort_values("seq").itertuples():
        if e.op not in ("reserve", "cancel"):
            continue
        hotel = next((h for h in hotels if e.hotel_name is not None and h["name"] == e.hotel_name), None)
        if e.op == "reserve":
            ok = hotel is not None and hotel["rooms_available"] > 0
            if ok:
                hotel["rooms_available"] -= 1
                next_id += 1
                res.append({"row_id": next_id, "customer_name": e.customer_name,
                            "hotel_name": e.hotel_name, "num_bedrooms": e.num_bedrooms})
            out.append((e.seq, e.op, ok))
        else:
            hit = next((r for r in res if e.customer_name is not None and e.hotel_name is not None
                        and r["customer_name"] == e.customer_name and r["hotel_name"] == e.hotel_name), None)
            ok = False
            if hit is not None:
                res.remove(hit)
                if hotel is not None:
                    ok = True
                    if hotel["rooms_available"] < hotel["capacity"]:
                        hotel["rooms_available"] += 1
            out.append((e.seq, e.op, ok))
    h = [(x["row_id"], x["name"], x["location"], x["capacity"], x["rooms_available"]) for x in hotels]
    r = [(x["row_id"], x["customer_name"], x["hotel_name"], x["num_bedrooms"]) for x in res]
    return out, h, r


def _pandas(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet").toPandas().astype(object).where(lambda d: d.notna(), None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_directory_matches_replay(spark, scale):
    root = data_dir(scale)
    want = replay_customers(_pandas(spark, root, "booking_log"))
    assert_same_rows(Q.customer_directory(spark, root), want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("per_task", [2_000_000, 7])
def test_booking_ledger_matches_replay(spark, scale, per_task):
    root = data_dir(scale)
    hotels, res, log = (spark.read.parquet(f"{root}/{n}.parquet") for n in ("hotels", "reservations", "booking_log"))
    out, h, r = replay_ledger(*(_pandas(spark, root, n) for n in ("hotels", "reservations", "booking_log")))
    got = B.booking_ledger(hotels, res, log, max_events_per_task=per_task)
    assert_same_rows(got.outcomes, out)
    assert_same_rows(got.hotels, h)
    assert_same_rows(got.reservations, r)


def test_ledger_example_with_one_room(spark):
    # Made-up rows for the test: one hotel with one room and five entries.
    hotels = spark.createDataFrame([(1, "H", "x", 1, 1)], "row_id long, name string, location string, capacity int, rooms_available int")
    res = spark.createDataFrame([], "row_id long, customer_name string, hotel_name string, num_bedrooms int")
    log = spark.createDataFrame(
        [(1, "reserve", "a", "H", 1), (2, "reserve", "b", "H", 1), (3, "cancel", "b", "H", None),
         (4, "cancel", "a", "H", None), (5, "reserve", "b", "H", 2)],
        "seq long, op string, customer_name string, hotel_name string, num_bedrooms int",
    )
    got = B.booking_ledger(hotels, res, log)
    assert sorted(tuple(r) for r in got.outcomes.collect()) == [
        (1, "reserve", True), (2, "reserve", False), (3, "cancel", False), (4, "cancel", True), (5, "reserve", True)
    ]


def test_admit_refuses_beyond_availability(spark):
    # Made-up rows for the test: two rooms, three requests.
    hotels = spark.createDataFrame([(1, "H", "x", 5, 2)], "row_id long, name string, location string, capacity int, rooms_available int")
    res = spark.createDataFrame([], "row_id long, customer_name string, hotel_name string, num_bedrooms int")
    log = spark.createDataFrame(
        [(1, "reserve", "a", "H", 1), (2, "reserve", "b", "H", 3), (3, "reserve", "c", "H", 1)],
        "seq long, op string, customer_name string, hotel_name string, num_bedrooms int",
    )
    got = B.booking_admit(hotels, res, log)
    assert [r.applied for r in got.outcomes.orderBy("seq").collect()] == [True, True, False]
    assert got.hotels.first().rooms_available == 0
    assert got.reservations.count() == 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hotel_occupancy_matches_replay(spark, scale):
    root = data_dir(scale)
    _, h, r = replay_ledger(*(_pandas(spark, root, n) for n in ("hotels", "reservations", "booking_log")))
    firsts = {}
    for row in sorted(h):
        if row[1] is not None and row[1] not in firsts:
            firsts[row[1]] = row
    opened: dict = {}
    for res in r:
        if res[2] is not None:
            opened[res[2]] = opened.get(res[2], 0) + 1
    want = [
        (name, row[0], row[3], row[4], opened.get(name, 0), row[3] - row[4] == opened.get(name, 0))
        for name, row in firsts.items()
    ]
    assert_same_rows(Q.hotel_occupancy(spark, root), want)


def test_ledger_at_a_hotel_without_capacity(spark):
    # Made-up rows for the test: a hotel created with no capacity admits nobody.
    hotels = spark.createDataFrame([(1, "H", "x", None, None)], "row_id long, name string, location string, capacity int, rooms_available int")
    res = spark.createDataFrame([(5, "a", "H", 1)], "row_id long, customer_name string, hotel_name string, num_bedrooms int")
    log = spark.createDataFrame(
        [(1, "reserve", "b", "H", 1), (2, "cancel", "a", "H", None)],
        "seq long, op string, customer_name string, hotel_name string, num_bedrooms int",
    )
    got = B.booking_ledger(hotels, res, log)
    assert sorted(tuple(r) for r in got.outcomes.collect()) == [(1, "reserve", False), (2, "cancel", True)]
    assert got.reservations.count() == 0
    assert got.hotels.first().rooms_available is None

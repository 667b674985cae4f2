"""Times in which hotels were full, against a replay of every entry."""

from __future__ import annotations

from collections import Counter

import pytest

from tallyframe.operators import bookings as B
from tallyframe.queries import bookings as QB
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def replay_spells(hotels, reservations, log):
    rooms, spells = {}, []
    for h in sorted(hotels, key=lambda h: h.row_id):
        rooms.setdefault(h.name, [h.rooms_available, h.capacity])
    booked = Counter((r.customer_name, r.hotel_name) for r in reservations)
    full = {name: [name, None, None, 0] for name, (left, _) in rooms.items() if left <= 0}
    for e in sorted(log, key=lambda e: e.seq):
        if e.hotel_name not in rooms or e.op not in ("reserve", "cancel"):
            continue
        state, guest = rooms[e.hotel_name], (e.customer_name, e.hotel_name)
        if e.op == "reserve" and state[0] <= 0:
            full[e.hotel_name][3] += 1
        elif e.op == "reserve":
            state[0] -= 1
            booked[guest] += 1
            if state[0] == 0:
                full[e.hotel_name] = [e.hotel_name, e.seq, None, 0]
        elif e.customer_name is not None and booked[guest]:
            booked[guest] -= 1
            if state[0] < state[1]:
                state[0] += 1
                if state[0] == 1:
                    spell = full.pop(e.hotel_name)
                    spell[2] = e.seq
                    spells.append(spell)
    return [tuple(s) for s in [*spells, *full.values()]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spells_equal_a_replay(spark, folder):
    root = data_dir(folder)
    tables = [spark.read.parquet(f"{root}/{n}.parquet").collect() for n in ("hotels", "reservations", "booking_log")]
    want = replay_spells(*tables)
    assert want
    assert_same_rows(QB.hotel_full_spells(spark, root), want)


def test_one_room(spark):
    """Made-up guests of one hotel with one room, and a hotel that is full throughout."""
    log = [(s, op, who, "Inn") for s, op, who in [(1, "reserve", "a"), (2, "reserve", "b"), (3, "cancel", "a"), (4, "cancel", "a"), (5, "reserve", "c")]]
    hotels = spark.createDataFrame([(1, "Inn", None, 1, 1), (2, "Full", None, 3, 0)], "row_id long, name string, location string, capacity int, rooms_available int")
    none = spark.createDataFrame([], "row_id long, customer_name string, hotel_name string, num_bedrooms int")
    got = B.hotel_full_spells(hotels, none, spark.createDataFrame(log, "seq long, op string, customer_name string, hotel_name string"))
    assert_same_rows(got, [("Inn", 1, 3, 1), ("Inn", 5, None, 0), ("Full", None, None, 0)])

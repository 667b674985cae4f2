"""Hotel bookings as table jobs: a log of changes applied to hotel, customer and reservation tables.

Each change kind is applied as a batch. Names act as keys but need not be unique: a request
for a name acts on the *first* row of that name (smallest ``row_id``), and the k-th request
for a name acts on the k-th such row. Those ranks come from ``prefix_scan``, which spreads a
name named by a large share of the log over many tasks instead of one window partition.

Outcomes that depend on earlier outcomes are handled in two ways:

* a first-in-first-out queue per name (customers, reservations of a customer at a hotel) is
  a counter clamped at zero, so running sums and running minima decide which deletions
  succeed, and the k-th successful deletion removes the k-th insertion;
* the interleaved reservation ledger, where a room freed by a cancellation can be taken by a
  later reservation, is settled per hotel in ``seq`` order (``applyInPandas``). A hotel's
  log is cut into chunks of at most ``max_events_per_task`` entries that are settled in
  rounds, each round carrying every hotel's state to the next through a checkpoint, so no
  task holds more than one chunk of one hotel.
"""

from __future__ import annotations

import dataclasses
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.operators.scan import prefix_scan, prefix_scans, row_number_scan

HOTEL_COLUMNS = ["row_id", "name", "location", "capacity", "rooms_available"]
RESERVATION_COLUMNS = ["row_id", "customer_name", "hotel_name", "num_bedrooms"]
CUSTOMER_COLUMNS = ["row_id", "name", "email", "phone"]


@dataclasses.dataclass(frozen=True)
class BookingResult:
    """Outcome of a batch: one row per change, and the tables after it."""

    outcomes: DataFrame
    hotels: DataFrame
    reservations: DataFrame


def log_entries(log: DataFrame, *ops: str) -> DataFrame:
    """Entries of the given kinds."""
    return log.filter(F.col("op").isin(*ops))


def first_hotels(hotels: DataFrame) -> DataFrame:
    """The first hotel of each name: ``(name, row_id, capacity, rooms_available)``.

    One row per distinct name; a partial aggregate, so repeated names cost no skew.
    """
    first = F.min_by(F.struct("row_id", "capacity", "rooms_available"), F.col("row_id"))
    return (
        hotels.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(first.alias("_h"))
        .select("name", "_h.row_id", "_h.capacity", "_h.rooms_available")
    )


def _max_row_id(table: DataFrame) -> Column:
    """The table's greatest row_id (0 when empty), as a scalar subquery."""
    return table.agg(F.coalesce(F.max("row_id"), F.lit(0)).cast("long")).scalar()


def _global_rank(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Rank of each row in ``order`` over the whole frame, spread over many tasks."""
    return row_number_scan(df.withColumn("_all", F.lit(0)), ["_all"], order, name).drop("_all")


def _append_rows(table: DataFrame, new_rows: DataFrame, order: list[Column]) -> DataFrame:
    """Append ``new_rows`` with row_id = previous greatest row_id + rank in ``order``."""
    ranked = _global_rank(new_rows, order, "_rank")
    appended = ranked.withColumn("row_id", _max_row_id(table) + F.col("_rank")).select(*table.columns)
    return table.unionByName(appended)


# --------------------------------------------------------------------------- hotels


def hotel_insert(hotels: DataFrame, log: DataFrame) -> DataFrame:
    """Hotels plus one fully available row per ``create_hotel`` entry, in ``seq`` order."""
    created = log_entries(log, "create_hotel").select(
        "seq",
        F.col("hotel_name").alias("name"),
        "location",
        "capacity",
        F.col("capacity").alias("rooms_available"),
    )
    return _append_rows(hotels.select(*HOTEL_COLUMNS), created, [F.col("seq")]).select(*HOTEL_COLUMNS)


def _kth_of_name(table: DataFrame, name_cols: list[str], order: str, rank: str) -> DataFrame:
    return row_number_scan(table, name_cols, [F.col(order)], rank)


def hotel_delete_first(hotels: DataFrame, log: DataFrame) -> DataFrame:
    """Hotels left after each ``delete_hotel`` request removes the first remaining row of its name.

    The k-th request for a name removes the k-th row of that name by row_id, so matching
    request ranks to row ranks is one equi-join.
    """
    requests = log_entries(log, "delete_hotel").filter(F.col("hotel_name").isNotNull())
    req = _kth_of_name(requests.select(F.col("hotel_name").alias("name"), "seq"), ["name"], "seq", "k")
    rows = _kth_of_name(hotels.filter(F.col("name").isNotNull()).select("name", "row_id"), ["name"], "row_id", "k")
    removed = rows.join(req.select("name", "k"), ["name", "k"], "left_semi").select("row_id")
    return hotels.join(removed, "row_id", "left_anti").select(*HOTEL_COLUMNS)


def hotel_update(hotels: DataFrame, log: DataFrame) -> DataFrame:
    """Apply ``modify_hotel`` entries to the first hotel of each name; the last entry wins.

    Location and capacity take the logged values (null keeps the old one), and availability
    is reset to the resulting capacity.
    """
    changes = (
        log_entries(log, "modify_hotel")
        .filter(F.col("hotel_name").isNotNull())
        .groupBy(F.col("hotel_name").alias("name"))
        .agg(F.max_by(F.struct("location", "capacity"), F.col("seq")).alias("_c"))
    )
    targets = first_hotels(hotels).select("name", F.col("row_id").alias("_target"))
    edits = targets.join(changes, "name").select(
        F.col("_target").alias("row_id"), F.col("_c.location").alias("_loc"), F.col("_c.capacity").alias("_cap")
    )
    h = hotels.alias("h").join(edits.withColumn("_hit", F.lit(True)).alias("e"), "row_id", "left")
    cap = F.coalesce(F.col("e._cap"), F.col("h.capacity"))
    matched = F.col("e._hit").isNotNull()
    return h.select(
        "row_id",
        F.col("h.name").alias("name"),
        F.when(matched, F.coalesce(F.col("e._loc"), F.col("h.location"))).otherwise(F.col("h.location")).alias("location"),
        F.when(matched, cap).otherwise(F.col("h.capacity")).alias("capacity"),
        F.when(matched, cap).otherwise(F.col("h.rooms_available")).alias("rooms_available"),
    )


# --------------------------------------------------------------------------- customers


def customer_directory(log: DataFrame) -> DataFrame:
    """Customers left after replaying creations, edits and deletions in ``seq`` order."""
    return customer_replay(log)[0]


def customer_replay(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay customer entries: the customers left, and ``(seq, op, applied)`` per entry.

    Customers of one name form a queue: creations join at the back (row_id = seq grows),
    and a deletion or edit acts on the front (smallest row_id). With ``X`` the running
    count of creations minus deletions and ``m`` its running minimum, the number of
    successful deletions so far is ``S = deletions + min(0, m)``; ``S`` grows by one at
    each successful deletion, so the first deletion reaching each value of ``S`` is the
    one that succeeded, and it removed creation number ``S``. An edit at a point where the
    queue is not empty acts on creation number ``S + 1``.
    """
    ev = log_entries(log, "create_customer", "modify_customer", "delete_customer").select(
        "seq", "op", F.col("customer_name").alias("name"), "email", "phone"
    )
    unnamed = ev.filter(F.col("name").isNull() & (F.col("op") == "create_customer"))
    named = ev.filter(F.col("name").isNotNull())
    is_create = (F.col("op") == "create_customer").cast("long")
    is_delete = (F.col("op") == "delete_customer").cast("long")
    step = is_create - is_delete
    scanned = prefix_scans(
        named, ["name"], [F.col("seq")], {"_x": step, "_creates": is_create, "_deletes": is_delete}, min_col="_m"
    )
    scanned = scanned.withColumn("_s", F.col("_deletes") + F.least(F.lit(0), F.col("_m")))

    creates = scanned.filter(F.col("op") == "create_customer").select(
        F.col("seq").alias("row_id"), "name", "email", "phone", F.col("_creates").alias("_j")
    )
    deleted = (
        scanned.filter((F.col("op") == "delete_customer") & (F.col("_s") >= 1))
        .groupBy("name", F.col("_s").alias("_j"))
        .agg(F.min("seq").alias("_deleted_at"))
    )
    edits = scanned.filter((F.col("op") == "modify_customer") & (F.col("_creates") > F.col("_s"))).select(
        "name", (F.col("_s") + 1).alias("_j"), "seq", "email", "phone"
    )
    last_edit = edits.groupBy("name", "_j").agg(
        F.max_by("email", F.when(F.col("email").isNotNull(), F.col("seq"))).alias("_email"),
        F.max_by("phone", F.when(F.col("phone").isNotNull(), F.col("seq"))).alias("_phone"),
    )
    alive = creates.join(deleted, ["name", "_j"], "left_anti")
    out = alive.join(last_edit, ["name", "_j"], "left").select(
        "row_id",
        "name",
        F.coalesce(F.col("_email"), F.col("email")).alias("email"),
        F.coalesce(F.col("_phone"), F.col("phone")).alias("phone"),
    )
    customers = out.unionByName(unnamed.select(F.col("seq").alias("row_id"), "name", "email", "phone"))
    applied = (
        (F.col("op") == "create_customer")
        | ((F.col("op") == "modify_customer") & (F.col("_creates") > F.col("_s")))
        | F.col("_won").isNotNull()
    )
    won = deleted.select("name", "_j", F.col("_deleted_at").alias("seq"), F.lit(True).alias("_won"))
    named_out = scanned.join(won.drop("_j"), ["name", "seq"], "left").select("seq", "op", applied.alias("applied"))
    unnamed_out = ev.filter(F.col("name").isNull()).select(
        "seq", "op", (F.col("op") == "create_customer").alias("applied")
    )
    return customers, named_out.unionByName(unnamed_out)


# --------------------------------------------------------------------------- reservations


def booking_admit(hotels: DataFrame, reservations: DataFrame, log: DataFrame) -> BookingResult:
    """Accept ``reserve`` requests in order while the named hotel has rooms; one room each.

    The k-th request for a name is accepted when the name's first hotel exists and
    ``k <= rooms_available``. Accepted requests are appended to the reservations.
    """
    req = log_entries(log, "reserve").select("seq", "customer_name", "hotel_name", "num_bedrooms")
    named = req.filter(F.col("hotel_name").isNotNull())
    ranked = row_number_scan(named, ["hotel_name"], [F.col("seq")], "_k")
    first = first_hotels(hotels).select(F.col("name").alias("hotel_name"), F.col("rooms_available").alias("_avail"))
    judged = ranked.join(first, "hotel_name", "left").withColumn(
        "applied", F.coalesce(F.col("_k") <= F.col("_avail"), F.lit(False))
    )
    unnamed = req.filter(F.col("hotel_name").isNull()).withColumn("applied", F.lit(False))
    outcomes = judged.select("seq", "customer_name", "hotel_name", "num_bedrooms", "applied").unionByName(
        unnamed.select("seq", "customer_name", "hotel_name", "num_bedrooms", "applied")
    )
    accepted = outcomes.filter("applied")
    taken = accepted.groupBy("hotel_name").agg(F.count(F.lit(1)).alias("_taken"))
    new_hotels = _lower_first_hotel(hotels, taken)
    new_res = _append_rows(
        reservations.select(*RESERVATION_COLUMNS), accepted.select(*RESERVATION_COLUMNS[1:], "seq"), [F.col("seq")]
    )
    return BookingResult(outcomes.select("seq", "customer_name", "hotel_name", "applied"), new_hotels, new_res)


def _lower_first_hotel(hotels: DataFrame, taken: DataFrame) -> DataFrame:
    """Lower the first hotel of each name by ``_taken`` rooms."""
    first = first_hotels(hotels).select(F.col("name").alias("hotel_name"), F.col("row_id").alias("_first"))
    delta = first.join(taken, "hotel_name").select(F.col("_first").alias("row_id"), "_taken")
    h = hotels.join(delta, "row_id", "left")
    return h.select(
        "row_id", "name", "location", "capacity",
        (F.col("rooms_available") - F.coalesce(F.col("_taken"), F.lit(0))).cast("int").alias("rooms_available"),
    )


def _free_rooms(hotels: DataFrame, freed: DataFrame) -> DataFrame:
    """Raise the first hotel of each name by ``_freed`` rooms, not past capacity or below the old value."""
    first = first_hotels(hotels).select(F.col("name").alias("hotel_name"), F.col("row_id").alias("_first"))
    delta = first.join(freed, "hotel_name").select(F.col("_first").alias("row_id"), "_freed")
    h = hotels.join(delta, "row_id", "left")
    raised = F.greatest(
        F.col("rooms_available"), F.least(F.col("capacity"), F.col("rooms_available") + F.col("_freed"))
    )
    return h.select(
        "row_id", "name", "location", "capacity",
        F.when(F.col("_freed").isNull(), F.col("rooms_available")).otherwise(raised).cast("int").alias("rooms_available"),
    )


def booking_cancel(hotels: DataFrame, reservations: DataFrame, log: DataFrame) -> BookingResult:
    """Each ``cancel`` removes the first remaining reservation of its customer at its hotel.

    The k-th request for a (customer, hotel) pair removes the pair's k-th reservation by
    row_id. It counts as applied when the hotel exists; at an unknown hotel the reservation
    is still removed.
    """
    req = log_entries(log, "cancel").select("seq", "customer_name", "hotel_name")
    pair = ["customer_name", "hotel_name"]
    named = req.filter(F.col("customer_name").isNotNull() & F.col("hotel_name").isNotNull())
    ranked_req = row_number_scan(named, pair, [F.col("seq")], "_k")
    ranked_res = row_number_scan(
        reservations.filter(F.col("customer_name").isNotNull() & F.col("hotel_name").isNotNull()).select(*pair, "row_id"),
        pair,
        [F.col("row_id")],
        "_k",
    )
    matched = ranked_req.join(ranked_res, [*pair, "_k"], "left").select(
        "seq", *pair, F.col("row_id").alias("removed_row_id")
    )
    names = first_hotels(hotels).select(F.col("name").alias("hotel_name"), F.lit(True).alias("_known"))
    judged = matched.join(names, "hotel_name", "left").withColumn(
        "applied", F.col("removed_row_id").isNotNull() & F.col("_known").isNotNull()
    )
    unnamed = req.filter(F.col("customer_name").isNull() | F.col("hotel_name").isNull()).select(
        "seq", *pair, F.lit(None).cast("long").alias("removed_row_id"), F.lit(False).alias("applied")
    )
    outcomes = judged.select("seq", *pair, "removed_row_id", "applied").unionByName(unnamed)
    removed = outcomes.filter(F.col("removed_row_id").isNotNull()).select(F.col("removed_row_id").alias("row_id"))
    new_res = reservations.select(*RESERVATION_COLUMNS).join(removed, "row_id", "left_anti")
    freed = outcomes.filter("applied").groupBy("hotel_name").agg(F.count(F.lit(1)).alias("_freed"))
    return BookingResult(outcomes, _free_rooms(hotels.select(*HOTEL_COLUMNS), freed), new_res)


# --------------------------------------------------------------------------- ledger

_SETTLE_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("hotel_name", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("capacity", T.LongType()),
        T.StructField("applied", T.BooleanType()),
        T.StructField("removed", T.BooleanType()),
        T.StructField("rooms_before", T.LongType()),
    ]
)


def _settle_hotel(pdf: pd.DataFrame) -> pd.DataFrame:
    """Settle one chunk of one existing hotel's log, in seq order, from its carried state.

    Rows of kind ``H`` hold the hotel (``n`` = rooms available), ``Q`` the count of open
    reservations per customer, ``E`` the entries. Returns ``E`` rows with outcomes and the rooms
    available before (``rooms_before``) and after (``n``), and the new ``H`` and ``Q`` state.
    """
    hotel = pdf.loc[pdf["kind"] == "H"].iloc[0]
    name = hotel["hotel_name"]
    # A hotel created with no capacity has no availability: it admits nobody, and a
    # cancellation there frees no counted room. Without a capacity there is no ceiling.
    avail = None if pd.isna(hotel["n"]) else int(hotel["n"])
    cap = None if pd.isna(hotel["capacity"]) else int(hotel["capacity"])
    q = pdf.loc[pdf["kind"] == "Q"]
    counts = dict(zip(q["customer_name"], q["n"].astype("int64")))
    ev = pdf.loc[pdf["kind"] == "E"].sort_values("seq")
    ops = ev["op"].to_numpy()
    custs = ev["customer_name"].to_numpy()
    applied = []
    removed = []
    rooms = [avail]
    for op, c in zip(ops, custs):
        if op == "reserve":
            ok = avail is not None and avail > 0
            if ok:
                avail -= 1
                if c is not None:
                    counts[c] = counts.get(c, 0) + 1
            applied.append(ok)
            removed.append(False)
        else:
            ok = c is not None and counts.get(c, 0) > 0
            if ok:
                counts[c] -= 1
                if avail is not None and (cap is None or avail < cap):
                    avail += 1
            applied.append(ok)
            removed.append(ok)
        rooms.append(avail)
    live = {k: v for k, v in counts.items() if v > 0}
    n_e, n_q = len(ops), len(live)
    none_e, none_q = [None] * n_e, [None] * n_q
    return pd.DataFrame(
        {
            "kind": ["E"] * n_e + ["H"] + ["Q"] * n_q,
            "hotel_name": [name] * (n_e + 1 + n_q),
            "customer_name": list(custs) + [None] + list(live.keys()),
            "seq": pd.array(list(ev["seq"]) + [None] + none_q, dtype="Int64"),
            "op": list(ops) + [None] + none_q,
            "n": pd.array(rooms[1:] + [avail] + list(live.values()), dtype="Int64"),
            "capacity": pd.array(none_e + [cap] + none_q, dtype="Int64"),
            "applied": pd.array(applied + [None] + none_q, dtype="boolean"),
            "removed": pd.array(removed + [None] + none_q, dtype="boolean"),
            "rooms_before": pd.array(rooms[:-1] + [None] + none_q, dtype="Int64"),
        }
    )


def settle_state_schema() -> T.StructType:
    """Schema of the rows that carry settling state and settled entries between steps."""
    return _SETTLE_SCHEMA


def _state_rows(kind: str, df: DataFrame, **cols: Column) -> DataFrame:
    base = {f.name: F.lit(None).cast(f.dataType) for f in _SETTLE_SCHEMA.fields}
    base["kind"] = F.lit(kind)
    base.update(cols)
    return df.select(*[base[f.name].cast(f.dataType).alias(f.name) for f in _SETTLE_SCHEMA.fields])


def initial_hotel_state(hotels: DataFrame, reservations: DataFrame) -> DataFrame:
    """Settling state of every existing hotel: ``H`` rows (rooms available, capacity) of each
    name's first hotel and ``Q`` rows (open reservations per customer) at those hotels."""
    first = first_hotels(hotels)
    known_names = first.select(F.col("name").alias("hotel_name"))
    pair = ["customer_name", "hotel_name"]
    open_counts = (
        reservations.filter(F.col("customer_name").isNotNull() & F.col("hotel_name").isNotNull())
        .join(known_names, "hotel_name", "left_semi")
        .groupBy(*pair)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    hotel_rows = _state_rows("H", first, hotel_name=F.col("name"), n=F.col("rooms_available"), capacity=F.col("capacity"))
    count_rows = _state_rows(
        "Q", open_counts, hotel_name=F.col("hotel_name"), customer_name=F.col("customer_name"), n=F.col("n")
    )
    return hotel_rows.unionByName(count_rows)


def settle_hotels(
    state: DataFrame, entries: DataFrame, max_events_per_task: int = 2_000_000
) -> tuple[DataFrame, DataFrame]:
    """Settle ``(seq, op, customer_name, hotel_name)`` entries at hotels present in ``state``.

    Returns the settled entries (``kind`` E, with ``applied`` and ``removed``) and the state
    after them. A hotel's entries are cut into chunks of at most ``max_events_per_task``,
    settled in rounds; between rounds the state is checkpointed.
    """
    busiest = entries.groupBy("hotel_name").count().agg(F.max("count")).first()[0]
    rounds = 0 if busiest is None else -(-int(busiest) // max_events_per_task)
    if rounds > 1:
        chunked = row_number_scan(entries, ["hotel_name"], [F.col("seq")], "_k")
        chunked = chunked.withColumn("_chunk", ((F.col("_k") - 1) / F.lit(max_events_per_task)).cast("int"))
    else:
        chunked = entries.withColumn("_chunk", F.lit(0))
    settled_parts = []
    for r in range(rounds):
        events = _state_rows(
            "E", chunked.filter(F.col("_chunk") == r),
            hotel_name=F.col("hotel_name"), customer_name=F.col("customer_name"), seq=F.col("seq"), op=F.col("op"),
        )
        out = state.unionByName(events).groupBy("hotel_name").applyInPandas(_settle_hotel, _SETTLE_SCHEMA)
        if rounds > 1:
            out = out.checkpoint()
        settled_parts.append(out.filter(F.col("kind") == "E"))
        state = out.filter(F.col("kind") != "E")
    if not settled_parts:
        return _state_rows("E", entries.filter(F.lit(False))), state
    settled = settled_parts[0]
    for part in settled_parts[1:]:
        settled = settled.unionByName(part)
    return settled, state


def booking_ledger(
    hotels: DataFrame,
    reservations: DataFrame,
    log: DataFrame,
    max_events_per_task: int = 2_000_000,
    materialize: bool = False,
) -> BookingResult:
    """Settle interleaved ``reserve`` and ``cancel`` entries strictly in ``seq`` order.

    Hotels are independent, so each existing hotel's entries are settled on an executor;
    entries naming no existing hotel never admit a reservation, and their cancellations
    are the first-in-first-out matches of ``booking_cancel``. Each cancellation removes the
    earliest open reservation of its pair, so the final reservation table follows from how
    many cancellations of each pair succeeded. With ``materialize``, the outcomes and the
    final hotel state are checkpointed once, for callers that read the outcomes and both
    final tables.
    """
    ev = log_entries(log, "reserve", "cancel").select("seq", "op", "customer_name", "hotel_name", "num_bedrooms")
    first = first_hotels(hotels)
    known_names = first.select(F.col("name").alias("hotel_name"))
    at_known = ev.join(known_names, "hotel_name", "left_semi")
    elsewhere = ev.join(known_names, "hotel_name", "left_anti")

    pair = ["customer_name", "hotel_name"]
    state = initial_hotel_state(hotels, reservations)
    entries = at_known.select("seq", "op", "customer_name", "hotel_name")
    settled, final_state = settle_hotels(state, entries, max_events_per_task)
    known_outcomes = settled.select("seq", "op", "applied", "removed", *pair)
    other = outcomes_at_unknown_hotels(elsewhere, reservations)
    outcomes = known_outcomes.unionByName(other)
    if materialize:
        outcomes = outcomes.checkpoint()
        final_state = final_state.checkpoint()

    new_hotels = _final_hotels(hotels.select(*HOTEL_COLUMNS), final_state)
    new_res = _final_reservations(reservations.select(*RESERVATION_COLUMNS), ev, outcomes)
    return BookingResult(outcomes.select("seq", "op", "applied"), new_hotels, new_res)


def hotel_full_spells(hotels: DataFrame, reservations: DataFrame, log: DataFrame) -> DataFrame:
    """Each unbroken time in which a hotel had no room left, and the requests it refused then.

    ``from_seq`` is the entry that took the last room (null if full from the start), ``to_seq`` the one
    that freed a room again (null if still full at the end). A spell's number is the running count
    of last rooms taken, so a hotel's history is spread over many tasks once it is settled.
    """
    entries = log_entries(log, "reserve", "cancel").select("seq", "op", "customer_name", "hotel_name")
    known = first_hotels(hotels).select(F.col("name").alias("hotel_name"), "rooms_available")
    settled, _ = settle_hotels(initial_hotel_state(hotels, reservations), entries.join(known, "hotel_name", "left_semi"))
    filled, freed = (F.col("rooms_before") > 0) & (F.col("n") <= 0), (F.col("rooms_before") <= 0) & (F.col("n") > 0)
    events = settled.select("hotel_name", "seq", filled.alias("filled"), freed.alias("freed"), ((F.col("op") == "reserve") & ~F.col("applied")).alias("refused"))
    events = events.where("filled or freed or refused")
    numbered = prefix_scan(events, ["hotel_name"], [F.col("seq")], F.col("filled").cast("int"), "_spell")
    no = F.lit(False)
    at_start = known.where("rooms_available <= 0").select("hotel_name", F.lit(None).cast("long").alias("seq"), no.alias("filled"), no.alias("freed"), no.alias("refused"), F.lit(0).cast("long").alias("_spell"))
    return numbered.union(at_start).groupBy("hotel_name", "_spell").agg(
        F.max(F.when(F.col("filled"), F.col("seq"))).alias("from_seq"), F.max(F.when(F.col("freed"), F.col("seq"))).alias("to_seq"), F.count_if("refused").alias("refused")
    ).drop("_spell")


def outcomes_at_unknown_hotels(events: DataFrame, reservations: DataFrame) -> DataFrame:
    """Entries at no existing hotel: reservations refused, cancellations remove but never apply."""
    pair = ["customer_name", "hotel_name"]
    reserve = events.filter(F.col("op") == "reserve").select(
        "seq", "op", F.lit(False).alias("applied"), F.lit(False).alias("removed"), *pair
    )
    cancels = events.filter(F.col("op") == "cancel")
    named = cancels.filter(F.col("customer_name").isNotNull() & F.col("hotel_name").isNotNull())
    ranked = row_number_scan(named.select("seq", *pair), pair, [F.col("seq")], "_k")
    open_per_pair = (
        reservations.filter(F.col("customer_name").isNotNull() & F.col("hotel_name").isNotNull())
        .groupBy(*pair)
        .agg(F.count(F.lit(1)).alias("_open"))
    )
    judged = ranked.join(open_per_pair, pair, "left").select(
        "seq", F.lit("cancel").alias("op"), F.lit(False).alias("applied"),
        F.coalesce(F.col("_k") <= F.col("_open"), F.lit(False)).alias("removed"), *pair,
    )
    unnamed = cancels.filter(F.col("customer_name").isNull() | F.col("hotel_name").isNull()).select(
        "seq", "op", F.lit(False).alias("applied"), F.lit(False).alias("removed"), *pair
    )
    return reserve.unionByName(judged).unionByName(unnamed)


def _final_hotels(hotels: DataFrame, state: DataFrame) -> DataFrame:
    avail = state.filter(F.col("kind") == "H").select("hotel_name", F.col("n").alias("_avail"))
    first = first_hotels(hotels).select(F.col("name").alias("hotel_name"), F.col("row_id").alias("_first"))
    new = first.join(avail, "hotel_name").select(F.col("_first").alias("row_id"), "_avail")
    h = hotels.join(new, "row_id", "left")
    return h.select(
        "row_id", "name", "location", "capacity",
        F.coalesce(F.col("_avail").cast("int"), F.col("rooms_available")).alias("rooms_available"),
    )


def _final_reservations(reservations: DataFrame, events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Open reservations after the ledger: each pair loses its first ``pops`` queue entries.

    A pair's queue is its existing reservations by row_id, then its admitted reservations
    by seq; admitted reservations get row_ids after the existing ones, in seq order.
    """
    pair = ["customer_name", "hotel_name"]
    pops = outcomes.filter("removed").groupBy(*pair).agg(F.count(F.lit(1)).alias("_pops"))
    admitted = (
        outcomes.filter((F.col("op") == "reserve") & F.col("applied"))
        .select("seq")
        .join(events.select("seq", *pair, "num_bedrooms"), "seq")
    )
    appended = _append_rows(reservations, admitted, [F.col("seq")])
    queue = prefix_scan(
        appended.withColumn("_n", F.lit(1)), pair, [F.col("row_id")], None, sum_col="_pos"
    ).drop("_n")
    kept = queue.join(pops, pair, "left").filter(
        F.col("_pops").isNull() | (F.col("_pos") > F.col("_pops")) | F.col("customer_name").isNull() | F.col("hotel_name").isNull()
    )
    return kept.select(*RESERVATION_COLUMNS)


# --------------------------------------------------------------------------- whole log

#: Rows of a replay: ``hotel`` and ``booked`` rows hold state, all others are entries. ``edit``
#: rows carry the entry of the reservation that they change in ``seq``.
_REPLAY_SCHEMA = (
    "op string, hotel_name string, seq long, applied boolean, row_id long, customer_name string, customer_id long, "
    "num_bedrooms int, location string, capacity int, rooms_available int"
)


class _NameState:
    """Hotels of one name in order, and its open reservations, each customer's earliest first."""

    def __init__(self) -> None:
        self.hotels: deque[dict] = deque()
        self.open: dict[tuple[int, int], dict] = {}
        self.queues: defaultdict[str, list[tuple[int, int]]] = defaultdict(list)

    def rows(self) -> list[dict]:
        return [*self.hotels, *self.open.values()]

    def book(self, place: tuple[int, int], row: dict) -> None:
        """Add an open reservation; table rows come before those made through the log."""
        self.open[place] = row | {"op": "booked"}
        if row["customer_name"] is not None:
            heappush(self.queues[row["customer_name"]], place)

    def edit(self, row: dict) -> None:
        """Change an open reservation, which keeps its place in the order under a new name."""
        booked = self.open.get((1, row["seq"]))
        if booked:
            booked.update({c: row[c] for c in ("customer_name", "customer_id", "num_bedrooms") if row[c] is not None})
            if row["customer_name"] is not None:
                heappush(self.queues[row["customer_name"]], (1, row["seq"]))

    def cancel(self, customer: str | None) -> bool:
        """Remove the customer's earliest open reservation, if there is one."""
        queue = self.queues.get(customer, [])
        while queue:
            place = heappop(queue)
            # An edit leaves the place behind in the queue of the name before it.
            if place in self.open and self.open[place]["customer_name"] == customer:
                del self.open[place]
                return True
        self.queues.pop(customer, None)
        return False

    def apply(self, row: dict) -> bool:
        """Apply one entry; whether it took effect."""
        op = row["op"]
        if op == "create_hotel":
            self.hotels.append(row | {"op": "hotel"})
            return True
        removed = op == "cancel" and self.cancel(row["customer_name"])
        if not self.hotels:
            return False
        hotel = self.hotels[0]
        if op == "delete_hotel":
            self.hotels.popleft()
        elif op == "modify_hotel":
            hotel.update({c: row[c] for c in ("location", "capacity") if row[c] is not None})
            hotel["rooms_available"] = hotel["capacity"]
        elif op == "reserve":
            if (hotel["rooms_available"] or 0) <= 0:
                return False
            hotel["rooms_available"] -= 1
            self.book((1, row["seq"]), row)
        elif not removed:
            return False
        elif hotel["rooms_available"] is not None:
            hotel["rooms_available"] += hotel["capacity"] is None or hotel["rooms_available"] < hotel["capacity"]
        return True


def _replay_rows(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply entries that arrive by hotel name and then in order; only one name's state is held.

    Each name starts with its ``hotel`` and ``booked`` rows. Returns every entry with its
    outcome, and the ``hotel`` and ``booked`` rows left at the end of each name.
    """
    name, state, schema = None, _NameState(), None
    for record in records:
        schema, out = record.schema, []
        for row in record.to_pylist():
            if row["hotel_name"] != name:
                out += state.rows()
                name, state = row["hotel_name"], _NameState()
            if row["op"] == "hotel":
                state.hotels.append(row)
            elif row["op"] == "booked":
                state.book((0, row["row_id"]), row)
            elif row["op"] == "edit":
                state.edit(row)
            else:
                out.append(row | {"applied": state.apply(row)})
        yield pa.RecordBatch.from_pylist(out, schema)
    if schema is not None:
        yield pa.RecordBatch.from_pylist(state.rows(), schema)


def replay_log(
    hotels: DataFrame, reservations: DataFrame, log: DataFrame, guests: DataFrame | None = None, edits: DataFrame | None = None
) -> BookingResult:
    """Apply all hotel and reservation entries of the log strictly in ``seq`` order.

    A hotel created late refuses earlier guests, and one deleted refuses later ones; open
    reservations outlive their hotel. ``guests`` (``seq``, ``customer_id``) names the customer of
    an entry. ``edits`` change reservations made through the log: each applies right after the
    entries up to its ``after_seq``, if the reservation made by entry ``reserve_seq`` is then open,
    so a later cancellation looks for the new name.

    Hotels of different names are independent, so each name's rows are sorted and streamed through
    one task. It holds the name's hotels and its open reservations, but neither its entries nor
    reservations that nobody asks to cancel. The result is checkpointed once. Its reservations also
    have ``seq``, the entry that made them (else null), and ``customer_id``.
    """
    spark, pair = log.sparkSession, ["customer_name", "hotel_name"]
    guests = spark.createDataFrame([], "seq long, customer_id long") if guests is None else guests.select("seq", "customer_id")
    entries = log_entries(log, "create_hotel", "modify_hotel", "delete_hotel", "reserve", "cancel")
    created = _global_rank(log_entries(log, "create_hotel").select("seq"), [F.col("seq")], "_rank")
    created = created.select("seq", (_max_row_id(hotels) + F.col("_rank")).alias("row_id"))
    changes = entries.join(created, "seq", "left").join(guests, "seq", "left")
    changes = changes.withColumns({"rooms_available": F.col("capacity"), "_step": F.lit(2), "_at": F.col("seq")})
    rows = hotels.select(*HOTEL_COLUMNS).withColumnRenamed("name", "hotel_name")
    rows = rows.withColumns({"op": F.lit("hotel"), "_step": F.lit(0), "_at": F.col("row_id")})

    # Only reservations that someone asks to cancel take part; the others stay as they are.
    held = reservations.select(*RESERVATION_COLUMNS)
    asked = log_entries(log, "cancel").select(*pair).distinct()
    booked = held.join(asked, pair, "left_semi").withColumns({"op": F.lit("booked"), "_step": F.lit(1), "_at": F.col("row_id")})
    every = rows.unionByName(booked, allowMissingColumns=True).unionByName(changes, allowMissingColumns=True)
    if edits is not None:
        made = log_entries(log, "reserve").select(F.col("seq").alias("reserve_seq"), "hotel_name")
        changed = edits.join(made, "reserve_seq").withColumnRenamed("reserve_seq", "seq")
        changed = changed.withColumns({"op": F.lit("edit"), "_step": F.lit(2), "_at": F.col("after_seq")})
        every = every.unionByName(changed, allowMissingColumns=True)
    else:
        every = every.withColumn("edit_no", F.lit(None).cast("long"))

    schema = T.StructType.fromDDL(_REPLAY_SCHEMA)
    every = every.withColumn("applied", F.lit(None))
    ordered = every.where("hotel_name is not null").repartition("hotel_name").sortWithinPartitions("hotel_name", "_step", "_at", F.col("edit_no").asc_nulls_first())

    def typed(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])

    # No entry can name a hotel without a name: such hotels stay as created, all else fails.
    unnamed = every.where("hotel_name is null and op not in ('edit', 'booked')").withColumn("applied", F.col("op") == "create_hotel")
    unnamed_hotels = unnamed.where("op = 'create_hotel'").withColumn("op", F.lit("hotel"))
    done = typed(ordered).mapInArrow(_replay_rows, schema).union(typed(unnamed)).union(typed(unnamed_hotels)).checkpoint()

    outcomes = done.where("op not in ('hotel', 'booked')").select("seq", "op", "applied")
    left = done.where("op = 'hotel'").withColumnRenamed("hotel_name", "name").select(*HOTEL_COLUMNS)
    admitted = _global_rank(outcomes.where("op = 'reserve' and applied").select("seq"), [F.col("seq")], "_rank")
    admitted = admitted.select("seq", (_max_row_id(reservations) + F.col("_rank")).alias("_new_id"))
    open_after = done.where("op = 'booked'").join(admitted, "seq", "left").withColumn("row_id", F.coalesce("row_id", "_new_id"))
    columns = [*RESERVATION_COLUMNS, "seq", "customer_id"]
    others = held.join(asked, pair, "left_anti").withColumns({"seq": F.lit(None).cast("long"), "customer_id": F.lit(None).cast("long")})
    return BookingResult(outcomes, left, open_after.select(*columns).union(others.select(*columns)))


# --------------------------------------------------------------------------- listings


def booking_listings(hotels: DataFrame, customers: DataFrame, reservations: DataFrame) -> DataFrame:
    """Hotels, customers and reservations as one listing, numbered within each kind by row_id."""
    h = hotels.select(
        F.lit("hotel").alias("kind"), "row_id", "name", F.col("location").alias("detail"),
        "capacity", "rooms_available", F.lit(None).cast("int").alias("num_bedrooms"),
    )
    c = customers.select(
        F.lit("customer").alias("kind"), "row_id", "name", F.col("email").alias("detail"),
        F.lit(None).cast("int").alias("capacity"), F.lit(None).cast("int").alias("rooms_available"),
        F.lit(None).cast("int").alias("num_bedrooms"),
    )
    r = reservations.select(
        F.lit("reservation").alias("kind"), "row_id", F.col("customer_name").alias("name"),
        F.col("hotel_name").alias("detail"), F.lit(None).cast("int").alias("capacity"),
        F.lit(None).cast("int").alias("rooms_available"), "num_bedrooms",
    )
    listed = row_number_scan(h.unionByName(c).unionByName(r), ["kind"], [F.col("row_id")], "position")
    return listed.select(
        "kind", F.col("position").cast("long").alias("position"), "row_id", "name", "detail",
        "capacity", "rooms_available", "num_bedrooms",
    )



def hotel_occupancy(hotels: DataFrame, reservations: DataFrame) -> DataFrame:
    """Per hotel name (its first hotel): capacity, rooms available, open reservations, and
    whether capacity minus availability equals the open reservations."""
    first = first_hotels(hotels)
    open_counts = (
        reservations.filter(F.col("hotel_name").isNotNull())
        .groupBy(F.col("hotel_name").alias("name"))
        .agg(F.count(F.lit(1)).alias("open_reservations"))
    )
    j = first.join(open_counts, "name", "left").withColumn(
        "open_reservations", F.coalesce(F.col("open_reservations"), F.lit(0)).cast("long")
    )
    return j.select(
        "name", "row_id", "capacity", "rooms_available", "open_reservations",
        ((F.col("capacity") - F.col("rooms_available")) == F.col("open_reservations")).alias("consistent"),
    )

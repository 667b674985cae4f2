"""Queries over ``hotels``, ``reservations`` and ``booking_log``, and their DuckDB texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import bookings as B
from tallyframe.plans.bookings import booking_batch_job as _batch_job
from tallyframe.plans.bookings import reservation_book_job as _reservation_book
from tallyframe.runtime import new_run_folder
from tallyframe.sources.tables import scan_table

HOTEL_INSERT_SQL = """
SELECT row_id, name, location, capacity, rooms_available FROM hotels
UNION ALL
SELECT (SELECT coalesce(max(row_id), 0) FROM hotels) + row_number() OVER (ORDER BY seq),
       hotel_name, location, capacity, capacity
FROM booking_log WHERE op = 'create_hotel'
"""

HOTEL_DELETE_FIRST_SQL = """
WITH req AS (
  SELECT hotel_name AS name, row_number() OVER (PARTITION BY hotel_name ORDER BY seq) AS k
  FROM booking_log WHERE op = 'delete_hotel' AND hotel_name IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY row_id) AS k FROM hotels WHERE name IS NOT NULL
)
SELECT row_id, name, location, capacity, rooms_available FROM hotels
WHERE row_id NOT IN (SELECT r.row_id FROM ranked r JOIN req q ON r.name = q.name AND r.k = q.k)
"""

HOTEL_UPDATE_SQL = """
WITH firsts AS (SELECT name, min(row_id) AS row_id FROM hotels GROUP BY name),
last_entry AS (
  SELECT l.name, b.location AS loc, b.capacity AS cap
  FROM (SELECT hotel_name AS name, max(seq) AS seq FROM booking_log
        WHERE op = 'modify_hotel' AND hotel_name IS NOT NULL GROUP BY hotel_name) l
  JOIN booking_log b ON b.seq = l.seq
),
edits AS (SELECT f.row_id, e.loc, e.cap FROM firsts f JOIN last_entry e USING (name))
SELECT h.row_id, h.name,
       CASE WHEN e.row_id IS NULL THEN h.location ELSE coalesce(e.loc, h.location) END AS location,
       CASE WHEN e.row_id IS NULL THEN h.capacity ELSE coalesce(e.cap, h.capacity) END AS capacity,
       CASE WHEN e.row_id IS NULL THEN h.rooms_available ELSE coalesce(e.cap, h.capacity) END AS rooms_available
FROM hotels h LEFT JOIN edits e USING (row_id)
"""

BOOKING_ADMIT_SQL = """
WITH firsts AS (SELECT name, arg_min(rooms_available, row_id) AS avail FROM hotels GROUP BY name),
req AS (
  SELECT seq, customer_name, hotel_name,
         row_number() OVER (PARTITION BY hotel_name ORDER BY seq) AS k
  FROM booking_log WHERE op = 'reserve'
)
SELECT r.seq, r.customer_name, r.hotel_name,
       coalesce(r.hotel_name IS NOT NULL AND r.k <= f.avail, false) AS applied
FROM req r LEFT JOIN firsts f ON f.name = r.hotel_name
"""

BOOKING_CANCEL_SQL = """
WITH req AS (
  SELECT seq, customer_name, hotel_name,
         row_number() OVER (PARTITION BY customer_name, hotel_name ORDER BY seq) AS k
  FROM booking_log WHERE op = 'cancel'
),
res AS (
  SELECT row_id, customer_name, hotel_name,
         row_number() OVER (PARTITION BY customer_name, hotel_name ORDER BY row_id) AS k
  FROM reservations
),
matched AS (
  SELECT q.seq, q.customer_name, q.hotel_name, r.row_id AS removed_row_id
  FROM req q LEFT JOIN res r
    ON q.customer_name = r.customer_name AND q.hotel_name = r.hotel_name AND q.k = r.k
)
SELECT m.seq, m.customer_name, m.hotel_name, m.removed_row_id,
       (m.removed_row_id IS NOT NULL AND m.hotel_name IN (SELECT name FROM hotels)) AS applied
FROM matched m
"""


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        scan_table(spark, root, "hotels"),
        scan_table(spark, root, "reservations"),
        scan_table(spark, root, "booking_log"),
    )


def hotel_insert(spark: SparkSession, root: str) -> DataFrame:
    """Hotels plus the hotels created in the log, each fully available."""
    hotels, _, log = _tables(spark, root)
    return B.hotel_insert(hotels, log)


def hotel_delete_first(spark: SparkSession, root: str) -> DataFrame:
    """Hotels left after the log's deletions, each removing the first remaining hotel of its name."""
    hotels, _, log = _tables(spark, root)
    return B.hotel_delete_first(hotels, log)


def hotel_update(spark: SparkSession, root: str) -> DataFrame:
    """Hotels after the log's edits, availability reset to the new capacity."""
    hotels, _, log = _tables(spark, root)
    return B.hotel_update(hotels, log)


def customer_directory(spark: SparkSession, root: str) -> DataFrame:
    """Customers left after replaying the log's creations, edits and deletions."""
    _, _, log = _tables(spark, root)
    return B.customer_directory(log)


def booking_admit(spark: SparkSession, root: str) -> DataFrame:
    """Each reservation request with whether it was accepted."""
    hotels, reservations, log = _tables(spark, root)
    return B.booking_admit(hotels, reservations, log).outcomes


def booking_cancel(spark: SparkSession, root: str) -> DataFrame:
    """Each cancellation request with the reservation it removed and whether it applied."""
    hotels, reservations, log = _tables(spark, root)
    return B.booking_cancel(hotels, reservations, log).outcomes


def booking_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Each reservation and cancellation of the log, settled in order."""
    hotels, reservations, log = _tables(spark, root)
    return B.booking_ledger(hotels, reservations, log).outcomes


def booking_listings(spark: SparkSession, root: str) -> DataFrame:
    """Hotels with availability, customers and reservations in insertion order."""
    hotels, reservations, log = _tables(spark, root)
    return B.booking_listings(hotels, B.customer_directory(log), reservations)


def booking_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """The booking job: apply the whole log and write the new tables and each entry's outcome."""
    hotels, reservations, log = _tables(spark, root)
    return _batch_job(spark, hotels, reservations, log, new_run_folder(spark, "booking_batch"))


def hotel_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy of each hotel after the reservation ledger, with availability checked."""
    hotels, reservations, log = _tables(spark, root)
    settled = B.booking_ledger(hotels, reservations, log, materialize=True)
    return B.hotel_occupancy(settled.hotels, settled.reservations)


def reservation_book_job(spark: SparkSession, root: str) -> DataFrame:
    """Every reservation open after the whole log and all edits, with its customer."""
    guests, edits = scan_table(spark, root, "booking_guests"), scan_table(spark, root, "reservation_edits")
    return _reservation_book(spark, *_tables(spark, root), guests, edits, new_run_folder(spark, "reservation_book"))


def hotel_full_spells(spark: SparkSession, root: str) -> DataFrame:
    """When each hotel was full, and how many requests it turned away each time."""
    return B.hotel_full_spells(*_tables(spark, root))

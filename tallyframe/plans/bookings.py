"""The booking job: apply a whole change log to the hotel, customer and reservation tables.

Every entry is applied in ``seq`` order to the state that the entries before it left, and gets
one outcome row. Customers do not depend on hotels, so the two are replayed apart. Each run
writes new tables into a fresh folder, since Parquet files are not changed in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import bookings as B


def booking_batch_job(spark: SparkSession, hotels: DataFrame, reservations: DataFrame, log: DataFrame, target: str) -> DataFrame:
    """Apply the log, write ``hotels``, ``customers``, ``reservations`` and ``outcomes`` under ``target``.

    Returns the outcome table as written: ``(seq, op, applied)`` for every entry.
    """
    result = B.replay_log(hotels, reservations, log)
    customers, customer_outcomes = B.customer_replay(log)
    base = target.rstrip("/")
    result.hotels.write.mode("overwrite").parquet(f"{base}/hotels")
    result.reservations.select(*B.RESERVATION_COLUMNS).write.mode("overwrite").parquet(f"{base}/reservations")
    customers.write.mode("overwrite").parquet(f"{base}/customers")
    result.outcomes.unionByName(customer_outcomes).write.mode("overwrite").parquet(f"{base}/outcomes")
    return spark.read.parquet(f"{base}/outcomes")


def reservation_book_job(
    spark: SparkSession, hotels: DataFrame, reservations: DataFrame, log: DataFrame, guests: DataFrame, edits: DataFrame, target: str
) -> DataFrame:
    """Apply the log and all edits of reservations, and write ``hotels``, ``customers`` and ``reservations``.

    Returns every open reservation with its current values: ``row_id`` if it was in ``reservations``,
    else the ``seq`` of the entry that made it, and the ``email`` of its customer if that one still exists.
    """
    result = B.replay_log(hotels, reservations, log, guests, edits)
    base = target.rstrip("/")
    result.hotels.write.mode("overwrite").parquet(f"{base}/hotels")
    result.reservations.write.mode("overwrite").parquet(f"{base}/reservations")
    B.customer_directory(log).write.mode("overwrite").parquet(f"{base}/customers")
    emails = spark.read.parquet(f"{base}/customers").select(F.col("row_id").alias("customer_id"), "email")
    book = spark.read.parquet(f"{base}/reservations").join(emails, "customer_id", "left")
    return book.select(
        F.when(F.col("seq").isNull(), F.col("row_id")).alias("row_id"), "seq", "hotel_name", "customer_name", "num_bedrooms", "customer_id", "email"
    )

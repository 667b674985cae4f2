"""Benchmark passages in documents: an exact, prefix-filtered containment join.

Each benchmark item is cut into windows of its own words. A document can only contain a window
if it contains the window's rarest shingle, so this one alone is looked up; where it is found,
the place it must have in the window and the length of the document bound where the window can
stand, and the words there are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import join_decisions, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 3
#: Windows looked up in one pass over the documents; their table is sent to every executor.
WINDOWS_AT_ONCE = 200_000


def words(text: Column | str) -> Column:
    """Words of a text: runs of a-z, 0-9 and characters beyond ASCII, A-Z read as a-z."""
    found = F.array_remove(F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS), "")
    return F.coalesce(found, F.array().cast("array<string>"))


def _shingles(found: Column, width: int) -> Column:
    """Hash of the ``width`` words from each place of a word array on."""
    last = F.size(found) - width
    hashed = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(found, i + k) for k in range(width))))
    return F.when(last >= 0, hashed).otherwise(F.array().cast("array<bigint>"))


def item_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """``item_id`` and ``window`` (its words) of every run of ``length`` words of every item.

    An item of fewer words is one window; one without words has none.
    """
    items = benchmark.select("item_id", words("text").alias("words")).where(F.size("words") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1))))
    return items.withColumn("start", starts).select("item_id", F.slice("words", F.col("start"), F.lit(length)).alias("window")).distinct()


def _rarest_shingles(texts: DataFrame, windows: DataFrame, width: int) -> DataFrame:
    """Each window with its shingle that the documents have least often, and its place."""
    placed = windows.select("window", F.posexplode(_shingles(F.col("window"), width)).alias("offset", "shingle"))
    asked = F.broadcast(placed.select("shingle").distinct())
    times = texts.select(F.explode(_shingles(F.col("words"), width)).alias("shingle")).join(asked, "shingle").groupBy("shingle").count()
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")
    return placed.join(times, "shingle", "left").groupBy("window").agg(F.min(rarity).alias("key")).select("window", "key.shingle", "key.offset")


def _occurrences(texts: DataFrame, windows: DataFrame, width: int) -> DataFrame:
    keys = F.broadcast(_rarest_shingles(texts, windows, width))
    start = F.col("at") - F.col("offset")
    inside = (start >= 0) & (start + F.size("window") <= F.size("words"))
    there = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
    shingles = texts.select("doc_id", "content", "words", F.posexplode(_shingles(F.col("words"), width)).alias("at", "shingle"))
    return shingles.join(keys, "shingle").where(inside & there).select("doc_id", "content", start.alias("start"), "window")


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.xxhash64("text").alias("content"), words("text").alias("words"))


def _hits(texts: DataFrame, of_items: DataFrame) -> DataFrame:
    """Every place where one of the items' windows stands in a text."""
    windows = of_items.select("window").distinct()
    widths = windows.groupBy(F.least(F.size("window"), F.lit(SHINGLE)).alias("width")).count().collect()
    found = []
    for width, count in widths:
        blocks = -(-count // WINDOWS_AT_ONCE)
        for block in range(blocks):
            chosen = (F.least(F.size("window"), F.lit(SHINGLE)) == width) & (F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
            found.append(_occurrences(texts, windows.where(chosen), width))
    none = texts.select("doc_id", "content", F.lit(0).alias("start"), F.col("words").alias("window")).where("false")
    return stored(reduce(DataFrame.union, found, none))


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Where documents repeat a benchmark.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. A document is hit by an item if it contains one of the item's windows
    of ``length`` words. Returns for every row ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any window found) and ``items`` (distinct item ids as sorted strings). A null text has no
    words; rows that agree in ``doc_id`` and text are answered alike.
    """
    texts, of_items = _texts(documents), stored(item_windows(benchmark, length))
    hits = _hits(texts, of_items)
    covered = F.transform(F.collect_set(F.struct("start", F.size("window").alias("size"))), lambda s: F.sequence(s.start, s.start + s.size - 1))
    words_hit = hits.groupBy("doc_id", "content").agg(F.size(F.array_distinct(F.flatten(covered))).alias("n_hit"))
    items = hits.select("doc_id", "content", "window").distinct().join(of_items, "window").groupBy("doc_id", "content")
    items = items.agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    answers = words_hit.withColumnsRenamed({"doc_id": "hit_id", "content": "hit_content"}).join(
        items, F.col("hit_id").eqNullSafe(F.col("doc_id")) & (F.col("hit_content") == F.col("content"))
    ).select("hit_id", "hit_content", "n_hit", "items")
    sizes = texts.select("doc_id", "content", F.size("words").cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("content") == F.col("hit_content"))
    return sizes.join(answers, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``documents`` without those that contain a window of a benchmark item."""
    hits = _hits(_texts(documents), stored(item_windows(benchmark, length)))
    return join_decisions(documents, stored(hits.select("doc_id", "content").distinct()), "left_anti")

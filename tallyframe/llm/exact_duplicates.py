"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own bytes say so, each chunk gets an identifier, and texts are equal
when their ordered identifier lists are. Each chunk's SHA-256 digest moves once, to verify that
no identifier stands for two contents; after that only the short lists do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyframe.llm.storage import stored
from tallyframe.llm.text import batches

WINDOW = 32
MASK_BITS = 11
SHORTEST, LONGEST = 1 << 10, 1 << 16
_GEAR = np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_GEAR ^= _GEAR >> np.uint64(29)


def chunks(text: bytes) -> list[bytes]:
    """The text in chunks that end where the bytes before hash to a given pattern.

    Chunks have ``SHORTEST`` to ``LONGEST`` bytes, the last one maybe fewer; an empty text has none.
    """
    cuts = [0]
    if len(text) > SHORTEST:
        total = np.cumsum(_GEAR[np.frombuffer(text, np.uint8)])
        rolling = (total[WINDOW:] - total[:-WINDOW]) * np.uint64(0xC2B2AE3D27D4EB4F)
        for cut in (np.flatnonzero(rolling >> np.uint64(64 - MASK_BITS) == 0) + WINDOW + 1).tolist():
            while cut - cuts[-1] > LONGEST:
                cuts.append(cuts[-1] + LONGEST)
            if cut - cuts[-1] >= SHORTEST:
                cuts.append(cut)
    while len(text) - cuts[-1] > LONGEST:
        cuts.append(cuts[-1] + LONGEST)
    if cuts[-1] < len(text):
        cuts.append(len(text))
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def _identifier(chunk: bytes, salt: int) -> bytes:
    return xxh3_128_digest(chunk, salt)


def _recipes(salt: int):
    def recipes(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches(records):
            texts = [text or b"" for text in record.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    record.column(0),
                    pa.array([b"".join(_identifier(c, salt) for c in chunks(t)) for t in texts], pa.binary()),
                    pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                ],
                names=["doc_id", "recipe", "text_sha256"],
            )

    return recipes


def _digests(salt: int):
    """Identifier and SHA-256 digest of each chunk, once per batch."""

    def digests(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches(records):
            found = {c for t in record.column(1).to_pylist() for c in chunks(t or b"")}
            yield pa.RecordBatch.from_arrays(
                [pa.array([_identifier(c, salt) for c in found], pa.binary()), pa.array([hashlib.sha256(c).digest() for c in found], pa.binary())],
                names=["id", "digest"],
            )

    return digests


def chunk_recipes(documents: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, ``row`` number, ``recipe`` and ``text_sha256``; equal recipes mean equal texts."""
    text = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    for salt in count():
        distinct = text.mapInArrow(_digests(salt), "id binary, digest binary").groupBy("id", "digest").agg(F.count("*"))
        if distinct.groupBy("id").count().where("count > 1").isEmpty():
            break
    recipes = text.mapInArrow(_recipes(salt), "doc_id long, recipe binary, text_sha256 string")
    return stored(recipes.withColumn("row", F.monotonically_increasing_id()))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Which of the documents with equal texts stays.

    ``documents`` has ``doc_id`` (long) and ``text``; other columns are ignored. A null text
    counts as empty. Returns one row per row: ``doc_id``, ``keep_id`` (the largest ``doc_id`` of
    the group), ``group_size``, ``kept``, ``text_sha256``. Exactly one row of a group is kept,
    also where rows repeat a ``doc_id``; a null ``doc_id`` counts as smallest.
    """
    recipes = chunk_recipes(documents)
    groups = recipes.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("best"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256"
    )


def without_exact_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of equal texts, all columns unchanged."""
    decided = stored(exact_duplicates(documents))
    same = decided.groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("kept"), F.count("*").alias("rows")).where("kept")
    same = stored(same.drop("kept"))

    digest = F.sha2(F.coalesce(documents["text"], F.lit("")), 256)

    def chosen(rows: DataFrame) -> DataFrame:
        return documents.join(rows, documents["doc_id"].eqNullSafe(rows["doc_id"]) & (digest == rows["text_sha256"]), "left_semi")

    once = chosen(same.where("rows = 1"))
    if same.where("rows > 1").isEmpty():
        return once
    several = chosen(same.where("rows > 1")).select(F.struct("*").alias("row"), documents["doc_id"].alias("doc_id"), digest.alias("digest"))
    return once.union(several.dropDuplicates(["doc_id", "digest"]).select("row.*"))

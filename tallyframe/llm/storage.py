"""Intermediate tables kept in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.runtime import work_path


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet below ``spark.checkpoint.dir`` and read back.

    Later steps then read the written rows instead of computing them again, also after an
    executor is lost.
    """
    path = work_path(df.sparkSession, "llm", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_decisions(documents: DataFrame, decided: DataFrame, how: str) -> DataFrame:
    """``documents`` joined to a stored table of decisions, by ``doc_id`` and the text's hash ``content``.

    Null ids match each other, and other columns of the two may have equal names.
    """
    same = documents["doc_id"].eqNullSafe(decided["doc_id"]) & (F.xxhash64(documents["text"]) == decided["content"])
    return documents.join(decided, same, how)

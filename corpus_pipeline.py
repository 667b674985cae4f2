"""From raw documents to a training mix.

Each stage takes the documents that the one before kept. ``run`` writes every stage's result
to the folder that all executors share and reads it again for the next, so a lost executor
costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm.decontamination import without_benchmark_passages
from tallyframe.llm.exact_duplicates import without_exact_duplicates
from tallyframe.llm.mixing import mixed_documents
from tallyframe.llm.near_duplicates import without_near_duplicates
from tallyframe.llm.queries import cycled_weights, learning_labels
from tallyframe.llm.storage import stored
from tallyframe.llm.toxicity import without_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with insults, disguised ones too."""
    return without_toxic(docs, learning_labels(spark, sf_dir, "toxic"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to four fifths."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source, some twice, until the sources have their weights."""
    return mixed_documents(docs, cycled_weights(docs))


STAGES = [
    ("toxicity", toxicity),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made from ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

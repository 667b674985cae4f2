"""The text operators over a folder of tables, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.decontamination import find_benchmark_passages
from tallyframe.llm.exact_duplicates import exact_duplicates
from tallyframe.llm.filter_audit import audit_filters
from tallyframe.llm.mixing import mix_sources
from tallyframe.llm.near_duplicates import near_duplicate_components
from tallyframe.llm.periodic_runs import collapse_periodic_runs
from tallyframe.llm.quality import score_quality
from tallyframe.llm.secrets import find_secrets
from tallyframe.llm.simhash import simhash_components
from tallyframe.llm.substrings import remove_repeated_passages
from tallyframe.llm.token_counts import count_tokens, read_pieces
from tallyframe.llm.toxicity import score_toxicity


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def held_out() -> Column:
    """Whether a document is kept from learning, to measure a model on it."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def learning_labels(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One column of ``labels`` as ``label``, without the held-out documents."""
    return spark.read.parquet(f"{root}/labels.parquet").where(~held_out()).select("doc_id", F.col(name).alias("label"))


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    return _judged(score_quality(_documents(spark, root), learning_labels(spark, root, "quality")), 0.3)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    return _judged(score_toxicity(_documents(spark, root), learning_labels(spark, root, "toxic")), 0.5)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by three-word shingle sets that agree to nine tenths."""
    return near_duplicate_components(_documents(spark, root), width=3, percent=90)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words left in each document once passages of 20 words seen earlier are removed."""
    left = remove_repeated_passages(_documents(spark, root), window=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def cycled_weights(documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """The given weights dealt to the sources in order of name, null last, again and again."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))) + 1)
    return documents.select("source").distinct().withColumn("weight", dealt)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from each document by a mix half as large again as the corpus."""
    documents = _documents(spark, root)
    mixed = mix_sources(documents, cycled_weights(documents), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents with equal texts, and which of them stays."""
    return exact_duplicates(_documents(spark, root))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat ten words in a row of a benchmark item, and which items."""
    found = find_benchmark_passages(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), length=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def _listed(*kinds: str) -> Column:
    """Spans of the given kinds as ``kind:start:end``, by start and then in the order of kinds."""

    def tagged(place: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("kind"), s["end"].alias("end")))

    names = F.array(*map(F.lit, kinds))
    parts = F.transform(F.array_sort(F.concat(*map(tagged, range(len(kinds)), kinds))), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return F.concat_ws(",", parts)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: known formats, and strings that look random."""
    found = find_secrets(_documents(spark, root))
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    known = F.sha2(_listed("assign", "access", "hex"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, known, _listed("assign", "access", "hex", "random").alias("spans"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document under the SentencePiece vocabulary in the folder ``TOKENIZER_DIR``."""
    return count_tokens(_documents(spark, root), read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """The longest periodic run of each document, with digests of all runs and of the text without their repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = collapse_periodic_runs(documents).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints that differ in at most two bits."""
    found = simhash_components(_documents(spark, root), width=3, distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove in every order of application, per source."""
    return audit_filters(_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))

"""Batch jobs that read inputs, compute a result and write it as a tab-separated report.

Each job writes into a folder given by the caller and returns the result rows as a
DataFrame. Reports are globally ordered with a range-partitioned sort, so the part files
hold consecutive ranges in file-name order and no single task gathers the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.operators import lines as L
from tallyframe.operators import sales as S
from tallyframe.operators import stats as ST
from tallyframe.operators import words as W
from tallyframe.sources.sinks import sink_delimited
from tallyframe.sources.tables import conform_schema, require_columns

# Declared schemas of the sales inputs.
CATALOGUE_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("rating", T.IntegerType()),
    ]
)
PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("sale_id", T.LongType()),
        T.StructField("sale_date", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)
LINES_SCHEMA = {
    "dataset": T.StringType(), "dataset_ord": T.IntegerType(), "line_no": T.LongType(), "raw": T.StringType(),
}


def _labels_in_order(lines: DataFrame) -> list[str]:
    """File labels in run order: one row per file, a short list."""
    rows = lines.groupBy("dataset").agg(F.min("dataset_ord").alias("o")).orderBy("o", "dataset").collect()
    return [r[0] for r in rows]


def statistics_report_job(lines: DataFrame, target: str) -> DataFrame:
    """Describe every number file and write the statistics matrix to ``target``.

    Bad and blank lines stay in the parsed table, flagged, and count in ``lines``.
    """
    require_columns(lines, LINES_SCHEMA, "text_lines")
    numbers = L.files_of_kind(lines, L.NUMBER_PREFIX)
    described = ST.stats_describe(L.numeric_parse(numbers))
    matrix = ST.stats_matrix(described, _labels_in_order(numbers))
    sink_delimited(matrix, target, ["pos"])
    return described


def word_count_report_job(lines: DataFrame, target: str) -> DataFrame:
    """Count every word per text file and write counts in first-seen order, total last."""
    require_columns(lines, LINES_SCHEMA, "text_lines")
    text = L.files_of_kind(lines, L.TEXT_PREFIX)
    tokens = W.line_tokens(text)
    totals = W.word_totals(text, W.word_frequencies(tokens))
    first = W.words_first_seen(tokens).select("dataset", "word", "rank")
    ords = text.groupBy("dataset").agg(F.min("dataset_ord").alias("dataset_ord"))
    report = (
        totals.join(first, ["dataset", "word"], "left")
        .join(ords, "dataset")
        .select("dataset_ord", "dataset", "rank", "word", "n", "is_total")
    )
    sink_delimited(
        report, target, [F.col("dataset_ord"), F.col("dataset"), F.col("is_total"), F.col("rank")]
    )
    return totals


def radix_report_job(lines: DataFrame, target: str) -> DataFrame:
    """Write every integer line's binary and hexadecimal forms, by file order and line number."""
    require_columns(lines, LINES_SCHEMA, "text_lines")
    encoded = L.radix_encode(L.files_of_kind(lines, L.INTEGER_PREFIX))
    sink_delimited(encoded, target, ["dataset_ord", "dataset", "line_no"])
    return encoded


def sales_report_job(purchases: DataFrame, catalogue: DataFrame, target: str) -> DataFrame:
    """Price sale lines, report unknown products and write each case's total.

    Inputs are read with their declared schemas: a missing column stops the job, and a mistyped
    field is null on its own row. The unmatched lines go to ``target/unmatched`` and the totals to
    ``target/totals``.
    """
    purchases, catalogue = conform_schema(purchases, PURCHASES_SCHEMA), conform_schema(catalogue, CATALOGUE_SCHEMA)
    unmatched = S.purchases_unmatched(purchases, catalogue)
    sink_delimited(unmatched, f"{target}/unmatched", ["dataset", "sale_id"])
    totals = S.sales_total(purchases, catalogue)
    sink_delimited(totals, f"{target}/totals", [F.col("dataset").asc_nulls_first()])
    return totals

"""Operators on line files: one row per line, ``(dataset, dataset_ord, line_no, raw)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numeric import parse_double
from tallyframe.functions.radix import radix_columns, residue
from tallyframe.functions.text import strip_unicode

# File-label prefixes of the three kinds of line file.
NUMBER_PREFIX = "readings_"
INTEGER_PREFIX = "integers_"
TEXT_PREFIX = "words_"


def files_of_kind(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of the files whose label starts with ``prefix``."""
    return lines.filter(F.col("dataset").startswith(prefix))


def numeric_parse(lines: DataFrame) -> DataFrame:
    """Each line parsed to a finite double; bad and blank lines kept, with a null value.

    Columns: dataset, dataset_ord, line_no, raw, value, is_valid.
    """
    value = parse_double(F.col("raw"))
    return lines.select(
        "dataset", "dataset_ord", "line_no", "raw",
        value.alias("value"),
        value.isNotNull().alias("is_valid"),
    )


def radix_encode(lines: DataFrame, bin_bits: int = 10, hex_bits: int = 40) -> DataFrame:
    """Binary and hexadecimal two's-complement forms of each integer line.

    Non-integers get the error mark in both columns. Columns: dataset, dataset_ord,
    line_no, raw, bin, hex.
    """
    b, h = radix_columns(F.col("raw"), bin_bits, hex_bits)
    return lines.select("dataset", "dataset_ord", "line_no", "raw", b.alias("bin"), h.alias("hex"))


def line_file_quality(lines: DataFrame) -> DataFrame:
    """Per number or integer file: lines, blank lines, valid values and other bad lines.

    Number files are judged as ``numeric_parse`` judges them and integer files as
    ``radix_encode`` does. Columns: dataset, kind, lines, blank, valid, bad.
    """
    kind = (
        F.when(F.col("dataset").startswith(NUMBER_PREFIX), F.lit("number"))
        .when(F.col("dataset").startswith(INTEGER_PREFIX), F.lit("integer"))
    )
    judged = lines.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        "dataset",
        "kind",
        (strip_unicode(F.col("raw")) == F.lit("")).alias("_blank"),
        F.when(F.col("kind") == "number", parse_double(F.col("raw")).isNotNull())
        .otherwise(residue(F.col("raw"), 1).isNotNull())
        .alias("_valid"),
    )
    agg = judged.groupBy("dataset", "kind").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_blank").alias("blank"),
        F.count_if("_valid").alias("valid"),
    )
    return agg.withColumn("bad", F.col("lines") - F.col("blank") - F.col("valid"))

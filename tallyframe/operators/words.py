"""Word counts over text files.

Tokens are the pieces between runs of Unicode whitespace, with case, punctuation and
Unicode kept as they are. Frequencies are grouped aggregates (partial counts are combined
before the shuffle, so a very common word costs nothing extra); ranks come from
``prefix_scan``, so no file's vocabulary is gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import split_tokens
from tallyframe.operators.scan import row_number_scan


def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per token: (dataset, line_no, pos, token), ``pos`` counting from 1."""
    return lines.select(
        "dataset", "line_no", F.posexplode(split_tokens(F.col("raw"))).alias("pos", "token")
    ).select("dataset", "line_no", (F.col("pos") + 1).cast("int").alias("pos"), "token")


def word_frequencies(tokens: DataFrame) -> DataFrame:
    """Occurrences of each token per file: (dataset, word, n)."""
    return tokens.groupBy("dataset", F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def word_totals(lines: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Word rows plus one total row per file (word null, ``is_total`` true).

    The total comes from the lines, so a file without tokens still gets a total of 0.
    """
    totals = lines.groupBy("dataset").agg(
        F.sum(F.size(split_tokens(F.col("raw")))).cast("long").alias("n")
    )
    words = frequencies.select("dataset", "word", "n", F.lit(False).alias("is_total"))
    return words.unionByName(
        totals.select("dataset", F.lit(None).cast("string").alias("word"), "n", F.lit(True).alias("is_total"))
    )


def word_count_merge(*frequencies: DataFrame) -> DataFrame:
    """Add frequency tables together: (word, n, files), files = text files naming the word.

    A merged table can be merged again: its ``files`` are added, while a row of a table without
    that column stands for one file.
    """
    if not frequencies:
        raise ValueError("word_count_merge needs at least one frequency table")
    counted = [f.select("word", "n", (F.col("files") if "files" in f.columns else F.lit(1)).cast("long").alias("files")) for f in frequencies]
    return reduce(DataFrame.unionByName, counted).groupBy("word").agg(F.sum("n").alias("n"), F.sum("files").alias("files"))


def words_first_seen(tokens: DataFrame) -> DataFrame:
    """Words in the order they first appear in each file, with their count.

    Columns: dataset, word, first_line, first_pos, n, rank.
    """
    firsts = tokens.groupBy("dataset", F.col("token").alias("word")).agg(
        F.min(F.struct("line_no", "pos")).alias("first"), F.count(F.lit(1)).alias("n")
    ).select("dataset", "word", F.col("first.line_no").alias("first_line"),
             F.col("first.pos").alias("first_pos"), "n")
    return row_number_scan(firsts, ["dataset"], [F.col("first_line").asc(), F.col("first_pos").asc()], "rank").withColumn("rank", F.col("rank").cast("int"))


def words_by_frequency(frequencies: DataFrame) -> DataFrame:
    """Words of each file ranked by falling count, ties by code point order of the word."""
    return row_number_scan(frequencies, ["dataset"], [F.col("n").desc(), F.col("word").asc()], "rank").withColumn("rank", F.col("rank").cast("int"))


def word_distinct_approx(lines: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct tokens per file (HyperLogLog++) and the exact token count."""
    exploded = lines.select("dataset", F.explode_outer(split_tokens(F.col("raw"))).alias("token"))
    return exploded.groupBy("dataset").agg(
        F.approx_count_distinct("token", relative_sd).alias("approx_words"),
        F.count("token").alias("tokens"),
    )

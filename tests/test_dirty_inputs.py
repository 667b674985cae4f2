"""Long numbers, blanks in reports, repeated file names and totals over many partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyframe.functions.numeric import parse_double
from tallyframe.functions.radix import radix_columns
from tallyframe.operators.scan import row_number_scan
from tallyframe.operators.words import word_count_merge
from tallyframe.sources.files import scan_lines


def test_numbers_of_any_length(spark):
    long = "1" + "0" * 100_000
    lines = [long, "_".join(long), long + "_", "1__0", "1_0", "-1_0.5_0", "0" * 100_000 + "7"]
    rows = spark.createDataFrame([(x,) for x in lines], "raw string")
    got = rows.select(parse_double(F.col("raw")), *radix_columns(F.col("raw"))).collect()
    assert [r[0] for r in got] == [None, None, None, None, 10.0, -10.5, 7.0]
    assert [r[2] for r in got] == ["0", "0", "#VALUE!", "#VALUE!", "A", "#VALUE!", "7"]


def test_numbers_in_odd_lines(spark):
    """Made-up lines: only plain finite decimals count, with whitespace around them and underscores between digits."""
    good = {"\u3000 5\r\n": 5.0, "+.5": 0.5, "5.": 5.0, "-0": -0.0, "1_0.2_5e-0_1": 1.025, "1E3\x1c": 1000.0, "1_" * 50_000 + "e1": None, "1e308": 1e308}
    bad = [None, "", " ", ".", "+", "e5", "1e", "1 2", "1\n2", "_1", "1_", "1_.5", "1._5", "1e_5", "+_1", "1d", "0x1p3", "nan", "inf", "-1e999", "1e999", "٣", "1,5", "\u200b5", "1" + " " * 50_000 + "x"]
    lines = good | dict.fromkeys(bad)
    got = spark.createDataFrame([(x,) for x in lines], "raw string").select(parse_double(F.col("raw"))).collect()
    assert [repr(r[0]) for r in got] == [repr(x) for x in lines.values()]


def test_files_with_equal_names_and_a_missing_one(spark, tmp_path):
    paths = []
    for folder in ("a b", "b+c"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "x.txt").write_text(f"one\n{folder}\n")
        paths.append(str(tmp_path / folder / "x.txt"))
    lines = scan_lines(spark, [paths[0], str(tmp_path / "none.txt"), paths[1]], skip_missing=True)
    assert sorted(tuple(r) for r in lines.collect()) == [("x", 1, 1, "one"), ("x", 1, 2, "a b"), ("x", 3, 1, "one"), ("x", 3, 2, "b+c")]


def test_merging_merged_counts(spark):
    tables = [spark.createDataFrame([(f, "w", n)], "dataset string, word string, n long") for f, n in (("a", 1), ("b", 2), ("c", 4))]
    assert word_count_merge(word_count_merge(*tables[:2]), tables[2]).first() == ("w", 7, 3)


def test_row_numbers_beside_another_shuffle(spark):
    changed = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        rows = spark.range(200_000).select(F.lit(1).alias("g"), F.col("id"), F.repeat(F.lit("x"), 20).alias("pad"))
        numbered = row_number_scan(rows, ["g"], [F.col("id")], "n").select("id", "n")
        other = spark.range(300).groupBy((F.col("id") % 7).alias("id")).agg(F.lit(0).cast("long").alias("n"))
        wrong = numbered.union(other).where("n > 0 and n != id + 1").count()
        assert wrong == 0
        assert dict(numbered.dtypes)["n"] == "bigint"
    finally:
        for key in changed:
            spark.conf.unset(key)

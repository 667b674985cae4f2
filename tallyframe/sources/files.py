"""Readers of plain files: text files as numbered lines, JSON arrays or JSON Lines as typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.operators.scan import row_number_scan


def dataset_label(path_col) -> F.Column:
    """A file's label: its base name up to the first dot."""
    base = F.element_at(F.split(path_col, "/"), -1)
    return F.split(base, r"\.").getItem(0)


def _qualified(spark: SparkSession, path: str) -> tuple[str, bool]:
    """The path as Spark reports it for rows read from it, and whether there is anything."""
    jvm, session = spark.sparkContext._jvm, spark._jsparkSession
    file = jvm.org.apache.hadoop.fs.Path(path)
    system = file.getFileSystem(session.sessionState().newHadoopConf())
    return system.makeQualified(file).toUri().getPath(), system.exists(file)


def scan_lines(spark: SparkSession, paths: list[str], skip_missing: bool = False) -> DataFrame:
    """Read text files as ``(dataset, dataset_ord, line_no, raw)``, one row per line.

    ``dataset`` is the file's base name up to its first dot and ``dataset_ord`` its position
    in ``paths``, which tells files of equal base names apart. Blank lines are kept. Line
    numbers follow file order although a large file is read in many splits: rows are ordered
    by (file, split start, position within the split's task), and numbered with a scan that
    spreads a large file over many tasks. A missing path is an error, unless ``skip_missing``.
    """
    given = [(*_qualified(spark, p), p, i) for i, p in enumerate(paths, 1)]
    if skip_missing:
        given = [g for g in given if g[1]]
    if not given:
        return spark.createDataFrame([], "dataset string, dataset_ord int, line_no long, raw string")
    decoded = F.expr("regexp_replace(url_decode(replace(_metadata.file_path, '+', '%2B')), '^[a-zA-Z0-9]+:(//[^/]*)?', '')")
    raw = spark.read.text([g[2] for g in given]).select(
        F.col("value").alias("raw"),
        decoded.alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    order = spark.createDataFrame([(g[0], g[3]) for g in given], "_path string, dataset_ord int")
    with_ord = raw.join(F.broadcast(order), "_path", "left").withColumn("dataset", dataset_label(F.col("_path")))
    numbered = row_number_scan(with_ord, ["_path"], [F.col("_block"), F.col("_pos")], "line_no")
    return numbered.select("dataset", "dataset_ord", "line_no", "raw")


def _as_strings(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def scan_json(
    spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True, missing_ok: bool = False
) -> DataFrame:
    """Read a JSON array (or JSON Lines with ``multiline=False``) into ``schema``.

    Fields are read as text and then cast with ``try_cast``, so one mistyped field becomes
    null on its own row instead of marking the whole array corrupt. Malformed JSON stops
    the read. A missing file is an error unless ``missing_ok``, which gives an empty table.
    """
    reader = spark.read.schema(_as_strings(schema)).option("mode", "FAILFAST").option("multiLine", multiline)
    try:
        df = reader.json(path)
    except Exception as exc:
        if missing_ok and ("PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])

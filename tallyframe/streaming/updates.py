"""Idempotent micro-batch outputs and the views that read them.

Two kinds of output:

* **keyed updates**: a stateful aggregation in update mode emits the new value of each key
  it changed; each batch's rows go to ``batch_id=N`` and the current table is the row of
  each key from its latest batch (``latest_rows``);
* **replaced partitions**: a batch recomputes whole partitions (months) and overwrites
  just those partitions with dynamic partition overwrite.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.sources.sinks import read_table_or_empty

BATCH_COL = "batch_id"


def stream_path(path: str) -> str:
    """A path the streaming file source accepts for a table stored as one file or as a folder.

    The file source lists a folder; a single file is named through a one-file glob.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet") and "[" not in path:
        return f"{path[:-1]}[{path[-1]}]"
    return path


_SNAPSHOTS = "_snapshots"
_UPTO = "upto"


def write_batch_updates(
    target: str,
    schema: T.StructType | None = None,
    keys: list[str] | None = None,
    compact_every: int | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's rows to ``target/batch_id=N``.

    With ``compact_every`` (and the rows' ``schema`` and ``keys``), every that many batches the
    current table is also written as a snapshot covering all batches so far, so reads start
    from the snapshot instead of every earlier batch. A replayed batch rewrites the same
    batch folder and the same snapshot.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{BATCH_COL}={batch_id}")
        if compact_every and schema is not None and keys and (batch_id + 1) % compact_every == 0:
            compact_updates(batch.sparkSession, target, schema, keys, batch_id)

    return write


def _latest_snapshot(spark: SparkSession, target: str, below: int | None = None) -> int | None:
    """Batch id covered by the newest snapshot (only those below ``below`` when given)."""
    marks = read_table_or_empty(
        spark, f"{target.rstrip('/')}/{_SNAPSHOTS}", T.StructType([T.StructField(_UPTO, T.LongType(), True)])
    )
    if below is not None:
        marks = marks.filter(F.col(_UPTO) < below)
    return marks.agg(F.max(_UPTO)).first()[0]


def compact_updates(spark: SparkSession, target: str, schema: T.StructType, keys: list[str], upto: int) -> None:
    """Write the table as of batch ``upto`` (inclusive) as a snapshot that later reads start from."""
    rows = latest_rows(spark, target, schema, keys, upto=upto)
    rows.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{_SNAPSHOTS}/{_UPTO}={upto}")


def latest_rows(
    spark: SparkSession, target: str, schema: T.StructType, keys: list[str], upto: int | None = None
) -> DataFrame:
    """The current table behind keyed updates: each key's row from its latest batch.

    Reads the newest snapshot (if any) and only the batches written after it; ``upto``
    limits the batches read (used when writing a snapshot).
    """
    base = target.rstrip("/")
    full = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType(), True)])
    # A snapshot being written for ``upto`` must not read itself, so it starts from an older one.
    snap_at = _latest_snapshot(spark, base, below=upto)
    updates = read_table_or_empty(spark, base, full)
    if upto is not None:
        updates = updates.filter(F.col(BATCH_COL) <= upto)
    if snap_at is not None:
        snapshot = spark.read.schema(schema).parquet(f"{base}/{_SNAPSHOTS}/{_UPTO}={snap_at}")
        updates = updates.filter(F.col(BATCH_COL) > snap_at).unionByName(
            snapshot.withColumn(BATCH_COL, F.lit(snap_at).cast("long"))
        )
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def replace_partitions(df: DataFrame, target: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(target)
    )

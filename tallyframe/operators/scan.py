"""Running totals within groups, without sending any group to a single task.

A window ``partitionBy(group).orderBy(order)`` puts each group in one task, so one hot
group (a file with a third of all lines, a hotel named by a twelfth of the log) would bound
the whole job by one executor. ``prefix_scan`` range-partitions by (group, order) instead,
so a large group is spread over many partitions, and then:

1. each partition, sorted, computes running totals of its own rows (Arrow batches in
   ``mapInArrow``; the partition is already in place, so this adds no shuffle);
2. each partition also reports the first and last group it holds, with their partial totals:
   at most two rows per partition, since only those groups can continue in other partitions;
3. a window over those few rows gives each group's offset in each later partition, and a
   broadcast join adds it. The broadcast side has at most two rows per partition.

The scanned rows are written once below ``spark.checkpoint.dir`` and both branches read them, so
every row sees the same partition boundaries. A scan therefore runs when it is called.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.runtime import work_path

_V, _PID, _LS, _LMIN, _KIND = "_scan_v", "_scan_pid", "_scan_ls", "_scan_lmin", "_scan_kind"


def _starts_group(keys: list[pa.Array], before: list[pa.Array] | None) -> np.ndarray:
    """Whether each row's group key differs, null-safe, from that of the row before it.

    ``before`` holds the last key of the previous batch, if there is one.
    """
    starts = np.zeros(len(keys[0]), bool)
    starts[0] = before is None
    for i, column in enumerate(keys):
        whole = pa.concat_arrays([before[i] if before else column[:1], column])
        here, last = whole[1:], whole[:-1]
        equal = pc.or_(pc.fill_null(pc.equal(here, last), False), pc.and_(pc.is_null(here), pc.is_null(last)))
        starts |= ~equal.to_numpy(zero_copy_only=False)
    return starts


def _local_scan(by: list[str], columns: list[str], k: int):
    """Per-partition running sums of ``k`` value columns, plus one summary row per edge group.

    Only group keys and values are read; all other columns pass as they are.
    """

    def run(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pid = TaskContext.get().partitionId()
        before: list[pa.Array] | None = None
        first: tuple[list[pa.Array], np.ndarray, int] | None = None
        total, low, only_group = np.zeros(k, np.int64), 0, True
        schema = None

        def rows(arrays: list[pa.Array], sums: np.ndarray, lows: np.ndarray, kind: str) -> pa.RecordBatch:
            n = len(lows)
            added = [pa.array(np.full(n, pid, np.int32)), *map(pa.array, sums.T), pa.array(lows), pa.array([kind] * n)]
            return pa.RecordBatch.from_arrays([*arrays, *added], names=[*columns, _PID, *(f"{_LS}{j}" for j in range(k)), _LMIN, _KIND])

        for record in records:
            if not record.num_rows:
                continue
            schema = record.schema
            keys = [record.column(name) for name in by]
            starts = _starts_group(keys, before)
            group = np.cumsum(starts)
            values = np.stack([record.column(f"{_V}{j}").to_numpy(zero_copy_only=False).astype(np.int64) for j in range(k)], axis=1)
            sums = np.cumsum(values, axis=0)
            begin = np.concatenate([[0], np.flatnonzero(starts)])
            sums -= (sums - values)[begin[group]]
            sums[group == 0] += total
            lows = pd.Series(sums[:, 0]).groupby(group).cummin().to_numpy(np.int64, copy=True)
            lows[group == 0] = np.minimum(lows[group == 0], low)
            if only_group:
                mine = np.flatnonzero(group == (0 if first else 1))
                if len(mine):
                    first = ([key[:1] for key in keys] if first is None else first[0], sums[mine[-1]].copy(), int(lows[mine[-1]]))
                only_group = len(mine) == len(group)
            before, total, low = [key[-1:] for key in keys], sums[-1].copy(), int(lows[-1])
            yield rows([record.column(name) for name in columns], sums, lows, "D")
        if first is None:
            return
        for key, sums, lowest in [first] if only_group else [first, (before, total, low)]:
            known = dict(zip(by, key))
            edge = [known[name] if name in known else pa.nulls(1, schema.field(name).type) for name in columns]
            yield rows(edge, sums[None, :], np.array([lowest]), "S")

    return run


def _null_safe_keys(left: DataFrame, right: DataFrame, names: Sequence[str]) -> Column:
    cond = None
    for n in names:
        c = left[n].eqNullSafe(right[n])
        cond = c if cond is None else cond & c
    return cond


def prefix_scans(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    sums: dict[str, Column],
    min_col: str | None = None,
) -> DataFrame:
    """Add running totals of several integer columns within ``by`` groups in ``order``.

    ``sums`` maps each output name to its value column; totals include the row itself.
    With ``min_col``, also add the smallest running total of the *first* value seen so far
    in the group, which turns a +1/-1 stream into a counter clamped at zero. All totals
    come from one range-partitioned pass. Payload columns must be flat.
    """
    by = list(by)
    names = list(sums)
    k = len(names)
    columns = df.columns
    staged = df.select(*columns, *[sums[n].cast("long").alias(f"{_V}{j}") for j, n in enumerate(names)])
    keys = [F.col(b).asc_nulls_first() for b in by] + list(order)
    ranged = staged.repartitionByRange(*keys).sortWithinPartitions(*keys)
    fields = [T.StructField(f.name, f.dataType, True) for f in df.schema.fields]
    schema = T.StructType(
        fields
        + [T.StructField(_PID, T.IntegerType(), True)]
        + [T.StructField(f"{_LS}{j}", T.LongType(), True) for j in range(k)]
        + [T.StructField(_LMIN, T.LongType(), True), T.StructField(_KIND, T.StringType(), True)]
    )
    # Rows and offsets are matched by partition. Range bounds are sampled anew whenever the
    # shuffle runs, so both must come from one run of it: the scanned rows are written once.
    path = work_path(df.sparkSession, "scan", uuid.uuid4().hex)
    ranged.mapInArrow(_local_scan(by, columns, k), schema).write.parquet(path)
    local = df.sparkSession.read.schema(schema).parquet(path)

    summary = local.filter(F.col(_KIND) == "S").select(*by, _PID, *[f"{_LS}{j}" for j in range(k)], _LMIN)
    w = Window.partitionBy(*by).orderBy(_PID)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary
    for j in range(k):
        offsets = offsets.withColumn(f"_off{j}", F.coalesce(F.sum(f"{_LS}{j}").over(earlier), F.lit(0)))
    offsets = (
        offsets.withColumn("_low", F.col("_off0") + F.col(_LMIN))
        .withColumn("_emin", F.min("_low").over(earlier))
        .filter(F.col("_emin").isNotNull())
        .select(*by, _PID, *[f"_off{j}" for j in range(k)], "_emin")
    )
    data = local.filter(F.col(_KIND) == "D")
    o = F.broadcast(offsets.alias("o"))
    d = data.alias("d")
    cond = _null_safe_keys(d, o, by) & (F.col(f"d.{_PID}") == F.col(f"o.{_PID}"))
    joined = d.join(o, cond, "left")
    out_cols = [F.col(f"d.{c}").alias(c) for c in columns]
    for j, name in enumerate(names):
        out_cols.append((F.col(f"d.{_LS}{j}") + F.coalesce(F.col(f"o._off{j}"), F.lit(0))).alias(name))
    if min_col is not None:
        local_min = F.col(f"d.{_LMIN}") + F.coalesce(F.col("o._off0"), F.lit(0))
        out_cols.append(
            F.when(F.col("o._emin").isNull(), local_min).otherwise(F.least(F.col("o._emin"), local_min)).alias(min_col)
        )
    return joined.select(*out_cols)


def prefix_scan(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    value: Column | None = None,
    sum_col: str = "running_sum",
    min_col: str | None = None,
) -> DataFrame:
    """Add the running total of ``value`` (default 1) within each ``by`` group in ``order``.

    The total includes the row itself, so with the default value it is a row number when
    ``order`` is unique within the group. With ``min_col``, also add the smallest running
    total seen so far in the group. ``value`` must be an integer.
    """
    return prefix_scans(df, by, order, {sum_col: value if value is not None else F.lit(1)}, min_col)


def row_number_scan(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Row number within ``by`` groups in ``order`` (which should be unique per group)."""
    return prefix_scan(df, by, order, None, sum_col=name)

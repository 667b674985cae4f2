"""Named Parquet tables under a root folder, with schema checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A table lacks a required column or holds it with another type."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``; Spark prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(root, name))


def require_columns(df: DataFrame, required: dict[str, T.DataType], table: str = "input") -> DataFrame:
    """Fail unless ``df`` has every required column with exactly the required type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in required.items():
        if name not in have:
            problems.append(f"missing column {name}")
        elif have[name] != dtype:
            problems.append(f"column {name} is {have[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select, order and cast columns to ``schema``; a missing column is an error.

    A field that cannot be cast becomes null on its own row.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatch("missing columns: " + ", ".join(missing))
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])

"""Reading the input tables.

All inputs are Parquet tables named after their content (``captures``,
``sources``, ...) inside one folder.  Reads stay lazy so that Catalyst pushes
filters and column selection into the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeflow.schema import CAPTURES


class SchemaMismatch(ValueError):
    """Raised when stored files do not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than the cluster has cores.

    Page parsing and the cleaning rules cost far more CPU per byte than the
    scan, so a table stored as one small file (one Parquet row group is one
    split) would otherwise be parsed by a single task.  Such an input is
    redistributed round-robin over ``min_partitions`` (default: the
    cluster's parallelism); a large input, already split into many
    partitions by the scan, is returned unchanged and costs no shuffle.
    It is meant for scans (with filters and projections): asking a plan that
    holds a shuffle for its partition count would run that shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    # Parquet stores UTC-adjusted timestamps; both timestamp flavours come back
    # as TimestampType, so a plain comparison is exact.
    return a.simpleString() == b.simpleString()


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail unless ``found`` has exactly the declared column names and types."""
    got = [(f.name, f.dataType) for f in found.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if len(got) != len(want) or any(g[0] != w[0] or not _same_type(g[1], w[1]) for g, w in zip(got, want)):
        raise SchemaMismatch(
            f"{what}: columns {[(n, t.simpleString()) for n, t in got]} "
            f"differ from the declared {[(n, t.simpleString()) for n, t in want]}"
        )


def load_captures(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read captured responses with the declared ``CAPTURES`` schema.

    Parquet files are checked first: their merged footer schema must equal the
    declared one, so a file with a missing, extra or retyped column fails the
    load instead of being silently cast or filled with nulls.  A column that only
    some files lack shows as null there, and no capture has nulls; the files'
    statistics rule them out without reading the rows.  JSON Lines are
    parsed in FAILFAST mode against the same schema.  Values pass through
    unchanged; repeated request keys and late ``fetched_at`` values are kept.
    """
    if fmt == "parquet":
        stored = spark.read.option("mergeSchema", "true").parquet(path).schema
        check_schema(stored, CAPTURES, path)
        captures = spark.read.schema(CAPTURES).parquet(path)
        lacking = reduce(Column.__or__, [F.col(name).isNull() for name in CAPTURES.fieldNames()])
        if not captures.where(lacking).select("response_id").isEmpty():
            raise SchemaMismatch(f"{path}: a file lacks a declared column, or a row its value")
        return captures
    if fmt == "json":
        return spark.read.schema(CAPTURES).option("mode", "FAILFAST").json(path)
    raise ValueError(f"unsupported capture format {fmt!r}")

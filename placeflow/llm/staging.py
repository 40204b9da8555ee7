"""Tables written once to the shared folder, and positions in a global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeflow.session import new_run_dir

_BINS = 1024


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and return it read back.

    The written table cuts the lineage: a lost executor costs the tasks it ran,
    not the steps before, and every later reader sees the same rows.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's columns; rows that repeat share it, as they share every result."""
    return F.xxhash64(*columns)


def with_positions(df: DataFrame, order: list[Column], name: str, column: str = "position") -> DataFrame:
    """Add each row's 0-based place in the global ``order`` and stage the result.

    Rows are dealt by range and sorted within partitions, so no task sees more
    than its range.  The place is the row's index in its partition plus the
    rows of the partitions before, which are counted from the written table.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = f"{column}_in_part"
    ranged = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    written = stage(ranged.withColumn(index, F.monotonically_increasing_id()), name)
    part = F.shiftright(index, 33)
    within = F.col(index).bitwiseAND(F.lit((1 << 33) - 1))
    sizes = written.groupBy(part.alias("part_no")).agg(F.count("*").alias("part_rows"))
    before = F.sum("part_rows").over(Window.orderBy("part_no").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part_no", F.coalesce(before, F.lit(0)).alias("part_start"))
    # One row per partition: the number of shuffle partitions bounds this broadcast.
    return (
        written.withColumn("part_no", part)
        .join(F.broadcast(starts), "part_no")
        .withColumn(column, F.col("part_start") + within)
        .drop("part_no", "part_start", index)
    )


def nth_largest(df: DataFrame, column: str, n: int) -> float | None:
    """The ``n``-th largest value of a finite double column; None when there are fewer.

    Counts rows in equal bins and looks again within the bin that holds the
    value, until its rows are few; no task or process sees all values.
    """
    low, high, rows = df.agg(F.min(column), F.max(column), F.count(column)).first()
    if n < 1 or rows < n:
        return None
    inside = df.select(column)
    while low < high:
        width = (high - low) / _BINS
        if rows <= _BINS or low + width <= low:
            return inside.orderBy(F.desc(column)).limit(n).agg(F.min(column)).first()[0] if n <= _BINS else low
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(_BINS - 1))
        bins = inside.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for found in sorted(bins.collect(), key=lambda b: -b["bin"]):
            if n <= found["n"]:
                low, high, rows = found["low"], found["high"], found["n"]
                break
            n -= found["n"]
        inside = inside.where(F.col(column).between(low, high))
    return low

"""Deduplication of place records.

"First" is the lowest (response_id, ord), the capture order, so the result
does not depend on arrival order or partitioning.  Rows tied on the position
fall back to the earliest ``seen_at`` when the table has one, so a task that
is recomputed after a lost executor picks the same row again.  ``row_number() = 1`` over a
window lets Spark keep only each key's top row per partition before the
shuffle (a window group limit), so repeats are dropped map-side.  The key
includes ``ref`` or ``name``, so a source holding a large share of all rows
still spreads over many keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeflow.functions import columns as C


# Reference SQL (DuckDB, place_records registered as a view) for both dedups.
DEDUP_BY_REF_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source, ref ORDER BY response_id, ord, seen_at) AS rn
  FROM place_records)
WHERE rn = 1
"""

DEDUP_BY_NAME_SQL = r"""
SELECT * EXCLUDE (rn, tname) FROM (
  SELECT *, row_number() OVER (PARTITION BY source, tname ORDER BY response_id, ord, seen_at) AS rn
  FROM (SELECT *, regexp_replace(name, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS tname
        FROM place_records)
  WHERE tname IS NOT NULL AND tname <> '')
WHERE rn = 1
"""


def first_per_key(df: DataFrame, keys: list[str | F.Column]) -> DataFrame:
    """The first row of each key by (response_id, ord), all columns unchanged."""
    order = [F.col("response_id").asc(), F.col("ord").asc()]
    if "seen_at" in df.columns:
        order.append(F.col("seen_at").asc())
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).where("_first = 1").drop("_first")


def dedup_by_ref(places: DataFrame) -> DataFrame:
    """Keep the first record per (source, ref); the same ref in another source survives."""
    return first_per_key(places, ["source", "ref"])


def dedup_by_name(places: DataFrame) -> DataFrame:
    """Drop nameless records, then keep the first per (source, trimmed name)."""
    named = places.withColumn("_name", C.utrim("name")).where(F.length("_name") > 0)
    return first_per_key(named, ["source", "_name"]).drop("_name")

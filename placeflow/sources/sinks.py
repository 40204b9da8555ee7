"""Writing places: CSV export and a by-ref merge into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeflow.operators.dedup import dedup_by_ref, first_per_key
from placeflow.schema import EXPORT_COLUMNS
from placeflow.session import new_run_dir

# CSV options that keep text byte-for-byte: no trimming, quotes doubled,
# fields with separators, quotes or newlines quoted, null as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "lineSep": "\n",
}


# Read-side marker for unquoted empty fields; it cannot occur in written text
# because the writer quotes every non-null value that is empty.
NULL_MARKER = "\u0000null\u0000"


def export_frame(places: DataFrame) -> DataFrame:
    """Places in the sample file's eleven columns; phones joined by ';'."""
    return places.select(
        *[
            (F.array_join("phone", ";") if c == "phone" else F.col(c).cast("string")).alias(c)
            for c in EXPORT_COLUMNS
        ]
    )


def write_places_csv(places: DataFrame, path: str) -> None:
    export_frame(places).write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)


def read_places_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])
    # An unquoted empty field is null and a quoted one ("") an empty string:
    # the parser maps the former to the null marker and the latter to emptyValue.
    opts = {**CSV_OPTIONS, "nullValue": NULL_MARKER, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**opts).csv(path)


def export_places_csv(spark: SparkSession, places: DataFrame, path: str) -> DataFrame:
    """Write places as a CSV folder with a header, then read the folder back."""
    write_places_csv(places, path)
    return read_places_csv(spark, path)


def quarantine(spark: SparkSession, captures: DataFrame) -> DataFrame:
    """Write captures that need a look to a new table, and read it back."""
    path = new_run_dir(spark, "quarantine")
    captures.write.parquet(path)
    return spark.read.schema(captures.schema).parquet(path)


# -- merge -------------------------------------------------------------------------------
KEY = ["source", "ref"]


def merge_by_ref(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert: new keys are inserted; a stored row is replaced only by an earlier one.

    Only stored rows whose key occurs in the batch take part in the window; the
    rest pass through unchanged, so the work is proportional to the batch plus
    a semi-join of the stored table.
    """
    keys = batch.select(*KEY).distinct()
    untouched = stored.join(keys, KEY, "left_anti")
    touched = stored.join(keys, KEY, "left_semi")
    merged = first_per_key(touched.unionByName(batch), KEY)
    return untouched.unionByName(merged)


def by_source(df: DataFrame) -> DataFrame:
    """Group rows by source for a table partitioned by source.

    Without it every task writes one file per source it holds (tasks times
    sources small files).  The ``rebalance`` hint shuffles by source and lets
    adaptive execution split a source holding a large share of the rows into
    several advisory-sized files and merge small sources' tasks, so files
    stay few and evenly sized whatever the skew.
    """
    return df.hint("rebalance", "source")


def write_version(df: DataFrame, path: str) -> None:
    by_source(df).write.mode("errorifexists").partitionBy("source").parquet(path)


def read_version(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written version with its schema (the partition column keeps its type)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def merge_demo(spark: SparkSession, places: DataFrame, cutoff: str = "2026-04-01T00:00:00Z") -> DataFrame:
    """Store places seen before ``cutoff``, merge the rest in twice, return the result.

    Each version is written as a new table folder, so a failed merge leaves the
    previous version intact; the second merge of the same batch must change
    nothing.
    """
    run = new_run_dir(spark, "places-merge")
    schema = places.schema
    at = F.lit(cutoff).cast("timestamp")
    early = places.where(F.col("seen_at") < at)
    batch = places.where(~(F.col("seen_at") < at) | F.col("seen_at").isNull())
    write_version(dedup_by_ref(early), f"{run}/v0")
    v0 = read_version(spark, f"{run}/v0", schema)
    write_version(merge_by_ref(v0, batch), f"{run}/v1")
    v1 = read_version(spark, f"{run}/v1", schema)
    write_version(merge_by_ref(v1, batch), f"{run}/v2")
    return read_version(spark, f"{run}/v2", schema)

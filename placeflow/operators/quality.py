"""Data-quality checks of place records against per-source bounds.

Counts are one hash aggregate with map-side partial aggregation: each task
reduces its rows to one partial count per source (and per required field)
before the shuffle, so the shuffle is as small as the number of sources and a
source holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeflow.schema import PLACE_RECORD_COLUMNS

# Reference SQL (DuckDB, tables registered as views) for the two checks.
CHECK_ITEM_COUNTS_SQL = """
SELECT b.source, b.min_items, b.max_items, coalesce(c.n, 0)::BIGINT AS items,
       coalesce(coalesce(c.n, 0) BETWEEN b.min_items AND b.max_items, false) AS passed
FROM item_bounds b
LEFT JOIN (SELECT source, count(*) AS n FROM place_records GROUP BY source) c USING (source)
"""

CHECK_REQUIRED_FIELDS_SQL = (
    "WITH req AS (SELECT DISTINCT source, unnest(required) AS field FROM item_bounds),\n"
    "n AS (SELECT source, count(*) AS items FROM place_records GROUP BY source),\n"
    "m AS (SELECT r.source, r.field, count(p.source) AS missing FROM req r JOIN place_records p\n"
    "      ON p.source = r.source AND CASE r.field\n"
    + "".join(f"        WHEN '{c}' THEN p.{c} IS NULL\n" for c in PLACE_RECORD_COLUMNS)
    + "        ELSE true END\n"
    "      GROUP BY ALL)\n"
    "SELECT r.source, r.field, coalesce(n.items, 0)::BIGINT AS items, coalesce(m.missing, 0)::BIGINT AS missing\n"
    "FROM req r LEFT JOIN n USING (source) LEFT JOIN m USING (source, field)\n"
    "WHERE r.field IS NOT NULL\n"
)


class QualityCheckFailed(AssertionError):
    """Raised by ``require_counts`` when a source's record count is out of bounds."""


def item_counts(places: DataFrame) -> DataFrame:
    return places.groupBy("source").agg(F.count(F.lit(1)).alias("items"))


def within_bounds(items: str) -> Column:
    """Whether a source's count lies within its bounds; false where a bound is null."""
    return F.coalesce(F.col(items).between(F.col("min_items"), F.col("max_items")), F.lit(False))


def check_item_counts(places: DataFrame, bounds: DataFrame) -> DataFrame:
    """One row per bounded source: its count and whether it lies within bounds."""
    counts = bounds.select("source", "min_items", "max_items").join(item_counts(places), "source", "left")
    counts = counts.withColumn("items", F.coalesce(F.col("items"), F.lit(0)).cast("long"))
    return counts.withColumn("passed", within_bounds("items"))


def require_counts(report: DataFrame) -> DataFrame:
    """Fail when any source of a ``check_item_counts`` report failed; else return it."""
    failed, first = report.where(~F.col("passed")).agg(F.count("*"), F.min("source")).first()
    if failed:
        raise QualityCheckFailed(f"record counts out of bounds for {failed} sources, {first} the first; the report lists all")
    return report


def required_columns(places: DataFrame, bounds: DataFrame) -> list[str]:
    """The place columns that any source requires; as many names at most as a place has columns."""
    known = [c for c in PLACE_RECORD_COLUMNS if c in places.columns]
    named = bounds.select(F.explode("required").alias("field")).where(F.col("field").isin(known)).distinct()
    return sorted(r["field"] for r in named.collect())


def with_missing_counts(places: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add ``items`` and ``missing`` to each bounded source.

    ``items`` is its number of places; ``missing`` lists (field, missing) for
    every distinct required field, a field that places do not have being
    missing in all of them.  One aggregate reads the required columns only.
    """
    fields = required_columns(places, bounds)
    lacking = [F.count_if(F.col(f).isNull()).alias(f"m_{f}") for f in fields]
    counts = places.groupBy("source").agg(F.count(F.lit(1)).alias("_items"), *lacking)
    items = F.coalesce(F.col("_items"), F.lit(0)).cast("long")

    def missing(field: Column) -> Column:
        known = [F.when(field == f, F.coalesce(F.col(f"m_{f}"), F.lit(0))) for f in fields]
        return F.coalesce(*known, items).cast("long")

    required = F.filter(F.array_distinct("required"), lambda f: f.isNotNull())
    listed = F.transform(required, lambda f: F.struct(f.alias("field"), missing(f).alias("missing")))
    return bounds.join(counts, "source", "left").select(*bounds.columns, items.alias("items"), listed.alias("missing"))


def check_required_fields(places: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per bounded source and required field: rows, and rows lacking the field."""
    return with_missing_counts(places, bounds).select("source", "items", F.inline("missing")).select("source", "field", "items", "missing")


def source_quality_report(places: DataFrame, bounds: DataFrame) -> DataFrame:
    """One row per bounded source: count, bound check, lacking fields, completeness."""
    lacking = F.transform(F.filter("missing", lambda m: m["missing"] > 0), lambda m: m["field"])
    report = with_missing_counts(places, bounds).select(
        "source", "items", within_bounds("items").alias("passed"), F.coalesce(F.sort_array(lacking), F.array().cast("array<string>")).alias("lacking")
    )
    return report.withColumn("complete", F.col("passed") & (F.size("lacking") == 0))

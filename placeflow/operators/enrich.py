"""Enrichment: stamping source, chain, country and category data onto places.

Each operator joins the large place table to a per-source lookup of at most
one row per source, so rows are never multiplied; the lookup is broadcast
after a bounded size check (``lookup.small``), leaving the place table where it
is.  A source that holds a third of all rows therefore causes no skewed shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.functions import columns as C
from placeflow.operators.lookup import small
from placeflow.schema import PLACE_STRING_FIELDS

SPIDER_KEY = "@spider"


def tag_source(places: DataFrame) -> DataFrame:
    """Set extras['@spider'] to the record's source, keeping the other keys."""
    base = F.map_filter(F.coalesce(F.col("extras"), F.create_map().cast("map<string,string>")), lambda k, v: k != SPIDER_KEY)
    return places.withColumn("extras", F.map_concat(base, F.create_map(F.lit(SPIDER_KEY), F.col("source"))))


def apply_source_defaults(places: DataFrame, sources: DataFrame) -> DataFrame:
    """Fill null string fields from the source's defaults map; '' and values stay."""
    defaults = sources.select("source", F.col("defaults").alias("_defaults"))
    rows = places.join(small(defaults, rows_of=sources), "source", "left")
    filled = {
        name: F.coalesce(F.col(name), F.col("_defaults")[name]) for name in PLACE_STRING_FIELDS if name in places.columns
    }
    return rows.withColumns(filled).select(*places.columns)


def chain_lookup(sources: DataFrame, countries: DataFrame) -> DataFrame:
    """Per source: chain id, chain name, brand and the alpha-3 of its first country."""
    first_country = F.lower(C.utrim(F.try_element_at(F.col("countries"), F.lit(1))))
    srcs = sources.select("source", "chain_id", "chain_name", "brand", first_country.alias("_country"))
    codes = countries.select(F.lower(C.utrim("name")).alias("_country"), F.col("alpha_3").alias("country"))
    codes = codes.groupBy("_country").agg(F.min("country").alias("country"))
    return srcs.join(small(codes, rows_of=countries), "_country", "left").drop("_country")


def attach_chain(places: DataFrame, sources: DataFrame, countries: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Stamp chain id, chain name, brand and country code from the source."""
    lookup = chain_lookup(sources, countries)
    base = places.drop("chain_id", "chain_name", "brand", "country")
    out = base.join(small(lookup, rows_of=sources), "source", "left")
    cols = keep if keep is not None else places.columns
    return out.select(*cols)


def category_lookup(sources: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per source: its known category codes sorted by code, and their labels."""
    codes = sources.select("source", F.explode_outer(F.array_distinct("category_codes")).alias("code"))
    known = codes.join(small(taxonomy.select("code", "label"), rows_of=taxonomy), "code")
    per_source = known.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("code", "label"))).alias("_cats"))
    return sources.select("source").join(per_source, "source", "left").select(
        "source",
        F.coalesce(F.transform("_cats", lambda c: c["code"]), F.array().cast("array<string>")).alias("categories"),
        F.coalesce(F.transform("_cats", lambda c: c["label"]), F.array().cast("array<string>")).alias("category_labels"),
    )


def attach_categories(places: DataFrame, sources: DataFrame, taxonomy: DataFrame, with_labels: bool = True) -> DataFrame:
    """Give each place its source's category codes (and labels); none gives []."""
    lookup = category_lookup(sources, taxonomy)
    base = places.drop("categories")
    out = base.join(small(lookup, rows_of=sources), "source", "left")
    empty = F.array().cast("array<string>")
    out = out.withColumn("categories", F.coalesce("categories", empty)).withColumn(
        "category_labels", F.coalesce("category_labels", empty)
    )
    cols = [c for c in places.columns] + (["category_labels"] if with_labels else [])
    return out.select(*cols)

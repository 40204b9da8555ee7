"""The whole run: every layout's job, then dedup, tagging, enrichment, checks, export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.operators import quality as Q
from placeflow.operators.dedup import dedup_by_ref
from placeflow.operators.enrich import apply_source_defaults, attach_categories, tag_source
from placeflow.plans.ingest import LAYOUTS, Inputs, places_of, stage_records, unreadable_of
from placeflow.schema import PLACE_COLUMNS, PLACES
from placeflow.session import new_run_dir
from placeflow.sources.sinks import by_source, write_places_csv


def all_places(spark: SparkSession, inp: Inputs, run: str) -> DataFrame:
    """Union of every layout's places, derived from the raw records staged under ``run``.

    The captures that can't be read are listed in ``run``/unreadable.
    """
    staged = stage_records(spark, inp, f"{run}/raw")
    reduce(DataFrame.unionByName, [unreadable_of(staged[layout]) for layout in LAYOUTS]).write.parquet(f"{run}/unreadable")
    return reduce(lambda a, b: a.unionByName(b), [places_of(staged[layout], inp, layout) for layout in LAYOUTS])


def ingest_all(spark: SparkSession, inp: Inputs, bounds: DataFrame, taxonomy: DataFrame,
               enforce_bounds: bool = False) -> DataFrame:
    """Ingest every source, dedup by ref, tag, enrich, check and export.

    Writes, under one run folder: the place table partitioned by source, the
    unreadable captures, the per-source quality report and a CSV export.  With ``enforce_bounds`` the
    run fails after writing the report when a source's count is out of bounds.
    """
    run = new_run_dir(spark, "ingest-all")
    places = dedup_by_ref(all_places(spark, inp, run))
    places = tag_source(places)
    places = apply_source_defaults(places, inp.sources)
    places = attach_categories(places, inp.sources, taxonomy, with_labels=False)
    by_source(places.select(*PLACE_COLUMNS)).write.partitionBy("source").parquet(f"{run}/places")
    stored = spark.read.schema(PLACES).parquet(f"{run}/places").select(*PLACE_COLUMNS)
    report = Q.source_quality_report(stored, bounds)
    report.write.parquet(f"{run}/quality")
    counts = Q.check_item_counts(stored, bounds)
    counts.write.parquet(f"{run}/counts")
    write_places_csv(stored, f"{run}/csv")
    if enforce_bounds:
        Q.require_counts(spark.read.parquet(f"{run}/counts"))
    return stored.withColumn("issues", F.coalesce("issues", F.array().cast("array<string>")))

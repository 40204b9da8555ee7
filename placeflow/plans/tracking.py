"""Recognise the same place in successive crawl runs without an id.

A place that changes its name mostly keeps its phone, and one that moves keeps
its name.  So a place of one run is joined to a place of the next by every value
that only one place has in each of the two runs, alone or together with the
name.  The pair that shares most is taken if it is the best for both.  As each
value joins two single places, no value makes many pairs, and a place unlike all
others changes nothing for them.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeflow.functions import columns as C
from placeflow.operators import extract as X
from placeflow.plans.ingest import Inputs
from placeflow.plans.recrawls import latest_pages, read_listed, write_listed
from placeflow.session import new_run_dir

#: Fields that hold a chain's own ids, which most chains don't publish.
ID_FIELDS = ("id", "ifsc_code", "dealercode")
NAME_FIELDS = ("name", "dealername")
#: Part of the values of the place with fewer values that two places must share.
SHARED = 0.2


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def track_places(spark: SparkSession, inp: Inputs) -> DataFrame:
    """Each listed place with its track: (source, run, response_id, ord, track_id).

    Per run and page the latest readable capture counts.  A track joins places
    of successive runs; one that stays away for a run starts a new track.
    """
    path = new_run_dir(spark, "tracks")
    write_listed(inp.captures, inp.sources, path)
    records, pages = read_listed(spark, path)
    readable = pages.join(records.where(F.col("pos") == X.UNREADABLE_POS).select("response_id"), "response_id", "left_anti")
    in_order = Window.partitionBy("source").orderBy("run")
    steps = pages.select("source", "run").distinct().withColumn("step", F.row_number().over(in_order))
    latest = latest_pages(readable, "run").select("response_id", "run").join(pages.select("response_id", "source").distinct(), "response_id").join(steps, ["source", "run"])
    rows = records.where("pos >= 0").join(latest.drop("source"), "response_id")
    rows = _written(rows.select(F.struct("response_id", F.col("pos").alias("ord")).alias("place"), "source", "run", "step", "fields"), f"{path}/rows")

    # A place's values, each also together with the name; white space and case don't count.
    values = F.transform(F.map_entries("fields"), lambda e: F.struct(e["key"].alias("field"), F.lower(C.collapse_ws(e["value"])).alias("value")))
    values = F.filter(values, lambda v: (F.length(v["value"]) > 0) & ~v["field"].isin(*ID_FIELDS))
    name = F.array_join(F.transform(F.filter("values", lambda v: v["field"].isin(*NAME_FIELDS)), lambda v: v["value"]), " ")
    both = F.concat(F.transform("values", lambda v: F.md5(F.concat_ws("=", v["field"], v["value"]).cast("binary"))),
                    F.transform("values", lambda v: F.md5(F.concat_ws("=", F.col("name"), v["field"], v["value"]).cast("binary"))))
    keys = rows.select("place", "source", "step", values.alias("values")).withColumn("name", name).select(
        "place", "source", "step", (2 * F.size("values")).alias("n"), F.explode(both).alias("key"))
    single = keys.groupBy("source", "step", "key").agg(F.count("*").alias("places"), F.first("place").alias("place"), F.first("n").alias("n")).where("places = 1").drop("places")
    single = _written(single, f"{path}/values")

    later = single.select("source", (F.col("step") - 1).alias("step"), "key", F.col("place").alias("next"), F.col("n").alias("next_n"))
    pairs = single.join(later, ["source", "step", "key"]).groupBy("place", "next").agg(
        F.count("*").alias("shared"), F.first(F.least("n", "next_n")).alias("n")).where(F.col("shared") >= SHARED * F.col("n"))
    best = F.struct("shared", "place", "next")
    pairs = _written(pairs.withColumn("pair", best), f"{path}/pairs")
    forward, backward = (pairs.groupBy(side).agg(F.max("pair").alias("pair")).select("pair") for side in ("place", "next"))
    links = forward.join(backward, "pair").select(F.col("pair.next").alias("place"), F.col("pair.place").alias("first"))

    # Follow the links back to each track's first place; every round doubles the steps followed.
    longest = steps.agg(F.max("step")).first()[0] or 1
    for i in range(max(1, ceil(log2(longest)))):
        links = _written(links, f"{path}/links-{i}")
        further = links.select(F.col("place").alias("first"), F.col("first").alias("further"))
        links = links.join(further, "first", "left").select("place", F.coalesce("further", "first").alias("first"))
    start = F.coalesce("first", "place")
    track = F.md5(F.concat_ws(":", "source", start["response_id"], start["ord"]).cast("binary"))
    return rows.join(links, "place", "left").select("source", "run", "place.response_id", "place.ord", track.alias("track_id"))

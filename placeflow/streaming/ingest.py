"""Streaming ingest: captures arrive as files, places follow their latest capture.

Each micro-batch of captures runs through the same layout jobs as batch
ingest (``foreachBatch``) and only appends: its places to ``places`` and the
list of its captures to ``captures``, both under the sink.  ``current_places``
reads them back: per request the places of the latest capture of all batches,
each name and ref once.  So a page that is captured again replaces its older
places, the result equals batch ingest over all captures, and a batch that a
restart runs again adds rows which change nothing.  No batch reads the sink,
so its cost does not grow with history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.operators.dedup import dedup_by_name, dedup_by_ref
from placeflow.operators.lookup import small
from placeflow.operators.requests import latest_captures
from placeflow.plans.ingest import Inputs
from placeflow.plans.pipeline import all_places
from placeflow.schema import CAPTURES, PLACE_COLUMNS, PLACES
from placeflow.session import new_run_dir

SEEN = "response_id long, source string, request_key string, fetched_at timestamp"


def append_batch(spark: SparkSession, inp: Inputs, sink: str):
    """The ``foreachBatch`` function appending the places of each capture batch."""

    def run(batch: DataFrame, epoch: int) -> None:
        step = Inputs(batch, inp.sources, inp.countries, inp.requests, partial=True, _lookups=inp._lookups)
        places = all_places(spark, step, new_run_dir(spark, f"stream-batch-{epoch}"))
        places.select(*PLACE_COLUMNS).write.mode("append").parquet(f"{sink}/places")
        # Listed last: until then the places of an interrupted batch do not count.
        seen = batch.select("response_id", "source", "request_key", "fetched_at")
        seen.write.mode("append").parquet(f"{sink}/captures")

    return run


def current_places(spark: SparkSession, sink: str, sources: DataFrame) -> DataFrame:
    """Places of the latest capture per request over all batches, one per (source, ref)."""
    latest = latest_captures(spark.read.schema(SEEN).parquet(f"{sink}/captures")).select("source", "response_id")
    stored = spark.read.schema(PLACES).parquet(f"{sink}/places")
    places = stored.join(latest, ["source", "response_id"], "left_semi")
    by_name = small(sources.where("layout = 'bakery_sections'").select("source"), rows_of=sources)
    named = dedup_by_name(places.join(by_name, "source", "left_semi"))
    others = places.join(by_name, "source", "left_anti")
    return dedup_by_ref(named.select(*PLACE_COLUMNS).unionByName(others.select(*PLACE_COLUMNS))).select(*PLACE_COLUMNS)


def run_stream(spark: SparkSession, inp: Inputs, feed: str, sink: str, checkpoint: str, batch_bytes: int = 1 << 30) -> None:
    """Ingest the capture files in ``feed`` that the checkpoint does not list yet, ``batch_bytes`` at a time.

    A batch has a fixed cost and as many tasks as its files allow, so its size
    is limited in bytes and not in files.
    """
    stream = spark.readStream.schema(CAPTURES).option("maxBytesPerTrigger", batch_bytes).parquet(feed)
    query = (
        stream.writeStream.foreachBatch(append_batch(spark, inp, sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_ingest(spark: SparkSession, inp: Inputs) -> DataFrame:
    """Stream the captures in two fetch-order waves, restarting in between."""
    run = new_run_dir(spark, "stream-ingest")
    feed, sink, checkpoint = f"{run}/feed", f"{run}/sink", f"{run}/checkpoint"
    caps = inp.captures
    mid = caps.agg(F.percentile_approx("response_id", 0.5).alias("m")).first()["m"]
    early = F.col("response_id") <= F.lit(mid if mid is not None else 0)
    for wave in (caps.where(early), caps.where(~early)):
        # A file for each core, as one file may be one task that reads all its pages.
        wave.repartition(spark.sparkContext.defaultParallelism).write.mode("append").parquet(feed)
        run_stream(spark, inp, feed, sink, checkpoint)
    return current_places(spark, sink, inp.sources)

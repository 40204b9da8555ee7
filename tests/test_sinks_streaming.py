"""CSV round trip, by-ref merge and streaming dedup across a restart."""

import datetime as dt

from pyspark.sql import functions as F

from placeflow.schema import CAPTURES, PLACES
from placeflow.session import new_run_dir
from placeflow.sources.sinks import export_places_csv, merge_by_ref
from placeflow.streaming.dedup import stream_dedup_places
from placeflow.operators.dedup import dedup_by_ref


def places_frame(spark, rows):
    base = {f.name: None for f in PLACES.fields}
    full = []
    for r in rows:
        d = {**base, "phone": [], "categories": [], "issues": [], **r}
        full.append(tuple(d[f.name] for f in PLACES.fields))
    return spark.createDataFrame(full, PLACES)


def test_csv_round_trip_keeps_text(spark):
    # Made-up places with commas, quotes, newlines, padding and non-ASCII text.
    rows = [
        {"ref": "a", "source": "s", "response_id": 1, "ord": 0, "name": ' Lake "View", North ', "lat": 18.457583,
         "lon": -73.828944, "addr_full": "Plot 9,\nRing Road", "phone": ["1", "2"], "city": "गगला"},
        {"ref": "b", "source": "s", "response_id": 1, "ord": 1, "name": "", "lat": 1.0e-5, "lon": None},
    ]
    out = export_places_csv(spark, places_frame(spark, rows), new_run_dir(spark, "csv-test"))
    got = {r["ref"]: r for r in out.collect()}
    assert got["a"]["name"] == ' Lake "View", North ' and got["a"]["addr_full"] == "Plot 9,\nRing Road"
    assert got["a"]["phone"] == "1;2" and got["a"]["city"] == "गगला"
    assert float(got["a"]["lat"]) == 18.457583 and float(got["b"]["lat"]) == 1.0e-5
    assert got["b"]["lon"] is None and got["b"]["email"] is None and got["b"]["name"] == ""


def test_merge_is_idempotent_and_keeps_first(spark):
    stored = places_frame(spark, [{"ref": "x", "source": "s", "response_id": 5, "ord": 0, "name": "old"}])
    batch = places_frame(
        spark,
        [
            {"ref": "x", "source": "s", "response_id": 3, "ord": 0, "name": "earlier"},
            {"ref": "y", "source": "s", "response_id": 9, "ord": 0, "name": "new"},
            {"ref": "x", "source": "t", "response_id": 9, "ord": 1, "name": "other source"},
        ],
    )
    once = merge_by_ref(stored, batch)
    twice = merge_by_ref(once, batch)
    pick = lambda df: sorted((r["source"], r["ref"], r["name"]) for r in df.collect())
    assert pick(once) == [("s", "x", "earlier"), ("s", "y", "new"), ("t", "x", "other source")]
    assert pick(twice) == pick(once)


def test_stream_dedup_restart(spark):
    when = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(40):
        # Key k3 repeats in both waves; it must come out once.
        rows.append({"ref": f"k{i % 10}", "source": "s", "response_id": i, "ord": 0})
    df = places_frame(spark, rows).withColumn(
        "seen_at", (F.lit(when).cast("long") + F.col("response_id") * 3600).cast("timestamp")
    )
    out = stream_dedup_places(spark, df, parts=3)
    keys = [(r["source"], r["ref"]) for r in out.collect()]
    assert sorted(keys) == sorted(set(keys)) and len(keys) == 10
    assert {k for _, k in keys} == {r["ref"] for r in dedup_by_ref(df).collect()}


def test_every_core_gets_a_file_of_streamed_captures(spark, monkeypatch):
    from placeflow.plans.ingest import Inputs
    from placeflow.streaming import ingest

    files = []
    monkeypatch.setattr(ingest, "run_stream", lambda spark, inp, feed, *_: files.append(len(spark.read.parquet(feed).inputFiles())))
    monkeypatch.setattr(ingest, "current_places", lambda *_: None)
    captures = spark.createDataFrame([(i, "s", "list", f"k{i}", "u", "made-up page", None) for i in range(200)], CAPTURES)
    ingest.stream_ingest(spark, Inputs(captures, captures, captures))
    cores = spark.sparkContext.defaultParallelism
    assert files[0] >= cores and files[1] >= 2 * cores

"""Streaming dedup of place records by (source, ref).

``dropDuplicates`` on a stream keeps every key it has seen in the state store
(no watermark, so keys never expire) and emits a key only the first time.
State lives in the checkpoint folder, so a restarted query keeps remembering
keys from before the stop; the file sink's log makes the output exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.session import new_run_dir

KEY = ["source", "ref"]


def dedup_stream(stream: DataFrame) -> DataFrame:
    """The streaming operator: each (source, ref) once, with no expiry."""
    return stream.dropDuplicates(KEY)


def run_once(spark: SparkSession, input_dir: str, schema, sink: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Process everything in ``input_dir`` now, appending new keys to ``sink``."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)
    query = (
        dedup_stream(stream)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_dedup_places(spark: SparkSession, places: DataFrame, parts: int = 4) -> DataFrame:
    """Feed place records to the stream in two arrival waves, stopping in between.

    Records seen up to the approximate median arrival time land first as
    files in the feed folder; the query processes them and stops; the later
    records land and the query restarts from the same checkpoint, so keys of
    the first wave are not emitted again.  Returns the sink's content.
    """
    run = new_run_dir(spark, "stream-dedup")
    feed, sink, checkpoint = f"{run}/feed", f"{run}/sink", f"{run}/checkpoint"
    arrival = F.unix_micros("seen_at")
    mid = places.agg(F.percentile_approx(arrival, 0.5).alias("m")).first()["m"]
    early = arrival <= F.lit(mid) if mid is not None else F.lit(True)
    first_wave = places.where(F.coalesce(early, F.lit(True)))
    second_wave = places.where(~F.coalesce(early, F.lit(True)))
    schema = places.schema
    first_wave.repartition(parts).write.mode("append").parquet(feed)
    run_once(spark, feed, schema, sink, checkpoint)
    second_wave.repartition(parts).write.mode("append").parquet(feed)
    run_once(spark, feed, schema, sink, checkpoint)
    return spark.read.schema(schema).parquet(sink)

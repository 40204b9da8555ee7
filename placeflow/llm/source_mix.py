"""Mix sources to target weights by systematic sampling.

Each source gets a target number of words.  A document's expected copies are
its source's target over the source's size; the expected copies are summed
along the source, one random offset is added, and a document is taken once for
each whole number that the sum crosses within it.  Documents stand in order of
size, so the words taken stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeflow.llm.staging import stage, with_positions

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add each source's ``target`` to a table of (source, source_size).

    Sources in order of code points, null last, take ``weights`` in turn and
    split ``share`` of all sizes by them.  No target exceeds ``most`` times its
    source's size; what is above goes to the others by weight, until none is
    above.  That ends at one level per unit of weight, which is the largest of
    the levels found by capping the sources that fill up first, one more each
    time.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    fills_first = Window.orderBy(F.col("cap") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    full, used = (F.coalesce(F.sum(c).over(fills_first), F.lit(0.0)) for c in ("cap", "weight"))
    left = F.sum("source_size").over(everywhere) * float(share) - full
    level = left / (F.sum("weight").over(everywhere) - used)
    return capped.withColumn("level", level).withColumn("level", F.max("level").over(everywhere)).select(
        "source", "source_size", F.least("cap", F.greatest(F.lit(0.0), F.col("weight") * F.col("level"))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """Add ``mix`` to ``docs``: (source_size, target, copies) of each document.

    ``docs`` has doc_id, source and size (long, words); its other columns are
    kept.  ``copies`` is at most ``most``, rounded up.  The null source is a
    source like others; documents of size 0 may be taken, and add nothing.
    Equal rows are counted one by one.  The result is the same for the same
    rows and seed, however they are partitioned.
    """
    placed = with_positions(docs, [F.col("source"), F.col("size"), F.col("doc_id")], "mix", "_mix_place")
    sources = stage(placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("_mix_place").alias("first")), "mix-sources")
    targets = source_targets(sources.select("source", "source_size"), weights, share, most)
    plan = sources.select(F.col("source").alias("s"), "first").join(targets, F.col("s").eqNullSafe(F.col("source")))
    offset = F.pmod(F.xxhash64(F.lit(seed), "s"), F.lit(1 << 30)) / float(1 << 30)
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # One column, so that no name of the plan meets the same name in ``docs``.
    plan = plan.select(F.struct("s", "first", "source_size", "target", each.alias("each"), offset.alias("offset")).alias("_mix_plan"))
    mixed = placed.join(plan, placed["source"].eqNullSafe(plan["_mix_plan.s"]), "left")
    place = F.col("_mix_place") - F.col("_mix_plan.first")
    before, after = (F.floor((place + i) * F.col("_mix_plan.each") + F.col("_mix_plan.offset")) for i in (0, 1))
    return mixed.select(*[placed[c] for c in docs.columns], F.struct("_mix_plan.source_size", "_mix_plan.target", (after - before).alias("copies")).alias("mix"))

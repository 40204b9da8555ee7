"""Redesigned pages: classes that came or went from one month to the next.

Extraction finds records by element and class.  When a chain renames a class,
pages still read well and merely list fewer places, or none.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeflow.functions.html import class_marks
from placeflow.operators.extract import of_layout
from placeflow.session import ship_package

#: Layouts that are read from HTML.
PAGE_LAYOUTS = ("bakery_sections", "fuel_tables", "hotel_cards", "jeweller_tree", "gas_table", "branch_table")


def _count_marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pages per (source, month, mark) of each batch, so that few rows leave the task."""
    for batch in batches:
        pages: Counter = Counter()
        for source, month, body in zip(batch["source"], batch["month"], batch["body"]):
            pages.update((source, month, mark) for mark in class_marks(body))
        yield pd.DataFrame([(*key, n) for key, n in pages.items()], columns=["source", "month", "mark", "pages"])


def detect_layout_changes(captures: DataFrame, sources: DataFrame, layouts: tuple[str, ...] = PAGE_LAYOUTS,
                          common: float = 0.9, rare: float = 0.1) -> DataFrame:
    """Marks that nearly all pages of a source lost or gained: (source, month, mark, change, share_before, share_after).

    A mark is an element with one of its classes, such as ``td.phone``.  Each
    calendar month (UTC) is compared with the source's previous month that has
    captures.  A mark is ``gone`` if its share of the pages falls from ``common``
    or more to ``rare`` or less, and ``new`` if it rises so.  Text, the number of
    places and the order of classes don't matter.  A page without a body counts
    as one without marks.
    """
    ship_package(captures.sparkSession)
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int")), "month")
    pages = of_layout(captures, sources, list(layouts)).select("source", month.alias("month"), "body")
    in_order = Window.partitionBy("source").orderBy("month")
    months = pages.groupBy("source", "month").agg(F.count("*").alias("all_pages")).select(
        "*", F.lag("month").over(in_order).alias("before"), F.lead("month").over(in_order).alias("after"))

    counted = pages.mapInPandas(_count_marks, "source string, month date, mark string, pages long")
    shares = counted.groupBy("source", "month", "mark").agg(F.sum("pages").alias("pages")).join(months, ["source", "month"])
    share, none = F.col("pages") / F.col("all_pages"), F.lit(0.0)
    # A month's share is what its own comparison ends with and what the next month's starts from.
    ends = F.when(F.col("before").isNotNull(), F.struct(F.col("month").alias("month"), none.alias("was"), share.alias("is")))
    starts = F.when(F.col("after").isNotNull(), F.struct(F.col("after").alias("month"), share.alias("was"), none.alias("is")))
    compared = shares.select("source", "mark", F.inline(F.array_compact(F.array(ends, starts)))).groupBy("source", "month", "mark").agg(
        F.max("was").alias("share_before"), F.max("is").alias("share_after"))
    change = F.when((F.col("share_before") >= common) & (F.col("share_after") <= rare), "gone").when(
        (F.col("share_before") <= rare) & (F.col("share_after") >= common), "new")
    return compared.withColumn("change", change).where("change is not null").select(
        "source", "month", "mark", "change", "share_before", "share_after")

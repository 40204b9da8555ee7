"""Record extraction: one captured response to many rows.

HTML layouts are read in ``mapInArrow`` tasks (the page readers in
``placeflow.functions.pages``); only ``response_id`` and ``body`` cross into
Python, so the scan below them prunes every other column and the filters on
layout and stage run in the JVM first.  JSON layouts never leave the JVM:
``from_json`` plus ``posexplode``.  Cross-record logic (carry-forward of
headings, last label per option value) is written as Spark windows and
aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeflow.functions import columns as C
from placeflow.functions import pages
from placeflow.functions.json_text import json_readable, parse_marked, text_maps
from placeflow.operators.lookup import small
from placeflow.operators.requests import list_values
from placeflow.session import ship_package

S = T.StringType()
ARR = T.ArrayType(S)


def of_layout(captures: DataFrame, sources: DataFrame, layout: str | list[str], stage: str | None = None) -> DataFrame:
    """Captures of the sources with the given layout(s) (and stage)."""
    layouts = [layout] if isinstance(layout, str) else list(layout)
    srcs = sources.where(F.col("layout").isin(layouts)).select("source", "layout")
    picked = captures if stage is None else captures.where(F.col("stage") == stage)
    return picked.join(small(srcs, rows_of=sources), "source")


UNREADABLE_POS = -1


#: Records that a task gathers before it passes them on, and pages that it takes out of a batch at a time.
GATHERED = 5_000
TAKEN = 50
_ARROW = {T.LongType(): pa.int64(), S: pa.string(), ARR: pa.list_(pa.string())}


def _in_batches(rows: Iterator[tuple], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of GATHERED rows, so that memory doesn't grow with the number of pages."""
    types = pa.schema([(f.name, _ARROW[f.dataType]) for f in schema.fields])
    while some := list(islice(rows, GATHERED)):
        yield pa.RecordBatch.from_arrays([pa.array(values, t) for values, t in zip(zip(*some), types.types)], schema=types)


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, a few of which are Python values at a time."""
    for batch in batches:
        for at in range(0, len(batch), TAKEN):
            yield from zip(*[column.to_pylist() for column in batch.slice(at, TAKEN).columns])


def _per_page(schema: T.StructType, reader: Callable[[str], list[tuple] | None]):
    """A ``mapInArrow`` function: (response_id, source, body) batches to record rows.

    Each output row is ``(response_id, source, pos, *record)`` where ``pos`` is
    the record's 0-based position in its page.  An unreadable page yields one
    marker row with ``pos = -1`` so it can be reported instead of vanishing.
    """
    blank = (None,) * (len(schema.fields) - 3)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for rid, src, body in _pages(batches):
            records = reader(body)
            if records is None:
                yield (rid, src, UNREADABLE_POS, *blank)
                continue
            for pos, rec in enumerate(records):
                yield (rid, src, pos, *rec)

    return lambda batches: _in_batches(rows(batches), schema)


def read_pages_marked(captures: DataFrame, schema_fields: list[T.StructField],
                      reader: Callable[[str], list[tuple] | None]) -> DataFrame:
    """Run a page reader over captures: (response_id, source, pos, fields...), markers included."""
    schema = T.StructType(
        [
            T.StructField("response_id", T.LongType()),
            T.StructField("source", S),
            T.StructField("pos", T.LongType()),
        ]
        + schema_fields
    )
    ship_package(captures.sparkSession)
    return captures.select("response_id", "source", "body").mapInArrow(_per_page(schema, reader), schema)


def read_pages_by_layout(captures: DataFrame,
                         readers: dict[str, tuple[list[T.StructField], Callable[[str], list[tuple] | None]]]) -> DataFrame:
    """One parse pass over captures of several page layouts.

    ``captures`` carries a ``layout`` column that picks each page's reader.
    The output holds (response_id, source, layout, pos) and the union of the
    readers' fields; a field a layout lacks is null, and an unreadable page
    gives its marker row (``pos = -1``).  One pass instead of one job per
    layout: the captures are scanned once and Python workers start once.
    """
    union: list[T.StructField] = []
    for fields, _ in readers.values():
        for f in fields:
            same = [u for u in union if u.name == f.name]
            if same and same[0].dataType != f.dataType:
                raise ValueError(f"field {f.name} has two types across layouts")
            if not same:
                union.append(f)
    names = [f.name for f in union]
    slots = {lay: [names.index(f.name) for f in fields] for lay, (fields, _) in readers.items()}
    schema = T.StructType(
        [T.StructField("response_id", T.LongType()), T.StructField("source", S), T.StructField("layout", S),
         T.StructField("pos", T.LongType())] + union
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for rid, src, lay, body in _pages(batches):
            records = readers[lay][1](body)
            if records is None:
                yield (rid, src, lay, UNREADABLE_POS, *([None] * len(names)))
                continue
            for pos, rec in enumerate(records):
                row = [None] * len(names)
                for slot, value in zip(slots[lay], rec):
                    row[slot] = value
                yield (rid, src, lay, pos, *row)

    ship_package(captures.sparkSession)
    return captures.select("response_id", "source", "layout", "body").mapInArrow(lambda batches: _in_batches(rows(batches), schema), schema)


def read_pages(captures: DataFrame, schema_fields: list[T.StructField],
               reader: Callable[[str], list[tuple] | None]) -> DataFrame:
    """Records of readable pages only: (response_id, source, pos, fields...)."""
    return read_pages_marked(captures, schema_fields, reader).where(F.col("pos") >= 0)


# -- HTML tables -------------------------------------------------------------
TABLE_FIELDS = [T.StructField("row_class", S), T.StructField("cells", ARR), T.StructField("links", ARR)]


def table_rows(captures: DataFrame, table_class: str | None = None, first_table: bool = False,
               within_class: str | None = None, row_class: str | None = None) -> DataFrame:
    """One row per ``<tr>`` with data cells: (response_id, ord, row_class, cells, links)."""

    def reader(body: str) -> list[tuple]:
        return pages.table_rows(body, table_class, first_table, within_class, row_class)

    return read_pages(captures, TABLE_FIELDS, reader).withColumnRenamed("pos", "ord")


TABLE_COLUMNS = ["response_id", "ord", "row_class", "cells", "links"]


def extract_table_rows(captures: DataFrame, sources: DataFrame,
                       layouts: tuple[str, ...] = ("gas_table", "fuel_tables", "branch_table")) -> DataFrame:
    """Table rows of every capture of the station and branch layouts."""
    return table_rows(of_layout(captures, sources, list(layouts))).select(*TABLE_COLUMNS)


# -- hotel cards -----------------------------------------------------------------
CARD_FIELDS = [T.StructField(n, S) for n in ("name", "address", "phone", "data_link", "data_location", "address_link")]


def extract_cards(captures: DataFrame, sources: DataFrame, layout: str = "hotel_cards") -> DataFrame:
    """One row per hotel card block with its texts and map attributes."""
    rows = read_pages(of_layout(captures, sources, layout), CARD_FIELDS, pages.hotel_cards)
    return rows.select("response_id", F.col("pos").alias("ord"), "name", "address", "phone", "data_link", "data_location")


# -- nested menus ------------------------------------------------------------------
TREE_FIELDS = [
    T.StructField("state", S),
    T.StructField("zone", S),
    T.StructField("name", S),
    T.StructField("city", S),
    T.StructField("fragments", ARR),
    T.StructField("lat", S),
    T.StructField("lng", S),
]


def extract_nested_lists(captures: DataFrame, sources: DataFrame, layout: str = "jeweller_tree") -> DataFrame:
    """One row per store link of a state/zone/store menu, with its ancestors' labels."""
    rows = read_pages(of_layout(captures, sources, layout), TREE_FIELDS, pages.store_tree)
    return rows.select("response_id", F.col("pos").alias("ord"), *[f.name for f in TREE_FIELDS])


# -- drop-downs ----------------------------------------------------------------------
OPTION_FIELDS = [T.StructField("value", S), T.StructField("label", S)]


def extract_select_options(captures: DataFrame, sources: DataFrame, layout: str = "dealer_api",
                           stage: str = "states", select_id: str = "dealer-state") -> DataFrame:
    """(response_id, value, label): non-empty option values, last label per value, trimmed."""

    def reader(body: str) -> list[tuple]:
        return pages.select_options(body, select_id)

    opts = read_pages(of_layout(captures, sources, layout, stage), OPTION_FIELDS, reader)
    opts = opts.where(F.col("value").isNotNull() & (F.length("value") > 0))
    return opts.groupBy("response_id", "value").agg(F.max_by(C.utrim("label"), F.col("pos")).alias("label"))


# -- sections with headings ---------------------------------------------------------------
SECTION_FIELDS = [T.StructField(n, S) for n in ("kind", "heading", "name", "address", "tel")]


def fill_section_header(nodes: DataFrame) -> DataFrame:
    """Give each block the nearest heading before it in the same page.

    ``nodes`` holds headings and blocks in document order (``pos``).  The
    heading is carried forward with ``last(..., ignorenulls)`` over a window
    per response, so it never crosses captures; ``ord`` numbers the blocks.
    """
    w = Window.partitionBy("response_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_heading = F.col("kind") == "heading"
    heading_struct = F.when(is_heading, F.struct(C.utrim("heading").alias("h")))
    carried = nodes.select(
        "*",
        F.last(heading_struct, ignorenulls=True).over(w)["h"].alias("_heading"),
        (F.count(F.when(~is_heading, 1)).over(w) - 1).alias("_ord"),
    )
    return carried.where(~is_heading).select(
        "response_id",
        "source",
        F.col("_ord").cast("long").alias("ord"),
        F.col("_heading").alias("heading"),
        C.trimmed_or_null("name").alias("name"),
        C.trimmed_or_null("address").alias("address"),
        "tel",
    )


def section_blocks(captures: DataFrame) -> DataFrame:
    """Store blocks of bakery pages with their carried heading and tel: link.

    Captures lie chain by chain, so a few tasks would read most pages of the
    layout; these are dealt out by their place in the scan first.
    """
    spark = captures.sparkSession
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = captures.select("response_id", "source", "body").withColumn("place", F.monotonically_increasing_id()).repartition(tasks, "place")
    return fill_section_header(read_pages(dealt, SECTION_FIELDS, pages.section_nodes))


def extract_section_blocks(captures: DataFrame, sources: DataFrame, layout: str = "bakery_sections") -> DataFrame:
    return section_blocks(of_layout(captures, sources, layout)).drop("tel", "source")


# -- page-wide fields ------------------------------------------------------------------------
GAS_FIELDS = [
    T.StructField("page_phone", S),
    T.StructField("page_email", S),
    T.StructField("cells", ARR),
    T.StructField("links", ARR),
]


def gas_rows(captures: DataFrame) -> DataFrame:
    """Station rows of the first bordered table, each with its page's phone and email."""
    return read_pages(captures, GAS_FIELDS, pages.gas_page).withColumnRenamed("pos", "ord")


def attach_page_fields(captures: DataFrame, sources: DataFrame, layout: str = "gas_table") -> DataFrame:
    """Station rows with the page-wide phone and footer email copied on."""
    return gas_rows(of_layout(captures, sources, layout)).drop("links", "source")


# -- JSON ----------------------------------------------------------------------------------
RECORD_ARRAYS = {("bank_api", "branches"): "atmsAndBranches", ("dealer_api", "dealers"): "list"}


def _is(layout: str, stage: str) -> F.Column:
    return (F.col("layout") == layout) & (F.col("stage") == stage)


def _named_array(text: F.Column, name: str) -> F.Column:
    """The named array of a readable JSON object, its elements still marked."""
    return parse_marked(text, f"struct<`{name}`:array<map<string,string>>>")[name]


def read_json_by_layout(captures: DataFrame) -> DataFrame:
    """One pass over the captures that hold records as JSON, whatever their layout.

    ``captures`` carries a ``layout`` column.  Gives (response_id, source,
    layout, pos, fields) with every value as text; like an unreadable page, an
    unreadable body gives a marker row (``pos = -1``).
    """
    embedded = F.col("layout") == "shoe_feed"
    holds_records = embedded
    for layout, stage in RECORD_ARRAYS:
        holds_records = holds_records | _is(layout, stage)
    text = F.when(embedded, embedded_array(F.col("body"))).otherwise(F.col("body"))
    caps = captures.where(holds_records).select("response_id", "source", "layout", "stage", text.alias("text"))
    objects = F.coalesce(
        F.when(embedded, parse_marked(F.col("text"), "array<map<string,string>>")),
        *[F.when(_is(*key), _named_array(F.col("text"), name)) for key, name in RECORD_ARRAYS.items()],
    )
    records = F.transform(text_maps(objects), lambda m, i: F.struct(i.cast("long").alias("pos"), m.alias("fields")))
    marker = F.array(
        F.struct(F.lit(UNREADABLE_POS).cast("long").alias("pos"), F.lit(None).cast("map<string,string>").alias("fields"))
    )
    found = F.explode(F.when(json_readable(F.col("text")), records).otherwise(marker)).alias("r")
    return caps.select("response_id", "source", "layout", found).select("response_id", "source", "layout", "r.pos", "r.fields")


def _json_rows(captures: DataFrame) -> DataFrame:
    return read_json_by_layout(captures).where("pos >= 0").select("response_id", F.col("pos").alias("ord"), "fields")


def explode_json_records(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """Branch and dealer array elements of captured JSON bodies, one row each."""
    return _json_rows(of_layout(captures, sources, [layout for layout, _ in RECORD_ARRAYS]))


LIST_BODIES = {("bank_api", "states"): False, ("bank_api", "cities"): False, ("dealer_api", "cities"): True}


def explode_json_values(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """Every value of every object in captured list bodies, one row each."""
    caps = of_layout(captures, sources, sorted({layout for layout, _ in LIST_BODIES}))
    values = F.coalesce(*[F.when(_is(*key), list_values(F.col("body"), top_level=top)) for key, top in LIST_BODIES.items()])
    return caps.select("response_id", F.posexplode(values).alias("ord", "value")).withColumn("ord", F.col("ord").cast("long"))


def embedded_array(body: F.Column) -> F.Column:
    """Text from the first '[' to the last ']' of the body, or null."""
    return C.null_if_empty(F.regexp_extract(body, r"(?s)(\[.*\])", 1))


def extract_embedded_json(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """Elements of the JSON array embedded in captured script text, one row each."""
    return _json_rows(of_layout(captures, sources, "shoe_feed"))


def unreadable_flag(layout: F.Column, stage: F.Column, body: F.Column) -> F.Column:
    """Whether a capture that must hold JSON cannot be read (null when not JSON-bearing)."""
    return (
        F.when(layout == "bank_api", ~json_readable(body))
        .when((layout == "dealer_api") & stage.isin("cities", "dealers"), ~json_readable(body))
        .when(layout == "shoe_feed", ~json_readable(embedded_array(body)))
    )


def unreadable_bodies(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """Captures whose JSON (or embedded JSON array) body cannot be parsed."""
    caps = of_layout(captures, sources, ["bank_api", "dealer_api", "shoe_feed"])
    flagged = caps.where(F.coalesce(unreadable_flag(F.col("layout"), F.col("stage"), F.col("body")), F.lit(False)))
    return flagged.select("response_id", "source", "stage", "url")

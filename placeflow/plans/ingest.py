"""Layout ingest jobs: captured responses to typed place records.

Each job is a composition of operators:

1. list the latest capture per (source, request_key) from the narrow columns;
2. extract raw records per page where the scan puts it (``mapInPandas`` for
   HTML, ``from_json`` for JSON), keep those of the latest captures and write
   them to the shared folder, which cuts lineage and survives lost executors;
3. derive the place fields with built-in column expressions (cleaning rules);
4. conform to the 22-field record, assign refs and stamp chain data;
5. write the places partitioned by source, and the unreadable captures of the
   run as a quarantine table next to them.

Jobs return the written places, read back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeflow.functions import columns as C
from placeflow.functions import pages
from placeflow.operators import clean as K
from placeflow.operators import extract as X
from placeflow.operators.dedup import dedup_by_name
from placeflow.operators.enrich import chain_lookup
from placeflow.operators.lookup import small
from placeflow.operators.places import conform_places, issues_for
from placeflow.operators.requests import latest_captures, request_context
from placeflow.schema import PLACE_COLUMNS, PLACES
from placeflow.session import new_run_dir
from placeflow.sources.sinks import by_source
from placeflow.sources.tables import spread



@dataclass
class Inputs:
    """The tables an ingest job reads.

    ``partial`` says that more captures follow in later runs: names that must
    be unique over all captures are then left for the reader of all runs.
    """

    captures: DataFrame
    sources: DataFrame
    countries: DataFrame
    requests: DataFrame | None = None
    partial: bool = False
    _lookups: dict = field(default_factory=dict, repr=False)

    def chain(self) -> DataFrame:
        """Per-source chain id, name, brand and country code, built once per run."""
        if "chain" not in self._lookups:
            self._lookups["chain"] = small(chain_lookup(self.sources, self.countries), rows_of=self.sources)
        return self._lookups["chain"]

    def consts(self) -> DataFrame:
        """Per-source website and fallback contacts, built once per run."""
        if "consts" not in self._lookups:
            consts = self.sources.select("source", "website", "fallback_email", "fallback_phone")
            self._lookups["consts"] = small(consts, rows_of=self.sources)
        return self._lookups["consts"]


def latest_of(captures: DataFrame) -> DataFrame:
    """Latest capture per request, without its body: only narrow columns are read and shuffled."""
    narrow = captures.select("response_id", "source", "stage", "request_key", "url", "fetched_at")
    return latest_captures(narrow).drop("fetched_at")


def keep_latest(records: DataFrame, latest: DataFrame) -> DataFrame:
    """Records whose capture is the latest of its request, with that capture's stage, url and request_key.

    A capture stored twice gives its records once.
    """
    copies = Window.partitionBy("response_id", "source", "pos").orderBy("request_key")
    kept = records.join(latest, ["response_id", "source"]).withColumn("_copy", F.row_number().over(copies))
    return kept.where("_copy = 1").drop("_copy")


def stage_records(spark: SparkSession, inp: Inputs, path: str, layouts: list[str] | None = None) -> dict[str, DataFrame]:
    """Raw records of the latest captures of each layout (default: all), written under ``path``.

    Pages are read where the scan puts them, so no page body is shuffled or
    written again; records of outdated captures are dropped afterwards by a
    join with the narrow list of latest captures.  An unreadable page leaves a
    marker record and so still replaces its older captures.  All HTML layouts
    share one pass and all JSON layouts another.  The written records cut
    lineage: a lost executor does not make Spark parse pages again.
    """
    wanted = layouts or LAYOUTS
    latest = latest_of(X.of_layout(inp.captures, inp.sources, wanted))
    latest.write.parquet(f"{path}/latest")
    latest = spark.read.schema(latest.schema).parquet(f"{path}/latest")
    html = {lay: HTML_LAYOUTS[lay] for lay in wanted if lay in HTML_LAYOUTS}
    json = [lay for lay in wanted if lay not in HTML_LAYOUTS]
    staged = {}
    for kind, members in (("html", list(html)), ("json", json)):
        if not members:
            continue
        caps = X.of_layout(inp.captures, inp.sources, members)
        pages = X.read_pages_by_layout(caps, html) if kind == "html" else X.read_json_by_layout(caps)
        records = keep_latest(pages, latest)
        records.write.partitionBy("layout").parquet(f"{path}/{kind}")
        # The schema is given, as layouts without captures leave no files to read it from.
        back = spark.read.schema(records.schema).parquet(f"{path}/{kind}")
        staged |= {lay: back.where(F.col("layout") == lay) for lay in members}
    return staged


def finish(records: DataFrame, inp: Inputs, layout: str, mapping: dict[str, Column], checks: dict[str, Column],
           upstream_id: Column | None = None) -> DataFrame:
    """Conform, assign refs and stamp chain data onto derived records."""
    ref = K.place_ref(F.lit(layout), upstream_id if upstream_id is not None else F.lit(None).cast("string"),
                      F.col("source"), F.col("response_id"), F.col("ord"))
    full = {"ref": ref, "website": F.col("website"), **mapping}
    places = conform_places(records, full, issues_for(checks))
    stamped = places.drop("chain_id", "chain_name", "brand", "country").join(inp.chain(), "source", "left")
    return stamped.select(*PLACE_COLUMNS)


def with_consts(df: DataFrame, inp: Inputs) -> DataFrame:
    return df.join(inp.consts(), "source", "left")


# -- per-layout derivations --------------------------------------------------------
def bakery_places(raw: DataFrame, inp: Inputs) -> DataFrame:
    blocks = X.fill_section_header(raw)
    rows = with_consts(blocks if inp.partial else dedup_by_name(blocks), inp)
    street, city = K.street_city("bakery_sections", F.col("address"))
    mapping = {
        "name": F.col("name"),
        "addr_full": K.heading_address("heading", "address"),
        "street": street,
        "city": city,
        "phone": C.non_empty(F.array(C.digits_only("tel"))),
    }
    checks = {"street": street.isNull(), "city": city.isNull(), "addr_full": F.col("address").isNull()}
    return finish(rows, inp, "bakery_sections", mapping, checks)


def _field(name: str) -> Column:
    return F.col("fields")[name]


def _joined_nonempty(names: list[str], sep: str = " ") -> Column:
    return C.null_if_empty(F.concat_ws(sep, *[C.trimmed_or_null(_field(n)) for n in names]))


def bank_places(raw: DataFrame, inp: Inputs, requests: DataFrame | None) -> DataFrame:
    rows = with_consts(raw, inp)
    if requests is not None:
        rows = rows.join(request_context(requests), ["source", "request_key"], "left")
    else:
        rows = rows.withColumn("context", F.lit(None).cast("map<string,string>"))
    addr = K.address_with_postcode(_joined_nonempty([f"address{i}" for i in range(1, 6)]), _field("pincode"))
    ifsc = C.trimmed_or_null(_field("ifsc_code"))
    addr_full = F.when(ifsc.isNotNull(), F.concat_ws(", ", addr, ifsc)).otherwise(addr)
    lat, lon = C.dms_to_decimal(_field("latitude")), C.dms_to_decimal(_field("longitude"))
    email = F.when(C.is_blank(_field("email")), F.col("fallback_email")).otherwise(_field("email"))
    mapping = {
        "name": _field("name"),
        "street": _joined_nonempty(["address1", "address2", "address3"]),
        "addr_full": C.null_if_empty(addr_full),
        "postcode": _field("pincode"),
        **{name: F.when(~C.is_blank(_field(name)), _field(name)).otherwise(F.col("context")[name]) for name in ("city", "state")},
        "phone": K.area_coded_phones(_field("phone"), _field("std_code"), F.col("fallback_phone")),
        "email": email,
        "lat": lat,
        "lon": lon,
    }
    checks = {"lat": lat.isNull(), "lon": lon.isNull(), "ref": C.is_blank(_field("id"))}
    return finish(rows, inp, "bank_api", mapping, checks, upstream_id=_field("id"))


def _cell(i: int, arr: str = "cells") -> Column:
    return F.try_element_at(F.col(arr), F.lit(i))


def fuel_places(raw: DataFrame, inp: Inputs) -> DataFrame:
    rows = with_consts(raw, inp)
    address = _cell(2)
    blank = C.is_blank(address)
    street, city = K.street_city("fuel_tables", address)
    pc = F.when(~blank, K.postcode("fuel_tables", address))
    lat, lon = K.coordinates("fuel_tables", map_link=_cell(3, "links"))
    mapping = {
        "name": _cell(1),
        "addr_full": address,
        "street": street,
        "city": city,
        "postcode": pc,
        "lat": F.abs(lat),
        "lon": lon,
        "phone": C.non_empty(F.array(C.digits_only("fallback_phone"))),
        "email": F.col("fallback_email"),
    }
    checks = {"lat": lat.isNull(), "lon": lon.isNull(), "street": street.isNull(), "city": city.isNull(), "postcode": pc.isNull()}
    return finish(rows, inp, "fuel_tables", mapping, checks)


def hotel_places(raw: DataFrame, inp: Inputs) -> DataFrame:
    rows = with_consts(raw, inp)
    address = F.col("address_link")
    street, city = K.street_city("hotel_cards", address)
    pc = K.postcode("hotel_cards", address)
    lat, lon = K.coordinates("hotel_cards", latitude=F.col("data_location"))
    mapping = {
        "name": F.col("name"),
        "addr_full": address,
        "street": street,
        "city": city,
        "postcode": pc,
        "phone": K.phones("hotel_cards", F.col("phone")),
        "lat": lat,
        "lon": lon,
        "store_url": F.col("data_link"),
    }
    checks = {"lat": lat.isNull(), "lon": lon.isNull(), "street": street.isNull(), "city": city.isNull(), "postcode": pc.isNull()}
    return finish(rows, inp, "hotel_cards", mapping, checks)


def phones_in_fragments(fragments: Column) -> Column:
    """Phone numbers found in each text fragment, digits only, distinct, in order."""
    found = F.flatten(F.transform(C.non_empty(fragments), lambda f: F.regexp_extract_all(f, F.lit(K._TEXT_PHONE), 1)))
    return F.array_distinct(F.transform(found, C.digits_only))


def jeweller_places(raw: DataFrame, inp: Inputs) -> DataFrame:
    rows = with_consts(raw, inp)
    joined = F.array_join(F.filter(F.transform(F.col("fragments"), C.utrim), lambda f: F.length(f) > 0), " ")
    addr = C.null_if_empty(C.words_only(joined))
    pc = K.six_digit_postcode(addr)
    lat, lon = K.coordinates("jeweller_tree", latitude=F.col("lat"), longitude=F.col("lng"))
    mapping = {
        "name": F.col("name"),
        "city": F.col("city"),
        "state": F.col("state"),
        "addr_full": addr,
        "postcode": pc,
        "phone": phones_in_fragments(F.col("fragments")),
        "lat": lat,
        "lon": lon,
    }
    checks = {"lat": lat.isNull(), "lon": lon.isNull(), "postcode": pc.isNull(), "addr_full": addr.isNull()}
    return finish(rows, inp, "jeweller_tree", mapping, checks)


def shoe_places(raw: DataFrame, inp: Inputs) -> DataFrame:
    rows = with_consts(raw, inp)
    desc = _field("description")
    street, _ = K.street_city("shoe_feed", desc)
    street = F.when(desc.isNotNull(), street)
    pc = K.postcode("shoe_feed", desc)
    lat, lon = K.coordinates("shoe_feed", latitude=_field("lat"), longitude=_field("lng"))
    hours = C.opening_hours_24h(_field("store_time"))
    mapping = {
        "name": _field("format"),
        "addr_full": desc,
        "street": street,
        "postcode": pc,
        "city": _field("city"),
        "lat": lat,
        "lon": lon,
        "phone": C.non_empty(F.array(_field("phone_no"))),
        "opening_hours": hours,
    }
    checks = {"lat": lat.isNull(), "lon": lon.isNull(), "postcode": pc.isNull(), "opening_hours": hours.isNull(),
              "addr_full": desc.isNull(), "street": street.isNull()}
    return finish(rows, inp, "shoe_feed", mapping, checks)


def gas_places(raw: DataFrame, inp: Inputs) -> DataFrame:
    rows = with_consts(raw, inp)
    addr = C.null_if_empty(C.utrim(F.concat_ws(" ", _cell(3), _cell(4), _cell(5))))
    lat, lon = K.coordinates("gas_table", map_link=_cell(6, "links"))
    mapping = {
        "name": _cell(2),
        "city": _cell(3),
        "addr_full": addr,
        "phone": C.non_empty(F.array(F.regexp_replace(F.col("page_phone"), " ", ""))),
        "email": F.col("page_email"),
        "lat": lat,
        "lon": lon,
    }
    checks = {"lat": lat.isNull(), "lon": lon.isNull(), "email": F.col("page_email").isNull()}
    return finish(rows, inp, "gas_table", mapping, checks)


def dealer_places(raw: DataFrame, inp: Inputs) -> DataFrame:
    rows = with_consts(raw, inp)
    phones = C.non_empty(F.array(*[_field(f"dealerphone{i}") for i in range(1, 6)]))
    url = C.store_url(_field("website"))
    email = F.when(C.is_blank(_field("dealeremail")), F.col("fallback_email")).otherwise(_field("dealeremail"))
    mapping = {
        "name": _field("dealername"),
        "addr_full": _field("dealeraddress"),
        "street": _field("location"),
        "city": _field("cityname"),
        "state": _field("statename"),
        "phone": phones,
        "store_url": url,
        "email": email,
    }
    checks = {"ref": C.is_blank(_field("dealercode"))}
    return finish(rows, inp, "dealer_api", mapping, checks, upstream_id=_field("dealercode"))


def branch_places(raw: DataFrame, inp: Inputs) -> DataFrame:
    rows = with_consts(raw, inp)
    address, email = K.address_and_email(_cell(3))
    ifsc = C.trimmed_or_null(_cell(4))
    name = F.when(ifsc.isNotNull(), F.concat_ws(" ", _cell(1), _cell(4))).otherwise(_cell(1))
    mapping = {
        "name": name,
        "addr_full": F.concat_ws(" ", address, name),
        "city": _cell(2),
        "phone": C.non_empty(F.array(_cell(5))),
        "email": email,
    }
    checks = {"email": email.isNull()}
    return finish(rows, inp, "branch_table", mapping, checks)


# -- extraction per layout --------------------------------------------------------------
def _tables(**kw):
    def reader(body: str):
        return pages.table_rows(body, **kw)

    return reader


HTML_LAYOUTS = {
    "bakery_sections": (X.SECTION_FIELDS, pages.section_nodes),
    "fuel_tables": (X.TABLE_FIELDS, _tables(within_class="elementor-widget-toggle")),
    "hotel_cards": (X.CARD_FIELDS, pages.hotel_cards),
    "jeweller_tree": (X.TREE_FIELDS, pages.store_tree),
    "gas_table": (X.GAS_FIELDS, pages.gas_page),
    "branch_table": (X.TABLE_FIELDS, _tables(row_class="NormalText")),
}

DERIVE = {
    "bakery_sections": lambda raw, inp: bakery_places(raw, inp),
    "fuel_tables": lambda raw, inp: fuel_places(raw, inp),
    "hotel_cards": lambda raw, inp: hotel_places(raw, inp),
    "jeweller_tree": lambda raw, inp: jeweller_places(raw, inp),
    "gas_table": lambda raw, inp: gas_places(raw, inp),
    "branch_table": lambda raw, inp: branch_places(raw, inp),
    "shoe_feed": lambda raw, inp: shoe_places(raw, inp),
    "bank_api": lambda raw, inp: bank_places(raw, inp, inp.requests),
    "dealer_api": lambda raw, inp: dealer_places(raw, inp),
}

LAYOUTS = list(DERIVE)


def places_of(staged: DataFrame, inp: Inputs, layout: str) -> DataFrame:
    """One layout's places from its staged raw records."""
    fields = [f.name for f in HTML_LAYOUTS[layout][0]] if layout in HTML_LAYOUTS else ["fields"]
    position = F.col("pos") if layout == "bakery_sections" else F.col("pos").alias("ord")
    records = staged.where(F.col("pos") >= 0).select("response_id", "source", "request_key", position, *fields)
    return DERIVE[layout](spread(records), inp)


def unreadable_of(staged: DataFrame) -> DataFrame:
    """The captures among staged records that can't be read."""
    return staged.where(F.col("pos") == X.UNREADABLE_POS).select("response_id", "source", "stage", "url")


def ingest_layout(spark: SparkSession, inp: Inputs, layout: str, out_dir: str | None = None) -> DataFrame:
    """Run one layout's job; write places partitioned by source; return them."""
    run = out_dir or new_run_dir(spark, f"ingest-{layout}")
    staged = stage_records(spark, inp, f"{run}/raw", [layout])[layout]
    unreadable_of(staged).write.parquet(f"{run}/unreadable")
    by_source(places_of(staged, inp, layout)).write.partitionBy("source").parquet(f"{run}/places")
    return spark.read.schema(PLACES).parquet(f"{run}/places").select(*PLACE_COLUMNS)

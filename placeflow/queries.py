"""Named jobs over a folder of input tables.

Each function takes a session and the folder holding the tables (``captures``,
``crawl_requests``, ``sources``, ``place_records``, ...) and returns a
DataFrame.  They are thin: they read the tables and call the operators and
plans that do the work, so the same operators can be used on any data.
Jobs that write (ingest, export, merge, streaming) put their output in a new
folder under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeflow.operators import clean as K
from placeflow.operators import dedup as D
from placeflow.operators import enrich as E
from placeflow.operators import extract as X
from placeflow.operators import quality as Q
from placeflow.operators import requests as R
from placeflow.plans import cities as B
from placeflow.plans import ingest as I
from placeflow.plans import tracking as T
from placeflow.schema import PLACE_RECORD_COLUMNS
from placeflow.sources.sinks import quarantine
from placeflow.sources.tables import load_captures as _load_captures
from placeflow.sources.tables import read_table, spread, table_path


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _caps(spark: SparkSession, root: str) -> DataFrame:
    return spread(_load_captures(spark, table_path(root, "captures")))


def _inputs(spark: SparkSession, root: str, with_requests: bool = False) -> I.Inputs:
    return I.Inputs(
        captures=_caps(spark, root),
        sources=_t(spark, root, "sources"),
        countries=_t(spark, root, "country_codes"),
        requests=_t(spark, root, "crawl_requests") if with_requests else None,
    )


def _places(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "place_records")


# -- captures and requests ---------------------------------------------------------
def load_captures(spark: SparkSession, root: str) -> DataFrame:
    return _load_captures(spark, table_path(root, "captures"))


def latest_captures(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_captures(_caps(spark, root))


def dedup_requests(spark: SparkSession, root: str) -> DataFrame:
    return R.dedup_requests(_t(spark, root, "crawl_requests"))


def filter_allowed_domains(spark: SparkSession, root: str) -> DataFrame:
    return R.filter_allowed_domains(_t(spark, root, "crawl_requests"), _t(spark, root, "sources"))


def filter_robots(spark: SparkSession, root: str) -> DataFrame:
    return R.filter_robots(_t(spark, root, "crawl_requests"), _t(spark, root, "robots_rules"))


def resolve_requests(spark: SparkSession, root: str) -> DataFrame:
    return R.resolve_requests(_t(spark, root, "crawl_requests"), _caps(spark, root))


def pending_requests(spark: SparkSession, root: str) -> DataFrame:
    return R.pending_requests(
        _t(spark, root, "crawl_requests"), _caps(spark, root), _t(spark, root, "sources"), _t(spark, root, "robots_rules")
    )


def build_seed_requests(spark: SparkSession, root: str) -> DataFrame:
    return R.build_seed_requests(_t(spark, root, "sources"))


def build_city_requests(spark: SparkSession, root: str) -> DataFrame:
    return R.build_city_requests(_caps(spark, root), _t(spark, root, "sources"))


def build_branch_requests(spark: SparkSession, root: str) -> DataFrame:
    return R.build_branch_requests(_caps(spark, root), _t(spark, root, "crawl_requests"), _t(spark, root, "sources"))


def build_dealer_requests(spark: SparkSession, root: str) -> DataFrame:
    return R.build_dealer_requests(_caps(spark, root), _t(spark, root, "crawl_requests"), _t(spark, root, "sources"))


def crawl_to_fixpoint(spark: SparkSession, root: str) -> DataFrame:
    from placeflow.plans.crawl import crawl_to_fixpoint as replay

    return replay(
        spark, _t(spark, root, "sources"), _caps(spark, root), _t(spark, root, "crawl_requests"), _t(spark, root, "robots_rules")
    )


# -- extraction --------------------------------------------------------------------------
def extract_table_rows(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_table_rows(_caps(spark, root), _t(spark, root, "sources"))


def extract_cards(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_cards(_caps(spark, root), _t(spark, root, "sources"))


def extract_nested_lists(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_nested_lists(_caps(spark, root), _t(spark, root, "sources"))


def extract_select_options(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_select_options(_caps(spark, root), _t(spark, root, "sources"))


def fill_section_header(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_section_blocks(_caps(spark, root), _t(spark, root, "sources"))


def attach_page_fields(spark: SparkSession, root: str) -> DataFrame:
    return X.attach_page_fields(_caps(spark, root), _t(spark, root, "sources"))


def explode_json_records(spark: SparkSession, root: str) -> DataFrame:
    return X.explode_json_records(_caps(spark, root), _t(spark, root, "sources"))


def explode_json_values(spark: SparkSession, root: str) -> DataFrame:
    return X.explode_json_values(_caps(spark, root), _t(spark, root, "sources"))


def extract_embedded_json(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_embedded_json(_caps(spark, root), _t(spark, root, "sources"))


def unreadable_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Captures that can't be read, set apart in a table of their own and read back."""
    return quarantine(spark, X.unreadable_bodies(_caps(spark, root), _t(spark, root, "sources")))


# -- cleaning over listing fields ----------------------------------------------------------
def _listing(spark: SparkSession, root: str) -> DataFrame:
    return spread(_t(spark, root, "listing_fields"))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    return K.clean_text(_listing(spark, root))


def compose_addresses(spark: SparkSession, root: str) -> DataFrame:
    return K.compose_addresses(_listing(spark, root), _t(spark, root, "sources"))


def split_addresses(spark: SparkSession, root: str) -> DataFrame:
    return K.split_addresses(_listing(spark, root), _t(spark, root, "sources"))


def extract_postcodes(spark: SparkSession, root: str) -> DataFrame:
    return K.extract_postcodes(_listing(spark, root), _t(spark, root, "sources"))


def extract_house_numbers(spark: SparkSession, root: str) -> DataFrame:
    return K.extract_house_numbers(_listing(spark, root))


def split_address_email(spark: SparkSession, root: str) -> DataFrame:
    return K.split_address_email(_listing(spark, root), _t(spark, root, "sources"))


def normalize_phones(spark: SparkSession, root: str) -> DataFrame:
    return K.normalize_phones(_listing(spark, root), _t(spark, root, "sources"))


def collect_phones(spark: SparkSession, root: str) -> DataFrame:
    return K.collect_phones(_listing(spark, root), _t(spark, root, "sources"))


def prefix_area_codes(spark: SparkSession, root: str) -> DataFrame:
    return K.prefix_area_codes(_listing(spark, root), _t(spark, root, "sources"))


def convert_dms_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return K.convert_dms_coordinates(_listing(spark, root), _t(spark, root, "sources"))


def extract_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return K.extract_coordinates(_listing(spark, root), _t(spark, root, "sources"))


def normalize_opening_hours(spark: SparkSession, root: str) -> DataFrame:
    return K.normalize_opening_hours(_listing(spark, root), _t(spark, root, "sources"))


def normalize_store_urls(spark: SparkSession, root: str) -> DataFrame:
    return K.normalize_store_urls(_listing(spark, root), _t(spark, root, "sources"))


def assign_refs(spark: SparkSession, root: str) -> DataFrame:
    return K.assign_refs(_listing(spark, root), _t(spark, root, "sources"))


def conform_places(spark: SparkSession, root: str) -> DataFrame:
    from placeflow.plans.listing import listing_places

    return listing_places(_listing(spark, root), _t(spark, root, "sources"), _t(spark, root, "country_codes"))


# -- place records: dedup, enrichment, checks ------------------------------------------------
def fill_fallbacks(spark: SparkSession, root: str) -> DataFrame:
    return K.fill_fallbacks(_places(spark, root), _t(spark, root, "sources"))


def dedup_by_ref(spark: SparkSession, root: str) -> DataFrame:
    return D.dedup_by_ref(_places(spark, root)).select(*PLACE_RECORD_COLUMNS)


def dedup_by_name(spark: SparkSession, root: str) -> DataFrame:
    return D.dedup_by_name(_places(spark, root)).select(*PLACE_RECORD_COLUMNS)


def tag_source(spark: SparkSession, root: str) -> DataFrame:
    return E.tag_source(_places(spark, root)).select("ref", "source", "response_id", "ord", "extras")


def apply_source_defaults(spark: SparkSession, root: str) -> DataFrame:
    return E.apply_source_defaults(_places(spark, root), _t(spark, root, "sources")).select(*PLACE_RECORD_COLUMNS)


def attach_chain(spark: SparkSession, root: str) -> DataFrame:
    keep = ["ref", "source", "response_id", "ord", "chain_id", "chain_name", "brand", "country"]
    return E.attach_chain(_places(spark, root), _t(spark, root, "sources"), _t(spark, root, "country_codes"), keep=keep)


def attach_categories(spark: SparkSession, root: str) -> DataFrame:
    out = E.attach_categories(_places(spark, root), _t(spark, root, "sources"), _t(spark, root, "category_codes"))
    return out.select("ref", "source", "response_id", "ord", "categories", "category_labels")


def check_item_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_item_counts(_places(spark, root), _t(spark, root, "item_bounds"))


def check_required_fields(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_required_fields(_places(spark, root), _t(spark, root, "item_bounds"))


def source_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.source_quality_report(_places(spark, root), _t(spark, root, "item_bounds"))


# -- sinks -------------------------------------------------------------------------------------
def export_places_csv(spark: SparkSession, root: str) -> DataFrame:
    from placeflow.sources.sinks import export_places_csv as export
    from placeflow.session import new_run_dir

    path = new_run_dir(spark, "places-csv")
    return export(spark, D.dedup_by_ref(_places(spark, root)), path)


def merge_places_by_ref(spark: SparkSession, root: str) -> DataFrame:
    from placeflow.sources.sinks import merge_demo

    return merge_demo(spark, _places(spark, root))


def stream_dedup_by_ref(spark: SparkSession, root: str) -> DataFrame:
    from placeflow.streaming.dedup import stream_dedup_places

    return stream_dedup_places(spark, _places(spark, root))


def stream_ingest_captures(spark: SparkSession, root: str) -> DataFrame:
    from placeflow.streaming.ingest import stream_ingest

    return stream_ingest(spark, _inputs(spark, root, with_requests=True))


# -- end-to-end ingest -----------------------------------------------------------------------------
def _ingest(layout: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return I.ingest_layout(spark, _inputs(spark, root, with_requests=(layout == "bank_api")), layout)

    run.__name__ = f"ingest_{layout}"
    run.__doc__ = f"Captured {layout.replace('_', ' ')} pages to place records, written partitioned by source."
    return run


ingest_bakery_sections = _ingest("bakery_sections")
ingest_bank_api = _ingest("bank_api")
ingest_fuel_tables = _ingest("fuel_tables")
ingest_hotel_cards = _ingest("hotel_cards")
ingest_jeweller_tree = _ingest("jeweller_tree")
ingest_shoe_feed = _ingest("shoe_feed")
ingest_gas_table = _ingest("gas_table")
ingest_dealer_api = _ingest("dealer_api")
ingest_branch_table = _ingest("branch_table")


def ingest_all_sources(spark: SparkSession, root: str) -> DataFrame:
    from placeflow.plans.pipeline import ingest_all

    inp = _inputs(spark, root, with_requests=True)
    return ingest_all(spark, inp, _t(spark, root, "item_bounds"), _t(spark, root, "category_codes"))


# -- pages captured again --------------------------------------------------------------
def _recrawls(spark: SparkSession, root: str) -> I.Inputs:
    return I.Inputs(spread(_t(spark, root, "recrawl_captures")), _t(spark, root, "sources"), _t(spark, root, "country_codes"))


def track_places_without_ids(spark: SparkSession, root: str) -> DataFrame:
    """The same place recognised in successive crawl runs by what it lists, not by an id."""
    return T.track_places(spark, _recrawls(spark, root))


def infer_missing_states(spark: SparkSession, root: str) -> DataFrame:
    """The state of places that lack it, by other places in the same city and postal district."""
    return B.infer_missing_states(_places(spark, root))

"""Cleaning jobs: whole-table projections over extracted listing fields.

Every rule is a built-in column expression (regular expressions, splits,
higher-order array functions, arithmetic), so the jobs are narrow projections:
no shuffle and no Python.  Rules that differ by page layout take the layout
name; the table jobs join listing rows to their source's layout first.

Input columns follow the listing-fields table: ``name``, ``heading``,
``address``, ``city``, ``state``, ``postcode``, ``phone_text``, ``phone_cols``,
``std_code``, ``latitude``, ``longitude``, ``map_link``, ``hours``,
``website``, ``email_text`` and ``upstream_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeflow.functions import columns as C
from placeflow.operators.lookup import small

KEY = ["response_id", "ord"]


def with_layout(listing: DataFrame, sources: DataFrame, layouts: list[str] | None = None) -> DataFrame:
    """Listing rows with their source's layout (and fallbacks), limited to ``layouts``."""
    srcs = sources.select("source", "layout", "fallback_phone", "fallback_email")
    if layouts is not None:
        srcs = srcs.where(F.col("layout").isin(layouts))
    return listing.join(small(srcs, rows_of=sources), "source")


def by_layout(rules: dict[str, Column], default: Column | None = None) -> Column:
    """A CASE over ``layout`` choosing one rule per layout."""
    out = None
    for layout, rule in rules.items():
        cond = F.col("layout") == layout
        out = F.when(cond, rule) if out is None else out.when(cond, rule)
    return out if default is None else out.otherwise(default)


# -- text ------------------------------------------------------------------------
def clean_name(c: str | Column) -> Column:
    return C.trimmed_or_null(c)


def clean_address(c: str | Column) -> Column:
    return C.null_if_empty(C.collapse_ws(c))


def clean_text(listing: DataFrame) -> DataFrame:
    """Trimmed names, collapsed addresses and a lower-case punctuation-free word form."""
    address = clean_address("address")
    return listing.select(
        *KEY,
        clean_name("name").alias("name"),
        address.alias("address"),
        F.when(address.isNotNull(), C.word_form(address)).alias("address_words"),
    )


# -- addresses ------------------------------------------------------------------
def heading_address(heading: str | Column, address: str | Column) -> Column:
    """'<heading>, <address>' with trimmed parts; a missing part is skipped."""
    return C.null_if_empty(F.concat_ws(", ", C.trimmed_or_null(heading), C.trimmed_or_null(address)))


def address_with_postcode(address: str | Column, postcode: str | Column) -> Column:
    """'<address> <postcode without spaces>'; a missing part is skipped."""
    pc = C.null_if_empty(F.regexp_replace(C.col(postcode), r"(?U)\s", ""))
    return C.null_if_empty(F.concat_ws(" ", C.trimmed_or_null(address), pc))


def compose_addresses(listing: DataFrame, sources: DataFrame) -> DataFrame:
    rows = with_layout(listing, sources, ["bakery_sections", "bank_api"])
    addr = by_layout(
        {
            "bakery_sections": heading_address("heading", "address"),
            "bank_api": address_with_postcode("address", "postcode"),
        }
    )
    return rows.select(*KEY, addr.alias("addr_full"))


def _pieces(address: Column, sep: str = ",") -> Column:
    return F.split(address, sep)


def _trimmed_pieces(address: Column, sep: str = ",") -> Column:
    return F.transform(_pieces(address, sep), C.utrim)


def street_city(layout: str, address: str | Column) -> tuple[Column, Column]:
    """(street, city) from comma positions by the layout's rule; null when missing."""
    a = C.col(address)
    blank = C.is_blank(a)
    if layout == "bakery_sections":
        parts = _trimmed_pieces(a)
        street, city = C.nth_from_end(parts, 3), C.nth_from_end(parts, 2)
    elif layout == "fuel_tables":
        parts = _trimmed_pieces(a)
        street, city = C.nth(parts, 1), F.lower(C.nth_from_end(parts, 3))
    elif layout == "hotel_cards":
        parts = _trimmed_pieces(a, ", ")
        street = F.when(F.size(parts) >= 3, F.concat_ws(" ", C.nth(parts, 1), C.nth(parts, 2)))
        last = C.nth_from_end(parts, 1)
        city = C.utrim(F.when(F.instr(last, " - ") > 0, F.substring_index(last, " - ", 1)).otherwise(last))
    elif layout == "shoe_feed":
        parts = _pieces(F.regexp_replace(a, r"\r?\n|\r", " "))
        street, city = C.nth(parts, 1), F.lit(None).cast("string")
    else:
        raise ValueError(f"no street rule for layout {layout!r}")
    return F.when(~blank, street), F.when(~blank, city)


SPLIT_LAYOUTS = ["bakery_sections", "fuel_tables", "hotel_cards", "shoe_feed"]


def split_addresses(listing: DataFrame, sources: DataFrame) -> DataFrame:
    rows = with_layout(listing, sources, SPLIT_LAYOUTS)
    pairs = {lay: street_city(lay, "address") for lay in SPLIT_LAYOUTS}
    street = by_layout({k: v[0] for k, v in pairs.items()})
    city = by_layout({k: v[1] for k, v in pairs.items()})
    return rows.select(*KEY, street.alias("street"), city.alias("city"))


_SIX_DIGITS = r"(?U)(?<![\w])([0-9]{6})(?![\w])"


def six_digit_postcode(text: str | Column) -> Column:
    """The first run of exactly six digits bounded by non-word characters."""
    return C.null_if_empty(F.regexp_extract(C.col(text), _SIX_DIGITS, 1))


def postcode(layout: str, address: str | Column) -> Column:
    a = C.col(address)
    if layout == "shoe_feed":
        return six_digit_postcode(F.regexp_replace(a, r"\r?\n|\r", " "))
    if layout == "jeweller_tree":
        return six_digit_postcode(C.strip_tags(a))
    if layout == "fuel_tables":
        return C.null_if_empty(F.when(F.length(a) > 5, F.substring(a, -5, 5)).otherwise(a))
    if layout == "hotel_cards":
        last = C.nth_from_end(_pieces(a, ", "), 1)
        return C.null_if_empty(F.when(F.instr(last, " - ") > 0, C.utrim(F.substring(last, F.instr(last, " - ") + 3, 1 << 30))))
    raise ValueError(f"no postcode rule for layout {layout!r}")


POSTCODE_LAYOUTS = ["shoe_feed", "jeweller_tree", "fuel_tables", "hotel_cards"]


def extract_postcodes(listing: DataFrame, sources: DataFrame) -> DataFrame:
    rows = with_layout(listing, sources, POSTCODE_LAYOUTS)
    pc = by_layout({lay: postcode(lay, "address") for lay in POSTCODE_LAYOUTS})
    return rows.select(*KEY, pc.alias("postcode"))


def extract_house_numbers(listing: DataFrame) -> DataFrame:
    """First word of each non-blank address and whether it holds a digit."""
    first = F.regexp_extract(C.utrim("address"), r"(?U)^(\S+)", 1)
    return listing.where(~C.is_blank("address")).select(
        *KEY, first.alias("first_word"), first.rlike("[0-9]").alias("has_digit")
    )


def address_and_email(cell: str | Column, marker: str = "Email:") -> tuple[Column, Column]:
    """Split text once at ``marker``: (collapsed address, trimmed email)."""
    text = C.col(cell)
    pos = F.instr(text, marker)
    before = F.when(pos > 0, F.substring(text, F.lit(1), pos - 1)).otherwise(text)
    after = F.when(pos > 0, F.substring(text, pos + len(marker), F.lit(1 << 30)))
    return C.collapse_ws(before), C.trimmed_or_null(after)


def split_address_email(listing: DataFrame, sources: DataFrame) -> DataFrame:
    rows = with_layout(listing, sources, ["branch_table"])
    address, email = address_and_email(C.strip_tags("address"))
    return rows.select(*KEY, address.alias("address"), email.alias("email"))


# -- phones ---------------------------------------------------------------------------
def phones(layout: str, text: str | Column) -> Column:
    """Phone list from phone text by the layout's rule; empty pieces dropped."""
    t = C.col(text)
    if layout in ("bakery_sections", "fuel_tables"):
        out = F.array(C.digits_only(t))
    elif layout == "hotel_cards":
        out = F.transform(F.split(t, "/"), lambda p: F.regexp_replace(p, r"[-/ ]", ""))
    elif layout == "gas_table":
        out = F.array(F.regexp_replace(t, " ", ""))
    elif layout in ("shoe_feed", "branch_table"):
        out = F.array(t)
    else:
        raise ValueError(f"no phone rule for layout {layout!r}")
    return C.non_empty(F.when(t.isNotNull(), out))


NORMALIZE_PHONE_LAYOUTS = ["bakery_sections", "fuel_tables", "hotel_cards", "gas_table", "shoe_feed", "branch_table"]


def normalize_phones(listing: DataFrame, sources: DataFrame) -> DataFrame:
    rows = with_layout(listing, sources, NORMALIZE_PHONE_LAYOUTS)
    phone = by_layout({lay: phones(lay, "phone_text") for lay in NORMALIZE_PHONE_LAYOUTS})
    return rows.select(*KEY, phone.alias("phone"))


_TEXT_PHONE = r"(?U)\b([0-9]{3,5}[- ][0-9]{6,8})\b"


def phones_in_text(text: str | Column) -> Column:
    """Distinct digit strings of every 3-5 + 6-8 digit number, first-seen order."""
    found = F.regexp_extract_all(F.coalesce(C.col(text), F.lit("")), F.lit(_TEXT_PHONE), 1)
    return F.array_distinct(F.transform(found, C.digits_only))


def phones_from_columns(cols: str | Column) -> Column:
    return C.non_empty(C.col(cols))


def collect_phones(listing: DataFrame, sources: DataFrame) -> DataFrame:
    rows = with_layout(listing, sources, ["jeweller_tree", "dealer_api"])
    phone = by_layout({"jeweller_tree": phones_in_text("phone_text"), "dealer_api": phones_from_columns("phone_cols")})
    return rows.select(*KEY, phone.alias("phone"))


def area_coded_phones(text: str | Column, std_code: str | Column, fallback: str | Column) -> Column:
    """Each 2+ digit run prefixed by the area code; none gives [fallback] or []."""
    runs = F.regexp_extract_all(F.coalesce(C.col(text), F.lit("")), F.lit(r"([0-9]{2,})"), 1)
    code = F.coalesce(C.col(std_code), F.lit(""))
    fb = F.when(C.col(fallback).isNotNull(), F.array(C.col(fallback))).otherwise(F.array().cast("array<string>"))
    return F.when(F.size(runs) > 0, F.transform(runs, lambda r: F.concat(code, r))).otherwise(fb)


def prefix_area_codes(listing: DataFrame, sources: DataFrame) -> DataFrame:
    rows = with_layout(listing, sources, ["bank_api"])
    return rows.select(*KEY, area_coded_phones("phone_text", "std_code", "fallback_phone").alias("phone"))


# -- coordinates ------------------------------------------------------------------------
def convert_dms_coordinates(listing: DataFrame, sources: DataFrame) -> DataFrame:
    rows = with_layout(listing, sources, ["bank_api"])
    return rows.select(*KEY, C.dms_to_decimal("latitude").alias("lat"), C.dms_to_decimal("longitude").alias("lon"))


def _both(lat: Column, lon: Column) -> tuple[Column, Column]:
    ok = lat.isNotNull() & lon.isNotNull()
    return F.when(ok, lat), F.when(ok, lon)


def _pair_raw(a: Column, b: Column) -> tuple[Column, Column]:
    return C.plain_decimal(C.utrim(a)), C.plain_decimal(C.utrim(b))


def raw_coordinates(layout: str, latitude: str | Column = "latitude", longitude: str | Column = "longitude",
                    map_link: str | Column = "map_link") -> tuple[Column, Column]:
    """(lat, lon) by the layout's rule, each on its own (see ``coordinates``)."""
    link = C.col(map_link)
    if layout == "fuel_tables":
        m = r"@([^,@/]*),([^,@/]*)"
        return _pair_raw(F.regexp_extract(link, m, 1), F.regexp_extract(link, m, 2))
    if layout == "gas_table":
        piece = F.try_element_at(F.split(link, "/"), F.lit(6))
        dms = F.split(F.regexp_replace(piece, r"\\", ""), " ")
        two = F.size(dms) == 2
        lat_d = F.when(two, C.dms_to_decimal(F.try_element_at(dms, F.lit(1))))
        lon_d = F.when(two, C.dms_to_decimal(F.try_element_at(dms, F.lit(2))))
        lat_p, lon_p = _pair_raw(F.split_part(piece, F.lit(","), F.lit(1)), F.split_part(piece, F.lit(","), F.lit(2)))
        has_deg = F.instr(piece, "°") > 0
        return F.when(has_deg, lat_d).otherwise(lat_p), F.when(has_deg, lon_d).otherwise(lon_p)
    if layout == "hotel_cards":
        lat = C.col(latitude)
        return _pair_raw(F.split_part(lat, F.lit(","), F.lit(1)), F.split_part(lat, F.lit(","), F.lit(2)))
    if layout in ("jeweller_tree", "shoe_feed"):
        return C.plain_decimal(C.col(latitude)), C.plain_decimal(C.col(longitude))
    raise ValueError(f"no coordinate rule for layout {layout!r}")


def coordinates(layout: str, latitude: str | Column = "latitude", longitude: str | Column = "longitude",
                map_link: str | Column = "map_link") -> tuple[Column, Column]:
    """(lat, lon) by the layout's rule; both null unless both are valid numbers."""
    return _both(*raw_coordinates(layout, latitude, longitude, map_link))


COORD_LAYOUTS = ["fuel_tables", "gas_table", "hotel_cards", "jeweller_tree", "shoe_feed"]


def extract_coordinates(listing: DataFrame, sources: DataFrame) -> DataFrame:
    """Coordinates of every listing row of the coordinate-bearing layouts.

    The per-layout values are computed in one projection and the
    both-or-neither rule in a second one over those columns, so each value's
    expression is generated and evaluated once.
    """
    rows = with_layout(listing, sources, COORD_LAYOUTS)
    pairs = {lay: raw_coordinates(lay) for lay in COORD_LAYOUTS}
    lat = by_layout({k: v[0] for k, v in pairs.items()})
    lon = by_layout({k: v[1] for k, v in pairs.items()})
    raw = rows.select(*KEY, lat.alias("_lat"), lon.alias("_lon"))
    both_lat, both_lon = _both(F.col("_lat"), F.col("_lon"))
    return raw.select(*KEY, both_lat.alias("lat"), both_lon.alias("lon"))


# -- hours and links ------------------------------------------------------------------------
def normalize_opening_hours(listing: DataFrame, sources: DataFrame) -> DataFrame:
    rows = with_layout(listing, sources, ["shoe_feed"])
    return rows.select(*KEY, C.opening_hours_24h("hours").alias("opening_hours"))


def normalize_store_urls(listing: DataFrame, sources: DataFrame) -> DataFrame:
    rows = with_layout(listing, sources, ["dealer_api"])
    return rows.select(*KEY, C.store_url("website").alias("store_url"))


# -- fallbacks and ids --------------------------------------------------------------------------
def fill_fallbacks(places: DataFrame, sources: DataFrame) -> DataFrame:
    """Null or blank emails and empty phone lists take the chain's fallback values."""
    srcs = sources.select("source", F.lit(True).alias("_known"), "fallback_email", "fallback_phone")
    rows = places.join(small(srcs, rows_of=sources), "source", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    email = F.when(known & C.is_blank("email"), F.col("fallback_email")).otherwise(F.col("email"))
    fb_phone = F.when(F.col("fallback_phone").isNotNull(), F.array("fallback_phone")).otherwise(F.array().cast("array<string>"))
    empty_phone = F.coalesce(F.size("phone") <= 0, F.lit(True))
    phone = F.when(known & empty_phone, fb_phone).otherwise(F.col("phone"))
    return rows.select("ref", "source", *KEY, email.alias("email"), phone.alias("phone"))


UPSTREAM_ID_LAYOUTS = ("bank_api", "dealer_api")


def place_ref(layout: Column, upstream_id: Column, source: Column, response_id: Column, ord_: Column) -> Column:
    """The trimmed upstream id for API layouts, else a stable hash of the position."""
    use_upstream = layout.isin(*UPSTREAM_ID_LAYOUTS) & ~C.is_blank(upstream_id)
    return F.when(F.coalesce(use_upstream, F.lit(False)), C.utrim(upstream_id)).otherwise(
        C.position_ref(source, response_id, ord_)
    )


def assign_refs(listing: DataFrame, sources: DataFrame) -> DataFrame:
    rows = listing.join(small(sources.select("source", "layout"), rows_of=sources), "source", "left")
    ref = place_ref(F.col("layout"), F.col("upstream_id"), F.col("source"), F.col("response_id"), F.col("ord"))
    return rows.select(*KEY, "source", ref.alias("ref"))

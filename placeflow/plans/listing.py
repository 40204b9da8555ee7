"""Place records from extracted listing fields.

The listing-fields table holds each record's raw field text as extraction
delivered it.  This job applies every layout's cleaning rules to those
fields at once (one CASE per field over the source's layout), conforms the
result to the typed place record, assigns refs and stamps chain data.  It is
a pure projection plus joins to per-source lookups: no shuffle of the listing
rows, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeflow.functions import columns as C
from placeflow.operators import clean as K
from placeflow.operators.enrich import chain_lookup
from placeflow.operators.lookup import small
from placeflow.operators.places import conform_places, issues_for
from placeflow.schema import PLACE_COLUMNS



def _pairs(rules: dict[str, tuple[Column, Column]]) -> tuple[Column, Column]:
    return (
        K.by_layout({k: v[0] for k, v in rules.items()}),
        K.by_layout({k: v[1] for k, v in rules.items()}),
    )


def listing_mapping() -> tuple[dict[str, Column], dict[str, Column]]:
    """Place fields from listing columns, per layout; and the checks for issues."""
    fallback_email = F.when(C.is_blank("email_text"), F.col("fallback_email")).otherwise(F.col("email_text"))
    branch_addr, branch_email = K.address_and_email(C.strip_tags("address"))
    branch_name = F.when(~C.is_blank("upstream_id"), F.concat_ws(" ", "name", "upstream_id")).otherwise(F.col("name"))
    jeweller_addr = C.null_if_empty(C.words_only(C.strip_tags("address")))
    street, city = _pairs(
        {
            "bakery_sections": K.street_city("bakery_sections", "address"),
            "fuel_tables": K.street_city("fuel_tables", "address"),
            "hotel_cards": K.street_city("hotel_cards", "address"),
            "shoe_feed": (K.street_city("shoe_feed", "address")[0], F.col("city")),
            "dealer_api": (F.lit(None).cast("string"), F.col("city")),
            "bank_api": (F.lit(None).cast("string"), F.col("city")),
            "gas_table": (F.lit(None).cast("string"), F.col("city")),
            "jeweller_tree": (F.lit(None).cast("string"), F.col("city")),
            "branch_table": (F.lit(None).cast("string"), F.col("city")),
        }
    )
    # Coordinates come from the two columns added by ``with_raw_coordinates``;
    # a point needs both values, except bank angles, which convert one by one.
    keep = (F.col("layout") == "bank_api") | (F.col("_lat").isNotNull() & F.col("_lon").isNotNull())
    lat, lon = F.when(keep, F.col("_lat")), F.when(keep, F.col("_lon"))
    mapping = {
        "name": K.by_layout({"branch_table": branch_name}, C.trimmed_or_null("name")),
        "addr_full": K.by_layout(
            {
                "bakery_sections": K.heading_address("heading", "address"),
                "bank_api": K.address_with_postcode("address", "postcode"),
                "branch_table": F.concat_ws(" ", branch_addr, branch_name),
                "jeweller_tree": jeweller_addr,
            },
            F.col("address"),
        ),
        "street": street,
        "city": city,
        "state": F.col("state"),
        "postcode": K.by_layout(
            {
                "bank_api": F.col("postcode"),
                "fuel_tables": K.postcode("fuel_tables", "address"),
                "hotel_cards": K.postcode("hotel_cards", "address"),
                "shoe_feed": K.postcode("shoe_feed", "address"),
                "jeweller_tree": K.six_digit_postcode(jeweller_addr),
            }
        ),
        "phone": K.by_layout(
            {
                "bakery_sections": K.phones("bakery_sections", "phone_text"),
                "fuel_tables": C.non_empty(F.array(C.digits_only("fallback_phone"))),
                "hotel_cards": K.phones("hotel_cards", "phone_text"),
                "gas_table": K.phones("gas_table", "phone_text"),
                "shoe_feed": K.phones("shoe_feed", "phone_text"),
                "branch_table": K.phones("branch_table", "phone_text"),
                "jeweller_tree": K.phones_in_text("phone_text"),
                "dealer_api": K.phones_from_columns("phone_cols"),
                "bank_api": K.area_coded_phones("phone_text", "std_code", "fallback_phone"),
            },
            F.array().cast("array<string>"),
        ),
        "email": K.by_layout(
            {
                "bank_api": fallback_email,
                "dealer_api": fallback_email,
                "fuel_tables": F.col("fallback_email"),
                "branch_table": branch_email,
            },
            F.col("email_text"),
        ),
        "store_url": K.by_layout({"dealer_api": C.store_url("website"), "hotel_cards": F.col("website")}),
        "opening_hours": K.by_layout({"shoe_feed": C.opening_hours_24h("hours")}),
        "lat": lat,
        "lon": lon,
        "website": F.col("source_website"),
        "ref": K.place_ref(F.col("layout"), F.col("upstream_id"), F.col("source"), F.col("response_id"), F.col("ord")),
    }
    checks = {"lat": lat.isNull(), "lon": lon.isNull(), "name": C.is_blank("name")}
    return mapping, checks


def with_raw_coordinates(rows: DataFrame) -> DataFrame:
    """Add each row's latitude and longitude by its layout's rule, each on its own.

    The both-or-neither rule is applied later over these two columns, so the
    coordinate expressions are generated and evaluated once per row.
    """
    fuel_lat, fuel_lon = K.raw_coordinates("fuel_tables")
    lat, lon = _pairs(
        {
            "fuel_tables": (F.abs(fuel_lat), fuel_lon),
            "gas_table": K.raw_coordinates("gas_table"),
            "hotel_cards": K.raw_coordinates("hotel_cards"),
            "jeweller_tree": K.raw_coordinates("jeweller_tree"),
            "shoe_feed": K.raw_coordinates("shoe_feed"),
            "bank_api": (C.dms_to_decimal("latitude"), C.dms_to_decimal("longitude")),
        }
    )
    return rows.withColumns({"_lat": lat, "_lon": lon})


def listing_places(listing: DataFrame, sources: DataFrame, countries: DataFrame) -> DataFrame:
    srcs = sources.select(
        "source", "layout", F.col("website").alias("source_website"), "fallback_email", "fallback_phone"
    )
    rows = with_raw_coordinates(listing.join(small(srcs, rows_of=sources), "source", "left"))
    mapping, checks = listing_mapping()
    places = conform_places(rows, mapping, issues_for(checks))
    chain = chain_lookup(sources, countries)
    stamped = places.drop("chain_id", "chain_name", "brand", "country").join(small(chain, rows_of=sources), "source", "left")
    return stamped.select(*PLACE_COLUMNS)

"""Table schemas: captures, requests, listing fields and the place record."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
STR_ARRAY = T.ArrayType(S)
STR_MAP = T.MapType(S, S)

CAPTURES = T.StructType(
    [
        T.StructField("response_id", L),
        T.StructField("source", S),
        T.StructField("stage", S),
        T.StructField("request_key", S),
        T.StructField("url", S),
        T.StructField("body", S),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("source", S),
        T.StructField("stage", S),
        T.StructField("method", S),
        T.StructField("url", S),
        T.StructField("form", STR_MAP),
        T.StructField("context", STR_MAP),
        T.StructField("request_key", S),
    ]
)
REQUEST_COLUMNS = [f.name for f in REQUESTS.fields]

# The 22 fields of a place record, in declaration order, with their types.
PLACE_FIELDS = [
    ("ref", S),
    ("lat", D),
    ("lon", D),
    ("name", S),
    ("addr_full", S),
    ("housenumber", S),
    ("street", S),
    ("city", S),
    ("state", S),
    ("postcode", S),
    ("country", S),
    ("phone", STR_ARRAY),
    ("website", S),
    ("store_url", S),
    ("email", S),
    ("opening_hours", S),
    ("brand", S),
    ("chain_id", S),
    ("chain_name", S),
    ("categories", STR_ARRAY),
    ("brand_wikidata", S),
    ("extras", STR_MAP),
]
PLACE_FIELD_NAMES = [n for n, _ in PLACE_FIELDS]
PLACE_STRING_FIELDS = [n for n, t in PLACE_FIELDS if isinstance(t, T.StringType)]

# Working columns carried next to the record: where it came from and what failed.
WORK_FIELDS = [("source", S), ("response_id", L), ("ord", L), ("issues", STR_ARRAY)]
PLACE_COLUMNS = PLACE_FIELD_NAMES + [n for n, _ in WORK_FIELDS]
PLACES = T.StructType([T.StructField(n, t) for n, t in PLACE_FIELDS + WORK_FIELDS])

# place_records also carries its arrival time.
PLACE_RECORD_COLUMNS = PLACE_COLUMNS + ["seen_at"]

# The eleven columns of the exported sample file, in its order.
EXPORT_COLUMNS = ["ref", "chain_id", "chain_name", "name", "email", "city", "addr_full", "phone", "lat", "lon", "website"]

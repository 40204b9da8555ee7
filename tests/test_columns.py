"""Column rules on small rows built here, including odd values."""

import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeflow.functions import columns as C
from placeflow.operators import clean as K


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", T.StringType())]))
    return [r[0] for r in df.select(expr(F.col("v")).cast(dtype)).collect()]


def test_dms(spark):
    vals = ["10°31’12", "10°31’12”", "33°52'4.8\"S", "-33°52'4.8\"", "78.146", " 11° 39’ 36", "", None, "abc", "12°x"]
    got = one_col(spark, vals, C.dms_to_decimal, "double")
    assert got[0] == pytest.approx(10.52) and got[1] == pytest.approx(10.52)
    assert got[2] == pytest.approx(-33.868) and got[3] == pytest.approx(-33.868)
    assert got[4] == 78.146
    assert got[5] == pytest.approx(11.66)
    assert got[6:] == [None, None, None, None]
    last = one_col(spark, ["10°12", "-10°12S", "10°12\"", "10°12'30"], C.dms_to_decimal, "double")
    assert last == [10.2, 10.2, 10.003333, 10.208333]


def test_plain_decimals(spark):
    assert one_col(spark, ["12.5", "12.5\n", "-3", "1e5", "NaN", ".5"], C.plain_decimal, "double") == [12.5, None, -3.0, None, None, None]


def test_opening_hours(spark):
    vals = ["10:30 AM to 9.00 PM", "10:00 AM - 9:00 PM", "11:00 AM to 12:00 AM", "10 AM to 9 PM", None,
            "9:00 am to 12:30 pm", "21:00 PM to 9:00 PM"]
    got = one_col(spark, vals, C.opening_hours_24h)
    assert got == ["Mo-Su 10:30-21:00", "Mo-Su 10:00-21:00", "Mo-Su 11:00-00:00", None, None,
                   "Mo-Su 09:00-12:30", "Mo-Su 21:00-21:00"]


def test_store_urls(spark):
    vals = ["example.com", "www.example.com", "https://example.com", " HTTP://x.example ", "", None]
    got = one_col(spark, vals, C.store_url)
    assert got == ["http://www.example.com", "http://www.example.com", "https://example.com", "HTTP://x.example",
                   None, None]


def test_six_digit_postcode(spark):
    vals = ["7 Mall Road Karnal 132001", "Pune 4110011", "Pune411001", "PIN-680020 x", None, "a 123456b"]
    got = one_col(spark, vals, K.six_digit_postcode)
    assert got == ["132001", None, None, "680020", None, None]


def test_phones_in_text(spark):
    vals = ["0487-2000001 / 0487 2000001, 90000-00001", None, "call 12345-1234567 or 0487-2000001", "0487\n2000001"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(K.phones_in_text("v")).collect()]
    assert got == [["04872000001"], [], ["123451234567", "04872000001"], []]


def test_area_codes(spark):
    df = spark.createDataFrame(
        [("Phone 2000001/12, 5", "0487", "1800"), ("none", "0487", "1800"), ("none", "0487", None), ("55", None, None)],
        "t string, code string, fb string",
    )
    got = [r[0] for r in df.select(K.area_coded_phones("t", "code", "fb")).collect()]
    assert got == [["04872000001", "048712"], ["1800"], [], ["55"]]


def test_request_key_matches_python_repr(spark):
    # Made-up requests, including a quote and a non-ASCII form value.
    rows = [
        ("GET", "https://a.example/x?run=0", None),
        ("POST", "https://a.example/s?run=0", {"page": "1", "region": "S00"}),
        ("POST", "https://a.example/s", {"city": "o'hara & co", "category": "dealer"}),
        ("POST", "https://a.example/s", {"city": "गढ़ढ़", "b": 'say "hi"'}),
    ]
    df = spark.createDataFrame(rows, "method string, url string, form map<string,string>")
    got = [r[0] for r in df.select(C.request_key("method", "url", "form")).collect()]
    want = [hashlib.md5(f"{m}|{u}|{sorted((f or {}).items())}".encode()).hexdigest() for m, u, f in rows]
    assert got == want


def test_percent_encode(spark):
    from urllib.parse import quote

    vals = ["Quaba Pradesh", "a&b", "वकोको", "x*y~z+1"]
    got = one_col(spark, vals, C.percent_encode)
    assert got == [quote(v, safe="") for v in vals]


def test_word_form_keeps_marks(spark):
    got = one_col(spark, ["No. 5, Palace Rd.  PIN-680020", "गढ़ढ़, Buéneltri!"], C.word_form)
    assert got == ["no 5 palace rd pin 680020", "गढ़ढ़ buéneltri"]


def test_url_parts(spark):
    df = spark.createDataFrame([("HTTPS://WWW.A.example/loc/x?p=1#top",), ("not a url",)], "u string")
    got = df.select(C.url_host("u"), C.url_path_query("u"), C.drop_fragment("u")).collect()
    assert tuple(got[0]) == ("www.a.example", "/loc/x?p=1", "HTTPS://WWW.A.example/loc/x?p=1")
    assert got[1][0] is None

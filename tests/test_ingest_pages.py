"""Layout jobs on small made-up pages: each page shape and its odd variants."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from placeflow.plans.ingest import Inputs, ingest_layout
from placeflow.schema import CAPTURES

SOURCES = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("source", "layout", "brand", "chain_id", "chain_name")]
    + [T.StructField("countries", T.ArrayType(T.StringType()))]
    + [T.StructField(n, T.StringType()) for n in ("website", "fallback_email", "fallback_phone")]
)


def inputs(spark, layout, bodies, stage="list"):
    # Made-up chain and captures for the test.
    src = spark.createDataFrame(
        [("t1", layout, "Test Brand", "101", "Test Chain", [" norvane"], "https://www.t.example", "care@t.example",
          "1800 000 0009")],
        SOURCES,
    )
    countries = spark.createDataFrame([("NV", "NVN", "Norvane")], "alpha_2 string, alpha_3 string, name string")
    when = dt.datetime(2026, 2, 1)
    caps = spark.createDataFrame(
        [(i + 1, "t1", stage, f"k{i}", f"https://www.t.example/p{i}", b, when) for i, b in enumerate(bodies)], CAPTURES
    )
    return Inputs(captures=caps, sources=src, countries=countries)


def run(spark, layout, bodies, stage="list"):
    rows = ingest_layout(spark, inputs(spark, layout, bodies, stage), layout).orderBy("response_id", "ord").collect()
    return [r.asDict() for r in rows]


def test_gas_table(spark):
    body = (
        '<html><body><div><div class="col-md-8"><ul><li><i class="fa fa-phone"></i><a>1800 000 0001</a></li></ul></div>'
        '<table class="table table-bordered table-striped"><tr><th>No</th></tr>'
        "<tr><td>1</td><td>Hill CNG</td><td>Ambegaon</td><td>PMC</td><td>Highway 48</td>"
        '<td><a href="https://maps.example.com/maps/place/18°27\'27.3&quot;N 73°49\'44.2&quot;E/">Map</a></td></tr>'
        "<tr><td>2</td><td>Lake CNG</td><td>Moshi</td><td>PCMC</td><td>Ring Road</td>"
        '<td><a href="https://maps.example.com/maps/place/18.6140007, 73.7495616">Map</a></td></tr></table>'
        "<footer><div><p><a>care@example.com</a></p></div></footer></div></body></html>"
    )
    a, b = run(spark, "gas_table", [body])
    assert a["phone"] == ["18000000001"] and a["email"] == "care@example.com"
    assert a["addr_full"] == "Ambegaon PMC Highway 48" and a["city"] == "Ambegaon" and a["name"] == "Hill CNG"
    assert (a["lat"], a["lon"]) == (pytest.approx(18.457583), pytest.approx(73.828944))
    assert (b["lat"], b["lon"]) == (18.6140007, 73.7495616)
    assert a["country"] == "NVN" and a["chain_id"] == "101" and len(a["ref"]) == 32


def test_bakery_sections(spark):
    body = (
        '<html><body><div class="section group"><div class="col_4"><div class="store_header"><a> First </a></div>'
        '<div class="store_address">Pala, 686575</div></div></div>'
        '<h3 class="division_header">Kottayam</h3>'
        '<div class="section group"><div class="col_4"><div class="store_header"><a> Central </a></div>'
        '<div class="store_address">Shop 4, Market Road, Pala, 686575</div>'
        '<a href="tel:+91-4822-000001">Call</a></div></div>'
        '<div class="section group"><div class="col_4"><div class="store_header"><a> Central </a></div>'
        '<div class="store_address">Other, Road, Town, 1</div></div></div>'
        '<div class="section group"><div class="col_4"><div class="store_header"><a>  </a></div>'
        '<div class="store_address">Blank</div></div></div></body></html>'
    )
    rows = run(spark, "bakery_sections", [body])
    assert [r["name"] for r in rows] == ["First", "Central"]
    first, central = rows
    assert first["addr_full"] == "Pala, 686575" and first["street"] is None and first["city"] == "Pala"
    assert central["addr_full"] == "Kottayam, Shop 4, Market Road, Pala, 686575"
    assert central["street"] == "Market Road" and central["city"] == "Pala" and central["phone"] == ["914822000001"]
    assert central["ord"] == 1 and central["postcode"] is None


def test_bank_api(spark):
    body = (
        '{"atmsAndBranches": [{"id": 7, "name": "Salem Main", "address1": "12", "address2": "Fort Road", '
        '"address3": "", "address4": "Salem", "address5": null, "pincode": "636 001", "ifsc_code": "TEST0000007", '
        '"city": "Salem", "state": "Tamil Nadu", "std_code": "0427", "phone": "2000001/2000002", "email": "", '
        '"latitude": "11° 39’ 36", "longitude": "78.146"}]}'
    )
    (r,) = run(spark, "bank_api", [body, '{"atmsAndBranches": [{"id": 8'], stage="branches")
    assert r["ref"] == "7" and r["street"] == "12 Fort Road"
    assert r["addr_full"] == "12 Fort Road Salem 636001, TEST0000007"
    assert r["phone"] == ["04272000001", "04272000002"] and r["email"] == "care@t.example"
    assert (r["lat"], r["lon"]) == (pytest.approx(11.66), 78.146) and r["postcode"] == "636 001"


def test_shoe_feed(spark):
    body = (
        'var stores = [{"format": "Showroom", "description": "7 Mall Road,\\nKarnal 132001", "city": "Karnal", '
        '"lat": "29.69", "lng": "76.98", "phone_no": "0184-2000001", "store_time": "10:30 AM to 9.00 PM"}, '
        '{"format": "B", "description": null, "city": "X", "lat": "", "lng": "", "phone_no": "1", "store_time": null}];'
    )
    a, b = run(spark, "shoe_feed", [body, "stores = [{broken"])
    assert a["name"] == "Showroom" and a["street"] == "7 Mall Road" and a["postcode"] == "132001"
    assert a["opening_hours"] == "Mo-Su 10:30-21:00" and a["phone"] == ["0184-2000001"]
    assert b["addr_full"] is None and b["street"] is None and b["lat"] is None and b["opening_hours"] is None


def test_dealer_api(spark):
    body = (
        '{"list": [{"dealercode": "D1", "dealername": "Coast Motors", "dealeraddress": "12A River Road 403001", '
        '"location": "River Road", "cityname": "Panaji", "statename": "Goa", "dealerphone1": "2000001", '
        '"dealerphone2": "", "dealerphone3": null, "dealerphone4": "", "dealerphone5": "2000005", '
        '"website": "example.com", "dealeremail": ""}]}'
    )
    rows = run(spark, "dealer_api", [body, '{"list": []}', "{}"], stage="dealers")
    assert len(rows) == 1
    r = rows[0]
    assert r["ref"] == "D1" and r["phone"] == ["2000001", "2000005"] and r["store_url"] == "http://www.example.com"
    assert r["email"] == "care@t.example" and r["lat"] is None and r["city"] == "Panaji"


def test_branch_table(spark):
    body = (
        '<table><tr class="NormalText"><td>Main</td><td>Ghaziabad</td>'
        "<td>1 Station   Road <br>Email: <a>main@example.com</a></td><td>TEST0000001</td><td>0120-2000001</td></tr>"
        '<tr class="Header"><td>x</td></tr>'
        '<tr class="NormalText"><td>Side</td><td>Town</td><td>2 Lane</td><td></td><td>1</td></tr></table>'
    )
    a, b = run(spark, "branch_table", [body])
    assert a["name"] == "Main TEST0000001" and a["addr_full"] == "1 Station Road Main TEST0000001"
    assert a["email"] == "main@example.com" and a["phone"] == ["0120-2000001"] and a["city"] == "Ghaziabad"
    assert b["name"] == "Side" and b["email"] is None and b["ord"] == 1


def test_hotel_and_jeweller(spark):
    hotel = (
        '<div class="hotel-list-item"><div class="hotel-list-name">Lake View</div>'
        '<div class="hotel-list-addess"><a>Plot 9, Ring Road, Pune - 411057</a></div>'
        '<div class="hotel-list-number"><a>+91 20-0000 0001</a></div>'
        '<div class="hotelemapdata" data-link="https://example.com/h/1" data-location="18.59, 73.76"></div></div>'
        '<div class="hotel-list-item"><div class="hotel-list-name">Tiny</div>'
        '<div class="hotel-list-addess"><a>Pune</a></div></div>'
    )
    a, b = run(spark, "hotel_cards", [hotel])
    assert (a["street"], a["city"], a["postcode"]) == ("Plot 9 Ring Road", "Pune", "411057")
    assert a["phone"] == ["+912000000001"] and (a["lat"], a["lon"]) == (18.59, 73.76)
    assert a["store_url"] == "https://example.com/h/1"
    assert (b["street"], b["city"], b["postcode"], b["lat"]) == (None, "Pune", None, None)
    tree = (
        '<ul class="do-locator-menu"><li><a data-toggle="collapse">India</a><ul>'
        '<li><a>Kerala</a><ul class="placeList"><li><a>Central</a><ul class="storeList"><li>'
        '<a data-lat="10.52" data-lng="76.21"><h6>Round North</h6><b>Thrissur</b>No. 5, Palace Rd.<br>PIN-680020<br>'
        "0487-2000001<br>0487 2000001</a></li></ul></li></ul></li></ul></li></ul>"
    )
    (j,) = run(spark, "jeweller_tree", [tree])
    assert (j["name"], j["state"], j["city"], j["postcode"]) == ("Round North", "Kerala", "Thrissur", "680020")
    assert j["phone"] == ["04872000001"]
    assert j["addr_full"] == "No 5 Palace Rd PIN 680020 0487 2000001 0487 2000001"


def test_fuel_tables(spark):
    body = (
        '<div class="elementor-element elementor-widget elementor-widget-toggle">'
        "<table><tr><th>Estación</th></tr>"
        "<tr><td>Centro</td><td>Calle 60 100, Mérida, Yucatán, C.P. 97000</td>"
        '<td><a href="https://maps.example.com/maps/@-20.97,-89.62,17z">Mapa</a></td></tr>'
        "<tr><td>Empty</td><td></td></tr></table></div>"
        "<table><tr><td>Outside</td><td>a, b, c, d</td></tr></table>"
    )
    a, b = run(spark, "fuel_tables", [body])
    assert (a["street"], a["city"], a["postcode"]) == ("Calle 60 100", "mérida", "97000")
    assert (a["lat"], a["lon"]) == (20.97, -89.62) and a["phone"] == ["18000000009"]
    assert (b["street"], b["city"], b["postcode"], b["lat"]) == (None, None, None, None)


def test_layouts_without_captures_give_no_places(spark):
    for layout in ("gas_table", "bank_api"):
        assert list(run(spark, layout, [])) == []

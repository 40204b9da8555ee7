"""Reading bodies: lenient HTML, strict JSON, numbers as written.  All pages are made up for the test."""

from pyspark.sql import functions as F

from placeflow.functions import pages
from placeflow.functions.json_text import as_written, json_readable, read_json, text_maps

ROW = "<tr><td>1</td></tr>"


def test_unclosed_elements_cost_no_table_rows():
    for body in (f"<div><table>{ROW}</table>", f"<div><span><table>{ROW}</table></div>", f"<div><table>{ROW}</div>"):
        assert pages.table_rows(body) == [(None, ["1"], [None])]


def test_cut_off_pages_are_unreadable():
    assert pages.table_rows(f"<table>{ROW}<tr><td>2") is None
    assert pages.table_rows(f"<table>{ROW}</table><a hre") is None
    assert pages.section_nodes('<div class="col_4"><div class="store_header">O') is None
    assert pages.hotel_cards('<div class="hotel-list-item"><div class="hotel-list-name">Lake') is None
    assert pages.store_tree('<ul class="storeList"><li><a>x</a>') is None
    assert pages.select_options('<select id="s"><option value="1">A', "s") is None


def test_store_blocks_of_every_column_class():
    body = "".join(f'<div class="{c}"><p class="store_header">{c}</p></div>' for c in ("col", "col_2", "col_3", "col_5", "col_6", "row"))
    assert [n[2] for n in pages.section_nodes(body)] == ["col", "col_2", "col_3", "col_5", "col_6"]


def test_links_anywhere_inside_a_store_item():
    body = (
        '<ul><li><a>Kerala</a><ul class="placeList"><li><a>Central</a><ul class="storeList">'
        '<li><div><a data-lat="1"><h6>North</h6><b>Thrissur</b>Road 1</a></div></li></ul></li></ul></li></ul>'
    )
    assert pages.store_tree(body) == [("Kerala", "Central", "North", "Thrissur", ["Road 1"], "1", None)]


def test_hotel_address_and_its_link():
    body = '<div class="hotel-list-item"><div class="hotel-list-addess">Address: <a>Plot 9, Pune</a></div></div>'
    ((_, address, _, _, _, link),) = pages.hotel_cards(body)
    assert (address, link) == ("Address: Plot 9, Pune", "Plot 9, Pune")


def test_json_is_readable_only_as_a_whole(spark):
    readable = ['{"a": 1}', " [1, 2] ", "[]", "{}", '[{"a": "]}"}]']
    damaged = ['{"a": 1} x', '{"a": 1}]', '{"a": 1}}', "[1]; var b=[2];", "[1], [2]", '{"a": 1}, "b": 2', '[{"a": 1}', "", "7", None]
    rows = spark.createDataFrame([(t,) for t in readable + damaged], "t string").select("t", json_readable(F.col("t")).alias("ok")).collect()
    assert {r["t"] for r in rows if r["ok"]} == set(readable)


def test_numbers_keep_their_spelling(spark):
    text = r'[{"a": 10.50, "b": 1e3, "c": "5, 6", "d": null, "e": -0.0, "f": {"x": [1.0, "2"]}, "g": "say \"7\"", "h9": true}]'
    one = spark.createDataFrame([(text,)], "t string")
    fields = one.select(text_maps(read_json(F.col("t"), "array<map<string,string>>"))[0].alias("m")).first()["m"]
    assert fields == {"a": "10.50", "b": "1e3", "c": "5, 6", "d": None, "e": "-0.0", "f": '{"x":[1.0,"2"]}', "g": 'say "7"', "h9": "true"}
    # Many strings between two numbers must not exhaust the matcher's stack.
    long = '{"v": [' + '"word",' * 50_000 + "2.50]}"
    values = read_json(F.col("t"), "struct<v:array<string>>")["v"]
    assert spark.createDataFrame([(long,)], "t string").select(as_written(F.element_at(values, -1)).alias("v")).first()["v"] == "2.50"

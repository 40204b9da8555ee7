"""Crawl replay invariants on the small tables."""

from datetime import datetime

from placeflow import queries as Q
from placeflow.operators import requests as R
from placeflow.plans.crawl import captured_links
from placeflow.schema import CAPTURES, REQUESTS


def test_crawl_replay_invariants(spark, small_dir):
    out = Q.crawl_to_fixpoint(spark, small_dir)
    rows = out.collect()
    assert rows
    levels = sorted({r.level for r in rows})
    assert levels == list(range(len(levels)))
    # Each request identity is reached once, at the first level that finds it.
    ident = [(r.source, r.method, r.url, tuple(sorted((r.form or {}).items()))) for r in rows]
    assert len(ident) == len(set(ident))
    # Reported captures exist, belong to the request's source and are flagged.
    caps = {r.response_id: r.source for r in spark.read.parquet(f"{small_dir}/captures.parquet").select("response_id", "source").collect()}
    for r in rows:
        assert r.captured == (r.response_id is not None)
        if r.captured:
            assert caps[r.response_id] == r.source
    # Later levels exist only below captured pages of the level before.
    captured_levels = {r.level for r in rows if r.captured}
    for lvl in levels[1:]:
        assert lvl - 1 in captured_levels
    # The replay reaches the deepest stages the captures hold, and every
    # source with a captured request that domain and robots rules permit,
    # including those whose first page answers an API request at the seed URL.
    stages = {r.stage for r in rows if r.captured}
    assert {"branches", "dealers"} <= stages
    read = lambda t: spark.read.parquet(f"{small_dir}/{t}.parquet")
    permitted = R.filter_robots(R.filter_allowed_domains(read("crawl_requests"), read("sources")), read("robots_rules"))
    captured = permitted.join(read("captures").select("source", "request_key"), ["source", "request_key"], "left_semi")
    assert {r.source for r in captured.select("source").distinct().collect()} <= {r.source for r in rows if r.captured}


def test_links_come_from_the_latest_captures_only(spark):
    # Made-up lists: the second capture of the request replaces the first.
    old, new = datetime(2024, 1, 1), datetime(2024, 1, 2)
    url = "https://bank.example/states"
    captures = spark.createDataFrame(
        [
            (1, "bank", "cities", "k", url, '{"data": [{"a": "Gone"}]}', old),
            (2, "bank", "cities", "k", url, '{"data": [{"a": "Pune", "b": "Goa"}]}', new),
            (3, "bank", "branches", "b", url, '{"data": [{"a": "not a list of links"}]}', new),
            (4, "bank", "cities", "torn", url, '{"data": [{"a": "Torn"', new),
        ],
        CAPTURES,
    )
    issued = spark.createDataFrame([("bank", "cities", "GET", url, None, {"state": "MH"}, "k")], REQUESTS)
    sources = spark.createDataFrame([("bank", "bank_api", "https://www.bank.example/")], "source string, layout string, website string")
    links = captured_links(captures, R.latest_captures(captures.drop("body")), issued, sources)
    got = sorted((r.response_id, r.domain, r.stage, r.value, r.state) for r in links.collect())
    assert got == [(2, "bank.example", "cities", "Goa", "MH"), (2, "bank.example", "cities", "Pune", "MH")]

"""Request-table jobs against brute-force Python versions over the small tables."""

import json
from urllib.parse import urlsplit

import pyarrow.parquet as pq

from placeflow import queries as Q


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def as_map(v):
    return dict(v) if v is not None else None


def strip_fragment(url):
    return url.split("#", 1)[0]


def identity(r):
    return (r["source"], r["method"], strip_fragment(r["url"]), tuple(sorted((as_map(r["form"]) or {}).items())))


def test_latest_captures(spark, small_dir):
    caps = table(small_dir, "captures")
    best = {}
    for c in caps:
        k = (c["source"], c["request_key"])
        if k not in best or (c["fetched_at"], c["response_id"]) > (best[k]["fetched_at"], best[k]["response_id"]):
            best[k] = c
    got = {r["response_id"] for r in Q.latest_captures(spark, small_dir).collect()}
    assert got == {c["response_id"] for c in best.values()}


def test_dedup_requests(spark, small_dir):
    want = {identity(r) for r in table(small_dir, "crawl_requests")}
    rows = Q.dedup_requests(spark, small_dir).collect()
    got = [(r["source"], r["method"], r["url"], tuple(sorted((r["form"] or {}).items()))) for r in rows]
    assert len(got) == len(set(got)) and set(got) == want


def host_of(url):
    try:
        return (urlsplit(url).hostname or "").lower() or None
    except ValueError:
        return None


def test_filter_allowed_domains(spark, small_dir):
    sources = {s["source"]: s for s in table(small_dir, "sources")}

    def entry_host(e):
        e = e.strip().lower()
        return host_of(e) if "://" in e else e

    want = 0
    for r in table(small_dir, "crawl_requests"):
        s = sources.get(r["source"])
        if s is None:
            continue
        if s["allowed_domains"] is None:
            want += 1
            continue
        h = host_of(r["url"])
        doms = [entry_host(d) for d in s["allowed_domains"]]
        if h and any(h == d or h.endswith("." + d) for d in doms):
            want += 1
    assert Q.filter_allowed_domains(spark, small_dir).count() == want


def test_filter_robots(spark, small_dir):
    rules = {}
    for r in table(small_dir, "robots_rules"):
        rules.setdefault(r["host"].lower(), []).append((r["pattern"], r["allow"]))
    want = 0
    for r in table(small_dir, "crawl_requests"):
        parts = urlsplit(r["url"])
        path = (parts.path or "/") + (("?" + parts.query) if parts.query else "")
        matching = [(len(p), a) for p, a in rules.get((parts.hostname or "").lower(), []) if path.startswith(p)]
        if not matching or max(matching)[1]:
            want += 1
    assert Q.filter_robots(spark, small_dir).count() == want


def test_resolve_keeps_every_request(spark, small_dir):
    reqs = table(small_dir, "crawl_requests")
    out = Q.resolve_requests(spark, small_dir)
    assert out.count() == len(reqs)
    captured = {(c["source"], c["request_key"]) for c in table(small_dir, "captures")}
    unmatched = sum(1 for r in reqs if (r["source"], r["request_key"]) not in captured)
    assert out.where("response_id IS NULL").count() == unmatched


def test_city_requests_follow_state_lists(spark, small_dir):
    sources = {s["source"]: s for s in table(small_dir, "sources")}
    want = set()
    latest = {r["response_id"] for r in Q.latest_captures(spark, small_dir).collect()}
    for c in table(small_dir, "captures"):
        s = sources.get(c["source"])
        if c["response_id"] not in latest or s is None or s["layout"] != "bank_api" or c["stage"] != "states":
            continue
        try:
            data = json.loads(c["body"])["data"]
        except (ValueError, KeyError, TypeError):
            continue
        for obj in data or []:
            for v in obj.values():
                want.add((c["source"], v))
    got = {(r["source"], r["context"]["state"]) for r in Q.build_city_requests(spark, small_dir).collect()}
    assert got == want

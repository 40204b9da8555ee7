"""Replaying a crawl level by level against captured responses.

Level 0 holds the issued requests that start at a declared seed (same source
and method, URL equal to the seed once query and fragment are dropped, or a
response captured at the seed URL, as when a locator page answers an API
request).  Each
later level is derived from the captures of the level before with the fan-out
operators: bank state lists give city requests, bank city lists give branch
requests, the dealer state drop-down gives city-list requests and dealer city
lists give dealer searches.  Every level is filtered by allowed domains and
robots rules and matched to captures through the issued requests by identity
(source, method, decoded URL without fragment, sorted form), since captured
requests may spell the same URL with raw or percent-encoded characters.  The
replay stops when a level adds no request not reached before; each level is
written to the shared folder, which keeps the plan of the next level short.

What captured lists link to is read from their bodies once, before the first
level; the levels work on that narrow table.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.functions import columns as C
from placeflow.operators import extract as X
from placeflow.operators import requests as R
from placeflow.operators.lookup import small
from placeflow.schema import REQUEST_COLUMNS
from placeflow.session import new_run_dir

MATCH = ["source", "method", "_match_url", "form_signature"]


def _match_keys(requests: DataFrame) -> DataFrame:
    url = F.coalesce(F.try_url_decode(C.drop_fragment("url")), C.drop_fragment("url"))
    return requests.withColumn("_match_url", url).withColumn("form_signature", C.form_signature("form"))


def seed_level(sources: DataFrame, issued: DataFrame, latest: DataFrame) -> DataFrame:
    """Requests that start at one of their source's seeds.

    These are the issued requests whose URL, without query and fragment,
    equals a seed URL of the same source and method; the issued requests
    whose response was captured at a seed URL (a locator page answered for
    an API request, as a redirect would); and captured responses at a seed
    URL that have no issued request row (their request is rebuilt from the
    seed's method and the captured URL and key).  Repeats are removed when
    the level is deduplicated.
    """
    seeds = R.build_seed_requests(sources).select("source", "method", F.col("url").alias("_seed"))
    base = F.regexp_replace(C.drop_fragment("url"), r"\?.*$", "")
    from_issued = issued.withColumn("_seed", base).join(seeds, ["source", "method", "_seed"], "left_semi")
    at_seed = latest.withColumn("_seed", base).join(seeds.select("source", "_seed").distinct(), ["source", "_seed"], "left_semi")
    answered = issued.join(at_seed.select("source", "request_key"), ["source", "request_key"], "left_semi")
    caps = latest.withColumn("_seed", base).join(issued.select("source", "request_key"), ["source", "request_key"], "left_anti")
    from_caps = caps.join(seeds, ["source", "_seed"]).select(
        "source", "stage", "method", "url", R.null_map().alias("form"), R.null_map().alias("context"), "request_key"
    )
    return from_issued.select(*REQUEST_COLUMNS).unionByName(answered.select(*REQUEST_COLUMNS)).unionByName(from_caps)


def captured_links(captures: DataFrame, latest: DataFrame, issued: DataFrame, sources: DataFrame) -> DataFrame:
    """What the latest captured lists link to, one row per value.

    (response_id, source, domain, layout, stage, value, label, state): label is
    that of a drop-down's option, state that of the list's own request.  Bodies
    are read where the scan puts them, and only values meet ``latest``.
    """
    body, of_bank = F.col("body"), F.col("layout") == "bank_api"
    values = F.when(of_bank & F.col("stage").isin("states", "cities"), R.list_values(body)).when(
        ~of_bank & (F.col("stage") == "cities"), R.city_names(body)
    )
    lists = X.of_layout(captures, sources, ["bank_api", "dealer_api"]).select("response_id", F.explode(values).alias("value"))
    links = lists.withColumn("label", F.lit(None).cast("string")).unionByName(X.extract_select_options(captures, sources))
    found = links.join(latest.select("response_id", "source", "stage", "request_key"), "response_id")
    found = found.join(small(R.source_domain(sources), rows_of=sources), "source")
    found = found.join(R.request_context(issued), ["source", "request_key"], "left")
    return found.select("response_id", "source", "domain", "layout", "stage", "value", "label", F.col("context")["state"].alias("state"))


def dealer_city_requests(options: DataFrame, template: str = R.DEALER_CITY_URL) -> DataFrame:
    """One city-list POST per distinct state option (source, domain, value, label) of dealer drop-downs."""
    options = options.select("source", "domain", "value", "label").distinct()
    url = R.fill_template(template, {"domain": F.col("domain")})
    form, context = F.create_map(F.lit("stateCode"), F.col("value")), F.create_map(F.lit("state"), F.col("label"))
    return R.make_requests(options, "cities", "POST", url, form, context)


def children(links: DataFrame) -> DataFrame:
    """Requests that follow from the ``captured_links`` of one level."""

    def of(layout: str, stage: str) -> DataFrame:
        return links.where((F.col("layout") == layout) & (F.col("stage") == stage))

    parts = [
        R.city_requests(of("bank_api", "states").withColumn("state", F.col("value"))),
        R.branch_requests(of("bank_api", "cities").withColumnRenamed("value", "city")),
        dealer_city_requests(of("dealer_api", "states")),
        R.dealer_requests(of("dealer_api", "cities").withColumnRenamed("value", "city")),
    ]
    return reduce(DataFrame.unionByName, parts)


def issued_keys(issued: DataFrame) -> DataFrame:
    """One issued request key per request identity (the lowest when several)."""
    return _match_keys(issued).groupBy(*MATCH).agg(F.min("request_key").alias("_issued"))


def resolve_level(level: DataFrame, keys: DataFrame, latest: DataFrame) -> DataFrame:
    """Attach the issued request key and its latest capture to each request of a level."""
    matched = _match_keys(level).join(keys, MATCH, "left")
    matched = matched.withColumn("_issued_key", F.coalesce("_issued", "request_key")).drop("_issued")
    caps = latest.select("source", F.col("request_key").alias("_issued_key"), "response_id", "fetched_at")
    return matched.join(caps, ["source", "_issued_key"], "left")


def crawl_to_fixpoint(spark: SparkSession, sources: DataFrame, captures: DataFrame, issued: DataFrame,
                      rules: DataFrame) -> DataFrame:
    run = new_run_dir(spark, "crawl")
    # Written once and read by every level; none of these tables holds a body.
    R.latest_captures(captures.drop("body")).write.parquet(f"{run}/latest")
    latest = spark.read.parquet(f"{run}/latest")
    captured_links(captures, latest, issued, sources).write.parquet(f"{run}/links")
    links = spark.read.parquet(f"{run}/links")
    issued_keys(issued).write.parquet(f"{run}/issued")
    keys = spark.read.parquet(f"{run}/issued")
    level = seed_level(sources, issued, latest)
    reached_path = None
    # Requests reached before are left out, so links in a circle end too.
    for n in count():
        permitted = R.filter_robots(R.filter_allowed_domains(level, sources), rules)
        resolved = resolve_level(R.dedup_requests(permitted), keys, latest)
        if reached_path is not None:
            seen = spark.read.option("basePath", f"{run}/levels").parquet(reached_path).select(*MATCH)
            resolved = resolved.join(seen, MATCH, "left_anti")
        path = f"{run}/levels/level={n}"
        resolved.write.parquet(path)
        new = spark.read.parquet(path)
        if new.limit(1).count() == 0:
            break
        reached_path = f"{run}/levels/level=*"
        got = new.where(F.col("response_id").isNotNull()).select("response_id")
        level = children(links.join(got, "response_id", "left_semi"))
    out = spark.read.option("basePath", f"{run}/levels").parquet(f"{run}/levels/level=*")
    return out.select(
        *REQUEST_COLUMNS,
        F.col("level").cast("int"),
        F.col("_issued_key").alias("issued_key"),
        "response_id",
        "fetched_at",
        F.col("response_id").isNotNull().alias("captured"),
    )

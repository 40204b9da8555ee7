"""Request tables: which requests a crawl issues, keeps, and has answers for.

A crawl is replayed from data: requests are rows, captured responses are rows,
and following a link is a join.  Request identity is (source, method, URL
without fragment, form sorted by name); the stored ``request_key`` hashes the
method, the URL as issued and the sorted form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeflow.functions import columns as C
from placeflow.functions.json_text import as_written, read_json
from placeflow.operators.lookup import small
from placeflow.schema import REQUEST_COLUMNS

IDENTITY = ["source", "method", "url", "form_signature"]


def latest_captures(captures: DataFrame) -> DataFrame:
    """One capture per (source, request_key): greatest fetched_at, then response_id.

    ``row_number() = 1`` lets Spark keep only the top row per key on the map
    side (a window group limit) before the shuffle, so repeated captures cost
    little extra shuffle.
    """
    w = Window.partitionBy("source", "request_key").orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    return captures.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def with_identity(requests: DataFrame) -> DataFrame:
    """Strip URL fragments and add the canonical form text used for identity."""
    return requests.withColumn("url", C.drop_fragment("url")).withColumn("form_signature", C.form_signature("form"))


def dedup_requests(requests: DataFrame) -> DataFrame:
    """One request per identity; stage, form, context and key from its lowest key.

    A hash aggregate on the identity columns: map-side partial aggregation
    collapses repeats before the shuffle.
    """
    picked = F.min_by(F.struct("stage", "form", "context", "request_key"), F.col("request_key"))
    return (
        with_identity(requests)
        .groupBy(*IDENTITY)
        .agg(picked.alias("_pick"))
        .select("source", "_pick.stage", "method", "url", "_pick.form", "_pick.context", "_pick.request_key")
    )


def filter_allowed_domains(requests: DataFrame, sources: DataFrame) -> DataFrame:
    """Keep requests whose host is, or lies under, an allowed domain of its source.

    Sources with a null list keep everything; requests of unknown sources are
    dropped.  The sources side has one row per chain and is broadcast when
    small, so the request table is never shuffled for this filter.
    """
    allowed = sources.select(
        "source", F.transform("allowed_domains", C.domain_entry_host).alias("_allowed")
    )
    host = C.url_host("url")
    keep = F.col("_allowed").isNull() | F.exists(
        "_allowed", lambda d: host.isNotNull() & ((host == d) | host.endswith(F.concat(F.lit("."), d)))
    )
    return requests.join(small(allowed, rows_of=sources), "source", "inner").where(keep).select(*requests.columns)


def robots_rule_sets(rules: DataFrame) -> DataFrame:
    """Rules grouped per lower-cased host as an array of (pattern, allow)."""
    return rules.groupBy(F.lower(F.col("host")).alias("_host")).agg(
        F.collect_list(F.struct("pattern", "allow")).alias("_rules")
    )


def robots_allowed(path: F.Column, rule_set: F.Column) -> F.Column:
    """Longest matching prefix decides, allow wins a tie, no match allows."""
    matching = F.filter(rule_set, lambda r: path.startswith(r["pattern"]))
    best = F.array_max(F.transform(matching, lambda r: F.struct(F.length(r["pattern"]).alias("n"), r["allow"].alias("allow"))))
    return F.coalesce(best["allow"], F.lit(True))


def filter_robots(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop requests that their host's robots rules forbid.

    Rules are grouped to one row per host first, so the left join cannot
    multiply request rows; repeats in the input are kept as they are.
    """
    sets = robots_rule_sets(rules)
    joined = requests.withColumn("_host", C.url_host("url")).join(small(sets, rows_of=rules), "_host", "left")
    allowed = robots_allowed(C.url_path_query("url"), F.coalesce(F.col("_rules"), F.array().cast(sets.schema["_rules"].dataType)))
    return joined.where(allowed).select(*requests.columns)


def resolve_requests(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """Left join each request to the latest capture of its (source, request_key)."""
    latest = latest_captures(captures).select("source", "request_key", "response_id", "body", "fetched_at")
    return requests.join(latest, ["source", "request_key"], "left").select(
        *REQUEST_COLUMNS, "response_id", "body", "fetched_at"
    )


def pending_requests(requests: DataFrame, captures: DataFrame, sources: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct permitted requests none of whose request keys has a capture."""
    permitted = filter_robots(filter_allowed_domains(requests, sources), rules)
    ident = with_identity(permitted)
    captured_keys = captures.select("source", "request_key").distinct()
    captured_ids = ident.join(captured_keys, ["source", "request_key"], "left_semi").select(*IDENTITY).distinct()
    waiting = ident.join(captured_ids, IDENTITY, "left_anti")
    return dedup_requests(waiting.drop("form_signature"))


# -- fan-out ---------------------------------------------------------------------
def make_requests(df: DataFrame, stage: str, method: str, url: F.Column, form: F.Column, context: F.Column) -> DataFrame:
    """Rows of (source, ...) to typed requests with their request_key."""
    out = df.select(
        "source",
        F.lit(stage).alias("stage"),
        F.lit(method).alias("method"),
        url.alias("url"),
        form.cast("map<string,string>").alias("form"),
        context.cast("map<string,string>").alias("context"),
    )
    return out.withColumn("request_key", C.request_key("method", "url", "form"))


def null_map() -> F.Column:
    return F.lit(None).cast("map<string,string>")


def fill_template(template: str, values: dict[str, F.Column]) -> F.Column:
    """Fill ``{name}`` placeholders of a URL template from columns.

    ``{domain}`` is the source's web host without a leading ``www.``; every
    other placeholder is percent-encoded.
    """
    out = F.lit(template)
    for name, value in values.items():
        out = F.replace(out, F.lit("{" + name + "}"), value)
    return out


def source_domain(sources: DataFrame) -> DataFrame:
    return sources.select("source", "layout", F.regexp_replace(C.url_host("website"), r"^www\.", "").alias("domain"))


def build_seed_requests(sources: DataFrame) -> DataFrame:
    """One 'seed' request per distinct declared seed of each source."""
    seeds = sources.select("source", F.explode("seeds").alias("seed")).select(
        "source", F.col("seed.url").alias("url"), F.col("seed.method").alias("method")
    ).distinct()
    return seeds.select(
        "source",
        F.lit("seed").alias("stage"),
        "method",
        "url",
        null_map().alias("form"),
        null_map().alias("context"),
    ).withColumn("request_key", C.request_key("method", "url", "form"))


def latest_values(captures: DataFrame, sources: DataFrame, layout: str, stage: str, values: F.Column) -> DataFrame:
    """(source, domain, request_key, value): the ``values`` of the latest captures of one layout and stage.

    Bodies are read where the scan puts them; only values and narrow columns move.
    """
    srcs = small(source_domain(sources).where(F.col("layout") == layout).drop("layout"), rows_of=sources)
    picked = captures.where(F.col("stage") == stage).join(srcs, "source", "left_semi")
    latest = latest_captures(picked.select("response_id", "source", "request_key", "fetched_at")).drop("fetched_at")
    found = picked.select("response_id", F.explode(values).alias("value"))
    return found.join(latest, "response_id").join(srcs, "source").select("source", "domain", "request_key", "value")


_LIST_OF_OBJECTS = "struct<data:array<map<string,string>>>"


def list_values(body: F.Column, top_level: bool = False) -> F.Column:
    """Every value of every object of a list body, in order (null if unreadable)."""
    if top_level:
        objs = read_json(body, "array<map<string,string>>")
    else:
        objs = read_json(body, _LIST_OF_OBJECTS)["data"]
    return F.transform(F.flatten(F.transform(objs, lambda m: F.map_values(m))), as_written)


def city_names(body: F.Column) -> F.Column:
    """The city names of a dealer city list, in order (null if unreadable)."""
    return F.transform(read_json(body, "array<struct<CityName:string>>"), lambda o: as_written(o["CityName"]))


CITY_URL = "https://api.{domain}/v1/cities?state={state}&run=0"
BRANCH_URL = "https://api.{domain}/v1/branches?state={state}&city={city}&run=0"
DEALER_CITY_URL = "https://api.{domain}/v1/cities?run=0"
DEALER_URL = "https://api.{domain}/v1/dealers?run=0"


def city_requests(states: DataFrame, template: str = CITY_URL) -> DataFrame:
    """One city-list request per distinct (source, domain, state)."""
    states = states.select("source", "domain", "state").where(F.col("state").isNotNull()).distinct()
    url = fill_template(template, {"domain": F.col("domain"), "state": C.percent_encode("state")})
    return make_requests(states, "cities", "GET", url, null_map(), F.create_map(F.lit("state"), F.col("state")))


def build_city_requests(captures: DataFrame, sources: DataFrame, template: str = CITY_URL) -> DataFrame:
    """One city-list request per distinct (source, state) of captured bank state lists."""
    states = latest_values(captures, sources, "bank_api", "states", list_values(F.col("body")))
    return city_requests(states.withColumnRenamed("value", "state"), template)


def request_context(requests: DataFrame) -> DataFrame:
    """One context per (source, request_key) of issued requests: the first by stage, then by its text."""
    first = F.struct("stage", F.to_json("context"))
    return requests.groupBy("source", "request_key").agg(F.min_by("context", first).alias("context"))


def branch_requests(cities: DataFrame, template: str = BRANCH_URL) -> DataFrame:
    """One branch request per distinct (source, domain, state, city)."""
    pairs = cities.select("source", "domain", "state", "city").where(F.col("city").isNotNull() & F.col("state").isNotNull()).distinct()
    url = fill_template(
        template, {"domain": F.col("domain"), "state": C.percent_encode("state"), "city": C.percent_encode("city")}
    )
    ctx = F.create_map(F.lit("state"), F.col("state"), F.lit("city"), F.col("city"))
    return make_requests(pairs, "branches", "GET", url, null_map(), ctx)


def build_branch_requests(captures: DataFrame, requests: DataFrame, sources: DataFrame, template: str = BRANCH_URL) -> DataFrame:
    """One branch request per distinct (source, state, city) of captured bank city lists."""
    found = latest_values(captures, sources, "bank_api", "cities", list_values(F.col("body")))
    cities = found.join(request_context(requests), ["source", "request_key"]).select(
        "source", "domain", F.col("context")["state"].alias("state"), F.col("value").alias("city"))
    return branch_requests(cities, template)


def dealer_requests(cities: DataFrame, template: str = DEALER_URL) -> DataFrame:
    """One POST dealer search per (source, domain, lower-cased city), with its lowest state."""
    named = cities.where(F.col("city").isNotNull())
    per_city = named.groupBy("source", "domain", F.lower("city").alias("city")).agg(F.min("state").alias("state"))
    form = F.create_map(F.lit("city"), F.col("city"), F.lit("category"), F.lit("dealer"))
    url = fill_template(template, {"domain": F.col("domain")})
    return make_requests(per_city, "dealers", "POST", url, form, F.create_map(F.lit("state"), F.col("state")))


def build_dealer_requests(captures: DataFrame, requests: DataFrame, sources: DataFrame, template: str = DEALER_URL) -> DataFrame:
    """One POST dealer search per (source, lower-cased city) of captured dealer city lists.

    A list whose own request is not among the issued ones gives its searches
    with a null state.
    """
    found = latest_values(captures, sources, "dealer_api", "cities", city_names(F.col("body")))
    cities = found.join(request_context(requests), ["source", "request_key"], "left").select(
        "source", "domain", F.col("context")["state"].alias("state"), F.col("value").alias("city"))
    return dealer_requests(cities, template)

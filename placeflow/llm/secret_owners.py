"""Find secrets in texts and tell copied examples from live-looking credentials.

Candidates are found by pattern in every text.  Their hashes are counted over
the whole corpus by distinct owner and distinct repository: a value that many
owners or very many repositories hold is a copied example, one that few hold
looks like a live credential.
Bare random-looking strings have no keyword to vouch for them, so they are
reported only when few owners hold them.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeflow.llm.staging import row_key, stage
from placeflow.session import ship_package

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "opaque")


def _random_looking(value: str) -> bool:
    """Digits among letters, and at least 3.3 bits a character."""
    if not (any(c.isdigit() for c in value) and any(c.isalpha() for c in value)):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= 3.3


def find_candidates(text: str | None) -> list[tuple[int, str, int, str]]:
    """(start, kind, end, secret) of all candidates, by start and then kind; offsets in characters.

    Opaque strings that overlap another kind are left to it.
    """
    if not text:
        return []
    found = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    # What the named kinds cover, as stretches that lie apart, so that one look tells whether a string overlaps any.
    starts, ends = [], []
    for start, _, end, _ in sorted(found):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    for m in _OPAQUE.finditer(text):
        after = bisect_right(ends, m.start())
        if (after == len(ends) or m.end() <= starts[after]) and _random_looking(m[0]):
            found.append((m.start(), 3, m.end(), m[0]))
    return [(start, KINDS[kind], end, value) for start, kind, end, value in sorted(found)]


def spans_text(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def _scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    span = pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("secret", pa.int64())])
    for batch in texts:
        found = [find_candidates(text) for text in batch.to_pylist()]
        named = [spans_text([f[:3] for f in each if f[1] != "opaque"]) for each in found]
        spans = [[(s, k, e, xxhash.xxh3_64_intdigest(v.encode()) - (1 << 63)) for s, k, e, v in each] for each in found]
        yield pa.StructArray.from_arrays(
            [pa.array(spans, pa.list_(span)), pa.array([hashlib.sha256(n.encode()).hexdigest() for n in named])], ["spans", "named_sha256"])


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", example_owners: int = 3,
                 example_repositories: int = 100) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, and the two columns named).

    row_key (of doc_id and text), doc_id, named_sha256 (digest of the spans of
    assign, access and hex, whatever their owners) and ``secrets``: an array of
    (start, kind, end, owners, repositories, live), by start and kind.  ``live``
    is true where fewer than ``example_owners`` owners and fewer than
    ``example_repositories`` repositories hold the value.  Opaque strings are
    listed only if live.  Null texts count as empty; a null owner or
    repository counts as one more.
    """
    ship_package(docs.sparkSession)
    scan = F.arrow_udf(_scan, "spans array<struct<start int, kind string, end int, secret long>>, named_sha256 string")
    found = stage(docs.select("doc_id", row_key("doc_id", "text").alias("row_key"), F.col(owner).alias("owner"), F.col(repository).alias("repository"),
                              scan(F.coalesce("text", F.lit(""))).alias("scan")), "secrets")
    each = found.where(F.size("scan.spans") > 0).select("row_key", "owner", "repository", F.inline("scan.spans"))

    def held_by(column: str) -> DataFrame:
        return each.select("secret", column).distinct().groupBy("secret").agg(F.count("*").alias(f"n_{column}"))

    counts = held_by("owner").join(held_by("repository"), "secret")
    live = (F.col("n_owner") < example_owners) & (F.col("n_repository") < example_repositories)
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", place.alias("place"), "kind", "end", F.col("n_owner").alias("owners"), F.col("n_repository").alias("repositories"), live.alias("live"))
    judged = each.join(counts, "secret").where((F.col("kind") != "opaque") | live)
    # Rows that repeat have equal spans, which the set holds once.
    per_row = judged.groupBy("row_key").agg(F.sort_array(F.collect_set(span)).alias("secrets"))
    none = F.array().cast("array<struct<start int, place long, kind string, end int, owners long, repositories long, live boolean>>")
    return found.join(per_row, "row_key", "left").select(
        "row_key", "doc_id", F.col("scan.named_sha256").alias("named_sha256"), F.coalesce("secrets", none).alias("secrets"))


def listed_spans(secrets: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every live-looking secret replaced by ``mark``; null spans leave it as it is.

    Spans that overlap are replaced together by one mark.
    """

    def cut(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        upto = F.concat(state["out"], F.substr(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(F.when(apart, upto).otherwise(state["out"]).alias("out"), F.greatest(state["at"], span["end"]).alias("at"))

    live = F.filter(secrets, lambda s: s["live"])
    clean = F.aggregate(live, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), cut, lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1)))
    return F.when(F.size(live) > 0, clean).otherwise(text)

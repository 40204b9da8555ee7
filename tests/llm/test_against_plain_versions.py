"""Operators against slow, plain versions of what they compute."""

import math
import random
from collections import Counter

import pytest

from placeflow.llm.importance_sampling import resample
from placeflow.llm.secret_owners import find_candidates

VALUE = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")
UPPER = set("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")


def run_end(text, at, letters):
    while at < len(text) and text[at] in letters:
        at += 1
    return at


def assigned(text, at):
    """Where the value of an assignment that starts at ``at`` starts and ends."""
    for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
        if len(found := text[at : at + len(name)]) == len(name) and found.isascii() and found.lower() == name:
            at += len(name)
            at += text[at : at + 1] in ('"', "'")
            at = run_end(text, at, " ")
            if text[at : at + 1] not in (":", "="):
                return None
            at = run_end(text, at + 1, " ")
            at += text[at : at + 1] in ('"', "'")
            return at, run_end(text, at, VALUE)
    return None


def named_spans(text):
    """Spans of the three named kinds, found by trying every place from the left."""
    def value(kind, at):
        if kind == "assign":
            return assigned(text, at)
        if kind == "access":
            return (at, run_end(text, at + 4, UPPER)) if text.startswith("AKIA", at) and text[at + 4 : at + 5] in UPPER else None
        return at, run_end(text, at, set("0123456789abcdef"))

    spans = []
    for order, (kind, shortest) in enumerate([("assign", 8), ("access", 16), ("hex", 32)]):
        at = 0
        while at < len(text):
            found = value(kind, at)
            if not found or found[0] == found[1]:
                at += 1
                continue
            if found[1] - found[0] >= shortest:
                spans.append((at, order, kind, found[1]))
            at = found[1]
    return [(start, kind, end) for start, _, kind, end in sorted(spans)]


def test_named_secrets_equal_those_found_place_by_place():
    # Made-up credentials, cut and joined at random; some letters only look like k or s.
    rng = random.Random(21)
    parts = ["password", "PassWd", "secret", "\u017fecret", "toKen", "to\u212aen", "api_key", "APIkey", '"', "'", " ", "  ", ":", "=", "=", "AKIA", "AKIAMADEUPKEY", "MADEUPKEY0123",
             "0a1b2c3d4e5f6789", "0a1b2c3d4e5f6789", "madeup12", "short", "é", "\n", "\t", "-"]
    hits = Counter()
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        want = named_spans(text)
        assert [(start, kind, end) for start, kind, end, _ in find_candidates(text) if kind != "opaque"] == want, text
        hits.update(kind for _, kind, _ in want)
    assert min(hits[kind] for kind in ("assign", "access", "hex")) > 100


def test_importance_weights_equal_plain_counts(docs, spark):
    rng = random.Random(22)
    rows = [(i, " ".join(rng.choices("ant bee cow dog".split(), [1 + i % 3, 1, 1, 2], k=rng.randint(0, 30))), "en", "s") for i in range(60)]
    rows += [(90, None, None, None), (91, " \n", None, None)]
    wanted = {i: i % 3 == 2 for i in range(0, 60, 2)}

    def grams(text):
        words = (text or "").split()
        return [*words, *zip(words, words[1:])]

    every = Counter(g for _, t, _, _ in rows for g in grams(t))
    good = Counter(g for i, t, _, _ in rows if wanted.get(i) for g in grams(t))
    share = sum(good.values()) / sum(every.values())
    found = resample(docs(rows), spark.createDataFrame(list(wanted.items()), "doc_id long, wanted boolean")).collect()
    weights = {r.doc_id: r.log_weight for r in found}
    for i, text, _, _ in rows:
        assert weights[i] == pytest.approx(sum(math.log((good[g] + 0.5) / (every[g] * share + 0.5)) for g in grams(text)), abs=1e-9)
    kept = sorted(found, key=lambda r: -r.sample_key)[: round(len(rows) * sum(wanted.values()) / len(wanted))]
    assert {r.doc_id for r in kept} == {r.doc_id for r in found if r.selected}

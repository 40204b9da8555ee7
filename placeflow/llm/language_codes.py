"""Language identification by error-correcting output codes.

Every language has a codeword of +1 and -1.  One classifier per code position
tells, from byte trigrams, which sign a text's language has there.  The signs
are decoded by loss: each language's codeword is compared with the classifiers'
margins, weighted by how well each classifier separates that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeflow.session import ship_package

BUCKETS = 1 << 16
#: Texts are read in pieces of this many bytes, so memory does not follow the longest text.
PIECE = 1 << 16
UNKNOWN = "und"

#: Letters and bytes beyond ASCII stay; all other bytes become spaces.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigrams(text: bytes) -> Iterator[np.ndarray]:
    """Hashed byte trigrams of a lower-cased text, piece by piece."""
    codes = np.frombuffer(b" " + text.translate(_LETTERS) + b" ", np.uint8)
    for at in range(0, len(codes) - 2, PIECE):
        part = codes[at : at + PIECE + 2].astype(np.uint32)
        grams = (part[:-2] << np.uint32(16)) | (part[1:-1] << np.uint32(8)) | part[2:]
        yield (grams * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for grams in trigrams(text):
                total += np.bincount(grams, minlength=BUCKETS)
    for lang, total in totals.items():
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})


def codewords(languages: int, seed: int = 11) -> np.ndarray:
    """A (languages, positions) matrix of +1 and -1 with distinct rows.

    Up to six languages take every split into two sides; more take random
    splits, about fifteen for each doubling.
    """
    if languages <= 6:
        sides = np.arange(1, 1 << max(languages - 1, 0))
        return np.stack([np.where((sides >> i) & 1, -1.0, 1.0) for i in range(languages)]) if languages else np.zeros((0, 0))
    dice = np.random.default_rng(seed)
    while True:
        code = dice.choice([-1.0, 1.0], (languages, int(15 * np.log2(languages))))
        code = code[:, np.abs(code.sum(0)) < languages]
        if len(np.unique(code, axis=0)) == languages:
            return code


@dataclass
class LanguageModel:
    """Languages, their codewords and the classifiers' weights, of a size set by BUCKETS and the languages."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    trust: np.ndarray
    ambiguous_below: float = 0.1

    def decode(self, text: bytes) -> tuple[str, float, bool]:
        """(language, score from 0 to 1, whether two languages are about as near)."""
        if len(self.languages) < 2:
            return (self.languages[0], 1.0, False) if self.languages else (UNKNOWN, 0.0, True)
        total, n = np.zeros(self.code.shape[1]), 0
        for grams in trigrams(text):
            total += self.weights[grams].sum(0, dtype=np.float64)
            n += len(grams)
        margins = (total / max(n, 1) - self.centre) / self.spread
        loss = (self.trust * np.log1p(np.exp(-3.0 * np.clip(self.code * margins, -20, 20)))).sum(1)
        likely = np.exp(2.0 * (loss.min() - loss))
        likely /= likely.sum()
        best, second = np.argsort(-likely, kind="stable")[:2]
        return self.languages[best], float(likely[best]), bool(likely[best] - likely[second] < self.ambiguous_below)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled`` (text, lang) where neither is null.

    Tasks send trigram counts per language, so what reaches this process is
    bounded by the number of languages times BUCKETS.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where("lang is not null and text is not null").select("lang", F.lower("text").cast("binary").alias("text"))
    counts = known.mapInPandas(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), BUCKETS))
    table[np.searchsorted(languages, counts["lang"].to_numpy(str)) if languages else [], counts["bucket"]] = counts["n"]
    share = (table + 0.5) / (table + 0.5).sum(1, keepdims=True) if languages else table
    code = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, code, *[np.zeros(0)] * 4)
    sides = [(code == sign).astype(float).T @ share / (code == sign).sum(0)[:, None] for sign in (1, -1)]
    weights = (np.log(sides[0]) - np.log(sides[1])).T
    expected = share @ weights
    means = [np.where(code == sign, expected, 0).sum(0) / (code == sign).sum(0) for sign in (1, -1)]
    centre, spread = (means[0] + means[1]) / 2, (means[0] - means[1]) / 2
    trust = np.clip(code * (expected - centre) / spread, 0.05, None)
    return LanguageModel(languages, code, weights.astype(np.float32), centre, spread, trust / trust.sum(1, keepdims=True))


def language_of(df: DataFrame, text: str, model: LanguageModel) -> Column:
    """A column (lang, score, ambiguous) for the texts of ``df``.

    A text that is null or has no letter is ``und`` with score 0, ambiguous.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def decode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = [(UNKNOWN, 0.0, True) if t is None else shared.value.decode(t) for t in batch]
            yield pd.DataFrame(rows, columns=["lang", "score", "ambiguous"])

    # Without this mark, a filter on the language and a projection of it would each read all texts.
    return decode.asNondeterministic()(F.when(F.col(text).rlike(r"\p{L}"), F.lower(text).cast("binary")))

"""Pick training documents by importance resampling.

Two generative models of hashed word unigrams and bigrams are counted, one from
texts of the wanted kind and one from all texts.  A document's log weight is the
log ratio of its likelihood under the two; Gumbel noise is added, and the
documents with the largest sums are a sample without replacement in proportion
to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeflow.llm.staging import nth_largest, stage
from placeflow.llm.words import mix, word_hashes
from placeflow.session import ship_package

BUCKETS = 1 << 16


def ngram_buckets(hashes: np.ndarray) -> np.ndarray:
    """The bucket of each word and each pair of neighbouring words."""
    pairs = mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:])
    return (np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes, totals = word_hashes(), np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for wanted, text in zip(batch["wanted"], batch["text"]):
            counts = np.bincount(ngram_buckets(hashes.of(text)), minlength=BUCKETS)
            totals[0] += counts
            if wanted:
                totals[1] += counts
    seen = np.flatnonzero(totals[0])
    yield pd.DataFrame({"bucket": seen, "n_all": totals[0][seen], "n_wanted": totals[1][seen]})


def log_ratios(docs: DataFrame) -> np.ndarray:
    """Log of wanted over general frequency, per bucket; counted over all rows of (text, wanted).

    The wanted model starts from the general one: half a count is added both to
    what a bucket has and to what it would have if wanted texts were like all
    texts, so buckets that are too rare to tell weigh nothing.  At most BUCKETS
    rows come back.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("text").cast("binary").alias("text"), F.coalesce("wanted", F.lit(False)).alias("wanted"))
    counts = rows.mapInPandas(_count, "bucket int, n_all long, n_wanted long").groupBy("bucket").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_wanted").alias("n_wanted")).toArrow().to_pandas()
    ratios = np.zeros(BUCKETS)
    expected = counts["n_all"] * (counts["n_wanted"].sum() / max(counts["n_all"].sum(), 1))
    ratios[counts["bucket"]] = np.log((counts["n_wanted"] + 0.5) / (expected + 0.5))
    return ratios


def log_weight(df: DataFrame, text: str, ratios: np.ndarray) -> Column:
    """A column with each text's log importance weight; 0 for a text without words."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(ratios)

    @F.pandas_udf("double")
    def weigh(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = word_hashes()
        for batch in texts:
            yield pd.Series([float(shared.value[ngram_buckets(hashes.of(t))].sum()) for t in batch], dtype=float)

    return weigh(F.col(text).cast("binary"))


def resample(docs: DataFrame, labels: DataFrame, keep: float | None = None, labelled_rows: int = 200_000, seed: int = 5) -> DataFrame:
    """Per row of ``docs``: doc_id, log_weight, sample_key and selected.

    ``docs`` has doc_id and text, ``labels`` doc_id and wanted (whether the text
    is of the wanted kind; false if rows disagree).  The wanted model learns
    from ``labelled_rows`` labels at most, drawn by a hash of doc_id, so that
    they are sent to the texts and no text moves; the general model counts all
    texts.  The sample holds the share ``keep`` of all documents, or by default
    the share of wanted ones among the labels.  Noise depends on seed and doc_id only, so reruns
    agree and a repeated row is selected as often as it stands there.  Null and
    empty texts have weight 0 (log) and take part like others.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("wanted").alias("wanted"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
    ratios = log_ratios(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id", "left"))
    if keep is None:
        keep = known.agg(F.avg(F.col("wanted").cast("double"))).first()[0] or 0.0
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = stage(docs.select("doc_id", log_weight(docs, "text", ratios).alias("log_weight")), "weights")
    scored = scored.withColumn("sample_key", F.col("log_weight") - F.log(-F.log(chance)))
    limit = nth_largest(scored, "sample_key", round(keep * scored.count()))
    return scored.withColumn("selected", F.col("sample_key") >= limit if limit is not None else F.lit(False))

"""The language-model operators applied to a folder of tables, with production parameters.

Each function takes (spark, folder), reads whole tables and returns its
operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.context_tree import score_texts
from placeflow.llm.dart_minhash import near_duplicates
from placeflow.llm.importance_sampling import resample
from placeflow.llm.language_codes import language_of, learn_languages
from placeflow.llm.merge_encoding import encode_merges
from placeflow.llm.piece_encoding import encode_pieces
from placeflow.llm.secret_owners import listed_spans, scan_secrets
from placeflow.llm.source_mix import mix_sources, word_count
from placeflow.llm.vector_links import link_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold set apart, by the checksum of its id; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a context tree and a word model that never saw the held-out seventh."""
    return score_texts(_table(spark, folder, "documents").withColumn("held_out", in_fold(7, 2)))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of near copies with the same label, and the component it belongs to."""
    return link_vectors(_table(spark, folder, "embeddings"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies, and whether it is the one to keep."""
    return near_duplicates(_table(spark, folder, "documents"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language by its text, learnt from the labelled documents outside the held-out quarter."""
    docs = _table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    model = learn_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(docs, "text", model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"), F.col("p.ambiguous").alias("ambiguous"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts and digest of the named kinds, and all spans with those judged by ownership."""
    found = scan_secrets(_table(spark, folder, "documents"))

    def number(test) -> Column:
        return F.size(F.filter("secrets", test)).cast("long")

    def of_kind(kind: str) -> Column:
        return number(lambda s: s["kind"] == kind).alias(f"n_{kind}")

    return found.select(
        "doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
        F.col("named_sha256").alias("base_sha256"), listed_spans(F.col("secrets")).alias("spans"), number(lambda s: s["live"]).alias("n_live"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes, against its source's target."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = (F.col("mix.copies") * F.col("size")).cast("long")
    return mix_sources(docs).select("doc_id", "size", "mix.source_size", "mix.target", taken.alias("taken"), F.col("mix.copies").alias("copies"))


def encode_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Every document's piece ids; the model file defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    docs = _table(spark, folder, "documents")
    pieces = encode_pieces(docs, "text", model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.select("doc_id", pieces.alias("p")).select("doc_id", F.size("p.ids").alias("n_ids"), "p.ids", "p.exact")


def encode_with_merges(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Every document's BPE ids and decoded text as digests; the file defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    docs = _table(spark, folder, "documents")
    merged = encode_merges(docs, "text", model_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    numbers = F.array_join(F.col("p.ids").cast("array<string>"), " ")
    return docs.select("doc_id", merged.alias("p")).select(
        "doc_id", F.size("p.ids").cast("long").alias("n_tokens"), F.sha2(numbers.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("p.decoded").cast("binary"), 256).alias("decoded_sha256"))


def sample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance weight towards good and harmless texts, and whether the sample holds it."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "labels").select("doc_id", good.alias("wanted")))

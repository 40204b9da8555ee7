"""From raw documents to piece ids: five stages, each written before the next reads it.

``STAGES`` lists (name, function).  A function takes (spark, docs, sf_dir) and
returns the documents that the next stage works on, with the same columns; the
last returns ids.  Every decision takes effect in the stage that makes it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeflow.llm.dart_minhash import near_duplicates
from placeflow.llm.language_codes import UNKNOWN, language_of, learn_languages
from placeflow.llm.piece_encoding import encode_pieces
from placeflow.llm.secret_owners import redacted, scan_secrets
from placeflow.llm.source_mix import mix_sources, word_count
from placeflow.llm.staging import row_key, stage


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: null texts and texts without a letter.

    The others get the predicted language where theirs is null.
    """
    found = docs.withColumn("_language", language_of(docs, "text", learn_languages(docs)))
    lang = F.coalesce("lang", "_language.lang")
    return found.where(F.col("_language.lang") != UNKNOWN).withColumn("lang", lang).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies, and one row of those that repeat a doc_id and text."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    once = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    left = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
    return left.withColumn("_row", F.row_number().over(once)).where("_row = 1").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace live-looking credentials by a mark; copied examples and all documents stay."""
    live = scan_secrets(docs).where(F.exists("secrets", lambda s: s["live"]))
    live = live.select(F.col("row_key").alias("_key"), F.col("secrets").alias("_secrets")).dropDuplicates(["_key"])
    found = docs.join(live, row_key("doc_id", "text") == F.col("_key"), "left")
    text = redacted(F.col("text"), F.col("_secrets"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words come near their targets.

    The mix is made on ids and sizes; texts move once, to meet their number of
    copies.  Rows that repeat a doc_id and text get their copies together.  Null
    and empty texts have no words and may go or stay.
    """
    key = [F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.xxhash64("doc_id", "text", "source").alias("_row")]
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *key)
    copies = mix_sources(sizes).groupBy("_id", "_row").agg(F.sum("mix.copies").cast("int").alias("_copies")).where("_copies > 0")
    once = docs.select("*", *key).dropDuplicates(["_id", "_row"])
    return once.join(copies, ["_id", "_row"]).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document, with its source and language; none for null and empty texts."""
    pieces = encode_pieces(docs, "text", os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.select("doc_id", "source", "lang", pieces.alias("_p")).select("doc_id", "source", "lang", "_p.ids", "_p.exact")


STAGES = [
    ("identify languages", identify_languages),
    ("drop near copies", drop_near_copies),
    ("redact secrets", redact_secrets),
    ("mix by source", mix_by_source),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

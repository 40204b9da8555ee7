"""Near-duplicate vectors by Euclidean (p-stable) hashing.

Vectors are scaled to length 1 and projected on random directions; projections,
shifted and cut into steps, form one bucket per table.  Vectors that share a
bucket in any table are compared exactly.  Only counts of links and one pointer
per vector leave a comparison, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.llm.blocks import Columns, between_blocks, compared, in_blocks, reached_from
from placeflow.llm.components import components
from placeflow.llm.staging import stage
from placeflow.llm.words import mix
from placeflow.session import ship_package

COSINE = 0.93
#: With 16 directions a table and steps of 2, a pair at the limit meets in one table of 13;
#: 88 tables miss it once in 1,000, and a pair of cosine 0.97 practically never.
TABLES, DIRECTIONS, STEP = 88, 16, 2.0
#: Rows compared with as many others at once; larger buckets are cut into blocks.
BLOCK = 1024


def _bucket_codes(vectors: np.ndarray) -> np.ndarray:
    """One 32-bit bucket code per vector and table."""
    dice = np.random.default_rng(vectors.shape[1])
    directions = dice.standard_normal((vectors.shape[1], TABLES * DIRECTIONS))
    shifts = dice.uniform(0, STEP, TABLES * DIRECTIONS)
    steps = np.floor((vectors @ directions + shifts) / STEP).astype(np.int64).view(np.uint64).reshape(-1, TABLES, DIRECTIONS)
    codes = np.zeros(steps.shape[:2], np.uint64)
    for i in range(DIRECTIONS):
        codes = mix(codes * np.uint64(0x9E3779B97F4A7C15) + steps[:, :, i])
    return (codes >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _hash(vectors: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in vectors:
        rows, codes = [np.array(v, float) for v in batch.to_pylist()], [None] * len(batch)
        for length in {len(v) for v in rows}:
            chosen = [i for i, v in enumerate(rows) if len(v) == length]
            for at in range(0, len(chosen), BLOCK):
                part = chosen[at : at + BLOCK]
                block = np.stack([rows[i] for i in part])
                for i, row in zip(part, _bucket_codes(block / np.linalg.norm(block, axis=1)[:, None])):
                    codes[i] = row
        yield pa.array(codes, pa.list_(pa.int32()))


def _link(group: Columns) -> Columns:
    """Links within a block, or between two: per node the linked vectors, and a node it connects to."""
    vectors = np.stack(group["embedding"]).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    near = (vectors @ vectors.T >= COSINE) & between_blocks(group)
    a, b = np.nonzero(np.triu(near, 1))
    root, codes = reached_from(near), np.stack(group["codes"])
    for earlier in range(group["table_no"][0]):  # a pair counts in the first table where it meets
        if not len(a):
            break
        new = codes[a, earlier] != codes[b, earlier]
        a, b = a[new], b[new]
    nodes, copies, n = group["node"], group["copies"], len(vectors)
    links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
    found = (links > 0) | (root != np.arange(n))
    return {"node": nodes[found], "links": links[found].astype(np.int64), "root": nodes[root[found]]}


def link_vectors(vectors: DataFrame) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors link when their labels are equal and their cosine is 0.93 or more.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest vec_id that links reach, and ``kept`` marks vectors that are
    their component's smallest.  Vectors link with nothing if the label or the
    vector is null, if all components are 0, or if one is null or not finite;
    so do vectors of different lengths.  Rows with the same vec_id and values
    count as one vector.

    Equal vectors are one node with a number of copies.  Buckets with one node
    are dropped before any vector moves, and large ones are compared in blocks.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    sound = F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    node = F.when(sound, F.xxhash64("label", "embedding"))
    rows = stage(vectors.select("vec_id", "label", "embedding", node.alias("node")), "vectors")
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count_distinct("vec_id").alias("copies"))
    nodes = stage(nodes.withColumn("codes", F.arrow_udf(_hash, "array<int>")("embedding")), "hashed")

    buckets = nodes.select("node", F.xxhash64("label", F.size("embedding")).alias("kind"), F.posexplode("codes").alias("table_no", "code"))
    buckets = buckets.select("node", "table_no", F.xxhash64("kind", "table_no", "code").alias("bucket"))
    placed = in_blocks(buckets, BLOCK).join(nodes.select("node", "embedding", "codes", "copies"), "node")
    links = stage(compared(placed, _link, "node long, links long, root long"), "links")

    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(links.select("node", "root")).withColumnRenamed("root", "part")
    about = nodes.select("node", "copies").join(counts, "node", "left").join(roots, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("part", "node").alias("part"))
    found = stage(rows.select("vec_id", "node").join(about, "node", "left"), "linked")
    names = found.where("part is not null").groupBy("part").agg(F.min("vec_id").alias("component_id"))
    name = F.coalesce("component_id", "vec_id")
    return found.join(names, "part", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), name.alias("component_id"), F.col("vec_id").eqNullSafe(name).alias("kept"))

"""Near-duplicate texts by weighted minwise hashing with darts.

Every shingle owns a plane of weight and rank on which darts have landed at
random, the same ones in every text.  A text looks at the darts below its
shingles' weights, from rank 0 upwards; each dart belongs to one coordinate of
the signature, and the earliest dart of each coordinate is kept.  Two texts
agree in a coordinate with the probability of their weighted resemblance, at a
cost that depends on the signature's length more than on the text's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.llm.blocks import Columns, between_blocks, compared, in_blocks, reached_from
from placeflow.llm.components import components
from placeflow.llm.staging import row_key, stage
from placeflow.llm.words import mix, shingles, word_hashes
from placeflow.session import ship_package

#: 24 bands of 5 coordinates miss a pair of resemblance 0.8 once in 10,000.
BANDS, ROWS = 24, 5
RESEMBLANCE = 0.8
#: Ranks are divided at these powers of two; the first region starts at 0.
_FIRST_RANK = -6
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_TEXTS_AT_ONCE = 128
#: Texts compared with as many others at once, and the shingles looked at together.
BLOCK, _COLUMNS = 1024, 8192


def _uniform(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(11)) * (1.0 / (1 << 53))


def _poisson_table(mean: float) -> np.ndarray:
    """Cumulative probabilities of 0, 1, 2, ... darts in a region of this area."""
    k = np.arange(int(mean + 12 * mean**0.5 + 12))
    return np.cumsum(np.exp(k * np.log(mean) - mean - np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])))


def _throw(owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray, reach: np.ndarray, size: int) -> np.ndarray:
    """Signatures of texts whose darts reach up to the rank ``reach`` (per text); _NONE where no dart landed."""
    signature = np.full(len(reach) * size, _NONE)
    top_weight, top_rank = weight.max(initial=0), reach.max(initial=0)
    low_weight, region = 0.0, 0
    while low_weight < top_weight:
        high_weight = max(1.0, 2 * low_weight)
        low_rank = 0.0
        while low_rank < top_rank:
            high_rank = max(2.0**_FIRST_RANK, 2 * low_rank)
            region += 1
            here = np.flatnonzero((weight > low_weight) & (reach[owner] > low_rank))
            seed = mix(shingle[here] + np.uint64(region * 0xD6E8FEB86659FD93 % (1 << 64)))
            darts = np.searchsorted(_poisson_table((high_weight - low_weight) * (high_rank - low_rank)), _uniform(seed))
            hit = np.repeat(np.arange(len(here)), darts)
            number = np.arange(len(hit)) - np.repeat(np.cumsum(darts) - darts, darts)
            dart = mix(seed[hit] + (number.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
            rank = low_rank + _uniform(dart) * (high_rank - low_rank)
            landed = rank < reach[owner[here[hit]]]
            second = mix(dart)
            if (weight[here] < high_weight).any():
                landed &= low_weight + _uniform(second) * (high_weight - low_weight) < weight[here[hit]]
            dart, rank, text = dart[landed], rank[landed], owner[here[hit[landed]]]
            # The rank's bits order the darts; the dart's own bits tell apart those of equal rank.
            value = (rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (dart & np.uint64(0xFFFFFFFF))
            coordinate = (mix(second[landed]) % np.uint64(size)).astype(np.int64)
            np.minimum.at(signature, text * size + coordinate, value)
            low_rank = high_rank
        low_weight = high_weight
    return signature.reshape(len(reach), size)


def signatures(sets: list[np.ndarray], weights: list[np.ndarray] | None = None, size: int = BANDS * ROWS) -> np.ndarray:
    """One signature row per non-empty set of shingles; every shingle weighs 1 unless weights are given."""
    weights = [np.ones(len(s)) for s in sets] if weights is None else weights
    total = np.array([w.sum() for w in weights])
    reach = size * (np.log(size) + 2) / total
    result, open_rows = np.empty((len(sets), size), np.uint64), np.arange(len(sets))
    while len(open_rows):  # texts that left a coordinate empty look further
        owner = np.repeat(np.arange(len(open_rows)), [len(sets[i]) for i in open_rows])
        result[open_rows] = _throw(owner, np.concatenate([sets[i] for i in open_rows]),
                                   np.concatenate([weights[i] for i in open_rows]), reach[open_rows], size)
        open_rows = open_rows[(result[open_rows] == _NONE).any(1)]
        reach[open_rows] *= 2
    return result


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key per band, different for different bands."""
    rows = signature.reshape(len(signature), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), rows.shape[:2]).copy()
    for i in range(rows.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
    return keys.view(np.int64)


def _sign(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hashes = word_hashes()
    for batch in texts:
        keys, sizes, bands = [], [], []
        for at in range(0, len(batch), _TEXTS_AT_ONCE):
            sets = [shingles(hashes.of(t)) for t in batch[at : at + _TEXTS_AT_ONCE].to_pylist()]
            full = [s for s in sets if len(s)]
            found = iter(band_keys(signatures(full)) if full else [])
            keys += [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
            sizes += map(len, sets)
            bands += [next(found) if len(s) else None for s in sets]
        yield pa.StructArray.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(sizes, pa.int32()), pa.array(bands, pa.list_(pa.int64()))], ["set_key", "n", "bands"])


def _shingle(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hashes = word_hashes()
    for batch in texts:
        yield pa.array([shingles(hashes.of(t)).view(np.int64) for t in batch.to_pylist()], pa.list_(pa.int64()))


def _alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets of shingles really resemble each other."""
    a = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("in_a"))
    b = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("in_b"))
    shared = F.size(F.array_intersect("in_a", "in_b"))
    both = F.size("in_a") + F.size("in_b") - shared
    return pairs.join(a, "a").join(b, "b").where(shared >= RESEMBLANCE * both).select("a", "b")


def _link(group: Columns) -> Columns:
    """Nodes of two blocks whose shingles resemble another's, each with a node that such links reach."""
    sizes = np.array([len(s) for s in group["shingles"]])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, shingle, holders = np.unique(np.concatenate(group["shingles"]), return_inverse=True, return_counts=True)
    common = np.flatnonzero(holders[shingle] > 1)
    owner, shingle = owner[common], np.unique(shingle[common], return_inverse=True)[1]
    shared = np.zeros((len(sizes),) * 2, np.float32)
    for at in range(0, shingle.max(initial=-1) + 1, _COLUMNS):
        here = (shingle >= at) & (shingle < at + _COLUMNS)
        holds = np.zeros((len(sizes), min(_COLUMNS, shingle.max() + 1 - at)), np.float32)
        holds[owner[here], shingle[here] - at] = 1
        shared += holds @ holds.T
    near = (shared >= RESEMBLANCE * (sizes[:, None] + sizes[None, :] - shared)) & between_blocks(group)
    root, nodes = reached_from(near), group["node"]
    found = root != np.arange(len(sizes))
    return {"node": nodes[found], "root": nodes[root[found]]}


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, class_id, class_size, kept.

    Texts are linked when 0.8 or more of their distinct five-word shingles are
    common; classes are what links connect, named by their smallest doc_id.
    ``kept`` marks the row whose doc_id names the class (each of its rows, if
    it repeats).  Texts without words, null ones included, stand alone.

    Equal sets of shingles are one node from the start.  Within a bucket every
    node is first compared with one centre; after that, nodes that are not yet
    connected with the bucket's main component are compared with all others, in
    blocks.  So a bucket of very many copies costs about one comparison each,
    and no link between two components is left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sign, shingle = F.arrow_udf(_sign, "set_key long, n int, bands array<long>"), F.arrow_udf(_shingle, "array<long>")
    keyed = docs.select("doc_id", row_key("doc_id", "text").alias("row_key"), "text")
    signed = stage(keyed.select("doc_id", "row_key", sign(F.col("text").cast("binary")).alias("s")).select("doc_id", "row_key", "s.*"), "signatures")
    nodes = signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("row_key").alias("row_key"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    members = nodes.select("set_key", "row_key", "n", F.explode("bands").alias("band"))
    centres = members.groupBy("band").agg(F.min(F.struct("set_key", "n", "row_key")).alias("centre"), F.count("*").alias("size")).where("size > 1")
    members = stage(members.join(centres, "band").select("band", "set_key", "row_key", "n", "centre", "size"), "buckets")

    wanted = members.select("set_key", "row_key").distinct()
    sets = stage(keyed.join(wanted, "row_key").dropDuplicates(["row_key"]).select("set_key", shingle(F.col("text").cast("binary")).alias("shingles")), "shingles")

    could = F.least("n", "centre.n") >= RESEMBLANCE * F.greatest("n", "centre.n")
    tried = members.where((F.col("set_key") != F.col("centre.set_key")) & could).select(F.col("set_key").alias("a"), F.col("centre.set_key").alias("b")).distinct()
    links = stage(_alike(tried, sets), "links")
    roots = components(links)

    part = F.coalesce("root", "set_key")
    placed = members.where("size > 2").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        F.col("band").alias("bucket"), F.col("set_key").alias("node"), part.alias("part"))
    placed = stage(placed, "placed")
    sizes = placed.groupBy("bucket", "part").agg(F.count("*").alias("n"))
    main = sizes.groupBy("bucket").agg(F.max(F.struct("n", "part")).alias("main"), F.count("*").alias("parts")).where("parts > 1").drop("parts")
    apart = in_blocks(placed.join(main, "bucket"), BLOCK, F.col("part") != F.col("main.part")).drop("part", "main")
    apart = apart.join(sets.withColumnRenamed("set_key", "node"), "node")
    missed = stage(compared(apart, _link, "node long, root long"), "links")
    roots = components(links.toDF("node", "root").unionByName(missed))

    found = signed.select("doc_id", "set_key").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").select("doc_id", part.alias("part"))
    found = stage(found, "classes")
    classes = found.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    class_id = F.when(F.col("part").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
    return found.join(classes, "part", "left").select(
        "doc_id", class_id.alias("class_id"), F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
        F.col("doc_id").eqNullSafe(class_id).alias("kept"))

"""A tree of conversations that start alike, found by peeling off last turns.

A node is a distinct sequence of first turns.  Conversations lie in order of
their turns, in runs.  In a run the peeling starts at the greatest depth: the
conversations that end there join the nodes that are left from below, equal ones
become one node, and every node loses its last turn and is grouped again one
level higher, handing on its sums.  So a node is known, with all that lies under
it, in the pass that finds it.

Only nodes on the first and the last path of a run can go on in another run.
They stay open: the run leaves these two paths with the sums so far, and they
are peeled again in a next round, until one run holds all that is left.  Every
round shrinks the rows by the length of a run, whatever part of the
conversations starts alike.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeflow.llm.source_mix import word_count
from placeflow.llm.staging import stage

#: Paths that are peeled together.
RUN = 10_000
#: Parts that a node's children are dealt to when they look up its conversation.
PARTS = 16
#: Bytes that stand for one turn in a path.
_TURN = 16

#: What is known of a path's nodes: members that end there or came from finished children, and sums over those children.
_SUMS = "array<struct<depth: int, conv_id: long, n_convs: long, n_children: long, n_leaves: long, saved_tokens: long>>"
_PATHS = f"path binary, words array<long>, sums {_SUMS}"
_NODES = ("node string, parent string, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long")


def _node(path: bytes) -> str:
    return hashlib.md5(path).hexdigest()


def peel(paths: list[tuple], last_round: bool) -> tuple[list[tuple], list[tuple]]:
    """The finished nodes of a run of paths, and its two outer paths with the sums of their open nodes.

    Each of ``paths`` is (path, words, sums); in the last round no node stays open.
    """
    ending = defaultdict(list)
    for path, words, sums in paths:
        for found in sums:
            ending[found["depth"]].append((path[: found["depth"] * _TURN], words, found))
    edges = [] if last_round else [paths[0], paths[-1]]
    kept: list[list[dict]] = [[] for _ in edges]
    nodes, level = [], {}
    for depth in range(max(ending, default=-1), -1, -1):
        for path, words, found in ending[depth]:
            known = level.setdefault(path, [found["conv_id"], 0, 0, 0, 0, words, []])
            known[0] = min(known[0], found["conv_id"])
            for i, name in enumerate(("n_convs", "n_children", "n_leaves", "saved_tokens"), 1):
                known[i] += found[name]
        above: dict[bytes, list] = {}
        for path, (conv_id, n_convs, n_children, n_leaves, saved, words, children) in level.items():
            edge = next((i for i, e in enumerate(edges) if e[0].startswith(path)), None)
            node = _node(path)
            # Children learn their parent's conversation once it can't change any more.
            nodes.extend((*child[:2], depth + 1, child[2], None if edge is not None else conv_id, *child[3:]) for child in children)
            if edge is not None:
                kept[edge].append({"depth": depth, "conv_id": conv_id, "n_convs": n_convs, "n_children": n_children,
                                   "n_leaves": n_leaves, "saved_tokens": saved})
                continue
            n_leaves = n_leaves or 1
            saved += (n_convs - 1) * words[depth - 1] if depth else 0
            if not depth:
                nodes.append((node, None, 0, conv_id, None, n_convs, n_children, n_leaves, saved))
                continue
            parent = path[:-_TURN]
            known = above.setdefault(parent, [conv_id, 0, 0, 0, 0, words, []])
            known[0] = min(known[0], conv_id)
            for i, more in enumerate((n_convs, 1, n_leaves, saved), 1):
                known[i] += more
            known[6].append((node, _node(parent), conv_id, n_convs, n_children, n_leaves, saved))
        level = above
    return nodes, [(*edge[:2], sums) for edge, sums in zip(edges, kept) if sums]


def _one_round(paths: DataFrame, partitions: int, last_round: bool) -> DataFrame:
    """Peel every run of the ordered paths; rows are nodes, or paths that go to the next round."""
    size = RUN

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[tuple] = []

        def done(run: list[tuple]) -> pd.DataFrame:
            nodes, left = peel(run, last_round)
            rows = [(*node, None, None, None) for node in nodes] + [(None,) * 9 + path for path in left]
            return pd.DataFrame(rows, columns=columns, dtype=object)

        for batch in batches:
            waiting.extend(zip(batch["path"], batch["words"], batch["sums"]))
            while len(waiting) >= size and not last_round:
                yield done(waiting[:size])
                waiting = waiting[size:]
        if waiting:
            yield done(waiting)

    schema = f"{_NODES}, {_PATHS}"
    columns = [field.split()[0] for field in _NODES.split(", ")] + ["path", "words", "sums"]
    return paths.repartitionByRange(partitions, "path").sortWithinPartitions("path").mapInPandas(walk, schema)


def turn_path(turns: Column) -> Column:
    """The turns of a conversation as bytes, 16 for each, so that equal starts are equal bytes."""

    def key(turn: Column) -> Column:
        role, said = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        return F.md5(F.concat(F.md5(role.cast("binary")), said).cast("binary"))

    return F.unhex(F.array_join(F.transform(turns, key), ""))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """The tree of (conv_id, turns), with turns an array of (role, text): one row per node.

    A node is named by its smallest conversation and its depth.  ``n_convs``
    counts the conversations that start with it, ``n_children`` and ``n_leaves``
    the nodes below it, and ``saved_tokens`` the words that needn't be read again
    when every node under it is read once.  ``ends_sha256`` is the digest of the
    ids of the conversations that end there, in order and joined by commas.

    Null roles and texts count as empty.  Null or empty ``turns`` end at the root.
    A conv_id in several rows counts once per row.  No rows give no nodes.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    found = stage(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), turn_path(turns).alias("path"),
                                       F.transform(turns, lambda t: word_count(t["text"])).alias("words")), "conversation-paths")
    same = found.groupBy("path").agg(F.first("words").alias("words"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    zero = F.lit(0).cast("long")
    ended = F.struct(F.size("words").alias("depth"), "conv_id", "n_convs", zero.alias("n_children"), zero.alias("n_leaves"), zero.alias("saved_tokens"))
    left = same.select("path", "words", F.array(ended).cast(_SUMS).alias("sums"))

    rounds, size, columns = [], None, ["path", "words", "sums"]
    partitions = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while size is None or size > 0:
        last_round = size is not None and size <= RUN
        rows = stage(_one_round(left, partitions, last_round), "conversation-nodes")
        rounds.append(rows.where("node is not null").drop(*columns))
        left = rows.where("node is null").select(columns)
        size = left.count()
        partitions = min(partitions, size // (8 * RUN) + 1)
    nodes = rounds[0]
    for more in rounds[1:]:
        nodes = nodes.unionByName(more)
    return _with_parents(nodes, rounds[1:]).join(_ends(found), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def _with_parents(nodes: DataFrame, later_rounds: list[DataFrame]) -> DataFrame:
    """Fill in the parent's conversation where the parent was finished in a later round.

    Those parents are few, but one can have most of the nodes as children: every
    child asks one of several copies.
    """
    if not later_rounds:
        return nodes
    parents = later_rounds[0]
    for more in later_rounds[1:]:
        parents = parents.unionByName(more)
    parents = parents.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    open_ones = nodes.where("parent is not null and parent_conv_id is null").withColumn("part", F.pmod(F.xxhash64("node"), F.lit(PARTS)).cast("int"))
    filled = open_ones.join(parents, ["parent", "part"]).withColumn("parent_conv_id", F.col("found")).select(nodes.columns)
    return nodes.where("parent is null or parent_conv_id is not null").unionByName(filled)


def _ends(found: DataFrame) -> DataFrame:
    """(node, ends_sha256) of the conversations that end at each node.

    Ids are sorted and joined in ranges, so a node where most conversations end
    is spread over tasks; what meets in one task is read piece by piece.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = batch.groupby("node", sort=False)["conv_id"]
            yield pd.DataFrame({"first": pieces.first(), "ids": pieces.agg(lambda ids: ",".join(map(str, ids)))}).reset_index()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for at, ids in zip(batch["node"], batch["ids"]):
                if at == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = at, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"], dtype=object)
        if node is not None:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    ends = found.select(F.md5("path").alias("node"), "conv_id")
    partitions = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = ends.repartitionByRange(partitions, "node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = pieces.mapInPandas(join, "node string, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInPandas(digest, "node string, ends_sha256 string")

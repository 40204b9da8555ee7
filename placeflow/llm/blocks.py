"""Compare the members of buckets with each other, in blocks of a fixed largest size.

A large bucket is cut into blocks, and every two blocks are compared
separately, by whichever task gets them.  A comparison gives back one pointer per member, not pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ["bucket", "block_a", "block_b"]
#: Columns of some rows, by name.
Columns = dict[str, np.ndarray]


def in_blocks(members: DataFrame, size: int, open_members: Column | bool = True) -> DataFrame:
    """Repeat each row of (bucket, node, ...) for every two blocks that it is compared in.

    Adds block, block_a and block_b; buckets with one row go.  Rows for which
    ``open_members`` is false are compared with the others only, not among
    themselves.
    """
    is_open = open_members if isinstance(open_members, Column) else F.lit(open_members)
    rows = members.withColumn("is_open", is_open)
    sizes = rows.groupBy("bucket").agg(F.ceil(F.count_if("is_open") / size).cast("int").alias("open_blocks"),
                                       F.ceil(F.count_if(~F.col("is_open")) / size).cast("int").alias("other_blocks"), F.count("*").alias("size"))
    rows = rows.join(sizes.where("size > 1 and open_blocks > 0").drop("size"), "bucket")
    spread = F.xxhash64("node")
    block = F.when(F.col("is_open"), F.pmod(spread, F.greatest("open_blocks", F.lit(1)))).otherwise(
        F.col("open_blocks") + F.pmod(spread, F.greatest("other_blocks", F.lit(1)))).cast("int")
    partners = F.when(F.col("is_open"), F.col("open_blocks") + F.col("other_blocks")).otherwise(F.col("open_blocks"))
    rows = rows.withColumn("block", block).withColumn("partner", F.explode(F.sequence(F.lit(0), partners - 1)))
    rows = rows.withColumn("block_a", F.least("block", "partner")).withColumn("block_b", F.greatest("block", "partner"))
    return rows.drop("is_open", "open_blocks", "other_blocks", "partner")


def compared(rows: DataFrame, compare: Callable[[Columns], Columns], schema: str) -> DataFrame:
    """Apply ``compare`` to all rows of each two blocks.

    Many such groups are small, so a task walks through its sorted rows instead
    of starting anew for each group, and groups are slices of plain arrays: a
    data frame for each would take far longer than comparing its rows.
    """

    def complete(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
        keys = part[KEYS].to_numpy()
        edges = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        columns = {name: part[name].to_numpy() for name in part}
        found = [compare({name: c[a:b] for name, c in columns.items()}) for a, b in zip([0, *edges], [*edges, len(part)]) if b - a > 1]
        if found:
            yield pd.DataFrame({name: np.concatenate([f[name] for f in found]) for name in found[0]})

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            part = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if len(part):
                last = (part[KEYS] == part[KEYS].iloc[-1]).all(axis=1).to_numpy()
                rest = part[last].reset_index(drop=True)
                if not last.all():
                    yield from complete(part[~last].reset_index(drop=True))
        if rest is not None:
            yield from complete(rest)

    return rows.repartition(*KEYS).sortWithinPartitions(*KEYS).mapInPandas(walk, schema)


def between_blocks(group: Columns) -> np.ndarray:
    """Which pairs of a group's rows are to be compared: all within one block, else those across two."""
    block = group["block"]
    one = group["block_a"][0] == group["block_b"][0]
    return np.ones((len(block),) * 2, bool) if one else block[:, None] != block[None, :]


def reached_from(near: np.ndarray) -> np.ndarray:
    """Per row of a symmetric matrix of links, the smallest row that links reach."""
    root, is_new = np.arange(len(near)), np.ones(len(near), bool)
    for i in np.flatnonzero(near.sum(1) > near.diagonal()):
        if is_new[i]:
            reached, edge = np.zeros(len(near), bool), np.array([i])
            while len(edge):
                reached[edge] = True
                edge = np.flatnonzero(near[edge].any(0) & ~reached)
            root[reached], is_new[reached] = i, False
    return root

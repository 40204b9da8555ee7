"""Connected components of a link table, computed with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.llm.staging import stage


def _closer_to_root(links: DataFrame) -> DataFrame:
    """Point every node at the smallest node among itself and its neighbours.

    First the larger neighbours of each node are handed to its smallest one,
    then the smaller ones are, so paths shorten from both ends while every
    component stays connected and no node keeps more than its own links.
    """
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
    larger = both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
    lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
    handed = larger.join(lowest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return handed.unionByName(lowest.select("node", F.col("low").alias("root"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node that is not its component's smallest node.

    ``links`` has two long columns, in any direction and with repeats; links
    from a node to itself and nulls are ignored.  Runs until a pass changes
    nothing, which takes about as many passes as the longest path has bits.
    """
    a, b = links.columns
    oriented = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    now, before = stage(oriented.distinct(), "links"), None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 40)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if mark == before or not mark[0]:
            return now
        now, before = stage(_closer_to_root(now), "links"), mark

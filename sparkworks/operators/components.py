"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.session import shared_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row (node, component) per node that has an edge to another node.

    ``component`` is the smallest node id of the connected group.  Each round hangs every
    neighbour on the smallest neighbour, first upwards and then downwards, so a chain of n links
    closes in about log(n) rounds; a round is two grouped minima and two joins, never a list of
    neighbours, and is checkpointed in the shared folder.  Null ends and loops are ignored; the
    rounds end when the edge set no longer changes.
    """
    shared_root(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    current = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    seen = None
    while True:
        now = current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == seen:
            break
        seen = now
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        up = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = up.groupBy("u").agg(F.min("v").alias("low"))
        down = up.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        current = down.unionByName(lowest.withColumnRenamed("low", "v")).distinct().checkpoint()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())

"""Connected components of a link table, by alternating star contractions.

Every round lets each node hand its larger neighbours to its smallest one
(large star) and then its smaller neighbours (small star).  The links shrink
to one star per component, centred on the smallest node, in a number of rounds
that grows with the logarithm of the longest chain.  Each round is two
aggregations and two joins, written to the shared folder, so that the plan
stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelspark.sources.stages import StageWriter


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("a"), F.col("least").alias("b"))
            .where("a <> b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    handed = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return handed.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame, stages: StageWriter, name: str = "components") -> DataFrame:
    """Components of ``links`` (two columns of node keys, in either order).

    Returns ``node, component`` for every node that has a link to another
    node; ``component`` is the smallest node it can reach.  Nodes without
    links, and links of a node to itself, are not in the result.
    """
    first, second = links.columns
    current = stages.write(
        links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .where("a <> b").distinct(), f"{name}-0")
    before, step = None, 0
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before, step = state, step + 1
        current = stages.write(_small_star(_large_star(current)), f"{name}-{step}")

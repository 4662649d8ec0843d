"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitscope.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Each node of links(a, b) with the smallest node it can reach: (node, component).

    Distributed union-find by alternating stars: every node hands its smallest
    neighbour to its larger ones, then to its smaller ones, until each component
    is a star around its smallest node. The number of rounds grows with the
    logarithm of the longest chain, and a round never has more links than the
    one before. Links of a node with itself keep that node in the result.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = stored(pairs, "links"), None
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    while True:
        both = pairs.union(pairs.select("b", "a"))
        # Written first, so that Spark can cut the links of a node with very many into several tasks.
        lowest = stored(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "lowest")
        outward = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        parent = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(parent, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("link"))
        pairs = stored(inward.select("link.a", F.col("link.low").alias("b")).where("a <> b").distinct(), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(pairs.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select("node", F.coalesce("component", "node").alias("component"))

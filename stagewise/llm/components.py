"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.session import checkpoint_root


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(node, other)`` but a component's smallest.

    Alternating large-star and small-star steps: each links a node's neighbours to the smallest of
    them, until only stars around the smallest nodes are left.  The number of rounds grows
    with the logarithm of a chain's length.  Each round is one aggregate and one join on the node,
    whose hot keys adaptive execution splits; links of a node are never gathered in one place.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    edges = edges.where("node != other").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("other", "node"))
        low = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        edges = both.join(low, "node").where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        edges = edges.where("node != other").distinct()
        low = edges.groupBy("node").agg(F.min("other").alias("low"))
        moved = edges.join(low, "node").where("other != low").select(F.col("other").alias("node"), F.col("low").alias("other"))
        edges = moved.union(low.select("node", F.col("low").alias("other"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("node", F.col("other").alias("component"))
        before = now

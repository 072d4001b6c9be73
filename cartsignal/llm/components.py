"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.session import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with the least b of each a; the join, unlike a window, can split a hub."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node that ``links`` (a, b) touches.

    Every node is linked with the least of its neighbourhood, first from its larger neighbours
    and then from itself and the smaller ones, until only stars remain. The number of links
    never grows, and that of rounds grows with the logarithm of the longest chain.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        small = _least_neighbour(large.distinct())
        small = small.select("a", F.col("least").alias("b")).union(small.where("b <> least").select("b", "least"))
        links = stored(small.distinct(), "links")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())

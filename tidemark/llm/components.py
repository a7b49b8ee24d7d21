"""Connected components of a graph given as links, by alternating large and small stars.

Each round links every node to the smallest node it knows, until the links form stars. The number of
rounds grows with the logarithm of the longest chain. Links stay in Spark, and each round starts from
a written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored


def _star(near: DataFrame) -> DataFrame:
    """Link the neighbours b of each node a to the smallest of a and its neighbours."""
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return near.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has numeric columns a and b. Returns id and component, the smallest id reachable.

    Every node that is not the smallest of its component has one row. Self-links and repeats are
    harmless; no links give an empty result.
    """
    down = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        state = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            return down.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        small = _star(large)
        down = stored(
            small.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(small.select("a", F.col("m").alias("b"))).where("a > b").distinct(), "links")

"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.base import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for ``edges`` (a, b).

    Alternates two steps until nothing changes: every node links its larger neighbours to
    the smallest node around it, then its smaller neighbours. Edges only ever move to
    smaller nodes, and the number of rounds grows with the logarithm of a component's size.
    """
    pairs = edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    pairs = saved(pairs.distinct(), "components")
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low"))
        smallest = smallest.select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = saved(larger.where("a <> b").distinct(), "components")
        lows = stars.groupBy("a").agg(F.min("b").alias("low"))
        joined = stars.join(lows, "a")
        smaller = joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = saved(smaller.unionByName(lows.select("a", F.col("low").alias("b"))).distinct(), "components")
        if _signature(after) == _signature(pairs):
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        pairs = after


def _signature(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

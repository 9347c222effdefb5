"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.rows import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) is connected to, as (node, root).

    Two steps alternate until nothing changes: every node hands its larger neighbours, then its
    smaller ones, over to the smallest neighbour. Paths shrink to stars in a number of rounds
    that grows with the logarithm of their length, and no node's neighbours are ever gathered.
    """
    pairs = lambda df, a, b: df.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b").distinct()
    now, seen = stored(pairs(edges, "a", "b"), "edges"), None
    while (state := _state(now)) != seen:
        seen = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = stored(pairs(both.join(least, "a").filter("b > a"), "b", "m"), "edges")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        now = stored(pairs(larger.join(least, "a").select("b", "m").union(least), "b", "m"), "edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .union(now.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armfold.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns node, root.

    ``links`` has the columns a and b of any orderable type, without nulls; direction,
    repeats and self-links do not matter.  Nodes that occur in no link are not returned.
    Alternates two rewrites until nothing changes: every node hands the neighbours above
    it (first rewrite), then those below it (second), to its smallest neighbour.  Both
    keep components whole and end in stars around the smallest nodes after few turns.
    Each turn is a minimum per node and a join, which splits hot nodes, and is stored.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(smallest.where("m < a")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(lowest.select("a", F.col("m").alias("b"))).distinct())
        edges = stored(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

"""Connected components of a graph in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): for every node of the edges (a, b), the lowest node that it is connected with.

    Alternating star steps: every node hands its lowest neighbour first to its
    higher neighbours, then to the lower ones, until only stars are left. Rounds
    grow with the logarithm of the longest path. Both steps aggregate before
    they join, so a node with many edges is no single task's load.
    """
    both = lambda e: e.union(e.select("b", "a"))
    edges = materialize(edges.where("a != b").distinct(), "edges")
    while True:
        lowest = both(edges).groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        stars = both(edges).where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        parents = stars.groupBy("a").agg(F.min("b").alias("low"))
        joined = stars.join(parents, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                                 F.col("low").alias("b"))
        after = materialize(joined.where("a != b").distinct(), "edges")
        # Done when every node has one edge, to a node that has none of its own.
        centres = after.select(F.col("b").alias("a")).distinct()
        if after.groupBy("a").count().where("count > 1").isEmpty() and after.join(centres, "a", "left_semi").isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres.select("a", "a"))
        edges = after

"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node's smallest reachable node, from edges (``a``, ``b``) of longs.

    Alternates two kinds of rounds that hang every node on the smallest
    neighbour known, above and below it, until only stars are left; the number
    of rounds grows with the logarithm of the graph.  Returns node and root.
    """
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "graph-edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # Larger neighbours move to the smallest node around.
        wide = (both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        wide = stored(wide, "graph-edges")
        # Every node and its smaller neighbours then hang on the smallest of them.
        lowest = wide.groupBy("a").agg(F.min("b").alias("low"))
        joined = wide.join(lowest, "a")
        after = stored(joined.select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
                       .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "graph-edges")
        # Stars only: no node that others hang on hangs on another itself, and none hangs twice.
        roots = after.select(F.col("b").alias("a")).distinct()
        settled = (after.join(roots, "a", "left_semi").isEmpty()
                   and after.groupBy("a").count().filter("count > 1").isEmpty())
        edges = after
        if settled:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                roots.select(F.col("a").alias("node"), F.col("a").alias("root")))

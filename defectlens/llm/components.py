"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.llm.skew import attach_groups, stored


def _to_smallest(edges: DataFrame, n_rows: int, among_larger: bool) -> DataFrame:
    """Connects the neighbours of every node ``a`` with the smallest of them."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count(F.lit(1)).alias("degree"))
    near = attach_groups(edges, least, "a", "degree", n_rows)
    if among_larger:
        pairs = near.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        pairs = near.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                              F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*")
    return pairs.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Maps every node of ``edges`` (columns ``a`` and ``b``) to its component.

    Returns ``node`` and ``component``, the smallest node that can be reached.
    Rounds of two steps pull all neighbours of a node to the smallest one, until
    the graph is a set of stars; their number grows with the logarithm of the
    longest path. Rows with a null are ignored, and loops connect nothing.
    """
    links = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "components")
    while True:
        n = links.count()
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = stored(_to_smallest(both, 2 * n, among_larger=True), "components")
        links = stored(_to_smallest(larger, larger.count(), among_larger=False), "components")
        # Done when each node has one parent and no parent has a parent itself.
        roles = (links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
                 .union(links.select("b", F.lit(0), F.lit(1))))
        unsettled = (roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
                     .filter("up > 1 OR (up = 1 AND down = 1)"))
        if unsettled.isEmpty():
            break
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

"""Connected components of any edge table, in few rounds whatever the diameter.

Large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014) replace edges until every node points at the
smallest node of its group.  Each round is a handful of joins and aggregates
over the edges; reliable checkpoints cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import cut_lineage


def splittable(df: DataFrame) -> DataFrame:
    """Drop ``df``'s partitioning by key, so that a join shuffles both its sides.

    Adaptive execution splits a hot key only then; an aggregate joined on its
    own grouping keys would otherwise keep each key in one task.
    """
    return df.hint("rebalance")


def _smallest(edges: DataFrame) -> DataFrame:
    return splittable(edges.groupBy("a").agg(F.min("b").alias("least")))


def connected_groups(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)`` for every node of the edge columns ``a`` and ``b``; the root is its group's smallest node.

    Edges with a NULL end are ignored; a node linked only to itself is its own
    root.  Stops when a round leaves the edges unchanged.
    """
    given = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    alone = given.where("a = b").select("a").distinct()
    links = cut_lineage(given.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        # Large star: larger neighbours of a node move to its smallest neighbour (or itself).
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.where("b > a").join(_smallest(both), "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        # Small star: smaller neighbours of a node, and the node, move to the smallest of them.
        least = _smallest(large)
        moved = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = cut_lineage(moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == mark:
            break
        mark = now
    roots = links.select(F.col("b").alias("a")).distinct().unionByName(alone).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.join(links.select("a"), "a", "left_anti").select(F.col("a").alias("node"), F.col("a").alias("root"))
    )

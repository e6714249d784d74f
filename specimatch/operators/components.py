"""Connected components of an undirected graph by repeated contraction.

Each round merges every node into the smallest-ranked node of its closed
neighbourhood, under an order drawn anew every second round, and keeps only the
edges between merged nodes.  A constant share of the nodes goes in each round
on any graph, so long chains and huge stars both need few rounds, and the loop
ends when no edge is left, never at a fixed count.  Every round is stored in
the shared work folder: a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimatch.session import Scratch


def star_edges(members: DataFrame, group_cols: list[str], node_col: str) -> DataFrame:
    """Link every member of a group to the group's smallest node (no all-pairs)."""
    hubs = members.groupBy(*group_cols).agg(F.min(node_col).alias("__hub"))
    return (
        members.join(hubs, group_cols)
        .where(F.col(node_col) != F.col("__hub"))
        .select(F.col(node_col).alias("src"), F.col("__hub").alias("dst"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node touching an edge; label = smallest node of its component."""
    scratch = Scratch(edges.sparkSession)
    left = scratch.store(edges.select("src", "dst").where("src <> dst").distinct())
    merges: list[DataFrame] = []
    while not left.isEmpty():
        order = F.xxhash64(F.lit(len(merges) // 2), "node")
        both = left.select(F.col("src").alias("at"), F.col("dst").alias("node")).unionByName(
            left.select(F.col("dst").alias("at"), F.col("src").alias("node")))
        near = both.groupBy("at").agg(F.min(F.struct(order.alias("rank"), "node")).alias("near"))
        own = F.struct(F.xxhash64(F.lit(len(merges) // 2), "at").alias("rank"),
                       F.col("at").alias("node"))
        merge = scratch.store(near.select(F.col("at").alias("node"),
                                          F.least(own, "near")["node"].alias("into")))
        merges.append(merge)
        left = scratch.store(
            left.join(merge.select(F.col("node").alias("src"), F.col("into").alias("a")), "src")
            .join(merge.select(F.col("node").alias("dst"), F.col("into").alias("b")), "dst")
            .where("a <> b")
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct()
        )
    root = merges.pop() if merges else left.select(F.col("src").alias("node"), F.col("dst").alias("into"))
    while merges:
        later = root.select(F.col("node").alias("into"), F.col("into").alias("root"))
        root = scratch.store(merges.pop().join(later, "into", "left").select(
            "node", F.coalesce("root", "into").alias("into")))
    root = root.checkpoint()
    scratch.remove()
    smallest = root.groupBy("into").agg(F.min("node").alias("label"))
    return root.join(smallest, "into").select("node", "label")

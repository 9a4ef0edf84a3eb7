"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import shared_dir


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach: (node, component). Nodes are numbers or texts, and never null.

    A distributed union-find. Each round hooks every root to the smallest root that one of its edges
    leads to, then halves the paths until each node points at its root. Every root that isn't a local minimum disappears in a
    round, so the number of rounds grows with the logarithm of the nodes. The smallest neighbour is a partial
    aggregate, so a node with very many edges is no heavier for its task than any other.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    parent = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("root"))
    while not edges.isEmpty():
        # Roots hang under smaller roots only, so no cycle can arise.
        hooks = edges.groupBy(F.col("b").alias("child")).agg(F.min("a").alias("up")).checkpoint()
        while True:
            above = hooks.select(F.col("child").alias("up"), F.col("up").alias("top"))
            hooks = hooks.join(above, "up", "left").select("child", F.coalesce("top", "up").alias("up"), F.col("top").isNotNull().alias("moved")).checkpoint()
            moved = hooks.where("moved").isEmpty()
            hooks = hooks.drop("moved")
            if moved:
                break
        to = hooks.withColumnRenamed("child", "root")
        parent = parent.join(to, "root", "left").select("node", F.coalesce("up", "root").alias("root")).checkpoint()
        left = to.select(F.col("root").alias("a"), F.col("up").alias("a_up"))
        right = to.select(F.col("root").alias("b"), F.col("up").alias("b_up"))
        lifted = edges.join(left, "a", "left").join(right, "b", "left").select(F.coalesce("a_up", "a").alias("a"), F.coalesce("b_up", "b").alias("b"))
        edges = lifted.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    return parent.select("node", F.col("root").alias("component"))

"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import cut_lineage


def _point_to_smallest(links: DataFrame) -> DataFrame:
    """For each ``(n, m)`` the pair ``(m, smallest)``, where ``smallest`` is the least of ``n`` and its ``m``.

    The smallest neighbours are combined map-side and stored before the join,
    which lets adaptive execution split the links of a very common ``n``.
    """
    low = cut_lineage(links.groupBy("n").agg(F.min("m").alias("low")))
    return links.join(low, "n").select(F.col("m"), F.least("n", "low").alias("low"), "n")


def link_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node of ``edges`` with the smallest node reachable from it: ``node, component``.

    Each round hangs the larger neighbours of every node on its smallest
    neighbour, then the smaller ones, until each component is a star around
    its smallest node.  The number of rounds grows with the logarithm of the
    longest chain; there is no limit on it.  Nodes are of one orderable type;
    edges with a null are ignored, and a node linked only to itself is its own
    component.
    """
    edges = edges.select(F.col(a).alias("_a"), F.col(b).alias("_b")).where("_a IS NOT NULL AND _b IS NOT NULL")
    edges = cut_lineage(edges.select(F.greatest("_a", "_b").alias("n"), F.least("_a", "_b").alias("m")).distinct())
    alone = edges.where("n = m").select(F.col("n").alias("node"), F.col("n").alias("component"))
    pairs = edges.where("n <> m")
    while True:
        both = pairs.unionByName(pairs.select(F.col("m").alias("n"), F.col("n").alias("m")))
        large = _point_to_smallest(both).where("m > n").select(F.col("m").alias("n"), F.col("low").alias("m")).distinct()
        small = _point_to_smallest(large)
        hung = small.select(F.col("m").alias("n"), F.col("low").alias("m")).union(small.select("n", F.col("low").alias("m")))
        pairs = cut_lineage(hung.where("n <> m").distinct())
        # Done when every node hangs on one other, and no node that others hang on hangs itself.
        ends = pairs.select("n", F.lit(1).alias("hung")).union(pairs.select("m", F.lit(0)).distinct())
        if ends.groupBy("n").count().where("count > 1").isEmpty():
            break
    stars = pairs.select(F.col("n").alias("node"), F.col("m").alias("component"))
    centres = stars.select(F.col("component").alias("node"), "component").distinct()
    found = stars.union(centres)
    return found.union(alone.join(found.select("node"), "node", "left_anti"))


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         attribute: str = "attr") -> DataFrame:
    """Label every node with the smallest node id reachable through shared attributes: ``node, component``.

    ``nodes`` holds one column ``node``; ``edges`` holds ``(node, attribute)``
    pairs.  Nodes that share an attribute are linked through the smallest node
    that has it, so an attribute shared by many costs one link for each.
    """
    edges = edges.select(F.col(node).alias("n"), F.col(attribute).alias("a")).where("a IS NOT NULL").distinct()
    first = cut_lineage(edges.groupBy("a").agg(F.min("n").alias("first")))
    labels = link_components(edges.join(first, "a").select("n", "first"), "n", "first").withColumnRenamed("node", "_node")
    nodes = nodes.select(F.col(node).alias("n")).distinct()
    return nodes.join(labels, nodes["n"] == labels["_node"], "left").select(
        F.col("n").alias(node), F.coalesce("component", "n").alias("component"))

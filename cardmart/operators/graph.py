"""Connected components, for example of stores that share cards.

Two steps alternate until nothing changes.  The large star links every node's
larger neighbours to the smallest one it knows of; the small star does the same for
its smaller neighbours and itself.  Chains fold up quickly, so the number of
rounds grows with the logarithm of the graph's size and not with its diameter.
Every step is a grouped minimum (pre-aggregated per executor) and a join,
and the links never become more than they were at first.  Each round is checkpointed,
which cuts the lineage and lets a lost executor be recovered from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(pairs: DataFrame) -> DataFrame:
    """(node, group) of every node in a pair; the group is its smallest node.
    ``pairs`` has two columns of one type; pairs with a null are left out."""
    links = pairs.toDF("a", "b").where("a <> b").distinct()
    before = None
    while True:
        both = links.select("a", "b").union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        down = large.join(least, "a")
        links = (down.where("b <> m").select("b", "m").union(least.select("a", "m"))
                 .toDF("a", "b").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct()
            return links.toDF("node", "group").union(roots)
        before = now


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, link: str) -> DataFrame:
    """(node, component) where component is the smallest node id of its
    component.  ``nodes`` lists every node (isolated ones included);
    ``edges`` holds (node, link) pairs: nodes with a link in common belong together.
    The work folder must be set (``spark.checkpoint.dir``)."""
    edges = edges.select(node, link).distinct()
    first = edges.groupBy(link).agg(F.min(node).alias("_first"))
    groups = linked_groups(edges.join(first, link).select(node, "_first"))
    return (nodes.select(node).distinct().join(groups.toDF(node, "component"), node, "left")
            .select(node, F.coalesce("component", node).alias("component")))

"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.llm.common import shared_folder


def _onto_lowest(links: DataFrame) -> DataFrame:
    """Large star: links each node's larger neighbours to the lowest node next to it."""
    both = links.union(links.select("b", "a")).toDF("node", "next")
    low = both.groupBy("node").agg(F.min("next").alias("low"))
    return (both.where("next > node").join(low, "node")
            .select(F.col("next").alias("a"), F.least("node", "low").alias("b")).distinct())


def _onto_parent(links: DataFrame) -> DataFrame:
    """Small star: links each node and its lower neighbours to the lowest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    rest = links.join(low, "a").where("b > low").select("b", "low")
    return low.union(rest).toDF("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; ``root`` is its component's lowest node.

    Links count in both directions; null ends and links of a node to itself
    don't count. A node with very many links is never gathered: its minimum
    combines before the shuffle, and adaptive execution splits its join. Each
    round is checkpointed. Rounds grow with the logarithm of the longest chain
    and end when every node links to one root only.
    """
    shared_folder(links.sparkSession)
    links = (links.where("a != b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
             .checkpoint())
    while True:
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
        roots = links.select("b", F.lit(0), F.lit(1))
        open_nodes = (ends.union(roots).groupBy("node")
                      .agg(F.sum("up").alias("up"), F.max("down").alias("down"))
                      .where("up > 1 or (up > 0 and down > 0)"))
        if open_nodes.isEmpty():
            break
        links = _onto_parent(_onto_lowest(links)).checkpoint()
    return (links.toDF("node", "root")
            .union(links.select("b", "b").distinct()))

"""Reachability over directed edges, per group (snapshot), with shortest depths.

Breadth-first search as a loop of joins: each round joins the newest
frontier to the edges and drops pairs already reached. Every round's result
is checkpointed to the session's checkpoint folder, which cuts the growing
lineage and lets a lost executor recompute only the current round. The loop
ends when a round reaches nothing new, so it runs as many times as the
longest shortest path, however large the graph.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.session import checkpoint_dir


def shortest_paths(edges: DataFrame, group: list[str]) -> DataFrame:
    """All pairs ``(start, node)`` joined by a path of one or more edges, with ``depth``:
    the fewest edges of such a path.

    ``edges`` has the ``group`` columns, ``src`` and ``dst``; paths never
    cross groups. A start reaches itself only through a cycle.
    """
    checkpoint_dir(edges.sparkSession)
    e = edges.select(*group, "src", "dst").filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    e = e.checkpoint()
    frontier = e.select(*group, F.col("src").alias("start"), F.col("dst").alias("node"),
                        F.lit(1).alias("depth"))
    seen = frontier.checkpoint()
    frontier = seen
    hops = e.select(*group, F.col("src").alias("node"), F.col("dst").alias("next"))
    for depth in itertools.count(2):
        step = (frontier.select(*group, "start", "node").join(hops, [*group, "node"])
                .select(*group, "start", F.col("next").alias("node"))
                .distinct())
        new = (step.join(seen.select(*group, "start", "node"), [*group, "start", "node"],
                         "left_anti")
               .withColumn("depth", F.lit(depth))
               .checkpoint())
        if new.isEmpty():
            break
        seen = seen.unionByName(new).checkpoint()
        frontier = new
    return seen

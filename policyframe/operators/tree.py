"""Policies and their node trees: root layers with inline layers expanded.

A policy is an access layer named by a package of the snapshot, matched to
the stored rulebase pages by layer uid. Its rows are the layer's nodes in
document order; right after a rule that names an ``inline-layer`` (enabled or
not) come the nodes of that layer, matched by uid within the snapshot. The
``path`` of a node is its parent's path followed by its own order key, so
sorting by path is document order at every depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.operators.ordering import document_rank
from policyframe.operators.sections import RULE
from policyframe.sources import packages as pk
from policyframe.sources.responses import sized

TREE_KEY = ["snapshot_id", "policy"]


def policies(packages: DataFrame, layers: DataFrame) -> DataFrame:
    """One row per snapshot and policy: the stored layers its packages name as access layers."""
    named = (pk.with_fields(packages)
             .select("snapshot_id", F.explode("p.access-layers").alias("al"))
             .select("snapshot_id", F.col("al.uid").alias("layer_uid"))
             .filter(F.col("layer_uid").isNotNull())
             .distinct())
    return (named.join(layers, ["snapshot_id", "layer_uid"])
            .select("snapshot_id", F.col("layer").alias("policy"), "layer", "layer_uid"))


def expand(roots: DataFrame, nodes: DataFrame, max_depth: int = 1) -> tuple[DataFrame, DataFrame]:
    """The node tree of every policy, and its layer occurrences.

    ``roots`` has snapshot_id, policy, layer. A rule at depth below
    ``max_depth`` with an inline layer is followed by that layer's nodes at
    depth + 1; a layer reached again (even through itself) is expanded again
    until ``max_depth`` stops it. Each level is one join on (snapshot, layer
    uid), so the loop runs ``max_depth`` times whatever the data.

    Policies and the rules that call a layer are few beside the nodes: they are counted, and
    broadcast where that is safe, which spares the nodes a shuffle per level.

    Returns ``(tree, occurrences)``. ``tree`` has the node columns plus
    policy, path, depth, numbers (rule numbers from the root down) and
    parent_path. ``occurrences`` has one row per expanded layer occurrence:
    snapshot_id, policy, layer, occ (the parent's path; ``[]`` for the root).
    """
    roots = sized(roots.select("snapshot_id", "policy", "layer"))
    base = roots.join(nodes, ["snapshot_id", "layer"])
    level = base.select(
        *TREE_KEY, *[c for c in nodes.columns if c != "snapshot_id"],
        F.col("key").alias("path"), F.lit(0).alias("depth"),
        F.when(F.col("node_type") == RULE, F.array("rule_number"))
        .otherwise(F.array().cast("array<bigint>")).alias("numbers"),
        F.lit(None).cast("array<bigint>").alias("parent_path"))
    tree = level
    occurrences = roots.select(*TREE_KEY, "layer",
                               F.array().cast("array<bigint>").alias("occ"))
    layer_index = nodes.select("snapshot_id", "layer", "layer_uid").distinct()
    child = nodes.select(*[F.col(c).alias(f"c_{c}") for c in nodes.columns])
    for depth in range(max_depth):
        parents = sized(level.filter(
            (F.col("node_type") == RULE) & F.col("rule.inline-layer").isNotNull()
        ).select(*TREE_KEY, F.col("rule.inline-layer").alias("child_uid"),
                 F.col("path").alias("p_path"), F.col("numbers").alias("p_numbers")))
        occ = (parents.join(layer_index.withColumnRenamed("layer_uid", "child_uid"),
                            ["snapshot_id", "child_uid"])
               .select(*TREE_KEY, "layer", F.col("p_path").alias("occ")))
        occurrences = occurrences.unionByName(occ)
        joined = parents.join(
            child,
            (parents["snapshot_id"] == child["c_snapshot_id"])
            & (parents["child_uid"] == child["c_layer_uid"]))
        level = joined.select(
            *TREE_KEY, *[F.col(f"c_{c}").alias(c) for c in nodes.columns if c != "snapshot_id"],
            F.concat("p_path", "c_key").alias("path"), F.lit(depth + 1).alias("depth"),
            F.when(F.col("c_node_type") == RULE,
                   F.concat("p_numbers", F.array("c_rule_number")))
            .otherwise(F.col("p_numbers")).alias("numbers"),
            F.col("p_path").alias("parent_path"))
        tree = tree.unionByName(level)
    return tree, occurrences


def with_positions(tree: DataFrame) -> DataFrame:
    """Adds ``position``: 1-based document order within the policy."""
    return document_rank(tree, TREE_KEY, ["path"], "position")


def parent_positions(ranked: DataFrame) -> DataFrame:
    """Adds ``parent_position``: the position of the rule a node was expanded under."""
    parents = ranked.select(*TREE_KEY, F.col("path").alias("parent_path"),
                            F.col("position").alias("parent_position"))
    return ranked.join(parents, [*TREE_KEY, "parent_path"], "left")

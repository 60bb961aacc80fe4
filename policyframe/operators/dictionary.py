"""Policy dictionaries: the objects sent with the pages of a policy's layers.

A policy's dictionary is the concatenation of its layer occurrences'
dictionaries: the root layer's pages first, then each expanded inline layer
in document order; within a layer by page offset, then list position. The
first item of a uid names it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.operators.ordering import document_rank
from policyframe.operators.tree import TREE_KEY

SEEN = ["occ", "offset", "pos"]


def merge_dictionaries(occurrences: DataFrame, dictionary: DataFrame) -> DataFrame:
    """All items of each policy, repeated items kept, with ``seq``: 1-based merge order."""
    merged = occurrences.join(dictionary.drop("layer_uid"), ["snapshot_id", "layer"])
    return document_rank(merged, TREE_KEY, SEEN, "seq")


def first_items(occurrences: DataFrame, dictionary: DataFrame,
                with_doc: bool = False) -> DataFrame:
    """One item per uid per policy: the first seen, with its ``seen`` order key.

    Only a layer's first occurrence in a policy can hold a uid's first item,
    so later occurrences are dropped before the join, and the choice is a
    per-key ``min_by`` aggregation (combined map-side) rather than a ranking.
    The item's JSON text (``doc``) is carried only when ``with_doc`` is set:
    name resolution needs just the names, and leaving the texts out keeps
    them out of the shuffle.
    """
    first_occ = occurrences.groupBy(*TREE_KEY, "layer").agg(F.min("occ").alias("occ"))
    items = first_occ.join(dictionary.drop("layer_uid"), ["snapshot_id", "layer"]).filter(
        F.col("uid").isNotNull())
    seen = F.struct(*SEEN)
    kept = ["name", "type", "layer", *(["doc"] if with_doc else [])]
    return (items.groupBy(*TREE_KEY, "uid")
            .agg(F.min_by(F.struct(*kept), seen).alias("i"),
                 F.min(seen).alias("seen"))
            .select(*TREE_KEY, "uid", *[F.col(f"i.{c}").alias(c) for c in kept], "seen"))


def dedup_dictionary(merged: DataFrame) -> DataFrame:
    """One item per uid per policy, the one with the smallest ``seq``. Idempotent."""
    return (merged.filter(F.col("uid").isNotNull())
            .groupBy(*TREE_KEY, "uid")
            .agg(F.min_by(F.struct("name", "type"), F.col("seq")).alias("i"),
                 F.min("seq").alias("seq"))
            .select(*TREE_KEY, "uid", "i.name", "i.type", "seq"))


def name_conflicts(merged: DataFrame) -> DataFrame:
    """Uids that appear under two or more distinct names in a policy's dictionary."""
    return (merged.filter(F.col("uid").isNotNull())
            .groupBy(*TREE_KEY, "uid")
            .agg(F.min_by("name", "seq").alias("kept_name"),
                 F.array_sort(F.collect_set("name")).alias("names"))
            .filter(F.size("names") >= 2))

"""Layer entries → nodes: section headers and rules in document order.

Order keys are ``array<bigint>`` values ``[offset, pos, child]``: the page
offset, the entry's index in the page, and ``-1`` for a section header, the
rule's index inside its section, or ``0`` for a top-level rule. Arrays compare
element by element, so sorting by the key is document order, and a section
sent on two pages keeps its rules in place while its header appears once, at
its first place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.operators.ordering import document_rank

RULE = "access-rule"
SECTION = "access-section"


def section_key() -> Column:
    """A section's merge key: its uid, else ``<offset>:<pos>`` of its appearance."""
    return F.coalesce(F.col("e.uid"),
                      F.concat_ws(":", F.col("offset").cast("string"), F.col("pos").cast("string")))


def _rule_count(rules: Column) -> Column:
    return F.coalesce(F.size(F.filter(rules, lambda r: r["type"] == RULE)), F.lit(0))


def sections(entries: DataFrame) -> DataFrame:
    """One row per section of a layer, merged across pages by its key.

    ``size`` counts the rules directly inside it over all its pages; ``first``
    is its first appearance. A per-key aggregation, so partial aggregation
    merges the pieces before the shuffle.
    """
    secs = entries.filter(F.col("e.type") == SECTION).withColumn("section_key", section_key())
    return (secs.groupBy("snapshot_id", "layer", "section_key")
            .agg(F.min_by(F.struct("offset", "pos", F.col("e.uid").alias("uid"),
                                   F.col("e.name").alias("name"), "layer_uid"),
                          F.struct("offset", "pos")).alias("first"),
                 F.sum(_rule_count(F.col("e.rulebase"))).cast("int").alias("size")))


def layer_nodes(entries: DataFrame) -> DataFrame:
    """Headers and rules of every stored layer, each with its order ``key``.

    Columns: snapshot_id, layer, layer_uid, key, node_type, uid, name,
    rule_number, section_key, section_uid, section_size, rule (the parsed rule,
    null on headers).
    """
    rule_of_entry = F.col("e").dropFields("rulebase")
    top = entries.filter(F.col("e.type") == RULE).select(
        "snapshot_id", "layer", "layer_uid",
        F.array(F.col("offset"), F.col("pos").cast("bigint"), F.lit(0).cast("bigint")).alias("key"),
        F.lit(None).cast("string").alias("section_key"),
        F.lit(None).cast("string").alias("section_uid"),
        rule_of_entry.alias("rule"))
    inner = (entries.filter(F.col("e.type") == SECTION)
             .select("snapshot_id", "layer", "layer_uid", "offset", "pos",
                     section_key().alias("section_key"), F.col("e.uid").alias("section_uid"),
                     F.posexplode("e.rulebase").alias("child", "rule"))
             .filter(F.col("rule.type") == RULE)
             .select("snapshot_id", "layer", "layer_uid",
                     F.array(F.col("offset"), F.col("pos").cast("bigint"),
                             F.col("child").cast("bigint")).alias("key"),
                     "section_key", "section_uid", "rule"))
    rules = top.unionByName(inner).select(
        "snapshot_id", "layer", "layer_uid", "key", F.lit(RULE).alias("node_type"),
        F.col("rule.uid").alias("uid"), F.col("rule.name").alias("name"),
        F.col("rule.rule-number").alias("rule_number"), "section_key", "section_uid",
        F.lit(None).cast("int").alias("section_size"), "rule")
    rule_type = rules.schema["rule"].dataType
    heads = sections(entries).select(
        "snapshot_id", "layer", F.col("first.layer_uid").alias("layer_uid"),
        F.array(F.col("first.offset"), F.col("first.pos").cast("bigint"),
                F.lit(-1).cast("bigint")).alias("key"),
        F.lit(SECTION).alias("node_type"), F.col("first.uid").alias("uid"),
        F.col("first.name").alias("name"), F.lit(None).cast("bigint").alias("rule_number"),
        "section_key", F.col("first.uid").alias("section_uid"),
        F.col("size").alias("section_size"), F.lit(None).cast(rule_type).alias("rule"))
    return heads.unionByName(rules)


def flatten_sections(nodes: DataFrame) -> DataFrame:
    """Headers and rules of each layer with ``ord``, their 1-based order in the layer."""
    ranked = document_rank(nodes, ["snapshot_id", "layer"], ["key"], "ord")
    return ranked.select("snapshot_id", "layer", "ord", "node_type", "uid", "name",
                         "section_uid", F.col("rule_number").cast("int").alias("rule_number"))


def section_sizes(entries: DataFrame) -> DataFrame:
    """One header per merged section with its number of direct rules.

    ``first_position`` is the header's 1-based index among the layer's merged
    top-level entries (top-level rules and merged sections).
    """
    secs = sections(entries).select(
        "snapshot_id", "layer", "section_key", F.col("first.name").alias("name"), "size",
        F.struct(F.col("first.offset").alias("offset"), F.col("first.pos").alias("pos")).alias("at"))
    tops = entries.filter(F.col("e.type") == RULE).select(
        "snapshot_id", "layer", F.lit(None).cast("string").alias("section_key"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("int").alias("size"),
        F.struct("offset", "pos").alias("at"))
    merged = document_rank(secs.unionByName(tops), ["snapshot_id", "layer"], ["at"],
                           "first_position")
    return merged.filter(F.col("section_key").isNotNull()).select(
        "snapshot_id", "layer", "section_key", "name", "size",
        F.col("first_position").cast("int").alias("first_position"))

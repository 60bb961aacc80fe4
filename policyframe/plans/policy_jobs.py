"""Policy reports: each job reads the stored tables under ``tables_dir``.

Every function takes ``(spark, tables_dir)`` and optional parameters with
defaults, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyframe.functions.columns import instant
from policyframe.operators import dictionary as dic
from policyframe.operators import graph, import_order, merging, report, resolve, sections, shadowing, tree
from policyframe.operators.ordering import document_rank
from policyframe.plans.inputs import Inputs
from policyframe.sinks.tables import report_dir, write_table
from policyframe.sources import packages as pk
from policyframe.sources import rulebase as rb
from policyframe.sources.responses import page_coverage

KEY = ["snapshot_id", "policy", "position"]


def policy_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every snapshot and policy, the ordered policy table with names for UIDs.

    Writes one table per snapshot and policy to ``policies``, in document order, and to
    ``missing_pages`` the layers whose stored pages don't cover them, inline ones included.
    """
    path = report_dir(spark, "policy_report", out_dir)
    inp = Inputs(spark, tables_dir)
    incomplete_layers(inp).write.mode("overwrite").parquet(f"{path}/missing_pages")
    return write_table(report.policy_report(inp.table_rows), f"{path}/policies", ["snapshot_id", "policy"], ["position"])


def incomplete_layers(inp: Inputs) -> DataFrame:
    """Layers of each policy, inline ones included, whose stored pages don't cover the whole layer."""
    coverage = page_coverage(inp.spark, inp.tables_dir, ("rulebase_responses",)).where(
        "command = 'show-access-rulebase' and status in ('failed', 'incomplete')")
    layers = inp.occurrences.select("snapshot_id", "policy", "layer").distinct()
    return layers.join(coverage.withColumnRenamed("req_name", "layer"), ["snapshot_id", "layer"]).select(
        "snapshot_id", "policy", "layer", "status", "n_items", "total")


def ingest_rulebase_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entries and dictionary items of every stored rulebase page, told apart by ``part``.

    Written as two tables, ``part=entry`` and ``part=dictionary``.
    """
    rows = rb.ingest_rulebase_pages(Inputs(spark, tables_dir).pages)
    return write_table(rows, report_dir(spark, "ingest_rulebase_pages", out_dir), ["part"],
                       ["snapshot_id", "layer", "offset", "pos"])


def flatten_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each layer's section headers and rules, merged across pages, in order."""
    return sections.flatten_sections(Inputs(spark, tables_dir, dictionaries=False).nodes)


def section_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One header per merged section of each layer, with its number of direct rules."""
    return sections.section_sizes(Inputs(spark, tables_dir, dictionaries=False).entries)


def expand_inline_layers(spark: SparkSession, tables_dir: str, max_depth: int = 1) -> DataFrame:
    """Node occurrences of each policy with inline layers expanded to ``max_depth``."""
    inp = Inputs(spark, tables_dir, max_depth=max_depth)
    ranked = tree.parent_positions(inp.tree)
    return ranked.select(
        *KEY, F.col("depth").cast("int").alias("depth"), "layer",
        F.col("uid").alias("node_uid"), "node_type", "parent_position")


def merge_dictionaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All dictionary items of each policy in merge order, repeats kept."""
    return Inputs(spark, tables_dir).merged.select(
        "snapshot_id", "policy", "seq", "uid", "name", "type", "layer")


def dedup_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dictionary item per uid per policy: the first seen."""
    return dic.dedup_dictionary(Inputs(spark, tables_dir).merged)


def dictionary_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uids sent under more than one name in a policy's dictionary pages."""
    return dic.name_conflicts(Inputs(spark, tables_dir).merged)


def resolve_rule_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rule row's eight reference lists as names from the policy's dictionary."""
    return Inputs(spark, tables_dir).resolved.select(*KEY, *resolve.LIST_FIELDS)


def resolve_action_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rule row's action and track type named from the policy's dictionary."""
    return Inputs(spark, tables_dir).resolved.select(*KEY, "action", "track")


def number_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The displayed number of each policy row."""
    return Inputs(spark, tables_dir).table_rows.select(*KEY, "nr")


def order_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document order of every policy: position, number and uid of each row."""
    return Inputs(spark, tables_dir).table_rows.select(*KEY, "nr", "rule_uid")


def classify_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each policy row tagged section, disabled, inline_parent or rule."""
    return Inputs(spark, tables_dir).table_rows.select(*KEY, "row_class")


def mark_negation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source, destination, service and content as text, ``NOT! - `` when negated."""
    rows = Inputs(spark, tables_dir).table_rows.filter(F.col("node_type") == sections.RULE)
    return rows.select(*KEY, *[F.col(f"{f}_text").alias(f) for f in report.NEGATABLE])


def rule_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The policy table's 22 report columns plus section size."""
    return report.rule_rows(Inputs(spark, tables_dir).table_rows)


def search_rules(spark: SparkSession, tables_dir: str, text: str = "audit") -> DataFrame:
    """Policy rows whose root rules match ``text``, with their headers and inline layers."""
    kept = report.search_rules(Inputs(spark, tables_dir).table_rows, text)
    return kept.select(*KEY, "nr", "rule_name", "section_size")


def permissive_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enabled Accept rules whose source, destination and service are all just Any."""
    t = Inputs(spark, tables_dir).table_rows
    any_only = F.array(F.lit("Any"))

    def plain_any(field: str):
        flag = F.coalesce(F.col(f"rule.`{field}-negate`"), F.lit(False))
        return (F.col(field) == any_only) & ~flag

    keep = (F.col("node_type") == sections.RULE) & F.col("enabled") & (F.col("action") == "Accept")
    keep = keep & plain_any("source") & plain_any("destination") & plain_any("service")
    return t.filter(keep).select(*KEY, "nr", "rule_uid", "rule_name")


def policy_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and policy: sections, rules, disabled rules, inline parents,
    unresolved references and expansion depth."""
    return Inputs(spark, tables_dir).table_rows.groupBy("snapshot_id", "policy").agg(
        F.count_if(F.col("node_type") == sections.SECTION).alias("n_sections"),
        F.count_if(F.col("node_type") == sections.RULE).alias("n_rules"),
        F.count_if(F.col("row_class") == "disabled").alias("n_disabled"),
        F.count_if(F.col("row_class") == "inline_parent").alias("n_inline_parents"),
        F.coalesce(F.sum("n_unresolved"), F.lit(0)).alias("n_unresolved"),
        F.max(F.when(F.col("depth") > 0, 1).otherwise(0)).cast("int").alias("max_depth"))


# Reference fields as the rule's JSON keys, for reports of unresolved UIDs.
_FIELD_NAMES = {**resolve.LIST_FIELDS, "action": "action", "track": "track"}


def unresolved_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References of rules (eight lists, action, track, inline layer) that nothing in
    the policy's dictionary names; an inline layer also resolves to a stored layer."""
    inp = Inputs(spark, tables_dir)
    refs = resolve.unresolved(inp.rule_rows, inp.names)
    field = F.col("field")
    for short, json_name in _FIELD_NAMES.items():
        field = F.when(F.col("field") == short, F.lit(json_name)).otherwise(field)
    refs = refs.select(*KEY, field.alias("field"),
                       F.col("list_pos").cast("int").alias("list_pos"), "uid")
    inline = inp.rule_rows.filter(F.col("rule.inline-layer").isNotNull()).select(
        *KEY, F.lit("inline-layer").alias("field"), F.lit(0).alias("list_pos"),
        F.col("rule.inline-layer").alias("uid"))
    inline = inline.join(inp.names.select("snapshot_id", "policy", "uid"),
                         ["snapshot_id", "policy", "uid"], "left_anti")
    stored = inp.layers.select("snapshot_id", F.col("layer_uid").alias("uid"))
    inline = inline.join(stored, ["snapshot_id", "uid"], "left_anti")
    return refs.unionByName(inline.select(*refs.columns))


def stale_rules(spark: SparkSession, tables_dir: str,
                cutoff: str = "2023-01-01 00:00:00") -> DataFrame:
    """Rule rows last modified before ``cutoff`` (a UTC instant)."""
    t = Inputs(spark, tables_dir).table_rows.filter(F.col("node_type") == sections.RULE)
    return (t.withColumn("last_modified_at", instant(F.col("last_modified")))
            .filter(F.col("last_modified_at") < F.to_timestamp(F.lit(f"{cutoff} UTC")))
            .select(*KEY, "rule_uid", F.col("last_modified_at").alias("last_modified"),
                    "last_modifier"))


def inline_layer_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which layers each layer calls as an inline layer, and how often."""
    inp = Inputs(spark, tables_dir, dictionaries=False)
    return _inline_edges(inp)


def _inline_edges(inp: Inputs) -> DataFrame:
    rules = inp.nodes.filter(
        (F.col("node_type") == sections.RULE) & F.col("rule.inline-layer").isNotNull())
    edges = rules.groupBy("snapshot_id", "layer",
                          F.col("rule.inline-layer").alias("child_uid")).agg(
        F.count(F.lit(1)).alias("n_rules"),
        F.count_if(~F.coalesce(F.col("rule.enabled"), F.lit(False))).alias("n_disabled"))
    names = inp.layers.select("snapshot_id", F.col("layer_uid").alias("child_uid"),
                              F.col("layer").alias("child_layer"))
    return edges.join(names, ["snapshot_id", "child_uid"], "left").select(
        "snapshot_id", "layer", "child_uid", "child_layer", "n_rules", "n_disabled")


def inline_layer_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layers that reach themselves through inline-layer links, with the shortest cycle."""
    inp = Inputs(spark, tables_dir, dictionaries=False)
    edges = (_inline_edges(inp).filter(F.col("child_layer").isNotNull())
             .select("snapshot_id", F.col("layer").alias("src"),
                     F.col("child_layer").alias("dst")))
    paths = graph.shortest_paths(edges, ["snapshot_id"])
    return (paths.filter(F.col("start") == F.col("node"))
            .select("snapshot_id", F.col("start").alias("layer"),
                    F.col("depth").cast("int").alias("cycle_length")))


def rule_count_quantiles(spark: SparkSession, tables_dir: str,
                         quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of the number of rules per stored layer across the fleet."""
    inp = Inputs(spark, tables_dir, dictionaries=False)
    sizes = inp.nodes.groupBy("snapshot_id", "layer").agg(
        F.count_if(F.col("node_type") == sections.RULE).alias("n"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = sizes.agg(F.percentile_approx("n", qs, 10000).alias("v"),
                    F.count(F.lit(1)).alias("n_layers"))
    return agg.select(F.posexplode("v").alias("i", "value"), "n_layers").select(
        F.element_at(qs, F.col("i") + 1).alias("q"), F.col("value").cast("bigint"),
        F.col("n_layers").cast("bigint"))


def package_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per package: rules and sections of its access layers after inline expansion."""
    inp = Inputs(spark, tables_dir)
    pkgs = pk.with_fields(inp.packages).select(
        "snapshot_id", F.col("uid").alias("package_uid"), F.col("name").alias("package_name"),
        F.col("p.access-layers").alias("al"))
    layers = pkgs.select("snapshot_id", "package_uid", "package_name",
                         F.explode_outer("al").alias("l"))
    per_policy = inp.table_rows.groupBy("snapshot_id", "policy").agg(
        F.count_if(F.col("node_type") == sections.RULE).alias("r"),
        F.count_if(F.col("node_type") == sections.SECTION).alias("s"))
    stored = inp.policies.select("snapshot_id", F.col("layer_uid").alias("l_uid"), "policy")
    j = (layers.withColumn("l_uid", F.col("l.uid"))
         .join(stored, ["snapshot_id", "l_uid"], "left")
         .join(per_policy, ["snapshot_id", "policy"], "left"))
    return j.groupBy("snapshot_id", "package_uid", "package_name").agg(
        F.count("l").cast("int").alias("n_layers"),
        F.count_if(F.col("l").isNotNull() & F.col("policy").isNull()).cast("int")
        .alias("n_missing_layers"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("n_rules"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("n_sections"))



def zero_hit_rules(spark: SparkSession, tables_dir: str, layer: str | None = None) -> DataFrame:
    """Rules that no gateway has ever matched, of one layer or of all.

    A rule is left out if nothing counted it, or if one of its counts is unknown.
    """
    inp = Inputs(spark, tables_dir)
    stored = inp.table("rulebase_responses")
    if layer is not None:
        stored = stored.where(F.col("req_name") == layer)
    nodes = sections.layer_nodes(rb.entries(inp.keep(rb.rulebase_pages(stored, dictionaries=False))))
    rules = document_rank(
        nodes.select("snapshot_id", "layer", "key", "node_type", F.col("uid").alias("rule_uid"),
                     F.col("name").alias("rule_name"), F.coalesce("rule.enabled", F.lit(False)).alias("enabled")),
        ["snapshot_id", "layer"], ["key"], "ord").where(F.col("node_type") == sections.RULE)
    unused = (inp.table("rule_hits").groupBy("snapshot_id", "rule_uid")
              .agg(F.every(F.coalesce(F.col("hits") == 0, F.lit(False))).alias("never"),
                   F.count_distinct("target_uid").alias("n_targets")).where("never"))
    return rules.join(unused, ["snapshot_id", "rule_uid"]).select(
        "snapshot_id", "layer", "ord", "rule_uid", "rule_name", "enabled", "n_targets")


def rule_shadowing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules that can never match, as an earlier enabled rule of their layer is at least as wide."""
    inp = Inputs(spark, tables_dir, dictionaries=(shadowing.ANY, shadowing.ALL_TARGETS))
    return shadowing.shadowed_rules(sections.layer_nodes(inp.entries), rb.dictionary(inp.pages))


def rule_merge_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules that could be one rule, as they differ only in source, destination or service."""
    return merging.merge_candidates(sections.layer_nodes(Inputs(spark, tables_dir, dictionaries=False).entries))


def policy_import_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All objects a policy needs on another server, each in a stage after those it refers to."""
    inp = Inputs(spark, tables_dir)
    return import_order.import_order(inp.catalog_items, inp.objects)

"""The policy table: numbered, classified rows with names in place of UIDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.functions.columns import folded
from policyframe.operators.resolve import LIST_FIELDS, ROW_KEY, named_columns
from policyframe.operators.sections import SECTION

NOT_PREFIX = "NOT! - "
INNER_LAYER = "Inner Layer"
NEGATABLE = ("source", "destination", "service", "content")

# Report headers of the policy table, in order, with the column each shows.
POLICY_HEADERS = [
    ("nr.", "nr"), ("enabled", "enabled"), ("rule name", "rule_name"), ("source", "source"),
    ("destination", "destination"), ("service", "service"), ("content", "content"),
    ("time", "time"), ("vpn", "vpn"), ("action", "action"), ("track/logging", "track"),
    ("policy target", "install_on"), ("comments", "comments"), ("custom-1", "custom_1"),
    ("custom-2", "custom_2"), ("custom-3", "custom_3"), ("tags", "tags"),
    ("creator", "creator"), ("creation-time", "creation_time"),
    ("lastmodifier", "last_modifier"), ("lastmodified", "last_modified"),
    ("ruleid", "rule_uid"),
]


def is_header() -> Column:
    return F.col("node_type") == SECTION


def negated_text(field: str) -> Column:
    """The names joined by newline, prefixed once with ``NOT! - `` when negated."""
    flag = F.coalesce(F.col(f"rule.`{field}-negate`"), F.lit(False))
    joined = F.array_join(F.col(field), "\n")
    return F.when(flag, F.concat(F.lit(NOT_PREFIX), joined)).otherwise(joined)


def policy_table(tree: DataFrame, gathered: DataFrame) -> DataFrame:
    """Every row of every policy with all report fields.

    ``tree`` is the ranked node tree (with ``position``), ``gathered`` the
    per-rule references with their names (``resolve.gather``), joined once.
    Headers have no reference lists. Lists stay arrays here; sinks render
    them as text.
    """
    header = is_header()
    named = [F.when(~header, c).alias(n) for n, c in named_columns(gathered).items()]
    t = tree.join(gathered, ROW_KEY, "left").select(*tree.columns, *named, "n_unresolved")
    enabled = F.when(header, F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("rule.enabled"), F.lit(False)))
    nr = F.when(header, F.lit("section")).otherwise(
        F.array_join(F.transform("numbers", lambda n: n.cast("string")), "."))
    row_class = (F.when(header, "section")
                 .when(~enabled, "disabled")
                 .when(F.col("action") == INNER_LAYER, "inline_parent")
                 .otherwise("rule"))
    meta = F.col("rule.meta-info")
    return t.select(
        *ROW_KEY, "path", "depth", "layer", "node_type", "parent_path", "section_key",
        nr.alias("nr"), row_class.alias("row_class"), F.col("uid").alias("rule_uid"),
        F.coalesce(F.col("name"), F.lit("")).alias("rule_name"), enabled.alias("enabled"),
        *[F.col(f) for f in LIST_FIELDS],
        *[F.when(header, F.lit(None)).otherwise(negated_text(f)).alias(f"{f}_text")
          for f in NEGATABLE],
        "action", "track",
        F.when(header, F.lit(None)).otherwise(F.coalesce(F.col("rule.comments"), F.lit("")))
        .alias("comments"),
        F.col("rule.custom-fields.field-1").alias("custom_1"),
        F.col("rule.custom-fields.field-2").alias("custom_2"),
        F.col("rule.custom-fields.field-3").alias("custom_3"),
        meta["creator"].alias("creator"),
        meta["creation-time"]["iso-8601"].alias("creation_time"),
        meta["last-modifier"].alias("last_modifier"),
        meta["last-modify-time"]["iso-8601"].alias("last_modified"),
        F.col("rule.inline-layer").alias("inline_layer"),
        "section_size", "n_unresolved", "rule")


def policy_report(table: DataFrame) -> DataFrame:
    """The policy report's columns: position, number, class, rule, cells, action, size."""
    return table.select(
        *ROW_KEY, "nr", "row_class", "rule_uid", "rule_name", "enabled",
        F.col("source_text").alias("source"), F.col("destination_text").alias("destination"),
        F.col("service_text").alias("service"), "action", "section_size")


def rule_rows(table: DataFrame) -> DataFrame:
    """The 22 report columns of the policy table plus ``section_size``, in report order."""
    cols = []
    for _, name in POLICY_HEADERS:
        if name in NEGATABLE:
            cols.append(F.col(f"{name}_text").alias(name))
        else:
            cols.append(F.col(name))
    return table.select(*ROW_KEY, *cols, "section_size")


def search_rules(table: DataFrame, text: str | None) -> DataFrame:
    """Rows whose root-layer rules match ``text`` in name, comments or tag names.

    Kept: matching root rules, every row of the inline layers under them, and
    the root section headers holding a kept rule, their size recounted. Inline
    rules are not tested. Empty text keeps every row.
    """
    if not text:
        return table
    needle = folded(F.lit(text))

    def has(c: Column) -> Column:
        return F.coalesce(F.contains(folded(c), needle), F.lit(False))

    root_rule = (F.col("depth") == 0) & ~is_header()
    hit = root_rule & (has(F.col("rule_name")) | has(F.col("rule.comments"))
                       | F.exists(F.coalesce("tags", F.array().cast("array<string>")),
                                  lambda t: has(t)))
    marked = table.withColumn("_hit", hit)
    key = ["snapshot_id", "policy"]
    rules = marked.filter("_hit")
    # An inline row is kept when its root ancestor (the first three path
    # elements: the root rule's order key) is a kept rule.
    roots = rules.select(*key, F.col("path").alias("_root"))
    inline_kept = (marked.filter(F.col("depth") > 0)
                   .withColumn("_root", F.slice("path", 1, 3))
                   .join(roots, [*key, "_root"], "left_semi"))
    counts = (rules.filter(F.col("section_key").isNotNull())
              .groupBy(*key, "section_key").agg(F.count(F.lit(1)).cast("int").alias("_kept")))
    headers = (marked.filter((F.col("depth") == 0) & is_header())
               .join(counts, [*key, "section_key"])
               .withColumn("section_size", F.col("_kept")))
    cols = [c for c in table.columns]
    return (rules.select(*cols).unionByName(inline_kept.select(*cols))
            .unionByName(headers.select(*cols)))

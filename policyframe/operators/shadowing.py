"""Rules that can never match, as an earlier rule of their layer is at least as wide.

Comparing every pair of rules would cost the square of a layer's length. Two steps
avoid it. Rules that match the same traffic share one pattern, and only the first
enabled rule of a pattern can be the first to shadow anything. A pattern is then filed
under the uids of its most selective list, and looked up by the rarest uid of each list
of the other patterns: a list can only hold all uids of another if it holds that one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.operators.ordering import document_rank
from policyframe.operators.sections import RULE
from policyframe.session import checkpoint_dir

LAYER = ["snapshot_id", "layer"]

# The lists that decide what a rule matches, and those of them that can be negated.
MATCH_LISTS = ("source", "destination", "service", "content", "vpn", "time", "install-on")
NEGATABLE = ("source", "destination", "service", "content")

# Names of the objects that stand for everything, in install-on and in the other lists.
ANY, ALL_TARGETS = "Any", "Policy Targets"


def _patterns(nodes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rules with ``ord`` and ``pattern``: per list the sorted uids, or none if only the
    widest object covers it. ``can_shadow`` is false for disabled rules and negated lists."""
    rule = F.struct("rule.enabled", *[F.col(f"rule.`{f}`") for f in MATCH_LISTS],
                    *[F.col(f"rule.`{f}-negate`") for f in NEGATABLE])
    rules = document_rank(nodes.select(*LAYER, "key", "node_type", "uid", "name", rule.alias("rule")),
                          LAYER, ["key"], "ord").where(F.col("node_type") == RULE)
    widest = dictionary.groupBy("snapshot_id").agg(
        F.collect_set(F.when(F.col("name") == ANY, F.col("uid"))).alias("any"),
        F.collect_set(F.when(F.col("name") == ALL_TARGETS, F.col("uid"))).alias("all_targets"))
    rules = rules.join(widest, "snapshot_id", "left")

    def uids(field: str) -> Column:
        return F.array_compact(F.col(f"rule.`{field}`"))

    def negated(field: str) -> Column:
        return F.coalesce(F.col(f"rule.`{field}-negate`"), F.lit(False)) if field in NEGATABLE else F.lit(False)

    def wanted(field: str) -> Column:
        wide = F.arrays_overlap(uids(field), "all_targets" if field == "install-on" else "any")
        return F.when(negated(field) | F.coalesce(wide, F.lit(False)), F.array().cast("array<string>")).otherwise(
            F.array_sort(F.array_distinct(uids(field))))

    enabled = F.coalesce("rule.enabled", F.lit(False))
    filled = reduce(Column.__and__, [F.coalesce(F.size(uids(f)) > 0, F.lit(False)) for f in MATCH_LISTS])
    any_negated = reduce(Column.__or__, [negated(f) for f in NEGATABLE])
    return rules.where(filled).select(
        *LAYER, "ord", F.col("uid").alias("rule_uid"), F.col("name").alias("rule_name"), enabled.alias("enabled"),
        (enabled & ~any_negated).alias("can_shadow"), F.array(*[wanted(f) for f in MATCH_LISTS]).alias("pattern"))


def _covers(wide: Column, narrow: Column) -> Column:
    """Whether each list of one pattern covers the same list of the other."""
    lists = [(wide[i], narrow[i]) for i in range(len(MATCH_LISTS))]
    return reduce(Column.__and__, [(F.size(w) == 0) | ((F.size(n) > 0) & (F.size(F.array_except(n, w)) == 0))
                                   for w, n in lists])


def shadowed_rules(nodes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per rule, enabled or not, that an earlier enabled rule of its layer covers,
    with the first such rule.

    ``nodes`` are the layers' headers and rules, ``dictionary`` at least the items named
    ``Any`` and ``Policy Targets``. Groups aren't opened; rules with an absent or empty
    list take no part.
    """
    checkpoint_dir(nodes.sparkSession)
    rules = _patterns(nodes, dictionary).checkpoint()
    # The smallest ord of a pattern identifies it within its layer.
    patterns = rules.groupBy(*LAYER, "pattern").agg(
        F.min("ord").alias("id"),
        F.min(F.when(F.col("can_shadow"), F.struct("ord", "rule_uid"))).alias("first")).checkpoint()

    uids = (patterns.select(*LAYER, "id", F.posexplode("pattern").alias("list", "uids"))
            .select(*LAYER, "id", "list", F.explode("uids").alias("uid")))
    counts = uids.groupBy(*LAYER, "list", "uid").agg(F.count(F.lit(1)).alias("n"))
    lists = uids.join(counts, [*LAYER, "list", "uid"]).groupBy(*LAYER, "id", "list").agg(
        F.min(F.struct("n", "uid"))["uid"].alias("uid"), F.sum("n").alias("cost"))
    lookups = lists.join(patterns.select(*LAYER, "id", "pattern"), [*LAYER, "id"]).drop("cost")

    shadowing = patterns.where("first is not null").select(*LAYER, "id", "first", F.col("pattern").alias("wide"))
    selective = lists.groupBy(*LAYER, "id").agg(F.min(F.struct("cost", "list"))["list"].alias("list"))
    filed = shadowing.join(selective, [*LAYER, "id"]).drop("id").withColumn(
        "uid", F.explode(F.get("wide", F.col("list"))))
    narrow = (lookups.join(filed, [*LAYER, "list", "uid"])
              .where(_covers(F.col("wide"), F.col("pattern"))).select(*LAYER, "id", "first"))
    # A rule that matches everything has no uid to be filed under; a layer has one such pattern.
    everything = shadowing.where(F.forall("wide", lambda uids: F.size(uids) == 0)).select(*LAYER, "first")
    found = narrow.unionByName(patterns.select(*LAYER, "id").join(everything, LAYER))
    first = found.groupBy(*LAYER, "id").agg(F.min("first").alias("by"))

    by_pattern = patterns.select(*LAYER, "id", "pattern").join(first, [*LAYER, "id"])
    return (rules.join(by_pattern, [*LAYER, "pattern"]).where("by.ord < ord")
            .select(*LAYER, "ord", "rule_uid", "rule_name", "enabled", F.col("by.rule_uid").alias("shadowed_by"),
                    F.col("by.ord").alias("shadowed_by_ord")))

"""Rules that could be one rule, and what to edit so that hosts with one address become one host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.functions.columns import union_uids
from policyframe.operators.membership import member_elements, rule_references
from policyframe.operators.ordering import document_rank
from policyframe.operators.sections import RULE
from policyframe.operators.shadowing import LAYER, MATCH_LISTS, NEGATABLE

# Lists whose values can be put together in one rule.
MERGEABLE = ("source", "destination", "service")


def _uids(field: str) -> Column:
    """A rule's list as a set: sorted, without repeats, and empty if absent."""
    return F.coalesce(F.array_sort(F.array_distinct(F.array_compact(F.col(f"rule.`{field}`")))),
                      F.array().cast("array<string>"))


def _runs(nodes: DataFrame) -> DataFrame:
    """Enabled rules that call no inline layer, with the ``run`` of equal actions they stand in.

    A rule's place among all enabled rules of its layer, less its place among those with its
    action, only changes where another action comes between. So two ranks find the runs, and
    no task has to read a whole layer.
    """
    ranked = document_rank(nodes.select(*LAYER, "key", "node_type", "uid", "rule"), LAYER, ["key"], "ord")
    rules = ranked.where((F.col("node_type") == RULE) & F.col("rule.enabled")).select(
        *LAYER, "ord", F.col("uid").alias("rule_uid"), F.col("rule.inline-layer").isNotNull().alias("calls"),
        F.coalesce("rule.action", F.lit("")).alias("action"), F.array(*map(_uids, MATCH_LISTS)).alias("lists"),
        F.array(*[F.coalesce(F.col(f"rule.`{f}-negate`"), F.lit(False)) for f in NEGATABLE]).alias("negated"),
        F.col("rule.track.type").alias("track"))
    placed = document_rank(rules, LAYER, ["ord"], "place")
    placed = document_rank(placed, [*LAYER, "calls", "action"], ["ord"], "place_in_action")
    return placed.where("not calls").withColumn("run", F.expr("place - place_in_action"))


def merge_candidates(nodes: DataFrame) -> DataFrame:
    """One row per set of rules of a run that agree in all but ``field``, with the ``merged`` list.

    ``nodes`` are the layers' headers and rules. Lists are compared as sets. Rules that hold the
    same list in ``field`` too are repeats, not candidates, unless another rule joins them.
    """
    options = F.array(*[F.struct(
        F.lit(field).alias("field"), F.get("lists", F.lit(MATCH_LISTS.index(field))).alias("uids"),
        F.get("negated", F.lit(NEGATABLE.index(field))).alias("is_negated"),
        F.array(*[F.array().cast("array<string>") if other == field else F.get("lists", F.lit(i))
                  for i, other in enumerate(MATCH_LISTS)]).alias("rest")) for field in MERGEABLE])
    rows = _runs(nodes).withColumn("option", F.explode(options)).where("not option.is_negated").select(
        *LAYER, "action", "run", "ord", "rule_uid", "negated", "track", "option.field", "option.uids", "option.rest")
    sets = rows.groupBy(*LAYER, "field", "action", "run", "negated", "track", "rest").agg(
        F.min("ord").cast("bigint").alias("first_ord"), F.min("uids").alias("least"), F.max("uids").alias("most"),
        F.array_sort(F.collect_list(F.struct("ord", "rule_uid"))).alias("rules"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("uids")))).alias("merged"))
    return sets.where("least != most").select(
        *LAYER, "field", "first_ord", F.col("rules.rule_uid").alias("rule_uids"), "merged")


def _holding(objects: DataFrame, nodes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each ``uid`` in a list that can hold hosts: of rules, groups, and dictionary items."""
    in_rules = nodes.where(F.col("node_type") == RULE).select(
        *LAYER, F.col("uid").alias("holder_uid"),
        F.explode(F.create_map(*[c for f in ("source", "destination") for c in (F.lit(f), F.col(f"rule.{f}"))]))
        .alias("field", "uids"))
    item = F.try_parse_json("doc")
    in_items = dictionary.withColumn("item", item).select(
        "snapshot_id", F.lit("").alias("layer"), F.col("uid").alias("holder_uid"),
        F.explode(F.create_map(*[c for f in ("include", "except", "networks")
                                 for c in (F.lit(f), union_uids(F.col("item"), f"$.{f}"))])).alias("field", "uids"))
    members = member_elements(objects).select(
        "snapshot_id", F.lit("").alias("layer"), F.col("group_uid").alias("holder_uid"),
        F.lit("members").alias("field"), F.col("member_uid").alias("uid"))
    return in_rules.union(in_items).withColumn("uid", F.explode("uids")).drop("uids").union(members)


def host_merge(objects: DataFrame, nodes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per list to edit so that of the hosts with one IPv4 address only one is left.

    The host that most rules name is kept (ties: the least uid). ``objects`` are the listed
    hosts and groups. ``has_kept`` tells where the other host only has to be removed.
    """
    key = ["snapshot_id", "uid"]
    address = ["snapshot_id", "ipv4_address"]
    hosts = objects.where("kind = 'host'").select(
        *key, F.get_json_object("doc", "$.ipv4-address").alias("ipv4_address")).where("ipv4_address is not null")
    shared = hosts.groupBy(*address).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    hosts = hosts.join(shared, address)
    named = rule_references(nodes).withColumnRenamed("ref", "uid").join(hosts, key, "left_semi").distinct()
    counted = hosts.join(named.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rules")), key, "left")
    kept = counted.groupBy(*address).agg(
        F.min(F.struct(-F.coalesce("n_rules", F.lit(0)), "uid"))["uid"].alias("kept_uid"))
    merged = hosts.join(kept, address)

    place = [*LAYER, "holder_uid", "field"]
    found = _holding(objects, nodes, dictionary).join(merged, key).select(
        *place, "uid", "kept_uid", "ipv4_address").distinct()
    has = found.where("uid = kept_uid").select(*place, "kept_uid", F.lit(True).alias("has_kept"))
    return found.where("uid != kept_uid").join(has, [*place, "kept_uid"], "left").select(
        "snapshot_id", F.col("uid").alias("replaced_uid"), "layer", "holder_uid", "field", "kept_uid", "ipv4_address",
        F.coalesce("has_kept", F.lit(False)).alias("has_kept"))

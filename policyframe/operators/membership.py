"""Group membership, references between objects, and unused objects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.functions.columns import (element_names, element_uid, folded, is_bare_uid,
                                           union_uids)
from policyframe.operators import graph
from policyframe.operators.objects import listed
from policyframe.operators.resolve import LIST_FIELDS
from policyframe.operators.sections import RULE
from policyframe.session import checkpoint_dir
from policyframe.sources.objects import with_fields

def _empty():
    return F.array().cast("array<string>")


def member_elements(objects: DataFrame) -> DataFrame:
    """One row per member element of each group: list position, uid and embedded name."""
    groups = with_fields(objects.filter(F.col("kind") == "group"))
    return (groups.select("snapshot_id", F.col("uid").alias("group_uid"),
                          F.col("name").alias("group_name"),
                          F.posexplode("o.members").alias("idx", "elem"))
            .select("snapshot_id", "group_uid", "group_name", "idx",
                    element_uid(F.col("elem")).alias("member_uid"),
                    is_bare_uid(F.col("elem")).alias("bare"),
                    F.get_json_object("elem", "$.name").alias("embedded_name")))


def resolve_members(objects: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Each listed group's direct members as names in stored order.

    Embedded members give their own name; a bare uid is named from ``known``
    (by default all of the snapshot's objects) and dropped when unknown
    (counted in ``n_dangling``). One name per element: the object table has
    one row per uid.
    """
    groups = listed(objects).filter(F.col("kind") == "group")
    elems = member_elements(groups)
    known = (objects if known is None else known).select("snapshot_id", F.col("uid").alias("member_uid"),
                           F.col("name").alias("known_name"))
    j = elems.join(known, ["snapshot_id", "member_uid"], "left")
    name = F.when(F.col("bare"), F.col("known_name")).otherwise(F.col("embedded_name"))
    agg = (j.withColumn("m", name)
           .groupBy("snapshot_id", "group_uid")
           .agg(F.array_sort(F.collect_list(F.when(F.col("m").isNotNull(),
                                                   F.struct("idx", "m")))).alias("ms"),
                F.count_if(F.col("bare") & F.col("known_name").isNull()).alias("n_dangling"),
                F.count(F.lit(1)).alias("n_elements")))
    out = groups.select("snapshot_id", F.col("uid").alias("group_uid"), "name").join(
        agg, ["snapshot_id", "group_uid"], "left")
    return out.select(
        "snapshot_id", F.col("group_uid").alias("uid"), "name",
        F.coalesce(F.transform("ms", lambda x: x["m"]), _empty()).alias("members"),
        F.coalesce("n_dangling", F.lit(0)).cast("int").alias("n_dangling"),
        F.coalesce("n_elements", F.lit(0)).cast("int").alias("n_elements"))


def empty_groups(objects: DataFrame) -> DataFrame:
    """Listed groups with no resolvable member, and why."""
    r = resolve_members(objects).filter(F.size("members") == 0)
    reason = F.when(F.col("n_elements") == 0, "no members").when(
        F.col("n_dangling") == F.col("n_elements"), "dangling only")
    return (r.select("snapshot_id", "uid", "name", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def group_membership(objects: DataFrame) -> DataFrame:
    """For every object, the groups that hold it directly.

    A stored ``groups`` list is used as is; otherwise the list is derived from
    the snapshot's groups' members, one entry per group, sorted by name then uid.
    """
    o = with_fields(objects)
    edges = (member_elements(objects)
             .select("snapshot_id", F.col("member_uid").alias("uid"), "group_uid", "group_name")
             .filter(F.col("uid").isNotNull()).distinct())
    derived = edges.groupBy("snapshot_id", "uid").agg(
        F.array_sort(F.collect_list(F.struct("group_name", "group_uid"))).alias("gs"))
    j = o.select("snapshot_id", "uid", F.col("o.groups").alias("stored")).join(
        derived, ["snapshot_id", "uid"], "left")
    stored = F.col("stored").isNotNull()
    return j.select(
        "snapshot_id", "uid",
        F.when(stored, element_names(F.col("stored")))
        .otherwise(F.coalesce(F.transform("gs", lambda g: g["group_name"]), _empty()))
        .alias("groups"),
        (~stored).alias("derived"))


def transitive_group_members(objects: DataFrame) -> DataFrame:
    """Every uid reachable from a listed group through nested membership, with the
    fewest edges; the group itself is left out even on a cycle."""
    edges = (member_elements(listed(objects).filter(F.col("kind") == "group"))
             .select("snapshot_id", F.col("group_uid").alias("src"),
                     F.col("member_uid").alias("dst")))
    paths = graph.shortest_paths(edges, ["snapshot_id"])
    return (paths.filter(F.col("start") != F.col("node"))
            .select("snapshot_id", F.col("start").alias("group_uid"),
                    F.col("node").alias("member_uid"), F.col("depth").cast("int").alias("depth")))


def rule_references(nodes: DataFrame) -> DataFrame:
    """(snapshot, layer, rule uid, referenced uid) for the eight lists of every stored rule."""
    rules = nodes.filter(F.col("node_type") == RULE)
    lists = F.array(*[F.col(f"rule.`{src}`") for src in LIST_FIELDS.values()])
    return (rules.select("snapshot_id", "layer", F.col("uid").alias("rule_uid"),
                         F.explode(F.flatten(F.filter(lists, lambda a: a.isNotNull())))
                         .alias("ref"))
            .filter(F.col("ref").isNotNull()))


def dictionary_references(dictionary: DataFrame) -> DataFrame:
    """UIDs named by dictionary items: exclusion groups' include and except, access
    roles' networks, users, machines and remote-access clients, group members.

    ``holder`` is the group's own uid for members, else null."""
    v = F.try_parse_json("doc")
    paths = ["$.include", "$.except", "$.networks", "$.users", "$.machines",
             "$.remote-access-client", "$.members"]
    uids = F.flatten(F.array(*[union_uids(F.col("_v"), p) for p in paths]))
    return (dictionary.filter(F.col("type").isin("group-with-exclusion", "access-role", "group"))
            .withColumn("_v", v)
            .select("snapshot_id", F.when(F.col("type") == "group", F.col("uid")).alias("holder"),
                    F.explode(uids).alias("ref"))
            .filter(F.col("ref").isNotNull()))


def package_references(packages: DataFrame) -> DataFrame:
    return (packages.select("snapshot_id",
                            F.explode(union_uids(F.try_parse_json("doc"), "$.installation-targets"))
                            .alias("ref"))
            .filter(F.col("ref").isNotNull()))


def uses(objects: DataFrame, nodes: DataFrame, dictionary: DataFrame, packages: DataFrame) -> DataFrame:
    """Each direct use of an object (``snapshot_id``, ``uid``), with the group that holds it as ``holder``.

    Uses without a holder are those by the eight lists of every stored rule (disabled and
    inline included), exclusion groups, access roles and package targets.
    """
    nobody = F.lit(None).cast("string").alias("holder")
    return (rule_references(nodes).select("snapshot_id", nobody, "ref")
            .union(member_elements(objects).select("snapshot_id", "group_uid", "member_uid"))
            .union(dictionary_references(dictionary))
            .union(package_references(packages).select("snapshot_id", nobody, "ref"))
            .withColumnRenamed("ref", "uid"))


def _removable(objects: DataFrame) -> DataFrame:
    """Listed hosts, networks, groups and services."""
    return listed(objects).filter(F.col("kind").isin("host", "network", "group", "service")).select(
        "snapshot_id", "uid", "name", "kind")


def unused_objects(objects: DataFrame, nodes: DataFrame, dictionary: DataFrame,
                   packages: DataFrame) -> DataFrame:
    """Listed hosts, networks, groups and services that nothing in their snapshot names.

    Only the direct references of :func:`uses` count; a ``groups`` back-pointer is not a use.
    """
    return _removable(objects).join(uses(objects, nodes, dictionary, packages), ["snapshot_id", "uid"], "left_anti")


def cleanup_plan(objects: DataFrame, nodes: DataFrame, dictionary: DataFrame, packages: DataFrame) -> DataFrame:
    """Objects that can be deleted, in stages: the unused ones, then what only deleted groups held.

    An object follows its last holder by one stage, so each round only looks at what the
    groups deleted in the round before held. Groups in a circle hold each other for good.
    """
    checkpoint_dir(objects.sparkSession)
    key = ["snapshot_id", "uid"]
    used = uses(objects, nodes, dictionary, packages).where("uid is not null").distinct().checkpoint()
    held = used.groupBy(*key).agg(F.count("holder").alias("n_holders"),
                                  F.count_if(F.col("holder").isNull()).alias("n_fixed"))
    candidates = _removable(objects).join(held, key, "left").where("coalesce(n_fixed, 0) = 0").select(
        *key, "name", "kind", F.coalesce("n_holders", F.lit(0)).alias("n_holders")).checkpoint()
    stages = [candidates.where("n_holders = 0").withColumn("stage", F.lit(0))]
    released = []
    while not stages[-1].isEmpty():
        deleted = stages[-1].where("kind = 'group'").select("snapshot_id", F.col("uid").alias("holder"))
        released.append(used.join(deleted, ["snapshot_id", "holder"]).groupBy(*key).agg(
            F.count(F.lit(1)).alias("n")).checkpoint())
        so_far = reduce(DataFrame.union, released).join(released[-1].select(*key), key, "left_semi")
        stages.append(candidates.join(so_far.groupBy(*key).agg(F.sum("n").alias("n")), key).where("n = n_holders")
                      .drop("n").withColumn("stage", F.lit(len(stages))).checkpoint())
    return reduce(DataFrame.unionByName, stages).select(*key, "stage", "name", "kind", "n_holders")


def object_rule_usage(objects: DataFrame, nodes: DataFrame, occurrences: DataFrame) -> DataFrame:
    """For every object: distinct rules naming it directly, and policies showing such a rule.

    ``occurrences`` tells which layers each policy shows; a shown layer shows all its rules.
    """
    refs = (rule_references(nodes)
            .select("snapshot_id", "layer", "rule_uid", F.col("ref").alias("uid")).distinct())
    n_rules = refs.groupBy("snapshot_id", "uid").agg(
        F.count(F.lit(1)).alias("n_rules"))
    shown = occurrences.select("snapshot_id", "policy", "layer").distinct()
    n_pol = (refs.select("snapshot_id", "layer", "uid").distinct().join(shown, ["snapshot_id", "layer"])
             .select("snapshot_id", "uid", "policy").distinct()
             .groupBy("snapshot_id", "uid").agg(F.count(F.lit(1)).alias("n_policies")))
    return (objects.select("snapshot_id", "uid", "name")
            .join(n_rules, ["snapshot_id", "uid"], "left")
            .join(n_pol, ["snapshot_id", "uid"], "left")
            .select("snapshot_id", "uid", "name",
                    F.coalesce("n_rules", F.lit(0)).cast("bigint").alias("n_rules"),
                    F.coalesce("n_policies", F.lit(0)).cast("bigint").alias("n_policies")))


def duplicate_addresses(objects: DataFrame) -> DataFrame:
    """IPv4 addresses held by two or more listed hosts of one snapshot."""
    hosts = with_fields(listed(objects).filter(F.col("kind") == "host")).filter(
        F.col("o.ipv4-address").isNotNull())
    agg = (hosts.groupBy("snapshot_id", F.col("o.ipv4-address").alias("ipv4_address"))
           .agg(F.array_sort(F.collect_list(F.struct("uid", "name"))).alias("h")))
    return (agg.filter(F.size("h") >= 2)
            .select("snapshot_id", "ipv4_address", F.size("h").cast("int").alias("n_hosts"),
                    F.transform("h", lambda x: x["uid"]).alias("uids"),
                    F.transform("h", lambda x: x["name"]).alias("names")))


def name_key() -> "F.Column":
    """A name compared ignoring case and outer white space."""
    return folded(F.regexp_replace(F.col("name"), r"(?U)^\s+|\s+$", ""))


def name_collisions(objects: DataFrame) -> DataFrame:
    """Names used by two or more objects of a snapshot, ignoring case and outer spaces."""
    named = objects.filter(F.col("name").isNotNull()).withColumn("name_key", name_key())
    agg = named.groupBy("snapshot_id", "name_key").agg(
        F.array_sort(F.collect_list(F.struct("uid", "name"))).alias("h"))
    return (agg.filter(F.size("h") >= 2)
            .select("snapshot_id", "name_key", F.size("h").cast("int").alias("n_objects"),
                    F.transform("h", lambda x: x["uid"]).alias("uids"),
                    F.transform("h", lambda x: x["name"]).alias("names")))

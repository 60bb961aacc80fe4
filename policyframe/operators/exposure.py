"""How many accepting rules reach each host, through groups, networks and exclusions.

Rules with the same destinations are counted once for all, and those to Any are a number
per snapshot, so hosts are only paired with the distinct sets that cover them. Networks find their
hosts by equal address prefixes, not by comparing ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.functions.columns import union_uids
from policyframe.operators import graph
from policyframe.operators.sections import RULE
from policyframe.session import checkpoint_dir

ANY, ACCEPT = "Any", "Accept"
GROUP, EXCLUSION = "group", "group-with-exclusion"

SNAPSHOT_UID = ["snapshot_id", "uid"]


def address_number(address: Column) -> Column:
    """A dotted IPv4 address as a number, null if it isn't one."""
    octets = F.split(address, r"\.")
    number = F.aggregate(octets, F.lit(0).cast("bigint"), lambda sum_, octet: sum_ * 256 + octet.try_cast("bigint"))
    valid = address.rlike(r"^\d{1,3}(\.\d{1,3}){3}$") & F.forall(octets, lambda octet: octet.try_cast("int") < 256)
    return F.when(valid, number)


def definitions(objects: DataFrame, dictionary: DataFrame) -> DataFrame:
    """What each uid of a snapshot stands for: the listed object, else its first dictionary item.

    ``is_any`` and ``is_accept`` tell whether any item of the uid has that name.
    """
    columns = ["snapshot_id", "uid", "name", "type", "doc"]
    first = F.lit(None).cast("string")
    both = objects.select(*columns, F.struct(F.lit(0).alias("rank"), first.alias("layer"), "offset", "pos").alias("at"))
    both = both.unionByName(dictionary.where("uid is not null").select(
        *columns, F.struct(F.lit(1).alias("rank"), "layer", "offset", "pos").alias("at")))
    v = F.try_parse_json("doc")
    net = F.from_json("doc", "subnet4 STRING, `mask-length4` INT")
    both = both.select(
        *SNAPSHOT_UID, "name", "at", "type",
        F.when(F.col("type") == "network", net).alias("net"),
        F.when(F.col("type") == GROUP, union_uids(v, "$.members")).alias("members"),
        F.when(F.col("type") == EXCLUSION, union_uids(v, "$.include")).alias("include"),
        F.when(F.col("type") == EXCLUSION, union_uids(v, "$.except")).alias("except"))
    kept = F.min_by(F.struct("type", "net", "members", "include", "except"), "at")
    return both.groupBy(*SNAPSHOT_UID).agg(
        kept.alias("kept"), F.coalesce(F.max(F.col("name") == ANY), F.lit(False)).alias("is_any"),
        F.coalesce(F.max(F.col("name") == ACCEPT), F.lit(False)).alias("is_accept")).select(
            *SNAPSHOT_UID, "is_any", "is_accept", "kept.*")


def _direct_cover(known: DataFrame, hosts: DataFrame) -> DataFrame:
    """(uid, host) for what hosts, networks and Any cover by themselves."""
    itself = hosts.select("snapshot_id", "uid", F.col("uid").alias("host"))
    everything = known.where("is_any").select(*SNAPSHOT_UID).join(
        hosts.select("snapshot_id", F.col("uid").alias("host")), "snapshot_id")
    networks = (known.where("not is_any and net is not null")
                .select(*SNAPSHOT_UID, F.col("net.mask-length4").alias("mask"),
                        address_number(F.col("net.subnet4")).alias("number"))
                .where("mask between 0 and 32 and number is not null")
                .withColumn("prefix", F.expr("shiftright(number, 32 - mask)")))
    masks = networks.groupBy("snapshot_id").agg(F.collect_set("mask").alias("masks"))  # 33 at most
    prefixes = (hosts.where("number is not null").join(masks, "snapshot_id")
                .select("snapshot_id", F.col("uid").alias("host"), "number", F.explode("masks").alias("mask"))
                .withColumn("prefix", F.expr("shiftright(number, 32 - mask)")))
    inside = networks.join(prefixes, ["snapshot_id", "mask", "prefix"])
    pairs = [itself, everything, inside.select(*SNAPSHOT_UID, "host")]
    return pairs[0].unionByName(pairs[1]).unionByName(pairs[2]).distinct()


def _cover(known: DataFrame, links: DataFrame, hosts: DataFrame) -> DataFrame:
    """Adds the hosts of exclusion groups to ``_direct_cover``, innermost groups first.

    Exclusion groups that lead back to themselves are taken last; among themselves they
    cover nothing.
    """
    cover = _direct_cover(known, hosts).checkpoint()
    exclusions = known.where(F.col("type") == EXCLUSION).where("not is_any")
    sides = [exclusions.select(*SNAPSHOT_UID, F.lit(side == "except").alias("excluded"), F.explode(side).alias("start"))
             for side in ("include", "except")]
    parts = (sides[0].unionByName(sides[1]).join(links, ["snapshot_id", "start"])
             .select(*SNAPSHOT_UID, "excluded", "node").distinct().checkpoint())
    waiting = exclusions.select(*SNAPSHOT_UID).checkpoint()
    while not waiting.isEmpty():
        blocked = parts.join(waiting.select("snapshot_id", F.col("uid").alias("node")), ["snapshot_id", "node"],
                             "left_semi").join(waiting, SNAPSHOT_UID, "left_semi")
        ready = waiting.join(blocked, SNAPSHOT_UID, "left_anti").checkpoint()
        if ready.isEmpty():
            ready = waiting
        found = (parts.join(ready, SNAPSHOT_UID, "left_semi")
                 .join(cover.withColumnRenamed("uid", "node"), ["snapshot_id", "node"])
                 .groupBy(*SNAPSHOT_UID, "host").agg(F.max("excluded").alias("excluded"))
                 .where("not excluded").drop("excluded").checkpoint())
        cover = cover.unionByName(found)
        waiting = waiting.join(ready, SNAPSHOT_UID, "left_anti").checkpoint()
    return cover


def _destinations(nodes: DataFrame, known: DataFrame) -> DataFrame:
    """Enabled accepting rules by their destinations: how many, and how many from anywhere."""
    special = known.where("is_any or is_accept").groupBy("snapshot_id").agg(
        F.collect_set(F.when(F.col("is_any"), F.col("uid"))).alias("any"),
        F.collect_set(F.when(F.col("is_accept"), F.col("uid"))).alias("accept"))

    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    accepting = nodes.where(F.col("node_type") == RULE).where("rule.enabled").join(special, "snapshot_id").where(
        F.array_contains("accept", F.col("rule.action")))
    is_open = flag(F.arrays_overlap("rule.source", "any")) & ~flag(F.col("rule.source-negate"))
    uids = F.array_sort(F.array_distinct(F.array_compact("rule.destination")))
    return accepting.groupBy(
        "snapshot_id", F.coalesce(uids, F.array().cast("array<string>")).alias("uids"),
        flag(F.arrays_overlap("rule.destination", "any")).alias("to_any"),
        flag(F.col("rule.destination-negate")).alias("negated")).agg(
            F.count(F.lit(1)).alias("n_rules"), F.count_if(is_open).alias("n_open"))


def host_exposure(hosts: DataFrame, known: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per host with the rules that reach it, and those of them open to any source.

    ``hosts`` has snapshot_id, uid, name and ipv4_address; ``known`` is the result of
    ``definitions``, written before as it is read often; ``nodes`` are the layers' rules.
    A negated destination reaches the hosts that it doesn't cover.
    """
    checkpoint_dir(hosts.sparkSession)
    numbered = hosts.select(*SNAPSHOT_UID, address_number(F.col("ipv4_address")).alias("number"))
    members = known.where(F.col("type") == GROUP).where("not is_any").select(
        "snapshot_id", F.col("uid").alias("src"), F.explode("members").alias("dst"))
    nested = graph.shortest_paths(members, ["snapshot_id"]).where("start != node").select("snapshot_id", "start", "node")
    links = known.select("snapshot_id", F.col("uid").alias("start"), F.col("uid").alias("node")).unionByName(nested)

    rules = _destinations(nodes, known).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    # Whole snapshots: rules to Any, and all negated ones, less the hosts these cover.
    counts = ("n_rules", "n_open")
    everywhere = rules.where("to_any != negated").groupBy("snapshot_id").agg(*[F.sum(c).alias(f"all_{c}") for c in counts])
    sign = F.when(F.col("negated"), -1).otherwise(1)
    reached = (rules.where("not to_any").select("snapshot_id", "id", F.explode("uids").alias("start"))
               .join(links, ["snapshot_id", "start"]).select("snapshot_id", "id", "node").distinct()
               .join(_cover(known, links, numbered).withColumnRenamed("uid", "node"), ["snapshot_id", "node"])
               .select("snapshot_id", "id", F.col("host").alias("uid")).distinct()
               .join(rules.select("id", *[(sign * F.col(c)).alias(c) for c in counts]), "id")
               .groupBy(*SNAPSHOT_UID).agg(*[F.sum(c).alias(c) for c in counts]))
    return hosts.join(everywhere, "snapshot_id", "left").join(reached, SNAPSHOT_UID, "left").select(
        *SNAPSHOT_UID, "name", "ipv4_address",
        *[(F.coalesce(F.col(c), F.lit(0)) + F.coalesce(f"all_{c}", F.lit(0))).cast("bigint").alias(c) for c in counts])

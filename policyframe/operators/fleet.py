"""Fleet views over snapshots: inventories, histories and changes between snapshots.

Snapshots of one server are the ``fw_snapshots`` rows whose ``server_name``
is equal ignoring case, ordered by ``taken_at``. Comparisons between a
snapshot and its predecessor are full outer joins on (snapshot, key), so each
pair of snapshots is compared in parallel with every other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyframe.functions.columns import element_uid
from policyframe.operators.objects import listed
from policyframe.operators.ordering import document_rank
from policyframe.operators.sections import RULE
from policyframe.sources.objects import with_fields
from policyframe.sources.responses import sized


def servers(snapshots: DataFrame) -> DataFrame:
    """snapshot_id, server (lower-cased name) and taken_at of every snapshot."""
    return snapshots.select("snapshot_id", F.lower("server_name").alias("server"), "taken_at")


def consecutive(snapshots: DataFrame) -> DataFrame:
    """Each snapshot with its predecessor on the same server.

    The window holds one server's snapshots: a handful of narrow rows.
    """
    w = Window.partitionBy("server").orderBy("taken_at", "snapshot_id")
    return (servers(snapshots)
            .withColumn("previous_snapshot_id", F.lag("snapshot_id").over(w))
            .filter(F.col("previous_snapshot_id").isNotNull())
            .select("snapshot_id", "previous_snapshot_id"))


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """The most recent snapshot of every server (ties: the greater snapshot_id)."""
    s = servers(snapshots)
    return (s.groupBy("server")
            .agg(F.max_by("snapshot_id", F.struct("taken_at", "snapshot_id")).alias("snapshot_id")))


def fleet_inventory(objects: DataFrame, snapshots: DataFrame) -> DataFrame:
    o = objects.withColumn("_c", F.get_json_object("doc", "$.comments"))
    counts = o.groupBy("snapshot_id", "type").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.count_if(F.col("_c").rlike(r"(?U)\S"))
        .alias("n_commented"))
    return counts.join(snapshots.select("snapshot_id", "server_name", "taken_at"),
                       "snapshot_id", "left").select(
        "snapshot_id", "server_name", "taken_at", "type", "n_objects", "n_commented")


def latest_objects(objects: DataFrame, snapshots: DataFrame) -> DataFrame:
    latest = latest_snapshots(snapshots)
    return objects.join(latest, "snapshot_id").select(
        "server", "snapshot_id", "uid", "kind", "name", "type")


def object_history(objects: DataFrame, snapshots: DataFrame) -> DataFrame:
    rows = objects.join(servers(snapshots), "snapshot_id").select(
        "server", "uid", "snapshot_id", "taken_at", "name", "kind")
    at = F.struct("taken_at", "snapshot_id")
    per_uid = rows.groupBy("server", "uid").agg(
        F.min("taken_at").alias("first_seen"), F.max("taken_at").alias("last_seen"),
        F.count_distinct("snapshot_id").cast("int").alias("n_snapshots"),
        F.max_by("name", at).alias("current_name"), F.max_by("kind", at).alias("kind"))
    first_name = (rows.filter(F.col("name").isNotNull())
                  .groupBy("server", "uid", "name").agg(F.min("taken_at").alias("t")))
    names = first_name.groupBy("server", "uid").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("t", "name"))),
                    lambda x: x["name"]).alias("names"))
    return per_uid.join(names, ["server", "uid"], "left").select(
        "server", "uid", "kind", "first_seen", "last_seen", "n_snapshots",
        F.coalesce("names", F.array().cast("array<string>")).alias("names"), "current_name")


def _compare(items: DataFrame, pairs: DataFrame, key: list[str]) -> DataFrame:
    """Rows of each snapshot (``n_``) beside those of its predecessor (``o_``), by key."""
    cols = [c for c in items.columns if c not in ("snapshot_id", *key)]
    new = items.join(pairs, "snapshot_id").select(
        "snapshot_id", "previous_snapshot_id", *key, *[F.col(c).alias(f"n_{c}") for c in cols],
        F.lit(True).alias("n_here"))
    old = items.withColumnRenamed("snapshot_id", "previous_snapshot_id").join(
        pairs, "previous_snapshot_id").select(
        "snapshot_id", "previous_snapshot_id", *key, *[F.col(c).alias(f"o_{c}") for c in cols],
        F.lit(True).alias("o_here"))
    return new.join(old, ["snapshot_id", "previous_snapshot_id", *key], "full_outer")


def object_changes(objects: DataFrame, snapshots: DataFrame) -> DataFrame:
    items = objects.select("snapshot_id", "uid", "kind", "name")
    j = _compare(items, consecutive(snapshots), ["uid"])
    change = (F.when(F.col("o_here").isNull(), "added")
              .when(F.col("n_here").isNull(), "removed")
              .when(~F.col("n_name").eqNullSafe(F.col("o_name")), "renamed"))
    return (j.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("snapshot_id", "previous_snapshot_id", "uid",
                    F.coalesce("n_kind", "o_kind").alias("kind"), "change",
                    F.when(F.col("change") != "added", F.col("o_name")).alias("old_name"),
                    F.when(F.col("change") != "removed", F.col("n_name")).alias("new_name")))


def layer_rules(nodes: DataFrame) -> DataFrame:
    """Rules of each stored layer keyed by (layer, rule uid), the first place kept."""
    rules = nodes.filter((F.col("node_type") == RULE) & F.col("uid").isNotNull())
    return (rules.groupBy("snapshot_id", "layer", F.col("uid").alias("rule_uid"))
            .agg(F.min_by("rule", "key").alias("rule")))


def rule_changes(nodes: DataFrame, snapshots: DataFrame) -> DataFrame:
    items = layer_rules(nodes).select(
        "snapshot_id", "layer", "rule_uid",
        F.coalesce(F.col("rule.enabled"), F.lit(False)).alias("on"))
    j = _compare(items, consecutive(snapshots), ["layer", "rule_uid"])
    change = (F.when(F.col("o_here").isNull(), "added")
              .when(F.col("n_here").isNull(), "removed")
              .when(F.col("n_on") & ~F.col("o_on"), "enabled")
              .when(~F.col("n_on") & F.col("o_on"), "disabled"))
    return (j.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("snapshot_id", "previous_snapshot_id", "layer", "rule_uid", "change"))


# Rule fields compared between snapshots, as (reported name, value expression).
def _content_fields() -> list[tuple[str, Column]]:
    r = F.col("rule")
    return [
        ("source", r["source"]), ("destination", r["destination"]), ("service", r["service"]),
        ("source-negate", F.coalesce(r["source-negate"], F.lit(False))),
        ("destination-negate", F.coalesce(r["destination-negate"], F.lit(False))),
        ("service-negate", F.coalesce(r["service-negate"], F.lit(False))),
        ("action", r["action"]), ("inline-layer", r["inline-layer"]),
    ]


def rule_content_changes(nodes: DataFrame, snapshots: DataFrame) -> DataFrame:
    fields = _content_fields()
    items = layer_rules(nodes).select(
        "snapshot_id", "layer", "rule_uid",
        *[v.alias(f"f{i}") for i, (_, v) in enumerate(fields)])
    pairs = consecutive(snapshots)
    j = _compare(items, pairs, ["layer", "rule_uid"]).filter(
        F.col("n_here").isNotNull() & F.col("o_here").isNotNull())
    changed = F.array(*[F.when(~F.col(f"n_f{i}").eqNullSafe(F.col(f"o_f{i}")), F.lit(name))
                        for i, (name, _) in enumerate(fields)])
    return (j.select("snapshot_id", "previous_snapshot_id", "layer", "rule_uid",
                     F.explode(F.filter(changed, lambda x: x.isNotNull())).alias("field")))


def cross_server_conflicts(objects: DataFrame, snapshots: DataFrame) -> DataFrame:
    latest = latest_snapshots(snapshots)
    hosts = with_fields(objects.filter(F.col("kind") == "host")).join(latest, "snapshot_id")
    hosts = hosts.filter(F.col("o.ipv4-address").isNotNull() & F.col("name").isNotNull())
    agg = hosts.groupBy("name").agg(
        F.array_sort(F.collect_set(F.col("o.ipv4-address"))).alias("addresses"),
        F.count_distinct("server").cast("int").alias("n_servers"))
    return agg.filter(F.size("addresses") >= 2)


def admin_activity(objects: DataFrame, nodes: DataFrame) -> DataFrame:
    objs = with_fields(objects).select(
        "snapshot_id", F.col("o.meta-info.creator").alias("creator"),
        F.col("o.meta-info.last-modifier").alias("modifier"),
        F.col("o.meta-info").isNotNull().alias("has_meta"))
    rules = layer_rules(nodes).select(
        "snapshot_id", F.col("rule.meta-info.creator").alias("creator"),
        F.col("rule.meta-info.last-modifier").alias("modifier"),
        F.col("rule.meta-info").isNotNull().alias("has_meta"))
    items = objs.unionByName(rules).filter("has_meta")
    roles = items.select("snapshot_id", F.explode(F.array(
        F.struct(F.col("creator").alias("admin"), F.lit(1).alias("c"), F.lit(0).alias("m")),
        F.struct(F.col("modifier").alias("admin"), F.lit(0).alias("c"), F.lit(1).alias("m"))))
        .alias("r")).filter(F.col("r.admin").isNotNull())
    return roles.groupBy("snapshot_id", F.col("r.admin").alias("admin")).agg(
        F.sum("r.c").cast("bigint").alias("created"), F.sum("r.m").cast("bigint").alias("modified"))


def gateway_versions(objects: DataFrame) -> DataFrame:
    gw = with_fields(listed(objects).filter(F.col("kind").isin("simple-gateway", "simple-cluster")))
    return gw.groupBy(
        "snapshot_id", "kind", F.col("o.platform").alias("platform"),
        F.col("o.os-name").alias("os_name"), F.col("o.version").alias("version"),
        F.when(F.col("kind") == "simple-gateway", F.col("o.sic-state")).alias("sic_state"),
    ).agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_objects(objects: DataFrame, snapshots: DataFrame,
                            rsd: float = 0.01) -> DataFrame:
    """Per server: exact snapshot count and HyperLogLog++ estimates of distinct uids and
    names (relative standard deviation ``rsd``)."""
    s = servers(snapshots)
    n_snap = s.groupBy("server").agg(F.count_distinct("snapshot_id").alias("n_snapshots"))
    est = objects.join(s, "snapshot_id").groupBy("server").agg(
        F.approx_count_distinct("uid", rsd).alias("distinct_uids"),
        F.approx_count_distinct("name", rsd).alias("distinct_names"))
    return n_snap.join(est, "server", "left").select(
        "server", F.col("n_snapshots").cast("bigint"),
        F.coalesce("distinct_uids", F.lit(0)).cast("bigint").alias("distinct_uids"),
        F.coalesce("distinct_names", F.lit(0)).cast("bigint").alias("distinct_names"))


def objects_by_tag(objects: DataFrame, nodes: DataFrame) -> DataFrame:
    tagged = (with_fields(objects)
              .select("snapshot_id", "uid", F.explode("o.tags").alias("t"))
              .select("snapshot_id", "uid", element_uid(F.col("t")).alias("tag_uid"),
                      F.get_json_object("t", "$.name").alias("tag_name"))
              .filter(F.col("tag_uid").isNotNull()))
    by_obj = tagged.groupBy("snapshot_id", "tag_uid").agg(
        F.count_distinct("uid").alias("n_objects"), F.min("tag_name").alias("tag_name"))
    rules = (layer_rules(nodes)
             .select("snapshot_id", "layer", "rule_uid", F.explode("rule.tags").alias("tag_uid"))
             .filter(F.col("tag_uid").isNotNull()).distinct())
    by_rule = rules.groupBy("snapshot_id", "tag_uid").agg(F.count(F.lit(1)).alias("n_rules"))
    return by_obj.join(by_rule, ["snapshot_id", "tag_uid"], "full_outer").select(
        "snapshot_id", "tag_uid", "tag_name",
        F.coalesce("n_objects", F.lit(0)).cast("bigint").alias("n_objects"),
        F.coalesce("n_rules", F.lit(0)).cast("bigint").alias("n_rules"))


def rules_per_target(objects: DataFrame, nodes: DataFrame) -> DataFrame:
    targets = listed(objects).filter(F.col("kind").isin("simple-gateway", "simple-cluster")) \
        .select("snapshot_id", F.col("uid").alias("target_uid"), F.col("name").alias("target_name"))
    installs = (layer_rules(nodes)
                .select("snapshot_id", "layer", "rule_uid",
                        F.coalesce(F.col("rule.enabled"), F.lit(False)).alias("on"),
                        F.explode(F.array_distinct("rule.install-on")).alias("target_uid")))
    return (installs.join(targets, ["snapshot_id", "target_uid"])
            .groupBy("snapshot_id", "target_uid", "target_name", "layer")
            .agg(F.count(F.lit(1)).alias("n_rules"), F.count_if("on").alias("n_enabled")))


def host_address_drift(hosts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Hosts in two consecutive snapshots of a server whose IPv4 address differs, absent ones too."""
    items = hosts.select("snapshot_id", "uid", "name",
                         F.get_json_object("doc", "$.ipv4-address").alias("address"))
    both = _compare(items, consecutive(snapshots), ["uid"]).where("n_here and o_here")
    return both.where(~F.col("n_address").eqNullSafe(F.col("o_address"))).select(
        "snapshot_id", "previous_snapshot_id", "uid", F.col("n_name").alias("name"),
        F.col("o_address").alias("old_address"), F.col("n_address").alias("new_address"))


def object_edits(objects: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The top-level fields that differ between an object and its copy in the snapshot before.

    Only digests of all objects are compared first; the JSON texts of those that differ
    follow. Values are compared as JSON, whatever the order of keys, white space and
    escapes. ``meta-info`` is left out, as it only describes the edit.
    """
    pairs = consecutive(snapshots)
    digests = _compare(objects.select("snapshot_id", "uid", F.sha2("doc", 256).alias("digest")), pairs, ["uid"])
    edited = sized(digests.where("n_digest <> o_digest").select("snapshot_id", "previous_snapshot_id", "uid"))
    # Parsed texts have their keys sorted and their escapes resolved.
    fields = F.try_variant_get(F.try_parse_json("doc"), "$", "map<string,variant>")
    docs = objects.select("snapshot_id", "uid", "name", fields.alias("fields"),
                          F.get_json_object("doc", "$.meta-info.last-modifier").alias("last_modifier"))
    value = F.struct(F.to_json("value").alias("json"), F.coalesce(
        F.when(F.schema_of_variant("value") == "STRING", F.try_variant_get("value", "$", "string")),
        F.to_json("value")).alias("text"))

    def side(at: str, out: str) -> DataFrame:
        return edited.join(docs.withColumnRenamed("snapshot_id", at), [at, "uid"]).select(
            "snapshot_id", "uid", F.explode("fields").alias("field", "value")).where("field <> 'meta-info'").select(
            "snapshot_id", "uid", "field", value.alias(out))

    keys = ["snapshot_id", "uid", "field"]
    both = side("snapshot_id", "new").join(side("previous_snapshot_id", "old"), keys, "full_outer")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    later = edited.join(docs.drop("fields"), ["snapshot_id", "uid"])
    return both.where("not new.json <=> old.json").join(later, ["snapshot_id", "uid"]).select(
        *keys, "previous_snapshot_id", "name", change.alias("change"), F.col("old.text").alias("old_value"),
        F.col("new.text").alias("new_value"), "last_modifier")


def rule_hit_trend(rules: DataFrame, hits: DataFrame, snapshots: DataFrame) -> DataFrame:
    """What each rule matched since the server's previous snapshot, ranked within its layer.

    ``rules`` has snapshot_id, layer, ord, rule_uid and rule_name. A gateway's counter that
    fell was reset and counts from zero. Rules that no gateway counted in both snapshots are
    left out.
    """
    counts = hits.groupBy("snapshot_id", "rule_uid", "target_uid").agg(F.max("hits").alias("hits"))
    both = _compare(counts, consecutive(snapshots), ["rule_uid", "target_uid"]).where(
        "n_hits is not null and o_hits is not null")
    gain = F.when(F.col("n_hits") < F.col("o_hits"), F.col("n_hits")).otherwise(F.col("n_hits") - F.col("o_hits"))
    gains = both.groupBy("snapshot_id", "previous_snapshot_id", "rule_uid").agg(F.sum(gain).alias("gained"))
    at = snapshots.select("snapshot_id", F.col("taken_at").cast("timestamp").alias("at"))
    before = at.select(F.col("snapshot_id").alias("previous_snapshot_id"), F.col("at").alias("before"))
    days = (F.unix_micros("at") - F.unix_micros("before")) / F.lit(86_400_000_000)
    rows = (rules.join(gains, ["snapshot_id", "rule_uid"]).join(at, "snapshot_id")
            .join(before, "previous_snapshot_id").withColumn("days", days).withColumn("less", -F.col("gained")))
    layer = ["snapshot_id", "layer"]
    placed = document_rank(rows.drop("at", "before"), layer, ["less", "ord"], "place")
    ranks = placed.groupBy(*layer, "gained").agg(F.min("place").alias("traffic_rank"))
    return placed.join(ranks, [*layer, "gained"]).select(
        *layer, "ord", "previous_snapshot_id", "rule_uid", "rule_name", "gained",
        F.when(F.col("days") != 0, F.col("gained") / F.col("days")).alias("per_day"), "traffic_rank")

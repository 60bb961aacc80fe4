"""Package summaries: targets and layers by role."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.functions.columns import union_names
from policyframe.sources.packages import with_fields


def package_targets(packages: DataFrame) -> DataFrame:
    """Each package's name, type, domain name and installation target names."""
    p = with_fields(packages).withColumn("_v", F.try_parse_json("doc"))
    return p.select("snapshot_id", "uid", "name", "type",
                    F.col("p.domain.name").alias("domain_name"),
                    union_names(F.col("_v"), "$.installation-targets").alias("targets"))


def package_layers(packages: DataFrame) -> DataFrame:
    """One row per layer a package uses: role, 1-based position, name, uid and domain."""
    p = with_fields(packages)

    def listed(field: str, role: str):
        return F.transform(
            F.coalesce(F.col(f"p.`{field}`"), F.array().cast(
                p.schema["p"].dataType[field].dataType)),
            lambda l, i: F.struct(F.lit(role).alias("role"), (i + 1).alias("position"),
                                  l["name"].alias("layer_name"), l["uid"].alias("layer_uid"),
                                  l["domain"]["name"].alias("domain_name"),
                                  l["domain"]["uid"].alias("domain_uid")))

    def https(field: str, role: str):
        layer = F.col(f"p.https-inspection-layers.`{field}`")
        item = F.struct(F.lit(role).alias("role"), F.lit(1).alias("position"),
                        layer["name"].alias("layer_name"), layer["uid"].alias("layer_uid"),
                        F.lit(None).cast("string").alias("domain_name"),
                        F.lit(None).cast("string").alias("domain_uid"))
        return F.when(layer.isNotNull(), F.array(item)).otherwise(F.array().cast(
            "array<struct<role:string,position:int,layer_name:string,layer_uid:string,"
            "domain_name:string,domain_uid:string>>"))

    rows = F.concat(listed("access-layers", "access"), listed("threat-layers", "threat"),
                    https("inbound-https-layer", "https-inbound"),
                    https("outbound-https-layer", "https-outbound"))
    return (p.select("snapshot_id", F.col("uid").alias("package_uid"), "name",
                     F.col("p.domain.name").alias("package_domain"),
                     F.explode(rows).alias("l"))
            .select("snapshot_id", "package_uid", "name", "package_domain",
                    "l.role", F.col("l.position").cast("int").alias("position"),
                    "l.layer_name", "l.layer_uid", "l.domain_name", "l.domain_uid"))


def package_summary(packages: DataFrame) -> DataFrame:
    """Per package layer: the package's name, domain and targets, and the layer's role."""
    layers = package_layers(packages)
    targets = package_targets(packages).select(
        "snapshot_id", F.col("uid").alias("package_uid"), "targets")
    return layers.join(targets, ["snapshot_id", "package_uid"]).select(
        "snapshot_id", "package_uid", F.col("name").alias("package_name"),
        F.col("package_domain").alias("domain_name"), "targets", "role", "position",
        "layer_name", "layer_uid")


def install_matrix(packages: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per package and gateway or cluster it installs on.

    ``targets`` are the snapshot's listed ones (``snapshot_id``, ``uid``, ``name``);
    a package for ``all`` installs on each, and others may name unlisted ones.
    """
    path, item = "$.installation-targets", "struct<uid:string,name:string>"
    v = F.try_parse_json("doc")
    named = F.coalesce(F.try_variant_get(v, path, f"array<{item}>"),
                       F.array(F.try_variant_get(v, path, item)))
    rows = packages.select("snapshot_id", F.col("uid").alias("package_uid"), F.col("name").alias("package_name"),
                           F.coalesce(F.try_variant_get(v, path, "string") == "all", F.lit(False))
                           .alias("installs_on_all"), named.alias("named"))
    known = targets.select("snapshot_id", F.col("uid").alias("target_uid"), F.col("name").alias("listed_name"),
                           F.lit(True).alias("listed"))
    every = rows.where("installs_on_all").join(known, "snapshot_id").withColumn(
        "own_name", F.lit(None).cast("string"))
    some = (rows.where("not installs_on_all").withColumn("t", F.explode("named")).where("t.uid is not null")
            .groupBy("snapshot_id", "package_uid", "package_name", "installs_on_all",
                     F.col("t.uid").alias("target_uid")).agg(F.min("t.name").alias("own_name"))
            .join(known, ["snapshot_id", "target_uid"], "left"))
    columns = ["snapshot_id", "package_uid", "target_uid", "package_name",
               F.coalesce("listed_name", "own_name").alias("target_name"),
               F.coalesce("listed", F.lit(False)).alias("listed"), "installs_on_all"]
    return every.select(*columns).union(some.select(*columns))


def install_status(targets: DataFrame, installs: DataFrame, packages: DataFrame, modified: DataFrame) -> DataFrame:
    """For each gateway and cluster, what its latest report says of the package it runs.

    ``installs`` are the gateways' reports, ``modified`` has the last change of the rules of
    each access layer (``snapshot_id``, ``layer_uid``, ``modified_at``). A report without an
    installation time counts as older than any other, and as outdated.
    """
    latest = installs.groupBy("snapshot_id", "target_uid").agg(
        F.max_by(F.struct("package_uid", "installed_at"), F.struct("installed_at", "install_id")).alias("report"))
    layers = with_fields(packages).select("snapshot_id", F.col("uid").alias("package_uid"), "name",
                                          F.explode_outer("p.access-layers.uid").alias("layer_uid"))
    changed = (layers.join(modified, ["snapshot_id", "layer_uid"], "left")
               .groupBy("snapshot_id", "package_uid").agg(
                   F.first("name").alias("package_name"), F.max("modified_at").alias("modified_at"),
                   F.lit(True).alias("known")))
    meant = install_matrix(packages, targets).select("snapshot_id", "package_uid", "target_uid",
                                                     F.lit(True).alias("meant"))
    rows = (targets.select("snapshot_id", F.col("uid").alias("target_uid"), F.col("name").alias("target_name"))
            .join(latest, ["snapshot_id", "target_uid"], "left")
            .withColumn("package_uid", F.col("report.package_uid"))
            .join(changed, ["snapshot_id", "package_uid"], "left")
            .join(meant, ["snapshot_id", "package_uid", "target_uid"], "left"))
    installed_at = F.col("report.installed_at")
    status = (F.when(F.col("report").isNull(), "unreported")
              .when(F.col("package_uid").isNull(), "not installed")
              .when(F.col("known").isNull(), "unknown package")
              .when(F.col("meant").isNull(), "wrong target")
              .when(installed_at.isNull() | (installed_at < F.col("modified_at")), "outdated")
              .otherwise("current"))
    return rows.select("snapshot_id", "target_uid", "target_name", "package_uid", "package_name",
                       installed_at.alias("installed_at"), status.alias("status"))


def pending_changes(status: DataFrame, packages: DataFrame, policies: DataFrame, items: DataFrame) -> DataFrame:
    """Items changed since each gateway or cluster of ``status`` installed the package it runs.

    ``items`` are the rules and objects of each policy with their last change; those without
    a time are never pending. Without an installation time, all others are. An item that
    several of a package's policies hold is one row: the copy modified last, then by name.
    """
    layers = with_fields(packages).select("snapshot_id", F.col("uid").alias("package_uid"),
                                          F.explode("p.access-layers.uid").alias("layer_uid"))
    held = layers.join(policies.select("snapshot_id", "policy", "layer_uid"), ["snapshot_id", "layer_uid"])
    installed = (status.where(~F.col("status").isin("unreported", "not installed", "unknown package"))
                 .join(held, ["snapshot_id", "package_uid"])
                 .select("snapshot_id", "policy", "target_uid", "installed_at").distinct())
    changed = items.where("modified_at is not null and item_uid is not null")
    pending = changed.join(installed, ["snapshot_id", "policy"]).where(
        "installed_at is null or modified_at > installed_at")
    latest = F.min(F.struct((-F.unix_micros("modified_at")).alias("age"), F.col("name").isNull().alias("unnamed"),
                            "name", "last_modifier", "modified_at"))
    return pending.groupBy("snapshot_id", "target_uid", "item_kind", "item_uid").agg(latest.alias("i")).select(
        "snapshot_id", "target_uid", "item_kind", "item_uid", "i.name", "i.modified_at", "i.last_modifier")

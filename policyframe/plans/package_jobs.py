"""Package reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyframe.functions.columns import instant
from policyframe.operators import packages as pk
from policyframe.operators.objects import listed
from policyframe.operators.sections import RULE
from policyframe.plans.inputs import Inputs
from policyframe.sources.packages import PACKAGE_COLUMNS


def ingest_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per package per snapshot; a single-package answer wins over the listing."""
    return Inputs(spark, tables_dir).packages.select(*PACKAGE_COLUMNS[:-1])


def package_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each package's name, type, domain and installation target names."""
    return pk.package_targets(Inputs(spark, tables_dir).packages)


def package_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per layer a package uses, with its role and position."""
    return pk.package_layers(Inputs(spark, tables_dir).packages).drop("name", "package_domain")


def package_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per package layer: the package's domain and targets and the layer's role."""
    return pk.package_summary(Inputs(spark, tables_dir).packages)


def package_install_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which packages install on which gateway or cluster, per snapshot."""
    inp = Inputs(spark, tables_dir)
    targets = listed(inp.objects_of("simple-gateway", "simple-cluster"))
    return pk.install_matrix(inp.packages, targets)


def _install_status(inp: Inputs) -> DataFrame:
    targets = listed(inp.objects_of("simple-gateway", "simple-cluster"))
    # A policy changes with the rules of its own layer and of the inline layers it shows.
    changes = inp.nodes.groupBy("snapshot_id", "layer").agg(
        F.max(instant(F.col("rule.meta-info.last-modify-time.iso-8601"))).alias("modified_at"))
    modified = (inp.occurrences.join(changes, ["snapshot_id", "layer"])
                .groupBy("snapshot_id", "policy").agg(F.max("modified_at").alias("modified_at"))
                .join(inp.policies.select("snapshot_id", "policy", "layer_uid"), ["snapshot_id", "policy"]))
    return pk.install_status(targets, inp.table("gateway_installs"), inp.packages, modified)


def gateway_install_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the package each gateway and cluster runs is known, meant for it and up to date."""
    return _install_status(Inputs(spark, tables_dir, dictionaries=False))


def pending_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules and objects changed since each gateway or cluster installed its package, and by whom."""
    inp = Inputs(spark, tables_dir)
    meta = "uid string, name string, `meta-info` struct<`last-modifier`: string, `last-modify-time`: struct<`iso-8601`: string>>"
    shown = inp.occurrences.select("snapshot_id", "policy", "layer").distinct()
    rules = inp.nodes.where(F.col("node_type") == RULE).select("snapshot_id", "layer", F.col("rule").alias("item"))
    objects = inp.catalog_items.withColumn("item", F.from_json("doc", meta))

    def items(rows: DataFrame, kind: str) -> DataFrame:
        return rows.select("snapshot_id", "policy", F.lit(kind).alias("item_kind"), F.col("item.uid").alias("item_uid"),
                           "item.name", instant(F.col("item.meta-info.last-modify-time.iso-8601")).alias("modified_at"),
                           F.col("item.meta-info.last-modifier").alias("last_modifier"))

    both = items(shown.join(rules, ["snapshot_id", "layer"]), "rule").union(items(objects, "object"))
    return pk.pending_changes(_install_status(inp), inp.packages, inp.policies, both)

"""Fleet, history and response-health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyframe.operators import address_plan as plan
from policyframe.operators import fleet
from policyframe.operators.objects import listed
from policyframe.operators.sections import RULE, flatten_sections
from policyframe.plans.inputs import Inputs
from policyframe.sources import objects as obj
from policyframe.sources import responses


def fleet_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object counts by snapshot and type, with the server and time of the snapshot."""
    inp = Inputs(spark, tables_dir)
    return fleet.fleet_inventory(inp.objects, inp.snapshots)


def _latest(inp: Inputs) -> DataFrame:
    """The objects of every server's latest snapshot; no other snapshot's answers are parsed."""
    latest = fleet.latest_snapshots(inp.snapshots).select("snapshot_id")
    return obj.ingest_object_pages(inp.table("object_responses").join(latest, "snapshot_id", "left_semi"))


def latest_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each server's objects from its most recent snapshot."""
    inp = Inputs(spark, tables_dir)
    return fleet.latest_objects(_latest(inp), inp.snapshots)


def object_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server and uid: first and last seen, and the names it had."""
    inp = Inputs(spark, tables_dir)
    return fleet.object_history(inp.objects, inp.snapshots)


def object_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects added, removed or renamed between consecutive snapshots of a server."""
    inp = Inputs(spark, tables_dir)
    return fleet.object_changes(inp.objects, inp.snapshots)


def rule_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules added, removed, enabled or disabled between consecutive snapshots."""
    inp = Inputs(spark, tables_dir, dictionaries=False)
    return fleet.rule_changes(inp.nodes, inp.snapshots)


def rule_content_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules whose matching fields, action or inline layer changed between snapshots."""
    inp = Inputs(spark, tables_dir, dictionaries=False)
    return fleet.rule_content_changes(inp.nodes, inp.snapshots)


def cross_server_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host names with different IPv4 addresses on different servers' latest snapshots."""
    inp = Inputs(spark, tables_dir)
    return fleet.cross_server_conflicts(_latest(inp), inp.snapshots)


def admin_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and administrator: objects and rules created and last modified."""
    inp = Inputs(spark, tables_dir)
    return fleet.admin_activity(inp.objects, inp.nodes)


def gateway_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateways and clusters per snapshot by platform, version and trust state."""
    return fleet.gateway_versions(Inputs(spark, tables_dir).objects_of("simple-gateway", "simple-cluster"))


def approx_distinct_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct object uids and names per server over all its snapshots."""
    inp = Inputs(spark, tables_dir)
    return fleet.approx_distinct_objects(inp.objects, inp.snapshots)


def objects_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag: the objects and rules carrying it, per snapshot."""
    inp = Inputs(spark, tables_dir)
    return fleet.objects_by_tag(inp.objects, inp.nodes)


def rules_per_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each gateway or cluster, the rules installed on it directly, per layer."""
    inp = Inputs(spark, tables_dir)
    return fleet.rules_per_target(inp.objects_of("simple-gateway", "simple-cluster"), inp.nodes)


def page_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status per stored listing: failed, empty, incomplete or complete."""
    return responses.page_coverage(spark, tables_dir)


def error_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored responses that failed or cannot be parsed."""
    return responses.error_responses(spark, tables_dir)


def duplicate_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests answered more than once, and whether the copies agree."""
    return responses.duplicate_responses(spark, tables_dir)


def snapshot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One health line per snapshot: responses, failures, coverage and sizes."""
    inp = Inputs(spark, tables_dir)
    resp = responses.all_responses(spark, tables_dir, ("snapshot_id", "status", "command",
                                                       "req_name"))
    counts = resp.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(F.col("status") != 200).alias("n_failed"),
        F.count_distinct(F.when((F.col("table") == "rulebase_responses")
                                & (F.col("status") == 200), F.col("req_name")))
        .alias("n_layers"))
    cov = (responses.page_coverage(spark, tables_dir)
           .filter(F.col("status").isin("failed", "incomplete"))
           .groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("n_incomplete")))
    objs = inp.objects.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("n_objects"))
    pkgs = inp.packages.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("n_packages"))
    out = inp.snapshots.select("snapshot_id")
    for part in (counts, cov, objs, pkgs):
        out = out.join(part, "snapshot_id", "left")
    return out.select(
        "snapshot_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("n_responses", "n_failed", "n_incomplete", "n_objects", "n_layers",
                    "n_packages")])


def _with_audits(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Object responses and snapshots, those of audits included."""
    read = lambda name: responses.read_table(spark, tables_dir, name)
    return (read("object_responses").unionByName(read("audit_responses")),
            read("fw_snapshots").unionByName(read("audit_snapshots")))


def host_address_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts whose IPv4 address changed between consecutive snapshots, audit collections included."""
    stored, snapshots = _with_audits(spark, tables_dir)
    return fleet.host_address_drift(obj.ingest_object_pages(stored.where("command = 'show-hosts'")), snapshots)


def object_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields of which objects were edited between consecutive snapshots, and by whom;
    audit collections included."""
    stored, snapshots = _with_audits(spark, tables_dir)
    return fleet.object_edits(obj.ingest_object_pages(stored), snapshots)


def address_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which network lies within which and how many hosts each one holds, audit collections included."""
    stored, _ = _with_audits(spark, tables_dir)
    found = listed(obj.ingest_object_pages(obj.of_kinds(stored, ("host", "network"))))
    return plan.address_plan(found.where("kind = 'network'"), found.where("kind = 'host'"))


def rule_hit_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much traffic each rule matched since the server's previous snapshot."""
    inp = Inputs(spark, tables_dir, dictionaries=False)
    rules = flatten_sections(inp.nodes).where(F.col("node_type") == RULE).select(
        "snapshot_id", "layer", "ord", F.col("uid").alias("rule_uid"), F.col("name").alias("rule_name"))
    return fleet.rule_hit_trend(rules, inp.table("rule_hits"), inp.snapshots)

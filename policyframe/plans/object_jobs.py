"""Object reports: each job reads the stored tables under ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyframe.operators import exposure, membership, merging, objects, sections, views
from policyframe.plans.inputs import Inputs
from policyframe.sinks.tables import report_dir, write_table
from policyframe.sources import rulebase as rb
from policyframe.sources.objects import ingest_object_pages as ingest
from policyframe.sources.objects import of_kinds
from policyframe.sources.responses import set_aside


def ingest_object_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed row per listed or looked-up object per snapshot, with its JSON text.

    Writes them to ``objects``, a table partitioned by snapshot and kind that reports can
    read as ``objects_dir``, and responses without a usable answer to ``set_aside``.
    """
    path = report_dir(spark, "ingest_object_pages", out_dir)
    inp = Inputs(spark, tables_dir)
    set_aside(inp.table("object_responses")).write.mode("overwrite").parquet(f"{path}/set_aside")
    return write_table(inp.objects, f"{path}/objects", ["snapshot_id", "kind"], ["uid"])


def objects_of_kind(spark: SparkSession, tables_dir: str, kind: str = "host") -> DataFrame:
    """All objects of one kind across every snapshot."""
    return objects.objects_of_kind(Inputs(spark, tables_dir).objects_of(objects.normalise_kind(kind)), kind).select(
        "snapshot_id", "uid", "name", "type")


def lookup_by_name(spark: SparkSession, tables_dir: str, name: str = "Standard",
                   kind: str | None = None) -> DataFrame:
    """Objects and packages named exactly ``name`` in every snapshot."""
    inp = Inputs(spark, tables_dir)
    return objects.lookup_by_name(inp.objects, inp.packages, name, kind)


def search_objects(spark: SparkSession, tables_dir: str, text: str = "audit") -> DataFrame:
    """Objects whose name, tag names or comments contain ``text``, ignoring case."""
    return objects.search_objects(Inputs(spark, tables_dir).objects, text)


def services_by_protocol(spark: SparkSession, tables_dir: str,
                         protocols=("tcp", "udp", "icmp", "icmp6", "sctp", "other", "dce-rpc",
                                    "rpc", "gtp", "citrix-tcp", "compound-tcp")) -> DataFrame:
    """Services of the chosen protocols across snapshots."""
    return objects.services_by_protocol(Inputs(spark, tables_dir).objects_of("service"), protocols)


def select_fields(spark: SparkSession, tables_dir: str,
                  fields="name, type, comments, ipv4-address, subnet, creator") -> DataFrame:
    """Chosen top-level fields of every object as text; ``N/A`` for an absent key."""
    return views.select_fields(Inputs(spark, tables_dir).objects, fields)


def preset_view(spark: SparkSession, tables_dir: str, preset: str = "hosts") -> DataFrame:
    """An object report with one of the ten named column sets."""
    inp = Inputs(spark, tables_dir)
    if preset == "unused":
        unused = membership.unused_objects(inp.objects, inp.nodes, inp.dictionary, inp.packages)
        return views.preset_view(inp.objects, preset, unused)
    return views.preset_view(inp.objects_of(views.preset_kind(preset)), preset)


def audit_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creator, times, last modifier and validation state of every object."""
    return objects.audit_fields(Inputs(spark, tables_dir).objects)


def network_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed network's subnet and prefix length, IPv4 preferred."""
    return objects.network_address(Inputs(spark, tables_dir).objects_of("network"))


def updatable_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updatable objects with feed fields from the top level or additional properties."""
    return objects.updatable_content(Inputs(spark, tables_dir).objects_of("updatable-object"))


def name_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every object's embedded groups, tags and members as names."""
    return objects.name_lists(Inputs(spark, tables_dir).objects)


def report_of(inp: Inputs, kind: str) -> DataFrame:
    """The common report of one kind; only groups need the names of all other objects."""
    kind = objects.normalise_kind(kind)
    return views.object_report(inp.objects if kind == "group" else inp.objects_of(kind), kind)


def object_report(spark: SparkSession, tables_dir: str, kind: str = "host", out_dir: str | None = None,
                  objects_dir: str | None = None) -> DataFrame:
    """The common report fields of every listed object of ``kind``, written as one folder per snapshot.

    With ``objects_dir`` the objects come from a table that :func:`ingest_object_pages` wrote.
    """
    report = report_of(Inputs(spark, tables_dir, objects_dir=objects_dir), kind).select(*views.REPORT_COLUMNS)
    return write_table(report, report_dir(spark, "object_report", out_dir), ["snapshot_id"], ["uid"])


def render_cells(spark: SparkSession, tables_dir: str, kind: str = "group") -> DataFrame:
    """The object report as CSV text cells."""
    rep = report_of(Inputs(spark, tables_dir), kind)
    return views.render_cells(rep, ["snapshot_id", "uid", "name", "groups", "tags", "members",
                                    "mask_length"])


def preview(spark: SparkSession, tables_dir: str, kind: str = "host", n: int = 100) -> DataFrame:
    """A bounded console preview of the object report of ``kind``."""
    return views.preview(report_of(Inputs(spark, tables_dir), kind), n)


def discover_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The selectable field names of each listing, in first-seen order."""
    return views.discover_fields(Inputs(spark, tables_dir).objects)


def resolve_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed group's direct members as names, in stored order."""
    return membership.resolve_members(Inputs(spark, tables_dir).objects).select(
        "snapshot_id", "uid", "name", "members", "n_dangling")


def group_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every object, the groups that hold it directly."""
    return membership.group_membership(Inputs(spark, tables_dir).objects)


def transitive_group_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every uid reachable from a group through nested membership."""
    return membership.transitive_group_members(Inputs(spark, tables_dir).objects)


def empty_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups with no resolvable member."""
    return membership.empty_groups(Inputs(spark, tables_dir).objects)


def unused_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts, networks, groups and services nothing in their snapshot refers to."""
    inp = Inputs(spark, tables_dir)
    return membership.unused_objects(inp.objects, inp.nodes, rb.dictionary(inp.pages), inp.packages)


def object_cleanup_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything that can be deleted from a server: unused objects first, then what only they used."""
    inp = Inputs(spark, tables_dir)
    return membership.cleanup_plan(inp.objects, inp.nodes, rb.dictionary(inp.pages), inp.packages)


def object_rule_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every object, the rules and policies that refer to it directly."""
    inp = Inputs(spark, tables_dir, dictionaries=False)
    return membership.object_rule_usage(inp.objects, inp.nodes, inp.occurrences)


def duplicate_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts of one snapshot sharing an IPv4 address."""
    return membership.duplicate_addresses(Inputs(spark, tables_dir).objects_of("host"))


def name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names used by several objects of a snapshot, ignoring case and outer spaces."""
    return membership.name_collisions(Inputs(spark, tables_dir).objects)


def service_port_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services that share snapshot, protocol and port under different names."""
    return objects.service_port_conflicts(Inputs(spark, tables_dir).objects_of("service"))


def host_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every host, how many accepting rules reach it, and how many from anywhere;
    audit collections included."""
    inp = Inputs(spark, tables_dir)
    audit = inp.table("audit_responses")
    found = inp.keep(objects.listed(ingest(inp.table("object_responses").unionByName(audit))))
    pages = inp.keep(rb.rulebase_pages(inp.table("rulebase_responses").unionByName(audit)))
    hosts = found.where("kind = 'host'").select(
        "snapshot_id", "uid", "name", F.get_json_object("doc", "$.ipv4-address").alias("ipv4_address"))
    known = inp.keep(exposure.definitions(found, rb.dictionary(pages)))
    return exposure.host_exposure(hosts, known, sections.layer_nodes(rb.entries(pages)))


def duplicate_host_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every list to edit so that hosts sharing an address become one host; audit collections included."""
    inp = Inputs(spark, tables_dir)
    audit = inp.table("audit_responses")
    found = objects.listed(ingest(of_kinds(inp.table("object_responses").unionByName(audit), ("host", "group"))))
    pages = inp.keep(rb.rulebase_pages(inp.table("rulebase_responses").unionByName(audit)))
    return merging.host_merge(found, sections.layer_nodes(rb.entries(pages)), rb.dictionary(pages))

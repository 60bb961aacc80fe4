"""Object listings and lookups → one typed row per object per snapshot.

``show-hosts`` and the other plural commands return pages of objects; the
singular commands return one object by name. A looked-up object only adds a
row when no listing of its snapshot already has its uid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyframe import schemas
from policyframe.session import checkpoint_dir
from policyframe.sources.responses import newest_order, one_copy_per_request, page_offset, sized

# Listing command → object kind. Services are listed per protocol with
# ``show-services-<protocol>``.
LISTING_KINDS = {
    "show-hosts": "host",
    "show-networks": "network",
    "show-groups": "group",
    "show-simple-gateways": "simple-gateway",
    "show-simple-clusters": "simple-cluster",
    "show-updatable-objects-repository-content": "updatable-object",
}

# Single-object command → object kind.
LOOKUP_KINDS = {
    "show-host": "host",
    "show-network": "network",
    "show-group": "group",
    "show-simple-gateway": "simple-gateway",
    "show-simple-cluster": "simple-cluster",
}

# The service protocols a server lists, each with its own command.
SERVICE_PROTOCOLS = (
    "tcp", "udp", "icmp", "icmp6", "sctp", "other", "dce-rpc", "rpc", "gtp",
    "citrix-tcp", "compound-tcp",
)

OBJECT_COLUMNS = ["snapshot_id", "kind", "protocol", "uid", "name", "type", "offset", "pos",
                  "doc"]


def _case(mapping: dict, column: str) -> Column:
    expr = None
    for key, value in mapping.items():
        cond = F.col(column) == key
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def listing_kind() -> Column:
    """The object kind of a listing command, null for other commands."""
    return _case(LISTING_KINDS, "command").when(
        F.col("command").startswith("show-services-"), F.lit("service"))


def service_protocol() -> Column:
    """The protocol of a ``show-services-<protocol>`` command, else null."""
    return F.when(F.col("command").startswith("show-services-"),
                  F.expr("substring(command, 15)"))


# The rows of ``ingest_object_pages``, for tables that keep them.
OBJECT_SCHEMA = ("snapshot_id STRING, kind STRING, protocol STRING, uid STRING, name STRING, "
                 "type STRING, offset BIGINT, pos INT, doc STRING")


def stored_objects(spark: SparkSession, path: str) -> DataFrame:
    """The objects table at ``path``, partitioned by snapshot and kind."""
    return spark.read.schema(OBJECT_SCHEMA).parquet(path).select(*OBJECT_COLUMNS)


def of_kinds(responses: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """The responses that list or look up objects of ``kinds``; the scan skips all others."""
    commands = [command for mapping in (LISTING_KINDS, LOOKUP_KINDS)
                for command, kind in mapping.items() if kind in kinds]
    wanted = F.col("command").isin(*commands)
    return responses.where(wanted | F.col("command").startswith("show-services-") if "service" in kinds else wanted)


def object_pages(responses: DataFrame) -> DataFrame:
    """200 listing pages, one copy per request, with their objects as JSON texts."""
    listing = responses.filter((F.col("status") == 200) & listing_kind().isNotNull()).select(
        "snapshot_id", "command", "req_name", page_offset().alias("req_offset"),
        "fetched_at", "response_id", "body")

    def parse(rows: DataFrame) -> DataFrame:
        parsed = rows.withColumn("page", F.from_json("body", schemas.LISTING_PAGE)).drop("body")
        return parsed.filter(F.col("page.objects").isNotNull())

    return one_copy_per_request(
        listing, ["snapshot_id", "command", "req_name", "req_offset"], parse, ["page"])


def ingest_object_pages(responses: DataFrame) -> DataFrame:
    """One row per listed object per snapshot, plus looked-up objects no listing has.

    ``offset`` and ``pos`` locate the object in its listing (page offset and
    0-based index); an object listed twice keeps its first place. ``doc`` is
    the object's JSON text. The objects are written once as they are read; which
    ones to leave out is found from their uids and places.
    """
    checkpoint_dir(responses.sparkSession)
    pages = object_pages(responses)
    listed = pages.select(
        "snapshot_id", "command", "req_name", F.col("req_offset").alias("offset"),
        F.posexplode("page.objects").alias("pos", "doc"))
    listed = listed.withColumn("id", F.from_json("doc", schemas.IDENTITY)).where("id.uid is not null")
    listed = listed.select(
        "snapshot_id", listing_kind().alias("kind"), service_protocol().alias("protocol"),
        "id.uid", "id.name", "id.type", "offset", "pos", "doc",
        F.struct("offset", "pos", "command", "req_name").alias("place")).checkpoint()
    places = listed.groupBy("snapshot_id", "uid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("place").alias("_first")).where("_n > 1").drop("_n")
    listed = (listed.join(sized(places), ["snapshot_id", "uid"], "left")
              .where("_first is null or place = _first"))

    lookups = responses.filter(
        (F.col("status") == 200) & F.col("command").isin(*LOOKUP_KINDS))
    lookups = lookups.select(
        "snapshot_id", _case(LOOKUP_KINDS, "command").alias("kind"),
        F.lit(None).cast("string").alias("protocol"),
        F.from_json("body", schemas.IDENTITY).alias("id"),
        F.lit(None).cast("bigint").alias("offset"), F.lit(None).cast("int").alias("pos"),
        F.col("body").alias("doc"), "fetched_at", "response_id")
    kept = ["kind", "protocol", "name", "type", "offset", "pos", "doc"]
    lookups = lookups.where("id.uid is not null").select("*", "id.*").groupBy("snapshot_id", "uid").agg(
        F.max_by(F.struct(*kept), newest_order()).alias("_newest")).select("snapshot_id", "uid", "_newest.*")
    lookups = lookups.join(listed.select("snapshot_id", "uid"), ["snapshot_id", "uid"],
                           "left_anti").checkpoint()
    return listed.select(*OBJECT_COLUMNS).unionByName(lookups.select(*OBJECT_COLUMNS))


def with_fields(objects: DataFrame) -> DataFrame:
    """Adds ``o``: the object's report fields parsed from ``doc``."""
    return objects.withColumn("o", F.from_json("doc", schemas.OBJECT_FIELDS))

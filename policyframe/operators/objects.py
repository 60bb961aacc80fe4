"""Object reports: kinds, lookups, text search, field projection and presets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.functions.columns import element_names, folded
from policyframe.sources.objects import SERVICE_PROTOCOLS, with_fields

KINDS = ("host", "network", "group", "service", "simple-gateway", "simple-cluster",
         "updatable-object")

# The report name of each kind, as the command line spells it.
KIND_ALIASES = {
    "hosts": "host", "networks": "network", "groups": "group", "services": "service",
    "gateways": "simple-gateway", "simple-gateways": "simple-gateway",
    "clusters": "simple-cluster", "simple-clusters": "simple-cluster",
    "updatable": "updatable-object", "updatable-objects": "updatable-object",
}

AUDIT_FIELDS = ("last-modify-time", "last-modifier", "creation-time", "creator")

NOT_AVAILABLE = "N/A"


def normalise_kind(kind: str) -> str:
    k = KIND_ALIASES.get(kind, kind)
    if k not in KINDS:
        raise ValueError(f"unknown object kind {kind!r}; choose one of {', '.join(KINDS)}")
    return k


def listed(objects: DataFrame) -> DataFrame:
    """Objects that came from a listing page (not from a single-object lookup)."""
    return objects.filter(F.col("offset").isNotNull())


def objects_of_kind(objects: DataFrame, kind: str) -> DataFrame:
    return objects.filter(F.col("kind") == normalise_kind(kind))


def lookup_by_name(objects: DataFrame, packages: DataFrame, name: str,
                   kind: str | None = None) -> DataFrame:
    """Objects and packages whose name equals ``name`` exactly, per snapshot."""
    cand = objects.select("snapshot_id", "uid", "kind", "name", "type").unionByName(
        packages.select("snapshot_id", "uid", F.lit("package").alias("kind"), "name", "type"))
    out = cand.filter(F.col("name") == F.lit(name))
    if kind is not None:
        k = "package" if kind in ("package", "packages") else normalise_kind(kind)
        out = out.filter(F.col("kind") == k)
    return out


def _contains_ci(c: Column, needle: str) -> Column:
    return F.coalesce(F.contains(folded(c), folded(F.lit(needle))), F.lit(False))


def search_objects(objects: DataFrame, text: str | None) -> DataFrame:
    """Objects whose name, tag names or comments hold ``text`` as a literal, ignoring case.

    ``matched_in`` is the first of name, tags, comments that matches.
    """
    o = with_fields(objects)
    if not text:
        return o.select("snapshot_id", "uid", "name", F.lit(None).cast("string").alias("matched_in"))
    tags = element_names(F.col("o.tags"))
    in_name = _contains_ci(F.col("name"), text)
    in_tags = F.exists(tags, lambda t: _contains_ci(t, text))
    in_comments = _contains_ci(F.col("o.comments"), text)
    matched = (F.when(in_name, "name").when(in_tags, "tags").when(in_comments, "comments"))
    return (o.select("snapshot_id", "uid", "name", matched.alias("matched_in"))
            .filter(F.col("matched_in").isNotNull()))


def services_of(objects: DataFrame, protocols) -> DataFrame:
    """Services listed for the chosen protocols. An empty or unknown choice is an error."""
    chosen = [protocols] if isinstance(protocols, str) else list(protocols or [])
    if not chosen:
        raise ValueError("choose at least one service protocol")
    unknown = [p for p in chosen if p not in SERVICE_PROTOCOLS]
    if unknown:
        raise ValueError(f"unknown service protocol(s) {unknown}; allowed: "
                         f"{', '.join(SERVICE_PROTOCOLS)}")
    return objects.filter((F.col("kind") == "service") & F.col("protocol").isin(*chosen))


def services_by_protocol(objects: DataFrame, protocols) -> DataFrame:
    """Services of the chosen protocols with their port and session settings."""
    o = with_fields(services_of(objects, protocols))
    return o.select("snapshot_id", "uid", "protocol", "name", F.col("o.port").alias("port"),
                    F.col("o.match-for-any").alias("match_for_any"),
                    F.col("o.session-timeout").alias("session_timeout"))


def field_map() -> Column:
    """The object's top-level fields as text (nested values as JSON text)."""
    return F.from_json("doc", "map<string,string>")


def field_value(m: Column, field: str) -> Column:
    """One field as text: ``N/A`` when the key is absent, null when it is JSON null."""
    return F.when(F.map_contains_key(m, F.lit(field)), F.try_element_at(m, F.lit(field))) \
        .otherwise(F.lit(NOT_AVAILABLE))


def meta_value(field: str) -> Column:
    """An audit field lifted out of ``meta-info`` (times as their iso-8601 text)."""
    meta = F.col("o.meta-info")
    if field.endswith("-time"):
        return meta[field]["iso-8601"]
    return meta[field]


def audit_fields(objects: DataFrame) -> DataFrame:
    o = with_fields(objects)
    return o.select("snapshot_id", "uid",
                    meta_value("creator").alias("creator"),
                    meta_value("creation-time").alias("creation_time"),
                    meta_value("last-modifier").alias("last_modifier"),
                    meta_value("last-modify-time").alias("last_modify_time"),
                    F.col("o.meta-info.validation-state").alias("validation_state"))


def subnet() -> Column:
    return F.coalesce(F.col("o.subnet4"), F.col("o.subnet6"))


def mask_length() -> Column:
    """A prefix length: ``mask-length4``, else ``mask-length6``."""
    return F.coalesce(F.col("o.mask-length4"), F.col("o.mask-length6"))


def network_address(objects: DataFrame) -> DataFrame:
    o = with_fields(listed(objects).filter(F.col("kind") == "network"))
    family = F.when(F.col("o.subnet4").isNotNull(), 4).when(F.col("o.subnet6").isNotNull(), 6)
    return o.select("snapshot_id", "uid", "name", subnet().alias("subnet"),
                    mask_length().cast("int").alias("mask_length"),
                    family.cast("int").alias("family"))


UPDATABLE_FIELDS = ("uri", "info-text", "description", "info-url")


def updatable_value(field: str) -> Column:
    """A feed field from the top level if present, else from ``additional-properties``,
    else ``N/A``."""
    top = F.col("_m")
    extra = F.col("_extra")
    return (F.when(F.map_contains_key(top, F.lit(field)), F.try_element_at(top, F.lit(field)))
            .when(F.coalesce(F.map_contains_key(extra, F.lit(field)), F.lit(False)),
                  F.try_element_at(extra, F.lit(field)))
            .otherwise(F.lit(NOT_AVAILABLE)))


def updatable_content(objects: DataFrame) -> DataFrame:
    o = listed(objects).filter(F.col("kind") == "updatable-object")
    o = o.withColumn("_m", field_map()).withColumn(
        "_extra", F.from_json(F.try_element_at(F.col("_m"), F.lit("additional-properties")),
                              "map<string,string>"))
    return o.select(
        "snapshot_id", "uid",
        F.try_element_at("_m", F.lit("name-in-updatable-objects-repository")).alias("repo_name"),
        F.try_element_at("_m", F.lit("uid-in-updatable-objects-repository")).alias("repo_uid"),
        *[updatable_value(f).alias(f.replace("-", "_")) for f in UPDATABLE_FIELDS])


def name_lists(objects: DataFrame) -> DataFrame:
    """Embedded groups, tags and members as names; a bare uid element is kept as is."""
    o = with_fields(objects)
    return o.select("snapshot_id", "uid",
                    element_names(F.col("o.groups")).alias("groups"),
                    element_names(F.col("o.tags")).alias("tags"),
                    element_names(F.col("o.members")).alias("members"))


def service_port_conflicts(objects: DataFrame) -> DataFrame:
    """Services of one snapshot, protocol and port text that bear two or more names."""
    services = services_by_protocol(objects, SERVICE_PROTOCOLS).dropna(subset=["port", "name"])
    same = services.groupBy("snapshot_id", "protocol", "port").agg(
        F.array_sort(F.collect_set(F.struct("uid", "name"))).alias("s"),
        F.min("name").alias("first"), F.max("name").alias("last"))
    return same.where("first != last").select(
        "snapshot_id", "protocol", "port", F.size("s").cast("bigint").alias("n_services"),
        F.col("s.uid").alias("uids"), F.col("s.name").alias("names"))

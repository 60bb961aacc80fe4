"""Object report views: the common report, presets, chosen fields, field discovery,
console preview and text cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from policyframe import schemas
from policyframe.functions.columns import element_names, text_cell
from policyframe.operators import membership
from policyframe.operators.objects import (AUDIT_FIELDS, NOT_AVAILABLE, UPDATABLE_FIELDS,
                                           field_map, field_value, listed, mask_length,
                                           meta_value, normalise_kind, subnet, updatable_value)
from policyframe.sources.objects import LISTING_KINDS, with_fields

REPORT_COLUMNS = ["snapshot_id", "uid", "name", "type", "comments", "color", "groups", "tags",
                  "members", "ipv4_address", "subnet", "mask_length", "creator",
                  "last_modifier"]


def object_report(objects: DataFrame, kind: str) -> DataFrame:
    """One row per listed object of ``kind`` per snapshot with the common report fields.

    Members given as bare UIDs are named from the snapshot's listings; unknown
    ones are dropped. Text is copied unchanged.
    """
    k = normalise_kind(kind)
    rows = with_fields(listed(objects).filter(F.col("kind") == k))
    members = membership.resolve_members(rows, known=listed(objects)).select(
        "snapshot_id", "uid", F.col("members").alias("_members"))
    rows = rows.join(members, ["snapshot_id", "uid"], "left")
    return rows.select(
        "snapshot_id", "uid", "name", "type", F.col("o.comments").alias("comments"),
        F.col("o.color").alias("color"), element_names(F.col("o.groups")).alias("groups"),
        element_names(F.col("o.tags")).alias("tags"),
        F.coalesce("_members", F.array().cast("array<string>")).alias("members"),
        F.col("o.ipv4-address").alias("ipv4_address"), subnet().alias("subnet"),
        mask_length().cast("int").alias("mask_length"),
        meta_value("creator").alias("creator"),
        meta_value("last-modifier").alias("last_modifier"),
        "offset", "pos")


def render_cells(report: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every column as CSV text: lists joined by newline, booleans True/False,
    integers in decimal, null as ''."""
    cols = columns or report.columns
    types = dict(report.dtypes)
    return report.select(*[text_cell(F.col(f"`{c}`"), types[c]).alias(c) for c in cols])


_AUDIT = list(AUDIT_FIELDS)

# The ten default column sets of the object reports, with the objects each shows.
PRESETS = {
    "hosts": ("host", ["name", "type", "ipv4-address", "groups", "icon", "color", "comments",
                       "tags", "uid"]),
    "networks": ("network", ["name", "type", "subnet", "subnet-mask", "groups", "icon", "color",
                             "comments", "tags", "uid"]),
    "groups": ("group", ["name", "type", "groups", "members", "icon", "color", "comments",
                         "tags", "uid"]),
    "unused": (None, ["name", "type", "groups", "comments", "tags", "uid", *_AUDIT]),
    "services": ("service", ["name", "type", "port", "groups", "match-for-any",
                             "session-timeout", "icon", "color", "comments", "tags", "uid",
                             *_AUDIT]),
    "updatable": ("updatable-object", ["name-in-updatable-objects-repository", "uri",
                                       "info-text", "description", "info-url",
                                       "uid-in-updatable-objects-repository", *_AUDIT]),
    "gateways": ("simple-gateway", ["name", "uid", "type", "platform", "os-name", "version",
                                    "ipv4-address", "sic-state", *_AUDIT]),
    "clusters": ("simple-cluster", ["name", "uid", "type", "platform", "os-name", "version",
                                    "ipv4-address", *_AUDIT]),
    "host": ("host", ["name", "uid", "type", "comments", "ipv4-address", *_AUDIT]),
    "group": ("group", ["name", "uid", "type", "comments", "members", *_AUDIT]),
}


def report_value(field: str) -> Column:
    """One report field of an object as text; ``_m`` is its field map, ``o`` its parsed
    fields. Lists of embedded objects give their names, one per line."""
    if field in ("groups", "tags", "members"):
        names = F.array_join(element_names(F.col(f"o.{field}")), "\n")
        return F.when(~F.map_contains_key("_m", F.lit(field)), F.lit(NOT_AVAILABLE)) \
            .when(F.col(f"o.{field}").isNotNull(), names)
    if field == "subnet":
        return subnet()
    if field == "subnet-mask":
        return mask_length().cast("string")
    if field in AUDIT_FIELDS:
        return meta_value(field)
    if field in UPDATABLE_FIELDS:
        return updatable_value(field)
    return field_value(F.col("_m"), field)


def _with_maps(df: DataFrame) -> DataFrame:
    df = with_fields(df).withColumn("_m", field_map())
    return df.withColumn("_extra", F.from_json(
        F.try_element_at(F.col("_m"), F.lit("additional-properties")), "map<string,string>"))


def preset_kind(preset: str) -> str | None:
    """The kind of object a preset shows; None for ``unused``."""
    if preset not in PRESETS:
        raise ValueError(f"unknown preset {preset!r}; choose one of {', '.join(PRESETS)}")
    return PRESETS[preset][0]


def preset_view(objects: DataFrame, preset: str, unused: DataFrame | None = None) -> DataFrame:
    """An object report with one of the ten named column sets.

    ``unused`` supplies the objects of the ``unused`` preset.
    """
    kind, fields = preset_kind(preset), PRESETS[preset][1]
    if kind is None:
        if unused is None:
            raise ValueError("the unused preset needs the unused objects")
        rows = objects.join(unused.select("snapshot_id", "uid"), ["snapshot_id", "uid"],
                            "left_semi")
    else:
        rows = objects.filter(F.col("kind") == kind)
    rows = _with_maps(rows)
    key = [] if "uid" in fields else ["uid"]
    return rows.select("snapshot_id", *key, *[report_value(f).alias(f) for f in fields])


def selectable_fields(objects: DataFrame) -> list[str]:
    """Names a field list may use: every top-level key seen, the audit fields and the
    derived network fields. Collects only the distinct names, never rows."""
    keys = (objects.select(F.explode(F.json_object_keys("doc")).alias("k")).distinct()
            .orderBy("k").collect())
    names = [r["k"] for r in keys]
    extra = [f for f in (*AUDIT_FIELDS, "subnet", "subnet-mask", *UPDATABLE_FIELDS)
             if f not in names]
    return names + extra


def parse_field_list(fields) -> list[str] | None:
    """``"name, type"`` or a list → field names with spaces dropped; None or 'all' → None."""
    if fields is None:
        return None
    if isinstance(fields, str):
        if fields.strip().lower() == "all":
            return None
        fields = fields.split(",")
    return [f.replace(" ", "") for f in fields if f.replace(" ", "")]


def select_fields(objects: DataFrame, fields=None) -> DataFrame:
    """Chosen top-level fields of each object as text, in the order asked.

    An absent key gives ``N/A`` and a JSON null stays null. An unknown field
    is an error that lists the allowed ones. ``None`` or ``"all"`` selects
    every selectable field.
    """
    allowed = selectable_fields(objects)
    chosen = parse_field_list(fields)
    if chosen is None:
        chosen = allowed
    unknown = [f for f in chosen if f not in allowed]
    if unknown:
        raise ValueError(f"unknown field(s) {unknown}; allowed: {', '.join(allowed)}")
    rows = _with_maps(objects)
    key = [c for c in ("uid", "kind") if c not in chosen]
    return rows.select("snapshot_id", *key, *[report_value(f).alias(f) for f in chosen])


def discover_fields(objects: DataFrame) -> DataFrame:
    """The selectable fields of each listing in first-seen order, then the audit fields.

    Per snapshot and listing command, keys are ranked by the first object
    holding them (offset, position) and their place in it; the four audit
    fields follow with the next ranks when not already present.
    """
    rows = listed(objects)
    command = F.when(F.col("kind") == "service", F.concat(F.lit("show-services-"), F.col("protocol")))
    for cmd, kind in LISTING_KINDS.items():
        command = command.when(F.col("kind") == kind, F.lit(cmd))
    keys = rows.select("snapshot_id", command.alias("command"), "offset", "pos",
                       F.posexplode(F.json_object_keys("doc")).alias("kpos", "field"))
    first = keys.groupBy("snapshot_id", "command", "field").agg(
        F.min(F.struct("offset", "pos", "kpos")).alias("seen"))
    w = Window.partitionBy("snapshot_id", "command").orderBy("seen")
    ranked = first.withColumn("rank", F.row_number().over(w))
    tops = ranked.groupBy("snapshot_id", "command").agg(F.max("rank").alias("top"))
    audit = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(f).alias("field"))
                      for i, f in enumerate(AUDIT_FIELDS)])
    extra = (tops.select("snapshot_id", "command", "top", F.explode(audit).alias("a"))
             .select("snapshot_id", "command", "top", "a.i", "a.field")
             .join(first.select("snapshot_id", "command", "field"),
                   ["snapshot_id", "command", "field"], "left_anti"))
    w2 = Window.partitionBy("snapshot_id", "command").orderBy("i")
    extra = extra.withColumn("rank", F.col("top") + F.row_number().over(w2))
    return (ranked.select("snapshot_id", "command", "field", "rank")
            .unionByName(extra.select("snapshot_id", "command", "field", "rank"))
            .withColumn("rank", F.col("rank").cast("int")))


def preview(report: DataFrame, n: int = 100) -> DataFrame:
    """Up to ``n`` rows of a report ordered by snapshot, offset and position: all of them
    when there are at most ``n``, else the first ``n // 2`` and the last ``n - n // 2``.

    Both ends are top-k plans (``orderBy().limit()``), so only 2·k rows ever
    reach a single task; ``total`` comes from a distributed count.
    """
    order = [F.col("snapshot_id"), F.col("offset"), F.col("pos"), F.col("uid")]
    total = report.count()
    head_n = total if total <= n else n // 2
    tail_n = 0 if total <= n else n - n // 2
    head = report.orderBy(*order).limit(head_n)
    head = head.withColumn("row_number", F.row_number().over(Window.orderBy(*order)))
    parts = head
    if tail_n:
        desc = [c.desc() for c in order]
        tail = report.orderBy(*desc).limit(tail_n)
        tail = tail.withColumn("row_number",
                               F.lit(total + 1) - F.row_number().over(Window.orderBy(*desc)))
        parts = head.unionByName(tail)
    return parts.select(F.col("row_number").cast("bigint"), "snapshot_id", "uid", "name",
                        F.lit(total).cast("bigint").alias("total"),
                        F.lit(total > n).alias("truncated"))


def field_columns(found: DataFrame, objects: DataFrame, known: DataFrame, fields) -> tuple[DataFrame, dict[str, Column]]:
    """``found`` prepared, and the chosen fields as text columns of it, by name and in the order asked.

    ``groups``, ``tags`` and ``members`` are names, one per line; ``known`` holds the
    objects that name members given by uid. Any key that one of ``objects`` has may be
    chosen, for updatable ones also those in ``additional-properties``. An unknown field
    is an error that lists the allowed ones.
    """
    extra = objects.where("kind = 'updatable-object'").select(
        F.get_json_object("doc", "$.additional-properties").alias("doc"))
    declared = StructType.fromDDL(schemas.OBJECT_FIELDS).fieldNames()
    allowed = list(dict.fromkeys([*selectable_fields(objects.select("doc").unionByName(extra)), *declared]))
    chosen = parse_field_list(fields) or allowed
    if unknown := [f for f in chosen if f not in allowed]:
        raise ValueError(f"unknown field(s) {unknown}; allowed: {', '.join(allowed)}")
    found = _with_maps(found)
    if "members" in chosen:
        members = membership.resolve_members(found, known=known).select(
            "snapshot_id", "uid", F.array_join("members", "\n").alias("_members"))
        found = found.join(members, ["snapshot_id", "uid"], "left")

    def value(field: str) -> Column:
        if field == "members":
            return F.coalesce("_members", F.lit(""))
        if field in ("groups", "tags"):
            return F.array_join(element_names(F.col(f"o.{field}")), "\n")
        if field in (*AUDIT_FIELDS, "subnet", "subnet-mask"):
            return report_value(field)
        return F.when(F.col("kind") == "updatable-object", updatable_value(field)).otherwise(report_value(field))

    return found, {f: value(f) for f in chosen}


def object_fields(objects: DataFrame, rows: DataFrame, fields) -> DataFrame:
    """``snapshot_id`` and the chosen fields, as text, of the objects in ``rows(snapshot_id, uid)``."""
    found = objects.join(rows.select("snapshot_id", "uid").distinct(), ["snapshot_id", "uid"], "left_semi")
    found, columns = field_columns(found, objects, listed(objects), fields)
    return found.select("snapshot_id", *[c.alias(f) for f, c in columns.items()])

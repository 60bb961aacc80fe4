"""Rulebase pages → ordered top-level entries and dictionary items.

Each ``show-access-rulebase`` answer is one page of a layer: up to 100 rules
of a root layer or 50 of an inline layer, the sections holding them, and the
``objects-dictionary`` of every object the page's rules refer to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe import schemas
from policyframe.sources.responses import one_copy_per_request, page_offset


def rulebase_pages(responses: DataFrame, dictionaries: bool | tuple[str, ...] = True) -> DataFrame:
    """200 rulebase pages, one copy per request, parsed.

    Without ``dictionaries``, the larger part of a page is neither shuffled nor
    written; jobs that only read rules do without. Given names keep only the items
    that have one of them.

    Columns: ``snapshot_id``, ``layer`` (the layer name asked for),
    ``layer_uid`` (the body's uid), ``offset`` and the parsed ``page``.
    """
    ok = responses.filter(
        (F.col("status") == 200) & (F.col("command") == "show-access-rulebase")).select(
        "snapshot_id", F.col("req_name").alias("layer"), page_offset().alias("offset"),
        "fetched_at", "response_id", "body")

    def parse(rows: DataFrame) -> DataFrame:
        parsed = rows.withColumn("page", F.from_json("body", schemas.RULEBASE_PAGE)).drop("body")
        parsed = parsed.filter(F.col("page.rulebase").isNotNull()
                               | F.col("page.objects-dictionary").isNotNull())
        if not dictionaries:
            return parsed.withColumn("page", F.col("page").dropFields("`objects-dictionary`"))
        if dictionaries is True:
            return parsed
        named = F.filter("page.objects-dictionary", lambda d: F.get_json_object(d, "$.name").isin(*dictionaries))
        return parsed.withColumn("page", F.col("page").withField("`objects-dictionary`", named))

    pages = one_copy_per_request(ok, ["snapshot_id", "layer", "offset"], parse, ["page"])
    return pages.select("snapshot_id", "layer", F.col("page.uid").alias("layer_uid"),
                        "offset", "page")


def entries(pages: DataFrame) -> DataFrame:
    """Top-level entries (rules and sections) of every page, with ``offset`` and ``pos``."""
    return pages.select("snapshot_id", "layer", "layer_uid", "offset",
                        F.posexplode("page.rulebase").alias("pos", "e"))


def dictionary(pages: DataFrame) -> DataFrame:
    """Dictionary items of every page, repeated items kept, with their JSON text."""
    items = pages.select("snapshot_id", "layer", "layer_uid", "offset",
                         F.posexplode("page.objects-dictionary").alias("pos", "doc"))
    items = items.withColumn("id", F.from_json("doc", schemas.IDENTITY))
    return items.select("snapshot_id", "layer", "layer_uid", "offset", "pos",
                        F.col("id.uid").alias("uid"), F.col("id.name").alias("name"),
                        F.col("id.type").alias("type"), "doc")


def layers(pages: DataFrame) -> DataFrame:
    """One row per stored layer of a snapshot, with its uid."""
    return pages.groupBy("snapshot_id", "layer").agg(F.max("layer_uid").alias("layer_uid"))


def ingest_rulebase_pages(pages: DataFrame) -> DataFrame:
    """Entries and dictionary items of every page as one table, told apart by ``part``."""
    ent = entries(pages).select(
        "snapshot_id", "layer", "layer_uid", F.lit("entry").alias("part"), "offset", "pos",
        F.col("e.type").alias("node_type"), F.col("e.uid").alias("uid"),
        F.col("e.name").alias("name"),
        F.when(F.col("e.type") == "access-section",
               F.coalesce(F.size("e.rulebase"), F.lit(0))).cast("int").alias("n_rules"))
    dic = dictionary(pages).select(
        "snapshot_id", "layer", "layer_uid", F.lit("dictionary").alias("part"), "offset", "pos",
        F.col("type").alias("node_type"), "uid", "name", F.lit(None).cast("int").alias("n_rules"))
    return ent.unionByName(dic)

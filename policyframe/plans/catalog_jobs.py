"""Catalog reports: the de-duplicated objects of each policy's rulebase pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyframe.operators import catalog
from policyframe.plans.inputs import Inputs
from policyframe.sinks.tables import report_dir, write_table


def catalog_of(inp: Inputs) -> DataFrame:
    return catalog.object_catalog(inp.catalog_items)


def object_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per snapshot and policy, one row per object uid its pages carry, first seen kept.

    Writes them to ``all_objects``, and to ``types`` one dataset of JSON lines per object
    type, which holds the objects of all policies in their order. As JSON leaves out what is
    null, each of these has only its populated columns, though all are written in one pass.
    """
    path = report_dir(spark, "object_catalog", out_dir)
    policy = ["snapshot_id", "policy"]
    rows = catalog_of(Inputs(spark, tables_dir)).select(*catalog.CATALOG_COLUMNS)
    written = write_table(rows, f"{path}/all_objects", policy, ["seq"])
    # A folder per policy and type would hold some thirty objects: the files would take longer than the rows.
    place = ["object_type", *policy, "seq"]
    (written.withColumn("object_type", F.col("type")).repartitionByRange(*place).sortWithinPartitions(*place)
     .write.mode("overwrite").partitionBy("object_type").json(f"{path}/types"))
    return written


def object_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct object types of each policy's catalog in first-seen order."""
    return catalog.object_types(Inputs(spark, tables_dir).catalog_items)


def populated_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per policy and type, the catalog columns holding at least one value."""
    return catalog.populated_columns(catalog_of(Inputs(spark, tables_dir)))


def type_table_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How wide each column of a policy's tables per object type must be to show its longest line."""
    return catalog.type_widths(catalog_of(Inputs(spark, tables_dir)))


def flatten_access_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access roles' networks, users, machines and remote-access clients as names."""
    return catalog.flatten_access_roles(Inputs(spark, tables_dir).catalog_items)


def flatten_exclusion_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups with exclusion: include and except as name lists."""
    return catalog.flatten_exclusion_groups(Inputs(spark, tables_dir).catalog_items)


def flatten_data_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-center queries: their data centers as a name list."""
    return catalog.flatten_data_centers(Inputs(spark, tables_dir).catalog_items)

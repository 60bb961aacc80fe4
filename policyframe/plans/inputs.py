"""The shared intermediate tables of one set of stored responses.

``Inputs`` builds each intermediate table at most once per job. The tables
that several branches of a report read (the parsed and de-duplicated pages,
the layer nodes, the ranked policy tree, the objects and the packages) are
written once with a reliable ``checkpoint()`` to the session's checkpoint
folder: each later branch reads the written rows instead of parsing the JSON
bodies again, the lineage stays short, and a lost executor never forces a
re-parse of the responses. Nothing is collected to the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyframe.operators import dictionary as dic
from policyframe.operators import report, resolve, sections, tree
from policyframe.sources import objects as obj
from policyframe.sources import packages as pk
from policyframe.sources import rulebase as rb
from policyframe.session import checkpoint_dir
from policyframe.sources.responses import read_table


class Inputs:
    """Lazily built tables over the responses stored under ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, max_depth: int = 1,
                 dictionaries: bool | tuple[str, ...] = True, objects_dir: str | None = None,
                 snapshots: DataFrame | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.max_depth = max_depth
        self.objects_dir = objects_dir  # an objects table to read instead of the stored responses
        self.only = snapshots  # (snapshot_id) of those to read, if not all
        self.dictionaries = dictionaries  # False for jobs that only read rules, or the item names a job needs

    def table(self, name: str) -> DataFrame:
        rows = read_table(self.spark, self.tables_dir, name)
        return rows if self.only is None else rows.join(self.only, "snapshot_id", "left_semi")

    def keep(self, df: DataFrame) -> DataFrame:
        """Writes ``df`` once to the checkpoint folder and returns the written table."""
        checkpoint_dir(self.spark)
        return df.checkpoint(eager=True)

    # Responses and parsed sources.
    @cached_property
    def snapshots(self) -> DataFrame:
        return self.table("fw_snapshots")

    @cached_property
    def objects(self) -> DataFrame:
        if self.objects_dir:
            return obj.stored_objects(self.spark, self.objects_dir)
        return obj.ingest_object_pages(self.table("object_responses"))  # has written its rows

    def objects_of(self, *kinds: str) -> DataFrame:
        """The objects of some kinds, without reading the listings of others."""
        if self.objects_dir:
            return self.objects.where(F.col("kind").isin(*kinds))
        return obj.ingest_object_pages(obj.of_kinds(self.table("object_responses"), kinds))

    @cached_property
    def packages(self) -> DataFrame:
        return self.keep(pk.ingest_packages(self.table("package_responses")))

    @cached_property
    def pages(self) -> DataFrame:
        return self.keep(rb.rulebase_pages(self.table("rulebase_responses"), self.dictionaries))

    @cached_property
    def entries(self) -> DataFrame:
        return rb.entries(self.pages)

    @cached_property
    def dictionary(self) -> DataFrame:
        # Every branch reads the items' uid, name and type: parse them once.
        return self.keep(rb.dictionary(self.pages))

    @cached_property
    def layers(self) -> DataFrame:
        return rb.layers(self.pages)

    @cached_property
    def nodes(self) -> DataFrame:
        return self.keep(sections.layer_nodes(self.entries))

    # Policies.
    @cached_property
    def policies(self) -> DataFrame:
        return tree.policies(self.packages, self.layers)

    @cached_property
    def expanded(self) -> tuple[DataFrame, DataFrame]:
        return tree.expand(self.policies, self.nodes, self.max_depth)

    @cached_property
    def tree(self) -> DataFrame:
        return tree.with_positions(self.expanded[0])  # the rank has written its rows

    @cached_property
    def occurrences(self) -> DataFrame:
        return self.expanded[1]

    @cached_property
    def names(self) -> DataFrame:
        """The first dictionary item of every uid of every policy (name, type, layer)."""
        return dic.first_items(self.occurrences, self.dictionary)

    @cached_property
    def catalog_items(self) -> DataFrame:
        """The first dictionary item of every uid of every policy, with its JSON text."""
        return dic.first_items(self.occurrences, self.dictionary, with_doc=True)

    @cached_property
    def rule_rows(self) -> DataFrame:
        return self.tree.filter(F.col("node_type") == sections.RULE)

    @cached_property
    def resolved(self) -> DataFrame:
        return resolve.resolve(self.rule_rows, self.names)

    @cached_property
    def table_rows(self) -> DataFrame:
        """The full policy table, every report field."""
        return report.policy_table(self.tree, resolve.gather(self.rule_rows, self.names))

    @cached_property
    def merged(self) -> DataFrame:
        return dic.merge_dictionaries(self.occurrences, self.dictionary)

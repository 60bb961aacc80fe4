"""Datasets kept across runs: snapshot partitions replaced as a whole, and run logs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from policyframe.session import checkpoint_dir


def report_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """``out_dir``, or a new folder for this run of ``job`` among the session's checkpoints."""
    return out_dir.rstrip("/") if out_dir else f"{checkpoint_dir(spark)}/{job}/{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str, partition_by: list[str], order: list[str]) -> DataFrame:
    """Writes ``rows`` as Parquet, one folder per ``partition_by``, and returns the written table.

    Each folder's files are in ``order``, and so are the rows in them. Rows are dealt
    out by ranges of that order, so a very large folder is written by several tasks.
    """
    keys = [F.col(c) for c in (*partition_by, *order)]
    (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").partitionBy(*partition_by).parquet(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing was committed there yet."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def replace_snapshots(objects: DataFrame, touched: DataFrame, path: str) -> None:
    """Replaces the objects of every snapshot in ``touched(snapshot_id)``.

    Dynamic overwrite only replaces partitions that get a row, so each touched
    snapshot also gets one without ``uid``: one that has lost its last object is
    emptied too. :func:`read_snapshots` leaves these rows out. Rewriting a
    snapshot is idempotent, so a run stopped midway is repaired by running it
    again.
    """
    marks = touched.select("snapshot_id").distinct()
    rows = objects.unionByName(marks, allowMissingColumns=True)
    (rows.repartition("snapshot_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_id").parquet(path))


def read_snapshots(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The objects that :func:`replace_snapshots` keeps at ``path``; none if it never ran."""
    stored = read_if_exists(spark, path, schema)
    if stored is None:
        return spark.createDataFrame([], schema)
    return stored.where("uid is not null")

"""Spark session settings and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on. Timestamps are UTC and AQE re-plans joins at
# run time: it turns a join into a broadcast only when the measured size of a
# side is under the threshold, and splits skewed partitions of a join.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Response rows are JSON texts that compress about tenfold and are parsed
    # field by field, so input splits are kept small: a split of 32 MB of
    # Parquet is about 300 MB of JSON for one task.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
    # Checkpointed intermediate tables are removed once no DataFrame refers
    # to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "policyframe",
                  extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the operators expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local-mode session without one gets a fresh
    private folder; on a cluster a missing setting is an error, since a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="policyframe-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A folder for the state of one named job, the same for every session.

    Spark makes a new folder for the checkpoints of each context inside the
    configured one, so state that must outlive a session lies beside it.
    """
    own = checkpoint_dir(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return f"{(configured or own.rpartition('/')[0]).rstrip('/')}/{name}"

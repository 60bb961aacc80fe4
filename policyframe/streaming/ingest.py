"""Continuous ingestion of object responses into the typed objects table.

Responses arrive as files in any order and batching, with late and repeated
rows. Each micro-batch appends its rows to a response store (de-duplicated by
``response_id`` when read) and rebuilds the objects of every snapshot the
batch touched from all of that snapshot's stored responses, replacing those
snapshot partitions. Because a snapshot is always rebuilt from everything
stored for it, the final table equals a batch ingest of the whole input
whatever the arrival order, and a batch retried after a failure rewrites the
same partitions. Progress is kept in the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from policyframe import schemas
from policyframe.plans.exports import output_dir
from policyframe.sinks.tables import read_snapshots, replace_snapshots
from policyframe.sources import objects as obj

def start_ingest(spark: SparkSession, source: str, base: str, max_files: int = 1000,
                 source_root: str | None = None):
    """Starts the stream from the response files at ``source`` (a folder, a file or a
    glob); state lives under ``base``. ``source_root`` is the folder that holds them
    when ``source`` is not itself a folder."""
    store = f"{base}/responses"
    target = f"{base}/objects"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch.write.mode("append").partitionBy("snapshot_id").parquet(store)
        touched = batch.select("snapshot_id").distinct()
        stored = (spark.read.schema(schemas.RESPONSE).parquet(store)
                  .join(touched, "snapshot_id", "left_semi")
                  .dropDuplicates(["response_id"]))
        replace_snapshots(obj.ingest_object_pages(stored), touched, target)

    reader = spark.readStream.schema(schemas.RESPONSE).option("maxFilesPerTrigger", max_files)
    if source_root:
        reader = reader.option("basePath", source_root)
    stream = reader.parquet(source)
    return (stream.writeStream.foreachBatch(upsert)
            .option("checkpointLocation", f"{base}/checkpoint")
            .trigger(availableNow=True).start())


def response_stream_ingest(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Runs the stream over the stored object responses until caught up and returns
    the current objects table."""
    base = output_dir(spark, "response_stream_ingest", tables_dir, out_dir)
    root = tables_dir.rstrip("/")
    query = start_ingest(spark, f"{root}/object_responses*.parquet", base, source_root=root)
    query.awaitTermination()
    return read_snapshots(spark, f"{base}/objects", obj.OBJECT_SCHEMA).select(*obj.OBJECT_COLUMNS)

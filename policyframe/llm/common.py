"""Helpers that the text operators share: working tables and Arrow blocks of texts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Bytes of text that a task turns into Python words at once.
BLOCK_BYTES = 4 << 20
# Rows of an Arrow batch; Spark's own 10,000 may be hundreds of megabytes of text.
BATCH_ROWS = 1000


def shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints and working tables, as the session names it.

    Only a local session without ``spark.checkpoint.dir`` gets a folder of its
    own; executors of a cluster would not see one.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = sc.getConf().get("spark.checkpoint.dir")
        if not folder and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="llm-"))
    return sc.getCheckpointDir()


def kept(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again.

    Cuts the lineage as ``checkpoint()`` does, but compressed and with columns
    that later reads can leave out. Lost executors don't lose it.
    """
    path = f"{shared_folder(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of ``batches`` with about ``limit`` bytes in ``column``, and those values as bytes.

    A null counts as empty. One value longer than ``limit`` makes a slice of its own.
    """
    for batch in batches:
        values = batch.column(column).cast(pa.large_binary())
        sizes = pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            part = [value or b"" for value in values.slice(start, stop - start).to_pylist()]
            yield batch.slice(start, stop - start), part
            start = stop


def map_texts(rows: DataFrame, run: Callable, schema: str | StructType) -> DataFrame:
    """``rows.mapInArrow``, with so few rows in a batch that long texts fit the memory of a task."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return rows.mapInArrow(run, schema)


def spans(counts: np.ndarray) -> np.ndarray:
    """``0..counts[0]-1, 0..counts[1]-1, ...`` as one array."""
    total = int(counts.sum())
    return np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)

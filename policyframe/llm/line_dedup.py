"""Drops lines that many documents share, from levelled sorted runs of line keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from policyframe.llm.common import blocks, kept, map_texts


def _key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of the stripped line in lower case (A-Z only); None for a short line."""
    line = line.strip()
    if len(line) < min_chars or not line.isascii() and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line.lower())


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(key, doc_id)``: the distinct keys of each text's lines of ``min_chars`` or more."""
    rows = docs.select("doc_id", "text").where("doc_id is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            keys, of = [], []
            for i, text in enumerate(texts):
                found = {_key(line, min_chars) for line in text.split(b"\n")} - {None}
                keys.extend(found)
                of.extend([i] * len(found))
            yield pa.record_batch(
                [pa.array(keys, pa.binary()), batch.column("doc_id").take(pa.array(of, pa.int64()))],
                ["key", "doc_id"])

    doc_id = rows.schema["doc_id"].dataType.simpleString()
    return map_texts(rows, run, f"key binary, doc_id {doc_id}")


class LineRuns:
    """How many documents hold each line key, and the last of them, as sorted runs.

    A batch of documents adds one run to level 0. Once a level has ``fanout``
    runs they are merged into one run of the next level, so a key is rewritten
    as often as there are levels, not once for every batch.
    """

    def __init__(self, fanout: int = 4):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, keys: DataFrame) -> None:
        """Adds a batch's ``(key, doc_id)`` rows. A document must come in one batch only."""
        run = keys.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last"))
        self.levels[0].append(kept(run.sortWithinPartitions("key")))
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(kept(_merged(runs).sortWithinPartitions("key")))
                runs.clear()

    def repeated(self, min_docs: int) -> DataFrame:
        """``(key, last)``: keys that ``min_docs`` documents or more hold, over all runs."""
        runs = [run for level in self.levels for run in level]
        merged = runs[0] if len(runs) == 1 else _merged(runs)
        return merged.where(F.col("n_docs") >= min_docs).select("key", "last")


def _merged(runs: Sequence[DataFrame]) -> DataFrame:
    rows = runs[0]
    for run in runs[1:]:
        rows = rows.unionByName(run)
    return rows.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("last").alias("last"))


def dedup_lines(batches: Sequence[DataFrame], min_docs: int = 5, min_chars: int = 40,
                runs: LineRuns | None = None, counts: bool = True) -> DataFrame:
    """The documents of all ``batches`` without the lines that many documents share.

    Lines are compared stripped of outer ASCII white space and lower-cased in
    A-Z. A line of at least ``min_chars`` code points in at least ``min_docs``
    documents stays only in the largest ``doc_id`` that holds it. ``runs`` may
    bring the lines of earlier batches, which then count as well.

    Returns ``doc_id``, ``text``, ``n_lines`` (before) and ``n_dropped``; or, without
    ``counts``, the columns of ``batches``. A null text is an empty one, which
    has one empty line. A row without ``doc_id`` is neither counted nor changed.
    Rows of equal ``doc_id`` lose and keep the same lines.
    """
    runs = runs or LineRuns()
    keys = []
    for batch in batches:
        keys.append(kept(line_keys(batch, min_chars)))
        runs.add(keys[-1])
    repeated = runs.repeated(min_docs)
    docs, held = batches[0], keys[0]
    for batch, more in zip(batches[1:], keys[1:]):
        docs, held = docs.unionByName(batch), held.union(more)
    names = ["doc_id"] if counts else docs.columns
    # In a struct, columns of any name can't clash with those made here.
    row = F.struct(*(name for name in names if name != "text"))
    texts = docs.select("doc_id", "text", row.alias("row"))
    drops = (held.join(repeated, "key").where("doc_id < last")
             .groupBy("doc_id").agg(F.collect_set("key").alias("drops")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, parts in blocks(batches):
            out, before, dropped = [], [], []
            for text, drops in zip(parts, batch.column("drops").to_pylist()):
                lines = text.split(b"\n")
                before.append(len(lines))
                if drops:
                    drops = set(drops)
                    lines = [line for line in lines if _key(line, min_chars) not in drops]
                    text = b"\n".join(lines)
                out.append(text)
                dropped.append(before[-1] - len(lines))
            yield pa.record_batch(
                [batch.column("row"), pa.array(out, pa.binary()).cast(pa.string()),
                 pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
                ["row", "text", "n_lines", "n_dropped"])

    kind = StructType([texts.schema["row"], StructField("text", StringType()),
                       StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    cleaned = map_texts(texts.join(drops, "doc_id", "left"), run, kind)
    if counts:
        return cleaned.select("row.doc_id", "text", "n_lines", "n_dropped")
    return cleaned.select(*("text" if name == "text" else F.col("row")[name].alias(name)
                            for name in names))


def file_batches(spark: SparkSession, path: str, n: int = 4) -> list[DataFrame]:
    """The Parquet table at ``path`` as up to ``n`` batches of whole files."""
    files = sorted(spark.read.parquet(path).inputFiles())
    size = -(-len(files) // n)
    return [spark.read.parquet(*files[i:i + size]) for i in range(0, len(files), size)]

"""Turns a folder of raw documents into training sequences, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyframe.llm.common import kept
from policyframe.llm.decontaminate import contaminated, find_contamination
from policyframe.llm.line_dedup import dedup_lines
from policyframe.llm.packing import pack
from policyframe.llm.quality import learn, score_quality
from policyframe.llm.simhash import near_duplicates


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` for each row, stored so that it stays the same.

    Ids don't tell rows apart where they are null or repeated.
    """
    return kept(docs.withColumn("_row", F.monotonically_increasing_id()))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered ``rows`` but for those of ``dropped``, without their numbers."""
    return rows.join(dropped.select("_row"), "_row", "left_anti").drop("_row")


def drop_bad_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents that are more likely good than bad by the model learnt from ``labels``."""
    model = learn(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs, model, "_good").where("_good >= 0.5").drop("_good")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes lines that five documents or more share out of all but the last of them."""
    cleaned = dedup_lines([docs], counts=False)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group: the one with the smallest id, if any has one."""
    rows = _numbered(docs)
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row")
    groups = near_duplicates(rows.select(place.alias("doc_id"), "text"), shingle=3, distance=2)
    return _without(rows, groups.where("doc_id._row != component_id._row").select("doc_id._row"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more repeats passages of ``benchmark``."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    rows = _numbered(docs)
    found = find_contamination(rows.select(F.col("_row").alias("doc_id"), "text"), benchmark)
    return _without(rows, found.where(contaminated()).select(F.col("doc_id").alias("_row")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of all documents as pieces of sequences of at most 4096.

    Uses the tokenizer ``word_bpe_49k.json`` of the folder ``TOKENIZER_DIR``.
    """
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_bad_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of ``documents``; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = kept(stage(spark, docs, tables_dir))
    return docs

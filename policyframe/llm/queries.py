"""The text, vector and web-page jobs over a folder of tables, one Parquet table each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyframe.llm.alignment import align, count_links
from policyframe.llm.backoff import score_documents
from policyframe.llm.cosine_links import near_duplicate_vectors
from policyframe.llm.decontaminate import contaminated, find_contamination
from policyframe.llm.line_dedup import dedup_lines, file_batches
from policyframe.llm.neighbours import nearest
from policyframe.llm.packing import pack
from policyframe.llm.quality import held_out, learn, score_quality
from policyframe.llm.simhash import near_duplicates
from policyframe.llm.span_dedup import dedup_spans
from policyframe.llm.surrogates import replace_personal_data
from policyframe.llm.url_filter import judge

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash over runs of three words."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, distance=2)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096, with a checksum per piece.

    Uses the tokenizer ``word_bpe_49k.json`` of the folder ``TOKENIZER_DIR``.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(_table(spark, tables_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses as shared by five documents or more, and the rest's hash."""
    cleaned = dedup_lines(file_batches(spark, f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it repeats benchmark passages, and whether that rules it out."""
    found = find_contamination(_table(spark, tables_dir, "documents"),
                               _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a trigram model of all documents."""
    return score_documents(_table(spark, tables_dir, "documents"), order=3)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return dedup_spans(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many other vectors each one nearly repeats, and which of a group stays."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), cosine=0.9)


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common the aligned pairs are.

    Uses ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` of the folder ``TOKENIZER_DIR``.
    """
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align(_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                    os.path.join(folder, "piece_bpe_32k.model"))
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return count_links(aligned.withColumn("groups_sha256", groups).drop("groups"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good, by a model that saw two thirds of the labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, learn(docs, _table(spark, tables_dir, "labels")))
    score = F.col("quality_score")
    return scored.select("doc_id", held_out().alias("held_out"), score.alias("score"),
                         (score >= 0.5).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule of ``URL_RULES``."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge(_table(spark, tables_dir, "pages"), rules)


def surrogate_texts(spark: SparkSession, tables_dir: str, key: str = "policyframe") -> DataFrame:
    """Every document with personal data replaced; give a ``key`` of your own to keep it private."""
    return replace_personal_data(_table(spark, tables_dir, "documents"), key)

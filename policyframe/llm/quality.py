"""A text-quality classifier learnt from trusted good documents and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from policyframe.llm.common import blocks, map_texts

# Documents that the model learns from: so many good ones and so many unlabelled ones at most.
SAMPLE = 8000
_STEPS = 600
_OTHERS = 9


def features(texts: list[bytes]) -> np.ndarray:
    """A row per text: the share of each byte value, and how its words and lines repeat."""
    out = np.zeros((len(texts), 256 + _OTHERS), np.float32)
    for row, text in zip(out, texts):
        words = text.split()
        if not words:
            continue
        row[:256] = np.sqrt(np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text))
        distinct, lines = set(words), text.split(b"\n")
        n = len(words)
        row[256:] = (
            1, np.log(n), np.log(len(text) / n), len(distinct) / n, np.log(len(distinct)) / np.log(n + 1),
            len(set(zip(words, words[1:]))) / n, len(set(lines)) / len(lines), np.log(n / len(lines)),
            sum(map(len, distinct)) / len(distinct) / 20)
    return out


@dataclass
class Model:
    """Weights for features brought to mean 0 and deviation 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability that each row's document is good."""
        return 1 / (1 + np.exp(-np.clip((rows - self.mean) / self.scale @ self.weights + self.bias, -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, decay: float = 1e-3) -> Model:
    """Minimises the non-negative unbiased risk of a logistic model.

    Unlabelled rows are good with probability ``prior``, so the risk on bad ones
    is that of taking all unlabelled rows as bad, less ``prior`` times that of
    taking good ones as bad. Where that difference falls below zero the model
    has begun to fit single rows; the step then goes back up.
    """
    rows = np.concatenate((good, unlabelled)).astype(float)
    mean, scale = rows.mean(0), rows.std(0) + 1e-3
    good, unlabelled = (good - mean) / scale, (unlabelled - mean) / scale
    weights = np.zeros(rows.shape[1] + 1)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        good_logit, other_logit = good @ weights[:-1] + weights[-1], unlabelled @ weights[:-1] + weights[-1]
        good_p, other_p = (1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in (good_logit, other_logit))
        bad_risk = np.logaddexp(0, other_logit).mean() - prior * np.logaddexp(0, good_logit).mean()
        on_good, on_other = -prior * (1 - good_p) / len(good), np.zeros(len(unlabelled))
        if bad_risk >= 0:
            on_good -= prior * good_p / len(good)
            on_other = other_p / len(unlabelled)
        else:
            on_good, on_other = prior * good_p / len(good), -other_p / len(unlabelled)
        slope = np.append(on_good @ good + on_other @ unlabelled + decay * weights[:-1],
                          on_good.sum() + on_other.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        weights -= 0.02 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return Model(mean, scale, weights[:-1], weights[-1], prior)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, by its id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from the documents that aren't held out.

    Trusted good ones are those with ``quality`` 1; the class prior is their
    share of all labelled ones. ``sample`` documents of each kind at most, those
    with the smallest hashes of their ids, are read. Without good ones every
    document scores 0.5.
    """
    known = labels.where(~held_out()).where("doc_id is not null and quality in (0, 1)")
    prior = known.agg(F.avg("quality")).first()[0] or 0.5
    some = lambda df: df.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = some(known.where("quality = 1")).withColumn("good", F.lit(True)).union(
        some(docs.where(~held_out()).where("doc_id is not null")).withColumn("good", F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            rows = [row.tobytes() for row in features(texts)]
            yield pa.record_batch([batch.column("good"), pa.array(rows, pa.binary())], ["good", "row"])

    # Twice ``sample`` ids are few enough to be broadcast.
    read = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "text")
    table = map_texts(read, run, "good boolean, row binary").toArrow()
    rows = np.frombuffer(b"".join(table["row"].to_pylist()), np.float32).reshape(-1, 256 + _OTHERS)
    good = table["good"].to_numpy()
    if not good.any() or good.all():
        width = rows.shape[1]
        return Model(np.zeros(width), np.ones(width), np.zeros(width), 0.0, prior)
    return fit(rows[good], rows[~good], min(prior, 0.99))


def score_quality(docs: DataFrame, model: Model, column: str = "quality_score") -> DataFrame:
    """``docs`` with ``column``, the probability that a text is good, null and empty ones too.

    All other columns stay; one of that name is replaced.
    """
    docs = docs.drop(column)
    # The text goes along as it is, so that rows need no key to be joined again.
    kind = StructType([*docs.schema.fields, StructField(column, DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            scores = pa.array(model.score(features(texts)), pa.float64())
            yield pa.record_batch([*batch.columns, scores], [*batch.schema.names, column])

    return map_texts(docs, run, kind)

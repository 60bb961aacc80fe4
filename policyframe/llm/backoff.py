"""Stupid-backoff language-model scores of documents, from n-gram counts of a whole corpus."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.llm.common import blocks, map_texts, shared_folder, shuffle_partitions

# Bytes of text whose n-grams are counted, sent and looked up together.
BATCH_BYTES = 6 << 20
# Bytes of text for each range of n-gram hashes that a task counts at once.
RANGE_BYTES = 24 << 20


class _Words(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _joined(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of each n-gram, from those of its first words and its last word."""
    both = context * np.uint64(0x9E3779B97F4A7C15) + word
    both ^= both >> np.uint64(32)
    both *= np.uint64(0xD6E8FEB86659FD93)
    return both ^ both >> np.uint64(32)


def _grams(texts: list[bytes], order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For each length up to ``order``, the n-gram that ends at each word (0: none); words per text."""
    known, found = _Words(), []
    for text in texts:
        words = text.split()
        found.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
    lengths = np.array([len(x) for x in found], np.int64)
    grams = [np.concatenate(found) if found else np.empty(0, np.uint64)]
    place = np.arange(len(grams[0])) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    for n in range(1, order):
        longer = np.zeros(len(place), np.uint64)
        longer[1:] = _joined(grams[-1][:-1], grams[0][1:])
        longer[place < n] = 0
        grams.append(longer)
    return grams, lengths


def _packed(values: np.ndarray) -> bytes:
    """64-bit values with their first bytes together, then their second ones, compressed."""
    return zstandard.compress(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64)[:, 0]


def _dealt(docs: DataFrame, batch: Column) -> DataFrame:
    """``doc_id``, ``batch`` and the compressed words of each text, which are shuffled several times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches):
            words = [zstandard.compress(b" ".join(text.lower().split()), 1) for text in texts]
            yield pa.record_batch([rows["doc_id"], rows["batch"], pa.array(words, pa.binary())], ["doc_id", "batch", "words"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text", batch.alias("batch")), run,
                     f"doc_id {doc_id}, batch bigint, words binary")


def _texts(table: pa.Table) -> list[bytes]:
    return [zstandard.decompress(words) for words in table["words"].to_pylist()]


def _asked(grams: list[np.ndarray], counts: list[np.ndarray], min_count: int) -> list[tuple[int, np.ndarray]]:
    """The lengths (less one) to count next, each with the places of the n-grams worth asking for.

    ``counts`` has the lengths counted so far. Words and pairs are asked for together. A longer
    n-gram can't occur ``min_count`` times unless the two n-grams one word shorter in it do.
    """
    if not counts:
        return [(n, np.flatnonzero(grams[n])) for n in range(min(2, len(grams)))]
    n = len(counts)
    repeated = counts[-1] >= min_count
    return [(n, np.flatnonzero((grams[n] != 0) & repeated & np.append(False, repeated)[:len(repeated)]))]


def _counts(grams: list[np.ndarray], answers: list[list[bytes]], min_count: int) -> list[np.ndarray]:
    """For each length answered, the corpus's count of the n-gram that ends at each word; 0 where not asked."""
    counts = []
    for answer in answers:
        asked = _asked(grams, counts, min_count)
        _, of = np.unique(np.concatenate([grams[n][at] for n, at in asked]), return_inverse=True)
        totals = np.concatenate([np.empty(0, np.uint64), *map(_unpacked, answer)])[of]
        for (n, at), found in zip(asked, np.split(totals, np.cumsum([len(at) for _, at in asked])[:-1])):
            counts.append(np.zeros(len(grams[n]), np.uint64))
            counts[n][at] = found
    return counts


def _size(docs: DataFrame) -> tuple[int, int]:
    """Words and bytes of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in blocks(batches):
            yield pa.record_batch([pa.array([sum(len(text.split()) for text in texts)]),
                                   pa.array([sum(map(len, texts))])], ["words", "size"])

    total = map_texts(docs.select("text"), run, "words bigint, size bigint").agg(
        F.sum("words"), F.sum("size")).first()
    return total[0] or 0, total[1] or 0


def score_documents(docs: DataFrame, corpus: DataFrame | None = None, order: int = 2,
                    min_count: int = 2, backoff: float = 0.4) -> DataFrame:
    """Each document's log-probability under the stupid-backoff model of ``corpus``.

    A word after its context scores count(context and word) / count(context) if
    the corpus holds both together at least ``min_count`` times, else
    ``backoff`` times its score after a context one word shorter, and in the end
    its share of all words. Words are what ASCII white space separates,
    lower-cased in A-Z. ``corpus`` is ``docs`` unless given; a word that a given
    corpus lacks counts as seen once.

    The counts are tables of n-gram hashes, each partition a range of them.
    Batches of documents send their distinct n-grams there, and the totals come
    back to be joined to every word, so even an n-gram of all documents is one
    entry per batch. Words and pairs are counted first, then each longer n-gram
    whose parts turned out to repeat; no other could change a score.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``log_prob``
    (natural, summed) and ``score`` (per word; null without words, as in null
    and empty texts). Repeated rows count as often as they stand there.
    """
    shared_folder(docs.sparkSession)
    n_words, size = _size(docs if corpus is None else corpus)
    apart = corpus is not None  # batches of the corpus then have negative numbers
    if apart:
        size += _size(docs)[1]
    n_batches, parts = (max(1, math.ceil(size / limit)) for limit in (BATCH_BYTES, RANGE_BYTES))
    parts = max(parts, shuffle_partitions(docs.sparkSession))

    def request(batch: int, table: pa.Table, answers: list[list[bytes]]) -> pa.Table:
        """Distinct n-grams that a batch asks for next, with its own counts of them, by range of hashes."""
        grams, _ = _grams(_texts(table), order)
        asked = _asked(grams, _counts(grams, answers, min_count), min_count)
        keys, counts = np.unique(np.concatenate([grams[n][at] for n, at in asked]), return_counts=True)
        if apart and batch >= 0:
            counts[:] = 0  # asks, but isn't part of the corpus
        part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        cuts = np.searchsorted(part, np.arange(parts + 1))
        held = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "part": held, "batch": np.full(len(held), batch),
            "keys": pa.array([_packed(np.diff(keys[cuts[p]:cuts[p + 1]], prepend=np.uint64(0))) for p in held],
                             pa.binary()),
            "counts": pa.array([_packed(counts[cuts[p]:cuts[p + 1]]) for p in held], pa.binary())})

    def totals(step: int) -> Callable[[pa.Table], pa.Table]:
        """The corpus's count of every n-gram asked for, in the order of each request."""

        def run(table: pa.Table) -> pa.Table:
            keys = [np.cumsum(_unpacked(x), dtype=np.uint64) for x in table["keys"].to_pylist()]
            counts = np.concatenate([_unpacked(x) for x in table["counts"].to_pylist()])
            found, of = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.bincount(of, counts, len(found))[of]
            ends = np.cumsum([len(x) for x in keys])
            return pa.table({
                "step": np.full(len(keys), step), "part": table["part"], "batch": table["batch"],
                "totals": pa.array([_packed(total[end - len(x):end]) for x, end in zip(keys, ends)], pa.binary())})

        return run

    def by_step(answers: pa.Table, steps: int) -> list[list[bytes]]:
        answers = answers.sort_by("part")
        return [answers.filter(pc.equal(answers["step"], step))["totals"].to_pylist() for step in range(steps)]

    def further(steps: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
        return lambda key, table, answers: request(key[0].as_py(), table, by_step(answers, steps))

    def score(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        if apart and key[0].as_py() < 0:
            table = table.slice(0, 0)
        grams, lengths = _grams(_texts(table), order)
        counts = _counts(grams, by_step(answers, steps) if len(table) else [[]] * steps, min_count)
        logs = np.log(np.maximum(counts[0], 1) / max(n_words, 1))
        for n in range(1, order):
            context = np.append(0, counts[n - 1][:-1])
            exists = grams[n] != 0
            seen = exists & (counts[n] >= min_count)
            logs[exists] += np.log(backoff)
            logs[seen] = np.log(counts[n][seen] / context[seen])
        ends = np.cumsum(lengths)
        sums = np.append(0, np.cumsum(logs))
        log_prob = sums[ends] - sums[ends - lengths]
        return pa.table({"doc_id": table["doc_id"], "n_words": lengths, "log_prob": log_prob})

    texts = _dealt(docs, F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_batches)))
    if apart:
        texts = texts.union(_dealt(corpus, -1 - F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_batches))))
    batches = texts.groupBy("batch")
    steps = max(1, order - 1)
    wire = "part bigint, batch bigint, keys binary, counts binary"
    answers = None
    for step in range(steps):
        if answers is None:
            asked = batches.applyInArrow(lambda key, table: request(key[0].as_py(), table, []), wire)
        else:
            asked = batches.cogroup(answers.groupBy("batch")).applyInArrow(further(step), wire)
        found = asked.groupBy("part").applyInArrow(
            totals(step), "step bigint, part bigint, batch bigint, totals binary")
        answers = found if answers is None else answers.union(found)
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    scored = batches.cogroup(answers.groupBy("batch")).applyInArrow(
        score, f"doc_id {doc_id}, n_words bigint, log_prob double")
    return scored.withColumn("score", F.expr("log_prob / nullif(n_words, 0)"))

"""Finds benchmark passages in documents by their rarest words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.llm.common import blocks, map_texts, shared_folder, spans

# Benchmark text whose windows go to every task at once. A larger benchmark is
# searched in as many passes as it takes.
PASS_BYTES = 16 << 20
# Candidate places that a task verifies at once.
_CANDIDATES = 1 << 20
# Everything in ASCII but digits and letters separates words.
_SPACES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters from U+0080, in lower case."""
    return text.lower().translate(_SPACES).split()


class Windows:
    """Every window of a benchmark's items, filed under its rarest word.

    A document that holds a window holds its rarest word, so only places of
    those words are looked at: the prefix that a search for full containment
    needs is that one word.
    """

    def __init__(self, items: list[tuple[str, bytes]], size: int):
        self.codes: dict[bytes, int] = {}  # of the items' words
        self.size = size
        self.items = []
        for name, text in items:
            found = [self.codes.setdefault(word, len(self.codes)) for word in words(text)]
            if found:
                self.items.append((name, np.array(found, np.int32)))

    def order(self, counts: np.ndarray) -> Windows:
        """Files the windows, given how often documents hold each word."""
        rows, lengths, owners, keys, offsets = [], [], [], [], []
        for item, (_, codes) in enumerate(self.items):
            length = min(self.size, len(codes))
            for window in np.lib.stride_tricks.sliding_window_view(codes, length):
                rare = int(np.argmin(counts[window]))
                rows.append(np.pad(window, (0, self.size - length), constant_values=-1))
                lengths.append(length)
                owners.append(item)
                keys.append(window[rare])
                offsets.append(rare)
        by_key = np.argsort(keys, kind="stable")
        take = lambda values: np.array(values, np.int32)[by_key]
        self.rows = take(rows).reshape(-1, self.size)
        self.lengths, self.owners, self.offsets = take(lengths), take(owners), take(offsets)
        self.first = np.searchsorted(take(keys), np.arange(len(self.codes) + 2))
        return self

    def places(self, codes: np.ndarray, starts: np.ndarray, stops: np.ndarray
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(place, window) of all windows in ``codes``; each word's text spans starts..stops."""
        count = (self.first[1:] - self.first[:-1])[codes]
        rare = np.flatnonzero(count)
        for part in np.split(rare, np.searchsorted(
                np.cumsum(count[rare]), np.arange(_CANDIDATES, count[rare].sum(), _CANDIDATES))):
            n = count[part]
            window = np.repeat(self.first[codes[part]], n) + spans(n)
            at = np.repeat(part, n)
            place = at - self.offsets[window]
            inside = (place >= starts[at]) & (place + self.lengths[window] <= stops[at])
            place, window = place[inside], window[inside]
            for i in range(self.size):
                wanted = self.rows[window, i]
                same = (wanted < 0) | (codes[np.minimum(place + i, len(codes) - 1)] == wanted)
                place, window = place[same], window[same]
            yield place, window


def _coded(texts: list[bytes], codes: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as codes (unknown ones: ``len(codes)``), and the texts' lengths."""
    found, lengths = [], []
    for text in texts:
        split = words(text)
        lengths.append(len(split))
        found.append(np.fromiter(map(codes.get, split, repeat(len(codes))), np.int32, len(split)))
    return np.concatenate(found), np.array(lengths, np.int64)


def _word_counts(docs: DataFrame, codes: dict[bytes, int]) -> np.ndarray:
    """How often all documents hold each word of ``codes``."""
    shared = docs.sparkSession.sparkContext.broadcast(codes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value) + 1, np.int64)
        for _, texts in blocks(batches):
            counts += np.bincount(_coded(texts, shared.value)[0], minlength=len(counts))
        held = np.flatnonzero(counts[:-1])
        yield pa.record_batch([pa.array(held), pa.array(counts[held])], ["code", "n"])

    table = (map_texts(docs.select("text"), run, "code bigint, n bigint")
             .groupBy("code").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(len(codes) + 1, np.int64)
    counts[table["code"].to_numpy()] = table["n"].to_numpy()
    return counts


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items in parts of about ``PASS_BYTES``; at least one part."""
    part, size = [], 0
    named = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"),
                             F.col("text"))
    for row in named.where("text is not null").toLocalIterator():
        text = row.text.encode()
        if part and size + len(text) > PASS_BYTES:
            yield part
            part, size = [], 0
        part.append((row.id, text))
        size += len(text)
    yield part


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Which words of each document lie in a passage of ``benchmark(item_id, text)``.

    A passage is any run of ``window`` words of an item, or a shorter item as a
    whole. Returns one row per row of ``docs``: ``doc_id``, ``n_words``,
    ``n_hit``, ``hits`` (arrays of first word and word after the last, for each
    run of hit words) and ``items`` (the ids of the items found, as strings).
    A null text has no words; neither null nor empty items are ever found, and
    an item without id is named ''. Repeated rows are each judged.
    """
    shared_folder(docs.sparkSession)
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    state = "n_words bigint, n_hit bigint, hits array<array<int>>, items array<string>"
    rows = docs.select("doc_id", "text", F.lit(None).cast("array<array<int>>").alias("hits"),
                       F.array().cast("array<string>").alias("items"))
    parts = _passes(benchmark)
    part = next(parts)
    while part is not None:
        after = next(parts, None)
        index = Windows(part, window)
        if index.items:
            index.order(_word_counts(docs, index.codes))
        shared = docs.sparkSession.sparkContext.broadcast(vars(index))
        rows = map_texts(rows, _search(shared, after is not None),
                         f"doc_id {doc_id}, text string, {state}")
        if after is not None:
            rows = rows.checkpoint()
        part = after
    return rows.drop("text")


def _search(index: Broadcast, again: bool):
    """The pass over the documents for one index; ``again`` if texts are needed once more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows([], 0)
        vars(windows).update(index.value)
        for batch, texts in blocks(batches):
            codes, lengths = _coded(texts, windows.codes)
            ends = np.cumsum(lengths)
            begins = ends - lengths
            of = np.repeat(np.arange(len(texts)), lengths)
            edge = np.zeros(len(codes) + 1, np.int64)
            items = [set(found) for found in batch.column("items").to_pylist()]
            for i, earlier in enumerate(batch.column("hits").to_pylist()):
                for a, b in earlier or ():
                    edge[begins[i] + a] += 1
                    edge[begins[i] + b] -= 1
            if windows.items:
                for place, window in windows.places(codes, begins[of], ends[of]):
                    np.add.at(edge, place, 1)
                    np.add.at(edge, place + windows.lengths[window], -1)
                    pairs = np.unique(of[place] * len(windows.items) + windows.owners[window])
                    for doc, item in zip(*(x.tolist() for x in divmod(pairs, len(windows.items)))):
                        items[doc].add(windows.items[item][0])
            hit = np.cumsum(edge[:-1]) > 0
            hits = [[] for _ in texts]
            new = np.ones(len(hit), bool)
            new[1:] = (hit[1:] != hit[:-1]) | (of[1:] != of[:-1])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(hit))[:len(first)]
            for a, b in zip(first[hit[first]].tolist(), last[hit[first]].tolist()):
                hits[of[a]].append([a - begins[of[a]], b - begins[of[a]]])
            n_hit = np.bincount(of[hit], minlength=len(texts))
            text = batch.column("text") if again else pa.nulls(len(texts), pa.string())
            yield pa.record_batch(
                [batch.column("doc_id"), text, pa.array(lengths), pa.array(n_hit, pa.int64()),
                 pa.array(hits, pa.list_(pa.list_(pa.int32()))),
                 pa.array([sorted(found) for found in items], pa.list_(pa.string()))],
                ["doc_id", "text", "n_words", "n_hit", "hits", "items"])

    return run


def contaminated(n_words: str = "n_words", n_hit: str = "n_hit"):
    """Whether at least a twentieth of a document's words, and at least one, are hit."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))

"""Removes passages that repeat across documents, from hashed runs of sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.llm.common import blocks, kept, map_texts

# Ends of sentences, with the white space after them; every line is one at least.
_END = re.compile(rb"[.!?][\"')\]]*\s+|\n\s*|" + "。|！|？".encode())
# A run is at least so many sentences and words, or one sentence of LONG words.
MIN_SENTENCES = 2
MIN_WORDS = 25
LONG = 50


def _runs(text: bytes) -> tuple[list[bytes], list[tuple[bytes, int, int]]]:
    """The sentences of a text, which joined give it back, and the shortest runs from and to each.

    Runs to a sentence reach the end of a passage, where those from its last
    sentences would go on into other text. A run is (hash, first sentence,
    sentence after the last); they come in the order of the text. Its hash
    ignores white space and the case of A-Z.
    """
    cuts = [0, *(m.end() for m in _END.finditer(text))]
    if cuts[-1] < len(text):
        cuts.append(len(text))
    parts = [text[a:b] for a, b in zip(cuts, cuts[1:])]
    words = [part.lower().split() for part in parts]
    sizes = [len(own) for own in words]
    hashes = [xxhash.xxh3_128_digest(b" ".join(own)) for own in words]
    found, stop, n = set(), 0, 0
    for first, size in enumerate(sizes):
        if stop < first + 1:
            stop, n = first + 1, size
        while (n < MIN_WORDS or stop - first < MIN_SENTENCES) and n < LONG and stop < len(parts):
            n += sizes[stop]
            stop += 1
        if n < MIN_WORDS or stop - first < MIN_SENTENCES and n < LONG:
            break  # the text ends before a run does
        if size:
            found.add((first, stop))
        n -= size
    first, n = 0, 0
    for stop, size in enumerate(sizes, 1):
        n += size
        while (left := n - sizes[first]) >= LONG or left >= MIN_WORDS and stop - first > MIN_SENTENCES:
            n = left
            first += 1
        if n >= LONG or n >= MIN_WORDS and stop - first >= MIN_SENTENCES:
            start = first
            while start and not sizes[start]:
                start -= 1
            if sizes[start]:
                found.add((start, stop))
    return parts, [(xxhash.xxh3_128_digest(b"".join(hashes[first:stop])), first, stop)
                   for first, stop in sorted(found)]


def dedup_spans(docs: DataFrame) -> DataFrame:
    """The documents without the sentences of any repeated run but its first.

    A run is two consecutive sentences or more with at least 25 words, or one
    of 50 words. The first is the earliest one in the smallest ``doc_id`` that
    holds it. Sentences end at ``.``, ``!``, ``?`` before white space, or with
    their line.

    Returns ``doc_id``, ``text``, ``n_sentences`` (before) and ``n_removed``. A
    null text is an empty one. A row without ``doc_id`` only loses what repeats
    in itself. Rows of equal ``doc_id`` count as one document. Other columns are
    left out.
    """
    rows = docs.select("doc_id", "text")
    doc_id = rows.schema["doc_id"].dataType.simpleString()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            found, of = [], []
            for i, text in enumerate(texts):
                own = {run[0] for run in _runs(text)[1]}
                found.extend(own)
                of.extend([i] * len(own))
            yield pa.record_batch([pa.array(found, pa.binary()),
                                   batch.column("doc_id").take(pa.array(of, pa.int64()))],
                                  ["key", "doc_id"])

    held = kept(map_texts(rows.where("doc_id is not null"), keys, f"key binary, doc_id {doc_id}"))
    repeated = (held.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                .where("first < last").select("key", "first"))
    drops = (held.join(repeated, "key").where("doc_id > first")
             .groupBy("doc_id").agg(F.collect_set("key").alias("drops")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            out, before, removed = [], [], []
            for text, drops in zip(texts, batch.column("drops").to_pylist()):
                parts, runs = _runs(text)
                seen, covered = set(drops or ()), set()
                for key, first, stop in runs:
                    if key in seen:
                        covered.update(range(first, stop))
                    seen.add(key)
                if covered:
                    text = b"".join(x for i, x in enumerate(parts) if i not in covered)
                out.append(text)
                before.append(len(parts))
                removed.append(len(covered))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(out, pa.binary()).cast(pa.string()),
                 pa.array(before, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_sentences", "n_removed"])

    return map_texts(
        rows.join(drops, "doc_id", "left"), cut, f"doc_id {doc_id}, text string, n_sentences bigint, n_removed bigint")

"""Aligns the tokens that two tokenizers make of the same texts, and counts the aligned pairs.

Sorting and merging is left to Spark: its shuffle deals (pair, documents) rows to
partitions, spills them as compressed runs and merges these, so the rows of a pair
arrive together. What is counted is a block's pairs, not a document's.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from policyframe.llm.common import blocks, kept, map_texts, spans

# A pair of ids is one number; ids of either tokenizer are below 2 ** _BITS.
_BITS = 20
# Characters of word forms whose alignment a Python worker remembers.
_REMEMBERED = 3 << 19
# New forms that are aligned at once, those encoded as one text, and bytes of text in a block.
_NEW_FORMS = 5_000
_ENCODED_FORMS = 500
_BLOCK_BYTES = 1 << 20
# Before a single space or newline between other characters, where neither tokenizer joins text.
_BETWEEN_FORMS = re.compile(r"(?<=\S)(?=[ \n]\S)")
_NOWHERE = re.compile(r"(?!)")
# Byte-level vocabularies spell bytes that don't print as characters from U+0100 on, in order.
_HIDDEN = [*range(33), *range(127, 161), 173]


def _byte_level(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary."""
    of = {chr(b): b for b in range(256) if b not in _HIDDEN}
    of |= {chr(256 + i): b for i, b in enumerate(_HIDDEN)}
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(of.get(c, 63) for c in token)
    return out


class Forms(dict):
    """Numbers the forms that texts consist of, and keeps how the tokens of each are aligned.

    A form is a word with the space or newline before it. The first tokenizer
    must be a byte-level one that splits text at white space; if pieces of the
    second reach over a form's start, each text is one form.
    """

    def __init__(self, byte_bpe: str, piece_bpe: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        super().__init__()
        self.a = Tokenizer.from_file(byte_bpe)
        self.a.encode_special_tokens = True  # their names in a text are plain text
        self.b = SentencePieceProcessor(model_file=piece_bpe)
        self.bytes_a = _byte_level(self.a.get_vocab())
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i)
                        else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
        apart = not any("▁" in piece.lstrip("▁") or "\n" in piece for piece in pieces)
        self.split = (_BETWEEN_FORMS if apart else _NOWHERE).split
        self.sizes = [np.array([len(x) for x in of]) for of in (self.bytes_a, self.bytes_b)]
        self.spelt = [f"{i}{mark}" for mark in ",|;" for i in range(max(map(len, self.sizes)))]
        self.widths = np.array([len(x) for x in self.spelt])
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.size = 0
        self.new: list[str] = []
        self.groups: list[str | None] = []  # None: the tokens don't spell the form
        self.pairs = np.empty(0, np.int64)
        # Per form: where its pairs start, and its numbers of pairs, groups, A and B tokens.
        self.facts = np.empty((0, 5), np.int64)

    def __missing__(self, form: str) -> int:
        self[form] = code = len(self)
        self.new.append(form)
        self.size += len(form)
        return code

    def _tokens(self, forms: list[str]) -> tuple[list[int], list[int], list[int]]:
        """Ids of either tokenizer for ``forms`` in a row, and the bytes of each form.

        They are encoded as one text if that falls into the same forms, else by halves.
        A form that the tokens don't spell has neither ids nor bytes.
        """
        text = "".join(forms)
        if len(forms) == 1 or self.split(text) == forms:
            a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
            # The second tokenizer puts a space before what it encodes.
            b = self.b.encode(text[text[0] == " ":])[text[0] != " ":]
            if (b"".join([self.bytes_a[i] for i in a]) == text.encode()
                    == b"".join([self.bytes_b[i] for i in b])):
                return a, b, [len(form.encode()) for form in forms]
            if len(forms) == 1:
                return [], [], [0]
        half = len(forms) // 2
        return tuple(x + y for x, y in zip(self._tokens(forms[:half]), self._tokens(forms[half:])))

    def _learn(self) -> None:
        """Aligns the new forms, all at once, as if they were one text."""
        if not self.new:
            return
        found = [self._tokens(self.new[i:i + _ENCODED_FORMS]) for i in range(0, len(self.new), _ENCODED_FORMS)]
        a, b, sizes = (np.fromiter(chain.from_iterable(x), np.int64) for x in zip(*found))
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        ends = np.union1d(end_a, end_b)  # between two ends lies one token of each
        at_a, at_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        joint = ends[(end_a[at_a] == ends) & (end_b[at_b] == ends)]
        stops = np.cumsum(sizes)
        last, groups, n_a, n_b = (np.searchsorted(x, stops, "right") for x in (ends, joint, end_a, end_b))
        first = np.append(0, last[:-1])
        self.facts = np.append(self.facts, np.stack((
            len(self.pairs) + first, last - first, *(np.diff(x, prepend=0) for x in (groups, n_a, n_b))), 1), 0)
        self.pairs = np.append(self.pairs, a[at_a] << _BITS | b[at_b])
        # The ids of each group, first those of A; the mark after an id tells whether more follow.
        of_a, of_b = np.searchsorted(joint, end_a), np.searchsorted(joint, end_b)
        order = np.argsort(np.append(2 * of_a, 2 * of_b + 1), kind="stable")
        n = len(self.spelt) // 3
        names = np.append(a + n * (joint[of_a] == end_a), b + 2 * n * (joint[of_b] == end_b))[order]
        text = "".join([self.spelt[i] for i in names.tolist()])
        ends = np.append(0, np.cumsum(self.widths[names]))[n_a + n_b].tolist()
        for start, stop, size in zip([0, *ends], ends, sizes.tolist()):
            self.groups.append(text[start:stop - 1] if size else None)
        self.new = []

    def align(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """Pairs of all texts and the text of each; per text its four numbers, and its groups."""
        if self.size > _REMEMBERED:
            self._forget()
        codes = []
        for text in texts:
            forms = self.split(" " + text.decode()) if text else []
            codes.append(list(map(self.__getitem__, forms)))
            if len(self.new) > _NEW_FORMS:
                self._learn()
        self._learn()
        groups = []
        for i, of in enumerate(codes):
            names = [self.groups[code] for code in of]
            if None in names:
                names, codes[i] = [], []
            groups.append(";".join(names))
        text = np.repeat(np.arange(len(texts)), list(map(len, codes)))
        facts = self.facts[np.fromiter(chain.from_iterable(codes), np.int64, len(text))]
        numbers = np.zeros((len(texts), 4), np.int64)
        np.add.at(numbers, text, facts[:, 1:])
        n = facts[:, 1]
        return (self.pairs[np.repeat(facts[:, 0], n) + spans(n)], np.repeat(text, n), numbers, groups)


@cache
def _forms(byte_bpe: str, piece_bpe: str) -> Forms:
    """What a Python worker loads and learns once, for all tasks that it runs."""
    return Forms(byte_bpe, piece_bpe)


def _packed(**columns: np.ndarray) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.record_batch(columns)
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(run: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    table = pa.ipc.open_stream(run).read_all()
    return (np.cumsum(table["step"].to_numpy()), table["text"].to_numpy(), table["times"].to_numpy())


def align(docs: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """The aligned tokens of each row of ``docs(doc_id, text)``.

    ``byte_bpe`` encodes a space and the text (A), ``piece_bpe`` the text (B,
    which adds the space). Where a token of both ends, a group ends. Tokens
    that share bytes are linked. Returns ``doc_id``, ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``n_links`` and ``groups`` (``a1,a2|b1;a3|b2``:
    ids in order). A null or empty text has no tokens, nor has one that the
    tokens don't spell byte by byte. Other columns are left out.

    ``block``, ``place`` and ``run`` are for :func:`count_links`: one row of
    each block of texts holds the block's distinct (pair, text) records, in the
    order of their A ids and compressed.
    """
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        forms, block = _forms(byte_bpe, piece_bpe), TaskContext.get().partitionId() << 32
        for batch, texts in blocks(batches, limit=_BLOCK_BYTES):
            pairs, text, numbers, groups = forms.align(texts)
            records, times = np.unique(pairs << _BITS | text, return_counts=True)
            step = np.diff(records >> _BITS, prepend=0)
            runs = [None] * len(texts)
            runs[0] = _packed(step=step, text=(records & ((1 << _BITS) - 1)).astype(np.int32),
                              times=times.astype(np.int32))
            n_links, n_groups, n_a, n_b = numbers.T
            yield pa.record_batch([batch.column("doc_id"), n_a, n_b, n_groups, n_links, pa.array(groups),
                                   np.full(len(texts), block), np.arange(len(texts)),
                                   pa.array(runs, pa.binary())],
                                  ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups",
                                   "block", "place", "run"])
            block += 1

    doc_id = rows.schema["doc_id"].dataType.simpleString()
    return map_texts(rows, run, f"doc_id {doc_id}, n_a bigint, n_b bigint, n_groups bigint, "
                                "n_links bigint, groups string, block bigint, place bigint, run binary")


def count_links(aligned: DataFrame) -> DataFrame:
    """Adds to rows of :func:`align` how common their links are in all of them.

    A pair of ids counts once per text that links it. ``count_sum`` sums the
    counts of a text's links, and ``n_best`` tells how many of them have the
    highest count of their A id, ties included.

    A pair is one row per block, however many texts of it hold the pair, so
    neither frequent pairs nor frequent ids gather in a task. The highest counts
    are broadcast: one row per A id at most.
    """
    rows = kept(aligned)
    columns = [c for c in rows.columns if c not in ("block", "place", "run")]

    def pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, run in zip(batch.column("block").to_pylist(), batch.column("run")):
                pairs, texts = np.unique(_unpacked(run.as_py())[0], return_counts=True)
                yield pa.record_batch([np.full(len(pairs), block), pairs, texts], ["block", "pair", "texts"])

    def tell(texts: pa.Table, counts: pa.Table) -> pa.Table:
        texts = texts.sort_by("place")
        pairs, text, times = _unpacked(texts["run"][0].as_py())
        order = np.argsort(counts["pair"].to_numpy())
        at = order[np.searchsorted(counts["pair"].to_numpy(), pairs, sorter=order)]
        sums = np.zeros((2, texts.num_rows), np.int64)
        np.add.at(sums[0], text, times * counts["best"].to_numpy(zero_copy_only=False)[at])
        np.add.at(sums[1], text, times * counts["total"].to_numpy()[at])
        return (texts.select(columns).append_column("n_best", pa.array(sums[0]))
                .append_column("count_sum", pa.array(sums[1])))

    asked = map_texts(rows.where("run is not null").select("block", "run"), pairs_of,
                      "block bigint, pair bigint, texts bigint")
    counted = kept(asked.select("block", "pair", F.sum("texts").over(Window.partitionBy("pair")).alias("total")))
    a = F.shiftright("pair", _BITS)
    best = counted.groupBy(a.alias("a")).agg(F.max("total").alias("most"))
    told = counted.join(F.broadcast(best), a == best.a).select(
        "block", "pair", "total", (F.col("total") == F.col("most")).alias("best"))
    schema = rows.select(columns).schema.add("n_best", LongType()).add("count_sum", LongType())
    return rows.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(tell, schema)

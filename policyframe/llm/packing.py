"""Packs tokenized documents into training sequences, in order, by dynamic programming."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from policyframe.llm.common import blocks, map_texts, spans

# What a cut costs, in tokens of padding: none between documents.
SENTENCE_CUT = 8
HARD_CUT = 32
# Sentences longer than this may also be cut inside, at these steps.
HARD_STEP = 128
# Tokens that are packed together; what the last window leaves goes on to the next.
_SEGMENT = 1 << 20
# Word forms whose ids a task remembers.
_FORMS = 500_000
# Marks that may follow a word and are tokens of their own there.
_MARKS = b".,;:!?"
_STOPS = (b'."', b'!"', b'?"', ".”".encode(), "。".encode(), "！".encode(), "？".encode(),
          "…".encode())
# Byte-level vocabularies spell bytes that don't print as characters from U+0100 on, in order.
_SPELT = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
# Stands between the words that are encoded in one call.
_BETWEEN = "\x01"


class Forms(dict):
    """Numbers the white-space separated forms of texts and keeps the ids of each.

    A text's ids are those of its forms in a row, and a form's those of its word
    and of the mark after it. So the tokenizer must be a byte-level one that drops
    white space, ignores case, and never joins text across white space or letters
    with marks.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.between = self._encoded(_BETWEEN)[0]
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.words = {b"": 0}  # word 0 has no ids
        self.new_forms: list[tuple[int, int, bool]] = []
        self.new_words: list[bytes] = []
        self.forms = np.empty((0, 3), np.int64)  # word, mark, whether a sentence ends
        self.ids = np.empty(0, np.uint32)
        self.places = np.zeros((1, 2), np.int64)  # of each word's ids: start, number

    def __missing__(self, form: bytes) -> int:
        self[form] = code = len(self)
        last = form[-1]
        stop = last in b".!?" or (last > 127 or last == 34) and form.endswith(_STOPS)
        if last in _MARKS and form[-2:-1].isalpha():
            self.new_forms.append((self._word(form[:-1]), self._word(form[-1:]), stop))
        else:
            self.new_forms.append((self._word(form), 0, stop))
        return code

    def _word(self, word: bytes) -> int:
        code = self.words.get(word)
        if code is None:
            self.words[word] = code = len(self.words)
            self.new_words.append(word)
        return code

    def _encoded(self, text: str) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, np.uint32)

    def _file(self, words: list[int], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        """Notes where the ids of ``words`` lie in ``ids``, with ``gap`` ids between them."""
        start = np.append(0, ends[:-1] + gap)
        self.places[words] = np.stack((len(self.ids) + start, ends - start), 1)
        self.ids = np.append(self.ids, ids)

    def _learn(self) -> None:
        """Encodes the new words and files the new forms."""
        known = len(self.places)
        self.places = np.append(self.places, np.zeros((len(self.new_words), 2), np.int64), 0)
        plain, mixed, found = [], [], []
        for i, word in enumerate(self.new_words, known):
            text = word.decode()
            if text.isalpha() and text.islower() and max(text) <= "\xff":
                plain.append(i)  # lower-case Latin letters, composed: only their bytes are spelt
                spelt = text if text.isascii() else word.decode("latin-1").translate(_SPELT)
                found.append([token.id for token in self.model.tokenize(spelt)])
            else:
                mixed.append(i)
        if plain:
            self._file(plain, np.fromiter(chain.from_iterable(found), np.uint32),
                       np.cumsum(np.fromiter(map(len, found), np.int64, len(found))), 0)
        for start in range(0, len(mixed), 512):  # many in a call
            part = mixed[start:start + 512]
            words = [self.new_words[i - known].decode() for i in part]
            ids = self._encoded(f" {_BETWEEN} ".join(words))
            ends = np.append(np.flatnonzero(ids == self.between), len(ids))
            if len(ends) == len(words):
                self._file(part, ids, ends, 1)
            else:  # a word holds the character between words
                for i, word in zip(part, words):
                    ids = self._encoded(word)
                    self._file([i], ids, np.array([len(ids)]), 0)
        self.forms = np.append(self.forms, np.array(self.new_forms, np.int64).reshape(-1, 3), 0)
        self.new_words, self.new_forms = [], []

    def encode(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each text's ids, and the places after its sentences."""
        if len(self) > _FORMS:
            self._forget()
        codes = []
        for text in texts:
            # Special tokens are told from text by their case.
            forms = (text if b"<|" in text else text.lower()).split()
            codes.append(np.fromiter(map(self.__getitem__, forms), np.int64, len(forms)))
        self._learn()
        for of in codes:
            forms = self.forms[of]
            words = forms[:, :2].ravel()
            first, n = self.places[words].T
            ends = np.cumsum(n)
            total = int(ends[-1]) if len(ends) else 0
            at = np.arange(total) + np.repeat(first - ends + n, n)
            yield self.ids[at], ends[1::2][forms[:, 2] > 0]


@dataclass
class _Doc:
    """The part of a document that is still to be packed."""

    doc_id: object
    ids: np.ndarray
    ends: np.ndarray  # places after sentences, as offsets in the whole document
    total: int
    start: int = 0


def _places(docs: list[_Doc]) -> tuple[list[int], list[int]]:
    """Where the documents, laid end to end, may be cut, and what each cut costs."""
    doc_ends = np.cumsum([len(doc.ids) for doc in docs])
    before = doc_ends - [len(doc.ids) + doc.start for doc in docs]
    ends = np.concatenate([doc_ends, *(doc.ends + at for doc, at in zip(docs, before))])
    ends = np.unique(ends[ends > 0])
    gaps = np.diff(ends, prepend=0)
    more = (gaps - 1) // HARD_STEP
    inner = np.repeat(ends - gaps, more) + HARD_STEP * (spans(more) + 1)
    places = np.concatenate((ends, inner))
    costs = np.repeat([SENTENCE_CUT, HARD_CUT], [len(ends), len(inner)])
    costs[np.searchsorted(ends, doc_ends)] = 0
    order = np.argsort(places, kind="stable")
    return places[order].tolist(), costs[order].tolist()


def windows(places: list[int], costs: list[int], size: int) -> list[int]:
    """The chosen cuts, first to last, of a token stream that may be cut at ``places``.

    Minimises padding to ``size`` plus the cuts' costs. With f(i) the least cost
    up to place i, f(i) = min(f(j) + size - (place i - place j)) + cost i over
    the j within ``size`` tokens before. f(j) + place j doesn't depend on i, so
    a queue of rising values gives each minimum in constant time.
    """
    queue = deque([(0, 0, -1)])  # f(j) + place j, place j, j
    back = []
    for i, (place, cost) in enumerate(zip(places, costs)):
        while queue[0][1] < place - size:
            queue.popleft()
        low, _, j = queue[0]
        back.append(j)
        value = low + size + cost
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, i))
    chosen, i = [], len(places) - 1
    while i >= 0:
        chosen.append(places[i])
        i = back[i]
    return chosen[::-1]


class _Packer:
    """Packs one partition's documents as they come."""

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.docs: list[_Doc] = []
        self.waiting = 0

    def add(self, doc: _Doc) -> Iterator[tuple]:
        self.docs.append(doc)
        self.waiting += len(doc.ids)
        if self.waiting >= _SEGMENT:
            yield from self._emit(self._chosen()[:-1])

    def finish(self) -> Iterator[tuple]:
        """The rest. The last window is split into lengths of powers of two, which need no padding."""
        if self.waiting:
            cuts = self._chosen()
            at = cuts[-2] if len(cuts) > 1 else 0
            tail = cuts.pop() - at
            for bit in range(tail.bit_length() - 1, -1, -1):
                if tail >> bit & 1:
                    at += 1 << bit
                    cuts.append(at)
            yield from self._emit(cuts)

    def _chosen(self) -> list[int]:
        return windows(*_places(self.docs), self.size)

    def _emit(self, cuts: list[int]) -> Iterator[tuple]:
        """Pieces of all windows up to the last cut; what lies behind it stays."""
        at = begin = done = 0
        for cut in cuts:
            while at < cut:
                doc = self.docs[done]
                n = min(cut - at, len(doc.ids))
                yield (doc.doc_id, doc.start, n, doc.ids[:n].tobytes(), doc.total, self.next_id,
                       at - begin)
                at += n
                doc.start += n
                doc.ids = doc.ids[n:]
                done += not len(doc.ids)
            begin = cut
            self.next_id += 1
        self.docs = self.docs[done:]
        self.waiting -= at


def pack(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """Documents as token sequences of at most ``size`` ids, in the order of the table.

    ``tokenizer`` is the path of a tokenizer file, which every executor must
    see; see :class:`Forms` for what it must do. Each document ends with
    ``end_id``. Sequences end between documents or sentences where that costs
    little padding; a partition's last tokens become sequences whose lengths
    are powers of two.

    Returns one row per piece of a document: ``doc_id``, ``start`` (its ids
    before the piece), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (where the piece begins there). Null and
    empty texts are just ``end_id``. Repeated rows and rows without ``doc_id``
    are packed like others. Other columns are left out.
    """
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        forms = Forms(tokenizer)
        packer = _Packer(size, TaskContext.get().partitionId() << 33)
        kind = None
        for batch, texts in blocks(batches):
            kind = batch.schema.field("doc_id").type
            out = []
            for doc_id, (ids, ends) in zip(batch.column("doc_id").to_pylist(), forms.encode(texts)):
                total = len(ids) + 1
                doc = _Doc(doc_id, np.append(ids, np.uint32(end_id)), ends, total)
                out.extend(packer.add(doc))
            if out:
                yield _pieces(out, kind)
        if out := list(packer.finish()):
            yield _pieces(out, kind)

    doc_id = rows.schema["doc_id"].dataType.simpleString()
    return map_texts(rows, run, f"doc_id {doc_id}, start bigint, length bigint, ids binary, "
                                "doc_tokens bigint, sequence_id bigint, offset bigint")


def _pieces(rows: list[tuple], doc_id: pa.DataType) -> pa.RecordBatch:
    kinds = [doc_id, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)],
                           names)

"""Vector links, conversation tries and token alignment against plain Python. All data is made up."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from policyframe.llm import alignment, conversation_trie, cosine_links


def vectors_linked(points, cosine):
    """Per vector: how many others have the cosine, and the lowest number that such links reach."""
    points = points / np.linalg.norm(points, axis=1)[:, None]
    linked = points @ points.T >= cosine
    root = np.arange(len(points))
    while True:
        low = np.array([root[row].min() for row in linked])
        if (low == root).all():
            return linked.sum(1) - 1, root
        root = low


@pytest.mark.parametrize("cap_rows, task_rows", [(10_000, 2048), (200, 40)])
def test_cosine_links(spark, monkeypatch, cap_rows, task_rows):
    monkeypatch.setattr(cosine_links, "CAP_ROWS", cap_rows)
    monkeypatch.setattr(cosine_links, "TASK_ROWS", task_rows)
    monkeypatch.setattr(cosine_links, "_CHUNK", 64)
    rng = np.random.default_rng(3)
    # Groups from tight to loose, so that balls are linked wholly, partly and not at all.
    points = np.concatenate([centre + width * rng.standard_normal((n, 16)) for centre, width, n in zip(
        rng.standard_normal((40, 16)), rng.uniform(0.05, 0.45, 40), rng.integers(1, 30, 40))])
    points[30:60] = points[30]
    points[60] = points[61] * 1e200
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] + [1.0] * 15), (9005, []),
           (None, [1.0] * 16), (9006, [1.0]), (5, points[5].tolist())]
    rows = [(i, x.tolist(), "a") for i, x in enumerate(points)] + [(*row, "b") for row in odd]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, ball string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in cosine_links.near_duplicate_vectors(vectors).collect()}
    points[60] = points[61]  # the same direction
    links, roots = vectors_linked(points, 0.9)
    want = {i: (n, root, i == root) for i, (n, root) in enumerate(zip(links, roots))}
    assert got == want | {i: (0, i, True) for i in range(9001, 9007)}
    assert cosine_links.near_duplicate_vectors(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("n", [10_000, 1_000_000])
def test_caps_hold_nearly_all_linked_vectors(n):
    words, height = cosine_links._plan(n, 0.9)
    rng = np.random.default_rng(4)
    x, y = rng.standard_normal((2, 1000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    y -= (x * y).sum(1)[:, None] * x
    y = 0.9 * x + (1 - 0.81) ** 0.5 * y / np.linalg.norm(y, axis=1)[:, None]
    met = set()
    for seed in range(cosine_links._CODES):
        caps = cosine_links.Caps(64, words, seed)
        met |= {row for row, _ in set(zip(*caps.within(x, height))) & set(zip(*caps.within(y, height)))}
    assert len(met) > 985


def trie_of(talks):
    """Nodes and ends of a dict of conversations, by listing every beginning."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
        ends[tuple(turns)].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, of in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(of) - 1) * len(node[-1][1].encode()) if node else 0
    name = {node: (of[0], len(node)) for node, of in members.items()}
    return ({name[node]: (members[node[:-1]][0] if node else None, len(of), children[node], leaves[node], saved[node])
             for node, of in members.items()}, {(c, *name[node]) for node, of in ends.items() for c in of})


@pytest.mark.parametrize("band, trie_turns", [(4096, 1 << 20), (3, 20)])
def test_conversation_trie(spark, monkeypatch, band, trie_turns):
    monkeypatch.setattr(conversation_trie, "BAND", band)
    monkeypatch.setattr(conversation_trie, "_TRIE_TURNS", trie_turns)
    rng = random.Random(5)
    talks = {c: [(rng.choice("ab"), rng.choice(["x", "é" * 9])) for _ in range(rng.randrange(1, 12))]
             for c in range(0, 300, 3)}
    talks |= {c: talks[30] for c in range(1000, 1060)} | {2000: talks[30] + [("a", "long " * 9000)], 2001: [("", "")]}
    talks[7] = [("a", "x")] * 40
    rows = [(c, turn, role, text) for c, turns in talks.items() for turn, (role, text) in enumerate(turns) if c != 2001]
    rows += [(2001, None, None, None), (None, 1, "a", "b")]
    turns = conversation_trie.numbered(spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string").repartition(3))
    ids = spark.createDataFrame([(c,) for c in [*talks, 5000, -4]], "conv_id bigint")
    nodes, ends = conversation_trie.conversation_trie(turns, ids)
    want = trie_of(talks | {5000: [], -4: []})
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in nodes.collect()} == want[0]
    assert {(r.member, r.conv_id, r.depth) for r in ends.collect()} == want[1]
    nodes, ends = conversation_trie.conversation_trie(turns.limit(0))
    assert nodes.count() == ends.count() == 0


def test_hashed_lists(spark, monkeypatch):
    import hashlib
    monkeypatch.setattr(conversation_trie, "_LIST_PART", 50)
    rows = [(i % 3 if i % 2 else 0, "k", i) for i in range(500)]
    df = spark.createDataFrame(rows, "a bigint, b string, v bigint").repartition(4)
    got = {r.a: r.h for r in conversation_trie.hashed_lists(df, ["a", "b"], "v", "h").collect()}
    assert got == {a: hashlib.sha256(",".join(str(v) for x, _, v in rows if x == a).encode()).hexdigest()
                   for a in range(3)}


WORDS = ["the", "Fluss", "élan", "don't", "x1", "3.14", "語語", "<s>", "<0x0A>", "<|endoftext|>", "▁", "a b", "\x00"]
TEXTS = [None, "", " ", "\n", "  a  b\n\n c\t", "word", "語" * 3000, "a ▁ b", "the " * 9000, "the <|endoftext|> end"] + [
    "".join(random.Random(i).choice(WORDS[:-3] if i % 3 else WORDS) + random.Random(i * 99 + j).choice(" \n  ")
            for j in range(40)) + random.Random(i).choice(WORDS) for i in range(30)]


def alignment_of(texts, byte_bpe, piece_bpe):
    """Tokens, groups and linked pairs of each whole text, byte by byte."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a, b = Tokenizer.from_file(byte_bpe), SentencePieceProcessor(model_file=piece_bpe)
    a.encode_special_tokens = True
    spelt = alignment._byte_level(a.get_vocab())
    for text in texts:
        if text:
            ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            own_a = [i for i, x in enumerate(ids_a) for _ in spelt[x]]
            pieces = [bytes([int(b.id_to_piece(x)[3:-1], 16)]) if b.is_byte(x) else
                      b.id_to_piece(x).replace("▁", " ").encode() for x in ids_b]
            own_b = [i for i, x in enumerate(pieces) for _ in x]
            if b"".join(spelt[x] for x in ids_a) == b"".join(pieces) == f" {text}".encode():
                groups, start = [], 0
                for at in range(1, len(own_a) + 1):
                    if at == len(own_a) or own_a[at] != own_a[at - 1] and own_b[at] != own_b[at - 1]:
                        groups.append("|".join(",".join(str(ids[i]) for i in range(own[start], own[at - 1] + 1))
                                               for ids, own in ((ids_a, own_a), (ids_b, own_b))))
                        start = at
                yield len(ids_a), len(ids_b), groups, [(ids_a[i], ids_b[j]) for i, j in set(zip(own_a, own_b))]
                continue
        yield 0, 0, [], []


def test_alignment(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    texts = TEXTS + TEXTS[-4:]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id bigint, text string, run int")
    got = {r.doc_id: r for r in alignment.count_links(alignment.align(docs.repartition(3), *paths)).collect()}
    want = list(alignment_of(texts, *paths))
    count = Counter(pair for *_, links in want for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    assert len(got) == len(texts) and sum(bool(x[0]) for x in want) > 20
    for i, (n_a, n_b, groups, links) in enumerate(want):
        assert (got[i].n_a, got[i].n_b, got[i].n_groups, got[i].n_links) == (n_a, n_b, len(groups), len(links))
        assert got[i].groups == ";".join(groups)
        assert got[i].count_sum == sum(count[pair] for pair in links)
        assert got[i].n_best == sum(count[pair] == best[pair[0]] for pair in links)
    assert alignment.count_links(alignment.align(docs.limit(0), *paths)).count() == 0


def test_alignment_encodes_many_words_at_once():
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    assert alignment._forms(*paths) is alignment._forms(*paths)
    forms, encoded = alignment.Forms(*paths), []

    class Counted:  # stands for the second tokenizer
        def encode(self, text, **options):
            encoded.extend([text] if isinstance(text, str) else text)
            return encode(text, **options)

    encode, forms.b = forms.b.encode, Counted()
    text = " ".join(f"w{i}" for i in range(2000))
    _, _, numbers, _ = forms.align([text.encode()])
    assert numbers[0, 0] >= 2000 and len(encoded) < 10

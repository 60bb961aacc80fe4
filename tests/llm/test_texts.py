"""Text operators against plain Python over small tables with odd rows. All texts are made up."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from policyframe.llm import backoff, decontaminate, line_dedup, packing, quality, simhash, span_dedup
from policyframe.llm import queries, surrogates

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "doc_id bigint, text string, key string, n_words int, bits string"


def prose(seed, n):
    rng = random.Random(seed)
    words = ["Alpha", "beta", "gamma", "delta.", "Épsilon", "zeta,", "eta!", "theta", "İota", "kappa?", "x1"]
    return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "\t", "  "]) for _ in range(n))


SHARED = "This long line stands in many of the documents here."
ODD = [None, "", " ", "\n\n", "one", "two words", "a\x00b \x1f c\u0085d", "<|endoftext|> <|ENDOFTEXT|> \x01 z",
       "語" * 45, prose(1, 6000), prose(2, 60), prose(2, 60), prose(2, 60).upper()]
TEXTS = ODD + [f"{prose(i, 30)}\n  {SHARED if i % 2 else SHARED.upper()}\t\n{prose(i + 50, 9)}" for i in range(8)]


@pytest.fixture(scope="module")
def docs(spark):
    """One row per text, extra columns named like the operators' own, a repeated row, and no id once."""
    rows = [(i, text, "k", 1, "b") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[-1], (None, SHARED, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def collected(df):
    return sorted(map(tuple, df.collect()), key=repr)


def all_rows():
    return [*enumerate(TEXTS), (len(TEXTS) - 1, TEXTS[-1]), (None, SHARED)]


def words(text):
    return [w for w in re.split(f"[{SPACE}]+", (text or "").translate(LOWER)) if w]


def simhash_of(text):
    found = words(text)
    runs = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, nothing):
    prints = [(doc_id, simhash_of(text)) for doc_id, text in all_rows()]
    group = {bits: {bits} for _, bits in prints}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for bits in group[b]:
                    group[bits] = group[a]
    want = [(doc_id, f"{bits:016x}", min((i for i, other in prints if other in group[bits] and i is not None),
                                              default=None)) for doc_id, bits in prints]
    assert collected(simhash.near_duplicates(docs)) == sorted(want, key=repr)
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_join_all_close_fingerprints(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "GROUP_SIZE", 16)
    rng = random.Random(distance)
    prints = {0, 2 ** 64 - 1}
    for _ in range(40):
        bits = rng.getrandbits(64)
        for _ in range(8):
            prints.add(bits)
            for _ in range(rng.randint(1, 4)):
                bits ^= 1 << rng.randrange(64)
    prints = np.array(sorted(prints), np.uint64)
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= distance)
    want = simhash._forest(a, b, len(prints))
    rows = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "bits bigint")
    at = {int(x): i for i, x in enumerate(prints.view(np.int64))}
    links = [(at[r.a], at[r.b]) for r in simhash.links(rows, distance).collect()]
    assert all(want[a] == want[b] for a, b in links)
    got = simhash._forest(*np.array(links).T, len(prints))
    assert got.tolist() == want.tolist()


def test_shared_lines(docs, nothing):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    held = defaultdict(list)
    for doc_id, text in all_rows():
        for line in {key(line) for line in (text or "").split("\n")}:
            if len(line) >= 40 and doc_id is not None:
                held[line].append(doc_id)
    last = {line: max(ids) for line, ids in held.items() if len(ids) >= 5}
    want = []
    for doc_id, text in all_rows():
        lines = (text or "").split("\n")
        left = [x for x in lines if doc_id is None or last.get(key(x), doc_id) == doc_id]
        want.append((doc_id, "\n".join(left), len(lines), len(lines) - len(left)))
    assert sum(row[3] for row in want) == 7
    assert collected(line_dedup.dedup_lines([docs])) == sorted(want, key=repr)
    parts = [docs.where(f"pmod(coalesce(doc_id, 0), 6) = {i}") for i in range(6)]
    assert collected(line_dedup.dedup_lines(parts, runs=line_dedup.LineRuns(2))) == sorted(want, key=repr)
    whole = line_dedup.dedup_lines([docs], counts=False)
    assert whole.columns == docs.columns and whole.where("key = 'k'").count() == len(TEXTS) + 1
    assert line_dedup.dedup_lines([nothing]).count() == 0


def test_contamination(spark, docs, nothing, monkeypatch):
    item_words = lambda text: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    long = " ".join(TEXTS[9].split()[100:130])
    items = [(1, long), (2, "two words"), (3, None), (4, "..."), (5, "never found anywhere"), (1, long),
             (None, "one"), (6, "語" * 45)]
    windows = defaultdict(set)
    for item, text in items:
        found = item_words(text)
        for i in range(max(1, len(found) - 12) if found else 0):
            windows[tuple(found[i:i + 13])].add("" if item is None else str(item))
    want = []
    for doc_id, text in all_rows():
        found, hit, names = item_words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names |= owners
        want.append((doc_id, len(found), len(hit), sorted(names)))
    table = spark.createDataFrame(items, "item_id int, text string")
    columns = ["doc_id", "n_words", "n_hit", "items"]
    once = decontaminate.find_contamination(docs, table)
    assert collected(once.select(columns)) == sorted(want, key=repr)
    assert all(sum(b - a for a, b in r.hits) == r.n_hit for r in once.collect())
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 40)
    assert collected(decontaminate.find_contamination(docs, table).select(columns)) == sorted(want, key=repr)
    assert decontaminate.find_contamination(nothing, table).count() == 0
    assert decontaminate.find_contamination(docs, table.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("size,segment", [(4096, 1 << 20), (64, 500)])
def test_packing_gives_every_token_once(docs, nothing, monkeypatch, size, segment):
    from tokenizers import Tokenizer
    monkeypatch.setattr(packing, "_SEGMENT", segment)
    monkeypatch.setattr(packing, "HARD_STEP", min(packing.HARD_STEP, size // 2))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), path, size).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_doc[p.doc_id].append(p)
        of_sequence[p.sequence_id].append(p)
    for doc_id, text in enumerate(TEXTS):
        own = sorted(of_doc[doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in of_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert sum(p.length for p in own) <= size
    assert packing.pack(docs, path).count() >= len(TEXTS) + 2
    assert packing.pack(nothing, path).count() == 0


def test_packing_cuts_are_the_cheapest():
    rng = random.Random(5)
    for _ in range(50):
        places = np.cumsum([rng.randint(1, 9) for _ in range(12)]).tolist()
        costs = [rng.choice([0, 3, 8]) for _ in places]
        cost_of = dict(zip(places, costs))

        def best(at):
            if at == places[-1]:
                return 0
            return min(12 - (p - at) + cost_of[p] + best(p) for p in places if at < p <= at + 12)

        cuts = packing.windows(places, costs, 12)
        ends = [0, *cuts]
        assert cuts[-1] == places[-1] and all(0 < b - a <= 12 for a, b in zip(ends, cuts))
        assert sum(12 - (b - a) + cost_of[b] for a, b in zip(ends, cuts)) == best(0)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_backoff_scores(docs, nothing, monkeypatch, order):
    monkeypatch.setattr(backoff, "BATCH_BYTES", 20_000)
    texts = [(doc_id, words(text)) for doc_id, text in all_rows()]
    counts = Counter(tuple(w[i:i + n]) for _, w in texts for n in range(1, order + 1) for i in range(len(w) - n + 1))
    total = sum(len(w) for _, w in texts)

    def score(gram):
        if len(gram) == 1:
            return counts[gram] / total
        return counts[gram] / counts[gram[:-1]] if counts[gram] >= 2 else 0.4 * score(gram[1:])

    want = {}
    for doc_id, w in texts:
        want[doc_id] = (len(w), sum(math.log(score(tuple(w[max(0, i - order + 1):i + 1]))) for i in range(len(w))))
    got = backoff.score_documents(docs, order=order).collect()
    assert len(got) == len(texts)
    for row in got:
        assert row.n_words == want[row.doc_id][0]
        assert row.log_prob == pytest.approx(want[row.doc_id][1])
        assert row.score is None if not row.n_words else row.score == pytest.approx(row.log_prob / row.n_words)
    assert backoff.score_documents(nothing).count() == 0


def test_backoff_scores_by_another_corpus(spark):
    rows = lambda *texts: spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.log_prob for r in backoff.score_documents(
        rows("a b", "b a", "new"), rows("a b", "a b", "a c")).collect()}
    assert got == pytest.approx({0: math.log(3 / 6 * 2 / 3), 1: math.log(2 / 6 * 0.4 * 3 / 6), 2: math.log(1 / 6)})


def test_scores_depend_on_two_words_before(spark, tmp_path):
    rows = list(enumerate(["a b c", "a b c", "x b d", "x b d"]))
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.language_model_scores(spark, str(tmp_path)).collect()
    assert [r.log_prob for r in got] == pytest.approx([math.log(2 / 12)] * 4)


def test_repeated_passages(spark, nothing):
    passage = "".join(f"Sentence {i} of the shared passage has these nine words. " for i in range(6))
    own = lambda i: "".join(f"Only text {i} has sentence {n} with words like w{i * 7 + n}. " for n in range(5))
    rows = [(1, own(1) + passage + own(2)), (2, own(3) + passage.upper().replace(" ", "  ") + own(4)),
            (3, own(5)), (4, own(6) + passage + passage), (5, None), (6, ""), (None, passage), (7, passage),
            (7, passage), (8, "Short. Short. Short.")]
    got = collected(span_dedup.dedup_spans(spark.createDataFrame(rows, "doc_id bigint, text string")))
    want = [(1, rows[0][1], 16, 0), (2, own(3) + own(4), 16, 6), (3, own(5), 5, 0), (4, own(6), 17, 12),
            (5, "", 0, 0), (6, "", 0, 0), (None, passage, 6, 0), (7, "", 6, 6), (7, "", 6, 6),
            (8, "Short. Short. Short.", 3, 0)]
    assert got == sorted(want, key=repr)
    assert span_dedup.dedup_spans(nothing).count() == 0


@pytest.mark.parametrize("sizes", [(40, 12, 12), (12, 12, 40), (60, 3), (3, 60), (9, 9, 9, 9), (30, 1, 1, 1)])
def test_repeated_passages_go_to_their_last_sentence(spark, sizes):
    sentence = lambda name, n: " ".join(f"{name}{i}" for i in range(n)) + ". "
    passage = "".join(sentence(f"shared{k}x", n) for k, n in enumerate(sizes))
    own = [sentence(f"own{k}x", 8) for k in range(6)]
    rows = [(1, own[0] + passage + own[1]), (2, own[2] + passage + own[3]), (3, own[4] + passage),
            (4, passage + own[5] + passage)]
    got = collected(span_dedup.dedup_spans(spark.createDataFrame(rows, "doc_id bigint, text string")))
    n = len(sizes)
    assert got == [(1, rows[0][1], n + 2, 0), (2, own[2] + own[3], n + 2, n), (3, own[4], n + 1, n),
                   (4, own[5], 2 * n + 1, 2 * n)]
    alone = spark.createDataFrame([(1, passage + own[0] + passage)], "doc_id bigint, text string")
    assert collected(span_dedup.dedup_spans(alone)) == [(1, passage + own[0], 2 * n + 1, n)]


def test_surrogates_keep_type_and_identity(spark, nothing):
    # Invented people and numbers.
    texts = [(1, "Mail jo.doe1@mail.example.org or JO.DOE1@mail.example.org, call +1 (456) 555-2186."),
             (2, "From 10.20.30.40: +1 456 555 2186, card 4337 1665 9846 4399. token = \"abcd1234efgh\""),
             (3, "Mrs Anna Bell met Mr Carl Dorn; Ms Anna Bell left. г-жа Анна Белова"), (3, "jo.doe1@mail.example.org"),
             (None, "10.20.30.40 and 10.20.30.41"), (4, None), (5, ""), (6, "No data, 12 or 3.14 here.")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    got = [r.text for r in surrogates.replace_personal_data(docs, "k").orderBy("doc_id", "n_entities").collect()]
    ips, mail, numbers, lone, people, empty, blank, plain = got
    first, second = re.fullmatch(r"Mail (\S+@\S+) or (\S+@\S+), call \+\d \(\d{3}\) \d{3}-\d{4}\.", mail).groups()
    assert first == second == lone and "doe" not in first
    address, phone, card, secret = re.fullmatch(
        r"From ([\d.]+): (\+\d \d{3} \d{3} \d{4}), card (\d{4} \d{4} \d{4} \d{4})\. token = \"(\w{12})\"", numbers).groups()
    assert re.sub(r"\D", "", phone) == re.sub(r"\D", "", mail.split("call ")[1])
    digits = [int(d) for d in card if d != " "][::-1]
    assert sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0
    assert secret != "abcd1234efgh"
    assert ips.split(" and ")[0] == address != ips.split(" and ")[1]
    a, b, c, d = re.fullmatch(r"Mrs (\w+ \w+a) met Mr (\w+ \w+o); Ms (\w+ \w+a) left\. г-жа ([а-яА-Я]+ [а-яА-Я]+ова)", people).groups()
    assert a == c and len({a, b, "Anna Bell"}) == 3
    assert (empty, blank, plain) == (None, "", texts[-1][1])
    assert surrogates.replace_personal_data(nothing, "k").count() == 0


@pytest.mark.parametrize("label", ["token = \"", "TOKEN = \"", "Password: ", "API_KEY=", "Secret='"])
def test_secrets_go_whatever_the_case_of_their_label(spark, label):
    # Invented secrets.
    docs = spark.createDataFrame([(1, f"SET {label}9233A8EC77B01D4F NOW")], "doc_id bigint, text string")
    row = surrogates.replace_personal_data(docs, "k").first()
    new = re.fullmatch(rf"SET {re.escape(label)}(\d{{4}}[A-Z]\d[A-Z]{{2}}\d{{2}}[A-Z]\d{{2}}[A-Z]\d[A-Z]) NOW", row.text)
    assert new and new[1] != "9233A8EC77B01D4F" and row.n_entities == 1


def test_phone_numbers_go_as_a_whole(spark):
    # Invented numbers.
    phones = ["+1 (743) 555-3824", "+14155552671", "+1 4155552671", "+1-415-555-2671", "+49 30 12345678",
              "743-555-3824", "843-555-3824", "743.555.3824", "1-743-555-3824", "(743) 555-3824", "01 23 45 67 89",
              "020 7946 0958", "030 12345678"]
    plain = ["2024-01-15", "2010-2015", "3.14159265", "1234-1245", "+100000", "12345678"]
    docs = spark.createDataFrame(list(enumerate(f"Call {x} now" for x in phones + plain)), "doc_id bigint, text string")
    got = [r.text[5:-4] for r in surrogates.replace_personal_data(docs, "k").orderBy("doc_id").collect()]
    shape = lambda text: re.sub(r"\d", "0", text)
    groups = lambda text: re.findall(r"\d+", text)
    for old, new in zip(phones, got):
        assert shape(new) == shape(old) and new != old
        assert all(a != b for a, b in zip(groups(old), groups(new)) if len(a) > 2), (old, new)
    assert re.sub(r"\D", "", got[5]) == re.sub(r"\D", "", got[7])
    assert got[5][4:] != got[6][4:]
    assert got[len(phones):] == plain


def test_one_person_stays_one_and_look_alikes_stay(spark):
    # Invented people and numbers; only the first number has the checksum of a card.
    texts = ["Mr Carl Dorn came. Later Carl Dorn and Mr Dorn's dog met Dr. Eva Klee, Frau Dr. Klee and Dornach.",
             "Carl Dorn has no title here.", "4337 1665 9846 4399, 4337 1665 9846 4398 and " + "1 " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    people, plain, numbers = surrogates.replace_personal_data(docs, "k").orderBy("doc_id").collect()
    carl, dorn, eva, klee = re.fullmatch(
        r"Mr (\w+o) (\w+o) came\. Later \1 \2 and Mr \2's dog met Dr\. (\w+e) (\w+a), Frau Dr\. \4 and Dornach\.", people.text).groups()
    assert len({carl, dorn, eva, klee, "Carl", "Dorn", "Eva", "Klee"}) == 8 and people.n_entities == 8
    assert plain.text == texts[1] and numbers.n_entities == 1
    assert numbers.text[19:] == texts[2][19:] and numbers.text[:19] != texts[2][:19]


def test_taken_surrogates_are_tried_again(spark, monkeypatch):
    # The first number gives everybody the same surrogate, and the second one's is a real value.
    from pyspark.sql import functions as F
    monkeypatch.setattr(surrogates, "_surrogate", lambda key, attempt: F.lit("x") if attempt == 0 else
                        F.lit("b") if attempt == 1 else F.concat(F.lit("new "), F.col("value")))
    values = spark.createDataFrame([("ip", v) for v in "abcd"], "kind string, value string")
    got = {r.value: r.fake for r in surrogates._assigned(values, "k").collect()}
    assert got == {"a": "x", "b": "new b", "c": "new c", "d": "new d"}


def test_quality_on_held_out_documents(spark, nothing):
    good = [prose(i, 80).replace("\t", " ") for i in range(300)]
    bad = [f"BUY{i} NOW!! " * 40 for i in range(60)]
    rows = [(i, text) for i, text in enumerate(good + bad)]
    docs = spark.createDataFrame(rows + [(1000, None), (1001, ""), (None, "x")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 360, 2)] + [(None, 1), (5, None)],
                                   "doc_id bigint, quality int")
    model = quality.learn(docs, labels)
    got = quality.score_quality(docs, model).withColumn("held", quality.held_out()).collect()
    assert len(got) == len(rows) + 3 and all(0 <= r.quality_score <= 1 for r in got)
    tested = [(r.quality_score >= 0.5) == (r.doc_id < 300) for r in got if r.held and r.doc_id < 1000]
    assert len(tested) > 80 and sum(tested) / len(tested) > 0.95
    assert quality.score_quality(nothing, model).count() == 0
    assert {r.quality_score for r in quality.score_quality(docs, quality.learn(docs, labels.limit(0))).collect()} == {0.5}


def test_hash_of_kept_text_is_of_utf8(docs):
    from pyspark.sql import functions as F
    row = line_dedup.dedup_lines([docs.where("doc_id = 8")]).select("text", F.sha2("text", 256).alias("h")).first()
    assert row.h == hashlib.sha256(row.text.encode()).hexdigest()


def test_names_do_not_run_out_and_long_hosts_are_read(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = [f"Frau Q{letters[i // 676 % 26]}{letters[i // 26 % 26]}{letters[i % 26]}" for i in range(9000)]
    texts = [" und ".join(names[i:i + 300]) for i in range(0, 9000, 300)] + ["x@a" + ".a" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = [r.text for r in surrogates.replace_personal_data(docs, "k").orderBy("doc_id").collect()]
    assert len({name for text in got[:-1] for name in text.split(" und ")}) == 9000
    assert got[-1].endswith(".a" * 1000) and not got[-1].startswith("x@a.a")

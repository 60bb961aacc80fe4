"""Neighbour search and URL rules against plain Python over small tables with odd rows."""

import re

import numpy as np
import pytest

from policyframe.llm import components, neighbours, url_filter


def test_nearest_is_exact_on_a_small_table(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 60)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 10)
    rng = np.random.default_rng(1)
    points = np.round(rng.standard_normal((200, 8)), 2)
    points[50:90] = points[50]  # many copies of one vector
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] + [1.0] * 7), (904, [1.0]),
           (905, []), (None, [1.0] * 8), (906, [float("inf")] * 8)]
    rows = [(i, x.tolist()) for i, x in enumerate(points)] + odd + [(3, points[3].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest(vectors, vectors.where("vec_id % 10 = 0")).collect()
    want = []
    for i in range(0, 200, 10):
        far = np.sqrt(((points - points[i]) ** 2).sum(1))
        best = [j for j in np.lexsort((np.arange(200), far)) if j != i][:10]
        want += [(i, rank, int(j), pytest.approx(far[j])) for rank, j in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0


def test_forest_finds_nine_in_ten(monkeypatch):
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((neighbours.SHARD_ROWS, 64))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    reached = neighbours._candidates(rows, rows[:100], 48, 1000)
    near = np.argsort(((rows[None, :100].transpose(1, 0, 2) - rows) ** 2).sum(2), 1)[:, 1:11]
    assert np.take_along_axis(reached, near, 1).mean() > 0.9
    assert reached.mean() < 0.4


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow"), ("a.example.net", "/en/x", "block"), ("b.org", "", "block"), ("net", "/", "allow"),
         (None, "/", "block")]
URLS = [None, "", "no scheme", "http://", "http://NET", "http://net/", "https://Www.Example.NET/en/a?x=/de/#y",
        "http://a.example.net/en/xyz", "http://xexample.net/en/", "http://example.com/de/", "http://example.com/den",
        "http://m.example.com?/de/", "http://org/fr/", "x://b.org", "x://c.b.org/é#://", "http://a..org/fr/\n",
        "http://example.net/en/" + "long/" * 3000, "a://b://net/"]


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_url_rules(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        urls = URLS + [f"http://h{i % 7}.example.net/{'en' if i % 2 else 'de'}/{i % 50}" for i in range(400)]
        pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)] + [(None, "http://net/", "y")],
                                      "page_id bigint, url string, verdict string")
        rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
        got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge(pages, rules).collect()}
        for i, url in enumerate(urls):
            found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
            host, path = (found[1].lower(), found[2]) if found else ("", "")
            fits = [(len(h + p), h + p, v) for h, p, v in RULES
                    if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
            assert got[i] == (max(fits)[1:] if fits else (None, "allow")), url
        assert got[None] == ("net/", "block") and len(got) == len(urls) + 1
        assert {r.verdict for r in url_filter.judge(pages, rules.limit(0), "block").collect()} == {"block"}
        assert url_filter.judge(pages.limit(0), rules).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 3), (201, 7)]
    got = {r.node: r.root for r in components.components(
        spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 201: 0}

"""Approximate nearest neighbours from a forest of sorted hash strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors that share a forest, and queries that search it together.
SHARD_ROWS = 8192
QUERY_ROWS = 4096
# Symbols of a hash string; 16 bits each.
_DEPTH = 4


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` rows with an id and a finite vector other than zero.

    Vectors of another length than most are left out as well.
    """
    fine = vectors.select("vec_id", "embedding").where(
        "vec_id is not null and exists(embedding, x -> x != 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    common = fine.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return fine.where(F.size("embedding") == (common.n if common else 0))


def _distinct(table: pa.Table, copies: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, one row per id, with at most ``copies`` ids for the same vector."""
    ids = table["vec_id"].to_numpy()
    rows = table["embedding"].combine_chunks().flatten().to_numpy().astype(float)
    rows = rows.reshape(len(ids), -1) + 0.0  # -0.0 becomes 0.0
    keys = np.ascontiguousarray(rows).view(f"V{rows.shape[1] * 8}")[:, 0]
    _, same = np.unique(keys, return_inverse=True)
    order = np.lexsort((same, ids))
    order = order[np.append(True, np.diff(ids[order]) != 0)]
    order = order[np.argsort(same[order], kind="stable")]
    first = np.append(True, np.diff(same[order]) != 0)
    place = np.arange(len(order))
    order = order[place - np.maximum.accumulate(np.where(first, place, 0)) < copies]
    return ids[order], rows[order]


def _strings(rows: np.ndarray, tree: int) -> np.ndarray:
    """Hash strings: the largest coordinates, with signs, after the tree's random rotation."""
    n = rows.shape[1]
    turned = rows @ np.linalg.qr(np.random.default_rng(tree).standard_normal((n, n)))[0]
    out = np.zeros(len(rows), np.uint64)
    size = np.abs(turned)
    for _ in range(_DEPTH):
        at = size.argmax(1)[:, None]
        symbol = 2 * at + (np.take_along_axis(turned, at, 1) > 0)
        out = out << np.uint64(16) | symbol[:, 0].astype(np.uint64)
        np.put_along_axis(size, at, -1, 1)
    return out


def _candidates(rows: np.ndarray, queries: np.ndarray, trees: int, wanted: int) -> np.ndarray:
    """For each query, which rows its search of the forest reaches.

    Every tree is a sorted array of strings, so the rows that share a prefix
    with a query lie together. The search starts at whole strings and goes up
    in all trees at once, symbol by symbol, until ``wanted`` rows share the
    prefixes; without any symbol those are all rows.
    """
    found = []
    for tree in range(trees):
        strings = _strings(rows, tree)
        order = np.argsort(strings)
        strings, own = strings[order], _strings(queries, tree)
        ranges = []
        for depth in range(_DEPTH, 0, -1):
            rest = np.uint64((1 << 16 * (_DEPTH - depth)) - 1)
            ranges.append((np.searchsorted(strings, own & ~rest),
                           np.searchsorted(strings, own | rest, "right")))
        found.append((order, ranges))
    reached = np.zeros((len(queries), len(rows)), bool)
    searching = np.arange(len(queries))
    for level in range(_DEPTH):
        for order, ranges in found:
            first, stop = (x[searching].tolist() for x in ranges[level])
            for query, a, b in zip(searching.tolist(), first, stop):
                reached[query, order[a:b]] = True
        searching = searching[reached[searching].sum(1) < wanted]
    reached[searching] = True
    return reached


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, trees: int = 48,
            wanted: int = 1000) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, by Euclidean distance.

    Both have ``vec_id`` and ``embedding``. The vectors are dealt to shards of
    about ``SHARD_ROWS``, each with a forest of ``trees``; every block of
    queries searches every shard and computes exact distances to at least
    ``wanted`` candidates there, or to all of a smaller shard. Of equal vectors
    a shard keeps the ``k`` + 1 smallest ids, as more can't be results.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the
    distance). A query never finds its own id; ties go to the smaller one. See
    :func:`usable` for vectors that take no part. Of several vectors under one
    id a fixed one counts.
    """
    vectors, queries = usable(vectors), usable(queries)
    shards = max(1, round(vectors.count() / SHARD_ROWS))
    parts = max(1, round(queries.count() / QUERY_ROWS))
    shard, part = F.pmod(F.xxhash64("vec_id"), F.lit(shards)), F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    rows = vectors.select("vec_id", "embedding", shard.alias("shard"), every(parts).alias("part"))
    asked = queries.select("vec_id", "embedding", every(shards).alias("shard"), part.alias("part"))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = ([], [], [])
        if rows.num_rows and asked.num_rows:
            ids, points = _distinct(rows, k + 1)
            names, places = _distinct(asked, asked.num_rows)
            if points.shape[1] == places.shape[1]:
                for at in range(0, len(names), 512):
                    reached = _candidates(points, places[at:at + 512], trees, wanted)
                    for name, place, near in zip(names[at:], places[at:], reached):
                        near = np.flatnonzero(near & (ids != name))
                        far = np.sqrt(((points[near] - place) ** 2).sum(1))
                        best = np.lexsort((ids[near], far))[:k]
                        for column, values in zip(out, ([name] * len(best), ids[near[best]], far[best])):
                            column.extend(values)
        return pa.table({"query_id": pa.array(out[0], pa.int64()),
                         "vec_id": pa.array(out[1], pa.int64()), "score": pa.array(out[2], pa.float64())})

    found = rows.groupBy("shard", "part").cogroup(asked.groupBy("shard", "part")).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

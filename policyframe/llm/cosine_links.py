"""Near-duplicate vectors: pairs of high cosine, found through spherical caps that both lie in."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.llm.common import kept, map_texts, spans
from policyframe.llm.components import components
from policyframe.llm.neighbours import usable

# Vectors that a cap holds on average, and vectors of a cap that one task compares at most.
CAP_ROWS = 128
TASK_ROWS = 2048
# Caps that two vectors of just the wanted cosine share on average, and the codes that these are spread over.
_SHARED = 20
_CODES = 6
# Sign bits by which vectors of a cap are compared before their vectors are read, in words of 64.
_SKETCH = 2
# Numbers in the vectors of one row, where members of two balls are compared.
_CHUNK = 1 << 13
_MARGIN = 1e-6


class Caps:
    """Random directions that combine one of ``words`` for each half of the coordinates."""

    def __init__(self, dim: int, words: int, seed: int):
        halves = np.array_split(np.random.default_rng(seed).standard_normal((dim, words)), 2)
        self.words, self.halves, self.cut = words, halves, len(halves[0])

    def _scores(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows[:, :self.cut] @ self.halves[0], rows[:, self.cut:] @ self.halves[1]

    def nearest(self, rows: np.ndarray) -> np.ndarray:
        """The direction nearest to each row: the best word of each half."""
        a, b = self._scores(rows)
        return a.argmax(1) * self.words + b.argmax(1)

    def within(self, rows: np.ndarray, height: float) -> tuple[np.ndarray, np.ndarray]:
        """All (row, direction) whose product exceeds ``height``.

        A word of the first half is only combined with those words of the second
        that lift it over the height, which head the sorted list of their scores.
        """
        a, b = self._scores(rows)
        order = np.argsort(-b, 1)
        b = np.take_along_axis(b, order, 1)
        row, word = np.nonzero(a + b[:, :1] > height)
        # One sorted array for all rows: each row's scores lie in a range of its own.
        wide = 2 * (np.abs(b).max() + np.abs(a).max() + abs(height)) + 1
        keys = (np.arange(len(rows))[:, None] * wide - b).ravel()
        n = np.searchsorted(keys, row * wide - (height - a[row, word])) - row * self.words
        second = order[np.repeat(row, n), spans(n)]
        return np.repeat(row, n), np.repeat(word, n) * self.words + second


def _plan(n: int, cosine: float) -> tuple[int, float]:
    """Words for each half of a code, and the height of caps, for ``n`` vectors.

    As a random vector's product with a direction is about normal, the height
    leaves ``CAP_ROWS`` of ``n`` in a cap. Then there are so many caps that
    vectors of the given cosine share ``_SHARED`` on average.
    """
    if n <= CAP_ROWS:
        return 1, -1e9  # one cap for all
    normal = NormalDist()
    share = CAP_ROWS / n
    height = normal.inv_cdf(1 - share)
    first = [normal.inv_cdf(1 - share * (i + 0.5) / 100) for i in range(100)]
    both = share * sum(1 - normal.cdf((height - cosine * x) / math.sqrt(1 - cosine ** 2)) for x in first) / 100
    return math.ceil(math.sqrt(_SHARED / both / _CODES)), height


def _units(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # squares of very large or small numbers don't fit
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _angle(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip((a * b).sum(1), -1, 1))


def _balls(points: DataFrame, dim: int, words: int, radius: float) -> tuple[DataFrame, DataFrame]:
    """``(vec_id, embedding, ball)`` and ``(ball, size, radius, centre)``: close vectors in balls around their mean.

    Vectors with the same nearest direction share a mean, and those within
    ``radius`` of it make a ball, named by its smallest ``vec_id``; the rest try
    once more with other directions. A vector left alone is a ball of its own.
    Means are sums that combine before the shuffle, so a large group of copies
    is never gathered.
    """
    item = points.schema["embedding"].dataType.simpleString()
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    mean = F.array(*[F.avg(F.get("embedding", F.lit(i)) / norm) for i in range(dim)])
    members, balls, rest = [], [], points
    for seed in (1001, 1002):
        def cells(batches: Iterator[pa.RecordBatch], seed: int = seed) -> Iterator[pa.RecordBatch]:
            caps = Caps(dim, words, seed)
            for batch in batches:
                if batch.num_rows:
                    cell = caps.nearest(_units(batch.column("embedding")))
                    yield pa.record_batch([*batch.columns, cell], ["vec_id", "embedding", "cell"])

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    angle = _angle(_units(batch.column("embedding")), _units(batch.column("mean")))
                    yield pa.record_batch([*batch.columns[:3], angle], ["vec_id", "embedding", "cell", "angle"])

        celled = kept(map_texts(rest, cells, f"vec_id bigint, embedding {item}, cell bigint"))
        means = kept(celled.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), mean.alias("mean"))
                     .where("n > 1 and exists(mean, x -> abs(x) > 1e-9)").drop("n"))
        near = kept(map_texts(celled.join(means, "cell").select("vec_id", "embedding", "cell", "mean"), measure,
                              f"vec_id bigint, embedding {item}, cell bigint, angle double")
                    .where(F.col("angle") <= radius))
        found = kept(near.groupBy("cell").agg(F.min("vec_id").alias("ball"), F.count(F.lit(1)).alias("size"),
                                              F.max("angle").alias("radius")).join(means, "cell"))
        balls.append(found.select("ball", "size", "radius", F.col("mean").alias("centre")))
        members.append(near.join(found.select("cell", "ball"), "cell").select("vec_id", "embedding", "ball"))
        rest = celled.join(near.select("vec_id"), "vec_id", "left_anti").select("vec_id", "embedding")
    rest = kept(rest)
    members.append(rest.select("vec_id", "embedding", F.col("vec_id").alias("ball")))
    balls.append(rest.select("vec_id", F.lit(1).cast("bigint"), F.lit(0.0), F.col("embedding").cast("array<double>")))
    return kept(reduce(DataFrame.union, members)), reduce(DataFrame.union, balls)


def _near_balls(members: DataFrame, balls: DataFrame, dim: int, words: int, height: float,
                cosine: float) -> DataFrame:
    """``(a, b, sure)``: balls that may hold linked vectors, and whether all of theirs are linked.

    Balls meet in the caps that their members lie in. There, only signs of their
    centres' products with random directions are compared, and the centres
    themselves once for each pair that may be near. A cap of many balls is cut
    into parts, and each two parts are compared in a task of their own.
    """
    limit, bits = math.acos(cosine), 64 * _SKETCH

    def caps_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = [Caps(dim, words, seed) for seed in range(_CODES if words > 1 else 1)]
        for batch in batches:
            if batch.num_rows:
                rows, ball = _units(batch.column("embedding")), batch.column("ball").to_numpy()
                for seed, code in enumerate(codes):
                    row, cap = code.within(rows, height)
                    found = np.unique(np.stack((cap * _CODES + seed, ball[row])), axis=1)
                    yield pa.record_batch(list(found), ["cap", "ball"])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = np.random.default_rng(2001).standard_normal((dim, bits))
        for batch in batches:
            if batch.num_rows:
                signs = np.packbits(_units(batch.column("centre")) @ directions > 0, axis=1)
                yield pa.record_batch([batch.column("ball"), batch.column("radius"),
                                       pa.array([x.tobytes() for x in signs])], ["ball", "radius", "signs"])

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        ball, part, radius = (table[c].to_numpy() for c in ("ball", "part", "radius"))
        signs = np.frombuffer(b"".join(table["signs"].to_pylist()), np.uint64).reshape(len(ball), -1)
        a, b = [], []
        for i in range(0, len(ball), 256):
            own = slice(i, i + 256)
            differ = sum(np.bitwise_count(signs[own, None, k] ^ signs[:, k]).astype(np.int64) for k in range(_SKETCH))
            share = np.minimum((limit + radius[own, None] + radius) / math.pi, 0.5)
            # Five standard deviations more than signs differ on average at the largest angle that counts.
            near = differ <= bits * share + 5 * np.sqrt(bits * share * (1 - share))
            near &= ball[own, None] < ball
            if key[1] != key[2]:
                near &= part[own, None] != part
            x, y = np.nonzero(near)
            a.append(ball[own][x])
            b.append(ball[y])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = _units(batch.column("x")), _units(batch.column("y"))
                reach, angle = batch.column("reach").to_numpy(), _angle(x, y)
                near = np.where(reach > 0, angle <= limit + reach + _MARGIN, (x * y).sum(1) >= cosine)
                sure = (reach == 0) | (angle + reach <= limit - _MARGIN)
                yield pa.record_batch([batch.column("a"), batch.column("b"), sure], ["a", "b", "sure"]).filter(
                    pa.array(near))

    held = kept(map_texts(members.select("embedding", "ball"), caps_of, "cap bigint, ball bigint").distinct())
    large = held.groupBy("cap").count().where(F.col("count") > TASK_ROWS).select(
        "cap", F.ceil(F.col("count") / TASK_ROWS).alias("parts"))
    parts = (held.join(large, "cap", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("bigint")))
             .withColumn("part", F.pmod(F.xxhash64("ball"), F.col("parts")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))))
    signs = kept(map_texts(balls.select("ball", "radius", "centre"), sketch,
                           "ball bigint, radius double, signs binary"))
    pairs = (parts.join(signs, "ball").groupBy("cap", F.least("part", "other"), F.greatest("part", "other"))
             .applyInArrow(compare, "a bigint, b bigint").distinct())
    of = lambda name, vector: balls.select(F.col("ball").alias(name), F.col("centre").alias(vector),
                                           F.col("radius").alias(f"{name}_radius"))
    met = pairs.join(of("a", "x"), "a").join(of("b", "y"), "b").select(
        "a", "b", "x", "y", (F.col("a_radius") + F.col("b_radius")).alias("reach"))
    return map_texts(met, judge, "a bigint, b bigint, sure boolean")


def _partly(pairs: DataFrame, members: DataFrame, dim: int, cosine: float) -> DataFrame:
    """``(vec_id, ball, other, n)``: for balls ``(a, b)``, how many of the other's vectors each one links to."""
    rows = max(1, _CHUNK // dim)
    some = members.join(pairs.select(F.explode(F.array("a", "b")).alias("ball")).distinct(), "ball")
    sizes = some.groupBy("ball").agg(F.ceil(F.count(F.lit(1)) / rows).alias("chunks"))
    chunks = kept(some.join(sizes, "ball").groupBy("ball", F.pmod(F.xxhash64("vec_id"), "chunks").alias("chunk"))
                  .agg(F.collect_list("vec_id").alias("ids"), F.flatten(F.collect_list("embedding")).alias("numbers")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, b, a_ids, b_ids, a_numbers, b_numbers = (column[row] for column in batch.columns)
                x, y = (_units(pa.FixedSizeListArray.from_arrays(numbers.values, dim))
                        for numbers in (a_numbers, b_numbers))
                linked = x @ y.T >= cosine
                for ids, ball, other, n in ((a_ids, a, b, linked.sum(1)), (b_ids, b, a, linked.sum(0))):
                    some = np.flatnonzero(n)
                    yield pa.record_batch([ids.values.to_numpy()[some], np.full(len(some), ball.as_py()),
                                           np.full(len(some), other.as_py()), n[some]],
                                          ["vec_id", "ball", "other", "n"])

    left = chunks.select(F.col("ball").alias("a"), F.col("ids").alias("a_ids"), F.col("numbers").alias("a_numbers"))
    right = chunks.select(F.col("ball").alias("b"), F.col("ids").alias("b_ids"), F.col("numbers").alias("b_numbers"))
    return map_texts(pairs.select("a", "b").join(left, "a").join(right, "b").select(
        "a", "b", "a_ids", "b_ids", "a_numbers", "b_numbers"), count,
        "vec_id bigint, ball bigint, other bigint, n bigint")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Which rows of ``vectors(vec_id, embedding)`` have a cosine of ``cosine`` (above 0) or more.

    Returns ``vec_id``, ``n_links`` (other vectors that it is linked to),
    ``component_id`` (the smallest ``vec_id`` that links reach) and ``kept``,
    true for that one. Vectors that :func:`usable` leaves out link with nothing.
    Rows without ``vec_id`` are left out; of several under one id a fixed one
    counts.

    Every link reported is exact. Vectors meet in random caps, so a few links of
    barely the wanted cosine may be missed: about 1 in 500. Close copies are
    gathered in balls first. All vectors of a ball are linked, and often those of
    two balls, so a group of copies is counted without listing its pairs.
    """
    rows = kept(vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    points = usable(rows)
    n, dim = points.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    words, height = _plan(n, cosine)
    members, balls = _balls(points, dim, max(2, words), math.acos(cosine) / 2 - _MARGIN)
    pairs = kept(_near_balls(members, balls, dim, words, height, cosine))
    partly = kept(_partly(pairs.where("not sure"), members, dim, cosine))

    sure = pairs.where("sure").select("a", "b")
    links = sure.union(partly.select("ball", "other").where("ball < other").distinct())
    roots = kept(components(links))
    sizes = balls.select("ball", "size")
    whole = (sure.union(sure.select("b", "a")).toDF("ball", "other")
             .join(sizes.toDF("other", "others"), "other").groupBy("ball").agg(F.sum("others").alias("others")))
    of_ball = (sizes.join(whole, "ball", "left").join(roots, F.col("ball") == F.col("node"), "left")
               .select("ball", (F.col("size") - 1 + F.coalesce("others", F.lit(0))).alias("together"),
                       F.coalesce("root", "ball").alias("component_id")))
    single = partly.groupBy("vec_id").agg(F.sum("n").alias("n"))
    linked = (members.select("vec_id", "ball").join(kept(of_ball), "ball").join(single, "vec_id", "left")
              .select("vec_id", (F.col("together") + F.coalesce("n", F.lit(0))).alias("n_links"), "component_id"))
    out = rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))

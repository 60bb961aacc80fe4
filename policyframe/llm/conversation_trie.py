"""Which conversations begin alike: a trie of their turns, counted in compacted form."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyframe.llm.common import kept, map_texts, spans
from policyframe.operators.ordering import document_rank

# Turns of a conversation that one row holds; longer ones take several.
BAND = 4096
# Turns on the edges of a task's trie before it is handed on and a new one begins.
_TRIE_TURNS = 1 << 20
# Characters of a list of ids that one row holds.
_LIST_PART = 1 << 16


def numbered(conversations: DataFrame) -> DataFrame:
    """``(conv_id, position, role, text)``: turns numbered from 1 within their conversation.

    In the order of ``turn``, null first; ties go by role and text. A null role
    or text becomes empty. Rows without ``conv_id`` take no part.
    """
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return document_rank(turns, ["conv_id"], ["turn", "role", "text"], "position").drop("turn")


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Trie:
    """A z-fast trie of paths, each a list of prefix digests.

    A node is an edge: what lies between two depths where paths part or end. It
    is filed under its handle, the digest at the fattest depth of the edge, so
    that the node where a path leaves the trie is found in a few steps, as in a
    binary search, however long the path is.
    """

    def __init__(self):
        self.above: list[int] = []
        self.depth: list[int] = []
        self.path: list[tuple[list[bytes], int]] = []  # one that runs through the node, and its row
        self.least: list[int] = []
        self.sums: list[tuple[int, ...]] = []
        self.handles: dict[bytes, int] = {}
        self.first: dict[bytes, int] = {}  # nodes by the first digest on their edge
        self.size = 0

    def _node(self, above: int, depth: int, path: tuple[list[bytes], int], least: int,
              sums: tuple[int, ...]) -> int:
        node = len(self.above)
        for column, value in zip((self.above, self.depth, self.path, self.least, self.sums),
                                 (above, depth, path, least, sums)):
            column.append(value)
        self._file(node)
        return node

    def _file(self, node: int) -> None:
        path = self.path[node][0]
        self.first[path[self.above[node] + 1]] = node
        self.handles[path[fattest(self.above[node], self.depth[node])]] = node

    def _exit(self, path: list[bytes]) -> tuple[int | None, int]:
        """The node on whose edge ``path`` leaves the trie or ends, and how deep it follows the trie."""
        low, high = 0, len(path) - 1
        node = None
        while low < high:
            at = fattest(low, high)
            found = self.handles.get(path[at])
            if found is None:
                high = at - 1
                continue
            node, depth = found, self.depth[found]
            if depth >= len(path) or self.path[node][0][depth] != path[depth]:
                low = at
                break
            low = depth
        else:
            if low == len(path) - 1:
                return node, low
            node = self.first.get(path[low + 1])
            if node is None:
                return None, low
            low += 1
        edge, high = self.path[node][0], min(self.depth[node], len(path) - 1)
        while low < high:  # equal up to low, at most up to high
            at = (low + high + 1) // 2
            low, high = (at, high) if edge[at] == path[at] else (low, at - 1)
        return node, low

    def insert(self, path: list[bytes], row: int, conversation: int, sums: tuple[int, ...]) -> None:
        """Adds a conversation; ``path[0]`` is where its path starts."""
        node, depth = self._exit(path)
        if node is not None and depth < self.depth[node]:  # cuts the edge in two
            edge, above = self.path[node], self.above[node]
            del self.handles[edge[0][fattest(above, self.depth[node])]]
            self.above[node] = depth
            self._file(node)
            node = self._node(above, depth, edge, conversation, (0,) * len(sums))
        if depth < len(path) - 1:
            self._node(depth, len(path) - 1, (path, row), conversation, sums)
            self.size += len(path) - 1 - depth
        else:
            self.sums[node] = tuple(map(sum, zip(self.sums[node], sums)))
            self.least[node] = min(self.least[node], conversation)

    def edges(self) -> Iterator[tuple[list[bytes], int, int, int, int, tuple[int, ...]]]:
        """Per node: a path through it and that path's row, its depths, its smallest conversation, its sums."""
        ends = {path[depth]: node for node, ((path, _), depth) in enumerate(zip(self.path, self.depth))}
        for node in sorted(range(len(self.above)), key=self.depth.__getitem__, reverse=True):
            (path, row), above = self.path[node], self.above[node]
            yield path, row, above, self.depth[node], self.least[node], self.sums[node]
            if above:
                up = ends[path[above]]
                self.sums[up] = tuple(map(sum, zip(self.sums[up], self.sums[node])))
                self.least[up] = min(self.least[up], self.least[node])


def _paths(turns: DataFrame) -> DataFrame:
    """``(conv_id, band, start, end, steps)``: conversations in bands of turns.

    A turn's digest covers its position, so those of a prefix may be combined by
    XOR in any order; ``start`` is the digest of all that comes before the band,
    and ``end`` that of the band as well.
    """
    steps = turns.select(
        "conv_id", "position", F.xxhash64("position", "role", "text").alias("x"),
        F.xxhash64(F.lit(1), "position", "role", "text").alias("y"),
        F.octet_length("text").cast("bigint").alias("size"))
    bands = steps.groupBy("conv_id", F.expr(f"(position - 1) div {BAND}").alias("band")).agg(
        F.sort_array(F.collect_list(F.struct("position", "x", "y", "size"))).alias("steps"),
        F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    before = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    start = [F.coalesce(F.bit_xor(c).over(before), F.lit(0)) for c in ("x", "y")]
    end = [F.col(c).bitwiseXOR(x) for c, x in zip(("x", "y"), start)]
    return bands.select("conv_id", "band", F.array(*start).alias("start"), F.array(*end).alias("end"), "steps")


def _digests(batch: pa.RecordBatch) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Per row of paths: the digest of each prefix, from the start on, and the bytes of each turn."""
    column = batch.column("steps")
    counts = column.value_lengths().to_numpy(zero_copy_only=False)
    steps = column.flatten()
    own = np.stack([pa.compute.struct_field(steps, c).to_numpy() for c in ("x", "y")], 1)
    size = pa.compute.struct_field(steps, "size").to_numpy()
    run = np.concatenate((np.zeros((1, 2), np.int64), np.bitwise_xor.accumulate(own)))
    first = np.cumsum(counts) - counts
    start = batch.column("start").flatten().to_numpy().reshape(-1, 2)
    n = counts + 1
    data = (run[np.repeat(first, n) + spans(n)] ^ np.repeat(run[first] ^ start, n, 0)).tobytes()
    at = 0
    for row, k in enumerate(counts.tolist()):
        yield [data[i:i + 16] for i in range(at, at + 16 * (k + 1), 16)], size[first[row]:first[row] + k]
        at += 16 * (k + 1)


def _count(paths: DataFrame, values: list[str]) -> DataFrame:
    """``paths`` inserted into tries, whose edges are then expanded to one row per prefix and task.

    Adds up ``values`` of the conversations that begin with the prefix. A task's
    trie is handed on whenever it has grown large, so the rows of a prefix are
    still to be summed.
    """
    paths = paths.select("conv_id", "band", "start", "steps", *values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, facts = Trie(), []

        def expanded() -> Iterator[pa.RecordBatch]:
            part, n = [], 0
            for edge in trie.edges():
                part.append(edge)
                n += edge[3] - edge[2]
                if n > 50_000:
                    yield table(part)
                    part, n = [], 0
            if part:
                yield table(part)

        def table(edges: list[tuple]) -> pa.RecordBatch:
            n = np.array([depth - above for _, _, above, depth, _, _ in edges])
            node = np.frombuffer(b"".join([x for e in edges for x in e[0][e[2] + 1:e[3] + 1]]), np.int64)
            up = np.frombuffer(b"".join([x for e in edges for x in e[0][e[2]:e[3]]]), np.int64)
            depth = np.repeat([BAND * facts[e[1]][0] + e[2] + 1 for e in edges], n) + spans(n)
            size = np.concatenate([facts[e[1]][1][e[2]:e[3]] for e in edges])
            sums = np.repeat(np.array([e[5] for e in edges], np.int64), n, 0)
            return pa.record_batch(
                [node[::2], node[1::2], up[::2], up[1::2], depth, size, np.repeat([e[4] for e in edges], n),
                 *np.ascontiguousarray(sums.T)], ["x", "y", "up_x", "up_y", "depth", "size", "first", *values])

        for batch in batches:
            ids, bands = batch.column("conv_id").to_pylist(), batch.column("band").to_pylist()
            sums = zip(*(batch.column(c).to_pylist() for c in values))
            for (path, size), conversation, band, own in zip(_digests(batch), ids, bands, sums):
                trie.insert(path, len(facts), conversation, own)
                facts.append((band, size))
            if trie.size + len(facts) > _TRIE_TURNS:
                yield from expanded()
                trie, facts = Trie(), []
        yield from expanded()

    return map_texts(paths, run, "x bigint, y bigint, up_x bigint, up_y bigint, depth bigint, size bigint, "
                                 "first bigint" + "".join(f", {c} bigint" for c in values))


def _saved_before(nodes: DataFrame) -> DataFrame:
    """Adds ``before``: what the nodes above save that have the same smallest conversation."""
    band = F.expr(f"depth div {BAND}")
    above = lambda *keys: Window.partitionBy("first", *keys).rowsBetween(Window.unboundedPreceding, -1)
    rows = nodes.withColumn("band", band).withColumn(
        "inside", F.coalesce(F.sum("saves").over(above("band").orderBy("depth")), F.lit(0)))
    bands = (rows.groupBy("first", "band").agg(F.sum("saves").alias("saves"))
             .select("first", "band", F.sum("saves").over(above().orderBy("band")).alias("earlier"))
             .where("earlier > 0"))
    return rows.join(bands, ["first", "band"], "left").withColumn(
        "before", F.col("inside") + F.coalesce("earlier", F.lit(0)))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns(conv_id, position, role, text)``, and where each conversation ends in it.

    Positions run from 1 without gaps, as :func:`numbered` gives them.
    ``conversations(conv_id)`` may name some without turns as well.

    Nodes are the distinct beginnings, from the empty one on: ``conv_id`` (the
    smallest conversation that begins so), ``depth`` (turns),
    ``parent_conv_id`` (null at the top), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes from here on down) and ``saved_tokens``: the
    bytes that needn't be read again from here on down when conversations share
    their beginnings. ``conv_id`` and ``depth`` name a node. The second table
    has the node ``(conv_id, depth)`` of each ``member``, where it ends.

    Copies and beginnings that many conversations share are counted in every
    task before they are shuffled. Without conversations, both are empty.
    """
    digests = kept(_paths(turns))
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id")
    ids = ids.where("conv_id is not null").distinct()
    nodes = kept(_count(digests.withColumn("n_convs", F.lit(1).cast("bigint")), ["n_convs"])
                 .groupBy("x", "y", "up_x", "up_y", "depth", "size")
                 .agg(F.min("first").alias("first"), F.sum("n_convs").alias("n_convs"))
                 .withColumn("saves", (F.col("n_convs") - 1) * F.col("size")))
    nodes = nodes.drop("size")
    children = nodes.groupBy(F.col("up_x").alias("x"), F.col("up_y").alias("y")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = kept(_saved_before(nodes.join(children, ["x", "y"], "left").na.fill(0, ["n_children"])))

    # A conversation stands for the nodes of which it is the smallest; whoever begins so sums these up.
    stands = nodes.groupBy(F.col("first").alias("conv_id")).agg(
        F.sum("saves").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = _count(digests.join(stands, "conv_id"), ["saved", "leaves"]).groupBy("x", "y").agg(
        F.sum("saved").alias("saved"), F.sum("leaves").alias("n_leaves"))
    up = nodes.select(F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("first").alias("parent"))
    out = nodes.join(below, ["x", "y"]).join(up, ["up_x", "up_y"], "left")
    tips = digests.groupBy("conv_id").agg(F.max_by("end", "band").alias("end"))
    ends = tips.select("conv_id", F.col("end")[0].alias("x"), F.col("end")[1].alias("y")).join(
        nodes.select("x", "y", "first", "depth"), ["x", "y"]).select(
        F.col("first").alias("conv_id"), "depth", F.col("conv_id").alias("member"))

    # The empty beginning: three totals, fetched as one row each.
    least, n_convs = ids.agg(F.min("conv_id"), F.count(F.lit(1))).first()
    below_top = nodes.agg(F.count_if(F.col("depth") == 1), F.count_if(F.col("n_children") == 0),
                          F.coalesce(F.sum("saves"), F.lit(0))).first()
    top = [(least, 0, None, n_convs, below_top[0], max(below_top[1], 1), below_top[2])] if n_convs else []
    schema = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, " \
             "n_leaves bigint, saved_tokens bigint"
    least = F.lit(least).cast("bigint")
    silent = ids.join(tips, "conv_id", "left_anti").select(least, F.lit(0).cast("bigint"), "conv_id")
    return out.select(
        F.col("first").alias("conv_id"), "depth", F.coalesce("parent", least).alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", (F.col("saved") - F.col("before")).alias("saved_tokens")).union(
        turns.sparkSession.createDataFrame(top, schema)), ends.union(silent)


def hashed_lists(rows: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """``keys`` and ``out``: the SHA-256 of each group's ``value``, ascending and joined by commas.

    A group may be of any size: sorted stretches of it become texts in many
    tasks, and the last task reads these texts one after the other.
    """
    names = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in keys]

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, object, str]]:
        for batch in batches:
            columns = batch.to_pydict()
            yield from zip(zip(*(columns[c] for c in keys)), columns["first"], columns["part"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[tuple, object, str]] = []
        key, first, part, size = None, None, [], 0
        for own, start, text in grouped(batches):
            if own != key or size > _LIST_PART:
                if part:
                    found.append((key, first, ",".join(part)))
                key, first, part, size = own, start, [], 0
            part.append(text)
            size += len(text)
            if len(found) == 1000:
                yield table(found)
                found = []
        if part:
            yield table([*found, (key, first, ",".join(part))])

    def table(found: list[tuple]) -> pa.RecordBatch:
        own = [pa.array(x) for x in zip(*(key for key, _, _ in found))]
        return pa.record_batch([*own, pa.array([x for _, x, _ in found]), pa.array([x for _, _, x in found])],
                               [*keys, "first", "part"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        found: list[tuple] = []
        for own, _, text in grouped(batches):
            if own == key:
                state.update(b"," + text.encode())
                continue
            if state:
                found.append((*key, state.hexdigest()))
            key, state = own, hashlib.sha256(text.encode())
            if len(found) == 1000:
                yield pa.record_batch([pa.array(x) for x in zip(*found)], [*keys, out])
                found = []
        if state:
            found.append((*key, state.hexdigest()))
            yield pa.record_batch([pa.array(x) for x in zip(*found)], [*keys, out])

    parts = rows.select(*keys, F.col(value).alias("first"), F.col(value).cast("string").alias("part"))
    schema = f"{', '.join(names)}, first {parts.schema['first'].dataType.simpleString()}, part string"
    texts = (parts.repartitionByRange(*keys, "first").sortWithinPartitions(*keys, "first")
             .mapInArrow(join, schema))
    return (texts.repartition(*keys).sortWithinPartitions(*keys, "first")
            .mapInArrow(digest, f"{', '.join(names)}, {out} string"))

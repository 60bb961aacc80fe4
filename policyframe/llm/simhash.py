"""Near-duplicate documents by SimHash, found in a Gray-order index of fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.llm.common import blocks, kept, map_texts, shuffle_partitions, spans
from policyframe.llm.components import components

# Fingerprints of a group of the index, at least; and groups at most, whose
# nodes (24 bytes each) go to every task.
GROUP_SIZE = 4096
MAX_GROUPS = 65_536
_FANOUT = 8
_ONES = np.uint64(0x0101010101010101)


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the bits set in over half of them (no hashes: 0)."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    n = counts[full]
    # Sums of 255 values fit the eight one-byte lanes of a 64-bit word.
    parts = -(-n // 255)
    first = np.repeat(np.cumsum(n) - n, parts) + 255 * spans(parts)
    of_doc = np.cumsum(parts) - parts
    bits = np.zeros(len(full), np.uint64)
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _ONES, first)
        sums = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), of_doc)
        for lane in range(8):
            bits |= (2 * sums[:, lane] > n).astype(np.uint64) << np.uint64(8 * lane + shift)
    out[full] = bits
    return out


def _shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 (seed 42) of each run of ``size`` words, lower-cased in A-Z and joined by spaces."""
    words = text.lower().split()
    if not words:
        return []
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(size, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    return [digest(line[a:b], 42) for a, b in zip(starts.tolist(), last)]


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, bits)``: each whole text's 64-bit SimHash over runs of ``shingle`` words.

    Words are what ASCII white space separates. A text of fewer words is one
    run; null, empty or blank texts have fingerprint 0.
    """
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            hashes, counts = [], []
            for text in texts:
                found = _shingle_hashes(text, shingle)
                counts.append(len(found))
                hashes.append(np.array(found, np.uint64))
            bits = _majority(np.concatenate(hashes), np.array(counts))
            yield pa.record_batch([batch.column("doc_id"), pa.array(bits.view(np.int64))],
                                  ["doc_id", "bits"])

    doc_id = rows.schema["doc_id"].dataType.simpleString()
    return map_texts(rows, run, f"doc_id {doc_id}, bits bigint")


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """The place of each 64-bit value in the reflected Gray code."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayTree:
    """Index over nodes in Gray order, each given as the AND and the OR of its fingerprints.

    Neighbours in Gray order share most bits, so every upper node keeps the
    bits that all below it share. A search adds up the differences on newly
    shared bits level by level and leaves a node, with all below it, once they
    exceed the limit.
    """

    def __init__(self, every: np.ndarray, some: np.ndarray):
        self.levels = [(every, ~(every ^ some))]
        while len(every) > _FANOUT:
            first = np.arange(0, len(every), _FANOUT)
            every, some = np.bitwise_and.reduceat(every, first), np.bitwise_or.reduceat(some, first)
            self.levels.append((every, ~(every ^ some)))

    def search(self, queries: np.ndarray, limit: int, equal: np.uint64
               ) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, lowest node) that differ in at most ``limit`` shared bits, none in ``equal``."""
        pattern, shared = self.levels[-1]
        query = np.repeat(np.arange(len(queries)), len(pattern))
        node = np.tile(np.arange(len(pattern)), len(queries))
        differ = np.zeros(len(node), np.uint8)
        above = np.zeros(len(node), np.uint64)
        for depth in range(len(self.levels) - 1, -1, -1):
            pattern, shared = self.levels[depth]
            new = (queries[query] ^ pattern[node]) & shared[node] & ~above
            differ = differ + np.bitwise_count(new)
            near = (differ <= limit) & (new & equal == 0)
            query, node, differ = query[near], node[near], differ[near]
            if depth:
                below = len(self.levels[depth - 1][0])
                counts = np.minimum(_FANOUT, below - node * _FANOUT)
                above = np.repeat(shared[node], counts)
                query, differ = np.repeat(query, counts), np.repeat(differ, counts)
                node = np.repeat(node * _FANOUT, counts) + spans(counts)
        return query, node


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The lowest number reachable from each of ``n`` numbers over the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _rotated(bits: Column, left: Column) -> Column:
    return F.call_function("shiftleft", bits, left).bitwiseOR(
        F.call_function("shiftrightunsigned", bits, 64 - left))


def _in_groups(prints: DataFrame, width: int, turns: int) -> DataFrame:
    """``(grp, bits)``: fingerprints, rotated by 0, 1.. times ``width`` bits, in Gray order, cut into groups.

    The upper 8 bits of ``grp`` count the rotations.
    """
    spark = prints.sparkSession
    size = max(GROUP_SIZE, -(-turns * prints.count() // (MAX_GROUPS // 2)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part, seen = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            of = part + (seen + np.arange(batch.num_rows)) // size
            seen += batch.num_rows
            turn = batch.column("turn").to_numpy().astype(np.int64)
            yield pa.record_batch([pa.array((turn << 56) + of), batch.column("bits")], ["grp", "bits"])

    turned = (prints.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
              .select("turn", _rotated(F.col("bits"), F.col("turn") * width).alias("bits")))
    rank = F.col("bits")
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    return kept(turned.withColumn("rank", rank)
                .repartitionByRange(min(shuffle_partitions(spark), MAX_GROUPS // 4), "turn", "rank")
                .sortWithinPartitions("turn", "rank").select("turn", "bits")
                .mapInArrow(run, "grp bigint, bits bigint"))


def links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """``(a, b)``: links that join all of ``prints(bits)`` at most ``distance`` bits apart.

    ``bits`` must be distinct. Not every close pair is listed, but a chain of
    close pairs joins two fingerprints exactly if a chain of links does.

    Of ``distance`` + 1 blocks of bits, close fingerprints have one in common.
    So there is an index for each block, rotated to the front, where they share
    an upper node. Each fingerprint goes to the groups with its first block
    whose other shared bits it nearly has: mostly to its own.
    """
    turns = distance + 1
    width = 64 // turns
    equal = np.uint64(((1 << width) - 1) << (64 - width))
    grouped = _in_groups(prints, width, turns)
    nodes = (grouped.groupBy("grp")
             .agg(F.bit_and("bits").alias("every"), F.bit_or("bits").alias("some"))
             .orderBy("grp").toArrow())  # MAX_GROUPS rows at most
    top = prints.sparkSession.sparkContext.broadcast(
        [nodes[c].to_numpy() for c in ("grp", "every", "some")])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, every, some = top.value
        trees = {}
        for turn in np.unique(groups >> 56):
            own = groups >> 56 == turn
            trees[turn] = groups[own], GrayTree(every[own].view(np.uint64), some[own].view(np.uint64))
        for batch in batches:
            all_bits, of = batch.column("bits").to_numpy(), batch.column("grp").to_numpy()
            for turn in np.unique(of >> 56):
                own = of >> 56 == turn
                bits, (groups, tree) = all_bits[own], trees[turn]
                home = np.searchsorted(groups, of[own])
                query, node = tree.search(bits.view(np.uint64), distance, equal)
                ahead = node >= home[query]  # of two groups, the earlier one's members travel
                query, node = query[ahead], node[ahead]
                yield pa.record_batch([pa.array(groups[node]), pa.array(bits[query]),
                                       pa.array(node == home[query])], ["grp", "bits", "member"])

    def link(key: tuple, table: pa.Table) -> pa.Table:
        bits = table["bits"].to_numpy().view(np.uint64)
        member = table["member"].to_numpy()
        inside = bits[member]
        inside = inside[np.argsort(gray_rank(inside))]
        every = np.concatenate((inside, bits[~member]))
        tree, a, b = GrayTree(inside, inside), [], []
        for start in range(0, len(every), 16_384):
            query, node = tree.search(every[start:start + 16_384], distance, equal)
            other = query + start != node
            a.append(query[other] + start)
            b.append(node[other])
        root = _forest(np.concatenate(a), np.concatenate(b), len(every))
        low = np.flatnonzero(root != np.arange(len(every)))
        if back := width * (key[0].as_py() >> 56):
            every = every >> np.uint64(back) | every << np.uint64(64 - back)
        every = every.view(np.int64)
        return pa.table({"a": every[low], "b": every[root[low]]})

    routed = grouped.mapInArrow(route, "grp bigint, bits bigint, member boolean")
    return routed.groupBy("grp").applyInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Groups of documents whose SimHash fingerprints link at ``distance`` bits or fewer.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest ``doc_id`` that links reach.
    Documents of equal fingerprint are one entry of the index, however many
    they are. Null and empty texts share fingerprint 0 and link like others. A
    row without ``doc_id`` links others but never names a group.
    """
    of_doc = kept(fingerprints(docs, shingle))
    classes = of_doc.groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = components(links(kept(classes.select("bits")), distance))
    rooted = classes.join(roots, classes.bits == roots.node, "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(lowest, "root").select("bits", "component_id")
    return of_doc.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")

"""Finds near copies by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.common import connected_components, staged

FAN = 8  # children of an index node
PAIRS_AT_ONCE = 1 << 21  # bounds the memory of a search


def simhash(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed long.

    Words are runs without ASCII white space, A-Z in lower case; each run of ``shingle`` words,
    repeats included, is hashed by XXH64. A bit is set if it is set in over half the hashes. Fewer
    words make one shingle; none (or null) gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())),
                         np.uint64, len(words) - k + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # unpacked bits take 64 bytes a hash
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) for every document; the fingerprint is a signed long."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((simhash(x.as_py(), shingle) for x in batch.column(1)), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, fingerprint long")


def gray_rank(marks: np.ndarray) -> np.ndarray:
    """Positions of 64-bit patterns in Gray order, where neighbours differ in one bit."""
    rank = marks.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A hierarchy over fingerprints sorted by (group, Gray rank).

    Each node covers up to FAN neighbours of the level below, within one group, and holds the bits
    that all of them share; a child keeps only the bits that its parent does not have. A search
    adds up differences on the way down and leaves a node's whole subtree once they exceed the limit.
    """

    def __init__(self, group: np.ndarray, marks: np.ndarray):
        ones, zeros, owner = marks, ~marks, group
        levels = [(ones, zeros, np.arange(len(marks)), np.arange(1, len(marks) + 1))]
        while len(owner) and np.any(owner[1:] == owner[:-1]):
            first = np.concatenate(([True], owner[1:] != owner[:-1]))
            base = np.maximum.accumulate(np.where(first, np.arange(len(owner)), 0))
            cuts = np.flatnonzero((np.arange(len(owner)) - base) % FAN == 0)
            ones, zeros, owner = np.bitwise_and.reduceat(ones, cuts), np.bitwise_and.reduceat(zeros, cuts), owner[cuts]
            levels.append((ones, zeros, cuts, np.append(cuts[1:], len(levels[-1][0]))))
        self.levels, self.marks = levels, marks
        self.root = np.searchsorted(owner, group)  # one node per group at the top

    def near(self, queries: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, other) of positions in one group, other > query, at most ``limit`` bits apart."""
        node, known = self.root[queries], np.zeros(len(queries), np.uint64)
        apart = np.zeros(len(queries), np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            ones, zeros, first, last = self.levels[depth]
            shared = ones[node] | zeros[node]
            apart = apart + np.bitwise_count((self.marks[queries] ^ ones[node]) & shared & ~known)
            keep = apart <= limit
            queries, node, known, apart = queries[keep], node[keep], shared[keep], apart[keep]
            if depth:
                width = last[node] - first[node]
                rank = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
                queries, known, apart = (np.repeat(x, width) for x in (queries, known, apart))
                node = np.repeat(first[node], width) + rank
        later = node > queries
        return queries[later], node[later]


def _forest(n: int, group: np.ndarray, marks: np.ndarray, limit: int) -> np.ndarray:
    """For each fingerprint the first one that it is linked with, directly or through others of its group."""
    index, label = GrayIndex(group, marks), np.arange(n)
    size = np.bincount(index.root)[index.root]
    block = np.cumsum(size) // PAIRS_AT_ONCE
    for queries in np.split(np.arange(n), np.flatnonzero(np.diff(block)) + 1):
        a, b = index.near(queries, limit)
        while len(a):
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            open_ = low < high
            if not open_.any():
                break
            a, b = a[open_], b[open_]
            np.minimum.at(label, high[open_], low[open_])
            while np.any((up := label[label]) != label):
                label = up
    return label


def near_links(marks: DataFrame, max_bits: int = 4, blocks: int = 6) -> DataFrame:
    """Links that connect every two fingerprints at most ``max_bits`` apart, directly or by way of others.

    ``marks`` has distinct fingerprints and a node (long) for each. The 64 bits are cut into ``blocks``
    blocks. Differences touch ``max_bits`` of them at most, so two near fingerprints agree in
    ``blocks - max_bits`` whole blocks; those bits are the key of a group. Each group
    is searched through a Gray-order index, and a spanning forest of its links comes out, never all pairs.
    More blocks make longer keys and smaller groups, but more copies of each row.
    """
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in kept) for kept in combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = (marks.select("node", "fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])).alias("key"))
        .select("node", "fingerprint", F.xxhash64("key.table", "key.bits").alias("key")))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # rows of the last group, which may go on in the next batch

        def search(rows: np.ndarray) -> pa.RecordBatch:
            marks = rows[2].view(np.uint64)
            order = np.lexsort((gray_rank(marks), rows[0]))
            key, node, marks = rows[0][order], rows[1][order], marks[order]
            label = _forest(len(key), key, marks, max_bits)
            tied = label != np.arange(len(label))
            return pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[label[tied]])], ["a", "b"])

        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            if not rows.shape[1]:
                continue
            cut = int(np.searchsorted(rows[0], rows[0, -1]))
            if cut or (held and held[0][0, 0] != rows[0, 0]):
                yield search(np.concatenate([*held, rows[:, :cut]], axis=1))
                held = []
            held.append(rows[:, cut:])
        if held:
            yield search(np.concatenate(held, axis=1))

    return (keyed.select("key", "node", "fingerprint").repartition("key").sortWithinPartitions("key")
            .mapInArrow(linked, "a long, b long"))


def near_copy_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``max_bits`` bits, chains included.

    Returns one row per row of ``docs``: doc_id, fingerprint (signed long) and component_id, the smallest
    doc_id of the group. Equal fingerprints are searched once. Null and blank texts have
    fingerprint 0 and group like any other; an empty table gives an empty table. Rows without an id link no others: they
    join the group of their own fingerprint, or have a null component_id if no row with an id shares it.
    """
    marks = staged(fingerprints(docs, shingle, id_col, text_col))
    distinct = staged(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = connected_components(near_links(distinct.where("node is not null"), max_bits))
    named = (distinct.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")

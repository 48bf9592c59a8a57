"""Exact search for the vectors with the largest inner products, by pairs of cover trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.common import number_rows, staged

LEAF = 64
EXACT = float(1 << 53)  # whole numbers up to here are exact as doubles


class CoverTree:
    """Nested balls over points: each node has a centre among its points and a radius that covers them all.

    Children are balls of a smaller radius around points that no other child covers; points left alone share one
    child. Equal points lie in one leaf, whatever their number.
    """

    def __init__(self, points: np.ndarray, shrink: float = 1.4):
        self.points, self.order = points, np.arange(len(points))
        self.centre: list[int] = []
        self.radius: list[float] = []
        self.span: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        self.shrink, self.norms = shrink, np.einsum("ij,ij->i", points, points)
        self._add(0, len(points))
        self.centre_points = points[self.centre]
        self.lengths = np.sqrt(self.norms[self.centre])

    def _far(self, centre: int, rows: np.ndarray) -> np.ndarray:
        apart = self.norms[rows] - 2 * (self.points[rows] @ self.points[centre]) + self.norms[centre]
        return np.sqrt(np.maximum(apart, 0))

    def _add(self, start: int, end: int) -> None:
        """Build the nodes for ``order[start:end]``, from the top down and without recursion."""
        todo = [(start, end, -1)]
        while todo:
            start, end, parent = todo.pop()
            rows = self.order[start:end]
            far = self._far(rows[0], rows)
            node, radius = len(self.centre), float(far.max())
            self.centre.append(int(rows[0]))
            self.radius.append(radius)
            self.span.append((start, end))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            if len(rows) <= LEAF or radius == 0:
                continue
            groups, alone, limit = [], [], radius / self.shrink
            while len(rows):
                near = far <= limit
                (groups if near.sum() > LEAF // 4 else alone).append(rows[near])
                rows = rows[~near]
                if len(rows):
                    far = self._far(rows[0], rows)
            if alone:
                rest = np.concatenate(alone)
                # Scattered points can't be covered by smaller balls, so they are cut into leaves.
                groups += [rest[i:i + LEAF] for i in range(0, len(rest), LEAF)]
            self.order[start:end] = np.concatenate(groups)
            for group in groups:
                todo.append((start, start + len(group), node))
                start += len(group)


def best_pairs(queries: np.ndarray, query_ids: np.ndarray, others: np.ndarray, other_ids: np.ndarray, k: int,
               floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the ``k`` others with the largest inner products, itself left out; ties go to the smaller id.

    Both trees are walked together. For balls around q and p with radii a and b no product exceeds
    q.p + a|p| + b|q| + ab; a pair of nodes is left once this is below the worst kth score in the group of queries.
    ``floor`` has kth scores known already. Returns ids, scores and how many of them are real, per query.
    """
    size = max(np.abs(queries).max(initial=0), 1) * max(np.abs(others).max(initial=0), 1) * queries.shape[1]
    a, b = CoverTree(queries), CoverTree(others)
    exact = (lambda x, y: x @ y.T) if size < EXACT else (lambda x, y: (x.astype(np.int64) @ y.astype(np.int64).T))
    kind = float if size < EXACT else np.int64
    lowest = -np.inf if kind is float else np.iinfo(np.int64).min
    scores = np.full((len(queries), k), lowest, kind)
    ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    worst = floor.astype(float).copy()

    def bound(i: int, j: np.ndarray) -> np.ndarray:
        top = (b.centre_points[j] @ a.centre_points[i] + a.radius[i] * b.lengths[j] + radii[j] * a.lengths[i] + a.radius[i] * radii[j])
        return top + 1e-9 * (np.abs(top) + 1)

    radii = np.array(b.radius)
    todo = [(np.inf, 0, 0)]
    while todo:
        top, i, j = todo.pop()
        (qs, qe), (ps, pe) = a.span[i], b.span[j]
        mine = a.order[qs:qe]
        if top < worst[mine].min():
            continue
        if a.children[i] and (not b.children[j] or a.radius[i] > b.radius[j]):
            todo += [(float(bound(c, np.array([j]))[0]), c, j) for c in a.children[i]]
        elif b.children[j]:
            below = np.array(b.children[j])
            tops = bound(i, below)
            at = np.argsort(tops)  # the most promising pair comes off the stack first
            todo += [(float(tops[x]), i, int(below[x])) for x in at]
        else:
            theirs = b.order[ps:pe]
            found = exact(queries[mine], others[theirs])
            names = np.broadcast_to(other_ids[theirs], found.shape)
            real = names != query_ids[mine][:, None]
            found = np.concatenate((scores[mine], np.where(real, found, lowest)), axis=1)
            names = np.concatenate((ids[mine], np.where(real, names, np.iinfo(np.int64).max)), axis=1)
            order = np.lexsort((names, -found if kind is float else ~found), axis=1)[:, :k]
            scores[mine], ids[mine] = np.take_along_axis(found, order, 1), np.take_along_axis(names, order, 1)
            worst[mine] = np.maximum(worst[mine], scores[mine][:, -1].astype(float))
    return ids, scores, (ids != np.iinfo(np.int64).max).sum(1)


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    """Vectors of whole numbers as rows; shorter ones are filled up with zeros."""
    rows = [np.asarray(x, np.int64) for x in column]
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = 2048, pivots: int = 64) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have vec_id (long) and vector (array of whole numbers without nulls). Rows without either take no part; of
    rows that share a vec_id only the one with the greatest vector, compared number by number, does. Rows are sorted by the nearest of ``pivots`` (64 at most) sampled vectors and cut into blocks of ``block``
    rows. Each block of queries meets each block of vectors in a task of its own, where two cover trees
    are searched together (``best_pairs``), starting from the kth score that the query has among the pivots' sample. So the result is exact, and no
    task holds more than two blocks. Shorter vectors count as filled up with zeros.

    Returns query_id, rank (from 1), vec_id, score. Ties go to the smaller vec_id; a query with fewer than ``k`` other rows gets all.
    """
    def single(rows: DataFrame) -> DataFrame:
        return rows.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.max("vector").alias("vector"))

    # The sample sets a floor for scores, so it may only hold rows that can be found.
    vectors = staged(single(vectors))
    drawn = [r.vector for r in vectors.orderBy(F.xxhash64("vec_id", "vector")).select("vector").limit(pivots).collect()]
    centres = _matrix(drawn)

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = _matrix(batch["vector"])
            width = max(points.shape[1], centres.shape[1])
            x, c = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (points, centres))
            batch["pivot"] = ((c**2).sum(1) - 2 * x @ c.T).argmin(1) if len(c) else 0
            yield batch

    def blocks(rows: DataFrame) -> DataFrame:
        # Neighbours in this order share a pivot; the hash spreads rows with the same one.
        order = F.shiftleft(F.col("pivot").cast("long"), 58).bitwiseOR(F.shiftrightunsigned(F.xxhash64("vec_id"), 6))
        placed = staged(rows.mapInPandas(near, "vec_id long, vector array<long>, pivot int")
                        .select("vec_id", "vector", order.alias("order"), F.lit(0).alias("all")))
        n = placed.count()
        return (number_rows(placed, ["all"], "order", "vec_id", "number", n, per_task=min(50_000, n // 2048 + 1))
                .groupBy(F.floor(F.col("number") / block).alias("block"))
                .agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows")))

    lanes = 64
    theirs = staged(blocks(vectors).withColumn("lane", F.pmod("block", F.lit(lanes)).cast("int")))
    # A block of queries is sent to each lane once, and meets the blocks there.
    mine = staged(blocks(single(queries))).select(F.col("rows").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (qid, q), (pid, p) = (((x := batch.column(c)[i].values).field("vec_id").to_numpy(), _matrix(x.field("vector").to_pylist())) for c in (0, 1))
                width = max(q.shape[1], p.shape[1], centres.shape[1])
                q, p, c = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (q, p, centres))
                # The query itself may be in the sample, so one more than k is needed for a sure floor.
                floor = np.sort(q @ c.T, axis=1)[:, -(k + 1)] * (1 - 1e-12) - 1e-3 if len(c) > k else np.full(len(q), -np.inf)
                ids, scores, n = best_pairs(q, qid, p, pid, k, floor)
                real = np.arange(k) < n[:, None]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(qid, n)), pa.array(ids[real]), pa.array(scores[real].astype(np.int64))],
                                                 ["query_id", "vec_id", "score"])

    found = (mine.join(theirs, "lane").select("queries", "rows")
             .mapInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Whitening of vectors: projection on the strongest components of their covariance, each scaled to variance 1.

Spark sums the moments and projects the rows. Only the covariance matrix, whose size depends on the length of a vector
alone, is taken apart on the driver: contour integration of its resolvent (the FEAST method) finds the components whose
variances lie in an interval, and counts of the eigenvalues on either side prove that none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.common import staged

# At most this many components are looked for in one interval, unless equal ones can't be told apart.
BATCH = 12
# Points of the Gauss-Legendre rule on the upper half of the circle around an interval.
POINTS = 8


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and next diagonal of a tridiagonal matrix with the eigenvalues of the symmetric ``matrix`` (Householder)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size > 0:
            v /= size
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_below(diagonals: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues lie below ``shift``: the negative pivots of the shifted matrix (Sylvester's law of inertia)."""
    main, side = diagonals
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    found, pivot = 0, 1.0
    for value, link in zip(main.tolist(), [0.0, *side.tolist()]):
        pivot = value - shift - link * link / pivot
        pivot = pivot if abs(pivot) > tiny else -tiny
        found += pivot < 0
    return found


def split_spectrum(diagonals: tuple[np.ndarray, np.ndarray], low: float, high: float, most: int) -> list[tuple[float, float, int]]:
    """Intervals over (low, high) from the top down with at most ``most`` eigenvalues each: (start, end, count).

    An interval that is too narrow to cut, as it holds equal eigenvalues, may have more.
    """
    count = count_below(diagonals, high) - count_below(diagonals, low)
    middle = (low + high) / 2
    if count <= most or high - low <= 1e-10 * abs(high):
        return [(low, high, count)] if count else []
    return split_spectrum(diagonals, middle, high, most) + split_spectrum(diagonals, low, middle, most)


def contour_components(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues of the symmetric ``matrix`` within (low, high), ascending, and their unit eigenvectors.

    A circle around the interval is cut into quadrature points. The sum of the solves with the matrix shifted to these
    points keeps the part of a random subspace that belongs to the interval; Rayleigh-Ritz takes the components
    from it. This repeats from the last subspace until the components are exact to double precision.
    """
    size = len(matrix)
    at, weights = np.polynomial.legendre.leggauss(POINTS)
    turn = np.exp(0.5j * np.pi * (1 - at))
    centre, radius = (low + high) / 2, (high - low) / 2
    space = np.random.default_rng(0).standard_normal((size, min(size, count + max(4, count // 2))))
    scale, best = np.abs(matrix).sum(axis=1).max(), np.inf
    for _ in range(50):
        total = np.zeros_like(space)
        for w, step in zip(weights, turn):
            total += w / 2 * (radius * step * np.linalg.solve((centre + radius * step) * np.eye(size) - matrix, space)).real
        basis = np.linalg.qr(total)[0]
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ mix
        inside = np.argsort(np.abs(values - centre), kind="stable")[:count]
        inside.sort()
        error = np.linalg.norm(matrix @ space[:, inside] - space[:, inside] * values[inside], axis=0).max() / scale
        # Rounding sets the last digits: stop once another round no longer helps.
        if error < 1e-13 and error >= best / 2:
            return values[inside], space[:, inside]
        best = min(best, error)
    raise ArithmeticError(f"the components between {low} and {high} did not settle")


def strongest_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Components whose variance is zero but for rounding are left out, so there may be fewer.
    """
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0)) * (1 + 1e-9)
    if top == 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonals = tridiagonal(matrix)
    values, vectors = [], []
    for low, high, within in split_spectrum(diagonals, top * len(matrix) * 1e-15, top, BATCH):
        found, columns = contour_components(matrix, low, high, within)
        if not (low < found[0] and found[-1] < high):
            raise ArithmeticError(f"{within} components were counted between {low} and {high}, but others were found")
        values.extend(found[::-1])
        vectors.extend(columns.T[::-1])
        if len(values) >= count:
            break
    return np.array(values[:count]), np.array(vectors[:count]).reshape(-1, len(matrix)).T


def sum_cells(rows: DataFrame, column: str, cells: Callable[[np.ndarray], np.ndarray], exact: bool = True) -> np.ndarray:
    """Sum ``cells`` (a flat array per block of rows) over all rows; each task sends one number per cell."""
    kind = np.int64 if exact else np.float64

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = cells(to_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.astype(kind))], names=["cell", "value"])

    sums = rows.select(column).mapInArrow(partial, f"cell long, value {'long' if exact else 'double'}")
    found = sums.groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")
    return found["value"].to_numpy(kind)


def to_matrix(column: pa.ListArray) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def whiten(vectors: DataFrame, components: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Project every vector of whole numbers (array<long>) on the strongest components of all of them.

    Returns a row for each vector and component: the id, ``component`` (from 1 by falling variance), ``n`` (vectors),
    ``deviation`` (the sum over dimensions of (n*x - sum)^2, exact), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error`` (how far the covariance of ``whitened``, measured over all rows, is from the
    identity). There are fewer components if the vectors span fewer dimensions, and no rows if they are all equal.

    Null vectors, those that hold a null, and those whose length isn't the most frequent one (of equally frequent ones
    the longest) take no part. Repeated rows each count. Raises OverflowError if a deviation exceeds a long.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(F.forall("vector", lambda x: x.isNotNull()))
    lengths = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    schema = f"{id_col} {vectors.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, n = usual["length"], usual["n"]
    rows = rows.where(F.size("vector") == size)
    sums = sum_cells(rows, "vector", lambda x: x.sum(axis=0))
    # Centred on whole numbers the products stay small and their sums exact; what is left of the mean is below one half.
    pivot = np.array([round(int(s) / n) for s in sums])
    products = sum_cells(rows, "vector", lambda x: ((x - pivot).T @ (x - pivot)).ravel()).reshape(size, size).astype(object)
    rest = sums.astype(object) - n * pivot.astype(object)
    covariance = ((products * n - np.outer(rest, rest)) / (n * n)).astype(float)
    values, axes = strongest_components(covariance, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled, off = axes / np.sqrt(values), (rest / n).astype(float)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = to_matrix(batch.column(1)) - pivot
            if size * (n * (float(np.abs(x).max()) + 1)) ** 2 >= 2**63:
                away = ((x.astype(object) * n - rest) ** 2).sum(axis=1)
            else:
                away = ((x * n - rest.astype(np.int64)) ** 2).sum(axis=1)
            flat = pa.array(((x - off) @ scaled).ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(away, pa.int64()),
                                              pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, len(values), dtype=np.int32), flat)],
                                             names=["id", "deviation", "whitened"])

    whitened = staged(rows.mapInArrow(project, f"id {vectors.schema[id_col].dataType.simpleString()}, deviation long, whitened array<double>"))
    spread = sum_cells(whitened, "whitened", lambda w: np.vstack((w.T @ w, w.sum(axis=0))).ravel(), exact=False).reshape(-1, len(values)) / n
    error = float(np.abs(spread[:-1] - np.outer(spread[-1], spread[-1]) - np.eye(len(values))).max())
    share = F.array(*(F.lit(float(v / np.trace(covariance))) for v in values))
    return (whitened.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(share, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))

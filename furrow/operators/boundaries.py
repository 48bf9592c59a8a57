"""Boundary preparation: clip multipolygons to a box, drop empties, add centroids and thin vertices.

Each boundary is independent, so the geometry work runs per row with NumPy
inside ``mapInPandas``: Sutherland-Hodgman clipping of every ring against
the box and Douglas-Peucker thinning with a tolerance in degrees. Rings
left with fewer than four vertices are dropped, and so are parts without
an outer ring. Topology between neighbouring polygons is not kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

BOUNDARY_TYPE = "array<array<array<struct<lon: double, lat: double>>>>"


def clip_ring(ring: np.ndarray, box: tuple[float, float, float, float]) -> np.ndarray:
    """Sutherland-Hodgman clip of a closed ring (n x 2, lon/lat) to (min_lon, min_lat, max_lon, max_lat)."""
    pts = ring[:-1] if len(ring) > 1 and np.array_equal(ring[0], ring[-1]) else ring
    x0, y0, x1, y1 = box
    edges = [(0, x0, True), (0, x1, False), (1, y0, True), (1, y1, False)]
    for axis, bound, keep_above in edges:
        if len(pts) == 0:
            break
        out = []
        prev = pts[-1]
        for cur in pts:
            cur_in = cur[axis] >= bound if keep_above else cur[axis] <= bound
            prev_in = prev[axis] >= bound if keep_above else prev[axis] <= bound
            if cur_in != prev_in:
                t = (bound - prev[axis]) / (cur[axis] - prev[axis])
                out.append(prev + t * (cur - prev))
            if cur_in:
                out.append(cur)
            prev = cur
        pts = np.array(out) if out else np.zeros((0, 2))
    if len(pts) == 0:
        return pts
    return np.vstack([pts, pts[:1]])


def thin_ring(ring: np.ndarray, tolerance: float) -> np.ndarray:
    """Douglas-Peucker thinning of a closed ring, keeping its first vertex and closure."""
    if tolerance <= 0 or len(ring) <= 4:
        return ring
    keep = np.zeros(len(ring), dtype=bool)
    keep[0] = keep[-1] = True
    far = int(np.argmax(np.hypot(*(ring - ring[0]).T)))
    keep[far] = True
    stack = [(0, far), (far, len(ring) - 1)]
    while stack:
        a, b = stack.pop()
        if b - a < 2:
            continue
        seg = ring[b] - ring[a]
        rel = ring[a + 1:b] - ring[a]
        length = np.hypot(*seg)
        if length == 0:
            dist = np.hypot(*rel.T)
        else:
            dist = np.abs(seg[0] * rel[:, 1] - seg[1] * rel[:, 0]) / length
        i = int(np.argmax(dist))
        if dist[i] > tolerance:
            keep[a + 1 + i] = True
            stack += [(a, a + 1 + i), (a + 1 + i, b)]
    out = ring[keep]
    return out if len(out) >= 4 else ring


def _ring_area_centroid(ring: np.ndarray) -> tuple[float, float, float]:
    x, y = ring[:, 0], ring[:, 1]
    cross = x[:-1] * y[1:] - x[1:] * y[:-1]
    a = cross.sum() / 2.0
    if a == 0:
        return 0.0, float(x.mean()), float(y.mean())
    return a, float(((x[:-1] + x[1:]) * cross).sum() / (6 * a)), float(((y[:-1] + y[1:]) * cross).sum() / (6 * a))


def _prepare(box, tolerance):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for code, boundary in zip(b["territory_code"], b["boundary"]):
                parts, before, after = [], 0, 0
                total_a = cx = cy = 0.0
                for part in boundary if boundary is not None else []:
                    rings = []
                    for k, ring in enumerate(part if part is not None else []):
                        arr = np.array([[v["lon"], v["lat"]] for v in ring], dtype=float)
                        before += len(arr)
                        clipped = thin_ring(clip_ring(arr, box), tolerance) if len(arr) else arr
                        if len(clipped) >= 4:
                            rings.append(clipped)
                            a, x, y = _ring_area_centroid(clipped)
                            sign = 1.0 if k == 0 else -1.0
                            total_a += sign * abs(a)
                            cx += sign * abs(a) * x
                            cy += sign * abs(a) * y
                        elif k == 0:
                            break
                    if rings:
                        parts.append(rings)
                        after += sum(len(r) for r in rings)
                if not parts:
                    continue
                geom = [[[{"lon": float(p[0]), "lat": float(p[1])} for p in r] for r in rings] for rings in parts]
                out.append({"territory_code": code, "boundary": geom, "parts": len(parts),
                            "centroid_lon": cx / total_a if total_a else None,
                            "centroid_lat": cy / total_a if total_a else None,
                            "vertices_before": before, "vertices_after": after})
            yield pd.DataFrame(out, columns=["territory_code", "boundary", "parts", "centroid_lon", "centroid_lat",
                                             "vertices_before", "vertices_after"])
    return run


def prepare_boundaries(polygons: DataFrame, box: tuple[float, float, float, float] = (-180.0, -90.0, 180.0, 90.0),
                       tolerance: float = 0.0) -> DataFrame:
    """Clipped, thinned multipolygons with area-weighted centroids and vertex counts; empty results dropped."""
    schema = (f"territory_code string, boundary {BOUNDARY_TYPE}, parts int, centroid_lon double, "
              "centroid_lat double, vertices_before int, vertices_after int")
    return polygons.select("territory_code", "boundary").mapInPandas(_prepare(box, tolerance), schema)

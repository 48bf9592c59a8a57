"""Exact cells of the nearest site, clipped to polygons.

The points as far from one site as from another lie on a great circle, so on the sphere a site's cell is an
intersection of half-spaces. Each polygon is cut by them one after the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, StructField, StructType

from furrow.functions.geo import EARTH_RADIUS_KM
from furrow.operators.spatial import nearest_sites

# Great circles are followed in steps of at most this angle (radians).
STEP = math.radians(0.25)


def to_sphere(ring: np.ndarray) -> np.ndarray:
    """Unit vectors of points given as (lon, lat) in radians."""
    lon, lat = ring[..., 0], ring[..., 1]
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1)


def arc(start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Points between two others (lon, lat) along their great circle, without the two."""
    a, b = to_sphere(start), to_sphere(end)
    angle = math.acos(min(1.0, max(-1.0, float(a @ b))))
    steps = math.ceil(angle / STEP)
    between = ((math.sin((1 - t) * angle) * a + math.sin(t * angle) * b) / math.sin(angle) for t in np.arange(1, steps) / steps)
    return [np.array([math.atan2(p[1], p[0]), math.asin(p[2])]) for p in between]


def cut(ring: np.ndarray, normal: np.ndarray) -> np.ndarray:
    """The part of a closed ring (lon, lat; the last point isn't repeated) where the product with ``normal`` is 0 or more."""
    side = to_sphere(ring) @ normal
    if (side >= 0).all():
        return ring
    if (side < 0).all():
        return ring[:0]
    kept, left_at, first_entry = [], None, None
    for i in range(len(ring)):
        j = (i + 1) % len(ring)
        if side[i] >= 0:
            kept.append(ring[i])
        if (side[i] >= 0) != (side[j] >= 0):
            low, high = 0.0, 1.0
            for _ in range(50):
                t = (low + high) / 2
                inside = float(to_sphere(ring[i] + t * (ring[j] - ring[i])) @ normal) >= 0
                low, high = (t, high) if inside == (side[i] >= 0) else (low, t)
            crossing = ring[i] + low * (ring[j] - ring[i])
            if side[i] >= 0:
                left_at = crossing
            elif left_at is None:
                first_entry = crossing
            else:
                kept += arc(left_at, crossing)
            kept.append(crossing)
    if first_entry is not None:
        kept += arc(left_at, first_entry)
    return np.array(kept)


def ring_area(ring: np.ndarray) -> float:
    """Area in km2 of a ring whose edges are straight in longitude and latitude."""
    if len(ring) < 3:
        return 0.0
    lon, lat = ring[:, 0], ring[:, 1]
    next_lon, next_lat = np.roll(lon, -1), np.roll(lat, -1)
    rise = next_lat - lat
    flat = np.abs(rise) < 1e-9
    height = np.where(flat, np.sin((lat + next_lat) / 2), (np.cos(lat) - np.cos(next_lat)) / np.where(flat, 1.0, rise))
    return abs(float(((next_lon - lon) * height).sum())) * EARTH_RADIUS_KM ** 2


def cell_areas(polygons: DataFrame, sites: DataFrame, key: str = "territory_code", site_key: str = "facility_id") -> DataFrame:
    """(site, polygon, area_km2) wherever a site's cell and a polygon meet.

    ``polygons`` has a multipolygon ``boundary``; ``sites`` is a catalogue with lat and lon, at most a few thousand rows, of
    which equal points count for the smallest key. Sites are tried from near to far, so most cuts end early.
    """
    rows = sites.select(site_key, "lat", "lon").where("lat is not null and lon is not null").orderBy(site_key).collect()
    places = {tuple(np.radians([r["lon"], r["lat"]])): r[site_key] for r in reversed(rows)}
    ids, at = list(places.values()), to_sphere(np.array(list(places)).reshape(-1, 2))

    schema = StructType([sites.schema[site_key], polygons.schema[key], StructField("area_km2", DoubleType())])
    types = [to_arrow_type(f.dataType) for f in schema]

    def areas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for code, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rings = [np.radians([[p["lon"], p["lat"]] for p in ring])[:-1] for ring in part if len(ring) > 3]
                for i, site in enumerate(ids):
                    order, area = np.argsort(-(at @ at[i]), kind="stable"), 0.0
                    for n, ring in enumerate(rings):
                        for j in order:
                            if j != i and len(ring):
                                ring = cut(ring, at[i] - at[j])
                        area += ring_area(ring) * (-1 if n else 1)
                    if area > 1e-6:
                        found.append((site, code, area))
            columns = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names=[site_key, key, "area_km2"])

    parts = polygons.select(key, F.explode("boundary").alias("part"))
    return parts.mapInArrow(areas, schema).groupBy(site_key, key).agg(F.sum("area_km2").alias("area_km2"))


def voronoi_cells(sites: DataFrame, polygons: DataFrame, points: DataFrame, key: str = "territory_code") -> DataFrame:
    """Per site: area of its nearest-site cell inside the polygons, points in it and polygons met; polygons must not overlap."""
    area = cell_areas(polygons, sites, key).groupBy("facility_id").agg(F.sum("area_km2").alias("area_km2"), F.count(F.lit(1)).alias("territories"))
    near = nearest_sites(points.select("customer_id", "lat", "lon"), sites, k=1)
    counts = near.groupBy("facility_id").agg(F.count(F.lit(1)).alias("customers"))
    return (sites.select("facility_id").join(area, "facility_id", "left").join(counts, "facility_id", "left")
            .select("facility_id", F.coalesce("area_km2", F.lit(0.0)).alias("area_km2"),
                    F.coalesce("customers", F.lit(0)).cast("long").alias("customers"), F.coalesce("territories", F.lit(0)).cast("long").alias("territories")))

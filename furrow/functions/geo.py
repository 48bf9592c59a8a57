"""Great-circle distance and grid keys as Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = 111.32


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees."""
    p1 = F.radians(_c(lat1))
    p2 = F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def haversine_py(lat1: float, lon1: float, lat2: float, lon2: float,
                 radius_km: float = EARTH_RADIUS_KM) -> float:
    """The same distance in plain Python, for bounded driver-side values."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2) - math.radians(lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * radius_km * math.asin(math.sqrt(min(max(a, 0.0), 1.0)))


def lat_cell(lat, cell_deg: float) -> Column:
    """Row of a square grid of ``cell_deg`` degrees."""
    return F.floor(_c(lat) / F.lit(cell_deg)).cast("long")


def lon_cell(lon, cell_deg: float) -> Column:
    """Column of a square grid of ``cell_deg`` degrees."""
    return F.floor(_c(lon) / F.lit(cell_deg)).cast("long")


def _edge_crosses(px: Column, py: Column, a, b) -> Column:
    """Even-odd rule: does the edge a-b cross the ray going east from (px, py)?"""
    ax, ay, bx, by = a["lon"], a["lat"], b["lon"], b["lat"]
    straddles = (ay > py) != (by > py)
    x_at = ax + (py - ay) * (bx - ax) / (by - ay)
    return straddles & (px < x_at)


def _on_edge(px: Column, py: Column, a, b) -> Column:
    """Is (px, py) exactly on the segment a-b (plain lon/lat)?"""
    ax, ay, bx, by = a["lon"], a["lat"], b["lon"], b["lat"]
    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    within = ((px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx))
              & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by)))
    return (cross == 0) & within


def ring_contains(ring: Column, lon, lat) -> Column:
    """True when the point is inside the closed ring (odd crossings) or on one of its edges."""
    px, py = _c(lon), _c(lat)
    idx = F.sequence(F.lit(2), F.greatest(F.size(ring), F.lit(2)))
    crossings = F.aggregate(
        idx, F.lit(0),
        lambda acc, i: acc + F.when(_edge_crosses(px, py, F.try_element_at(ring, i - 1), F.try_element_at(ring, i)), 1)
        .otherwise(0))
    on_edge = F.exists(idx, lambda i: _on_edge(px, py, F.try_element_at(ring, i - 1), F.try_element_at(ring, i)))
    return F.when(F.size(ring) >= 2, ((crossings % 2) == 1) | on_edge).otherwise(F.lit(False))


def multipolygon_contains(boundary: Column, lon, lat) -> Column:
    """Inside some part: inside an odd number of that part's rings (holes exclude), edges included."""
    px, py = _c(lon), _c(lat)

    def part_inside(part):
        inside_rings = F.aggregate(part, F.lit(0), lambda acc, ring: acc + F.when(ring_contains(ring, px, py), 1)
                                   .otherwise(0))
        on_any_edge = F.exists(part, lambda ring: F.exists(
            F.sequence(F.lit(2), F.greatest(F.size(ring), F.lit(2))),
            lambda i: F.when(F.size(ring) >= 2, _on_edge(px, py, F.try_element_at(ring, i - 1), F.try_element_at(ring, i)))
            .otherwise(F.lit(False))))
        return ((inside_rings % 2) == 1) | on_any_edge

    return F.coalesce(F.exists(boundary, part_inside), F.lit(False))


def closest_on_segment(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> tuple[Column, Column]:
    """The point of segment a-b closest to p, found in plain lon/lat coordinates."""
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, ((px - ax) * dx + (py - ay) * dy) / len2).otherwise(F.lit(0.0))
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    return ax + t * dx, ay + t * dy


def boundary_bbox(boundary: Column) -> Column:
    """struct(min_lon, min_lat, max_lon, max_lat) of all vertices of a multipolygon."""
    pts = F.flatten(F.flatten(boundary))
    return F.struct(F.array_min(F.transform(pts, lambda v: v["lon"])).alias("min_lon"),
                    F.array_min(F.transform(pts, lambda v: v["lat"])).alias("min_lat"),
                    F.array_max(F.transform(pts, lambda v: v["lon"])).alias("max_lon"),
                    F.array_max(F.transform(pts, lambda v: v["lat"])).alias("max_lat"))

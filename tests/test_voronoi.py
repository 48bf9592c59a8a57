"""Cells of the nearest site against a fine grid of points."""

from __future__ import annotations

import numpy as np
import pytest

from furrow.operators import voronoi
from furrow.functions.geo import EARTH_RADIUS_KM


def test_area_of_a_ring():
    # An eighth of the globe.
    octant = np.radians([[0, 0], [90, 0], [90, 90], [0, 90]])
    assert voronoi.ring_area(octant) == pytest.approx(np.pi / 2 * EARTH_RADIUS_KM ** 2)


def test_cells_match_a_grid(spark):
    ring = lambda *points: [{"lon": float(x), "lat": float(y)} for x, y in (*points, points[0])]
    # A concave polygon with a hole, and one in two parts.
    shapes = {"a": [[ring((-70, -20), (-50, -20), (-50, -40), (-60, -25), (-70, -40)), ring((-62, -21), (-58, -21), (-58, -23), (-62, -23))]],
              "b": [[ring((-49, -20), (-45, -20), (-45, -40), (-49, -40))], [ring((-44, -50), (-40, -50), (-40, -45), (-44, -45))]]}
    sites = {1: (-24.0, -66.0), 2: (-36.0, -52.0), 3: (-21.0, -47.0), 4: (-21.0, -47.0), 5: (60.0, 100.0)}
    got = {(r.facility_id, r.territory_code): r.area_km2 for r in voronoi.cell_areas(
        spark.createDataFrame([(k, v) for k, v in shapes.items()], "territory_code string, boundary array<array<array<struct<lon: double, lat: double>>>>"),
        spark.createDataFrame([(i, *p) for i, p in sites.items()], "facility_id int, lat double, lon double")).collect()}

    step = 0.05
    lon, lat = np.meshgrid(np.arange(-70, -40, step) + step / 2, np.arange(-50, -20, step) + step / 2)
    points = np.stack([lon.ravel(), lat.ravel()], axis=1)
    area = EARTH_RADIUS_KM ** 2 * np.radians(step) * (np.sin(np.radians(points[:, 1] + step / 2)) - np.sin(np.radians(points[:, 1] - step / 2)))
    centres = voronoi.to_sphere(np.radians([[x, y] for y, x in sites.values()]))
    owner = np.array(list(sites))[np.argmax(voronoi.to_sphere(np.radians(points)) @ centres.T, axis=1)]

    def inside(corners):
        odd = np.zeros(len(points), bool)
        for p, q in zip(corners, corners[1:]):
            crosses = (p["lat"] > points[:, 1]) != (q["lat"] > points[:, 1])
            with np.errstate(divide="ignore", invalid="ignore"):
                odd ^= crosses & (points[:, 0] < (q["lon"] - p["lon"]) * (points[:, 1] - p["lat"]) / (q["lat"] - p["lat"]) + p["lon"])
        return odd

    want = {}
    for name, parts in shapes.items():
        held = np.any([np.logical_xor.reduce([inside(r) for r in part]) for part in parts], axis=0)
        for site in sites:
            if total := area[held & (owner == site)].sum():
                want[site, name] = total
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], rel=0.005) for k in want)

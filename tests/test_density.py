"""Kernel density against a NumPy brute force, areas of hotspots against formulas; Voronoi cells against exact counts."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.functions.geo import EARTH_RADIUS_KM
from furrow.operators import density as d
from furrow.plans import spatial
from furrow.plans.base import tables


def test_density_matches_brute_force_at_all_nodes(spark, sf001):
    # Made-up points around one town, so that most nodes are far away; one point counts three times.
    places = np.random.default_rng(5).normal((-62.0, -34.0), 1.5, (60, 2))
    p = np.vstack([places, places[:1], places[:1]])
    got = d.kde_on_grid(spark.createDataFrame(p.tolist(), "lon double, lat double"), d.grid_nodes(tables(spark, sf001)["territories"])).toPandas()
    n = len(p)
    cov = np.cov(p.T) * n ** (-1.0 / 3.0)
    diff = got[["lon", "lat"]].to_numpy()[:, None, :] - p[None, :, :]
    m = np.einsum("gpi,ij,gpj->gp", diff, np.linalg.inv(cov), diff)
    exact = np.exp(-0.5 * m).sum(1) / (n * 2 * math.pi * math.sqrt(np.linalg.det(cov)))
    assert 0 < exact.min() < exact.max() * 1e-20
    assert np.max(np.abs(got["density"].to_numpy() - exact) / exact) < 1e-6


def _squares(spark, *parts):
    """Territories made of squares: each part is a list of rings, a ring is (west, south, east, north)."""
    ring = lambda w, s, e, n: [(w, s), (e, s), (e, n), (w, n), (w, s)]
    return spark.createDataFrame([(f"T{i}", [[ring(*r) for r in part]]) for i, part in enumerate(parts)],
                                 "territory_code string, boundary array<array<array<struct<lon: double, lat: double>>>>")


def test_grid_runs_from_edge_to_edge(spark):
    nodes = d.grid_nodes(_squares(spark, [(0.0, 0.0, 4.0, 2.0)])).toPandas()
    assert len(nodes) == 80 * 40
    assert (nodes.lon.min(), nodes.lon.max(), nodes.lat.min(), nodes.lat.max()) == (0.0, 4.0, 0.0, 2.0)


def test_area_counts_overlaps_once_and_leaves_out_holes_and_sea(spark):
    land = _squares(spark, [(-5.0, -5.0, 0.0, 5.0)], [(0.0, -5.0, 5.0, 5.0), (2.9, -0.1, 3.1, 0.1)])
    centres = spark.createDataFrame([
        (1, -2.0, 0.0), (1, -2.0, 0.0),  # the same circle twice
        (2, 0.0, 0.0),                   # across the border of two territories
        (3, 5.0, 0.0),                   # half of it at sea
        (4, 3.0, 0.0),                   # around a hole
        (5, 20.0, 0.0)], "label int, lon double, lat double")
    got = {r.label: r.area_km2 for r in d.reach_areas(centres, land, 40.0).collect()}
    circle = 2 * math.pi * EARTH_RADIUS_KM ** 2 * (1 - math.cos(40 / EARTH_RADIUS_KM))
    hole = (math.radians(0.2) * EARTH_RADIUS_KM) ** 2
    assert got == pytest.approx({1: circle, 2: circle, 3: circle / 2, 4: circle - hole}, rel=0.002)


def test_components_follow_long_chains(spark):
    nodes = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 8, 9)], "node long")
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (2, 1), (8, 9)], "a long, b long")
    assert {r.node: r.label for r in d.connected_labels(nodes, edges).collect()} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 8: 8, 9: 8}


def test_two_towns_are_two_hotspots(spark):
    # Made-up customers: a large and a small town far apart, each on ten rows of points.
    town = lambda lon, lat, n, code: [(lon + 0.02 * (i // 10), lat + 0.02 * (i % 10), code, f"{code}{i}") for i in range(n)]
    points = spark.createDataFrame(town(1.0, 2.0, 100, "T0") + town(8.0, 2.0, 80, "T1"), "lon double, lat double, territory_code string, customer_id string")
    rows = d.density_hotspots(points, _squares(spark, [(0.0, 0.0, 5.0, 4.0)], [(5.0, 0.0, 10.0, 4.0)])).orderBy("hotspot").collect()
    assert [(r.hotspot, r.customers, r.modal_territory) for r in rows] == [(0, 100, "T0"), (1, 80, "T1")]
    assert rows[0].peak_ratio == 1.0 and rows[1].peak_ratio < 1.0


def test_voronoi_counts_exact_and_area_close(spark, sf001):
    cells = {r.facility_id: r for r in spatial.voronoi_cells(spark, sf001).collect()}
    load = {r.facility_id: r.customers for r in spatial.facility_load(spark, sf001).collect()}
    assert {k: v.customers for k, v in cells.items()} == load
    region = tables(spark, sf001)["territories"].agg(F.sum("area_km2")).first()[0]
    assert abs(sum(v.area_km2 for v in cells.values()) - region) / region < 0.02

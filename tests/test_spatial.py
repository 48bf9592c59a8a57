"""Spatial jobs against brute-force SQL, and the geometry helpers on hand-made shapes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from furrow.functions.geo import haversine_km, multipolygon_contains
from furrow.operators import spatial as op
from furrow.plans import spatial
from tests.oracle import assert_same, duck

CASES = [
    ("nearest_facilities", spatial.NEAREST_FACILITIES_SQL, ["customer_id", "rank"]),
    ("coverage_overlap", spatial.COVERAGE_OVERLAP_SQL, ["customer_id"]),
    ("grid_heatmap", spatial.GRID_HEATMAP_SQL, ["cell_x", "cell_y"]),
    ("reverse_geocode", spatial.REVERSE_GEOCODE_SQL, ["customer_id"]),
    ("facility_load", spatial.FACILITY_LOAD_SQL, ["facility_id"]),
    ("geocode_addresses", spatial.GEOCODE_ADDRESSES_SQL, ["customer_id"]),
    ("place_search", spatial.PLACE_SEARCH_SQL, ["kind", "id"]),
    ("distance_bands", spatial.DISTANCE_BANDS_SQL, ["scope", "band"]),
    ("territory_containment", spatial.TERRITORY_CONTAINMENT_SQL, ["territory_code"]),
    ("hotspot_territories", spatial.HOTSPOT_TERRITORIES_SQL, ["territory_code"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_spatial_job_on_odd_rows(spark, odd, name, sql, key):
    assert_same(getattr(spatial, name)(spark, odd), duck(odd), sql, key)


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_spatial_job_matches_brute_force(spark, sf001, name, sql, key):
    assert assert_same(getattr(spatial, name)(spark, sf001), duck(sf001), sql, key) > 0


def test_haversine_example(spark):
    km = spark.range(1).select(haversine_km(F.lit(-36.6774), F.lit(-60.5585), F.lit(-32.9442), F.lit(-60.6505))).first()[0]
    assert abs(km - 415.2) < 0.1


def _square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [{"lon": x0, "lat": y0}, {"lon": x1, "lat": y0}, {"lon": x1, "lat": y1}, {"lon": x0, "lat": y1},
            {"lon": x0, "lat": y0}]


def test_containment_handles_holes_parts_and_edges(spark):
    boundary = [[_square(0, 0, 10, 10), _square(4, 4, 6, 6)], [_square(20, 0, 22, 2)]]
    pts = [(5.0, 5.0), (1.0, 1.0), (21.0, 1.0), (10.0, 5.0), (15.0, 1.0), (4.0, 5.0)]
    df = spark.createDataFrame([(x, y) for x, y in pts], "lon double, lat double")
    poly = spark.createDataFrame([(boundary,)], "b array<array<array<struct<lon: double, lat: double>>>>")
    got = [r[0] for r in df.crossJoin(poly).select(multipolygon_contains(F.col("b"), "lon", "lat")).collect()]
    # centre of the hole, inside, second part, outer edge, outside, hole edge
    assert got == [False, True, True, True, False, True]


def test_radius_join_equals_brute_force_across_the_antimeridian(spark):
    pts = spark.createDataFrame([(i, float(lat), float(lon)) for i, (lat, lon) in enumerate(
        [(0.0, 179.9), (0.0, -179.9), (0.5, -179.5), (10.0, 0.0), (89.9, 10.0), (89.9, -170.0)])],
        "pid int, lat double, lon double")
    centres = spark.createDataFrame([(1, 0.0, 179.95, 60.0), (2, 89.95, 0.0, 50.0)],
                                    "facility_id int, lat double, lon double, radius_km double")
    got = {(r.pid, r.facility_id) for r in op.within_radius(pts, centres, "radius_km").collect()}
    brute = pts.crossJoin(centres.select("facility_id", F.col("lat").alias("clat"), F.col("lon").alias("clon"),
                                         "radius_km"))
    want = {(r.pid, r.facility_id) for r in brute.filter(
        haversine_km("lat", "lon", "clat", "clon") <= F.col("radius_km")).collect()}
    assert got == want and (1, 1) in got and (5, 2) in got


def test_nearest_by_rings_equals_broadcast(spark, sf001):
    from furrow.operators.staging import located_customers
    from furrow.plans.base import tables
    t = tables(spark, sf001)
    pts = located_customers(t["customers"], t["territories"]).select("customer_id", "lat", "lon")
    fac = t["facilities"].select("facility_id", "lat", "lon")
    a = op.nearest_sites(pts, fac, k=3).select("customer_id", "rank", "facility_id").collect()
    b = op.nearest_sites(pts, fac, k=3, max_broadcast=0).select("customer_id", "rank", "facility_id").collect()
    assert sorted(a) == sorted(b)


def test_boundary_reach_and_orphans_match_sql(spark, sf001):
    from furrow.plans import quality
    assert assert_same(spatial.territories_beyond_reach(spark, sf001), duck(sf001),
                       spatial.TERRITORIES_BEYOND_REACH_SQL, ["territory_code"]) == 24
    assert assert_same(quality.orphan_keys(spark, sf001), duck(sf001), quality.ORPHAN_KEYS_SQL, ["child", "parent"]) == 15


def test_shared_territories_match_sql_at_a_wider_reach(spark, sf001):
    got = spatial.shared_territories(spark, sf001, touch_km=150.0)
    sql = spatial.SHARED_TERRITORIES_SQL.replace("WHERE km <= 50", "WHERE km <= 150.0")
    assert assert_same(got, duck(sf001), sql, ["territory_a", "territory_b"]) > 0

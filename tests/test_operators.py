"""Operators that take caller-supplied inputs: casting, reconciliation, budgets, real values, routes,
cluster quality and stratified splits. All rows below are made up for the tests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from furrow.functions.geo import haversine_py
from furrow.operators.finance import real_values
from furrow.operators.sales import falling_sales, target_status
from furrow.operators.spatial import route_legs
from furrow.operators.staging import cast_columns
from furrow.sources.tables import reconcile_counts


def test_cast_columns_counts_bad_cells(spark):
    raw = spark.createDataFrame([(" 12 ", "1", "2024-01-05"), ("x", "0", "not a date"), (None, "yes", "")],
                                "qty string, flag string, d string")
    typed, bad = cast_columns(raw, "qty int, flag boolean, d date, missing int")
    assert [tuple(r) for r in typed.collect()] == [(12, True, date(2024, 1, 5), None), (None, False, None, None),
                                                   (None, True, None, None)]
    assert {r.column_name: r.bad_cells for r in bad.collect()} == {"qty": 1, "flag": 0, "d": 1, "missing": 0}


def test_reconcile_counts(spark):
    t = {"a": spark.range(3), "b": spark.range(2)}
    got = {r.table_name: (r.delta, r.status) for r in reconcile_counts(t, {"a": 3, "b": 5, "c": 1}).collect()}
    assert got == {"a": (0, "OK"), "b": (-3, "MISMATCH"), "c": (None, "MISSING")}


def test_target_status_flags(spark):
    sold = [(1, date(2024, 1, 9), 85), (1, date(2024, 2, 1), 70), (1, date(2024, 2, 29), 8), (1, date(2024, 4, 1), 100), (2, date(2024, 1, 1), 5)]
    lines = spark.createDataFrame(sold, "branch_id int, sale_date date, total_local int").withColumn("total_local", F.col("total_local").cast("decimal(18,2)"))
    plan = [(1, date(2024, 1, 1), 60), (1, date(2024, 1, 1), 40), (1, date(2024, 2, 1), 100), (1, date(2024, 3, 1), 10), (1, date(2024, 4, 1), 100)]
    budgets = spark.createDataFrame(plan, "branch_id int, month date, target_local int").withColumn("target_local", F.col("target_local").cast("decimal(18,2)"))
    got = {(r.branch_id, r.month.month): r for r in target_status(lines, budgets).collect()}
    assert [got[1, m].status for m in (1, 2, 3, 4)] == ["amber", "red", "red", "green"]
    assert got[1, 2].ytd_status == "amber" and got[1, 2].ytd_pct == 81.5 and got[1, 3].revenue == 0
    assert (got[2, 1].target, got[2, 1].target_pct, got[2, 1].status, got[2, 1].ytd_status) == (0, None, None, None)


def test_falling_sales_need_two_months_running(spark):
    m = spark.createDataFrame([(date(2024, 1, 1), 1, -2.0), (date(2024, 2, 1), 1, -1.0), (date(2024, 4, 1), 1, -5.0)],
                              "month date, branch_id int, yoy_pct double")
    got = {r.month.month: r.falling for r in falling_sales(m).collect()}
    assert got == {1: False, 2: True, 4: False}  # April follows a gap in March


def test_real_values_and_fx_effect(spark):
    lines = spark.createDataFrame([(date(2024, 1, 5), 100, 10), (date(2024, 2, 7), 100, 12), (date(2024, 2, 8), 20, None), (date(2024, 4, 1), 7, 1)],
                                  "sale_date date, total_local int, margin_local int")
    index = spark.createDataFrame([(date(2023, 1, 1), 1.0), (date(2023, 2, 1), 3.0), (date(2024, 1, 1), 2.0), (date(2024, 2, 1), 2.4),
                                   (date(2024, 4, 1), None)], "month date, index_value double")
    fx = spark.createDataFrame([(date(2024, 1, 2), 10.0), (date(2024, 1, 3), None), (date(2024, 2, 5), 20.0), (date(2024, 4, 5), 20.0)],
                               "quote_date date, official_rate double")
    got = {r.month.month: r for r in real_values(lines, index, fx, base_year=2023).collect()}
    assert abs(got[1].real_revenue - 100.0) < 1e-9 and abs(got[2].real_revenue - 100.0) < 1e-9 and got[4].real_revenue is None
    assert got[1].fx_effect is None and abs(got[2].fx_effect - 12.0 * (1 / 20 - 1 / 10)) < 1e-12
    assert got[4].fx_effect is None  # no quotes in March


def test_route_legs_follow_the_shipments(spark):
    day = date(2024, 1, 1)
    ships = spark.createDataFrame([(4, 1, day, "B"), (1, 1, day, "A"), (2, 1, day, "?"), (3, 1, day, "A"), (5, 1, day, "A"), (6, 9, day, "A")],
                                  "shipment_id long, depot_id int, dispatch_date date, dest_territory string")
    depots = spark.createDataFrame([(1, -34.0, -58.0)], "facility_id int, lat double, lon double")
    places = spark.createDataFrame([("A", -34.0, -59.0), ("B", -35.0, -59.0)], "territory_code string, centroid_lat double, centroid_lon double")
    legs = route_legs(ships, depots, places).orderBy("leg").collect()
    assert [(r.leg, r.from_territory, r.to_territory) for r in legs] == [(1, None, "A"), (2, "A", "B"), (3, "B", "A")]
    km = [haversine_py(-34.0, -58.0, -34.0, -59.0), haversine_py(-34.0, -59.0, -35.0, -59.0)]
    assert all(abs(r.km - want) < 1e-9 for r, want in zip(legs, [km[0], km[1], km[1]]))
    assert all(abs(r.round_km - km[0] - 2 * km[1]) < 1e-9 and abs(r.round_minutes - r.round_km / 80 * 60) < 1e-9 for r in legs)

"""Orders, deliveries and monthly traffic lights against DuckDB, also on odd rows; order files and red months by hand."""

from __future__ import annotations

import os
from datetime import date

import pytest

from furrow.operators import alerts as lights
from furrow.operators import orders as op
from furrow.plans import alerts, orders
from tests.oracle import assert_same, duck

CASES = [
    (orders.order_to_delivery, orders.ORDER_TO_DELIVERY_SQL, ["shipment_id"]),
    (orders.purchase_orders, orders.PURCHASE_ORDERS_SQL, ["product_id", "depot_id"]),
    (alerts.kpi_alerts, alerts.KPI_ALERTS_SQL, ["month", "metric"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql, key):
    assert assert_same(job(spark, sf001), duck(sf001), sql, key) > 10


def test_traffic_lights_match_sql_on_odd_rows(spark, odd):
    assert_same(alerts.kpi_alerts(spark, odd), duck(odd), alerts.KPI_ALERTS_SQL, ["month", "metric"])


def test_every_provider_gets_one_file(spark, tmp_path):
    rows = [(7, 'a "b", c', 101, 5, 1, None, None), (7, "p2", 101, 6, 1, None, None), (None, "p3", 102, 7, 2, None, None), (8, " p4", None, 8, 3, None, None)]
    back = op.write_orders(spark.createDataFrame(rows, op.ORDER).repartition(4), str(tmp_path / "out"))
    assert sorted(map(str, map(tuple, back.collect()))) == sorted(map(str, rows))
    files = {folder: [f for f in os.listdir(tmp_path / "out" / folder) if f.endswith(".csv")] for folder in os.listdir(tmp_path / "out") if folder.startswith("order=")}
    assert {k: len(v) for k, v in files.items()} == {"order=7": 1, "order=8": 1, "order=none": 1}


def test_a_missing_month_ends_a_red_run(spark):
    months = {date(2024, 11, 1): 10.0, date(2024, 12, 1): 11.0, date(2025, 1, 1): 14.9, date(2025, 3, 1): 12.0, date(2025, 4, 1): 15.0, date(2025, 5, 1): 17.1, date(2025, 6, 1): 3.0}
    kpis = spark.createDataFrame([(m, "margin_pct", v) for m, v in months.items()], "month date, metric string, value double")
    got = {r.month: (r.status, r.red_months) for r in lights.kpi_alerts(kpis).collect()}
    assert [got[m] for m in months] == [("red", 1), ("red", 2), ("red", 3), ("red", 1), ("amber", 0), ("green", 0), ("red", 1)]

"""Inventory and purchasing jobs against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from furrow.plans import inventory
from tests.oracle import assert_same, duck

CASES = [
    ("stock_turnover", inventory.STOCK_TURNOVER_SQL, ["product_id", "depot_id", "month"]),
    ("purchases_vs_sales", inventory.PURCHASES_VS_SALES_SQL, ["month"]),
    ("supplier_performance", inventory.SUPPLIER_PERFORMANCE_SQL, ["provider_id"]),
    ("stock_priority", inventory.STOCK_PRIORITY_SQL, ["product_id", "depot_id"]),
    ("replenishment_alerts", inventory.REPLENISHMENT_ALERTS_SQL, ["product_id", "depot_id"]),
    ("inventory_health", inventory.INVENTORY_HEALTH_SQL, ["depot_id"]),
    ("stock_projection", inventory.STOCK_PROJECTION_SQL, ["product_id", "depot_id"]),
    ("idle_capital", inventory.IDLE_CAPITAL_SQL, ["depot_id", "abc_class"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_inventory_job_matches_sql(spark, sf001, name, sql, key):
    assert assert_same(getattr(inventory, name)(spark, sf001), duck(sf001), sql, key) > 0

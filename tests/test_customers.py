"""Customer jobs against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from furrow.operators.customers import churn_features_frame
from furrow.plans import customers
from tests.oracle import assert_same, duck

CASES = [
    ("rfm_segments", customers.RFM_SEGMENTS_SQL, ["customer_id"]),
    ("churn_candidates", customers.CHURN_CANDIDATES_SQL, ["customer_id"]),
    ("tier_churn_rate", customers.TIER_CHURN_RATE_SQL, ["tier", "year"]),
    ("category_breadth", customers.CATEGORY_BREADTH_SQL, ["customer_id"]),
    ("category_overlap", customers.CATEGORY_OVERLAP_SQL, ["category_a", "category_b"]),
    ("active_customers", customers.ACTIVE_CUSTOMERS_SQL, ["branch_id"]),
    ("customer_flow", customers.CUSTOMER_FLOW_SQL, ["month"]),
    ("repeat_purchase", customers.REPEAT_PURCHASE_SQL, ["tier"]),
    ("rfm_distribution", customers.RFM_DISTRIBUTION_SQL, ["level", "group_value"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_customer_job_matches_sql(spark, sf001, name, sql, key):
    assert assert_same(getattr(customers, name)(spark, sf001), duck(sf001), sql, key) > 0


def test_rfm_on_odd_rows(spark, odd):
    assert_same(customers.rfm_segments(spark, odd), duck(odd), customers.RFM_SEGMENTS_SQL, ["customer_id"])


def test_margin_ratio_leaves_out_lines_without_a_margin(spark):
    money = Decimal
    lines = spark.createDataFrame(
        [("c", "p", "i1", date(2025, 1, 5), money(100), money(30), 0.1), ("c", "p", "i1", date(2025, 2, 5), money(300), None, 0.3), ("x", "p", "i2", date(2025, 2, 5), money(9), None, None)],
        "customer_id string, product_id string, invoice_no string, sale_date date, total_local decimal(18,2), margin_local decimal(18,2), discount_pct double")
    people = spark.createDataFrame([("c", "North", "A", None), ("x", "North", "B", None)], "customer_id string, territory_name string, tier string, leave_year int")
    products = spark.createDataFrame([("p", "Seeds")], "product_id string, category string")
    areas = spark.createDataFrame([("N", "North", "R", None)], "territory_code string, name string, macro_region string, aliases array<string>")
    got = {r.customer_id: r for r in churn_features_frame(lines, people, products, areas).collect()}
    assert (got["c"].margin_ratio, got["c"].mean_ticket, got["c"].frequency, got["c"].top_category) == (0.3, 400.0, 2, "Seeds")
    assert abs(got["c"].mean_discount - 0.2) < 1e-12 and got["x"].margin_ratio is None

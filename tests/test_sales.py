"""Sales jobs against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from furrow.plans import sales
from tests.oracle import assert_same, duck

CASES = [
    ("customer_summary", sales.CUSTOMER_SUMMARY_SQL, ["customer_id"]),
    ("product_abc", sales.PRODUCT_ABC_SQL, ["product_id"]),
    ("customer_pareto", sales.CUSTOMER_PARETO_SQL, ["customer_id"]),
    ("monthly_growth", sales.MONTHLY_GROWTH_SQL, ["month", "branch_id"]),
    ("seller_summary", sales.SELLER_SUMMARY_SQL, ["seller_id"]),
    ("seasonality_index", sales.SEASONALITY_INDEX_SQL, ["category", "month"]),
    ("revenue_concentration", sales.REVENUE_CONCENTRATION_SQL, ["metric"]),
    ("discount_profile", sales.DISCOUNT_PROFILE_SQL, ["branch_id", "year"]),
    ("kpi_cards", sales.KPI_CARDS_SQL, ["kpi"]),
    ("currency_conversion", sales.CURRENCY_CONVERSION_SQL, ["line_id"]),
    ("annual_kpis", sales.ANNUAL_KPIS_SQL, ["year"]),
    ("daily_sales", sales.DAILY_SALES_SQL, ["sale_date", "branch_id", "category", "segment", "channel", "status"]),
    ("seller_quarter_performance", sales.SELLER_QUARTER_PERFORMANCE_SQL, ["seller_id", "branch_id", "quarter"]),
    ("product_summary", sales.PRODUCT_SUMMARY_SQL, ["product_id"]),
    ("sales_wide", sales.SALES_WIDE_SQL, ["line_id"]),
    ("sales_mix", sales.SALES_MIX_SQL, ["year", "macro_region", "category", "season"]),
    ("region_category_matrix", sales.REGION_CATEGORY_MATRIX_SQL, ["macro_region"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_sales_job_matches_sql(spark, sf001, name, sql, key):
    assert assert_same(getattr(sales, name)(spark, sf001), duck(sf001), sql, key) > 0


@pytest.mark.parametrize("name,sql,key", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_sales_job_matches_sql_on_odd_rows(spark, odd, name, sql, key):
    assert_same(getattr(sales, name)(spark, odd), duck(odd), sql, key)

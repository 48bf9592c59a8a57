"""Finance jobs against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from furrow.plans import finance
from tests.oracle import assert_same, duck

CASES = [
    ("customer_profitability", finance.CUSTOMER_PROFITABILITY_SQL, ["customer_id", "year"]),
    ("product_profitability", finance.PRODUCT_PROFITABILITY_SQL, ["product_id", "year"]),
    ("profit_quadrants", finance.PROFIT_QUADRANTS_SQL, ["product_id"]),
    ("growth_cagr", finance.GROWTH_CAGR_SQL, ["branch_id", "measure"]),
    ("margin_summary", finance.MARGIN_SUMMARY_SQL, ["branch_id", "year"]),
    ("lifetime_value_by_tier", finance.LIFETIME_VALUE_BY_TIER_SQL, ["tier"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_finance_job_matches_sql(spark, sf001, name, sql, key):
    assert assert_same(getattr(finance, name)(spark, sf001), duck(sf001), sql, key) > 0

"""Cohorts, moves between segments and the revenue bridge against DuckDB, also on odd rows, and the sums they must keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from furrow.plans import history
from furrow.plans.base import counted, tables
from tests.oracle import assert_same, duck

CASES = [
    (history.cohort_retention, history.COHORT_RETENTION_SQL, ["cohort", "quarter_no"]),
    (history.segment_migration, history.SEGMENT_MIGRATION_SQL, ["year", "from_segment", "to_segment"]),
    (history.revenue_bridge, history.REVENUE_BRIDGE_SQL, ["year", "category"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql, key):
    assert assert_same(job(spark, sf001), duck(sf001), sql, key) > 10


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql, key):
    assert_same(job(spark, odd), duck(odd), sql, key)


def test_cohorts_hold_all_revenue(spark, sf001):
    lines = counted(tables(spark, sf001))
    want = lines.agg(F.sum("total_local"), F.count_distinct("customer_id")).first()
    rows = history.cohort_retention(spark, sf001).collect()
    assert sum(r.revenue for r in rows) == want[0]
    assert sum(r.customers for r in rows if r.quarter_no == 0) == want[1]


def test_bridge_adds_up(spark, sf001):
    for r in history.revenue_bridge(spark, sf001).collect():
        effects = r.volume_effect + r.price_effect + float(r.new_products) + float(r.dropped_products)
        assert effects == pytest.approx(float(r.revenue - r.prior_revenue), abs=0.01)

"""Territory jobs against reference SQL, and the scoring examples of the documentation."""

from __future__ import annotations

import pytest

from furrow.operators import territory as op
from furrow.plans import territory
from tests.oracle import assert_same, duck

CASES = [
    ("territory_revenue", territory.TERRITORY_REVENUE_SQL, ["territory_code", "year"]),
    ("customer_mix", territory.CUSTOMER_MIX_SQL, ["territory_code"]),
    ("regional_kpis", territory.REGIONAL_KPIS_SQL, ["macro_region"]),
    ("revenue_density", territory.REVENUE_DENSITY_SQL, ["territory_code"]),
    ("market_penetration", territory.MARKET_PENETRATION_SQL, ["territory_code"]),
    ("territory_churn", territory.TERRITORY_CHURN_SQL, ["territory_code"]),
    ("coverage_score", territory.COVERAGE_SCORE_SQL, ["territory_code"]),
    ("opportunity_score", territory.OPPORTUNITY_SCORE_SQL, ["territory_code"]),
    ("expansion_index", territory.EXPANSION_INDEX_SQL, ["territory_code"]),
    ("territory_ranking", territory.TERRITORY_RANKING_SQL, ["territory_code"]),
    ("trend_forecast", territory.TREND_FORECAST_SQL, ["territory_code", "year"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_territory_job_matches_sql(spark, sf001, name, sql, key):
    assert assert_same(getattr(territory, name)(spark, sf001), duck(sf001), sql, key) > 0


@pytest.mark.parametrize("name,sql,key", CASES[:3], ids=[c[0] for c in CASES[:3]])
def test_territory_job_on_odd_rows(spark, odd, name, sql, key):
    assert_same(getattr(territory, name)(spark, odd), duck(odd), sql, key)


def test_opportunity_and_expansion_example(spark):
    # Potential 3.2 of a maximum 16, no customers or sales: opportunity 64, gap 3.2, high priority.
    rev = spark.createDataFrame([("X", 3.2, 0.0), ("Y", 16.0, 1000.0)],
                                "territory_code string, potential_mha double, revenue double").selectExpr(
        "territory_code", "potential_mha", "CAST(revenue AS DECIMAL(28,2)) AS revenue")
    mix = spark.createDataFrame([("X", 0), ("Y", 10)], "territory_code string, active long")
    opp = {r.territory_code: r for r in op.opportunity_score(rev, mix).collect()}
    assert abs(opp["X"].score - 64.0) < 1e-9 and opp["X"].band == "medium"
    idx = {r.territory_code: r for r in op.expansion_index(op.opportunity_score(rev, mix)).collect()}
    assert abs(idx["X"].gap - 3.2) < 1e-9 and abs(idx["X"].expansion_score - 64.0) < 1e-9
    assert idx["X"].priority == "high"

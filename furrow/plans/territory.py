"""Territory jobs: revenue, mix, penetration, coverage, churn, opportunity, expansion and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.columns import norm_status
from furrow.operators import logistics as lg
from furrow.operators import territory as op
from furrow.plans.base import COUNTED_LINES_SQL, counted, tables
from furrow.plans.logistics import FREIGHT_RATES_SQL


def _ct(t) -> DataFrame:
    return op.customer_territories(t["customers"], t["territories"])


def _revenue(t) -> DataFrame:
    return op.revenue_per_territory(counted(t), _ct(t), t["territories"])


def _mix(t) -> DataFrame:
    return op.customer_mix(_ct(t), t["territories"])


def _branches(t) -> DataFrame:
    return t["facilities"].filter(norm_status("kind") == "branch")


def _opportunity(t) -> DataFrame:
    return op.opportunity_score(_revenue(t), _mix(t))


def _candidates(t) -> DataFrame:
    return op.expansion_candidates(op.expansion_index(_opportunity(t)), t["territories"], t["facilities"], t["places"])


def territory_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Buyers, sales, counted revenue, margin % and intensity per territory and year."""
    t = tables(spark, root)
    return op.territory_revenue(counted(t), _ct(t))


def customer_mix(spark: SparkSession, root: str) -> DataFrame:
    """Customer counts, tiers, farm area and active per unit of potential per territory."""
    return _mix(tables(spark, root))


def regional_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Macro-region revenue, margin, buyers, share and margin %."""
    t = tables(spark, root)
    return op.regional_kpis(counted(t), _ct(t))


def revenue_density(spark: SparkSession, root: str) -> DataFrame:
    """Counted revenue per km² for every territory, scored against the densest."""
    return op.revenue_density(_revenue(tables(spark, root)))


def market_penetration(spark: SparkSession, root: str) -> DataFrame:
    """Penetration against market potential with the gap ranked."""
    return op.market_penetration(_revenue(tables(spark, root)))


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Territories with potential but no active customers."""
    t = tables(spark, root)
    return op.coverage_gaps(_mix(t), t["territories"])


def coverage_score(spark: SparkSession, root: str) -> DataFrame:
    """Coverage score and band per territory."""
    t = tables(spark, root)
    return op.coverage_score(_mix(t), t["territories"], _branches(t))


def territory_churn(spark: SparkSession, root: str) -> DataFrame:
    """Churned and at-risk share, level and revenue at risk per territory."""
    t = tables(spark, root)
    return op.territory_churn(_ct(t), counted(t), t["territories"])


def opportunity_score(spark: SparkSession, root: str) -> DataFrame:
    """Opportunity score and band per territory."""
    return _opportunity(tables(spark, root))


def expansion_index(spark: SparkSession, root: str) -> DataFrame:
    """Expansion gap, score and priority per territory."""
    return op.expansion_index(_opportunity(tables(spark, root))).select(
        "territory_code", "gap", "expansion_score", "priority", "priority_territories")


def territory_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Five k-means clusters of territory centroids with labels."""
    t = tables(spark, root)
    return op.territory_clusters(t["territories"], _mix(t), t["facilities"])


def expansion_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The five best high-priority territories for a new branch."""
    return _candidates(tables(spark, root)).select(
        "rank", "territory_code", "expansion_score", "main_city", "nearest_km", "beyond_150")


def expansion_impact(spark: SparkSession, root: str) -> DataFrame:
    """Distance, coverage, customer and freight effects of a branch in each candidate territory."""
    t = tables(spark, root)
    rates = lg.freight_rates(t["shipments"], t["facilities"], t["territories"]).select("overall_cost_per_km").limit(1)
    return op.expansion_impact(_candidates(t), t["shipments"], rates)


def expansion_returns(spark: SparkSession, root: str) -> DataFrame:
    """Capex, revenue, ROI and payback per candidate territory."""
    return op.expansion_returns(_candidates(tables(spark, root)))


def territory_risk(spark: SparkSession, root: str) -> DataFrame:
    """Composite churn, delay and coverage risk per territory."""
    t = tables(spark, root)
    churn = op.territory_churn(_ct(t), counted(t), t["territories"])
    cov = op.coverage_score(_mix(t), t["territories"], _branches(t))
    return op.territory_risk(churn, cov, op.depot_delay_share(t["shipments"]))


def opportunity_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Invest / grow / defend / monitor quadrant per territory."""
    t = tables(spark, root)
    rev = _revenue(t)
    return op.opportunity_matrix(op.opportunity_score(rev, _mix(t)), op.market_penetration(rev))


def territory_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Territories ranked on revenue with scaled value and best peer in the macro-region."""
    t = tables(spark, root)
    rev = _revenue(t).select("territory_code", "macro_region", F.col("revenue").alias("value"))
    return op.territory_ranking(rev)


def trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Five-year straight-line revenue forecast per territory."""
    t = tables(spark, root)
    return op.trend_forecast(op.territory_revenue(counted(t), _ct(t)))


# Reference SQL (DuckDB) for the territory jobs, over the same raw tables.
_TERRITORY_KEYS = """
keys AS (SELECT k, min(territory_code) AS territory_code FROM (
           SELECT territory_code, strip_accents(lower(trim(unnest(list_prepend(name, aliases))))) AS k FROM territories)
         GROUP BY k),
ct AS (SELECT c.*, keys.territory_code FROM customers c
       LEFT JOIN keys ON keys.k = strip_accents(lower(trim(c.territory_name))))
"""
_CTE = f"WITH cnt AS ({COUNTED_LINES_SQL}), {_TERRITORY_KEYS}"

TERRITORY_REVENUE_SQL = f"""{_CTE},
ty AS (SELECT ct.territory_code, year(sale_date) AS year, count(DISTINCT cnt.customer_id) AS buyers,
              count(DISTINCT invoice_no) AS sales, CAST(sum(total_local) AS DECIMAL(28,2)) AS revenue,
              sum(margin_local) AS margin
       FROM cnt JOIN ct USING (customer_id) WHERE ct.territory_code IS NOT NULL GROUP BY ALL)
SELECT territory_code, CAST(year AS INTEGER) AS year, buyers, sales, revenue,
       100.0 * CAST(margin AS DOUBLE) / CAST(revenue AS DOUBLE) AS margin_pct,
       CAST(revenue AS DOUBLE) / CAST(max(revenue) OVER (PARTITION BY year) AS DOUBLE) AS intensity
FROM ty
"""

CUSTOMER_MIX_SQL = f"""WITH {_TERRITORY_KEYS},
per AS (SELECT territory_code, count(*) AS total, count(*) FILTER (WHERE active) AS active,
               count(*) FILTER (WHERE tier = 'A') AS tier_a, count(*) FILTER (WHERE tier = 'B') AS tier_b,
               count(*) FILTER (WHERE tier = 'C') AS tier_c, count(*) FILTER (WHERE tier = 'D') AS tier_d,
               coalesce(sum(farm_area_ha), 0) AS farm_area_ha
        FROM ct WHERE territory_code IS NOT NULL GROUP BY territory_code)
SELECT t.territory_code, coalesce(total, 0) AS total, coalesce(active, 0) AS active,
       CASE WHEN total > 0 THEN 100.0 * active / total END AS active_pct,
       coalesce(tier_a, 0) AS tier_a, coalesce(tier_b, 0) AS tier_b, coalesce(tier_c, 0) AS tier_c,
       coalesce(tier_d, 0) AS tier_d, CAST(coalesce(farm_area_ha, 0) AS BIGINT) AS farm_area_ha,
       CASE WHEN t.potential_mha <> 0 THEN coalesce(active, 0) / t.potential_mha END AS active_per_potential
FROM territories t LEFT JOIN per USING (territory_code)
"""

REGIONAL_KPIS_SQL = f"""{_CTE},
r AS (SELECT coalesce(t.macro_region, 'OTHER') AS macro_region, cnt.customer_id, total_local, margin_local
      FROM cnt LEFT JOIN ct USING (customer_id) LEFT JOIN territories t ON t.territory_code = ct.territory_code),
per AS (SELECT macro_region, CAST(sum(total_local) AS DECIMAL(28,2)) AS revenue,
               CAST(coalesce(sum(margin_local), 0) AS DECIMAL(28,2)) AS margin,
               count(DISTINCT customer_id) AS buyers FROM r GROUP BY macro_region)
SELECT macro_region, revenue, margin, buyers,
       100.0 * CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS share_pct,
       100.0 * CAST(margin AS DOUBLE) / CAST(revenue AS DOUBLE) AS margin_pct
FROM per
"""

REVENUE_DENSITY_SQL = f"""{_CTE},
rev AS (SELECT ct.territory_code, sum(total_local) AS revenue FROM cnt JOIN ct USING (customer_id)
        WHERE ct.territory_code IS NOT NULL GROUP BY ALL),
d AS (SELECT t.territory_code, CAST(coalesce(rev.revenue, 0) AS DECIMAL(28,2)) AS revenue,
             CASE WHEN t.area_km2 <> 0 THEN CAST(coalesce(rev.revenue, 0) AS DOUBLE) / t.area_km2 END AS density
      FROM territories t LEFT JOIN rev USING (territory_code))
SELECT territory_code, revenue, density,
       CASE WHEN max(density) OVER () > 0 THEN 100.0 * density / max(density) OVER () ELSE 0.0 END AS score
FROM d
"""

MARKET_PENETRATION_SQL = f"""{_CTE},
rev AS (SELECT ct.territory_code, sum(total_local) AS revenue FROM cnt JOIN ct USING (customer_id)
        WHERE ct.territory_code IS NOT NULL GROUP BY ALL),
p AS (SELECT t.territory_code, CAST(coalesce(rev.revenue, 0) AS DECIMAL(28,2)) AS revenue,
             CAST(coalesce(rev.revenue, 0) AS DOUBLE) / (t.potential_mha * 1e6) AS penetration, t.potential_mha
      FROM territories t LEFT JOIN rev USING (territory_code) WHERE t.potential_mha <> 0),
q AS (SELECT *, CASE WHEN max(penetration) OVER () > 0 THEN 100.0 * penetration / max(penetration) OVER () ELSE 0.0 END
                  AS pct_of_best, potential_mha / greatest(penetration, 1e-6) AS gap FROM p)
SELECT territory_code, revenue, penetration, pct_of_best, gap,
       CAST(row_number() OVER (ORDER BY gap DESC, territory_code) AS INTEGER) AS gap_rank
FROM q
"""

TERRITORY_CHURN_SQL = f"""{_CTE},
rev AS (SELECT customer_id, sum(total_local) AS rev FROM cnt GROUP BY customer_id),
f AS (SELECT ct.territory_code, ct.tier, ct.leave_year IS NOT NULL AS ch,
             lower(trim(ct.lifecycle)) = 'en riesgo' AND ct.leave_year IS NULL AS ar, rev.rev
      FROM ct LEFT JOIN rev USING (customer_id) WHERE ct.territory_code IS NOT NULL),
per AS (SELECT territory_code, count(*) AS total, count(*) FILTER (WHERE ch) AS churned,
               count(*) FILTER (WHERE ar) AS at_risk, count(*) FILTER (WHERE (ch OR ar) AND tier = 'A') AS tier_a,
               sum(rev) FILTER (WHERE ch OR ar) AS rar FROM f GROUP BY territory_code)
SELECT t.territory_code, coalesce(total, 0) AS total, coalesce(churned, 0) AS churned, coalesce(at_risk, 0) AS at_risk,
       CASE WHEN total > 0 THEN (churned + at_risk) / total END AS rate,
       CASE WHEN coalesce(total, 0) = 0 THEN 'no_data' WHEN (churned + at_risk) / total <= 0.25 THEN 'low'
            WHEN (churned + at_risk) / total <= 0.35 THEN 'medium' ELSE 'high' END AS level,
       coalesce(tier_a, 0) AS tier_a_at_risk, CAST(coalesce(rar, 0) AS DECIMAL(28,2)) AS revenue_at_risk
FROM territories t LEFT JOIN per USING (territory_code)
"""

_BRANCH_KM = """
bkm AS (SELECT t.territory_code, min(2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
                 power(sin(radians(f.lat - t.centroid_lat) / 2), 2) + cos(radians(t.centroid_lat)) * cos(radians(f.lat))
                 * power(sin(radians(f.lon - t.centroid_lon) / 2), 2)))))) AS km
        FROM territories t CROSS JOIN facilities f WHERE lower(trim(f.kind)) = 'branch' GROUP BY t.territory_code)
"""

COVERAGE_SCORE_SQL = f"""WITH mix AS ({CUSTOMER_MIX_SQL}), {_BRANCH_KM},
s AS (SELECT m.territory_code, m.total, m.active, b.km,
             40.0 * CASE WHEN m.total > 0 THEN m.active / m.total ELSE 0 END + 30.0 * greatest(0, 1 - b.km / 700)
             + 20.0 * least(m.active / 200.0, 1) + CASE WHEN m.active > 0 THEN 10.0 ELSE 0 END AS score
      FROM mix m JOIN bkm b USING (territory_code))
SELECT *, CASE WHEN score >= 80 THEN 'excellent' WHEN score >= 60 THEN 'good' WHEN score >= 40 THEN 'fair'
               ELSE 'poor' END AS band FROM s
"""

_REVENUE_ALL = f"""
rev AS (SELECT ct.territory_code, sum(total_local) AS revenue FROM cnt JOIN ct USING (customer_id)
        WHERE ct.territory_code IS NOT NULL GROUP BY ALL),
act AS (SELECT territory_code, count(*) FILTER (WHERE active) AS active FROM ct
        WHERE territory_code IS NOT NULL GROUP BY ALL),
base AS (SELECT t.territory_code, t.potential_mha, CAST(coalesce(rev.revenue, 0) AS DECIMAL(28,2)) AS revenue,
                coalesce(act.active, 0) AS active,
                CASE WHEN t.potential_mha <> 0 THEN CAST(coalesce(rev.revenue, 0) AS DOUBLE) / (t.potential_mha * 1e6)
                     ELSE 0.0 END AS penetration
         FROM territories t LEFT JOIN rev USING (territory_code) LEFT JOIN act USING (territory_code)),
mx AS (SELECT max(potential_mha) AS mp, max(CAST(revenue AS DOUBLE)) AS mr, max(active) AS ma, max(penetration) AS mpen
       FROM base),
opp AS (SELECT b.*, CASE WHEN b.potential_mha = 0 THEN 0.0 ELSE
          45.0 * CASE WHEN mp > 0 THEN potential_mha / mp ELSE 0 END
          + 30.0 * (1 - CASE WHEN mr > 0 THEN CAST(revenue AS DOUBLE) / mr ELSE 0 END)
          + 15.0 * (1 - CASE WHEN ma > 0 THEN active / ma ELSE 0 END)
          + 10.0 * (1 - CASE WHEN mpen > 0 THEN penetration / mpen ELSE 0 END) END AS score
        FROM base b CROSS JOIN mx)
"""

OPPORTUNITY_SCORE_SQL = f"""{_CTE}, {_REVENUE_ALL}
SELECT territory_code, potential_mha, revenue, active, penetration, score,
       CASE WHEN score >= 80 THEN 'high' WHEN score >= 60 THEN 'medium' WHEN score >= 40 THEN 'low' ELSE 'minimal' END
         AS band
FROM opp
"""

EXPANSION_INDEX_SQL = f"""{_CTE}, {_REVENUE_ALL},
e AS (SELECT territory_code, potential_mha, active, score, potential_mha * (1 - least(active / 200.0, 1)) AS gap FROM opp),
p AS (SELECT *, CASE WHEN potential_mha <> 0 THEN score * gap / potential_mha ELSE 0.0 END AS expansion_score,
             CASE WHEN potential_mha >= 1 AND gap >= 1 AND active <= 150 THEN 'high'
                  WHEN potential_mha >= 0.3 AND (gap >= 0.3 OR active <= 300) THEN 'medium' ELSE 'low' END AS priority
      FROM e)
SELECT territory_code, gap, expansion_score, priority, count(*) OVER (PARTITION BY priority) AS priority_territories
FROM p
"""

TERRITORY_RANKING_SQL = f"""{_CTE}, {_REVENUE_ALL},
v AS (SELECT b.territory_code, t.macro_region, CAST(b.revenue AS DOUBLE) AS value FROM base b
      JOIN territories t USING (territory_code)),
r AS (SELECT *, row_number() OVER (ORDER BY value DESC, territory_code) AS rank,
             min(value) OVER () AS mn, max(value) OVER () AS mxv FROM v)
SELECT territory_code, macro_region, value, CAST(rank AS INTEGER) AS rank,
       CASE WHEN mxv > mn THEN 100.0 * (value - mn) / (mxv - mn) ELSE 0.0 END AS scaled,
       (SELECT o.territory_code FROM v o WHERE o.macro_region = r.macro_region AND o.territory_code <> r.territory_code
        ORDER BY o.value DESC, o.territory_code LIMIT 1) AS best_peer
FROM r
"""

TREND_FORECAST_SQL = f"""WITH tr AS ({TERRITORY_REVENUE_SQL}),
p AS (SELECT territory_code, CAST(year AS DOUBLE) AS x, CAST(revenue AS DOUBLE) AS y FROM tr WHERE revenue > 0),
f AS (SELECT territory_code, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS a,
             arg_min(y, x) AS first_y, arg_max(y, x) AS last_y, min(x) AS x0, max(x) AS x1
      FROM p GROUP BY territory_code HAVING count(*) >= 2),
g AS (SELECT *, power(last_y / first_y, 1.0 / (x1 - x0)) - 1 AS cagr FROM f)
SELECT territory_code, CAST(x1 + k AS INTEGER) AS year, greatest(0.0, a + slope * (x1 + k)) AS forecast, slope, cagr,
       CASE WHEN cagr >= 0.04 THEN 'growing' WHEN cagr <= -0.02 THEN 'shrinking' ELSE 'stable' END AS trend,
       CASE WHEN n >= 6 THEN 'high' WHEN n >= 3 THEN 'medium' ELSE 'low' END AS confidence
FROM g CROSS JOIN (SELECT unnest(range(1, 6)) AS k)
"""

COVERAGE_GAPS_SQL = f"""WITH mix AS ({CUSTOMER_MIX_SQL})
SELECT m.territory_code, t.potential_mha, m.active,
       CASE WHEN t.potential_mha > 2.0 THEN 'high' ELSE 'medium' END AS priority
FROM mix m JOIN territories t USING (territory_code) WHERE m.active = 0 AND t.potential_mha > 0.1
"""

OPPORTUNITY_MATRIX_SQL = f"""WITH o AS ({OPPORTUNITY_SCORE_SQL}), p AS ({MARKET_PENETRATION_SQL})
SELECT o.territory_code, o.score AS opportunity, coalesce(p.pct_of_best, 0.0) AS pen,
       CASE WHEN o.score > 50 AND coalesce(p.pct_of_best, 0) <= 50 THEN 'invest'
            WHEN o.score > 50 THEN 'grow' WHEN coalesce(p.pct_of_best, 0) > 50 THEN 'defend' ELSE 'monitor' END AS quadrant,
       0.6 * o.score + 0.4 * coalesce(p.pct_of_best, 0.0) AS composite
FROM o LEFT JOIN p USING (territory_code)
"""

TERRITORY_RISK_SQL = f"""WITH ch AS ({TERRITORY_CHURN_SQL}), cov AS ({COVERAGE_SCORE_SQL}),
dl AS (SELECT avg(sh) AS delay FROM (SELECT depot_id, count(*) FILTER (WHERE lower(trim(status)) = 'demorado') / count(*)
                                       AS sh FROM shipments GROUP BY depot_id))
SELECT ch.territory_code, ch.rate AS churn, dl.delay, cov.score AS coverage,
       CASE WHEN ch.rate IS NOT NULL THEN 0.4 * ch.rate + 0.3 * dl.delay + 0.3 * (1 - cov.score / 100) END AS risk,
       CASE WHEN ch.rate IS NULL THEN 'no_data'
            WHEN 0.4 * ch.rate + 0.3 * dl.delay + 0.3 * (1 - cov.score / 100) > 0.45 THEN 'high'
            WHEN 0.4 * ch.rate + 0.3 * dl.delay + 0.3 * (1 - cov.score / 100) > 0.30 THEN 'medium' ELSE 'low' END AS level
FROM ch LEFT JOIN cov USING (territory_code) CROSS JOIN dl
"""

EXPANSION_CANDIDATES_SQL = f"""WITH e AS ({EXPANSION_INDEX_SQL}),
top AS (SELECT *, row_number() OVER (ORDER BY expansion_score DESC, territory_code) AS rank FROM e
        WHERE priority = 'high'),
city AS (SELECT territory_code, arg_min(name, (-population, place_id)) AS main_city FROM places GROUP BY territory_code),
near AS (SELECT t.territory_code, min(2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
                 power(sin(radians(f.lat - t.centroid_lat) / 2), 2) + cos(radians(t.centroid_lat)) * cos(radians(f.lat))
                 * power(sin(radians(f.lon - t.centroid_lon) / 2), 2)))))) AS km
         FROM territories t CROSS JOIN facilities f GROUP BY t.territory_code)
SELECT CAST(rank AS INTEGER) AS rank, top.territory_code, expansion_score, city.main_city, near.km AS nearest_km,
       near.km > 150 AS beyond_150
FROM top LEFT JOIN city USING (territory_code) LEFT JOIN near USING (territory_code) WHERE rank <= 5
"""

EXPANSION_RETURNS_SQL = f"""WITH c AS ({EXPANSION_CANDIDATES_SQL}), e AS ({EXPANSION_INDEX_SQL.replace(
    "SELECT territory_code, gap, expansion_score, priority,", "SELECT territory_code, gap, expansion_score, priority, potential_mha,")}),
r AS (SELECT c.territory_code, c.expansion_score, round((50 + 0.15 * c.nearest_km) * 1.2, 1) AS capex,
             round(e.potential_mha * 180 * 0.6, 2) AS revenue FROM c JOIN e USING (territory_code))
SELECT territory_code, capex, revenue, round(100.0 * revenue / capex, 1) AS roi_pct,
       CASE WHEN revenue <> 0 THEN round(capex / revenue, 1) ELSE 99.0 END AS payback_years,
       CASE WHEN expansion_score >= 62 THEN 'high' WHEN expansion_score >= 57 THEN 'medium' ELSE 'low' END AS priority
FROM r
"""

EXPANSION_IMPACT_SQL = f"""WITH c AS ({EXPANSION_CANDIDATES_SQL}), e AS ({EXPANSION_INDEX_SQL.replace(
    "SELECT territory_code, gap, expansion_score, priority,",
    "SELECT territory_code, gap, expansion_score, priority, potential_mha, active,")}),
fr AS ({FREIGHT_RATES_SQL}),
rate AS (SELECT max(overall_cost_per_km) AS r FROM fr),
yrs AS (SELECT count(DISTINCT year(dispatch_date)) AS y FROM shipments),
sh AS (SELECT dest_territory AS territory_code, count(*) AS n FROM shipments GROUP BY ALL)
SELECT c.territory_code, c.nearest_km AS km_saved, c.nearest_km / 60 AS hours_saved,
       25 * least(c.nearest_km / 700, 1) AS points_gained,
       CASE WHEN e.active > 0 THEN e.gap * (e.active / e.potential_mha) ELSE e.gap END AS new_customers,
       coalesce(sh.n, 0) / yrs.y AS yearly_shipments, c.nearest_km * rate.r * coalesce(sh.n, 0) / yrs.y AS yearly_saving
FROM c JOIN e USING (territory_code) LEFT JOIN sh USING (territory_code) CROSS JOIN rate CROSS JOIN yrs
"""

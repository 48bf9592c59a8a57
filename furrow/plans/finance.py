"""Finance jobs: profitability, quadrants, growth and margin summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import finance as op
from furrow.plans.base import COUNTED_LINES_SQL, counted, tables


def customer_profitability(spark: SparkSession, root: str) -> DataFrame:
    """Customer x year margin share against its tier, lifetime totals and class."""
    t = tables(spark, root)
    return op.customer_profitability(counted(t), t["customers"])


def product_profitability(spark: SparkSession, root: str) -> DataFrame:
    """Product x year margin share, discount, price, rate ratio and change."""
    t = tables(spark, root)
    return op.product_profitability(counted(t), t["products"])


def profit_quadrants(spark: SparkSession, root: str) -> DataFrame:
    """Products placed by revenue and margin share against the medians."""
    return op.profit_quadrants(counted(tables(spark, root)))


def real_values(spark: SparkSession, root: str, base_year: int = 2016) -> DataFrame:
    """Monthly revenue in money of the base year and the exchange-rate effect on margin."""
    t = tables(spark, root)
    return op.real_values(counted(t), t["price_index"], t["fx_quotes"], base_year)


def growth_cagr(spark: SparkSession, root: str, start_year: int = 2017, end_year: int = 2025) -> DataFrame:
    """Compound annual growth of revenue, margin and buyers per branch."""
    return op.growth_cagr(counted(tables(spark, root)), start_year, end_year)


def margin_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per branch and year: margin share and rank, EBITDA estimate, per-day values."""
    return op.margin_summary(counted(tables(spark, root)))


def lifetime_value_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of customer lifetime value per tier."""
    t = tables(spark, root)
    return op.lifetime_value_by_tier(counted(t), t["customers"])


# Reference SQL (DuckDB) for the finance jobs, over the same raw tables.
_CTE = f"WITH cnt AS ({COUNTED_LINES_SQL})"

CUSTOMER_PROFITABILITY_SQL = f"""{_CTE},
l AS (SELECT c.customer_id, year(sale_date) AS year, total_local, margin_local, k.tier
      FROM cnt c JOIN customers k USING (customer_id)),
cy AS (SELECT customer_id, year, tier, CAST(sum(total_local) FILTER (WHERE margin_local IS NOT NULL) AS DECIMAL(28,2)) AS revenue,
              CAST(sum(margin_local) AS DECIMAL(28,2)) AS margin FROM l GROUP BY ALL),
p AS (SELECT *, CASE WHEN revenue <> 0 THEN 100.0 * CAST(margin AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct
      FROM cy)
SELECT customer_id, CAST(year AS INTEGER) AS year, tier, revenue, margin, margin_pct,
       margin_pct - avg(margin_pct) OVER (PARTITION BY tier, year) AS tier_gap,
       CAST(sum(revenue) OVER (PARTITION BY customer_id) AS DECIMAL(28,2)) AS lifetime_revenue,
       CAST(sum(margin) OVER (PARTITION BY customer_id) AS DECIMAL(28,2)) AS lifetime_margin,
       count(*) OVER (PARTITION BY customer_id) AS active_years,
       CASE WHEN margin_pct >= 25 THEN 'high' WHEN margin_pct >= 18 THEN 'medium' WHEN margin_pct >= 10 THEN 'low'
            ELSE 'marginal' END AS class
FROM p
"""

PRODUCT_PROFITABILITY_SQL = f"""{_CTE},
py AS (SELECT c.product_id, year(sale_date) AS year, CAST(sum(total_local) AS DECIMAL(28,2)) AS revenue,
              CAST(sum(margin_local) AS DECIMAL(28,2)) AS margin, avg(CAST(discount_pct AS DOUBLE)) AS mean_discount,
              avg(CAST(unit_price_local AS DOUBLE)) AS mean_price, any_value(p.margin_rate) AS margin_rate
       FROM cnt c JOIN products p USING (product_id) GROUP BY ALL),
q AS (SELECT *, CASE WHEN revenue <> 0 THEN 100.0 * CAST(margin AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct
      FROM py)
SELECT a.product_id, CAST(a.year AS INTEGER) AS year, a.revenue, a.margin, a.margin_pct, a.mean_discount, a.mean_price,
       CASE WHEN a.margin_rate <> 0 THEN (a.margin_pct / 100) / CAST(a.margin_rate AS DOUBLE) END AS rate_ratio,
       a.margin_pct - b.margin_pct AS pct_change,
       CASE WHEN a.margin_pct >= 35 THEN 'high' WHEN a.margin_pct >= 20 THEN 'medium' WHEN a.margin_pct >= 10 THEN 'low'
            ELSE 'marginal' END AS class
FROM q a LEFT JOIN q b ON b.product_id = a.product_id AND b.year = a.year - 1
"""

PROFIT_QUADRANTS_SQL = f"""{_CTE},
p AS (SELECT product_id, CAST(sum(total_local) AS DECIMAL(28,2)) AS revenue,
             100.0 * CAST(sum(margin_local) AS DOUBLE) / CAST(sum(total_local) AS DOUBLE) AS margin_pct
      FROM cnt GROUP BY product_id HAVING sum(total_local) > 0),
med AS (SELECT median(CAST(revenue AS DOUBLE)) AS mr, median(margin_pct) AS mm FROM p)
SELECT product_id, revenue, margin_pct,
       CASE WHEN revenue >= mr AND margin_pct >= mm THEN 'star' WHEN revenue >= mr THEN 'volume'
            WHEN margin_pct >= mm THEN 'niche' ELSE 'review' END AS quadrant
FROM p CROSS JOIN med
"""

GROWTH_CAGR_SQL = f"""{_CTE},
b AS (SELECT branch_id, year(sale_date) AS y, sum(total_local) AS revenue, sum(margin_local) AS margin,
             count(DISTINCT customer_id) AS customers FROM cnt GROUP BY ALL),
br AS (SELECT DISTINCT branch_id FROM cnt),
m AS (SELECT br.branch_id, x.measure,
             CAST((SELECT CASE x.measure WHEN 'revenue' THEN revenue WHEN 'margin' THEN margin ELSE customers END
                   FROM b WHERE b.branch_id = br.branch_id AND b.y = 2017) AS DOUBLE) AS start_value,
             CAST((SELECT CASE x.measure WHEN 'revenue' THEN revenue WHEN 'margin' THEN margin ELSE customers END
                   FROM b WHERE b.branch_id = br.branch_id AND b.y = 2025) AS DOUBLE) AS end_value
      FROM br CROSS JOIN (SELECT unnest(['revenue', 'margin', 'customers']) AS measure) x)
SELECT branch_id, measure, start_value, end_value,
       CASE WHEN start_value > 0 AND end_value >= 0 THEN power(end_value / start_value, 1.0 / 8) - 1 END AS cagr
FROM m
"""

MARGIN_SUMMARY_SQL = f"""{_CTE},
b AS (SELECT branch_id, year(sale_date) AS year, CAST(sum(total_local) AS DECIMAL(28,2)) AS revenue,
             CAST(sum(margin_local) AS DECIMAL(28,2)) AS margin FROM cnt GROUP BY ALL),
d AS (SELECT year(x) AS year, count(*) FILTER (WHERE isodow(x) <= 5) AS business_days
      FROM (SELECT unnest(generate_series(DATE '2000-01-01', DATE '2040-12-31', INTERVAL 1 DAY)) AS x) GROUP BY ALL),
p AS (SELECT b.*, CASE WHEN revenue <> 0 THEN 100.0 * CAST(margin AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct
      FROM b)
SELECT branch_id, CAST(p.year AS INTEGER) AS year, revenue, margin, margin_pct,
       CAST(rank() OVER (PARTITION BY p.year ORDER BY margin_pct DESC) AS INTEGER) AS margin_rank,
       CAST(margin AS DOUBLE) * 0.6 AS ebitda_est, CAST(d.business_days AS INTEGER) AS business_days,
       CAST(revenue AS DOUBLE) / d.business_days AS revenue_per_day, CAST(margin AS DOUBLE) / d.business_days AS margin_per_day
FROM p JOIN d USING (year)
"""

LIFETIME_VALUE_BY_TIER_SQL = f"""{_CTE},
v AS (SELECT c.customer_id, k.tier, CAST(sum(total_local) AS DOUBLE) AS value, count(DISTINCT year(sale_date)) AS ay
      FROM cnt c JOIN customers k USING (customer_id) GROUP BY ALL)
SELECT tier, count(*) AS customers, avg(value) AS mean_value, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS p75, max(value) AS max_value,
       avg(value / ay) AS value_per_year
FROM v GROUP BY tier
"""


REAL_VALUES_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(sum(total_local) AS DECIMAL(28,2)) AS revenue,
                  CAST(coalesce(sum(margin_local), 0) AS DECIMAL(28,2)) AS margin FROM ({COUNTED_LINES_SQL}) GROUP BY ALL),
r AS (SELECT CAST(date_trunc('month', quote_date) AS DATE) AS month, avg(CAST(official_rate AS DOUBLE)) AS rate FROM fx_quotes GROUP BY ALL),
b AS (SELECT nullif(avg(index_value), 0) AS base FROM price_index WHERE year(month) = 2016)
SELECT m.month, revenue, index_value AS price_index, CAST(revenue AS DOUBLE) * (SELECT base FROM b) / nullif(index_value, 0) AS real_revenue,
       margin, r.rate, q.rate AS previous_rate,
       CAST(margin AS DOUBLE) * (1 / nullif(r.rate, 0) - 1 / nullif(q.rate, 0)) AS fx_effect
FROM m LEFT JOIN price_index USING (month) LEFT JOIN r USING (month) LEFT JOIN r q ON q.month = m.month - INTERVAL 1 MONTH
"""

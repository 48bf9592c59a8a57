"""Jobs on developments over the years: cohorts, moves between segments and the revenue bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import history as op
from furrow.plans.base import COUNTED_LINES_SQL, counted, tables


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first quarter still buy in later quarters, and for how much."""
    return op.cohort_retention(counted(tables(spark, root)))


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """Customers who moved from each RFM segment to each other one, year by year."""
    return op.segment_migration(counted(tables(spark, root)))


def revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Each year's change of dollar revenue per category by volume, price, new and dropped products."""
    t = tables(spark, root)
    return op.revenue_bridge(counted(t), t["products"])


# Reference SQL (DuckDB).
COHORT_RETENTION_SQL = f"""
WITH cnt AS (SELECT *, year(sale_date) * 4 + quarter(sale_date) AS q FROM ({COUNTED_LINES_SQL}) WHERE sale_date IS NOT NULL),
first AS (SELECT customer_id, CAST(date_trunc('quarter', min(sale_date)) AS DATE) AS cohort, min(q) AS q0 FROM cnt GROUP BY ALL),
sizes AS (SELECT cohort, q0, count(*) AS customers FROM first GROUP BY ALL),
grid AS (SELECT *, unnest(range(0, (SELECT max(q) FROM cnt) - q0 + 1)) AS quarter_no FROM sizes),
bought AS (SELECT f.cohort, c.q - f.q0 AS quarter_no, count(DISTINCT coalesce(c.customer_id, '')) AS buyers, sum(total_local) AS revenue
           FROM cnt c JOIN first f ON c.customer_id IS NOT DISTINCT FROM f.customer_id GROUP BY ALL)
SELECT cohort, CAST(quarter_no AS INTEGER) AS quarter_no, customers, coalesce(buyers, 0) AS buyers,
       100.0 * coalesce(buyers, 0) / customers AS retention_pct, CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue
FROM grid LEFT JOIN bought USING (cohort, quarter_no)
"""

SEGMENT_MIGRATION_SQL = f"""
WITH cnt AS (SELECT * FROM ({COUNTED_LINES_SQL}) WHERE sale_date IS NOT NULL),
years AS (SELECT unnest(range((SELECT min(year(sale_date)) FROM cnt), (SELECT max(year(sale_date)) FROM cnt) + 1)) AS year),
base AS (SELECT y.year, customer_id, max(sale_date) AS last_day, count(DISTINCT line_id) AS f0, sum(total_local) AS m0, min(year(sale_date)) AS first_year
         FROM years y JOIN cnt ON year(sale_date) <= y.year GROUP BY ALL),
age AS (SELECT *, max(last_day) OVER (PARTITION BY year) - last_day AS r0 FROM base),
q AS (SELECT *, 6 - ntile(5) OVER (PARTITION BY year ORDER BY r0, customer_id) AS r, ntile(5) OVER (PARTITION BY year ORDER BY f0, customer_id) AS f,
             ntile(5) OVER (PARTITION BY year ORDER BY m0, customer_id) AS m FROM age),
s AS (SELECT *, CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions' WHEN r >= 4 AND f >= 3 THEN 'Loyal'
               WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Potential Loyalists' WHEN r >= 4 AND f <= 2 THEN 'New'
               WHEN r >= 3 AND f <= 2 AND m >= 3 THEN 'Promising' WHEN r <= 2 AND f >= 4 AND m >= 4 THEN 'Can''t Lose'
               WHEN r <= 2 AND f >= 3 AND m >= 3 THEN 'At Risk' WHEN r <= 2 AND f <= 2 AND m >= 3 THEN 'Hibernating'
               WHEN r <= 1 AND f <= 1 THEN 'Lost' ELSE 'Needs Attention' END AS segment FROM q),
n AS (SELECT b.year, coalesce(a.segment, 'none') AS from_segment, b.segment AS to_segment, count(*) AS customers
      FROM s b LEFT JOIN s a ON a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.year = b.year - 1
      WHERE b.year > (SELECT min(year) FROM years) GROUP BY ALL)
SELECT CAST(year AS INTEGER) AS year, from_segment, to_segment, customers, 100.0 * customers / sum(customers) OVER (PARTITION BY year, from_segment) AS share_pct FROM n
"""

REVENUE_BRIDGE_SQL = f"""
WITH s AS (SELECT product_id, year(sale_date) AS year, coalesce(sum(quantity), 0) AS u, coalesce(sum(total_usd), 0) AS v
           FROM ({COUNTED_LINES_SQL}) WHERE sale_date IS NOT NULL GROUP BY ALL),
keys AS (SELECT product_id, year FROM s UNION SELECT product_id, year + 1 FROM s),
p AS (SELECT k.product_id, k.year, coalesce(a.u, 0) AS u1, coalesce(a.v, 0) AS v1, coalesce(b.u, 0) AS u0, coalesce(b.v, 0) AS v0
      FROM keys k LEFT JOIN s a ON a.product_id IS NOT DISTINCT FROM k.product_id AND a.year = k.year
      LEFT JOIN s b ON b.product_id IS NOT DISTINCT FROM k.product_id AND b.year = k.year - 1
      WHERE k.year BETWEEN (SELECT min(year) + 1 FROM s) AND (SELECT max(year) FROM s)),
c AS (SELECT product_id, min(category) AS category FROM products GROUP BY ALL)
SELECT CAST(year AS INTEGER) AS year, category, CAST(sum(v0) AS DECIMAL(28,2)) AS prior_revenue,
       coalesce(sum((u1 - u0) * (CAST(v0 AS DOUBLE) / u0)) FILTER (u1 > 0 AND u0 > 0), 0) AS volume_effect,
       coalesce(sum(v1 - u1 * (CAST(v0 AS DOUBLE) / u0)) FILTER (u1 > 0 AND u0 > 0), 0) AS price_effect,
       CAST(coalesce(sum(v1) FILTER (u1 <= 0 OR u0 <= 0), 0) AS DECIMAL(28,2)) AS new_products,
       CAST(coalesce(-sum(v0) FILTER (u1 <= 0 OR u0 <= 0), 0) AS DECIMAL(28,2)) AS dropped_products, CAST(sum(v1) AS DECIMAL(28,2)) AS revenue
FROM p LEFT JOIN c USING (product_id) GROUP BY year, category
"""

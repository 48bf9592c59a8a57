"""Monthly traffic lights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import alerts as op
from furrow.plans.base import COUNTED_LINES_SQL, counted, tables


def kpi_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Growth, margin, discount, customer concentration and delivery of every month as red, amber or green."""
    t = tables(spark, root)
    return op.kpi_alerts(op.monthly_kpis(counted(t), t["shipments"], t["fx_quotes"]))


# Reference SQL (DuckDB).
KPI_ALERTS_SQL = f"""
WITH cnt AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, c.*, CAST(total_local AS DOUBLE) / coalesce(nullif(CAST(rate AS DOUBLE), 0),
               CASE WHEN unit_price_usd <> 0 AND unit_price_local <> 0 THEN CAST(unit_price_local AS DOUBLE) / CAST(unit_price_usd AS DOUBLE) END) AS usd
             FROM ({COUNTED_LINES_SQL}) c LEFT JOIN (SELECT quote_date, max(official_rate) AS rate FROM fx_quotes GROUP BY ALL) q ON q.quote_date = c.sale_date
             WHERE sale_date IS NOT NULL),
m AS (SELECT month, CAST(sum(total_local) AS DOUBLE) AS revenue, coalesce(CAST(sum(margin_local) AS DOUBLE), 0) AS margin, avg(discount_pct) AS discount, sum(usd) AS usd
      FROM cnt GROUP BY month),
h AS (SELECT month, sum(r * r) AS squares FROM (SELECT month, customer_id, CAST(sum(total_local) AS DOUBLE) AS r FROM cnt GROUP BY ALL) GROUP BY month),
v AS (SELECT month, 'margin_pct' AS metric, 100 * margin / revenue AS value FROM m WHERE revenue > 0
      UNION ALL SELECT month, 'discount_pct', 100 * discount FROM m WHERE discount IS NOT NULL
      UNION ALL SELECT month, 'customer_hhi', squares / revenue ** 2 FROM m JOIN h USING (month) WHERE revenue > 0
      UNION ALL SELECT a.month, 'usd_growth_pct', 100 * (coalesce(a.usd, 0) / b.usd - 1) FROM m a JOIN m b ON a.month = b.month + INTERVAL 12 MONTH WHERE b.usd > 0
      UNION ALL SELECT CAST(date_trunc('month', dispatch_date) AS DATE), 'otif_pct',
                       100.0 * count(*) FILTER (lower(trim(status)) = 'entregado' AND actual_days <= planned_days) / count(*)
                FROM shipments WHERE dispatch_date IS NOT NULL GROUP BY 1),
s AS (SELECT *, CASE metric WHEN 'margin_pct' THEN CASE WHEN value < 15 THEN 'red' WHEN value <= 17 THEN 'amber' ELSE 'green' END
                            WHEN 'discount_pct' THEN CASE WHEN value < 8 THEN 'green' WHEN value <= 12 THEN 'amber' ELSE 'red' END
                            WHEN 'customer_hhi' THEN CASE WHEN value < 0.15 THEN 'green' WHEN value <= 0.25 THEN 'amber' ELSE 'red' END
                            WHEN 'usd_growth_pct' THEN CASE WHEN value < 0 THEN 'red' WHEN value < 3 THEN 'amber' ELSE 'green' END
                            ELSE CASE WHEN value < 85 THEN 'red' WHEN value < 92 THEN 'amber' ELSE 'green' END END AS status FROM v)
-- The months since the last one that wasn't red or is missing.
SELECT month, metric, value, status, CASE WHEN status <> 'red' THEN 0 ELSE (
    SELECT min(k) FROM range(1, 200) r(k) WHERE NOT EXISTS (
      SELECT 1 FROM s o WHERE o.metric = s.metric AND o.status = 'red' AND o.month = s.month - to_months(CAST(k AS INTEGER)))) END AS red_months
FROM s
"""

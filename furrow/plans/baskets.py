"""Basket and forecasting-feature jobs: association rules, cross-sell offers and monthly series features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import baskets as op
from furrow.operators import forecast as fc
from furrow.plans.base import counted, tables


def association_rules(spark: SparkSession, root: str, min_share: float = 0.005) -> DataFrame:
    """Product pair rules from customer-day baskets."""
    return op.association_rules(counted(tables(spark, root)), min_share)


def cross_sell(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Top five products to offer each customer."""
    c = counted(tables(spark, root))
    return op.cross_sell(c, op.association_rules(c), n)


def forecast_features(spark: SparkSession, root: str) -> DataFrame:
    """Dense monthly category revenue with calendar terms, trend, lags and rolling means."""
    t = tables(spark, root)
    return fc.forecast_features(fc.monthly_series(counted(t), t["products"]))


# Reference SQL (DuckDB): current lines, counted statuses, customer-day baskets and
# the pair self-join, which is fine for checking small tables.
CURRENT_COUNTED_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn FROM invoice_lines)
SELECT * FROM ranked WHERE rn = 1 AND lower(trim(status)) IN ('facturada', 'entregada')
"""

ASSOCIATION_RULES_SQL = f"""
WITH counted AS ({CURRENT_COUNTED_SQL}),
b AS (SELECT DISTINCT customer_id, sale_date, product_id FROM counted),
nb AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, sale_date FROM b)),
items AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
mc AS (SELECT greatest(1, floor(0.005 * n)) AS m FROM nb),
pairs AS (SELECT x.product_id AS a, y.product_id AS c, count(*) AS pair_baskets
          FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.sale_date = y.sale_date
                            AND x.product_id <> y.product_id
          GROUP BY ALL HAVING count(*) >= (SELECT m FROM mc))
SELECT a AS antecedent, c AS consequent, pair_baskets, pair_baskets / nb.n AS support,
       pair_baskets / ia.n AS confidence, (pair_baskets / ia.n) / (ic.n / nb.n) AS lift
FROM pairs JOIN items ia ON ia.product_id = a JOIN items ic ON ic.product_id = c CROSS JOIN nb
"""

# Reference SQL (DuckDB) for the dense monthly category series and its features.
FORECAST_FEATURES_SQL = f"""
WITH counted AS ({CURRENT_COUNTED_SQL}),
m AS (SELECT p.category, CAST(date_trunc('month', c.sale_date) AS DATE) AS month, sum(c.total_local) AS rev
      FROM counted c JOIN products p USING (product_id) WHERE p.category IS NOT NULL GROUP BY ALL),
lastm AS (SELECT CAST(date_trunc('month', max(sale_date)) AS DATE) AS l FROM counted),
months AS (SELECT category, CAST(unnest(generate_series(min(month), (SELECT l FROM lastm), INTERVAL 1 MONTH)) AS DATE)
             AS month FROM m GROUP BY category),
s AS (SELECT months.category, months.month, CAST(coalesce(m.rev, 0) AS DECIMAL(28,2)) AS revenue
      FROM months LEFT JOIN m USING (category, month)),
f AS (SELECT *, CAST(revenue AS DOUBLE) AS r, row_number() OVER w - 1 AS trend FROM s
      WINDOW w AS (PARTITION BY category ORDER BY month))
SELECT category, month, revenue, CAST(trend AS INTEGER) AS trend,
       sin(2 * pi() * month(month) / 12) AS month_sin, cos(2 * pi() * month(month) / 12) AS month_cos,
       lag(r, 1) OVER w AS lag_1, lag(r, 2) OVER w AS lag_2, lag(r, 3) OVER w AS lag_3, lag(r, 6) OVER w AS lag_6,
       lag(r, 12) OVER w AS lag_12,
       CASE WHEN count(r) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
            THEN avg(r) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS mean_3,
       CASE WHEN count(r) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) = 6
            THEN avg(r) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) END AS mean_6,
       CASE WHEN lag(r, 13) OVER w <> 0 THEN lag(r, 1) OVER w / lag(r, 13) OVER w END AS ratio_1_13
FROM f WINDOW w AS (PARTITION BY category ORDER BY month)
"""

CROSS_SELL_SQL = f"""
WITH rules AS ({ASSOCIATION_RULES_SQL}),
counted AS ({CURRENT_COUNTED_SQL}),
kept AS (SELECT antecedent, consequent, confidence * lift AS s FROM (
           SELECT *, row_number() OVER (PARTITION BY antecedent ORDER BY lift DESC, consequent) AS rn FROM rules)
         WHERE rn <= 10),
owned AS (SELECT DISTINCT customer_id, product_id FROM counted),
cand AS (SELECT o.customer_id, k.consequent AS product_id, max(k.s) AS score
         FROM owned o JOIN kept k ON k.antecedent = o.product_id
         WHERE NOT EXISTS (SELECT 1 FROM owned x WHERE x.customer_id = o.customer_id AND x.product_id = k.consequent)
         GROUP BY ALL)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, product_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS rank FROM cand)
WHERE rank <= 5
""".replace("WITH rules AS (\nWITH counted AS", "WITH rules AS (WITH counted AS")

"""Inventory and purchasing jobs: alerts, turnover, priorities, idle stock and suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import inventory as op
from furrow.operators.sales import product_abc
from furrow.plans.base import COUNTED_LINES_SQL, counted, tables
from furrow.plans.sales import _ABC_CTES, _ABC_SELECT


def _abc(t, c: DataFrame) -> DataFrame:
    return product_abc(t["products"], c)


def replenishment_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Items not in normal state at the latest snapshot, with cover, reorder point and priority."""
    t = tables(spark, root)
    c = counted(t)
    return op.replenishment_alerts(t["stock_snapshots"], c, t["products"], t["providers"], _abc(t, c)).drop("abc_class")


def supplier_on_time(spark: SparkSession, root: str) -> DataFrame:
    """Share of each provider's purchase lines received by their due date."""
    t = tables(spark, root)
    return op.supplier_on_time(t["purchase_lines"], t["purchase_receipts"])


def stock_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Per product, depot and month: stock statistics, turnover and class."""
    t = tables(spark, root)
    return op.stock_turnover(t["stock_snapshots"], counted(t))


def stock_priority(spark: SparkSession, root: str) -> DataFrame:
    """Per product and depot at the latest snapshot: cover, ratios, ABC class and priority."""
    t = tables(spark, root)
    c = counted(t)
    return op.stock_priority(t["stock_snapshots"], c, _abc(t, c)).select(
        "product_id", "depot_id", "stock", "velocity", "cover_days", "min_ratio", "max_ratio", "abc_class", "priority")


def idle_capital(spark: SparkSession, root: str) -> DataFrame:
    """Value in slow or unmoved stock by depot and ABC class."""
    t = tables(spark, root)
    c = counted(t)
    return op.idle_capital(t["stock_snapshots"], op.stock_turnover(t["stock_snapshots"], c), _abc(t, c))


def stock_projection(spark: SparkSession, root: str) -> DataFrame:
    """Projected stock after 30 days of uplifted demand for A and B items on alert."""
    t = tables(spark, root)
    c = counted(t)
    alerts = op.replenishment_alerts(t["stock_snapshots"], c, t["products"], t["providers"], _abc(t, c))
    return op.stock_projection(alerts)


def inventory_health(spark: SparkSession, root: str) -> DataFrame:
    """Per depot: value, out and low items, unsold items, class-C share and shrinkage."""
    t = tables(spark, root)
    c = counted(t)
    return op.inventory_health(t["stock_snapshots"], c, _abc(t, c))


def purchases_vs_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per month: purchase spend against counted sales and the markup."""
    t = tables(spark, root)
    return op.purchases_vs_sales(t["purchase_lines"], counted(t))


def supplier_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per provider: lines, spend, fill rate and spend share."""
    return op.supplier_performance(tables(spark, root)["purchase_lines"])


# Reference SQL (DuckDB) for the inventory jobs, over the same raw tables.
STOCK_TURNOVER_SQL = f"""WITH cnt AS ({COUNTED_LINES_SQL}),
s AS (SELECT product_id, depot_id, CAST(date_trunc('month', snapshot_date) AS DATE) AS month,
             avg(CAST(stock AS DOUBLE)) AS mean_stock, min(stock) AS min_stock, max(stock) AS max_stock,
             100.0 * count(*) FILTER (WHERE stock < stock_min) / count(*) AS below_min_pct
      FROM stock_snapshots GROUP BY ALL),
u AS (SELECT product_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(quantity) AS units
      FROM cnt GROUP BY ALL),
j AS (SELECT s.*, coalesce(u.units, 0) AS units FROM s LEFT JOIN u USING (product_id, month))
SELECT product_id, depot_id, month, mean_stock, min_stock, max_stock, below_min_pct, units,
       CASE WHEN mean_stock <> 0 THEN units / mean_stock END AS turnover,
       CASE WHEN units <> 0 THEN mean_stock / (units / dayofmonth(last_day(month))) END AS days_of_stock,
       CASE WHEN units = 0 THEN 'no_movement' WHEN units / nullif(mean_stock, 0) >= 2 THEN 'high'
            WHEN units / nullif(mean_stock, 0) >= 1 THEN 'medium' WHEN units / nullif(mean_stock, 0) >= 0.5 THEN 'low'
            ELSE 'slow' END AS class
FROM j
"""

PURCHASES_VS_SALES_SQL = f"""WITH cnt AS ({COUNTED_LINES_SQL}),
p AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(total_local) AS purchases
      FROM purchase_lines WHERE lower(trim(status)) <> 'cancelada' GROUP BY ALL),
s AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(total_local) AS sales FROM cnt GROUP BY ALL)
SELECT month, CAST(purchases AS DECIMAL(28,2)) AS purchases, CAST(coalesce(sales, 0) AS DECIMAL(28,2)) AS sales,
       CAST(coalesce(sales, 0) - purchases AS DECIMAL(28,2)) AS difference,
       CASE WHEN purchases <> 0 THEN 100.0 * (CAST(coalesce(sales, 0) AS DOUBLE) / CAST(purchases AS DOUBLE) - 1) END
         AS markup_pct
FROM p LEFT JOIN s USING (month)
"""

SUPPLIER_PERFORMANCE_SQL = """
WITH per AS (SELECT provider_id, count(*) AS lines,
                    coalesce(sum(total_local) FILTER (WHERE lower(trim(status)) <> 'cancelada'), 0) AS spend,
                    coalesce(sum(quantity) FILTER (WHERE lower(trim(status)) <> 'cancelada'), 0) AS ordered,
                    coalesce(sum(quantity) FILTER (WHERE lower(trim(status)) = 'recibida'), 0) AS received
             FROM purchase_lines GROUP BY provider_id)
SELECT provider_id, lines, CAST(spend AS DECIMAL(28,2)) AS spend, ordered, received,
       CASE WHEN ordered <> 0 THEN received / ordered END AS fill_rate,
       CAST(spend AS DOUBLE) / CAST(sum(spend) OVER () AS DOUBLE) AS spend_share
FROM per
"""

STOCK_PRIORITY_SQL = f"""WITH cnt AS ({COUNTED_LINES_SQL}), {_ABC_CTES}, abc AS ({_ABC_SELECT}),
lastday AS (SELECT max(sale_date) AS d FROM cnt),
latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id, depot_id
                                                                  ORDER BY snapshot_date DESC) AS rn
                                        FROM stock_snapshots) WHERE rn = 1),
vel AS (SELECT product_id, sum(quantity) / 90.0 AS velocity FROM cnt, lastday
        WHERE sale_date > lastday.d - 90 AND sale_date <= lastday.d GROUP BY product_id),
j AS (SELECT l.*, coalesce(v.velocity, 0) AS velocity, a.abc_class FROM latest l LEFT JOIN vel v USING (product_id)
      LEFT JOIN abc a USING (product_id)),
c AS (SELECT *, CASE WHEN velocity > 0 THEN stock / velocity ELSE 999 END AS cover_days FROM j)
SELECT product_id, depot_id, stock, velocity, cover_days, stock / (stock_min + 1) AS min_ratio,
       stock / (stock_max + 1) AS max_ratio, abc_class,
       CASE WHEN stock = 0 THEN 'out' WHEN abc_class = 'A' AND cover_days < 7 THEN 'urgent_a'
            WHEN cover_days < 7 THEN 'urgent' WHEN stock < stock_min THEN 'below_minimum'
            WHEN cover_days < 15 THEN 'watch' ELSE 'normal' END AS priority
FROM c
"""

REPLENISHMENT_ALERTS_SQL = f"""WITH cnt AS ({COUNTED_LINES_SQL}), {_ABC_CTES}, abc AS ({_ABC_SELECT}),
lastday AS (SELECT max(sale_date) AS d FROM cnt),
latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id, depot_id
                                                                  ORDER BY snapshot_date DESC) AS rn
                                        FROM stock_snapshots) WHERE rn = 1),
st AS (SELECT *, CASE WHEN stock = 0 THEN 'out' WHEN stock < stock_min THEN 'below_minimum'
                      WHEN stock < 1.2 * stock_min THEN 'alert' ELSE 'normal' END AS stock_state FROM latest),
vel AS (SELECT product_id, sum(quantity) / count(DISTINCT sale_date) AS velocity FROM cnt, lastday
        WHERE sale_date > lastday.d - 90 AND sale_date <= lastday.d GROUP BY product_id),
imp AS (SELECT p.product_id, lower(trim(v.kind)) = 'importer' AS imported FROM products p
        LEFT JOIN providers v USING (provider_id)),
j AS (SELECT s.*, coalesce(vel.velocity, 0) AS v, coalesce(imp.imported, false) AS imported, a.abc_class
      FROM st s LEFT JOIN vel USING (product_id) LEFT JOIN imp USING (product_id) LEFT JOIN abc a USING (product_id)
      WHERE stock_state IN ('out', 'below_minimum', 'alert'))
SELECT product_id, depot_id, snapshot_date, stock, stock_state, v AS velocity,
       CASE WHEN v > 0 THEN stock / v END AS cover_days,
       CASE WHEN v > 0 THEN v * CASE WHEN imported THEN 30 ELSE 7 END ELSE CAST(stock_min AS DOUBLE) END AS reorder_point,
       CASE WHEN stock_max IS NOT NULL THEN CAST(greatest(0, stock_max - stock) AS INTEGER) END AS order_qty,
       CASE WHEN stock_state = 'out' THEN 1 WHEN stock_state = 'below_minimum' AND abc_class = 'A' THEN 2
            WHEN stock_state = 'below_minimum' AND abc_class = 'B' THEN 3 WHEN stock_state = 'below_minimum' THEN 4
            ELSE 5 END AS priority
FROM j
"""

INVENTORY_HEALTH_SQL = f"""WITH cnt AS ({COUNTED_LINES_SQL}), {_ABC_CTES}, abc AS ({_ABC_SELECT}),
lastday AS (SELECT max(sale_date) AS d FROM cnt),
latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id, depot_id
                                                                  ORDER BY snapshot_date DESC) AS rn
                                        FROM stock_snapshots) WHERE rn = 1),
sold90 AS (SELECT DISTINCT product_id FROM cnt, lastday WHERE sale_date > lastday.d - 90 AND sale_date <= lastday.d),
j AS (SELECT l.*, s.product_id IS NOT NULL AS sold, a.abc_class FROM latest l
      LEFT JOIN sold90 s USING (product_id) LEFT JOIN abc a USING (product_id))
SELECT depot_id, count(*) AS items, CAST(sum(value_local) AS DECIMAL(28,2)) AS stock_value,
       count(*) FILTER (WHERE stock = 0) AS items_out, count(*) FILTER (WHERE stock > 0 AND stock < stock_min)
         AS items_below_min, count(*) FILTER (WHERE NOT sold) AS unsold_90,
       CAST(coalesce(sum(value_local) FILTER (WHERE abc_class = 'C'), 0) AS DOUBLE)
         / nullif(CAST(sum(value_local) AS DOUBLE), 0) AS class_c_share,
       sum(CAST(shrink_pct AS DOUBLE) * CAST(value_local AS DOUBLE))
         FILTER (WHERE shrink_pct IS NOT NULL AND value_local IS NOT NULL) AS shrinkage
FROM j GROUP BY depot_id
"""

STOCK_PROJECTION_SQL = f"""WITH alerts AS ({REPLENISHMENT_ALERTS_SQL.replace("ELSE 5 END AS priority", "ELSE 5 END AS priority, abc_class")})
SELECT product_id, depot_id, abc_class, stock, velocity, stock - velocity * 1.5 * 30 AS projected_stock,
       stock - velocity * 1.5 * 30 < 0 AS goes_negative
FROM alerts WHERE abc_class IN ('A', 'B')
"""

IDLE_CAPITAL_SQL = f"""WITH cnt AS ({COUNTED_LINES_SQL}), {_ABC_CTES}, abc AS ({_ABC_SELECT}),
latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id, depot_id
                                                                  ORDER BY snapshot_date DESC) AS rn
                                        FROM stock_snapshots) WHERE rn = 1),
turn AS ({STOCK_TURNOVER_SQL.replace("WITH cnt AS", "WITH cnt2 AS").replace("FROM cnt GROUP BY ALL", "FROM cnt2 GROUP BY ALL")}),
j AS (SELECT l.*, t.class, a.abc_class FROM latest l
      LEFT JOIN turn t ON t.product_id = l.product_id AND t.depot_id = l.depot_id
                      AND t.month = CAST(date_trunc('month', l.snapshot_date) AS DATE)
      LEFT JOIN abc a ON a.product_id = l.product_id),
g AS (SELECT depot_id, abc_class, count(DISTINCT product_id) AS skus,
             count(DISTINCT product_id) FILTER (WHERE class IN ('slow', 'no_movement')) AS idle_skus,
             CAST(coalesce(sum(value_local) FILTER (WHERE class IN ('slow', 'no_movement')), 0) AS DECIMAL(28,2))
               AS idle_value, sum(value_local) AS v FROM j GROUP BY ALL)
SELECT depot_id, abc_class, skus, idle_skus, idle_value,
       CAST(idle_value AS DOUBLE) / nullif(CAST(sum(v) OVER (PARTITION BY depot_id) AS DOUBLE), 0) AS idle_share
FROM g
"""


SUPPLIER_ON_TIME_SQL = """
WITH l AS (SELECT provider_id, lower(trim(status)) = 'recibida' AS done, received_date <= due_date AS timely
           FROM purchase_lines LEFT JOIN purchase_receipts USING (purchase_id))
SELECT provider_id, count(*) AS lines, count(*) FILTER (WHERE done AND timely) AS on_time, count(*) FILTER (WHERE done AND NOT timely) AS late,
       count(*) FILTER (WHERE done AND timely IS NULL) AS undated, 100.0 * count(*) FILTER (WHERE done AND timely) / count(*) AS on_time_pct
FROM l GROUP BY provider_id
"""

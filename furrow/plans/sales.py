"""Sales jobs: summaries, period totals, rankings, mixes and headline figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import sales as op
from furrow.plans.base import COUNTED_LINES_SQL, CURRENT_LINES_SQL, counted, current, tables


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every customer with transactions, counted revenue, dates, idle days and VIP flag."""
    t = tables(spark, root)
    return op.customer_summary(t["customers"], current(t))


def target_status(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per branch and month against budget, for the month and the year to date."""
    t = tables(spark, root)
    return op.target_status(counted(t), t["budgets"])


def month_year_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counted revenue, years by calendar months."""
    return op.month_year_matrix(counted(tables(spark, root)))


def customer_category_margin(spark: SparkSession, root: str, top: int = 50) -> DataFrame:
    """Margin % per product category of the customers with the highest revenue."""
    t = tables(spark, root)
    return op.customer_category_margin(counted(t), t["products"], top)


def product_abc(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked by counted revenue with ABC class at 70 / 90 percent."""
    t = tables(spark, root)
    return op.product_abc(t["products"], counted(t))


def product_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every product with provider, units, revenue, margin, price and ABC class."""
    t = tables(spark, root)
    c = counted(t)
    return op.product_summary(t["products"], t["providers"], c, op.product_abc(t["products"], c))


def seller_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: sales, customers, revenue, margin, ticket, last sale, rank in branch."""
    t = tables(spark, root)
    return op.seller_summary(t["sellers"], counted(t))


def sales_wide(spark: SparkSession, root: str) -> DataFrame:
    """Current sale lines with dimension attributes, rate and dollar revenue."""
    t = tables(spark, root)
    return op.sales_wide(current(t), t["customers"], t["products"], t["facilities"], t["sellers"], t["fx_quotes"])


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals by branch, category, segment, channel and status."""
    t = tables(spark, root)
    return op.daily_sales(current(t), t["products"], t["customers"])


def monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly branch totals with year-over-year and month-over-month growth."""
    return op.monthly_growth(current(tables(spark, root)))


def sales_mix(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by year, macro-region, category and season."""
    t = tables(spark, root)
    return op.sales_mix(counted(t), op.customer_regions(t["customers"], t["territories"]), t["products"])


def seasonality_index(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal index of counted revenue per category and month."""
    t = tables(spark, root)
    return op.seasonality_index(counted(t), t["products"])


def seller_quarter_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per seller and quarter: counted totals, close rate and branch ratio."""
    return op.seller_quarter_performance(current(tables(spark, root)))


def customer_pareto(spark: SparkSession, root: str) -> DataFrame:
    """Customers ranked by counted revenue with cumulative share and Pareto band."""
    return op.customer_pareto(counted(tables(spark, root)))


def revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    """HHI, top shares and decile shares of customer revenue."""
    return op.revenue_concentration(counted(tables(spark, root)))


def currency_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines at the day's official and parallel rates with commodity prices."""
    t = tables(spark, root)
    return op.currency_conversion(current(t), t["fx_quotes"])


def discount_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per branch and year: ticket band, discount share and impact."""
    return op.discount_profile(counted(tables(spark, root)))


def kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    """Seven headline figures."""
    t = tables(spark, root)
    return op.kpi_cards(counted(t), t["products"])


def annual_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per year: revenue, margin, buyers, customers, OTIF and net churn."""
    t = tables(spark, root)
    return op.annual_kpis(counted(t), t["customers"], t["shipments"])


def region_category_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counted revenue by macro-region (rows) and category (columns)."""
    t = tables(spark, root)
    return op.region_category_matrix(counted(t), op.customer_regions(t["customers"], t["territories"]),
                                     t["products"])


# Reference SQL (DuckDB) for the sales jobs, over the same raw tables.
_CTE = f"WITH cur AS ({CURRENT_LINES_SQL}), cnt AS ({COUNTED_LINES_SQL})"

CUSTOMER_SUMMARY_SQL = f"""{_CTE},
lastday AS (SELECT max(sale_date) AS d FROM cur),
per AS (SELECT customer_id, count(DISTINCT invoice_no) AS transactions,
               sum(CASE WHEN lower(trim(status)) IN ('facturada', 'entregada') THEN total_local END) AS revenue,
               min(sale_date) AS first_purchase, max(sale_date) AS last_purchase FROM cur GROUP BY customer_id)
SELECT c.customer_id, c.tier, coalesce(p.transactions, 0) AS transactions,
       CAST(coalesce(p.revenue, 0) AS DECIMAL(28,2)) AS revenue, p.first_purchase, p.last_purchase,
       CAST(lastday.d - p.last_purchase AS INTEGER) AS idle_days,
       coalesce(c.tier IN ('A', 'B') AND c.active AND (lastday.d - p.last_purchase) <= 365, false) AS is_vip
FROM customers c LEFT JOIN per p USING (customer_id) CROSS JOIN lastday
"""

_ABC_CTES = """
sold AS (SELECT product_id, sum(total_local) AS rev, count(DISTINCT customer_id) AS customers,
                count(DISTINCT invoice_no) AS transactions FROM cnt GROUP BY product_id),
allp AS (SELECT coalesce(p.product_id, s.product_id) AS product_id, CAST(coalesce(s.rev, 0) AS DECIMAL(28,2)) AS revenue,
                s.rev IS NULL AS unsold, coalesce(s.customers, 0) AS customers, coalesce(s.transactions, 0) AS transactions
         FROM products p FULL JOIN sold s ON p.product_id = s.product_id),
tot AS (SELECT sum(total_local) AS t FROM cnt),
ranked AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS rank,
                  sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS cum FROM allp)
"""
_ABC_SELECT = """
SELECT product_id, revenue, rank, CAST(revenue AS DOUBLE) / CAST(t AS DOUBLE) AS share,
       CAST(cum AS DOUBLE) / CAST(t AS DOUBLE) AS cum_share,
       CASE WHEN unsold THEN 'C' WHEN CAST(cum AS DOUBLE) / CAST(t AS DOUBLE) <= 0.70 THEN 'A'
            WHEN CAST(cum AS DOUBLE) / CAST(t AS DOUBLE) <= 0.90 THEN 'B' ELSE 'C' END AS abc_class,
       customers, transactions
FROM ranked CROSS JOIN tot
"""
PRODUCT_ABC_SQL = f"{_CTE}, {_ABC_CTES} {_ABC_SELECT}"

CUSTOMER_PARETO_SQL = f"""{_CTE},
per AS (SELECT customer_id, CAST(sum(total_local) AS DECIMAL(28,2)) AS revenue FROM cnt GROUP BY customer_id),
tot AS (SELECT sum(revenue) AS t, count(*) AS n FROM per),
ranked AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_id) AS rank,
                  sum(revenue) OVER (ORDER BY revenue DESC, customer_id ROWS UNBOUNDED PRECEDING) AS cum FROM per)
SELECT customer_id, revenue, rank, 100.0 * CAST(revenue AS DOUBLE) / CAST(t AS DOUBLE) AS share_pct,
       100.0 * CAST(cum AS DOUBLE) / CAST(t AS DOUBLE) AS cum_pct,
       CASE WHEN n = 1 THEN 1.0 ELSE 1 - (rank - 1) / (n - 1) END AS percentile,
       CASE WHEN 100.0 * cum / t <= 50 THEN 'top_50' WHEN 100.0 * cum / t <= 70 THEN 'top_70'
            WHEN 100.0 * cum / t <= 80 THEN 'top_80' WHEN 100.0 * cum / t <= 90 THEN 'top_90' ELSE 'long_tail' END AS band
FROM ranked CROSS JOIN tot
"""

MONTHLY_GROWTH_SQL = f"""{_CTE},
m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, branch_id,
             count(DISTINCT invoice_no) AS sales, count(DISTINCT customer_id) AS customers,
             count(DISTINCT product_id) AS products,
             coalesce(sum(quantity) FILTER (WHERE lower(trim(status)) IN ('facturada', 'entregada')), 0) AS units,
             CAST(coalesce(sum(total_local) FILTER (WHERE lower(trim(status)) IN ('facturada', 'entregada')), 0)
                  AS DECIMAL(28,2)) AS revenue,
             CAST(coalesce(sum(margin_local) FILTER (WHERE lower(trim(status)) IN ('facturada', 'entregada')), 0)
                  AS DECIMAL(28,2)) AS margin,
             count(DISTINCT invoice_no) FILTER (WHERE lower(trim(status)) IN ('facturada', 'entregada')) AS cinv
      FROM cur GROUP BY ALL)
SELECT a.month, a.branch_id, a.sales, a.customers, a.products, a.units, a.revenue, a.margin,
       CASE WHEN a.cinv > 0 THEN CAST(a.revenue AS DOUBLE) / a.cinv END AS ticket,
       CASE WHEN y.revenue > 0 THEN 100.0 * (CAST(a.revenue AS DOUBLE) / CAST(y.revenue AS DOUBLE) - 1) END AS yoy_pct,
       CASE WHEN p.revenue > 0 THEN 100.0 * (CAST(a.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1) END AS mom_pct
FROM m a LEFT JOIN m y ON y.branch_id = a.branch_id AND y.month = a.month - INTERVAL 12 MONTH
         LEFT JOIN m p ON p.branch_id = a.branch_id AND p.month = a.month - INTERVAL 1 MONTH
"""

SELLER_SUMMARY_SQL = f"""{_CTE},
per AS (SELECT seller_id, count(DISTINCT invoice_no) AS sales, count(DISTINCT customer_id) AS customers,
               sum(total_local) AS revenue, sum(margin_local) AS margin, max(sale_date) AS last_sale
        FROM cnt WHERE seller_id IS NOT NULL GROUP BY seller_id)
SELECT s.seller_id, s.branch_id, coalesce(p.sales, 0) AS sales, coalesce(p.customers, 0) AS customers,
       CAST(coalesce(p.revenue, 0) AS DECIMAL(28,2)) AS revenue, CAST(p.margin AS DECIMAL(28,2)) AS margin,
       CASE WHEN p.sales > 0 THEN CAST(p.revenue AS DOUBLE) / p.sales END AS mean_ticket, p.last_sale,
       CAST(rank() OVER (PARTITION BY s.branch_id ORDER BY coalesce(p.revenue, 0) DESC) AS INTEGER) AS branch_rank
FROM sellers s LEFT JOIN per p USING (seller_id)
"""

SEASONALITY_INDEX_SQL = f"""{_CTE},
l AS (SELECT p.category, year(c.sale_date) AS y, month(c.sale_date) AS m, c.total_local
      FROM cnt c LEFT JOIN products p USING (product_id)),
ym AS (SELECT category, y, m, sum(total_local) AS rev FROM l GROUP BY ALL),
yr AS (SELECT category, y, sum(rev) AS yrev FROM ym GROUP BY ALL),
months AS (SELECT unnest(range(1, 13)) AS m),
grid AS (SELECT yr.category, yr.y, months.m, yr.yrev FROM yr CROSS JOIN months WHERE yr.yrev > 0),
idx AS (SELECT g.category, g.m, coalesce(ym.rev, 0) / (g.yrev / 12.0) AS ix
        FROM grid g LEFT JOIN ym ON ym.category IS NOT DISTINCT FROM g.category AND ym.y = g.y AND ym.m = g.m)
SELECT r.category, CAST(r.m AS INTEGER) AS month, CAST(coalesce(r.revenue, 0) AS DECIMAL(28,2)) AS revenue, i.mean_index
FROM (SELECT c.category, months.m, s.revenue FROM (SELECT DISTINCT category FROM ym) c CROSS JOIN months
      LEFT JOIN (SELECT category, m, sum(rev) AS revenue FROM ym GROUP BY ALL) s
        ON s.category IS NOT DISTINCT FROM c.category AND s.m = months.m) r
LEFT JOIN (SELECT category, m, avg(ix) AS mean_index FROM idx GROUP BY ALL) i
  ON i.category IS NOT DISTINCT FROM r.category AND i.m = r.m
"""

REVENUE_CONCENTRATION_SQL = f"""{_CTE},
per AS (SELECT customer_id, sum(total_local) AS rev FROM cnt GROUP BY customer_id),
r AS (SELECT *, row_number() OVER (ORDER BY rev DESC, customer_id) AS rk, count(*) OVER () AS n,
             sum(rev) OVER () AS t FROM per)
SELECT 'hhi' AS metric, sum(power(CAST(rev AS DOUBLE) / CAST(t AS DOUBLE), 2)) AS value FROM r
UNION ALL SELECT 'top5_share', sum(CASE WHEN rk <= 5 THEN CAST(rev AS DOUBLE) END) / CAST(max(t) AS DOUBLE) FROM r
UNION ALL SELECT 'top20pct_share', sum(CASE WHEN rk <= greatest(1, floor(0.2 * n)) THEN CAST(rev AS DOUBLE) END)
                                   / CAST(max(t) AS DOUBLE) FROM r
UNION ALL SELECT 'decile_' || d, coalesce(s, 0) FROM (SELECT unnest(range(1, 11)) AS d) ds
  LEFT JOIN (SELECT CAST(ceil(10.0 * rk / n) AS BIGINT) AS dd, sum(CAST(rev AS DOUBLE)) / CAST(max(t) AS DOUBLE) AS s
             FROM r GROUP BY dd) x ON x.dd = ds.d
"""

DISCOUNT_PROFILE_SQL = f"""{_CTE},
tick AS (SELECT branch_id, year(sale_date) AS year, invoice_no, sum(total_local) AS t FROM cnt GROUP BY ALL),
tk AS (SELECT branch_id, year, avg(CAST(t AS DOUBLE)) AS mean_ticket, stddev_samp(CAST(t AS DOUBLE)) AS sd
       FROM tick GROUP BY ALL),
ln AS (SELECT branch_id, year(sale_date) AS year, avg(CAST(discount_pct AS DOUBLE)) AS mean_discount,
              count(*) FILTER (WHERE discount_pct > 0) / count(*) AS discounted_share,
              sum(CAST(total_local AS DOUBLE) * CAST(discount_pct AS DOUBLE)) AS impact FROM cnt GROUP BY ALL)
SELECT branch_id, CAST(year AS INTEGER) AS year, mean_ticket, sd AS ticket_stddev, mean_ticket - sd AS band_low,
       mean_ticket + sd AS band_high, mean_discount, discounted_share, impact
FROM tk JOIN ln USING (branch_id, year)
"""

KPI_CARDS_SQL = f"""{_CTE}
SELECT 'revenue_local' AS kpi, CAST(sum(total_local) AS DOUBLE) AS value, 'local' AS unit FROM cnt
UNION ALL SELECT 'revenue_usd', CAST(sum(total_usd) AS DOUBLE), 'usd' FROM cnt
UNION ALL SELECT 'transactions', count(DISTINCT invoice_no), 'count' FROM cnt
UNION ALL SELECT 'customers', count(DISTINCT customer_id), 'count' FROM cnt
UNION ALL SELECT 'mean_ticket', CAST(sum(total_local) AS DOUBLE) / count(DISTINCT invoice_no), 'local' FROM cnt
UNION ALL SELECT 'mean_margin_pct', 100.0 * CAST(sum(margin_local) AS DOUBLE)
                 / CAST(sum(total_local) FILTER (WHERE margin_local IS NOT NULL) AS DOUBLE), 'pct' FROM cnt
UNION ALL SELECT 'active_products', count(*), 'count' FROM products WHERE active
"""

CURRENCY_CONVERSION_SQL = f"""{_CTE}
SELECT c.line_id, c.sale_date, c.total_local, q.official_rate, q.parallel_rate,
       CASE WHEN q.official_rate <> 0 THEN CAST(c.total_local AS DOUBLE) / CAST(q.official_rate AS DOUBLE) END AS usd_official,
       CASE WHEN q.parallel_rate <> 0 THEN CAST(c.total_local AS DOUBLE) / CAST(q.parallel_rate AS DOUBLE) END AS usd_parallel,
       q.soy_usd_t, q.urea_usd_t
FROM cur c LEFT JOIN fx_quotes q ON q.quote_date = c.sale_date
"""

ANNUAL_KPIS_SQL = f"""{_CTE},
y AS (SELECT year(sale_date) AS year, CAST(sum(total_local) AS DECIMAL(28,2)) AS revenue,
             100.0 * CAST(sum(margin_local) AS DOUBLE) / CAST(sum(total_local) AS DOUBLE) AS margin_pct,
             count(DISTINCT customer_id) AS buyers FROM cnt GROUP BY ALL),
tc AS (SELECT y.year, count(c.customer_id) AS total_customers FROM y LEFT JOIN customers c
         ON c.join_year <= y.year AND (c.leave_year IS NULL OR c.leave_year > y.year) GROUP BY y.year),
sh AS (SELECT year(dispatch_date) AS year,
              count(*) FILTER (WHERE lower(trim(status)) = 'entregado' AND actual_days <= planned_days) AS ok,
              count(*) FILTER (WHERE lower(trim(status)) <> 'devuelto') AS n FROM shipments GROUP BY ALL)
SELECT CAST(y.year AS INTEGER) AS year, y.revenue, y.margin_pct, y.buyers, tc.total_customers,
       CASE WHEN sh.n > 0 THEN 100.0 * sh.ok / sh.n END AS otif_pct,
       CASE WHEN p.buyers > 0 THEN greatest(0, (p.buyers - y.buyers) / p.buyers) END AS net_churn
FROM y JOIN tc USING (year) LEFT JOIN sh USING (year) LEFT JOIN y p ON p.year = y.year - 1
"""

DAILY_SALES_SQL = f"""{_CTE}
SELECT sale_date, c.branch_id, p.category, k.segment, lower(trim(channel)) AS channel, lower(trim(c.status)) AS status,
       count(*) AS lines, sum(quantity) AS units, CAST(sum(total_local) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(margin_local) AS DECIMAL(28,2)) AS margin,
       CAST(sum(total_local) AS DOUBLE) / count(DISTINCT invoice_no) AS mean_ticket,
       avg(CAST(discount_pct AS DOUBLE)) AS mean_discount,
       avg(CASE WHEN total_local <> 0 AND margin_local IS NOT NULL
                THEN CAST(margin_local AS DOUBLE) / CAST(total_local AS DOUBLE) END) AS mean_margin_ratio
FROM cur c LEFT JOIN products p USING (product_id) LEFT JOIN customers k USING (customer_id)
GROUP BY ALL
"""

SELLER_QUARTER_PERFORMANCE_SQL = f"""{_CTE},
q AS (SELECT seller_id, branch_id, CAST(date_trunc('quarter', sale_date) AS DATE) AS quarter,
             count(DISTINCT invoice_no) FILTER (WHERE lower(trim(status)) IN ('facturada', 'entregada')) AS sales,
             count(DISTINCT customer_id) FILTER (WHERE lower(trim(status)) IN ('facturada', 'entregada')) AS customers,
             CAST(coalesce(sum(total_local) FILTER (WHERE lower(trim(status)) IN ('facturada', 'entregada')), 0)
                  AS DECIMAL(28,2)) AS revenue,
             CAST(coalesce(sum(margin_local) FILTER (WHERE lower(trim(status)) IN ('facturada', 'entregada')), 0)
                  AS DECIMAL(28,2)) AS margin,
             avg(CAST(discount_pct AS DOUBLE)) FILTER (WHERE lower(trim(status)) IN ('facturada', 'entregada'))
               AS mean_discount,
             count(*) FILTER (WHERE lower(trim(status)) IN ('facturada', 'entregada')) / count(*) AS close_rate
      FROM cur WHERE seller_id IS NOT NULL GROUP BY ALL)
SELECT seller_id, branch_id, quarter, sales, customers, revenue,
       CASE WHEN sales > 0 THEN CAST(revenue AS DOUBLE) / sales END AS ticket, margin, mean_discount, close_rate,
       CASE WHEN avg(CAST(revenue AS DOUBLE)) OVER (PARTITION BY branch_id, quarter) <> 0
            THEN CAST(revenue AS DOUBLE) / avg(CAST(revenue AS DOUBLE)) OVER (PARTITION BY branch_id, quarter) END
         AS branch_ratio
FROM q
"""

PRODUCT_SUMMARY_SQL = f"""{_CTE}, {_ABC_CTES}, abc AS ({_ABC_SELECT}),
per AS (SELECT product_id, sum(quantity) AS units, sum(total_local) AS revenue, sum(margin_local) AS margin,
               avg(CAST(unit_price_local AS DOUBLE)) AS mean_price FROM cnt GROUP BY product_id)
SELECT p.product_id, v.name AS provider_name, coalesce(per.units, 0) AS units,
       CAST(coalesce(per.revenue, 0) AS DECIMAL(28,2)) AS revenue, CAST(coalesce(per.margin, 0) AS DECIMAL(28,2)) AS margin,
       per.mean_price,
       CASE WHEN per.revenue <> 0 THEN 100.0 * CAST(per.margin AS DOUBLE) / CAST(per.revenue AS DOUBLE) END AS margin_pct,
       abc.abc_class
FROM products p LEFT JOIN providers v USING (provider_id) LEFT JOIN per USING (product_id)
LEFT JOIN abc USING (product_id)
"""

SALES_WIDE_SQL = f"""{_CTE}
SELECT c.line_id, c.sale_date, c.customer_id, k.tier, k.segment, c.product_id, p.category, b.name AS branch_name,
       s.last_name AS seller_last_name, c.total_local,
       coalesce(CAST(q.official_rate AS DOUBLE),
                CASE WHEN c.unit_price_usd <> 0 THEN CAST(c.unit_price_local AS DOUBLE) / CAST(c.unit_price_usd AS DOUBLE)
                END) AS rate,
       CAST(c.total_local AS DOUBLE) / coalesce(CAST(q.official_rate AS DOUBLE),
                CASE WHEN c.unit_price_usd <> 0 THEN CAST(c.unit_price_local AS DOUBLE) / CAST(c.unit_price_usd AS DOUBLE)
                END) AS revenue_usd,
       CASE WHEN c.total_local <> 0 THEN 100.0 * CAST(c.margin_local AS DOUBLE) / CAST(c.total_local AS DOUBLE) END
         AS line_margin_pct
FROM cur c LEFT JOIN customers k USING (customer_id) LEFT JOIN products p USING (product_id)
LEFT JOIN (SELECT * FROM facilities WHERE lower(trim(kind)) = 'branch') b ON b.facility_id = c.branch_id
LEFT JOIN sellers s ON s.seller_id = c.seller_id LEFT JOIN fx_quotes q ON q.quote_date = c.sale_date
"""

_REGION = """
keys AS (SELECT k, min(territory_code) AS territory_code FROM (
           SELECT territory_code, strip_accents(lower(trim(unnest(list_prepend(name, aliases))))) AS k FROM territories)
         GROUP BY k),
reg AS (SELECT c.customer_id, t.macro_region FROM customers c
        LEFT JOIN keys ON keys.k = strip_accents(lower(trim(c.territory_name)))
        LEFT JOIN territories t ON t.territory_code = keys.territory_code)
"""

SALES_MIX_SQL = f"""{_CTE}, {_REGION},
l AS (SELECT year(sale_date) AS year, coalesce(reg.macro_region, 'OTHER') AS macro_region, p.category,
             CASE WHEN month(sale_date) IN (12, 1, 2) THEN 'summer' WHEN month(sale_date) IN (3, 4, 5) THEN 'autumn'
                  WHEN month(sale_date) IN (6, 7, 8) THEN 'winter' ELSE 'spring' END AS season,
             cnt.customer_id, total_local
      FROM cnt LEFT JOIN reg USING (customer_id) LEFT JOIN products p USING (product_id)),
g AS (SELECT year, macro_region, category, season, CAST(sum(total_local) AS DECIMAL(28,2)) AS revenue,
             count(DISTINCT customer_id) AS customers FROM l GROUP BY ALL)
SELECT CAST(year AS INTEGER) AS year, macro_region, category, season, revenue, customers,
       100.0 * CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year) AS DOUBLE) AS year_share_pct,
       CAST(revenue AS DOUBLE) / customers AS revenue_per_customer
FROM g
"""

REGION_CATEGORY_MATRIX_SQL = f"""{_CTE}, {_REGION},
l AS (SELECT coalesce(reg.macro_region, 'OTHER') AS macro_region, p.category, total_local
      FROM cnt LEFT JOIN reg USING (customer_id) JOIN products p USING (product_id))
SELECT macro_region,
       CAST(coalesce(sum(total_local) FILTER (WHERE category = 'Fertilizantes'), 0) AS DECIMAL(28,2)) AS Fertilizantes,
       CAST(coalesce(sum(total_local) FILTER (WHERE category = 'Semillas'), 0) AS DECIMAL(28,2)) AS Semillas,
       CAST(coalesce(sum(total_local) FILTER (WHERE category = 'Agroquimicos'), 0) AS DECIMAL(28,2)) AS Agroquimicos,
       CAST(coalesce(sum(total_local) FILTER (WHERE category = 'Maquinaria'), 0) AS DECIMAL(28,2)) AS Maquinaria,
       CAST(coalesce(sum(total_local) FILTER (WHERE category = 'Riego'), 0) AS DECIMAL(28,2)) AS Riego,
       CAST(coalesce(sum(total_local) FILTER (WHERE category = 'Veterinaria'), 0) AS DECIMAL(28,2)) AS Veterinaria,
       CAST(coalesce(sum(total_local) FILTER (WHERE category IN ('Fertilizantes', 'Semillas', 'Agroquimicos',
                                                                  'Maquinaria', 'Riego', 'Veterinaria')), 0)
            AS DECIMAL(28,2)) AS total
FROM l GROUP BY macro_region
"""


TARGET_STATUS_SQL = f"""
WITH m AS (
  SELECT branch_id, month, CAST(sum(r) AS DECIMAL(28,2)) AS revenue, CAST(sum(b) AS DECIMAL(28,2)) AS target
  FROM (SELECT branch_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, total_local AS r, 0 AS b FROM ({COUNTED_LINES_SQL})
        UNION ALL SELECT branch_id, CAST(date_trunc('month', month) AS DATE), 0, target_local FROM budgets) GROUP BY ALL),
y AS (SELECT *, CAST(sum(revenue) OVER w AS DECIMAL(28,2)) AS ytd_revenue, CAST(sum(target) OVER w AS DECIMAL(28,2)) AS ytd_target
      FROM m WINDOW w AS (PARTITION BY branch_id, year(month) ORDER BY month)),
p AS (SELECT *, CASE WHEN target > 0 THEN 100.0 * CAST(revenue AS DOUBLE) / CAST(target AS DOUBLE) END AS target_pct,
             CASE WHEN ytd_target > 0 THEN 100.0 * CAST(ytd_revenue AS DOUBLE) / CAST(ytd_target AS DOUBLE) END AS ytd_pct FROM y)
SELECT branch_id, month, revenue, target, target_pct,
       CASE WHEN target_pct < 80 THEN 'red' WHEN target_pct < 90 THEN 'amber' WHEN target_pct >= 90 THEN 'green' END AS status,
       ytd_revenue, ytd_target, ytd_pct,
       CASE WHEN ytd_pct < 80 THEN 'red' WHEN ytd_pct < 90 THEN 'amber' WHEN ytd_pct >= 90 THEN 'green' END AS ytd_status
FROM p
"""

MONTH_YEAR_MATRIX_SQL = f"""
SELECT CAST(year(sale_date) AS INTEGER) AS year, {", ".join(
    f"CAST(coalesce(sum(total_local) FILTER (WHERE month(sale_date) = {m}), 0) AS DECIMAL(28,2)) AS m{m:02d}" for m in range(1, 13))},
       CAST(sum(total_local) AS DECIMAL(28,2)) AS total
FROM ({COUNTED_LINES_SQL}) GROUP BY ALL
"""

CUSTOMER_CATEGORY_MARGIN_SQL = f"""
WITH l AS (SELECT c.*, p.category FROM ({COUNTED_LINES_SQL}) c LEFT JOIN products p USING (product_id))
SELECT customer_id, CAST(row_number() OVER (ORDER BY sum(total_local) DESC, customer_id) AS INTEGER) AS rank,
       CAST(sum(total_local) AS DECIMAL(28,2)) AS revenue, {", ".join(
    f"100.0 * CAST(sum(margin_local) FILTER (WHERE category = '{c}') AS DOUBLE) / "
    f"nullif(CAST(sum(total_local) FILTER (WHERE category = '{c}' AND margin_local IS NOT NULL) AS DOUBLE), 0) AS {c}"
    for c in op.CATEGORIES)}
FROM l GROUP BY customer_id ORDER BY rank LIMIT 50
"""

"""Customer jobs: RFM, churn risk, flows, repeat buying, breadth and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import customers as op
from furrow.plans.base import COUNTED_LINES_SQL, counted, tables


def _rfm_cols(df: DataFrame) -> DataFrame:
    return df.select("customer_id", "recency", "frequency", "monetary", "r", "f", "m", "rfm_total", "segment", "action")


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """RFM values, quintile scores, segment and action per customer."""
    return _rfm_cols(op.rfm_segments(counted(tables(spark, root))))


def customer_mix_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Customers, active share, tiers and farm area per branch and per segment."""
    return op.customer_mix_by_group(tables(spark, root)["customers"])


def churn_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Customers at risk of leaving with score, level, revenue at stake and action."""
    t = tables(spark, root)
    c = counted(t)
    return op.churn_candidates(op.rfm_segments(c), c, t["customers"])


def customer_flow(spark: SparkSession, root: str) -> DataFrame:
    """Monthly first-time buyers, leavers, net change and balance."""
    t = tables(spark, root)
    return op.customer_flow(counted(t), t["customers"])


def tier_churn_rate(spark: SparkSession, root: str) -> DataFrame:
    """Yearly churn rate per tier."""
    return op.tier_churn_rate(tables(spark, root)["customers"])


def repeat_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Per tier: time to second purchase, one-time share, active months, first-year revenue."""
    t = tables(spark, root)
    return op.repeat_purchase(counted(t), t["customers"])


def category_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Categories bought per customer."""
    t = tables(spark, root)
    return op.category_breadth(counted(t), t["products"])


def category_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Customers buying both categories of every ordered pair."""
    t = tables(spark, root)
    return op.category_overlap(counted(t), t["products"])


def active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per branch: trailing-window buyers, revenue per active, idle tier-A customers."""
    t = tables(spark, root)
    return op.active_customers(counted(t), t["customers"])


def rfm_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Customers and revenue per RFM segment, R-F cell and recency bin."""
    return op.rfm_distribution(op.rfm_segments(counted(tables(spark, root))))


def churn_features(spark: SparkSession, root: str, cutoff: str = "2025-12-31") -> DataFrame:
    """Churn feature rows per customer with the label after the cutoff."""
    t = tables(spark, root)
    return op.churn_features_frame(counted(t), t["customers"], t["products"], t["territories"], cutoff=cutoff)


# Reference SQL (DuckDB) for the customer jobs, over the same raw tables.
_CTE = f"WITH cnt AS ({COUNTED_LINES_SQL})"

_RFM = """
lastday AS (SELECT max(sale_date) AS d FROM cnt),
base AS (SELECT customer_id, CAST((SELECT d FROM lastday) - max(sale_date) AS INTEGER) AS recency,
                count(DISTINCT line_id) AS frequency, CAST(sum(total_local) AS DECIMAL(28,2)) AS monetary,
                min(sale_date) AS first_purchase, max(sale_date) AS last_purchase
         FROM cnt GROUP BY customer_id),
q AS (SELECT *, 6 - ntile(5) OVER (ORDER BY recency, customer_id) AS r,
             ntile(5) OVER (ORDER BY frequency, customer_id) AS f,
             ntile(5) OVER (ORDER BY monetary, customer_id) AS m FROM base),
rfm AS (SELECT *, r + f + m AS rfm_total,
          CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions' WHEN r >= 4 AND f >= 3 THEN 'Loyal'
               WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Potential Loyalists' WHEN r >= 4 AND f <= 2 THEN 'New'
               WHEN r >= 3 AND f <= 2 AND m >= 3 THEN 'Promising' WHEN r <= 2 AND f >= 4 AND m >= 4 THEN 'Can''t Lose'
               WHEN r <= 2 AND f >= 3 AND m >= 3 THEN 'At Risk' WHEN r <= 2 AND f <= 2 AND m >= 3 THEN 'Hibernating'
               WHEN r <= 1 AND f <= 1 THEN 'Lost' ELSE 'Needs Attention' END AS segment,
          CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'retain' WHEN r <= 2 AND f >= 3 AND m >= 3 THEN 'reactivate'
               WHEN r <= 1 THEN 'win back' WHEN r >= 4 AND f <= 2 THEN 'develop' ELSE 'nurture' END AS action
        FROM q)
"""

RFM_SEGMENTS_SQL = f"""{_CTE}, {_RFM}
SELECT customer_id, recency, frequency, monetary, CAST(r AS INTEGER) AS r, CAST(f AS INTEGER) AS f,
       CAST(m AS INTEGER) AS m, CAST(rfm_total AS INTEGER) AS rfm_total, segment, action FROM rfm
"""

CHURN_CANDIDATES_SQL = f"""{_CTE}, {_RFM},
yr AS (SELECT customer_id,
              sum(total_local) FILTER (WHERE year(sale_date) = year((SELECT d FROM lastday)) - 1) AS rev1,
              sum(total_local) FILTER (WHERE year(sale_date) = year((SELECT d FROM lastday)) - 2) AS rev2
       FROM cnt GROUP BY customer_id),
k AS (SELECT rfm.*, c.tier, coalesce(yr.rev1, 0) AS rev1, yr.rev2 FROM rfm JOIN customers c USING (customer_id)
      LEFT JOIN yr USING (customer_id) WHERE c.leave_year IS NULL AND (rfm.r <= 3 OR rfm.recency >= 365 / 2.0))
SELECT customer_id, tier, recency,
       least(40.0 * recency / 365, 40) + 30.0 * (5 - f) / 4
         + CASE WHEN rev2 IS NULL OR rev2 = 0 THEN 0 WHEN rev1 < 0.5 * rev2 THEN 30 WHEN rev1 < 0.8 * rev2 THEN 15
                ELSE 0 END AS score,
       CASE WHEN recency >= 365 AND f <= 2 THEN 'critical' WHEN recency >= 0.75 * 365 AND f <= 3 THEN 'high'
            WHEN recency >= 0.5 * 365 OR f <= 2 THEN 'medium' ELSE 'low' END AS level,
       CAST(monetary AS DOUBLE) / greatest(year(last_purchase) - year(first_purchase), 1) AS at_stake,
       CASE WHEN tier = 'A' AND recency >= 180 THEN 'urgent' WHEN tier = 'B' AND recency >= 270 THEN 'high'
            WHEN tier IN ('A', 'B') THEN 'vip_program' WHEN recency >= 365 THEN 'reactivation' ELSE 'monitor' END AS action
FROM k
"""

TIER_CHURN_RATE_SQL = """
WITH years AS (SELECT unnest(range((SELECT min(join_year) FROM customers), 2027)) AS year),
tiers AS (SELECT DISTINCT tier FROM customers)
SELECT t.tier, CAST(y.year AS INTEGER) AS year,
       count(c.customer_id) FILTER (WHERE c.join_year < y.year AND (c.leave_year IS NULL OR c.leave_year >= y.year))
         AS active_at_start,
       count(c.customer_id) FILTER (WHERE c.leave_year = y.year) AS leavers,
       CASE WHEN count(c.customer_id) FILTER (WHERE c.join_year < y.year
                                                AND (c.leave_year IS NULL OR c.leave_year >= y.year)) > 0
            THEN count(c.customer_id) FILTER (WHERE c.leave_year = y.year)
                 / count(c.customer_id) FILTER (WHERE c.join_year < y.year
                                                  AND (c.leave_year IS NULL OR c.leave_year >= y.year)) END AS churn_rate
FROM tiers t CROSS JOIN years y LEFT JOIN customers c ON c.tier = t.tier GROUP BY t.tier, y.year
"""

CATEGORY_BREADTH_SQL = f"""{_CTE}
SELECT customer_id, count(DISTINCT p.category) AS categories,
       array_to_string(list_sort(list(DISTINCT p.category)), ', ') AS category_list,
       count(DISTINCT p.category) = 1 AS single_category
FROM cnt JOIN products p USING (product_id) GROUP BY customer_id
"""

CATEGORY_OVERLAP_SQL = f"""{_CTE},
cb AS (SELECT DISTINCT customer_id, p.category FROM cnt JOIN products p USING (product_id)),
nb AS (SELECT category, count(*) AS n FROM cb GROUP BY category)
SELECT a.category AS category_a, b.category AS category_b,
       (SELECT count(*) FROM cb x JOIN cb y ON x.customer_id = y.customer_id
        WHERE x.category = a.category AND y.category = b.category) AS both,
       (SELECT count(*) FROM cb x JOIN cb y ON x.customer_id = y.customer_id
        WHERE x.category = a.category AND y.category = b.category) / a.n AS share_of_a
FROM nb a JOIN nb b ON a.category <> b.category
"""

ACTIVE_CUSTOMERS_SQL = f"""{_CTE},
lastday AS (SELECT max(sale_date) AS d FROM cnt),
j AS (SELECT cnt.*, c.branch_id AS cbranch FROM cnt JOIN customers c USING (customer_id)),
last_buy AS (SELECT customer_id, max(sale_date) AS lb FROM cnt GROUP BY customer_id),
br AS (SELECT DISTINCT branch_id FROM customers)
SELECT br.branch_id,
       (SELECT count(DISTINCT customer_id) FROM j, lastday WHERE j.cbranch = br.branch_id
          AND sale_date > d - 365 AND sale_date <= d) AS active_365,
       (SELECT count(DISTINCT customer_id) FROM j, lastday WHERE j.cbranch = br.branch_id
          AND sale_date > d - 90 AND sale_date <= d) AS active_90,
       (SELECT CAST(sum(total_local) AS DOUBLE) / nullif(count(DISTINCT customer_id), 0) FROM j, lastday
          WHERE j.cbranch = br.branch_id AND sale_date > d - 365 AND sale_date <= d) AS revenue_per_active,
       (SELECT count(*) FROM customers c LEFT JOIN last_buy l USING (customer_id), lastday
          WHERE c.branch_id = br.branch_id AND c.tier = 'A' AND (l.lb IS NULL OR l.lb < d - 60)) AS idle_tier_a
FROM br
"""

CUSTOMER_FLOW_SQL = f"""{_CTE},
firsts AS (SELECT customer_id, min(sale_date) AS d FROM cnt GROUP BY customer_id),
n AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS new_customers FROM firsts GROUP BY ALL),
l AS (SELECT make_date(CAST(leave_year AS INTEGER), 1, 1) AS month, count(*) AS leavers FROM customers
      WHERE leave_year IS NOT NULL GROUP BY ALL),
j AS (SELECT coalesce(n.month, l.month) AS month, coalesce(new_customers, 0) AS new_customers,
             coalesce(leavers, 0) AS leavers FROM n FULL JOIN l ON n.month = l.month)
SELECT month, new_customers, leavers, new_customers - leavers AS net,
       CAST(sum(new_customers - leavers) OVER (ORDER BY month) AS BIGINT) AS balance
FROM j WHERE new_customers <> 0 OR leavers <> 0
"""

REPEAT_PURCHASE_SQL = f"""{_CTE},
k AS (SELECT cnt.*, c.tier FROM cnt JOIN customers c USING (customer_id)),
days AS (SELECT customer_id, tier, sale_date, row_number() OVER (PARTITION BY customer_id ORDER BY sale_date) AS rn
         FROM (SELECT DISTINCT customer_id, tier, sale_date FROM k)),
per AS (SELECT customer_id, tier, count(*) AS ndays, max(sale_date) FILTER (WHERE rn = 2)
               - max(sale_date) FILTER (WHERE rn = 1) AS to_second, min(sale_date) AS first_day FROM days GROUP BY ALL),
months AS (SELECT customer_id, count(DISTINCT date_trunc('month', sale_date)) AS am FROM k GROUP BY customer_id),
fy AS (SELECT k.customer_id, sum(total_local) AS r FROM k JOIN per USING (customer_id)
       WHERE k.sale_date >= per.first_day AND k.sale_date < per.first_day + 365 GROUP BY k.customer_id)
SELECT tier, count(*) AS buyers, avg(to_second) AS mean_days_to_second,
       count(*) FILTER (WHERE ndays = 1) / count(*) AS one_time_share, avg(am) AS mean_active_months,
       avg(CAST(coalesce(fy.r, 0) AS DOUBLE)) AS mean_first_year_revenue
FROM per JOIN months USING (customer_id) LEFT JOIN fy USING (customer_id) GROUP BY tier
"""

RFM_DISTRIBUTION_SQL = f"""{_CTE}, {_RFM}
SELECT 'segment' AS level, segment AS group_value, count(*) AS customers, CAST(sum(monetary) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(monetary) AS DOUBLE) / CAST((SELECT sum(monetary) FROM rfm) AS DOUBLE) AS revenue_share
FROM rfm GROUP BY segment
UNION ALL
SELECT 'rf_cell', CAST(r AS VARCHAR) || '-' || CAST(f AS VARCHAR), count(*), CAST(sum(monetary) AS DECIMAL(28,2)),
       CAST(sum(monetary) AS DOUBLE) / CAST((SELECT sum(monetary) FROM rfm) AS DOUBLE)
FROM rfm GROUP BY r, f
UNION ALL
SELECT 'recency_bin', CAST(CAST(floor(recency / 30) * 30 AS BIGINT) AS VARCHAR), count(*),
       CAST(sum(monetary) AS DECIMAL(28,2)), CAST(sum(monetary) AS DOUBLE) / CAST((SELECT sum(monetary) FROM rfm) AS DOUBLE)
FROM rfm GROUP BY floor(recency / 30)
"""

CHURN_FEATURES_SQL = f"""{_CTE},
known AS (SELECT cnt.* FROM cnt JOIN customers USING (customer_id)),
b AS (SELECT * FROM known WHERE sale_date <= DATE '2025-12-31'),
l AS (SELECT b.*, p.category FROM b LEFT JOIN products p USING (product_id)),
per AS (SELECT customer_id, CAST(DATE '2025-12-31' - max(sale_date) AS INTEGER) AS recency,
               count(DISTINCT line_id) AS frequency, CAST(sum(total_local) AS DECIMAL(28,2)) AS monetary,
               (DATE '2025-12-31' - min(sale_date)) / 365.25 AS tenure_years, count(DISTINCT invoice_no) AS inv,
               avg(CAST(discount_pct AS DOUBLE)) AS mean_discount, sum(margin_local) AS m,
               sum(total_local) FILTER (WHERE margin_local IS NOT NULL) AS mt,
               count(DISTINCT category) AS categories FROM l GROUP BY customer_id),
cr AS (SELECT customer_id, category, sum(total_local) AS r FROM l WHERE category IS NOT NULL GROUP BY ALL),
top AS (SELECT customer_id, arg_min(category, (-r, category)) AS top_category FROM cr GROUP BY customer_id),
after AS (SELECT DISTINCT customer_id FROM known WHERE sale_date > DATE '2025-12-31'
            AND sale_date <= DATE '2025-12-31' + INTERVAL 365 DAY),
keys AS (SELECT k, min(territory_code) AS territory_code FROM (
           SELECT territory_code, strip_accents(lower(trim(unnest(list_prepend(name, aliases))))) AS k FROM territories)
         GROUP BY k)
SELECT per.customer_id, recency, frequency, monetary, tenure_years,
       CAST(monetary AS DOUBLE) / inv AS mean_ticket, mean_discount,
       CASE WHEN mt <> 0 THEN CAST(m AS DOUBLE) / CAST(mt AS DOUBLE) END AS margin_ratio, categories,
       top.top_category, keys.territory_code, c.tier,
       CASE WHEN c.leave_year IS NOT NULL OR after.customer_id IS NULL THEN 1 ELSE 0 END AS label
FROM per LEFT JOIN top USING (customer_id) LEFT JOIN after USING (customer_id)
JOIN customers c ON c.customer_id = per.customer_id
LEFT JOIN keys ON keys.k = strip_accents(lower(trim(c.territory_name)))
"""


CUSTOMER_MIX_BY_GROUP_SQL = " UNION ALL ".join(f"""
SELECT '{kind}' AS group_kind, {value} AS group_value, count(*) AS total, count(*) FILTER (WHERE active) AS active,
       100.0 * count(*) FILTER (WHERE active) / count(*) AS active_pct, count(*) FILTER (WHERE tier = 'A') AS tier_a,
       count(*) FILTER (WHERE tier = 'B') AS tier_b, count(*) FILTER (WHERE tier = 'C') AS tier_c, count(*) FILTER (WHERE tier = 'D') AS tier_d,
       CAST(coalesce(sum(farm_area_ha), 0) AS BIGINT) AS farm_area_ha FROM customers GROUP BY 2
""" for kind, value in (("branch", "CAST(branch_id AS VARCHAR)"), ("segment", "trim(segment)")))

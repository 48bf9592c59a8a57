"""Loading jobs: the gated warehouse load, keyed merge of arrivals, incremental append, live revenue
stream and the batch export of map results.

Each job writes under a fresh folder of the session's output root (see
:func:`furrow.session.output_dir`), so running a job again never sees the
state of an earlier run unless a caller passes the same target on purpose.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import refresh
from furrow.operators import warehouse as op
from furrow.plans import logistics, spatial, territory
from furrow.session import output_dir
from furrow.sources.tables import export_results, table_path
from furrow.streaming.live_revenue import live_revenue_table, run_live_revenue
from furrow.plans.base import tables


def _fresh(spark: SparkSession, name: str) -> str:
    return os.path.join(output_dir(spark, name), uuid.uuid4().hex)


def warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Clean, gate and write every raw table; report rows read, written, quarantined and removed."""
    target = _fresh(spark, "warehouse_load")
    return op.load_warehouse(spark, root, target)


def gated_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load all tables only if every business rule holds; the rules with their bad rows."""
    return op.gated_load(spark, root, target or output_dir(spark, "gated_load"))


def sales_upsert(spark: SparkSession, root: str, granularity: str = "year", target: str | None = None) -> DataFrame:
    """Merge arrival batches of sale lines into a table keyed by line_id; the final state.

    Name the ``target`` of an earlier run to go on from there; by default the table is a new one.
    """
    return op.upsert_batches(tables(spark, root)["invoice_lines"], target or _fresh(spark, "sales_upsert"), granularity)


def sales_incremental_append(spark: SparkSession, root: str, cutoff: str = "2025-12-31", target: str | None = None) -> DataFrame:
    """Rows appended after the high-water mark of ``target`` (by default a new table); a second run on it appends nothing."""
    lines = tables(spark, root)["invoice_lines"].select(
        "line_id", "sale_date", "customer_id", "product_id", "total_local", "status", "ingested_at")
    return op.append_incremental(lines, target or _fresh(spark, "sales_incremental_append"), cutoff)


def warehouse_refresh(spark: SparkSession, root: str, target: str | None = None, reload: bool = False) -> DataFrame:
    """Bring the sales table and the monthly revenue mart under ``target`` (by default new ones) up to date; one row per delivery."""
    return refresh.refresh(tables(spark, root)["invoice_lines"], target or _fresh(spark, "warehouse_refresh"), reload)


def live_daily_revenue(spark: SparkSession, root: str, late_days: int = 7, target: str | None = None) -> DataFrame:
    """Daily counted revenue per branch from the sale-line stream, late rows dropped and counted; ``target`` of an earlier run resumes it."""
    target = target or _fresh(spark, "live_daily_revenue")
    run_live_revenue(spark, table_path(root, "invoice_lines"), target, late_days)
    return live_revenue_table(spark, target)


# Results the map front end reads, each written as one JSON document folder.
EXPORTS = {
    "territory_revenue": territory.territory_revenue,
    "customer_mix": territory.customer_mix,
    "coverage_score": territory.coverage_score,
    "territory_churn": territory.territory_churn,
    "opportunity_matrix": territory.opportunity_matrix,
    "expansion_candidates": territory.expansion_candidates,
    "territory_risk": territory.territory_risk,
    "facility_coverage": spatial.facility_coverage,
    "distance_bands": spatial.distance_bands,
    "branch_logistics_score": logistics.branch_logistics_score,
    "route_risk": logistics.route_risk,
}


def spatial_analytics_export(spark: SparkSession, root: str) -> DataFrame:
    """Write every map result as JSON records; returns (document, rows, path) per document."""
    target = _fresh(spark, "spatial_analytics_export")
    rows = []
    for name, job in EXPORTS.items():
        path = os.path.join(target, name)
        export_results(job(spark, root).repartition(1), path, "json")
        rows.append((name, spark.read.json(path).count(), path))
    return spark.createDataFrame(rows, "document string, rows bigint, path string").select(
        "document", "rows", F.col("path"))


# Reference SQL (DuckDB): the merged table holds the latest arrival of every line.
SALES_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn FROM invoice_lines) WHERE rn = 1
"""

# Reference SQL (DuckDB): the rows a first append after the default high-water mark adds.
SALES_INCREMENTAL_APPEND_SQL = """
SELECT DISTINCT line_id, sale_date, customer_id, product_id, total_local, status, ingested_at
FROM invoice_lines WHERE sale_date > DATE '2025-12-31'
"""

# Reference SQL (DuckDB) for the load report: repeats and older arrivals removed, then the gate rules.
_OTHER_TABLES = ["territories", "places", "facilities", "sellers", "providers", "fx_quotes", "products", "customers",
                 "shipments", "purchase_lines", "stock_snapshots"]
WAREHOUSE_LOAD_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) AS rows_written, 0 AS rows_quarantined, "
     f"0 AS duplicates_removed FROM {t}" for t in _OTHER_TABLES] + ["""
SELECT 'invoice_lines', (SELECT count(*) FROM invoice_lines),
       count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad),
       (SELECT count(*) FROM invoice_lines) - count(*)
FROM (SELECT l.*, (quantity <= 0 OR trim(l.customer_id) NOT IN (SELECT trim(customer_id) FROM customers)
                   OR trim(l.product_id) NOT IN (SELECT trim(product_id) FROM products)
                   OR coalesce(abs(total_local - quantity * unit_price_local * (1 - discount_pct))
                               > 0.01 * abs(quantity * unit_price_local * (1 - discount_pct)), false)) AS bad
      FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn
                                        FROM (SELECT DISTINCT * FROM invoice_lines)) WHERE rn = 1) l)
"""])


# Reference SQL (DuckDB) for the rules before a load.
GATED_LOAD_SQL = """
WITH cur AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn FROM invoice_lines) WHERE rn = 1),
r AS (
  SELECT 'stock_not_negative' AS rule, count(*) AS n_rows, count(*) FILTER (WHERE stock < 0) AS n_bad FROM stock_snapshots
  UNION ALL SELECT 'sold_after_joining', count(*), count(*) FILTER (WHERE year(sale_date) < join_year)
            FROM cur LEFT JOIN customers USING (customer_id)
  UNION ALL SELECT 'margin_not_negative', count(*), count(*) FILTER (WHERE margin_local < 0) FROM cur
  UNION ALL SELECT 'date_window', count(*),
                   count(*) FILTER (WHERE sale_date < DATE '2016-01-01' OR sale_date > DATE '2026-12-31') FROM cur
  UNION ALL SELECT 'amounts_positive', count(*),
                   count(*) FILTER (WHERE unit_price_local <= 0 OR quantity <= 0 OR total_local <= 0) FROM cur),
p AS (SELECT *, n_bad = 0 OR (rule = 'sold_after_joining' AND n_bad < 0.005 * n_rows) AS passed FROM r)
SELECT *, (SELECT bool_and(passed) FROM p) AS load_written FROM p
"""

# Reference SQL (DuckDB): the table is rebuilt for every delivery from all arrivals up to it.
WAREHOUSE_REFRESH_SQL = """
WITH l AS (SELECT *, year(ingested_at) AS y FROM invoice_lines),
d AS (SELECT y, count(*) AS rows_read FROM l GROUP BY y),
seen AS (SELECT line_id, y, min(y) OVER (PARTITION BY line_id) AS first_y FROM (SELECT DISTINCT line_id, y FROM l)),
n AS (SELECT y, count(*) FILTER (y = first_y) AS lines_new, count(*) FILTER (y > first_y) AS lines_changed FROM seen GROUP BY y),
state AS (SELECT d.y AS upto, l.* FROM d JOIN l ON l.y <= d.y QUALIFY row_number() OVER (PARTITION BY d.y, line_id ORDER BY ingested_at DESC) = 1),
mart AS (SELECT upto, branch_id, date_trunc('month', sale_date) AS month, sum(total_local) AS revenue FROM state
         WHERE lower(trim(status)) IN ('facturada', 'entregada') GROUP BY ALL),
order_ AS (SELECT y, lag(y) OVER (ORDER BY y) AS before FROM d),
keys AS (SELECT DISTINCT y, before, branch_id, month FROM order_ JOIN mart ON upto = y OR upto = before),
moved AS (SELECT k.y, count(DISTINCT k.month) AS months_changed FROM keys k
          LEFT JOIN mart a ON a.upto = k.y AND a.branch_id = k.branch_id AND a.month = k.month
          LEFT JOIN mart b ON b.upto = k.before AND b.branch_id = k.branch_id AND b.month = k.month
          WHERE coalesce(a.revenue, 0) <> coalesce(b.revenue, 0) GROUP BY k.y)
SELECT CAST(d.y AS INTEGER) AS delivery_year, rows_read, lines_new, lines_changed, coalesce(months_changed, 0) AS months_changed,
       CAST((SELECT sum(revenue) FROM mart WHERE upto = d.y) AS DECIMAL(28,2)) AS revenue
FROM d JOIN n USING (y) LEFT JOIN moved USING (y)
"""

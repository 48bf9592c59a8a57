"""Builds all reporting marts, tests their keys and reconciles their revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.plans import customers, finance, inventory, sales
from furrow.plans.base import keep_current, tables
from furrow.session import output_dir

# Each mart's job, the columns that identify a row, and its column of counted revenue if the whole of it must be there.
MARTS = {
    "customer_summary": (sales.customer_summary, ["customer_id"], None),
    "product_summary": (sales.product_summary, ["product_id"], None),
    "seller_summary": (sales.seller_summary, ["seller_id"], None),
    "sales_wide": (sales.sales_wide, ["line_id"], None),
    "monthly_growth": (sales.monthly_growth, ["month", "branch_id"], "revenue"),
    "sales_mix": (sales.sales_mix, ["year", "macro_region", "category", "season"], "revenue"),
    "customer_pareto": (sales.customer_pareto, ["customer_id"], "revenue"),
    "product_abc": (sales.product_abc, ["product_id"], "revenue"),
    "customer_profitability": (finance.customer_profitability, ["customer_id", "year"], None),
    "product_profitability": (finance.product_profitability, ["product_id", "year"], None),
    "rfm_segments": (customers.rfm_segments, ["customer_id"], "monetary"),
    "churn_candidates": (customers.churn_candidates, ["customer_id"], None),
    "stock_turnover": (inventory.stock_turnover, ["product_id", "depot_id", "month"], None),
    "replenishment_alerts": (inventory.replenishment_alerts, ["product_id", "depot_id"], None),
}


def check_mart(mart: DataFrame, keys: list[str], revenue: str | None) -> DataFrame:
    """One row: n_rows, duplicate_keys (rows beyond the first of a key), null_keys and revenue; a null key equals another null."""
    money = F.sum(revenue) if revenue else F.lit(None)
    has_null = F.lit(False)
    for key in keys:
        has_null = has_null | F.col(key).isNull()
    groups = mart.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), money.cast("decimal(28,2)").alias("money"))
    return groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_keys"),
                      F.coalesce(F.sum(F.when(has_null, F.col("n"))), F.lit(0)).alias("null_keys"),
                      F.sum("money").cast("decimal(28,2)").alias("revenue"))


def marts_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write every mart as a table under ``target`` (by default a new folder) and report on what was written.

    All marts start from the latest arrival of each sale line, which is found only once.
    """
    target = target or output_dir(spark, "marts")
    t, report = tables(spark, root), None
    keep_current(t, output_dir(spark, "current_lines"))
    for name, (job, keys, revenue) in MARTS.items():
        job(spark, t).write.parquet(f"{target}/{name}")
        row = check_mart(spark.read.parquet(f"{target}/{name}"), keys, revenue).select(F.lit(name).alias("mart"), "*")
        report = row if report is None else report.unionByName(row)
    return report

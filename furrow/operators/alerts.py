"""Monthly traffic lights for the figures that management watches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.columns import month_start, pct, ratio
from furrow.operators.sales import local_per_usd
from furrow.operators.staging import shipment_outcome


def monthly_kpis(counted: DataFrame, shipments: DataFrame, fx: DataFrame) -> DataFrame:
    """(month, metric, value): margin, discount, customer concentration, dollar growth on a year earlier and punctual deliveries.

    A metric has no row for a month in which its divisor isn't above 0. Lines are summed per customer and month first.
    """
    quotes = fx.groupBy(F.col("quote_date").alias("sale_date")).agg(F.max("official_rate").cast("double").alias("_quote"))
    usd = ratio("total_local", local_per_usd(F.col("_quote")))
    per = counted.join(F.broadcast(quotes), "sale_date", "left").groupBy(month_start("sale_date").alias("month"), "customer_id").agg(
        F.sum("total_local").alias("revenue"), F.sum("margin_local").alias("margin"), F.sum(usd).alias("usd"),
        F.sum("discount_pct").alias("discount"), F.count("discount_pct").alias("lines"))
    sums = per.where("month is not null").groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("revenue", "margin", "usd", "discount", "lines")], F.sum(F.pow(F.col("revenue").cast("double"), 2)).alias("squares"))
    earlier = sums.select(F.add_months("month", 12).alias("month"), F.col("usd").alias("usd_0"))
    above = lambda divisor, value: F.when(F.col(divisor) > 0, value)
    metrics = {
        "margin_pct": above("revenue", pct(F.coalesce("margin", F.lit(0)), "revenue")),
        "discount_pct": above("lines", pct("discount", "lines")),
        "customer_hhi": above("revenue", F.col("squares") / F.pow(F.col("revenue").cast("double"), 2)),
        "usd_growth_pct": above("usd_0", pct(F.coalesce("usd", F.lit(0.0)) - F.col("usd_0"), "usd_0")),
    }
    of_sales = sums.join(earlier, "month", "left").select("month", F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in metrics.items()])).alias("m")).select("month", "m.*")
    of_deliveries = shipments.where("dispatch_date is not null").groupBy(month_start("dispatch_date").alias("month")).agg(
        pct(F.count_if(shipment_outcome() == "on_time"), F.count(F.lit(1))).alias("value")).select("month", F.lit("otif_pct").alias("metric"), "value")
    return of_sales.where("value is not null").unionByName(of_deliveries)


def traffic_light(metric: Column, value: Column) -> Column:
    """red, amber or green."""
    rising = lambda red, amber: F.when(value < red, "red").when(amber, "amber").otherwise("green")
    falling = lambda green, amber: F.when(value < green, "green").when(value <= amber, "amber").otherwise("red")
    return (F.when(metric == "margin_pct", rising(15, value <= 17)).when(metric == "usd_growth_pct", rising(0, value < 3))
            .when(metric == "otif_pct", rising(85, value < 92)).when(metric == "discount_pct", falling(8, 12)).when(metric == "customer_hhi", falling(0.15, 0.25)))


def kpi_alerts(kpis: DataFrame) -> DataFrame:
    """Status of every monthly figure, and for how many calendar months in a row it has been red."""
    status = kpis.withColumn("status", traffic_light(F.col("metric"), F.col("value")))
    months = F.year("month") * 12 + F.month("month")
    # Red months in a row share the difference between their month and their place among the red ones.
    by_status = Window.partitionBy("metric", "status").orderBy("month")
    runs = status.withColumn("run", months - F.row_number().over(by_status))
    so_far = F.row_number().over(Window.partitionBy("metric", "status", "run").orderBy("month"))
    return runs.select("month", "metric", "value", "status", F.when(F.col("status") == "red", so_far).otherwise(0).cast("int").alias("red_months"))

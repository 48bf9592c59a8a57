"""Profitability, growth and margin summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.columns import pct, ratio
from furrow.operators.stats import exact_percentiles

MONEY = "decimal(28,2)"


def _class(col, high: float, medium: float, low: float) -> F.Column:
    return (F.when(col >= high, "high").when(col >= medium, "medium").when(col >= low, "low")
            .otherwise("marginal"))


def customer_profitability(counted: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer x year margin share, gap to its tier-year mean, lifetime totals and class.

    Lines without a margin are left out of both sums; a year with no other
    lines keeps its row, with null sums. Lines are summed per
    customer and year before meeting the customer table, and the tier-year
    benchmark is one row per tier and year, joined back by broadcast.
    """
    per = counted.groupBy("customer_id", F.year("sale_date").alias("year")).agg(
        F.sum(F.when(F.col("margin_local").isNotNull(), F.col("total_local"))).cast(MONEY).alias("revenue"), F.sum("margin_local").cast(MONEY).alias("margin"))
    cy = per.join(customers.select("customer_id", "tier"), "customer_id", "inner")
    cy = cy.withColumn("margin_pct", pct(F.col("margin"), F.col("revenue")))
    bench = cy.groupBy("tier", "year").agg(F.avg("margin_pct").alias("_bench"))
    life = cy.groupBy("customer_id").agg(
        F.sum("revenue").cast(MONEY).alias("lifetime_revenue"), F.sum("margin").cast(MONEY).alias("lifetime_margin"),
        F.count_distinct("year").alias("active_years"))
    out = cy.join(F.broadcast(bench), ["tier", "year"], "left").join(life, "customer_id")
    return out.select("customer_id", "year", "tier", "revenue", "margin", "margin_pct",
                      (F.col("margin_pct") - F.col("_bench")).alias("tier_gap"), "lifetime_revenue",
                      "lifetime_margin", "active_years", _class(F.col("margin_pct"), 25, 18, 10).alias("class"))


def product_profitability(counted: DataFrame, products: DataFrame) -> DataFrame:
    """Product x year margin share, discount, price, rate ratio, change on the prior year, class."""
    lines = counted.join(products.select("product_id", "margin_rate"), "product_id", "inner")
    py = lines.groupBy("product_id", F.year("sale_date").alias("year")).agg(
        F.sum("total_local").cast(MONEY).alias("revenue"), F.sum("margin_local").cast(MONEY).alias("margin"),
        F.avg(F.col("discount_pct").cast("double")).alias("mean_discount"),
        F.avg(F.col("unit_price_local").cast("double")).alias("mean_price"),
        F.first("margin_rate").alias("_rate"))
    py = py.withColumn("margin_pct", pct(F.col("margin"), F.col("revenue")))
    prev = F.first("margin_pct").over(Window.partitionBy("product_id").orderBy("year").rangeBetween(-1, -1))
    return py.select("product_id", "year", "revenue", "margin", "margin_pct", "mean_discount", "mean_price",
                     ratio(F.col("margin_pct") / 100.0, F.col("_rate")).alias("rate_ratio"),
                     (F.col("margin_pct") - prev).alias("pct_change"),
                     _class(F.col("margin_pct"), 35, 20, 10).alias("class"))


def profit_quadrants(counted: DataFrame) -> DataFrame:
    """Products against the medians of revenue and margin share: star, volume, niche, review."""
    per = counted.groupBy("product_id").agg(F.sum("total_local").cast(MONEY).alias("revenue"),
                                            F.sum("margin_local").alias("_m")).filter(F.col("revenue") > 0)
    per = per.withColumn("margin_pct", pct(F.col("_m"), F.col("revenue")))
    med_rev = exact_percentiles(per, "revenue", {"m": 0.5}).select("m").scalar()
    med_mar = exact_percentiles(per, "margin_pct", {"m": 0.5}).select("m").scalar()
    hi_r = F.col("revenue").cast("double") >= med_rev
    hi_m = F.col("margin_pct") >= med_mar
    quad = (F.when(hi_r & hi_m, "star").when(hi_r, "volume").when(hi_m, "niche").otherwise("review"))
    return per.select("product_id", "revenue", "margin_pct", quad.alias("quadrant"))


def growth_cagr(counted: DataFrame, start_year: int = 2017, end_year: int = 2025) -> DataFrame:
    """Per branch and measure: value in two years and the compound annual growth between them."""
    yr = F.year("sale_date")
    sub = counted.filter(yr.isin(start_year, end_year))
    per = sub.groupBy("branch_id").agg(
        F.sum(F.when(yr == start_year, F.col("total_local"))).cast("double").alias("revenue_s"),
        F.sum(F.when(yr == end_year, F.col("total_local"))).cast("double").alias("revenue_e"),
        F.sum(F.when(yr == start_year, F.col("margin_local"))).cast("double").alias("margin_s"),
        F.sum(F.when(yr == end_year, F.col("margin_local"))).cast("double").alias("margin_e"),
        F.count_distinct(F.when(yr == start_year, F.col("customer_id"))).cast("double").alias("customers_s"),
        F.count_distinct(F.when(yr == end_year, F.col("customer_id"))).cast("double").alias("customers_e"))
    branches = counted.select("branch_id").distinct()
    per = branches.join(per, "branch_id", "left")
    rows = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.coalesce(F.col(f"{m}_s"), F.lit(0.0)).alias("start_value"),
                 F.coalesce(F.col(f"{m}_e"), F.lit(0.0)).alias("end_value"))
        for m in ("revenue", "margin", "customers")]))
    long = per.select("branch_id", rows.alias("_r")).select("branch_id", "_r.*")
    years = float(end_year - start_year)
    cagr = F.when((F.col("start_value") > 0) & (F.col("end_value") >= 0),
                  F.pow(F.col("end_value") / F.col("start_value"), 1.0 / years) - 1)
    return long.select("branch_id", "measure", "start_value", "end_value", cagr.alias("cagr"))


def margin_summary(counted: DataFrame, ebitda_cost_share: float = 0.40) -> DataFrame:
    """Per branch and year: margin share and rank, estimated EBITDA, revenue and margin per business day."""
    by = counted.groupBy("branch_id", F.year("sale_date").alias("year")).agg(
        F.sum("total_local").cast(MONEY).alias("revenue"), F.sum("margin_local").cast(MONEY).alias("margin"))
    by = by.withColumn("margin_pct", pct(F.col("margin"), F.col("revenue")))
    years = by.select("year").distinct()
    first = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    last = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    days = years.select("year", F.explode(F.sequence(first, last)).alias("_d"))
    bdays = days.groupBy("year").agg(F.count(F.when(F.weekday("_d") < 5, F.lit(1))).cast("int").alias("business_days"))
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.col("margin_pct").desc_nulls_last()))
    out = by.join(F.broadcast(bdays), "year")
    return out.select("branch_id", "year", "revenue", "margin", "margin_pct", rank.cast("int").alias("margin_rank"),
                      (F.col("margin").cast("double") * (1 - ebitda_cost_share)).alias("ebitda_est"),
                      "business_days", ratio(F.col("revenue"), F.col("business_days")).alias("revenue_per_day"),
                      ratio(F.col("margin"), F.col("business_days")).alias("margin_per_day"))


def lifetime_value_by_tier(counted: DataFrame, customers: DataFrame) -> DataFrame:
    """Per tier: customers, mean, quartiles and maximum of lifetime value, value per active year."""
    years = counted.groupBy("customer_id", F.year("sale_date").alias("_year")).agg(F.sum("total_local").alias("_value"))
    per = (years.groupBy("customer_id").agg(F.sum("_value").alias("_value"), F.count("_year").alias("_years"))
           .join(customers.select("customer_id", "tier"), "customer_id"))
    basic = per.groupBy("tier").agg(
        F.count(F.lit(1)).alias("customers"), F.avg(F.col("_value").cast("double")).alias("mean_value"),
        F.max(F.col("_value").cast("double")).alias("max_value"),
        F.avg(F.col("_value").cast("double") / F.col("_years")).alias("value_per_year"))
    q = exact_percentiles(per, "_value", {"p25": 0.25, "median": 0.5, "p75": 0.75}, by=["tier"])
    out = basic.join(q, "tier", "left")
    return out.select("tier", "customers", "mean_value", "p25", "median", "p75", "max_value", "value_per_year")


def real_values(counted: DataFrame, price_index: DataFrame, fx: DataFrame, base_year: int = 2016) -> DataFrame:
    """Monthly revenue in money of ``base_year``, and what the exchange rate did to the month's margin in dollars.

    Real revenue = revenue x the base year's mean index / the month's index. FX effect = margin x
    (1 / rate - 1 / rate of the calendar month before), rates being mean official quotes.
    A missing or zero index, base or rate gives null; no other month stands in.
    """
    monthly = counted.groupBy(F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("total_local").cast(MONEY).alias("revenue"), F.coalesce(F.sum("margin_local"), F.lit(0)).cast(MONEY).alias("margin"))
    base = price_index.where(F.year("month") == base_year).agg(F.avg("index_value")).scalar()
    rates = fx.groupBy(F.trunc("quote_date", "month").alias("month")).agg(
        F.avg(F.col("official_rate").cast("double")).alias("rate"))
    before = rates.select(F.add_months("month", 1).alias("month"), F.col("rate").alias("previous_rate"))
    j = (monthly.join(price_index.select("month", F.col("index_value").alias("price_index")), "month", "left")
         .join(rates, "month", "left").join(before, "month", "left").withColumn("_base", base))
    real = F.when(F.col("_base") != 0, ratio(F.col("revenue").cast("double") * F.col("_base"), "price_index"))
    change = ratio(F.lit(1.0), "rate") - ratio(F.lit(1.0), "previous_rate")
    return j.select("month", "revenue", "price_index", real.alias("real_revenue"), "margin", "rate", "previous_rate",
                    (F.col("margin").cast("double") * change).alias("fx_effect"))

"""How customers and revenue develop over the years: cohorts, moves between segments and the revenue bridge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.columns import pct
from furrow.operators.customers import MONEY, rfm_segment
from furrow.operators.ranking import global_order, ntile_from_rank


def _quarter_index(day: str) -> Column:
    return F.year(day) * 4 + F.quarter(day)


def cohort_retention(counted: DataFrame) -> DataFrame:
    """Per quarter of first purchase and quarter since then: customers, buyers, their share and revenue.

    Every cohort runs to the latest quarter with a sale; quarters in which nobody bought have zeros.
    """
    bought = counted.where("sale_date is not null").groupBy("customer_id", F.trunc("sale_date", "quarter").alias("quarter")).agg(
        F.sum("total_local").alias("revenue"))
    since = bought.select("quarter", "revenue", F.min("quarter").over(Window.partitionBy("customer_id")).alias("cohort"))
    sums = since.groupBy("cohort", (_quarter_index("quarter") - _quarter_index("cohort")).alias("quarter_no")).agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("revenue").alias("revenue"))
    # One row per cohort: every member bought in the first quarter.
    sizes = sums.where("quarter_no = 0").select("cohort", F.col("buyers").alias("customers"))
    last = sums.agg(F.max(_quarter_index("cohort") + F.col("quarter_no"))).scalar()
    grid = sizes.select("cohort", "customers", F.explode(F.sequence(F.lit(0), last - _quarter_index("cohort"))).alias("quarter_no"))
    buyers = F.coalesce("buyers", F.lit(0))
    return grid.join(sums, ["cohort", "quarter_no"], "left").select(
        "cohort", "quarter_no", "customers", buyers.alias("buyers"), pct(buyers, "customers").alias("retention_pct"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))


def yearly_segments(counted: DataFrame, tiles: int = 5) -> DataFrame:
    """(year, customer_id, segment, first_year): each buyer's RFM segment as it stood at the end of every calendar year.

    Sales are summed per customer and year once and carried forward. All years are ranked together in ranges, so no task
    holds a year's customers.
    """
    sums = counted.where("sale_date is not null").groupBy("customer_id", F.year("sale_date").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_local").cast(MONEY).alias("revenue"), F.max("sale_date").alias("last_day"))
    sums = sums.persist()
    # One row per calendar year.
    span = sums.agg(F.min("year").alias("first"), F.max("year").alias("last")).select(F.explode(F.sequence("first", "last")).alias("year"))
    upto = Window.orderBy("year")
    as_of = span.join(sums.groupBy("year").agg(F.max("last_day").alias("day")), "year", "left").select("year", F.max("day").over(upto).alias("as_of"))

    so_far = Window.partitionBy("customer_id").orderBy("year")
    state = sums.select(
        "customer_id", "year", F.sum("lines").over(so_far).alias("frequency"), F.sum("revenue").over(so_far).alias("monetary"), F.max("last_day").over(so_far).alias("last_day"),
        F.first("year").over(so_far).alias("first_year"), (F.lead("year").over(so_far) - 1).alias("until"))
    last = sums.agg(F.max("year")).scalar()
    held = state.withColumn("year", F.explode(F.sequence("year", F.coalesce("until", last)))).join(F.broadcast(as_of), "year").select(
        "year", "customer_id", "first_year", "frequency", "monetary", F.datediff("as_of", "last_day").alias("recency"))
    sizes = held.groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.select("year", "n", (F.sum("n").over(upto) - F.col("n")).alias("before"))
    scored = held
    for value in ("recency", "frequency", "monetary"):
        ranked = global_order(held.select("year", "customer_id", value), [F.col("year").asc(), F.col(value).asc(), F.col("customer_id").asc()], rank_col="rank")
        tile = ranked.join(F.broadcast(sizes), "year").select("year", F.col("customer_id").alias("_id"), ntile_from_rank(F.col("rank") - F.col("before"), F.col("n"), tiles).alias(value[0]))
        scored = scored.join(tile.withColumnRenamed("year", "_year"), (F.col("year") == F.col("_year")) & F.col("customer_id").eqNullSafe(F.col("_id"))).drop("_year", "_id")
    return scored.select("year", "customer_id", rfm_segment(tiles + 1 - F.col("r"), F.col("f"), F.col("m")).alias("segment"), "first_year")


def segment_migration(counted: DataFrame) -> DataFrame:
    """Customers per segment at the end of a year and of the year before, from the second year on; newcomers come from ``none``."""
    by_year = yearly_segments(counted)
    before = F.lag("segment").over(Window.partitionBy("customer_id").orderBy("year"))
    first = by_year.agg(F.min("year")).scalar()
    moves = by_year.select("year", F.coalesce(before, F.lit("none")).alias("from_segment"), F.col("segment").alias("to_segment")).where(F.col("year") > first)
    counts = moves.groupBy("year", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
    return counts.withColumn("share_pct", pct("customers", F.sum("customers").over(Window.partitionBy("year", "from_segment"))))


def revenue_bridge(counted: DataFrame, products: DataFrame) -> DataFrame:
    """Per year and category: last year's dollar revenue, what volume, prices, new and dropped products changed, and this year's.

    A product with units in both years counts under volume and price, any other one as new or dropped. The four effects add up
    to the change. Unknown products form a category of their own, null.
    """
    sums = counted.where("sale_date is not null").groupBy("product_id", F.year("sale_date").alias("year")).agg(F.sum("quantity").alias("units"), F.sum("total_usd").alias("revenue"))
    sums = sums.persist()
    years = sums.agg(F.min("year").alias("first"), F.max("year").alias("last"))
    none = F.lit(None)
    now = sums.select("product_id", "year", "units", "revenue", none.alias("units_0"), none.alias("revenue_0"))
    then = sums.select("product_id", F.col("year") + 1, none, none, "units", "revenue")
    pairs = now.union(then).groupBy("product_id", "year").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("units", "revenue", "units_0", "revenue_0")])
    kept = pairs.join(F.broadcast(years), (F.col("year") > F.col("first")) & (F.col("year") <= F.col("last")))
    categories = products.groupBy("product_id").agg(F.min("category").alias("category"))
    both = (F.col("units") > 0) & (F.col("units_0") > 0)
    price_0 = F.col("revenue_0").cast("double") / F.when(both, F.col("units_0"))
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)
    effect = lambda c: F.coalesce(F.sum(F.when(both, c)), F.lit(0.0))
    return kept.join(categories, "product_id", "left").groupBy("year", "category").agg(
        money(F.col("revenue_0")).alias("prior_revenue"), effect((F.col("units") - F.col("units_0")) * price_0).alias("volume_effect"),
        effect(F.col("revenue").cast("double") - F.col("units") * price_0).alias("price_effect"), money(F.when(~both, F.col("revenue"))).alias("new_products"),
        money(F.when(~both, -F.col("revenue_0"))).alias("dropped_products"), money(F.col("revenue")).alias("revenue"))

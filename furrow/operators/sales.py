"""Sales analytics: enriched dimensions, period totals, rankings and mixes.

Inputs are current sale lines (see :mod:`furrow.operators.staging`).
Aggregations run before joins wherever the result allows it, so a join meets
one row per customer or product instead of every sale line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.columns import clean_text, norm_status, pct, ratio, season_of
from furrow.operators.ranking import global_order
from furrow.operators.staging import is_counted, match_territory

MONEY = "decimal(28,2)"
# Product categories of the catalogue, in the order of the region x category report.
CATEGORIES = ("Fertilizantes", "Semillas", "Agroquimicos", "Maquinaria", "Riego", "Veterinaria")


def _money(col) -> F.Column:
    return F.coalesce(col, F.lit(0)).cast(MONEY)


def customer_summary(customers: DataFrame, current: DataFrame, vip_tiers: Sequence[str] = ("A", "B"),
                     vip_idle_days: int = 365) -> DataFrame:
    """Every customer with transactions, counted revenue, purchase dates, idle days, VIP flag."""
    as_of = current.agg(F.max("sale_date")).scalar()
    per = current.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("transactions"),
        F.sum(F.when(is_counted(), F.col("total_local"))).alias("revenue"),
        F.min("sale_date").alias("first_purchase"), F.max("sale_date").alias("last_purchase"))
    idle = F.datediff(as_of, F.col("last_purchase"))
    return (customers.select("customer_id", "tier", "active").join(per, "customer_id", "left")
            .select("customer_id", "tier",
                    F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
                    _money(F.col("revenue")).alias("revenue"), "first_purchase", "last_purchase",
                    idle.cast("int").alias("idle_days"),
                    F.coalesce(F.col("tier").isin(*vip_tiers) & F.col("active") & (idle <= vip_idle_days),
                               F.lit(False)).alias("is_vip")))


def product_abc(products: DataFrame, counted: DataFrame, a_cut: float = 0.70, b_cut: float = 0.90) -> DataFrame:
    """Products ranked by counted revenue with share, cumulative share and ABC class.

    Every catalogue product appears, plus unknown product ids that have
    lines. The running share includes the product itself; unsold products
    are always class C. The rank is computed with a range-partitioned global
    order, not a single-partition window.
    """
    sold = counted.groupBy("product_id").agg(
        F.sum("total_local").alias("_rev"), F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice_no").alias("transactions"))
    allp = products.select("product_id").join(sold, "product_id", "full")
    allp = allp.select("product_id", _money(F.col("_rev")).alias("revenue"), F.col("_rev").isNull().alias("_unsold"),
                       F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                       F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"))
    # One row per product, read several times by the ranking: kept rather than recomputed from the lines.
    allp = allp.persist()
    total = counted.agg(F.sum("total_local")).scalar()
    ranked = global_order(allp, [F.col("revenue").desc(), F.col("product_id").asc()],
                          running={"_cum": F.col("revenue")}, rank_col="rank")
    share = ratio(F.col("revenue"), total)
    cum = ratio(F.col("_cum"), total)
    cls = (F.when(F.col("_unsold"), "C").when(cum <= a_cut, "A").when(cum <= b_cut, "B").otherwise("C"))
    return ranked.select("product_id", "revenue", "rank", share.alias("share"), cum.alias("cum_share"),
                         cls.alias("abc_class"), "customers", "transactions")


def product_summary(products: DataFrame, providers: DataFrame, counted: DataFrame,
                    abc: DataFrame) -> DataFrame:
    """Every product with provider, units, revenue, margin, mean price, margin share and ABC class."""
    per = counted.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum("total_local").alias("revenue"),
        F.sum("margin_local").alias("margin"), F.avg(F.col("unit_price_local").cast("double")).alias("mean_price"))
    prov = F.broadcast(providers.select("provider_id", F.col("name").alias("provider_name")))
    out = (products.select("product_id", "provider_id").join(prov, "provider_id", "left")
           .join(per, "product_id", "left").join(abc.select("product_id", "abc_class"), "product_id", "left"))
    return out.select("product_id", "provider_name",
                      F.coalesce("units", F.lit(0)).cast("long").alias("units"),
                      _money(F.col("revenue")).alias("revenue"), F.col("margin").cast(MONEY).alias("margin"),
                      "mean_price", pct(F.col("margin"), F.col("revenue")).alias("margin_pct"),
                      F.coalesce("abc_class", F.lit("C")).alias("abc_class"))


def seller_summary(sellers: DataFrame, counted: DataFrame) -> DataFrame:
    """Per seller: sales, customers, revenue, margin, ticket, last sale, rank in the branch."""
    per = counted.filter(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        F.count_distinct("invoice_no").alias("sales"), F.count_distinct("customer_id").alias("customers"),
        F.sum("total_local").alias("revenue"), F.sum("margin_local").alias("margin"),
        F.max("sale_date").alias("last_sale"))
    base = sellers.select("seller_id", "branch_id").join(per, "seller_id", "left")
    base = base.select("seller_id", "branch_id", F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
                       F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                       _money(F.col("revenue")).alias("revenue"), F.col("margin").cast(MONEY).alias("margin"),
                       "last_sale")
    w = Window.partitionBy("branch_id").orderBy(F.col("revenue").desc())
    return base.select("seller_id", "branch_id", "sales", "customers", "revenue", "margin",
                       ratio(F.col("revenue"), F.col("sales")).alias("mean_ticket"), "last_sale",
                       F.rank().over(w).cast("int").alias("branch_rank"))


def local_per_usd(quote: F.Column) -> F.Column:
    """A line's exchange rate: the day's quote, else the ratio of its own unit prices."""
    return F.when(quote.isNotNull() & (quote != 0), quote).otherwise(ratio(F.col("unit_price_local"), F.col("unit_price_usd")))


def sales_wide(current: DataFrame, customers: DataFrame, products: DataFrame, facilities: DataFrame,
               sellers: DataFrame, fx: DataFrame) -> DataFrame:
    """Sale lines with customer, product, branch and seller attributes and dollar revenue.

    The rate is the official quote of the sale day, else the line's own
    local / dollar unit price ratio. Facilities, sellers and quotes are
    small fixed tables and are broadcast; customers and products are left to
    the optimizer, which broadcasts them when their size allows.
    """
    branches = facilities.filter(norm_status("kind") == "branch").select(
        F.col("facility_id").alias("branch_id"), F.col("name").alias("branch_name"))
    sel = sellers.select("seller_id", F.col("last_name").alias("seller_last_name"))
    quotes = fx.select(F.col("quote_date").alias("sale_date"), F.col("official_rate").cast("double").alias("_q"))
    out = (current.join(customers.select("customer_id", "tier", "segment"), "customer_id", "left")
           .join(products.select("product_id", "category"), "product_id", "left")
           .join(F.broadcast(branches), "branch_id", "left").join(F.broadcast(sel), "seller_id", "left")
           .join(F.broadcast(quotes), "sale_date", "left"))
    rate = local_per_usd(F.col("_q"))
    return out.select("line_id", "sale_date", "customer_id", "tier", "segment", "product_id", "category",
                      "branch_name", "seller_last_name", "total_local", rate.alias("rate"),
                      ratio(F.col("total_local"), rate).alias("revenue_usd"),
                      F.when(F.col("margin_local").isNotNull(), pct(F.col("margin_local"), F.col("total_local")))
                      .alias("line_margin_pct"))


def daily_sales(current: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Daily totals by branch, category, segment, channel and status (all statuses)."""
    lines = (current.join(products.select("product_id", "category"), "product_id", "left")
             .join(customers.select("customer_id", "segment"), "customer_id", "left"))
    total, margin = F.col("total_local"), F.col("margin_local")
    line_ratio = F.when((total != 0) & margin.isNotNull(), margin.cast("double") / total.cast("double"))
    keys = ["sale_date", "branch_id", "category", "segment",
            F.lower(clean_text("channel")).alias("channel"), norm_status("status").alias("status")]
    agg = lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"),
        F.sum("total_local").cast(MONEY).alias("revenue"), F.sum("margin_local").cast(MONEY).alias("margin"),
        F.count_distinct("invoice_no").alias("_inv"), F.avg(F.col("discount_pct").cast("double")).alias("mean_discount"),
        F.avg(line_ratio).alias("mean_margin_ratio"))
    return agg.select("sale_date", "branch_id", "category", "segment", "channel", "status", "lines", "units",
                      "revenue", "margin", ratio(F.col("revenue"), F.col("_inv")).alias("mean_ticket"),
                      "mean_discount", "mean_margin_ratio")


def _month_index(date_col: str) -> F.Column:
    return F.year(date_col) * 12 + F.month(date_col) - 1


def monthly_growth(current: DataFrame) -> DataFrame:
    """Month x branch totals with year-over-year and month-over-month growth.

    The prior period is found with a range frame on a month index, so a
    missing month yields null instead of comparing with the wrong month.
    """
    counted = is_counted()
    agg = current.groupBy(F.trunc("sale_date", "month").alias("month"), "branch_id").agg(
        F.count_distinct("invoice_no").alias("sales"), F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_id").alias("products"),
        F.sum(F.when(counted, F.col("quantity"))).cast("long").alias("units"),
        F.sum(F.when(counted, F.col("total_local"))).alias("revenue"),
        F.sum(F.when(counted, F.col("margin_local"))).cast(MONEY).alias("margin"),
        F.count_distinct(F.when(counted, F.col("invoice_no"))).alias("_cinv"))
    agg = agg.withColumn("_mi", _month_index("month"))
    w = Window.partitionBy("branch_id").orderBy("_mi")
    prev12 = F.first("revenue").over(w.rangeBetween(-12, -12))
    prev1 = F.first("revenue").over(w.rangeBetween(-1, -1))

    def growth(prev):
        return F.when(prev > 0, F.lit(100.0) * (F.col("revenue").cast("double") / prev.cast("double") - 1))

    return agg.select("month", "branch_id", "sales", "customers", "products", "units",
                      F.col("revenue").cast(MONEY).alias("revenue"), "margin",
                      ratio(F.col("revenue"), F.col("_cinv")).alias("ticket"),
                      growth(prev12).alias("yoy_pct"), growth(prev1).alias("mom_pct"))


def customer_regions(customers: DataFrame, territories: DataFrame) -> DataFrame:
    """customer_id with territory_code and macro_region (OTHER when unmatched)."""
    m = match_territory(customers.select("customer_id", "territory_name"), territories, extra=["macro_region"])
    return m.select("customer_id", "territory_code", F.coalesce("macro_region", F.lit("OTHER")).alias("macro_region"))


def sales_mix(counted: DataFrame, regions: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue by year, macro-region, category and season with year share and revenue per customer.

    Lines are first summed per customer, product, year and season, so the
    joins to the customer and product tables meet a bounded number of rows
    per customer however many lines one customer holds.
    """
    per = counted.groupBy("customer_id", "product_id", F.year("sale_date").alias("year"),
                          season_of("sale_date").alias("season")).agg(F.sum("total_local").alias("total_local"))
    lines = (per.join(regions.select("customer_id", "macro_region"), "customer_id", "left")
             .join(products.select("product_id", "category"), "product_id", "left"))
    agg = lines.groupBy("year", F.coalesce("macro_region", F.lit("OTHER")).alias("macro_region"),
                        "category", "season").agg(
        F.sum("total_local").cast(MONEY).alias("revenue"), F.count_distinct("customer_id").alias("customers"))
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return agg.select("year", "macro_region", "category", "season", "revenue", "customers",
                      pct(F.col("revenue"), year_total).alias("year_share_pct"),
                      ratio(F.col("revenue"), F.col("customers")).alias("revenue_per_customer"))


def seasonality_index(counted: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and calendar month: revenue over all years and mean seasonal index.

    The index of a month in a year is month revenue / (year revenue / 12);
    years with revenue in the category each contribute one index per month,
    zero for months without sales.
    """
    lines = counted.join(products.select("product_id", "category"), "product_id", "left")
    monthly = lines.groupBy("category", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.sum("total_local").alias("_mrev"))
    yearly = monthly.groupBy("category", "year").agg(F.sum("_mrev").alias("_yrev")).filter(F.col("_yrev") > 0)
    grid = yearly.select(F.col("category").alias("_gcat"), F.col("year").alias("_gyear"), "_yrev",
                         F.explode(F.sequence(F.lit(1), F.lit(12))).alias("_gmonth"))
    m = monthly.select(F.col("category").alias("_mcat"), F.col("year").alias("_myear"),
                       F.col("month").alias("_mmonth"), F.col("_mrev").alias("_mr"))
    cond = ((F.col("_gcat").eqNullSafe(F.col("_mcat"))) & (F.col("_gyear") == F.col("_myear"))
            & (F.col("_gmonth") == F.col("_mmonth")))
    full = grid.join(m, cond, "left").select(
        F.col("_gcat").alias("category"), F.col("_gmonth").alias("month"), "_yrev",
        F.coalesce(F.col("_mr"), F.lit(0)).alias("_mrev"))
    index = F.col("_mrev").cast("double") / (F.col("_yrev").cast("double") / 12.0)
    return full.groupBy("category", "month").agg(F.sum("_mrev").cast(MONEY).alias("revenue"),
                                                 F.avg(index).alias("mean_index"))


def seller_quarter_performance(current: DataFrame) -> DataFrame:
    """Per seller, branch and quarter: counted totals, close rate and ratio to the branch mean."""
    c = is_counted()
    agg = current.filter(F.col("seller_id").isNotNull()).groupBy(
        "seller_id", "branch_id", F.trunc("sale_date", "quarter").alias("quarter")).agg(
        F.count_distinct(F.when(c, F.col("invoice_no"))).alias("sales"),
        F.count_distinct(F.when(c, F.col("customer_id"))).alias("customers"),
        F.sum(F.when(c, F.col("total_local"))).alias("_rev"),
        F.sum(F.when(c, F.col("margin_local"))).cast(MONEY).alias("margin"),
        F.avg(F.when(c, F.col("discount_pct").cast("double"))).alias("mean_discount"),
        F.count(F.when(c, F.lit(1))).alias("_clines"), F.count(F.lit(1)).alias("_lines"))
    rev = _money(F.col("_rev"))
    branch_mean = F.avg(rev).over(Window.partitionBy("branch_id", "quarter"))
    return agg.select("seller_id", "branch_id", "quarter", "sales", "customers", rev.alias("revenue"),
                      ratio(rev, F.col("sales")).alias("ticket"), "margin", "mean_discount",
                      ratio(F.col("_clines"), F.col("_lines")).alias("close_rate"),
                      ratio(rev, branch_mean).alias("branch_ratio"))


def customer_pareto(counted: DataFrame) -> DataFrame:
    """Customers ranked by counted revenue with share, cumulative share, percentile and band."""
    # One row per customer, read several times by the ranking: kept rather than recomputed from the lines.
    per = counted.groupBy("customer_id").agg(F.sum("total_local").cast(MONEY).alias("revenue")).persist()
    total = per.agg(F.sum("revenue")).scalar()
    n = per.agg(F.count(F.lit(1))).scalar()
    ranked = global_order(per, [F.col("revenue").desc(), F.col("customer_id").asc()],
                          running={"_cum": F.col("revenue")}, rank_col="rank")
    cum = pct(F.col("_cum"), total)
    band = (F.when(cum <= 50, "top_50").when(cum <= 70, "top_70").when(cum <= 80, "top_80")
            .when(cum <= 90, "top_90").otherwise("long_tail"))
    percentile = F.when(n == 1, F.lit(1.0)).otherwise(F.lit(1.0) - (F.col("rank") - 1) / (n - 1))
    return ranked.select("customer_id", "revenue", "rank", pct(F.col("revenue"), total).alias("share_pct"),
                         cum.alias("cum_pct"), percentile.alias("percentile"), band.alias("band"))


def revenue_concentration(counted: DataFrame, top_n: int = 5, top_share: float = 0.2,
                          deciles: int = 10) -> DataFrame:
    """HHI, top-n share, top-share share and share per decile of customer revenue."""
    per = counted.groupBy("customer_id").agg(F.sum("total_local").alias("revenue")).persist()
    total = per.agg(F.sum("revenue")).scalar()
    n = per.agg(F.count(F.lit(1))).scalar()
    ranked = global_order(per, [F.col("revenue").desc(), F.col("customer_id").asc()], rank_col="_r")
    share = ratio(F.col("revenue"), total)
    top_k = F.greatest(F.lit(1), F.floor(n * F.lit(top_share)))
    decile = F.ceil(F.lit(deciles) * F.col("_r") / n).cast("int")
    metrics = [F.sum(share * share).alias("hhi"),
               F.sum(F.when(F.col("_r") <= top_n, share).otherwise(0.0)).alias("top5_share"),
               F.sum(F.when(F.col("_r") <= top_k, share).otherwise(0.0)).alias("top20pct_share")]
    metrics += [F.sum(F.when(decile == d, share).otherwise(0.0)).alias(f"decile_{d}") for d in range(1, deciles + 1)]
    wide = ranked.agg(*metrics)
    names = ["hhi", "top5_share", "top20pct_share"] + [f"decile_{d}" for d in range(1, deciles + 1)]
    return wide.select(F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), F.col(k).alias("value"))
                                           for k in names])).alias("_m")).select("_m.metric", "_m.value")


def currency_conversion(current: DataFrame, fx: DataFrame) -> DataFrame:
    """Each line at the sale day's official and parallel rates, with commodity prices.

    Only a quote of the same day is used; the quotes table is small and
    fixed, so it is broadcast.
    """
    q = fx.select(F.col("quote_date").alias("sale_date"), "official_rate", "parallel_rate", "soy_usd_t", "urea_usd_t")
    out = current.select("line_id", "sale_date", "total_local").join(F.broadcast(q), "sale_date", "left")
    return out.select("line_id", "sale_date", "total_local", "official_rate", "parallel_rate",
                      ratio(F.col("total_local"), F.col("official_rate")).alias("usd_official"),
                      ratio(F.col("total_local"), F.col("parallel_rate")).alias("usd_parallel"),
                      "soy_usd_t", "urea_usd_t")


def discount_profile(counted: DataFrame) -> DataFrame:
    """Per branch and year: ticket mean and one-deviation band, discount share and impact."""
    year = F.year("sale_date").alias("year")
    tickets = counted.groupBy("branch_id", year, "invoice_no").agg(F.sum("total_local").alias("_ticket"))
    t = tickets.groupBy("branch_id", "year").agg(
        F.avg(F.col("_ticket").cast("double")).alias("mean_ticket"),
        F.stddev_samp(F.col("_ticket").cast("double")).alias("ticket_stddev"))
    d = counted.groupBy("branch_id", year).agg(
        F.avg(F.col("discount_pct").cast("double")).alias("mean_discount"),
        ratio(F.count(F.when(F.col("discount_pct") > 0, F.lit(1))), F.count(F.lit(1))).alias("discounted_share"),
        F.sum(F.col("total_local").cast("double") * F.col("discount_pct").cast("double")).alias("impact"))
    j = t.join(d, ["branch_id", "year"])
    return j.select("branch_id", "year", "mean_ticket", "ticket_stddev",
                    (F.col("mean_ticket") - F.col("ticket_stddev")).alias("band_low"),
                    (F.col("mean_ticket") + F.col("ticket_stddev")).alias("band_high"),
                    "mean_discount", "discounted_share", "impact")


def kpi_cards(counted: DataFrame, products: DataFrame) -> DataFrame:
    """Seven headline figures as (kpi, value, unit) rows, from one pass over the lines."""
    has_m = F.col("margin_local").isNotNull()
    active = products.agg(F.count(F.when(F.col("active"), F.lit(1)))).scalar()
    wide = counted.agg(
        F.sum("total_local").cast("double").alias("revenue_local"),
        F.sum("total_usd").cast("double").alias("revenue_usd"),
        F.count_distinct("invoice_no").cast("double").alias("transactions"),
        F.count_distinct("customer_id").cast("double").alias("customers"),
        pct(F.sum(F.when(has_m, F.col("margin_local"))), F.sum(F.when(has_m, F.col("total_local")))).alias("mean_margin_pct"))
    wide = wide.withColumn("mean_ticket", ratio(F.col("revenue_local"), F.col("transactions")))
    wide = wide.withColumn("active_products", active.cast("double"))
    cards = [("revenue_local", "local"), ("revenue_usd", "usd"), ("transactions", "count"), ("customers", "count"),
             ("mean_ticket", "local"), ("mean_margin_pct", "pct"), ("active_products", "count")]
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("kpi"), F.col(k).alias("value"), F.lit(u).alias("unit")) for k, u in cards
    ])).alias("_k")).select("_k.kpi", "_k.value", "_k.unit")


def annual_kpis(counted: DataFrame, customers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per year: revenue, margin share, buyers, total customers, OTIF and net churn of buyers."""
    yearly = counted.groupBy(F.year("sale_date").alias("year")).agg(
        F.sum("total_local").cast(MONEY).alias("revenue"), F.sum("margin_local").alias("_margin"),
        F.count_distinct("customer_id").alias("buyers"))
    lo = yearly.agg(F.min("year")).scalar()
    hi = yearly.agg(F.max("year")).scalar()
    # Each customer counts in every year from joining until the year before leaving,
    # clipped to the years with sales, so the explode is bounded by that span.
    start = F.greatest(F.col("join_year"), lo)
    end = F.least(F.coalesce(F.col("leave_year") - 1, hi), hi)
    member = customers.select(F.explode(F.when(start <= end, F.sequence(start, end))
                                        .otherwise(F.array().cast("array<int>"))).alias("year"))
    totals = member.groupBy("year").agg(F.count(F.lit(1)).alias("total_customers"))
    s = norm_status("status")
    ship = shipments.groupBy(F.year("dispatch_date").alias("year")).agg(
        F.count(F.when((s == "entregado") & (F.col("actual_days") <= F.col("planned_days")), F.lit(1))).alias("_ok"),
        F.count(F.when(s != "devuelto", F.lit(1))).alias("_base"))
    j = yearly.join(totals, "year", "left").join(ship, "year", "left")
    prev = F.first("buyers").over(Window.orderBy("year").rangeBetween(-1, -1))
    churn = F.greatest(F.lit(0.0), (prev - F.col("buyers")).cast("double") / prev)
    return j.select("year", "revenue", pct(F.col("_margin"), F.col("revenue")).alias("margin_pct"), "buyers",
                    F.coalesce("total_customers", F.lit(0)).cast("long").alias("total_customers"),
                    pct(F.col("_ok"), F.col("_base")).alias("otif_pct"),
                    F.when(prev > 0, churn).alias("net_churn"))


def region_category_matrix(counted: DataFrame, regions: DataFrame, products: DataFrame,
                           categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Counted revenue with macro-regions as rows and the given categories as columns.

    Lines are summed per customer and product before the joins.
    """
    per = counted.groupBy("customer_id", "product_id").agg(F.sum("total_local").alias("total_local"))
    lines = (per.join(products.select("product_id", "category"), "product_id", "inner")
             .join(regions.select("customer_id", "macro_region"), "customer_id", "left")
             .withColumn("macro_region", F.coalesce("macro_region", F.lit("OTHER"))))
    wide = lines.groupBy("macro_region").pivot("category", list(categories)).agg(F.sum("total_local"))
    cols = [_money(F.col(c)).alias(c) for c in categories]
    total = sum((_money(F.col(c)) for c in categories), F.lit(0)).cast(MONEY)
    return wide.select("macro_region", *cols, total.alias("total"))


def target_status(counted: DataFrame, budgets: DataFrame, amber: float = 90.0, red: float = 80.0) -> DataFrame:
    """Monthly and year-to-date revenue per branch against budget, with red, amber and green flags.

    Every branch month with counted lines or a budget has a row; several budget
    rows of a month add up. A percentage and its flag are null where the target isn't above 0.
    """
    sold = counted.groupBy("branch_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("total_local").alias("revenue"), F.lit(0).cast("decimal(28,2)").alias("target"))
    planned = budgets.groupBy("branch_id", F.trunc("month", "month").alias("month")).agg(
        F.lit(0).cast("decimal(28,2)").alias("revenue"), F.sum("target_local").alias("target"))
    months = sold.unionByName(planned).groupBy("branch_id", "month").agg(
        *[_money(F.sum(c)).alias(c) for c in ("revenue", "target")])
    so_far = (Window.partitionBy("branch_id", F.year("month")).orderBy("month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = months.select("*", *[F.sum(c).over(so_far).cast(MONEY).alias(f"ytd_{c}") for c in ("revenue", "target")])

    def reached(revenue: str, target: str) -> F.Column:
        return F.when(F.col(target) > 0, pct(revenue, target))

    def flag(share: str) -> F.Column:
        return (F.when(F.col(share) < red, "red").when(F.col(share) < amber, "amber")
                .when(F.col(share).isNotNull(), "green"))

    return (both.withColumn("target_pct", reached("revenue", "target"))
            .withColumn("ytd_pct", reached("ytd_revenue", "ytd_target"))
            .select("branch_id", "month", "revenue", "target", "target_pct", flag("target_pct").alias("status"),
                    "ytd_revenue", "ytd_target", "ytd_pct", flag("ytd_pct").alias("ytd_status")))


def falling_sales(monthly: DataFrame) -> DataFrame:
    """``monthly`` (month, branch_id, yoy_pct, ...) with ``falling``: below the year before two months running.

    The previous month is found by calendar, not by row.
    """
    month = F.year("month") * 12 + F.month("month")
    before = F.first("yoy_pct").over(Window.partitionBy("branch_id").orderBy(month).rangeBetween(-1, -1))
    return monthly.withColumn("falling", F.coalesce((F.col("yoy_pct") < 0) & (before < 0), F.lit(False)))


def month_year_matrix(counted: DataFrame) -> DataFrame:
    """Counted revenue with years as rows and calendar months as columns m01 to m12, plus the year's total."""
    cells = [_money(F.sum(F.when(F.month("sale_date") == m, F.col("total_local")))).alias(f"m{m:02d}") for m in range(1, 13)]
    return counted.groupBy(F.year("sale_date").alias("year")).agg(*cells, _money(F.sum("total_local")).alias("total"))


def customer_category_margin(counted: DataFrame, products: DataFrame, top: int = 50,
                             categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Margin % per product category of the ``top`` customers by revenue; ties go to the smaller customer_id.

    Lines without a margin count towards revenue only. Lines are summed per customer and
    product before they meet the catalogue.
    """
    has_margin = F.when(F.col("margin_local").isNotNull(), F.col("total_local"))
    per = counted.groupBy("customer_id", "product_id").agg(
        F.sum("total_local").alias("_total"), F.sum("margin_local").alias("_margin"), F.sum(has_margin).alias("_base"))
    lines = per.join(products.select("product_id", "category"), "product_id", "left")

    def of(category: str, value: str) -> F.Column:
        return F.sum(F.when(F.col("category") == category, F.col(value)))

    best = (lines.groupBy("customer_id")
            .agg(_money(F.sum("_total")).alias("revenue"), *[pct(of(c, "_margin"), of(c, "_base")).alias(c) for c in categories])
            .orderBy(F.desc("revenue"), "customer_id").limit(top))
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), "customer_id"))  # over ``top`` rows
    return best.select("customer_id", rank.alias("rank"), "revenue", *categories)

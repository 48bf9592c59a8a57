"""Customer analytics: RFM, churn risk, flows, repeat buying and category breadth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.columns import clean_text, pct, ratio
from furrow.operators.ranking import global_ntile

MONEY = "decimal(28,2)"


def rfm_base(counted: DataFrame, as_of=None) -> DataFrame:
    """Per customer: recency (days from ``as_of``), frequency (lines), monetary, first and last purchase.

    ``as_of`` defaults to the latest counted sale date, as a scalar subquery.
    """
    if as_of is None:
        as_of = counted.agg(F.max("sale_date")).scalar()
    per = counted.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_purchase"), F.min("sale_date").alias("first_purchase"),
        F.count_distinct("line_id").alias("frequency"), F.sum("total_local").cast(MONEY).alias("monetary"))
    return per.withColumn("recency", F.datediff(F.lit(as_of) if not isinstance(as_of, F.Column) else as_of,
                                                F.col("last_purchase")).cast("int"))


def rfm_segment(r, f, m) -> F.Column:
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
            .when((r >= 4) & (f >= 3), "Loyal")
            .when((r >= 3) & (f >= 3) & (m >= 3), "Potential Loyalists")
            .when((r >= 4) & (f <= 2), "New")
            .when((r >= 3) & (f <= 2) & (m >= 3), "Promising")
            .when((r <= 2) & (f >= 4) & (m >= 4), "Can't Lose")
            .when((r <= 2) & (f >= 3) & (m >= 3), "At Risk")
            .when((r <= 2) & (f <= 2) & (m >= 3), "Hibernating")
            .when((r <= 1) & (f <= 1), "Lost")
            .otherwise("Needs Attention"))


def _action(r, f, m) -> F.Column:
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "retain")
            .when((r <= 2) & (f >= 3) & (m >= 3), "reactivate")
            .when(r <= 1, "win back")
            .when((r >= 4) & (f <= 2), "develop")
            .otherwise("nurture"))


def rfm_segments(counted: DataFrame, as_of=None, tiles: int = 5) -> DataFrame:
    """RFM quintile scores, total, segment and action per customer.

    Quintiles are exact NTILEs over a total order (value, then customer id),
    computed with range-partitioned global ranks.
    """
    # One row per customer, read by three rankings and the join back: kept rather than recomputed.
    base = rfm_base(counted, as_of).persist()
    key = F.col("customer_id").asc()
    ids = ["customer_id"]
    rq = global_ntile(base.select("customer_id", "recency"), [F.col("recency").asc(), key], tiles, "_rq", ids)
    fq = global_ntile(base.select("customer_id", "frequency"), [F.col("frequency").asc(), key], tiles, "f", ids)
    mq = global_ntile(base.select("customer_id", "monetary"), [F.col("monetary").asc(), key], tiles, "m", ids)
    scored = base.join(rq, "customer_id").join(fq, "customer_id").join(mq, "customer_id")
    scored = scored.withColumn("r", (F.lit(tiles + 1) - F.col("_rq")).cast("int"))
    r, f, m = F.col("r"), F.col("f"), F.col("m")
    return scored.select("customer_id", "recency", "frequency", "monetary", "r", "f", "m",
                         (r + f + m).cast("int").alias("rfm_total"), rfm_segment(r, f, m).alias("segment"),
                         _action(r, f, m).alias("action"), "first_purchase", "last_purchase")


def churn_candidates(rfm: DataFrame, counted: DataFrame, customers: DataFrame, as_of=None,
                     horizon: int = 365) -> DataFrame:
    """Customers at risk of leaving, with score, level, revenue at stake and action."""
    if as_of is None:
        as_of = counted.agg(F.max("sale_date")).scalar()
    y = F.year(F.lit(as_of) if not isinstance(as_of, F.Column) else as_of)
    yr = F.year("sale_date")
    rev = counted.groupBy("customer_id").agg(
        F.sum(F.when(yr == y - 1, F.col("total_local"))).alias("_rev1"),
        F.sum(F.when(yr == y - 2, F.col("total_local"))).alias("_rev2"))
    cust = customers.select("customer_id", "tier", "leave_year")
    base = rfm.join(cust, "customer_id", "inner").filter(
        F.col("leave_year").isNull() & ((F.col("r") <= 3) | (F.col("recency") >= horizon / 2)))
    base = base.join(rev, "customer_id", "left")
    rec, f = F.col("recency"), F.col("f")
    rev1 = F.coalesce(F.col("_rev1"), F.lit(0)).cast("double")
    rev2 = F.col("_rev2").cast("double")
    penalty = (F.when(rev2.isNull() | (rev2 == 0), 0.0).when(rev1 < 0.5 * rev2, 30.0)
               .when(rev1 < 0.8 * rev2, 15.0).otherwise(0.0))
    score = F.least(F.lit(40.0) * rec / horizon, F.lit(40.0)) + F.lit(30.0) * (5 - f) / 4 + penalty
    level = (F.when((rec >= horizon) & (f <= 2), "critical").when((rec >= 0.75 * horizon) & (f <= 3), "high")
             .when((rec >= 0.5 * horizon) | (f <= 2), "medium").otherwise("low"))
    span = F.greatest(F.year("last_purchase") - F.year("first_purchase"), F.lit(1))
    tier = F.col("tier")
    action = (F.when((tier == "A") & (rec >= 180), "urgent").when((tier == "B") & (rec >= 270), "high")
              .when(tier.isin("A", "B"), "vip_program").when(rec >= horizon, "reactivation").otherwise("monitor"))
    return base.select("customer_id", "tier", "recency", score.alias("score"), level.alias("level"),
                       (F.col("monetary").cast("double") / span).alias("at_stake"), action.alias("action"))


def customer_flow(counted: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month: first-time buyers, leavers (January of the leave year), net and running balance."""
    firsts = counted.groupBy("customer_id").agg(F.min("sale_date").alias("_first"))
    new = firsts.groupBy(F.trunc("_first", "month").alias("month")).agg(F.count(F.lit(1)).alias("new_customers"))
    leavers = (customers.filter(F.col("leave_year").isNotNull())
               .groupBy(F.make_date("leave_year", F.lit(1), F.lit(1)).alias("month"))
               .agg(F.count(F.lit(1)).alias("leavers")))
    j = new.join(leavers, "month", "full").select(
        "month", F.coalesce("new_customers", F.lit(0)).alias("new_customers"),
        F.coalesce("leavers", F.lit(0)).alias("leavers"))
    j = j.filter((F.col("new_customers") != 0) | (F.col("leavers") != 0))
    j = j.withColumn("net", F.col("new_customers") - F.col("leavers"))
    # One row per month: the running balance is over a short, bounded series.
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return j.select("month", F.col("new_customers").cast("long"), F.col("leavers").cast("long"),
                    F.col("net").cast("long"), F.sum("net").over(w).cast("long").alias("balance"))


def tier_churn_rate(customers: DataFrame, last_year: int = 2026) -> DataFrame:
    """Per tier and year: customers active at the year's start, leavers and churn rate."""
    first = customers.agg(F.min("join_year")).scalar()
    tiers = customers.select("tier").distinct()
    grid = tiers.select("tier", F.explode(F.sequence(first, F.lit(last_year))).alias("year"))
    start = F.col("join_year") + 1
    end = F.least(F.coalesce(F.col("leave_year"), F.lit(last_year)), F.lit(last_year))
    active = customers.select("tier", F.explode(F.when(start <= end, F.sequence(start, end))
                                                .otherwise(F.array().cast("array<int>"))).alias("year"))
    act = active.groupBy("tier", "year").agg(F.count(F.lit(1)).alias("active_at_start"))
    lv = (customers.filter(F.col("leave_year").isNotNull())
          .groupBy("tier", F.col("leave_year").alias("year")).agg(F.count(F.lit(1)).alias("leavers")))
    cond = ["tier", "year"]
    out = grid.join(act, cond, "left").join(lv, cond, "left")
    a = F.coalesce("active_at_start", F.lit(0)).cast("long")
    lvs = F.coalesce("leavers", F.lit(0)).cast("long")
    return out.select("tier", F.col("year").cast("int"), a.alias("active_at_start"), lvs.alias("leavers"),
                      ratio(lvs, a).alias("churn_rate"))


def repeat_purchase(counted: DataFrame, customers: DataFrame) -> DataFrame:
    """Per tier: buyers, days to second purchase, one-time share, active months, first-year revenue."""
    # One row per customer and day first, so that a customer with many lines is as light as any other.
    days = counted.groupBy("customer_id", "sale_date").agg(F.sum("total_local").alias("_total"))
    own = Window.partitionBy("customer_id")
    first, month = F.min("sale_date").over(own), F.trunc("sale_date", "month")
    marked = days.select("customer_id", "sale_date", "_total", first.alias("_first"),
                         (~month.eqNullSafe(F.lag(month).over(own.orderBy("sale_date")))).alias("_new_month"))
    per = marked.groupBy("customer_id", "_first").agg(
        F.min(F.when(F.col("sale_date") > F.col("_first"), F.col("sale_date"))).alias("_second"), F.count_if("_new_month").alias("_months"),
        F.sum(F.when(F.datediff("sale_date", "_first") < 365, F.col("_total")).otherwise(0)).alias("_fy")
    ).join(customers.select("customer_id", "tier"), "customer_id")
    return per.groupBy("tier").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.avg(F.datediff("_second", "_first").cast("double")).alias("mean_days_to_second"),
        ratio(F.count(F.when(F.col("_second").isNull(), F.lit(1))), F.count(F.lit(1))).alias("one_time_share"),
        F.avg(F.col("_months").cast("double")).alias("mean_active_months"),
        F.avg(F.col("_fy").cast("double")).alias("mean_first_year_revenue"))


def category_breadth(counted: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer: number and sorted list of categories bought (bounded by the catalogue's categories)."""
    pairs = counted.join(products.select("product_id", "category"), "product_id", "inner") \
        .select("customer_id", "category").distinct()
    per = pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("categories"),
                                           F.array_sort(F.collect_list("category")).alias("_list"))
    return per.select("customer_id", F.col("categories").cast("long"),
                      F.array_join("_list", ", ").alias("category_list"),
                      (F.col("categories") == 1).alias("single_category"))


def category_overlap(counted: DataFrame, products: DataFrame) -> DataFrame:
    """For every ordered pair of categories: customers buying both and share of the first's buyers.

    Customers are first reduced to their set of categories and counted per
    distinct set; pairs are then generated from the distinct sets only,
    weighted by how many customers hold each set, so no per-customer pairs
    are materialised.
    """
    pairs = counted.join(products.select("product_id", "category"), "product_id", "inner") \
        .select("customer_id", "category").distinct()
    sets = pairs.groupBy("customer_id").agg(F.array_sort(F.collect_list("category")).alias("_set"))
    weighted = sets.groupBy("_set").agg(F.count(F.lit(1)).alias("_w"))
    singles = weighted.select(F.explode("_set").alias("category"), "_w")
    buyers = singles.groupBy("category").agg(F.sum("_w").alias("_buyers"))
    both = weighted.select(F.explode("_set").alias("category_a"), "_set", "_w").select(
        "category_a", F.explode("_set").alias("category_b"), "_w").filter(F.col("category_a") != F.col("category_b"))
    both = both.groupBy("category_a", "category_b").agg(F.sum("_w").alias("both"))
    a = buyers.select(F.col("category").alias("category_a"), F.col("_buyers").alias("_ba"))
    b = buyers.select(F.col("category").alias("category_b"))
    grid = a.join(b, F.col("category_a") != F.col("category_b"))
    out = grid.join(both, ["category_a", "category_b"], "left")
    bth = F.coalesce("both", F.lit(0)).cast("long")
    return out.select("category_a", "category_b", bth.alias("both"), ratio(bth, F.col("_ba")).alias("share_of_a"))


def active_customers(counted: DataFrame, customers: DataFrame, long_days: int = 365, short_days: int = 90,
                     idle_days: int = 60) -> DataFrame:
    """Per branch of the customer: buyers in trailing windows, revenue per active, idle tier-A customers."""
    as_of = counted.agg(F.max("sale_date")).scalar()
    age = F.datediff(F.lit(as_of) if not isinstance(as_of, F.Column) else as_of, F.col("sale_date"))
    per = counted.groupBy("customer_id").agg(
        F.max("sale_date").alias("_last"),
        F.sum(F.when((age >= 0) & (age < long_days), F.col("total_local"))).alias("_rev_long"),
        F.max(F.when((age >= 0) & (age < long_days), F.lit(1))).alias("_in_long"),
        F.max(F.when((age >= 0) & (age < short_days), F.lit(1))).alias("_in_short"))
    cust = customers.select("customer_id", "branch_id", "tier").join(per, "customer_id", "left")
    idle = F.col("_last").isNull() | (F.datediff(F.lit(as_of) if not isinstance(as_of, F.Column) else as_of,
                                                 F.col("_last")) > idle_days)
    agg = cust.groupBy("branch_id").agg(
        F.count(F.when(F.col("_in_long") == 1, F.lit(1))).alias("active_365"),
        F.count(F.when(F.col("_in_short") == 1, F.lit(1))).alias("active_90"),
        F.sum("_rev_long").alias("_rev"),
        F.count(F.when((F.col("tier") == "A") & idle, F.lit(1))).alias("idle_tier_a"))
    return agg.select("branch_id", F.col("active_365").cast("long"), F.col("active_90").cast("long"),
                      ratio(F.col("_rev"), F.col("active_365")).alias("revenue_per_active"),
                      F.col("idle_tier_a").cast("long"))


def rfm_distribution(rfm: DataFrame) -> DataFrame:
    """Customers and revenue per segment, per R-F cell and per 30-day recency bin, in one pass."""
    total = rfm.agg(F.sum("monetary")).scalar()
    keyed = rfm.select(
        "monetary", "segment", F.concat_ws("-", F.col("r").cast("string"), F.col("f").cast("string")).alias("rf_cell"),
        (F.floor(F.col("recency") / 30) * 30).cast("long").cast("string").alias("recency_bin"))
    agg = keyed.groupingSets([["segment"], ["rf_cell"], ["recency_bin"]], "segment", "rf_cell", "recency_bin").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").cast(MONEY).alias("revenue"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 3, "segment").when(F.col("_gid") == 5, "rf_cell").otherwise("recency_bin"))
    value = F.when(F.col("_gid") == 3, F.col("segment")).when(F.col("_gid") == 5, F.col("rf_cell")).otherwise(
        F.col("recency_bin"))
    return agg.select(level.alias("level"), value.alias("group_value"), F.col("customers").cast("long"), "revenue",
                      ratio(F.col("revenue"), total).alias("revenue_share"))


def churn_features_frame(counted: DataFrame, customers: DataFrame, products: DataFrame,
                         territories: DataFrame, cutoff: str = "2025-12-31", horizon: int = 365) -> DataFrame:
    """One row per customer for churn modelling, with features before ``cutoff`` and the label after it.

    label = 1 when the customer has a leave year or buys nothing in the
    ``horizon`` days after the cutoff.
    """
    from furrow.operators.staging import match_territory

    cut = F.to_date(F.lit(cutoff))
    before = counted.filter(F.col("sale_date") <= cut)
    # Invoices and categories are counted from one row each, so one customer's many lines meet no join.
    with_margin = F.when(F.col("margin_local").isNotNull(), F.col("total_local"))
    invoices = before.groupBy("customer_id", "invoice_no").agg(
        F.max("sale_date").alias("_last"), F.min("sale_date").alias("_first"), F.count(F.lit(1)).alias("_lines"),
        F.sum("total_local").alias("_total"), F.sum("margin_local").alias("_m"), F.sum(with_margin).alias("_mtotal"),
        F.sum(F.col("discount_pct").cast("double")).alias("_discount"), F.count("discount_pct").alias("_discounts"))
    per = invoices.groupBy("customer_id").agg(
        F.datediff(cut, F.max("_last")).cast("int").alias("recency"), F.sum("_lines").alias("frequency"),
        F.sum("_total").cast(MONEY).alias("monetary"), (F.datediff(cut, F.min("_first")) / 365.25).alias("tenure_years"),
        F.count("invoice_no").alias("_inv"), ratio(F.sum("_discount"), F.sum("_discounts")).alias("mean_discount"),
        ratio(F.sum("_m"), F.sum("_mtotal")).alias("margin_ratio"))
    by_product = before.groupBy("customer_id", "product_id").agg(F.sum("total_local").alias("_rev"))
    top = (by_product.join(products.select("product_id", "category"), "product_id").where(F.col("category").isNotNull())
           .groupBy("customer_id", "category").agg(F.sum("_rev").alias("_rev"))
           .groupBy("customer_id").agg(F.count(F.lit(1)).alias("categories"), F.min_by("category", F.struct(-F.col("_rev"), "category")).alias("top_category")))
    after = counted.filter((F.col("sale_date") > cut) & (F.col("sale_date") <= F.date_add(cut, horizon))) \
        .select("customer_id").distinct().withColumn("_after", F.lit(1))
    cust = match_territory(customers.select("customer_id", "territory_name", "tier", "leave_year"), territories)
    out = per.join(cust, "customer_id").join(top, "customer_id", "left").join(after, "customer_id", "left")
    label = F.when(F.col("leave_year").isNotNull() | F.col("_after").isNull(), 1).otherwise(0)
    return out.select("customer_id", "recency", "frequency", "monetary", "tenure_years",
                      ratio(F.col("monetary"), F.col("_inv")).alias("mean_ticket"), "mean_discount",
                      "margin_ratio", F.coalesce("categories", F.lit(0)).cast("long").alias("categories"),
                      "top_category", "territory_code", "tier", label.cast("int").alias("label"))


def customer_mix_by_group(customers: DataFrame) -> DataFrame:
    """Customer count, active share, tiers and farm area per branch and per segment; each customer counts in both."""
    groups = F.array(F.struct(F.lit("branch").alias("kind"), F.col("branch_id").cast("string").alias("value")),
                     F.struct(F.lit("segment").alias("kind"), clean_text("segment").alias("value")))
    return (customers.select(F.explode(groups).alias("_group"), "active", "tier", "farm_area_ha")
            .groupBy(F.col("_group.kind").alias("group_kind"), F.col("_group.value").alias("group_value"))
            .agg(F.count(F.lit(1)).alias("total"), F.count_if("active").alias("active"),
                 *[F.count_if(F.col("tier") == t).alias(f"tier_{t.lower()}") for t in "ABCD"],
                 F.coalesce(F.sum("farm_area_ha"), F.lit(0)).cast("long").alias("farm_area_ha"))
            .select("group_kind", "group_value", "total", "active", pct("active", "total").alias("active_pct"),
                    *[f"tier_{t}" for t in "abcd"], "farm_area_ha"))

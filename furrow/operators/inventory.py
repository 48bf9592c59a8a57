"""Inventory and purchasing: latest stock, velocity, turnover, alerts and supplier figures.

Sales carry no depot, so product-level sales figures are credited to every
depot that stocks the product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.columns import norm_status, pct, ratio
from furrow.operators.staging import stock_state

MONEY = "decimal(28,2)"


def latest_snapshot(snapshots: DataFrame, keys=("product_id", "depot_id"), date_col: str = "snapshot_date") -> DataFrame:
    """Newest snapshot row per product and depot (date, product and depot identify a row)."""
    w = Window.partitionBy(*keys).orderBy(F.col(date_col).desc())
    return snapshots.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")


def sales_velocity(counted: DataFrame, days: int = 90, basis: str = "selling_days", as_of=None) -> DataFrame:
    """Units per day per product over the ``days`` days up to ``as_of``.

    ``basis='selling_days'`` divides by the days on which the product sold,
    ``basis='window'`` by the window length. ``as_of`` defaults to the
    latest counted sale date (a scalar subquery).
    """
    if as_of is None:
        as_of = counted.agg(F.max("sale_date")).scalar()
    as_of_c = as_of if isinstance(as_of, F.Column) else F.lit(as_of)
    age = F.datediff(as_of_c, F.col("sale_date"))
    recent = counted.filter((age >= 0) & (age < days))
    per = recent.groupBy("product_id").agg(F.sum("quantity").alias("_units"),
                                           F.count_distinct("sale_date").alias("_days"))
    den = F.col("_days") if basis == "selling_days" else F.lit(float(days))
    return per.select("product_id", (F.col("_units").cast("double") / den).alias("velocity"))


def replenishment_alerts(snapshots: DataFrame, counted: DataFrame, products: DataFrame, providers: DataFrame,
                         abc: DataFrame, import_lead_days: int = 30, domestic_lead_days: int = 7) -> DataFrame:
    """Items not in normal state at their latest snapshot, with cover, reorder point, order and priority."""
    latest = latest_snapshot(snapshots).withColumn("stock_state", stock_state())
    alerts = latest.filter(F.col("stock_state").isin("out", "below_minimum", "alert"))
    vel = sales_velocity(counted, basis="selling_days")
    imp = F.broadcast(providers.select("provider_id", (norm_status("kind") == "importer").alias("_imp")))
    prod = products.select("product_id", "provider_id").join(imp, "provider_id", "left")
    j = (alerts.join(vel, "product_id", "left").join(prod.select("product_id", "_imp"), "product_id", "left")
         .join(abc.select("product_id", "abc_class"), "product_id", "left"))
    v = F.coalesce(F.col("velocity"), F.lit(0.0))
    lead = F.when(F.coalesce(F.col("_imp"), F.lit(False)), import_lead_days).otherwise(domestic_lead_days)
    state = F.col("stock_state")
    prio = (F.when(state == "out", 1).when((state == "below_minimum") & (F.col("abc_class") == "A"), 2)
            .when((state == "below_minimum") & (F.col("abc_class") == "B"), 3)
            .when(state == "below_minimum", 4).otherwise(5))
    return j.select("product_id", "depot_id", "snapshot_date", "stock", "stock_state", v.alias("velocity"),
                    F.when(v > 0, F.col("stock") / v).alias("cover_days"),
                    F.when(v > 0, v * lead).otherwise(F.col("stock_min").cast("double")).alias("reorder_point"),
                    F.when(F.col("stock_max").isNotNull(), F.greatest(F.lit(0), F.col("stock_max") - F.col("stock")))
                    .cast("int").alias("order_qty"),
                    prio.cast("int").alias("priority"), "abc_class")


def stock_turnover(snapshots: DataFrame, counted: DataFrame) -> DataFrame:
    """Per product, depot and month: stock statistics, turnover, days of stock and class."""
    month = F.trunc("snapshot_date", "month").alias("month")
    stock = snapshots.groupBy("product_id", "depot_id", month).agg(
        F.avg(F.col("stock").cast("double")).alias("mean_stock"), F.min("stock").alias("min_stock"),
        F.max("stock").alias("max_stock"),
        pct(F.count(F.when(F.col("stock") < F.col("stock_min"), F.lit(1))), F.count(F.lit(1))).alias("below_min_pct"))
    units = counted.groupBy("product_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("quantity").alias("_u"))
    j = stock.join(units, ["product_id", "month"], "left")
    u = F.coalesce(F.col("_u"), F.lit(0)).cast("long")
    dim = F.dayofmonth(F.last_day("month"))
    turnover = F.when(F.col("mean_stock") != 0, u / F.col("mean_stock"))
    cls = (F.when(u == 0, "no_movement").when(turnover >= 2, "high").when(turnover >= 1, "medium")
           .when(turnover >= 0.5, "low").otherwise("slow"))
    return j.select("product_id", "depot_id", "month", "mean_stock", F.col("min_stock").cast("int"),
                    F.col("max_stock").cast("int"), "below_min_pct", u.alias("units"), turnover.alias("turnover"),
                    F.when(u != 0, F.col("mean_stock") / (u / dim)).alias("days_of_stock"), cls.alias("class"))


def stock_priority(snapshots: DataFrame, counted: DataFrame, abc: DataFrame, cover_default: float = 999.0,
                   as_of=None) -> DataFrame:
    """Per product and depot at the latest snapshot: cover, stock ratios, ABC class and risk priority."""
    latest = latest_snapshot(snapshots)
    vel = sales_velocity(counted, basis="window", as_of=as_of)
    j = latest.join(vel, "product_id", "left").join(abc.select("product_id", "abc_class"), "product_id", "left")
    v = F.coalesce(F.col("velocity"), F.lit(0.0))
    cover = F.when(v > 0, F.col("stock") / v).otherwise(F.lit(cover_default))
    prio = (F.when(F.col("stock") == 0, "out").when((F.col("abc_class") == "A") & (cover < 7), "urgent_a")
            .when(cover < 7, "urgent").when(F.col("stock") < F.col("stock_min"), "below_minimum")
            .when(cover < 15, "watch").otherwise("normal"))
    return j.select("product_id", "depot_id", "stock", v.alias("velocity"), cover.alias("cover_days"),
                    (F.col("stock") / (F.col("stock_min") + 1)).alias("min_ratio"),
                    (F.col("stock") / (F.col("stock_max") + 1)).alias("max_ratio"), "abc_class",
                    prio.alias("priority"), "stock_min", "stock_max", "snapshot_date")


def idle_capital(snapshots: DataFrame, turnover: DataFrame, abc: DataFrame) -> DataFrame:
    """Value in slow or unmoved stock by depot and ABC class, with its share of the depot's value."""
    latest = latest_snapshot(snapshots).withColumn("month", F.trunc("snapshot_date", "month"))
    j = (latest.join(turnover.select("product_id", "depot_id", "month", "class"),
                     ["product_id", "depot_id", "month"], "left")
         .join(abc.select("product_id", "abc_class"), "product_id", "left"))
    idle = F.col("class").isin("slow", "no_movement")
    per = j.groupBy("depot_id", "abc_class").agg(
        F.count_distinct("product_id").alias("skus"),
        F.count_distinct(F.when(idle, F.col("product_id"))).alias("idle_skus"),
        F.sum(F.when(idle, F.col("value_local"))).alias("_idle"), F.sum("value_local").alias("_val"))
    depot_total = F.sum("_val").over(Window.partitionBy("depot_id"))
    idle_value = F.coalesce(F.col("_idle"), F.lit(0)).cast(MONEY)
    return per.select("depot_id", "abc_class", "skus", "idle_skus", idle_value.alias("idle_value"),
                      ratio(idle_value, depot_total).alias("idle_share"))


def stock_projection(alerts: DataFrame, uplift: float = 1.5, days: int = 30) -> DataFrame:
    """Stock after ``days`` of demand raised by ``uplift``, for class A and B items on alert."""
    ab = alerts.filter(F.col("abc_class").isin("A", "B"))
    proj = F.col("stock") - F.col("velocity") * uplift * days
    return ab.select("product_id", "depot_id", "abc_class", "stock", "velocity", proj.alias("projected_stock"),
                     (proj < 0).alias("goes_negative"))


def inventory_health(snapshots: DataFrame, counted: DataFrame, abc: DataFrame, days: int = 90) -> DataFrame:
    """Per depot at the latest snapshots: value, out and low items, unsold items, class-C share, shrinkage."""
    latest = latest_snapshot(snapshots)
    as_of = counted.agg(F.max("sale_date")).scalar()
    age = F.datediff(as_of, F.col("sale_date"))
    sold = counted.filter((age >= 0) & (age < days)).select("product_id").distinct().withColumn("_sold", F.lit(1))
    j = (latest.join(sold, "product_id", "left")
         .join(abc.select("product_id", "abc_class"), "product_id", "left"))
    both = F.col("shrink_pct").isNotNull() & F.col("value_local").isNotNull()
    per = j.groupBy("depot_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("value_local").cast(MONEY).alias("stock_value"),
        F.count(F.when(F.col("stock") == 0, F.lit(1))).alias("items_out"),
        F.count(F.when((F.col("stock") > 0) & (F.col("stock") < F.col("stock_min")), F.lit(1))).alias("items_below_min"),
        F.count(F.when(F.col("_sold").isNull(), F.lit(1))).alias("unsold_90"),
        F.sum(F.when(F.col("abc_class") == "C", F.col("value_local"))).alias("_c"),
        F.sum(F.when(both, F.col("shrink_pct").cast("double") * F.col("value_local").cast("double"))).alias("shrinkage"))
    return per.select("depot_id", "items", "stock_value", "items_out", "items_below_min", "unsold_90",
                      ratio(F.coalesce(F.col("_c"), F.lit(0)), F.col("stock_value")).alias("class_c_share"),
                      "shrinkage")


def purchases_vs_sales(purchases: DataFrame, counted: DataFrame) -> DataFrame:
    """Per purchase month: spend, counted sales, their difference and the markup."""
    p = purchases.filter(norm_status("status") != "cancelada").groupBy(
        F.trunc("order_date", "month").alias("month")).agg(F.sum("total_local").cast(MONEY).alias("purchases"))
    s = counted.groupBy(F.trunc("sale_date", "month").alias("month")).agg(F.sum("total_local").alias("_s"))
    j = p.join(s, "month", "left")
    sales = F.coalesce(F.col("_s"), F.lit(0)).cast(MONEY)
    return j.select("month", "purchases", sales.alias("sales"), (sales - F.col("purchases")).cast(MONEY).alias("difference"),
                    F.when(F.col("purchases") != 0,
                           F.lit(100.0) * (sales.cast("double") / F.col("purchases").cast("double") - 1)).alias("markup_pct"))


def supplier_performance(purchases: DataFrame) -> DataFrame:
    """Per provider: lines, spend, fill rate (received / ordered quantity) and spend share."""
    s = norm_status("status")
    live = s != "cancelada"
    per = purchases.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.when(live, F.col("total_local"))).alias("_spend"),
        F.sum(F.when(live, F.col("quantity"))).alias("_ord"), F.sum(F.when(s == "recibida", F.col("quantity"))).alias("_rec"))
    spend = F.coalesce(F.col("_spend"), F.lit(0)).cast(MONEY)
    ordered = F.coalesce(F.col("_ord"), F.lit(0)).cast("long")
    received = F.coalesce(F.col("_rec"), F.lit(0)).cast("long")
    total = purchases.filter(live).agg(F.sum("total_local")).scalar()
    return per.select("provider_id", "lines", spend.alias("spend"), ordered.alias("ordered"), received.alias("received"),
                      ratio(received, ordered).alias("fill_rate"), ratio(spend, total).alias("spend_share"))


def supplier_on_time(purchases: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per provider: purchase lines received by their due date, late or without dates, and the share on time.

    The share is of all lines, so late, undated and outstanding lines lower it.
    """
    lines = purchases.select("purchase_id", "provider_id", (norm_status("status") == "recibida").alias("_in")).join(
        receipts.select("purchase_id", "due_date", "received_date"), "purchase_id", "left")
    late = F.col("received_date") > F.col("due_date")
    return (lines.groupBy("provider_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("_in") & ~late).alias("on_time"),
                 F.count_if(F.col("_in") & late).alias("late"), F.count_if(F.col("_in") & late.isNull()).alias("undated"))
            .withColumn("on_time_pct", pct("on_time", "lines")))

"""From stock alerts to purchase orders, and from orders to deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.columns import norm_status
from furrow.sources.delivery import CSV

ORDER = "provider_id int, product_id string, depot_id int, quantity int, priority int, unit_price_usd decimal(12,2), total_usd decimal(24,2)"


def order_to_delivery(shipments: DataFrame, current: DataFrame) -> DataFrame:
    """Per shipment the latest order of its customer up to the dispatch, and the days from then to dispatch and delivery.

    Orders and shipments are reduced to the days of each customer before they meet, so even the largest customer is a short series.
    """
    cancelled = F.coalesce(norm_status("status") == "cancelada", F.lit(False))
    ordered = current.where(~cancelled).select("customer_id", F.col("sale_date").alias("day"), F.lit(True).alias("ordered"))
    sent = shipments.select("customer_id", F.col("dispatch_date").alias("day"), F.lit(False))
    days = ordered.union(sent).where("customer_id is not null and day is not null").groupBy("customer_id", "day").agg(F.max("ordered").alias("ordered"))
    upto = Window.partitionBy("customer_id").orderBy("day")
    latest = days.select("customer_id", F.col("day").alias("dispatch_date"), F.max(F.when(F.col("ordered"), F.col("day"))).over(upto).alias("order_date"))
    on_its_way = F.coalesce(norm_status("status").isin("devuelto", "en transito"), F.lit(False))
    arrived = shipments.select("shipment_id", "customer_id", "dispatch_date", F.when(~on_its_way, F.date_add("dispatch_date", F.col("actual_days"))).alias("delivered_on"))
    return arrived.join(latest, ["customer_id", "dispatch_date"], "left").select(
        "shipment_id", "customer_id", "order_date", F.datediff("dispatch_date", "order_date").alias("days_to_dispatch"), "delivered_on",
        F.datediff("delivered_on", "order_date").alias("total_days"))


def purchase_orders(alerts: DataFrame, products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Draft orders for the alerts with something to order, at the price that the product's provider last charged.

    The price is that of the latest purchase that wasn't cancelled; without one, price and total are null.
    """
    cancelled = F.coalesce(norm_status("status") == "cancelada", F.lit(False))
    prices = purchases.where(~cancelled).groupBy("product_id", "provider_id").agg(
        F.max_by("unit_price_usd", F.struct("order_date", "purchase_id")).alias("unit_price_usd"))
    providers = products.groupBy("product_id").agg(F.min("provider_id").alias("provider_id"))
    orders = alerts.where("order_qty > 0").join(providers, "product_id", "left").join(prices, ["product_id", "provider_id"], "left")
    return orders.select("provider_id", "product_id", "depot_id", F.col("order_qty").alias("quantity"), "priority", "unit_price_usd",
                         (F.col("order_qty") * F.col("unit_price_usd")).cast("decimal(24,2)").alias("total_usd"))


def write_orders(orders: DataFrame, path: str) -> DataFrame:
    """Write one CSV file per provider, in folders ``order=<provider_id>`` (``order=none`` without one), and read them back."""
    orders.withColumn("order", F.coalesce(F.col("provider_id").cast("string"), F.lit("none"))).repartition("order").write.options(**CSV).partitionBy("order").csv(path)
    return orders.sparkSession.read.schema(ORDER).options(**CSV).csv(f"{path}/order=*")

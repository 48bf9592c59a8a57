"""Jobs around orders: drafts for providers, and waiting times of customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import orders as op
from furrow.plans.base import CURRENT_LINES_SQL, current, tables
from furrow.plans.inventory import REPLENISHMENT_ALERTS_SQL, replenishment_alerts
from furrow.session import output_dir


def order_to_delivery(spark: SparkSession, root: str) -> DataFrame:
    """How long the customer of every shipment waited from order to dispatch and to delivery."""
    t = tables(spark, root)
    return op.order_to_delivery(t["shipments"], current(t))


def purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """Draft purchase orders for the stock alerts, written as one file per provider."""
    t = tables(spark, root)
    orders = op.purchase_orders(replenishment_alerts(spark, root), t["products"], t["purchase_lines"])
    return op.write_orders(orders, output_dir(spark, "purchase_orders")).select(
        "product_id", "depot_id", "provider_id", "quantity", "priority", "unit_price_usd", "total_usd")


# Reference SQL (DuckDB).
ORDER_TO_DELIVERY_SQL = f"""
WITH sold AS (SELECT DISTINCT customer_id, sale_date FROM ({CURRENT_LINES_SQL}) WHERE coalesce(lower(trim(status)), '') <> 'cancelada'),
s AS (SELECT *, CASE WHEN coalesce(lower(trim(status)), '') NOT IN ('devuelto', 'en transito') THEN dispatch_date + actual_days END AS delivered_on,
             (SELECT max(sale_date) FROM sold WHERE sold.customer_id = shipments.customer_id AND sale_date <= dispatch_date) AS order_date FROM shipments)
SELECT shipment_id, customer_id, order_date, CAST(dispatch_date - order_date AS INTEGER) AS days_to_dispatch, delivered_on,
       CAST(delivered_on - order_date AS INTEGER) AS total_days FROM s
"""

PURCHASE_ORDERS_SQL = f"""
WITH alerts AS ({REPLENISHMENT_ALERTS_SQL}),
p AS (SELECT product_id, min(provider_id) AS provider_id FROM products GROUP BY ALL),
price AS (SELECT * FROM purchase_lines WHERE coalesce(lower(trim(status)), '') <> 'cancelada'
          QUALIFY row_number() OVER (PARTITION BY product_id, provider_id ORDER BY order_date DESC NULLS LAST, purchase_id DESC NULLS LAST) = 1)
SELECT a.product_id, a.depot_id, p.provider_id, order_qty AS quantity, priority, unit_price_usd, CAST(order_qty * unit_price_usd AS DECIMAL(24,2)) AS total_usd
FROM alerts a LEFT JOIN p USING (product_id) LEFT JOIN price ON price.product_id = a.product_id AND price.provider_id = p.provider_id
WHERE order_qty > 0
"""

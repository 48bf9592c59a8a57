"""Staging: current sale lines, calendar and status handling."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow.operators.staging import current_lines, is_counted, sale_status
from furrow.plans.base import current, tables
from furrow.sources.tables import SCHEMAS, table_path


def test_current_lines_keeps_latest_arrival(spark):
    rows = [
        (1, datetime(2024, 1, 1, 8), "Facturada"),
        (1, datetime(2024, 1, 1, 8), "Facturada"),   # exact repeat
        (1, datetime(2024, 3, 1, 9), "Devuelta "),   # re-sent later with a new status
        (2, datetime(2024, 1, 2, 8), " ENTREGADA"),
        (3, datetime(2024, 1, 2, 8), "cancelada"),
    ]
    df = spark.createDataFrame(rows, "line_id long, ingested_at timestamp, status string")
    cur = {r.line_id: r.status for r in current_lines(df).collect()}
    assert cur == {1: "Devuelta ", 2: " ENTREGADA", 3: "cancelada"}
    flags = dict(current_lines(df).select("line_id", is_counted().alias("c")).collect())
    assert flags == {1: False, 2: True, 3: False}


def test_sale_status_mapping(spark):
    df = spark.createDataFrame([(" Facturada",), ("DEVUELTA",), ("pendiente ",), ("otro",), (None,)], "status string")
    got = [r[0] for r in df.select(sale_status("status")).collect()]
    assert got == ["completed", "returned", "pending", "unknown", "unknown"]


def test_staged_sales_net_revenue_sign(spark):
    rows = [(1, date(2024, 1, 1), "c", "p", 1, "Entregada", 0.0, 100.0, datetime(2024, 1, 1)),
            (2, date(2024, 1, 1), "c", "p", 1, "Devuelta", 0.1, 50.0, datetime(2024, 1, 1)),
            (3, date(2024, 1, 1), "c", "p", 1, "Pendiente", 0.0, 70.0, datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "line_id long, sale_date date, customer_id string, product_id string, "
                               "branch_id int, status string, discount_pct double, total_local double, "
                               "ingested_at timestamp").withColumn("total_local", F.col("total_local").cast("decimal(18,2)"))
    from furrow.operators.staging import stage_sales
    got = {r.line_id: (float(r.net_revenue), r.is_discounted) for r in stage_sales(df).collect()}
    assert got == {1: (100.0, False), 2: (-50.0, True), 3: (0.0, False)}


def test_parts_of_current_lines_are_not_merged(spark, tmp_path):
    cells = {"line_id": F.col("id") % 100, "ingested_at": F.timestamp_seconds("id")}
    fields = StructType.fromDDL(SCHEMAS["invoice_lines"])
    spark.range(300).select(*(cells.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields)).write.parquet(table_path(str(tmp_path), "invoice_lines"))
    lines = current(tables(spark, str(tmp_path)))
    assert lines.select(F.spark_partition_id()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
    assert sorted(r.s for r in lines.select(F.unix_seconds("ingested_at").alias("s")).collect()) == list(range(200, 300))

"""The persistent sales table and its mart: against DuckDB, after repeats, stops, further rows and a reload."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from furrow.operators import refresh as op
from furrow.plans import warehouse
from furrow.plans.base import tables
from tests.oracle import assert_same, duck


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _mart(lines):
    """The mart rebuilt from all lines."""
    counted = op.current_lines(lines).where(op.is_counted())
    return counted.groupBy("branch_id", F.trunc("sale_date", "month").alias("month")).agg(F.sum("total_local").cast(op.MONEY).alias("revenue"))


def test_loads_match_sql(spark, sf001):
    assert assert_same(warehouse.warehouse_refresh(spark, sf001), duck(sf001), warehouse.WAREHOUSE_REFRESH_SQL, ["delivery_year"]) > 5


@pytest.fixture(scope="module")
def lines(spark, sf0001):
    """The deliveries of the last years, which keeps these tests short."""
    return tables(spark, sf0001)["invoice_lines"].where(F.year("ingested_at") >= 2024)


def test_stopped_loads_are_done_again_and_repeats_change_nothing(spark, lines):
    target = tempfile.mkdtemp(prefix="refresh-")
    op.refresh(lines.where(F.year("ingested_at") == 2024), target)
    # A load that was stopped before it was recorded: its files, with made-up totals, must never count.
    stray = lines.where(F.year("ingested_at") == 2025).withColumn("total_local", F.lit(1).cast("decimal(18,2)"))
    stray.withColumns({"generation": F.lit(0), "load": F.lit("stopped")}).write.mode("append").partitionBy("generation", "load").parquet(f"{target}/lines")
    first = op.refresh(lines, target).collect()
    assert _same(op.sales_table(spark, target, lines.schema), op.current_lines(lines))
    assert _same(op.revenue_mart(spark, target), _mart(lines))
    assert sorted(op.refresh(lines, target).collect()) == sorted(first)


def test_further_rows_of_a_delivery_and_reload(spark, lines):
    target = tempfile.mkdtemp(prefix="refresh-")
    op.refresh(lines.where("ingested_at < '2026-06-01'"), target)
    op.refresh(lines, target)
    assert _same(op.revenue_mart(spark, target), _mart(lines))
    # After a reload from fewer deliveries only their lines are left.
    fewer = lines.where(F.year("ingested_at") == 2025)
    op.refresh(fewer, target, reload=True)
    assert _same(op.sales_table(spark, target, lines.schema), op.current_lines(fewer))
    assert _same(op.revenue_mart(spark, target), _mart(fewer))

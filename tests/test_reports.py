"""Reports on budgets, prices, receipts, routes and loads against DuckDB, also on odd rows; marts and the gate by hand."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from furrow.operators import warehouse as load
from furrow.operators.staging import current_lines
from furrow.plans import base, customers, marts
from furrow.sources.tables import DIMENSIONS, FACTS, read_table


def test_gate_stops_a_load_and_a_clean_one_writes_all_tables(spark, sf0001, tmp_path):
    # Made-up sources: the sample tables with every rule met, and the same with one negative stock level.
    clean, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    for root in (clean, bad):
        for name in DIMENSIONS + FACTS:
            df = read_table(spark, sf0001, name)
            if name == "invoice_lines":
                good = (F.col("unit_price_local") > 0) & (F.col("quantity") > 0) & (F.col("total_local") > 0)
                df = df.where(good & F.col("sale_date").between("2016-01-01", "2026-12-31")).withColumn("margin_local", F.abs("margin_local"))
            if name == "customers":
                df = df.withColumn("join_year", F.lit(2000)).withColumn("legal_name", F.concat(F.lit(" "), "legal_name"))
            if name == "stock_snapshots":
                first = df.agg(F.min("snapshot_id")).first()[0]
                low = F.lit(root == bad) & (F.col("snapshot_id") == first)
                df = df.withColumn("stock", F.when(low, -1).otherwise(F.abs("stock")).cast("int"))
            df.write.parquet(os.path.join(root, f"{name}.parquet"))
    target = tmp_path / "target"
    stopped = {r.rule: r for r in load.gated_load(spark, bad, str(target)).collect()}
    assert [r for r, x in stopped.items() if not x.passed] == ["stock_not_negative"] and stopped["stock_not_negative"].n_bad == 1
    assert not any(x.load_written for x in stopped.values()) and not target.exists()
    assert all(r.passed and r.load_written for r in load.gated_load(spark, clean, str(target)).collect())
    assert sorted(os.listdir(target)) == sorted(DIMENSIONS + FACTS)
    lines = spark.read.parquet(str(target / "invoice_lines"))
    assert lines.count() == lines.select("line_id").distinct().count() > 0
    assert spark.read.parquet(str(target / "customers")).where("legal_name like ' %'").isEmpty()


def test_marts_have_unique_keys_and_one_revenue(spark, sf0001):
    rows = marts.marts_build(spark, sf0001).collect()
    assert len(rows) == 14 and all(r.duplicate_keys == 0 for r in rows)
    assert len({r.revenue for r in rows if r.revenue is not None}) == 1 and sum(r.revenue is not None for r in rows) == 5


def test_marts_find_the_current_lines_once(spark, sf0001, monkeypatch):
    found = []
    monkeypatch.setattr(base, "current_lines", lambda lines: found.append(1) or current_lines(lines))
    monkeypatch.setattr(marts, "MARTS", {name: marts.MARTS[name] for name in ("seller_summary", "sales_wide")})
    assert {r.mart: r.n_rows for r in marts.marts_build(spark, sf0001).collect()}["sales_wide"] == base.current(base.tables(spark, sf0001)).count()
    assert len(found) == 2  # once for all marts, once for the comparison


def test_mart_check_counts_repeated_and_null_keys(spark):
    mart = spark.createDataFrame([("a", 1, 5), ("a", 1, 5), (None, 1, 1), (None, 1, 1), ("b", None, 2)], "k string, j int, money int")
    assert tuple(marts.check_mart(mart, ["k", "j"], "money").first()) == (5, 2, 3, 14)
    assert tuple(marts.check_mart(mart.where("false"), ["k"], None).first()) == (0, 0, 0, None)

"""Loading jobs: keyed merge, incremental append, gated load and the live revenue stream."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from furrow.operators import warehouse as op
from furrow.plans import warehouse
from furrow.plans.base import tables
from furrow.streaming.live_revenue import LIVE_DAILY_REVENUE_SQL, live_revenue_table, run_live_revenue
from tests.oracle import assert_same, duck

LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn FROM invoice_lines) WHERE rn = 1
"""


def test_upsert_is_latest_arrival_and_rerun_safe(spark, sf001):
    lines = tables(spark, sf001)["invoice_lines"]
    target = tempfile.mkdtemp(prefix="upsert-")
    first = op.upsert_batches(lines, target, "year")
    assert_same(first, duck(sf001), LATEST_SQL, ["line_id"])
    before = first.orderBy("line_id").collect()
    # A second run finds every batch committed and adds nothing.
    again = op.upsert_batches(lines, target, "year")
    assert again.orderBy("line_id").collect() == before
    assert op.committed_attempts(spark, target).count() == len(op.arrival_batches(lines, "year"))


def test_upsert_resumes_after_a_stop(spark, sf001):
    lines = tables(spark, sf001)["invoice_lines"]
    target = tempfile.mkdtemp(prefix="upsert-resume-")
    years = op.arrival_batches(lines, "year")
    # A run that stopped after the early batches, plus a cut-short attempt of the next batch
    # (files written, no commit): made-up leftovers the resumed run must ignore.
    op.upsert_batches(lines.filter(F.year("ingested_at") < int(years[2])), target, "year")
    stray = lines.filter(F.year("ingested_at") == int(years[2])).withColumn("total_local", F.lit(0).cast("decimal(18,2)"))
    (stray.withColumn("batch", F.lit(years[2])).withColumn("attempt", F.lit("stopped"))
     .write.mode("append").partitionBy("batch", "attempt").parquet(os.path.join(target, "log")))
    resumed = op.upsert_batches(lines, target, "year")
    assert_same(resumed, duck(sf001), LATEST_SQL, ["line_id"])


def test_incremental_append_twice(spark, sf001):
    lines = tables(spark, sf001)["invoice_lines"].select("line_id", "sale_date", "customer_id", "product_id",
                                                         "total_local", "status", "ingested_at")
    target = tempfile.mkdtemp(prefix="append-")
    first = op.append_incremental(lines, target, "2025-12-31")
    want = lines.filter(F.col("sale_date") > F.lit("2025-12-31").cast("date")).distinct().count()
    assert first.count() == want > 0
    assert op.append_incremental(lines, target, "2025-12-31").count() == 0


def test_append_after_a_stop_between_data_and_mark(spark, sf0001):
    lines = tables(spark, sf0001)["invoice_lines"].select("line_id", "sale_date", "ingested_at")
    target = tempfile.mkdtemp(prefix="append-stop-")
    early = lines.filter(F.col("sale_date") <= "2026-06-30")
    op.append_incremental(early, target, "2025-12-31")
    # A run that was stopped once its rows were written: they have no mark.
    late = lines.filter(F.col("sale_date") > "2026-06-30").dropDuplicates()
    late.withColumn("run", F.lit("stopped")).write.mode("append").partitionBy("run").parquet(os.path.join(target, "data"))
    assert op.append_incremental(lines, target, "2025-12-31").count() == late.count() > 0
    want = lines.filter(F.col("sale_date") > "2025-12-31").dropDuplicates()
    got = op.appended_rows(spark, target, lines.schema)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_jobs_go_on_from_a_named_target(spark, sf0001):
    target = tempfile.mkdtemp(prefix="targets-")
    assert warehouse.sales_incremental_append(spark, sf0001, target=f"{target}/append").count() > 0
    assert warehouse.sales_incremental_append(spark, sf0001, target=f"{target}/append").count() == 0
    first = warehouse.sales_upsert(spark, sf0001, target=f"{target}/merge").count()
    assert warehouse.sales_upsert(spark, sf0001, target=f"{target}/merge").count() == first


def test_lines_without_an_arrival_time_are_kept(spark):
    # Made-up lines; the dated arrival of a line replaces the undated one.
    rows = [(1, None, 5), (2, None, 6), (2, "2024-05-01 00:00:00", 7)]
    lines = spark.createDataFrame(rows, "line_id long, at string, total int").select("line_id", F.col("at").cast("timestamp").alias("ingested_at"), "total")
    state = op.upsert_batches(lines, tempfile.mkdtemp(prefix="undated-"), "year")
    assert {(r.line_id, r.total) for r in state.collect()} == {(1, 5), (2, 7)}


def test_warehouse_report_reconciles(spark, sf001):
    report = {r.table_name: r for r in warehouse.warehouse_load(spark, sf001).collect()}
    assert list(report)[:2] == ["territories", "places"]
    for r in report.values():
        assert r.rows_read == r.rows_written + r.rows_quarantined + r.duplicates_removed
    assert report["invoice_lines"].duplicates_removed > 0
    assert report["invoice_lines"].rows_quarantined > 0


def test_live_revenue_matches_sql(spark, sf001):
    target = tempfile.mkdtemp(prefix="live-")
    run_live_revenue(spark, os.path.join(sf001, "invoice_lines.parquet"), target)
    got = live_revenue_table(spark, target)
    assert assert_same(got, duck(sf001), LIVE_DAILY_REVENUE_SQL, ["sale_date", "branch_id"]) > 0
    # A second start finds nothing new: the checkpoint prevents double counting.
    run_live_revenue(spark, os.path.join(sf001, "invoice_lines.parquet"), target)
    assert live_revenue_table(spark, target).exceptAll(got).count() == 0


def test_live_revenue_over_several_batches(spark, sf001):
    # Split the sale lines into arrival files by year of ingestion, then stream one file per batch.
    source = tempfile.mkdtemp(prefix="arrivals-")
    lines = tables(spark, sf001)["invoice_lines"]
    years = sorted(r[0] for r in lines.select(F.year("ingested_at")).distinct().collect())
    for i, y in enumerate(years):
        lines.filter(F.year("ingested_at") == y).coalesce(1).write.parquet(os.path.join(source, f"part{i:03d}"))
    flat = tempfile.mkdtemp(prefix="arrivals-flat-")
    for i in range(len(years)):
        folder = os.path.join(source, f"part{i:03d}")
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(flat, f"{i:03d}-{name}"))
    target = tempfile.mkdtemp(prefix="live-batches-")
    run_live_revenue(spark, flat, target, files_per_batch=1)
    got = live_revenue_table(spark, target)
    assert assert_same(got, duck(sf001), LIVE_DAILY_REVENUE_SQL, ["sale_date", "branch_id"]) > 0


def test_upsert_takes_late_arrivals_of_a_committed_period(spark, sf0001):
    lines = tables(spark, sf0001)["invoice_lines"]
    target = tempfile.mkdtemp(prefix="upsert-late-")
    op.upsert_batches(lines.filter(F.col("ingested_at") < "2026-03-01"), target, "year")
    after = op.upsert_batches(lines, target, "year")
    assert_same(after, duck(sf0001), LATEST_SQL, ["line_id"])


def test_stream_clears_a_day_whose_only_line_is_cancelled(spark, sf0001):
    source, target = tempfile.mkdtemp(prefix="live-in-"), tempfile.mkdtemp(prefix="live-out-")
    line = tables(spark, sf0001)["invoice_lines"].filter("trim(lower(status)) = 'facturada'").limit(1).withColumn(
        "ingested_at", F.col("sale_date").cast("timestamp"))
    line = spark.createDataFrame(line.collect(), line.schema)
    line.coalesce(1).write.mode("append").parquet(source)
    run_live_revenue(spark, source, target)
    assert live_revenue_table(spark, target).count() == 1
    # The same line sent again a day later, made up as cancelled.
    line.withColumn("status", F.lit("Cancelada")).withColumn("ingested_at", F.expr("ingested_at + interval 1 day")).coalesce(1).write.mode(
        "append").parquet(source)
    run_live_revenue(spark, source, target)
    assert live_revenue_table(spark, target).count() == 0


def test_live_batches_do_not_read_earlier_ones(spark, sf0001):
    source, target = tempfile.mkdtemp(prefix="live-in-"), tempfile.mkdtemp(prefix="live-out-")
    tables(spark, sf0001)["invoice_lines"].repartition(3).write.mode("append").parquet(source)
    run_live_revenue(spark, source, target)
    # Three batches of state, but every day was computed once.
    assert len(glob.glob(f"{target}/state/batch=*")) == 3 and len(glob.glob(f"{target}/days/batch=*")) == 1
    assert assert_same(live_revenue_table(spark, target), duck(sf0001), LIVE_DAILY_REVENUE_SQL, ["sale_date", "branch_id"]) > 0

"""Checks from value counts, on hand-made tables with known faults."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from furrow.operators import audit
from furrow.plans import quality


@pytest.fixture(scope="module")
def counts(spark):
    members = spark.createDataFrame([("a", 1), ("b", None), ("b", None), ("c", None), (None, 4)], "id string, size int")
    at = datetime(2024, 1, 1)
    uses = [(1, "a", date(2024, 1, 5), at), (1, "a", date(2024, 1, 5), at), (1, "x", date(2024, 4, 1), None), (2, "x", date(2024, 4, 2), at), (3, None, None, at)]
    uses = spark.createDataFrame(uses, "n int, id string, day date, at timestamp")
    return audit.tally(members, "members", {"key:id": audit.key(members, ["id"]), "nulls:size": F.when(F.col("size").isNotNull(), ""), "member:members": F.col("id")}).unionByName(
        audit.tally(uses, "uses", {"key:n, at": audit.key(uses, ["n", "at"]), "reference:uses.id": F.col("id"), "month": F.trunc("day", "month")})).persist()


def found(df):
    return {(r.check, r.table_name): (r.n_rows, r.n_bad, r.value, r.level) for r in df.collect()}


def test_keys_nulls_references_and_coverage(spark, counts):
    assert found(audit.key_findings(counts)) == {("key:id", "members"): (5, 2, None, "ERR"), ("key:n, at", "uses"): (5, 2, None, "ERR")}
    bands = lambda low, high, required: spark.createDataFrame([("members", "nulls:size", low, high, required)], "table_name string, item string, low double, high double, required boolean")
    assert found(audit.null_findings(counts, bands(0.5, 0.7, False))) == {("nulls:size", "members"): (5, 3, 0.6, "OK")}
    assert found(audit.null_findings(counts, bands(0.0, 0.0, True)))[("nulls:size", "members")][3] == "ERR"
    assert found(audit.reference_findings(counts, {"reference:uses.id": "members"})) == {("reference:uses.id", "uses"): (None, 2, 1.0, "ERR")}
    assert found(audit.coverage_findings(counts, {"members": ("reference:uses.id", 0.1, 0.5)}, "month")) == {
        ("coverage:members", "members"): (3, 2, 2 / 3, "ERR"), ("coverage:months", "months"): (4, 2, 0.5, "WARN")}


def test_keys_add_no_count_per_row(spark):
    rows = spark.range(1000).select("id", F.timestamp_seconds("id").alias("at"))
    rows = rows.unionByName(rows.where("id < 3"))
    counts = audit.tally(rows, "rows", {"key:id": audit.key(rows, ["id"]), "key:id, at": audit.key(rows, ["id", "at"])})
    assert {(r.item, r.value, r.n) for r in counts.collect()} == {(item, value, n) for item in ("key:id", "key:id, at") for value, n in (("false", 1000), ("true", 3))}
    assert found(audit.key_findings(counts)) == {("key:id", "rows"): (1003, 3, None, "ERR"), ("key:id, at", "rows"): (1003, 3, None, "ERR")}


def test_audit_agrees_with_the_single_checks(spark, sf001):
    got = found(quality.quality_audit(spark, sf001))
    for r in quality.orphan_keys(spark, sf001).collect():
        assert got[f"reference:{r.child}", r.child.split(".")[0]] == (None, r.orphan_rows, r.orphan_values, r.level)
    for r in quality.dimension_coverage(spark, sf001).collect():
        assert got[f"coverage:{r.dimension}", r.dimension] == (r.members, r.uncovered, r.uncovered_share, r.level)
    for r in quality.null_shares(spark, sf001).collect():
        assert got[f"nulls:{r.column_name}", r.table_name] == (r.n_rows, r.n_null, r.null_share, r.level)


def test_each_table_is_scanned_once_for_its_counts(spark, sf001):
    plan = quality.value_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == plan.count("invoice_lines.parquet") * 10 == 10

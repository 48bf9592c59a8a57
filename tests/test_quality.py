"""Audit checks against reference SQL and hand-made rows."""

from __future__ import annotations

from datetime import date

import pytest

from furrow.operators import quality as op
from furrow.plans import quality
from tests.oracle import assert_same, duck

CASES = [
    ("rule_violations", quality.RULE_VIOLATIONS_SQL, ["rule"]),
    ("column_profile", quality.COLUMN_PROFILE_SQL, ["column_name"]),
    ("outlier_rows", quality.OUTLIER_ROWS_SQL, ["line_id", "column_name"]),
    ("dimension_coverage", quality.DIMENSION_COVERAGE_SQL, ["dimension"]),
    ("key_duplicates", quality.KEY_DUPLICATES_SQL, ["table_name", "key_columns"]),
    ("null_shares", quality.NULL_SHARES_SQL, ["table_name", "column_name"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_quality_check_matches_sql(spark, sf001, name, sql, key):
    assert_same(getattr(quality, name)(spark, sf001), duck(sf001), sql, key)


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_quality_check_on_odd_rows(spark, odd, name, sql, key):
    assert_same(getattr(quality, name)(spark, odd), duck(odd), sql, key)


def test_check_keys_counts_surplus_and_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c"), (2, None)], "k int, v string")
    r = op.check_keys(df, "t", ["k"]).first()
    assert (r.n_rows, r.null_keys, r.surplus, r.level) == (5, 1, 2, "ERR")
    r2 = op.check_keys(df, "t", ["k", "v"]).first()
    assert (r2.null_keys, r2.surplus) == (2, 1)


def test_lifecycle_counts_lines_not_customers(spark):
    cust = spark.createDataFrame([("c1", 2020, None), ("c2", 2018, 2021)], "customer_id string, join_year int, leave_year int")
    lines = spark.createDataFrame([("c1", date(2019, 5, 1)), ("c1", date(2019, 6, 1)), ("c2", date(2022, 1, 3)),
                                   ("c2", date(2020, 1, 3)), ("zz", date(2010, 1, 1))],
                                  "customer_id string, sale_date date")
    got = {r.check_name: r for r in op.lifecycle_violations(lines, cust).collect()}
    assert got["before_join"].n_rows == 4 and got["before_join"].n_bad == 2 and got["before_join"].customers == 1
    assert got["after_leave"].n_bad == 1 and got["after_leave"].level == "WARN"

"""Exact percentiles against NumPy and Spark's own aggregate."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from furrow.operators.stats import exact_percentiles


def test_percentiles_equal_those_of_all_values(spark):
    rng = np.random.default_rng(6)
    groups = {"wide": np.exp(rng.standard_normal(60_000) * 40), "ties": rng.integers(0, 5, 40_000).astype(float), "one": np.full(30_000, -2.5),
              "few": rng.standard_normal(7), None: np.array([1.0, 2.0])}
    rows = [(name, float(x)) for name, values in groups.items() for x in values] + [("none", None), ("few", None)]
    df = spark.createDataFrame(rows, "name string, x double").repartition(7)
    probs = {"low": 0.0, "p1": 0.01, "half": 0.5, "p999": 0.999, "top": 1.0}
    got = {r["name"]: [r[c] for c in probs] for r in exact_percentiles(df, "x", probs, by=["name"]).collect()}
    assert got.keys() == groups.keys()
    for name, values in groups.items():
        assert np.allclose(got[name], np.quantile(values, list(probs.values())), rtol=1e-12)
    whole = exact_percentiles(df, "x", probs).first()
    assert np.allclose(list(whole), df.agg(F.percentile("x", list(probs.values()))).first()[0], rtol=1e-12)


def test_percentiles_of_nothing(spark):
    assert exact_percentiles(spark.createDataFrame([(None,)], "x double"), "x", {"half": 0.5}).count() == 0


def test_no_sorted_copy_of_the_rows(spark):
    df = spark.range(100_000).select(F.rand(1).alias("x"))
    plan = exact_percentiles(df, "x", {"half": 0.5})._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan and "Window" in plan


def test_values_of_a_group_are_not_gathered_in_one_task(spark):
    df = spark.range(100_000).select((F.col("id") % 2).alias("name"), F.rand(1).alias("x"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = exact_percentiles(df, "x", {"half": 0.5}, by=["name"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

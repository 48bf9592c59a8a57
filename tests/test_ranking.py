"""Global ranks and percentiles on more rows than Spark samples for its ranges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from furrow.operators.ranking import global_ntile, global_order
from furrow.operators.stats import exact_percentiles


@pytest.fixture
def coarse(spark):
    """Boundaries drawn from one row per partition differ each time a range shuffle runs."""
    key = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    before = spark.conf.get(key)
    spark.conf.set(key, "1")
    yield spark.range(0, 5003, 1, 8).select("id", (F.xxhash64("id") % 1000).alias("v"))
    spark.conf.set(key, before)


def test_ranks_have_no_gaps_or_repeats(coarse):
    rows = global_order(coarse, [F.col("v"), F.col("id")], {"total": F.lit(1)}).orderBy("v", "id").collect()
    assert [r.row_number for r in rows] == [r.total for r in rows] == list(range(1, 5004))


def test_rows_are_ranked_in_several_tasks(coarse):
    ranked = global_order(coarse, [F.col("v"), F.col("id")], buckets=6)
    ranges = ranked.groupBy(F.spark_partition_id().alias("task")).agg(F.min("row_number").alias("a"), F.max("row_number").alias("b"), F.count("*").alias("n"))
    assert ranges.where("n > 0").count() > 1


def test_tiles_differ_by_one_row_at_most(coarse):
    sizes = global_ntile(coarse, [F.col("v"), F.col("id")], 5, "tile", ["id"]).groupBy("tile").count().orderBy("tile").collect()
    assert [tuple(r) for r in sizes] == [(1, 1001), (2, 1001), (3, 1001), (4, 1000), (5, 1000)]


def test_percentiles_equal_the_aggregate(coarse):
    got = exact_percentiles(coarse, "v", {"a": 0.1, "b": 0.5, "c": 0.93}).select("a", "b", "c").first()
    assert tuple(got) == pytest.approx(coarse.agg(*[F.percentile("v", p) for p in (0.1, 0.5, 0.93)]).first())

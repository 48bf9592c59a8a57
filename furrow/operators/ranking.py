"""Exact global ranks, running sums and tiles without a single-partition window.

A window with no ``partitionBy`` moves every row to one task. Here the rows
are range-partitioned on the full sort key (value and tie-breaking key, so
heavy ties still split), each range is ranked locally, and the ranges'
row counts and sums -- one row per range -- give the offsets that make the
local results global. Spark samples the range boundaries anew whenever it runs the
shuffle, so the ranges are checkpointed once and both parts read that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.session import checkpoint_dir


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def global_order(df: DataFrame, order: Sequence[Column], running: dict[str, Column] | None = None,
                 buckets: int | None = None, rank_col: str = "row_number") -> DataFrame:
    """Add a global 1-based ``row_number`` over ``order`` and running sums.

    ``order`` must be a total order (end it with a unique key). ``running``
    maps output names to expressions whose running total, up to and
    including the row, is added.
    """
    running = running or {}
    n = _buckets(df, buckets)
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *order).withColumn("_bucket", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_bucket").orderBy(*order)
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local_rn", F.row_number().over(w))
    for name, expr in running.items():
        local = local.withColumn(f"_local_{name}", F.sum(expr).over(frame))
    # One row per bucket: its size and totals, turned into exclusive offsets.
    per_bucket = local.groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.sum(e).alias(f"_tot_{k}") for k, e in running.items()])
    ow = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_bucket", F.coalesce(F.sum("_cnt").over(ow), F.lit(0)).alias("_off_rn"),
        *[F.sum(f"_tot_{k}").over(ow).alias(f"_off_{k}") for k in running])
    out = local.join(F.broadcast(offsets), "_bucket")
    out = out.withColumn(rank_col, (F.col("_off_rn") + F.col("_local_rn")).cast("long"))
    for name in running:
        out = out.withColumn(name, F.col(f"_local_{name}") + F.coalesce(f"_off_{name}", F.lit(0)))
    drop = ["_bucket", "_local_rn", "_off_rn"] + [f"_local_{k}" for k in running] + [f"_off_{k}" for k in running]
    return out.drop(*drop)


def ntile_from_rank(rank: Column, n: Column, tiles: int) -> Column:
    """Tile (1..tiles) of a 1-based rank among n rows, larger tiles first.

    Same rule as SQL ``NTILE``: the first ``n mod tiles`` tiles hold one
    extra row.
    """
    q = F.floor(n / tiles)
    rem = n - q * tiles
    big = rem * (q + 1)
    return (F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1)
            .otherwise(rem + F.floor((rank - big - 1) / F.greatest(q, F.lit(1))) + 1)).cast("int")


def global_ntile(df: DataFrame, order: Sequence[Column], tiles: int, name: str,
                 key: Sequence[str], buckets: int | None = None) -> DataFrame:
    """``key`` columns with ``name`` = exact NTILE(tiles) over ``order`` (a total order).

    Returns a narrow frame to join back on ``key``; computing several tiles
    side by side this way keeps each ranking's plan independent.
    """
    n = df.agg(F.count(F.lit(1))).scalar()
    ranked = global_order(df, order, buckets=buckets, rank_col=f"_{name}_rn")
    return ranked.select(*key, ntile_from_rank(F.col(f"_{name}_rn"), n, tiles).alias(name))

"""A persistent sales table and its monthly revenue mart, brought up to date delivery by delivery.

A load appends the lines that are new or newer, and by how much they change the mart. Then it is recorded in ``_loads``,
and only recorded loads are read: one that was stopped leaves files that nobody reads and is done again. A full reload
builds a new generation beside the old one, which readers see once it is complete.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow.functions.columns import month_start
from furrow.operators.staging import current_lines, is_counted
from furrow.operators.warehouse import path_exists

MONEY = "decimal(28,2)"
LOADS = ("generation int, delivery int, load string, rows_read bigint, lines_new bigint, lines_changed bigint, "
         f"months_changed bigint, revenue {MONEY}, loaded_at timestamp")
MART = f"branch_id int, month date, revenue {MONEY}, lines bigint, generation int, load string"


def delivery_year(arrived: str = "ingested_at") -> Column:
    """The UTC year in which a row arrived; rows that don't say come first, as year 0."""
    return F.coalesce(F.year(F.to_utc_timestamp(arrived, F.current_timezone())), F.lit(0))


def loads(spark: SparkSession, target: str, generation: int | None = None) -> DataFrame:
    """The recorded loads of a generation, by default of the one that readers see. One per delivery and number of rows read."""
    if not path_exists(spark, f"{target}/_loads"):
        return spark.createDataFrame([], LOADS)
    generation = published(spark, target) if generation is None else generation
    done = spark.read.schema(LOADS).parquet(f"{target}/_loads").where(F.col("generation") == generation)
    row = F.struct("loaded_at", "load", *[f for f in done.columns if f not in ("loaded_at", "load", "delivery", "rows_read")])
    return done.groupBy("delivery", "rows_read").agg(F.min(row).alias("r")).select("delivery", "rows_read", "r.*")


def published(spark: SparkSession, target: str) -> int:
    """The generation that readers see."""
    if not path_exists(spark, f"{target}/_published"):
        return 0
    return spark.read.schema("generation int").parquet(f"{target}/_published").agg(F.max("generation")).first()[0]


def _recorded(spark: SparkSession, path: str, schema: str | StructType, found: list[Row]) -> DataFrame:
    """The rows of the given loads. There are few loads, one per delivery, so their folders are picked before the scan."""
    ours = F.col("generation").isin([r.generation for r in found]) & F.col("load").isin([r.load for r in found])
    return spark.read.schema(schema).parquet(path).where(ours).drop("generation", "load")


def _lines(spark: SparkSession, target: str, schema: StructType, found: list[Row]) -> DataFrame:
    tagged = StructType([*schema.fields]).add("generation", "integer").add("load", "string")
    return current_lines(_recorded(spark, f"{target}/lines", tagged, found))


def sales_table(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The latest arrival of every line loaded so far; ``schema`` is that of the deliveries."""
    return _lines(spark, target, schema, loads(spark, target).collect())


def revenue_mart(spark: SparkSession, target: str) -> DataFrame:
    """(branch_id, month, revenue) over the counted lines of the sales table."""
    sums = _recorded(spark, f"{target}/mart", MART, loads(spark, target).collect()).groupBy("branch_id", "month").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("lines").alias("lines"))
    return sums.where("lines > 0").drop("lines")


def _load(rows: DataFrame, target: str, generation: int, delivery: int, rows_read: int, earlier: list[Row]) -> Row:
    """Load one delivery after the ``earlier`` ones; returns its record."""
    spark, load = rows.sparkSession, uuid.uuid4().hex
    arrived = current_lines(rows)
    # Of the table, only the columns of the mart are needed.
    facts = ["ingested_at", "branch_id", "sale_date", "total_local", "status"]
    held = _lines(spark, target, rows.schema, earlier) if earlier else rows.limit(0)
    held = held.select("line_id", F.struct(*facts).alias("held"))
    newer = F.col("held").isNull() | F.coalesce(F.col("ingested_at") > F.col("held.ingested_at"), F.col("held.ingested_at").isNull() & F.col("ingested_at").isNotNull())
    changes = arrived.join(held, "line_id", "left").where(newer).persist()

    tag = {"generation": F.lit(generation), "load": F.lit(load)}
    changes.select(rows.columns).withColumns(tag).write.mode("append").partitionBy("generation", "load").parquet(f"{target}/lines")
    side = lambda of, sign: changes.where(is_counted(f"{of}status")).groupBy(F.col(f"{of}branch_id").alias("branch_id"), month_start(f"{of}sale_date").alias("month")).agg(
        (F.sum(f"{of}total_local") * sign).alias("revenue"), (F.count(F.lit(1)) * sign).alias("lines"))
    # At most a row per branch and month.
    moved = side("", 1).unionByName(side("held.", -1)).groupBy("branch_id", "month").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"), F.sum("lines").alias("lines")).where("revenue != 0 or lines != 0").collect()
    spark.createDataFrame([(*r, generation, load) for r in moved], MART).coalesce(1).write.mode("append").partitionBy("generation", "load").parquet(f"{target}/mart")
    counts = changes.agg(F.count_if(F.col("held").isNull()).alias("new"), F.count_if(F.col("held").isNotNull()).alias("changed")).first()
    changes.unpersist()

    revenue = (max(earlier, key=lambda r: r.loaded_at).revenue if earlier else 0) + sum(r.revenue for r in moved)
    record = Row(*StructType.fromDDL(LOADS).names)(generation, delivery, load, rows_read, counts.new, counts.changed, len({r.month for r in moved if r.revenue}), Decimal(revenue), datetime.now())
    spark.createDataFrame([record], LOADS).coalesce(1).write.mode("append").parquet(f"{target}/_loads")
    return record


def refresh(lines: DataFrame, target: str, reload: bool = False) -> DataFrame:
    """Load every delivery in ``lines`` that ``target`` lacks, year by year, and return the loads.

    A delivery that was loaded before is left alone, unless it has other rows than then: its newer lines are loaded and
    reported in a further row. ``reload`` loads everything again and then replaces the rows of the target.
    Columns: delivery_year (null for rows without a time of arrival), rows_read, lines_new, lines_changed, months_changed and revenue.
    """
    spark = lines.sparkSession
    generation = published(spark, target) + int(reload)
    found = loads(spark, target, generation).collect()
    deliveries = lines.groupBy(delivery_year().alias("delivery")).agg(F.count(F.lit(1)).alias("rows_read")).orderBy("delivery").collect()
    for delivery, rows_read in deliveries:
        if (delivery, rows_read) not in {(r.delivery, r.rows_read) for r in found}:
            found.append(_load(lines.where(delivery_year() == delivery), target, generation, delivery, rows_read, found))
    if reload:
        spark.createDataFrame([(generation,)], "generation int").coalesce(1).write.mode("append").parquet(f"{target}/_published")
    return loads(spark, target, generation).select(
        F.when(F.col("delivery") > 0, F.col("delivery")).alias("delivery_year"), "rows_read", "lines_new", "lines_changed", "months_changed", "revenue")

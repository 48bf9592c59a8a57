"""Warehouse loading: cleaned typed tables behind a quality gate, keyed merges and incremental appends.

Tables are plain Parquet folders, so the persistent structures here are
built from operations that are safe to repeat:

* the load writes every table to its own new folder and reads the written
  counts back to reconcile them with its report;
* the keyed merge is a merge-on-read table: each attempt at an arrival
  batch is appended under its own ``batch=<id>/attempt=<uuid>`` folder and
  then recorded in a ``_commits`` table. Readers use one committed attempt
  per batch, so a stopped attempt leaves files nobody reads and a rerun adds
  a new attempt instead of deleting anything. The current state is the
  latest arrival per key over the committed batches, and a run skips the
  batches already committed;
* the incremental append records each run's high-water mark (the greatest
  sale date loaded) as a new row beside the target and only appends rows
  after the greatest recorded mark.

Nothing here deletes or replaces files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from furrow.functions.columns import clean_text
from furrow.operators.staging import current_lines
from furrow.sources.tables import DIMENSIONS, FACTS, read_table, write_tables


def trim_text(df: DataFrame) -> DataFrame:
    """Every text column trimmed of surrounding white space; inner text is kept."""
    return df.select(*[clean_text(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
                       for f in df.schema.fields])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Is there a file or folder at ``path``?"""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def quarantine_rules(lines: DataFrame, customers: DataFrame, products: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Sale lines with ``failed_rule``: the first broken rule, null for lines that pass.

    Reference checks join the distinct customer and product ids (semi-join
    lookups), never the full dimension rows.
    """
    cust = customers.select("customer_id").distinct().withColumn("_has_c", F.lit(True))
    prod = products.select("product_id").distinct().withColumn("_has_p", F.lit(True))
    j = lines.join(cust, "customer_id", "left").join(prod, "product_id", "left")
    expected = F.col("quantity") * F.col("unit_price_local") * (F.lit(1) - F.col("discount_pct"))
    bad_total = F.abs(F.col("total_local") - expected) > F.lit(tolerance) * F.abs(expected)
    rule = (F.when(F.col("quantity") <= 0, "quantity_not_positive")
            .when(F.col("_has_c").isNull(), "unknown_customer")
            .when(F.col("_has_p").isNull(), "unknown_product")
            .when(F.coalesce(bad_total, F.lit(False)), "total_inconsistent"))
    return j.select(*lines.columns, rule.alias("failed_rule"))


def load_warehouse(spark: SparkSession, source_root: str, target: str) -> DataFrame:
    """Read, clean, gate and write every raw table; returns the per-table load report.

    Dimensions are written before facts. Quarantined sale lines go to
    ``<target>/quarantine/invoice_lines`` with the rule they broke. The
    report's written counts are read back from the written tables.
    """
    report = []
    for name in DIMENSIONS + FACTS:
        raw = read_table(spark, source_root, name)
        clean = trim_text(raw)
        path = os.path.join(target, name)
        if name == "invoice_lines":
            distinct = clean.distinct()
            w = Window.partitionBy("line_id").orderBy(F.col("ingested_at").desc())
            latest = distinct.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")
            checked = quarantine_rules(latest, trim_text(read_table(spark, source_root, "customers")),
                                       trim_text(read_table(spark, source_root, "products"))).cache()
            checked.filter(F.col("failed_rule").isNotNull()).write.mode("errorifexists").parquet(
                os.path.join(target, "quarantine", name))
            checked.filter(F.col("failed_rule").isNull()).drop("failed_rule").write.mode("errorifexists").parquet(path)
            n_read = raw.count()
            n_kept = latest.count()
            n_quar = spark.read.parquet(os.path.join(target, "quarantine", name)).count()
            checked.unpersist()
            dup = n_read - n_kept
        else:
            clean.write.mode("errorifexists").parquet(path)
            n_read, n_quar, dup = raw.count(), 0, 0
        n_written = spark.read.parquet(path).count()
        if n_read != n_written + n_quar + dup:
            raise RuntimeError(f"{name}: read {n_read} != written {n_written} + quarantined {n_quar} + repeats {dup}")
        report.append((name, n_read, n_written, n_quar, dup))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_written bigint, "
                                         "rows_quarantined bigint, duplicates_removed bigint")


def business_rules(lines: DataFrame, customers: DataFrame, snapshots: DataFrame,
                   first_day: str = "2016-01-01", last_day: str = "2026-12-31", early_share: float = 0.005) -> DataFrame:
    """The rules that sales and stock must meet before a load: rule, n_rows checked, n_bad, passed.

    Nulls and unknown customers pass, and so does an empty table. No bad row is allowed, except that a share
    under ``early_share`` of lines may precede the year their customer joined. ``lines`` are current lines; they are
    counted per customer and year before they meet the customers.
    """
    day = F.col("sale_date")
    amounts = (F.col("unit_price_local") <= 0) | (F.col("quantity") <= 0) | (F.col("total_local") <= 0)
    per = lines.groupBy("customer_id", F.year(day).alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("margin_local") < 0).alias("margin"),
        F.count_if((day < F.lit(first_day).cast("date")) | (day > F.lit(last_day).cast("date"))).alias("window"),
        F.count_if(amounts).alias("amounts"))
    early = F.when(F.col("year") < F.col("join_year"), F.col("n"))
    sums = per.join(customers.select("customer_id", "join_year"), "customer_id", "left").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in (
            ("n_rows", F.col("n")), ("early", early), ("margin", F.col("margin")), ("window", F.col("window")), ("amounts", F.col("amounts")))])
    rules = {"sold_after_joining": "early", "margin_not_negative": "margin", "date_window": "window", "amounts_positive": "amounts"}
    of_lines = sums.select(F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), "n_rows", F.col(c).alias("n_bad")) for rule, c in rules.items()])).alias("r")).select("r.*")
    of_stock = snapshots.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("stock") < 0).alias("n_bad")).select(
        F.lit("stock_not_negative").alias("rule"), "n_rows", "n_bad")
    few = (F.col("rule") == "sold_after_joining") & (F.col("n_bad") < F.lit(early_share) * F.col("n_rows"))
    return of_lines.unionByName(of_stock).withColumn("passed", (F.col("n_bad") == 0) | few)


def gated_load(spark: SparkSession, source_root: str, target: str) -> DataFrame:
    """Write all raw tables under ``target`` if every business rule holds; otherwise write nothing.

    Text is trimmed and sale lines are reduced to their latest arrival. Returns the rules with ``load_written``, the same on every row.
    """
    raw = {name: read_table(spark, source_root, name) for name in DIMENSIONS + FACTS}
    raw["invoice_lines"] = current_lines(raw["invoice_lines"])
    rules = business_rules(raw["invoice_lines"], raw["customers"], raw["stock_snapshots"]).collect()
    written = all(r.passed for r in rules)
    if written:
        write_tables({name: trim_text(df) for name, df in raw.items()}, target)
    return spark.createDataFrame([(*r, written) for r in rules],
                                 "rule string, n_rows bigint, n_bad bigint, passed boolean, load_written boolean")


# The batch of rows that don't say when they arrived. It comes first, as any dated arrival of a line replaces them.
UNDATED = "0000"


def arrival_batches(lines: DataFrame, granularity: str = "month") -> list[str]:
    """Batch ids (ingest period as text) in arrival order; one small distinct query."""
    fmt = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}[granularity]
    ids = lines.select(F.coalesce(F.date_format("ingested_at", fmt), F.lit(UNDATED)).alias("b")).distinct().orderBy("b").collect()
    return [r["b"] for r in ids]


def committed_attempts(spark: SparkSession, target: str) -> DataFrame:
    """(batch, attempt): one committed attempt per batch (the smallest id when a batch was committed twice)."""
    path = os.path.join(target, "_commits")
    if not path_exists(spark, path):
        return spark.createDataFrame([], "batch string, attempt string")
    commits = spark.read.schema("batch string, attempt string").parquet(path)
    return commits.groupBy("batch").agg(F.min("attempt").alias("attempt"))


def upsert_batches(lines: DataFrame, target: str, granularity: str = "month", key: str = "line_id",
                   order: str = "ingested_at") -> DataFrame:
    """Apply arrival batches to a merge-on-read table at ``target``; returns the current state.

    A batch holds the arrivals of one period. For a period with committed batches only rows that the table
    lacks are applied, as a further batch, so late arrivals count and a second run adds nothing. A
    batch whose attempt was cut short gets a new attempt.
    """
    spark = lines.sparkSession
    fmt = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}[granularity]
    tagged = lines.withColumn("batch", F.coalesce(F.date_format(order, fmt), F.lit(UNDATED)))

    def live() -> DataFrame:
        log = spark.read.schema(tagged.schema.add("attempt", "string")).parquet(os.path.join(target, "log"))
        return log.join(F.broadcast(committed_attempts(spark, target)), ["batch", "attempt"], "left_semi").drop("attempt")

    done = [r["batch"] for r in committed_attempts(spark, target).collect()]
    for b in arrival_batches(lines, granularity):
        attempt = uuid.uuid4().hex
        batch, name = tagged.filter(F.col("batch") == b).select(lines.columns).dropDuplicates(), b
        if earlier := [x for x in done if x.partition("+")[0] == b]:
            name = f"{b}+{len(earlier)}"
            batch = batch.subtract(live().filter(F.col("batch").isin(earlier)).select(lines.columns))
            if batch.isEmpty():
                continue
        batch.withColumns({"batch": F.lit(name), "attempt": F.lit(attempt)}).write.mode("append").partitionBy(
            "batch", "attempt").parquet(os.path.join(target, "log"))
        spark.createDataFrame([(name, attempt)], "batch string, attempt string").coalesce(1).write.mode(
            "append").parquet(os.path.join(target, "_commits"))
    return current_state(live(), key, order)


def current_state(log: DataFrame, key: str = "line_id", order: str = "ingested_at") -> DataFrame:
    """Latest arrival per key over every applied batch."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return log.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n", "batch")


def appended_rows(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The rows of an appended table, without those of runs that were cut short."""
    data = spark.read.schema(StructType([*schema.fields, StructField("run", StringType())])).parquet(os.path.join(target, "data"))
    marks = spark.read.schema(MARK).parquet(os.path.join(target, "_high_water"))
    return data.join(F.broadcast(marks.select("run")), "run", "left_semi").drop("run")


# One row for each finished run, with the greatest date it appended.
MARK = "run string, mark date"


def append_incremental(source: DataFrame, target: str, initial_cutoff: str, date_col: str = "sale_date") -> DataFrame:
    """Append rows dated after the target's high-water mark; returns the rows appended by this run.

    The mark starts at ``initial_cutoff`` and advances to the greatest
    appended date, so a second run with nothing newer appends nothing. A run counts once its mark is written: what a stopped run
    left behind is appended again by the next one, and ``appended_rows`` reads it only once.
    """
    spark = source.sparkSession
    mark_path = os.path.join(target, "_high_water")
    cutoff = spark.read.schema(MARK).parquet(mark_path).agg(F.max("mark")).first()[0] if path_exists(spark, mark_path) else None
    cut = F.lit(cutoff) if cutoff is not None else F.to_date(F.lit(initial_cutoff))
    fresh = source.filter(F.col(date_col) > cut).dropDuplicates()
    run = uuid.uuid4().hex
    fresh.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(os.path.join(target, "data"))
    appended = spark.read.schema(StructType([*fresh.schema.fields, StructField("run", StringType())])).parquet(
        os.path.join(target, "data")).filter(F.col("run") == run).drop("run")
    mark = appended.agg(F.lit(run).alias("run"), F.coalesce(F.max(date_col), cut).cast("date").alias("mark"))
    mark.coalesce(1).write.mode("append").parquet(mark_path)
    return appended

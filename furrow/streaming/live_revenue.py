"""Daily counted revenue per branch, kept up to date as sale lines stream in.

The stream reads sale-line files as they land. A line is late, and ignored,
when it arrives more than ``late_days`` after the end of its sale day; the
rule compares each row's own two timestamps, so the result does not depend
on how rows are grouped into micro-batches. Re-sent lines replace their
earlier state, which a streaming aggregate cannot retract, so each
micro-batch (``foreachBatch``):

1. appends its kept rows and its late-row counts under
   ``batch=<id>/attempt=<uuid>`` folders of ``state`` and ``late``;
2. then records (batch, attempt) in ``_commits``.

Once the files at hand are consumed, the days that these batches touched are
computed anew from ``state``, appended to ``days`` under the number of the
last batch and recorded in ``_day_commits``. So a batch costs what it brings
and never reads what came before it; a run that stopped before this step
leaves it to the next one.

Readers use one committed attempt per batch, so a batch replayed after a
failure adds a new attempt instead of counting twice, and nothing is ever
deleted. The query's checkpoint records which files each batch consumed,
so a stopped stream resumes with the next batch. The final table is the
newest version of every day.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.columns import norm_status
from furrow.operators.staging import COUNTED_STATUSES
from furrow.sources.tables import SCHEMAS


def is_late(late_days: int = 7):
    """ingested_at more than ``late_days`` after the end of the sale day."""
    end_of_day = F.to_timestamp(F.date_add("sale_date", 1))
    return F.col("ingested_at") > end_of_day + F.expr(f"INTERVAL {int(late_days)} DAYS")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _latest(state: DataFrame) -> DataFrame:
    w = Window.partitionBy("line_id").orderBy(F.col("ingested_at").desc())
    return state.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")


def _day_totals(latest: DataFrame) -> DataFrame:
    counted = latest.filter(norm_status("status").isin(*COUNTED_STATUSES))
    return counted.groupBy("sale_date", "branch_id").agg(
        F.sum("total_local").cast("decimal(28,2)").alias("revenue"), F.count(F.lit(1)).alias("lines"))


def _committed(spark: SparkSession, target: str, commits: str = "_commits") -> DataFrame:
    """(batch, attempt): one committed attempt per micro-batch."""
    path = os.path.join(target, commits)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], "batch long, attempt string")
    return (spark.read.schema("batch long, attempt string").parquet(path)
            .groupBy("batch").agg(F.min("attempt").alias("attempt")))


def _commit(spark: SparkSession, target: str, batch: int, attempt: str, commits: str = "_commits") -> None:
    spark.createDataFrame([(batch, attempt)], "batch long, attempt string").coalesce(1).write.mode("append").parquet(
        os.path.join(target, commits))


def _read_committed(spark: SparkSession, target: str, name: str, schema, commits: str = "_commits") -> DataFrame:
    df = spark.read.schema(schema).parquet(os.path.join(target, name))
    return df.join(F.broadcast(_committed(spark, target, commits)), ["batch", "attempt"], "left_semi")


def _append(df: DataFrame, target: str, name: str, batch: int, attempt: str) -> None:
    tagged = df.withColumns({"batch": F.lit(batch).cast("long"), "attempt": F.lit(attempt)})
    tagged.write.mode("append").partitionBy("batch", "attempt").parquet(os.path.join(target, name))


def _batch_writer(target: str, late_days: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        late, number, attempt = is_late(late_days), int(batch_id), uuid.uuid4().hex
        # Exact repeats stay in the state; the latest arrival of a line is one row all the same.
        _append(batch.filter(~late), target, "state", number, attempt)
        _append(batch.filter(late).groupBy("sale_date", "branch_id").agg(F.count(F.lit(1)).alias("late")), target, "late", number, attempt)
        _commit(batch.sparkSession, target, number, attempt)
    return write


def _update_days(spark: SparkSession, target: str) -> None:
    """Compute the days touched by batches that came after the last update, and append them to ``days``."""
    newest = _committed(spark, target).agg(F.max("batch")).first()[0]
    done = _committed(spark, target, "_day_commits").agg(F.max("batch")).first()[0]
    if newest is None or newest == done:
        return
    state = _read_committed(spark, target, "state", f"{SCHEMAS['invoice_lines']}, batch long, attempt string")
    touched = state.filter(F.col("batch") > (-1 if done is None else done)).select("sale_date", "branch_id").distinct().persist()
    # Every arrival of a line carries the line's own sale day and branch, so the lines of the touched days
    # hold all the rows their latest state needs; files without such days are skipped by their statistics.
    first, last = touched.agg(F.min("sale_date"), F.max("sale_date")).first()
    relevant = state.filter(F.col("sale_date").between(F.lit(first), F.lit(last))).join(
        F.broadcast(touched), ["sale_date", "branch_id"], "left_semi")
    # A day whose last counted line was cancelled gets a zero row, which replaces its old total.
    days = (touched.join(_day_totals(_latest(relevant)), ["sale_date", "branch_id"], "left")
            .withColumns({"revenue": F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)"), "lines": F.coalesce("lines", F.lit(0)).cast("long")}))
    attempt = uuid.uuid4().hex
    _append(days, target, "days", newest, attempt)
    _commit(spark, target, newest, attempt, "_day_commits")
    touched.unpersist()


def run_live_revenue(spark: SparkSession, source: str, target: str, late_days: int = 7,
                     files_per_batch: int = 1) -> None:
    """Run the stream over every file now under ``source``, bring the days up to date and stop (resumable via the checkpoint).

    ``source`` is a folder of Parquet files, or one Parquet file (then its
    folder is watched for files of that name only).
    """
    reader = spark.readStream.schema(SCHEMAS["invoice_lines"]).option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, source):
        stream = reader.parquet(source)
    else:
        stream = reader.option("pathGlobFilter", os.path.basename(source.rstrip("/"))).parquet(
            os.path.dirname(source.rstrip("/")))
    query = (stream.writeStream.foreachBatch(_batch_writer(target, late_days))
             .option("checkpointLocation", os.path.join(target, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    _update_days(spark, target)


def live_revenue_table(spark: SparkSession, target: str) -> DataFrame:
    """(sale_date, branch_id, revenue, lines, late_dropped): the newest version of every day."""
    days_schema = "sale_date date, branch_id int, revenue decimal(28,2), lines long, batch long, attempt string"
    late_schema = "sale_date date, branch_id int, late long, batch long, attempt string"
    days = _read_committed(spark, target, "days", days_schema, "_day_commits")
    w = Window.partitionBy("sale_date", "branch_id").orderBy(F.col("batch").desc())
    newest = days.withColumn("_n", F.row_number().over(w)).filter("_n = 1 and lines > 0").drop("_n", "batch", "attempt")
    late = _read_committed(spark, target, "late", late_schema).groupBy("sale_date", "branch_id").agg(
        F.sum("late").alias("_late"))
    j = newest.join(late, ["sale_date", "branch_id"], "full")
    return j.select("sale_date", "branch_id", F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce("_late", F.lit(0)).cast("long").alias("late_dropped"))


# Reference SQL (DuckDB) for the final table: late rows dropped per row, then
# the latest kept arrival of every line, counted per day and branch.
LIVE_DAILY_REVENUE_SQL = """
WITH flagged AS (
  SELECT *, ingested_at > CAST(sale_date + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 7 DAY AS late FROM invoice_lines),
kept AS (SELECT DISTINCT * EXCLUDE (late) FROM flagged WHERE NOT late),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn FROM kept)
           WHERE rn = 1),
days AS (SELECT sale_date, branch_id, CAST(sum(total_local) AS DECIMAL(28,2)) AS revenue, count(*) AS lines
         FROM latest WHERE lower(trim(status)) IN ('facturada', 'entregada') GROUP BY ALL),
late AS (SELECT sale_date, branch_id, count(*) AS late_dropped FROM flagged WHERE late GROUP BY ALL)
SELECT coalesce(d.sale_date, l.sale_date) AS sale_date, coalesce(d.branch_id, l.branch_id) AS branch_id,
       coalesce(d.revenue, 0) AS revenue, coalesce(d.lines, 0) AS lines, coalesce(l.late_dropped, 0) AS late_dropped
FROM days d FULL JOIN late l ON d.sale_date = l.sale_date AND d.branch_id = l.branch_id
"""

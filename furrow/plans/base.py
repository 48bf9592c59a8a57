"""Shared inputs of the jobs: typed tables and current / counted sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators.staging import counted_lines, current_lines
from furrow.sources.tables import SCHEMAS, Tables


def tables(spark: SparkSession, root: str | Tables) -> Tables:
    """The raw tables under a folder. Tables that are open already stay as they are, with the lines they keep."""
    return root if isinstance(root, Tables) else Tables(spark, root)


def keep_current(t: Tables, path: str) -> None:
    """Find the latest arrival of every sale line once and write it to ``path``; jobs that are given ``t`` read it from there."""
    current(t).write.parquet(path)
    t.current = t.spark.read.schema(SCHEMAS["invoice_lines"]).parquet(path)


def arrivals(t: Tables) -> DataFrame:
    """Every arrival of every sale line, those of a line in the same part.

    There are as many parts as the session has shuffle partitions. These aren't merged, so what
    a task sorts, and what the steps after it gather from a part, stays small on large tables.
    """
    parts = int(t.spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return t["invoice_lines"].repartition(parts, "line_id")


def current(t: Tables) -> DataFrame:
    """Latest arrival of every sale line."""
    return t.current if t.current is not None else current_lines(arrivals(t))


def counted(t: Tables) -> DataFrame:
    """Current sale lines whose status counts as revenue."""
    return counted_lines(current(t), already_current=True)


# Reference SQL (DuckDB): the latest arrival of every sale line, and those whose status counts.
CURRENT_LINES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn FROM invoice_lines)
WHERE rn = 1
"""
COUNTED_LINES_SQL = f"""
SELECT * FROM ({CURRENT_LINES_SQL}) WHERE lower(trim(status)) IN ('facturada', 'entregada')
"""

"""Many checks of a table from a single pass over it.

``tally`` counts how often each value occurs in every column that some check asks about. The counts of all tables are
small beside them and answer the questions about keys, references, nulls and coverage. Of a key only the repeats are
counted, as its values are as many as the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.columns import ratio

FINDING = ["check", "table_name", "n_rows", "n_bad", "value", "level"]


def key(df: DataFrame, columns: list[str]) -> Column:
    """False for one row of every key and true for its repeats; null if any column of the key is null."""
    parts = [df[c] for c in columns]
    repeated = F.row_number().over(Window.partitionBy(*parts).orderBy(*parts)) > 1
    return F.when(reduce(Column.__and__, (part.isNotNull() for part in parts)), repeated)


def tally(df: DataFrame, table: str, items: dict[str, Column]) -> DataFrame:
    """(table_name, item, value, n): the rows that hold each value of every item, counted in one scan."""
    cells = F.array(*(F.struct(F.lit(name).alias("item"), value.cast("string").alias("value")) for name, value in items.items()))
    return (df.select(cells.alias("cells")).select(F.explode("cells").alias("cell"))
            .groupBy("cell.item", "cell.value").agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(table).alias("table_name"), "item", "value", "n"))


def findings(df: DataFrame, check: Column, n_rows: Column, n_bad: Column, value: Column, level: Column) -> DataFrame:
    return df.select(check.alias("check"), "table_name", n_rows.cast("long").alias("n_rows"), n_bad.cast("long").alias("n_bad"),
                     value.cast("double").alias("value"), level.alias("level"))


def key_findings(tallies: DataFrame) -> DataFrame:
    """Null keys and surplus rows for every item ``key:<columns>``."""
    bad = F.when(F.col("value").eqNullSafe("false"), 0).otherwise(F.col("n"))
    found = tallies.where(F.col("item").startswith("key:")).groupBy("table_name", "item").agg(F.sum("n").alias("n_rows"), F.sum(bad).alias("n_bad"))
    return findings(found, F.col("item"), F.col("n_rows"), F.col("n_bad"), F.lit(None), F.when(F.col("n_bad") == 0, "OK").otherwise("ERR"))


def null_findings(tallies: DataFrame, bands: DataFrame) -> DataFrame:
    """Share of nulls for every item ``nulls:<column>``, against ``bands`` (table_name, item, low, high, required)."""
    found = (tallies.where(F.col("item").startswith("nulls:")).groupBy("table_name", "item")
             .agg(F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_bad")))
    share = F.coalesce(ratio("n_bad", "n_rows"), F.lit(0.0))
    level = F.when(share.between(F.col("low"), F.col("high")), "OK").when(F.col("required"), "ERR").otherwise("WARN")
    return findings(found.join(bands, ["table_name", "item"]), F.col("item"), F.col("n_rows"), F.col("n_bad"), share, level)


def reference_findings(tallies: DataFrame, parents: dict[str, str]) -> DataFrame:
    """Values of every item ``reference:<table.column>`` that ``member:<parent>`` lacks; ``parents`` names each one's parent."""
    parent = F.create_map(*(F.lit(x) for pair in parents.items() for x in pair))
    used = tallies.where(F.col("item").startswith("reference:")).withColumn("parent", parent[F.col("item")])
    members = (tallies.where(F.col("item").startswith("member:") & F.col("value").isNotNull())
               .select(F.substring_index("item", ":", -1).alias("parent"), "value", F.lit(True).alias("known")))
    orphan = F.col("value").isNotNull() & F.col("known").isNull()
    found = used.join(members, ["parent", "value"], "left").groupBy("table_name", "item").agg(
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("n_bad"), F.count_if(orphan).alias("values"))
    return findings(found, F.col("item"), F.lit(None), F.col("n_bad"), F.col("values"), F.when(F.col("n_bad") == 0, "OK").otherwise("ERR"))


def coverage_findings(tallies: DataFrame, members: dict[str, tuple[str, float, float | None]], months: str) -> DataFrame:
    """Members that no row refers to, and months without rows.

    ``members`` maps a parent to the item that refers to it, the share of unused members that is fine, and the one from which
    on it is an error (None: never). ``months`` is the item with the first day of every row's month.
    """
    item = F.create_map(*(F.lit(x) for name, (used, _, _) in members.items() for x in (name, used)))
    limits = {name: (ok, warn) for name, (_, ok, warn) in members.items()}
    listed = (tallies.where(F.col("item").isin([f"member:{name}" for name in members]) & F.col("value").isNotNull())
              .select(F.substring_index("item", ":", -1).alias("table_name"), "value").withColumn("item", item[F.col("table_name")]))
    used = tallies.select("item", "value", F.lit(True).alias("used"))
    counts = listed.join(used, ["item", "value"], "left").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("used").isNull()).alias("n_bad"))
    month = F.col("value").cast("date")
    span = (F.months_between(F.max(month), F.min(month)) + 1).cast("long")
    calendar = tallies.where((F.col("item") == months) & F.col("value").isNotNull()).agg(span.alias("n_rows"), (span - F.count("value")).alias("n_bad"))
    share = ratio("n_bad", "n_rows")
    level = F.when(F.col("n_bad") == 0, "OK")
    for name, (ok, warn) in limits.items():
        own = F.col("table_name") == name
        level = level.when(own & (share < ok), "OK")
        if warn is not None:
            level = level.when(own & (share >= warn), "ERR")
    return findings(counts.unionByName(calendar.select(F.lit("months").alias("table_name"), "n_rows", "n_bad")),
                    F.concat(F.lit("coverage:"), "table_name"), F.col("n_rows"), F.col("n_bad"), share, level.otherwise("WARN"))

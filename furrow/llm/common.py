"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.session import checkpoint_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    what follows sees real sizes. The folder belongs to the session's user, who
    may empty it once the results are written.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/staged-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_id(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``__row`` (long), which tells documents apart even where they share an id or have none.

    It is the id itself, and a hash of id and text only for rows with a shared or missing id. So rows that agree in both
    share it. An input column of that name is replaced.
    """
    own, text = F.col(id_col).cast("long"), F.col(text_col)
    # A hash skips nulls and of nulls alone is its seed, 42, which may be a document's id.
    hashed = F.xxhash64(F.lit("row"), own.isNull(), text.isNull(), own, text)
    # Reads the ids alone. Written first, so that Spark sees how few there are and picks the join by that.
    shared = staged(docs.select(own.alias("__shared")).where("__shared is not null").groupBy("__shared").count()
                    .where("count > 1").select("__shared"))
    return (docs.join(shared, own == F.col("__shared"), "left")
            .withColumn("__row", F.when(own.isNotNull() & F.col("__shared").isNull(), own).otherwise(hashed))
            .drop("__shared"))


def utf8_size(text: Column) -> Column:
    """Bytes of the text in UTF-8; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def number_rows(df: DataFrame, group: list[str], order: str, tie: str, name: str,
                rows: int, per_task: int = 50_000) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... by (``order``, ``tie``) without one task per group.

    ``order`` is a long that spreads evenly over its whole range (a hash); its top bits cut
    every group into slices. Slices are numbered on their own and shifted by the number of rows in
    the slices before. ``rows`` is the number of rows of ``df``, which is read twice and
    so should be staged.
    """
    bits = min(40, max(4, math.ceil(math.log2(max(1, rows) / per_task + 1))))
    # The sign bit is flipped so that slices follow the signed order of the hash.
    part = F.shiftrightunsigned(F.col(order).bitwiseXOR(F.lit(-2**63)), 64 - bits)
    cut = df.withColumn("__slice", part)
    keys = [*group, "__slice"]
    before = Window.partitionBy(*group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
              .select(*keys, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(order, tie)) - 1
    return (cut.withColumn("__place", place).join(starts, keys)
            .withColumn(name, (F.col("__place") + F.col("__start")).cast("long"))
            .drop("__slice", "__place", "__start"))


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest node that each node reaches, for undirected ``edges`` (a long, b long).

    Returns (node, component) for every node that has an edge. Each round takes the smallest
    label among a node's neighbours and then the label of that label, so long chains
    shrink by half. Stops when nothing changes; raises if that takes more than ``max_rounds``.
    """
    both = staged(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .where("a <> b").distinct())
    labels = staged(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node"))
    for _ in range(max_rounds):
        near = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy("a").agg(F.min("label").alias("near")))
        hooked = (labels.join(near.withColumnRenamed("a", "node"), "node")
                  .select("node", F.col("label").alias("old"), F.least("label", "near").alias("label")))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = staged(hooked.join(jump, "label", "left")
                        .select("node", "old", F.least("label", "next").alias("label")))
        if labels.where("label <> old").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.drop("old")
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")

"""Market-basket work: product pair rules from customer-day baskets and cross-sell offers.

Pair counting never emits every pair of a basket as rows. Items below the
minimum support cannot be part of a frequent pair, so they are dropped
first; the survivors get dense indices. With few of them, each task adds the
co-occurrences of its baskets into one count matrix with NumPy and emits its
non-zero cells. With many, it gathers pairs up to a fixed number, counts them
and goes on. Spark then sums the counts per pair, so the catalogue's size and
huge baskets never decide how much memory a task needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Above this many frequent items a task gathers pairs, up to PAIR_BUFFER at a time, instead of filling a matrix.
DENSE_ITEM_LIMIT = 2048
PAIR_BUFFER = 4_000_000


def baskets(counted: DataFrame) -> DataFrame:
    """Distinct (customer_id, sale_date, product_id): one row per product in a customer-day basket."""
    return counted.select("customer_id", "sale_date", "product_id").distinct()


def _pair_counter(n_items: int, dense_limit: int, buffer: int):
    """Count the pairs of a task's baskets; each frame it returns holds partial counts."""
    def dense(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((n_items, n_items), dtype=np.int32)
        for batch in batches:
            for items in batch["items"]:
                counts[np.ix_(items, items)] += 1
        a, b = np.nonzero(np.triu(counts, 1))
        yield pd.DataFrame({"a": a.astype(np.int32), "b": b.astype(np.int32), "n": counts[a, b].astype(np.int64)})

    def sparse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0

        def counted() -> pd.DataFrame:
            pairs, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pd.DataFrame({"a": (pairs // n_items).astype(np.int32), "b": (pairs % n_items).astype(np.int32), "n": n.astype(np.int64)})

        for batch in batches:
            for items in batch["items"]:
                items = np.sort(np.asarray(items, dtype=np.int64))
                for i in range(len(items) - 1):
                    waiting.append(items[i] * n_items + items[i + 1:])
                    size += len(waiting[-1])
                    if size >= buffer:
                        yield counted()
                        waiting, size = [], 0
        if waiting:
            yield counted()

    return dense if n_items <= dense_limit else sparse


def association_rules(counted: DataFrame, min_share: float = 0.005, dense_limit: int = DENSE_ITEM_LIMIT, buffer: int = PAIR_BUFFER) -> DataFrame:
    """Pair rules in both directions with pair baskets, support, confidence and lift."""
    b = baskets(counted)
    n_baskets = b.select("customer_id", "sale_date").distinct().count()
    if n_baskets == 0:
        return counted.sparkSession.createDataFrame(
            [], "antecedent string, consequent string, pair_baskets bigint, support double, confidence double, lift double")
    min_count = max(1, int(min_share * n_baskets))
    item_n = b.groupBy("product_id").agg(F.count(F.lit(1)).alias("item_baskets"))
    frequent = item_n.filter(F.col("item_baskets") >= min_count)
    w = Window.orderBy("product_id")
    # The frequent items: at most (sum of basket sizes) / min_count rows, indexed in one ordered pass.
    indexed = frequent.select("product_id", "item_baskets", (F.row_number().over(w) - 1).cast("int").alias("idx"))
    indexed = indexed.cache()
    n_items = indexed.count()
    lists = (b.join(F.broadcast(indexed.select("product_id", "idx")), "product_id")
             .groupBy("customer_id", "sale_date").agg(F.collect_list("idx").alias("items"))
             .filter(F.size("items") >= 2).select("items"))
    partial = lists.mapInPandas(_pair_counter(n_items, dense_limit, buffer), "a int, b int, n long")
    pairs = partial.groupBy("a", "b").agg(F.sum("n").alias("pair_baskets")).filter(F.col("pair_baskets") >= min_count)
    ia = indexed.select(F.col("idx").alias("a"), F.col("product_id").alias("pa"), F.col("item_baskets").alias("na"))
    ib = indexed.select(F.col("idx").alias("b"), F.col("product_id").alias("pb"), F.col("item_baskets").alias("nb"))
    named = pairs.join(F.broadcast(ia), "a").join(F.broadcast(ib), "b")
    both = named.select(F.explode(F.array(
        F.struct(F.col("pa").alias("antecedent"), F.col("pb").alias("consequent"), F.col("na").alias("n_ante"),
                 F.col("nb").alias("n_cons")),
        F.struct(F.col("pb").alias("antecedent"), F.col("pa").alias("consequent"), F.col("nb").alias("n_ante"),
                 F.col("na").alias("n_cons")))).alias("r"), "pair_baskets").select("r.*", "pair_baskets")
    total = float(n_baskets)
    conf = F.col("pair_baskets") / F.col("n_ante")
    return both.select("antecedent", "consequent", F.col("pair_baskets").cast("long"),
                       (F.col("pair_baskets") / total).alias("support"), conf.alias("confidence"),
                       (conf / (F.col("n_cons") / total)).alias("lift"))


def cross_sell(counted: DataFrame, rules: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` products per customer from the best 2n rules (by lift) of each owned product."""
    w = Window.partitionBy("antecedent").orderBy(F.col("lift").desc(), "consequent")
    kept = rules.select("*", F.row_number().over(w).alias("_r")).filter(F.col("_r") <= 2 * n).select(
        F.col("antecedent").alias("product_id"), "consequent", (F.col("confidence") * F.col("lift")).alias("_s"))
    owned = counted.select("customer_id", "product_id").distinct()
    cand = owned.join(kept, "product_id").select("customer_id", F.col("consequent").alias("product_id"), "_s")
    cand = cand.join(owned, ["customer_id", "product_id"], "left_anti")
    scored = cand.groupBy("customer_id", "product_id").agg(F.max("_s").alias("score"))
    rw = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product_id")
    return scored.select("customer_id", F.row_number().over(rw).cast("int").alias("rank"), "product_id", "score").filter(
        F.col("rank") <= n)

"""Exact percentiles and column profiles computed without sorting the rows.

``percentile`` as an aggregate keeps every distinct value of a group in one buffer at the final merge. Here a sketch of
fixed size brackets each wanted rank first. Then only the values inside the bracket are told apart, and those below it
are merely counted, so no task ever holds a whole group and no sorted copy is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A rank in the sketch is off by at most one part in ACCURACY of the rows; the brackets allow for SLACK such parts.
ACCURACY, SLACK = 10_000, 5


def exact_percentiles(df: DataFrame, value: str, probs: dict[str, float],
                      by: Sequence[str] = ()) -> DataFrame:
    """Exact percentiles of ``value`` with linear interpolation between ranks.

    ``probs`` maps output column names to fractions (0.5 = median). Nulls are
    ignored. Returns one row per ``by`` group holding at least one value,
    with a column per entry of ``probs`` (doubles).
    """
    by, names = list(by), list(probs)
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    ends = [min(1.0, max(0.0, p + side * SLACK / ACCURACY)) for p in probs.values() for side in (-1, 1)]
    sketch = vals.groupBy(*by).agg(F.struct(F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", ends, ACCURACY).alias("ends")).alias("_s"))
    if by:
        keys = sketch.select("_s", *(F.col(c).alias(f"_by_{c}") for c in by))
        same = F.lit(True)
        for c in by:
            same = same & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
        # Broadcast, as a shuffle by group would put all values of a group in one task.
        vals = vals.join(F.broadcast(keys), same).select(*by, "_v", "_s")
    else:
        vals = vals.select("_v", sketch.scalar().alias("_s"))

    # Few rows need no bracket. Null stands for all values below it; those above it are left out.
    n, v, few = F.col("_s.n"), F.col("_v"), F.col("_s.n") <= ACCURACY
    low, high = (lambda i: F.get("_s.ends", F.lit(2 * i))), (lambda i: F.get("_s.ends", F.lit(2 * i + 1)))
    places = F.filter(F.array(*(F.struct(F.lit(i).alias("i"), F.when(few | (v >= low(i)), v).alias("v"), (few | (v <= high(i))).alias("kept"))
                                for i in range(len(names)))), lambda x: x["kept"])
    counts = (vals.select(*by, n.alias("_n"), F.explode(places).alias("_p"))
              .groupBy(*by, "_n", F.col("_p.i").alias("_i"), F.col("_p.v").alias("_v")).agg(F.count(F.lit(1)).alias("_rows")))
    upto = F.sum("_rows").over(Window.partitionBy(*by, "_i").orderBy(F.col("_v").asc_nulls_first()))
    exact = 1 + F.get(F.array(*(F.lit(float(p)) for p in probs.values())), F.col("_i")) * (F.col("_n") - 1)
    ranked = counts.withColumn("_upto", upto).withColumn("_exact", exact)
    at = lambda rank: F.min(F.when(F.col("_upto") >= rank("_exact"), F.col("_v")))
    missed = F.max(F.col("_v").isNull() & (F.col("_upto") >= F.floor("_exact"))) | at(F.ceil).isNull()
    found = ranked.groupBy(*by, "_i", "_exact").agg(at(F.floor).alias("_lo"), at(F.ceil).alias("_hi"), missed.alias("_missed"))
    value_at = F.when(F.col("_missed"), F.raise_error(F.lit("a percentile lies outside its bracket"))).otherwise(
        F.col("_lo") + (F.col("_exact") - F.floor("_exact")) * (F.col("_hi") - F.col("_lo")))
    return (found.select(*by, "_i", value_at.alias("_q")).groupBy(*by)
            .agg(*(F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(name) for i, name in enumerate(names)),
                 F.count(F.lit(1)).alias("_rows")).where("_rows > 0").drop("_rows"))


def profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column.

    The columns are unpivoted into (column_name, value) rows so one
    aggregation and one percentile pass cover them all.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_c")).select("_c.column_name", "_c.value")
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quart = exact_percentiles(long, "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, by=["column_name"])
    names = long.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(basic, "column_name", "left").join(quart, "column_name", "left")
            .select("column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", "stddev",
                    "min", "p25", "p50", "p75", "max"))

"""Data-quality audit: keys, references, nulls, row rules, coverage, lifecycle, outliers, geometry.

Each check returns findings as rows with an OK / WARN / ERR level. Checks
aggregate first and join afterwards: a reference check groups the child
column to its distinct values (a map-side partial aggregate) before the
anti join, so a hot customer holding a third of all lines becomes one row
before any shuffle of the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import norm_status, ratio
from furrow.operators.ranking import global_order
from furrow.operators.stats import exact_percentiles

KNOWN_SALE_STATUSES = ("facturada", "entregada", "cancelada", "pendiente", "devuelta")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def check_keys(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Rows, rows with a null key column and surplus duplicates (sum of count - 1) for one key."""
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    totals = df.agg(F.count(F.lit(1)).alias("n_rows"), _count_if(any_null).alias("null_keys"))
    groups = df.filter(~any_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    surplus = groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("surplus"))
    out = totals.crossJoin(surplus)
    level = F.when((F.col("null_keys") == 0) & (F.col("surplus") == 0), "OK").otherwise("ERR")
    return out.select(F.lit(table).alias("table_name"), F.lit(", ".join(keys)).alias("key_columns"),
                      F.col("n_rows").cast("long"), F.col("null_keys").cast("long"), "surplus", level.alias("level"))


def check_foreign_key(child: DataFrame, child_name: str, column: str, parent: DataFrame, parent_name: str,
                      parent_key: str) -> DataFrame:
    """Distinct orphan values and the child rows holding them, for one reference column."""
    values = child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(
        F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(parent_key).alias("_v")).distinct()
    orphans = values.join(parents, "_v", "left_anti")
    agg = orphans.agg(F.count(F.lit(1)).cast("long").alias("orphan_values"),
                      F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows"))
    return agg.select(F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"), "orphan_values",
                      "orphan_rows", F.when(F.col("orphan_values") == 0, "OK").otherwise("ERR").alias("level"))


def check_nulls(df: DataFrame, table: str, bands: dict[str, tuple[float, float]],
                required: Sequence[str] = ()) -> DataFrame:
    """Null count and share per column with a pass band; one aggregate for all columns.

    ``required`` columns fail with ERR, the others with WARN.
    """
    cols = list(bands)
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[_count_if(F.col(c).isNull()).alias(c) for c in cols])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("n_null"),
                              F.lit(bands[c][0]).alias("_lo"), F.lit(bands[c][1]).alias("_hi"),
                              F.lit(c in set(required)).alias("_req")) for c in cols])
    long = agg.select(F.col("_n").cast("long").alias("n_rows"), F.explode(rows).alias("_r")).select("n_rows", "_r.*")
    share = ratio("n_null", "n_rows")
    inside = (F.coalesce(share, F.lit(0.0)) >= F.col("_lo")) & (F.coalesce(share, F.lit(0.0)) <= F.col("_hi"))
    level = F.when(inside, "OK").when(F.col("_req"), "ERR").otherwise("WARN")
    return long.select(F.lit(table).alias("table_name"), "column_name", "n_rows", "n_null",
                       share.alias("null_share"), level.alias("level"))


def sale_line_rules(start: str = "2016-01-01", end: str = "2026-12-31", max_discount: float = 0.15,
                    tolerance: float = 0.01) -> dict[str, Column]:
    """Row rules for sale lines as ``name -> predicate``; a null predicate passes."""
    expected = F.col("quantity") * F.col("unit_price_local") * (F.lit(1) - F.col("discount_pct"))
    return {
        "quantity_positive": F.col("quantity") > 0,
        "discount_range": (F.col("discount_pct") >= 0) & (F.col("discount_pct") <= F.lit(max_discount)),
        "price_positive": F.col("unit_price_local") > 0,
        "status_known": norm_status("status").isin(*KNOWN_SALE_STATUSES),
        "date_window": F.col("sale_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")),
        "not_sunday": F.dayofweek("sale_date") != 1,
        "total_consistent": F.abs(F.col("total_local") - expected) <= F.lit(tolerance) * F.abs(expected),
        "margin_below_total": F.col("margin_local") <= F.col("total_local"),
    }


def check_rules(df: DataFrame, rules: dict[str, Column], warn_share: float = 0.01) -> DataFrame:
    """Rows breaking each rule, all rules counted in one pass over ``df``."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[_count_if(~pred).alias(name) for name, pred in rules.items()])
    rows = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("n_bad")) for n in rules])
    long = agg.select(F.col("_n").cast("long").alias("n_rows"), F.explode(rows).alias("_r")).select("_r.rule", "n_rows", "_r.n_bad")
    share = ratio("n_bad", "n_rows")
    level = F.when(F.col("n_bad") == 0, "OK").when(share < warn_share, "WARN").otherwise("ERR")
    return long.select("rule", "n_rows", "n_bad", share.alias("share"), level.alias("level"))


def check_coverage(members: DataFrame, key: str, used: DataFrame, used_key: str, dimension: str,
                   ok_below: float | None, warn_below: float | None = None) -> DataFrame:
    """Members with no fact rows: count, share and level.

    OK below ``ok_below`` (``None``: only when every member is covered),
    then WARN below ``warn_below`` (``None``: any other share), else ERR.
    """
    m = members.select(F.col(key).alias("_k")).distinct()
    u = used.select(F.col(used_key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    unc = m.join(u, "_k", "left_anti").agg(F.count(F.lit(1)).alias("uncovered"))
    tot = m.agg(F.count(F.lit(1)).alias("members"))
    out = tot.crossJoin(unc)
    share = ratio("uncovered", "members")
    ok = F.col("uncovered") == 0 if ok_below is None else F.coalesce(share, F.lit(0.0)) < ok_below
    level = F.when(ok, "OK")
    level = level.when(share < warn_below, "WARN").otherwise("ERR") if warn_below is not None else level.otherwise("WARN")
    return out.select(F.lit(dimension).alias("dimension"), F.col("members").cast("long"),
                      F.col("uncovered").cast("long"), share.alias("uncovered_share"), level.alias("level"))


def month_members(lines: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Every calendar month from the first to the last month of ``date_col``."""
    span = lines.agg(F.trunc(F.min(date_col), "month").alias("_s"), F.trunc(F.max(date_col), "month").alias("_e"))
    return span.select(F.explode(F.sequence("_s", "_e", F.expr("interval 1 month"))).alias("month"))


def dimension_coverage(customers: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Share of customers, products and months without any sale line."""
    months = lines.select(F.trunc("sale_date", "month").alias("month"))
    return (check_coverage(customers, "customer_id", lines, "customer_id", "customers", 0.05, 0.15)
            .unionByName(check_coverage(products, "product_id", lines, "product_id", "products", 0.10))
            .unionByName(check_coverage(month_members(lines), "month", months, "month", "months", None)))


def lifecycle_violations(current: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines dated before the customer's join year, and lines in or after a churned customer's leave year.

    Lines are first counted per customer and year, so the join meets one
    row per customer-year however many lines a single customer holds.
    """
    per = current.groupBy("customer_id", F.year("sale_date").alias("_y")).agg(F.count(F.lit(1)).alias("_n"))
    j = per.join(customers.select("customer_id", "join_year", "leave_year"), "customer_id")
    before = F.col("_y") < F.col("join_year")
    after = F.col("leave_year").isNotNull() & (F.col("_y") >= F.col("leave_year"))
    agg = j.agg(F.sum("_n").alias("n_rows"),
                F.sum(F.when(before, F.col("_n"))).alias("b_bad"),
                F.count_distinct(F.when(before, F.col("customer_id"))).alias("b_cust"),
                F.sum(F.when(after, F.col("_n"))).alias("a_bad"),
                F.count_distinct(F.when(after, F.col("customer_id"))).alias("a_cust"))
    rows = F.array(
        F.struct(F.lit("before_join").alias("check_name"), F.col("b_bad").alias("n_bad"), F.col("b_cust").alias("customers"),
                 F.lit(0.005).alias("_ok"), F.lit(0.02).alias("_warn")),
        F.struct(F.lit("after_leave").alias("check_name"), F.col("a_bad").alias("n_bad"), F.col("a_cust").alias("customers"),
                 F.lit(0.05).alias("_ok"), F.lit(None).cast("double").alias("_warn")))
    long = agg.select(F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), F.explode(rows).alias("_r")).select(
        "_r.check_name", "n_rows", F.coalesce("_r.n_bad", F.lit(0)).cast("long").alias("n_bad"),
        F.col("_r.customers").cast("long").alias("customers"), "_r._ok", "_r._warn")
    share = ratio("n_bad", "n_rows")
    s = F.coalesce(share, F.lit(0.0))
    level = (F.when(s < F.col("_ok"), "OK").when(F.col("_warn").isNull(), "WARN")
             .when(s < F.col("_warn"), "WARN").otherwise("ERR"))
    return long.select("check_name", "n_rows", "n_bad", "customers", share.alias("share"), level.alias("level"))


def outlier_rows(current: DataFrame, columns: Sequence[str] = ("quantity", "total_local"), prob: float = 0.999,
                 factor: float = 10.0, key: str = "line_id") -> DataFrame:
    """Rows whose value in a column exceeds ``factor`` x its exact ``prob`` percentile.

    The percentiles are exact (linear interpolation between closest ranks),
    computed with a distributed global order; the per-column thresholds,
    one row each, are broadcast back to the lines.
    """
    cols = list(columns)
    long = current.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("_c")).select(key, "_c.column_name", "_c.value").filter(F.col("value").isNotNull())
    q = exact_percentiles(long, "value", {"p": prob}, by=["column_name"])
    thr = q.select("column_name", (F.col("p") * factor).alias("threshold"))
    return (long.join(F.broadcast(thr), "column_name")
            .filter(F.col("value") > F.col("threshold"))
            .select(key, "column_name", "value", "threshold"))


def _ring_rules(boundary: Column) -> dict[str, Column]:
    parts_empty = (F.coalesce(F.size(boundary), F.lit(0)) <= 0) | F.exists(
        boundary, lambda part: F.coalesce(F.size(part), F.lit(0)) <= 0)
    open_ring = F.exists(boundary, lambda part: F.exists(
        part, lambda ring: (F.size(ring) > 0) & ((F.try_element_at(ring, F.lit(1))["lon"] != F.try_element_at(ring, F.lit(-1))["lon"])
                                                 | (F.try_element_at(ring, F.lit(1))["lat"] != F.try_element_at(ring, F.lit(-1))["lat"]))))
    short_ring = F.exists(boundary, lambda part: F.exists(part, lambda ring: F.size(ring) < 4))
    bad = F.exists(boundary, lambda part: F.exists(part, lambda ring: F.exists(
        ring, lambda v: (F.abs(v["lon"]) > 180) | (F.abs(v["lat"]) > 90) | v["lon"].isNull() | v["lat"].isNull())))
    return {"empty_boundary": parts_empty, "open_ring": F.coalesce(open_ring, F.lit(False)),
            "short_ring": F.coalesce(short_ring, F.lit(False)), "bad_coordinate": F.coalesce(bad, F.lit(False))}


def _findings(df: DataFrame, table: str, checks: dict[str, Column], always_ok: Sequence[str] = ()) -> DataFrame:
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[_count_if(c).alias(n) for n, c in checks.items()])
    rows = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("n_bad"),
                              F.lit(n in set(always_ok)).alias("_ok")) for n in checks])
    long = agg.select(F.col("_n").cast("long").alias("n_rows"), F.explode(rows).alias("_r")).select(
        "_r.check_name", "n_rows", "_r.n_bad", "_r._ok")
    level = F.when(F.col("_ok") | (F.col("n_bad") == 0), "OK").otherwise("ERR")
    return long.select(F.lit(table).alias("table_name"), "check_name", "n_rows", "n_bad", level.alias("level"))


def _point_rules(df: DataFrame, key: str, lat: str = "lat", lon: str = "lon") -> tuple[DataFrame, dict[str, Column]]:
    dup_keys = df.groupBy(key).agg(F.count(F.lit(1)).alias("_kn")).filter("_kn > 1").select(key, F.lit(True).alias("_dup"))
    marked = df.join(dup_keys, key, "left")
    la, lo = F.col(lat), F.col(lon)
    checks = {
        "null_point": la.isNull() | lo.isNull(),
        "bad_coordinate": (F.abs(la) > 90) | (F.abs(lo) > 180),
        "duplicate_key": F.coalesce(F.col("_dup"), F.lit(False)),
    }
    return marked, checks


def geometry_validity(territories: DataFrame, facilities: DataFrame, customers: DataFrame) -> DataFrame:
    """Boundary rings, point coordinates and duplicate keys of territories, facilities and customers."""
    dup_codes = territories.groupBy("territory_code").agg(F.count(F.lit(1)).alias("_kn")).filter("_kn > 1").select(
        "territory_code", F.lit(True).alias("_dup"))
    terr = territories.join(dup_codes, "territory_code", "left")
    tchecks = _ring_rules(F.col("boundary"))
    tchecks["duplicate_code"] = F.coalesce(F.col("_dup"), F.lit(False))
    fac, fchecks = _point_rules(facilities, "facility_id")
    cus, cchecks = _point_rules(customers, "customer_id")
    return (_findings(terr, "territories", tchecks)
            .unionByName(_findings(fac, "facilities", fchecks))
            .unionByName(_findings(cus, "customers", cchecks, always_ok=["null_point"])))


def distribution_plausibility(counted: DataFrame, products: DataFrame) -> DataFrame:
    """Top-20% customer share, branch spread, seasonality, fast against slow movers, growth and margin, each against a pass band.

    Growth is in dollars, between the first and the last year with counted lines in all twelve months.
    """
    cust = counted.groupBy("customer_id").agg(F.sum("total_local").cast("double").alias("_rev")).persist()
    # Scalar subquery: the number of top customers, at least one.
    k = cust.agg(F.greatest(F.lit(1), F.floor(F.count(F.lit(1)) * 0.2))).scalar()
    ranked = global_order(cust, [F.col("_rev").desc(), F.col("customer_id").asc()], rank_col="_rank")
    top = ranked.agg(ratio(F.sum(F.when(F.col("_rank") <= k, F.col("_rev"))), F.sum("_rev")).alias("value"))
    # One pass over the lines serves the checks by branch, by month and of the margin.
    has_m = F.when(F.col("margin_local").isNotNull(), F.col("total_local"))
    cells = counted.groupBy("branch_id", F.year("sale_date").alias("_y"), F.month("sale_date").alias("_m")).agg(
        F.sum("total_local").alias("_rev"), F.sum("total_usd").alias("_usd"), F.sum("margin_local").alias("_margin"), F.sum(has_m).alias("_with_margin")).persist()
    branch = cells.groupBy("branch_id").agg(F.sum("_rev").cast("double").alias("_rev")).agg(
        ratio(F.stddev_samp("_rev"), F.avg("_rev")).alias("value"))
    monthly = cells.groupBy("_y", "_m").agg(F.sum("_rev").cast("double").alias("_rev"), F.sum("_usd").cast("double").alias("_usd"))
    by_month = monthly.groupBy("_m").agg(F.avg("_rev").alias("_mean"))
    peak = by_month.agg(ratio(F.max("_mean"), F.min("_mean")).alias("value"))
    yearly = monthly.groupBy("_y").agg(F.sum("_usd").alias("_rev"), F.count(F.lit(1)).alias("_months")).filter(
        "_months = 12")
    ends = yearly.agg(F.min_by("_rev", "_y").alias("_first"), F.max_by("_rev", "_y").alias("_last"),
                      (F.max("_y") - F.min("_y")).alias("_years"))
    cagr = ends.select(F.when((F.col("_years") > 0) & (F.col("_first") > 0),
                              F.pow(F.col("_last") / F.col("_first"), 1.0 / F.col("_years")) - 1).alias("value"))
    sold = counted.groupBy("product_id").agg(F.sum("total_local").cast("double").alias("_rev")).join(
        products.select("product_id", "rotation"), "product_id")
    mean_of = lambda rotation: F.avg(F.when(F.col("rotation") == rotation, F.col("_rev")))
    movers = sold.agg(ratio(mean_of("alta"), mean_of("baja")).alias("value"))
    margin = cells.agg(ratio(F.sum("_margin"), F.sum("_with_margin")).alias("value"))

    def row(df: DataFrame, name: str, ok: Column) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), F.col("value").cast("double").alias("value")).select(
            "check_name", "value", F.when(ok, "OK").otherwise("WARN").alias("level"))

    v = F.col("value")
    return (row(top, "top20_share", v.between(0.65, 0.90))
            .unionByName(row(branch, "branch_cv", v > 0.15))
            .unionByName(row(peak, "peak_trough", v > 1.2))
            .unionByName(row(movers, "mover_ratio", v > 1))
            .unionByName(row(cagr, "cagr", v.between(0.03, 0.25)))
            .unionByName(row(margin, "mean_margin", v.between(0.10, 0.40))))

"""Data-quality jobs: each check alone, and the full audit as one findings table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.columns import norm_status
from furrow.operators import audit
from furrow.operators import quality as op
from furrow.operators.stats import profile
from furrow.operators.staging import is_counted
from furrow.plans.base import CURRENT_LINES_SQL, arrivals, counted, current, tables
from furrow.session import checkpoint_dir
from furrow.sources.tables import FACTS, SCHEMAS

# Primary and business keys checked per table.
KEYS = [(table, [schema.split()[0]]) for table, schema in SCHEMAS.items()] + [
    ("invoice_lines", ["line_id", "ingested_at"]),
    ("stock_snapshots", ["snapshot_date", "product_id", "depot_id"]),
]

# Numeric columns of the sale lines that the profile describes.
SALE_NUMERIC = ["quantity", "unit_price_local", "unit_price_usd", "discount_pct", "total_local", "total_usd",
                "margin_local"]


# The full audit checks those of the tables that sales depend on.
AUDITED_KEYS = [(table, keys) for table, keys in KEYS if table in ("customers", "products", *FACTS)]


def key_duplicates(spark: SparkSession, root: str, checked: list[tuple[str, list[str]]] = KEYS) -> DataFrame:
    """Null and duplicate keys for every primary and business key."""
    t = tables(spark, root)
    out = None
    for table, keys in checked:
        one = op.check_keys(t[table], table, keys)
        out = one if out is None else out.unionByName(one)
    return out


# What refers to what: column of a table and the members it must be one of.
REFERENCES = {
    "invoice_lines": {"customer_id": "customers", "product_id": "products", "seller_id": "sellers", "branch_id": "branches"},
    "shipments": {"customer_id": "customers", "depot_id": "depots", "dest_territory": "territories"},
    "purchase_lines": {"provider_id": "providers", "product_id": "products", "depot_id": "depots"},
    "stock_snapshots": {"product_id": "products", "depot_id": "depots"},
    "customers": {"branch_id": "branches"},
    "products": {"provider_id": "providers"},
    "facilities": {"territory_code": "territories"},
}
MEMBERS = {"customers": "customer_id", "products": "product_id", "sellers": "seller_id", "providers": "provider_id", "territories": "territory_code"}


def _relations(t):
    facilities = t["facilities"]
    parents = {name: (t[name], column) for name, column in MEMBERS.items()}
    parents |= {name: (facilities.filter(norm_status("kind") == kind), "facility_id") for name, kind in (("branches", "branch"), ("depots", "depot"))}
    return [(t[table], f"{table}.{column}", column, parents[parent][0], parent, parents[parent][1])
            for table, columns in REFERENCES.items() for column, parent in columns.items()]


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Reference columns whose values have no parent row."""
    out = None
    for rel in _relations(tables(spark, root)):
        one = op.check_foreign_key(*rel)
        out = one if out is None else out.unionByName(one)
    return out


# Band of the null share per column; nulls in a required column are an error, others a warning.
NULL_BANDS = {
    "invoice_lines": {c: (0.0, 0.0) for c in ("sale_date", "customer_id", "product_id", "quantity", "total_local", "status")},
    "customers": {"customer_id": (0.0, 0.0), "tier": (0.0, 0.0), "leave_year": (0.70, 0.98), "farm_area_ha": (0.20, 0.50)},
    "providers": {"port_of_entry": (0.50, 0.70)},
}


def null_shares(spark: SparkSession, root: str) -> DataFrame:
    """Required columns without nulls and optional columns inside a null-share band."""
    t, out = tables(spark, root), None
    for table, bands in NULL_BANDS.items():
        one = op.check_nulls(t[table], table, bands, required=[c for c, band in bands.items() if band == (0.0, 0.0)])
        out = one if out is None else out.unionByName(one)
    return out


def rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Current sale lines breaking each business rule."""
    return op.check_rules(current(tables(spark, root)), op.sale_line_rules())


def dimension_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers, products and months without sales."""
    t = tables(spark, root)
    return op.dimension_coverage(t["customers"], t["products"], t["invoice_lines"])


def lifecycle_violations(spark: SparkSession, root: str) -> DataFrame:
    """Sales before joining and sales after leaving."""
    t = tables(spark, root)
    return op.lifecycle_violations(current(t), t["customers"])


def outlier_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines above ten times the 99.9th percentile of quantity or local total."""
    return op.outlier_rows(current(tables(spark, root)))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics of every numeric sale-line column."""
    return profile(tables(spark, root)["invoice_lines"], SALE_NUMERIC)


def geometry_validity(spark: SparkSession, root: str) -> DataFrame:
    """Boundary and point checks for territories, facilities and customers."""
    t = tables(spark, root)
    return op.geometry_validity(t["territories"], t["facilities"], t["customers"])


def distribution_plausibility(spark: SparkSession, root: str) -> DataFrame:
    """Plausibility of the sales distribution against pass bands."""
    t = tables(spark, root)
    return op.distribution_plausibility(counted(t), t["products"])


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Repeats of the keys, and how often each value occurs in the columns that references, null shares and coverage depend on; one scan per table."""
    t, out = tables(spark, root), None
    for table in sorted({*REFERENCES, *NULL_BANDS, *MEMBERS, "facilities"}):
        rows = arrivals(t) if table == "invoice_lines" else t[table]
        items = {f"key:{', '.join(columns)}": audit.key(rows, columns) for name, columns in AUDITED_KEYS if name == table}
        items |= {f"nulls:{c}": F.when(F.col(c).isNotNull(), "") for c in NULL_BANDS.get(table, {})}
        items |= {f"reference:{table}.{c}": F.col(c) for c in REFERENCES.get(table, {})}
        if table in MEMBERS:
            items[f"member:{table}"] = F.col(MEMBERS[table])
        if table == "facilities":
            items |= {f"member:{name}": F.when(norm_status("kind") == kind, F.col("facility_id")) for name, kind in (("branches", "branch"), ("depots", "depot"))}
        if table == "invoice_lines":
            items["month"] = F.trunc("sale_date", "month")
        one = audit.tally(rows, table, items)
        out = one if out is None else out.unionByName(one)
    return out


def quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every check as findings: (check, table_name, n_rows, n_bad, value, level).

    Each table is scanned once for its ``value_counts``. The sale lines are read once more to find the latest arrival of each,
    and the checks of these share one materialised copy.
    """
    t = tables(spark, root)
    checkpoint_dir(spark)
    counts = value_counts(spark, root).checkpoint()
    bands = spark.createDataFrame([(table, f"nulls:{c}", *band, band == (0.0, 0.0)) for table, columns in NULL_BANDS.items() for c, band in columns.items()],
                                  "table_name string, item string, low double, high double, required boolean")
    parents = {f"reference:{table}.{c}": parent for table, columns in REFERENCES.items() for c, parent in columns.items()}
    cur = current(t).checkpoint()
    table, none = F.lit("invoice_lines").alias("table_name"), F.lit(None)
    of_lines = lambda df: df.withColumn("table_name", table)
    col = F.col
    outliers = op.outlier_rows(cur).groupBy("column_name").agg(F.count(F.lit(1)).alias("n_bad"))
    parts = [
        audit.key_findings(counts),
        audit.null_findings(counts, bands),
        audit.reference_findings(counts, parents),
        audit.coverage_findings(counts, {"customers": ("reference:invoice_lines.customer_id", 0.05, 0.15),
                                         "products": ("reference:invoice_lines.product_id", 0.10, None)}, "month"),
        audit.findings(of_lines(op.check_rules(cur, op.sale_line_rules())), F.concat(F.lit("rule:"), "rule"), col("n_rows"), col("n_bad"), col("share"), col("level")),
        audit.findings(of_lines(op.lifecycle_violations(cur, t["customers"])), F.concat(F.lit("lifecycle:"), "check_name"), col("n_rows"), col("n_bad"),
                       col("share"), col("level")),
        audit.findings(of_lines(outliers), F.concat(F.lit("outliers:"), "column_name"), none, col("n_bad"), none, F.when(col("n_bad") == 0, "OK").otherwise("WARN")),
        audit.findings(geometry_validity(spark, root), F.concat(F.lit("geometry:"), "check_name"), col("n_rows"), col("n_bad"), none, col("level")),
        audit.findings(of_lines(op.distribution_plausibility(cur.filter(is_counted()), t["products"])), F.concat(F.lit("plausibility:"), "check_name"),
                       none, none, col("value"), col("level")),
    ]
    return reduce(DataFrame.unionByName, parts)


def quality_summary(findings: DataFrame) -> DataFrame:
    """Findings per level, with the failing checks listed for a load gate."""
    return findings.groupBy("level").agg(F.count(F.lit(1)).alias("findings"),
                                         F.array_sort(F.collect_set("check")).alias("checks"))


# Reference SQL (DuckDB) for the row-rule counts over current sale lines.
RULE_VIOLATIONS_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL}),
f AS (SELECT count(*) AS n,
        count(*) FILTER (WHERE NOT (quantity > 0)) AS quantity_positive,
        count(*) FILTER (WHERE NOT (discount_pct >= 0 AND discount_pct <= 0.15)) AS discount_range,
        count(*) FILTER (WHERE NOT (unit_price_local > 0)) AS price_positive,
        count(*) FILTER (WHERE NOT (lower(trim(status)) IN ('facturada', 'entregada', 'cancelada', 'pendiente',
                                                            'devuelta'))) AS status_known,
        count(*) FILTER (WHERE NOT (sale_date BETWEEN DATE '2016-01-01' AND DATE '2026-12-31')) AS date_window,
        count(*) FILTER (WHERE NOT (dayofweek(sale_date) <> 0)) AS not_sunday,
        count(*) FILTER (WHERE NOT (abs(total_local - quantity * unit_price_local * (1 - discount_pct))
                                    <= 0.01 * abs(quantity * unit_price_local * (1 - discount_pct))))
          AS total_consistent,
        count(*) FILTER (WHERE NOT (margin_local <= total_local)) AS margin_below_total
      FROM cur),
u AS (UNPIVOT f ON COLUMNS(* EXCLUDE (n)) INTO NAME rule VALUE n_bad)
SELECT rule, n AS n_rows, n_bad, n_bad / n AS share,
       CASE WHEN n_bad = 0 THEN 'OK' WHEN n_bad / n < 0.01 THEN 'WARN' ELSE 'ERR' END AS level
FROM u
"""

# Reference SQL (DuckDB) for the descriptive statistics of the sale-line columns.
COLUMN_PROFILE_SQL = """
WITH u AS (UNPIVOT (SELECT CAST(quantity AS DOUBLE) AS quantity, CAST(unit_price_local AS DOUBLE) AS unit_price_local,
                           CAST(unit_price_usd AS DOUBLE) AS unit_price_usd, CAST(discount_pct AS DOUBLE) AS discount_pct,
                           CAST(total_local AS DOUBLE) AS total_local, CAST(total_usd AS DOUBLE) AS total_usd,
                           CAST(margin_local AS DOUBLE) AS margin_local FROM invoice_lines)
           ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM u GROUP BY column_name
"""

# Reference SQL (DuckDB) for the lines above ten times the 99.9th percentile.
OUTLIER_ROWS_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL}),
u AS (SELECT line_id, 'quantity' AS column_name, CAST(quantity AS DOUBLE) AS value FROM cur
      UNION ALL SELECT line_id, 'total_local', CAST(total_local AS DOUBLE) FROM cur),
t AS (SELECT column_name, 10 * quantile_cont(value, 0.999) AS threshold FROM u WHERE value IS NOT NULL GROUP BY ALL)
SELECT line_id, column_name, value, threshold FROM u JOIN t USING (column_name) WHERE value > threshold
"""

# Reference SQL (DuckDB) for members without sales.
DIMENSION_COVERAGE_SQL = """
WITH c AS (SELECT count(*) AS members, count(*) FILTER (WHERE customer_id NOT IN
             (SELECT customer_id FROM invoice_lines WHERE customer_id IS NOT NULL)) AS uncovered FROM customers),
p AS (SELECT count(*) AS members, count(*) FILTER (WHERE product_id NOT IN
             (SELECT product_id FROM invoice_lines WHERE product_id IS NOT NULL)) AS uncovered FROM products),
months AS (SELECT unnest(generate_series(date_trunc('month', min(sale_date)), date_trunc('month', max(sale_date)),
                                         INTERVAL 1 MONTH)) AS m FROM invoice_lines),
m AS (SELECT count(*) AS members, count(*) FILTER (WHERE m NOT IN
             (SELECT date_trunc('month', sale_date) FROM invoice_lines)) AS uncovered FROM months)
SELECT 'customers' AS dimension, members, uncovered, uncovered / members AS uncovered_share,
       CASE WHEN uncovered / members < 0.05 THEN 'OK' WHEN uncovered / members < 0.15 THEN 'WARN' ELSE 'ERR' END AS level
FROM c
UNION ALL SELECT 'products', members, uncovered, uncovered / members,
       CASE WHEN uncovered / members < 0.10 THEN 'OK' ELSE 'WARN' END FROM p
UNION ALL SELECT 'months', members, uncovered, uncovered / members,
       CASE WHEN uncovered = 0 THEN 'OK' ELSE 'WARN' END FROM m
"""

# Reference SQL (DuckDB) for null and duplicate keys.
KEY_DUPLICATES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{", ".join(k)}' AS key_columns, (SELECT count(*) FROM {t}) AS n_rows,
           (SELECT count(*) FROM {t} WHERE {" OR ".join(f"{c} IS NULL" for c in k)}) AS null_keys,
           (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM {t}
              WHERE {" AND ".join(f"{c} IS NOT NULL" for c in k)} GROUP BY {", ".join(k)})) AS surplus,
           CASE WHEN (SELECT count(*) FROM {t} WHERE {" OR ".join(f"{c} IS NULL" for c in k)}) = 0
                 AND (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM {t}
                        WHERE {" AND ".join(f"{c} IS NOT NULL" for c in k)} GROUP BY {", ".join(k)})) = 0
                THEN 'OK' ELSE 'ERR' END AS level"""
    for t, k in KEYS)

# Reference SQL (DuckDB) for null counts and shares against their bands.
NULL_SHARES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null,
           count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share,
           CASE WHEN count(*) FILTER (WHERE {c} IS NULL) / count(*) BETWEEN {lo} AND {hi} THEN 'OK'
                ELSE '{lvl}' END AS level FROM {t}"""
    for t, c, lo, hi, lvl in [
        *[("invoice_lines", c, 0.0, 0.0, "ERR") for c in
          ["sale_date", "customer_id", "product_id", "quantity", "total_local", "status"]],
        ("customers", "customer_id", 0.0, 0.0, "ERR"), ("customers", "tier", 0.0, 0.0, "ERR"),
        ("customers", "leave_year", 0.70, 0.98, "WARN"), ("customers", "farm_area_ha", 0.20, 0.50, "WARN"),
        ("providers", "port_of_entry", 0.50, 0.70, "WARN")])

# Reference SQL (DuckDB) for sales before joining and after leaving.
LIFECYCLE_VIOLATIONS_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL}),
j AS (SELECT cur.customer_id, year(sale_date) AS y, c.join_year, c.leave_year FROM cur JOIN customers c USING (customer_id)),
a AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE y < join_year) AS b_bad,
             count(DISTINCT customer_id) FILTER (WHERE y < join_year) AS b_cust,
             count(*) FILTER (WHERE leave_year IS NOT NULL AND y >= leave_year) AS a_bad,
             count(DISTINCT customer_id) FILTER (WHERE leave_year IS NOT NULL AND y >= leave_year) AS a_cust FROM j)
SELECT 'before_join' AS check_name, n AS n_rows, b_bad AS n_bad, b_cust AS customers, b_bad / n AS share,
       CASE WHEN b_bad / n < 0.005 THEN 'OK' WHEN b_bad / n < 0.02 THEN 'WARN' ELSE 'ERR' END AS level FROM a
UNION ALL
SELECT 'after_leave', n, a_bad, a_cust, a_bad / n, CASE WHEN a_bad / n < 0.05 THEN 'OK' ELSE 'WARN' END FROM a
"""

# Reference SQL (DuckDB) for reference columns without a parent row.
_PARENT_KEYS = {name: f"(SELECT {column} AS k FROM {name})" for name, column in MEMBERS.items()} | {
    name: f"(SELECT facility_id AS k FROM facilities WHERE lower(trim(kind)) = '{kind}')" for name, kind in (("branches", "branch"), ("depots", "depot"))}
_RELATIONS = [(table, column, parent, _PARENT_KEYS[parent]) for table, columns in REFERENCES.items() for column, parent in columns.items()]
ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}.{c}' AS child, '{parent}' AS parent, count(DISTINCT {c}) AS orphan_values, count(*) AS orphan_rows,
           CASE WHEN count(DISTINCT {c}) = 0 THEN 'OK' ELSE 'ERR' END AS level
        FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT k FROM {keys} WHERE k IS NOT NULL)"""
    for t, c, parent, keys in _RELATIONS)

# Reference SQL (DuckDB) for boundary, point and key checks of the geometry tables.
_GEOMETRY_COUNTS_SQL = """
WITH rings AS (SELECT territory_code, unnest(part) AS ring FROM (SELECT territory_code, unnest(boundary) AS part
                                                                 FROM territories)),
tr AS (SELECT t.territory_code,
              len(t.boundary) = 0 OR list_bool_or(list_transform(t.boundary, lambda p: len(p) = 0)) AS empty_boundary,
              coalesce((SELECT bool_or(len(ring) > 0 AND (ring[1].lon <> ring[len(ring)].lon
                                                           OR ring[1].lat <> ring[len(ring)].lat))
                        FROM rings r WHERE r.territory_code = t.territory_code), false) AS open_ring,
              coalesce((SELECT bool_or(len(ring) < 4) FROM rings r WHERE r.territory_code = t.territory_code), false)
                AS short_ring,
              coalesce((SELECT bool_or(list_bool_or(list_transform(ring, lambda v: abs(v.lon) > 180 OR abs(v.lat) > 90
                                                                      OR v.lon IS NULL OR v.lat IS NULL)))
                        FROM rings r WHERE r.territory_code = t.territory_code), false) AS bad_coordinate,
              count(*) OVER (PARTITION BY t.territory_code) > 1 AS duplicate_code
       FROM territories t),
f AS (SELECT lat IS NULL OR lon IS NULL AS null_point, abs(lat) > 90 OR abs(lon) > 180 AS bad_coordinate,
             count(*) OVER (PARTITION BY facility_id) > 1 AS duplicate_key FROM facilities),
c AS (SELECT lat IS NULL OR lon IS NULL AS null_point, abs(lat) > 90 OR abs(lon) > 180 AS bad_coordinate,
             count(*) OVER (PARTITION BY customer_id) > 1 AS duplicate_key FROM customers)
SELECT 'territories' AS table_name, 'empty_boundary' AS check_name, count(*) AS n_rows,
       count(*) FILTER (WHERE empty_boundary) AS n_bad FROM tr
UNION ALL SELECT 'territories', 'open_ring', count(*), count(*) FILTER (WHERE open_ring) FROM tr
UNION ALL SELECT 'territories', 'short_ring', count(*), count(*) FILTER (WHERE short_ring) FROM tr
UNION ALL SELECT 'territories', 'bad_coordinate', count(*), count(*) FILTER (WHERE bad_coordinate) FROM tr
UNION ALL SELECT 'territories', 'duplicate_code', count(*), count(*) FILTER (WHERE duplicate_code) FROM tr
UNION ALL SELECT 'facilities', 'null_point', count(*), count(*) FILTER (WHERE null_point) FROM f
UNION ALL SELECT 'facilities', 'bad_coordinate', count(*), count(*) FILTER (WHERE bad_coordinate) FROM f
UNION ALL SELECT 'facilities', 'duplicate_key', count(*), count(*) FILTER (WHERE duplicate_key) FROM f
UNION ALL SELECT 'customers', 'null_point', count(*), count(*) FILTER (WHERE null_point) FROM c
UNION ALL SELECT 'customers', 'bad_coordinate', count(*), count(*) FILTER (WHERE bad_coordinate) FROM c
UNION ALL SELECT 'customers', 'duplicate_key', count(*), count(*) FILTER (WHERE duplicate_key) FROM c
"""
GEOMETRY_VALIDITY_SQL = f"""
SELECT table_name, check_name, n_rows, n_bad,
       CASE WHEN n_bad = 0 OR (table_name = 'customers' AND check_name = 'null_point') THEN 'OK' ELSE 'ERR' END AS level
FROM ({_GEOMETRY_COUNTS_SQL})
"""

# Reference SQL (DuckDB) for the plausibility checks over counted current lines.
DISTRIBUTION_PLAUSIBILITY_SQL = f"""
WITH cnt AS (SELECT * FROM ({CURRENT_LINES_SQL}) WHERE lower(trim(status)) IN ('facturada', 'entregada')),
cust AS (SELECT customer_id, CAST(sum(total_local) AS DOUBLE) AS r FROM cnt GROUP BY customer_id),
rk AS (SELECT *, row_number() OVER (ORDER BY r DESC, customer_id) AS k, count(*) OVER () AS n FROM cust),
br AS (SELECT CAST(sum(total_local) AS DOUBLE) AS r FROM cnt GROUP BY branch_id),
ym AS (SELECT year(sale_date) AS y, month(sale_date) AS m, CAST(sum(total_local) AS DOUBLE) AS r,
              CAST(sum(total_usd) AS DOUBLE) AS usd FROM cnt GROUP BY ALL),
mm AS (SELECT m, avg(r) AS r FROM ym GROUP BY m),
yy AS (SELECT y, sum(usd) AS r FROM ym GROUP BY y HAVING count(*) = 12),
pr AS (SELECT rotation, CAST(sum(total_local) AS DOUBLE) / count(DISTINCT product_id) AS r FROM cnt JOIN products USING (product_id) GROUP BY 1),
v AS (
  SELECT 'top20_share' AS check_name,
         sum(r) FILTER (WHERE k <= greatest(1, floor(0.2 * n))) / sum(r) AS value FROM rk
  UNION ALL SELECT 'branch_cv', stddev_samp(r) / avg(r) FROM br
  UNION ALL SELECT 'peak_trough', max(r) / min(r) FROM mm
  UNION ALL SELECT 'mover_ratio', max(r) FILTER (WHERE rotation = 'alta') / max(r) FILTER (WHERE rotation = 'baja') FROM pr
  UNION ALL SELECT 'cagr', CASE WHEN max(y) > min(y) AND arg_min(r, y) > 0
                               THEN power(arg_max(r, y) / arg_min(r, y), 1.0 / (max(y) - min(y))) - 1 END FROM yy
  UNION ALL SELECT 'mean_margin', CAST(sum(margin_local) AS DOUBLE)
                                  / CAST(sum(total_local) FILTER (WHERE margin_local IS NOT NULL) AS DOUBLE) FROM cnt)
SELECT check_name, value,
       CASE WHEN (check_name = 'top20_share' AND value BETWEEN 0.65 AND 0.90) OR (check_name = 'branch_cv' AND value > 0.15)
              OR (check_name = 'peak_trough' AND value > 1.2) OR (check_name = 'mover_ratio' AND value > 1) OR (check_name = 'cagr' AND value BETWEEN 0.03 AND 0.25)
              OR (check_name = 'mean_margin' AND value BETWEEN 0.10 AND 0.40) THEN 'OK' ELSE 'WARN' END AS level
FROM v
"""

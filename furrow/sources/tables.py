"""Declared schemas of the raw tables, and readers and writers for them.

Raw tables arrive as one Parquet file (or folder) per table under a root
folder. They are always read with the declared schema, never inferred, so a
changed upstream type fails loudly at the scan instead of deep in a job.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_POINT = "struct<lon: double, lat: double>"

# Declared schema of every raw table, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "territories": (
        "territory_code string, name string, macro_region string, centroid_lat double, "
        "centroid_lon double, potential_mha double, area_km2 double, aliases array<string>, "
        f"boundary array<array<array<{_POINT}>>>"),
    "places": "place_id int, name string, territory_code string, lat double, lon double, population bigint",
    "facilities": (
        "facility_id int, kind string, name string, branch_id int, territory_code string, lat double, "
        "lon double, opened_on date, capacity_t int, radius_km double, loading_docks int, status string"),
    "sellers": (
        "seller_id int, first_name string, last_name string, email string, branch_id int, zone string, "
        "grade string, join_year int, active boolean, base_salary int"),
    "providers": (
        "provider_id int, name string, kind string, country string, city string, port_of_entry string, "
        "currency string, categories string, lead_days int, payment_terms string, rating decimal(3,1), "
        "active boolean"),
    "fx_quotes": (
        "quote_date date, official_rate decimal(12,2), parallel_rate decimal(12,2), soy_usd_t decimal(10,2), "
        "corn_usd_t decimal(10,2), wheat_usd_t decimal(10,2), urea_usd_t decimal(10,2)"),
    "products": (
        "product_id string, name string, category string, subcategory string, unit string, "
        "base_price_usd decimal(12,2), margin_rate decimal(6,4), provider_id int, rotation string, "
        "needs_cold boolean, high_season string, active boolean"),
    "customers": (
        "customer_id string, legal_name string, segment string, lifecycle string, territory_name string, "
        "branch_id int, join_year int, leave_year int, active boolean, credit_risk string, "
        "farm_area_ha bigint, email string, phone string, tax_id string, volume_factor double, tier string, "
        "lat double, lon double, address string"),
    "invoice_lines": (
        "line_id bigint, invoice_no string, sale_date date, customer_id string, product_id string, "
        "branch_id int, seller_id int, quantity int, unit_price_local decimal(16,2), "
        "unit_price_usd decimal(12,2), discount_pct decimal(6,4), total_local decimal(18,2), "
        "total_usd decimal(14,2), margin_local decimal(18,2), channel string, status string, "
        "ingested_at timestamp"),
    "shipments": (
        "shipment_id bigint, dispatch_date date, customer_id string, depot_id int, dest_territory string, "
        "carrier string, mode string, weight_kg int, planned_days int, delay_days int, actual_days int, "
        "freight_local decimal(14,2), status string"),
    "purchase_lines": (
        "purchase_id bigint, order_date date, provider_id int, product_id string, depot_id int, quantity int, "
        "unit_price_usd decimal(12,2), unit_price_local decimal(16,2), provider_discount_pct decimal(6,4), "
        "total_usd decimal(14,2), total_local decimal(18,2), lead_days int, status string"),
    "stock_snapshots": (
        "snapshot_id bigint, snapshot_date date, product_id string, depot_id int, stock int, stock_min int, "
        "stock_max int, value_local decimal(18,2), value_usd decimal(14,2), shrink_pct decimal(6,4)"),
    "price_index": "month date, index_value double",
    "budgets": "budget_id bigint, month date, branch_id int, target_local decimal(18,2)",
    "shipment_routes": "shipment_id bigint, origin_branch_id int, route_km double",
    "purchase_receipts": "purchase_id bigint, due_date date, received_date date",
}

# Load order: dimensions are written before the facts that refer to them.
DIMENSIONS = ["territories", "places", "facilities", "sellers", "providers", "fx_quotes",
              "products", "customers"]
FACTS = ["invoice_lines", "shipments", "purchase_lines", "stock_snapshots"]


def table_path(root: str, name: str) -> str:
    """Location of a raw table: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the raw tables under one root folder.

    ``Tables(spark, root)["customers"]`` reads (once per instance) with the
    declared schema; nothing is scanned until an action runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}
        # The latest arrival of every sale line, if a job keeps it for others.
        self.current: DataFrame | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: Iterable[str] | None = None, fmt: str = "parquet") -> None:
    """Write one table; ``partition_by`` lets later scans prune by period."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_tables(tables: dict[str, DataFrame], target: str, mode: str = "errorifexists",
                 partition_by: dict[str, list[str]] | None = None) -> list[str]:
    """Write tables under ``target``, dimensions before facts; returns the order used."""
    order = [n for n in DIMENSIONS if n in tables] + [n for n in FACTS if n in tables]
    order += [n for n in tables if n not in order]
    for name in order:
        write_table(tables[name], os.path.join(target, name), mode,
                    (partition_by or {}).get(name))
    return order


def export_results(df: DataFrame, path: str, fmt: str = "json",
                   geometry: tuple[str, str] | None = None, mode: str = "errorifexists") -> None:
    """Write a result as JSON records, CSV or GeoJSON features (one per line).

    For ``geojson`` pass ``geometry=(lat_col, lon_col)``: each row becomes a
    Feature with a Point geometry and the other columns as properties.
    """
    if fmt == "json":
        df.write.mode(mode).json(path)
    elif fmt == "csv":
        df.write.mode(mode).option("header", True).csv(path)
    elif fmt == "geojson":
        if geometry is None:
            raise ValueError("geojson export needs geometry=(lat_col, lon_col)")
        lat, lon = geometry
        props = [c for c in df.columns if c not in (lat, lon)]
        feature = F.to_json(F.struct(
            F.lit("Feature").alias("type"),
            F.struct(F.lit("Point").alias("type"),
                     F.array(F.col(lon), F.col(lat)).alias("coordinates")).alias("geometry"),
            F.struct(*props).alias("properties")))
        df.select(feature.alias("value")).write.mode(mode).text(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def reconcile_counts(tables: dict[str, DataFrame], expected: dict[str, int]) -> DataFrame:
    """Loaded rows against expected rows per table: delta and OK / MISMATCH / MISSING status.

    Each table is counted once (Parquet answers from file footers); tables
    expected but not loaded, or loaded but not expected, appear as well.
    """
    spark = next(iter(tables.values())).sparkSession if tables else SparkSession.getActiveSession()
    rows = []
    for name in sorted(set(tables) | set(expected)):
        loaded = tables[name].count() if name in tables else None
        want = expected.get(name)
        status = ("MISSING" if loaded is None else "UNEXPECTED" if want is None
                  else "OK" if loaded == want else "MISMATCH")
        delta = None if loaded is None or want is None else loaded - want
        rows.append((name, loaded, want, delta, status))
    return spark.createDataFrame(rows, "table_name string, loaded bigint, expected bigint, delta bigint, status string")

"""Cleaning and staging of the raw tables.

The sales feed repeats rows and re-sends lines with a new status, so every
sales job starts from :func:`current_lines`: one row per ``line_id``, the one
that arrived last. Revenue counts only invoiced or delivered lines
(:func:`counted_lines`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from furrow.functions.columns import clean_text, norm_name, norm_status, season_of

# Raw sale statuses (trimmed, lower-case) and the normalised status they mean.
SALE_STATUS = {
    "facturada": "completed",
    "entregada": "completed",
    "devuelta": "returned",
    "cancelada": "cancelled",
    "pendiente": "pending",
}
# Raw sale statuses whose lines count as revenue.
COUNTED_STATUSES = ("facturada", "entregada")
# Fixed holidays as (month, day): New Year, Labour Day, Christmas.
HOLIDAYS = ((1, 1), (5, 1), (12, 25))


def current_lines(lines: DataFrame, key: str = "line_id", order: str = "ingested_at") -> DataFrame:
    """Latest arrival of every sale line; exact repeats collapse to one row.

    A window ranked per ``line_id`` keeps the row with the greatest
    ``ingested_at``. Spark shuffles on the key only once and applies a
    partial group limit before the exchange, so re-sent lines are thinned
    map-side. Rows that tie on (key, order) are copies by contract.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return lines.withColumn("_arrival", F.row_number().over(w)).filter("_arrival = 1").drop("_arrival")


def is_counted(status: Column | str = "status", statuses: Iterable[str] = COUNTED_STATUSES) -> Column:
    """True for lines whose status counts as revenue."""
    return norm_status(status).isin(*statuses)


def counted_lines(lines: DataFrame, statuses: Iterable[str] = COUNTED_STATUSES,
                  already_current: bool = False) -> DataFrame:
    """Current lines whose status counts as revenue."""
    cur = lines if already_current else current_lines(lines)
    return cur.filter(is_counted("status", statuses))


def sale_status(status: Column | str = "status", mapping: dict[str, str] | None = None) -> Column:
    """Normalised sale status; unknown raw values map to ``unknown``."""
    s = norm_status(status)
    out = None
    for raw, norm in (mapping or SALE_STATUS).items():
        out = F.when(s == raw, norm) if out is None else out.when(s == raw, norm)
    return out.otherwise("unknown")


def weekday_monday1(date_col: Column | str) -> Column:
    """Day of week with Monday = 1 ... Sunday = 7."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.weekday(c) + 1).cast("int")


def calendar(start: Column, end: Column, source: DataFrame,
             holidays: Iterable[tuple[int, int]] = HOLIDAYS) -> DataFrame:
    """One row per day between two dates computed over ``source`` (one row).

    ``start`` and ``end`` are aggregate expressions over ``source``, for
    example ``F.min("sale_date")``; the day range is generated with
    ``sequence`` from that single row, so its size depends on the span of
    dates only, never on the number of source rows.
    """
    span = source.agg(start.alias("_s"), end.alias("_e"))
    days = span.select(F.explode(F.sequence("_s", "_e", F.expr("interval 1 day"))).alias("date"))
    d = F.col("date")
    holiday = F.lit(False)
    for m, dd in holidays:
        holiday = holiday | ((F.month(d) == m) & (F.dayofmonth(d) == dd))
    weekday = weekday_monday1(d)
    weekend = weekday >= 6
    return days.select(
        d,
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        F.year(d).alias("year"),
        F.when(F.month(d) <= 6, 1).otherwise(2).alias("half"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("iso_week"),
        F.dayofyear(d).alias("day_of_year"),
        weekday.alias("weekday"),
        weekend.alias("is_weekend"),
        holiday.alias("is_holiday"),
        (~weekend & ~holiday).alias("is_business_day"),
        season_of(d).alias("season"),
    )


def stage_sales(lines: DataFrame, already_current: bool = False) -> DataFrame:
    """Current sale lines with calendar fields, normalised status and net revenue.

    Net revenue is the local total for completed lines, its negative for
    returned lines and zero otherwise.
    """
    cur = lines if already_current else current_lines(lines)
    status = sale_status("status")
    total = F.col("total_local")
    return cur.select(
        "line_id", "sale_date",
        F.year("sale_date").alias("year"), F.quarter("sale_date").alias("quarter"),
        F.month("sale_date").alias("month"), weekday_monday1("sale_date").alias("weekday"),
        "customer_id", "product_id", "branch_id",
        status.alias("status_norm"),
        (status == "completed").alias("is_completed"),
        (F.col("discount_pct") > 0).alias("is_discounted"),
        F.when(status == "completed", total).when(status == "returned", -total)
         .otherwise(F.lit(0)).cast("decimal(18,2)").alias("net_revenue"),
    )


def stage_products(products: DataFrame) -> DataFrame:
    """Products with a price band and a high-margin flag."""
    price = F.col("base_price_usd")
    return products.select(
        "product_id", clean_text("name").alias("name"), "category",
        F.when(price >= 500, "premium").when(price >= 100, "standard").otherwise("economy").alias("price_band"),
        (F.col("margin_rate") >= F.lit(0.30)).alias("high_margin"),
    )


def stage_purchases(purchases: DataFrame, providers: DataFrame) -> DataFrame:
    """Purchase lines with year, month, an import flag and a received flag.

    Providers are a small fixed catalogue, so the lookup is broadcast.
    """
    prov = providers.select("provider_id", F.col("port_of_entry").isNotNull().alias("_import"))
    return (purchases.join(F.broadcast(prov), "provider_id", "left")
            .select("purchase_id", "order_date", F.year("order_date").alias("year"),
                    F.month("order_date").alias("month"), "provider_id", "product_id",
                    F.coalesce("_import", F.lit(False)).alias("is_import"),
                    (norm_status("status") == "recibida").alias("is_received"),
                    "total_local"))


def stock_state(stock: Column | str = "stock", stock_min: Column | str = "stock_min") -> Column:
    """out, below_minimum, alert (under 1.2 x minimum) or normal."""
    s = F.col(stock) if isinstance(stock, str) else stock
    m = F.col(stock_min) if isinstance(stock_min, str) else stock_min
    return (F.when(s == 0, "out").when(s < m, "below_minimum")
            .when(s.cast("double") < F.lit(1.2) * m.cast("double"), "alert").otherwise("normal"))


def stage_inventory(snapshots: DataFrame) -> DataFrame:
    """Stock snapshots with free capacity, fill percentage and stock state."""
    mx = F.col("stock_max")
    return snapshots.select(
        "snapshot_id", "snapshot_date", "product_id", "depot_id", "stock",
        (mx - F.col("stock")).cast("int").alias("free_capacity"),
        F.when(mx != 0, F.lit(100.0) * F.col("stock") / mx).alias("fill_pct"),
        stock_state().alias("stock_state"),
    )


def shipment_outcome(status: Column | str = "status", actual: str = "actual_days",
                     planned: str = "planned_days") -> Column:
    """on_time, late, in_transit, returned or other."""
    s = norm_status(status)
    delay = F.col(actual) - F.col(planned)
    return (F.when((s == "entregado") & (delay <= 0), "on_time")
            .when(((s == "entregado") & (delay > 0)) | (s == "demorado"), "late")
            .when(s == "en transito", "in_transit")
            .when(s == "devuelto", "returned")
            .otherwise("other"))


def stage_shipments(shipments: DataFrame) -> DataFrame:
    """Shipments with delay, delivery outcome and cost per kilogram."""
    w, f = F.col("weight_kg"), F.col("freight_local")
    return shipments.select(
        "shipment_id", "dispatch_date", "depot_id",
        (F.col("actual_days") - F.col("planned_days")).cast("int").alias("delay"),
        shipment_outcome().alias("outcome"),
        F.when((w > 0) & (f > 0), f.cast("double") / w).alias("cost_per_kg"),
    )


def territory_keys(territories: DataFrame) -> DataFrame:
    """Lookup of normalised territory names and aliases to territory codes.

    One row per distinct key; a key shared by two territories resolves to
    the smaller code. The catalogue is small and fixed, so callers broadcast it.
    """
    names = F.concat(F.array("name"), F.coalesce("aliases", F.array().cast("array<string>")))
    keys = territories.select("territory_code", F.explode(names).alias("_raw"))
    return (keys.select(norm_name("_raw").alias("_key"), "territory_code")
            .groupBy("_key").agg(F.min("territory_code").alias("territory_code")))


def match_territory(df: DataFrame, territories: DataFrame, name_col: str = "territory_name",
                    extra: Iterable[str] = ()) -> DataFrame:
    """Add ``territory_code`` (null when unmatched) and any ``extra`` territory columns.

    Matching trims, lower-cases and strips accents on both sides and compares
    with each territory's name and aliases.
    """
    keys = territory_keys(territories)
    extra = list(extra)
    if extra:
        keys = keys.join(territories.select("territory_code", *extra), "territory_code")
    return (df.withColumn("_key", norm_name(name_col))
            .join(F.broadcast(keys), "_key", "left").drop("_key"))


def stage_customers(customers: DataFrame, territories: DataFrame, current_year: int = 2026) -> DataFrame:
    """Customers with churned flag, tenure, territory code and a located point.

    The point is the customer's own when both coordinates exist, else the
    matched territory's centroid; ``located_by`` says which (null: neither).
    """
    cust = match_territory(customers, territories, extra=["centroid_lat", "centroid_lon"])
    own = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    has_centroid = F.col("territory_code").isNotNull()
    return cust.select(
        "customer_id", "tier",
        F.col("leave_year").isNotNull().alias("churned"),
        (F.coalesce("leave_year", F.lit(current_year)) - F.col("join_year")).cast("int").alias("tenure_years"),
        "territory_code",
        F.when(own, F.col("lat")).when(has_centroid, F.col("centroid_lat")).alias("lat"),
        F.when(own, F.col("lon")).when(has_centroid, F.col("centroid_lon")).alias("lon"),
        F.when(own, "own").when(has_centroid, "centroid").cast(StringType()).alias("located_by"),
    )


def located_customers(customers: DataFrame, territories: DataFrame) -> DataFrame:
    """Customers with a point (own or territory centroid); the rest are left out."""
    return (stage_customers(customers, territories)
            .filter(F.col("located_by").isNotNull())
            .select("customer_id", "tier", "territory_code", "lat", "lon", "located_by"))


def territory_name_matching(customers: DataFrame, territories: DataFrame) -> DataFrame:
    """Every distinct raw territory name with its canonical code, name and macro-region."""
    raw = customers.groupBy(F.col("territory_name").alias("raw_name")).agg(F.count(F.lit(1)).alias("customers"))
    matched = match_territory(raw, territories, name_col="raw_name", extra=["name", "macro_region"])
    return matched.select(
        "raw_name", "territory_code", F.col("name").alias("territory_name"),
        F.coalesce("macro_region", F.lit("OTHER")).alias("macro_region"), "customers")


def clean_strings(df: DataFrame, title_cols: Iterable[str] = ()) -> DataFrame:
    """Trim surrounding white space from every text column; title-case ``title_cols``."""
    title = set(title_cols)
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType):
            c = clean_text(field.name)
            if field.name in title:
                c = F.initcap(c)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(cols)


def cast_columns(df: DataFrame, schema) -> tuple[DataFrame, DataFrame]:
    """Cast text columns to a declared schema, nulling cells that do not parse.

    Returns the typed frame and one row per column with the number of cells
    that had text but no value after the cast (``bad_cells``), counted in a
    single aggregate. Text 0/1, true/false, yes/no becomes a boolean.
    """
    from pyspark.sql.types import BooleanType, StructType

    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    typed, bad = [], []
    for field in target.fields:
        if field.name not in df.columns:
            typed.append(F.lit(None).cast(field.dataType).alias(field.name))
            bad.append(F.lit(0).alias(field.name))
            continue
        text = clean_text(F.col(field.name).cast("string"))
        if isinstance(field.dataType, BooleanType):
            low = F.lower(text)
            value = F.when(low.isin("1", "true", "t", "yes"), F.lit(True)).when(low.isin("0", "false", "f", "no"),
                                                                               F.lit(False))
        else:
            value = text.try_cast(field.dataType)
        typed.append(value.alias(field.name))
        bad.append(F.count(F.when((F.length(text) > 0) & value.isNull(), F.lit(1))).alias(field.name))
    counts = df.agg(*bad)
    rows = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("long").alias("bad_cells"))
                               for f in target.fields]))
    return df.select(typed), counts.select(rows.alias("_r")).select("_r.*")

"""Spatial joins over point and polygon tables: nearest sites, radius pairs, containment, coverage.

Distances are haversine on a 6371 km sphere, as Column expressions. There
is no spatial index in Spark, so the joins here build their own keys:

* :func:`nearest_sites` gives each point its k nearest sites. When the site
  table is small (checked by counting it), the whole site list travels as
  one broadcast row and every point ranks it in place, with no shuffle.
  Larger site tables go through rounds of grid joins with a doubling
  radius; a point is final once its k-th candidate lies inside the searched
  radius, so the answer is exact.
* :func:`within_radius` pairs points with the centres whose radius covers
  them: each centre is copied to the grid cells its disc's bounding box
  touches, each point has one cell, and the equi-join on the cell is
  followed by the exact distance test. Cells widen with latitude and wrap
  at the antimeridian.
* :func:`points_in_polygons` joins points to polygons on bounding-box grid
  cells, then applies the even-odd test (holes and several parts handled).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.geo import (EARTH_RADIUS_KM, boundary_bbox, closest_on_segment, haversine_km,
                                  multipolygon_contains)

KM_PER_DEG = EARTH_RADIUS_KM * math.pi / 180.0
# Site lists up to this many rows are broadcast as one row to every point.
MAX_BROADCAST_SITES = 20000


def _pad(km: float) -> float:
    return km * 1.02 + 1e-6


def nearest_sites(points: DataFrame, sites: DataFrame, k: int = 1, point_key: str = "customer_id",
                  site_key: str = "facility_id", site_cols: tuple[str, ...] = (),
                  max_broadcast: int = MAX_BROADCAST_SITES, start_km: float = 50.0) -> DataFrame:
    """The ``k`` nearest sites of every point: (point_key, rank, site_key, km, *site_cols).

    Points and sites carry ``lat`` and ``lon``; ties break on ``site_key``.
    Points keep every other column they had.
    """
    n_sites = sites.count()
    if n_sites == 0:
        return points.limit(0).select(point_key, F.lit(0).alias("rank"), F.lit(None).alias(site_key),
                                      F.lit(None).cast("double").alias("km"))
    if n_sites <= max_broadcast:
        return _nearest_broadcast(points, sites, k, point_key, site_key, site_cols)
    return _nearest_by_rings(points, sites, k, point_key, site_key, site_cols, start_km, n_sites)


def _nearest_broadcast(points, sites, k, point_key, site_key, site_cols):
    fields = [F.col(site_key).alias("_id"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon")]
    fields += [F.col(c).alias(f"_s_{c}") for c in site_cols]
    packed = sites.agg(F.collect_list(F.struct(*fields)).alias("_sites"))
    j = points.crossJoin(F.broadcast(packed))
    lat, lon = F.col("lat"), F.col("lon")
    ranked = F.array_sort(F.transform("_sites", lambda s: F.struct(
        haversine_km(lat, lon, s["_lat"], s["_lon"]).alias("km"), s["_id"].alias("_id"),
        *[s[f"_s_{c}"].alias(f"_s_{c}") for c in site_cols])))
    top = F.slice(ranked, 1, k)
    out = j.select(*points.columns, F.posexplode(top).alias("_pos", "_n"))
    return out.select(*[c for c in points.columns], (F.col("_pos") + 1).cast("int").alias("rank"),
                      F.col("_n._id").alias(site_key), F.col("_n.km").alias("km"),
                      *[F.col(f"_n._s_{c}").alias(c) for c in site_cols])


def _nearest_by_rings(points, sites, k, point_key, site_key, site_cols, start_km, n_sites):
    """Exact k nearest by rounds of radius joins; the radius doubles for points not yet settled."""
    k_eff = min(k, n_sites)
    cols = list(points.columns)
    has_dir = bool(points.sparkSession.conf.get("spark.checkpoint.dir", None))
    remaining, radius, done = points, start_km, None
    while True:
        whole_earth = radius >= math.pi * EARTH_RADIUS_KM
        pairs = within_radius(remaining, sites.select(site_key, "lat", "lon", *site_cols), radius,
                              centre_key=site_key, point_cols=cols, centre_cols=list(site_cols))
        w = Window.partitionBy(point_key).orderBy(F.col("km").asc(), F.col(site_key).asc())
        ranked = pairs.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k_eff)
        settled = ranked.groupBy(point_key).agg(F.count(F.lit(1)).alias("_n")).filter(
            F.col("_n") >= k_eff).select(point_key)
        final = ranked if whole_earth else ranked.join(settled, point_key, "left_semi")
        final = final.select(*cols, "rank", site_key, "km", *site_cols)
        done = final if done is None else done.unionByName(final)
        if whole_earth:
            return done
        remaining = remaining.join(settled, point_key, "left_anti")
        if has_dir:
            remaining = remaining.checkpoint()
        if remaining.limit(1).count() == 0:
            return done
        radius *= 2


def within_radius(points: DataFrame, centres: DataFrame, radius, centre_key: str = "facility_id",
                  point_cols: list[str] | None = None, centre_cols: list[str] | None = None,
                  max_broadcast: int = MAX_BROADCAST_SITES) -> DataFrame:
    """All (point, centre) pairs with haversine distance <= radius, with ``km``.

    ``radius`` is a number of km or the name of a centre column holding
    each centre's own radius. Both sides carry ``lat`` and ``lon``.
    """
    point_cols = point_cols if point_cols is not None else [c for c in points.columns]
    centre_cols = centre_cols or []
    r_col = F.col(radius) if isinstance(radius, str) else F.lit(float(radius))
    c = centres.select(centre_key, F.col("lat").alias("_clat"), F.col("lon").alias("_clon"),
                       r_col.cast("double").alias("_r"), *centre_cols)
    max_r = c.agg(F.max("_r")).first()[0] if isinstance(radius, str) else float(radius)
    if max_r is None:
        return points.limit(0).select(*point_cols, F.lit(None).alias(centre_key), F.lit(None).cast("double").alias("km"))
    cell = max(_pad(max_r) / KM_PER_DEG, 0.01)
    # Longitude cells divide 360 exactly, so wrapped positions land in the same cell.
    n_lon = int(math.ceil(360.0 / cell))
    cell_lon = 360.0 / n_lon
    dlat = F.lit(_pad(1.0) / KM_PER_DEG) * F.col("_r")
    lat_lo, lat_hi = F.col("_clat") - dlat, F.col("_clat") + dlat
    polar = F.greatest(F.abs(lat_lo), F.abs(lat_hi))
    cos_p = F.cos(F.radians(F.least(polar, F.lit(90.0))))
    dlon = F.when(cos_p > 1e-6, dlat / cos_p).otherwise(F.lit(360.0))
    ys = F.sequence(F.floor(lat_lo / cell).cast("long"), F.floor(lat_hi / cell).cast("long"))
    xs = F.when(dlon >= 180.0, F.sequence(F.lit(0).cast("long"), F.lit(n_lon - 1).cast("long"))).otherwise(
        F.array_distinct(F.transform(
            F.sequence(F.floor((F.col("_clon") + 180.0 - dlon) / cell_lon).cast("long"),
                       F.floor((F.col("_clon") + 180.0 + dlon) / cell_lon).cast("long")),
            lambda x: F.pmod(x, F.lit(n_lon).cast("long")))))
    cells = (c.select("*", F.explode(ys).alias("_cy")).select("*", F.explode(xs).alias("_cx")))
    p = points.select(*point_cols, F.floor(F.col("lat") / cell).cast("long").alias("_cy"),
                      F.pmod(F.floor((F.col("lon") + 180.0) / cell_lon).cast("long"), F.lit(n_lon).cast("long")).alias("_cx"))
    if centres.count() <= max_broadcast:
        cells = F.broadcast(cells)
    j = p.join(cells, ["_cy", "_cx"])
    km = haversine_km("lat", "lon", "_clat", "_clon")
    return (j.select(*point_cols, centre_key, *centre_cols, "_r", km.alias("km"))
            .filter(F.col("km") <= F.col("_r")).drop("_r"))


def distance_matrix(origins: DataFrame, destinations: DataFrame, origin_key: str = "facility_id",
                    dest_key: str = "territory_code", dest_lat: str = "centroid_lat",
                    dest_lon: str = "centroid_lon") -> DataFrame:
    """Kilometres for every origin-destination pair of two small catalogues."""
    d = destinations.select(dest_key, F.col(dest_lat).alias("_dlat"), F.col(dest_lon).alias("_dlon"))
    return origins.select(origin_key, "lat", "lon").crossJoin(F.broadcast(d)).select(
        origin_key, dest_key, haversine_km("lat", "lon", "_dlat", "_dlon").alias("km"))


def polygon_cells(polygons: DataFrame, key: str, cell: float, boundary: str = "boundary") -> DataFrame:
    """One row per polygon and grid cell its bounding box touches, with the boundary."""
    bb = boundary_bbox(F.col(boundary))
    with_bb = polygons.select(key, boundary, bb.alias("_bb"))
    ys = F.sequence(F.floor(F.col("_bb.min_lat") / cell).cast("long"), F.floor(F.col("_bb.max_lat") / cell).cast("long"))
    xs = F.sequence(F.floor(F.col("_bb.min_lon") / cell).cast("long"), F.floor(F.col("_bb.max_lon") / cell).cast("long"))
    return with_bb.select(key, boundary, F.explode(ys).alias("_cy"), xs.alias("_xs")).select(
        key, boundary, "_cy", F.explode("_xs").alias("_cx"))


def points_in_polygons(points: DataFrame, polygons: DataFrame, polygon_key: str = "territory_code",
                       cell: float = 1.0, boundary: str = "boundary", max_broadcast: int = 5000) -> DataFrame:
    """(point columns..., polygon_key) for every point inside a polygon, edges included.

    Polygons are copied to the cells of their bounding box, points fall in one
    cell, and the exact even-odd test runs only on the cell's candidates.
    """
    cells = polygon_cells(polygons, polygon_key, cell, boundary)
    p = points.select("*", F.floor(F.col("lat") / cell).cast("long").alias("_cy"),
                      F.floor(F.col("lon") / cell).cast("long").alias("_cx"))
    if polygons.count() <= max_broadcast:
        cells = F.broadcast(cells)
    j = p.join(cells, ["_cy", "_cx"])
    inside = multipolygon_contains(F.col(boundary), F.col("lon"), F.col("lat"))
    return j.filter(inside).drop("_cy", "_cx", boundary)


def polygon_edges(polygons: DataFrame, key: str = "territory_code", boundary: str = "boundary") -> DataFrame:
    """One row per ring edge: key, a = (ax, ay), b = (bx, by)."""
    rings = polygons.select(key, F.explode(boundary).alias("_part")).select(key, F.explode("_part").alias("_ring"))
    idx = F.sequence(F.lit(2), F.greatest(F.size("_ring"), F.lit(2)))
    edges = rings.filter(F.size("_ring") >= 2).select(key, "_ring", F.explode(idx).alias("_i"))
    a = F.try_element_at(F.col("_ring"), F.col("_i") - 1)
    b = F.try_element_at(F.col("_ring"), F.col("_i"))
    return edges.select(key, a["lon"].alias("ax"), a["lat"].alias("ay"), b["lon"].alias("bx"), b["lat"].alias("by"))


def site_polygon_distance(sites: DataFrame, polygons: DataFrame, site_key: str = "facility_id",
                          polygon_key: str = "territory_code") -> DataFrame:
    """(site, polygon, km): 0 when the site is inside, else km to the closest point of the ring edges.

    The closest point of each edge is found in plain lon/lat, its distance
    measured by haversine. Sites and polygons are catalogues; the edge
    table is paired with the broadcast site list.
    """
    s = sites.select(site_key, F.col("lat").alias("_slat"), F.col("lon").alias("_slon"))
    edges = polygon_edges(polygons, polygon_key)
    pairs = edges.crossJoin(F.broadcast(s))
    qx, qy = closest_on_segment(F.col("_slon"), F.col("_slat"), F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"))
    edge_km = pairs.groupBy(site_key, polygon_key).agg(F.min(haversine_km("_slat", "_slon", qy, qx)).alias("_edge_km"))
    inside = (polygons.select(polygon_key, "boundary").crossJoin(F.broadcast(s))
              .select(site_key, polygon_key, multipolygon_contains(F.col("boundary"), F.col("_slon"), F.col("_slat"))
                      .alias("_inside")))
    j = inside.join(edge_km, [site_key, polygon_key], "left")
    return j.select(site_key, polygon_key, F.when(F.col("_inside"), F.lit(0.0)).otherwise(F.col("_edge_km")).alias("km"))


def service_area_rings(facilities: DataFrame, breaks_km=(50.0, 100.0, 150.0), segments: int = 36,
                       km_per_degree: float = 111.32) -> DataFrame:
    """Ring vertices around every facility for each break, counter-clockwise from the east (vertex ``segments`` closes the ring)."""
    br = F.array(*[F.lit(float(b)) for b in breaks_km])
    rows = facilities.select("facility_id", "lat", "lon", F.explode(br).alias("break_km"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(segments))).alias("vertex"))
    # The closing vertex repeats the first exactly.
    t = F.radians((F.col("vertex") % segments) * (360.0 / segments))
    lat = F.col("lat") + (F.col("break_km") / km_per_degree) * F.sin(t)
    lon = F.col("lon") + (F.col("break_km") / (km_per_degree * F.cos(F.radians("lat")))) * F.cos(t)
    return rows.select("facility_id", "break_km", F.col("vertex").cast("int"), lon.alias("lon"), lat.alias("lat"))


def drive_time_breaks(minutes=(30, 60, 120), speed_kmh: float = 80.0, factor: float = 0.65) -> list[float]:
    """Radii in km for drive-time breaks: speed x hours x road factor."""
    return [speed_kmh * (m / 60.0) * factor for m in minutes]


def grid_heatmap(points: DataFrame, cell: float = 0.5, tier_weights: dict[str, float] | None = None) -> DataFrame:
    """Count, mean position and tier weight of points per grid cell."""
    weights = tier_weights or {"A": 1.0, "B": 0.7, "C": 0.4, "D": 0.2}
    w = F.lit(0.0)
    for tier, value in weights.items():
        w = F.when(F.col("tier") == tier, F.lit(value)).otherwise(w)
    return points.groupBy(F.floor(F.col("lon") / cell).cast("long").alias("cell_x"),
                          F.floor(F.col("lat") / cell).cast("long").alias("cell_y")).agg(
        F.count(F.lit(1)).alias("customers"), F.avg("lat").alias("mean_lat"), F.avg("lon").alias("mean_lon"),
        F.sum(w).alias("weight"))


def distance_bands(nearest: DataFrame, scopes: DataFrame, edges=(50.0, 100.0, 200.0)) -> DataFrame:
    """Points per band of nearest distance, for scope ALL and each scope in ``scopes``, empty bands kept.

    ``nearest`` holds (territory_code, km); ``scopes`` one column ``scope``.
    """
    bounds = [0.0, *[float(e) for e in edges]]
    labels = [f"{int(lo) if lo == int(lo) else lo}-{int(hi) if hi == int(hi) else hi}" for lo, hi in zip(bounds, bounds[1:])]
    last = bounds[-1]
    labels.append(f"{int(last) if last == int(last) else last}+")
    band = None
    for lo, hi, lab in zip(bounds, bounds[1:], labels):
        cond = (F.col("km") >= lo) & (F.col("km") < hi)
        band = F.when(cond, lab) if band is None else band.when(cond, lab)
    band = band.otherwise(labels[-1])
    scoped = nearest.select(F.explode(F.array(F.lit("ALL"), F.col("territory_code"))).alias("scope"),
                            band.alias("band")).filter(F.col("scope").isNotNull())
    counts = scoped.groupBy("scope", "band").agg(F.count(F.lit(1)).alias("_n"))
    spark = nearest.sparkSession
    band_df = spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)], "band string, band_order int")
    all_scopes = scopes.select("scope").union(spark.createDataFrame([("ALL",)], "scope string")).distinct()
    grid = all_scopes.crossJoin(F.broadcast(band_df))
    j = grid.join(counts, ["scope", "band"], "left")
    n = F.coalesce("_n", F.lit(0)).cast("long")
    total = F.sum(n).over(Window.partitionBy("scope"))
    return j.select("scope", "band", n.alias("customers"),
                    F.when(total > 0, F.lit(100.0) * n / total).otherwise(F.lit(0.0)).alias("pct"))


def route_legs(shipments: DataFrame, depots: DataFrame, territories: DataFrame, speed_kmh: float = 80.0) -> DataFrame:
    """Km and minutes per leg and per round of each depot's daily delivery round.

    Shipments don't record their vehicle, so one round per depot and day visits the centroids of the
    destinations in the order of shipment_id and doesn't return. Shipments in a row to one territory are one
    stop. Shipments from unknown depots or to unknown territories are left out first.
    """
    starts = depots.select(F.col("facility_id").alias("depot_id"), F.col("lat").alias("_lat0"), F.col("lon").alias("_lon0"))
    ends = territories.select(F.col("territory_code").alias("to_territory"), F.col("centroid_lat").alias("_lat"),
                              F.col("centroid_lon").alias("_lon"))
    visits = (shipments.select("shipment_id", "depot_id", "dispatch_date", F.col("dest_territory").alias("to_territory"))
              .join(F.broadcast(starts), "depot_id").join(F.broadcast(ends), "to_territory"))
    day = Window.partitionBy("depot_id", "dispatch_date")
    turn = day.orderBy("shipment_id")
    # The row before a new stop belongs to the stop before, so its place is where the leg starts.
    stops = (visits.withColumn("from_territory", F.lag("to_territory").over(turn))
             .withColumn("_from_lat", F.coalesce(F.lag("_lat").over(turn), "_lat0"))
             .withColumn("_from_lon", F.coalesce(F.lag("_lon").over(turn), "_lon0"))
             .where(~F.col("from_territory").eqNullSafe(F.col("to_territory"))))
    km = haversine_km("_from_lat", "_from_lon", "_lat", "_lon")
    legs = (stops.withColumn("leg", F.row_number().over(turn)).withColumn("km", km)
            .withColumn("minutes", F.col("km") * 60.0 / speed_kmh))
    return legs.select("depot_id", "dispatch_date", "leg", "from_territory", "to_territory", "km", "minutes",
                       F.sum("km").over(day).alias("round_km"), F.sum("minutes").over(day).alias("round_minutes"))

"""Spatial jobs: distances, nearest facilities, coverage, containment, rings, heat maps and geocoding."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.columns import norm_status
from furrow.operators import places as pl
from furrow.operators import spatial as op
from furrow.operators.staging import located_customers, match_territory
from furrow.operators.stats import exact_percentiles
from furrow.plans.base import counted, tables


def _points(t) -> DataFrame:
    return located_customers(t["customers"], t["territories"])


def _kind(facilities: DataFrame, kind: str) -> DataFrame:
    return facilities.filter(norm_status("kind") == kind)


def route_legs(spark: SparkSession, root: str, speed_kmh: float = 80.0) -> DataFrame:
    """Legs of each depot's daily delivery round, with km and minutes."""
    t = tables(spark, root)
    return op.route_legs(t["shipments"], _kind(t["facilities"], "depot"), t["territories"], speed_kmh)


def distance_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Kilometres from every facility to every territory centroid."""
    t = tables(spark, root)
    return op.distance_matrix(t["facilities"], t["territories"])


def nearest_facilities(spark: SparkSession, root: str, k: int = 3, speed_kmh: float = 60.0) -> DataFrame:
    """The k nearest facilities of every located customer, with km and hours."""
    t = tables(spark, root)
    near = op.nearest_sites(_points(t).select("customer_id", "lat", "lon"), t["facilities"], k=k)
    return near.select("customer_id", "rank", "facility_id", "km", (F.col("km") / speed_kmh).alias("hours"))


def _nearest_branch(t) -> DataFrame:
    pts = _points(t).select("customer_id", "territory_code", "lat", "lon")
    return op.nearest_sites(pts, _kind(t["facilities"], "branch"), k=1)


def facility_load(spark: SparkSession, root: str) -> DataFrame:
    """Per branch: customers for which it is the nearest branch, mean and max km."""
    t = tables(spark, root)
    per = _nearest_branch(t).groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("km").alias("mean_km"), F.max("km").alias("max_km"))
    branches = _kind(t["facilities"], "branch").select("facility_id")
    return branches.join(per, "facility_id", "left").select(
        "facility_id", F.coalesce("_n", F.lit(0)).cast("long").alias("customers"), "mean_km", "max_km")


def facility_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per facility: customers and territories in its radius, disc area, assigned and gap customers."""
    t = tables(spark, root)
    pts = _points(t).select("customer_id", "territory_code", "lat", "lon")
    fac = t["facilities"].select("facility_id", "lat", "lon", "radius_km")
    inside = op.within_radius(pts, fac, "radius_km").groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("_in"), F.count_distinct("territory_code").alias("_terr"))
    nearest = op.nearest_sites(pts, fac, k=1, site_cols=("radius_km",))
    assigned = nearest.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("_assigned"), F.count(F.when(F.col("km") > F.col("radius_km"), 1)).alias("_gap"))
    j = fac.join(inside, "facility_id", "left").join(assigned, "facility_id", "left")
    z = F.lit(0)
    return j.select("facility_id", "radius_km", F.coalesce("_in", z).cast("long").alias("in_radius"),
                    F.coalesce("_terr", z).cast("long").alias("territories"),
                    (F.lit(math.pi) * F.col("radius_km") * F.col("radius_km")).alias("disc_area_km2"),
                    F.coalesce("_assigned", z).cast("long").alias("assigned"),
                    F.coalesce("_gap", z).cast("long").alias("gap_customers"))


def coverage_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Customers inside the radius of two or more facilities, with the covering facilities."""
    t = tables(spark, root)
    pts = _points(t).select("customer_id", "lat", "lon")
    pairs = op.within_radius(pts, t["facilities"].select("facility_id", "lat", "lon", "radius_km"), "radius_km")
    per = pairs.groupBy("customer_id").agg(F.array_sort(F.collect_list("facility_id")).alias("covering"))
    return per.filter(F.size("covering") >= 2).select(
        "customer_id", F.size("covering").cast("int").alias("n_covering"), "covering")


def distance_bands(spark: SparkSession, root: str, edges=(50.0, 100.0, 200.0)) -> DataFrame:
    """Customers per band of distance to the nearest branch, overall and per territory."""
    t = tables(spark, root)
    scopes = t["territories"].select(F.col("territory_code").alias("scope"))
    return op.distance_bands(_nearest_branch(t), scopes, edges)


def customer_territory(t) -> DataFrame:
    """Customers with their own point and the territory boundary it falls in."""
    own = t["customers"].filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "customer_id", "territory_name", "lat", "lon")
    return op.points_in_polygons(own, t["territories"].select("territory_code", "boundary"))


def territory_containment(spark: SparkSession, root: str) -> DataFrame:
    """Per territory: customers whose own point lies inside, their counted revenue, and name mismatches."""
    t = tables(spark, root)
    inside = customer_territory(t)
    claimed = match_territory(inside.select("customer_id", "territory_name"), t["territories"]).select(
        "customer_id", F.col("territory_code").alias("_claimed"))
    rev = counted(t).groupBy("customer_id").agg(F.sum("total_local").alias("_rev"))
    j = inside.join(claimed, "customer_id", "left").join(rev, "customer_id", "left")
    per = j.groupBy("territory_code").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_rev").alias("_rev"),
        F.count(F.when(~F.coalesce(F.col("_claimed") == F.col("territory_code"), F.lit(False)), 1)).alias("_mis"))
    z = F.lit(0)
    return t["territories"].select("territory_code").join(per, "territory_code", "left").select(
        "territory_code", F.coalesce("_n", z).cast("long").alias("customers_inside"),
        F.coalesce("_rev", z).cast("decimal(28,2)").alias("revenue"), F.coalesce("_mis", z).cast("long").alias("mismatched"))


def territories_beyond_reach(spark: SparkSession, root: str, reach_km: float = 150.0) -> DataFrame:
    """Per territory: nearest facility by boundary distance, facilities within reach, beyond-reach flag."""
    t = tables(spark, root)
    d = op.site_polygon_distance(t["facilities"], t["territories"])
    per = d.groupBy("territory_code").agg(
        F.min_by("facility_id", F.struct("km", "facility_id")).alias("nearest_facility"),
        F.min("km").alias("nearest_km"), F.count(F.when(F.col("km") <= reach_km, 1)).alias("facilities_within"))
    return per.select("territory_code", "nearest_facility", "nearest_km", F.col("facilities_within").cast("long"),
                      (F.col("facilities_within") == 0).alias("beyond_reach"))


def shared_territories(spark: SparkSession, root: str, touch_km: float = 50.0, top: int = 20) -> DataFrame:
    """Territory pairs touched by the same facilities within 50 km, top 20 by facilities shared."""
    t = tables(spark, root)
    touch = op.site_polygon_distance(t["facilities"], t["territories"]).filter(F.col("km") <= touch_km)
    a = touch.select("facility_id", F.col("territory_code").alias("territory_a"))
    b = touch.select("facility_id", F.col("territory_code").alias("territory_b"))
    pairs = a.join(b, "facility_id").filter(F.col("territory_a") < F.col("territory_b"))
    per = pairs.groupBy("territory_a", "territory_b").agg(F.count(F.lit(1)).cast("long").alias("shared"))
    return per.orderBy(F.col("shared").desc(), "territory_a", "territory_b").limit(top)


def service_area_rings(spark: SparkSession, root: str) -> DataFrame:
    """Rings at 50, 100 and 150 km and at 30, 60 and 120 minutes of driving around every facility."""
    return op.service_area_rings(tables(spark, root)["facilities"], (50.0, 100.0, 150.0, *op.drive_time_breaks()))


def grid_heatmap(spark: SparkSession, root: str, cell: float = 0.5) -> DataFrame:
    """Customers per half-degree cell with mean position and tier weight."""
    return op.grid_heatmap(_points(tables(spark, root)), cell)


def hotspot_territories(spark: SparkSession, root: str, prob: float = 0.97) -> DataFrame:
    """Territories whose own-point customer count reaches the 97th percentile of non-zero counts."""
    counts = territory_containment(spark, root).select("territory_code", F.col("customers_inside").alias("customers"))
    q = exact_percentiles(counts.filter(F.col("customers") > 0), "customers", {"threshold": prob})
    j = counts.crossJoin(F.broadcast(q))
    return j.select("territory_code", "customers", F.col("threshold").cast("double").alias("threshold"),
                    F.coalesce((F.col("customers") > 0) & (F.col("customers") >= F.col("threshold")),
                               F.lit(False)).alias("is_hotspot"))


def geocode_addresses(spark: SparkSession, root: str) -> DataFrame:
    """A point, score and matched name for every customer address."""
    t = tables(spark, root)
    return pl.geocode(t["customers"], t["places"], t["territories"])


def reverse_geocode(spark: SparkSession, root: str) -> DataFrame:
    """The nearest gazetteer place of every customer with its own coordinates."""
    t = tables(spark, root)
    own = t["customers"].filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return pl.reverse_geocode(own, t["places"])


def place_search(spark: SparkSession, root: str, q: str = "val") -> DataFrame:
    """Places, territories, facilities and customers whose name contains ``q``."""
    t = tables(spark, root)
    return pl.search_places(t["places"], t["territories"], t["facilities"], t["customers"], q)


def density_hotspots(spark: SparkSession, root: str, prob: float = 0.97) -> DataFrame:
    """Kernel-density hotspots of customer points with peak, area, customers and modal territory."""
    from furrow.operators.density import density_hotspots as hotspots

    t = tables(spark, root)
    return hotspots(_points(t).select("customer_id", "territory_code", "lat", "lon"), t["territories"], prob)


def voronoi_cells(spark: SparkSession, root: str) -> DataFrame:
    """Each branch's nearest-point cell within the territories: area, customers and territories."""
    from furrow.operators.voronoi import voronoi_cells as cells

    t = tables(spark, root)
    return cells(_kind(t["facilities"], "branch").select("facility_id", "lat", "lon"), t["territories"], _points(t))


def boundary_preparation(spark: SparkSession, root: str, box=(-180.0, -90.0, 180.0, 90.0),
                         tolerance: float = 0.01) -> DataFrame:
    """Territory boundaries clipped to a box, thinned, with centroids."""
    from furrow.operators.boundaries import prepare_boundaries

    return prepare_boundaries(tables(spark, root)["territories"], box, tolerance)


# Reference SQL (DuckDB): customer points (own, else the matched territory's centroid) and haversine km.
_HAVERSINE = """2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
    power(sin(radians({lat2} - {lat1}) / 2), 2)
    + cos(radians({lat1})) * cos(radians({lat2})) * power(sin(radians({lon2} - {lon1}) / 2), 2)))))"""
_POINTS = """
keys AS (SELECT k, min(territory_code) AS territory_code FROM (
           SELECT territory_code, strip_accents(lower(trim(unnest(list_prepend(name, aliases))))) AS k FROM territories)
         GROUP BY k),
pts AS (SELECT c.customer_id, keys.territory_code,
               CASE WHEN c.lat IS NOT NULL AND c.lon IS NOT NULL THEN c.lat ELSE t.centroid_lat END AS lat,
               CASE WHEN c.lat IS NOT NULL AND c.lon IS NOT NULL THEN c.lon ELSE t.centroid_lon END AS lon
        FROM customers c LEFT JOIN keys ON keys.k = strip_accents(lower(trim(c.territory_name)))
        LEFT JOIN territories t ON t.territory_code = keys.territory_code)
"""

NEAREST_FACILITIES_SQL = f"""WITH {_POINTS},
d AS (SELECT p.customer_id, f.facility_id,
             {_HAVERSINE.format(lat1="p.lat", lon1="p.lon", lat2="f.lat", lon2="f.lon")} AS km
      FROM pts p CROSS JOIN facilities f WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY km, facility_id) AS rank FROM d)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, facility_id, km, km / 60.0 AS hours FROM r WHERE rank <= 3
"""

COVERAGE_OVERLAP_SQL = f"""WITH {_POINTS},
d AS (SELECT p.customer_id, f.facility_id FROM pts p CROSS JOIN facilities f
      WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL
        AND {_HAVERSINE.format(lat1="p.lat", lon1="p.lon", lat2="f.lat", lon2="f.lon")} <= f.radius_km)
SELECT customer_id, CAST(count(*) AS INTEGER) AS n_covering, list_sort(list(facility_id)) AS covering
FROM d GROUP BY customer_id HAVING count(*) >= 2
"""

GRID_HEATMAP_SQL = f"""WITH {_POINTS}
SELECT CAST(floor(p.lon / 0.5) AS BIGINT) AS cell_x, CAST(floor(p.lat / 0.5) AS BIGINT) AS cell_y, count(*) AS customers,
       avg(p.lat) AS mean_lat, avg(p.lon) AS mean_lon,
       sum(CASE c.tier WHEN 'A' THEN 1.0 WHEN 'B' THEN 0.7 WHEN 'C' THEN 0.4 WHEN 'D' THEN 0.2 ELSE 0.0 END) AS weight
FROM pts p JOIN customers c USING (customer_id) WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL GROUP BY ALL
"""

REVERSE_GEOCODE_SQL = f"""
WITH d AS (SELECT c.customer_id, p.place_id, p.name AS place_name, p.territory_code,
                  {_HAVERSINE.format(lat1="c.lat", lon1="c.lon", lat2="p.lat", lon2="p.lon")} AS km
           FROM customers c CROSS JOIN places p WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL)
SELECT customer_id, place_id, place_name, territory_code, km FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY km, place_id) AS rn FROM d) WHERE rn = 1
"""

FACILITY_LOAD_SQL = f"""WITH {_POINTS},
d AS (SELECT p.customer_id, f.facility_id,
             {_HAVERSINE.format(lat1="p.lat", lon1="p.lon", lat2="f.lat", lon2="f.lon")} AS km
      FROM pts p CROSS JOIN facilities f WHERE p.lat IS NOT NULL AND lower(trim(f.kind)) = 'branch'),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY km, facility_id) AS rn FROM d)
      WHERE rn = 1)
SELECT f.facility_id, count(n.customer_id) AS customers, avg(n.km) AS mean_km, max(n.km) AS max_km
FROM facilities f LEFT JOIN n USING (facility_id) WHERE lower(trim(f.kind)) = 'branch' GROUP BY f.facility_id
"""

_NORM = "strip_accents(lower(regexp_replace(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')))"

GEOCODE_ADDRESSES_SQL = f"""
WITH a AS (SELECT customer_id, {_NORM.format(x="address")} AS t FROM customers),
pl AS (SELECT place_id, name, lat, lon, {_NORM.format(x="name")} AS k FROM places),
pm AS (SELECT * FROM (SELECT a.customer_id, pl.*, instr(a.t, pl.k) AS pos,
                             row_number() OVER (PARTITION BY a.customer_id
                                                ORDER BY instr(a.t, pl.k), length(pl.k) DESC, pl.place_id) AS rn
                      FROM a JOIN pl ON length(pl.k) > 0 AND instr(a.t, pl.k) > 0) WHERE rn = 1),
tk AS (SELECT territory_code, name, centroid_lat, centroid_lon, {_NORM.format(x="n")} AS k
       FROM (SELECT *, unnest(list_prepend(name, aliases)) AS n FROM territories)),
tm AS (SELECT * FROM (SELECT a.customer_id, tk.*,
                             row_number() OVER (PARTITION BY a.customer_id
                                                ORDER BY instr(a.t, tk.k), length(tk.k) DESC, tk.territory_code) AS rn
                      FROM a JOIN tk ON length(tk.k) > 0 AND instr(a.t, tk.k) > 0) WHERE rn = 1)
SELECT a.customer_id, coalesce(pm.lat, tm.centroid_lat, -34.0) AS lat, coalesce(pm.lon, tm.centroid_lon, -64.0) AS lon,
       CASE WHEN pm.customer_id IS NOT NULL THEN 85 WHEN tm.customer_id IS NOT NULL THEN 70 ELSE 0 END AS score,
       coalesce(pm.name, tm.name) AS match
FROM a LEFT JOIN pm USING (customer_id) LEFT JOIN tm USING (customer_id)
"""

PLACE_SEARCH_SQL = f"""
WITH q AS (SELECT {_NORM.format(x="'val'")} AS q)
SELECT 'place' AS kind, CAST(place_id AS VARCHAR) AS id, name FROM places, q WHERE instr({_NORM.format(x="name")}, q.q) > 0
UNION ALL
SELECT DISTINCT 'territory', territory_code, name FROM (SELECT territory_code, name,
                unnest(list_prepend(name, aliases)) AS n FROM territories), q WHERE instr({_NORM.format(x="n")}, q.q) > 0
UNION ALL
SELECT 'facility', CAST(facility_id AS VARCHAR), name FROM facilities, q WHERE instr({_NORM.format(x="name")}, q.q) > 0
UNION ALL
SELECT 'customer', customer_id, legal_name FROM customers, q WHERE instr({_NORM.format(x="legal_name")}, q.q) > 0
"""

DISTANCE_BANDS_SQL = f"""WITH {_POINTS},
d AS (SELECT p.customer_id, p.territory_code,
             {_HAVERSINE.format(lat1="p.lat", lon1="p.lon", lat2="f.lat", lon2="f.lon")} AS km
      FROM pts p CROSS JOIN facilities f WHERE p.lat IS NOT NULL AND lower(trim(f.kind)) = 'branch'),
n AS (SELECT customer_id, territory_code, min(km) AS km FROM d GROUP BY ALL),
b AS (SELECT *, CASE WHEN km < 50 THEN '0-50' WHEN km < 100 THEN '50-100' WHEN km < 200 THEN '100-200'
                     ELSE '200+' END AS band FROM n),
s AS (SELECT 'ALL' AS scope, band FROM b UNION ALL SELECT territory_code, band FROM b WHERE territory_code IS NOT NULL),
grid AS (SELECT scope, band FROM (SELECT 'ALL' AS scope UNION SELECT territory_code FROM territories)
         CROSS JOIN (SELECT unnest(['0-50', '50-100', '100-200', '200+']) AS band)),
c AS (SELECT scope, band, count(*) AS n FROM s GROUP BY ALL)
SELECT g.scope, g.band, coalesce(c.n, 0) AS customers,
       CASE WHEN sum(coalesce(c.n, 0)) OVER (PARTITION BY g.scope) > 0
            THEN 100.0 * coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY g.scope) ELSE 0.0 END AS pct
FROM grid g LEFT JOIN c USING (scope, band)
"""

DISTANCE_MATRIX_SQL = f"""
SELECT f.facility_id, t.territory_code,
       {_HAVERSINE.format(lat1="f.lat", lon1="f.lon", lat2="t.centroid_lat", lon2="t.centroid_lon")} AS km
FROM facilities f CROSS JOIN territories t
"""

SERVICE_AREA_RINGS_SQL = """
SELECT facility_id, b AS break_km, CAST(v AS INTEGER) AS vertex,
       lon + (b / (111.32 * cos(radians(lat)))) * cos(radians(10.0 * (v % 36))) AS lon,
       lat + (b / 111.32) * sin(radians(10.0 * (v % 36))) AS lat
FROM facilities CROSS JOIN (SELECT CAST(unnest([50.0, 100.0, 150.0, 26.0, 52.0, 104.0]) AS DOUBLE) AS b) CROSS JOIN (SELECT unnest(range(0, 37)) AS v)
"""

FACILITY_COVERAGE_SQL = f"""WITH {_POINTS},
d AS (SELECT p.customer_id, p.territory_code, f.facility_id, f.radius_km,
             {_HAVERSINE.format(lat1="p.lat", lon1="p.lon", lat2="f.lat", lon2="f.lon")} AS km
      FROM pts p CROSS JOIN facilities f WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY km, facility_id) AS rn FROM d)
      WHERE rn = 1)
SELECT f.facility_id, f.radius_km,
       (SELECT count(*) FROM d WHERE d.facility_id = f.facility_id AND d.km <= d.radius_km) AS in_radius,
       (SELECT count(DISTINCT territory_code) FROM d WHERE d.facility_id = f.facility_id AND d.km <= d.radius_km)
         AS territories,
       pi() * f.radius_km * f.radius_km AS disc_area_km2,
       (SELECT count(*) FROM n WHERE n.facility_id = f.facility_id) AS assigned,
       (SELECT count(*) FROM n WHERE n.facility_id = f.facility_id AND n.km > n.radius_km) AS gap_customers
FROM facilities f
"""

# Reference SQL (DuckDB): even-odd containment over the ring edges of every boundary, edges included.
TERRITORY_CONTAINMENT_SQL = f"""
WITH cnt AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC)
                                          AS rn FROM invoice_lines)
             WHERE rn = 1 AND lower(trim(status)) IN ('facturada', 'entregada')),
parts AS (SELECT territory_code, unnest(boundary) AS part, generate_subscripts(boundary, 1) AS p FROM territories),
rings AS (SELECT territory_code, p, unnest(part) AS ring, generate_subscripts(part, 1) AS r FROM parts),
edges AS (SELECT territory_code, p, r, ring[i - 1].lon AS ax, ring[i - 1].lat AS ay, ring[i].lon AS bx, ring[i].lat AS by_
          FROM (SELECT *, unnest(range(2, len(ring) + 1)) AS i FROM rings)),
own AS (SELECT customer_id, territory_name, lat, lon FROM customers WHERE lat IS NOT NULL AND lon IS NOT NULL),
x AS (SELECT o.customer_id, e.territory_code, e.p, e.r,
             sum(CASE WHEN (e.ay > o.lat) <> (e.by_ > o.lat)
                       AND o.lon < e.ax + (o.lat - e.ay) * (e.bx - e.ax) / (e.by_ - e.ay) THEN 1 ELSE 0 END) AS crossings,
             bool_or((e.bx - e.ax) * (o.lat - e.ay) - (e.by_ - e.ay) * (o.lon - e.ax) = 0
                     AND o.lon BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)
                     AND o.lat BETWEEN least(e.ay, e.by_) AND greatest(e.ay, e.by_)) AS on_edge
      FROM own o CROSS JOIN edges e GROUP BY ALL),
partin AS (SELECT customer_id, territory_code, p FROM x GROUP BY ALL
           HAVING sum(CASE WHEN crossings % 2 = 1 OR on_edge THEN 1 ELSE 0 END) % 2 = 1 OR bool_or(on_edge)),
inside AS (SELECT DISTINCT customer_id, territory_code FROM partin),
keys AS (SELECT k, min(territory_code) AS territory_code FROM (
           SELECT territory_code, strip_accents(lower(trim(unnest(list_prepend(name, aliases))))) AS k FROM territories)
         GROUP BY k),
claimed AS (SELECT o.customer_id, keys.territory_code AS claimed FROM own o
            LEFT JOIN keys ON keys.k = strip_accents(lower(trim(o.territory_name)))),
rev AS (SELECT customer_id, sum(total_local) AS rev FROM cnt GROUP BY customer_id),
per AS (SELECT i.territory_code, count(*) AS n, sum(rev.rev) AS rev,
               count(*) FILTER (WHERE claimed.claimed IS DISTINCT FROM i.territory_code) AS mis
        FROM inside i LEFT JOIN claimed USING (customer_id) LEFT JOIN rev USING (customer_id) GROUP BY ALL)
SELECT t.territory_code, coalesce(per.n, 0) AS customers_inside, CAST(coalesce(per.rev, 0) AS DECIMAL(28,2)) AS revenue,
       coalesce(per.mis, 0) AS mismatched
FROM territories t LEFT JOIN per USING (territory_code)
"""

HOTSPOT_TERRITORIES_SQL = f"""
WITH c AS ({TERRITORY_CONTAINMENT_SQL}),
q AS (SELECT quantile_cont(customers_inside, 0.97) AS t FROM c WHERE customers_inside > 0)
SELECT territory_code, customers_inside AS customers, q.t AS threshold,
       coalesce(customers_inside > 0 AND customers_inside >= q.t, false) AS is_hotspot
FROM c CROSS JOIN q
"""

# Reference SQL (DuckDB): facility to boundary distance (0 inside, else the closest point of any edge).
_SITE_POLYGON_KM = f"""
parts AS (SELECT territory_code, unnest(boundary) AS part, generate_subscripts(boundary, 1) AS p FROM territories),
rings AS (SELECT territory_code, p, unnest(part) AS ring, generate_subscripts(part, 1) AS r FROM parts),
edges AS (SELECT territory_code, p, r, ring[i - 1].lon AS ax, ring[i - 1].lat AS ay, ring[i].lon AS bx, ring[i].lat AS by_
          FROM (SELECT *, unnest(range(2, len(ring) + 1)) AS i FROM rings)),
ex AS (SELECT f.facility_id, e.*, f.lat AS py, f.lon AS px,
              greatest(0.0, least(1.0, CASE WHEN (e.bx - e.ax) ^ 2 + (e.by_ - e.ay) ^ 2 > 0
                   THEN ((f.lon - e.ax) * (e.bx - e.ax) + (f.lat - e.ay) * (e.by_ - e.ay))
                        / ((e.bx - e.ax) ^ 2 + (e.by_ - e.ay) ^ 2) ELSE 0 END)) AS t
       FROM facilities f CROSS JOIN edges e),
ek AS (SELECT facility_id, territory_code, p, r, px, py, ax, ay, bx, by_,
              {_HAVERSINE.format(lat1="py", lon1="px", lat2="ay + t * (by_ - ay)", lon2="ax + t * (bx - ax)")} AS km
       FROM ex),
x AS (SELECT facility_id, territory_code, p, r, min(km) AS km,
             sum(CASE WHEN (ay > py) <> (by_ > py) AND px < ax + (py - ay) * (bx - ax) / (by_ - ay) THEN 1 ELSE 0 END)
               AS crossings,
             bool_or((bx - ax) * (py - ay) - (by_ - ay) * (px - ax) = 0 AND px BETWEEN least(ax, bx) AND greatest(ax, bx)
                     AND py BETWEEN least(ay, by_) AND greatest(ay, by_)) AS on_edge
      FROM ek GROUP BY ALL),
pin AS (SELECT facility_id, territory_code, p,
               sum(CASE WHEN crossings % 2 = 1 OR on_edge THEN 1 ELSE 0 END) % 2 = 1 OR bool_or(on_edge) AS inside
        FROM x GROUP BY ALL),
fd AS (SELECT x.facility_id, x.territory_code,
              CASE WHEN bool_or(pin.inside) THEN 0.0 ELSE min(x.km) END AS km
       FROM x JOIN pin USING (facility_id, territory_code, p) GROUP BY ALL)
"""

TERRITORIES_BEYOND_REACH_SQL = f"""WITH {_SITE_POLYGON_KM}
SELECT territory_code, arg_min(facility_id, (km, facility_id)) AS nearest_facility, min(km) AS nearest_km,
       count(*) FILTER (WHERE km <= 150) AS facilities_within, count(*) FILTER (WHERE km <= 150) = 0 AS beyond_reach
FROM fd GROUP BY territory_code
"""

SHARED_TERRITORIES_SQL = f"""WITH {_SITE_POLYGON_KM},
touch AS (SELECT facility_id, territory_code FROM fd WHERE km <= 50)
SELECT a.territory_code AS territory_a, b.territory_code AS territory_b, count(*) AS shared
FROM touch a JOIN touch b ON a.facility_id = b.facility_id AND a.territory_code < b.territory_code
GROUP BY ALL ORDER BY shared DESC, territory_a, territory_b LIMIT 20
"""


ROUTE_LEGS_SQL = """
WITH v AS (SELECT depot_id, dispatch_date, shipment_id, dest_territory AS here, centroid_lat AS lat, centroid_lon AS lon, f.lat AS lat0, f.lon AS lon0
           FROM shipments JOIN facilities f ON facility_id = depot_id AND lower(trim(kind)) = 'depot'
           JOIN territories t ON t.territory_code = dest_territory),
s AS (SELECT *, lag(here) OVER w AS before FROM v WINDOW w AS (PARTITION BY depot_id, dispatch_date ORDER BY shipment_id)),
l AS (SELECT depot_id, dispatch_date, CAST(row_number() OVER w AS INTEGER) AS leg, before AS from_territory, here AS to_territory,
             lat AS b, lon AS d, coalesce(lag(lat) OVER w, lat0) AS a, coalesce(lag(lon) OVER w, lon0) AS c
      FROM s WHERE before IS DISTINCT FROM here WINDOW w AS (PARTITION BY depot_id, dispatch_date ORDER BY shipment_id)),
k AS (SELECT *, 2 * 6371 * asin(sqrt(pow(sin(radians(b - a) / 2), 2)
             + cos(radians(a)) * cos(radians(b)) * pow(sin(radians(d - c) / 2), 2))) AS km FROM l)
SELECT depot_id, dispatch_date, leg, from_territory, to_territory, km, 60 * km / 80 AS minutes,
       sum(km) OVER r AS round_km, sum(60 * km / 80) OVER r AS round_minutes
FROM k WINDOW r AS (PARTITION BY depot_id, dispatch_date)
"""

"""Kernel density of points on a grid, hotspot nodes and their merging into hotspots.

The Gaussian kernel uses the full sample covariance of the points scaled by Scott's factor n^(-1/6). The grid has a fixed
number of nodes, so tasks add up the kernels of their points at all nodes in blocks and only these sums are shuffled.
Nothing is cut off: nodes far from every point get their exact density too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.geo import EARTH_RADIUS_KM
from furrow.operators.spatial import points_in_polygons, polygon_edges, within_radius
from furrow.operators.stats import exact_percentiles
from furrow.session import checkpoint_dir

KM_PER_DEG = EARTH_RADIUS_KM * math.pi / 180.0
# Points whose kernels a task works out at once.
BLOCK = 256


def grid_nodes(polygons: DataFrame, columns: int = 80, min_rows: int = 10) -> DataFrame:
    """(node, lon, lat): an even grid from edge to edge of the polygons' bounding box, with rows in proportion."""
    corner = polygons.select(F.explode(F.flatten(F.flatten("boundary"))).alias("p")).select("p.*")
    b = corner.agg(F.min("lon").alias("x0"), F.max("lon").alias("x1"), F.min("lat").alias("y0"), F.max("lat").alias("y1")).first()
    if b.x0 is None:
        return polygons.sparkSession.createDataFrame([], "node bigint, lon double, lat double")
    width, height = b.x1 - b.x0, b.y1 - b.y0
    rows = max(int(columns * height / width), min_rows) if width else min_rows
    column, row = F.col("id") % columns, F.floor(F.col("id") / columns)
    return polygons.sparkSession.range(columns * rows).select(
        F.col("id").alias("node"), (b.x0 + column * (width / (columns - 1))).alias("lon"), (b.y0 + row * (height / (rows - 1))).alias("lat"))


def kde_on_grid(points: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, lon, lat, density): Gaussian density of ``points`` at every node. Points on one line or fewer than three have none (0)."""
    s = points.agg(F.count(F.lit(1)).alias("n"), F.var_samp("lon").alias("xx"), F.var_samp("lat").alias("yy"), F.covar_samp("lon", "lat").alias("xy")).first()
    flat = s.n < 3 or s.xx * s.yy - s.xy ** 2 <= 1e-12 * s.xx * s.yy
    if flat:
        return nodes.select("node", "lon", "lat", F.lit(0.0).alias("density"))
    spread = np.linalg.cholesky(np.array([[s.xx, s.xy], [s.xy, s.yy]]) * s.n ** (-1 / 3))
    scale = 1 / (s.n * 2 * math.pi * spread[0, 0] * spread[1, 1])
    grid = nodes.select("node", "lon", "lat").toPandas()
    ids = grid["node"].to_numpy()
    # Around the middle of the grid and in units of the bandwidth, the kernel is round.
    middle, to_round = grid[["lon", "lat"]].mean().to_numpy(), np.linalg.inv(spread).T
    at = (grid[["lon", "lat"]].to_numpy() - middle) @ to_round

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(at))
        for batch in batches:
            places = (batch[["lon", "lat"]].to_numpy() - middle) @ to_round
            weights = batch["w"].to_numpy(dtype=float)
            for i in range(0, len(places), BLOCK):
                p = places[i:i + BLOCK]
                total += np.exp(at @ p.T - 0.5 * (at ** 2).sum(1)[:, None] - 0.5 * (p ** 2).sum(1)) @ weights[i:i + BLOCK]
        yield pd.DataFrame({"node": ids, "part": total})

    weighted = points.groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("w"))
    density = weighted.mapInPandas(sums, "node bigint, part double").groupBy("node").agg((F.sum("part") * scale).alias("density"))
    return nodes.join(density, "node").select("node", "lon", "lat", "density")


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node id of each connected component, by min-label joins until nothing changes."""
    checkpoint_dir(nodes.sparkSession)
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels, changed = nodes.select("node", F.col("node").alias("label"), F.lit(True).alias("moved")), True
    while changed:
        incoming = both.join(labels.where("moved").select(F.col("node").alias("a"), "label"), "a").groupBy(F.col("b").alias("node")).agg(F.min("label").alias("_in"))
        lower = F.coalesce(F.col("_in") < F.col("label"), F.lit(False))
        labels = labels.join(incoming, "node", "left").select("node", F.when(lower, F.col("_in")).otherwise(F.col("label")).alias("label"), lower.alias("moved")).checkpoint()
        changed = not labels.where("moved").isEmpty()
    return labels.drop("moved")


def reach_areas(centres: DataFrame, polygons: DataFrame, km: float, group: str = "label", key: str = "territory_code") -> DataFrame:
    """(group, area_km2): the area inside the polygons that lies up to ``km`` from a centre of the group; none if it is 0.

    The area is swept in strips of latitude, a hundredth of ``km`` high. Along the middle of a strip, circles and polygons
    are exact stretches of longitude, so overlaps count once, and holes and separate parts come out right.
    """
    step = km / 100 / KM_PER_DEG
    middle = lambda: F.radians((F.col("strip") + 0.5) * step)
    strips = lambda low, high: F.explode(F.sequence(F.floor(low / step), F.floor(high / step))).alias("strip")

    reach = km / KM_PER_DEG
    circles = centres.select(group, "lon", "lat", strips(F.col("lat") - reach, F.col("lat") + reach))
    phi = F.radians("lat")
    half = F.degrees(F.acos((math.cos(km / EARTH_RADIUS_KM) - F.sin(phi) * F.sin(middle())) / (F.cos(phi) * F.cos(middle()))))
    circles = circles.select(group, "strip", "lon", half.alias("half")).where("half > 0 and not isnan(half)")
    ends = lambda low, high: F.explode(F.array(F.struct(low.alias("x"), F.lit(1).alias("step")), F.struct(high.alias("x"), F.lit(-1).alias("step")))).alias("e")
    circle_ends = circles.select(group, "strip", ends(F.col("lon") - F.col("half"), F.col("lon") + F.col("half"))).select(
        group, "strip", "e.x", F.col("e.step").alias("circle"), F.lit(0).alias("land"))

    # A part's edges that cross the middle of a strip bound its stretches: in at odd crossings, out at even ones.
    parts = polygons.select(key, F.posexplode("boundary").alias("part", "rings")).select(F.struct(key, "part").alias("part"), F.array("rings").alias("boundary"))
    edges = polygon_edges(parts, "part").where("ay != by")
    y = (F.col("strip") + 0.5) * step
    crossings = edges.select("*", strips(F.least("ay", "by"), F.greatest("ay", "by"))).where((F.col("ay") > y) != (F.col("by") > y)).select(
        "part", "strip", (F.col("ax") + (y - F.col("ay")) * (F.col("bx") - F.col("ax")) / (F.col("by") - F.col("ay"))).alias("x"))
    nth = F.row_number().over(Window.partitionBy("part", "strip").orderBy("x"))
    land = crossings.select("strip", "x", F.when(nth % 2 == 1, 1).otherwise(-1).alias("land"))
    land_ends = circles.select(group, "strip").distinct().join(land, "strip").select(group, "strip", "x", F.lit(0).alias("circle"), "land")

    along = Window.partitionBy(group, "strip").orderBy("x")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = circle_ends.unionByName(land_ends).select(
        group, "strip", (F.lead("x").over(along) - F.col("x")).alias("width"), ((F.sum("circle").over(so_far) > 0) & (F.sum("land").over(so_far) > 0)).alias("inside"))
    area = F.sum(F.radians("width") * F.cos(middle())) * (math.radians(step) * EARTH_RADIUS_KM ** 2)
    return swept.where("inside and width > 0").groupBy(group).agg(area.alias("area_km2"))


def density_hotspots(points: DataFrame, polygons: DataFrame, prob: float = 0.97, merge_km: float = 80.0, reach_km: float = 40.0,
                     columns: int = 80, key: str = "territory_code") -> DataFrame:
    """Hotspots of ``points`` (customer_id, lat, lon and ``key``), numbered from the densest: peak, area, customers and modal territory.

    Nodes from the percentile ``prob`` on are hot; those up to ``merge_km`` apart make a hotspot. Its region lies up to
    ``reach_km`` from its nodes and inside the polygons; hotspots without a region are left out.
    """
    checkpoint_dir(points.sparkSession)
    density = kde_on_grid(points.select("lon", "lat"), grid_nodes(polygons, columns)).checkpoint()
    limit = exact_percentiles(density, "density", {"t": prob}).select("t").scalar()
    hot = density.where((F.col("density") >= limit) & (F.col("density") > 0)).checkpoint()
    pairs = within_radius(hot.select(F.col("node").alias("a"), "lat", "lon"), hot.select(F.col("node").alias("b"), "lat", "lon"), merge_km,
                          centre_key="b", point_cols=["a", "lat", "lon"]).where("a < b")
    nodes = hot.join(connected_labels(hot, pairs), "node").checkpoint()

    def inside(df: DataFrame, row: str) -> DataFrame:
        return df.join(points_in_polygons(df.select(row, "lat", "lon"), polygons.select(F.col(key).alias("_polygon"), "boundary"), "_polygon").select(row), row, "left_semi")

    peaks = inside(nodes, "node").groupBy("label").agg(F.max("density").alias("peak"))
    near = within_radius(inside(points.select("customer_id", key, "lat", "lon"), "customer_id"), nodes, reach_km, centre_key="node", centre_cols=["label"],
                         point_cols=["customer_id", key, "lat", "lon"])
    per = near.select("label", "customer_id", key).distinct().groupBy("label", key).agg(F.count(F.lit(1)).alias("n"))
    order: Column = F.when(F.col(key).isNotNull(), F.struct(-F.col("n"), key))
    members = per.groupBy("label").agg(F.sum("n").alias("customers"), F.min_by(key, order).alias("modal_territory"))
    found = reach_areas(nodes, polygons, reach_km, key=key).join(peaks, "label", "left").join(members, "label", "left")
    peak = F.coalesce("peak", F.lit(0.0))
    # At most one row per hot node of the grid.
    number = F.row_number().over(Window.orderBy(peak.desc(), "label")) - 1
    return found.select(number.cast("int").alias("hotspot"), (peak / density.agg(F.max("density")).scalar()).alias("peak_ratio"), "area_km2",
                        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"), "modal_territory")

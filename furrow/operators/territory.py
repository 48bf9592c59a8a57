"""Territory scoring and expansion: revenue, customer mix, penetration, coverage, churn, opportunity.

Every score starts from the territory catalogue and left-joins facts, so
territories without customers or sales still appear. Sale lines are first
reduced to one row per customer, year and invoice (or per customer) before
they meet the customer table, so a customer holding a large share of all
lines becomes a handful of rows before the join. Scaling by a maximum
happens over the aggregated territory rows (a fixed catalogue), never over
facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.columns import norm_status, pct, ratio
from furrow.functions.geo import haversine_km
from furrow.operators.spatial import nearest_sites
from furrow.operators.staging import match_territory

MONEY = "decimal(28,2)"
AT_RISK_LIFECYCLES = ("en riesgo",)


def _band(score: Column, labels=("excellent", "good", "fair", "poor"), cuts=(80, 60, 40)) -> Column:
    return (F.when(score >= cuts[0], labels[0]).when(score >= cuts[1], labels[1])
            .when(score >= cuts[2], labels[2]).when(score.isNotNull(), labels[3]))


def _scaled(col: str, over: Window | None = None) -> Column:
    mx = F.max(col).over(over if over is not None else Window.partitionBy(F.lit(1)))
    return F.when(mx > 0, F.col(col) / mx).otherwise(F.lit(0.0))


def customer_territories(customers: DataFrame, territories: DataFrame) -> DataFrame:
    """customer_id with its matched territory_code and macro_region (null when unmatched)."""
    return match_territory(customers.select("customer_id", "territory_name", "active", "tier", "leave_year",
                                            "lifecycle", "farm_area_ha"),
                           territories, extra=["macro_region"])


def territory_revenue(counted: DataFrame, cust_terr: DataFrame) -> DataFrame:
    """Per territory and year: buyers, sales, counted revenue, margin % and intensity."""
    inv = counted.groupBy("customer_id", F.year("sale_date").alias("year"), "invoice_no").agg(
        F.sum("total_local").alias("_rev"), F.sum("margin_local").alias("_mar"))
    ct = cust_terr.filter(F.col("territory_code").isNotNull()).select("customer_id", "territory_code")
    per = inv.join(ct, "customer_id").groupBy("territory_code", "year").agg(
        F.count_distinct("customer_id").alias("buyers"), F.count_distinct("invoice_no").alias("sales"),
        F.sum("_rev").cast(MONEY).alias("revenue"), F.sum("_mar").alias("_mar"))
    top = F.max("revenue").over(Window.partitionBy("year"))
    return per.select("territory_code", F.col("year").cast("int"), "buyers", "sales", "revenue",
                      pct("_mar", "revenue").alias("margin_pct"), ratio(F.col("revenue"), top).alias("intensity"))


def revenue_per_territory(counted: DataFrame, cust_terr: DataFrame, territories: DataFrame) -> DataFrame:
    """All territories with counted revenue over all years (0 without sales)."""
    per_cust = counted.groupBy("customer_id").agg(F.sum("total_local").alias("_rev"))
    ct = cust_terr.filter(F.col("territory_code").isNotNull()).select("customer_id", "territory_code")
    per = per_cust.join(ct, "customer_id").groupBy("territory_code").agg(F.sum("_rev").alias("_rev"))
    return territories.select("territory_code", "potential_mha", "area_km2", "macro_region", "centroid_lat",
                              "centroid_lon").join(per, "territory_code", "left").select(
        "*", F.coalesce("_rev", F.lit(0)).cast(MONEY).alias("revenue")).drop("_rev")


def customer_mix(cust_terr: DataFrame, territories: DataFrame) -> DataFrame:
    """Per territory: total, active, tier counts, farm area and active per unit of potential."""
    per = cust_terr.filter(F.col("territory_code").isNotNull()).groupBy("territory_code").agg(
        F.count(F.lit(1)).alias("_total"), F.count(F.when(F.col("active"), 1)).alias("_active"),
        *[F.count(F.when(F.col("tier") == t, 1)).alias(f"_tier_{t.lower()}") for t in "ABCD"],
        F.sum("farm_area_ha").alias("_farm"))
    j = territories.select("territory_code", "potential_mha").join(per, "territory_code", "left")
    z = F.lit(0)
    total = F.coalesce("_total", z).cast("long")
    active = F.coalesce("_active", z).cast("long")
    return j.select("territory_code", total.alias("total"), active.alias("active"),
                    pct(active, total).alias("active_pct"),
                    *[F.coalesce(f"_tier_{t}", z).cast("long").alias(f"tier_{t}") for t in "abcd"],
                    F.coalesce("_farm", z).cast("long").alias("farm_area_ha"),
                    F.when(F.col("potential_mha") != 0, active / F.col("potential_mha")).alias("active_per_potential"))


def regional_kpis(counted: DataFrame, cust_terr: DataFrame) -> DataFrame:
    """Macro-region revenue, margin, buyers, revenue share and margin %; OTHER for unknown territories."""
    per_cust = counted.groupBy("customer_id").agg(F.sum("total_local").alias("_rev"), F.sum("margin_local").alias("_mar"))
    j = per_cust.join(cust_terr.select("customer_id", "macro_region"), "customer_id", "left")
    per = j.groupBy(F.coalesce("macro_region", F.lit("OTHER")).alias("macro_region")).agg(
        F.sum("_rev").cast(MONEY).alias("revenue"), F.coalesce(F.sum("_mar"), F.lit(0)).cast(MONEY).alias("margin"),
        F.count_distinct("customer_id").alias("buyers"))
    total = F.sum("revenue").over(Window.partitionBy(F.lit(1)))
    return per.select("macro_region", "revenue", "margin", "buyers", pct(F.col("revenue"), total).alias("share_pct"),
                      pct("margin", "revenue").alias("margin_pct"))


def revenue_density(revenue: DataFrame) -> DataFrame:
    """Revenue per km² for every territory and a 0-100 score against the densest."""
    d = revenue.select("territory_code", "revenue", ratio("revenue", "area_km2").alias("density"))
    return d.select("*", (F.lit(100.0) * _scaled("density")).alias("score"))


def market_penetration(revenue: DataFrame) -> DataFrame:
    """Penetration against potential, share of the best, and the gap ranked (territories with potential)."""
    r = revenue.filter(F.col("potential_mha") != 0)
    pen = F.col("revenue").cast("double") / (F.col("potential_mha") * 1e6)
    r = r.select("territory_code", "revenue", "potential_mha", pen.alias("penetration"))
    r = r.select("*", (F.lit(100.0) * _scaled("penetration")).alias("pct_of_best"),
                 (F.col("potential_mha") / F.greatest(F.col("penetration"), F.lit(1e-6))).alias("gap"))
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("gap").desc(), "territory_code")
    return r.select("territory_code", "revenue", "penetration", "pct_of_best", "gap",
                    F.row_number().over(w).cast("int").alias("gap_rank"))


def coverage_gaps(mix: DataFrame, territories: DataFrame, min_potential: float = 0.1,
                  high_potential: float = 2.0) -> DataFrame:
    """Territories with potential above ``min_potential`` and no active customers."""
    j = mix.select("territory_code", "active").join(territories.select("territory_code", "potential_mha"), "territory_code")
    return j.filter((F.col("active") == 0) & (F.col("potential_mha") > min_potential)).select(
        "territory_code", "potential_mha", "active",
        F.when(F.col("potential_mha") > high_potential, "high").otherwise("medium").alias("priority"))


def centroid_nearest(territories: DataFrame, sites: DataFrame) -> DataFrame:
    """territory_code with the nearest site's id and km from the centroid."""
    pts = territories.select("territory_code", F.col("centroid_lat").alias("lat"), F.col("centroid_lon").alias("lon"))
    near = nearest_sites(pts, sites.select("facility_id", "lat", "lon"), k=1, point_key="territory_code")
    return near.select("territory_code", "facility_id", "km")


def coverage_score(mix: DataFrame, territories: DataFrame, branches: DataFrame, km_scale: float = 700.0) -> DataFrame:
    """40 active share + 30 proximity + 20 active count + 10 presence, with a band."""
    near = centroid_nearest(territories, branches).select("territory_code", "km")
    j = mix.select("territory_code", "total", "active").join(near, "territory_code", "left")
    share = F.when(F.col("total") > 0, F.col("active") / F.col("total")).otherwise(F.lit(0.0))
    score = (F.lit(40.0) * share + F.lit(30.0) * F.greatest(F.lit(0.0), 1 - F.col("km") / km_scale)
             + F.lit(20.0) * F.least(F.col("active") / 200.0, F.lit(1.0))
             + F.when(F.col("active") > 0, F.lit(10.0)).otherwise(F.lit(0.0)))
    return j.select("territory_code", "total", "active", "km", score.alias("score"), _band(score).alias("band"))


def territory_churn(cust_terr: DataFrame, counted: DataFrame, territories: DataFrame,
                    at_risk_values=AT_RISK_LIFECYCLES) -> DataFrame:
    """Share of customers churned or at risk per territory, level, tier-A count and revenue at risk."""
    c = cust_terr.filter(F.col("territory_code").isNotNull())
    churned = F.col("leave_year").isNotNull()
    at_risk = norm_status("lifecycle").isin(*at_risk_values) & ~churned
    flagged = c.select("customer_id", "territory_code", "tier", churned.alias("_ch"), at_risk.alias("_ar"))
    rev = counted.groupBy("customer_id").agg(F.sum("total_local").alias("_rev"))
    j = flagged.join(rev, "customer_id", "left")
    risky = F.col("_ch") | F.col("_ar")
    per = j.groupBy("territory_code").agg(
        F.count(F.lit(1)).alias("_total"), F.count(F.when(F.col("_ch"), 1)).alias("_churned"),
        F.count(F.when(F.col("_ar"), 1)).alias("_at_risk"),
        F.count(F.when(risky & (F.col("tier") == "A"), 1)).alias("_tier_a"),
        F.sum(F.when(risky, F.col("_rev"))).alias("_rev"))
    out = territories.select("territory_code").join(per, "territory_code", "left")
    z = F.lit(0)
    total = F.coalesce("_total", z).cast("long")
    ch = F.coalesce("_churned", z).cast("long")
    ar = F.coalesce("_at_risk", z).cast("long")
    rate = F.when(total > 0, (ch + ar) / total)
    level = (F.when(total == 0, "no_data").when(rate <= 0.25, "low").when(rate <= 0.35, "medium").otherwise("high"))
    return out.select("territory_code", total.alias("total"), ch.alias("churned"), ar.alias("at_risk"),
                      rate.alias("rate"), level.alias("level"), F.coalesce("_tier_a", z).cast("long").alias("tier_a_at_risk"),
                      F.coalesce("_rev", z).cast(MONEY).alias("revenue_at_risk"))


def opportunity_score(revenue: DataFrame, mix: DataFrame) -> DataFrame:
    """45 potential + 30 low revenue + 15 few active + 10 low penetration, each scaled by its maximum."""
    j = revenue.select("territory_code", "potential_mha", "revenue").join(mix.select("territory_code", "active"),
                                                                         "territory_code", "left")
    j = j.select("territory_code", "potential_mha", "revenue", F.coalesce("active", F.lit(0)).cast("long").alias("active"),
                 F.when(F.col("potential_mha") != 0, F.col("revenue").cast("double") / (F.col("potential_mha") * 1e6))
                 .otherwise(F.lit(0.0)).alias("penetration"))
    j = j.select("*", F.col("revenue").cast("double").alias("_revd"), F.col("active").cast("double").alias("_actd"))
    score = (F.lit(45.0) * _scaled("potential_mha") + F.lit(30.0) * (1 - _scaled("_revd"))
             + F.lit(15.0) * (1 - _scaled("_actd")) + F.lit(10.0) * (1 - _scaled("penetration")))
    score = F.when(F.col("potential_mha") != 0, score).otherwise(F.lit(0.0))
    scored = j.select("territory_code", "potential_mha", "revenue", "active", "penetration", score.alias("score"))
    return scored.select("*", _band(F.col("score"), ("high", "medium", "low", "minimal")).alias("band"))


def expansion_index(opportunity: DataFrame) -> DataFrame:
    """Expansion gap, score and priority per territory, with the number of territories per priority."""
    pot, act = F.col("potential_mha"), F.col("active")
    gap = pot * (1 - F.least(act / 200.0, F.lit(1.0)))
    o = opportunity.select("territory_code", "potential_mha", "active", "score", gap.alias("gap"))
    exp = F.when(pot != 0, F.col("score") * F.col("gap") / pot).otherwise(F.lit(0.0))
    prio = (F.when((pot >= 1) & (F.col("gap") >= 1) & (act <= 150), "high")
            .when((pot >= 0.3) & ((F.col("gap") >= 0.3) | (act <= 300)), "medium").otherwise("low"))
    o = o.select("*", exp.alias("expansion_score"), prio.alias("priority"))
    return o.select("territory_code", "gap", "expansion_score", "priority",
                    F.count(F.lit(1)).over(Window.partitionBy("priority")).alias("priority_territories"),
                    "potential_mha", "active", F.col("score").alias("opportunity"))


def expansion_candidates(index: DataFrame, territories: DataFrame, facilities: DataFrame, places: DataFrame,
                         n: int = 5) -> DataFrame:
    """The ``n`` best high-priority territories with main city, nearest-facility km and a beyond-150-km flag."""
    high = index.filter(F.col("priority") == "high")
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("expansion_score").desc(), "territory_code")
    top = high.select("*", F.row_number().over(w).cast("int").alias("rank")).filter(F.col("rank") <= n)
    city = places.groupBy("territory_code").agg(
        F.min_by("name", F.struct((-F.col("population")).alias("p"), F.col("place_id"))).alias("main_city"))
    near = centroid_nearest(territories, facilities).select("territory_code", F.col("km").alias("nearest_km"))
    j = top.join(city, "territory_code", "left").join(near, "territory_code", "left")
    return j.select("rank", "territory_code", "expansion_score", "main_city", "nearest_km",
                    (F.col("nearest_km") > 150).alias("beyond_150"), "gap", "potential_mha", "active")


def expansion_impact(candidates: DataFrame, shipments: DataFrame, overall_cost_per_km: DataFrame,
                     speed_kmh: float = 60.0, km_scale: float = 700.0) -> DataFrame:
    """Km and hours saved, coverage points, new customers and yearly freight saving per candidate."""
    years = shipments.agg(F.count_distinct(F.year("dispatch_date")).alias("_years"))
    per_terr = shipments.groupBy(F.col("dest_territory").alias("territory_code")).agg(F.count(F.lit(1)).alias("_ship"))
    j = (candidates.join(per_terr, "territory_code", "left").crossJoin(F.broadcast(years))
         .crossJoin(F.broadcast(overall_cost_per_km)))
    km = F.col("nearest_km")
    yearly = F.coalesce("_ship", F.lit(0)) / F.col("_years")
    new = F.when(F.col("active") > 0, F.col("gap") * (F.col("active") / F.col("potential_mha"))).otherwise(F.col("gap"))
    return j.select("territory_code", km.alias("km_saved"), (km / speed_kmh).alias("hours_saved"),
                    (F.lit(25.0) * F.least(km / km_scale, F.lit(1.0))).alias("points_gained"),
                    new.cast("double").alias("new_customers"), yearly.cast("double").alias("yearly_shipments"),
                    (km * F.col("overall_cost_per_km") * yearly).alias("yearly_saving"))


def expansion_returns(candidates: DataFrame) -> DataFrame:
    """Capex, yearly revenue, ROI and payback in millions, with a priority, per candidate."""
    capex = F.round((F.lit(50.0) + F.lit(0.15) * F.col("nearest_km")) * 1.2, 1)
    revenue = F.round(F.col("potential_mha") * 180 * 0.6, 2)
    c = candidates.select("territory_code", "expansion_score", capex.alias("capex"), revenue.alias("revenue"))
    return c.select("territory_code", "capex", "revenue",
                    F.round(F.lit(100.0) * F.col("revenue") / F.col("capex"), 1).alias("roi_pct"),
                    F.when(F.col("revenue") != 0, F.round(F.col("capex") / F.col("revenue"), 1)).otherwise(F.lit(99.0))
                    .alias("payback_years"),
                    F.when(F.col("expansion_score") >= 62, "high").when(F.col("expansion_score") >= 57, "medium")
                    .otherwise("low").alias("priority"))


def depot_delay_share(shipments: DataFrame) -> DataFrame:
    """One row: mean over depots of each depot's share of delayed shipments."""
    per = shipments.groupBy("depot_id").agg(ratio(F.count(F.when(norm_status("status") == "demorado", 1)),
                                                  F.count(F.lit(1))).alias("_share"))
    return per.agg(F.avg("_share").alias("delay"))


def territory_risk(churn: DataFrame, coverage: DataFrame, delay: DataFrame) -> DataFrame:
    """0.4 churn + 0.3 depot delay + 0.3 lack of coverage, with a level."""
    j = (churn.select("territory_code", F.col("rate").alias("churn"))
         .join(coverage.select("territory_code", F.col("score").alias("coverage")), "territory_code", "left")
         .crossJoin(F.broadcast(delay)))
    risk = F.lit(0.4) * F.col("churn") + F.lit(0.3) * F.col("delay") + F.lit(0.3) * (1 - F.col("coverage") / 100.0)
    risk = F.when(F.col("churn").isNotNull(), risk)
    level = (F.when(F.col("churn").isNull(), "no_data").when(risk > 0.45, "high").when(risk > 0.30, "medium")
             .otherwise("low"))
    return j.select("territory_code", "churn", "delay", "coverage", risk.alias("risk"), level.alias("level"))


def opportunity_matrix(opportunity: DataFrame, penetration: DataFrame) -> DataFrame:
    """Invest / grow / defend / monitor quadrant by opportunity and normalised penetration, with a composite."""
    j = opportunity.select("territory_code", F.col("score").alias("opportunity")).join(
        penetration.select("territory_code", F.col("pct_of_best").alias("_pen")), "territory_code", "left")
    pen = F.coalesce("_pen", F.lit(0.0))
    hi_o, hi_p = F.col("opportunity") > 50, pen > 50
    quad = (F.when(hi_o & ~hi_p, "invest").when(hi_o & hi_p, "grow").when(~hi_o & hi_p, "defend").otherwise("monitor"))
    return j.select("territory_code", "opportunity", pen.alias("pen"), quad.alias("quadrant"),
                    (F.lit(0.6) * F.col("opportunity") + F.lit(0.4) * pen).alias("composite"))


def territory_ranking(kpi: DataFrame, value: str = "value", group: str = "macro_region") -> DataFrame:
    """Rank, min-max scaled value and best other member of the peer group for one KPI per territory."""
    k = kpi.select("territory_code", group, F.col(value).cast("double").alias("value"))
    allw = Window.partitionBy(F.lit(1))
    rank = F.row_number().over(allw.orderBy(F.col("value").desc(), "territory_code")).cast("int")
    mn, mx = F.min("value").over(allw), F.max("value").over(allw)
    scaled = F.when(mx > mn, F.lit(100.0) * (F.col("value") - mn) / (mx - mn)).otherwise(F.lit(0.0))
    peer_w = Window.partitionBy(group).orderBy(F.col("value").desc(), "territory_code")
    ranked = k.select("*", rank.alias("rank"), scaled.alias("scaled"), F.row_number().over(peer_w).alias("_pr"))
    firsts = ranked.filter(F.col("_pr") <= 2).select(group, "_pr", F.col("territory_code").alias("_peer"))
    best = firsts.groupBy(group).agg(F.max(F.when(F.col("_pr") == 1, F.col("_peer"))).alias("_first"),
                                     F.max(F.when(F.col("_pr") == 2, F.col("_peer"))).alias("_second"))
    j = ranked.join(best, group, "left")
    peer = F.when(F.col("territory_code") == F.col("_first"), F.col("_second")).otherwise(F.col("_first"))
    return j.select("territory_code", group, "value", "rank", "scaled", peer.alias("best_peer"))


def trend_forecast(yearly: DataFrame, years_ahead: int = 5, growing: float = 0.04,
                   shrinking: float = -0.02) -> DataFrame:
    """Least-squares yearly line per territory, five years ahead, with CAGR class and confidence."""
    pts = yearly.filter(F.col("revenue") > 0).select("territory_code", F.col("year").cast("double").alias("x"),
                                                     F.col("revenue").cast("double").alias("y"))
    fit = pts.groupBy("territory_code").agg(
        F.count(F.lit(1)).alias("_n"), F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("_a"),
        F.min_by("y", "x").alias("_first"), F.max_by("y", "x").alias("_last"), F.min("x").alias("_x0"),
        F.max("x").alias("_x1")).filter(F.col("_n") >= 2)
    cagr = F.pow(F.col("_last") / F.col("_first"), 1.0 / (F.col("_x1") - F.col("_x0"))) - 1
    fit = fit.select("*", cagr.alias("cagr"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(years_ahead))).alias("_k"))
    year = (F.col("_x1") + F.col("_k")).cast("int")
    forecast = F.greatest(F.lit(0.0), F.col("_a") + F.col("slope") * year)
    trend = F.when(F.col("cagr") >= growing, "growing").when(F.col("cagr") <= shrinking, "shrinking").otherwise("stable")
    conf = F.when(F.col("_n") >= 6, "high").when(F.col("_n") >= 3, "medium").otherwise("low")
    return ahead.select("territory_code", year.alias("year"), forecast.alias("forecast"), "slope", "cagr",
                        trend.alias("trend"), conf.alias("confidence"))


def territory_clusters(territories: DataFrame, mix: DataFrame, facilities: DataFrame, k: int = 5,
                       seeds=(1, 7, 42, 99, 2024), isolated_potential: float = 3.0) -> DataFrame:
    """k-means (k = 5) on territory centroids; per cluster centre, mean facility km and a label."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = territories.select("territory_code", "centroid_lat", "centroid_lon", "potential_mha")
    vec = VectorAssembler(inputCols=["centroid_lat", "centroid_lon"], outputCol="features").transform(pts).cache()
    best = None
    for seed in seeds:
        model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-9).fit(vec)
        cost = model.summary.trainingCost
        if best is None or cost < best[0] - 1e-9:
            best = (cost, model)
    assigned = best[1].transform(vec).select("territory_code", "potential_mha", "centroid_lat", "centroid_lon",
                                             F.col("prediction").cast("int").alias("cluster"))
    vec.unpersist()
    near = centroid_nearest(territories, facilities).select("territory_code", F.col("km").alias("_km"))
    j = assigned.join(near, "territory_code", "left").join(mix.select("territory_code", "active"), "territory_code", "left")
    cw = Window.partitionBy("cluster")
    any_active = F.max(F.coalesce("active", F.lit(0))).over(cw) > 0
    isolated = F.max(F.col("potential_mha")).over(cw) >= isolated_potential
    label = F.when(any_active, "active").when(isolated, "isolated").otherwise("peripheral")
    return j.select("territory_code", "cluster", F.avg("centroid_lat").over(cw).alias("centre_lat"),
                    F.avg("centroid_lon").over(cw).alias("centre_lon"), F.avg("_km").over(cw).alias("mean_facility_km"),
                    label.alias("label"))


def facility_distance(territories: DataFrame, facilities: DataFrame) -> DataFrame:
    """Haversine km from each territory centroid to each facility (two small catalogues)."""
    f = facilities.select("facility_id", F.col("lat").alias("_flat"), F.col("lon").alias("_flon"))
    return territories.select("territory_code", "centroid_lat", "centroid_lon").crossJoin(F.broadcast(f)).select(
        "territory_code", "facility_id", haversine_km("centroid_lat", "centroid_lon", "_flat", "_flon").alias("km"))

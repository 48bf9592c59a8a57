"""Basket rules against a plain SQL self-join, and cross-sell on hand-made baskets."""

from __future__ import annotations

from datetime import date

from furrow.operators import baskets as op
from furrow.plans import baskets
from furrow.plans.base import counted, tables
from tests.oracle import assert_same, duck


def test_association_rules_match_self_join(spark, sf001):
    got = baskets.association_rules(spark, sf001, min_share=0.0005)
    sql = baskets.ASSOCIATION_RULES_SQL.replace("0.005 * n", "0.0005 * n")
    assert assert_same(got, duck(sf001), sql, ["antecedent", "consequent"]) > 10


def test_association_rules_default_share(spark, sf001):
    got = baskets.association_rules(spark, sf001)
    assert_same(got, duck(sf001), baskets.ASSOCIATION_RULES_SQL, ["antecedent", "consequent"])


def test_forecast_features_match_sql(spark, sf001):
    got = baskets.forecast_features(spark, sf001)
    assert assert_same(got, duck(sf001), baskets.FORECAST_FEATURES_SQL, ["category", "month"]) > 100


def _lines(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, sale_date date, product_id string")


def test_pairs_count_once_per_basket(spark):
    d1, d2 = date(2024, 1, 1), date(2024, 1, 2)
    rows = [("c1", d1, "p1"), ("c1", d1, "p1"), ("c1", d1, "p2"),   # repeated product in one basket
            ("c1", d2, "p1"), ("c1", d2, "p2"), ("c2", d1, "p2"), ("c2", d1, "p3")]
    rules = {(r.antecedent, r.consequent): r for r in op.association_rules(_lines(spark, rows), 0.0).collect()}
    assert rules[("p1", "p2")].pair_baskets == 2
    assert abs(rules[("p1", "p2")].confidence - 1.0) < 1e-12
    assert abs(rules[("p2", "p1")].confidence - 2 / 3) < 1e-12
    assert abs(rules[("p1", "p2")].lift - (1.0 / (3 / 3))) < 1e-12
    assert rules[("p2", "p3")].pair_baskets == 1


def test_cross_sell_skips_owned(spark):
    d = date(2024, 1, 1)
    rows = [("c1", d, "p1"), ("c1", d, "p2"), ("c2", d, "p1"), ("c2", date(2024, 1, 3), "p3"),
            ("c3", d, "p1"), ("c3", d, "p2")]
    lines = _lines(spark, rows)
    got = op.cross_sell(lines, op.association_rules(lines, 0.0)).collect()
    by_customer = {}
    for r in got:
        by_customer.setdefault(r.customer_id, []).append(r.product_id)
    assert by_customer["c2"] == ["p2"]
    assert "c1" not in by_customer and "c3" not in by_customer


def test_rules_over_a_large_catalogue(spark):
    # Made-up sales: 3,000 products, each sold along with its neighbour; one customer buys 400 products at once.
    d = date(2024, 1, 1)
    pairs = [(f"c{i}", d, f"p{i + k:05d}") for i in range(3000) for k in (0, 1)]
    lines = _lines(spark, pairs + [("big", d, f"p{i:05d}") for i in range(400)])
    got = {(r.antecedent, r.consequent): r.pair_baskets for r in op.association_rules(lines, 0.0, buffer=10_000).collect()}
    want = {(f"p{i:05d}", f"p{i + 1:05d}"): 1 for i in range(3000)}
    for i in range(400):
        for j in range(i + 1, 400):
            want[f"p{i:05d}", f"p{j:05d}"] = 2 if j == i + 1 else 1
    assert got == want | {(b, a): n for (a, b), n in want.items()}


def test_both_ways_of_counting_agree(spark, sf001):
    lines = counted(tables(spark, sf001))
    dense = op.association_rules(lines, 0.0005)
    sparse = op.association_rules(lines, 0.0005, dense_limit=0, buffer=1000)
    assert dense.count() > 10 and dense.exceptAll(sparse).isEmpty() and sparse.exceptAll(dense).isEmpty()

"""Bounds of the sketched heavy hitters against exact weights."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from shelfwise.operators.trends import heavy_hitters
from shelfwise.plans import catalog

PCT, ERROR = 0.001, 0.0001


def check_bounds(found, exact, total):
    """No heavy key is missing, no estimate is too low, and none is much too high."""
    assert {k for k, w in exact.items() if w >= PCT * total} <= found.keys()
    for key, estimate in found.items():
        assert exact[key] <= estimate <= exact[key] + ERROR * total
        assert exact[key] >= (PCT - ERROR) * total


def test_many_light_keys_stay_out(spark):
    heavy = spark.range(5).select(F.col("id").alias("k"), F.lit(1000).alias("w"))
    light = spark.range(100, 60100).select(F.col("id").alias("k"), F.lit(3).alias("w"))
    items = heavy.union(light)
    got = {r["k"]: r["estimate"] for r in heavy_hitters(items, "k", F.col("w")).collect()}
    assert got.keys() == set(range(5))
    assert heavy_hitters(items.limit(0), "k").collect() == []


def test_reviewed_and_trending_products(spark, sf_small):
    reviews = [r for r in catalog.reviews(spark, sf_small).select("product_id", "review_date", "votes").collect()]
    counts = defaultdict(int)
    months = defaultdict(lambda: defaultdict(int))
    for r in reviews:
        counts[r["product_id"]] += 1
        if r["review_date"]:
            months[r["review_date"].replace(day=1)][r["product_id"]] += 1 + (r["votes"] or 0)
    found = {r["product_id"]: r["estimate"] for r in catalog.heavy_hitter_products(spark, sf_small).collect()}
    check_bounds(found, counts, len(reviews))

    report = defaultdict(dict)
    for r in catalog.monthly_trending_report(spark, sf_small).collect():
        report[r["month"]][r["product_id"]] = r["estimate"]
    assert report.keys() == months.keys()
    for month, weights in months.items():
        check_bounds(report[month], weights, sum(weights.values()))
    march = next(m for m in months if (m.year, m.month) == (2026, 3))
    one_month = {r["product_id"]: r["estimate"] for r in catalog.trending_products(spark, sf_small).collect()}
    check_bounds(one_month, months[march], sum(months[march].values()))

"""Fitted models cannot be compared with fixed numbers; they must obey laws."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest

from shelfwise.operators import models, trends
from shelfwise.plans import als as als_jobs
from shelfwise.plans import models as model_jobs


def test_kmeans_assigns_nearest_centre(spark, sf_tiny):
    out = model_jobs.kmeans_points(spark, sf_tiny)
    emb = spark.read.parquet(f"{sf_tiny}/embeddings.parquet")
    rows = {r["vec_id"]: r for r in out.collect()}
    points = {r["vec_id"]: [float(x) for x in r["embedding"]] for r in emb.collect() if r["embedding"] is not None}
    # recover the centres as the mean of their members, then check nearest-centre
    members: dict[int, list[list[float]]] = {}
    for vid, r in rows.items():
        members.setdefault(r["cluster"], []).append(points[vid])
    assert set(members) <= {0, 1, 2}
    for vid, r in rows.items():
        assert r["sq_distance"] >= 0
    for vid, r in list(rows.items())[:50]:
        dists = {
            c: sum((a - b) ** 2 for a, b in zip(points[vid], [sum(col) / len(col) for col in zip(*pts)]))
            for c, pts in members.items()
        }
        assert dists[r["cluster"]] == pytest.approx(min(dists.values()), rel=1e-6, abs=1e-9)


def test_trees_obey_laws(spark, sf_small):
    train, test = model_jobs.split_points(spark, sf_small)
    labels = {r["label"] for r in train.select("label").distinct().collect()}
    cls = model_jobs.tree_classifier(spark, sf_small).collect()
    assert {r["prediction"] for r in cls} <= labels
    assert len({r["prediction"] for r in cls}) <= 32
    reg = model_jobs.tree_regressor(spark, sf_small).collect()
    lo, hi = min(labels), max(labels)
    assert all(lo <= r["prediction"] <= hi for r in reg)
    same = {}
    for r in reg:
        same.setdefault(tuple(r["features"]), set()).add(r["prediction"])
    assert all(len(v) == 1 for v in same.values())


def test_model_comparison_report(spark, sf_small):
    rows = model_jobs.student_model_comparison(spark, sf_small).collect()
    assert {(r["model"], r["split"]) for r in rows} == {
        (m, s) for m in ("naive_bayes", "tree_classifier", "tree_regressor") for s in ("train", "test")
    }
    for r in rows:
        assert 0 <= r["accuracy"] <= 1
        assert r["rmse"] >= abs(r["mean_error"]) - 1e-12


def test_heavy_hitter_bounds(spark):
    # made-up keys: a few heavy ones among many light ones
    rows = [(k,) for k in range(3000)] + [(7,)] * 400 + [(11,)] * 120 + [(13,)] * 30
    df = spark.createDataFrame(rows, "k long")
    w = len(rows)
    out = {r["k"]: r["estimate"] for r in trends.heavy_hitters(df, "k", pct=0.01).collect()}
    exact = Counter(r[0] for r in rows)
    for k, c in exact.items():
        if c >= 0.01 * w:
            assert k in out
    for k, est in out.items():
        assert exact[k] <= est <= exact[k] + 0.01 * w
    again = {r["k"]: r["estimate"] for r in trends.heavy_hitters(df.repartition(5), "k", pct=0.01).collect()}
    assert again == out


def test_frequent_itemsets_match_brute_force(spark):
    baskets = {
        "a": ["x", "y", "z"], "b": ["x", "y"], "c": ["x", "y", "z"], "d": ["y", "z"], "e": ["x"], "f": ["w", "x", "y"],
    }
    df = spark.createDataFrame([(b, i) for b, items in baskets.items() for i in items], "basket string, item string")
    got = {tuple(r["items"]): r["freq"] for r in models.frequent_itemsets(df, 0.5).collect()}
    want = {}
    universe = sorted({i for items in baskets.values() for i in items})
    for size in range(2, len(universe) + 1):
        for combo in itertools.combinations(universe, size):
            freq = sum(1 for items in baskets.values() if set(combo) <= set(items))
            if freq >= 0.5 * len(baskets):
                want[combo] = freq
    assert got == want


def test_topics_laws(spark, sf_tiny):
    out = model_jobs.text_topics(spark, sf_tiny).collect()
    assert {r["topic"] for r in out} <= set(range(5))
    by_topic: dict[int, list] = {}
    for r in out:
        by_topic.setdefault(r["topic"], []).append(r)
        assert r["weight"] > 0
    for rows in by_topic.values():
        rows.sort(key=lambda r: r["rank"])
        weights = [r["weight"] for r in rows]
        assert weights == sorted(weights, reverse=True)
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_hashed_counts_sum_to_terms(spark, sf_tiny):
    terms = {r["asin"]: len(r["terms"]) for r in model_jobs.item_terms(spark, sf_tiny).collect()}
    sums: Counter = Counter()
    for r in model_jobs.hashed_term_counts(spark, sf_tiny).collect():
        sums[r["asin"]] += r["count"]
    assert {k: v for k, v in terms.items() if v} == dict(sums)
    vec = model_jobs.item_vectors(spark, sf_tiny).collect()
    assert all(len(r["features"]) == 1026 and r["features"][1024] == r["salesrank_value"] for r in vec)


def test_customer_recommendations_cover_every_customer(spark, sf_tiny):
    out = als_jobs.customer_recommendations(spark, sf_tiny)
    customers = spark.read.parquet(f"{sf_tiny}/customers.parquet").select("number").distinct().count()
    assert out.select("number").distinct().count() == customers
    for r in out.collect():
        if r["status"] == "ok":
            assert r["asin"] is not None and 1 <= r["rank"] <= 10
        else:
            assert r["asin"] is None and r["status"] in ("unknown user", "no reviewer id")

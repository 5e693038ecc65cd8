"""Jobs around fitted models, checked against the raw tables and the laws their
results obey whatever the fit."""

from __future__ import annotations

import datetime as dt
import glob
import math
from collections import defaultdict

import pytest

from shelfwise.operators import models as mdl
from shelfwise.plans import als, catalog, models


@pytest.fixture(scope="module")
def reviews(spark, sf_tiny):
    return catalog.reviews(spark, sf_tiny).collect()


def test_recommendations_for_every_reviewer(spark, sf_tiny, reviews):
    rated = {(r["customer"], r["asin"]) for r in reviews if r["customer"] and r["rating"] and 1 <= r["rating"] <= 5}
    lists = defaultdict(list)
    for r in als.catalog_als_recommendations(spark, sf_tiny).orderBy("customer", "rank").collect():
        lists[r["customer"]].append(r)
    assert lists.keys() == {customer for customer, _ in rated}
    asins = {asin for _, asin in rated}
    for rows in lists.values():
        assert [r["rank"] for r in rows] == list(range(1, min(10, len(asins)) + 1))
        assert len({r["asin"] for r in rows} & asins) == len(rows)
        assert [(-r["score"], r["asin"]) for r in rows] == sorted((-r["score"], r["asin"]) for r in rows)


def test_implicit_feedback_covers_every_pair(spark, sf_tiny, reviews):
    groups = {r["id"]: r["product_group"] for r in spark.read.parquet(f"{sf_tiny}/products.parquet").select("id", "product_group").collect()}
    pairs = {(r["customer"], groups[r["product_id"]]) for r in reviews if r["customer"] and groups[r["product_id"]]}
    rows = als.als_implicit(spark, sf_tiny).collect()
    assert {(r["user"], r["item"]) for r in rows} == pairs and len(rows) == len(pairs)
    errors = [(r["rating"] - r["prediction"]) ** 2 for r in rows]
    assert all(r["rating"] == 1 and math.isfinite(r["prediction"]) for r in rows)
    assert sum(errors) / len(errors) < 0.5  # guessing 0 everywhere gives 1
    again = {(r["user"], r["item"]): r["prediction"] for r in als.als_implicit(spark, sf_tiny).collect()}
    assert all(again[r["user"], r["item"]] == pytest.approx(r["prediction"], abs=1e-5) for r in rows)


def test_holdout_scores_exactly_the_later_known_pairs(spark, sf_tiny, reviews):
    cutoff = dt.date(2025, 1, 1)
    ratings, latest = defaultdict(list), {}
    for r in reviews:
        if r["review_date"] and r["customer"] and r["rating"] is not None:
            key = (r["customer"], r["asin"])
            ratings[key].append(r["rating"])
            latest[key] = max(r["review_date"], latest.get(key, r["review_date"]))
    train = {key for key, day in latest.items() if day < cutoff}
    users, items = {u for u, _ in train}, {i for _, i in train}
    expected = {k: sum(v) / len(v) for k, v in ratings.items() if k not in train and k[0] in users and k[1] in items}
    rows = als.als_holdout_evaluation(spark, sf_tiny, cutoff).collect()
    assert expected and len(rows) == len(expected)
    assert {(r["customer"], r["asin"]): r["rating"] for r in rows} == pytest.approx(expected)


def test_topics_do_not_depend_on_the_layout_of_the_corpus(spark):
    texts = [[f"w{i * j % 17}", f"v{i % 5}"] * 3 for i in range(1, 60) for j in (1, 2)]
    tokens = spark.createDataFrame(list(enumerate(texts)), "doc_id long, tokens array<string>")
    results = []
    for parts in (2, 9):
        rows = tokens.repartition(parts)
        tf, fitted = mdl.fit_topics(rows, 3, 1 << 10, max_iter=5, partitions=4)
        results.append(sorted(map(tuple, mdl.top_topic_terms(tf, fitted, rows, 4).select("topic", "rank", "bucket", "terms").collect())))
    assert results[0] == results[1]
    assert all(terms for *_, terms in results[0])


def test_models_compared_on_joined_sparse_files(spark, tmp_path):
    for name, label in (("a", 1), ("b", -1)):
        lines = [f"{label} {1 + i % 3 + (label > 0) * 500}:{1 + i % 4} {900 + i % 50}:1" for i in range(80)]
        (tmp_path / f"{name}.txt").write_text("\n".join(lines) + "\n")
    rows = models.compare_on_files(spark, [f"{tmp_path}/a.txt", f"{tmp_path}/b.txt"], 1000).collect()
    assert {(r["model"], r["split"]) for r in rows} == {(m, s) for m in ("naive_bayes", "tree_regressor") for s in ("train", "test")}
    assert sum(r["n_rows"] for r in rows) == 2 * 160
    assert all(r["accuracy"] > 0.95 for r in rows if r["model"] == "naive_bayes")
    assert all(abs(r["mean_error"]) < 1e-6 for r in rows if r["model"] == "tree_regressor" and r["split"] == "train")

"""Training, publishing and serving as separate runs on one folder."""

from __future__ import annotations

import hashlib

import pytest

from shelfwise.plans import models, recommender


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_serving_answers_from_what_training_published(spark, sf_tiny, tmp_path, monkeypatch):
    model = recommender.train_cooccurrence_model(spark, sf_tiny, str(tmp_path)).select("item", "action", "term")
    expected = rows(recommender.serve_recommendation_requests(spark, sf_tiny))
    monkeypatch.setattr(recommender, "train", lambda *a, **k: pytest.fail("trained again"))
    assert rows(recommender.serve_recommendation_requests(spark, sf_tiny, str(tmp_path))) == expected != []
    index = recommender.published_index(spark, None, str(tmp_path))
    assert rows(index.where("source = 'model'").select("item", "field", "term")) == rows(model)


def test_lines_of_a_partitioned_folder_are_split_by_their_text(spark, tmp_path):
    lines = {s: [f"{label} {1 + i % 9}:{1 + i} 40:{i}" for i in range(60)] for s, label in (("a", 1), ("b", -1))}
    for source, found in lines.items():
        (tmp_path / f"source={source}").mkdir()
        (tmp_path / f"source={source}" / "part.txt").write_text("\n".join(found) + "\n")
    share = lambda line: int(hashlib.md5(f"11|{line}".encode()).hexdigest()[:15], 16) / 16**15
    train = sum(share(line) < 0.6 for found in lines.values() for line in found)
    report = models.compare_on_files(spark, [str(tmp_path)], 50).where("model = 'naive_bayes'").collect()
    assert {r["split"]: r["n_rows"] for r in report} == {"train": train, "test": 120 - train}

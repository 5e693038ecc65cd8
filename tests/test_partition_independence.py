"""Results must not depend on how many partitions a shuffle uses."""

from __future__ import annotations

import os

import pytest

from compare import spark_rows
from shelfwise.plans import als, catalog, models, recommender

JOBS = [
    recommender.cap_interactions,
    recommender.train_cooccurrence_model,
    recommender.recommend_for_all_users,
    recommender.serve_recommendation_requests,
    catalog.heavy_hitter_products,
    catalog.customer_reviewer_ids,
    models.split_dataset,
    models.dictionary_encode,
    als.build_id_map,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_for_any_partition_count(spark, data_root, job):
    tables = os.path.join(data_root, "sf0.001")
    results = []
    for n in (3, 17):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            results.append(spark_rows(job(spark, tables)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert results[0] == results[1]

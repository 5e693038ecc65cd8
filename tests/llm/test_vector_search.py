from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import vector_search
from shelfwise.llm.vector_search import nearest_vectors
from shelfwise.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(rows, neighbours):
    """Nearest ids and scores of every query by comparing it with all rows."""
    ids = np.array([i for i, _ in rows])
    points = np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for at in np.flatnonzero(ids % 20 == 0):
        scores = points @ points[at]
        order = [j for j in np.lexsort((ids, -scores)) if j != at][:neighbours]
        out[int(ids[at])] = [(int(ids[j]), scores[j]) for j in order]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_small_tables_are_exact(spark):
    random = np.random.default_rng(1)
    rows = [(i, (random.normal(size=6) * random.uniform(0.1, 5)).tolist()) for i in range(150)]
    rows += [(i, rows[3][1]) for i in range(200, 260)]  # one vector many times
    odd = [(300, None), (320, [0.0] * 6), (340, [1.0] * 5 + [None]), (360, [float("nan")] * 6), (380, [1.0]), (None, rows[0][1])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA)
    got, expected = found(nearest_vectors(table, F.col("vec_id") % 20 == 0)), exact(rows, 20)
    assert got.keys() == expected.keys()
    for query, neighbours in expected.items():
        assert [i for i, _ in got[query]] == [i for i, _ in neighbours]
        assert np.allclose([s for _, s in got[query]], [s for _, s in neighbours])


def test_few_and_no_rows(spark):
    query = F.col("vec_id") % 20 == 0
    two = spark.createDataFrame([(0, [1.0, 2.0], "x"), (1, [3.0, 1.0], "x")], SCHEMA)
    assert found(nearest_vectors(two, query)) == {0: [(1, 5.0)]}
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), query).collect() == []


def test_recall_on_embeddings(spark, data_root, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 64)  # as many leaves as a larger table has
    table = read_table(spark, f"{data_root}/sf0.1", "embeddings")
    expected = exact([tuple(r) for r in table.select("vec_id", "embedding").collect()], 20)
    got = found(nearest_vectors(table, F.col("vec_id") % 20 == 0))
    hits = sum(len({i for i, _ in expected[q]} & {i for i, _ in got[q]}) for q in expected)
    recall = hits / sum(map(len, expected.values()))
    assert recall >= 0.9

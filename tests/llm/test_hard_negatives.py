from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<float>, score string, id int"


def expected(rows, is_anchor):
    """Every anchor scored against every row, in plain Python."""
    usable = {}
    for i, label, vector in rows:
        if None in (i, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[i] = min(usable.get(i, (str(label), vector)), (str(label), vector))
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in usable.items()}
    out = []
    for anchor, (own, vector) in whole.items():
        if not is_anchor(anchor):
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, other)), i, label) for i, (label, other) in whole.items() if i != anchor)
        for fall, positive, _ in [r for r in ranked if r[2] == own][:5]:
            window = [r for r in ranked if r[2] != own and 50 * -fall <= 100 * -r[0] <= 95 * -fall]
            out += [(anchor, positive, k, i, -fall, -f) for k, (f, i, _) in enumerate(window[:3], 1)]
    return sorted(out)


def mined(spark, rows):
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    return sorted(map(tuple, mining.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(mining, "ROWS_A_BLOCK", 60)
    monkeypatch.setattr(mining, "ANCHORS_A_BLOCK", 20)
    monkeypatch.setattr(mining, "SCORED_AT_ONCE", 7)


def test_equals_scoring_all_pairs(spark, small_blocks):
    pick = random.Random(3)
    rows = [(i, pick.randrange(3), [pick.randrange(-2, 9) / 8 for _ in range(4)]) for i in range(400)]
    found = mined(spark, rows)
    assert found == expected(rows, lambda i: i % 10 == 0) and len(found) > 300


def test_odd_rows(spark, small_blocks):
    nan, inf = float("nan"), float("inf")
    rows = [(i, i % 2, [1.0, i / 64]) for i in range(30)]
    rows += [(3, 1, [0.5, 0.5]), (3, 1, [0.5, 0.5]), (40, None, [1.0, 1.0]), (41, 0, None), (42, 0, [1.0, None]), (43, 1, [nan, 1.0])]
    rows += [(44, 1, [inf, 1.0]), (None, 1, [1.0, 1.0]), (50, 0, []), (60, 7, [2.0, 2.0]), (61, 0, [1.0]), (62, 1, [1.0, 0.5, 3.0])]
    rows += [(70, 5, [0.0, 0.0]), (71, 5, [0.0, 0.0])]  # a positive of score 0 takes negatives of score 0
    assert mined(spark, rows) == expected(rows, lambda i: i % 10 == 0)
    assert mined(spark, []) == [] and mined(spark, [(1, 1, [1.0])]) == []


def test_large_components_are_scored_exactly(spark):
    rows = lambda size: [(0, 0, [size]), (1, 0, [3.0]), (2, 1, [2.0]), (3, 1, [1.0])]
    found = mined(spark, rows(2.0**40))  # products beyond exact doubles
    assert found == expected(rows(2.0**40), lambda i: i == 0) and found
    assert mined(spark, rows(2.0**60)) == []  # all beyond 64 bits, so all equal

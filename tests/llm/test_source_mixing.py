from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np
from odd_rows import no_documents, odd_documents, prose

from shelfwise.llm.source_mixing import count_words, fit_lengths, mix_sources, share_budget


def test_budget_shares_stop_at_the_cap():
    assert share_budget([100, 100, 100], [1, 2, 3], 3) == [50, 100, 150]
    # The small source stops at 30; the others share 1,080 - 30 by 1 to 2.
    assert share_budget([1000, 70, 10], [1, 2, 3], 3) == [1080 - 30 - 210, 210, 30]
    assert share_budget([0, 10], [1, 2], 3) == [0, 10]
    assert share_budget([], [], 3) == []


def test_length_fits_equal_the_best_subset():
    pick = random.Random(3)
    for _ in range(60):
        sizes = [pick.randrange(1, 30) for _ in range(10)]
        budget = pick.randrange(sum(sizes))
        lengths, counts = np.unique(sizes, return_counts=True)
        taken = fit_lengths(lengths, counts, budget)
        assert ((taken >= 0) & (taken <= counts)).all()
        sums = {sum(c) for n in range(11) for c in itertools.combinations(sizes, n)}
        got = int((taken * lengths).sum())
        assert got <= budget
        assert budget - got <= min(budget - s for s in sums if s <= budget) + 2


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, f"s{i % 4}" if i % 5 else None, prose(i, 1 + i * 7 % 90)) for i in range(600)]
    rows += [(1000 + i, "hot", "the same three") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sized = docs.select("doc_id", "source", count_words(docs["text"]).alias("size"))
    got = mix_sources(sized).collect()
    assert len(got) == len(rows)
    taken, targets = defaultdict(int), {}
    for r in got:
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        targets[r["source"]] = r["target"]
    assert abs(sum(targets.values()) - sum(r["size"] for r in got)) < 1e-6
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 3
    assert sorted(map(str, mix_sources(sized.repartition(7)).collect())) == sorted(map(str, got))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    sized = docs.select("doc_id", "source", "lang", count_words(docs["text"]).alias("size"))
    got = mix_sources(sized).collect()
    assert len(got) == docs.count()
    assert {r["doc_id"]: r["size"] for r in got}[0] == 0
    empty = no_documents(spark)
    assert mix_sources(empty.select("doc_id", "source", count_words(empty["text"]).alias("size"))).collect() == []

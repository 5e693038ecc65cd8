from __future__ import annotations

import random
import re

import numpy as np
import pytest
from odd_rows import no_documents, odd_documents

from shelfwise.llm.periodic_runs import collapse_runs, find_runs


def brute_runs(words, min_words=6, repeats=4):
    """All runs, by trying every period at every place."""
    found, n = {}, len(words)
    for period in range(1, n // repeats + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, repeats * period):
                found.setdefault((start, end), period)  # the smallest period comes first
            start = end - period + 1
    return sorted((start, end, period) for (start, end), period in found.items())


def collapse(words, runs):
    gone = {i for start, end, period in runs for i in range(start + period, end)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def expected(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    runs = brute_runs(words)
    return [(s, e - s, p) for s, e, p in runs], collapse(words, runs)


@pytest.mark.parametrize("repeats", [2, 3, 4])
def test_runs_equal_those_of_brute_force(repeats):
    pick = random.Random(repeats)
    texts = []
    for _ in range(400):
        signs = pick.choice((1, 2, 3, 9))
        words = []
        while len(words) < pick.randrange(1, 60):
            block = [pick.randrange(signs) for _ in range(pick.randrange(1, 8))]
            words += block * pick.randrange(1, 7)
            words = words[: len(words) - pick.randrange(3)]
        texts.append(words)
    numbers, counts = np.array([w for t in texts for w in t], np.int64), np.array([len(t) for t in texts])
    got, at = [], 0
    wanted = []
    for words in texts:
        wanted += [(s + at, e + at, p) for s, e, p in sorted(brute_runs(words, 6, repeats), key=lambda r: (r[0], r[2]))]
        at += len(words)
    got = [tuple(r) for r in find_runs(numbers, counts, 6, repeats).tolist()]
    assert got == wanted


def test_texts_collapse_to_one_period(spark):
    rows = [
        (1, "say it again " * 50 + "done"),
        (2, "a a a a a b b b b b b"),
        (3, "one two three four"),
        (4, " ".join(["x"] * 30_000)),
        (5, "p q p q p q p q r p q p q p q p q"),
    ]
    got = {r["doc_id"]: r for r in collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1]["collapsed"] == "say it again done"
    assert got[2]["collapsed"] == "a a a a a b" and got[4]["collapsed"] == "x"
    for i, text in rows[:3] + rows[4:]:
        assert ([tuple(r) for r in got[i]["runs"]], got[i]["collapsed"]) == expected(text)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = sorted(([tuple(r) for r in r["runs"]], r["collapsed"]) for r in collapse_runs(docs).collect())
    assert got == sorted(expected(r["text"]) for r in docs.collect())
    assert collapse_runs(no_documents(spark)).collect() == []

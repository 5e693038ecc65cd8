from __future__ import annotations

import random
import re

from odd_rows import no_documents, odd_documents, prose

from shelfwise.llm.components import connected_components
from shelfwise.llm.near_duplicates import near_duplicates


def shingles(text, words):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    found = re.findall(r"[^ \t-\r]+", lower)
    if 0 < len(found) < words:
        return {tuple(found)}
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}


def components(edges, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def expected(rows, words):
    """Sizes and components by comparing every pair of documents."""
    sets = {i: shingles(t, words) for i, t in rows}
    ids = sorted(sets)
    edges = [
        (a, b)
        for k, a in enumerate(ids)
        for b in ids[k + 1 :]
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    found = components(edges, ids)
    return {i: (len(sets[i]), found[i]) for i in ids}


def edited(text, seed, changes):
    pick, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(spark):
    rows, base = [], prose(1, 120)
    rows += [(i, edited(base, i, i % 9)) for i in range(150)]  # one large group around a text
    rows += [(200 + i, prose(i, 40) + " " + prose(77, 30)) for i in range(60)]  # a shared passage only
    rows += [(300, prose(300, 200))]
    for i in range(301, 330):  # a chain: each a little further from the first
        rows.append((i, edited(rows[-1][1], i, 4)))
    rows += [(400 + i, prose(i % 20, 5 + i % 4)) for i in range(80)]  # short texts
    rows += [(500 + i, "The  SAME words\nagain") for i in range(30)] + [(600, "the same words again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for words in (2, 5):
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, words).collect()}
        assert got == expected(rows, words)


def test_pairs_whose_lists_only_hold_a_template(spark):
    template = prose(1, 204)
    rows, wanted = [(i, f"{template} page{i}") for i in range(300)], {}
    for i in range(1000, 1060):  # barely similar pairs, which share little but the template
        own = prose(i, 120).split()
        rows += [(10 * i, " ".join([template, *own[:56]])), (10 * i + 1, " ".join([template, *own]))]
        wanted |= {10 * i: 10 * i, 10 * i + 1: 10 * i}
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: 0 for i in range(300)} | wanted


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == expected(rows, 5)
    assert near_duplicates(no_documents(spark)).collect() == []


def test_components_of_random_links(spark):
    pick = random.Random(2)
    edges = [(pick.randrange(300), pick.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 440)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert {r["node"]: r["component"] for r in found.collect()} == components([e for e in edges if e[0] != e[1]], linked)

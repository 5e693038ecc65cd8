from __future__ import annotations

import random

import numpy as np
from odd_rows import no_documents, odd_documents, prose

from shelfwise.llm.repeated_passages import SuffixArrays, remove_repeats


def expected(rows):
    """Remaining bytes and removed runs, by looking at every 50-byte string."""
    first = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p : p + 50], i)
    out = []
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - 49):
            if first[data[p : p + 50]] < i:
                gone[p : p + 50] = True
        runs = int(np.count_nonzero(np.diff(gone.astype(int)) == -1))
        out.append((i, len(data), int(gone.sum()), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out)


def found(docs):
    return sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeats(docs).collect())


def test_every_string_of_fifty_bytes_counts(spark):
    pick, passages = random.Random(1), [prose(i, 12) for i in range(8)]
    rows = []
    for i in range(120):
        parts = [prose(100 + i, pick.randrange(30))]
        for _ in range(pick.randrange(4)):
            passage = pick.choice(passages)
            cut = pick.randrange(len(passage))
            parts += [passage[cut // 3 : cut + 49], prose(pick.randrange(10**6), 3)]
        rows.append((i, " ".join(parts)))
    rows += [(200 + i, rows[5][1]) for i in range(20)]  # exact copies
    rows += [(300, "x" * 49), (301, "x" * 49), (302, "x" * 50), (303, "x" * 400), (304, "éà" * 60), (305, "àé" * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 5):
        assert found(docs.repartition(parts)) == expected(rows)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert found(docs) == expected([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert remove_repeats(no_documents(spark)).collect() == []


def test_suffix_arrays_stay_few():
    random_, arrays, first = np.random.default_rng(1), SuffixArrays(), {}
    for doc in range(200):
        hashes = random_.integers(0, 3000, 50).astype(np.uint64)
        got = arrays.first_documents(hashes, np.full(50, doc))
        assert got.tolist() == [first.setdefault(int(h), doc) for h in hashes]
    assert len(arrays.levels) <= 12

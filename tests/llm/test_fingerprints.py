from __future__ import annotations

import hashlib

from odd_rows import no_documents, odd_documents, prose
from pyspark.sql import functions as F

from shelfwise.llm.fingerprints import document_edit_likeness, likeness, with_fingerprint


def fingerprints(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    rows = with_fingerprint(docs, "text", "f").orderBy("i").collect()
    return [r["f"] for r in rows]


def near(spark, a, b):
    rows = spark.createDataFrame([(a, b)], "a array<long>, b array<long>")
    return rows.select(likeness(F.col("a"), F.col("b"))).first()[0]


def test_likeness_follows_edits_and_order(spark):
    words = prose(1, 600).split()
    text = " ".join(words)
    few = " ".join(w if i % 60 else "changed" for i, w in enumerate(words))
    moved = " ".join(words[300:] + words[:300])
    same, again, near_copy, swapped, other = fingerprints(spark, [text, text, few, moved, prose(9, 600)])
    assert same == again and len(same) == 64
    assert near(spark, same, again) == 1
    assert 0.6 < near(spark, same, near_copy) < 1
    # The same word groups in another order: only pairs from one half agree.
    assert 0.2 < near(spark, same, swapped) < 0.8
    assert near(spark, same, other) < 0.05


def test_repeats_count(spark):
    once, often = fingerprints(spark, ["a b c d", "a b c d " * 40])
    assert len(often) > len(once)
    assert near(spark, once, often) < 0.5


def test_documents_against_their_successors(spark, tmp_path):
    odd_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    got = document_edit_likeness(spark, str(tmp_path)).collect()
    docs = sorted({(r["doc_id"], r["text"] or "") for r in odd_documents(spark).collect()})
    assert len(got) == len(docs) + 1  # one row is repeated
    after = {docs[i - 1][0]: docs[i][1] for i in range(len(docs))}
    texts = dict(docs)
    for r in got:
        text, half = texts[r["doc_id"]], len(texts[r["doc_id"]]) // 2
        edited = text[: len(text) - half] + after[r["doc_id"]][:half]
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (r["near_edited"] == 1) == (r["fingerprint"] == r["edited_fingerprint"])
    assert {r["near_next"] for r in got if r["doc_id"] == 21} == {1.0}  # followed by its copy


def test_no_documents(spark, tmp_path):
    no_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    assert document_edit_likeness(spark, str(tmp_path)).collect() == []

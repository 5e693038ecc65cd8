from __future__ import annotations

import random

import pytest
from odd_rows import no_documents, odd_documents
from pyspark.sql import functions as F

from shelfwise.llm.language_id import fit_languages, identify
from shelfwise.sources.tables import read_table

# Invented languages: two families with different endings, and within each
# family a difference in a few words only.
STEMS = "mor tal ven sil bar kon dur fel gar lim".split()
ENDINGS = {"aa": ("ung", "och"), "ab": ("ung", "och"), "ba": ("ione", "esco"), "bb": ("ione", "esco")}
MARKS = {"aa": "ik", "ab": "jag", "ba": "il", "bb": "el"}
FAMILY = {"aa": "a", "ab": "a", "ba": "b", "bb": "b"}


def sentence(language, seed):
    pick = random.Random(seed)
    words = [pick.choice(STEMS) + pick.choice(ENDINGS[language]) for _ in range(12)]
    return " ".join(w if i % 4 else MARKS[language] for i, w in enumerate(words)).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, sentence(lang, i), lang) for i in range(400) for lang in [sorted(MARKS)[i % 4]]]
    rows += [(900, None, "aa"), (901, "123", "ab"), (902, "no label", None)]
    return fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), FAMILY)


def test_new_sentences_of_close_relatives(model):
    assert model.languages == {"a": ["aa", "ab"], "b": ["ba", "bb"]}
    assert len(model.duels) == 3
    expected = [lang for lang in MARKS for _ in range(50)]
    found, scores = model.predict([sentence(lang, 1000 + i) for i, lang in enumerate(expected)])
    assert sum(a == b for a, b in zip(found, expected)) >= 196
    assert all(0 <= s <= 1 for s in scores)


def test_odd_rows(spark, model):
    docs = odd_documents(spark).withColumn("score", F.lit("clashing name"))
    rows = identify(docs, model).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r["lang_pred"] == "und") == (not (r["text"] or "").strip())
    assert identify(no_documents(spark), model).collect() == []
    nothing = fit_languages(no_documents(spark))
    assert {r["lang_pred"] for r in identify(docs, nothing).collect()} == {"und"}


def test_held_out_accuracy_on_documents(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    test = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    rows = identify(docs.where(test), fit_languages(docs.where(~test))).where("lang is not null")
    right = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97

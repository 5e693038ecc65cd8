"""Personal data here is made up for the tests."""

from __future__ import annotations

import numpy as np
import tiktoken
from odd_rows import no_documents, odd_documents, prose

import corpus_pipeline
from shelfwise.llm.byte_bpe import load_ranks
from shelfwise.llm.texts import BYTE_LEVEL_SPLIT, tokenizer_file
from shelfwise.session import cut_lineage


def test_stages_take_effect(spark, tmp_path):
    card = "4785380592391139"
    rows = [(i, prose(i, 80) + f" {card}", "en" if i % 2 else None, f"s{i % 2}", 0) for i in range(40)]
    rows += [(100 + i, rows[3][1] + " end", "en", "s1", 0) for i in range(5)]  # near copies of document 3
    rows += [(200, "1234 !!", "en", "s0", 0), (201, None, "en", "s0", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = cut_lineage(stage(spark, kept, str(tmp_path)), name)
        assert kept.columns == docs.columns
        assert kept.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    found = kept.collect()
    assert {r["doc_id"] for r in found} <= set(range(40))
    assert all(card not in r["text"] and r["lang"] == "en" and r["n_chars"] == len(r["text"]) for r in found)
    sizes = [sum(len(r["text"].split()) for r in found if r["source"] == s) for s in ("s0", "s1")]
    assert abs(sizes[1] - 2 * sizes[0]) <= 162  # weights 1 and 2, in whole documents

    ranks = load_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))[0]
    library = tiktoken.Encoding("test", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = {r["doc_id"]: r["text"] for r in found}
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(encoded) == len(found)
    for r in encoded:
        assert library.decode(np.frombuffer(r["ids"], "<u4").tolist()) == texts[r["doc_id"]]


def test_odd_and_no_rows(spark, tmp_path):
    for name, docs in (("odd", odd_documents(spark)), ("none", no_documents(spark))):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        found = corpus_pipeline.run(spark, f"{tmp_path}/{name}").collect()
        assert bool(found) == (name == "odd")

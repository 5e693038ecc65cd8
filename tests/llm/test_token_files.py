from __future__ import annotations

import zlib

import numpy as np
import pytest
from odd_rows import no_documents, odd_documents
from tokenizers import Tokenizer

from shelfwise.llm.texts import tokenizer_file
from shelfwise.llm.token_files import index_token_files, list_shards, read_shard, write_token_files


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file("word_bpe_49k.json")


def test_files_hold_every_whole_document_in_order(spark, tmp_path, tokenizer):
    docs = odd_documents(spark)
    folder = f"file://{tmp_path}/tokens"
    write_token_files(docs, folder, tokenizer)
    encoder = Tokenizer.from_file(tokenizer)

    def ids(text):
        return encoder.encode(text or "", add_special_tokens=False).ids + [2]

    rows = sorted((r["doc_id"], r["text"] or "") for r in docs.collect())
    got = index_token_files(spark, folder).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [doc_id for doc_id, _ in rows]
    start = 0
    for r, (_, text) in zip(got, rows):
        expected = np.array(ids(text), "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(expected), zlib.crc32(expected))
        start += len(expected)

    stored = np.concatenate([read_shard(shard)[2] for shard in list_shards(spark, folder)])
    assert stored.tolist() == [i for _, text in rows for i in ids(text)]


def test_null_ids_come_first(spark, tmp_path, tokenizer):
    docs = spark.createDataFrame([(-5, "b"), (None, "a")], "doc_id long, text string")
    write_token_files(docs, str(tmp_path / "t"), tokenizer)
    got = index_token_files(spark, str(tmp_path / "t")).orderBy("start").collect()
    assert [(r["doc_id"], r["start"]) for r in got] == [(None, 0), (-5, 2)]


def test_no_documents(spark, tmp_path, tokenizer):
    write_token_files(no_documents(spark), str(tmp_path / "t"), tokenizer)
    assert index_token_files(spark, str(tmp_path / "t")).collect() == []

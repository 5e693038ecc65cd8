from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken
from odd_rows import no_documents, odd_documents, prose
from tokenizers import Tokenizer

from shelfwise.llm.byte_bpe import decode_ids, encode_texts, load_ranks, merge_bytes
from shelfwise.llm.texts import BYTE_LEVEL_SPLIT, pieces, split_byte_level, tokenizer_file
from shelfwise.llm.token_counts import count_symbols, count_tokens, load_vocabulary

RANKS = tokenizer_file("byte_bpe_multi_50k.tiktoken")
VOCABULARY = tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tiktoken_encoding():
    return tiktoken.Encoding("test", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=load_ranks(RANKS)[0], special_tokens={})


def awkward_texts():
    """Random made-up strings of signs that meet the split pattern's edges."""
    pick = random.Random(7)
    signs = ["a", "the", "'s", "'", " ", "  ", "\n", "\t", "é", "ß", "1", "²", "!", "\x1c", "\x85", "　", "語", "😀"]
    return ["".join(pick.choices(signs, k=pick.randrange(30))) for _ in range(3000)]


def test_pieces_never_change_the_split():
    for text in awkward_texts():
        assert [w for p in pieces(text) for w in split_byte_level(p)] == split_byte_level(text)


def test_encoding_agrees_with_tiktoken(tiktoken_encoding):
    ranks = load_ranks(RANKS)[0]
    for text in [*awkward_texts(), prose(5, 500), "ab" * 3000, "a" * 5001]:
        ids = [i for w in split_byte_level(text) for i in merge_bytes(w.encode(), ranks)]
        assert ids == tiktoken_encoding.encode_ordinary(text)


def test_encode_and_decode_tables(spark, tiktoken_encoding):
    docs = odd_documents(spark)
    texts = {(r["doc_id"], r["text"] or "") for r in docs.collect()}
    rows = decode_ids(encode_texts(docs, RANKS), RANKS).collect()
    assert len(rows) == docs.count()
    assert {(r["doc_id"], bytes(r["decoded"]).decode()) for r in rows} == texts
    for r in rows:
        expected = tiktoken_encoding.encode_ordinary(bytes(r["decoded"]).decode())
        assert np.frombuffer(r["ids"], "<u4").tolist() == expected
    assert encode_texts(no_documents(spark), RANKS).collect() == []


def test_counts_agree_with_the_library(spark):
    library = Tokenizer.from_file(VOCABULARY)
    docs = odd_documents(spark)
    rows = sorted((r["doc_id"], r["text"] or "") for r in docs.collect())
    expected = [(i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in rows]
    assert sorted(tuple(r) for r in count_tokens(docs, VOCABULARY).collect()) == sorted(expected)
    assert count_tokens(no_documents(spark), VOCABULARY).collect() == []

    vocabulary = load_vocabulary(VOCABULARY)
    for text in [*awkward_texts(), "ab" * 3000, "a" * 5001]:
        words = [w.encode() for w in split_byte_level(text)]
        found = int(count_symbols(words, vocabulary).sum()) if words else 0
        assert found == len(library.encode(text, add_special_tokens=False).ids)

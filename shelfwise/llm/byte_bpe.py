"""Byte-level BPE by a file of token ranks: encoding to ids, and decoding.

Distinct words are encoded once per task.  A word's merges run over a linked
list of its tokens with a queue of merge ranks, so a word of any length takes
time in proportion to its length.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.texts import Memo, learn, pieces, split_byte_level, text_slices, tokenizer_file
from shelfwise.sources.tables import read_table

LEAF_BITS = 8  # ranks per leaf of the queue's bitmap, as a power of two


class RankQueue:
    """Positions waiting in one bucket per merge rank.

    A two-level bitmap marks the buckets in use: bit ``h`` of ``top`` says that
    ``leaves[h]`` has a bit, and that bit is the low part of a rank.  The next
    rank is found by the first set bit of each level.
    """

    def __init__(self):
        self.top = 0
        self.leaves: dict[int, int] = {}
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        high = rank >> LEAF_BITS
        self.top |= 1 << high
        self.leaves[high] = self.leaves.get(high, 0) | 1 << (rank & (1 << LEAF_BITS) - 1)

    def pop(self) -> tuple[int, int]:
        """The lowest rank and its leftmost position."""
        high = (self.top & -self.top).bit_length() - 1
        leaf = self.leaves[high]
        rank = high << LEAF_BITS | (leaf & -leaf).bit_length() - 1
        bucket = self.buckets[rank]
        position = heappop(bucket)
        if not bucket:
            del self.buckets[rank]
            self.leaves[high] = leaf & leaf - 1
            if not self.leaves[high]:
                self.top &= self.top - 1
        return rank, position


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: the pair of neighbours with the lowest rank merges
    first, the leftmost among equals, until no pair has a rank."""
    rank_of = ranks.get
    whole = rank_of(word)
    if whole is not None:
        return [whole]
    size = len(word)
    after = list(range(1, size + 2))  # where the token that starts here ends
    before = list(range(-1, size))  # where the token before the one that starts here starts
    queue = RankQueue()
    push = queue.push
    waiting = [rank_of(word[i : i + 2]) for i in range(size - 1)] + [None]
    for i, rank in enumerate(waiting):
        if rank is not None:
            push(rank, i)
    while queue.top:
        rank, i = queue.pop()
        if waiting[i] != rank:  # one of its tokens has merged since
            continue
        gone = after[i]
        end = after[i] = after[gone]
        waiting[gone] = waiting[i] = None
        if end < size:
            before[end] = i
            waiting[i] = rank_of(word[i : after[end]])
            if waiting[i] is not None:
                push(waiting[i], i)
        if i:
            left = before[i]
            waiting[left] = rank_of(word[left:end])
            if waiting[left] is not None:
                push(waiting[left], left)
    ids, i = [], 0
    while i < size:
        ids.append(ranks[word[i : after[i]]])
        i = after[i]
    return ids


@lru_cache(maxsize=4)
def load_ranks(path: str) -> tuple[dict[bytes, int], list[bytes], Memo, Memo]:
    """Ranks by token, tokens by rank, and this process's memos of encoded pieces
    and words."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return ranks, tokens, Memo(), Memo()


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``ids``: each text's token ids as little-endian unsigned
    32-bit integers, one after the other.

    Every row of ``docs`` gives one row.  A null text counts as empty and gives
    no ids; text that looks like a special token is ordinary text.
    """

    def encode(batches):
        ranks, _, memo, word_memo = load_ranks(rank_file)

        def encode_words(new):
            return [np.array(merge_bytes(word.encode(), ranks), "<u4").tobytes() for word in new]

        def encode_pieces(new):
            words = [split_byte_level(piece) for piece in new]
            ids = learn(word_memo, words, encode_words)
            return [b"".join([ids[w] for w in found]) for found in words]

        for batch in batches:
            out = []
            for texts in text_slices(batch.column(1).to_pylist()):
                cut = [pieces(text) for text in texts]
                ids = learn(memo, cut, encode_pieces)
                out += [b"".join([ids[p] for p in found]) for found in cut]
            yield pa.record_batch([batch.column(0), pa.array(out, pa.binary())], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, docs.select("doc_id").schema.add("ids", "binary"))


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """The rows of :func:`encode_texts` with ``decoded``, the UTF-8 bytes that
    their ids stand for.  Null ids give null."""

    def decode(batches):
        tokens = load_ranks(rank_file)[1]
        for batch in batches:
            found = batch.column(1).to_pylist()
            out = [x if x is None else b"".join([tokens[i] for i in np.frombuffer(x, "<u4").tolist()]) for x in found]
            yield pa.record_batch([*batch.columns, pa.array(out, pa.binary())], names=["doc_id", "ids", "decoded"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(decode, rows.select("*").schema.add("decoded", "binary"))


def document_token_digests(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode and decode the whole ``documents`` table; per document the number
    of ids, and SHA-256 digests of the ids and of the decoded bytes."""
    path = rank_file or tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents"), path), path)
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Token counts of texts under a byte-level BPE vocabulary.

Only the counts are wanted, so no ids are made.  The distinct new words of a
slice of texts are merged together: their symbols lie in one flat array, and in
each round every word applies its own lowest-ranked pair.
"""

from __future__ import annotations

import json
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.texts import Memo, learn, pieces, split_byte_level, text_slices, tokenizer_file
from shelfwise.sources.tables import read_table

NO_MERGE = np.iinfo(np.int32).max
CONTEXT_TOKENS = 1024


class Vocabulary(NamedTuple):
    """Merge rules as arrays, sorted by pair; a pair is ``left * size + right``."""

    size: int
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special: tuple[str, ...]
    memo: Memo


def byte_names() -> list[str]:
    """The sign that stands for each byte in a vocabulary file: printable Latin-1
    signs for themselves, all others for the signs from U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    ids, merges = parts["model"]["vocab"], parts["model"]["merges"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
    size = max(ids.values()) + 1
    pairs = np.array([ids[a] * size + ids[b] for a, b in merges], np.int64)
    merged = np.array([ids[a + b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    return Vocabulary(
        size,
        np.array([ids[name] for name in byte_names()], np.int64),
        pairs[order],
        order.astype(np.int32),
        merged[order],
        tuple(t["content"] for t in parts["added_tokens"]),
        Memo(),
    )


def count_symbols(words: list[bytes], vocabulary: Vocabulary) -> np.ndarray:
    """Symbols left of each non-empty word when no pair can merge any more.

    Each round finds every word's lowest rank and merges that pair wherever the
    word holds it, from the left where occurrences overlap.  Words without a
    pair to merge leave the arrays.
    """
    counts = np.zeros(len(words), np.int64)
    lengths = np.array([len(w) for w in words], np.int64)
    word_ids = np.arange(len(words))
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]

    def look_up(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the pairs that start at these positions stand in the rules, and their ranks."""
        pair = symbols[at] * vocabulary.size + symbols[at + 1]
        rule = np.minimum(np.searchsorted(vocabulary.pairs, pair), len(vocabulary.pairs) - 1)
        return rule, np.where(vocabulary.pairs[rule] == pair, vocabulary.ranks[rule], NO_MERGE)

    ranks = np.full(len(symbols), NO_MERGE, np.int32)
    rules = np.zeros(len(symbols), np.int64)
    inner = np.ones(len(symbols), bool)  # symbols with a neighbour to the right
    inner[np.cumsum(lengths) - 1] = False
    changed = np.flatnonzero(inner)
    while len(word_ids):
        rules[changed], ranks[changed] = look_up(changed)
        starts = np.cumsum(lengths) - lengths
        lowest = np.minimum.reduceat(ranks, starts)
        active = lowest < NO_MERGE
        counts[word_ids[~active]] = lengths[~active]
        in_active = np.repeat(active, lengths)
        symbols, ranks, rules, inner = (x[in_active] for x in (symbols, ranks, rules, inner))
        word_ids, lengths, lowest = word_ids[active], lengths[active], lowest[active]
        if not len(word_ids):
            break
        hits = np.flatnonzero(ranks == np.repeat(lowest, lengths))
        # Of touching hits, such as those of "aa" in "aaaa", every second one merges.
        opens = np.concatenate(([True], np.diff(hits) > 1))
        first = np.maximum.accumulate(np.where(opens, np.arange(len(hits)), 0))
        hits = hits[(np.arange(len(hits)) - first) % 2 == 0]
        symbols[hits] = vocabulary.merged[rules[hits]]
        inner[hits] = inner[hits + 1]
        kept = np.ones(len(symbols), bool)
        kept[hits + 1] = False
        place = np.cumsum(kept) - 1
        starts = np.cumsum(lengths) - lengths
        lengths = np.add.reduceat(kept, starts, dtype=np.int64)
        symbols, ranks, rules, inner = (x[kept] for x in (symbols, ranks, rules, inner))
        merged = place[hits]
        ranks[merged] = NO_MERGE
        left = merged[merged > 0] - 1
        changed = np.unique(np.concatenate((merged, left)))
        changed = changed[inner[changed]]
    return counts


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of each text.

    Counts are those of the ``tokenizers`` library without added tokens; a
    special token's string inside a text is one token, as the library has it.
    Every row of ``docs`` gives one row; a null text counts as empty.
    """

    def count(batches):
        vocabulary = load_vocabulary(vocabulary_file)

        def count_pieces(new):
            words = [split_byte_level(piece) for piece in new]
            distinct = list(set().union(*words))
            counts = dict(zip(distinct, count_symbols([w.encode() for w in distinct], vocabulary).tolist()))
            return [sum([counts[w] for w in found]) for found in words]

        for batch in batches:
            out = []
            for texts in text_slices(batch.column(1).to_pylist()):
                parts = [split_specials(text, vocabulary.special) for text in texts]
                cut = [[p for part in found for p in pieces(part)] for found in parts]
                counts = learn(vocabulary.memo, cut, count_pieces)
                out += [sum([counts[p] for p in c]) + len(found) - 1 for c, found in zip(cut, parts)]
            yield pa.record_batch(
                [batch.column(0), batch.column(2), pa.array(out, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(count, rows.select("doc_id", "n_bytes").schema.add("n_tokens", "long"))


def split_specials(text: str, special: tuple[str, ...]) -> list[str]:
    """The parts of a text between the strings of special tokens."""
    parts = [text]
    for token in special:
        if token in text:
            parts = [x for part in parts for x in part.split(token)]
    return parts


def document_token_counts(
    spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Token counts of the whole ``documents`` table, and which documents have
    more tokens than a context window of ``limit`` holds."""
    path = vocabulary_file or tokenizer_file("byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, tables_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)

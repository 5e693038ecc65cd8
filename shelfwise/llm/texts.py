"""Small helpers for tasks that read texts in Arrow batches."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Words are runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
find_words = re.compile(WORD).findall

# Characters of text whose word lists a task holds at once.
SLICE_CHARS = 1 << 20

# What a process may remember in one memo, and about what an entry takes: so much,
# and more for each letter of its word.
MEMO_BYTES = 64 << 20
ENTRY_BYTES = 200
LETTER_BYTES = 3


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``),
    which every machine of the cluster must hold."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(texts: list[str | None], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Consecutive runs of texts of about ``chars`` characters, at least one
    text each; null counts as empty.  Bounds what a task derives at once."""
    run: list[str] = []
    size = 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run


def column_slices(batch: pa.RecordBatch, column: int, size: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Consecutive runs of rows whose texts in ``column`` hold about ``size``
    bytes, at least one row each."""
    total = pc.cumulative_sum(pc.fill_null(pc.binary_length(batch.column(column)), 0).cast(pa.int64()))
    start = done = 0
    for i, reached in enumerate(total.to_pylist(), 1):
        if reached - done >= size or i == len(batch):
            yield batch.slice(start, i - start)
            start, done = i, reached


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts, cut at ASCII white space, and how many each has."""
    found = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, offsets = found.flatten(), found.offsets.to_numpy()
    full = pc.not_equal(words, "")
    before = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False))))
    return words.filter(full), np.diff(before[offsets - offsets[0]])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class Memo(dict):
    """Encoded words, and about how many bytes they take."""

    size = 0

    def add(self, words: list[str], values: Iterable) -> None:
        self.update(zip(words, values))
        self.size += ENTRY_BYTES * len(words) + LETTER_BYTES * sum(map(len, words))


def learn(memo: Memo, words: Iterable[list[str]], encode: Callable[[list[str]], Iterable]) -> Memo:
    """Add an entry to ``memo`` for every word it lacks, encoding each distinct
    new word once.  A memo that has grown too large first forgets what came last:
    common words were met early."""
    if memo.size > MEMO_BYTES:
        known = list(memo.items())
        memo.clear()
        memo.size = 0
        for word, value in known:
            if memo.size > MEMO_BYTES // 2:
                break
            memo.add([word], [value])
    new = list(set().union(*words).difference(memo))
    if new:
        memo.add(new, encode(new))
    return memo


# How byte-level vocabularies split a text before merging bytes: contractions,
# runs of letters, digits or other signs with one leading blank, white space.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
split_byte_level = regex.compile(BYTE_LEVEL_SPLIT).findall

find_blank_words = re.compile(" ?[^ ]+").findall
touching_blanks = re.compile(r"\s | \s| \Z").search


def pieces(text: str) -> list[str]:
    """Cut a text where :data:`BYTE_LEVEL_SPLIT` surely cuts it too, so that each
    piece can be split on its own and remembered.

    A single blank between two signs always opens a new match.  Texts with
    longer white space around a blank are split by the pattern itself, whose
    matches split into themselves.
    """
    return split_byte_level(text) if touching_blanks(text) else find_blank_words(text)

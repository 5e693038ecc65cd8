"""Stretches of text that keep repeating themselves.

A run is a stretch of words with a period: words that far apart are equal.  A
text stuck in a loop is one long run; written out once, it is worth keeping.

Runs are found among the suffixes of a text.  Suffixes with equal beginnings are
united into classes, those that have most words in common first.  Each class
keeps its positions in order.  Where a union makes two positions neighbours that
are no further apart than their suffixes agree, the words between them repeat:
that pair opens a run, and the distance is its smallest period.

Only words near an equal beginning of a few words can be part of a run, so most
of an ordinary text is left out before suffixes are sorted.
"""

from __future__ import annotations

from bisect import bisect, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfwise.llm.shingles import WORD_BASE, mix
from shelfwise.llm.texts import column_slices, ranges, split_words

MIN_WORDS = 6
MIN_REPEATS = 4


def suspects(words: np.ndarray, text_of: np.ndarray, min_words: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretches of word numbers that may hold runs.

    Every beginning of ``width`` words within a run occurs again one period
    away, and a run has several periods.
    """
    width = min(max(min_words, repeats * q) - 2 * q + 1 for q in range(1, min_words + 1))
    n = len(words) - width + 1
    nothing = np.empty(0, int)
    if n < 2:
        return nothing, nothing
    hashes = text_of[:n].astype(np.uint64)
    for i in range(width):
        hashes = hashes * WORD_BASE + words[i : i + n].astype(np.uint64)
    places = np.flatnonzero(text_of[:n] == text_of[width - 1 :])
    hashes = mix(hashes)[places]
    while len(places):
        order = np.argsort(hashes, kind="stable")
        at = places[order]
        gaps = np.where(hashes[order][1:] == hashes[order][:-1], np.diff(at), len(words))
        nearest = np.empty(len(at), int)
        nearest[order] = np.minimum(np.append(gaps, len(words)), np.concatenate(([len(words)], gaps)))
        opens = np.flatnonzero((np.diff(places, prepend=-2) != 1) | (np.diff(text_of[places], prepend=-1) != 0))
        sizes = np.diff(opens, append=len(places))
        kept = repeats * nearest < np.repeat(sizes, sizes) + width
        if kept.all():
            return places[opens], places[opens] + sizes + width - 1
        places, hashes = places[kept], hashes[kept]
    return nothing, nothing


def sort_suffixes(words: np.ndarray, part_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of several parts in alphabetical order, and how many words
    each has in common with the one before.  Parts have nothing in common."""
    size = len(words)
    rank = np.unique(part_of * (int(words.max()) + 1) + words, return_inverse=True)[1]
    levels, step = [rank.astype(np.int32)], 1
    while int(rank.max()) + 1 < size:
        after = np.zeros(size, np.int64)
        after[:-step] = np.where(part_of[step:] == part_of[:-step], rank[step:] + 1, 0)
        rank = np.unique(rank * (size + 1) + after, return_inverse=True)[1]
        levels.append(rank.astype(np.int32))
        step *= 2
    suffixes = np.argsort(rank)
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    for k in reversed(range(len(levels))):
        level = np.append(levels[k], -1)  # only one of two can end here
        a_in, b_in = np.minimum(a, size), np.minimum(b, size)
        equal = level[a_in] == level[b_in]
        a += equal << k
        b += equal << k
    return suffixes, np.concatenate(([0], a - suffixes[:-1]))


def runs_by_union(suffixes: np.ndarray, common: np.ndarray, min_words: int, repeats: int) -> list[tuple[int, int, int]]:
    """``start, end, period`` of all runs of ``min_words`` words or more that
    hold their period ``repeats`` times."""
    least = min(max(min_words, repeats * q) - q for q in range(1, min_words + 1))
    edges = np.flatnonzero(common >= least)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    class_of: dict[int, int] = {}
    classes: dict[int, list[int]] = {}

    def class_with(position: int) -> int:
        if position not in class_of:
            classes[position] = [position]
            class_of[position] = position
            return position
        root = position
        while class_of[root] != root:
            root = class_of[root]
        while class_of[position] != root:
            class_of[position], position = root, class_of[position]
        return root

    starts: dict[tuple[int, int], int] = {}
    for a, b, agree in zip(suffixes[edges - 1].tolist(), suffixes[edges].tolist(), common[edges].tolist()):
        small, large = class_with(a), class_with(b)
        if len(classes[small]) > len(classes[large]):
            small, large = large, small
        joining, positions = classes.pop(small), classes[large]
        class_of[small] = large
        pairs = []
        for before, position, after in zip([-1, *joining], joining, [*joining[1:], len(suffixes)]):
            at = bisect(positions, position)
            if at and positions[at - 1] > before:
                pairs.append((positions[at - 1], position))
            if at < len(positions) and positions[at] < after:
                pairs.append((position, positions[at]))
        for first, second in pairs:
            period = second - first
            if period <= agree // (repeats - 1) and period + agree >= min_words:
                run = (second + agree, period)
                starts[run] = min(first, starts.get(run, first))
        for position in joining:
            insort(positions, position)
    return sorted((start, end, period) for (end, period), start in starts.items())


def find_runs(words: np.ndarray, counts: np.ndarray, min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> np.ndarray:
    """All runs of several texts as rows of ``start, end, period``, by start and
    period.  ``words`` numbers the words of all texts, ``counts`` says how many
    each text has."""
    text_of = np.repeat(np.arange(len(counts)), counts)
    starts, ends = suspects(words, text_of, min_words, repeats)
    if not len(starts):
        return np.empty((0, 3), int)
    sizes = ends - starts
    part_of = np.repeat(np.arange(len(sizes)), sizes)
    place = ranges(starts, sizes)
    runs = runs_by_union(*sort_suffixes(words[place], part_of), min_words, repeats)
    found = np.array(runs, int).reshape(-1, 3)
    found[:, 1] = place[found[:, 1] - 1] + 1
    found[:, 0] = place[found[:, 0]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for each row of ``docs``.

    ``runs`` lists every stretch of at least ``min_words`` words that holds its
    smallest period ``repeats`` times (2 or more) and cannot be extended, by
    ``start``, ``length`` and ``period`` in words.  ``collapsed`` is the text with
    only the first period of each run, its words joined by single blanks.

    Null texts and texts without words have no runs and collapse to an empty
    text.  Every row counts on its own, whatever ids repeat.  A task holds one
    text at a time beyond a megabyte; memory follows the longest text.
    """

    def collapse(batches):
        for batch in batches:
            for part in column_slices(batch, 1):
                words, counts = split_words(part.column(1))
                numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
                runs = find_runs(numbers, counts, min_words, repeats)
                opens = np.cumsum(counts) - counts
                of_text = np.searchsorted(np.cumsum(counts), runs[:, 0], "right")
                depth = np.zeros(len(numbers) + 1, np.int64)
                np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
                np.add.at(depth, runs[:, 1], -1)
                kept = np.cumsum(depth)[:-1] == 0
                left = np.concatenate(([0], np.cumsum(kept)))[np.append(opens, len(numbers))]
                texts = pa.ListArray.from_arrays(left.astype(np.int32), words.filter(pa.array(kept)))
                columns = (runs[:, 0] - opens[of_text], runs[:, 1] - runs[:, 0], runs[:, 2])
                found = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
                edges = np.searchsorted(of_text, np.arange(len(counts) + 1)).astype(np.int32)
                columns = [part.column(0), pa.ListArray.from_arrays(edges, found), pc.binary_join(texts, " ")]
                yield pa.record_batch(columns, names=["doc_id", "runs", "collapsed"])

    found = StructType.fromDDL("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return docs.select("doc_id", "text").mapInArrow(collapse, StructType([*docs.select("doc_id").schema, *found]))

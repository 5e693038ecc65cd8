"""Hard negatives: vectors that lie close to an anchor but bear another label.

Scores are integer inner products, so they are the same on every machine.  Anchors
and all other rows meet in pairs of blocks.  A pair of blocks is scored twice:
first for each anchor's nearest rows of the same label, then, with these positives
known, for the few rows that can be among the negatives of one of them.

What is left is sorted by anchor and falling score while it is shuffled.  One pass
over the sorted rows opens a window at each positive and fills the open windows
with the negatives that follow, so no task ever holds all rows of an anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage

POSITIVES = 5
NEGATIVES = 3
LEAST_PERCENT = 50
MOST_PERCENT = 95
SCALE = 256

ROWS_A_BLOCK = 4096
ANCHORS_A_BLOCK = 16384
SCORED_AT_ONCE = 256  # anchors
NO_SCORE = -(1 << 63)
# Sorted by these columns, an anchor's rows come by falling score, positives first.
KEY = ["anchor", "fall", "negative", "id"]
KEY_SCHEMA = "anchor long, fall long, negative boolean, id long"
MINED = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
MINED_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def percent_of(score, percent: int):
    """The share of a score, rounded down, without leaving 64 bits."""
    return score // 100 * percent + score % 100 * percent // 100


def bounds(positive_score, least: int, most: int) -> tuple:
    """The lowest and the highest score of a positive's negatives."""
    return -percent_of(-positive_score, least), percent_of(positive_score, most)


def usable_rows(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """``id, label, vector, is_anchor`` of all rows with an id, a label and finite
    components only.  Of rows that share an id the smallest counts."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    columns = [F.col("label").cast("string").alias("label"), F.col("embedding").alias("vector"), is_anchor.alias("is_anchor")]
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), F.struct(*columns).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def whole_numbers(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    """One row a vector, its components times ``scale`` rounded down; short
    vectors are filled with zeros."""
    found = vectors.combine_chunks()
    sizes = np.diff(found.offsets.to_numpy())
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(found.flatten().to_numpy().astype(float) * scale)
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of ``a`` with all of ``b``, kept within 64 bits."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width < 1 << 53:
        return (a @ b.T).astype(np.int64)
    large = np.array([[int(x) for x in row] for row in a], object) @ np.array([[int(x) for x in row] for row in b], object).T
    return np.clip(large, NO_SCORE + 1, -NO_SCORE - 1).astype(np.int64)


def scored_blocks(anchors: pa.Table, rows: pa.Table, scale: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For some anchors at a time, their scores with all rows, and which rows
    bear the same label.  ``rows`` are in the order of their ids."""
    labels = pa.chunked_array([*anchors["label"].chunks, *rows["label"].chunks]).combine_chunks().dictionary_encode()
    of_anchor, of_row = np.split(labels.indices.to_numpy(), [len(anchors)])
    a, b = whole_numbers(anchors["vector"], scale), whole_numbers(rows["vector"], scale)
    ids, own = rows["id"].to_numpy(), anchors["id"].to_numpy()
    for at in range(0, len(a), SCORED_AT_ONCE):
        part = slice(at, at + SCORED_AT_ONCE)
        same = of_anchor[part, None] == of_row
        scores = inner_products(a[part], b)
        scores[own[part, None] == ids] = NO_SCORE
        yield part, scores, same


def take_largest(scores: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Column and score of each row's ``n`` largest, one after the other, the
    leftmost among equals; taken ones are struck out."""
    lines = np.arange(len(scores))
    for _ in range(min(n, scores.shape[1])):
        best = scores.argmax(1)
        yield best, scores[lines, best]
        scores[lines, best] = NO_SCORE


def keys(anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray, negative: bool) -> pa.Table:
    return pa.table([pa.array(anchors), pa.array(-scores), pa.array(np.full(len(ids), negative)), pa.array(ids)], names=KEY)


def in_blocks(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, score) -> DataFrame:
    """Apply ``score`` to every pair of a block of anchors and a block of rows."""
    a_blocks, r_blocks = math.ceil(n_anchors / ANCHORS_A_BLOCK), math.ceil(n_rows / ROWS_A_BLOCK)
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(max(n, 1))).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    left = anchors.withColumn("a_block", block(a_blocks)).withColumn("r_block", every(r_blocks))
    right = rows.withColumn("r_block", block(r_blocks)).withColumn("a_block", every(a_blocks))
    pairs = left.groupBy("a_block", "r_block").cogroup(right.groupBy("a_block", "r_block"))
    return pairs.applyInArrow(score, KEY_SCHEMA)


def open_windows(batches: Iterator[pa.RecordBatch], negatives: int, least: int, most: int) -> Iterator[pa.RecordBatch]:
    """The negatives of each positive, from rows sorted by :data:`KEY`."""
    current, windows = None, []
    for batch in batches:
        mined = []
        for anchor, fall, negative, row_id in zip(*(c.to_pylist() for c in batch.columns)):
            if anchor != current:
                current, windows = anchor, []
            if not negative:
                windows.append([row_id, -fall, *bounds(-fall, least, most), 0])
                continue
            for window in windows:
                positive, score, low, high, taken = window
                if taken < negatives and low <= -fall <= high:
                    window[-1] += 1
                    mined.append((anchor, positive, taken + 1, row_id, score, -fall))
        kinds = [pa.int32() if name == "rank" else pa.int64() for name in MINED]
        columns = zip(*mined) if mined else [[]] * len(MINED)
        yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=MINED)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least: int = LEAST_PERCENT,
    most: int = MOST_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """For each anchor and each of its ``positives`` nearest rows of the same
    label, the ``negatives`` nearest rows of other labels whose score lies between
    ``least`` and ``most`` percent of the positive's: ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``; ``is_anchor`` says which of its
    rows are anchors.  Components are multiplied by ``scale`` and rounded down
    before scoring; equal scores go by the smaller id.  Rows without an id, a
    label or a vector, or with a null or non-finite component, take no part.  Of
    rows that share an id the smallest counts.  Shorter vectors are filled with
    zeros.  Scores beyond 64 bits count as the largest that fit.
    """
    rows = cut_lineage(usable_rows(vectors, is_anchor), "usable-rows")
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.select(*[F.col(c).alias(c) for c in ("id", "label", "vector")])
    sizes = anchors.count(), rows.count()

    def nearest(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, found = rows.sort_by("id"), [keys(*np.empty((3, 0), int), False)]
        ids, own = rows["id"].to_numpy(), anchors["id"].to_numpy()
        for part, scores, same in scored_blocks(anchors, rows, scale):
            scores[~same] = NO_SCORE
            for best, score in take_largest(scores, positives):
                real = score != NO_SCORE
                found.append(keys(own[part][real], score[real], ids[best[real]], False))
        return pa.concat_tables(found)

    best = Window.partitionBy("anchor").orderBy("fall", "id")
    chosen = in_blocks(anchors, rows, *sizes, nearest).withColumn("place", F.row_number().over(best))
    chosen = cut_lineage(chosen.where(F.col("place") <= positives).drop("place"), "positives")

    def among_negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, found = rows.sort_by("id"), [keys(*np.empty((3, 0), int), True)]
        ids, own = rows["id"].to_numpy(), anchors["id"].to_numpy()
        known = anchors["scores"].to_pylist()
        for part, scores, same in scored_blocks(anchors, rows, scale):
            scores[same] = NO_SCORE
            picked = np.zeros(scores.shape, bool)
            lines = np.arange(len(scores))
            for k in range(max(map(len, known[part]))):
                having = np.array([len(s) > k for s in known[part]])
                low, high = bounds(np.array([s[k] if len(s) > k else 0 for s in known[part]], np.int64), least, most)
                for best, score in take_largest(np.where(scores <= high[:, None], scores, NO_SCORE), negatives):
                    real = having & (score != NO_SCORE) & (score >= low)
                    picked[lines[real], best[real]] = True
            line, column = np.nonzero(picked)
            found.append(keys(own[part][line], scores[line, column], ids[column], True))
        return pa.concat_tables(found)

    scores = chosen.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(-F.col("fall")).alias("scores"))
    candidates = in_blocks(anchors.join(scores, "id"), rows, *sizes, among_negatives)
    ordered = chosen.union(candidates).repartition("anchor").sortWithinPartitions(*KEY)
    return ordered.mapInArrow(lambda batches: open_windows(batches, negatives, least, most), MINED_SCHEMA)

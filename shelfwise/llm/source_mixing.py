"""Mixing the sources of a corpus to target weights.

Each source has a budget of words.  Whole repeats of the source cover most of
it; the rest is a subset-sum problem over the lengths of its documents.  It is
solved on counts of documents by length, so its size depends on how many
lengths occur, not on how many documents there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.texts import WORD
from shelfwise.sources.tables import read_table

WEIGHTS = (1.0, 2.0, 3.0)
MAX_COPIES = 3
SEED = 17
CELLS = 256  # a length's documents are counted and picked in so many parts


def count_words(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_budget(sizes: Sequence[int], weights: Sequence[float], max_copies: int) -> list[float]:
    """Split the sum of all sizes by weight.  No share exceeds ``max_copies``
    times its size; what exceeds it is shared again among the others."""
    shares = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), [i for i, size in enumerate(sizes) if size]
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > max_copies * sizes[i]]
        if not full:
            for i in open_:
                shares[i] = left * weights[i] / total
            break
        for i in full:
            shares[i] = float(max_copies * sizes[i])
        open_ = [i for i in open_ if i not in full]
        left -= sum(shares[i] for i in full)
    return shares


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum to
    ``budget``, or to the nearest sum below that can be found.

    Every length first gives the same fraction of its documents, then long
    documents fill up to a remainder of a few documents' length.  A bounded
    knapsack over the documents left fits that remainder.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = (counts * (budget / max(total, 1))).astype(np.int64)
    left = budget - int((taken * lengths).sum())
    longest_first = np.argsort(-lengths)
    longest_first = longest_first[taken[longest_first] < counts[longest_first]]
    room = left - 2 * int(lengths.max())
    added = longest_first[np.cumsum(lengths[longest_first]) <= room]
    taken[added] += 1
    left -= int(lengths[added].sum())

    # reached[s]: some documents left have lengths that sum to s; by[s]: the last of them.
    reached = np.zeros(left + 1, bool)
    reached[0] = True
    by = np.full(left + 1, -1, np.int64)
    bundles: list[tuple[int, int]] = []  # a length's index, and how many documents
    for i in np.argsort(lengths):
        spare, many = int(counts[i] - taken[i]), 1
        while spare and lengths[i] and not reached[left]:
            many = min(many, spare)
            weight = many * int(lengths[i])
            if weight > left:
                break
            new = np.zeros(left + 1, bool)
            new[weight:] = reached[:-weight] & ~reached[weight:]
            by[new] = len(bundles)
            reached |= new
            bundles.append((i, many))
            spare, many = spare - many, 2 * many
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, many = bundles[by[at]]
        taken[i] += many
        at -= many * int(lengths[i])
    return taken


def mix_sources(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = SEED
) -> DataFrame:
    """Decide how often each document enters a mix of all sources.

    ``sized`` holds ``doc_id``, ``source``, ``size`` (0 or more) and any other
    columns.  Sources in code-point order, null last, get ``weights`` in turn
    and share the sum of all sizes; see :func:`share_budget`.  The result adds
    ``source_size``, ``target`` and ``copies`` (0 to ``max_copies``).

    Which documents of a length are taken once more depends on a seeded hash of
    their ids only, so reruns agree.  Rows with the same id are independent
    documents.  An empty table gives an empty result.  The list of sources, one
    number each, is the only thing that passes through the driver.
    """
    spread = F.xxhash64("doc_id", F.lit(seed))
    cells = sized.select("source", "size", F.pmod(spread, F.lit(CELLS)).alias("cell"))
    cells = cells.groupBy("source", "size", "cell").agg(F.count("*").alias("n"))
    totals = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("total")).collect()
    totals = sorted(totals, key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["total"] for r in totals]
    shares = share_budget(sizes, [weights[i % len(weights)] for i in range(len(sizes))], max_copies)
    plan = {r["source"]: (size, share) for r, size, share in zip(totals, sizes, shares)}

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        source = group["source"].iloc[0]
        size, target = plan[None if pd.isna(source) else source]
        repeats = int(target // size) if size else 0
        budget = round(target - repeats * size)
        once_more = fit_lengths(group["size"].to_numpy(), group["n"].to_numpy(), budget) if budget else 0
        return group[["source", "size"]].assign(source_size=size, target=target, repeats=repeats, once_more=once_more)

    by_length = cells.groupBy("source", "size").agg(F.sum("n").alias("n"))
    fitted = by_length.groupBy("source").applyInPandas(
        fit, "source string, size long, source_size long, target double, repeats long, once_more long"
    )
    # The documents to take once more come from the first cells of their length.
    before = Window.partitionBy("source", "size").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    same_length = cells["source"].eqNullSafe(fitted["source"]) & (cells["size"] == fitted["size"])
    # One key for the join and the ranking, so that rows move only once.  Null
    # sources are equal within a struct.
    cell_key = lambda source, size, cell: F.struct(source.alias("source"), size.alias("size"), cell.alias("cell"))
    quotas = (
        cells.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .join(fitted, same_length)
        .select(
            cell_key(cells["source"], cells["size"], cells["cell"]).alias("_cell"),
            F.struct("source_size", "target", "repeats", (F.col("once_more") - F.col("earlier")).alias("quota")).alias("_fit"),
        )
    )
    own_cell = cell_key(sized["source"], sized["size"], F.pmod(spread, F.lit(CELLS)))
    order = Window.partitionBy("_cell").orderBy(spread, "doc_id")
    copies = F.col("_fit.repeats") + (F.row_number().over(order) <= F.col("_fit.quota")).cast("long")
    return sized.withColumn("_cell", own_cell).join(quotas, "_cell").select(
        *sized.columns, "_fit.source_size", "_fit.target", copies.alias("copies")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the whole ``documents`` table; ``taken`` is how many words of each
    document the mix holds, repeats counted."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mix_sources(docs.select("doc_id", "source", count_words(docs["text"]).alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))

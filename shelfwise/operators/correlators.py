"""The correlators of each item, without a shuffled row for every pair.

An item's pairs come from the histories of its users.  Each history goes to the
items of its user as one array of term numbers, so a pair takes a few bytes on its
way; pairs are counted, scored and cut to the strongest where the item's histories
meet.  No item has more users, and no user more terms of an action, than the caps on
interactions allow.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numbering import number_rows
from shelfwise.functions.ragged import line_ranges
from shelfwise.session import cut_lineage
from shelfwise.sources.tables import file_system

ROWS_AT_ONCE = 50_000  # given back in one batch
SCORED = "action string, item string, code int, llr double, rank int"


def strongest_correlators(capped: DataFrame, primary: str, n_users: int, k: int) -> DataFrame:
    """``(action, item, term, llr, rank)``: the ``k`` terms of each action with the
    largest likelihood ratio for each primary item, ties by term.

    ``capped`` holds distinct interactions with the number of users of each target.
    """
    capped = cut_lineage(capped, "capped")
    terms, most = number_terms(capped)

    def score(batches):
        for batch in batches:
            yield from best_terms(batch, primary, n_users, most, k)

    scored = histories_by_item(capped, primary, terms, most).mapInArrow(score, SCORED)
    return scored.join(terms, "code").select("action", "item", "term", "llr", "rank")


def number_terms(capped: DataFrame) -> tuple[DataFrame, int]:
    """``term, code`` of all targets, numbered in their order, and the most users
    that one of them has."""
    terms = number_rows(capped.select(F.col("target").alias("term")).distinct(), ["term"], "code")
    most = capped.agg(F.max("target_users")).first()[0] or 0
    return cut_lineage(terms.select("term", F.col("code").cast("int").alias("code")), "terms"), most


def histories_by_item(capped: DataFrame, primary: str, terms: DataFrame, most: int) -> DataFrame:
    """``action, item, own, a, histories``: for each primary item, its number and its
    users, and what each of them did by ``action``: the numbers of the terms and how
    many ``users`` each term has."""
    sent = sent_histories(capped.withColumnRenamed("target", "term").join(terms, "term"), primary, most)
    return sent.repartition("action", "item").groupBy("action", "item", "own", "a").agg(F.collect_list("history").alias("histories"))


def sent_histories(acts: DataFrame, primary: str, most: int) -> DataFrame:
    """``action, item, own, a, history``: the history of each user once for each
    primary item of that user."""
    users = F.col("target_users").cast("smallint" if most < 2**15 else "int").alias("users")
    acts = acts.select("user", F.struct("action", "term", "code", users).alias("act"))
    held = acts.groupBy("user").agg(F.collect_list("act").alias("acts"))
    held = held.withColumn("items", F.filter("acts", lambda x: x["action"] == primary)).where(F.size("items") > 0)
    by_action = held.select("items", "acts", F.explode(F.array_distinct("acts.action")).alias("action"))
    by_action = by_action.withColumn("acts", F.filter("acts", lambda x: x["action"] == F.col("action")))
    history = F.struct(F.col("acts.code").alias("codes"), F.col("acts.users").alias("users")).alias("history")
    sent = by_action.select("action", history, F.explode("items").alias("to"))
    return sent.select("action", F.col("to.term").alias("item"), F.col("to.code").alias("own"), F.col("to.users").alias("a"), "history")


def best_terms(batch: pa.RecordBatch, primary: str, n_users: int, most: int, k: int):
    """The best rows of items with their users' histories, some items at a time."""
    for line, code, _, llr in ratios(batch, primary, n_users, most):
        yield top_rows(batch, line, code, code, llr, k)


def ratios(batch: pa.RecordBatch, primary: str, n_users: int, most: int):
    """Line, term, common users and ratio of each pair with a ratio above zero, for
    items with their users' histories, some items at a time."""
    histories = batch.column("histories")
    inner = histories.values.field("codes")
    codes, users = inner.values.to_numpy(), histories.values.field("users").values.to_numpy()
    ends = inner.offsets.to_numpy()[histories.offsets.to_numpy()]  # where each item's terms begin and end
    own, a = batch.column("own").to_numpy(), batch.column("a").to_numpy().astype(np.int64)
    own = np.where(batch.column("action").to_numpy(zero_copy_only=False) == primary, own, -1)
    few, many = xlogx_from(0, most), xlogx_from(n_users - 2 * most, n_users)
    for at, to in line_ranges(ends):
        line = np.repeat(np.arange(at, to), np.diff(ends[at : to + 1]))
        pairs, first, k11 = np.unique(line << 32 | codes[ends[at] : ends[to]], return_index=True, return_counts=True)
        line, code, b = pairs >> 32, pairs & 0xFFFFFFFF, users[ends[at] : ends[to]][first].astype(np.int64)
        llr = log_likelihood_ratios(k11, a[line], b, few, many)
        kept = (llr > 0) & (code != own[line])
        yield line[kept], code[kept], k11[kept], llr[kept]


def top_rows(batch: pa.RecordBatch, line: np.ndarray, code: np.ndarray, place: np.ndarray, llr: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` terms with the largest ratio of each line, ties by ``place``."""
    order = np.lexsort((place, -llr, line))
    line, code, llr = line[order], code[order], llr[order]
    rank = np.arange(len(line)) - np.searchsorted(line, line) + 1
    top = rank <= k
    named = [batch.column(c).take(pa.array(line[top])) for c in ("action", "item")]
    numbers = [pa.array(x) for x in (code[top].astype(np.int32), llr[top], rank[top].astype(np.int32))]
    return pa.record_batch([*named, *numbers], names=["action", "item", "code", "llr", "rank"])


def all_correlators(capped: DataFrame, primary: str, n_users: int, of: Column) -> DataFrame:
    """``(action, item, term, k11, llr)``: every term that shares users with a primary
    item and has a ratio above zero, of the actions that meet the condition ``of``.
    ``capped`` as for :func:`strongest_correlators`."""
    capped = cut_lineage(capped, "capped")
    terms, most = number_terms(capped)
    files = tuple(terms.inputFiles())

    def score(batches):
        for batch in batches:
            for found in ratios(batch, primary, n_users, most):
                for at in range(0, len(found[0]), ROWS_AT_ONCE):
                    line, code, k11, llr = (x[at : at + ROWS_AT_ONCE] for x in found)
                    named = [batch.column(c).take(pa.array(line)) for c in ("action", "item")]
                    rest = [term_names(files).take(pa.array(code - 1)), pa.array(k11), pa.array(llr)]
                    yield pa.record_batch([*named, *rest], names=["action", "item", "term", "k11", "llr"])

    met = histories_by_item(capped, primary, terms, most).where(of)
    return met.mapInArrow(score, "action string, item string, term string, k11 long, llr double")


@lru_cache(maxsize=1)
def term_names(files: tuple[str, ...]) -> pa.Array:
    """The terms in the order of their numbers, which begin with 1."""
    parts = [pq.read_table(path, filesystem=system) for system, path in map(file_system, files)]
    return pa.concat_tables(parts).sort_by("code")["term"].combine_chunks()


def xlogx_from(low: int, high: int) -> np.ndarray:
    """x * ln(x) of the whole numbers from ``low`` to ``high``, 0 where x is not positive."""
    return np.array([x * math.log(x) if x > 0 else 0.0 for x in range(low, high + 1)])


def log_likelihood_ratios(k11: np.ndarray, a: np.ndarray, b: np.ndarray, few: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Dunning's statistic as :func:`shelfwise.functions.scoring.log_likelihood_ratio`
    has it.  ``few`` has x * ln(x) from 0 on, ``many`` up to the number of all users."""
    rest = lambda x: many[len(many) - 1 - x]  # of all users but x
    g2 = few[k11] + few[a - k11] + few[b - k11] + rest(a + b - k11) + many[-1] - few[a] - rest(a) - few[b] - rest(b)
    return np.round(np.maximum(0.0, 2.0 * g2), 6)

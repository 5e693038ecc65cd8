"""The items that match requests, without a shuffled row for every match.

A request names weighted terms, and an index tells which items hold a term.  The
index is stored in blocks of items.  A task takes its requests through the blocks in
turn, sums up what matches and keeps the best so far.  So requests and index are
shuffled once each, however many items hold a term and however many requests name it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numbering import number_rows
from shelfwise.functions.ragged import line_ranges
from shelfwise.session import cut_lineage, fresh_dir
from shelfwise.sources.tables import file_system

LONGEST_LIST = 1 << 16  # items in one block, so the most item numbers in one array
KEPT_AT_ONCE = 1 << 21  # best items so far, before they are cut again


def best_matches(terms: DataFrame, index: DataFrame, n: int, clauses: DataFrame | None = None) -> DataFrame:
    """``(request_id, item, score, rank)``: the ``n`` items with the largest sum of
    ``weight * idf2``, rounded to 6 places, over the matched terms; ties by item.

    ``clauses`` has terms that do not score, ``(request_id, clause, field, term,
    scope)``: an item has to match one of each clause of its request.
    """
    terms = terms.withColumn("clause", F.lit(None).cast("string"))
    if clauses is not None:
        terms = terms.unionByName(clauses.withColumn("weight", F.lit(0.0)))
    return match_lists(terms, index, n).select("request_id", "item", "score", "rank")


def all_matches(clauses: DataFrame, index: DataFrame) -> DataFrame:
    """``(request_id, item)`` of all items that match one term of each clause of a request."""
    return match_lists(clauses.withColumn("weight", F.lit(0.0)), index, None).select("request_id", "item")


def match_lists(terms: DataFrame, index: DataFrame, n: int | None) -> DataFrame:
    """:func:`look_up` for terms with a clause or none."""
    items = number_items(index)
    key = ["field", "term", "source"]
    lists = item_lists(index, items)
    held = number_terms(lists.groupBy(*key).agg(F.first("idf2").alias("idf2")), key)
    met = terms.join(held, ["field", "term"]).filter((F.col("scope") == "any") | (F.col("source") == F.col("scope")))
    asked = met.select("request_id", "of", (F.col("weight") * F.col("idf2")).alias("worth"), "clause")
    # A clause counts even when nothing matches it; no term has the number 0.
    stated = terms.where("clause is not null").select("request_id", F.lit(0).alias("of"), F.lit(0.0).alias("worth"), "clause")
    return look_up(asked.union(stated.distinct()), lists.join(held, key).select("piece", "of", "codes"), items, n)


def number_items(index: DataFrame) -> DataFrame:
    """``item, code`` of all items, numbered in their order."""
    items = number_rows(index.select("item").distinct(), ["item"], "code")
    return cut_lineage(items.select("item", F.col("code").cast("int").alias("code")), "items")


def number_terms(terms: DataFrame, key: list[str]) -> DataFrame:
    """Distinct terms with a number ``of`` each, from 1."""
    return cut_lineage(number_rows(terms, key, "of").withColumn("of", F.col("of").cast("int")), "terms")


def piece_of(code: str) -> Column:
    return F.floor(F.col(code) / LONGEST_LIST).cast("int").alias("piece")


def item_lists(index: DataFrame, items: DataFrame) -> DataFrame:
    """The index with one row for each term and block of up to ``LONGEST_LIST`` items."""
    lists = index.join(items, "item").groupBy("field", "term", "source", "df", "idf2", piece_of("code")).agg(F.collect_list("code").alias("codes"))
    return cut_lineage(lists, "item-lists")


def look_up(asked: DataFrame, lists: DataFrame, items: DataFrame, n: int | None) -> DataFrame:
    """``(request_id, item, score, rank, hits)``: the ``n`` best items of each request
    and how many it matches, or all its items without an order.

    ``asked`` has ``request_id, of, worth, clause``, where ``of`` is the number of a
    term.  ``lists`` has ``piece, of, codes``: the items of a term in one block.  With
    ``worths`` beside ``codes``, a match scores the product of both.
    """
    blocks = write_blocks(lists, items)
    met = asked.select("request_id", F.struct("of", "worth", "clause").alias("part")).repartition("request_id")
    met = met.groupBy("request_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))

    def find(batches):
        for batch in batches:
            yield from matches(batch, blocks, n)

    kind = asked.schema["request_id"].dataType.simpleString()
    return met.mapInArrow(find, f"request_id {kind}, item string, score double, rank int, hits long")


def write_blocks(lists: DataFrame, items: DataFrame) -> list[tuple[str, str]]:
    """Store each block's lists and items; returns their folders in the order of items."""
    path = fresh_dir(items.sparkSession, "blocks")
    lists.repartition("piece").sortWithinPartitions("piece", "of").write.partitionBy("piece").parquet(f"{path}/lists")
    named = items.withColumn("piece", piece_of("code"))
    named.repartition("piece").sortWithinPartitions("piece", "code").write.partitionBy("piece").parquet(f"{path}/items")
    last = named.agg(F.max("piece")).first()[0]
    return [(f"{path}/lists/piece={i}", f"{path}/items/piece={i}") for i in range(0 if last is None else last + 1)]


class Block(NamedTuple):
    """Items in their order, and by term the places of its items among them."""

    items: pa.Array
    terms: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    worths: np.ndarray | None


@lru_cache(maxsize=4)
def read_block(lists: str, items: str) -> Block:
    tables = []
    for path in (lists, items):
        files, inner = file_system(path)
        tables.append(pq.read_table(inner, filesystem=files).combine_chunks())
    held, named = tables
    codes = held["codes"].combine_chunks()
    places = codes.values.to_numpy() - named["code"][0].as_py()
    worths = held["worths"].combine_chunks().values.to_numpy() if "worths" in held.column_names else None
    return Block(named["item"].combine_chunks(), held["of"].to_numpy(), codes.offsets.to_numpy(), places, worths)


def matches(batch: pa.RecordBatch, blocks: list[tuple[str, str]], n: int | None) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`look_up` for some requests with all their terms."""
    parts = batch.column("parts")
    outer = parts.offsets.to_numpy()
    inside = slice(outer[0], outer[-1])
    of, worth = (parts.values.field(c).to_numpy()[inside] for c in ("of", "worth"))
    clause = parts.values.field("clause").dictionary_encode().indices.fill_null(-1).to_numpy()[inside].astype(np.int64)
    outer = outer - outer[0]
    line = np.repeat(np.arange(len(batch)), np.diff(outer))
    needed = np.bincount(np.unique(line[clause >= 0] << 32 | clause[clause >= 0]) >> 32, minlength=len(batch))
    hits, best = np.zeros(len(batch), np.int64), Best(n)
    for path in blocks:
        block = read_block(*path)
        at = np.minimum(np.searchsorted(block.terms, of), len(block.terms) - 1)
        first = block.starts[at]
        long = np.where(block.terms[at] == of, block.starts[at + 1] - first, 0)
        ends = np.r_[0, np.cumsum(long)][outer]
        for low, high in line_ranges(ends):
            if ends[low] == ends[high]:
                continue
            some = slice(outer[low], outer[high])
            size = long[some]
            held = np.arange(size.sum()) + np.repeat(first[some] - np.cumsum(size) + size, size)
            keys = np.repeat(line[some], size) << 32 | block.places[held]
            worths = np.repeat(worth[some], size)
            if block.worths is not None:
                worths = worths * block.worths[held]
            if (clause[some] >= 0).any():
                kept = passing(keys, np.repeat(clause[some], size), needed, n is None)
                keys, worths = keys[kept], worths[kept]
            keys, score = summed(keys, worths)
            hits += np.bincount(keys >> 32, minlength=len(batch))
            if n is None:
                yield rows(batch, keys >> 32, block.items.take(pa.array(keys & 0xFFFFFFFF)), score, np.zeros(len(keys)), hits)
            else:
                best.add(keys >> 32, keys & 0xFFFFFFFF, score, block.items)
    if n is not None:
        line, items, score, place = best.cut()
        yield rows(batch, line, items, score, place, hits)


def rows(batch: pa.RecordBatch, line: np.ndarray, items: pa.Array, score: np.ndarray, place: np.ndarray, hits: np.ndarray) -> pa.RecordBatch:
    columns = [batch.column("request_id").take(pa.array(line)), items, pa.array(score), pa.array(place.astype(np.int32)), pa.array(hits[line])]
    return pa.record_batch(columns, names=["request_id", "item", "score", "rank", "hits"])


def summed(keys: np.ndarray, worths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and the sum of each one's worths."""
    if not len(keys):
        return keys, worths
    order = np.argsort(keys, kind="stable")
    keys, worths = keys[order], worths[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(worths, first)


def places(line: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows by line and falling score, and each one's place within its
    line.  Equal scores stay in the order they come in."""
    order = np.lexsort((-np.round(score, 6), line))
    line = line[order]
    return order, np.arange(len(line)) - np.searchsorted(line, line) + 1


class Best:
    """The best ``n`` items of each line among those added, which come in the order of items."""

    def __init__(self, n: int | None):
        self.n, self.size = n, 0
        self.parts = [(np.zeros(0, np.int64), pa.array([], "string"), np.zeros(0), np.zeros(0, np.int64))]

    def add(self, line: np.ndarray, code: np.ndarray, score: np.ndarray, items: pa.Array) -> None:
        order, place = places(line, score)
        top = order[place <= self.n]
        self.parts.append((line[top], items.take(pa.array(code[top])), score[top], place[place <= self.n]))
        self.size += len(top)
        if self.size > KEPT_AT_ONCE:
            self.parts = [self.cut()]
            self.size = len(self.parts[0][0]) // 2  # so that the next cut has something to do

    def cut(self) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        line, score = (np.concatenate([p[i] for p in self.parts]) for i in (0, 2))
        order, place = places(line, score)
        top = order[place <= self.n]
        return line[top], pa.concat_arrays([p[1] for p in self.parts]).take(pa.array(top)), score[top], place[place <= self.n]


def passing(keys: np.ndarray, clause: np.ndarray, needed: np.ndarray, filters_only: bool) -> np.ndarray:
    """Which matches are of items that meet all clauses of their request.

    ``keys`` are requests and items of matches, ``clause`` is -1 where a match scores,
    and only those are given back unless there are ``filters_only``; ``needed`` is the
    number of clauses of each request."""
    found, of = keys[clause >= 0], clause[clause >= 0]
    order = np.lexsort((of, found))
    found, of = found[order], of[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    items, met = np.unique(found[new], return_counts=True)
    passed = (needed[keys >> 32] == 0) | np.isin(keys, items[met == needed[items >> 32]])
    return passed if filters_only else passed & (clause < 0)

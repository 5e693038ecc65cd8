"""Approximate nearest neighbours by largest inner product.

A forest of random-projection trees cuts the vectors into leaves of about equal
size.  The splits are fitted on a bounded sample; every vector is then sent to
its leaf in each tree.  A query walks all trees with one priority queue, nearest
splits first, and is compared exactly with all vectors of the leaves it reaches.
"""

from __future__ import annotations

import math
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage
from shelfwise.sources.tables import read_table

NEIGHBOURS = 20
TREES = 10
SAMPLE_ROWS = 60_000  # expected vectors that splits are fitted on
LEAF_ROWS = 1024  # sampled vectors in a leaf, at most
# Share of all leaves that a query searches.  Vectors without any clusters need
# this much for a recall above 0.95; clustered ones do with less.
SEARCHED = 0.1
BOUND_ROWS = 2048  # sampled vectors that tell how near a neighbour must be
QUERY_EVERY = 20
SEED = 5
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


class Tree(NamedTuple):
    """Inner nodes as arrays; children below 0 are leaves, ``~child`` their numbers."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray  # below the offset, above it


def grow_tree(rows: np.ndarray, random: np.random.Generator, leaf_rows: int) -> Tree:
    """Halve the rows at the median along a direction between two random rows,
    until at most ``leaf_rows`` are left.  Rows that no direction parts stay together."""
    normals, offsets, children, leaves = [], [], [], 0
    waiting = [(np.arange(len(rows)), -1, 0)]
    while waiting:
        members, parent, side = waiting.pop()
        split = None
        for _ in range(4 if len(members) > leaf_rows else 0):
            a, b = rows[random.choice(members, 2, replace=False)]
            along = rows[members] @ (b - a)
            middle = np.median(along)
            above = along > middle
            if 0.1 < above.mean() < 0.9:
                split = b - a, middle, above
                break
        if split is None:
            node, leaves = ~leaves, leaves + 1
        else:
            node = len(normals)
            normals.append(split[0])
            offsets.append(split[1])
            children.append([0, 0])
            waiting += [(members[~split[2]], node, 0), (members[split[2]], node, 1)]
        if parent >= 0:
            children[parent][side] = node
    width = rows.shape[1]
    return Tree(np.array(normals, np.float32).reshape(-1, width), np.array(offsets, np.float32), np.array(children, int))


def leaves_of(tree: Tree, rows: np.ndarray) -> np.ndarray:
    """The leaf of each row."""
    at = np.full(len(rows), 0 if len(tree.normals) else ~0)
    while (inner := np.flatnonzero(at >= 0)).size:
        nodes = at[inner]
        above = np.einsum("ij,ij->i", rows[inner], tree.normals[nodes]) > tree.offsets[nodes]
        at[inner] = tree.children[nodes, above.astype(int)]
    return ~at


def search_leaves(forest: list[Tree], query: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """The ``wanted`` leaves of all trees whose splits the query violates least.
    One queue holds the open nodes of every tree."""
    queue = [(0.0, t, 0 if len(tree.normals) else ~0) for t, tree in enumerate(forest)]
    found: list[tuple[int, int]] = []
    while queue and len(found) < wanted:
        distance, t, node = heappop(queue)
        if node < 0:
            found.append((t, ~node))
            continue
        tree = forest[t]
        normal = tree.normals[node]
        margin = float(normal @ query - tree.offsets[node]) / float(np.sqrt(normal @ normal))
        below, above = tree.children[node]
        near, far = (above, below) if margin > 0 else (below, above)
        heappush(queue, (distance, t, int(near)))
        heappush(queue, (max(distance, abs(margin)), t, int(far)))
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _extended(rows: np.ndarray, longest: float) -> np.ndarray:
    """Rows with one more component that makes all equally long: then the
    largest inner product with a query is also the smallest distance."""
    rest = np.sqrt(np.maximum(longest**2 - (rows.astype(float) ** 2).sum(1), 0))
    return np.column_stack((rows, rest)).astype(np.float32)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of all rows with an id and a finite, non-zero
    vector without nulls, of the most frequent length."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = rows.where("vec_id is not null").where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").take(1)
    return rows.where(F.size("vector") == (lengths[0]["n"] if lengths else 0))


def nearest_vectors(
    vectors: DataFrame, is_query, neighbours: int = NEIGHBOURS, trees: int = TREES, searched: float = SEARCHED
) -> DataFrame:
    """The nearest other rows of each row that meets the condition ``is_query``:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in
    double precision.  Equal scores rank by ``vec_id``.

    Rows with equal vectors are searched once, as one class.  Of a class only the
    ``neighbours + 1`` smallest ids can be among anyone's nearest, so no more are
    listed.  Rows that :func:`usable_vectors` leaves out take no part.
    """
    rows = usable_vectors(vectors)
    classes = rows.groupBy("vector").agg(F.min("vec_id").alias("class"), F.max(is_query.cast("int")).alias("asked"))
    classes = cut_lineage(classes, "vector-classes")
    members = cut_lineage(rows.join(classes, "vector").select("vec_id", "class"), "vector-members")

    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    total, longest = classes.agg(F.count("*"), F.max(norm)).first()
    if not total:
        return rows.sparkSession.createDataFrame([], RESULT_SCHEMA)
    chosen = F.pmod(F.xxhash64("class"), F.lit(1 << 20)) < (1 << 20) * min(1.0, SAMPLE_ROWS / max(total, 1))
    sample = classes.where(chosen).select("class", "vector").orderBy("class").toArrow()
    random = np.random.default_rng(SEED)
    points = _extended(_matrix(sample.column("vector").combine_chunks()), longest)
    forest = [grow_tree(points, random, LEAF_ROWS) for _ in range(trees)]
    leaves = math.ceil(searched * sum(len(tree.normals) + 1 for tree in forest))
    # A query's neighbours are at least as near as its best among these.
    known = random.permutation(points[:, :-1])[:BOUND_ROWS].astype(float)

    def index(batches):
        for batch in batches:
            points = _extended(_matrix(batch.column(1)), longest)
            for t, tree in enumerate(forest):
                keys = pa.array(t * (1 << 32) + leaves_of(tree, points))
                yield pa.record_batch([keys, batch.column(0), batch.column(1)], names=["leaf", "class", "vector"])

    def ask(batches):
        for batch in batches:
            queries = np.column_stack((_matrix(batch.column(1)), np.zeros(len(batch), np.float32)))
            found = [search_leaves(forest, q, leaves) for q in queries]
            at = np.repeat(np.arange(len(batch)), [len(f) for f in found])
            least = np.full(len(batch), -np.inf)
            if len(known) > neighbours:
                scores = queries[:, :-1].astype(float) @ known.T
                least = np.partition(scores, -neighbours - 1)[:, -neighbours - 1] - 1e-9 * longest**2
            keys = pa.array([t * (1 << 32) + leaf for f in found for t, leaf in f], pa.int64())
            columns = [keys, *(batch.column(i).take(pa.array(at)) for i in (0, 1)), pa.array(least[at])]
            yield pa.record_batch(columns, names=["leaf", "class", "vector", "least"])

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """The best of a leaf for each query that reaches it."""
        out = [pd.DataFrame({"query": [], "class": [], "score": []})]
        if len(held):
            held = held.sort_values("class")
            ids, points = held["class"].to_numpy(), np.stack(held["vector"]).astype(float).T
            for start in range(0, len(asked), 256):
                part = asked.iloc[start : start + 256]
                scores = np.stack(part["vector"]).astype(float) @ points
                scores[scores < part["least"].to_numpy()[:, None]] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, : neighbours + 1]
                found = np.take_along_axis(scores, best, 1)
                query, place = np.nonzero(found > -np.inf)
                columns = {"query": part["class"].to_numpy()[query], "class": ids[best[query, place]], "score": found[query, place]}
                out.append(pd.DataFrame(columns))
        return pd.concat(out[1:] or out)

    layout = "leaf long, class long, vector array<float>"
    table = classes.select("class", "vector")
    held = table.mapInArrow(index, layout).groupBy("leaf")
    asked = classes.where("asked = 1").select("class", "vector").mapInArrow(ask, layout + ", least double").groupBy("leaf")
    found = asked.cogroup(held).applyInPandas(compare, "query long, class long, score double")
    # A row that several trees bring up may differ in the last bit of its score.
    found = found.groupBy("query", "class").agg(F.max("score").alias("score"))

    best = Window.partitionBy("query").orderBy(F.desc("score"), "class")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= neighbours + 1)
    smallest = Window.partitionBy("class").orderBy("vec_id")
    listed = members.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= neighbours + 1)
    queries = members.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("class").alias("query"))
    pairs = queries.join(found.select("query", "class", "score"), "query").join(listed.select("class", "vec_id"), "class")
    rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.where("vec_id != query_id").withColumn("rank", F.row_number().over(rank))
    return ranked.where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest rows of the whole ``embeddings`` table for every row whose id
    is divisible by 20."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)

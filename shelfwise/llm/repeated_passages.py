"""Removal of passages that an earlier document holds already.

A byte goes when any 50-byte string that covers it also starts in a document
with a smaller id.  Every 50-byte string belongs to the bucket of its anchor, the
six-byte part with the smallest hash.  Neighbouring strings mostly share their
anchor and travel together as one stretch of text, so all copies of a string
meet in one bucket although texts are cut up only a few times over.

A bucket takes its strings in document order, batch by batch.  Each batch becomes
a suffix array: its strings in the order of their 64-bit hashes.  It is matched
against a family of older arrays, then joins them; arrays of about equal size
merge, so there are never more than logarithmically many.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.shingles import mix
from shelfwise.llm.texts import ranges, text_slices
from shelfwise.session import cut_lineage
from shelfwise.sources.tables import read_table

LENGTH = 50
ANCHOR = 6
BATCH_BYTES = 1 << 19
BUCKETS_PER_PARTITION = 8
BASE = 0x9E3779B97F4A7C15
STRETCH = [("doc", "<i8"), ("text_key", "<u4"), ("start", "<i4"), ("strings", "<i4")]
SPAN_SCHEMA = "doc long, text_key long, start long, stop long"


class SuffixArrays:
    """Hashes of all strings seen so far, each with the first document that holds it."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def first_documents(self, hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Add a batch and return for each of its strings the smallest document
        with that string, among this batch and all before.  Batches come in
        ascending order of documents."""
        order = np.argsort(hashes)
        ranked = hashes[order]
        opens = np.concatenate(([True], ranked[1:] != ranked[:-1]))
        starts = np.flatnonzero(opens)
        keys, first = ranked[starts], np.minimum.reduceat(docs[order], starts)
        for known, holders in self.levels:
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            first = np.where(known[at] == keys, np.minimum(first, holders[at]), first)
        self.levels.append((keys, first))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            self.merge_last()
        out = np.empty(len(hashes), np.int64)
        out[order] = first[np.cumsum(opens) - 1]
        return out

    def merge_last(self) -> None:
        (a, of_a), (b, of_b) = self.levels.pop(), self.levels.pop()
        keys, docs = np.concatenate((a, b)), np.concatenate((of_a, of_b))
        order = np.argsort(keys)
        keys, docs = keys[order], docs[order]
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        self.levels.append((keys[starts], np.minimum.reduceat(docs, starts)))


@lru_cache(maxsize=1)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    factors = np.full((2, 1 << bits), BASE, np.uint64)
    factors[1] = pow(BASE, -1, 1 << 64)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1))


class Hasher:
    """Hashes of any part of ``data``, equal for equal bytes."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(max(20, int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * self.down[starts])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while 2 * covered <= width:
        values, covered = np.minimum(values[:-covered], values[covered:]), 2 * covered
    return np.minimum(values[: len(values) - width + covered], values[width - covered :])


def cut_stretches(hasher: Hasher, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut joined texts of these byte lengths into stretches of strings with one
    anchor: where each starts, how many strings it has, and the anchor's hash."""
    total = int(lengths.sum())
    if total < LENGTH:
        return np.empty(0, int), np.empty(0, int), np.empty(0, np.uint64)
    at = np.arange(total - ANCHOR + 1)
    anchors = sliding_minimum(hasher(at, at + ANCHOR), LENGTH - ANCHOR + 1)
    inside = np.repeat(np.cumsum(lengths), lengths)[: len(anchors)] >= np.arange(len(anchors)) + LENGTH
    changes = np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])))
    starts = np.flatnonzero(changes)
    strings = np.diff(starts, append=len(anchors))
    kept = inside[starts]
    return starts[kept], strings[kept], anchors[starts[kept]]


def pack(stretches: np.ndarray) -> bytes:
    """Stretches in ascending order of documents, compressed column by column."""
    columns = {name: stretches[name] for name in stretches.dtype.names}
    columns["doc"] = np.diff(stretches["doc"], prepend=0)
    return compress(b"".join(c.tobytes() for c in columns.values()))


def unpack(data: bytes, n: int) -> np.ndarray:
    """The ``n`` stretches of :func:`pack`."""
    stretches = np.empty(n, STRETCH)
    raw, at = expand(data, n * stretches.itemsize), 0
    for name in stretches.dtype.names:
        kind = stretches.dtype[name]
        stretches[name] = np.frombuffer(raw, kind, n, at)
        at += n * kind.itemsize
    stretches["doc"] = np.cumsum(stretches["doc"])
    return stretches


def compress(data: bytes) -> bytes:
    return pa.Codec("zstd", compression_level=6).compress(data, asbytes=True)


def expand(data: bytes, size: int) -> bytes:
    return pa.decompress(data, size, "zstd", asbytes=True)


def deal_stretches(docs: DataFrame, buckets: int) -> DataFrame:
    """Rows of packed stretches by bucket.

    Whole stretches that an earlier document of the same task holds are decided
    here and travel as spans without text: a passage that very many documents
    share leaves a task only once.
    """

    def deal(batches):
        seen = SuffixArrays()
        turn = 0
        for batch in batches:
            ids, keys, at = batch.column(0).to_numpy(), batch.column(2).to_numpy(), 0
            for texts in text_slices(batch.column(1).to_pylist()):
                parts = [text.encode() for text in texts]
                data = np.frombuffer(b"".join(parts), np.uint8)
                lengths = np.array([len(p) for p in parts])
                hasher = Hasher(data)
                starts, strings, anchors = cut_stretches(hasher, lengths)
                stretches = np.empty(len(starts), STRETCH)
                of_text = np.searchsorted(np.cumsum(lengths), starts, "right")
                stretches["doc"] = ids[at : at + len(texts)][of_text]
                stretches["text_key"] = keys[at : at + len(texts)][of_text]
                stretches["start"] = starts - (np.cumsum(lengths) - lengths)[of_text]
                stretches["strings"] = strings
                at += len(texts)
                if not len(starts):
                    continue
                first = seen.first_documents(hasher(starts, starts + strings + LENGTH - 1), stretches["doc"])
                known = first < stretches["doc"]
                turn += 1
                rows = [(turn % buckets, stretches[known], b"")]
                order = np.argsort(anchors[~known] % np.uint64(buckets), kind="stable")
                starts, strings, stretches = (x[~known][order] for x in (starts, strings, stretches))
                of_bucket = (anchors[~known][order] % np.uint64(buckets)).astype(int)
                text = data[ranges(starts, strings + LENGTH - 1)]
                ends = np.cumsum(strings + LENGTH - 1)
                edges = np.flatnonzero(np.diff(of_bucket, prepend=-1, append=buckets))
                for a, b in zip(edges[:-1], edges[1:]):
                    rows.append((of_bucket[a], stretches[a:b], text[ends[a - 1] if a else 0 : ends[b - 1]].tobytes()))
                columns = zip(*((int(k), pack(s), compress(t), len(s), len(t)) for k, s, t in rows))
                types = (pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64())
                names = ["bucket", "stretches", "text", "n", "n_bytes"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.mapInArrow(deal, "bucket int, stretches binary, text binary, n long, n_bytes long")


def match_bucket(rows: pa.Table) -> pa.Table:
    """The spans of one bucket's strings that a smaller document holds."""
    spans, waiting, texts = [], [], []
    for packed, text, n, n_bytes in zip(*(rows.column(c).to_pylist() for c in ("stretches", "text", "n", "n_bytes"))):
        stretches = unpack(packed, n)
        if n_bytes:
            waiting.append(stretches)
            texts.append(np.frombuffer(expand(text, n_bytes), np.uint8))
        else:
            spans.append((stretches, stretches["start"], stretches["start"] + stretches["strings"]))
    if waiting:
        stretches, text = np.concatenate(waiting), np.concatenate(texts)
        sizes = stretches["strings"] + LENGTH - 1
        places = np.cumsum(sizes) - sizes
        order = np.argsort(stretches["doc"], kind="stable")
        batch_of = np.cumsum(sizes[order]) // BATCH_BYTES
        arrays = SuffixArrays()
        for chosen in np.split(order, np.flatnonzero(np.diff(batch_of)) + 1):
            own, size = stretches[chosen], sizes[chosen]
            hasher = Hasher(text[ranges(places[chosen], size)])
            strings = ranges(np.cumsum(size) - size, own["strings"])
            docs = np.repeat(own["doc"], own["strings"])
            known = arrays.first_documents(hasher(strings, strings + LENGTH), docs) < docs
            ends = np.cumsum(own["strings"])
            # Runs of known strings; none goes beyond its stretch.
            opens = known & ~np.concatenate(([False], known[:-1]))
            closes = known & ~np.concatenate((known[1:], [False]))
            opens[ends[:-1]], closes[ends - 1] = known[ends[:-1]], known[ends - 1]
            first, last = np.flatnonzero(opens), np.flatnonzero(closes)
            of = np.searchsorted(ends, first, "right")
            shift = own["start"][of] - (ends - own["strings"])[of]
            spans.append((own[of], first + shift, last + 1 + shift))
    column = lambda values: pa.array(np.concatenate([np.asarray(v, np.int64) for v in values]) if spans else [], pa.int64())
    return pa.table({
        "doc": column([s["doc"] for s, _, _ in spans]),
        "text_key": column([s["text_key"] for s, _, _ in spans]),
        "start": column([a for _, a, _ in spans]),
        "stop": column([b + LENGTH - 1 for _, _, b in spans]),
    })


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the remaining UTF-8 bytes, for each row of ``docs``.

    Strings are judged on the texts as given and never reach over the end of a
    text.  Null texts count as empty.  Rows that share an id are no copies of
    each other; rows without an id come before all others.
    """
    spark = docs.sparkSession
    no_id = -(1 << 63)
    docs = docs.select(
        F.coalesce(docs["doc_id"].cast("long"), F.lit(no_id)).alias("doc"), F.coalesce("text", F.lit("")).alias("text")
    )
    # Rows that share an id are told apart by a checksum; few or none do.
    shared = cut_lineage(docs.groupBy("doc").count().where("count > 1").select("doc", F.lit(True).alias("shared")), "shared-ids")
    text_key = F.when(F.col("shared"), F.crc32("text")).otherwise(0).cast("long").alias("text_key")
    docs = docs.join(shared, "doc", "left").select("doc", "text", text_key)
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Tasks decide on repeats among their own rows, so these go in order.
    dealt = deal_stretches(docs.sortWithinPartitions("doc"), buckets)
    spans = dealt.groupBy("bucket").applyInArrow(match_bucket, SPAN_SCHEMA)
    spans = spans.groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches):
        for batch in batches:
            out = []
            spans = batch.column(2)
            for i, text in enumerate(batch.column(1).to_pylist()):
                data = np.frombuffer(text.encode(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                if spans[i].is_valid:
                    found = spans[i].values
                    np.add.at(depth, found.field(0).to_numpy(), 1)
                    np.add.at(depth, found.field(1).to_numpy(), -1)
                gone = np.cumsum(depth)[:-1] > 0
                runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                out.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
            yield pa.record_batch([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.join(spans, ["doc", "text_key"], "left")
    rows = joined.select(F.when(F.col("doc") != no_id, F.col("doc")).alias("doc_id"), "text", "spans")
    return rows.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages from the whole ``documents`` table; the digest
    is that of the remaining bytes."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

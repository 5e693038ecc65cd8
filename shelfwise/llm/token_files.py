"""Token ids of a corpus as flat binary files with 64-bit document offsets.

A dataset folder holds shards in ascending document order.  Each shard has
three files of little-endian unsigned or signed integers, nothing else:

- ``<shard>.ids``: the token ids of its documents, one after the other, in 16
  bits when the vocabulary allows, else in 32;
- ``<shard>.offsets``: where each document starts in the shard, and the end;
- ``<shard>.docs``: the document ids.

A training job maps the files into memory and reads any document without
parsing.  ``manifest`` lists the shards; the prefix sums of their token counts
give each shard's base, so every document has a global start.
"""

from __future__ import annotations

import uuid
import zlib
from array import array
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.texts import Memo, column_slices, learn, ranges, split_words, tokenizer_file
from shelfwise.session import fresh_dir
from shelfwise.sources.tables import file_system, read_table

END_ID = 2
SLICE_BYTES = 1 << 22  # text that a task encodes at once
NULL_DOC = np.iinfo(np.int64).min  # stands for a null document id in the files

MANIFEST_SCHEMA = "position int, shard string, id_bytes int, n_docs long, n_tokens long"
INDEX_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


class Shard(NamedTuple):
    """One shard of a dataset and the number of tokens before it."""

    path: str
    id_bytes: int
    base: int


def read_flat(path: str, dtype: str) -> np.ndarray:
    """A flat integer file: mapped into memory where the storage allows, else
    read whole (a shard is as large as one shuffle partition)."""
    files, inner = file_system(path)
    if not files.get_file_info(inner).size:
        return np.empty(0, dtype)
    if isinstance(files, pafs.LocalFileSystem):
        return np.memmap(inner, dtype, mode="r")
    with files.open_input_file(inner) as file:
        return np.frombuffer(file.read(), dtype)


def read_shard(shard: Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, offsets (one more than documents) and token ids of a shard."""
    return (
        read_flat(f"{shard.path}.docs", "<i8"),
        read_flat(f"{shard.path}.offsets", "<i8"),
        read_flat(f"{shard.path}.ids", f"<u{shard.id_bytes}"),
    )


@lru_cache(maxsize=4)
def word_encoder(path: str):
    """The tokenizer of a file, and this process's memo of encoded words."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path), Memo()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``doc_id, text`` and write the ids as a dataset in ``folder``.

    ``tokenizer`` is a file of the ``tokenizers`` library whose vocabulary drops
    white space, so a text's ids are those of its words in turn and each
    distinct word is encoded once per task.  ``end_id`` follows each document.

    Documents are range-partitioned and sorted by id, one shard per partition.
    Every attempt of a task writes files of its own, and only those of the
    committed attempt enter the manifest, so lost executors do no harm.
    Null texts count as empty; repeated ids stay, in a fixed order; a null id
    comes first.  An empty table gives an empty dataset.
    """

    def write(batches):
        encoder, memo = word_encoder(tokenizer)
        id_bytes = 2 if max(encoder.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        dtype = np.dtype(f"<u{id_bytes}")

        def encode(words):
            found = encoder.encode_batch_fast(words, add_special_tokens=False)
            return [array(dtype.char, x.ids).tobytes() for x in found]

        files, inner = file_system(folder)
        shard = uuid.uuid4().hex
        ids_file, doc_ids, lengths = None, [], []
        for batch in batches:
            if ids_file is None:
                files.create_dir(inner, recursive=True)
                ids_file = files.open_output_stream(f"{inner}/{shard}.ids")
            doc_ids.append(batch.column(0).fill_null(NULL_DOC).to_numpy(zero_copy_only=False))
            for part in column_slices(batch, 1, SLICE_BYTES):
                words, counts = split_words(part.column(1))
                coded = words.dictionary_encode()
                distinct = coded.dictionary.to_pylist()
                known = learn(memo, [distinct], encode)
                found = [known[w] for w in distinct]
                sizes = np.array([len(x) for x in found], int) // id_bytes
                which = coded.indices.to_numpy()
                ids = np.frombuffer(b"".join(found), dtype)[ranges((np.cumsum(sizes) - sizes)[which], sizes[which])]
                reached = np.concatenate(([0], np.cumsum(sizes[which])))[np.cumsum(counts)]
                own = np.diff(reached, prepend=0)
                data = np.full(len(ids) + len(own), end_id, dtype)
                data[np.arange(len(ids)) + np.repeat(np.arange(len(own)), own)] = ids
                ids_file.write(data.tobytes())
                lengths += (own + 1).tolist()
        if ids_file is None:
            return
        ids_file.close()
        offsets = np.concatenate(([0], np.cumsum(lengths, dtype="<i8")))
        for kind, values in (("offsets", offsets), ("docs", np.concatenate(doc_ids))):
            with files.open_output_stream(f"{inner}/{shard}.{kind}") as file:
                file.write(values.astype("<i8").tobytes())
        row = (TaskContext.get().partitionId(), shard, id_bytes, len(lengths), int(offsets[-1]))
        names = ("position", "shard", "id_bytes", "n_docs", "n_tokens")
        types = (pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64())
        yield pa.record_batch([pa.array([v], t) for v, t in zip(row, types)], names=names)

    rows = docs.select(docs["doc_id"].cast("long"), "text")
    order = ["doc_id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")


def list_shards(spark: SparkSession, folder: str) -> list[Shard]:
    """The shards of a dataset in document order, with their bases.  There are
    as many as shuffle partitions, whatever the number of documents."""
    rows = spark.read.parquet(f"{folder}/manifest").orderBy("position").collect()
    bases = accumulate((r["n_tokens"] for r in rows), initial=0)
    return [Shard(f"{folder}/{r['shard']}", r["id_bytes"], base) for r, base in zip(rows, bases)]


def index_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of a dataset as its files have it: ``doc_id``, global
    ``start``, ``n_tokens``, and the CRC-32 of its ids as 32-bit integers."""
    shards = list_shards(spark, folder)

    def read(batches):
        for batch in batches:
            for i in batch.column(0).to_pylist():
                doc_ids, offsets, ids = read_shard(shards[i])
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.record_batch(
                    [
                        pa.array(doc_ids, mask=doc_ids == NULL_DOC),
                        pa.array(offsets[:-1] + shards[i].base),
                        pa.array(np.diff(offsets)),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return spark.range(0, len(shards), 1, max(1, len(shards))).mapInArrow(read, INDEX_SCHEMA)


def document_token_index(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as token files and index them."""
    folder = fresh_dir(spark, "token-files")
    path = tokenizer or tokenizer_file("word_bpe_49k.json")
    write_token_files(read_table(spark, tables_dir, "documents"), folder, path)
    return index_token_files(spark, folder)

"""From raw documents to token ids for training a language model.

``run`` applies the stages to the ``documents`` table in turn.  Each stage takes
the session, its predecessor's documents and the folder of raw tables.  All but
the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.byte_bpe import encode_texts
from shelfwise.llm.language_id import UNDETERMINED, fit_languages, held_out, identify
from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.pseudonyms import pseudonymize
from shelfwise.llm.source_mixing import count_words, mix_sources
from shelfwise.llm.texts import tokenizer_file
from shelfwise.session import cut_lineage
from shelfwise.sources.tables import read_table


def keep_natural_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language, such as null texts and texts without a
    letter.  Missing language labels are filled in."""
    model = fit_languages(docs.where(~held_out(docs["doc_id"])))
    found = identify(docs.select(F.struct(*docs.columns).alias("row"), "text"), model)
    found = found.where(F.col("lang_pred") != UNDETERMINED)
    lang = F.coalesce("row.lang", "lang_pred").alias("lang")
    return found.select(*[lang if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = groups.select(F.col("doc_id").alias("kept_id")).distinct()
    same = docs["doc_id"].eqNullSafe(kept["kept_id"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put pseudonyms of the same format in place of personal data.  Set
    ``spark.shelfwise.pseudonymKey`` to a secret of your own; the default is for trials."""
    key = spark.conf.get("spark.shelfwise.pseudonymKey", "change me")
    return pseudonymize(docs, key).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of words."""
    row = F.struct(*docs.columns).alias("row")
    mixed = mix_sources(docs.select(row, "doc_id", "source", count_words(docs["text"]).alias("size")))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mixed.select("row", copies).select("row.*")


def encode_for_training(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of every document."""
    return encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language_id", keep_natural_language),
    ("near_dedup", keep_one_of_each_group),
    ("personal_data", replace_personal_data),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_for_training),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; each one's result is
    written to the shared folder before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), name)
    return docs

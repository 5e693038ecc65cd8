"""A keyword index that takes changed products without being built again.

The index is a list of segments, oldest first.  Each update adds one with the
postings of the changed products and the ids of all products it speaks for.  A
posting counts while no later segment speaks for its product, so a product that
left the index is one that a segment speaks for without postings.  A segment that
has grown to half the size of the one before is merged with it: there are never more
than logarithmically many, and a product is rewritten only as often.

Readers take the list of segments from one published table, so they see the index
before an update or after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage
from shelfwise.sources.tables import new_version_path, publish_version, read_current, write_table

POSTINGS = ["term", "asin", "tf", "length"]
SEGMENTS = "path string, n_products long"


def list_segments(spark: SparkSession, root: str) -> list[tuple[str, int]]:
    """Path and number of products of each current segment, oldest first."""
    try:
        rows = read_current(spark, f"{root}/segments").orderBy("path").collect()
    except FileNotFoundError:
        return []
    return [(r["path"], r["n_products"]) for r in rows]


def read_segments(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The postings of several segments that still count."""
    if len(paths) == 1:
        return spark.read.parquet(f"{paths[0]}/postings").select(*POSTINGS)
    read = lambda table: [spark.read.parquet(f"{p}/{table}").withColumn("segment", F.lit(i)) for i, p in enumerate(paths)]
    postings, spoken_for = read("postings"), read("products")
    for more, products in zip(postings[1:], spoken_for[1:]):
        postings[0], spoken_for[0] = postings[0].unionByName(more), spoken_for[0].unionByName(products)
    newest = spoken_for[0].groupBy("asin").agg(F.max("segment").alias("segment"))
    return postings[0].join(newest, ["asin", "segment"], "left_semi").select(*POSTINGS)


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """All current postings ``term, asin, tf, length``."""
    return read_segments(spark, [path for path, _ in list_segments(spark, root)])


def update_index(products: DataFrame, postings: DataFrame, root: str) -> None:
    """Replace what the index under ``root`` holds on ``products`` (distinct
    ``asin``) by ``postings``; products without postings leave the index."""
    spark = products.sparkSession
    products = cut_lineage(products.select("asin"), "changed-products")
    size = products.count()
    segments = list_segments(spark, root)
    if not size and segments:
        return
    path = new_version_path(f"{root}/data")
    write_table(products, f"{path}/products")
    write_table(postings.select(*POSTINGS), f"{path}/postings")
    segments.append((path, size))
    merged = len(segments) - 1
    while merged and segments[merged - 1][1] <= 2 * sum(n for _, n in segments[merged:]):
        merged -= 1
    if merged < len(segments) - 1:
        old = [path for path, _ in segments[merged:]]
        path = new_version_path(f"{root}/data")
        spoken_for = spark.read.parquet(*[f"{p}/products" for p in old]).distinct()
        write_table(spoken_for, f"{path}/products")
        write_table(read_segments(spark, old), f"{path}/postings")
        segments[merged:] = [(path, spark.read.parquet(f"{path}/products").count())]
    publish_version(spark.createDataFrame(segments, SEGMENTS).coalesce(1), f"{root}/segments")

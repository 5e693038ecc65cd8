"""The product catalog: nested product documents and their flat reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REVIEW_DATE_FORMAT = "yyyy-M-d"

FLAT_REVIEW_COLUMNS = ["product_id", "asin", "customer", "review_date", "rating", "votes", "helpful"]


def parse_review_date(raw: Column, fmt: str = REVIEW_DATE_FORMAT) -> Column:
    """Raw review date text as a date; padded or unpadded numbers both read,
    anything that is not a calendar date gives null."""
    return F.try_to_date(raw, fmt)


def flat_reviews(products: DataFrame, date_format: str = REVIEW_DATE_FORMAT) -> DataFrame:
    """One row per embedded review, repeats kept, with the parsed date.

    The explode runs inside each product row, so it needs no shuffle; a best
    seller with thousands of reviews just yields more rows from its task.
    """
    exploded = products.select(
        F.col("id").alias("product_id"), "asin", F.explode("reviews").alias("r")
    )
    return exploded.select(
        "product_id",
        "asin",
        F.col("r.customer").alias("customer"),
        parse_review_date(F.col("r.date"), date_format).alias("review_date"),
        F.col("r.rating").alias("rating"),
        F.col("r.votes").cast("bigint").alias("votes"),
        F.col("r.helpful").cast("bigint").alias("helpful"),
    )


def path_names(path: Column) -> Column:
    """Names of one category path ``|A[1]|B[2]``: pieces between bars, each
    cut at its last ``[``; empty pieces dropped."""
    pieces = F.filter(F.split(path, r"\|"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.regexp_replace(p, r"\[[^\[]*$", ""))


# A review line of the product dump: date, customer, rating, votes, helpful.
DUMP_REVIEW_LINE = r"\n[ \t]*(\S*)[ \t]+cutomer:[ \t]*(\S*)[ \t]+rating:[ \t]*(\d+)[ \t]+votes:[ \t]*(\d+)[ \t]+helpful:[ \t]*(\d+)[ \t]*(?=\n|$)"


def _field(chunk: Column, pattern: str) -> Column:
    """The first capture of ``pattern`` in a record, null when absent."""
    value = F.regexp_extract(chunk, pattern, 1)
    return F.when(chunk.rlike(pattern), value)


def _number(chunk: Column, pattern: str, kind: str = "bigint") -> Column:
    return F.coalesce(_field(chunk, pattern).try_cast(kind), F.lit(0).cast(kind))


def read_product_dump(spark, path: str) -> DataFrame:
    """Parse the multi-line product dump into nested product rows.

    Records start with ``Id:`` at the start of a line; Spark's text source
    splits on that separator, so a record never straddles two rows even when
    it crosses a file split.  Chunks without an ``ASIN:`` line (the preamble)
    are dropped; unknown lines and malformed review lines are skipped.
    Missing strings are null, missing numbers 0 and missing lists empty.
    """
    raw = spark.read.option("lineSep", "\nId:").text(path)
    chunk = F.concat(F.lit("\n"), F.regexp_replace(F.regexp_replace("value", "\r", ""), r"^\s*Id:", ""))
    records = raw.select(chunk.alias("c")).filter(F.col("c").rlike(r"\nASIN:"))
    c = F.col("c")
    review_lines = F.regexp_extract_all(c, F.lit(DUMP_REVIEW_LINE), 0)
    reviews = F.transform(
        review_lines,
        lambda line: F.struct(
            F.regexp_extract(line, DUMP_REVIEW_LINE, 1).alias("date"),
            F.regexp_extract(line, DUMP_REVIEW_LINE, 2).alias("customer"),
            F.regexp_extract(line, DUMP_REVIEW_LINE, 3).cast("int").alias("rating"),
            F.regexp_extract(line, DUMP_REVIEW_LINE, 4).cast("int").alias("votes"),
            F.regexp_extract(line, DUMP_REVIEW_LINE, 5).cast("int").alias("helpful"),
        ),
    )
    similar = F.filter(F.slice(F.split(F.coalesce(_field(c, r"\n[ \t]*similar:[ \t]*([^\n]*)"), F.lit("")), r"[ \t]+"), 2, 1 << 20), lambda s: s != "")
    summary_line = r"\n[ \t]*reviews:[ \t]*total:[ \t]*(\d+)[ \t]+downloaded:[ \t]*(\d+)[ \t]+avg rating:[ \t]*([0-9.]+)"
    return records.select(
        F.regexp_extract(c, r"^\n[ \t]*(\d+)", 1).try_cast("bigint").alias("id"),
        _field(c, r"\nASIN:[ \t]*(\S+)").alias("asin"),
        _field(c, r"\n[ \t]*title: ([^\n]*)").alias("title"),
        _field(c, r"\n[ \t]*group: ([^\n]*)").alias("product_group"),
        _number(c, r"\n[ \t]*salesrank:[ \t]*(\d+)").alias("salesrank"),
        similar.alias("similar"),
        F.regexp_extract_all(c, F.lit(r"\n[ \t]*(\|[^\n]*)"), 1).alias("categories"),
        reviews.alias("reviews"),
        F.struct(
            _number(c, summary_line, "int").alias("total"),
            F.coalesce(F.regexp_extract(c, summary_line, 2).try_cast("int"), F.lit(0)).alias("downloaded"),
            F.coalesce(F.regexp_extract(c, summary_line, 3).try_cast("double"), F.lit(0.0)).alias("avg_rating"),
        ).alias("summary"),
    )

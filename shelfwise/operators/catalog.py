"""Catalog lookups, listings and review statistics.

Listings with a limit are written as ``orderBy(...).limit(n)``, which Spark
runs as a per-task top-n followed by one small merge; ranks are added after
the limit, over at most ``n`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.catalog import path_names


def with_rank(top: DataFrame, *order: Column) -> DataFrame:
    """Number the rows of an already limited result from 1 in ``order``."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def lookup_products(products: DataFrame, keys: DataFrame, key_col: str = "asin") -> DataFrame:
    """Products whose ``key_col`` equals one of the keys exactly."""
    wanted = keys.select(F.col(keys.columns[0]).alias(key_col)).filter(F.col(key_col).isNotNull()).distinct()
    return products.join(wanted, key_col, "left_semi")


def products_in_group(products: DataFrame, group: str = "Book", n: int = 100) -> DataFrame:
    """The first ``n`` products of a group by id."""
    return (
        products.filter(F.col("product_group") == group)
        .select("id", "asin", "title")
        .orderBy("id")
        .limit(n)
    )


def reviews_in_month(reviews: DataFrame, year: int, month: int) -> DataFrame:
    """Reviews dated in the half-open month [first day, first day of next month)."""
    start = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    return reviews.filter((F.col("review_date") >= start) & (F.col("review_date") < F.add_months(start, 1)))


def similar_item_edges(products: DataFrame) -> DataFrame:
    """``(asin, position, similar_asin)`` for every stated similar product, from 1."""
    return products.select("asin", F.posexplode("similar").alias("pos", "similar_asin")).select(
        "asin", (F.col("pos") + 1).alias("position"), "similar_asin"
    )


def category_paths(products: DataFrame) -> DataFrame:
    """``(asin, position, path)``: each category path rendered as ``A/B/C``."""
    return products.select("asin", F.posexplode("categories").alias("pos", "raw")).select(
        "asin",
        (F.col("pos") + 1).alias("position"),
        F.array_join(path_names(F.col("raw")), "/").alias("path"),
    )


def product_groups(products: DataFrame) -> DataFrame:
    return products.select("product_group").filter(F.col("product_group").isNotNull()).distinct()


def distinct_reviewers(products: DataFrame) -> DataFrame:
    """Reviewers of embedded reviews with their number of reviews.  The count
    is combined per task first, so a prolific reviewer does not skew it."""
    reviews = products.select(F.explode("reviews.customer").alias("customer"))
    return reviews.filter(F.col("customer").isNotNull()).groupBy("customer").agg(
        F.count(F.lit(1)).alias("reviews")
    )


def review_counts(products: DataFrame) -> DataFrame:
    """Exact reviews per product.  Product ids are unique and a product's
    reviews live in its own row, so this is a per-row size: no shuffle."""
    return products.select(
        F.col("id").alias("product_id"), F.size("reviews").cast("bigint").alias("reviews")
    ).filter(F.col("reviews") > 0)


def top_rated(products: DataFrame, n: int = 100) -> DataFrame:
    rated = products.filter(F.col("summary.avg_rating").isNotNull()).select(
        "id", "asin", F.col("summary.avg_rating").alias("avg_rating")
    )
    order = (F.col("avg_rating").desc(), F.col("id"))
    return with_rank(rated.orderBy(*order).limit(n), *order).select("rank", "id", "asin", "avg_rating")


def most_popular(products: DataFrame, n: int = 100) -> DataFrame:
    counted = products.filter(F.col("summary.total").isNotNull()).select(
        "id", "asin", F.col("summary.total").alias("total")
    )
    order = (F.col("total").desc(), F.col("id"))
    return with_rank(counted.orderBy(*order).limit(n), *order).select("rank", "id", "asin", "total")


def top_reviewed(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most counted reviews (not the largest ids)."""
    order = (F.col("reviews").desc(), F.col("product_id"))
    return with_rank(counts.orderBy(*order).limit(k), *order).select("rank", "product_id", "reviews")


def list_rows(df: DataFrame, key: str, n: int = 100) -> DataFrame:
    return df.orderBy(key).limit(n)


def top_by_votes(reviews: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Rank ``key`` values by summed votes (then key); ``reviews`` counts rows."""
    totals = reviews.groupBy(key).agg(
        F.sum("votes").cast("bigint").alias("votes"), F.count(F.lit(1)).alias("reviews")
    )
    order = (F.col("votes").desc(), F.col(key))
    return with_rank(totals.orderBy(*order).limit(k), *order).select("rank", key, "votes", "reviews")

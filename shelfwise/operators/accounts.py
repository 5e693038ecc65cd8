"""Customers and the reviewer ids mapped to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_IDS = 10


def customer_reviewer_ids(customers: DataFrame, accounts: DataFrame, max_ids: int = MAX_IDS) -> DataFrame:
    """Every customer with up to ``max_ids`` smallest reviewer ids, the first of
    them and the count of all its ids; customers without ids keep an empty list.

    ``customer_number`` is a whole number stored as a double and matches the
    customer number numerically.  The per-customer cut is a literal top-k (a
    partial limit before the shuffle), so only the short list is collected
    however many ids share a number.
    """
    mapped = accounts.filter(F.col("customer_number").isNotNull()).select("reviewer_id", "customer_number")
    w = Window.partitionBy("customer_number").orderBy("reviewer_id")
    firsts = (
        mapped.withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") <= max_ids)
        .groupBy("customer_number")
        .agg(F.sort_array(F.collect_list("reviewer_id")).alias("reviewer_ids"))
    )
    counts = mapped.groupBy("customer_number").agg(F.count(F.lit(1)).alias("n_reviewer_ids"))
    per_number = firsts.join(counts, "customer_number")
    joined = customers.select("number").join(
        per_number, customers["number"].cast("double") == per_number["customer_number"], "left"
    )
    return joined.select(
        "number",
        F.coalesce(F.col("reviewer_ids"), F.array().cast("array<string>")).alias("reviewer_ids"),
        F.element_at(F.col("reviewer_ids"), 1).alias("first_reviewer_id"),
        F.coalesce(F.col("n_reviewer_ids"), F.lit(0)).cast("bigint").alias("n_reviewer_ids"),
    )


def reviews_with_customer(reviews: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each review with its customer number, 0 when the reviewer is unmapped."""
    mapping = accounts.select(F.col("reviewer_id").alias("customer"), "customer_number")
    return reviews.join(mapping, "customer", "left").select(
        "product_id",
        "customer",
        "review_date",
        "rating",
        F.coalesce(F.col("customer_number").cast("bigint"), F.lit(0).cast("bigint")).alias("customer_number"),
    )

"""Factorization jobs over the catalog reviews and the reviewer accounts."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import als
from shelfwise.operators.accounts import customer_reviewer_ids
from shelfwise.session import cut_lineage, fresh_dir
from shelfwise.sources.catalog import flat_reviews
from shelfwise.sources.tables import current_version_path, new_version_path, read_table, write_report
from shelfwise.sources.textfiles import export_ratings

log = logging.getLogger(__name__)

HOLDOUT_CUTOFF = dt.date(2026, 6, 1)
SERVING_CUTOFF = dt.date(2026, 5, 1)


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat reviews of the catalog with parsed dates."""
    return flat_reviews(read_table(spark, tables_dir, "products"))


def catalog_ratings(flat: DataFrame) -> DataFrame:
    """One explicit rating per (customer, asin): reviews rated 1 to 5,
    averaged over repeats."""
    return (
        flat.filter(F.col("customer").isNotNull() & F.col("rating").between(1, 5))
        .groupBy("customer", "asin")
        .agg(F.avg(F.col("rating").cast("double")).alias("rating"))
    )


def build_id_map(spark: SparkSession, tables_dir: str, column: str = "customer", map_path: str | None = None) -> DataFrame:
    """Dense ids for the reviewers (or asins) of the catalog reviews, saved as text."""
    id_map = als.build_id_map(reviews(spark, tables_dir), column)
    als.save_id_map(id_map, map_path or fresh_dir(spark, f"id-map-{column}"))
    return id_map


def encode_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review rating with dense integer customer and asin ids."""
    flat = reviews(spark, tables_dir)
    ratings = flat.select("customer", "asin", F.col("rating").cast("double").alias("rating"))
    users = als.build_id_map(flat, "customer")
    items = als.build_id_map(flat, "asin")
    return als.encode_ratings(ratings, users, items).select("user_id", "item_id", "rating")


def id_map_roundtrip(spark: SparkSession, tables_dir: str, map_path: str | None = None) -> DataFrame:
    """Save the reviewer-id map as ``key,id`` lines and load it back."""
    path = map_path or fresh_dir(spark, "reviewer-id-map")
    als.save_id_map(als.build_id_map(read_table(spark, tables_dir, "customer_accounts"), "reviewer_id"), path)
    return als.load_id_map(spark, path)


def catalog_als_recommendations(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Fit explicit factors on averaged 1-5 ratings and recommend ten asins per
    reviewer.  Exports the ratings, saves both id maps and the model, and logs
    the training mean squared error."""
    root = output_root or fresh_dir(spark, "catalog-als")
    flat = reviews(spark, tables_dir)
    export_ratings(flat, f"{root}/ratings-export")
    return als.recommend_from(fit_and_publish(flat, root), spark)


def fit_and_publish(flat: DataFrame, root: str) -> str:
    """Fit explicit factors on flat reviews and publish them under ``root/served``;
    also saves the id maps as text and reports the training error."""
    spark = flat.sparkSession
    ratings = cut_lineage(catalog_ratings(flat))
    users = cut_lineage(als.build_id_map(ratings, "customer"))
    items = cut_lineage(als.build_id_map(ratings, "asin"))
    als.save_id_map(users, f"{root}/customer-ids")
    als.save_id_map(items, f"{root}/asin-ids")
    encoded = cut_lineage(als.encode_ratings(ratings, users, items), "encoded-ratings")
    model = als.fit_als(encoded)
    mse = als.mean_squared_error(model, encoded)
    log.info("training mean squared error: %s", mse)
    write_report(spark, f"{root}/report", training_mse=mse)
    return als.publish_model(model, users, items, f"{root}/served")


def saved_model(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest model published under ``root``, if there is one."""
    try:
        return current_version_path(spark, f"{root}/served")
    except FileNotFoundError:
        return None


def serve_factor_model(
    spark: SparkSession, tables_dir: str, cutoff: dt.date = SERVING_CUTOFF, model_root: str | None = None, n: int = als.TOP_N
) -> DataFrame:
    """Ten asins for every customer with a review from ``cutoff`` on, from the
    model saved under ``model_root``: ``customer, rank, status, asin, score``.

    Only when there is no model yet, one is fitted on the reviews before
    ``cutoff`` and saved there.  A customer the model does not know gets one row
    with the status ``no such user`` and rank 0.
    """
    root = model_root or fresh_dir(spark, "factor-model")
    flat = reviews(spark, tables_dir)
    path = saved_model(spark, root) or fit_and_publish(flat.where(F.col("review_date") < F.lit(cutoff)), root)
    asking = flat.where((F.col("review_date") >= F.lit(cutoff)) & F.col("customer").isNotNull()).select("customer").distinct()
    found = asking.join(als.recommend_from(path, spark, asking, n), "customer", "left")
    return found.select(
        "customer",
        F.coalesce("rank", F.lit(0)).alias("rank"),
        F.when(F.col("rank").isNull(), "no such user").otherwise("found").alias("status"),
        "asin",
        "score",
    )


def customer_recommendations(
    spark: SparkSession, tables_dir: str, model_root: str | None = None, n: int = als.TOP_N
) -> DataFrame:
    """Ten asins for every registered customer, served through the customer's
    first reviewer id: ``(number, reviewer_id, status, asin, score, rank)``.

    Answers come from the model saved under ``model_root``; one is fitted on all
    reviews and saved there when there is none.  Status is ``ok`` with up to
    ``n`` rows, ``unknown user`` when the reviewer id has no ratings in the
    model, or ``no reviewer id`` for customers without a mapped reviewer.
    """
    root = model_root or fresh_dir(spark, "factor-model")
    path = saved_model(spark, root) or fit_and_publish(reviews(spark, tables_dir), root)
    ids = customer_reviewer_ids(read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "customer_accounts"))
    firsts = cut_lineage(ids.select("number", F.col("first_reviewer_id").alias("reviewer_id")), "first-reviewers")
    found = als.recommend_from(path, spark, firsts.select(F.col("reviewer_id").alias("customer")), n)
    served = firsts.join(found.withColumnRenamed("customer", "reviewer_id"), "reviewer_id", "left")
    status = F.when(F.col("reviewer_id").isNull(), "no reviewer id").when(F.col("rank").isNull(), "unknown user").otherwise("ok")
    return served.select("number", "reviewer_id", status.alias("status"), "asin", "score", "rank")


def als_implicit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implicit factors of who reviewed which product group (0/1 feedback)."""
    prods = read_table(spark, tables_dir, "products")
    groups = prods.select("id", "product_group").filter(F.col("product_group").isNotNull() & (F.col("product_group") != ""))
    flat = reviews(spark, tables_dir).filter(F.col("customer").isNotNull())
    feedback = (
        flat.join(groups, flat["product_id"] == groups["id"])
        .select(F.col("customer").alias("user"), F.col("product_group").alias("item"))
        .distinct()
        .withColumn("rating", F.lit(1.0))
    )
    feedback = cut_lineage(feedback)
    users = als.build_id_map(feedback, "user")
    items = als.build_id_map(feedback, "item")
    encoded = als.encode_ratings(feedback, users, items, "user", "item")
    model = als.fit_als(encoded, implicit=True)
    mse = als.mean_squared_error(model, encoded)
    log.info("implicit training mean squared error: %s", mse)
    write_report(spark, fresh_dir(spark, "implicit-report"), training_mse=mse)
    return model.transform(encoded).select("user", "item", "rating", F.col("prediction").cast("double").alias("prediction"))


def als_holdout_evaluation(
    spark: SparkSession, tables_dir: str, cutoff: dt.date = HOLDOUT_CUTOFF, model_path: str | None = None
) -> DataFrame:
    """Fit on pairs last reviewed before ``cutoff``, score the later pairs whose
    customer and asin were both seen in training, and log the test MSE.  The
    predictions come from the saved and reloaded model."""
    flat = reviews(spark, tables_dir).filter(
        F.col("review_date").isNotNull() & F.col("customer").isNotNull() & F.col("rating").isNotNull()
    )
    pairs = flat.groupBy("customer", "asin").agg(
        F.avg(F.col("rating").cast("double")).alias("rating"), F.max("review_date").alias("latest")
    )
    pairs = cut_lineage(pairs)
    train = pairs.filter(F.col("latest") < F.lit(cutoff))
    test = pairs.filter(F.col("latest") >= F.lit(cutoff))
    users = cut_lineage(als.build_id_map(train, "customer"))
    items = cut_lineage(als.build_id_map(train, "asin"))
    model = als.fit_als(als.encode_ratings(train, users, items))
    path = new_version_path(model_path or fresh_dir(spark, "holdout-model"))
    model.write().save(path)
    reloaded = ALSModel.load(path)
    scored = reloaded.transform(als.encode_ratings(test, users, items)).select(
        "customer", "asin", "rating", F.col("prediction").cast("double").alias("prediction")
    )
    mse = scored.agg(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).first()[0]
    log.info("hold-out mean squared error: %s", mse)
    write_report(spark, fresh_dir(spark, "holdout-report"), test_mse=mse if mse is not None else float("nan"))
    return scored


BUILD_ID_MAP_SQL = """
SELECT key, (row_number() OVER (ORDER BY key) - 1)::INTEGER AS id
FROM (SELECT DISTINCT r.customer AS key FROM (SELECT unnest(reviews) AS r FROM products) WHERE r.customer IS NOT NULL)"""
ID_MAP_ROUNDTRIP_SQL = """
SELECT key, (row_number() OVER (ORDER BY key) - 1)::INTEGER AS id
FROM (SELECT DISTINCT reviewer_id AS key FROM customer_accounts WHERE reviewer_id IS NOT NULL)"""
ENCODE_RATINGS_SQL = """
WITH flat AS (SELECT r.customer AS customer, asin, r.rating::DOUBLE AS rating FROM (SELECT asin, unnest(reviews) AS r FROM products)),
users AS (SELECT key, (row_number() OVER (ORDER BY key) - 1)::INTEGER AS id FROM (SELECT DISTINCT customer AS key FROM flat WHERE customer IS NOT NULL)),
items AS (SELECT key, (row_number() OVER (ORDER BY key) - 1)::INTEGER AS id FROM (SELECT DISTINCT asin AS key FROM flat WHERE asin IS NOT NULL))
SELECT u.id AS user_id, i.id AS item_id, f.rating FROM flat f JOIN users u ON u.key = f.customer JOIN items i ON i.key = f.asin"""

"""Catalog, customer and trend jobs over ``products``, ``customers`` and
``customer_accounts``.

The ``*_SQL`` constants state the exact results in SQL (DuckDB dialect) over
the raw tables, for the test suite.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import accounts as acc
from shelfwise.operators import catalog as cat
from shelfwise.operators import trends
from shelfwise.session import fresh_dir
from shelfwise.sources.catalog import FLAT_REVIEW_COLUMNS, flat_reviews
from shelfwise.sources.tables import publish_version, read_table, write_report

log = logging.getLogger(__name__)

DEFAULT_YEAR = 2026
DEFAULT_MONTH = 3


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw product catalog table."""
    return read_table(spark, tables_dir, "products")


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat reviews of the catalog with parsed dates."""
    return flat_reviews(products(spark, tables_dir))


def load_product_catalog(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the catalog unchanged and its flat reviews partitioned by review
    month; report how many reviews had unreadable dates."""
    root = output_root or fresh_dir(spark, "catalog")
    prods = products(spark, tables_dir)
    publish_version(prods, f"{root}/products")
    flat = flat_reviews(prods).withColumn("review_month", F.date_format("review_date", "yyyy-MM"))
    written = spark.read.parquet(publish_version(flat, f"{root}/reviews", ["review_month"]))
    bad_dates = written.filter(F.col("review_date").isNull()).count()
    log.info("catalog load: %d reviews with unreadable dates", bad_dates)
    write_report(spark, f"{root}/report", unreadable_dates=bad_dates, reviews=written.count())
    return written.select(*FLAT_REVIEW_COLUMNS)


def lookup_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows for the asins named by requests."""
    keys = read_table(spark, tables_dir, "rec_requests").select("item")
    found = cat.lookup_products(products(spark, tables_dir), keys)
    return found.select("id", "asin", "title", "product_group", "salesrank")


def products_in_group(spark: SparkSession, tables_dir: str, group: str = "Book", n: int = 100) -> DataFrame:
    """The first products of one group by id."""
    return cat.products_in_group(products(spark, tables_dir), group, n)


def reviews_in_month(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Reviews dated within one calendar month."""
    return cat.reviews_in_month(reviews(spark, tables_dir), year, month)


def similar_item_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stated similar products as ordered edges."""
    return cat.similar_item_edges(products(spark, tables_dir))


def category_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category paths rendered as names joined by slashes."""
    return cat.category_paths(products(spark, tables_dir))


def product_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct product groups."""
    return cat.product_groups(products(spark, tables_dir))


def distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers of embedded reviews with their review counts."""
    return cat.distinct_reviewers(products(spark, tables_dir))


def review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact review count per product."""
    return cat.review_counts(products(spark, tables_dir))


def top_rated(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Products with the highest stored average rating."""
    return cat.top_rated(products(spark, tables_dir), n)


def most_popular(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Products with the largest stored review total."""
    return cat.most_popular(products(spark, tables_dir), n)


def top_reviewed(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Products with the most counted reviews."""
    return cat.top_reviewed(cat.review_counts(products(spark, tables_dir)), k)


def list_customers(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first customers by number."""
    customers = read_table(spark, tables_dir, "customers")
    return cat.list_rows(customers, "number", n).select("number", "given_name", "surname", "email_address")


def customer_reviewer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer with its first reviewer ids."""
    return acc.customer_reviewer_ids(
        read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "customer_accounts")
    )


def reviews_with_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review with the reviewer's customer number, 0 when unmapped."""
    return acc.reviews_with_customer(reviews(spark, tables_dir), read_table(spark, tables_dir, "customer_accounts"))


def heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with at least 0.1% of all reviews, by count-min sketch."""
    return trends.heavy_hitters(reviews(spark, tables_dir), "product_id")


def trending_products(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Heavy hitters of one month, each review weighing one plus its votes."""
    month_reviews = cat.reviews_in_month(reviews(spark, tables_dir), year, month)
    return trends.heavy_hitters(month_reviews, "product_id", F.lit(1) + F.coalesce(F.col("votes"), F.lit(0)))


def monthly_trending_report(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Trending heavy hitters of every month in one pass; written by month."""
    dated = reviews(spark, tables_dir).filter(F.col("review_date").isNotNull()).withColumn(
        "month", F.trunc("review_date", "month")
    )
    report = trends.heavy_hitters(
        dated, "product_id", F.lit(1) + F.coalesce(F.col("votes"), F.lit(0)), groups=["month"]
    )
    root = output_path or fresh_dir(spark, "monthly-trending")
    return spark.read.parquet(publish_version(report, root, ["month"])).select("month", "product_id", "estimate")


def trending_products_exact(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """One month's products ranked by the votes their reviews received."""
    month_reviews = cat.reviews_in_month(reviews(spark, tables_dir), year, month)
    return cat.top_by_votes(month_reviews, "product_id")


def trending_customers(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """One month's reviewers ranked by the votes their reviews received."""
    month_reviews = cat.reviews_in_month(reviews(spark, tables_dir), year, month)
    return cat.top_by_votes(month_reviews, "customer")


# --------------------------------------------------------------------------- #
# The same results in SQL (DuckDB dialect)
# --------------------------------------------------------------------------- #

FLAT_REVIEWS_CTE = """
flat AS (
  SELECT id AS product_id, asin, r.customer AS customer,
         try_strptime(r.date, '%Y-%m-%d')::DATE AS review_date,
         r.rating AS rating, r.votes::BIGINT AS votes, r.helpful::BIGINT AS helpful
  FROM (SELECT id, asin, unnest(reviews) AS r FROM products)
)"""

MONTH_CTE = """
month_reviews AS (
  SELECT * FROM flat WHERE review_date >= DATE '2026-03-01' AND review_date < DATE '2026-04-01'
)"""

LOAD_PRODUCT_CATALOG_SQL = f"WITH {FLAT_REVIEWS_CTE} SELECT * FROM flat"
REVIEWS_IN_MONTH_SQL = f"WITH {FLAT_REVIEWS_CTE},{MONTH_CTE} SELECT * FROM month_reviews"
LOOKUP_PRODUCTS_SQL = """
SELECT id, asin, title, product_group, salesrank FROM products
WHERE asin IN (SELECT item FROM rec_requests WHERE item IS NOT NULL)"""
PRODUCTS_IN_GROUP_SQL = "SELECT id, asin, title FROM products WHERE product_group = 'Book' ORDER BY id LIMIT 100"
SIMILAR_ITEM_EDGES_SQL = """
SELECT asin, generate_subscripts("similar", 1) AS position, unnest("similar") AS similar_asin FROM products"""
CATEGORY_PATHS_SQL = r"""
SELECT asin, position,
       array_to_string(list_transform(list_filter(string_split(raw, '|'), lambda p: p <> ''),
                       lambda p: regexp_replace(p, '\[[^\[]*$', '')), '/') AS path
FROM (SELECT asin, generate_subscripts(categories, 1) AS position, unnest(categories) AS raw FROM products)"""
PRODUCT_GROUPS_SQL = "SELECT DISTINCT product_group FROM products WHERE product_group IS NOT NULL"
DISTINCT_REVIEWERS_SQL = """
SELECT customer, count(*) AS reviews FROM (SELECT unnest(reviews).customer AS customer FROM products)
WHERE customer IS NOT NULL GROUP BY customer"""
REVIEW_COUNTS_SQL = f"WITH {FLAT_REVIEWS_CTE} SELECT product_id, count(*) AS reviews FROM flat GROUP BY product_id"
TOP_RATED_SQL = """
SELECT row_number() OVER (ORDER BY summary.avg_rating DESC, id) AS rank, id, asin, summary.avg_rating AS avg_rating
FROM products WHERE summary.avg_rating IS NOT NULL ORDER BY summary.avg_rating DESC, id LIMIT 100"""
MOST_POPULAR_SQL = """
SELECT row_number() OVER (ORDER BY summary.total DESC, id) AS rank, id, asin, summary.total AS total
FROM products WHERE summary.total IS NOT NULL ORDER BY summary.total DESC, id LIMIT 100"""
TOP_REVIEWED_SQL = f"""WITH {FLAT_REVIEWS_CTE},
counts AS (SELECT product_id, count(*) AS reviews FROM flat GROUP BY product_id)
SELECT row_number() OVER (ORDER BY reviews DESC, product_id) AS rank, product_id, reviews
FROM counts ORDER BY reviews DESC, product_id LIMIT 10"""
LIST_CUSTOMERS_SQL = "SELECT number, given_name, surname, email_address FROM customers ORDER BY number LIMIT 100"
CUSTOMER_REVIEWER_IDS_SQL = """
WITH ids AS (
  SELECT customer_number, list(reviewer_id ORDER BY reviewer_id) AS all_ids, count(*) AS n
  FROM customer_accounts WHERE customer_number IS NOT NULL GROUP BY customer_number
)
SELECT c.number, coalesce(all_ids[1:10], []::VARCHAR[]) AS reviewer_ids, all_ids[1] AS first_reviewer_id,
       coalesce(n, 0) AS n_reviewer_ids
FROM customers c LEFT JOIN ids ON c.number::DOUBLE = ids.customer_number"""
REVIEWS_WITH_CUSTOMER_SQL = f"""WITH {FLAT_REVIEWS_CTE}
SELECT f.product_id, f.customer, f.review_date, f.rating, coalesce(a.customer_number::BIGINT, 0) AS customer_number
FROM flat f LEFT JOIN customer_accounts a ON a.reviewer_id = f.customer"""
TRENDING_PRODUCTS_EXACT_SQL = f"""WITH {FLAT_REVIEWS_CTE},{MONTH_CTE},
t AS (SELECT product_id, sum(votes) AS votes, count(*) AS reviews FROM month_reviews GROUP BY product_id)
SELECT row_number() OVER (ORDER BY votes DESC, product_id) AS rank, product_id, votes, reviews
FROM t ORDER BY votes DESC, product_id LIMIT 10"""
TRENDING_CUSTOMERS_SQL = f"""WITH {FLAT_REVIEWS_CTE},{MONTH_CTE},
t AS (SELECT customer, sum(votes) AS votes, count(*) AS reviews FROM month_reviews GROUP BY customer)
SELECT row_number() OVER (ORDER BY votes DESC, customer) AS rank, customer, votes, reviews
FROM t ORDER BY votes DESC, customer LIMIT 10"""

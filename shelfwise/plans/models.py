"""Classifier comparison on the student table, clustering, itemsets, topics
and item content features.

``*_SQL`` constants state exact results in SQL (DuckDB) where the result is
fixed; fitted models whose values depend on the optimizer only obey laws,
which the test suite checks instead.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import features as feat
from shelfwise.operators import models as mdl
from shelfwise.operators.cooccurrence import select_actions
from shelfwise.session import cut_lineage, fresh_dir
from shelfwise.sources.tables import new_version_path, publish_version, read_table, union_datasets, write_report
from shelfwise.sources.textfiles import export_item_features_tsv

log = logging.getLogger(__name__)

LABEL = "g3"


# --------------------------------------------------------------------------- #
# Student table: split, encode, labelled points, classifiers
# --------------------------------------------------------------------------- #


def students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw student table."""
    return read_table(spark, tables_dir, "student_records")


def split_dataset(spark: SparkSession, tables_dir: str, weights=(0.6, 0.4), seed: int = mdl.SEED) -> DataFrame:
    """Repeatable md5-based train/test split of the student table."""
    return mdl.split_dataset(students(spark, tables_dir), weights, seed)


def dictionary_encode(spark: SparkSession, tables_dir: str, dictionary_path: str | None = None) -> DataFrame:
    """Encode every categorical column; the per-column dictionaries are written
    (partitioned by column) for decoding later."""
    raw = students(spark, tables_dir)
    dictionaries = mdl.build_dictionaries(raw, mdl.string_columns(raw))
    publish_version(dictionaries, dictionary_path or fresh_dir(spark, "dictionaries"), ["column"])
    return mdl.dictionary_encode(raw, dictionaries)


def to_labeled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded student rows as (label, features)."""
    raw = students(spark, tables_dir)
    dictionaries = mdl.build_dictionaries(raw, mdl.string_columns(raw))
    return mdl.to_labeled_points(mdl.dictionary_encode(raw, dictionaries), LABEL)


def split_points(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Train and test labelled points: split on the raw row, then encoded."""
    raw = students(spark, tables_dir)
    dictionaries = mdl.build_dictionaries(raw, mdl.string_columns(raw))
    encoded = mdl.dictionary_encode(mdl.split_dataset(raw), dictionaries)
    label_and_features = encoded.select(
        F.col(LABEL).cast("double").alias("label"),
        F.array(*[F.col(c).cast("double") for c in raw.columns if c != LABEL]).alias("features"),
        "split",
    )
    points = cut_lineage(label_and_features)
    return points.filter(F.col("split") == "train").drop("split"), points.filter(F.col("split") == "test").drop("split")


def naive_bayes(spark: SparkSession, tables_dir: str, smoothing: float = 0.5) -> DataFrame:
    """Naive Bayes predictions for the test split."""
    train, test = split_points(spark, tables_dir)
    labels, model = mdl.fit_naive_bayes(train, smoothing)
    return mdl.classify(model, labels, test)


def prediction_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, mean error and RMSE of the naive Bayes test predictions."""
    return mdl.prediction_metrics(naive_bayes(spark, tables_dir))


def tree_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gini tree predictions for the test split."""
    train, test = split_points(spark, tables_dir)
    labels, model = mdl.fit_tree_classifier(train)
    return mdl.classify(model, labels, test)


def tree_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variance tree predictions for the test split."""
    train, test = split_points(spark, tables_dir)
    return mdl.regress(mdl.fit_tree_regressor(train), test)


def compare_models(
    train: DataFrame, test: DataFrame, models: Sequence[str] = ("naive_bayes", "tree_classifier", "tree_regressor")
) -> DataFrame:
    """Fit each model on ``label, features`` of ``train`` and measure it on both
    splits: ``(model, split, rows, accuracy, mean_error, rmse)``.  Features are
    arrays or sparse vectors.  An empty split gives no rows."""
    parts = []
    for name in models:
        if name == "tree_regressor":
            fitted = mdl.fit_tree_regressor(train)
            predict = lambda points, fitted=fitted: mdl.regress(fitted, points)
        else:
            labels, fitted = (mdl.fit_naive_bayes if name == "naive_bayes" else mdl.fit_tree_classifier)(train)
            predict = lambda points, labels=labels, fitted=fitted: mdl.classify(fitted, labels, points)
        for split, points in (("train", train), ("test", test)):
            parts.append(predict(points).select("label", "prediction", F.lit(name).alias("model"), F.lit(split).alias("split")))
    return mdl.prediction_metrics(union_datasets(*parts), by=["model", "split"])


def write_comparison(report: DataFrame, root: str) -> None:
    """Write a model comparison as a headed CSV of seven columns: the model,
    then the three metrics on train and on test."""
    wide = report.groupBy("model").agg(
        *[
            F.max(F.when(F.col("split") == split, F.col(m))).alias(f"{split}_{m}")
            for split in ("train", "test")
            for m in ("accuracy", "mean_error", "rmse")
        ]
    )
    wide.coalesce(1).write.option("header", True).csv(new_version_path(root))


def student_model_comparison(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Accuracy, mean error and RMSE of three models on the student table, one
    row per (model, split); also written as CSV."""
    report = cut_lineage(compare_models(*split_points(spark, tables_dir)).drop("rows"), "comparison")
    write_comparison(report, report_path or fresh_dir(spark, "model-comparison"))
    return report


def compare_on_files(spark: SparkSession, paths: Sequence[str], num_features: int, report_path: str | None = None) -> DataFrame:
    """Compare naive Bayes and a regression tree on the joined lines of LIBSVM
    files, whose vectors stay sparse.  A line's text decides its split, so
    repeated lines never stand on both sides, and a folder's partition columns
    have no say in it."""
    lines = mdl.split_dataset(spark.read.text(list(paths)).filter(F.trim("value") != "").select("value"))
    root = fresh_dir(spark, "split-lines")
    points = []
    for split in ("train", "test"):
        lines.filter(F.col("split") == split).select("value").write.text(f"{root}/{split}")
        points.append(spark.read.format("libsvm").option("numFeatures", num_features).load(f"{root}/{split}"))
    report = compare_models(*points, models=("naive_bayes", "tree_regressor")).withColumnRenamed("rows", "n_rows")
    report = cut_lineage(report, "comparison")
    write_comparison(report, report_path or fresh_dir(spark, "model-comparison"))
    return report


def smoothing_sweep(spark: SparkSession, tables_dir: str, steps: int = 100, report_path: str | None = None) -> DataFrame:
    """Naive Bayes metrics for smoothing i/steps; written as headed CSV."""
    train, test = split_points(spark, tables_dir)
    sweep = mdl.naive_bayes_sweep(train, test, steps)
    path = new_version_path(report_path or fresh_dir(spark, "smoothing-sweep"))
    sweep.coalesce(1).write.option("header", True).csv(path)
    return spark.read.option("header", True).schema(sweep.schema).csv(path)


# --------------------------------------------------------------------------- #
# Clustering, itemsets and topics
# --------------------------------------------------------------------------- #


def kmeans_points(spark: SparkSession, tables_dir: str, k: int = 3, max_iter: int = 20) -> DataFrame:
    """Cluster embedding vectors; skips null or short vectors; logs the cost."""
    emb = read_table(spark, tables_dir, "embeddings")
    dim = emb.agg(F.max(F.size("embedding"))).first()[0] or 0
    points = emb.filter(
        (F.size("embedding") == dim) & F.forall("embedding", lambda x: x.isNotNull())
    ).select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("features"))
    points = cut_lineage(points)
    model = mdl.fit_kmeans(points, k, max_iter)
    assigned = mdl.assign_clusters(model, points, "vec_id")
    log.info("k-means within-set sum of squared errors: %s", model.summary.trainingCost)
    write_report(spark, fresh_dir(spark, "kmeans-report"), within_set_sse=model.summary.trainingCost)
    return assigned


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.05) -> DataFrame:
    """Itemsets of two or more items bought together by enough users."""
    actions, _ = select_actions(read_table(spark, tables_dir, "action_events"))
    baskets = actions.filter(F.col("action") == "purchase").select(F.col("user").alias("basket"), F.col("target").alias("item"))
    # The itemset search runs several jobs over the baskets; derive them once.
    return mdl.frequent_itemsets(cut_lineage(baskets.distinct()), min_support)


def tokenize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document tokens for topic modelling."""
    return feat.tokenize_corpus(read_table(spark, tables_dir, "documents"))


def text_topics(spark: SparkSession, tables_dir: str, k: int = 5, n: int = 5) -> DataFrame:
    """Each topic's heaviest hash buckets with the corpus terms in them."""
    tokens = cut_lineage(feat.tokenize_corpus(read_table(spark, tables_dir, "documents")))
    tf, model = mdl.fit_topics(tokens, k, feat.CORPUS_BUCKETS)
    return mdl.top_topic_terms(tf, model, tokens, n)


# --------------------------------------------------------------------------- #
# Item content features
# --------------------------------------------------------------------------- #


def export_item_features(spark: SparkSession, tables_dir: str, export_path: str | None = None) -> DataFrame:
    """Six flat columns per product, also written as headed TSV with quoting off."""
    rows = feat.export_item_features(read_table(spark, tables_dir, "products"))
    export_item_features_tsv(rows, new_version_path(export_path or fresh_dir(spark, "item-features")))
    return rows


def item_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content terms per item from title, group and categories."""
    return feat.item_terms(feat.export_item_features(read_table(spark, tables_dir, "products")))


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero hashed term counts per item."""
    return feat.hashed_term_counts(item_terms(spark, tables_dir))


def item_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1,026-value content vectors per item."""
    return feat.item_vectors(feat.export_item_features(read_table(spark, tables_dir, "products")))


def content_clusters(spark: SparkSession, tables_dir: str, k: int = 10, max_iter: int = 20, report_path: str | None = None) -> DataFrame:
    """Train k-means on a 10% split of the item vectors and assign every item.
    Centres and the training cost are written beside the assignments."""
    vectors = feat.item_vectors(feat.export_item_features(read_table(spark, tables_dir, "products")))
    hashed = mdl.split_dataset(
        vectors, (0.1, 0.7, 0.2), 42, [F.col("asin"), F.array_join(F.col("features").cast("array<string>"), "|")]
    )
    hashed = cut_lineage(hashed.select("asin", "features", "split"))
    model = mdl.fit_kmeans(hashed.filter(F.col("split") == "train"), k, max_iter)
    path = new_version_path(report_path or fresh_dir(spark, "content-clusters"))
    mdl.centres_table(model, spark).write.parquet(f"{path}/centres")
    spark.createDataFrame([(float(model.summary.trainingCost),)], "training_cost double").write.parquet(f"{path}/cost")
    return mdl.assign_clusters(model, hashed, "asin")


# --------------------------------------------------------------------------- #
# The same results in SQL (DuckDB dialect)
# --------------------------------------------------------------------------- #

STUDENT_COLUMNS = [
    "subject", "school", "sex", "age", "address", "famsize", "pstatus", "medu", "fedu", "mjob", "fjob",
    "reason", "guardian", "traveltime", "studytime", "failures", "schoolsup", "famsup", "paid", "activities",
    "nursery", "higher", "internet", "romantic", "famrel", "freetime", "goout", "dalc", "walc", "health",
    "absences", "g1", "g2", "g3",
]
STUDENT_CATEGORICAL = [
    "subject", "school", "sex", "address", "famsize", "pstatus", "mjob", "fjob", "reason", "guardian",
    "schoolsup", "famsup", "paid", "activities", "nursery", "higher", "internet", "romantic",
]
_FEATURES = [c for c in STUDENT_COLUMNS if c != LABEL]


def _encoded_select(source: str, extra: str = "") -> str:
    cols = [
        f"(dense_rank() OVER (ORDER BY {c}) - 1)::INTEGER AS {c}" if c in STUDENT_CATEGORICAL else c
        for c in STUDENT_COLUMNS
    ]
    return f"SELECT {', '.join(cols)}{extra} FROM {source}"


_SPLIT_EXPR = (
    "CASE WHEN ('0x' || substr(md5(concat_ws('|', '11', "
    + ", ".join(STUDENT_COLUMNS)
    + ")), 1, 15))::UBIGINT::DOUBLE / 1152921504606846976.0 < 0.6 THEN 'train' ELSE 'test' END"
)

SPLIT_DATASET_SQL = f"SELECT *, {_SPLIT_EXPR} AS split FROM student_records"
DICTIONARY_ENCODE_SQL = _encoded_select("student_records")
TO_LABELED_POINTS_SQL = (
    f"SELECT g3::DOUBLE AS label, [{', '.join(c + '::DOUBLE' for c in _FEATURES)}] AS features "
    f"FROM ({_encoded_select('student_records')})"
)

_NB_CTE = f"""
enc AS ({_encoded_select(f"(SELECT *, {_SPLIT_EXPR} AS split FROM student_records)", ", split")}),
pts AS (
  SELECT row_number() OVER () AS rid, g3::DOUBLE AS label,
         [{', '.join(c + '::DOUBLE' for c in _FEATURES)}] AS features, split
  FROM enc
),
fx AS (SELECT rid, unnest(features) AS x, generate_subscripts(features, 1) AS j FROM pts),
cls AS (SELECT label AS c, count(*) AS n_c FROM pts WHERE split = 'train' GROUP BY 1),
tot AS (SELECT sum(n_c)::DOUBLE AS n, count(*)::DOUBLE AS k FROM cls),
sums AS (
  SELECT p.label AS c, fx.j, sum(fx.x) AS s_cj
  FROM fx JOIN pts p USING (rid) WHERE p.split = 'train' GROUP BY 1, 2
),
class_tot AS (SELECT c, sum(s_cj) AS s_c FROM sums GROUP BY c)"""


def _nb_predictions(lam: str, extra_keys: str = "", lam_source: str = "") -> str:
    return f"""
theta AS (
  SELECT {extra_keys} s.c, s.j, ln(s.s_cj + {lam}) - ln(t.s_c + {len(_FEATURES)} * {lam}) AS lt
  FROM sums s JOIN class_tot t USING (c) {lam_source}
),
prior AS (SELECT {extra_keys} c, ln(n_c + {lam}) - ln(n + k * {lam}) AS lp FROM cls CROSS JOIN tot {lam_source}),
scores AS (
  SELECT {extra_keys.replace('lam_i', 't.lam_i')} fx.rid, t.c, sum(fx.x * t.lt) AS sx
  FROM fx JOIN theta t ON t.j = fx.j GROUP BY ALL
),
best AS (
  SELECT * FROM (
    SELECT {extra_keys.replace('lam_i', 's.lam_i')} s.rid, s.c,
           row_number() OVER (PARTITION BY {extra_keys.replace('lam_i', 's.lam_i')} s.rid ORDER BY p.lp + s.sx DESC, s.c) AS r
    FROM scores s JOIN prior p ON p.c = s.c {'AND p.lam_i = s.lam_i' if extra_keys else ''}
  ) WHERE r = 1
)"""


NAIVE_BAYES_SQL = f"""WITH {_NB_CTE},{_nb_predictions('0.5')}
SELECT p.label, p.features, b.c AS prediction FROM pts p JOIN best b USING (rid) WHERE p.split = 'test'"""
PREDICTION_METRICS_SQL = f"""WITH {_NB_CTE},{_nb_predictions('0.5')},
preds AS (SELECT p.label, b.c AS prediction FROM pts p JOIN best b USING (rid) WHERE p.split = 'test')
SELECT count(*) AS rows, avg((label = prediction)::INTEGER::DOUBLE) AS accuracy,
       avg(label - prediction) AS mean_error, sqrt(avg((label - prediction) * (label - prediction))) AS rmse
FROM preds"""
SMOOTHING_SWEEP_SQL = f"""WITH {_NB_CTE},
grid AS (SELECT i AS lam_i, i / 100.0 AS lam FROM range(1, 101) t(i)),{_nb_predictions('g.lam', 'lam_i,', 'CROSS JOIN grid g')},
preds AS (SELECT b.lam_i, p.split, p.label, b.c AS prediction FROM pts p JOIN best b USING (rid)),
m AS (
  SELECT lam_i, split, avg((label = prediction)::INTEGER::DOUBLE) AS accuracy, avg(label - prediction) AS mean_error,
         sqrt(avg((label - prediction) * (label - prediction))) AS rmse
  FROM preds GROUP BY ALL
)
SELECT lam_i / 100.0 AS lambda,
       max(accuracy) FILTER (WHERE split = 'train') AS train_accuracy,
       max(mean_error) FILTER (WHERE split = 'train') AS train_mean_error,
       max(rmse) FILTER (WHERE split = 'train') AS train_rmse,
       max(accuracy) FILTER (WHERE split = 'test') AS test_accuracy,
       max(mean_error) FILTER (WHERE split = 'test') AS test_mean_error,
       max(rmse) FILTER (WHERE split = 'test') AS test_rmse
FROM m GROUP BY lam_i"""

_CATEGORY_TEXT = r"""array_to_string(flatten(list_transform(coalesce(categories, []::VARCHAR[]),
  lambda p: list_transform(list_filter(string_split(p, '|'), lambda x: x <> ''),
                           lambda x: regexp_replace(x, '\[[^\[]*$', '')))), '::')"""
EXPORT_ITEM_FEATURES_SQL = f"""
SELECT asin, title, product_group AS "group", salesrank, summary.avg_rating AS average_rating,
       {_CATEGORY_TEXT} AS categories
FROM products WHERE title IS NOT NULL"""
ITEM_TERMS_SQL = rf"""
WITH f AS ({EXPORT_ITEM_FEATURES_SQL})
SELECT asin, list_filter(
  flatten([string_split(regexp_replace(lower(title), '[^A-Za-z0-9_\s]+', '', 'g'), ' '),
           ["group"],
           list_transform(string_split(categories, '::'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))]),
  lambda t: t IS NOT NULL AND t <> '') AS terms
FROM f"""
TOKENIZE_CORPUS_SQL = r"""
SELECT doc_id, list_filter(regexp_split_to_array(lower(replace(replace(coalesce(text, ''), chr(13) || chr(10), ' '), chr(10), ' ')), '[ "'',.?!]+'),
                           lambda t: length(t) > 1) AS tokens
FROM documents"""

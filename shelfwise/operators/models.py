"""Dataset preparation, classifier comparison, clustering, itemsets and topics.

Model fitting uses ``pyspark.ml``; everything around it (encoding, splitting,
metrics, the naive Bayes smoothing sweep) is plain DataFrame work, so it runs
distributed and gives the same answer for any partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.ml.clustering import KMeans, LDA
from pyspark.ml.feature import HashingTF, VectorSlicer
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.numbering import number_rows
from shelfwise.session import cut_lineage

SEED = 11
MODEL_SEED = 7
SPLIT_NAMES = {2: ["train", "test"], 3: ["train", "validation", "test"]}
HEX_DIGITS = 15


# --------------------------------------------------------------------------- #
# Splitting, encoding, labelled points, metrics
# --------------------------------------------------------------------------- #


def split_fraction(seed: int, cols: Sequence[Column]) -> Column:
    """A uniform number in [0, 1) from the md5 of ``seed|v1|v2|...``.

    It depends only on the row's values, never on partitioning, so a split is
    repeatable anywhere (unlike ``randomSplit``).
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[c.cast("string") for c in cols])
    digits = F.substring(F.md5(text), 1, HEX_DIGITS)
    return F.conv(digits, 16, 10).cast("bigint").cast("double") / float(16**HEX_DIGITS)


def split_dataset(df: DataFrame, weights: Sequence[float] = (0.6, 0.4), seed: int = SEED, hash_cols: Sequence[Column] | None = None) -> DataFrame:
    """Add ``split``: the first part whose cumulative weight exceeds the row's
    hash fraction.  Repeated rows share a split."""
    names = SPLIT_NAMES.get(len(weights), [f"part{i}" for i in range(len(weights))])
    h = split_fraction(seed, hash_cols if hash_cols is not None else [F.col(c) for c in df.columns])
    total = 0.0
    expr = None
    for name, w in zip(names, weights):
        total += w
        cond = h < F.lit(total)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = expr.otherwise(F.lit(names[-1]))
    return df.withColumn("split", expr)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def build_dictionaries(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, value, code)``: per column, values in ascending binary order
    numbered from 0."""
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])).alias("p")
    ).select("p.column", "p.value").filter(F.col("value").isNotNull()).distinct()
    numbered = cut_lineage(number_rows(pairs, ["column", "value"], "n"), "dictionaries")
    first = numbered.groupBy("column").agg(F.min("n").alias("first"))
    return numbered.join(first, "column").select("column", "value", (F.col("n") - F.col("first")).cast("int").alias("code"))


def dictionary_encode(df: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Replace every dictionary column by its integer code; others unchanged."""
    dictionaries = cut_lineage(dictionaries, "dictionaries")
    coded = {r["column"] for r in dictionaries.select("column").distinct().collect()}
    out = df
    for c in df.columns:
        if c in coded:
            codes = dictionaries.filter(F.col("column") == c).select(F.col("value").alias(c), F.col("code").alias(f"__{c}"))
            out = out.join(codes, c, "left")
    return out.select(*[F.col(f"__{c}").alias(c) if c in coded else F.col(c) for c in df.columns])


def decode(codes: DataFrame, dictionaries: DataFrame, column: str) -> DataFrame:
    """Map a coded column back to its values; an unknown code becomes ''."""
    d = dictionaries.filter(F.col("column") == column).select(
        F.col("code").alias(column), F.col("value").alias("__value")
    )
    return codes.join(d, column, "left").withColumn(column, F.coalesce("__value", F.lit(""))).drop("__value")


def to_labeled_points(df: DataFrame, label: str | None = None) -> DataFrame:
    """``(label, features)``: the last column (or ``label``) as a double, the
    other columns in table order as an array of doubles."""
    label = label or df.columns[-1]
    feats = [c for c in df.columns if c != label]
    return df.select(
        F.col(label).cast("double").alias("label"),
        F.array(*[F.col(c).cast("double") for c in feats]).alias("features"),
    )


def prediction_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """Rows, exact-match accuracy, signed mean error and RMSE in one pass."""
    err = F.col(label) - F.col(prediction)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
        F.avg(err).alias("mean_error"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


# --------------------------------------------------------------------------- #
# Classifiers
# --------------------------------------------------------------------------- #


def label_index(train: DataFrame) -> DataFrame:
    """``(label, label_index)``: distinct train labels in ascending order, so
    index order equals label order and arg-max ties go to the smaller label."""
    labels = train.select("label").distinct()
    return labels.withColumn("label_index", (F.row_number().over(Window.orderBy("label")) - 1).cast("double"))


def with_vector(points: DataFrame) -> DataFrame:
    """Add ``vec``: the ``features``, an array or already a vector, as a vector."""
    is_array = isinstance(points.schema["features"].dataType, T.ArrayType)
    return points.withColumn("vec", array_to_vector("features") if is_array else F.col("features"))


def _indexed(df: DataFrame, labels: DataFrame) -> DataFrame:
    return with_vector(df.join(labels, "label", "left"))


def _map_back(pred: DataFrame, labels: DataFrame) -> DataFrame:
    back = labels.select(F.col("label_index").alias("prediction_index"), F.col("label").alias("prediction"))
    return pred.join(back, "prediction_index", "left")


def classify(model, labels: DataFrame, points: DataFrame) -> DataFrame:
    """Apply a fitted classifier to ``(label, features)`` and map predictions
    back to label values: ``(label, features, prediction)``."""
    pred = model.transform(with_vector(points))
    return _map_back(pred.select("label", "features", "prediction_index"), labels).select(
        "label", "features", "prediction"
    )


def fit_naive_bayes(train: DataFrame, smoothing: float = 0.5):
    labels = label_index(train)
    nb = NaiveBayes(
        smoothing=smoothing, modelType="multinomial", featuresCol="vec", labelCol="label_index",
        predictionCol="prediction_index",
    )
    return labels, nb.fit(_indexed(train, labels))


def fit_tree_classifier(train: DataFrame, max_depth: int = 5, max_bins: int = 32):
    labels = label_index(train)
    tree = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=max_bins, impurity="gini", featuresCol="vec", labelCol="label_index",
        predictionCol="prediction_index", seed=MODEL_SEED,
    )
    return labels, tree.fit(_indexed(train, labels))


def fit_tree_regressor(train: DataFrame, max_depth: int = 5, max_bins: int = 32):
    tree = DecisionTreeRegressor(
        maxDepth=max_depth, maxBins=max_bins, impurity="variance", featuresCol="vec", labelCol="label",
        predictionCol="prediction", seed=MODEL_SEED,
    )
    return tree.fit(with_vector(train))


def regress(model, points: DataFrame) -> DataFrame:
    pred = model.transform(with_vector(points))
    return pred.select("label", "features", "prediction")


def naive_bayes_sweep(train: DataFrame, test: DataFrame, steps: int = 100) -> DataFrame:
    """Naive Bayes metrics on train and test for smoothing ``i / steps``.

    The class statistics (one row per class) are aggregated once in Spark;
    every smoothing value's model is a closed form of them, a table of
    ``steps x classes x features`` numbers whose size is fixed by the
    parameters and the class count.  Points are then scored for all values at
    once per Arrow batch with one matrix product, and each task emits only
    partial metric sums, which Spark adds up per (value, split).
    """
    d = len(train.select("features").first()["features"])
    sums = train.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_c"),
        F.array(*[F.sum(F.col("features")[j]) for j in range(d)]).alias("s"),
    )
    classes = sorted((r["label"], r["n_c"], list(r["s"])) for r in sums.collect())
    labels = np.array([c[0] for c in classes], dtype=float)
    n_c = np.array([c[1] for c in classes], dtype=float)
    s_cj = np.array([c[2] for c in classes], dtype=float)
    n, k = n_c.sum(), len(classes)
    lams = np.arange(1, steps + 1, dtype=float) / steps
    prior = np.log(n_c[None, :] + lams[:, None]) - np.log(n + k * lams)[:, None]
    theta = np.log(s_cj[None, :, :] + lams[:, None, None]) - np.log(
        s_cj.sum(axis=1)[None, :, None] + d * lams[:, None, None]
    )

    def score(batches):
        import pandas as pd

        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy()).astype(float)
            y = pdf["label"].to_numpy(dtype=float)
            scores = np.einsum("nd,lcd->nlc", x, theta) + prior[None, :, :]
            pred = labels[np.argmax(scores, axis=2)]
            err = y[:, None] - pred
            for split in pdf["split"].unique():
                m = (pdf["split"] == split).to_numpy()
                e = err[m]
                yield pd.DataFrame(
                    {
                        "i": np.arange(1, steps + 1),
                        "split": split,
                        "rows": m.sum(),
                        "hits": (e == 0).sum(axis=0).astype(float),
                        "err": e.sum(axis=0),
                        "err2": (e * e).sum(axis=0),
                    }
                )

    points = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    partial = points.select("label", "features", "split").mapInPandas(
        score, "i long, split string, rows long, hits double, err double, err2 double"
    )
    metrics = partial.groupBy("i", "split").agg(
        (F.sum("hits") / F.sum("rows")).alias("accuracy"),
        (F.sum("err") / F.sum("rows")).alias("mean_error"),
        F.sqrt(F.sum("err2") / F.sum("rows")).alias("rmse"),
    )
    out = metrics.groupBy("i").agg(
        *[
            F.max(F.when(F.col("split") == s, F.col(m))).alias(f"{s}_{m}")
            for s in ("train", "test")
            for m in ("accuracy", "mean_error", "rmse")
        ]
    )
    return out.select((F.col("i") / F.lit(float(steps))).alias("lambda"), *[c for c in out.columns if c != "i"])


# --------------------------------------------------------------------------- #
# Clustering, itemsets, topics
# --------------------------------------------------------------------------- #


def fit_kmeans(points: DataFrame, k: int, max_iter: int = 20, seed: int = MODEL_SEED):
    """Fit k-means on ``features`` (array<double>)."""
    km = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="vec", predictionCol="cluster")
    return km.fit(with_vector(points))


def centres_table(model, spark) -> DataFrame:
    """``(cluster, centre)``; ``k`` rows, bounded by the model size."""
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster int, centre array<double>")


def assign_clusters(model, points: DataFrame, key: str) -> DataFrame:
    """``(key, cluster, sq_distance)``: every point's nearest centre and its
    squared distance to it."""
    assigned = model.transform(with_vector(points))
    centres = F.broadcast(centres_table(model, points.sparkSession))  # k rows
    joined = assigned.select(key, F.col("cluster").cast("int").alias("cluster"), "features").join(centres, "cluster")
    sq = F.aggregate(
        F.zip_with("features", "centre", lambda x, c: (x - c) * (x - c)), F.lit(0.0), lambda a, v: a + v
    )
    return joined.select(key, "cluster", sq.alias("sq_distance"))


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Itemsets of two or more items contained in at least ``min_support`` of
    the baskets: ``(items, freq)``.

    ``baskets`` is ``(basket, item)`` rows.  Only items frequent on their own
    can be in a frequent set, and there are at most ``1 / min_support`` times
    the mean basket size of them, so each basket is cut to its frequent items
    before it is collected: no basket list grows with the data.
    """
    pairs = baskets.select("basket", "item").distinct()
    n = pairs.select("basket").distinct().count()
    min_count = min_support * n
    frequent = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("c")).filter(F.col("c") >= min_count).select("item")
    kept = pairs.join(frequent, "item")
    lists = kept.groupBy("basket").agg(F.collect_list("item").alias("items"))
    n_lists = lists.count()
    if n_lists == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, freq bigint")
    # Counts are whole numbers, so any threshold just below ceil(min_count) is exact.
    support = max(math.ceil(min_count) - 0.5, 0.0) / n_lists
    model = FPGrowth(itemsCol="items", minSupport=min(support, 1.0), minConfidence=1.0).fit(lists)
    sets = model.freqItemsets.filter(F.size("items") > 1).filter(F.col("freq") >= min_count)
    return sets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq"))


def fit_topics(
    tokens: DataFrame, k: int = 5, buckets: int = 1 << 20, max_iter: int = 20, seed: int = MODEL_SEED, partitions: int = 32
):
    """Fit EM latent Dirichlet allocation on raw hashed term counts.

    The fit depends on how documents are dealt out, so they always go to the
    same ``partitions`` by their id, however many cores there are.
    """
    tf = HashingTF(inputCol="tokens", outputCol="counts", numFeatures=buckets)
    counts = tf.transform(tokens).select("doc_id", "counts").repartition(partitions, "doc_id").sortWithinPartitions("doc_id")
    lda = LDA(k=k, maxIter=max_iter, optimizer="em", seed=seed, featuresCol="counts")
    return tf, lda.fit(counts)


def top_topic_terms(tf: HashingTF, model, tokens: DataFrame, n: int = 5) -> DataFrame:
    """Per topic the ``n`` heaviest buckets (rank 1 heaviest, ties by bucket)
    with the sorted distinct corpus tokens that hash to each bucket.

    The weights are one number per topic and bucket, a size set by parameters.
    """
    weights = model.topicsMatrix().toArray()
    weights = weights / weights.sum(axis=0)
    rows = []
    for topic, column in enumerate(weights.T):
        heaviest = np.lexsort((np.arange(len(column)), -column))[:n]
        rows += [(topic, i + 1, int(bucket), float(column[bucket])) for i, bucket in enumerate(heaviest)]
    top = tokens.sparkSession.createDataFrame(rows, "topic int, rank int, bucket int, weight double")

    wanted = sorted({bucket for _, _, bucket, _ in rows})
    vocabulary = tokens.select(F.explode("tokens").alias("term")).distinct().withColumn("one", F.array("term"))
    hashed = tf.copy().setInputCol("one").setOutputCol("all").transform(vocabulary)
    sliced = VectorSlicer(inputCol="all", outputCol="wanted", indices=wanted).transform(hashed)
    place = F.array_position(vector_to_array("wanted"), F.lit(1.0)).cast("int")
    found = sliced.select("term", place.alias("place")).filter(F.col("place") > 0)
    bucket = F.element_at(F.array(*[F.lit(b) for b in wanted]), F.col("place"))
    terms = found.groupBy(bucket.alias("bucket")).agg(F.array_sort(F.collect_set("term")).alias("terms"))
    return top.join(terms, "bucket", "left").select("topic", "rank", "bucket", "terms", "weight")

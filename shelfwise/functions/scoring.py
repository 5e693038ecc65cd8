"""Column expressions shared by the recommender and search jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def xlogx(x: Column) -> Column:
    """x * ln(x), with 0 at x = 0."""
    x = x.cast("double")
    return F.when(x > 0, x * F.log(x)).otherwise(F.lit(0.0))


def log_likelihood_ratio(k11: Column, a: Column, b: Column, n: Column) -> Column:
    """Dunning's G^2 statistic of a 2x2 contingency table, rounded to 6 places.

    ``a`` and ``b`` are the row and column marginals, ``k11`` their overlap and
    ``n`` the population; the remaining cells follow from them.
    """
    k12 = a - k11
    k21 = b - k11
    k22 = n - a - b + k11
    g2 = 2.0 * (
        xlogx(k11) + xlogx(k12) + xlogx(k21) + xlogx(k22) + xlogx(n)
        - xlogx(a) - xlogx(n - a) - xlogx(b) - xlogx(n - b)
    )
    return F.round(F.greatest(F.lit(0.0), g2), 6)


def idf(doc_count: Column, doc_freq: Column) -> Column:
    """Inverse document frequency 1 + ln(D / (df + 1))."""
    return 1.0 + F.log(doc_count.cast("double") / (doc_freq + 1).cast("double"))


def md5_order_key(*cols: str) -> Column:
    """Lowercase hex md5 of the columns' text joined by '|': a seeded-free,
    engine-independent order used for deterministic sampling and caps."""
    return F.md5(F.concat_ws("|", *[F.col(c).cast("string") for c in cols]))

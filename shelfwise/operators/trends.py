"""Heavy hitters with a weighted count-min sketch, built as a Spark aggregate.

A count-min sketch of width ``ceil(e / eps)`` and depth ``ceil(ln(1 / delta))``
(Cormode and Muthukrishnan, 2005) over-estimates a key's weight by at most
``eps * W`` with probability ``1 - delta``.  Here the sketch is a grouped sum:
each row adds its weight to one cell per sketch row, partial sums are merged
per task and then across tasks, so sketches of any partitioning merge to the
same cells.  Its size depends only on its parameters, never on the data.

A key can only be heavy when all its cells are.  At most ``1 / pct`` cells of a
sketch row are, so few rows are left after a first look at one cell, and only
these look up the others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage

EPS = 0.01
DELTA = 0.001
PCT = 0.001
SEED = 1


def sketch_shape(eps: float = EPS, delta: float = DELTA) -> tuple[int, int]:
    """(depth, width) of the sketch."""
    return math.ceil(math.log(1.0 / delta)), math.ceil(math.e / eps)


def cell_index(key: Column, row: int, width: int, seed: int) -> Column:
    """Flat cell position of ``key`` in sketch row ``row`` (row-major)."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.lit(row), key.cast("string")), F.lit(width))
    return F.lit(row * width) + bucket


def heavy_hitters(
    items: DataFrame,
    key: str,
    weight: Column | None = None,
    groups: Sequence[str] = (),
    eps: float = EPS,
    delta: float = DELTA,
    pct: float = PCT,
    seed: int = SEED,
) -> DataFrame:
    """Keys whose sketch estimate reaches ``pct`` of their group's total weight.

    Result: ``groups + (key, estimate)``; the estimate never undercounts.  The
    sketch is at least so wide that its error stays below a tenth of the
    threshold: with a larger one, noise alone would lift light keys over it.
    """
    depth, width = sketch_shape(min(eps, pct / 10), delta)
    weight = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    by = list(groups)
    rows = items.select(*by, F.col(key).alias("_key"), weight.alias("_w")).filter(F.col("_key").isNotNull())
    cells_of = lambda first: F.array(*[cell_index(F.col("_key"), r, width, seed) for r in range(first, depth)])
    cells = rows.select(*by, F.explode(cells_of(0)).alias("cell"), "_w").groupBy(*by, "cell").agg(F.sum("_w").alias("count"))
    cells = cut_lineage(cells, "sketch")
    # Every weight is in the first sketch row once.
    totals = cells.filter(F.col("cell") < width).groupBy(*by).agg(F.sum("count").alias("total"))
    heavy = cells.join(totals, by) if by else cells.crossJoin(totals)  # one row of totals
    heavy = heavy.filter(F.col("count") >= F.lit(pct) * F.col("total")).select(*by, "cell", "count")
    keys = rows.withColumn("cell", cell_index(F.col("_key"), 0, width, seed)).join(heavy, [*by, "cell"])
    keys = keys.select(*by, "_key", F.col("count").alias("first")).distinct()
    others = keys.withColumn("cell", F.explode(cells_of(1))).join(heavy, [*by, "cell"])
    found = others.groupBy(*by, "_key", "first").agg(F.count("*").alias("cells"), F.min("count").alias("least"))
    found = found.filter(F.col("cells") == depth - 1)
    return found.select(*by, F.col("_key").alias(key), F.least("first", "least").alias("estimate"))

"""Consecutive row numbers over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage


def number_rows(df: DataFrame, order: list, name: str) -> DataFrame:
    """Add ``name``: 1 for the first row by ``order``, 2 for the next, and so on.

    Rows are sorted within range partitions; only one row count per partition
    is summed up in a single task.  ``order`` should be unique.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.struct(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")).alias("_place")
    ranged = cut_lineage(ranged.select("*", place), "numbered")
    parts = ranged.groupBy("_place.part").agg(F.count("*").alias("n"), F.min("_place.at").alias("first"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("part").alias("_part"), (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("_shift"))
    numbered = ranged.join(F.broadcast(parts), ranged["_place.part"] == parts["_part"])
    return numbered.select(*[ranged[c] for c in df.columns], (F.col("_place.at") + F.col("_shift")).alias(name))

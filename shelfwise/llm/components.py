"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with over any
    number of links ``a, b``.  Nodes are longs; null ends are not allowed.

    Every node moves to its smallest neighbour, which leaves links between at
    most half as many nodes, until none are left.  The moves are then followed
    back from the last to the first.
    """
    moves = []
    while True:
        links = cut_lineage(links.select("a", "b").where("a != b").distinct(), "links")
        if links.isEmpty():
            break
        both = links.union(links.select("b", "a"))
        move = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("to"))
        moves.append(cut_lineage(move, "moves"))
        start, end = (moves[-1].select(F.col("node").alias(c), F.col("to").alias(f"new_{c}")) for c in "ab")
        links = links.join(start, "a").join(end, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves.pop().withColumnRenamed("to", "component")
    for move in reversed(moves):
        later = found.withColumnRenamed("node", "to")
        found = move.join(later, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return found

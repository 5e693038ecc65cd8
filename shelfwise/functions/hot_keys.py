"""Joins on keys of which some have very many matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage

MATCHES_PER_TASK = 200_000  # of one key; hotter keys are split


def join_split(asked: DataFrame, held: DataFrame, key: list[str], deal_by: str) -> DataFrame:
    """Join ``asked`` with ``held`` on ``key``, no key's matches in one task alone.

    ``held`` has ``df``, its rows per key.  A key that many rows ask for and many
    rows hold is split into as many parts as its matches need: the rows that ask
    are dealt out over the parts by ``deal_by``, and each part gets all that is held.
    """
    most = held.agg(F.max("df")).first()[0] or 0
    popular = asked.groupBy(*key).agg(F.count("*").alias("asked")).where(F.col("asked") * most > MATCHES_PER_TASK)
    parts_needed = F.ceil(F.max(F.col("asked") * F.col("df")) / MATCHES_PER_TASK).cast("int")
    hot = held.join(popular, key).groupBy(*key).agg(parts_needed.alias("parts")).where("parts > 1")
    hot = cut_lineage(hot, "hot-keys")
    parts = F.coalesce("parts", F.lit(1))
    dealt = asked.join(hot, key, "left").withColumn("part", F.pmod(F.xxhash64(deal_by), parts).cast("int")).drop("parts")
    copied = held.join(hot, key, "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    return dealt.join(copied, [*key, "part"]).drop("part")

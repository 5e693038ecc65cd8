"""Venue statistics and navigation-step analysis of browsing sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Names of the navigation action letters L to T, in letter order.
ACTION_NAMES = {
    "L": "browse",
    "M": "cheaper",
    "N": "nicer",
    "O": "closer",
    "P": "more traditional",
    "Q": "more creative",
    "R": "more lively",
    "S": "quieter",
    "T": "change cuisine",
}
STEP_PATTERN = r"^[0-9]{3}[L-T]"


def venues_per_city(venues: DataFrame) -> DataFrame:
    return venues.groupBy("city").agg(F.count(F.lit(1)).alias("venues"))


def top_features_per_city(venues: DataFrame, feature_names: DataFrame, k: int = 5) -> DataFrame:
    """Each city's ``k`` most frequent feature codes (repeats count), ties by
    code, with their names (null for unknown codes)."""
    counts = (
        venues.select("city", F.explode("features").alias("feature"))
        .groupBy("city", "feature")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    w = Window.partitionBy("city").orderBy(F.col("occurrences").desc(), F.col("feature"))
    top = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    named = top.join(feature_names, "feature", "left")
    return named.select("city", "rank", "feature", "feature_name", "occurrences")


def navigation_steps(sessions: DataFrame) -> DataFrame:
    """One row per well-formed step: three digits and an action letter L-T.

    ``position`` counts every step of the session from 1, malformed ones too.
    """
    names = F.create_map(*[F.lit(x) for kv in ACTION_NAMES.items() for x in kv])
    steps = sessions.select(
        "log_file", "line_no", "ts", "ip", F.posexplode("navigations").alias("pos", "step")
    ).filter((F.length("step") == 4) & F.col("step").rlike(STEP_PATTERN))
    return steps.select(
        "log_file",
        "line_no",
        (F.col("pos") + 1).alias("position"),
        "ts",
        "ip",
        F.substring("step", 1, 3).alias("venue_code"),
        F.substring("step", 4, 1).alias("action"),
        F.element_at(names, F.substring("step", 4, 1)).alias("action_name"),
    )


def next_venues(sessions: DataFrame, venues: DataFrame, city: str, k: int = 5) -> DataFrame:
    """Where visitors of a venue with a wish, such as cheaper, were led next.

    Per (venue_code, action) the ``k`` venues of ``city`` that most different
    visitors saw at the following step, ties by smaller code.  Steps and their
    followers stand in one row, so only counts are shuffled; a popular venue is
    counted by its followers, not in one task.
    """
    follower = F.get("navigations", F.col("pos") + 1)
    steps = sessions.select("ip", "navigations", F.posexplode("navigations").alias("pos", "step")).select("ip", "step", follower.alias("next"))
    well_formed = lambda step: (F.length(step) == 4) & F.col(step).rlike(STEP_PATTERN)
    code = lambda step: F.substring(step, 1, 3)
    led = steps.filter(well_formed("step") & well_formed("next") & (code("step") != code("next"))).select(
        code("step").alias("venue_code"), F.substring("step", 4, 1).alias("action"), code("next").alias("next_code"), "ip"
    )
    visitors = led.distinct().groupBy("venue_code", "action", "next_code").agg(F.count("ip").alias("visitors"))
    named = visitors.withColumn("venue_id", F.lpad("next_code", 7, "0")).join(city_venues(venues, city), "venue_id")
    w = Window.partitionBy("venue_code", "action").orderBy(F.col("visitors").desc(), F.col("next_code"))
    names = F.create_map(*[F.lit(x) for kv in ACTION_NAMES.items() for x in kv])
    return named.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "venue_code", "action", F.element_at(names, F.col("action")).alias("action_name"),
        "next_code", F.col("name").alias("next_name"), "visitors", "rank",
    )


def city_venues(venues: DataFrame, city: str) -> DataFrame:
    """Distinct ``(venue_id, name)`` of one city (copied rows count once)."""
    return venues.filter(F.col("city") == city).select("venue_id", "name").distinct()


def name_venues(counts: DataFrame, venues: DataFrame, city: str = "cresthaven") -> DataFrame:
    """Attach names of one city's venues to ``(venue_code, visits)`` counts.

    The code is left-padded with zeros to the seven-digit venue id; codes
    without a venue in that city are dropped.
    """
    padded = counts.withColumn("venue_id", F.lpad("venue_code", 7, "0"))
    return padded.join(city_venues(venues, city), "venue_id").select("venue_code", "venue_id", "name", "visits")


def visit_counts(steps: DataFrame) -> DataFrame:
    """Steps per venue code; a hot code is combined per task before the shuffle."""
    return steps.groupBy("venue_code").agg(F.count(F.lit(1)).alias("visits"))

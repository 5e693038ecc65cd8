"""Training side of the multi-action co-occurrence recommender.

The model answers "which targets of each action go with this primary item":
for every primary-action item and every target of every action it scores the
pair by Dunning's log-likelihood ratio over the users they share, and keeps
the strongest correlators per item and action.

Pair generation is a self-join on the user, so it grows with the square of a
user's history.  :func:`cap_interactions` bounds each user's and each target's
history per action first; after it no user contributes more than
``max_events`` rows per action to the join, whatever the skew of the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.scoring import log_likelihood_ratio, md5_order_key
from shelfwise.sources.events import DEFAULT_ACTIONS, set_properties, unset_fields

MAX_EVENTS = 500
MAX_CORRELATORS = 50


def select_actions(
    events: DataFrame, actions: Sequence[str] = DEFAULT_ACTIONS, deduplicated: bool = False
) -> tuple[DataFrame, DataFrame]:
    """User actions named in ``actions`` as ``(event_id, action, user, target, ts)``.

    Returns ``(accepted, rejected)``.  Rows with an empty user or an empty or
    missing target are rejected with a reason; redelivered copies of an event
    count once (``deduplicated`` says the input already holds one row per
    ``event_id``, saving a shuffle).  Names and ids are used exactly as logged.
    """
    if not actions:
        raise ValueError("the list of actions must not be empty")
    listed = events.filter((F.col("entity_type") == "user") & F.col("event").isin(list(actions)))
    reason = (
        F.when(F.col("entity_id").isNull() | (F.col("entity_id") == ""), F.lit("empty entity_id"))
        .when(F.col("target_entity_id").isNull() | (F.col("target_entity_id") == ""), F.lit("empty target_entity_id"))
    )
    tagged = listed.withColumn("reason", reason)
    accepted = (
        tagged.filter(F.col("reason").isNull())
        .select(
            "event_id",
            F.col("event").alias("action"),
            F.col("entity_id").alias("user"),
            F.col("target_entity_id").alias("target"),
            F.col("event_time").alias("ts"),
        )
    )
    if not deduplicated:
        accepted = accepted.dropDuplicates(["event_id"])
    rejected = tagged.filter(F.col("reason").isNotNull())
    if not deduplicated:
        rejected = rejected.dropDuplicates(["event_id"])
    return accepted, rejected


def user_universe(actions: DataFrame) -> DataFrame:
    """Distinct users over all selected actions; their count is N of the ratios."""
    return actions.select("user").distinct()


def cap_interactions(actions: DataFrame, max_events: int = MAX_EVENTS) -> DataFrame:
    """Distinct ``(action, user, target)`` triples, capped per user then per target.

    Triples are ordered by the md5 of ``action|user|target``; the first
    ``max_events`` per (action, user) survive, then the first ``max_events`` of
    those per (action, target).  The result also carries ``target_users``, the
    number of surviving users of that (action, target): the marginal the ratio
    needs, computed in the same partitioning as the second cap.

    Both caps are ``row_number() <= literal`` filters, which Spark plans as a
    partial per-task top-k before the shuffle, so a crawler or a hot target
    ships at most ``max_events`` rows per map task.
    """
    return cap_per_target(cap_per_user(actions, max_events), max_events)


def cap_per_user(actions: DataFrame, max_events: int = MAX_EVENTS) -> DataFrame:
    """``(action, user, target)`` triples after the first cap.  Triples that it
    drops stay out whatever is added later."""
    triples = actions.select("action", "user", "target").distinct().withColumn(
        "order_key", md5_order_key("action", "user", "target")
    )
    by_user = Window.partitionBy("action", "user").orderBy("order_key")
    return triples.withColumn("rn", F.row_number().over(by_user)).filter(F.col("rn") <= max_events).drop("rn")


def cap_per_target(per_user: DataFrame, max_events: int = MAX_EVENTS) -> DataFrame:
    """The second cap, with the users left of each target."""
    by_target = Window.partitionBy("action", "target").orderBy("order_key")
    per_target = per_user.withColumn("rn", F.row_number().over(by_target)).filter(F.col("rn") <= max_events)
    return per_target.select(
        "action",
        "user",
        "target",
        F.count(F.lit(1)).over(Window.partitionBy("action", "target")).alias("target_users"),
    )


def correlator_llr(capped: DataFrame, primary: str, n_users: int) -> DataFrame:
    """Score primary items against the targets of every action.

    ``capped`` is :func:`cap_interactions` output.  For primary item ``i`` and
    target ``t`` of action ``x``: ``a`` = users with the primary action on
    ``i``, ``b`` = users with ``x`` on ``t``, ``k11`` = users with both.  Pairs
    of the primary action with itself (``t = i``) are skipped.  Zero ratios are
    dropped.  Result: ``(action, item, term, k11, llr)``.
    """
    primary_rows = capped.filter(F.col("action") == primary).select(
        "user", F.col("target").alias("item"), F.col("target_users").alias("a")
    )
    other_rows = capped.select(
        "user", "action", F.col("target").alias("term"), F.col("target_users").alias("b")
    )
    pairs = primary_rows.join(other_rows, "user").filter(counted_once(primary))
    counted = pairs.groupBy("action", "item", "term", "a", "b").agg(F.count(F.lit(1)).alias("k11"))
    return score_pairs(counted, primary, n_users)


def counted_once(primary: str) -> Column:
    """The ratio of two items of the primary action is the same either way, so
    each such pair is counted once and then given in both orders."""
    return (F.col("action") != F.lit(primary)) | (F.col("item") < F.col("term"))


def score_pairs(counted: DataFrame, primary: str, n_users: int) -> DataFrame:
    """Ratios of ``(action, item, term, a, b, k11)``, pairs of the primary action in both orders."""
    scored = counted.select(
        "action",
        "item",
        "term",
        "k11",
        log_likelihood_ratio(F.col("k11"), F.col("a"), F.col("b"), F.lit(n_users)).alias("llr"),
    )
    order = lambda item, term: F.struct(F.col(item).alias("item"), F.col(term).alias("term"))
    both = F.array(order("item", "term"), order("term", "item"))
    orders = F.when(F.col("action") == primary, both).otherwise(F.array(order("item", "term")))
    return scored.filter(F.col("llr") > 0).select("action", F.inline(orders), "k11", "llr").select(
        "action", "item", "term", "k11", "llr"
    )


def top_correlators(llr_rows: DataFrame, k: int = MAX_CORRELATORS) -> DataFrame:
    """The ``k`` strongest terms per (action, item), ties by term; rank from 1."""
    w = Window.partitionBy("action", "item").orderBy(F.col("llr").desc(), F.col("term"))
    return (
        llr_rows.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("action", "item", "term", "llr", "rank")
    )


def count_users(actions: DataFrame) -> int:
    """N: the number of distinct users over all selected actions."""
    return user_universe(actions).count()


def item_properties(events: DataFrame) -> DataFrame:
    """Current item properties ``(item, field, values)`` from ``$set``/``$unset`` events.

    Per (item, field) the event with the latest ``event_time`` (then the larger
    ``event_id``) decides; a ``$unset`` removes the field.  Redelivered copies
    are identical, so they cannot change the latest event and need no
    deduplication.  The fold is a ``max_by`` aggregate, partially combined per
    task before the shuffle.
    """
    newest = newest_changes(property_changes(events))
    return newest.filter(F.col("event") == "$set").select("item", "field", "values")


def property_changes(events: DataFrame) -> DataFrame:
    """``(item, field, event_time, event_id, event, values)`` of every field that a
    ``$set`` or ``$unset`` event names."""
    prop_events = events.filter(
        (F.col("entity_type") == "item")
        & F.col("event").isin("$set", "$unset")
        & F.col("entity_id").isNotNull()
        & (F.col("entity_id") != "")
    )
    entries = F.when(
        F.col("event") == "$set", F.map_entries(set_properties(F.col("properties")))
    ).otherwise(
        F.transform(
            unset_fields(F.col("properties")),
            lambda k: F.struct(k.alias("key"), F.lit(None).cast("array<string>").alias("value")),
        )
    )
    touched = (
        prop_events.select(
            F.col("entity_id").alias("item"), "event", "event_time", "event_id", entries.alias("entries")
        )
        .filter(F.col("entries").isNotNull())
        .select("item", "event", "event_time", "event_id", F.inline("entries"))
    )
    value = F.when(F.col("event") == "$set", F.col("value")).alias("values")
    return touched.select("item", F.col("key").alias("field"), "event_time", "event_id", "event", value)


def newest_changes(changes: DataFrame) -> DataFrame:
    """The deciding change of each (item, field)."""
    rest = F.struct("event_time", "event_id", "event", "values")
    newest = changes.groupBy("item", "field").agg(F.max_by(rest, F.struct("event_time", "event_id")).alias("newest"))
    return newest.select("item", "field", "newest.*")


def index_fields(properties: DataFrame, actions: Sequence[str] = DEFAULT_ACTIONS) -> DataFrame:
    """Field names the item index carries: the action names plus property names."""
    spark = properties.sparkSession
    names = spark.createDataFrame([(a,) for a in actions], "field string")
    return names.unionByName(properties.select("field")).distinct()


def item_documents(model: DataFrame, properties: DataFrame) -> DataFrame:
    """One document row per (item, field): correlator lists and property values.

    ``model`` is :func:`top_correlators` output.  A property with the same name
    as an action replaces that action's list.  Lists are bounded by the top-k
    of the model, so collecting them per group is safe.
    """
    correlators = model.groupBy("item", F.col("action").alias("field")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "term"))), lambda s: s["term"]).alias("terms")
    )
    merged = correlators.withColumn("priority", F.lit(0)).unionByName(
        properties.select("item", "field", F.col("values").alias("terms"), F.lit(1).alias("priority"))
    )
    return merged.groupBy("item", "field").agg(F.max_by("terms", "priority").alias("terms"))


def action_summary(actions: DataFrame, properties: DataFrame) -> DataFrame:
    """Row counts and up to two sample rows (as JSON text) per action and for
    item metadata.  The samples are the rows with the smallest and largest key,
    so every aggregate is bounded and partially combined per task."""

    def summarize(df: DataFrame, source, key) -> DataFrame:
        text = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
        return (
            df.groupBy(*source)
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.min_by(text, key).alias("first"),
                F.max_by(text, key).alias("last"),
            )
            .select(*[s for s in ("source",) if source], "rows", F.array_distinct(F.array_compact(F.array("first", "last"))).alias("samples"))
        )

    per_action = summarize(actions, [F.col("action").alias("source")], F.col("event_id"))
    metadata = summarize(properties, [], F.concat_ws("|", "item", "field"))
    return per_action.unionByName(metadata.select(F.lit("item_properties").alias("source"), "*"))

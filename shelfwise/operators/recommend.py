"""Serving side of the co-occurrence recommender, as batch joins.

A request becomes a small set of weighted query terms ``(field, term)``: the
targets of the user's recent actions, the correlators of a query item, and
boosted property values.  The item index is a postings table
``(field, term, item)`` built from the model and the current item properties.
Scoring is one equi-join of terms to postings and a sum of
``weight * idf^2`` per (request, item), so any number of requests is answered
in a single distributed pass instead of one search call each.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.hot_keys import join_split
from shelfwise.functions.numbering import number_rows
from shelfwise.functions.scoring import idf
from shelfwise.operators.best_matches import all_matches, best_matches

MAX_QUERY_EVENTS = 100
DEFAULT_NUM = 20


class EngineSettings(NamedTuple):
    """What holds for a request that does not say otherwise.

    ``fields`` are ``(name, values, bias)`` clauses added to those of every
    request.  Items on which the user has one of ``blacklist_events`` are not
    recommended: ``None`` means the primary action, an empty list no action.
    """

    user_bias: float | None = None
    item_bias: float | None = None
    return_self: bool = False
    num: int = DEFAULT_NUM
    blacklist_events: Sequence[str] | None = None
    fields: Sequence[tuple[str, Sequence[str], float]] = ()

    def apply(self, requests: DataFrame) -> DataFrame:
        """Requests with the settings filled in where they are null."""
        kind = requests.schema["fields"].dataType
        added = F.from_json(F.lit(json.dumps([dict(zip(("name", "values", "bias"), f)) for f in self.fields])), kind)
        return requests.withColumns(
            {
                "user_bias": F.coalesce("user_bias", F.lit(self.user_bias).cast("double")),
                "item_bias": F.coalesce("item_bias", F.lit(self.item_bias).cast("double")),
                "return_self": F.coalesce("return_self", F.lit(self.return_self)),
                "num": F.coalesce("num", F.lit(self.num)),
                "fields": F.concat(F.coalesce("fields", F.array().cast(kind)), added),
            }
        )


def postings(model: DataFrame, properties: DataFrame) -> DataFrame:
    """Distinct ``(field, term, item, source)`` rows of the item index.

    ``source`` is ``model`` for correlators (field = action name) and
    ``property`` for current item property values.
    """
    from_model = model.select(
        F.col("action").alias("field"), "term", "item", F.lit("model").alias("source")
    )
    from_props = properties.select(
        "field", F.explode("values").alias("term"), "item", F.lit("property").alias("source")
    )
    return from_model.unionByName(from_props).distinct()


def weighted_postings(index: DataFrame) -> DataFrame:
    """Postings with ``df``, the items of their (field, term), and ``idf2`` = idf^2.

    ``D`` (items in the index) is one number; ``df`` per (field, term) is a
    partially combined count.
    """
    items = index.select("item").distinct().count()
    by_term = index.select("field", "term", "item").distinct()
    doc_freq = by_term.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    return index.join(doc_freq, ["field", "term"]).withColumn(
        "idf2", F.pow(idf(F.lit(items), F.col("df")), 2)
    )


def recent_history(actions: DataFrame, users: DataFrame | None = None, max_events: int = MAX_QUERY_EVENTS) -> DataFrame:
    """Per (user, action): the ``max_events`` newest events, then their distinct targets.

    Result: ``(user, action, target, last_ts)``.  Ordering is by ``ts`` then
    the larger ``event_id``.  The cut is a literal top-k per group, planned as
    a per-task partial limit before the shuffle, so a crawler-like user ships
    at most ``max_events`` rows per map task.
    """
    if users is not None:
        actions = actions.join(users.select("user").distinct(), "user", "left_semi")
    w = Window.partitionBy("user", "action").orderBy(F.col("ts").desc(), F.col("event_id").desc())
    newest = actions.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= max_events)
    return newest.groupBy("user", "action", "target").agg(F.max("ts").alias("last_ts"))


def positive_or_one(bias_col: str):
    return F.when(F.col(bias_col) > 0, F.col(bias_col)).otherwise(F.lit(1.0))


def score_terms(terms: DataFrame, index: DataFrame) -> DataFrame:
    """Sum ``weight * idf^2`` per (request_id, item) over matched terms.

    ``terms``: ``(request_id, field, term, weight, scope)``; a term of scope
    ``property`` only matches property postings.  Any matched term makes an
    item a candidate, even with weight 0.
    """
    matched = match_terms(terms, index)
    return matched.groupBy("request_id", "item").agg(F.sum(F.col("weight") * F.col("idf2")).alias("score"))


def match_terms(terms: DataFrame, index: DataFrame) -> DataFrame:
    """Join request terms with the postings they match."""
    return join_split(terms, index, ["field", "term"], "request_id").filter(
        (F.col("scope") == "any") | (F.col("source") == F.col("scope"))
    )


def rank_and_cut(scored: DataFrame, num_col: str | None, bound: int, key: str = "request_id") -> DataFrame:
    """Rank by score rounded to 6 places (desc), then item; keep the first ``num``.

    ``bound`` is a literal upper limit on any ``num`` so Spark can run the
    per-group limit before the shuffle; the per-row ``num`` then cuts exactly.
    """
    w = Window.partitionBy(key).orderBy(F.round("score", 6).desc(), F.col("item"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= bound)
    if num_col is not None:
        ranked = ranked.filter(F.col("rank") <= F.col(num_col))
    return ranked


def acted_on(actions: DataFrame, names: Sequence[str]) -> DataFrame:
    """Distinct ``(user, item)`` of the named actions over the whole log."""
    return actions.filter(F.col("action").isin(list(names))).select("user", F.col("target").alias("item")).distinct()


def apply_blacklists(
    ranked: DataFrame,
    requests: DataFrame,
    purchased: DataFrame | None,
) -> DataFrame:
    """Remove blacklisted items from ranked ``(request_id, item, score, rank)`` rows.

    Removed: (a) items the request's user bought (``purchased``: ``(user,
    item)``), (b) items in the request's ``blacklist_items``, and (c) the
    request's own item unless ``return_self`` is true.  Surviving rows keep
    their score and rank, so a request may return fewer than ``num`` items.
    """
    attrs = requests.select(
        "request_id",
        F.col("user").alias("req_user"),
        F.col("item").alias("req_item"),
        "blacklist_items",
        "return_self",
    )
    joined = ranked.join(attrs, "request_id")
    listed = F.coalesce(F.array_contains(F.col("blacklist_items"), F.col("item")), F.lit(False))
    itself = F.coalesce(F.col("req_item") == F.col("item"), F.lit(False)) & ~F.coalesce("return_self", F.lit(False))
    survivors = joined.filter(~listed & ~itself)
    if purchased is not None:
        bought = purchased.select(F.col("user").alias("req_user"), "item")
        survivors = survivors.join(bought, ["req_user", "item"], "left_anti")
    return survivors.select(*ranked.columns)


def user_terms(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Query terms from the user's recent history, weighted by ``user_bias``."""
    return requests.filter(F.col("user").isNotNull()).select(
        "request_id", "user", positive_or_one("user_bias").alias("weight")
    ).join(history, "user").select(
        "request_id",
        F.col("action").alias("field"),
        F.col("target").alias("term"),
        "weight",
        F.lit("any").alias("scope"),
    )


def item_terms(requests: DataFrame, model: DataFrame) -> DataFrame:
    """Query terms from the query item's correlator lists, weighted by ``item_bias``."""
    return requests.filter(F.col("item").isNotNull()).select(
        "request_id", "item", positive_or_one("item_bias").alias("weight")
    ).join(model.select("item", "action", "term"), "item").select(
        "request_id",
        F.col("action").alias("field"),
        "term",
        "weight",
        F.lit("any").alias("scope"),
    )


def field_clauses(requests: DataFrame) -> DataFrame:
    """Request fields as rows ``(request_id, clause, name, value, bias)``, one
    for each distinct value.  A clause with an empty list has one row with a
    null value; fields that lack a name, values or bias are left out."""
    fields = requests.select("request_id", F.posexplode("fields").alias("clause", "f"))
    stated = F.col("f.name").isNotNull() & F.col("f.values").isNotNull() & F.col("f.bias").isNotNull()
    values = F.array_distinct(F.filter("f.values", lambda v: v.isNotNull()))
    return fields.filter(stated).select(
        "request_id",
        "clause",
        F.col("f.name").alias("name"),
        F.explode_outer(values).alias("value"),
        F.col("f.bias").alias("bias"),
    )


def boost_terms(requests: DataFrame) -> DataFrame:
    """Field values with bias >= 0 as optional terms weighing their bias.
    Identical (name, value, bias) clauses of a request count once."""
    clauses = field_clauses(requests).filter((F.col("bias") >= 0) & F.col("value").isNotNull())
    return clauses.select("request_id", "name", "value", "bias").distinct().select(
        "request_id",
        F.col("name").alias("field"),
        F.col("value").alias("term"),
        F.col("bias").alias("weight"),
        F.lit("property").alias("scope"),
    )


def filter_clause_terms(
    requests: DataFrame, history: DataFrame | None, model: DataFrame | None, with_terms: bool = True
) -> DataFrame:
    """All filter clauses as ``(request_id, clause, field, term, scope)``.

    A field with negative bias is one clause over property values; without
    values it is a clause with a null term, which nothing meets.  When
    ``with_terms`` is set, a negative ``user_bias`` turns the user's history
    into one clause per action, and a negative ``item_bias`` does the same for
    the item's correlators.  Actions without terms give no clause.
    """
    fields = field_clauses(requests).filter(F.col("bias") < 0).select(
        "request_id",
        F.concat(F.lit("field:"), F.col("clause").cast("string")).alias("clause"),
        F.col("name").alias("field"),
        F.col("value").alias("term"),
        F.lit("property").alias("scope"),
    )
    if not with_terms:
        return fields
    users = requests.filter(F.col("user").isNotNull() & (F.col("user_bias") < 0)).select("request_id", "user")
    user_clauses = users.join(history, "user").select(
        "request_id",
        F.concat(F.lit("user:"), F.col("action")).alias("clause"),
        F.col("action").alias("field"),
        F.col("target").alias("term"),
        F.lit("any").alias("scope"),
    )
    items = requests.filter(F.col("item").isNotNull() & (F.col("item_bias") < 0)).select("request_id", "item")
    item_clauses = items.join(model.select("item", "action", "term"), "item").select(
        "request_id",
        F.concat(F.lit("item:"), F.col("action")).alias("clause"),
        F.col("action").alias("field"),
        "term",
        F.lit("any").alias("scope"),
    )
    return fields.unionByName(user_clauses).unionByName(item_clauses)


def passing_items(clause_terms: DataFrame, index: DataFrame) -> DataFrame:
    """``(request_id, item)`` for items that meet every clause of the request:
    at least one term of each."""
    return all_matches(clause_terms, index)


def filter_by_fields(requests: DataFrame, properties: DataFrame) -> DataFrame:
    """``(request_id, item)`` for items meeting every negative-bias field clause."""
    index = properties.select("field", F.explode("values").alias("term"), "item").distinct()
    index = index.withColumns({"source": F.lit("property"), "df": F.lit(1), "idf2": F.lit(1.0)})
    return passing_items(filter_clause_terms(requests, None, None, with_terms=False), index)


def answer_requests(
    requests: DataFrame,
    actions: DataFrame,
    model: DataFrame,
    index: DataFrame,
    primary: str,
    *,
    use_user: bool = True,
    use_item: bool = True,
    use_fields: bool = False,
    use_filters: bool = False,
    score_filters: bool = False,
    drop_purchased: bool = True,
    settings: EngineSettings = EngineSettings(),
    max_query_events: int = MAX_QUERY_EVENTS,
) -> DataFrame:
    """Answer a table of requests: ``(request_id, item, score, rank)``.

    ``index`` is :func:`weighted_postings` output.  Flags select which parts
    of a request are honoured, from user history only up to the full request
    with boosts, filters and blacklists.  With ``score_filters`` the values of
    filtering fields also add to the score, once each.  Requests naming neither
    a user nor an item give no rows.  Filters apply before the cut to ``num``;
    blacklists after it.
    """
    reqs = settings.apply(requests.filter(F.col("user").isNotNull() | F.col("item").isNotNull()))
    history = history_for_requests(actions, reqs, max_query_events) if use_user or use_filters else None
    parts: list[DataFrame] = []
    if use_user:
        parts.append(user_terms(reqs, history))
    if use_item:
        parts.append(item_terms(reqs, model))
    if use_fields:
        parts.append(boost_terms(reqs))
    if score_filters:
        values = field_clauses(reqs).filter((F.col("bias") < 0) & F.col("value").isNotNull())
        values = values.select("request_id", F.col("name").alias("field"), F.col("value").alias("term")).distinct()
        parts.append(values.withColumns({"weight": F.lit(1.0), "scope": F.lit("property")}))
    terms = parts[0]
    for p in parts[1:]:
        terms = terms.unionByName(p)
    bound = max(int(reqs.agg(F.max("num")).first()[0] or 0), 1)
    wanted = reqs.select("request_id", "num")
    clauses = filter_clause_terms(reqs, history, model) if use_filters else None
    ranked = best_matches(terms, index, bound, clauses).join(wanted, "request_id").filter(F.col("rank") <= F.col("num"))
    names = [primary] if settings.blacklist_events is None else settings.blacklist_events
    return apply_blacklists(ranked, reqs, acted_on(actions, names) if drop_purchased and names else None).select(
        "request_id", "item", "score", "rank"
    )


def keep_passing(candidates: DataFrame, clause_terms: DataFrame, index: DataFrame) -> DataFrame:
    """Those ``(request_id, item)`` rows that meet all filters of their request."""
    filtered = clause_terms.select("request_id", F.lit(True).alias("filtered")).distinct()
    passing = passing_items(clause_terms, index).withColumn("passes", F.lit(True))
    checked = candidates.join(filtered, "request_id", "left").join(passing, ["request_id", "item"], "left")
    return checked.filter(F.col("filtered").isNull() | F.col("passes")).select(*candidates.columns)


def backfill(
    answers: DataFrame, requests: DataFrame, actions: DataFrame, model: DataFrame, index: DataFrame, primary: str
) -> DataFrame:
    """Fill answers up to each request's ``num`` with popular items.

    Popular items are those most users have the ``primary`` action on.  An item
    is not added twice, nor when a blacklist or filter of the request rules it
    out.  ``source`` says where a row comes from; ranks run over both sources.

    A request without filters looks at the most popular items only: as many as
    it misses plus as many as may be ruled out.  One with filters looks at the
    items that pass them.
    """
    reqs = EngineSettings().apply(requests.filter(F.col("user").isNotNull() | F.col("item").isNotNull()))
    bought = acted_on(actions, [primary])
    users = bought.groupBy("item").agg(F.count("*").cast("double").alias("score"))
    popular = number_rows(users, [F.desc("score"), F.asc("item")], "place")
    clause_terms = filter_clause_terms(reqs, history_for_requests(actions, reqs), model)
    filtered = clause_terms.select("request_id").distinct()

    listed = answers.groupBy("request_id").agg(F.count("*").alias("listed"))
    owned = bought.groupBy("user").agg(F.count("*").alias("owned"))
    missing = reqs.join(listed, "request_id", "left").join(owned, "user", "left").select(
        "request_id",
        (F.col("num") - F.coalesce("listed", F.lit(0))).alias("missing"),
        sum([F.coalesce(c, F.lit(0)) for c in (F.col("listed"), F.col("owned"), F.array_size("blacklist_items"))], F.lit(1)).alias("ruled_out"),
    )
    missing = missing.filter("missing > 0")
    free = missing.join(filtered, "request_id", "left_anti")
    places = F.explode(F.sequence(F.lit(1).cast("long"), F.col("missing") + F.col("ruled_out")))
    by_place = free.select("request_id", "missing", places.alias("place")).join(popular, "place")
    by_filter = missing.join(passing_items(clause_terms, index), "request_id").join(popular, "item")
    columns = ["request_id", "missing", "item", "score", "place"]
    candidates = by_place.select(*columns).unionByName(by_filter.select(*columns))
    candidates = candidates.join(answers.select("request_id", "item"), ["request_id", "item"], "left_anti")
    allowed = apply_blacklists(candidates, reqs, bought)
    order = Window.partitionBy("request_id").orderBy("place")
    added = allowed.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= F.col("missing"))

    engine = answers.select("request_id", "item", F.lit("engine").alias("source"), "score", F.col("rank").alias("nth"))
    rows = engine.unionByName(added.select("request_id", "item", F.lit("popular").alias("source"), "score", "nth"))
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("request_id").orderBy("source", "nth"))).drop("nth")


def recommend_for_all_users(
    actions: DataFrame,
    index: DataFrame,
    primary: str,
    num: int = DEFAULT_NUM,
    max_query_events: int = MAX_QUERY_EVENTS,
) -> DataFrame:
    """Top ``num`` items for every user with history, minus items already bought.

    Result: ``(user, item, score, rank)``; rank is the position before removal.
    """
    history = recent_history(actions, None, max_query_events)
    terms = history.select(
        F.col("user").alias("request_id"),
        F.col("action").alias("field"),
        F.col("target").alias("term"),
        F.lit(1.0).alias("weight"),
        F.lit("any").alias("scope"),
    )
    ranked = best_matches(terms, index, num)
    bought = acted_on(actions, [primary]).withColumnRenamed("user", "request_id")
    return ranked.join(bought, ["request_id", "item"], "left_anti").select(
        F.col("request_id").alias("user"), "item", "score", "rank"
    )


def history_for_requests(actions: DataFrame, requests: DataFrame, max_events: int = MAX_QUERY_EVENTS) -> DataFrame:
    """Recent history of every user named by a request."""
    users = requests.filter(F.col("user").isNotNull()).select("user")
    return recent_history(actions, users, max_events)

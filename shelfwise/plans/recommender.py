"""End-to-end jobs of the multi-action co-occurrence recommender.

Each job takes a session and the folder holding the raw tables
(``action_events``, ``rec_requests``) and returns a DataFrame.  Jobs that the
engine runs for real (training, batch recommendations) also write their
tables under the session's shared folder.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import als
from shelfwise.operators import cooccurrence as co
from shelfwise.operators import recommend as rec
from shelfwise.operators import refresh
from shelfwise.operators.correlators import all_correlators, strongest_correlators
from shelfwise.session import cut_lineage, fresh_dir
from shelfwise.sources.events import DEFAULT_ACTIONS, read_clean_events, read_events, rejection_reason, validate_events
from shelfwise.sources.events import ingest_action_events as ingest_events
from shelfwise.sources.tables import (
    commit_version,
    current_version_path,
    new_version_path,
    publish_version,
    read_current,
    read_table,
    write_report,
    write_table,
)


# --------------------------------------------------------------------------- #
# Building blocks shared by the jobs
# --------------------------------------------------------------------------- #


def load_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw event log table."""
    return read_table(spark, tables_dir, "action_events")


def load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of recommendation requests."""
    return read_table(spark, tables_dir, "rec_requests")


def train(
    events: DataFrame,
    actions_list: Sequence[str] = DEFAULT_ACTIONS,
    max_events: int = co.MAX_EVENTS,
    max_correlators: int = co.MAX_CORRELATORS,
    deduplicated: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validated actions, the correlator model and current item properties.

    The model is materialized in the shared checkpoint folder because every
    serving job reads it several times (postings, item terms, filters).
    """
    actions, _ = co.select_actions(events, actions_list, deduplicated)
    actions = cut_lineage(actions)
    n_users = co.count_users(actions)
    capped = co.cap_interactions(actions, max_events)
    model = cut_lineage(strongest_correlators(capped, actions_list[0], n_users, max_correlators))
    properties = cut_lineage(co.item_properties(events))
    return actions, model, properties


def serving_index(model: DataFrame, properties: DataFrame) -> DataFrame:
    """Postings with idf weights, materialized because every request join reads them."""
    return cut_lineage(rec.weighted_postings(rec.postings(model, properties)))


def publish_index(model: DataFrame, properties: DataFrame, root: str) -> str:
    """Write the item documents (correlator lists and properties) and the postings
    that answer requests as one new version under ``root``.  Readers switch to it
    when both are complete."""
    path = new_version_path(root)
    write_index(model, properties, path)
    return path


def write_index(model: DataFrame, properties: DataFrame, path: str) -> None:
    """Write documents and postings to a version folder and complete it."""
    write_table(co.item_documents(model, properties), f"{path}/documents")
    write_table(rec.weighted_postings(rec.postings(model, properties)), f"{path}/postings")
    commit_version(model.sparkSession, path)


# --------------------------------------------------------------------------- #
# Jobs
# --------------------------------------------------------------------------- #


def ingest_action_events(
    spark: SparkSession,
    tables_dir: str,
    output_root: str | None = None,
    actions: Sequence[str] = DEFAULT_ACTIONS,
) -> DataFrame:
    """Validate and deduplicate the raw log; write the clean table (by event
    date) and the quarantine of invalid rows with their reason."""
    root = output_root or fresh_dir(spark, "event-ingest")
    ingest_events(read_events(spark, f"{tables_dir.rstrip('/')}/action_events.parquet"), f"{root}/clean", f"{root}/quarantine", actions)
    return read_clean_events(spark, f"{root}/clean")


def select_actions(spark: SparkSession, tables_dir: str, actions: Sequence[str] = DEFAULT_ACTIONS) -> DataFrame:
    """Valid user actions; rejected rows are written to a quarantine table
    and their number to a one-row report beside it."""
    accepted, rejected = co.select_actions(load_events(spark, tables_dir), actions)
    root = fresh_dir(spark, "actions-quarantine")
    write_table(rejected, f"{root}/rows")
    write_report(spark, f"{root}/report", rejected_rows=spark.read.parquet(f"{root}/rows").count())
    return accepted


def user_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users over all selected actions (N of the likelihood ratios)."""
    accepted, _ = co.select_actions(load_events(spark, tables_dir))
    return co.user_universe(accepted)


def cap_interactions(spark: SparkSession, tables_dir: str, max_events: int = co.MAX_EVENTS) -> DataFrame:
    """Distinct action triples after the per-user, then per-target cap."""
    accepted, _ = co.select_actions(load_events(spark, tables_dir))
    return co.cap_interactions(accepted, max_events).select("action", "user", "target")


def _llr(spark: SparkSession, tables_dir: str, actions_list: Sequence[str], of: Column) -> DataFrame:
    accepted, _ = co.select_actions(load_events(spark, tables_dir), actions_list)
    accepted = cut_lineage(accepted)
    n_users = co.count_users(accepted)
    return all_correlators(co.cap_interactions(accepted), actions_list[0], n_users, of)


def cooccurrence_llr(spark: SparkSession, tables_dir: str, actions: Sequence[str] = DEFAULT_ACTIONS) -> DataFrame:
    """Primary item x primary item ratios."""
    rows = _llr(spark, tables_dir, actions, F.col("action") == actions[0])
    return rows.select("item", "term", "k11", "llr")


def cross_occurrence_llr(spark: SparkSession, tables_dir: str, actions: Sequence[str] = DEFAULT_ACTIONS) -> DataFrame:
    """Primary item x secondary-action target ratios."""
    rows = _llr(spark, tables_dir, actions, F.col("action") != actions[0])
    return rows.select("action", "item", "term", "k11", "llr")


def train_cooccurrence_model(
    spark: SparkSession,
    tables_dir: str,
    index_root: str | None = None,
    actions: Sequence[str] = DEFAULT_ACTIONS,
) -> DataFrame:
    """Train on validated, deduplicated events and publish the item index under
    ``index_root``, where the serving jobs find it."""
    clean, _ = validate_events(load_events(spark, tables_dir), actions)
    _, model, properties = train(clean, actions, deduplicated=True)
    publish_index(model, properties, index_root or fresh_dir(spark, "item-index"))
    return model


def item_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current item properties folded from $set and $unset events."""
    return co.item_properties(load_events(spark, tables_dir))


def index_fields(spark: SparkSession, tables_dir: str, actions: Sequence[str] = DEFAULT_ACTIONS) -> DataFrame:
    """Field names the item index carries: actions plus property names."""
    return co.index_fields(co.item_properties(load_events(spark, tables_dir)), actions)


def item_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document row per (item, field): correlator lists and property values."""
    _, model, properties = train(load_events(spark, tables_dir))
    return co.item_documents(model, properties)


def action_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and two sample rows per action and for item metadata."""
    events = load_events(spark, tables_dir)
    accepted, _ = co.select_actions(events)
    return co.action_summary(accepted, co.item_properties(events))


def recent_user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent distinct targets per action for every user named by a request."""
    accepted, _ = co.select_actions(load_events(spark, tables_dir))
    return rec.history_for_requests(accepted, load_requests(spark, tables_dir))


def recommend_for_all_users(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Batch recommendations for every user with history; replaces the previous table."""
    actions, model, properties = train(load_events(spark, tables_dir))
    recs = rec.recommend_for_all_users(actions, serving_index(model, properties), DEFAULT_ACTIONS[0])
    root = output_path or fresh_dir(spark, "recommendations")
    publish_version(recs, root)
    return read_current(spark, root)


def holdout(events: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What is known of the events before ``cutoff``, and what came after: the
    actions, the recommendations trained on them, and the ``user, item`` pairs of
    first purchases from then on."""
    time = F.lit(cutoff).cast("timestamp")
    actions, model, properties = train(events.filter(F.col("event_time") < time))
    found = rec.recommend_for_all_users(actions, serving_index(model, properties), DEFAULT_ACTIONS[0])
    accepted, _ = co.select_actions(events.filter(F.col("event_time") >= time))
    bought = rec.acted_on(accepted, DEFAULT_ACTIONS[:1])
    return actions, found, bought.join(rec.acted_on(actions, DEFAULT_ACTIONS[:1]), ["user", "item"], "left_anti")


def compare_recommenders(spark: SparkSession, tables_dir: str, cutoff: str = "2026-06-01 00:00:00", n: int = rec.DEFAULT_NUM) -> DataFrame:
    """Co-occurrence, factor model and plain popularity on the same users and the
    same later purchases, one row each.

    All see only events before ``cutoff`` (UTC).  Each lists up to ``n`` items per
    test user, less those the user had bought by then.
    """
    actions, found, tests = holdout(load_events(spark, tables_dir), cutoff)
    tests = cut_lineage(tests.distinct(), "test-items")
    users = tests.select("user").distinct()
    known = cut_lineage(rec.acted_on(actions, DEFAULT_ACTIONS[:1]).select("user", "item").distinct(), "known-purchases")

    most = known.groupBy("item").agg(F.count("*").alias("users")).orderBy(F.desc("users"), "item").limit(n)
    popular = users.withColumn("item", F.explode(F.array(*[F.lit(r["item"]) for r in most.collect()]).cast("array<string>")))

    maps = [cut_lineage(als.build_id_map(known, c), f"{c}-ids") for c in ("user", "item")]
    factors = users.withColumn("item", F.lit(None).cast("string")).limit(0)
    if not known.isEmpty():
        encoded = als.encode_ratings(known.withColumn("rating", F.lit(1.0)), *maps, "user", "item")
        path = als.publish_model(als.fit_als(encoded, implicit=True), *maps, fresh_dir(spark, "purchase-factors"))
        factors = als.recommend_from(path, spark, users.withColumnRenamed("user", "customer"), n)
        factors = factors.select(F.col("customer").alias("user"), F.col("asin").alias("item"))

    named = lambda lists, name: lists.select("user", "item", F.lit(name).alias("recommender"))
    of_tested = found.join(users, "user", "left_semi")
    lists = named(of_tested, "cooccurrence").union(named(popular, "popular")).union(named(factors, "factors"))
    lists = lists.join(known, ["user", "item"], "left_anti").join(tests.withColumn("hit", F.lit(True)), ["user", "item"], "left")
    counts = lists.groupBy("recommender").agg(
        F.count("*").alias("n_recommended"),
        F.count("hit").alias("n_hits"),
        F.count_distinct(F.when(F.col("hit"), F.col("user"))).alias("n_users_hit"),
    )
    names = spark.createDataFrame([("cooccurrence",), ("popular",), ("factors",)], "recommender string")
    totals = [F.lit(df.count()).cast("long").alias(c) for df, c in ((users, "n_users"), (tests, "n_test"))]
    counted = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_recommended", "n_hits", "n_users_hit")]
    return names.join(counts, "recommender", "left").select("recommender", *totals, *counted)


def cooccurrence_holdout_evaluation(spark: SparkSession, tables_dir: str, cutoff: str = "2026-06-01 00:00:00") -> DataFrame:
    """How well recommendations from events before ``cutoff`` (UTC) foresee the
    items each user buys for the first time after it.

    One row per user with such items.  The share of users with a hit and the
    share of items foreseen go to a one-row report.
    """
    actions, found, tests = holdout(load_events(spark, tables_dir), cutoff)
    tests = tests.withColumn("test", F.lit(True))
    tested = found.join(tests.select("user").distinct(), "user", "left_semi").select("user", "item", "rank")
    both = tests.join(tested, ["user", "item"], "full")
    hit = F.col("test") & F.col("rank").isNotNull()
    result = both.groupBy("user").agg(
        F.count("test").alias("n_test"),
        F.count("rank").alias("n_recommended"),
        F.count_if(F.coalesce(hit, F.lit(False))).alias("n_hits"),
        F.min(F.when(hit, F.col("rank"))).alias("first_hit_rank"),
    )
    result = cut_lineage(result, "holdout")
    totals = result.agg(F.count_if(F.col("n_hits") > 0), F.count("*"), F.sum("n_hits"), F.sum("n_test")).first()
    users_hit, users, hits, items = (x or 0 for x in totals)
    write_report(spark, fresh_dir(spark, "holdout-report"), users_with_hit=users_hit / max(users, 1), items_foreseen=hits / max(items, 1))
    return result


def published_index(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Postings of the current item index under ``root``.  Trains on ``events``
    and publishes an index first when there is none."""
    try:
        path = current_version_path(spark, root)
    except FileNotFoundError:
        _, model, properties = train(events)
        path = publish_index(model, properties, root)
    return spark.read.parquet(f"{path}/postings")


def refresh_index(spark: SparkSession, events: DataFrame, root: str, actions: Sequence[str] = DEFAULT_ACTIONS) -> str:
    """Bring the item index under ``root`` up to date with ``events``, new ones or
    known ones, and publish it as a new version; without an index yet, this trains
    the first.  The version also holds the model and what the next refresh needs."""
    try:
        state = refresh.load_state(spark, f"{current_version_path(spark, root)}/state")
    except FileNotFoundError:
        state = refresh.empty_state(spark)
    path = new_version_path(root)
    valid = events.where(rejection_reason(actions).isNull())
    accepted, _ = co.select_actions(valid, actions, deduplicated=True)
    state = refresh.absorb(state, accepted, co.property_changes(valid), actions[0]).save(f"{path}/state")
    write_table(refresh.correlators(state, actions[0]), f"{path}/model")
    properties = state.changes.where("event = '$set'").select("item", "field", "values")
    write_index(spark.read.parquet(f"{path}/model"), properties, path)
    return path


def refresh_cooccurrence_model(
    spark: SparkSession, tables_dir: str, cutoff: str = "2026-06-01 00:00:00", index_root: str | None = None
) -> DataFrame:
    """Publish a model of the events created before ``cutoff`` (UTC), refresh it with
    those that arrived later, and list every correlator list that changed:
    ``action, item, old_terms, new_terms``."""
    root = index_root or fresh_dir(spark, "refreshed-index")
    events = load_events(spark, tables_dir)
    arrived = F.col("creation_time") >= F.lit(cutoff).cast("timestamp")
    try:
        before = current_version_path(spark, root)
    except FileNotFoundError:
        before = refresh_index(spark, events.where(~arrived), root)
    after = refresh_index(spark, events.where(arrived), root)
    return refresh.changed_lists(*(spark.read.parquet(f"{path}/model") for path in (before, after)))


def _answer(spark: SparkSession, tables_dir: str, requests: DataFrame | None = None, **flags) -> DataFrame:
    actions, model, properties = train(load_events(spark, tables_dir))
    reqs = requests if requests is not None else load_requests(spark, tables_dir)
    return rec.answer_requests(reqs, actions, model, serving_index(model, properties), DEFAULT_ACTIONS[0], **flags)


def recommend_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers from user histories alone; the request's item and return_self only
    matter for what is removed in the end."""
    reqs = load_requests(spark, tables_dir).filter(F.col("user").isNotNull())
    return _answer(spark, tables_dir, reqs, use_item=False)


def similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-only requests: items whose correlator lists resemble the query item's."""
    reqs = load_requests(spark, tables_dir).filter(F.col("item").isNotNull() & F.col("user").isNull())
    return _answer(spark, tables_dir, reqs, use_user=False, drop_purchased=False)


def recommend_blended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and item terms of each request, weighted by their biases."""
    return _answer(spark, tables_dir)


def boost_by_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blended requests plus non-negative field values as weighted boosts."""
    return _answer(spark, tables_dir, use_fields=True)


def require_history_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted requests where negative biases turn terms and fields into filters."""
    return _answer(spark, tables_dir, use_fields=True, use_filters=True)


def recommend_with_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full list for every valid request: engine results, then popular items."""
    actions, model, properties = train(load_events(spark, tables_dir))
    index, requests = serving_index(model, properties), load_requests(spark, tables_dir)
    answers = rec.answer_requests(
        requests, actions, model, index, DEFAULT_ACTIONS[0], use_fields=True, use_filters=True, score_filters=True
    )
    return rec.backfill(cut_lineage(answers, "answers"), requests, actions, model, index, DEFAULT_ACTIONS[0])


def serve_recommendation_requests(
    spark: SparkSession,
    tables_dir: str,
    index_root: str | None = None,
    trained_before: str | None = None,
    settings: rec.EngineSettings = rec.EngineSettings(),
) -> DataFrame:
    """Answer requests in full from the index published under ``index_root``.

    Only when there is none yet, one is trained on the events created before
    ``trained_before`` (UTC; default: all) and published there.  Histories and
    blacklists always use the whole log.
    """
    events = load_events(spark, tables_dir)
    known = events if trained_before is None else events.filter(F.col("creation_time") < F.lit(trained_before).cast("timestamp"))
    index = published_index(spark, known, index_root or fresh_dir(spark, "served-index"))
    model = index.filter(F.col("source") == "model").select("item", F.col("field").alias("action"), "term")
    actions = cut_lineage(co.select_actions(events)[0], "actions")
    return rec.answer_requests(
        load_requests(spark, tables_dir), actions, model, index, DEFAULT_ACTIONS[0],
        use_fields=True, use_filters=True, score_filters=True, settings=settings,
    )


DEPLOYED_SETTINGS = rec.EngineSettings(
    user_bias=2.0, item_bias=0.5, blacklist_events=("purchase", "view"), fields=(("category", ("Books", "Music"), 1.5),)
)


def serve_published_model(spark: SparkSession, tables_dir: str, index_root: str | None = None) -> DataFrame:
    """The recommender as deployed: an index trained before May 2026 answers
    later requests under the deployed engine settings."""
    return serve_recommendation_requests(spark, tables_dir, index_root, "2026-05-01 00:00:00", DEPLOYED_SETTINGS)


def filter_by_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items meeting every negative-bias field clause of each request."""
    properties = co.item_properties(load_events(spark, tables_dir))
    return rec.filter_by_fields(load_requests(spark, tables_dir), properties)


# --------------------------------------------------------------------------- #
# The same results in SQL (DuckDB dialect), over the raw tables
# --------------------------------------------------------------------------- #


def _f(x: str) -> str:
    return f"(CASE WHEN ({x}) > 0 THEN ({x}) * ln({x}) ELSE 0 END)"


_LLR = (
    "round(greatest(0, 2 * ("
    + " + ".join([_f("k11"), _f("a - k11"), _f("b - k11"), _f("n - a - b + k11"), _f("n")])
    + " - "
    + " - ".join([_f("a"), _f("n - a"), _f("b"), _f("n - b")])
    + ")), 6)"
)

ACTIONS_CTE = """
actions AS (
  SELECT DISTINCT event_id, event AS action, entity_id AS "user", target_entity_id AS target, event_time AS ts
  FROM action_events
  WHERE entity_type = 'user' AND event IN ('purchase', 'view')
    AND entity_id <> '' AND target_entity_id IS NOT NULL AND target_entity_id <> ''
)"""

CAPPED_CTE = """
triples AS (
  SELECT DISTINCT action, "user", target, md5(action || '|' || "user" || '|' || target) AS k FROM actions
),
per_user AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY action, "user" ORDER BY k) AS rn FROM triples
  ) WHERE rn <= 500
),
capped AS (
  SELECT action, "user", target, count(*) OVER (PARTITION BY action, target) AS target_users
  FROM (SELECT *, row_number() OVER (PARTITION BY action, target ORDER BY k) AS rn2 FROM per_user)
  WHERE rn2 <= 500
)"""

LLR_CTE = f"""
universe AS (SELECT count(DISTINCT "user")::DOUBLE AS n FROM actions),
pairs AS (
  SELECT s.action, p.target AS item, s.target AS term,
         p.target_users::DOUBLE AS a, s.target_users::DOUBLE AS b, count(*) AS k11
  FROM capped p JOIN capped s ON p."user" = s."user"
  WHERE p.action = 'purchase' AND (s.action <> 'purchase' OR s.target <> p.target)
  GROUP BY ALL
),
llr AS (
  SELECT * FROM (SELECT action, item, term, k11, {_LLR} AS llr FROM pairs, universe) WHERE llr > 0
)"""

MODEL_CTE = """
model AS (
  SELECT * FROM (
    SELECT action, item, term, llr,
           row_number() OVER (PARTITION BY action, item ORDER BY llr DESC, term) AS rank
    FROM llr
  ) WHERE rank <= 50
)"""

PROPERTIES_CTE = """
prop_events AS (
  SELECT entity_id AS item, event, event_time, event_id,
         CASE WHEN event = '$set' THEN try_cast(try_cast(properties AS JSON) AS MAP(VARCHAR, VARCHAR[])) END AS m,
         CASE WHEN event = '$unset' AND json_type(try_cast(properties AS JSON)) = 'OBJECT'
              THEN json_keys(try_cast(properties AS JSON)) END AS ks
  FROM action_events
  WHERE entity_type = 'item' AND event IN ('$set', '$unset') AND entity_id <> ''
),
set_events AS (
  SELECT * FROM prop_events
  WHERE m IS NOT NULL
    AND len(list_filter(map_values(m), lambda x: x IS NULL)) = 0
    AND len(list_filter(flatten(map_values(m)), lambda x: x IS NULL)) = 0
),
touched AS (
  SELECT item, event, event_time, event_id, unnest(map_keys(m)) AS field, unnest(map_values(m)) AS vals FROM set_events
  UNION ALL
  SELECT item, event, event_time, event_id, unnest(ks) AS field, NULL::VARCHAR[] AS vals FROM prop_events WHERE ks IS NOT NULL
),
props AS (
  SELECT item, field, vals AS "values" FROM (
    SELECT *, row_number() OVER (PARTITION BY item, field ORDER BY event_time DESC, event_id DESC) AS rn FROM touched
  ) WHERE rn = 1 AND event = '$set'
)"""

INDEX_CTE = """
postings AS (
  SELECT DISTINCT field, term, item, source FROM (
    SELECT action AS field, term, item, 'model' AS source FROM model
    UNION ALL
    SELECT field, unnest("values") AS term, item, 'property' AS source FROM props
  )
),
wp AS (
  SELECT p.*, pow(1 + ln(d.n / (f.df + 1)), 2) AS idf2
  FROM postings p
  JOIN (SELECT field, term, count(DISTINCT item) AS df FROM postings GROUP BY ALL) f USING (field, term)
  CROSS JOIN (SELECT count(DISTINCT item)::DOUBLE AS n FROM postings) d
)"""

HISTORY_CTE = """
history AS (
  SELECT "user", action, target, max(ts) AS last_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY "user", action ORDER BY ts DESC, event_id DESC) AS rn FROM actions
  ) WHERE rn <= 100 GROUP BY ALL
)"""

REQUESTS_CTE = """
reqs AS (
  SELECT request_id, "user", item, user_bias, item_bias, fields, blacklist_items, return_self, coalesce(num, 20) AS num
  FROM rec_requests WHERE "user" IS NOT NULL OR item IS NOT NULL
),
bought AS (SELECT DISTINCT "user", target AS item FROM actions WHERE action = 'purchase')"""

_PIPELINE = ",".join([ACTIONS_CTE, CAPPED_CTE, LLR_CTE, MODEL_CTE, PROPERTIES_CTE, INDEX_CTE, HISTORY_CTE])

INGEST_ACTION_EVENTS_SQL = """
SELECT DISTINCT * FROM action_events
WHERE entity_id <> '' AND (
  (event IN ('purchase', 'view') AND entity_type = 'user' AND target_entity_id IS NOT NULL AND target_entity_id <> '')
  OR (event = '$unset' AND entity_type = 'item' AND json_type(try_cast(properties AS JSON)) = 'OBJECT')
  OR (event = '$set' AND entity_type = 'item' AND coalesce((
        SELECT m IS NOT NULL
           AND len(list_filter(map_values(m), lambda x: x IS NULL)) = 0
           AND len(list_filter(flatten(map_values(m)), lambda x: x IS NULL)) = 0
        FROM (SELECT try_cast(try_cast(properties AS JSON) AS MAP(VARCHAR, VARCHAR[])) AS m)), false))
)"""
SELECT_ACTIONS_SQL = f"WITH {ACTIONS_CTE} SELECT event_id, action, \"user\", target, ts FROM actions"
USER_UNIVERSE_SQL = f'WITH {ACTIONS_CTE} SELECT DISTINCT "user" FROM actions'
CAP_INTERACTIONS_SQL = f'WITH {ACTIONS_CTE},{CAPPED_CTE} SELECT action, "user", target FROM capped'
COOCCURRENCE_LLR_SQL = (
    f"WITH {ACTIONS_CTE},{CAPPED_CTE},{LLR_CTE} SELECT item, term, k11, llr FROM llr WHERE action = 'purchase'"
)
CROSS_OCCURRENCE_LLR_SQL = (
    f"WITH {ACTIONS_CTE},{CAPPED_CTE},{LLR_CTE} SELECT action, item, term, k11, llr FROM llr WHERE action <> 'purchase'"
)
TRAIN_COOCCURRENCE_MODEL_SQL = (
    f"WITH {ACTIONS_CTE},{CAPPED_CTE},{LLR_CTE},{MODEL_CTE} SELECT action, item, term, llr, rank FROM model"
)
ITEM_PROPERTIES_SQL = f'WITH {PROPERTIES_CTE} SELECT item, field, "values" FROM props'
INDEX_FIELDS_SQL = (
    f"WITH {PROPERTIES_CTE} SELECT DISTINCT field FROM (SELECT field FROM props "
    "UNION ALL SELECT 'purchase' UNION ALL SELECT 'view')"
)
ITEM_DOCUMENTS_SQL = f"""WITH {ACTIONS_CTE},{CAPPED_CTE},{LLR_CTE},{MODEL_CTE},{PROPERTIES_CTE},
lists AS (SELECT item, action AS field, list(term ORDER BY rank) AS terms FROM model GROUP BY ALL)
SELECT item, field, terms FROM lists WHERE NOT EXISTS (SELECT 1 FROM props p WHERE p.item = lists.item AND p.field = lists.field)
UNION ALL SELECT item, field, "values" AS terms FROM props"""
RECENT_USER_HISTORY_SQL = f"""WITH {ACTIONS_CTE},{HISTORY_CTE}
SELECT "user", action, target, last_ts FROM history
WHERE "user" IN (SELECT "user" FROM rec_requests WHERE "user" IS NOT NULL)"""
RECOMMEND_FOR_ALL_USERS_SQL = f"""WITH {_PIPELINE},
scored AS (
  SELECT h."user", w.item, sum(w.idf2) AS score
  FROM history h JOIN wp w ON w.field = h.action AND w.term = h.target GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY round(score, 6) DESC, item) AS rank FROM scored)
SELECT "user", item, score, rank FROM ranked
WHERE rank <= 20
  AND NOT EXISTS (SELECT 1 FROM actions a WHERE a.action = 'purchase' AND a."user" = ranked."user" AND a.target = ranked.item)"""

_USER_TERMS = """
  SELECT r.request_id, h.action AS field, h.target AS term,
         CASE WHEN r.user_bias > 0 THEN r.user_bias ELSE 1 END AS weight, 'any' AS scope
  FROM reqs r JOIN history h ON h."user" = r."user\""""
_ITEM_TERMS = """
  SELECT r.request_id, m.action AS field, m.term,
         CASE WHEN r.item_bias > 0 THEN r.item_bias ELSE 1 END AS weight, 'any' AS scope
  FROM reqs r JOIN model m ON m.item = r.item"""
_FIELD_ROWS = """
field_rows AS (
  SELECT request_id, clause, f.name AS name, f.bias AS bias,
         unnest(CASE WHEN len(list_distinct(f."values")) = 0 THEN [NULL] ELSE list_distinct(f."values") END) AS value
  FROM (SELECT request_id, unnest(fields) AS f, generate_subscripts(fields, 1) AS clause FROM reqs)
  WHERE f.name IS NOT NULL AND f."values" IS NOT NULL AND f.bias IS NOT NULL
)"""
_BOOST_TERMS = """
  SELECT DISTINCT request_id, name AS field, value AS term, bias AS weight, 'property' AS scope
  FROM field_rows WHERE bias >= 0 AND value IS NOT NULL"""


def _answer_sql(term_parts: list[str], filters: bool, purchased: bool, where: str) -> str:
    clauses = ""
    if filters:
        clauses = """,
clause_terms AS (
  SELECT request_id, 'field:' || clause AS clause, name AS field, value AS term, 'property' AS scope
  FROM field_rows WHERE bias < 0
  UNION ALL
  SELECT r.request_id, 'user:' || h.action, h.action, h.target, 'any'
  FROM reqs r JOIN history h ON h."user" = r."user" WHERE r.user_bias < 0
  UNION ALL
  SELECT r.request_id, 'item:' || m.action, m.action, m.term, 'any'
  FROM reqs r JOIN model m ON m.item = r.item WHERE r.item_bias < 0
),
clause_count AS (SELECT request_id, count(DISTINCT clause) AS clauses FROM clause_terms GROUP BY ALL),
met AS (
  SELECT request_id, item, count(DISTINCT clause) AS clauses_met
  FROM clause_terms c JOIN postings p USING (field, term)
  WHERE c.scope = 'any' OR p.source = c.scope GROUP BY ALL
)"""
    keep = ""
    if filters:
        keep = """
  AND (s.request_id NOT IN (SELECT request_id FROM clause_count)
       OR EXISTS (SELECT 1 FROM met JOIN clause_count USING (request_id)
                  WHERE met.request_id = s.request_id AND met.item = s.item AND met.clauses_met = clause_count.clauses))"""
    drops = []
    if purchased:
        drops.append('NOT EXISTS (SELECT 1 FROM bought b WHERE b."user" = r."user" AND b.item = k.item)')
    drops.append("NOT coalesce(list_contains(r.blacklist_items, k.item), false)")
    drops.append("NOT (coalesce(r.item = k.item, false) AND NOT coalesce(r.return_self, false))")
    return f"""WITH {_PIPELINE},{REQUESTS_CTE},{_FIELD_ROWS}{clauses},
terms AS ({' UNION ALL '.join(term_parts)}),
scored AS (
  SELECT t.request_id, p.item, sum(t.weight * p.idf2) AS score
  FROM terms t JOIN wp p USING (field, term)
  WHERE t.scope = 'any' OR p.source = t.scope
  GROUP BY ALL
),
kept AS (SELECT s.* FROM scored s WHERE true {keep}),
ranked AS (
  SELECT k.*, row_number() OVER (PARTITION BY k.request_id ORDER BY round(k.score, 6) DESC, k.item) AS rank
  FROM kept k
)
SELECT k.request_id, k.item, k.score, k.rank
FROM ranked k JOIN reqs r USING (request_id)
WHERE k.rank <= r.num AND {where} AND {' AND '.join(drops)}"""


RECOMMEND_FOR_REQUESTS_SQL = _answer_sql([_USER_TERMS], False, True, 'r."user" IS NOT NULL')
SIMILAR_ITEMS_SQL = _answer_sql([_ITEM_TERMS], False, False, 'r.item IS NOT NULL AND r."user" IS NULL')
RECOMMEND_BLENDED_SQL = _answer_sql([_USER_TERMS, _ITEM_TERMS], False, True, "true")
BOOST_BY_FIELDS_SQL = _answer_sql([_USER_TERMS, _ITEM_TERMS, _BOOST_TERMS], False, True, "true")
REQUIRE_HISTORY_MATCH_SQL = _answer_sql([_USER_TERMS, _ITEM_TERMS, _BOOST_TERMS], True, True, "true")
FILTER_BY_FIELDS_SQL = f"""WITH {PROPERTIES_CTE},
reqs AS (SELECT * FROM rec_requests),{_FIELD_ROWS},
clauses AS (SELECT * FROM field_rows WHERE bias < 0),
prop_terms AS (SELECT DISTINCT item, field, unnest("values") AS term FROM props),
met AS (
  SELECT c.request_id, p.item, count(DISTINCT c.clause) AS n
  FROM clauses c JOIN prop_terms p ON p.field = c.name AND p.term = c.value GROUP BY ALL
)
SELECT m.request_id, m.item FROM met m
JOIN (SELECT request_id, count(DISTINCT clause) AS n FROM clauses GROUP BY ALL) c USING (request_id)
WHERE m.n = c.n"""

"""Recommenders measured on purchases they have not seen."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from shelfwise.plans import recommender


def test_all_recommenders_face_the_same_later_purchases(spark, sf_tiny):
    cutoff = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc).timestamp()
    rows = {r["recommender"]: r for r in recommender.compare_recommenders(spark, sf_tiny, "2026-05-01 00:00:00").collect()}
    before, after = set(), set()
    for r in recommender.load_events(spark, sf_tiny).where("entity_type = 'user' and event = 'purchase'").selectExpr("*", "unix_micros(event_time) / 1e6 t").collect():
        if r["entity_id"] and r["target_entity_id"]:
            (before if r["t"] < cutoff else after).add((r["entity_id"], r["target_entity_id"]))
    tests, buyers = after - before, defaultdict(set)
    for user, item in before:
        buyers[item].add(user)
    popular = sorted(buyers, key=lambda item: (-len(buyers[item]), item))[:20]
    users = {user for user, _ in tests}
    lists = {(user, item) for user in users for item in popular} - before
    hits = lists & tests
    assert tuple(rows["popular"])[1:] == (len(users), len(tests), len(lists), len(hits), len({user for user, _ in hits}))
    assert rows.keys() == {"cooccurrence", "popular", "factors"}
    for r in rows.values():
        assert (r["n_users"], r["n_test"]) == (len(users), len(tests))
        assert r["n_users_hit"] <= r["n_hits"] <= r["n_test"] and r["n_recommended"] > 0
    held = recommender.cooccurrence_holdout_evaluation(spark, sf_tiny, "2026-05-01 00:00:00").collect()
    own = rows["cooccurrence"]
    assert [own["n_test"], own["n_recommended"], own["n_hits"]] == [sum(r[c] for r in held) for c in ("n_test", "n_recommended", "n_hits")]

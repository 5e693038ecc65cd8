"""The co-occurrence recommender on a small made-up bakery log, against the same
ratios and scores worked out in plain Python from their definitions."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import hot_keys
from shelfwise.operators import cooccurrence as co
from shelfwise.operators import recommend as rec
from shelfwise.sources.events import EVENT_SCHEMA

# One line per customer: what they bought, then what they looked at.
LOG = {
    "odile": ("rye baguette", "rye seeds oven"),
    "piotr": ("rye bagel", "seeds bagel"),
    "quinn": ("baguette brioche", "butter oven brioche"),
    "rosa": ("rye baguette brioche", "rye butter"),
    "sven": ("bagel", "seeds toaster"),
    "tove": ("", "butter seeds"),
    "uma": ("pretzel", "oven"),
}
FLOUR = {"rye": ["dark"], "bagel": ["light", "malted"], "baguette": ["light"], "brioche": ["light"], "pretzel": ["dark"]}


@pytest.fixture(scope="module")
def events(spark):
    rows, start = [], dt.datetime(2026, 2, 1)

    def add(event, kind, entity, target, properties):
        at = start + dt.timedelta(minutes=len(rows))
        rows.append((len(rows) + 1, event, kind, entity, target and "item", target, properties, at, at))

    for column, event in enumerate(("purchase", "view")):
        for user, targets in LOG.items():
            for target in targets[column].split():
                add(event, "user", user, target, None)
    for item, values in FLOUR.items():
        add("$set", "item", item, None, '{"flour": ["%s"]}' % '", "'.join(values))
    return spark.createDataFrame([*rows, rows[0], rows[0]], EVENT_SCHEMA)  # copies change nothing


@pytest.fixture(scope="module")
def trained(events):
    actions, _ = co.select_actions(events)
    model = co.top_correlators(co.correlator_llr(co.cap_interactions(actions), "purchase", co.count_users(actions)))
    properties = co.item_properties(events)
    return actions, model, properties, rec.weighted_postings(rec.postings(model, properties))


def users_by_target():
    found = defaultdict(set)
    for user, targets in LOG.items():
        for event, names in zip(("purchase", "view"), targets):
            for name in names.split():
                found[event, name].add(user)
    return found


def expected_model():
    """Correlators by (action, item): G^2 over the four cells of each pair."""
    users, out = users_by_target(), defaultdict(dict)
    for (event, item), buyers in users.items():
        for (action, term), actors in users.items():
            both = len(buyers & actors)
            if event != "purchase" or not both or (action, term) == ("purchase", item):
                continue
            cells = {(a, b): sum((u in buyers) == a and (u in actors) == b for u in LOG) for a in (0, 1) for b in (0, 1)}
            ratio = 0.0
            for (a, b), n in cells.items():
                row, column = cells[a, 0] + cells[a, 1], cells[0, b] + cells[1, b]
                ratio += 2 * n * math.log(n * len(LOG) / (row * column)) if n else 0
            if round(ratio, 6) > 0:
                out[action, item][term] = ratio
    return out


def expected_postings():
    """Items by (field, term), and each term's weight: its squared idf."""
    held = defaultdict(set)
    for (action, item), terms in expected_model().items():
        for term in terms:
            held[action, term].add(item)
    for item, values in FLOUR.items():
        for value in values:
            held["flour", value].add(item)
    items = len(set().union(*held.values()))
    return held, {key: (1 + math.log(items / (len(found) + 1))) ** 2 for key, found in held.items()}


def scores(terms):
    """Summed weights of all items that hold any of the weighted terms."""
    held, weight = expected_postings()
    out = Counter()
    for key, bias in terms:
        for item in held.get(key, ()):
            out[item] += bias * weight[key]
    return out


def history(user):
    return [(event, name) for event, names in zip(("purchase", "view"), LOG[user]) for name in names.split()]


def test_correlators(trained):
    got = {(r["action"], r["item"], r["term"]): r["llr"] for r in trained[1].collect()}
    expected = {(a, i, t): llr for (a, i), terms in expected_model().items() for t, llr in terms.items()}
    assert got == pytest.approx(expected, abs=1e-5)
    # Worked out by hand: 3 of 7 bought rye, 3 baguettes, 2 both.
    by_hand = 2 * (2 * math.log(14 / 9) + 2 * math.log(7 / 12) + 3 * math.log(21 / 16))
    assert got["purchase", "rye", "baguette"] == pytest.approx(by_hand, abs=1e-5)


FIELDS = ("user", "user_bias", "item", "item_bias", "fields", "blacklist_items", "return_self", "num")
REQUEST_SCHEMA = (
    "request_id long, user string, user_bias double, item string, item_bias double, "
    "fields array<struct<name:string,values:array<string>,bias:double>>, blacklist_items array<string>, "
    "return_self boolean, num int"
)


def make_requests(spark, *requests):
    rows = [(i, *[r.get(f) for f in FIELDS]) for i, r in enumerate(requests)]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def answers(spark, trained, *requests, **options):
    actions, model, _, index = trained
    rows = rec.answer_requests(make_requests(spark, *requests), actions, model, index, "purchase", **options)
    out = [{} for _ in requests]
    for r in rows.orderBy("request_id", "rank").collect():
        out[r["request_id"]][r["item"]] = r["score"]
    return out


def without(found, *names):
    return {item: score for item, score in found.items() if item not in names}


def flour(values, bias):
    return {"name": "flour", "values": values, "bias": bias}


def test_user_requests(spark, trained):
    expected = scores([(key, 1) for key in history("odile")])
    got = answers(
        spark, trained, {"user": "odile"}, {"user": "odile", "user_bias": 3.0, "blacklist_items": ["brioche"]}, {}, {"user": "tove"}, {"user": "odile", "num": 1}
    )
    assert got[0] == pytest.approx(without(expected, "rye", "baguette"))
    assert got[1] == pytest.approx({i: 3 * s for i, s in without(expected, "rye", "baguette", "brioche").items()})
    assert got[2] == {}  # neither user nor item
    assert got[3] == pytest.approx(scores([(key, 1) for key in history("tove")]))
    best = min(expected, key=lambda i: (-round(expected[i], 6), i))
    assert set(got[4]) == {best} - {"rye", "baguette"}  # removed after the cut


def test_item_requests(spark, trained):
    terms = [((action, term), 1) for (action, item), found in expected_model().items() if item == "rye" for term in found]
    got = answers(spark, trained, {"item": "rye"}, {"item": "rye", "return_self": True})
    assert got[0] == pytest.approx(without(scores(terms), "rye"))
    assert got[1] == pytest.approx(dict(scores(terms)))


def test_fields_boost_and_filter(spark, trained):
    options = {"use_fields": True, "use_filters": True}
    dark, light = {i for i, v in FLOUR.items() if "dark" in v}, {i for i, v in FLOUR.items() if "light" in v}
    own = [(key, 1) for key in history("tove")]
    requests = [{"user": "tove", "fields": f} for f in (
        [flour(["dark"], 2.0)],
        [flour(["dark"], -1.0)],
        [flour(["dark", "dark"], -1.0), flour(["light"], -1.0)],
        [flour([], -1.0)],
        [flour(None, -1.0), {"name": None, "values": ["dark"], "bias": -1.0}],
    )]
    got = answers(spark, trained, *requests, **options)
    assert got[0] == pytest.approx(dict(scores([*own, (("flour", "dark"), 2.0)])))
    assert got[1] == pytest.approx({i: s for i, s in scores(own).items() if i in dark})
    assert got[2] == pytest.approx({i: s for i, s in scores(own).items() if i in dark & light})
    assert got[3] == {}  # a filter without values lets nothing pass
    assert got[4] == pytest.approx(dict(scores(own)))  # incomplete fields are ignored
    scored = answers(spark, trained, requests[1], score_filters=True, **options)[0]
    assert scored == pytest.approx({i: s for i, s in scores([*own, (("flour", "dark"), 1)]).items() if i in dark})


def test_items_passing_filters(spark, trained):
    requests = make_requests(spark, {"fields": [flour(["malted", "dark"], -1.0)]}, {"fields": [flour([], -1.0)]})
    got = {(r["request_id"], r["item"]) for r in rec.filter_by_fields(requests, trained[2]).collect()}
    assert got == {(0, "rye"), (0, "bagel"), (0, "pretzel")}


def test_engine_settings_yield_to_requests(spark, trained):
    settings = rec.EngineSettings(user_bias=2.0, num=2, return_self=True, fields=[("flour", ["dark"], 1.5)])
    own = [(key, 2.0) for key in history("tove")]
    got = answers(
        spark, trained, {"user": "tove"}, {"user": "tove", "user_bias": 5.0, "num": 9, "fields": [flour(["light"], 1.0)]},
        use_fields=True, settings=settings,
    )
    expected = scores([*own, (("flour", "dark"), 1.5)])
    assert got[0] == pytest.approx(dict(sorted(expected.items(), key=lambda x: (-round(x[1], 6), x[0]))[:2]))
    own = [(key, 5.0) for key in history("tove")]
    assert got[1] == pytest.approx(dict(scores([*own, (("flour", "dark"), 1.5), (("flour", "light"), 1.0)])))


def test_blacklist_events(spark, trained):
    expected = scores([(key, 1) for key in history("quinn")])
    for events, removed in ((None, {"baguette", "brioche"}), ([], set()), (["view"], {"brioche"})):
        settings = rec.EngineSettings(blacklist_events=events)
        assert answers(spark, trained, {"user": "quinn"}, settings=settings)[0] == pytest.approx(without(expected, *removed))


def test_hot_terms_are_split_without_changing_scores(spark, trained, monkeypatch):
    requests = [{"user": user} for user in LOG for _ in range(5)]
    whole = answers(spark, trained, *requests)
    monkeypatch.setattr(hot_keys, "MATCHES_PER_TASK", 2)
    for a, b in zip(answers(spark, trained, *requests), whole):
        assert a == pytest.approx(b)


def test_popular_items_fill_lists(spark, trained):
    actions, model, _, index = trained
    requests = make_requests(
        spark,
        {"user": "new"},
        {"user": "rosa", "num": 4},
        {"user": "new", "num": 2, "blacklist_items": ["rye"]},
        {"user": "new", "fields": [flour(["dark"], -1.0)]},
        {"user": "new", "fields": [flour([], -1.0)]},
        {"num": 3},
    )
    found = rec.answer_requests(requests, actions, model, index, "purchase", use_fields=True, use_filters=True)
    rows = rec.backfill(found, requests, actions, model, index, "purchase").orderBy("request_id", "rank").collect()
    lists = defaultdict(list)
    for r in rows:
        lists[r["request_id"]].append((r["item"], r["source"]))
        assert r["rank"] == len(lists[r["request_id"]])
    popular = ["baguette", "rye", "bagel", "brioche", "pretzel"]  # 3, 3, 2, 2 and 1 buyers
    assert lists[0] == [(i, "popular") for i in popular]
    assert sorted(i for i, _ in lists[1]) == ["bagel", "pretzel"]  # all that rosa has not bought
    assert lists[2] == [("baguette", "popular"), ("bagel", "popular")]
    assert lists[3] == [("rye", "popular"), ("pretzel", "popular")]
    assert 4 not in lists and 5 not in lists


def test_history_keeps_newest(spark, events):
    actions, _ = co.select_actions(events)
    hist = rec.recent_history(actions, None, max_events=1).filter(F.col("user") == "quinn").collect()
    assert {(r["action"], r["target"]) for r in hist} == {("purchase", "brioche"), ("view", "brioche")}


def test_action_summary_counts_and_samples(spark, events):
    actions, _ = co.select_actions(events)
    got = {r["source"]: r for r in co.action_summary(actions, co.item_properties(events)).collect()}
    assert {source: r["rows"] for source, r in got.items()} == {"purchase": 11, "view": 15, "item_properties": 5}
    for r in got.values():
        assert 1 <= len(r["samples"]) <= 2
        assert all(s.startswith("{") for s in r["samples"])
    none = co.action_summary(actions, co.item_properties(events.filter("entity_type = 'user'"))).collect()
    assert [(r["rows"], r["samples"]) for r in none if r["source"] == "item_properties"] == [(0, [])]

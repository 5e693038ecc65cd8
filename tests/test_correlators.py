"""Correlators counted where the histories of an item meet."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import ragged
from shelfwise.operators import best_matches
from shelfwise.operators import cooccurrence as co
from shelfwise.operators import correlators
from shelfwise.operators import recommend as rec


@pytest.mark.parametrize("cap, at_once", [(4, 1), (500, 50), (500, 1_000_000)])
def test_lists_equal_those_of_all_scored_pairs(spark, monkeypatch, cap, at_once):
    monkeypatch.setattr(ragged, "VALUES_AT_ONCE", at_once)
    pick = random.Random(cap)
    rows = [(pick.choice("pvvw"), f"u{int(pick.random() ** 2 * 50)}", f"i{int(pick.random() ** 3 * 30)}") for _ in range(900)]
    actions = spark.createDataFrame(rows, "action string, user string, target string")
    capped, users = co.cap_interactions(actions, cap), co.count_users(actions)
    wanted = co.top_correlators(co.correlator_llr(capped, "p", users), 7).collect()
    found = correlators.strongest_correlators(capped, "p", users, 7).collect()
    by_key = lambda table: {(r["action"], r["item"], r["rank"]): (r["term"], pytest.approx(r["llr"], abs=2e-6)) for r in table}
    assert {(r["action"], r["item"], r["rank"]): (r["term"], r["llr"]) for r in found} == by_key(wanted) != {}
    assert len(found) == len(wanted)


def test_all_ratios_are_scored_where_histories_meet(spark, monkeypatch):
    monkeypatch.setattr(correlators, "ROWS_AT_ONCE", 7)
    pick = random.Random(5)
    rows = [(pick.choice("pvvw"), f"u{int(pick.random() ** 2 * 50)}", f"i{int(pick.random() ** 3 * 30)}") for _ in range(900)]
    actions = spark.createDataFrame(rows, "action string, user string, target string")
    capped, users = co.cap_interactions(actions), co.count_users(actions)
    found = correlators.all_correlators(capped, "p", users, F.col("action") != "v")
    wanted = co.correlator_llr(capped, "p", users).where("action != 'v'")
    by_key = lambda table: {(r["action"], r["item"], r["term"], r["k11"]): r["llr"] for r in table.collect()}
    assert by_key(found) == pytest.approx(by_key(wanted), abs=2e-6) and not found.isEmpty()
    shuffled = found._jdf.queryExecution().optimizedPlan().toString().split("MapInArrow")
    assert len(shuffled) == 2 and "Join" not in shuffled[0]  # pairs are made after the last shuffle


def test_no_pair_has_a_row_of_its_own_in_a_shuffle(spark):
    rows = [("p", f"u{u}", f"i{i}") for u in range(30) for i in range(30)]
    capped = co.cap_interactions(spark.createDataFrame(rows, "action string, user string, target string"))
    sent = correlators.histories_by_item(capped, "p", *correlators.number_terms(capped))
    assert sent.count() == 30  # one row for each item, with the histories of all its users


def test_no_interactions_give_no_correlators(spark):
    none = co.cap_interactions(spark.createDataFrame([], "action string, user string, target string"))
    assert correlators.strongest_correlators(none, "p", 0, 5).isEmpty()


@pytest.mark.parametrize("longest", [2, 1000])
def test_best_matches_equal_the_ranked_sums_of_all_matches(spark, monkeypatch, longest):
    monkeypatch.setattr(best_matches, "LONGEST_LIST", longest)
    monkeypatch.setattr(ragged, "VALUES_AT_ONCE", 40)
    pick = random.Random(longest)
    held = {(pick.choice("pv"), f"t{int(pick.random() ** 2 * 20)}", f"i{pick.randrange(40)}", pick.choice(["model", "property"])) for _ in range(500)}
    index = rec.weighted_postings(spark.createDataFrame(sorted(held), "field string, term string, item string, source string"))
    asked = [(r, pick.choice("pv"), f"t{pick.randrange(25)}", pick.choice([0.0, 1.0, 2.5]), pick.choice(["any", "property"])) for r in range(30) for _ in range(6)]
    terms = spark.createDataFrame(asked, "request_id long, field string, term string, weight double, scope string")
    columns = ["request_id", "rank", "item", F.round("score", 6)]
    wanted = rec.rank_and_cut(rec.score_terms(terms, index), None, 5).select(*columns).collect()
    assert sorted(best_matches.best_matches(terms, index, 5).select(*columns).collect()) == sorted(wanted) != []
    sought = [(r, f"c{c}", "v", f"t{pick.randrange(12)}" if c else None, "any") for r in range(20) for c in pick.choice([(), (1,), (1, 1, 2), (1, 2, 2, 2), (0, 1)])]
    clauses = spark.createDataFrame(sought, "request_id long, clause string, field string, term string, scope string")
    wanted = rec.rank_and_cut(rec.keep_passing(rec.score_terms(terms, index), clauses, index), None, 5).select(*columns).collect()
    assert sorted(best_matches.best_matches(terms, index, 5, clauses).select(*columns).collect()) == sorted(wanted) != []
    lists = best_matches.item_lists(index, index.select("item").distinct().withColumn("code", F.substring("item", 2, 9).cast("int")))
    assert lists.count() < index.count() and lists.agg(F.max(F.size("codes"))).first()[0] <= longest


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def held_by_all(spark):
    """Thirty items that hold the same property, and as many requests."""
    items = spark.range(30).select(F.lit("kind").alias("field"), F.lit("book").alias("term"), F.format_string("i%02d", "id").alias("item"))
    return items.withColumn("source", F.lit("property")), spark.range(30).withColumnRenamed("id", "request_id")


def test_requests_do_not_carry_the_items_of_their_terms(spark):
    items, requests = held_by_all(spark)
    terms = requests.selectExpr("request_id", "'kind' AS field", "'book' AS term", "1D AS weight", "'property' AS scope")
    found = best_matches.best_matches(terms, rec.weighted_postings(items), 2)
    assert "codes" not in plan_of(found)
    assert sorted((r["request_id"], r["rank"], r["item"]) for r in found.collect()) == [(r, i + 1, f"i0{i}") for r in range(30) for i in range(2)]


def test_filtered_items_are_not_shuffled(spark):
    items, requests = held_by_all(spark)
    fields = "array(named_struct('name', 'kind', 'values', array('book', 'none'), 'bias', -1D)) AS fields"
    found = rec.filter_by_fields(requests.selectExpr("request_id", fields), items.select("item", "field", F.array("term").alias("values")))
    assert "item" not in "".join(line for line in plan_of(found).splitlines() if "Exchange" in line)
    assert sorted(map(tuple, found.collect())) == [(r, f"i{i:02d}") for r in range(30) for i in range(30)]

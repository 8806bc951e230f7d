"""Operators on a handful of made-up rows, with answers worked out by hand."""

import datetime as dt

import pytest

from cartwise.operators import baskets, factorization as fz, prepare, serving

D = dt.date(2026, 1, 5)
T = dt.datetime(2026, 1, 5, 6)
ORDERS = "user_id string, order_id string, order_date date, store_id string, order_product_list array<string>"
RULES = "antecedent array<string>, consequent string, confidence double, lift double, support double"
CATALOG = ("product_id string, product_name string, product_slug string, category string, base_price double, "
           "popularity_weight double")


def tuples(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame([("u1", "o1", D, "s1", ["a", "b"]), ("u1", "o2", D, None, ["a"]),
                                  ("u1", "o3", D, None, ["a", "c"]), ("u2", "o4", None, "s2", ["b"])], ORDERS)


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame([(["a"], "b", 0.5, 1.0, 0.2), (["b"], "a", 0.5, 2.0, 0.2), (["a"], "c", 0.25, 3.0, 0.1)], RULES)


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([("p0", "Apple Pie", "pie", "Desserts", 3.0, 1.0), ("p1", "Pie Crust", "crust", "Produce", 1.0, 1.0),
                                  ("p2", "Cola", "cola", "Drinks", 1.5, 1.0), ("p3", "Odds", "odds", "stuff", 1.0, 1.0)], CATALOG)


def test_item_support(orders):
    assert sorted(tuples(baskets.item_support(orders))) == [("a", 3, 0.75), ("b", 2, 0.5), ("c", 1, 0.25)]


def test_top_rules_and_item_lookup(spark, rules):
    assert [(r.rank, r.antecedent, r.consequent) for r in baskets.top_rules(rules, 2).collect()] == [(1, ["b"], "a"), (2, ["a"], "b")]
    items = spark.createDataFrame([("a",), ("z",)], "product_slug string")
    assert tuples(baskets.item_lookup(items, rules)) == [
        ("a", '[{"consequent":"b","rule_score":0.5},{"consequent":"c","rule_score":0.25}]')]


def test_matrix_links_and_user_hits(spark, orders):
    matrix, items, users = fz.interaction_matrix(orders)
    assert sorted(tuples(users)) == [("u1", 1), ("u2", 2)] and sorted(tuples(items)) == [("a", 1), ("b", 2), ("c", 3)]
    assert sorted(tuples(matrix)) == [(1, 1, 3, 5, 0.6), (1, 2, 1, 5, 0.2), (1, 3, 1, 5, 0.2), (2, 2, 1, 1, 1.0)]
    cases = spark.createDataFrame([("t1", "u1", ["a"], "b"), ("t2", "u1", ["a"], "new"), ("t3", "u9", ["a"], "b"),
                                   ("t4", "u2", ["c"], "a")], "order_id string, user_id string, cart array<string>, added string")
    linked = fz.link_holdout(cases, users, items)
    assert sorted((r.order_id, r.user_id_int, r.added_item_id) for r in linked.collect()) == [("t1", 1, 2), ("t4", 2, 1)]
    ranking = fz.user_top_items(prepare.user_item_ratings(orders), 5)
    assert tuples(fz.user_hit_rate(ranking, linked)) == [(2, 1, 0.5)]


def test_tuning_takes_the_earliest_best_trial(spark, orders):
    matrix, items, users = fz.interaction_matrix(orders)
    cases = spark.createDataFrame([("t1", "u1", ["a"], "b")], "order_id string, user_id string, cart array<string>, added string")
    trials = fz.tune_als(matrix, fz.link_holdout(cases, users, items), candidates=[(2, 1), (3, 2)], parallelism=2)
    # With three items, every trial's five best hold the added one.
    assert tuples(trials.orderBy("trial")) == [(1, 2, 1, 1.0), (2, 3, 2, 1.0)] and fz.best_trial(trials).trial == 1


def test_catalog_search_and_categories(catalog):
    hits = serving.search_catalog(catalog, ["PIE", "%"]).select("term", "position", "product_slug")
    assert tuples(hits.orderBy("position")) == [("PIE", 1, "pie"), ("PIE", 2, "crust")]
    assert tuples(serving.list_categories(catalog)) == [(1, "Produce", 0), (2, "Drinks", 2), (3, "Desserts", 3), (4, "stuff", 99)]


def test_rules_with_several_consequents(spark):
    carts = spark.createDataFrame([("t1", ["a", "b"], "x")], "order_id string, cart array<string>, added string")
    rules = spark.createDataFrame([(["a"], ["b", "c"], 0.8, 1.0, 0.1), (["a", "b"], ["c", "d"], 0.5, 1.0, 0.1), (["z"], ["e"], 1.0, 1.0, 0.1)],
                                  RULES.replace("consequent string", "consequent array<string>"))
    assert tuples(baskets.recommend_from_sets(carts, rules)) == [("t1", 1, "c", 0.5, 2), ("t1", 2, "d", 0.5, 1)]


def test_best_sellers_outside_the_cart(spark):
    counts = spark.createDataFrame([(p, n) for n, p in enumerate("gfedcba", 1)], "product string, count bigint")
    cases = spark.createDataFrame([(["a"], "f"), ([], "f"), (["x"], "e"), (["a", "b"], "g")], "cart array<string>, added string")
    assert baskets.best_seller_hits(cases, counts) == 3


def test_orders_without_store_or_landing_time(spark):
    rows = [("u", "o1", D, ["a", None, "a"]), ("u", "o1", D, ["a", None, "a"]), ("u", "o1", D, ["b"]), ("u", "o2", D, None)]
    raw = spark.createDataFrame(rows, "user_id string, order_id string, order_date date, products array<string>")
    assert sorted(tuples(prepare.prepare_orders(raw))) == [("u", "o1", D, ["a"]), ("u", "o1", D, ["b"])]


def test_lookup_changes(spark):
    lists = ['[{"consequent":"a"},{"product":"b"}]', '[{"product":"b"},{"product":"c"},{"product":"c"}]', "broken", None]
    rows = [("item", "k", x, T + dt.timedelta(days=i)) for i, x in enumerate(lists)] + [("item", "once", "[]", T)]
    got = serving.lookup_changes(spark.createDataFrame(rows + rows[:2], "lookup_kind string, lookup_key string, recommendations string, "
                                                                        "published_at timestamp"))
    assert [tuple(r)[4:] for r in got.orderBy("published_at").collect()] == [(["c"], ["a"], True), ([], ["b", "c"], True), ([], [], False)]


def test_recommendation_uptake(spark):
    answers = spark.createDataFrame([("r1", "als", ["a", "b", "a"]), ("r2", "als", ["z"]), ("r3", "mba", ["a"]), ("r4", "als", [])],
                                    "request_id string, source string, products array<string>")
    requests = spark.createDataFrame([(f"r{i}", "u1", T) for i in range(1, 5)], "request_id string, user_id string, requested_at timestamp")
    day = lambda n: D + dt.timedelta(days=n)
    cleaned = spark.createDataFrame([("u1", "o1", day(0), None, ["b"]), ("u1", "o2", day(1), None, ["a", "c"]), ("u1", "o3", day(7), None, ["a"]),
                                     ("u1", "o4", day(8), None, ["b"]), ("u1", "o5", None, None, ["b"])], ORDERS)
    assert sorted(tuples(serving.recommendation_uptake(answers, requests, cleaned))) == [("r1", "u1", 2, 2, 1), ("r2", "u1", 1, 2, 0)]


def test_exposure_counts_offers_and_orders(spark, orders, catalog):
    answers = spark.createDataFrame([("als", ["a", "pie", "a"]), ("mba", ["a"]), ("mba", []), (None, None)], "source string, products array<string>")
    got = serving.recommendation_exposure(answers, orders, catalog)
    assert sorted(tuples(got)) == [("a", 1, 1, 3), ("cola", 0, 0, 0), ("crust", 0, 0, 0), ("odds", 0, 0, 0), ("pie", 1, 0, 0)]


def test_guests_are_shown_merged_lists_of_their_cart(spark):
    entries = spark.createDataFrame([("item", "a", 1, "x", 0.5), ("item", "a", 2, "y", 0.4), ("item", "b", 1, "y", 0.3)],
                                    "lookup_kind string, lookup_key string, pos int, product string, score double")
    cases = spark.createDataFrame([(["a"], "x"), (["a"], "x"), (["a"], "y"), (["a", "b"], "y"), (["b"], "x"), (["c"], "x")],
                                  "cart array<string>, added string")
    assert serving.lookup_hits(cases, entries, k=1) == 3 and serving.lookup_hits(cases, entries, k=2) == 4
    assert serving.lookup_hits(cases.limit(0), entries) == 0


def test_equal_cases_count_as_often_as_they_occur(spark, rules):
    cases = spark.createDataFrame([("o1", ["a"], "b"), ("o1", ["a"], "b"), ("o2", ["a"], "z"), ("o3", ["q"], "b")],
                                  "order_id string, cart array<string>, added string")
    row = baskets.rule_hit_rate(cases, rules).first()
    assert (row["hits"], row["covered"], row["total"]) == (2, 3, 4)

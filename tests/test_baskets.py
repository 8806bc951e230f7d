"""Itemsets, rules, cart scoring and Hit@k on six small baskets, and against brute force."""

import itertools
import random
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwise.operators import baskets

BASKETS = [["a", "b", "c"], ["a", "b"], ["a", "c"], ["b", "c"], ["a", "b", "c"], ["a", "d"]]


def train(spark, rows=BASKETS):
    return spark.createDataFrame([(f"o{i}", b) for i, b in enumerate(rows)],
                                 "order_id string, order_product_list array<string>")


def carts(spark, rows):
    return spark.createDataFrame([(f"c{i}", c, a) for i, (c, a) in enumerate(rows)],
                                 "order_id string, cart array<string>, added string")


def test_itemsets_and_rules(spark):
    its = {tuple(r["items"]): r["freq"] for r in baskets.frequent_itemsets(train(spark), 2, 6).collect()}
    assert its == {("a",): 5, ("b",): 4, ("c",): 4, ("a", "b"): 3, ("a", "c"): 3, ("b", "c"): 3,
                   ("a", "b", "c"): 2}
    rules = baskets.association_rules(train(spark), 2, n=6)
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["lift"], r["support"])
           for r in rules.collect()}
    assert got[(("a",), "b")] == pytest.approx((0.6, 0.9, 0.5))
    assert got[(("b",), "c")] == pytest.approx((0.75, 1.125, 0.5))
    assert got[(("a", "b"), "c")] == pytest.approx((2 / 3, 1.0, 1 / 3))
    assert got[(("b", "c"), "a")] == pytest.approx((2 / 3, 0.8, 1 / 3))
    assert len(got) == 9


def test_multi_consequent_rules(spark):
    its = baskets.frequent_itemsets(train(spark), 2, 6)
    got = {(tuple(r["antecedent"]), tuple(r["consequent"])): r["confidence"]
           for r in baskets.multi_consequent_rules(its, 6).collect()}
    assert len(got) == 12
    assert got[(("a",), ("b", "c"))] == pytest.approx(0.4)
    assert got[(("b",), ("a", "c"))] == pytest.approx(0.5)


@pytest.mark.parametrize("limit", [0.0, 0.4, 0.5, 0.7, 1.0])
def test_consequents_grow_only_where_rules_hold(spark, limit):
    rows = BASKETS + [["a", "b", "c", "d"], ["a", "b", "c", "d"], ["b", "d"]]
    its = baskets.frequent_itemsets(train(spark, rows), 2).persist()
    freq = brute_force(rows, 2)
    want = {(a, tuple(x for x in s if x not in a)): f / freq[a]
            for s, f in freq.items() for m in range(1, len(s)) for a in itertools.combinations(s, m) if f / freq[a] >= limit}
    got = {(tuple(r["antecedent"]), tuple(r["consequent"])): r["confidence"]
           for r in baskets.multi_consequent_rules(its, len(rows), limit).collect()}
    assert got == want
    if limit == 1.0:
        assert all(size.filter("size(_rest) > 2").count() == 0 for size in baskets.consequent_levels(its, limit))


def test_itemsets_of_one_item_give_no_rules(spark):
    its = spark.createDataFrame([(["a"], 3)], "items array<string>, freq bigint")
    assert baskets.multi_consequent_rules(its, 5).collect() == []
    assert baskets.multi_consequent_rules(its.limit(0), 5).collect() == []


def test_hits_outside_the_cart_match_lists_built_per_case(spark):
    rng = random.Random(7)
    ranked = {u: rng.sample("abcdefghij", rng.randint(0, 10)) for u in ("u1", "u2", "u3")}
    cases = [(rng.choice(["u1", "u2", "u3", "u4"]), rng.sample("abcdefghij", rng.randint(0, 6)), rng.choice("abcdefghij")) for _ in range(300)]
    want = sum(added in [p for p in ranked.get(u, []) if p not in cart][:2] for u, cart, added in cases)
    lists = spark.createDataFrame([(u, p, n) for u, items in ranked.items() for n, p in enumerate(items, 1)], "user_id string, product string, rank int")
    df = spark.createDataFrame(cases, "user_id string, cart array<string>, added string")
    assert want > 20 and baskets.hits_outside_cart(df, lists, 2, ("user_id",)) == want
    assert baskets.hits_outside_cart(df.limit(0), lists, 2, ("user_id",)) == 0


def test_cart_scores_partial_match_and_penalty(spark):
    rules = baskets.association_rules(train(spark), 2, n=6)
    cs = carts(spark, [(["a"], "x"), (["b"], "x"), (["a", "b"], "x"), (["a", "d"], "x"), (["d"], "x"),
                       (["a", "b", "c"], "x")])
    conf = {(r["order_id"], r["consequent"]): r["rule_score"]
            for r in baskets.recommend_for_carts(cs, rules, 5).collect()}
    assert conf[("c0", "b")] == pytest.approx(0.6) and conf[("c0", "c")] == pytest.approx(0.6)
    assert conf[("c2", "c")] == pytest.approx(2 / 3)
    assert conf[("c3", "b")] == pytest.approx(0.3) and conf[("c3", "c")] == pytest.approx(0.3)
    assert not any(k[0] in ("c4", "c5") for k in conf)
    lift = baskets.recommend_for_carts(cs, rules, 5, metric="lift").filter("order_id = 'c1'").orderBy("rank")
    assert [r["consequent"] for r in lift.collect()] == ["c", "a"]
    pairs = baskets.match_rules(cs.filter("order_id = 'c0'"), rules).collect()
    ab_c = [p for p in pairs if p["antecedent"] == ["a", "b"] and p["consequent"] == "c"]
    assert ab_c and ab_c[0]["match"] == pytest.approx(0.5) and ab_c[0]["rule_score"] == pytest.approx(1 / 3)


def test_hit_rate_both_denominators(spark):
    rules = baskets.association_rules(train(spark), 2, n=6)
    holdout = [(b[:-1], b[-1]) for b in BASKETS if len(b) > 1] + [(["d"], "a")]
    out = {r["k"]: r for r in baskets.hit_rates(carts(spark, holdout), rules, (1, 2)).collect()}
    assert (out[1]["hits"], out[1]["covered"], out[1]["total"]) == (3, 6, 7)
    assert out[1]["hit_covered"] == pytest.approx(3 / 6) and out[1]["hit_all"] == pytest.approx(3 / 7)
    assert out[2]["hits"] == 5 and out[2]["hit_all"] == pytest.approx(5 / 7)
    empty = baskets.rule_hit_rate(carts(spark, []), rules).first()
    assert empty["total"] == 0 and empty["hit_covered"] is None and empty["hit_all"] == 0.0


def test_predict_carts_one_row_per_request(spark):
    rules = baskets.association_rules(train(spark), 2, n=6)
    req = spark.createDataFrame([("r1", ["a", None, "a"]), ("r2", None), ("r3", ["d"]), ("r4", ["a"])],
                                "request_id string, cart array<string>")
    got = {r["request_id"]: (r["cart"], r["recommendations"]) for r in baskets.predict_carts(req, rules).collect()}
    assert got["r1"][0] == ["a"] and got["r1"][1] == ["b", "c"]
    assert got["r2"] == ([], []) and got["r3"] == (["d"], [])
    assert got["r4"][1] == ["b", "c"]


def brute_force(rows, min_count):
    sets = [set(b) for b in rows]
    items = sorted(set().union(*sets)) if sets else []
    out = {}
    for k in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, k):
            f = sum(1 for s in sets if set(combo) <= s)
            if f >= min_count:
                out[combo] = f
                found = True
        if not found:
            break
    return out


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.sampled_from("abcdef"), min_size=1, max_size=5, unique=True), min_size=1, max_size=25),
       st.integers(min_value=1, max_value=4))
def test_itemsets_match_brute_force(spark, rows, min_count):
    its = {tuple(r["items"]): r["freq"] for r in baskets.frequent_itemsets(train(spark, rows), min_count).collect()}
    assert its == brute_force(rows, min_count)
    n = len(rows)
    rules = baskets.rules_from_itemsets(baskets.frequent_itemsets(train(spark, rows), min_count), n).collect()
    bf = brute_force(rows, min_count)
    for r in rules:
        s = tuple(sorted(r["antecedent"] + [r["consequent"]]))
        assert r["confidence"] == pytest.approx(float(Fraction(bf[s], bf[tuple(r["antecedent"])])))


@pytest.fixture
def stored_rows(monkeypatch):
    """Row counts of the tables that basket operators store."""
    rows, stored = [], baskets.stored

    def counted(df, purpose):
        out = stored(df, purpose)
        rows.append(out.count())
        return out

    monkeypatch.setattr(baskets, "stored", counted)
    return rows


def test_mining_works_on_distinct_baskets(spark, stored_rows):
    its = {tuple(r["items"]): r["freq"] for r in baskets.frequent_itemsets(train(spark, BASKETS * 50), 100).collect()}
    assert its == {s: 50 * f for s, f in brute_force(BASKETS, 2).items()}
    assert stored_rows and max(stored_rows) <= 7


def test_support_reads_orders_once(spark, stored_rows):
    got = {r["product"]: (r["count"], r["support"]) for r in baskets.item_support(train(spark, BASKETS * 50 + [["a", "a"]])).collect()}
    assert got == {"a": (251, 251 / 301), "b": (200, 200 / 301), "c": (200, 200 / 301), "d": (50, 50 / 301)}
    assert stored_rows == [6]


def test_equal_carts_are_scored_once(spark, monkeypatch):
    scored, match = [], baskets.match_rules

    def counted(carts, *args, **more):
        scored.append(carts.count())
        return match(carts, *args, **more)

    monkeypatch.setattr(baskets, "match_rules", counted)
    its = baskets.frequent_itemsets(train(spark), 2, 6)
    cases = carts(spark, [(["a", "b"], "c"), (["b", "a"], "c"), (["a"], "b"), (["a", "b"], "d")])
    one = baskets.recommend_for_carts(cases, baskets.rules_from_itemsets(its, 6)).collect()
    many = baskets.recommend_from_sets(cases, baskets.multi_consequent_rules(its, 6)).collect()
    assert scored == [2, 2]
    for rows in (one, many):
        lists = {c: [(r["rank"], r["consequent"], r["rule_score"]) for r in rows if r["order_id"] == c] for c in ("c0", "c1", "c2", "c3")}
        assert lists["c0"] == lists["c1"] == lists["c3"] and [x[1] for x in lists["c0"]] == ["c"]
        assert [x[1] for x in lists["c2"]] == ["b", "c"]


def test_hit_rates_score_a_cart_once_for_all_held_out_items(spark, stored_rows):
    rules = baskets.rules_from_itemsets(baskets.frequent_itemsets(train(spark), 2, 6), 6)
    stored_rows.clear()
    row = baskets.rule_hit_rate(carts(spark, [(["a", "b"], "c"), (["b", "a"], "d"), (["a", "b"], "e"), (["x"], "a")]), rules).first()
    assert stored_rows == [2]
    assert (row["hits"], row["covered"], row["total"]) == (1, 3, 4)

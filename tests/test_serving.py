"""Request answering, lookups and display rows on small hand-checked lookups."""

import datetime as dt
import json

import pytest
from cartwise.operators import serving

T = dt.datetime(2025, 1, 6, 6, 0)
ITEM = {"a": [("b", 0.6), ("c", 0.6)], "b": [("a", 0.75), ("c", 0.75)], "c": [("a", 0.75), ("b", 0.75)]}


def snapshots(spark, extra=()):
    rows = [("item", k, json.dumps([{"consequent": p, "rule_score": s} for p, s in v]), T) for k, v in ITEM.items()]
    rows.append(("user", "u1", json.dumps([{"product": "a", "score": 0.9}, {"product": "b", "score": 0.5},
                                           {"product": "c", "score": 0.1}]), T))
    rows.extend(extra)
    return spark.createDataFrame(rows, "lookup_kind string, lookup_key string, recommendations string, "
                                       "published_at timestamp")


def requests(spark):
    rows = [("r1", "known", "u1", []), ("r2", "known", "u1", ["a"]), ("r3", "known", "u9", ["a"]),
            ("r4", "known", None, ["a"]), ("r5", "anonymous", None, ["a", "b"]), ("r6", "anonymous", None, ["a", "a"]),
            ("r7", "anonymous", None, ["d"]), ("r8", "anonymous", None, []), ("r9", "other", "u1", ["a"]),
            ("r10", "known", "", ["a"]), ("r11", "anonymous", None, ["a", None]), ("r12", "known", "u1", None)]
    return spark.createDataFrame([r + (T + dt.timedelta(hours=1),) for r in rows],
                                 "request_id string, mode string, user_id string, cart array<string>, "
                                 "requested_at timestamp")


def answers(spark):
    live = serving.latest_lookups(snapshots(spark))
    return {r["request_id"]: r for r in serving.recommend_requests(requests(spark), live).collect()}


def test_routing_validation_and_merging(spark):
    a = answers(spark)
    assert a["r1"]["products"] == ["a", "b", "c"] and a["r1"]["source"] == "als"
    assert a["r2"]["products"] == ["b", "c"]
    assert a["r3"]["products"] == [] and a["r3"]["error"] is None
    assert a["r4"]["error"] == "user required" and a["r10"]["error"] == "user required"
    assert a["r5"]["products"] == ["c"] and a["r5"]["scores"] == [1.35] and a["r5"]["source"] == "mba"
    assert a["r6"]["products"] == ["b", "c"] and a["r6"]["scores"] == [0.6, 0.6]
    assert a["r7"]["products"] == [] and a["r7"]["error"] is None
    assert a["r8"]["error"] == "cart required"
    assert a["r9"]["error"] == "unknown mode" and a["r9"]["source"] is None
    assert a["r11"]["error"] == "invalid cart" and a["r12"]["error"] == "invalid cart"
    assert len(a) == 12


def test_match_percent(spark):
    live = serving.latest_lookups(snapshots(spark))
    rows = serving.match_percent(serving.answered_rows(serving.recommend_requests(requests(spark), live)))
    pct = {(r["request_id"], r["product"]): r["match_pct"] for r in rows.collect()}
    assert (pct[("r1", "a")], pct[("r1", "b")], pct[("r1", "c")]) == (95, 78, 60)
    assert (pct[("r2", "b")], pct[("r2", "c")]) == (95, 60)
    assert pct[("r6", "b")] == 95 and pct[("r6", "c")] == 95


def test_parse_either_dialect_and_bad_lists(spark):
    extra = [("user", "u2", '[{"consequent":"a","rule_score":0.5}]', T),
             ("item", "z", '[{"product":"a","score":5.0E-4},{"product":"b"}]', T),
             ("item", "t", '[{"consequent":"a","rule_sc', T), ("item", "n", None, T), ("item", "e", "[]", T)]
    entries = serving.parse_lookup(serving.latest_lookups(snapshots(spark, extra)))
    got = {(r["lookup_key"], r["pos"]): (r["product"], r["score"]) for r in entries.collect()}
    assert got[("u2", 1)] == ("a", 0.5)
    assert got[("z", 1)] == ("a", pytest.approx(0.0005)) and got[("z", 2)] == ("b", 0.0)
    assert not any(k[0] in ("t", "n", "e") for k in got)


def test_newest_version_wins_even_when_empty(spark):
    later = T + dt.timedelta(days=7)
    live = serving.latest_lookups(snapshots(spark, [("item", "a", None, later)]))
    row = live.filter("lookup_key = 'a'").first()
    assert row["recommendations"] is None and row["published_at"] == later


def test_as_of_uses_the_version_live_at_request_time(spark):
    later = T + dt.timedelta(days=7)
    snaps = snapshots(spark, [("user", "u1", '[{"product":"z","score":1.0}]', later)])
    req = requests(spark)
    as_of = {r["request_id"]: r for r in serving.recommend_requests_as_of(req, snaps).collect()}
    assert as_of["r1"]["products"] == ["a", "b", "c"]
    latest = {r["request_id"]: r for r in serving.recommend_requests(req, serving.latest_lookups(snaps)).collect()}
    assert latest["r1"]["products"] == ["z"]


def test_enrich_and_subtotal(spark):
    cat = spark.createDataFrame([("p1", "Apple", "a", "fruit", 1.5, 1.0), ("p2", "Bread", "b", "bakery", 2.25, 1.0)],
                                "product_id string, product_name string, product_slug string, category string, "
                                "base_price double, popularity_weight double")
    req = spark.createDataFrame([("r1", ["a", "b", "a", "z"]), ("r2", None), ("r3", [])],
                                "request_id string, cart array<string>")
    sub = {r["request_id"]: (r["items"], float(r["subtotal"])) for r in serving.cart_subtotal(req, cat).collect()}
    assert sub == {"r1": (2, 3.75), "r2": (0, 0.0), "r3": (0, 0.0)}
    ent = spark.createDataFrame([("item", "k", 1, "z", 0.5)],
                                "lookup_kind string, lookup_key string, pos int, product string, score double")
    row = serving.enrich_recs(ent, cat).first()
    assert (row["product_name"], row["base_price"]) == ("z", 0.0)


def test_a_lone_object_is_no_list(spark):
    rows = [("item", "a", '{"consequent":"x","rule_score":1}'), ("item", "b", ' [{"product":"y","score":5.0E-4}]'), ("item", "c", "[")]
    live = spark.createDataFrame(rows, "lookup_kind string, lookup_key string, recommendations string")
    assert [tuple(r) for r in serving.parse_lookup(live).collect()] == [("item", "b", 1, "y", 0.0005)]


def test_a_thousand_search_terms_run_in_one_plan(spark):
    names = ["Brûlée Latte", "latte", "Iced  Latte", "Pie", "pi", "", None, "100% Juice", "ab_c", "aaaa", "İce Tea"]
    catalog = spark.createDataFrame([(f"p{n}", name, f"s{n}", "c", 1.0) for n, name in enumerate(names)],
                                    "product_id string, product_name string, product_slug string, category string, base_price double")
    known = {name[a:b] for name in names if name for a in range(len(name)) for b in range(a, len(name) + 1)}
    terms = sorted(known | {t.upper() for t in known if "İ" not in t} | {"%", "_", "latte pie", "aaaaa"} | {f"none{n}" for n in range(1000)})
    hits = serving.search_catalog(catalog, [*terms, *terms[:5]])
    got = sorted((r["term"], r["product_id"]) for r in hits.collect())
    lower = dict(spark.createDataFrame([(t,) for t in {*terms, *filter(None, names), ""}], "t string").selectExpr("t", "lower(t)").collect())
    assert got == sorted((t, f"p{n}") for t in terms for n, name in enumerate(names) if name is not None and lower[t] in lower[name])


def test_requests_are_read_twice_and_users_keep_their_order(spark, tmp_path):
    later = T + dt.timedelta(days=1)
    # Made-up lists: one names a product twice, one version comes after the requests.
    extra = [("user", "u3", '[{"product":"z","score":0.1},{"product":"y","score":0.9},{"product":"z","score":0.3}]', T),
             ("user", "u3", "[]", later), ("item", "d", '[{"consequent":"b","rule_score":2.0}]', later)]
    folder = str(tmp_path / "requests")
    more = spark.createDataFrame([("r13", "known", "u3", ["x"], T + dt.timedelta(hours=1)),
                                  ("r14", "anonymous", "u3", ["d", "a"], T + dt.timedelta(hours=1)),
                                  ("r15", "anonymous", None, ["d"], later)], requests(spark).schema)
    requests(spark).unionByName(more).write.parquet(folder)
    asked = spark.read.parquet(folder)
    result = serving.recommend_requests_as_of(asked, snapshots(spark, extra))
    assert result._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 2
    got = {r["request_id"]: (r["products"], r["scores"]) for r in result.collect()}
    assert len(got) == 15
    assert got["r13"] == (["z", "y", "z"], [0.1, 0.9, 0.3])
    assert got["r14"] == (["b", "c"], [0.6, 0.6]) and got["r15"] == (["b"], [2.0])

"""Dense ids and implicit ALS on planted taste groups."""

import pytest
from pyspark.sql import functions as F

from cartwise.operators import factorization as fz


def test_dense_ids_are_gapless_and_ordered(spark):
    vals = spark.range(3000).select(F.format_string("k%05d", (F.col("id") * 7919) % 3001).alias("v"))
    ids = fz.index_ids(vals.repartition(5), "v", "key", "id").collect()
    keys = sorted(r["key"] for r in ids)
    assert sorted(r["id"] for r in ids) == list(range(1, len(keys) + 1))
    assert [r["key"] for r in sorted(ids, key=lambda r: r["id"])] == keys


def planted(spark):
    rows = []
    for u in range(40):
        group = range(0, 5) if u < 20 else range(5, 10)
        for i in group:
            if i % 5 != u % 5:
                rows.append((f"u{u:02d}", f"i{i}"))
    users = {u: n for n, u in enumerate(sorted({r[0] for r in rows}), start=1)}
    items = {i: n for n, i in enumerate(sorted({r[1] for r in rows}), start=1)}
    m = spark.createDataFrame([(users[u], items[i], 1, 4, 0.25) for u, i in rows],
                              "user_id_int int, item_id int, historical_ordered_amount bigint, total_orders bigint, "
                              "proportion_of_orders double")
    um = spark.createDataFrame(list(users.items()), "user string, user_id_int int")
    im = spark.createDataFrame(list(items.items()), "item string, item_id int")
    return m, um, im


@pytest.mark.parametrize("weight", ["proportion", "count"])
def test_recovers_planted_groups(spark, weight):
    m, um, im = planted(spark)
    model = fz.fit_als(m, rank=2, max_iter=10, seed=42, weight=weight, blocks=2)
    recs = fz.recommend_all_users(model, um, im, 5).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append((r["rank"], r["product"], r["score"]))
    assert len(by_user) == 40
    for u, lst in by_user.items():
        lst.sort()
        want = {f"i{i}" for i in (range(0, 5) if int(u[1:]) < 20 else range(5, 10))}
        assert {p for _, p, _ in lst} == want
        scores = [s for _, _, s in lst]
        assert scores == sorted(scores, reverse=True)


def test_model_roundtrip(spark, tmp_path):
    m, um, im = planted(spark)
    model = fz.fit_als(m, rank=2, max_iter=5, seed=42, blocks=2)
    fz.save_factor_model(model, um, im, str(tmp_path / "model"))
    loaded, um2, im2 = fz.load_factor_model(spark, str(tmp_path / "model"))
    a = sorted(map(tuple, fz.recommend_all_users(model, um, im, 5).collect()))
    b = sorted(map(tuple, fz.recommend_all_users(loaded, um2, im2, 5).collect()))
    assert a == b


def test_trials_are_seeded():
    assert fz.trial_settings(5, 42, (1, 100), (1, 10)) == fz.trial_settings(5, 42, (1, 100), (1, 10))
    assert all(1 <= r <= 100 and 1 <= i <= 10 for r, i in fz.trial_settings(20, 7, (1, 100), (1, 10)))


def test_recommendations_reach_frequent_buyers_favourites(spark, sf001):
    from pyspark.sql import Window

    from cartwise.operators import prepare
    from cartwise.plans import inputs, user_jobs

    recs = user_jobs.recommend_all_users(spark, sf001)
    cleaned = inputs.cleaned(spark, sf001)
    assert recs.select("user_id").distinct().count() == cleaned.select("user_id").distinct().count()
    assert recs.groupBy("user_id").agg(F.countDistinct("product").alias("n")).filter("n > 5").count() == 0
    heavy = cleaned.groupBy("user_id").count().filter("count >= 20").select("user_id")
    w = Window.partitionBy("user_id").orderBy(F.desc("item_order_count"), "product_slug")
    top3 = (prepare.user_item_ratings(cleaned).withColumn("rn", F.row_number().over(w)).filter("rn <= 3")
            .select("user_id", F.col("product_slug").alias("product")))
    reached = recs.join(top3, ["user_id", "product"]).select("user_id").distinct()
    n = heavy.count()
    assert n > 0 and heavy.join(reached, "user_id").count() / n >= 0.4


def test_models_are_compared_on_the_same_cases(spark, sf0001):
    from collections import Counter, defaultdict

    from cartwise.operators import prepare
    from cartwise.plans import inputs, user_jobs

    got = user_jobs.compare_models(spark, sf0001).first()
    train, test = prepare.train_test(inputs.cleaned(spark, sf0001))
    sold, bought = Counter(), defaultdict(Counter)
    for r in train.collect():
        sold.update(r["order_product_list"])
        bought[r["user_id"]].update(r["order_product_list"])
    cases = [c for c in prepare.holdout_last_item(test).collect() if c["user_id"] in bought and c["added"] in sold]

    def hits(counts_of):
        return sum(c["added"] in sorted((p for p in counts_of(c) if p not in c["cart"]), key=lambda p: (-counts_of(c)[p], p))[:5] for c in cases)

    assert got["cases"] == len(cases) > 0
    assert got["popular_hits"] == hits(lambda c: sold)
    assert got["usual_hits"] == hits(lambda c: bought[c["user_id"]])
    assert 0 < got["rule_hits"] <= len(cases) and got["factor_hits"] >= 0.15 * len(cases)


def test_recommendations_for_some_users_are_theirs_among_all(spark):
    m, um, im = planted(spark)
    model = fz.fit_als(m, rank=2, max_iter=5, seed=42, blocks=2)
    # Asked twice, known, and unknown.
    asking = spark.createDataFrame([("u03",), ("u03",), ("u31",), ("nobody",)], "user_id string")
    got = sorted(map(tuple, fz.recommend_for_users(model, asking, um, im, 3).collect()))
    everyone = fz.recommend_all_users(model, um, im, 3).filter("user_id IN ('u03', 'u31')")
    assert [r[:2] for r in got] == [(u, rank) for u in ("u03", "u31") for rank in (1, 2, 3)]
    assert {(u, p): s for u, _, p, s in got} == pytest.approx({(r.user_id, r["product"]): r.score for r in everyone.collect()})


def test_refit_takes_the_best_trial_and_all_orders(spark, tmp_path):
    from cartwise.plans import user_jobs
    from cartwise.sources.store import TableStore

    orders = spark.createDataFrame([("u1", "o1", ["a", "b"]), ("u2", "o2", ["b"]), ("u3", "o3", ["c", "a"])],
                                   "user_id string, order_id string, order_product_list array<string>")
    trials = spark.createDataFrame([(1, 4, 2, 0.2), (2, 3, 1, 0.6), (3, 5, 2, 0.6)], "trial int, rank int, max_iter int, hit_at_k double")
    store = TableStore(spark, str(tmp_path / "store"))
    best, model, users, items = user_jobs.refit(orders, trials, store)
    assert best["trial"] == 2 and model.rank == 3
    assert sorted(map(tuple, users.collect())) == [("u1", 1), ("u2", 2), ("u3", 3)]
    assert sorted(map(tuple, items.collect())) == [("a", 1), ("b", 2), ("c", 3)]
    loaded, users, _ = fz.load_factor_model(spark, store.path("als_model"))
    assert loaded.rank == 3 and loaded.userFactors.count() == users.count() == 3


def test_item_blocks_do_not_follow_the_ratings(spark, monkeypatch):
    monkeypatch.setattr(fz, "RATINGS_PER_BLOCK", 10)
    cores = spark.sparkContext.defaultParallelism
    assert fz.als_blocks(spark.range(10_000)) == (1_000, max(2, cores))

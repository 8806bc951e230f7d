"""Factorisation jobs: ids, matrix, tuning, refit and user lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.config import Params
from cartwise.functions.session import stored
from cartwise.operators import baskets, factorization as fz, prepare
from cartwise.plans import inputs
from cartwise.sources.store import TableStore, default_store


def index_users(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Dense user ids of all cleaned orders, written as als_user_mapping."""
    store = store or default_store(spark)
    return store.write("als_user_mapping", fz.index_users(inputs.cleaned(spark, tables_dir)))


def index_items(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Dense item ids of all cleaned orders, written as als_item_mapping."""
    store = store or default_store(spark)
    return store.write("als_item_mapping", fz.index_items(inputs.cleaned(spark, tables_dir)))


def _training(spark: SparkSession, tables_dir: str, params: Params = inputs.DEFAULT):
    train, test = prepare.train_test(inputs.cleaned(spark, tables_dir, params), params.train_share, params.seed)
    train = stored(train, "training-orders")
    matrix, items, users = fz.interaction_matrix(train)
    return train, test, matrix, items, users


def interaction_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer-coded user-item matrix of the training orders."""
    return _training(spark, tables_dir)[2]


def link_holdout(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Evaluation cases with training ids; the drop counts are written as a report."""
    store = store or default_store(spark)
    _, test, _, items, users = _training(spark, tables_dir)
    cases = prepare.holdout_last_item(test)
    store.write("holdout_link_report", fz.holdout_link_report(cases, users, items))
    return fz.link_holdout(cases, users, items)


def holdout_link_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation cases kept by linking, and those dropped for an unseen user or item."""
    _, test, _, items, users = _training(spark, tables_dir)
    return fz.holdout_link_report(prepare.holdout_last_item(test), users, items)


def _full_model(spark: SparkSession, tables_dir: str, params: Params = inputs.DEFAULT):
    cleaned = stored(inputs.cleaned(spark, tables_dir, params), "cleaned-orders")
    matrix, items, users = fz.interaction_matrix(cleaned)
    model = fz.fit_als(matrix, params.als_rank, params.als_max_iter, params.als_reg, params.als_alpha,
                       params.seed, params.als_weight)
    return model, items, users


def fit_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latent vectors of a fit on the training matrix, decoded to string keys."""
    p = inputs.DEFAULT
    _, _, matrix, items, users = _training(spark, tables_dir)
    model = fz.fit_als(matrix, p.als_rank, p.als_max_iter, p.als_reg, p.als_alpha, p.seed, p.als_weight)
    return fz.factors(model, users, items)


def recommend_for_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five products for every known user who sent a request."""
    model, items, users = _full_model(spark, tables_dir)
    req = inputs.requests(spark, tables_dir)
    asking = req.filter((F.col("mode") == "known") & F.col("user_id").isNotNull()).select("user_id")
    return fz.recommend_for_users(model, asking, users, items, inputs.DEFAULT.k)


def recommend_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five products for every user with a cleaned order."""
    model, items, users = _full_model(spark, tables_dir)
    return fz.recommend_all_users(model, users, items, inputs.DEFAULT.k)


def _tune(spark: SparkSession, tables_dir: str, params: Params = inputs.DEFAULT) -> DataFrame:
    _, test, matrix, items, users = _training(spark, tables_dir, params)
    linked = fz.link_holdout(prepare.holdout_last_item(test), users, items)
    return fz.tune_als(matrix, linked, params.tuning_trials, params.k, params.seed, params.tuning_rank_range,
                       params.tuning_iter_range, params.als_reg, params.als_alpha, params.als_weight,
                       params.tuning_parallelism)


def tune_als(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Seeded search of rank and iterations, one row per trial, written as als_trials."""
    store = store or default_store(spark)
    return store.write("als_trials", _tune(spark, tables_dir))


def refit(cleaned: DataFrame, trials: DataFrame, store: TableStore, params: Params = inputs.DEFAULT):
    """Refit the best trial on all cleaned orders and save it with both mappings."""
    best = fz.best_trial(trials)
    matrix, items, users = fz.interaction_matrix(cleaned)
    users = store.write("als_user_mapping", users)
    items = store.write("als_item_mapping", items)
    model = fz.fit_als(matrix, best["rank"], best["max_iter"], params.als_reg, params.als_alpha,
                       params.seed, params.als_weight)
    path = store.new_folder("als_model")
    fz.save_factor_model(model, users, items, path)
    store.point("als_model", path=path)
    return best, model, users, items


def refit_best(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The chosen trial, its validation score and the sizes of the rebuilt mappings."""
    store = store or default_store(spark)
    trials = store.write("als_trials", _tune(spark, tables_dir))
    best, _, users, items = refit(inputs.cleaned(spark, tables_dir), trials, store)
    row = [(best["trial"], best["rank"], best["max_iter"], best["hit_at_k"], users.count(), items.count())]
    return spark.createDataFrame(
        row, "trial int, rank int, max_iter int, validation_hit_at_k double, users bigint, items bigint")


def user_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's five most-ordered items: the deterministic stand-in ranking."""
    return fz.user_top_items(prepare.user_item_ratings(inputs.cleaned(spark, tables_dir)), inputs.DEFAULT.k)


def user_lookup(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """One JSON list per user of the stand-in ranking, written as als_recommendations."""
    store = store or default_store(spark)
    ranked = user_top_items(spark, tables_dir)
    return store.write("als_recommendations",
                       baskets.lookup_json(ranked, "user_id", "product", "score", "product", "score"))


def user_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit@5 of the training-order stand-in ranking on linked evaluation cases."""
    train, test, _, items, users = _training(spark, tables_dir)
    ranking = fz.user_top_items(prepare.user_item_ratings(train), inputs.DEFAULT.k)
    linked = fz.link_holdout(prepare.holdout_last_item(test), users, items)
    return fz.user_hit_rate(ranking, linked, inputs.DEFAULT.k)


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to offer known users: hits of four methods on the same held-out last items.

    Every method learns from the training orders and offers five items outside
    the cart: mined rules, best sellers, the user's own most ordered items, and
    factorisation.  One row: cases, and each method's hits.
    """
    p = inputs.DEFAULT
    mined = inputs.mine(spark, tables_dir)
    matrix, items, users = fz.interaction_matrix(mined.train)
    cases = stored(fz.link_holdout(prepare.holdout_last_item(mined.test), users, items), "linked-cases")
    # Cart items are passed over, so lists are longer than what is offered.
    length = p.k + baskets.longest_cart(cases)
    usual = fz.user_top_items(prepare.user_item_ratings(mined.train), length)
    model = fz.fit_als(matrix, p.als_rank, p.als_max_iter, p.als_reg, p.als_alpha, p.seed, p.als_weight)
    preferred = stored(fz.recommend_for_users(model, cases, users, items, length), "preferred-items")
    row = (cases.count(), baskets.rule_hit_rate(cases, mined.rules, p.k).first()["hits"],
           baskets.best_seller_hits(cases, baskets.item_support(mined.train), p.k),
           baskets.hits_outside_cart(cases, usual, p.k, ("user_id",)),
           baskets.hits_outside_cart(cases, preferred, p.k, ("user_id",)))
    return spark.createDataFrame(
        [row], "cases bigint, rule_hits bigint, popular_hits bigint, usual_hits bigint, factor_hits bigint")


def als_model_roundtrip(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """A fitted model saved with its mappings and reloaded; recommendations of the reloaded model.

    Columns: user_id, rank, product, score, and same, which is true when the
    original model gave the same product at that rank.
    """
    store = store or default_store(spark)
    model, items, users = _full_model(spark, tables_dir)
    path = store.new_folder("als_roundtrip")
    fz.save_factor_model(model, users, items, path)
    store.point("als_roundtrip", path=path)
    before = fz.recommend_all_users(model, users, items, inputs.DEFAULT.k)
    loaded, users2, items2 = fz.load_factor_model(spark, store.path("als_roundtrip"))
    after = fz.recommend_all_users(loaded, users2, items2, inputs.DEFAULT.k)
    b = before.select("user_id", "rank", F.col("product").alias("_before"))
    return after.join(b, ["user_id", "rank"], "left").select(
        "user_id", "rank", "product", "score", (F.col("product") == F.col("_before")).alias("same"))


def train_user_task(spark: SparkSession, cleaned: DataFrame, store: TableStore,
                    params: Params = inputs.DEFAULT) -> DataFrame:
    """Tune on the training split, refit on everything and publish the user lookup.

    Writes als_trials, als_user_mapping, als_item_mapping, the model,
    als_user_recs (long form) and als_recommendations (JSON lists).
    """
    train, test = prepare.train_test(cleaned, params.train_share, params.seed)
    matrix, items, users = fz.interaction_matrix(train)
    linked = fz.link_holdout(prepare.holdout_last_item(test), users, items)
    trials = store.write("als_trials", fz.tune_als(
        matrix, linked, params.tuning_trials, params.k, params.seed, params.tuning_rank_range,
        params.tuning_iter_range, params.als_reg, params.als_alpha, params.als_weight,
        params.tuning_parallelism))
    _, model, users, items = refit(cleaned, trials, store, params)
    recs = store.write("als_user_recs", fz.recommend_all_users(model, users, items, params.k))
    store.write("als_recommendations", baskets.lookup_json(recs, "user_id", "product", "score", "product", "score"))
    return recs


def train_user_model(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The factorisation job; returns every user's five products in long form."""
    store = store or default_store(spark)
    return train_user_task(spark, stored(inputs.cleaned(spark, tables_dir), "cleaned-orders"), store)

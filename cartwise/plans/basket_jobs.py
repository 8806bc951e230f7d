"""Market-basket jobs: mining, evaluation, lookups and the saved rule model."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.config import Params
from cartwise.functions.baskets import has_items
from cartwise.functions.session import stored
from cartwise.operators import baskets, prepare, serving
from cartwise.plans import inputs
from cartwise.sources.store import TableStore, default_store
from cartwise.sources.tables import load_orders

TOP_RULES = 20
BACKTEST_MONTHS = tuple(dt.date(2026, m, 1) for m in range(1, 7))


def item_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity report: cleaned orders holding each item and their share."""
    return baskets.item_support(inputs.cleaned(spark, tables_dir))


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent itemsets of the training baskets, any size."""
    return inputs.mine(spark, tables_dir).itemsets


def association_rules(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Single-consequent rules of the training baskets, written as mba_rules."""
    store = store or default_store(spark)
    return store.write("mba_rules", inputs.mine(spark, tables_dir).rules)


def multi_consequent_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules for every two-sided split of each frequent itemset."""
    m = inputs.mine(spark, tables_dir)
    return baskets.multi_consequent_rules(m.itemsets, m.n)


def top_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 strongest rules by confidence, then lift."""
    return baskets.top_rules(inputs.mine(spark, tables_dir).rules, TOP_RULES)


def match_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every overlapping (evaluation cart, rule) pair with match and score."""
    m = inputs.mine(spark, tables_dir)
    cases = prepare.holdout_last_item(m.test)
    return baskets.match_rules(cases, m.rules).select("order_id", "antecedent", "consequent", "match", "rule_score")


def recommend_for_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five next items for every evaluation cart."""
    m = inputs.mine(spark, tables_dir)
    return baskets.recommend_for_carts(prepare.holdout_last_item(m.test), m.rules, inputs.DEFAULT.k)


def rule_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit@5 of the rules on held-out last items, both denominators."""
    m = inputs.mine(spark, tables_dir)
    return baskets.rule_hit_rate(prepare.holdout_last_item(m.test), m.rules, inputs.DEFAULT.k)


def compare_rule_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit@k for k = 1..5 with rules ranked by confidence and by lift."""
    m = inputs.mine(spark, tables_dir)
    return baskets.hit_rates(prepare.holdout_last_item(m.test), m.rules, (1, 2, 3, 4, 5), baskets.METRICS)


def item_lookup(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Each catalog product's five best next items as JSON, written as mba_recommendations."""
    store = store or default_store(spark)
    m = inputs.mine(spark, tables_dir)
    lookup = baskets.item_lookup(inputs.catalog(spark, tables_dir), m.rules, inputs.DEFAULT.k)
    return store.write("mba_recommendations", lookup)


def predict_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request's cart scored with the mined rules, parallel arrays per request."""
    m = inputs.mine(spark, tables_dir)
    return baskets.predict_carts(inputs.requests(spark, tables_dir), m.rules, inputs.DEFAULT.k)


def save_rule_model(store: TableStore, rules: DataFrame, params: dict, hit: dict) -> str:
    """Store rules with their parameters and Hit@k as one model folder; returns its path."""
    path = store.new_folder("rule_model")
    spark = rules.sparkSession
    rules.write.parquet(f"{path}/rules")
    meta = {**params, **hit}
    spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "meta string").coalesce(1).write.text(f"{path}/meta")
    store.point("rule_model", path=path)
    return path


def load_rule_model(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    """Read back a stored rule model: (rules, parameters and Hit@k)."""
    meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
    return spark.read.parquet(f"{path}/rules"), meta


def _hit_summary(cases: DataFrame, rules: DataFrame, k: int, metric: str) -> dict:
    row = baskets.rule_hit_rate(cases, rules, k, metric).first()
    return {"hit_covered": row["hit_covered"], "hit_all": row["hit_all"],
            "hits": row["hits"], "covered": row["covered"], "total": row["total"]}


def _store_mined_model(spark: SparkSession, tables_dir: str, store: TableStore) -> str:
    p = inputs.DEFAULT
    m = inputs.mine(spark, tables_dir)
    hit = _hit_summary(prepare.holdout_last_item(m.test), m.rules, p.k, p.metric)
    params = {"min_count": m.min_count, "min_confidence": p.min_confidence, "k": p.k, "metric": p.metric,
              "num_rules": m.rules.count()}
    return save_rule_model(store, m.rules, params, hit)


def save_and_reload_rules(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Mined rules stored as a model with parameters and Hit@5, then read back."""
    rules, _ = load_rule_model(spark, _store_mined_model(spark, tables_dir, store or default_store(spark)))
    return rules.select(*baskets.RULE_COLUMNS)


def rule_model_metadata(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The parameters and Hit@5 stored with the saved rule model, as one row."""
    path = _store_mined_model(spark, tables_dir, store or default_store(spark))
    return spark.read.schema("min_count bigint, min_confidence double, k int, metric string, num_rules bigint, "
                             "hit_covered double, hit_all double").json(f"{path}/meta")


def multi_rule_recs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five next items for every evaluation cart from rules with several consequents."""
    m = inputs.mine(spark, tables_dir)
    rules = stored(baskets.multi_consequent_rules(m.itemsets, m.n), "multi-rules")
    return baskets.recommend_from_sets(prepare.holdout_last_item(m.test), rules, inputs.DEFAULT.k)


def train_own_orders(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Each item's five best next items, mined from an order table with only the four documented columns.

    Items are display names as written.  Writes own_cleaned_orders, own_rules,
    own_hit_rate and own_recommendations.
    """
    store, p = store or default_store(spark), inputs.DEFAULT
    landed = load_orders(inputs.read_table(spark, tables_dir, "source_orders").drop("store_id", "ingested_at"))
    cleaned = store.write("own_cleaned_orders", prepare.prepare_orders(landed, inputs.EXTRAS_NAMES))
    train, test = prepare.train_test(cleaned, p.train_share, p.seed)
    n = train.count()
    itemsets = stored(baskets.frequent_itemsets(train, p.min_count(n), n), "itemsets")
    rules = store.write("own_rules", baskets.rules_from_itemsets(itemsets, n, p.min_confidence))
    store.write("own_hit_rate", baskets.hit_rates(prepare.holdout_last_item(test), rules, (p.k,), (p.metric,)))
    items = train.select(F.explode("order_product_list").alias("item"))
    ranks = stored(baskets.item_lookup_ranks(items, rules, p.k, p.metric, item="item"), "own-ranks")
    store.write("own_recommendations", baskets.lookup_json(ranks, "item", "consequent", "rule_score", "consequent", "rule_score"))
    return ranks


def backtest_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retraining replayed: Hit@5 of rules from all earlier orders against plain best sellers."""
    p = inputs.DEFAULT
    orders = stored(inputs.cleaned(spark, tables_dir).filter("order_date IS NOT NULL"), "dated-orders")
    rows = []
    for month in BACKTEST_MONTHS:
        after = dt.date(month.year + month.month // 12, month.month % 12 + 1, 1)
        train = orders.filter(F.col("order_date") < F.lit(month))
        cases = prepare.holdout_last_item(orders.filter((F.col("order_date") >= F.lit(month)) & (F.col("order_date") < F.lit(after))))
        n = train.count()
        itemsets = stored(baskets.frequent_itemsets(train, p.min_count(n), n), "itemsets")
        rules = stored(baskets.rules_from_itemsets(itemsets, n, p.min_confidence), "rules")
        hits = baskets.rule_hit_rate(cases, rules, p.k, p.metric).first()
        popular = baskets.best_seller_hits(cases, baskets.item_support(train), p.k)
        rows.append((month, n, rules.count(), hits["total"], hits["hits"], popular))
    return spark.createDataFrame(rows, "month date, training_orders bigint, rules bigint, cases bigint, "
                                       "rule_hits bigint, popular_hits bigint")


def train_basket_task(spark: SparkSession, cleaned: DataFrame, catalog: DataFrame, store: TableStore,
                      params: Params = inputs.DEFAULT) -> dict:
    """Split, mine, evaluate, save and publish; returns the Hit@k summary.

    Writes mba_train_dataset, mba_test_dataset, mba_rules,
    mba_recommendations and a rule model.
    """
    train, test = prepare.train_test(cleaned, params.train_share, params.seed)
    train = store.write("mba_train_dataset", train)
    test = store.write("mba_test_dataset", test)
    n = train.count()
    min_count = params.min_count(n)
    itemsets = stored(baskets.frequent_itemsets(train, min_count, n), "itemsets")
    rules = store.write("mba_rules", baskets.rules_from_itemsets(itemsets, n, params.min_confidence))
    hit = _hit_summary(prepare.holdout_last_item(test), rules, params.k, params.metric)
    save_rule_model(store, rules, {"min_count": min_count, "min_confidence": params.min_confidence,
                                   "k": params.k, "metric": params.metric}, hit)
    ranks = baskets.item_lookup_ranks(catalog, rules, params.k, params.metric)
    ranks = store.write("mba_lookup_ranks", ranks)
    store.write("mba_recommendations",
                baskets.lookup_json(ranks, "product_slug", "consequent", "rule_score", "consequent", "rule_score"))
    return hit


def train_basket_model(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The market-basket job; returns the published lookup in long form."""
    store = store or default_store(spark)
    train_basket_task(spark, stored(inputs.cleaned(spark, tables_dir), "cleaned-orders"), inputs.catalog(spark, tables_dir), store)
    return store.read("mba_lookup_ranks").select("product_slug", "rank", "consequent", "rule_score")


def serving_vs_offline_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For anonymous carts: offline whole-cart scoring against the serving path's merged lists."""
    m = inputs.mine(spark, tables_dir)
    req = inputs.requests(spark, tables_dir)
    anon = req.filter((F.col("mode") == "anonymous") & has_items(F.col("cart")))
    offline = baskets.predict_carts(anon, m.rules, inputs.DEFAULT.k).select(
        "request_id", F.col("recommendations").alias("_off"))
    ranks = baskets.item_lookup_ranks(inputs.catalog(spark, tables_dir), m.rules, inputs.DEFAULT.k)
    entries = ranks.select(F.lit("item").alias("lookup_kind"), F.col("product_slug").alias("lookup_key"),
                           F.col("rank").alias("pos"), F.col("consequent").alias("product"),
                           F.col("rule_score").alias("score"))
    online = serving.cart_merge_recs(anon, entries, inputs.DEFAULT.k)
    on_lists = online.groupBy("request_id").agg(F.collect_list("product").alias("_on"))
    out = anon.select("request_id").join(offline, "request_id", "left").join(on_lists, "request_id", "left")
    empty = F.array().cast("array<string>")
    off, on = F.coalesce("_off", empty), F.coalesce("_on", empty)
    return out.select("request_id", F.size(off).cast("int").alias("offline_count"),
                      F.size(on).cast("int").alias("online_count"),
                      F.size(F.array_intersect(off, on)).cast("int").alias("overlap"))

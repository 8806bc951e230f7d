"""Market-basket analysis: frequent itemsets, rules, cart scoring and Hit@k.

Itemsets grow item by item over distinct baskets, each with its number of
orders, so a large table costs little more than finding those.  Scoring a cart against the
rules is an overlap join (a rule applies when its antecedent shares at least
one item with the cart), which Spark would plan as a nested-loop join; here
both sides are exploded to one row per item and joined on the item, keeping
one row per cart and rule: the one joined on their smallest shared item.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.baskets import as_clean_cart
from cartwise.functions.joins import broadcast_if_small
from cartwise.functions.session import stored

RULE_COLUMNS = ["antecedent", "consequent", "confidence", "lift", "support"]
METRICS = ("confidence", "lift")


def item_support(cleaned: DataFrame, basket: str = "order_product_list") -> DataFrame:
    """Baskets holding each item and their share of all baskets."""
    # Equal baskets are counted once, so the orders are read once for both the items and the total.
    same = stored(cleaned.select(F.array_sort(F.array_distinct(basket)).alias("items")).groupBy("items")
                  .agg(F.count(F.lit(1)).alias("n")), "distinct-baskets")
    n = same.agg(F.sum("n")).first()[0] or 0
    counts = same.select(F.explode("items").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("count"))
    return counts.select("product", "count", (F.col("count") / F.lit(n)).alias("support"))


def frequent_itemsets(train: DataFrame, min_count: int, n: int | None = None,
                      basket: str = "order_product_list") -> DataFrame:
    """Every itemset held by at least ``min_count`` baskets, items sorted.

    ``n`` is the number of baskets (counted when not given).  As in FP-growth,
    each frequent itemset keeps the items that follow it in the baskets that
    hold it, and the next level grows from those alone.  Equal remainders are
    one row with a count, so neither memory nor shuffles follow the number of
    baskets, and items that are not frequent after an itemset leave it at once.
    """
    spark = train.sparkSession
    if n is None:
        n = train.count()
    if n == 0 or min_count > n:
        return spark.createDataFrame([], "items array<string>, freq bigint")
    level = stored(train.select(F.array_sort(F.array_distinct(basket)).alias("rest"))
                   .groupBy("rest").agg(F.count(F.lit(1)).alias("n"))
                   .select(F.array().cast("array<string>").alias("items"), "rest", "n"), "distinct-baskets")
    found = []
    while True:
        counts = stored(level.select("items", F.explode("rest").alias("item"), "n").groupBy("items", "item")
                        .agg(F.sum("n").alias("freq")).filter(F.col("freq") >= min_count), "itemset-counts")
        found.append(counts.select(F.array_append("items", F.col("item")).alias("items"), "freq"))
        following = counts.groupBy("items").agg(F.collect_set("item").alias("following"))
        kept = (level.join(broadcast_if_small(following), "items")
                .select("items", F.array_intersect("rest", "following").alias("rest"), "n").filter(F.size("rest") > 1))
        grown = kept.select("items", "rest", "n", F.posexplode("rest").alias("at", "item")).filter(F.col("at") + 1 < F.size("rest"))
        level = stored(grown.select(F.array_append("items", F.col("item")).alias("items"),
                                    F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), "n")
                       .groupBy("items", "rest").agg(F.sum("n").alias("n")), "itemset-remainders")
        if level.isEmpty():
            return reduce(DataFrame.unionByName, found)


def rules_from_itemsets(itemsets: DataFrame, n: int, min_confidence: float = 0.0) -> DataFrame:
    """Single-consequent rules A -> y for every frequent S = A + y with two or more items.

    confidence = f(S) / f(A), lift = confidence / (f(y) / n), support = f(S) / n.
    """
    multi = itemsets.filter(F.size("items") >= 2)
    cand = multi.select(F.col("items").alias("_s"), F.col("freq").alias("_fs"),
                        F.explode("items").alias("consequent"))
    cand = cand.withColumn("antecedent", F.array_except("_s", F.array("consequent")))
    sets = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_fa"))
    singles = itemsets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("_fy"))
    rules = cand.join(sets, "antecedent").join(singles, "consequent")
    conf = F.col("_fs") / F.col("_fa")
    out = rules.select(
        "antecedent", "consequent",
        conf.alias("confidence"),
        (conf / (F.col("_fy") / F.lit(n))).alias("lift"),
        (F.col("_fs") / F.lit(n)).alias("support"))
    return out.filter(F.col("confidence") >= min_confidence)


def association_rules(train: DataFrame, min_count: int, min_confidence: float = 0.0,
                      n: int | None = None, basket: str = "order_product_list") -> DataFrame:
    """Rules with one consequent mined from the training baskets."""
    if n is None:
        n = train.count()
    itemsets = frequent_itemsets(train, min_count, n, basket)
    return rules_from_itemsets(itemsets, n, min_confidence)


def consequent_levels(itemsets: DataFrame, min_confidence: float = 0.0) -> list[DataFrame]:
    """Splits of frequent itemsets that reach ``min_confidence``, one table per size of the consequent.

    An item moved from the antecedent to the consequent never raises the
    confidence.  So consequents grow by one item at a time, from splits that
    reached the limit, and only by items that reached it alone.  Every level
    is stored, as the next one grows from it.

    Columns: _s and _fs (the itemset and its count), antecedent, _fa (its
    count), consequent, _rest (the itemset's items that may still be added).
    """
    largest = itemsets.agg(F.max(F.size("items"))).first()[0] or 0
    counts = broadcast_if_small(itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_fa")))
    grown = itemsets.select(F.col("items").alias("_s"), F.col("freq").alias("_fs"),
                            F.array().cast("array<string>").alias("consequent"), F.col("items").alias("_rest"))
    levels = []
    for size in range(1, largest):
        longer = grown.filter(F.size("_s") > size).select("_s", "_fs", "consequent", "_rest", F.explode("_rest").alias("_item"))
        splits = longer.select("_s", "_fs", F.array_append("consequent", F.col("_item")).alias("consequent"),
                               F.filter("_rest", lambda x: x > F.col("_item")).alias("_rest"))
        splits = splits.withColumn("antecedent", F.array_except("_s", "consequent")).join(counts, "antecedent")
        kept = splits.filter(F.col("_fs") / F.col("_fa") >= min_confidence)
        if size == 1:
            alone = F.collect_set(F.col("consequent")[0]).over(Window.partitionBy("_s"))
            kept = kept.withColumn("_rest", F.array_intersect("_rest", alone))
        grown = stored(kept, f"consequents-of-{size}")
        levels.append(grown)
    return levels


def multi_consequent_rules(itemsets: DataFrame, n: int, min_confidence: float = 0.0) -> DataFrame:
    """Rules for every split of a frequent itemset into two non-empty sides."""
    levels = consequent_levels(itemsets, min_confidence)
    if not levels:
        return itemsets.sparkSession.createDataFrame(
            [], "antecedent array<string>, consequent array<string>, confidence double, lift double, support double")
    splits = reduce(DataFrame.unionByName, levels)
    sides = broadcast_if_small(itemsets.select(F.col("items").alias("consequent"), F.col("freq").alias("_fc")))
    conf = F.col("_fs") / F.col("_fa")
    return splits.join(sides, "consequent").select(
        "antecedent", "consequent", conf.alias("confidence"),
        (conf / (F.col("_fc") / F.lit(n))).alias("lift"),
        (F.col("_fs") / F.lit(n)).alias("support"))


def top_rules(rules: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` strongest rules by confidence, then lift, with ranks 1..n."""
    order = [F.col("confidence").desc(), F.col("lift").desc(),
             F.col("antecedent"), F.col("consequent")]
    best = rules.orderBy(*order).limit(n)
    # ``best`` has at most n rows, so the unpartitioned window is tiny.
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *RULE_COLUMNS)


def _rule_items(rules: DataFrame) -> DataFrame:
    # Rules are bounded by the support threshold and usually far fewer than
    # carts; when their count is small enough they are shipped to every task,
    # so popular items never become a skewed join key.
    exploded = rules.select(
        F.explode("antecedent").alias("_item"), "antecedent",
        F.col("consequent").alias("_y"), "confidence", "lift")
    return broadcast_if_small(exploded)


def match_rules(carts: DataFrame, rules: DataFrame, key: str = "order_id", cart: str = "cart",
                metrics: tuple[str, ...] = ("confidence",), carry: tuple[str, ...] = ()) -> DataFrame:
    """Every (cart, rule) pair whose antecedent overlaps the cart and whose consequent it lacks.

    Carts must hold distinct, non-null items.  For i shared items,
    match = i * i / (size(antecedent) * size(cart)) and, per metric,
    ``<metric>_score`` = metric * match (``rule_score`` when only one metric
    is asked for).  Columns in ``carry`` ride along from the carts.
    """
    for m in metrics:
        if m not in METRICS:
            raise ValueError(f"metric must be one of {METRICS}, got {m!r}")
    left = carts.select(key, cart, *carry, F.explode(cart).alias("_item"))
    joined = left.join(_rule_items(rules), "_item")
    # Carts hold no nulls, so plain membership is exact and stays in generated code.
    fresh = joined.filter(~F.array_contains(F.col(cart), F.col("_y")))
    shared = fresh.withColumn("_shared", F.array_intersect(F.col(cart), F.col("antecedent")))
    kept = shared.filter(F.col("_item") == F.array_min("_shared"))
    i = F.size("_shared")
    match = (i * i) / (F.size("antecedent") * F.size(cart))
    names = ["rule_score"] if len(metrics) == 1 else [f"{m}_score" for m in metrics]
    scores = [(F.col(m) * F.col("match")).alias(nm) for m, nm in zip(metrics, names)]
    return (kept.select(key, *carry, "antecedent", F.col("_y").alias("consequent"), match.alias("match"), *metrics)
            .select(key, *carry, "antecedent", "consequent", "match", *scores))


def top_k_per_key(scored: DataFrame, key: str, item: str, score: str, k: int) -> DataFrame:
    """The k best items per key by score descending, ties by item, ranks 1..k."""
    w = Window.partitionBy(key).orderBy(F.col(score).desc(), F.col(item))
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def _scored_once(carts: DataFrame, key: str, cart: str, carry: tuple[str, ...],
                 recommend: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``recommend`` offers for each cart, computed once for all carts with the same items.

    ``recommend`` takes the different carts (_case, _items) and returns ranked
    rows with _case; every cart then gets the list of its items.
    """
    carts = stored(carts.select(key, *carry, F.array_sort(cart).alias("_items")), "carts")
    different = stored(carts.select("_items").distinct().withColumn("_case", F.monotonically_increasing_id()), "different-carts")
    ranked = recommend(different)
    entry = F.struct(*[c for c in ranked.columns if c != "_case"])
    lists = different.join(ranked.groupBy("_case").agg(F.collect_list(entry).alias("_offers")), "_case").drop("_case")
    return carts.join(lists, "_items").select(key, *carry, F.inline("_offers"))


def recommend_for_carts(carts: DataFrame, rules: DataFrame, k: int = 5, metric: str = "confidence",
                        key: str = "order_id", cart: str = "cart",
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """Top k consequents per cart, each scored by its best matching rule.

    Output: key, rank, consequent, rule_score (plus carried columns).  The
    best-rule step is a grouped max, which aggregates before its shuffle.
    """
    def recommend(different: DataFrame) -> DataFrame:
        pairs = match_rules(different, rules, "_case", "_items", (metric,))
        best = pairs.groupBy("_case", "consequent").agg(F.max("rule_score").alias("rule_score"))
        return top_k_per_key(best, "_case", "consequent", "rule_score", k)

    return _scored_once(carts, key, cart, carry, recommend).select(key, "rank", *carry, "consequent", "rule_score")


def recommend_from_sets(carts: DataFrame, rules: DataFrame, k: int = 5, key: str = "order_id") -> DataFrame:
    """Top k items per cart from rules whose consequent may hold several items.

    A matching rule proposes each item of its consequent that the cart lacks.
    Output: key, rank, consequent, rule_score (the best rule's) and rules (how
    many propose the item).
    """
    single = rules.select("antecedent", F.explode("consequent").alias("consequent"), "confidence", "lift")

    def recommend(different: DataFrame) -> DataFrame:
        best = match_rules(different, single, "_case", "_items").groupBy("_case", "consequent").agg(
            F.max("rule_score").alias("rule_score"), F.count(F.lit(1)).alias("rules"))
        return top_k_per_key(best, "_case", "consequent", "rule_score", k)

    return _scored_once(carts, key, "cart", (), recommend).select(key, "rank", "consequent", "rule_score", "rules")


def longest_cart(cases: DataFrame) -> int:
    """Items in the longest cart; 0 without cases."""
    return cases.agg(F.max(F.size("cart"))).first()[0] or 0


def hits_outside_cart(cases: DataFrame, ranked: DataFrame, k: int = 5, per: tuple[str, ...] = ()) -> int:
    """Cases whose held-out item is among the first k ranked items that the cart lacks.

    ``ranked`` has product and rank (1, 2, ...), with a ranking of its own for
    each value of the columns ``per``, which the cases share.  The held-out
    item is offered when its rank, less the cart items ranked before it, is at
    most k; so no list is built per case.
    """
    ranked = broadcast_if_small(ranked.select(*per, "product", "rank"))
    # Equal cases are looked up once and counted as often as they occur.
    same = cases.groupBy(*per, F.array_sort(F.array_distinct("cart")).alias("cart"), F.col("added").alias("product")).agg(
        F.count(F.lit(1)).alias("_n"))
    near = same.join(ranked, [*per, "product"]).filter(F.col("rank") <= k + F.size("cart")).withColumnsRenamed(
        {"product": "added", "rank": "_place"})
    ahead = (near.withColumn("product", F.explode_outer("cart")).join(ranked, [*per, "product"], "left")
             .groupBy(*per, "cart", "added", "_n", "_place").agg(F.count(F.when(F.col("rank") < F.col("_place"), 1)).alias("_ahead")))
    offered = ahead.filter((F.col("_place") - F.col("_ahead") <= k) & ~F.array_contains("cart", F.col("added")))
    return offered.agg(F.sum("_n")).first()[0] or 0


def best_seller_hits(cases: DataFrame, counts: DataFrame, k: int = 5) -> int:
    """Cases whose held-out item is among the k best sellers that the cart lacks.

    ``counts`` has product and count.  A cart of m items can only push the
    answer down to place k + m, so that many best sellers are enough.
    """
    order = [F.col("count").desc(), F.col("product")]
    top = counts.orderBy(*order).limit(k + longest_cart(cases))
    return hits_outside_cart(cases, top.withColumn("rank", F.row_number().over(Window.orderBy(*order))), k)


def ranked_lists(ranked: DataFrame, key: str, item: str, score: str,
                 item_out: str = "recommendations", score_out: str = "rule_score") -> DataFrame:
    """Long-form ranks folded into parallel arrays per key, in rank order."""
    folded = ranked.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("rank", item, score))).alias("_l"))
    return folded.select(key, F.transform("_l", lambda x: x[item]).alias(item_out),
                         F.transform("_l", lambda x: x[score]).alias(score_out))


def predict_carts(requests: DataFrame, rules: DataFrame, k: int = 5, metric: str = "confidence",
                  key: str = "request_id", cart: str = "cart") -> DataFrame:
    """One row per request: its cart and up to k recommended items with scores.

    Carts are scored once per distinct cart.  Empty carts never reach the
    scoring join, so the many empty-cart requests do not form a hot key.
    """
    req = requests.select(key, as_clean_cart(F.col(cart)).alias("cart"))
    distinct_carts = (req.filter(F.size("cart") > 0).select("cart").distinct()
                      .withColumn("_cid", F.to_json("cart")))
    recs = recommend_for_carts(distinct_carts, rules, k, metric, key="_cid", cart="cart")
    lists = ranked_lists(recs, "_cid", "consequent", "rule_score")
    per_cart = distinct_carts.join(lists, "_cid").select("cart", "recommendations", "rule_score")
    empty_s = F.array().cast("array<string>")
    empty_d = F.array().cast("array<double>")
    filled = req.filter(F.size("cart") > 0).join(per_cart, "cart", "left")
    bare = req.filter(F.size("cart") == 0).select(key, "cart", empty_s.alias("recommendations"), empty_d.alias("rule_score"))
    out = filled.select(*bare.columns).unionByName(bare)
    return out.select(key, "cart",
                      F.coalesce("recommendations", empty_s).alias("recommendations"),
                      F.coalesce("rule_score", empty_d).alias("rule_score"))


def hit_rates(cases: DataFrame, rules: DataFrame, ks: tuple[int, ...] = (5,),
              metrics: tuple[str, ...] = ("confidence",)) -> DataFrame:
    """Hit@k of rule recommendations on held-out last items.

    Carts with the same items are scored once, whatever item was held out,
    and every case counts as often as it occurs.

    One row per metric and k: hits, covered (cases with a recommendation),
    total, hit_covered (null when nothing is covered) and hit_all (0.0 when
    there are no cases).  Matching runs once for all metrics.  Every metric
    ranks within the same partitioning by cart, held-out items are looked up
    among the first ranks of their cart, and one aggregate counts the hits of
    every metric and k.
    """
    for m in metrics:
        if m not in METRICS:
            raise ValueError(f"metric must be one of {METRICS}, got {m!r}")
    same = cases.groupBy(F.array_sort(F.array_distinct("cart")).alias("cart"), "added").agg(F.count(F.lit(1)).alias("n"))
    different = stored(same.groupBy("cart").agg(F.collect_list(F.struct("added", "n")).alias("held"))
                       .withColumn("case", F.monotonically_increasing_id()), "different-carts")
    held = different.select("case", F.inline("held"))
    pairs = match_rules(different, rules, "case", "cart", metrics)
    names = ["rule_score"] if len(metrics) == 1 else [f"{m}_score" for m in metrics]
    best = pairs.groupBy("case", "consequent").agg(*[F.max(n).alias(n) for n in names])
    for m, n in zip(metrics, names):
        w = Window.partitionBy("case").orderBy(F.col(n).desc(), F.col("consequent"))
        best = best.withColumn(f"_r_{m}", F.row_number().over(w))
    ranks = F.struct(*[f"_r_{m}" for m in metrics])
    first = F.array_min(F.array(*[f"_r_{m}" for m in metrics])) <= max(ks)
    offers = best.groupBy("case").agg(F.map_from_entries(F.collect_list(F.when(first, F.struct("consequent", ranks)))).alias("_offers"))
    per_case = held.join(offers, "case").select("n", *[F.col("_offers")[F.col("added")][f"_r_{m}"].alias(f"_h_{m}") for m in metrics])
    counts = [F.coalesce(F.sum(F.when(F.col(f"_h_{m}") <= kk, F.col("n"))), F.lit(0)).alias(f"{m}|{kk}")
              for m in metrics for kk in ks]
    stats = per_case.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("covered"), *counts)
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(kk).alias("k"), F.col(f"`{m}|{kk}`").alias("hits"))
                      for m in metrics for kk in ks])
    total = held.agg(F.sum("n")).first()[0] or 0
    out = stats.select("covered", F.explode(cells).alias("_c")).select(
        F.col("_c.metric").alias("metric"), F.col("_c.k").cast("int").alias("k"),
        F.col("_c.hits").cast("bigint").alias("hits"), F.col("covered").cast("bigint").alias("covered"),
        F.lit(total).cast("bigint").alias("total"))
    return out.select("*",
                      F.try_divide(F.col("hits").cast("double"), F.col("covered")).alias("hit_covered"),
                      F.coalesce(F.try_divide(F.col("hits").cast("double"), F.col("total")),
                                 F.lit(0.0)).alias("hit_all"))


def rule_hit_rate(cases: DataFrame, rules: DataFrame, k: int = 5, metric: str = "confidence") -> DataFrame:
    """Hit@k under both denominators, one row."""
    return hit_rates(cases, rules, (k,), (metric,)).drop("metric", "k")


def item_lookup_ranks(items: DataFrame, rules: DataFrame, k: int = 5, metric: str = "confidence",
                      item: str = "product_slug") -> DataFrame:
    """Each item scored as a one-item cart: (item, rank, consequent, rule_score)."""
    carts = items.select(item).distinct().select(item, F.array(item).alias("cart"))
    return recommend_for_carts(carts, rules, k, metric, key=item, cart="cart")


def lookup_json(ranked: DataFrame, key: str, item: str, score: str,
                item_field: str, score_field: str) -> DataFrame:
    """Ranked rows folded into one JSON list per key, best first."""
    folded = ranked.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("rank", item, score))).alias("_l"))
    entries = F.transform("_l", lambda x: F.struct(x[item].alias(item_field), x[score].alias(score_field)))
    return folded.select(key, F.to_json(entries).alias("recommendations"))


def item_lookup(items: DataFrame, rules: DataFrame, k: int = 5, metric: str = "confidence",
                item: str = "product_slug") -> DataFrame:
    """One JSON list of {consequent, rule_score} per item with a matching rule."""
    ranked = item_lookup_ranks(items, rules, k, metric, item)
    return lookup_json(ranked, item, "consequent", "rule_score", "consequent", "rule_score")

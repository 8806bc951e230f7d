"""Implicit-feedback matrix factorisation of user-item ratings with Spark's ALS.

Users and items get dense integer ids in ascending key order.  Numbering
a sorted table with one unpartitioned window would pull every key through
one task, so ids are computed per range partition and shifted by the sizes
of the partitions before it.
"""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.joins import broadcast_if_small
from cartwise.functions.session import reliable_checkpoint, stored
from cartwise.operators.prepare import user_item_ratings


def index_ids(values: DataFrame, col: str, out: str, id_col: str) -> DataFrame:
    """Dense 1-based ids for the distinct non-null values of ``col``, in ascending order.

    The distinct values are range-partitioned and sorted by a global
    ``orderBy``, stored once in the checkpoint folder (so every use sees the
    same partitions), then numbered within their partition and shifted by
    the row counts of the partitions before it.  Only one count per
    partition reaches the driver.
    """
    keys = values.select(F.col(col).alias(out)).filter(F.col(out).isNotNull()).distinct()
    ordered = keys.orderBy(out).select(
        out, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    ordered = reliable_checkpoint(ordered)
    sizes = {r["_pid"]: r["n"] for r in ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for pid in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(pid, 0)
    if not offsets:
        return values.sparkSession.createDataFrame([], f"{out} string, {id_col} int")
    shift = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_pid") + 1)
    # monotonically_increasing_id holds the partition index above bit 33 and
    # the row's place within its partition below.
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return ordered.select(out, (shift + within + 1).cast("int").alias(id_col))


def index_users(cleaned: DataFrame) -> DataFrame:
    """User ids: (user, user_id_int)."""
    return index_ids(cleaned, "user_id", "user", "user_id_int")


def index_items(cleaned: DataFrame, basket: str = "order_product_list") -> DataFrame:
    """Item ids: (item, item_id)."""
    return index_ids(cleaned.select(F.explode(basket).alias("_i")), "_i", "item", "item_id")


def interaction_matrix(cleaned: DataFrame, users: DataFrame | None = None,
                       items: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Integer-coded user-item table of ``cleaned`` with counts, user totals and shares.

    Returns (matrix, items, users).  matrix columns: user_id_int, item_id,
    historical_ordered_amount, total_orders (the user's item total) and
    proportion_of_orders.
    """
    users = users if users is not None else index_users(cleaned)
    items = items if items is not None else index_items(cleaned)
    ratings = user_item_ratings(cleaned)
    item_ids = broadcast_if_small(items)
    m = (ratings.join(users, ratings.user_id == users.user)
         .join(item_ids, ratings.product_slug == item_ids.item))
    total = F.sum("item_order_count").over(Window.partitionBy("user_id_int"))
    matrix = m.select(
        "user_id_int", "item_id",
        F.col("item_order_count").cast("bigint").alias("historical_ordered_amount"),
        total.cast("bigint").alias("total_orders"),
        "proportion_of_orders")
    return matrix, items, users


def link_holdout(cases: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Cases whose user and held-out item both have training ids, with those ids."""
    linked = (cases.join(users, cases.user_id == users.user)
              .join(broadcast_if_small(items), cases.added == items.item))
    return linked.select("order_id", "user_id", "user_id_int", "cart", "added",
                         F.col("item_id").alias("added_item_id"))


def holdout_link_report(cases: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """How many cases are kept and how many are dropped for an unseen user or item."""
    u = users.select(F.col("user").alias("user_id"), F.lit(True).alias("_u"))
    i = items.select(F.col("item").alias("added"), F.lit(True).alias("_i"))
    marked = cases.join(u, "user_id", "left").join(broadcast_if_small(i), "added", "left")
    return marked.agg(
        F.count(F.lit(1)).alias("cases"),
        F.count(F.when(F.col("_u").isNotNull() & F.col("_i").isNotNull(), 1)).alias("kept"),
        F.count(F.when(F.col("_u").isNull(), 1)).alias("unseen_user"),
        F.count(F.when(F.col("_u").isNotNull() & F.col("_i").isNull(), 1)).alias("unseen_item"))


# Ratings that one block of users, and one of items, should hold at most.
RATINGS_PER_BLOCK = 1_000_000
RATINGS_PER_ITEM_BLOCK = 10_000_000
# Iterations after which a fit stores the item vectors and drops the shuffle files of those before.
CHECKPOINT_ITERATIONS = 2


def als_blocks(matrix: DataFrame, share: float = 1.0) -> tuple[int, int]:
    """User and item blocks for a fit: enough to hold the ratings, and to busy the given share of the cluster.

    In each iteration a user's vector goes to every item block with an item
    of that user.  So there are no more item blocks than needed.
    """
    busy = max(2, int(matrix.sparkSession.sparkContext.defaultParallelism * share))
    n = matrix.count()
    return max(busy, -(-n // RATINGS_PER_BLOCK)), max(busy, -(-n // RATINGS_PER_ITEM_BLOCK))


def fit_als(matrix: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.1,
            alpha: float = 1.0, seed: int = 42, weight: str = "proportion",
            blocks: int | tuple[int, int] | None = None) -> ALSModel:
    """Implicit-feedback ALS on the matrix, weighted by share (or raw count).

    ``blocks``, one number for both or those of users and of items, default to
    what the size of the matrix and the cluster call for.
    """
    rating = {"proportion": "proportion_of_orders", "count": "historical_ordered_amount"}[weight]
    ratings = matrix.select("user_id_int", "item_id", F.col(rating).cast("float"))
    if not blocks:
        # Counted here and read again by the fit.
        ratings = stored(ratings, "ratings")
        blocks = als_blocks(ratings)
    user_blocks, item_blocks = (blocks, blocks) if isinstance(blocks, int) else blocks
    als = ALS(userCol="user_id_int", itemCol="item_id", ratingCol=rating, rank=rank, maxIter=max_iter,
              regParam=reg, alpha=alpha, implicitPrefs=True, coldStartStrategy="drop", seed=seed,
              checkpointInterval=CHECKPOINT_ITERATIONS)
    return als.setNumUserBlocks(user_blocks).setNumItemBlocks(item_blocks).fit(ratings)


def _decode(recs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    flat = recs.select("user_id_int", F.posexplode("recommendations").alias("_p", "_r"))
    flat = flat.select("user_id_int", (F.col("_p") + 1).cast("int").alias("rank"),
                       F.col("_r.item_id").alias("item_id"), F.col("_r.rating").cast("float").alias("score"))
    out = flat.join(users, "user_id_int").join(broadcast_if_small(items), "item_id")
    return out.select(F.col("user").alias("user_id"), "rank", F.col("item").alias("product"), "score")


def recommend_for_users(model: ALSModel, user_ids: DataFrame, users: DataFrame, items: DataFrame,
                        k: int = 5) -> DataFrame:
    """Top k items per listed user (string ids), decoded: user_id, rank, product, score."""
    subset = user_ids.select(F.col("user_id").alias("user")).distinct().join(users, "user")
    recs = model.recommendForUserSubset(subset.select("user_id_int"), k)
    return _decode(recs, users, items)


def recommend_all_users(model: ALSModel, users: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """Top k items for every user of the model, decoded to string keys."""
    return _decode(model.recommendForAllUsers(k), users, items)


def user_top_items(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Each user's own most-ordered items, ties by item: user_id, rank, product, score."""
    w = Window.partitionBy("user_id").orderBy(F.col("item_order_count").desc(), F.col("product_slug"))
    ranked = ratings.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("user_id", F.col("rank").cast("int"), F.col("product_slug").alias("product"),
                         F.col("proportion_of_orders").alias("score"))


def user_hit_rate(ranking: DataFrame, linked: DataFrame, k: int = 5) -> DataFrame:
    """Share of linked cases whose held-out item is in the user's first k ranked items."""
    top = ranking.filter(F.col("rank") <= k).select("user_id", F.col("product").alias("added"),
                                                     F.lit(1).alias("_hit"))
    marked = linked.select("order_id", "user_id", "added").join(top, ["user_id", "added"], "left")
    agg = marked.agg(F.count(F.lit(1)).alias("cases"), F.count("_hit").alias("hits"))
    return agg.select("cases", "hits", F.try_divide(F.col("hits").cast("double"), F.col("cases")).alias("hit_at_k"))


def model_hit_rate(model: ALSModel, linked: DataFrame, k: int = 5) -> float:
    """Hit@k of a model on linked cases, by integer ids; 0.0 without cases."""
    users = linked.select("user_id_int").distinct()
    recs = model.recommendForUserSubset(users, k).select(
        "user_id_int", F.explode("recommendations.item_id").alias("added_item_id"), F.lit(1).alias("_hit"))
    marked = linked.select("user_id_int", "added_item_id").join(recs, ["user_id_int", "added_item_id"], "left")
    row = marked.agg(F.count(F.lit(1)).alias("n"), F.count("_hit").alias("h")).collect()[0]
    return row["h"] / row["n"] if row["n"] else 0.0


def trial_settings(trials: int, seed: int, ranks: tuple[int, int], iters: tuple[int, int]) -> list[tuple[int, int]]:
    """Seeded random (rank, max_iter) settings, drawn uniformly from the ranges."""
    rng = random.Random(seed)
    return [(rng.randint(*ranks), rng.randint(*iters)) for _ in range(trials)]


def tune_als(matrix: DataFrame, linked: DataFrame, trials: int = 20, k: int = 5, seed: int = 42,
             ranks: tuple[int, int] = (1, 100), iters: tuple[int, int] = (1, 10), reg: float = 0.1,
             alpha: float = 1.0, weight: str = "proportion", parallelism: int = 4,
             candidates: list[tuple[int, int]] | None = None,
             blocks: int | tuple[int, int] | None = None) -> DataFrame:
    """Random search of rank and iterations for Hit@k; one row per trial.

    ``candidates`` replaces the seeded random draws with an explicit list of
    (rank, max_iter) settings.  ``blocks`` default to about two ALS blocks
    per core available to each concurrent trial, so that parallel trials
    share the cluster without queueing many small tasks.

    Each trial is one distributed fit; trials run from a few driver threads
    at once so that small fits keep the cluster busy.  The score is a
    validation score: it is measured on the cases used to choose a trial.
    """
    spark = matrix.sparkSession
    settings = list(candidates) if candidates else trial_settings(trials, seed, ranks, iters)
    matrix = matrix.persist()
    linked = linked.persist()
    blocks = blocks or als_blocks(matrix, 2 / max(1, parallelism))

    def run(item):
        trial, (rank, max_iter) = item
        model = fit_als(matrix, rank, max_iter, reg, alpha, seed, weight, blocks)
        return trial, rank, max_iter, model_hit_rate(model, linked, k)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(run, enumerate(settings, start=1)))
    matrix.unpersist()
    linked.unpersist()
    return spark.createDataFrame(rows, "trial int, rank int, max_iter int, hit_at_k double")


def best_trial(trials: DataFrame):
    """The trial with the highest Hit@k, the earliest among equals."""
    return trials.orderBy(F.col("hit_at_k").desc(), F.col("trial")).first()


def factors(model: ALSModel, users: DataFrame, items: DataFrame) -> DataFrame:
    """Latent vectors decoded to string keys: kind ('user' or 'item'), key, features."""
    u = model.userFactors.join(users, model.userFactors.id == users.user_id_int).select(
        F.lit("user").alias("kind"), F.col("user").alias("key"), "features")
    i = model.itemFactors.join(items, model.itemFactors.id == items.item_id).select(
        F.lit("item").alias("kind"), F.col("item").alias("key"), "features")
    return u.unionByName(i)


def save_factor_model(model: ALSModel, users: DataFrame, items: DataFrame, path: str) -> None:
    """Store the model with both id mappings under one folder."""
    model.write().overwrite().save(f"{path}/als")
    users.write.mode("overwrite").parquet(f"{path}/user_mapping")
    items.write.mode("overwrite").parquet(f"{path}/item_mapping")


def load_factor_model(spark, path: str) -> tuple[ALSModel, DataFrame, DataFrame]:
    """Reload what ``save_factor_model`` stored: (model, users, items)."""
    return (ALSModel.load(f"{path}/als"), spark.read.parquet(f"{path}/user_mapping"),
            spark.read.parquet(f"{path}/item_mapping"))

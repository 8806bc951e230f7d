"""Order preparation: versions, basket cleaning, ratings, splits and holdouts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.baskets import (
    clean_basket,
    first_occurrences,
    has_items,
    without_items,
    without_nulls,
)
from cartwise.functions.hashing import prefix_hash, share_threshold
from cartwise.functions.joins import broadcast_if_small

ORDER_KEYS = ["user_id", "order_id", "order_date", "store_id"]


def latest_versions(orders: DataFrame, key: str = "order_id", ts: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``ts``.

    Rows that share key and timestamp are identical copies, so picking any
    one of them is exact.  ``max_by`` aggregates map-side before the shuffle,
    so even an order re-delivered a huge number of times reaches the reducer
    as one row per task.
    """
    cols = [c for c in orders.columns if c != key]
    picked = orders.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(ts)).alias("_row"))
    return picked.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in orders.columns])


def placed_orders(raw: DataFrame) -> DataFrame:
    """One row per order placed, whatever its basket: its latest version.

    A table without landing times has no versions; there, rows equal in user,
    order, date and store are one order.  Without a column for the store,
    every store is unknown.
    """
    if "store_id" not in raw.columns:
        raw = raw.withColumn("store_id", F.lit(None).cast("string"))
    return latest_versions(raw) if "ingested_at" in raw.columns else raw.select(*ORDER_KEYS).distinct()


def drop_empty_baskets(orders: DataFrame, col: str = "products") -> DataFrame:
    """Rows whose basket is non-null with at least one element (null elements count)."""
    return orders.filter(has_items(F.col(col)))


def exclude_items(orders: DataFrame, items: Iterable[str], col: str = "products") -> DataFrame:
    """Baskets without the listed items, first occurrences kept; emptied baskets dropped.

    An empty item list leaves the rows unchanged.
    """
    items = list(items)
    base = drop_empty_baskets(orders, col)
    if not items:
        return base
    cleaned = base.withColumn(col, first_occurrences(without_items(F.col(col), items)))
    return cleaned.filter(F.size(col) > 0)


def dedupe_baskets(orders: DataFrame, col: str = "products") -> DataFrame:
    """Each basket keeps the first occurrence of each element, in order."""
    return orders.withColumn(col, first_occurrences(F.col(col)))


def clean_orders(orders: DataFrame, exclude: Iterable[str] = (), col: str = "products") -> DataFrame:
    """Cleaned baskets of landed orders, one row per input row.

    Null elements, excluded items and repeats are removed (first occurrence
    kept, in order) and rows left without items are dropped.  The basket
    column is renamed ``order_product_list``.
    """
    basket = clean_basket(F.col(col), exclude)
    out = orders.select(*[c for c in ORDER_KEYS if c in orders.columns], basket.alias("order_product_list"))
    return out.filter(F.size("order_product_list") > 0)


def prepare_orders(raw: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Cleaned orders: the latest version of each order, its basket cleaned.

    A table without landing times has no versions; there, equal rows are one
    order and all others stay.
    """
    current = latest_versions(raw) if "ingested_at" in raw.columns else raw.distinct()
    return clean_orders(current, exclude)


def dropped_orders(raw: DataFrame) -> DataFrame:
    """Landed rows that preparation does not keep, each with the reason.

    Reasons: ``superseded`` (a later version of the order exists),
    ``redelivered`` (an extra copy of the latest version), and for a latest
    version dropped by cleaning ``null_basket``, ``empty_basket`` or
    ``no_items`` (only null elements).

    Copies of a row are identical, so rows are first counted per order,
    landing time, user and basket state; the counts aggregate map-side, and
    the reported rows are generated from the counts.  A group of copies that
    holds a large share of all rows is therefore never shuffled row by row.
    """
    b = F.col("products")
    state = (F.when(b.isNull(), F.lit("null_basket"))
             .when(F.size(b) == 0, F.lit("empty_basket"))
             .when(F.size(without_nulls(b)) == 0, F.lit("no_items")))
    groups = (raw.select("order_id", "ingested_at", "user_id", state.alias("_state"))
              .groupBy("order_id", "ingested_at", "user_id", "_state").agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("order_id").orderBy(F.col("ingested_at").desc())
    ranked = groups.withColumn("_rank", F.rank().over(w))
    latest = F.col("_rank") == 1
    superseded = F.when(~latest, F.array_repeat(F.lit("superseded"), F.col("_n").cast("int")))
    redelivered = F.array_repeat(F.lit("redelivered"), (F.col("_n") - 1).cast("int"))
    cleaning = F.when(F.col("_state").isNotNull(), F.array(F.col("_state"))).otherwise(F.array().cast("array<string>"))
    reasons = F.coalesce(superseded, F.concat(redelivered, cleaning))
    return ranked.select("order_id", "user_id", "ingested_at", F.explode(reasons).alias("reason"))


def catalog_name_map(catalog: DataFrame) -> DataFrame:
    """Distinct (display name, slug) pairs of the catalog."""
    return catalog.select(F.col("product_name").alias("_name"),
                          F.col("product_slug").alias("_slug")).distinct()


def map_names_to_slugs(orders: DataFrame, catalog: DataFrame, col: str = "products",
                       out: str = "products") -> DataFrame:
    """Display names replaced by catalog slugs, positions kept.

    Elements equal to a catalog name (exact strings) become its slug; other
    elements are dropped.  Rows equal in user, order, date and, where the table
    has it, store merge into one, whose basket lists each slug once, in order of first position.
    Rows left with no slug are dropped.
    """
    keys = [c for c in ORDER_KEYS if c in orders.columns]
    names = broadcast_if_small(catalog_name_map(catalog))
    exploded = (orders.filter(F.col(col).isNotNull())
                .select(*keys, F.posexplode(col).alias("_pos", "_name"))
                .join(names, "_name"))
    # First position of each slug per order; repeated rows of one order
    # collapse map-side here, so the list collected next holds at most one
    # entry per distinct slug of the order.
    firsts = exploded.groupBy(*keys, "_slug").agg(F.min("_pos").alias("_pos"))
    grouped = firsts.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("_pos", "_slug"))).alias("_hits"))
    return grouped.select(*keys, F.transform("_hits", lambda h: h["_slug"]).alias(out))


def prepare_customer_orders(source: DataFrame, catalog: DataFrame,
                            exclude: Iterable[str] = ()) -> DataFrame:
    """Cleaned orders from an export that names products by display name.

    Null elements and excluded names go first, then names are mapped to
    slugs as in ``map_names_to_slugs``; the basket column is
    ``order_product_list``.
    """
    trimmed = (drop_empty_baskets(source)
               .withColumn("products", without_items(without_nulls(F.col("products")), exclude)))
    mapped = map_names_to_slugs(trimmed, catalog, out="order_product_list")
    return mapped.filter(F.size("order_product_list") > 0)


def unmapped_product_names(orders: DataFrame, catalog: DataFrame, col: str = "products") -> DataFrame:
    """Basket elements that match no catalog display name, with their frequency.

    ``occurrences`` counts elements (repeats within a basket included),
    ``orders`` the rows holding the name at least once.
    """
    names = broadcast_if_small(catalog.select(F.col("product_name").alias("name")).distinct())
    per_row = (orders.filter(F.col(col).isNotNull())
               .select(F.col(col).alias("_b"), F.explode(F.array_distinct(without_nulls(F.col(col)))).alias("name")))
    per_row = per_row.select("name", F.size(F.filter("_b", lambda x: x == F.col("name"))).alias("_n"))
    return (per_row.join(names, "name", "left_anti")
            .groupBy("name")
            .agg(F.sum("_n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("orders")))


def user_item_ratings(cleaned: DataFrame, basket: str = "order_product_list") -> DataFrame:
    """Orders per user and item and that count's share of the user's item total.

    The aggregate runs map-side before the shuffle, so a user holding a large
    share of all orders still sends at most one row per item and task.
    """
    counts = (cleaned.select("user_id", F.explode(basket).alias("product_slug"))
              .groupBy("user_id", "product_slug").agg(F.count(F.lit(1)).alias("item_order_count")))
    total = F.sum("item_order_count").over(Window.partitionBy("user_id"))
    return counts.withColumn("proportion_of_orders", F.col("item_order_count") / total)


def split_orders(cleaned: DataFrame, share: float = 0.8, seed: int = 42) -> DataFrame:
    """Cleaned orders with ``split`` = 'train' or 'test' by a seeded hash of order_id."""
    h = prefix_hash(seed, F.col("order_id"))
    split = F.when(h < F.lit(share_threshold(share)), F.lit("train")).otherwise(F.lit("test"))
    return cleaned.withColumn("split", split)


def train_test(cleaned: DataFrame, share: float = 0.8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """The training and test parts of ``split_orders``, without the split column."""
    marked = split_orders(cleaned, share, seed)
    train = marked.filter(F.col("split") == "train").drop("split")
    test = marked.filter(F.col("split") == "test").drop("split")
    return train, test


def holdout_last_item(test: DataFrame, basket: str = "order_product_list") -> DataFrame:
    """Evaluation cases: baskets of two or more items, the last one held out."""
    b = F.col(basket)
    return (test.filter(F.size(b) >= 2)
            .select("order_id", "user_id",
                    # Guarded so that the expressions stay valid wherever the
                    # optimizer places them relative to the size filter.
                    F.slice(b, 1, F.greatest(F.size(b) - 1, F.lit(0))).alias("cart"),
                    F.try_element_at(b, F.lit(-1)).alias("added")))


def sample_eval_rows(cases: DataFrame, n: int, seed: int = 42, key: str = "order_id") -> DataFrame:
    """At most ``n`` cases, chosen by a seeded hash of the key.

    The choice depends only on the rows and the seed; Spark plans the sort
    with a limit as a per-partition top-n followed by one small merge.
    """
    h = prefix_hash(seed, F.col(key))
    return cases.orderBy(h, F.col(key)).limit(n)

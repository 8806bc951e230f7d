"""Serving logic over tables: live lookups, request answering and shop display rows.

The shop answers one request at a time; here every function takes a whole
table of requests or lookups, so a day of traffic is one Spark job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.baskets import contains_item, first_occurrences, has_items
from cartwise.functions.joins import broadcast_if_small
from cartwise.functions.numeric import round_4dp_array
from cartwise.functions.session import stored

LOOKUP_KEY = ["lookup_kind", "lookup_key"]

# Both field dialects of a stored list: item lists use consequent/rule_score,
# user lists product/score; either may appear in either kind of lookup.
ENTRY_SCHEMA = "array<struct<consequent:string,product:string,rule_score:double,score:double>>"

# Category display priorities of the shop, per vertical, matched with exact case;
# any other category gets OTHER_CATEGORY_PRIORITY.
CATEGORY_PRIORITIES = {
    "Entrees": 0, "Sides": 1, "Drinks": 2, "Desserts": 3,
    "Electronics": 0, "Accessories": 1, "Clothing": 2, "Home": 3,
    "Produce": 0, "Dairy": 1, "Bakery": 2, "Pantry": 3,
}
OTHER_CATEGORY_PRIORITY = 99

# Lowest and highest match percentage the shop shows, and the score range
# below which every entry shows the highest.
MATCH_LOW, MATCH_HIGH, MATCH_FLAT_RANGE = 60, 95, 0.001

def _empty_strings():
    return F.array().cast("array<string>")


def _empty_doubles():
    return F.array().cast("array<double>")


def latest_lookups(snapshots: DataFrame) -> DataFrame:
    """The live version of every (lookup_kind, lookup_key): the newest published_at.

    A newer version wins even when its list is null or malformed.
    """
    # max_by combines map-side, so repeated snapshot rows collapse before the shuffle.
    live = snapshots.groupBy(*LOOKUP_KEY).agg(
        F.max_by(F.struct("recommendations", "published_at"), F.col("published_at")).alias("_v"))
    return live.select(*LOOKUP_KEY, "_v.recommendations", "_v.published_at")


def merge_lookups(live: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Upsert new snapshots into a live table: per key, the newest version wins."""
    cols = LOOKUP_KEY + ["recommendations", "published_at"]
    return latest_lookups(live.select(*cols).unionByName(snapshots.select(*cols)))


def parse_entries(lookups: DataFrame, keep: Iterable[str] = LOOKUP_KEY) -> DataFrame:
    """One row per listed product, 1-based ``pos`` in list order.

    product is the consequent field, else product, else ""; score is
    rule_score, else score, else 0.0.  Null, empty or unparsable lists
    give no rows.
    """
    keep = list(keep)
    # Spark would read a lone object as a list of one.
    is_list = F.col("recommendations").rlike(r"^\s*\[")
    parsed = lookups.select(*keep, F.when(is_list, F.from_json("recommendations", ENTRY_SCHEMA)).alias("_l"))
    exploded = parsed.select(*keep, F.posexplode("_l").alias("_p", "_e"))
    return exploded.select(
        *keep, (F.col("_p") + 1).cast("int").alias("pos"),
        F.coalesce(F.col("_e.consequent"), F.col("_e.product"), F.lit("")).alias("product"),
        F.coalesce(F.col("_e.rule_score"), F.col("_e.score"), F.lit(0.0)).alias("score"))


def lookup_changes(snapshots: DataFrame) -> DataFrame:
    """What each published version of a lookup changed against the one before it.

    Returns lookup_kind, lookup_key, published_at, replaced_at, the distinct
    products added and removed (sorted), and whether the first place changed.
    """
    versions = snapshots.dropDuplicates([*LOOKUP_KEY, "published_at"])
    is_list = F.col("recommendations").rlike(r"^\s*\[")
    products = F.transform(F.when(is_list, F.from_json("recommendations", ENTRY_SCHEMA)),
                           lambda e: F.coalesce(e["consequent"], e["product"], F.lit("")))
    listed = versions.select(*LOOKUP_KEY, "published_at", F.coalesce(products, _empty_strings()).alias("new"))
    before = F.lag(F.struct("published_at", "new")).over(Window.partitionBy(*LOOKUP_KEY).orderBy("published_at"))
    pairs = listed.withColumn("old", before).filter(F.col("old").isNotNull())
    return pairs.select(*LOOKUP_KEY, "published_at", F.col("old.published_at").alias("replaced_at"),
                        F.array_sort(F.array_except("new", "old.new")).alias("added"),
                        F.array_sort(F.array_except("old.new", "new")).alias("removed"),
                        (~F.get("new", F.lit(0)).eqNullSafe(F.get("old.new", F.lit(0)))).alias("top_changed"))


def recommendation_uptake(answers: DataFrame, requests: DataFrame, cleaned: DataFrame, days: int = 7) -> DataFrame:
    """How many recommended products known users bought within the following days.

    Orders are summed up per user and date first, so that a user with very
    many orders and requests does not pair each with each.  Returns
    request_id, user_id, offered, later_orders and bought.
    """
    offers = (answers.filter((F.col("source") == "als") & (F.size("products") > 0))
              .select("request_id", F.array_distinct("products").alias("products"))
              .join(requests.select("request_id", "user_id", F.to_date("requested_at").alias("asked")), "request_id"))
    later = offers.select("request_id", "user_id", "products", F.explode(F.sequence(
        F.date_add("asked", 1), F.date_add("asked", days))).alias("order_date"))
    per_day = cleaned.groupBy("user_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    items = cleaned.select("user_id", "order_date", F.explode("order_product_list").alias("product")).distinct()
    orders = later.join(per_day, ["user_id", "order_date"]).groupBy("request_id").agg(F.sum("n").alias("later_orders"))
    bought = (later.select("request_id", "user_id", "order_date", F.explode("products").alias("product"))
              .join(items, ["user_id", "order_date", "product"])
              .groupBy("request_id").agg(F.countDistinct("product").alias("bought")))
    return (offers.join(orders, "request_id", "left").join(bought, "request_id", "left")
            .select("request_id", "user_id", F.size("products").alias("offered"),
                    F.coalesce("later_orders", F.lit(0)).cast("bigint").alias("later_orders"),
                    F.coalesce("bought", F.lit(0)).cast("int").alias("bought")))


def recommendation_exposure(answers: DataFrame, cleaned: DataFrame, catalog: DataFrame) -> DataFrame:
    """How often each product was offered and ordered.

    One row per slug of the catalog and per product listed in an answer:
    user_offers and cart_offers (answers from user lists and from item lists
    that list it) and orders that contain it, 0 where there are none.
    """
    zero = F.lit(0).cast("bigint")
    offered = answers.select("source", F.explode(F.array_distinct("products")).alias("product")).groupBy("product").agg(
        F.count_if(F.col("source") == "als").alias("user_offers"), F.count_if(F.col("source") == "mba").alias("cart_offers"))
    known = catalog.select(F.col("product_slug").alias("product"), zero.alias("user_offers"), zero.alias("cart_offers"))
    ordered = (cleaned.select(F.explode("order_product_list").alias("product")).groupBy("product")
               .agg(F.count(F.lit(1)).alias("orders")))
    shown = offered.unionByName(known).groupBy("product").agg(
        F.sum("user_offers").alias("user_offers"), F.sum("cart_offers").alias("cart_offers"))
    return shown.join(ordered, "product", "left").select(
        "product", "user_offers", "cart_offers", F.coalesce("orders", zero).alias("orders"))


def parse_lookup(live: DataFrame) -> DataFrame:
    """Entries of the live lookups: lookup_kind, lookup_key, pos, product, score."""
    return parse_entries(live)


def request_errors(requests: DataFrame) -> DataFrame:
    """Requests with ``error`` set by the endpoint's validation rules, in order.

    'unknown mode' unless mode is exactly known or anonymous; 'invalid cart'
    for a null cart or one holding a null; 'user required' for known without
    a user id; 'cart required' for anonymous with an empty cart.
    """
    mode, cart, user = F.col("mode"), F.col("cart"), F.col("user_id")
    holds_null = F.exists(cart, lambda x: x.isNull())
    error = (F.when(mode.isNull() | ~mode.isin("known", "anonymous"), F.lit("unknown mode"))
             .when(cart.isNull() | holds_null, F.lit("invalid cart"))
             .when((mode == "known") & (user.isNull() | (user == "")), F.lit("user required"))
             .when((mode == "anonymous") & (F.size(cart) == 0), F.lit("cart required")))
    return requests.withColumn("error", error)


def known_requests(requests: DataFrame) -> DataFrame:
    """Requests routed to the user lists: mode exactly known, user id given."""
    u = F.col("user_id")
    return requests.filter((F.col("mode") == "known") & u.isNotNull() & (u != ""))


def anonymous_requests(requests: DataFrame) -> DataFrame:
    """Requests routed to the item lists: mode exactly anonymous, cart non-empty."""
    return requests.filter((F.col("mode") == "anonymous") & has_items(F.col("cart")))


def user_list_recs(known: DataFrame, entries: DataFrame, k: int = 5) -> DataFrame:
    """The user's stored list minus cart items, in stored order, first k.

    ``entries`` holds (request_id, pos, product, score) already resolved for
    each request.  Output: request_id, rank, product, score.
    """
    carts = known.select("request_id", F.coalesce("cart", _empty_strings()).alias("cart"))
    usable = entries.join(carts, "request_id").filter(~contains_item(F.col("cart"), F.col("product")))
    w = Window.partitionBy("request_id").orderBy("pos")
    ranked = usable.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("request_id", F.col("rank").cast("int"), "product", "score")


def merged_item_recs(anonymous: DataFrame, entries: DataFrame, k: int = 5) -> DataFrame:
    """Stored lists of every distinct cart item merged by summing scores per product.

    ``entries`` holds (request_id, product, score) of the lists of the
    request's cart items.  Cart items are skipped; the k best sums are kept,
    ties by product.  Sums run in exact decimals so that they do not depend
    on the order in which Spark adds them.
    """
    carts = anonymous.select("request_id", "cart")
    usable = entries.join(carts, "request_id").filter(~contains_item(F.col("cart"), F.col("product")))
    summed = usable.groupBy("request_id", "product").agg(
        F.sum(F.col("score").cast("decimal(38,18)")).cast("double").alias("score"))
    w = Window.partitionBy("request_id").orderBy(F.col("score").desc(), F.col("product"))
    ranked = summed.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("request_id", F.col("rank").cast("int"), "product", "score")


def _requested_at(requests: DataFrame):
    if "requested_at" in requests.columns:
        return F.col("requested_at")
    return F.lit(None).cast("timestamp").alias("requested_at")


def _user_keys(known: DataFrame) -> DataFrame:
    return known.select("request_id", F.lit("user").alias("lookup_kind"),
                        F.col("user_id").alias("lookup_key"), _requested_at(known))


def _item_keys(anonymous: DataFrame) -> DataFrame:
    return anonymous.select("request_id", F.lit("item").alias("lookup_kind"),
                            F.explode(first_occurrences(F.col("cart"))).alias("lookup_key"),
                            _requested_at(anonymous)).filter(F.col("lookup_key").isNotNull())


def entries_for_requests(keys: DataFrame, entries: DataFrame) -> DataFrame:
    """Live entries of each request's keys: (request_id, lookup_kind, pos, product, score)."""
    return keys.join(entries, LOOKUP_KEY).select("request_id", "lookup_kind", "pos", "product", "score")


def entries_as_of(keys: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Entries of the version of each key that was live at the request's time.

    A version is live from its publication until that of the next one.  Each
    is parsed once, and requests join the entries valid at their time.
    """
    versions = snapshots.select(*LOOKUP_KEY, "published_at", "recommendations").dropDuplicates(
        LOOKUP_KEY + ["published_at"])
    until = F.lead("published_at").over(Window.partitionBy(*LOOKUP_KEY).orderBy("published_at"))
    entries = parse_entries(versions.withColumn("until", until), [*LOOKUP_KEY, "published_at", "until"])
    live = (F.col("requested_at") >= F.col("published_at")) & (F.col("until").isNull() | (F.col("requested_at") < F.col("until")))
    return keys.join(entries, LOOKUP_KEY).filter(live).select("request_id", "lookup_kind", "pos", "product", "score")


def known_user_recs(requests: DataFrame, entries: DataFrame, k: int = 5) -> DataFrame:
    """Known-user requests answered from live user lists (``parse_lookup`` rows)."""
    known = known_requests(requests)
    resolved = entries_for_requests(_user_keys(known), entries.filter(F.col("lookup_kind") == "user"))
    return user_list_recs(known, resolved, k)


def cart_merge_recs(requests: DataFrame, entries: DataFrame, k: int = 5) -> DataFrame:
    """Anonymous requests answered by summing the live lists of their cart items."""
    anon = anonymous_requests(requests)
    resolved = entries_for_requests(_item_keys(anon), entries.filter(F.col("lookup_kind") == "item"))
    return merged_item_recs(anon, resolved, k)


def lookup_hits(cases: DataFrame, entries: DataFrame, k: int = 5) -> int:
    """Evaluation cases whose held-out item is among the products that guests are shown for the cart.

    Equal carts are answered once.  ``entries`` are item lists as from ``parse_lookup``.
    """
    same = cases.groupBy("cart", "added").agg(F.count(F.lit(1)).alias("n"))
    carts = stored(same.groupBy("cart").agg(F.collect_list(F.struct("added", "n")).alias("held_out"))
                   .withColumn("request_id", F.monotonically_increasing_id()), "distinct-carts")
    shown = cart_merge_recs(carts.select("request_id", "cart", F.lit("anonymous").alias("mode")), entries, k)
    held_out = carts.select("request_id", F.inline("held_out")).withColumnRenamed("added", "product")
    return held_out.join(shown, ["request_id", "product"]).agg(F.sum("n")).first()[0] or 0


def _wanted_lookups(checked: DataFrame) -> DataFrame:
    """The lookups that answer each valid request: its user's list, or the list of each cart item."""
    user = F.struct(F.lit("user").alias("lookup_kind"), F.col("user_id").alias("lookup_key"))
    items = F.transform(first_occurrences(F.col("cart")),
                        lambda i: F.struct(F.lit("item").alias("lookup_kind"), i.alias("lookup_key")))
    wanted = F.when(F.col("mode") == "known", F.array(user)).otherwise(items)
    return checked.filter("error IS NULL").select("request_id", _requested_at(checked), F.inline(wanted))


def _answer(requests: DataFrame, resolve, k: int) -> DataFrame:
    """Answers from the entries that ``resolve`` finds for (request_id, lookup_kind, lookup_key).

    The requests are read twice: for the lookups they need, and to meet what
    was found.  What one request finds is at most one list per cart item, so
    its cart is taken out and the best are picked within that request's row.
    """
    checked = request_errors(requests)
    of_user = F.col("lookup_kind") == "user"
    # Each entry of a user's list keeps its place; item lists add up per product.
    found = (resolve(_wanted_lookups(checked))
             .groupBy("request_id", F.when(of_user, F.col("pos")).alias("pos"), "product")
             .agg(F.max(F.when(of_user, F.col("score"))).alias("_listed"),
                  F.sum(F.when(~of_user, F.col("score")).cast("decimal(38,18)")).cast("double").alias("_summed"))
             .withColumn("score", F.coalesce("_listed", "_summed")))
    lists = found.groupBy("request_id").agg(F.collect_list(
        F.struct("pos", F.negative("score").alias("_order"), "product", "score")).alias("_found"))
    fresh = F.filter("_found", lambda e: ~F.array_contains(F.col("cart"), e["product"]))
    source = (F.when(F.col("error").isNotNull(), F.lit(None).cast("string"))
              .when(F.col("mode") == "known", F.lit("als")).otherwise(F.lit("mba")))
    out = checked.join(lists, "request_id", "left").select(
        "request_id", "mode", source.alias("source"), "error", F.slice(F.array_sort(fresh), 1, k).alias("_best"))
    return out.select("request_id", "mode", "source", "error",
                      F.coalesce("_best.product", _empty_strings()).alias("products"),
                      F.coalesce(round_4dp_array(F.col("_best.score")), _empty_doubles()).alias("scores"))


def recommend_requests(requests: DataFrame, live: DataFrame, k: int = 5) -> DataFrame:
    """One answer row per request from the live lookups.

    Columns: request_id, mode, source ('als', 'mba' or null on error),
    error, products and scores (rounded to 4 decimals) in rank order.
    """
    entries = parse_lookup(live)
    return _answer(requests, lambda keys: entries_for_requests(keys, entries), k)


def recommend_requests_as_of(requests: DataFrame, snapshots: DataFrame, k: int = 5) -> DataFrame:
    """As ``recommend_requests``, each request seeing the lookups live at its time."""
    return _answer(requests, lambda keys: entries_as_of(keys, snapshots), k)


def answered_rows(answers: DataFrame) -> DataFrame:
    """Answers with at least one product, one row per product and rank."""
    return (answers.filter(F.col("error").isNull() & (F.size("products") > 0))
            .select("request_id", F.posexplode(F.arrays_zip("products", "scores")).alias("_p", "_e"))
            .select("request_id", (F.col("_p") + 1).cast("int").alias("rank"),
                    F.col("_e.products").alias("product"), F.col("_e.scores").alias("score")))


def match_percent(rows: DataFrame) -> DataFrame:
    """Whole match percentages from 60 to 95 per request, by min-max scaling."""
    w = Window.partitionBy("request_id")
    lo, hi = F.min("score").over(w), F.max("score").over(w)
    scaled = F.floor(F.lit(MATCH_LOW) + F.lit(MATCH_HIGH - MATCH_LOW) * (F.col("score") - lo) / (hi - lo) + 0.5)
    pct = F.when(hi - lo < MATCH_FLAT_RANGE, F.lit(MATCH_HIGH)).otherwise(scaled).cast("int")
    return rows.select("request_id", "rank", "product", "score", pct.alias("match_pct"))


def catalog_display(catalog: DataFrame) -> DataFrame:
    """Name and price shown for each slug: of rows sharing a slug, the last by category, then name."""
    best = catalog.groupBy("product_slug").agg(
        F.max(F.struct("category", "product_name", "base_price")).alias("_r"))
    return best.select("product_slug", F.col("_r.product_name").alias("product_name"),
                       F.col("_r.base_price").alias("base_price"))


def enrich_recs(entries: DataFrame, catalog: DataFrame, item: str = "product") -> DataFrame:
    """Entries with display name and price; unknown slugs show the slug and 0.0."""
    shown = broadcast_if_small(catalog_display(catalog)).withColumnRenamed("product_slug", item)
    out = entries.join(shown, item, "left")
    return out.select(*entries.columns,
                      F.coalesce("product_name", F.col(item)).alias("product_name"),
                      F.coalesce("base_price", F.lit(0.0)).alias("base_price"))


def render_request_results(answers: DataFrame, catalog: DataFrame) -> DataFrame:
    """The shop's display rows: rank, product, name, price, rounded score and match %."""
    rows = match_percent(answered_rows(answers))
    return enrich_recs(rows, catalog).select(
        "request_id", "rank", "product", "score", "match_pct", "product_name", "base_price")


def cart_subtotal(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cart prices: each distinct known slug once, unknown items ignored, exact to the cent."""
    prices = broadcast_if_small(catalog_display(catalog).select(
        F.col("product_slug").alias("_item"), F.col("base_price").cast("decimal(12,2)").alias("_price")))
    items = requests.select("request_id", F.explode_outer(
        F.array_distinct(F.filter("cart", lambda x: x.isNotNull()))).alias("_item"))
    priced = items.join(prices, "_item", "left")
    return priced.groupBy("request_id").agg(
        F.count("_price").cast("int").alias("items"),
        F.coalesce(F.sum("_price"), F.lit(0)).cast("decimal(12,2)").alias("subtotal"))


def list_products(catalog: DataFrame) -> DataFrame:
    """The catalog without weights, positioned by category, then name, then id."""
    # The catalog is a dimension table; numbering it in one partition is cheap.
    w = Window.orderBy("category", "product_name", "product_id")
    return catalog.select(F.row_number().over(w).alias("position"), "product_id", "product_name",
                          "product_slug", "category", "base_price")


# Letters in the longest pieces by which product names are indexed.
PIECE = 3


def _pieces(text: Column) -> Column:
    def from_letter(i: Column) -> Column:
        # Near the end these are shorter, which makes them pieces as well.
        return F.array(*[F.substring(text, i, F.lit(n)) for n in range(PIECE + 1)])

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), F.length(text)), from_letter)))


def search_catalog(catalog: DataFrame, terms: Iterable[str], category: str | None = None) -> DataFrame:
    """Case-insensitive literal substring search on display names, per distinct search term.

    Names are indexed by their pieces of up to three letters.  A term meets
    only the names that hold its rarest piece (a short term is a piece
    itself), and these are compared in full.  So all terms run in one plan.
    Rows keep the order of ``list_products`` as ``position`` within the term.
    """
    if category is not None:
        catalog = catalog.filter(F.col("category") == category)
    names = catalog.select("product_id", "product_name", "product_slug", "category", "base_price",
                           F.lower("product_name").alias("_name"))
    index = names.withColumn("_piece", F.explode(_pieces(F.col("_name"))))
    wanted = catalog.sparkSession.createDataFrame([(t,) for t in dict.fromkeys(terms)], "term string")
    wanted = wanted.withColumn("_term", F.lower("term"))
    longest = F.least(F.length("_term"), F.lit(PIECE))
    pieces = wanted.withColumn("_piece", F.explode(F.filter(_pieces(F.col("_term")), lambda p: F.length(p) == longest)))
    held = index.groupBy("_piece").agg(F.count(F.lit(1)).alias("_held"))
    rarest = (pieces.join(held, "_piece", "left").groupBy("term", "_term")
              .agg(F.min_by("_piece", F.struct(F.coalesce("_held", F.lit(0)), "_piece")).alias("_piece")))
    hits = index.join(rarest, "_piece").filter(F.contains("_name", "_term"))
    w = Window.partitionBy("term").orderBy("category", "product_name", "product_id")
    return hits.select("term", F.row_number().over(w).alias("position"), "product_id", "product_name",
                       "product_slug", "category", "base_price")


def list_categories(catalog: DataFrame, priorities: dict[str, int] | None = None) -> DataFrame:
    """Distinct categories by display priority (99 when unlisted), then name."""
    spark = catalog.sparkSession
    prio = priorities if priorities is not None else CATEGORY_PRIORITIES
    table = spark.createDataFrame(list(prio.items()), "category string, priority int")
    cats = catalog.select("category").distinct().join(F.broadcast(table), "category", "left")
    cats = cats.withColumn("priority", F.coalesce("priority", F.lit(OTHER_CATEGORY_PRIORITY)).cast("int"))
    w = Window.orderBy("priority", "category")
    return cats.select(F.row_number().over(w).alias("position"), "category", "priority")


def lookup_profiles(user_ids: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profile per distinct non-empty user id; unknown ids come back with nulls."""
    ids = user_ids.select("user_id").filter(F.col("user_id").isNotNull() & (F.col("user_id") != "")).distinct()
    return ids.join(profiles.select("user_id", "primary_store", "store_visits", "total_orders"), "user_id", "left")


def listed_users(live: DataFrame, limit: int = 20) -> DataFrame:
    """The first users by id that have a live user list."""
    return (live.filter(F.col("lookup_kind") == "user").select(F.col("lookup_key").alias("user_id"))
            .distinct().orderBy("user_id").limit(limit))


def list_users(live: DataFrame, profiles: DataFrame, limit: int = 20) -> DataFrame:
    """The first users by id that have a live user list, with store and order total."""
    out = listed_users(live, limit).join(profiles.select("user_id", "primary_store", "total_orders"), "user_id", "left")
    return out.orderBy("user_id")

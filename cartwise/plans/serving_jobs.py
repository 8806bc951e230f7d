"""Serving jobs over whole tables of requests and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.session import stored
from cartwise.operators import baskets, prepare, profiles, serving
from cartwise.plans import inputs
from cartwise.sources.store import TableStore, default_store, source_tag

# Search terms of the shop's product search report.
SEARCH_TERMS = ("LATTE", "brûlée", "  fries", "pie", "")
LIST_USERS_LIMIT = 20


def _live(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.latest_lookups(inputs.snapshots(spark, tables_dir))


def latest_lookups(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The live lookup table: snapshots merged into the live versions stored for the same source."""
    store = store or default_store(spark)
    name = f"live_lookups/{source_tag(tables_dir)}"
    snaps = inputs.snapshots(spark, tables_dir)
    live = serving.merge_lookups(store.read(name), snaps) if store.exists(name) else serving.latest_lookups(snaps)
    return store.write(name, live)


def lookup_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every published lookup version changed, so that a bad training run is noticed."""
    return serving.lookup_changes(inputs.snapshots(spark, tables_dir))


def recommendation_uptake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether known users bought what they were recommended within a week."""
    return serving.recommendation_uptake(recommend_requests_as_of(spark, tables_dir), inputs.requests(spark, tables_dir),
                                         inputs.cleaned(spark, tables_dir))


def recommendation_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the shop offered each product and how often it was ordered."""
    answers = stored(recommend_requests_as_of(spark, tables_dir).select("source", "products"), "answers")
    return serving.recommendation_exposure(answers, inputs.cleaned(spark, tables_dir), inputs.catalog(spark, tables_dir))


def release_item_lookup(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Retrained item lists against the live ones on held-out items; the better set goes live.

    The live lists are the table released_lookups of this source.  It starts
    as the published snapshots' newest versions, and only its item lists are
    replaced, and only if the new ones have more hits.
    """
    store, k = store or default_store(spark), inputs.DEFAULT.k
    name = f"released_lookups/{source_tag(tables_dir)}"
    live = _live(spark, tables_dir)
    m = inputs.mine(spark, tables_dir)
    cases = stored(prepare.holdout_last_item(m.test), "cases")
    ranks = stored(baskets.item_lookup_ranks(inputs.catalog(spark, tables_dir), m.rules, k), "new-ranks")
    new = ranks.select(F.lit("item").alias("lookup_kind"), F.col("product_slug").alias("lookup_key"), F.col("rank").alias("pos"),
                       F.col("consequent").alias("product"), F.col("rule_score").alias("score"))
    old_hits, new_hits = (serving.lookup_hits(cases, entries, k) for entries in (serving.parse_lookup(live), new))
    wins = new_hits > old_hits
    if wins:
        lists = baskets.lookup_json(ranks, "product_slug", "consequent", "rule_score", "consequent", "rule_score")
        items = lists.select(F.lit("item").alias("lookup_kind"), F.col("product_slug").alias("lookup_key"), "recommendations",
                             F.current_timestamp().alias("published_at"))
        live = live.filter("lookup_kind <> 'item'").select(*items.columns).unionByName(items)
    store.write(name, live)
    n = cases.count()
    rows = [(which, n, hits, hits / n if n else None, released)
            for which, hits, released in (("live", old_hits, not wins), ("new", new_hits, wins))]
    return spark.createDataFrame(rows, "lookup string, cases bigint, hits bigint, hit_at_k double, released boolean")


def parse_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of the live lookups, either field dialect."""
    return serving.parse_lookup(_live(spark, tables_dir))


def known_user_recs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known-user requests: stored list minus cart items, first five."""
    entries = serving.parse_lookup(_live(spark, tables_dir))
    return serving.known_user_recs(inputs.requests(spark, tables_dir), entries, inputs.DEFAULT.k)


def cart_merge_recs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anonymous requests: cart items' lists summed per product, five best."""
    entries = serving.parse_lookup(_live(spark, tables_dir))
    return serving.cart_merge_recs(inputs.requests(spark, tables_dir), entries, inputs.DEFAULT.k)


def recommend_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One answer per request from the live lookups."""
    return serving.recommend_requests(inputs.requests(spark, tables_dir), _live(spark, tables_dir),
                                      inputs.DEFAULT.k)


def recommend_requests_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One answer per request from the lookup versions live at its time."""
    return serving.recommend_requests_as_of(inputs.requests(spark, tables_dir), inputs.snapshots(spark, tables_dir),
                                            inputs.DEFAULT.k)


def match_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match percentages of every answered request's products."""
    return serving.match_percent(serving.answered_rows(recommend_requests(spark, tables_dir)))


def render_request_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display rows of every answered request."""
    return serving.render_request_results(recommend_requests(spark, tables_dir), inputs.catalog(spark, tables_dir))


def enrich_recs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live lookup entries with display name and price."""
    entries = serving.parse_lookup(_live(spark, tables_dir))
    return serving.enrich_recs(entries, inputs.catalog(spark, tables_dir))


def cart_subtotal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request's cart priced as the shop's cart panel does."""
    return serving.cart_subtotal(inputs.requests(spark, tables_dir), inputs.catalog(spark, tables_dir))


def list_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog in display order."""
    return serving.list_products(inputs.catalog(spark, tables_dir))


def search_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product search for a batch of terms."""
    return serving.search_catalog(inputs.catalog(spark, tables_dir), SEARCH_TERMS)


def list_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog categories in display order."""
    return serving.list_categories(inputs.catalog(spark, tables_dir))


def list_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 20 users with a live user list, with profile fields."""
    live = _live(spark, tables_dir)
    # A correction can move an order to another user, so orders are narrowed once their versions are settled.
    listed = F.broadcast(serving.listed_users(live, LIST_USERS_LIMIT))
    orders = inputs.latest_orders(spark, tables_dir).join(listed, "user_id", "left_semi")
    return serving.list_users(live, profiles.user_profiles(orders), LIST_USERS_LIMIT)


def lookup_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of every user named in the requests."""
    profs = profiles.user_profiles(inputs.latest_orders(spark, tables_dir))
    return serving.lookup_profiles(inputs.requests(spark, tables_dir), profs)


def served_user_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit@5 of the live user lists on held-out last items of test orders."""
    cases = inputs.eval_cases(spark, tables_dir)
    entries = serving.parse_lookup(_live(spark, tables_dir)).filter(F.col("lookup_kind") == "user")
    users = entries.select(F.col("lookup_key").alias("user_id")).distinct().withColumn("_listed", F.lit(1))
    top = entries.filter(F.col("pos") <= inputs.DEFAULT.k).select(
        F.col("lookup_key").alias("user_id"), F.col("product").alias("added"), F.lit(1).alias("_hit")).distinct()
    marked = cases.join(users, "user_id", "left").join(top, ["user_id", "added"], "left")
    agg = marked.agg(F.count(F.lit(1)).alias("total"), F.count("_listed").alias("evaluated"),
                     F.count("_hit").alias("hits"))
    return agg.select("total", "evaluated", "hits",
                      F.try_divide(F.col("hits").cast("double"), F.col("evaluated")).alias("hit_at_k"))


def category_affinity_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Affinity of every ordered pair of catalog categories."""
    from cartwise.operators.synthetic import affinity_matrix

    return affinity_matrix(inputs.catalog(spark, tables_dir),
                           inputs.read_table(spark, tables_dir, "category_affinity"))

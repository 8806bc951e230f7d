"""The end-to-end jobs: demo data, publishing and the restartable training run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.session import stored
from cartwise.operators import prepare, profiles
from cartwise.operators.synthetic import build_catalog, generate_orders, order_statistics, order_template
from cartwise.plans import inputs
from cartwise.plans.basket_jobs import train_basket_task
from cartwise.plans.user_jobs import train_user_task
from cartwise.sources.serving_store import publish_table, table_row_counts
from cartwise.sources.store import TableStore, default_store, source_tag
from cartwise.sources.tables import load_orders, table_path

# In-process serving store used when no JDBC URL is configured; it lives
# only inside this Spark driver's JVM.
SERVING_URL_CONF = "spark.cartwise.serving.url"
EMBEDDED_SERVING_URL = "jdbc:derby:memory:cartwise_serving;create=true"
EMBEDDED_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"

# Users and stores of a demo data set, per generated order.
DEMO_ORDERS_PER_USER = 50
DEMO_STORES = 50
DEMO_STATS_ORDERS = 500_000
DEMO_RUN_ORDERS = 500_000


def generate_demo_orders(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Demo catalog and synthetic orders from the catalog's popularity and category affinities.

    As many orders are generated as the landed order table has rows, so the
    demo data grows with the tables it imitates.  Writes demo_catalog, with
    ids numbered anew, and demo_orders, and returns the orders.
    """
    store = store or default_store(spark)
    catalog = inputs.catalog(spark, tables_dir)
    affinity = inputs.read_table(spark, tables_dir, "category_affinity")
    n = inputs.raw_orders(spark, tables_dir).count()
    catalog = store.write("demo_catalog", build_catalog(catalog, "product_id"))
    orders = generate_orders(spark, catalog, affinity, n, max(1, n // DEMO_ORDERS_PER_USER), DEMO_STORES,
                             dt.date(2026, 6, 30), inputs.DEFAULT.seed)
    return store.write("demo_orders", orders)


def template_from_orders(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """A demo template measured from the shop's own orders.

    Also written as a folder of tables, product_catalog and
    category_affinity, from which demo orders can be generated.
    """
    store = store or default_store(spark)
    catalog = inputs.catalog(spark, tables_dir)
    template = stored(order_template(inputs.cleaned(spark, tables_dir), catalog), "order-template")
    weights = template.filter("measure = 'weight'").select(F.col("subject").alias("product_slug"), F.col("value").alias("popularity_weight"))
    # Of products that share a slug, one stands for it.
    products = (catalog.groupBy("product_slug").agg(F.max(F.struct("category", "product_name", "base_price", "product_id")).alias("p"))
                .select("p.product_id", "p.product_name", "product_slug", "p.category", "p.base_price").join(weights, "product_slug"))
    folder = store.new_folder("order_template")
    products.write.parquet(table_path(folder, "product_catalog"))
    (template.filter("measure = 'affinity'")
     .select(F.col("subject").alias("category_a"), F.col("other").alias("category_b"), F.col("value").alias("affinity"))
     .write.parquet(table_path(folder, "category_affinity")))
    store.point("order_template", path=folder)
    return template


def train_customer_orders(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Both models trained on a shop's own export of user, order, date and display names.

    Writes what the training tasks write, with the cleaned orders and the
    ratings, to a store of its own, and returns the item lookup in long form.
    Orders without a user count for the rules only.
    """
    store = store or TableStore(spark, f"{default_store(spark).root}/customer_run/{source_tag(tables_dir)}")
    source = load_orders(inputs.read_table(spark, tables_dir, "source_orders").drop("store_id", "ingested_at"))
    catalog = inputs.catalog(spark, tables_dir)
    cleaned = store.write("cleaned_orders", prepare.prepare_customer_orders(source, catalog, inputs.EXTRAS_NAMES))
    of_users = cleaned.filter("user_id IS NOT NULL")
    store.write("user_item_ratings", prepare.user_item_ratings(of_users))
    train_basket_task(spark, cleaned, catalog, store)
    train_user_task(spark, of_users, store)
    return store.read("mba_lookup_ranks").select("product_slug", "rank", "consequent", "rule_score")


def demo_order_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How half a million demo orders follow the sizes, popularity and affinities they are made from."""
    catalog = inputs.catalog(spark, tables_dir)
    affinity = inputs.read_table(spark, tables_dir, "category_affinity")
    orders = generate_orders(spark, catalog, affinity, DEMO_STATS_ORDERS, DEMO_STATS_ORDERS // DEMO_ORDERS_PER_USER,
                             DEMO_STORES, dt.date(2026, 6, 30), inputs.DEFAULT.seed)
    return order_statistics(stored(orders, "demo-orders"), catalog, affinity)


def catalog_from_parts(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """A catalog built from the part table as a shop's product list, written as part_catalog."""
    store = store or default_store(spark)
    products = inputs.read_table(spark, tables_dir, "part").select(
        "p_partkey", F.col("p_name").alias("product_name"), F.concat(F.lit("part-"), "p_partkey").alias("product_slug"),
        F.col("p_type").alias("category"), F.col("p_retailprice").alias("base_price"), F.col("p_size").alias("popularity_weight"))
    return store.write("part_catalog", build_catalog(products, "p_partkey"))


def _serving(spark: SparkSession) -> tuple[str, str | None]:
    url = spark.conf.get(SERVING_URL_CONF, None)
    return (url, None) if url else (EMBEDDED_SERVING_URL, EMBEDDED_DRIVER)


SERVING_TABLES = ("product_catalog", "mba_recommendations", "als_recommendations", "user_profiles")


def publish_task(spark: SparkSession, catalog: DataFrame, store: TableStore) -> DataFrame:
    """Load the catalog, both lookups and the profiles into the serving store; counts read back."""
    url, driver = _serving(spark)
    publish_table(catalog, url, "product_catalog", ["product_id"], driver=driver)
    publish_table(store.read("mba_recommendations"), url, "mba_recommendations", ["product_slug"], driver=driver)
    publish_table(store.read("als_recommendations"), url, "als_recommendations", ["user_id"], driver=driver)
    publish_table(store.read("user_profiles"), url, "user_profiles", ["user_id"], driver=driver)
    return table_row_counts(spark, url, SERVING_TABLES, driver)


def profiles_task(spark: SparkSession, raw: DataFrame, store: TableStore) -> None:
    store.write("user_profiles", profiles.user_profiles(prepare.placed_orders(raw)))


def prepare_task(spark: SparkSession, raw: DataFrame, store: TableStore) -> None:
    cleaned = store.write("cleaned_orders", prepare.prepare_orders(raw, inputs.DEFAULT.exclude_items))
    store.write("user_item_ratings", prepare.user_item_ratings(cleaned))


def publish_serving_tables(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build both lookups and the profiles, publish them with the catalog and count them back."""
    store = store or default_store(spark)
    raw = inputs.raw_orders(spark, tables_dir)
    catalog = inputs.catalog(spark, tables_dir)
    prepare_task(spark, raw, store)
    cleaned = store.read("cleaned_orders")
    train_basket_task(spark, cleaned, catalog, store)
    train_user_task(spark, cleaned, store)
    profiles_task(spark, raw, store)
    return publish_task(spark, catalog, store)


RUN_TABLES = ("cleaned_orders", "user_item_ratings", "mba_train_dataset", "mba_test_dataset", "mba_rules",
              "mba_recommendations", "als_user_mapping", "als_item_mapping", "als_recommendations",
              "user_profiles")


def table_counts(store: TableStore, names: Iterable[str]) -> DataFrame:
    """Rows of the named tables of a store, read back: table_name, row_count."""
    return reduce(DataFrame.unionByName, [store.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(t).alias("table_name"), "row_count") for t in names])


def train_and_publish(spark: SparkSession, raw: DataFrame, catalog: DataFrame, store: TableStore,
                      parallel: bool = True) -> DataFrame:
    """Preparation, both model tasks and publishing, in dependency order, resumable.

    Each finished task is recorded in the store.  If the last run stopped
    early, this one goes on with it: it skips finished tasks and reuses their
    tables.  Otherwise it starts a new run over the tables as they are now.
    The two model tasks depend only on preparation and run side by side.
    """
    run = store.start_run("training")

    def step(name, fn):
        if not store.is_done(name, run):
            fn()
            store.mark_done(name, run)

    step("prepare", lambda: prepare_task(spark, raw, store))
    cleaned = store.read("cleaned_orders")
    tasks = [("train_basket_model", lambda: train_basket_task(spark, cleaned, catalog, store)),
             ("train_user_model", lambda: train_user_task(spark, cleaned, store)),
             ("user_profiles", lambda: profiles_task(spark, raw, store))]
    if parallel:
        with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
            for f in [pool.submit(step, n, fn) for n, fn in tasks]:
                f.result()
    else:
        for n, fn in tasks:
            step(n, fn)
    step("publish", lambda: publish_task(spark, catalog, store))
    store.finish_run("training", run)
    return table_counts(store, RUN_TABLES)


def run_training(spark: SparkSession, tables_dir: str, store: TableStore, parallel: bool = True) -> DataFrame:
    """``train_and_publish`` over the landed orders and the catalog of a folder of tables."""
    return train_and_publish(spark, inputs.raw_orders(spark, tables_dir), inputs.catalog(spark, tables_dir), store, parallel)


def training_run(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The whole training run in a store of its own; row counts of the tables it writes."""
    if store is None:
        store = TableStore(spark, f"{default_store(spark).root}/training_run/{source_tag(tables_dir)}")
    return run_training(spark, tables_dir, store)


DEMO_RUN_TABLES = ("raw_orders", "cleaned_orders", "product_catalog", "als_recommendations", "mba_recommendations",
                   "user_profiles")


def demo_training_run(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                      n_orders: int = DEMO_RUN_ORDERS) -> DataFrame:
    """A demo shop from start to end: its orders are generated, cleaned, trained on and published.

    Catalog and affinities are the given ones.  Generated tables are written
    before anything reads them, and a run that stopped goes on with them and
    with its first unfinished task.  Returns the rows of six of the tables.
    """
    store = store or TableStore(spark, f"{default_store(spark).root}/demo_run/{source_tag(tables_dir)}")
    run = store.start_run("demo")
    if not store.is_done("generate", run):
        catalog = store.write("product_catalog", build_catalog(inputs.catalog(spark, tables_dir), "product_id"))
        store.write("raw_orders", generate_orders(
            spark, catalog, inputs.read_table(spark, tables_dir, "category_affinity"), n_orders,
            max(1, n_orders // DEMO_ORDERS_PER_USER), DEMO_STORES, dt.date(2026, 6, 30), inputs.DEFAULT.seed))
        store.mark_done("generate", run)
    train_and_publish(spark, load_orders(store.read("raw_orders")), store.read("product_catalog"), store)
    store.finish_run("demo", run)
    return table_counts(store, DEMO_RUN_TABLES)

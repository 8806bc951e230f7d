"""Preparation jobs and reports over the landed order tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import prepare
from cartwise.plans import inputs
from cartwise.sources.store import TableStore, default_store

# Orders landed from this instant on form the update batch of merge_order_updates.
UPDATE_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def load_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed orders, columns checked before any row is read, rows unchanged."""
    return inputs.raw_orders(spark, tables_dir)


def drop_empty_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose basket is non-null and non-empty."""
    return prepare.drop_empty_baskets(inputs.raw_orders(spark, tables_dir))


def exclude_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed baskets without condiments and cutlery; emptied baskets dropped."""
    return prepare.exclude_items(inputs.raw_orders(spark, tables_dir), inputs.EXTRAS_SLUGS)


def dedupe_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows with each basket item kept at its first position only."""
    return prepare.dedupe_baskets(inputs.raw_orders(spark, tables_dir))


def apply_order_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every order: later corrections win, copies collapse."""
    return inputs.latest_orders(spark, tables_dir)


def prepare_orders(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Cleaned orders, written with the user-item ratings derived from them."""
    store = store or default_store(spark)
    cleaned = store.write("cleaned_orders", inputs.cleaned(spark, tables_dir))
    store.write("user_item_ratings", prepare.user_item_ratings(cleaned))
    return cleaned


def dropped_orders_report(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Landed rows that cleaning does not keep, with reasons, written as a quarantine table."""
    store = store or default_store(spark)
    return store.write("orders_quarantine", prepare.dropped_orders(inputs.raw_orders(spark, tables_dir)))


def map_names_to_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer export baskets with display names replaced by catalog slugs."""
    source = inputs.read_table(spark, tables_dir, "source_orders")
    return prepare.map_names_to_slugs(source, inputs.catalog(spark, tables_dir))


def prepare_customer_orders(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Cleaned orders from the customer export, written with their ratings."""
    store = store or default_store(spark)
    source = inputs.read_table(spark, tables_dir, "source_orders")
    cleaned = prepare.prepare_customer_orders(source, inputs.catalog(spark, tables_dir), inputs.EXTRAS_NAMES)
    cleaned = store.write("cleaned_orders", cleaned)
    store.write("user_item_ratings", prepare.user_item_ratings(cleaned))
    return cleaned


def unmapped_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display names in the customer export that match no catalog name."""
    source = inputs.read_table(spark, tables_dir, "source_orders")
    return prepare.unmapped_product_names(source, inputs.catalog(spark, tables_dir))


def user_item_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implicit ratings of all cleaned orders."""
    return prepare.user_item_ratings(inputs.cleaned(spark, tables_dir))


def split_orders(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Cleaned orders marked train or test; both parts are written."""
    store = store or default_store(spark)
    marked = store.write("split_orders", prepare.split_orders(inputs.cleaned(spark, tables_dir)))
    store.write("mba_train_dataset", marked.filter(F.col("split") == "train").drop("split"))
    store.write("mba_test_dataset", marked.filter(F.col("split") == "test").drop("split"))
    return marked


def holdout_last_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation cases of the test split."""
    return inputs.eval_cases(spark, tables_dir)


def sample_eval_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded sample of 3,000 evaluation cases."""
    return prepare.sample_eval_rows(inputs.eval_cases(spark, tables_dir), inputs.DEFAULT.eval_sample_rows,
                                    inputs.DEFAULT.seed)


def merge_order_updates(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                        cutoff: dt.datetime = UPDATE_CUTOFF) -> DataFrame:
    """Cleaned orders built from rows landed before the cutoff, then upserted with the rest."""
    from cartwise.plans.upserts import merge_cleaned_orders

    store = store or default_store(spark)
    raw = inputs.raw_orders(spark, tables_dir)
    before = raw.filter(F.col("ingested_at") < F.lit(cutoff))
    batch = raw.filter(F.col("ingested_at") >= F.lit(cutoff))
    store.write("cleaned_orders_merged", prepare.prepare_orders(before))
    return merge_cleaned_orders(store, "cleaned_orders_merged", batch)

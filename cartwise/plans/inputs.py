"""Shared inputs of the jobs, derived from the landed tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartwise.config import Params
from cartwise.functions.session import stored
from cartwise.operators import baskets, prepare
from cartwise.sources.tables import load_orders, read_table

DEFAULT = Params()
# Non-recommendable condiments and cutlery, by slug and by display name.
EXTRAS_SLUGS = ("ketchup-packet", "paper-napkins", "cutlery-kit", "extra-sauce-cup", "ice-cup")
EXTRAS_NAMES = ("Ketchup Packet", "Paper Napkins", "Cutlery Kit")


def raw_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_orders(read_table(spark, tables_dir, "raw_orders"))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_catalog")


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cart_requests")


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "served_lookups")


def cleaned(spark: SparkSession, tables_dir: str, params: Params = DEFAULT) -> DataFrame:
    return prepare.prepare_orders(raw_orders(spark, tables_dir), params.exclude_items)


def latest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.latest_versions(raw_orders(spark, tables_dir))


@dataclass
class Mined:
    """The training split and what is mined from it."""

    train: DataFrame
    test: DataFrame
    n: int
    min_count: int
    itemsets: DataFrame
    rules: DataFrame


def mine(spark: SparkSession, tables_dir: str, params: Params = DEFAULT) -> Mined:
    """Split the cleaned orders and mine rules from the training part.

    What is read several times (by counting, mining and the rules) is stored once.
    """
    train, test = prepare.train_test(cleaned(spark, tables_dir, params), params.train_share, params.seed)
    train = stored(train, "training-orders")
    n = train.count()
    min_count = params.min_count(n)
    itemsets = stored(baskets.frequent_itemsets(train, min_count, n), "itemsets")
    rules = stored(baskets.rules_from_itemsets(itemsets, n, params.min_confidence), "rules")
    return Mined(train, test, n, min_count, itemsets, rules)


def eval_cases(spark: SparkSession, tables_dir: str, params: Params = DEFAULT) -> DataFrame:
    _, test = prepare.train_test(cleaned(spark, tables_dir, params), params.train_share, params.seed)
    return prepare.holdout_last_item(test)

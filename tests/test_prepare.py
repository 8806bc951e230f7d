"""Cleaning, ratings, splits and holdouts on small hand-checked orders."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwise.operators import prepare
from cartwise.sources.tables import SchemaError, load_orders

D = dt.date(2024, 1, 1)
T0 = dt.datetime(2024, 1, 1, 8, 0)
SCHEMA = ("user_id string, order_id string, order_date date, store_id string, products array<string>, "
          "ingested_at timestamp")


def orders(spark):
    rows = [
        ("u1", "o1", D, "s1", ["a", "b", "c"]),
        ("u1", "o2", D, "s1", ["a", "b"]),
        ("u1", "o3", D, "s2", ["a", "c"]),
        ("u2", "o4", D, "s2", ["b", "c"]),
        ("u2", "o5", D, "s1", ["a", "b", "c", "a"]),
        ("u3", "o6", D, "s3", ["a", "x", "d"]),
        ("u3", "o7", D, "s3", None),
        ("u3", "o8", D, "s1", []),
        ("u4", "o9", D, "s2", ["x"]),
    ]
    return spark.createDataFrame([r + (T0,) for r in rows], SCHEMA)


def test_clean_orders_excludes_dedupes_and_drops(spark):
    out = prepare.prepare_orders(orders(spark), ["x"])
    got = {r["order_id"]: r["order_product_list"] for r in out.collect()}
    assert got == {"o1": ["a", "b", "c"], "o2": ["a", "b"], "o3": ["a", "c"], "o4": ["b", "c"],
                   "o5": ["a", "b", "c"], "o6": ["a", "d"]}


def test_ratings_share_of_item_total(spark):
    cleaned = prepare.prepare_orders(orders(spark), ["x"])
    r = {(x["user_id"], x["product_slug"]): (x["item_order_count"], x["proportion_of_orders"])
         for x in prepare.user_item_ratings(cleaned).collect()}
    assert r[("u1", "a")] == (3, pytest.approx(3 / 7))
    assert r[("u1", "b")] == (2, pytest.approx(2 / 7))
    assert r[("u2", "a")] == (1, pytest.approx(1 / 5))
    assert r[("u3", "d")] == (1, pytest.approx(1 / 2))
    assert len(r) == 8


def test_latest_version_wins_and_copies_collapse(spark):
    rows = [
        ("u1", "o1", D, "s1", ["a"], T0),
        ("u1", "o1", D, "s1", ["a"], T0),
        ("u1", "o1", D, "s1", ["a", "b"], T0 + dt.timedelta(days=3)),
        ("u2", "o2", D, "s2", ["c"], T0),
        ("u2", "o2", D, "s2", ["c"], T0),
    ]
    raw = spark.createDataFrame(rows, SCHEMA)
    latest = {r["order_id"]: r["products"] for r in prepare.latest_versions(raw).collect()}
    assert latest == {"o1": ["a", "b"], "o2": ["c"]}
    reasons = sorted((r["order_id"], r["reason"]) for r in prepare.dropped_orders(raw).collect())
    assert reasons == [("o1", "superseded"), ("o1", "superseded"), ("o2", "redelivered")]


def test_dropped_reasons_for_unusable_latest_rows(spark):
    rows = [("u", "n", D, "s", None, T0), ("u", "e", D, "s", [], T0), ("u", "z", D, "s", [None, None], T0),
            ("u", "k", D, "s", ["a"], T0)]
    got = dict((r["order_id"], r["reason"]) for r in prepare.dropped_orders(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == {"n": "null_basket", "e": "empty_basket", "z": "no_items"}


def test_first_occurrences_keep_one_null(spark):
    raw = spark.createDataFrame([("u", "o", D, "s", ["a", None, "b", "a", None], T0)], SCHEMA)
    assert prepare.dedupe_baskets(raw).first()["products"] == ["a", None, "b"]
    assert prepare.exclude_items(raw, ["b"]).first()["products"] == ["a", None]
    assert prepare.exclude_items(raw, []).first()["products"] == ["a", None, "b", "a", None]


def test_name_mapping_merges_rows_and_keeps_positions(spark):
    cat = spark.createDataFrame([("Apple", "a"), ("Green Apple", "a"), ("Bread", "b")],
                                "product_name string, product_slug string")
    src = spark.createDataFrame([
        ("c1", "s1", D, None, ["Bread", "Unknown", "Apple", "Green Apple"]),
        ("c2", "s2", D, "x", ["Unknown"]),
        ("c3", "s3", D, None, ["Apple"]),
        ("c3", "s3", D, None, ["Bread", "Apple"]),
    ], "user_id string, order_id string, order_date date, store_id string, products array<string>")
    got = {r["order_id"]: r["products"] for r in prepare.map_names_to_slugs(src, cat).collect()}
    assert got == {"s1": ["b", "a"], "s3": ["a", "b"]}


def test_split_is_a_pure_function_of_the_order_id(spark):
    df = spark.range(2000).select(F.format_string("ord-%d", "id").alias("order_id"))
    a = prepare.split_orders(df).collect()
    b = prepare.split_orders(df.repartition(7)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    share = sum(r["split"] == "train" for r in a) / len(a)
    assert 0.75 < share < 0.85


def test_known_hash_value(spark):
    from cartwise.functions.hashing import prefix_hash, share_threshold
    row = spark.createDataFrame([("7",)], "k string").select(prefix_hash(42, F.col("k")).alias("h")).first()
    assert row["h"] == 1409445407
    assert share_threshold(0.8) == 3435973837


def test_holdout_last_item(spark):
    test = spark.createDataFrame([("o1", "u", ["a", "b", "c"]), ("o2", "u", ["a"])],
                                 "order_id string, user_id string, order_product_list array<string>")
    rows = prepare.holdout_last_item(test).collect()
    assert [(r["order_id"], r["cart"], r["added"]) for r in rows] == [("o1", ["a", "b"], "c")]


def test_sample_is_stable_under_repartitioning(spark):
    cases = spark.range(500).select(F.col("id").cast("string").alias("order_id"))
    a = sorted(r["order_id"] for r in prepare.sample_eval_rows(cases, 50).collect())
    b = sorted(r["order_id"] for r in prepare.sample_eval_rows(cases.repartition(9), 50).collect())
    assert a == b and len(a) == 50
    assert prepare.sample_eval_rows(cases, 1000).count() == 500


def test_load_orders_names_the_bad_column(spark):
    bad = spark.createDataFrame([("u", "o", "2024-01-01", ["a"])],
                                "user_id string, order_id string, order_date string, products array<string>")
    with pytest.raises(SchemaError, match="order_date"):
        load_orders(bad)
    missing = spark.createDataFrame([("u", ["a"])], "user_id string, products array<string>")
    with pytest.raises(SchemaError, match="order_id"):
        load_orders(missing)

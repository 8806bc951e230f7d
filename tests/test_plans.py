"""Physical plans: no nested-loop or cartesian joins, no single-partition numbering, no Python in scoring."""

import datetime as dt

from pyspark.sql import functions as F

from cartwise.operators import baskets, factorization as fz, prepare

SCHEMA = ("user_id string, order_id string, order_date date, store_id string, products array<string>, "
          "ingested_at timestamp")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rules(spark):
    return spark.createDataFrame([(["a"], "b", 0.5, 1.0, 0.1), (["a", "c"], "d", 0.4, 1.2, 0.1)],
                                 "antecedent array<string>, consequent string, confidence double, lift double, "
                                 "support double")


def test_overlap_join_is_an_equi_join(spark):
    carts = spark.createDataFrame([("o1", ["a", "c"], "d")], "order_id string, cart array<string>, added string")
    for df in (baskets.recommend_for_carts(carts, rules(spark)), baskets.rule_hit_rate(carts, rules(spark))):
        p = plan(df)
        assert "NestedLoopJoin" not in p and "CartesianProduct" not in p
        assert "PythonUDF" not in p and "EvalPython" not in p


def test_dense_ids_avoid_a_single_partition(spark):
    vals = spark.range(100).select(F.col("id").cast("string").alias("v"))
    assert "SinglePartition" not in plan(fz.index_ids(vals, "v", "k", "id"))


def test_copies_collapse_before_the_shuffle(spark):
    t = dt.datetime(2025, 7, 1)
    # Made-up rows: one order delivered many times, one corrected once.
    rows = [("u", "hot", None, "s", ["a"], t)] * 500 + [("u", "o2", None, "s", ["b"], t),
                                                         ("u", "o2", None, "s", ["c"], t + dt.timedelta(days=1))]
    raw = spark.createDataFrame(rows, SCHEMA)
    latest = prepare.latest_versions(raw)
    p = plan(latest)
    assert "partial_max_by" in p
    assert sorted((r["order_id"], r["products"]) for r in latest.collect()) == [("hot", ["a"]), ("o2", ["c"])]
    reasons = prepare.dropped_orders(raw).groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in reasons} == {"redelivered": 499, "superseded": 1}

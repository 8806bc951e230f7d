"""Streams over tables of several files or one replaced file: stops, restarts and late rows."""

import datetime as dt
import os
import tempfile
import uuid

import pytest

from cartwise.operators import prepare, serving
from cartwise.streaming import jobs

T0 = dt.datetime(2025, 7, 1, 8, 0)
D = dt.date(2025, 7, 1)


def late(days):
    return T0 + dt.timedelta(days=days)


# Made-up landing rows in four files: copies, late corrections, a basket that empties, null stores and dates.
LANDED = [
    [("u1", "o1", D, "s1", ["a", "b"], T0), ("u1", "o1", D, "s1", ["a", "b"], T0), ("u4", "o5", D, None, ["a"], T0)],
    [("u2", "o2", D, "s2", ["b", None, "b"], T0), ("u1", "o3", None, "s1", ["c"], T0), ("u4", "o6", D, None, ["a"], T0)],
    [("u1", "o1", D, "s2", ["a"], late(30)), ("u2", "o2", D, "s2", [None], late(31)), ("u4", "o7", D, "s1", ["b"], late(2))],
    [("u3", "o4", D, None, ["a", "c"], late(31)), ("u1", "o1", D, "s1", ["a", "b"], late(1)),
     ("u4", "o8", D, None, ["a"], late(3)), ("u4", "o9", D, "s1", ["a"], late(3))],
]


def land(spark, rows, schema, folder):
    """Adds one Parquet file to a table that is a folder."""
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{staged}/t")
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(f"{staged}/t"):
        if f.endswith(".parquet"):
            os.link(f"{staged}/t/{f}", f"{folder}/{uuid.uuid4().hex}.parquet")


def rows_of(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("job, batch", [
    (jobs.stream_clean_orders, prepare.prepare_orders)
    ])
def test_order_streams_equal_their_batch_jobs_across_stops(spark, job, batch):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for k, rows in enumerate(LANDED):
        land(spark, rows, jobs.ORDER_SCHEMA, f"{tables}/raw_orders.parquet")
        if k in (1, 3):
            got = job(spark, tables, max_files=1)
            raw = spark.read.parquet(f"{tables}/raw_orders.parquet")
            want = batch(raw)
            assert rows_of(got.select(*want.columns)) == rows_of(want)
    # A call with nothing new to read returns the same table.
    assert rows_of(job(spark, tables).select(*want.columns)) == rows_of(want)


def test_requests_are_answered_from_lookups_published_meanwhile(spark):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lookup = "lookup_kind string, lookup_key string, recommendations string, published_at timestamp"
    for day, product in ((0, "x"), (7, "y")):
        land(spark, [("item", "a", f'[{{"consequent":"{product}","rule_score":0.5}}]', late(day))], lookup,
             f"{tables}/served_lookups.parquet")
        land(spark, [(f"r{day}", "anonymous", None, ["a"], late(day + 1))], jobs.REQUEST_SCHEMA, f"{tables}/cart_requests.parquet")
        answers = jobs.stream_request_scoring(spark, tables)
    assert {r["request_id"]: r["products"] for r in answers.collect()} == {"r0": ["x"], "r7": ["y"]}
    want = serving.recommend_requests_as_of(spark.read.parquet(f"{tables}/cart_requests.parquet"),
                                            spark.read.parquet(f"{tables}/served_lookups.parquet"))
    assert rows_of(answers) == rows_of(want)


def replace_file(spark, rows, schema, path):
    """Puts a new single-file table in place of the old one."""
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(spark, rows, schema, staged)
    os.replace(f"{staged}/{os.listdir(staged)[0]}", path)


def test_a_replaced_single_file_is_read_again(spark):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lookup = "lookup_kind string, lookup_key string, recommendations string, published_at timestamp"
    land(spark, [("item", "a", '[{"consequent":"x","rule_score":0.5}]', T0)], lookup, f"{tables}/served_lookups.parquet")
    for upto in (2, 4):
        replace_file(spark, [r for part in LANDED[:upto] for r in part], jobs.ORDER_SCHEMA, f"{tables}/raw_orders.parquet")
        want = prepare.prepare_orders(spark.read.parquet(f"{tables}/raw_orders.parquet"))
        assert rows_of(jobs.stream_clean_orders(spark, tables).select(*want.columns)) == rows_of(want)
        replace_file(spark, [(f"r{i}", "anonymous", None, ["a"], late(1)) for i in range(upto)], jobs.REQUEST_SCHEMA,
                     f"{tables}/cart_requests.parquet")
        answers = jobs.stream_request_scoring(spark, tables).collect()
        assert sorted(r["request_id"] for r in answers) == [f"r{i}" for i in range(upto)]

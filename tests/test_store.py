"""The versioned table store and the merge of landed updates."""

import datetime as dt
import tempfile

from cartwise.operators import prepare
from cartwise.plans.upserts import merge_cleaned_orders
from cartwise.sources.store import TableStore

SCHEMA = ("user_id string, order_id string, order_date date, store_id string, products array<string>, "
          "ingested_at timestamp")


def test_replacement_and_runs(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    old = store.write("t", spark.range(3))
    store.write("t", spark.range(5))
    assert store.read("t").count() == 5 and old.count() == 3
    run = store.start_run("job")
    store.mark_done("step", run)
    # Another process goes on with the same run until it is finished.
    other = TableStore(spark, store.root)
    assert other.start_run("job") == run and other.is_done("step", run)
    store.finish_run("job", run)
    assert not store.is_done("step", store.start_run("job"))


def test_merge_updates_equals_full_preparation(spark):
    t0 = dt.datetime(2026, 3, 1)
    cut = dt.datetime(2026, 4, 1)
    rows = [("u1", "o1", None, "s", ["a"], t0), ("u1", "o2", None, "s", ["b"], t0),
            ("u1", "o3", None, "s", ["c"], t0), ("u2", "o2", None, "s", ["b", "c"], cut),
            ("u1", "o3", None, "s", [None], cut + dt.timedelta(days=1)), ("u3", "o4", None, "s", ["d"], cut)]
    raw = spark.createDataFrame(rows, SCHEMA)
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.write("cleaned", prepare.prepare_orders(raw.filter(raw.ingested_at < cut)))
    merged = merge_cleaned_orders(store, "cleaned", raw.filter(raw.ingested_at >= cut))
    got = sorted((r["order_id"], r["user_id"], r["order_product_list"]) for r in merged.collect())
    assert got == [("o1", "u1", ["a"]), ("o2", "u2", ["b", "c"]), ("o4", "u3", ["d"])]

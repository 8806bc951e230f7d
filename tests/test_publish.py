"""Publishing to a JDBC store and resuming the training run."""

import os
import tempfile
import uuid

import pytest

from pyspark.sql import functions as F

from cartwise.plans import pipeline
from cartwise.plans.pipeline import RUN_TABLES, demo_training_run, run_training
from cartwise.sources.store import TableStore
from tests.conftest import data_dir


def test_training_run_resumes_when_stopped_and_starts_anew_when_finished(spark, monkeypatch):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("raw_orders", "product_catalog"):
        spark.read.parquet(os.path.join(data_dir(), "sf0.001", f"{name}.parquet")).write.parquet(f"{tables}/{name}.parquet")
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))

    def stop(*_):
        raise InterruptedError("stopped while publishing")

    monkeypatch.setattr(pipeline, "publish_task", stop)
    with pytest.raises(InterruptedError):
        run_training(spark, tables, store)
    monkeypatch.undo()
    paths = {t: store.path(t) for t in RUN_TABLES}
    first = {r["table_name"]: r["row_count"] for r in run_training(spark, tables, store).collect()}
    assert set(first) == set(RUN_TABLES) and all(v > 0 for v in first.values())
    assert {t: store.path(t) for t in RUN_TABLES} == paths
    # One more order has landed: the next run sees it.
    new = spark.read.parquet(f"{tables}/raw_orders.parquet").limit(1).withColumns(
        {"order_id": F.lit("new"), "products": F.array(F.lit("a"), F.lit("b"))})
    new.write.mode("append").parquet(f"{tables}/raw_orders.parquet")
    second = {r["table_name"]: r["row_count"] for r in run_training(spark, tables, store).collect()}
    assert second["cleaned_orders"] == first["cleaned_orders"] + 1

"""The whole corpus pipeline on small tables, also with nulls and repeated rows."""

import os

import pytest

import corpus_pipeline
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stages_follow_each_other(spark, tables):
    folder = os.path.join(data_dir(), tables)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    ids = {r.doc_id for r in out.select("doc_id").collect()}
    assert ids <= {r.doc_id for r in documents.select("doc_id").collect()} and len(ids) > documents.count() / 4


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    source = os.path.join(data_dir(), "sf0.001")
    for table in ("documents", "labels", "benchmark"):
        rows = spark.read.parquet(f"{source}/{table}.parquet")
        (rows.limit(0) if table == "documents" else rows).write.parquet(f"{tmp_path}/{table}.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and out.count() == 0

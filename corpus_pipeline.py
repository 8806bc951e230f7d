"""Builds a training corpus from the documents table, one filter or step after the other.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  Between
stages the documents are written as Parquet and read again, so a stage works
on all that its predecessor kept, and a lost executor never repeats an earlier
stage.  A run that fails starts again from the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.functions.session import scratch_path
from cartwise.llm import benchmark_leaks, jobs, parity_join, source_mixing, token_files, toxicity
from cartwise.sources.tables import read_table

# Encoded words that a Python worker remembers.  The stages before leave their executors
# less memory than token files have when they are written alone.
CACHED_WORDS = 400_000


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject."""
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return parity_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return benchmark_leaks.remove_leaked(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their shares."""
    return source_mixing.mix_documents(docs, jobs.SOURCE_WEIGHTS, jobs.MAX_EPOCHS)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the corpus, and what they hold of each document."""
    return token_files.token_files(docs, jobs.tokenizer_path(), jobs.END_ID, cached_words=CACHED_WORDS)


STAGES = [
    ("toxicity filter", drop_toxic),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns what the last one returns."""
    docs = read_table(spark, tables_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{k + 1}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

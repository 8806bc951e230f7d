"""Corpus jobs: each reads its tables from a folder and applies one operator to them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartwise.llm import (benchmark_leaks, exact_copies, extendible_shards, importance_sampling, language_id, line_spread,
                          parity_join, quality_outliers, source_mixing, token_files, toxicity, vector_clusters)
from cartwise.sources.tables import read_table

# Relative weights of the sources, given out in turn; a document is repeated at most three times.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3.0
# A tokenizer file in the folder that TOKENIZER_DIR names, and the id that ends each document.
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SHARD_BYTES = 16 * 1024 * 1024


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def remove_widespread_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return line_spread.remove_widespread_lines(documents(spark, tables_dir))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return source_mixing.mixture_report(documents(spark, tables_dir), SOURCE_WEIGHTS, MAX_EPOCHS)


def benchmark_leaks_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return benchmark_leaks.find_leaks(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document under a byte limit per shard."""
    return extendible_shards.assign_shards(documents(spark, tables_dir), SHARD_BYTES)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.85 of their four-word shingles."""
    return parity_join.near_duplicates(documents(spark, tables_dir), similarity=0.85, width=4)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic."""
    return toxicity.toxicity_scores(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the documents as compressed token files and lists what the files hold."""
    return token_files.token_files(documents(spark, tables_dir), tokenizer_path(), END_ID)


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules."""
    return quality_outliers.judge_quality(documents(spark, tables_dir))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document."""
    return language_id.identify_languages(documents(spark, tables_dir))


def vector_clusters_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings in 16 clusters, with how tight each cluster is."""
    return vector_clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"))


def importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's texts."""
    return importance_sampling.importance_sample(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def exact_copies_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat the text of another, and which one of each group stays."""
    return exact_copies.exact_copies(documents(spark, tables_dir))

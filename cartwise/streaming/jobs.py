"""Streaming jobs that take in what has landed and return the table it makes.

A stream appends landing orders to a plain Parquet folder, and the batch
operators derive current versions, profiles and counts from it.  They settle
copies and corrections anyway, so a micro-batch that is replayed after a stop
changes nothing.  Progress lies beside the rows, apart for each folder of
tables; calling a job again goes on where the last call stopped.

A table that is a single file is replaced when rows are added.  Each version
of such a file is a stream of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import prepare, profiles, serving
from cartwise.plans import inputs
from cartwise.sources.store import TableStore, default_store, file_version, source_tag
from cartwise.sources.tables import table_path

ORDER_SCHEMA = ("user_id string, order_id string, order_date date, store_id string, "
                "products array<string>, ingested_at timestamp")
REQUEST_SCHEMA = ("request_id string, mode string, user_id string, cart array<string>, "
                  "requested_at timestamp")
ANSWER_SCHEMA = ("request_id string, mode string, source string, error string, "
                 "products array<string>, scores array<double>")


def _stream_store(spark: SparkSession, tables_dir: str, job: str) -> TableStore:
    return TableStore(spark, f"{default_store(spark).root}/streams/{job}-{source_tag(tables_dir)}")


def consume(spark: SparkSession, tables_dir: str, table: str, schema: str, progress: str,
            apply: Callable[[DataFrame, int], None], max_files: int | None = None) -> None:
    """Runs a stream over the files of a table until all that has landed is applied."""
    path = table_path(tables_dir, table)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_version(spark, path):
        # A stream needs a folder: take the one around, and of its files only this.
        folder, _, name = path.rpartition("/")
        rows = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        rows = reader.parquet(path)
    (rows.writeStream.foreachBatch(apply).option("checkpointLocation", progress)
     .trigger(availableNow=True).start().awaitTermination())


def landed_orders(spark: SparkSession, tables_dir: str, job: str, max_files: int | None = None) -> DataFrame:
    """All orders that a job's stream has taken in, after taking in the new ones."""
    store = _stream_store(spark, tables_dir, job)
    version = file_version(spark, table_path(tables_dir, "raw_orders")) or "files"
    landed = f"{store.root}/landed-{version}"
    consume(spark, tables_dir, "raw_orders", ORDER_SCHEMA, f"{store.root}/progress-{version}",
            lambda rows, _: rows.write.mode("append").parquet(landed), max_files)
    return store.read_folder(landed, ORDER_SCHEMA)


def stream_clean_orders(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Cleaned orders kept current by a stream over the landing orders."""
    return prepare.prepare_orders(landed_orders(spark, tables_dir, "clean_orders", max_files))


def stream_user_profiles(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """User profiles kept current by a stream over the landing orders."""
    return profiles.user_profiles(prepare.placed_orders(landed_orders(spark, tables_dir, "user_profiles", max_files)))


def stream_daily_item_counts(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Orders per order date and item, kept current by a stream, late rows included."""
    return profiles.daily_item_counts(prepare.prepare_orders(landed_orders(spark, tables_dir, "daily_item_counts", max_files)))


def stream_request_scoring(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Requests answered once, as they arrive, from the lookups live at their time.

    The lookups are read anew for every micro-batch, so versions published
    while the stream runs are seen.
    """
    store = _stream_store(spark, tables_dir, "request_scoring")
    version = file_version(spark, table_path(tables_dir, "cart_requests")) or "files"
    folder = f"{store.root}/answers"

    def answer(rows: DataFrame, _: int) -> None:
        # Requests with an answer came in an earlier version of the file or in a batch that stopped half way.
        waiting = rows.join(store.read_folder(folder, ANSWER_SCHEMA), "request_id", "left_anti")
        answers = serving.recommend_requests_as_of(waiting, inputs.snapshots(spark, tables_dir), inputs.DEFAULT.k)
        answers.write.mode("append").parquet(folder)

    consume(spark, tables_dir, "cart_requests", REQUEST_SCHEMA, f"{store.root}/progress-{version}", answer, max_files)
    return store.read_folder(folder, ANSWER_SCHEMA)

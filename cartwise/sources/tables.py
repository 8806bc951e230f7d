"""Reading the landed tables and checking their documented columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Documented columns of the landed order table, with the types every job relies on.
ORDER_COLUMNS: dict[str, T.DataType] = {
    "user_id": T.StringType(),
    "order_id": T.StringType(),
    "order_date": T.DateType(),
    "products": T.ArrayType(T.StringType()),
}
# Read when present; profiles need the store and version selection the landing time.
ORDER_OPTIONAL_COLUMNS: dict[str, T.DataType] = {
    "store_id": T.StringType(),
    "ingested_at": T.TimestampType(),
}


class SchemaError(ValueError):
    """A required column is missing or has an unusable type."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of a Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def _same_type(actual: T.DataType, wanted: T.DataType) -> bool:
    if isinstance(wanted, T.ArrayType):
        return isinstance(actual, T.ArrayType) and _same_type(actual.elementType, wanted.elementType)
    if isinstance(wanted, T.TimestampType):
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    return type(actual) is type(wanted)


def check_columns(df: DataFrame, required: dict[str, T.DataType],
                  optional: dict[str, T.DataType] | None = None) -> DataFrame:
    """Fail, naming the column, when a required column is missing or mistyped.

    Only the schema is inspected, so the check runs before any row is read.
    Returns the required and present optional columns, in that order.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name, wanted in required.items():
        if name not in fields:
            raise SchemaError(f"required column {name!r} is missing")
        if not _same_type(fields[name], wanted):
            raise SchemaError(
                f"column {name!r} has type {fields[name].simpleString()}, "
                f"expected {wanted.simpleString()}"
            )
    keep = list(required)
    for name, wanted in (optional or {}).items():
        if name in fields:
            if not _same_type(fields[name], wanted):
                raise SchemaError(
                    f"column {name!r} has type {fields[name].simpleString()}, "
                    f"expected {wanted.simpleString()}"
                )
            keep.append(name)
    return df.select(*keep)


def load_orders(df: DataFrame) -> DataFrame:
    """Landed orders with their documented columns checked, rows unchanged.

    Output columns: user_id, order_id, order_date, store_id, products,
    ingested_at (the last two when the table has them).
    """
    checked = check_columns(df, ORDER_COLUMNS, ORDER_OPTIONAL_COLUMNS)
    order = ["user_id", "order_id", "order_date", "store_id", "products", "ingested_at"]
    return checked.select(*[c for c in order if c in checked.columns])

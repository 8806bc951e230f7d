"""Upserts of newly landed order rows into a stored cleaned-orders table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from cartwise.operators import prepare
from cartwise.sources.store import TableStore


def merge_cleaned(existing: DataFrame, batch: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """``existing`` cleaned orders after applying the landed ``batch`` rows.

    Each order of the batch takes its latest batch row, cleaned: the cleaned
    row replaces or inserts the stored one; an order that cleaning drops is
    deleted.  Orders absent from the batch keep their row.
    """
    latest = prepare.latest_versions(batch)
    touched = latest.select("order_id")
    kept = existing.join(touched, "order_id", "left_anti")
    fresh = prepare.clean_orders(latest, exclude)
    return kept.unionByName(fresh.select(*kept.columns))


def merge_cleaned_orders(store: TableStore, name: str, batch: DataFrame,
                         exclude: Iterable[str] = ()) -> DataFrame:
    """Merge ``batch`` into the stored table ``name`` and commit the result as one new version.

    The new version is written in full before it is committed, so a stop
    leaves readers on the old table or on the new one.
    """
    merged = merge_cleaned(store.read(name), batch, exclude)
    return store.write(name, merged)

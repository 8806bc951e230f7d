"""Join helpers that broadcast only sides of a proven size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count that is shipped to every task.  Dimension tables such as
# the catalog, category priorities or rule tables fall under it; anything that
# grows with users, orders or requests is left to the planner and AQE.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``limit`` rows.

    The count runs one small job; larger inputs are returned unchanged so
    that Spark plans a shuffle join (with AQE's skew handling) instead.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df

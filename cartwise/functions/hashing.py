"""Seeded hashes that give the same answer under any partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^32, the range of the 32-bit prefix hash below.
HASH_RANGE = 4294967296


def prefix_hash(seed: int, key: Column) -> Column:
    """First 8 hex digits of md5("<seed>:<key>") read as an unsigned integer."""
    text = F.concat(F.lit(f"{seed}:"), key)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def share_threshold(share: float) -> int:
    """Hash values below this integer fall in the first ``share`` of the range."""
    limit = share * HASH_RANGE
    whole = int(limit)
    return whole if whole == limit else whole + 1

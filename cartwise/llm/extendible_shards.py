"""Sharding documents by extendible hashing.

A shard is a bucket of documents whose key hashes share their first bits.  It
starts on few bits; only buckets above the byte limit are split on one more
bit, until all fit.  The directory has one entry per prefix of the length that
splitting began with.  An entry lists the buckets it was split into, so the
directory is never larger than the number of buckets, however deep a few of
them are, and documents find their shard with a single equi-join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.functions.session import stored

KEY_BITS = 62


def _prefix(key: Column, bits: int) -> Column:
    """The first ``bits`` of a ``KEY_BITS`` wide key."""
    return F.shiftright(key, KEY_BITS - bits)


def split_buckets(sized: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """The buckets of extendible hashing and the length of the shortest prefix.

    ``sized`` has ``key`` (the hashed key) and ``n_bytes``.  Buckets come as
    (prefix, depth, shard_bytes).  Each pass reads only the rows of the
    buckets still too large.  A bucket of one key value cannot be split.
    """
    total = sized.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    first = depth = max(0, math.floor(math.log2(max(1, total / limit))) - 1)
    rows, done = sized, []
    while True:
        buckets = stored(rows.groupBy(_prefix(F.col("key"), depth).alias("prefix"))
                         .agg(F.sum("n_bytes").alias("shard_bytes"), F.min("key").alias("low"), F.max("key").alias("high"))
                         .withColumn("fits", (F.col("shard_bytes") <= limit) | (F.col("low") == F.col("high")))
                         .withColumn("depth", F.lit(depth)), "shard-buckets")
        done.append(buckets.filter("fits").select("prefix", "depth", "shard_bytes"))
        large = buckets.filter("NOT fits").select("prefix")
        if depth == KEY_BITS or large.isEmpty():
            break
        rows = (sized.withColumn("prefix", _prefix(F.col("key"), depth)).join(large, "prefix", "left_semi")
                .select("key", "n_bytes"))
        depth += 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out, first


def assign_shards(docs: DataFrame, limit: int, seed: int = 5) -> DataFrame:
    """The shard of every document, with no shard above ``limit`` bytes of text.

    Returns doc_id, n_bytes (UTF-8 length of the text), shard (the bucket's
    hash prefix as a string of bits), and shard_bytes.  A document larger than
    the limit gets a shard of its own, named after its whole hash.  Rows with
    the same doc_id (null is a value too) share a hash and stay together, even
    where that makes a shard too large.  An empty table has no shards.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 64 - KEY_BITS)
    sized = stored(docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                               key.alias("key")), "shard-sizes")
    bits = lambda prefix, depth: F.expr(f"right(lpad(bin({prefix}), {KEY_BITS}, '0'), {depth})")
    small = sized.filter(F.col("n_bytes") <= limit)
    buckets, length = split_buckets(small.select("key", "n_bytes"), limit)
    directory = (buckets.groupBy(F.expr(f"shiftright(prefix, depth - {length})").alias("entry"))
                 .agg(F.collect_list(F.struct("prefix", "depth", bits("prefix", "depth").alias("shard"), "shard_bytes")).alias("buckets")))
    own = F.expr(f"filter(buckets, b -> shiftright(key, {KEY_BITS} - b.depth) = b.prefix)[0]")
    placed = (small.withColumn("entry", _prefix(F.col("key"), length)).join(directory, "entry").withColumn("own", own)
              .select("doc_id", "n_bytes", "own.shard", "own.shard_bytes"))
    alone = (sized.filter(F.col("n_bytes") > limit)
             .select("doc_id", "n_bytes", bits("key", str(KEY_BITS)).alias("shard"),
                     F.sum("n_bytes").over(Window.partitionBy("key")).alias("shard_bytes")))
    return placed.unionByName(alone)

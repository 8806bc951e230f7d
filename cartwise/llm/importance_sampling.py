"""Draws the documents that look most like a target text collection.

Word runs are hashed into buckets.  How much more often a bucket occurs in the
target than in the documents is its gain, and a document's weight is the sum
of its gains, looked up in one array.  With Gumbel noise from a hash of the
id added, taking the highest scores is a draw without replacement in which a
document's chance follows its weight.

No sort of all documents finds the cut-off.  Repeated jobs count how many
stored scores lie below a threshold and halve the range in which it can be;
ties go on with the id in the same way.  Only the drawn rows are range
partitioned, to rank them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.functions.session import stored

# Letters A-Z in lower case; digits, letters and all bytes of other characters as they are; the rest parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Thresholds that one counting job tries: sixteen parts, or four halvings at once.
THRESHOLDS = 15


def feature_buckets(text: bytes | None, buckets: int, longest: int) -> tuple[np.ndarray, int]:
    """Bucket of every run of 1 to ``longest`` words of UTF-8 text, and the number of words."""
    words = (text or b"").translate(WORD_BYTES).split()
    hashes = [crc32(w) for w in words]
    runs = hashes
    for n in range(1, longest):
        # The checksum of a longer run goes on from that of the run before its last word.
        runs = [crc32(b" " + w, h) for h, w in zip(runs, words[n:])]
        hashes += runs
    return np.array(hashes, np.int64) % buckets, len(words)


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall in each bucket; each task adds up its own first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py(), buckets, longest)[0], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    rows = (texts.select(F.col("text").cast("binary")).mapInArrow(run, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(buckets, np.int64)
    out[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of both frequencies per bucket, each count raised by one."""
    n, here, there = len(documents), float(documents.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (here + n) / ((s + 1.0) * (there + n))))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel number that depends on seed and id alone."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 2.0**32)))


def first_rows(rows: DataFrame, order: list[Column], n: int) -> Column:
    """The condition that exactly the first ``n`` of ``rows`` meet, in ascending order of integer columns.

    For each column in turn, counting jobs narrow down the value at which the
    count passes ``n``.  All rows below it are taken, and the next column
    decides among those equal to it.  The columns together must be unique.
    """
    taken, tied = F.lit(False), F.lit(True)
    for value in order:
        if n <= 0:
            return taken
        among = rows.filter(tied).select(value.alias("v"))
        count = lambda cuts: among.agg(*[F.count_if(F.col("v") <= c).alias(f"c{i}") for i, c in enumerate(cuts)]).first()
        low, high = among.agg(F.min("v"), F.max("v")).first()
        while low < high:
            cuts = sorted({low + (high - low) * i // (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)})
            enough = [c for c, found in zip(cuts, count(cuts)) if found >= n]
            short = [c for c in cuts if not enough or c < enough[0]]
            low, high = (short[-1] + 1 if short else low), (enough[0] if enough else high)
        below, upto = count([low - 1, low])
        taken |= tied & (value < low)
        tied &= value == low
        n -= below
        if upto - below == n:
            return taken | tied
    return taken | tied


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their rank, numbered within sorted ranges and shifted by the ranges before."""
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "ranked-rows")
    part = F.shiftright("place", 33)
    # One row per partition.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (placed.groupBy(part.alias("part")).count()
              .select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift")))
    return (placed.withColumn("part", part).join(F.broadcast(shifts), "part")
            .withColumn("rank", F.col("shift") + F.col("place") - F.shiftleft("part", 33) + 1))


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
                      buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draws ``percent`` of the documents, favouring those that resemble the ``target`` texts.

    Features are runs of 1 to ``longest`` words.  Only documents of at least
    ``least_words`` words can be drawn; a null text has none.  Returns one row
    per row of ``docs``: doc_id, n_features, weight, score, and rank from 1
    for the drawn ones, by falling score and rising doc_id, null for others.
    Rows that repeat an id are drawn one by one; a null id comes last among
    equal scores.  The same input and seed give the same draw.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found, n_words = feature_buckets(text.as_py(), buckets, longest)
                rows.append((len(found), n_words, gains[found].sum()))
            n_features, n_words, weight = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_features), pa.array(n_words), pa.array(weight)],
                                             ["doc_id", "n_features", "n_words", "weight"])

    weighed = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
               .mapInArrow(weigh, "doc_id long, n_features long, n_words long, weight long"))
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
                    .withColumn("fall", -F.col("score")).withColumn("id", F.coalesce("doc_id", F.lit(2**63 - 1)))
                    .withColumn("row", F.monotonically_increasing_id()), "importance-scores")
    able = scored.filter(F.col("n_words") >= least_words)
    order = ["fall", "id", "row"]
    drawn = (F.col("n_words") >= least_words) & first_rows(able, [F.col(c) for c in order], percent * able.count() // 100)
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return (_ranked(scored.filter(drawn), order).select(columns)
            .unionByName(scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long")).select(columns)))

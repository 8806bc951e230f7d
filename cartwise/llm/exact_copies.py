"""Exact duplicates through an extendible-hash index of all texts.

Every task first folds the equal texts of a batch into one entry, so a text
that fills a third of the table reaches the index as one entry per batch.

The index maps ranges of text hashes to buckets.  Its directory starts with
few hash bits; where a bucket holds too many bytes, its range is split on the
next bit, and again until all fit.  A bucket of a single hash cannot be split.
One owner task then reads each bucket in order of hash.  Texts of the same
hash form a chain, and an entry joins a text of the chain only if all bytes
are equal, so no two different texts are ever taken for one.  What the owners
find is written to the shared checkpoint folder, from where rows pick up the
outcome of their entry.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.session import stored

# Text bytes in one bucket, at most.
BUCKET_BYTES = 64 * 1024 * 1024
HASH_BITS = 62
# Entries that an owner holds before it hands them on.
FLUSH_ENTRIES = 10_000

ENTRY_SCHEMA = "row long, doc_id long, entry long, key long, n_bytes long, copies long, top_id long, top_row long, text binary"
OWNED_SCHEMA = "entry long, chain int, keep_id long, keep_row long, group_size long, text_sha256 string"


def _rank(doc_id: int | None, row: int) -> tuple:
    """Larger for the row that stays: the largest id, the first row of equal ids, a null id last."""
    return doc_id is not None, doc_id or 0, -row


def fold_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers rows of (doc_id, text) and folds the equal texts of each batch.

    The first row of a text is its entry and carries the text, its hash and
    what the batch knows of the copies; the others only name the entry.
    """
    schema = pa.schema([(c, pa.binary() if c == "text" else pa.int64()) for c, _ in map(str.split, ENTRY_SCHEMA.split(", "))])
    start = TaskContext.get().partitionId() << 40
    for batch in batches:
        ids, places = batch.column(0).to_pylist(), {}
        for i, text in enumerate(batch.column(1).to_pylist()):
            places.setdefault(text, []).append(i)
        entry, carried = np.zeros(len(ids), np.int64), [(None,) * 6] * len(ids)
        for text, rows in places.items():
            entry[rows] = start + rows[0]
            best = max(rows, key=lambda i: _rank(ids[i], i))
            carried[rows[0]] = (xxhash.xxh3_64_intdigest(text) >> (64 - HASH_BITS), len(text), len(rows), ids[best],
                                start + best, text)
        columns = [range(start, start + len(ids)), ids, entry, *(zip(*carried) if carried else [[]] * 6)]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        start += len(ids)


def bucket_starts(sized: DataFrame, limit: int) -> np.ndarray:
    """The first hash of every bucket, in ascending order, from the ``key`` and ``n_bytes`` of all entries.

    Only the entries of buckets that are too large are counted again.  The
    driver holds one number per bucket, a few times the total over the limit.
    """
    total = sized.agg(F.sum("n_bytes")).first()[0] or 0
    depth, starts, rows = max(0, math.ceil(math.log2(max(1, total / limit)))), [], sized
    while True:
        prefix = F.shiftright("key", HASH_BITS - depth)
        found = (rows.groupBy(prefix.alias("prefix"))
                 .agg(F.sum("n_bytes").alias("held"), (F.min("key") < F.max("key")).alias("divisible")).toPandas())
        full = found["divisible"].astype(bool) & (found["held"] > limit)
        starts.append(found.loc[~full, "prefix"].to_numpy(np.int64) << (HASH_BITS - depth))
        if not full.any():
            return np.sort(np.concatenate(starts))
        large = sized.sparkSession.createDataFrame(found.loc[full, ["prefix"]])
        rows = sized.withColumn("prefix", prefix).join(F.broadcast(large), "prefix", "left_semi")
        depth += 1


@dataclass
class ChainedText:
    """One text of a chain, with the entries found equal to it so far."""

    text: bytes
    size: int = 0
    top: tuple = (False, 0, 0)
    keep: tuple = (None, 0)
    entries: list[int] = field(default_factory=list)


def chain_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the texts of entries that come sorted by hash, and gives every entry its group."""
    names = [c.split()[0] for c in OWNED_SCHEMA.split(", ")]
    out: list[tuple] = []

    def close(chain: list[ChainedText]) -> None:
        for place, text in enumerate(chain):
            digest = hashlib.sha256(text.text).hexdigest()
            out.extend((e, place, *text.keep, text.size, digest) for e in text.entries)

    def flush() -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
        columns = zip(*out) if out else [[] for _ in kinds]
        batch = pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds)], names)
        out.clear()
        return batch

    key, chain = None, []
    for batch in batches:
        for values in zip(*(c.to_pylist() for c in batch.columns)):
            this_key, entry, copies, top_id, top_row, text = values
            if this_key != key:
                close(chain)
                key, chain = this_key, []
                if len(out) >= FLUSH_ENTRIES:
                    yield flush()
            same = next((t for t in chain if t.text == text), None)
            if same is None:
                same = ChainedText(text)
                chain.append(same)
            same.entries.append(entry)
            same.size += copies
            if not same.entries[1:] or _rank(top_id, top_row) > same.top:
                same.top, same.keep = _rank(top_id, top_row), (top_id, top_row)
    close(chain)
    yield flush()


def exact_copies(docs: DataFrame, text: Column | None = None, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Groups documents whose texts are equal byte for byte.

    ``text`` is what is compared, the column ``text`` unless given; pass an
    expression to ignore case or white space.  Null counts as empty.

    Returns one row per row of ``docs``: doc_id, keep_id (the largest doc_id
    of the group), group_size, kept (true for one row of each group) and
    text_sha256 (of the compared text in UTF-8).  Of rows that share the
    largest id one is kept; a null id is kept only if the group has no other.
    """
    compared = F.coalesce(F.col("text") if text is None else text, F.lit("")).cast("binary")
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), compared.alias("text"))
                  .mapInArrow(fold_copies, ENTRY_SCHEMA), "copy-entries")
    entries = rows.filter("key IS NOT NULL")
    starts = bucket_starts(entries.select("key", "n_bytes"), bucket_bytes)

    @F.pandas_udf("long")
    def bucket_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, key.to_numpy(np.int64), "right"))

    owned = (entries.withColumn("bucket", bucket_of("key")).repartition("bucket").sortWithinPartitions("bucket", "key", "entry")
             .select("key", "entry", "copies", "top_id", "top_row", "text").mapInArrow(chain_texts, OWNED_SCHEMA))
    index = stored(owned, "copy-index")
    return (rows.select("row", "doc_id", "entry").join(index, "entry")
            .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"))

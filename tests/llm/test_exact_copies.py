"""Groups of equal texts against a plain grouping, and the index's buckets and chains."""

import hashlib
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from cartwise.llm import exact_copies as ec

DOCS = "doc_id long, text string, kept string, row int"


def plain_groups(docs, change=lambda t: t):
    groups = {}
    for doc_id, text, *_ in docs:
        groups.setdefault(change(text or ""), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest, left = hashlib.sha256(text.encode()).hexdigest(), 1
        for i in ids:
            out.append((i, keep, len(ids), i == keep and left == 1, digest))
            left -= i == keep
    return sorted(out, key=repr)


def made_up(seed):
    rng = random.Random(seed)
    docs = [(i, rng.choice(["same", "Same", "same ", f"text {rng.randint(0, 150)}"]), "x", 1) for i in range(900)]
    docs += [(901, None, None, None), (902, "", None, None), (903, "x" * 300_000, None, None), (904, "x" * 300_000, None, None),
             (904, "x" * 300_000, None, None), (None, "same", None, None), (None, "alone", None, None), (5, "other", None, None)]
    rng.shuffle(docs)
    return docs


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_groups_equal_a_plain_grouping(spark):
    docs = made_up(1)
    frame = spark.createDataFrame(docs, DOCS).repartition(7)
    assert rows_of(ec.exact_copies(frame)) == plain_groups(docs)
    assert rows_of(ec.exact_copies(frame, F.lower(F.trim("text")), bucket_bytes=200)) == plain_groups(docs, lambda t: t.strip().lower())
    assert ec.exact_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_texts_of_the_same_hash_are_told_apart(spark):
    # Hashes of one bit put many different texts in each chain.
    docs = made_up(2)
    one_bit = lambda t: xxhash.xxh3_64_intdigest(t) >> 63
    keyed = sorted((one_bit((t or "").encode()), e, 1, i, e, (t or "").encode()) for e, (i, t, *_) in enumerate(docs))
    found = (spark.createDataFrame(keyed, "key long, entry long, copies long, top_id long, top_row long, text binary").coalesce(1)
             .sortWithinPartitions("key").mapInArrow(ec.chain_texts, ec.OWNED_SCHEMA).collect())
    sizes = {r["entry"]: (r["keep_id"], r["group_size"]) for r in found}
    got = sorted(((i, *sizes[e]) for e, (i, *_) in enumerate(docs)), key=repr)
    assert got == sorted((row[:3] for row in plain_groups(docs)), key=repr)


@pytest.mark.parametrize("limit", [50, 1000, 10**9])
def test_only_buckets_of_one_hash_exceed_their_size(spark, limit):
    rng = random.Random(4)
    sized = [(rng.getrandbits(ec.HASH_BITS) >> rng.choice([0, 6]), rng.randint(1, 60)) for _ in range(500)] + [(77, 40)] * 60
    starts = ec.bucket_starts(spark.createDataFrame(sized, "key long, n_bytes long"), limit).tolist()
    assert starts == sorted(set(starts))
    held = {}
    for key, n in sized:
        held.setdefault(sum(s <= key for s in starts), []).append((key, n))
    for bucket in held.values():
        assert sum(n for _, n in bucket) <= limit or len({k for k, _ in bucket}) == 1

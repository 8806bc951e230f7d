"""The draw against a plain computation, and the counted cut-off against sorting."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from cartwise.llm.importance_sampling import first_rows, importance_sample

DOCS = "doc_id long, text string, score string, rank int"


def plain_draw(docs, target, percent, least_words, longest, buckets, seed):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    runs = lambda ws: [" ".join(ws[i:i + n]) for n in range(1, longest + 1) for i in range(len(ws) - n + 1)]
    features = lambda t: [crc32(run.encode()) % buckets for run in runs(words(t))]
    here, there = (Counter(b for t in texts for b in features(t)) for texts in ([t for _, t, *_ in docs], target))
    all_here, all_there = here.total() + buckets, there.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((there[b] + 1) * all_here / ((here[b] + 1) * all_there)))
    rows = []
    for doc_id, text, *_ in docs:
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, features(text)))
        rows.append([doc_id, len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = [r for r, (_, text, *_) in zip(rows, docs) if len(words(text)) >= least_words]
    able.sort(key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(repr, map(tuple, rows)))


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_a_plain_computation(spark, longest):
    rng = random.Random(7)
    vocabulary = ["Tee", "tea", "naïve", "ÉTÉ", "x1", "42", "слово", "don't", "a-b", "the", "of", "and"]
    docs = [(i * 3, " ".join(rng.choices(vocabulary, k=rng.randint(0, 30))), "x", 1) for i in range(400)]
    # No text, no word, a repeated id with the same and with another text, and a very long text.
    docs += [(7001, None, None, None), (7002, "", None, None), (7003, "-- !", None, None), (6, docs[2][1], None, None),
             (9, "tea " * 25, None, None), (None, "tea " * 25, None, None), (7004, "the naïve x1\n" * 20_000, None, None)]
    target = ["tea tea TEA naïve", None, "", "the tea"]
    how = {"percent": 25, "least_words": 10, "longest": longest, "buckets": 50, "seed": 11}
    got = importance_sample(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(t,) for t in target], "text string"), **how)
    assert sorted(map(repr, map(tuple, got.collect()))) == plain_draw(docs, target, **how)


def test_nothing_to_draw(spark):
    target = spark.createDataFrame([("tea",)], "text string")
    assert importance_sample(spark.createDataFrame([], DOCS), target).count() == 0
    few = importance_sample(spark.createDataFrame([(1, "tea " * 30, None, None), (2, "tea", None, None)], DOCS), target.limit(0))
    assert [r["rank"] for r in few.collect()] == [None, None]


def test_counted_cut_off_takes_exactly_the_first_rows(spark):
    rng = random.Random(3)
    rows = [(rng.choice([-10**12, -5, 0, 0, 0, 3, 10**15]), rng.randint(0, 3), i) for i in range(300)]
    table = spark.createDataFrame(rows, "a long, b long, c long").persist()
    for n in (0, 1, 57, 150, 299, 300):
        got = table.filter(first_rows(table, [F.col("a"), F.col("b"), F.col("c")], n)).collect()
        assert sorted(map(tuple, got)) == sorted(rows)[:n]
    table.unpersist()

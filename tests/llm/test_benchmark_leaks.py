"""Benchmark items inside documents against a direct count of shared shingles."""

import random
import re

from cartwise.llm.benchmark_leaks import find_leaks, remove_leaked

DOCS = "doc_id long, text string, item_id long, shingle long"
ITEMS = "item_id long, text string, doc_id long"


def shingles(text):
    w = re.findall(r"\w+", (text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_leaks_equal_direct_counts(spark):
    rng = random.Random(2)
    text = lambda n: " ".join(f"w{rng.randrange(400)}" for _ in range(n))
    items = [(i, text(rng.randint(3, 60)), 9) for i in range(30)] + [(30, None, 9), (31, "", 9), (0, None, 9)]
    docs = [(0, None, 1, 1), (1, "", 1, 1)]
    for i in range(2, 80):
        words = (items[rng.randrange(30)][1] or "").upper().split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "new"
        docs.append((i, text(rng.randint(0, 900)) + ", " + " ".join(words) + "! " + text(40), 1, 1))
    docs.append(docs[-1])
    want = {}
    for d, t, *_ in docs:
        for i, x, _ in items:
            s = shingles(x)
            if s and len(s & shingles(t)) >= 0.8 * len(s) - 1e-9:
                want[d, i] = len(s & shingles(t)), len(s)
    frame, bench = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    got = find_leaks(frame, bench).collect()
    assert {(r.doc_id, r.item_id): (r.n_shared, r.n_shingles) for r in got} == want and len(got) == len(want) > 20
    clean = remove_leaked(frame, bench)
    assert clean.columns == frame.columns
    assert {r.doc_id for r in clean.collect()} == {d[0] for d in docs} - {d for d, _ in want}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert find_leaks(docs, items).count() == 0 and remove_leaked(docs, items).count() == 0
    one = spark.createDataFrame([(1, "a b c d e f", 0, 0)], DOCS)
    assert remove_leaked(one, items).count() == 1

"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import pytest

from cartwise.llm import parity_join
from cartwise.llm.parity_join import drop_near_duplicates, join_keys, near_duplicates

DOCS = "doc_id long, text string, node long, n long"


def shingles(text, width):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def groups_by_all_pairs(rows, percent, width):
    sets = {i: shingles(t, width) for i, t, *_ in rows}
    name = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]:
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = {k: new if v == old else v for k, v in name.items()}
    return {i: (len(sets[i]), name[i]) for i in ids}


def edited_texts(seed):
    """Made-up texts of many lengths, each with variants that differ by a few words."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(300)]
    texts = [None, "", " \t\n", "one", "One", "one two", "a b c d e", "A B C D E"]
    for length in (6, 9, 14, 30, 60, 120, 400):
        for _ in range(3):
            base = rng.choices(words, k=length)
            texts.append(" ".join(base))
            for edits in (0, 1, 1, 2, 3, 5):
                w = list(base)
                for _ in range(edits):
                    w[rng.randrange(length)] = rng.choice(words)
                texts.append(" ".join(w))
    return [(i, t, 0, 0) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block", [parity_join.BLOCK_SHINGLES, 300])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(parity_join, "BLOCK_SHINGLES", block)
    rows = edited_texts(5)
    got = near_duplicates(spark.createDataFrame(rows, DOCS).repartition(4), similarity=0.85, width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups_by_all_pairs(rows, 85, 4)


def test_groups_of_loosely_similar_texts(spark):
    # Short texts inside texts twice as long, which lie in a later size band.
    rows = [(2 * k + half, " ".join(f"t{k}w{j}" for j in range((k % 9 + 4) * (2 - half))), 0, 0) for k in range(60) for half in (0, 1)]
    got = near_duplicates(spark.createDataFrame(rows, DOCS).repartition(3), similarity=0.5, width=1).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups_by_all_pairs(rows, 50, 1)


@pytest.mark.parametrize("similarity", [0.3, 0.5, 0.65, 0.8, 0.85])
def test_similar_sets_share_a_key(similarity):
    rng = np.random.default_rng(1)
    for _ in range(3000):
        n = int(rng.integers(2, 300))
        common = rng.integers(0, 2**63, n).astype(np.uint64)
        most = int(n * (1 / similarity - 1) + 1e-9)
        left = int(rng.integers(0, most + 1))
        a = np.append(common, rng.integers(0, 2**63, left).astype(np.uint64))
        b = np.append(common, rng.integers(0, 2**63, most - left).astype(np.uint64))
        if most:
            assert set(join_keys(np.sort(a), similarity)) & set(join_keys(np.sort(b), similarity))


def test_one_document_of_each_group_stays(spark):
    base = " ".join(f"w{k}" for k in range(60))
    rows = [(3, base, 1, 1), (1, base + " more", 1, 1), (2, "other words", 1, 1), (4, None, 1, 1), (None, base, 1, 1),
            # Shared and missing ids with texts of their own, and a row that repeats another in full.
            (3, "words of its own", 1, 1), (None, "no id", 1, 1), (None, None, 1, 1), (2, "other words", 1, 1)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = drop_near_duplicates(docs)
    want = [rows[1], rows[2], rows[3], *rows[5:8]]
    assert kept.columns == docs.columns and sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, want))
    assert drop_near_duplicates(spark.createDataFrame([], DOCS)).count() == 0

"""Clusters against a plain computation over all vectors, and the intervals of the approximations."""

import hashlib
import math
import random

import numpy as np
import pytest

from cartwise.llm import vector_clusters
from cartwise.llm.vector_clusters import Grid, cluster_vectors, exact_nearest

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def made_up(n, dims, seed):
    rng = random.Random(seed)
    middles = [[rng.gauss(0, 0.5) for _ in range(dims)] for _ in range(5)]
    return [[m + rng.gauss(0, 0.3) for m in rng.choice(middles)] for _ in range(n)]


def plain_clusters(rows, k, rounds, dims, scale, seed):
    kept = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    named = [r for r in kept if r[0] is not None]
    centroids = [v for _, v in sorted(named, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest()))[:k]]
    far = lambda v, c: sum((a - b)**2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (far(v, centroids[c]), c))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v), []).append(v)
        centroids = [[sum(x) // len(groups[c]) for x in zip(*groups[c])] if c in groups else old for c, old in enumerate(centroids)]
    placed = [(i, nearest(v), far(v, centroids[nearest(v)])) for i, v in kept]
    inertia = {c: sum(d for _, g, d in placed if g == c) for _, c, _ in placed}
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    return sorted((i or -1, c, d, inertia[c], sum(inertia.values()), digest(c)) for i, c, d in placed)


def check(spark, rows, **how):
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA), **how).collect()
    assert sorted((r[0] or -1, *r[1:]) for r in got) == plain_clusters(rows, **how)


def test_clusters_equal_a_plain_computation(spark):
    rows = [(i, v, "x") for i, v in enumerate(made_up(600, 8, 3), 1)]
    # Null, short, incomplete and infinite vectors, repeated vectors and ids, a missing id, one far outlier.
    rows += [(900, None, None), (901, [], None), (902, [0.5] * 7, None), (903, [0.5] * 7 + [None], None),
             (904, [0.5] * 7 + [float("nan")], None), (905, [float("inf")] * 8, None), (5, rows[0][1], None),
             (906, rows[0][1], None), (None, rows[1][1], None), (907, [3000.0] * 8, None)]
    for rounds in (0, 1, 4):
        check(spark, rows, k=6, rounds=rounds, dims=8, scale=64.0, seed=1)


def test_vectors_too_many_to_fetch_are_read_in_place(spark, monkeypatch):
    monkeypatch.setattr(vector_clusters, "FETCH_LIMIT", 3)
    check(spark, [(i, v, None) for i, v in enumerate(made_up(200, 8, 4), 1)], k=5, rounds=3, dims=8, scale=64.0, seed=2)


def test_few_and_no_vectors(spark):
    check(spark, [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)], k=4, rounds=2, dims=2, scale=1.0, seed=1)
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("scale, least_told", [(6, 0.9), (60, 0.1)])
def test_cells_never_name_a_wrong_centroid(scale, least_told):
    vectors = np.floor(scale * np.array(made_up(2000, 16, 5))).astype(np.int64)
    grid = Grid(vectors.min(0), vectors.max(0), vectors.mean(0), vectors.std(0))
    cells = grid.cells(vectors)
    assert cells.max() < 2**vector_clusters.CELL_BITS
    told = grid.nearest(cells, vectors[:12])
    assert (told >= 0).mean() > least_told and (told == exact_nearest(vectors, vectors[:12])[0])[told >= 0].all()

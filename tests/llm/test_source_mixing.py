"""Water-filling against a step-by-step version, and what the mix takes of each source."""

import random

from cartwise.llm.source_mixing import mix_documents, mixture_report

DOCS = "doc_id long, text string, source string, size string, target string"


def filled(sizes, weights, cap):
    """Shares by repeated redistribution: what a full source leaves over goes to the others by weight."""
    total, full = sum(sizes.values()), {}
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    while True:
        open_ = [s for s in order if s not in full]
        left = total - sum(full.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > cap * sizes[s] + 1e-9]
        if not over:
            return full | share
        full |= {s: cap * sizes[s] for s in over}


def test_targets_and_taken_words(spark):
    rng = random.Random(3)
    rows = []
    for source, n in (("a", 5), ("b", 400), ("B", 60), (None, 90), ("é", 30), ("z", 3)):
        rows += [(len(rows) + i, "w " * rng.randint(1, 30), source, "x", "y") for i in range(n)]
    rows += [(10_000, None, "b", None, None), (10_001, "", "a", None, None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    got = mixture_report(docs, (5, 2, 1)).collect()
    sizes, taken, target = {}, {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert r.taken in {k * r.size for k in range(4)}
    want = filled(sizes, (5, 2, 1), 3)
    for s in sizes:
        assert abs(target[s] - want[s]) < 1e-6 and abs(taken[s] - want[s]) <= 5
    assert len(got) == len(rows)
    again = mixture_report(docs.repartition(2), (5, 2, 1)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))
    mixed = mix_documents(docs, (5, 2, 1))
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)


def test_empty_and_wordless_tables(spark):
    assert mixture_report(spark.createDataFrame([], DOCS), (1,)).count() == 0
    row = mixture_report(spark.createDataFrame([(1, None, None, None, None)], DOCS), (1,)).first()
    assert (row.size, row.target, row.taken) == (0, 0.0, 0)

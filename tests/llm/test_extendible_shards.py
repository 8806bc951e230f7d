"""Shards stay below their limit, cover all documents and are split no further than needed."""

from cartwise.llm.extendible_shards import assign_shards

DOCS = "doc_id long, text string, shard int"


def assert_split_only_when_needed(shards, limit):
    first = min(map(len, shards))
    for name in shards:
        parent = sum(n for s, n in shards.items() if s.startswith(name[:-1]))
        assert len(name) == first or parent > limit


def test_every_shard_fits_and_its_parent_would_not(spark):
    rows = [(i, "é" * (i % 50), 0) for i in range(2000)] + [(5000, "x" * 9000, 0), (5001, None, 0), (None, "ab", 0)]
    got = assign_shards(spark.createDataFrame(rows, DOCS), limit=4000).collect()
    assert sorted((r.doc_id or -1, r.n_bytes) for r in got) == sorted((i or -1, len((t or "").encode())) for i, t, _ in rows)
    shards = {}
    for r in got:
        shards[r.shard] = shards.get(r.shard, 0) + r.n_bytes
    assert all(r.shard_bytes == shards[r.shard] for r in got)
    large = {r.shard for r in got if r.doc_id == 5000}
    assert all(n <= 4000 for s, n in shards.items() if s not in large) and shards[large.pop()] == 9000
    names = [s for s in shards if shards[s] <= 4000]
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    assert_split_only_when_needed({s: shards[s] for s in names}, limit=4000)


def test_repeated_ids_stay_together_and_empty_tables_work(spark):
    same = assign_shards(spark.createDataFrame([(7, "x" * 60, 0)] * 5, DOCS), limit=100).collect()
    assert len(same) == 5 and len({r.shard for r in same}) == 1
    assert assign_shards(spark.createDataFrame([], DOCS), limit=100).count() == 0


def test_documents_that_never_share_a_shard_split_deep_but_stay_few(spark):
    rows = [(i, "x" * 60, 0) for i in range(400)]
    got = assign_shards(spark.createDataFrame(rows, DOCS), limit=100).collect()
    shards = {r.shard: r.n_bytes for r in got}
    assert len(got) == len(shards) == 400 and max(map(len, shards)) > 12
    assert_split_only_when_needed(shards, limit=100)

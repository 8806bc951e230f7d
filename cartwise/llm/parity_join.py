"""Near-duplicate documents by a similarity join on parity sketches.

The parity sketch of a set XORs one bit per element into a bit vector.  Bits
of common elements cancel, so two sketches differ in at most as many places as
the sets do: their Hamming distance never exceeds the symmetric difference.
Sets with a Jaccard similarity of at least ``t`` differ in at most
``(1 - t) / (1 + t)`` of their summed sizes, which is the number ``D`` below.

*Candidates.*  Sets are put in bands of similar size.  Within a band, sketches
are cut into more than ``D`` segments, so similar sets agree in whole segments
(the pigeonhole principle), and an equi-join on segments finds every pair.  A
segment is kept as the XOR of its elements' 64-bit hashes.  Segments with few
elements say little and would gather strangers, so there are half as many
again as needed, and only the fullest ones of a set take part.

*Verification.*  Sets that meet in segments form clusters, which passages
shared by many texts can make large.  Packed sketches come first: pairs whose
sketches differ in too many bits cannot link, and what remains connected forms
smaller clusters.  Only there are the sets themselves compared.  Both steps
work on blocks of bounded size, and only links that connect something new
leave a task.  Equal sets are one node, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.functions.joins import broadcast_if_small
from cartwise.functions.session import stored
from cartwise.llm.components import connected_components
from cartwise.llm.shingles import WordHashes, mixed, shingle_set, small_batches

BAND_GROWTH = 1.5
# An odd 64-bit constant that spreads consecutive numbers.
GOLDEN = 0x9E3779B97F4A7C15
# Shingles, or 64-bit words of sketches, in one block of a cluster.
BLOCK_SHINGLES = 1_000_000
SKETCH_WORDS = 64
# Ids of candidate documents are shipped to every task up to this many.
BROADCAST_IDS = 2_000_000


def most_different(sizes: int, similarity: float) -> int:
    """Largest symmetric difference of two similar sets whose sizes add up to ``sizes``."""
    return int((1 - similarity) / (1 + similarity) * sizes + 1e-9)


def _next_edge(edge: int) -> int:
    return max(edge + 4, int(edge * BAND_GROWTH))


def band_edges(largest: int) -> list[int]:
    """First size of each band, up to the one that follows the band of ``largest``."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(_next_edge(edges[-1]))
    return edges


def _strongest_segments(shingles: np.ndarray, band: int, differ: int) -> np.ndarray:
    """Keys of the ``differ + 1`` segments with the most elements.

    Of ``m`` segments, similar sets agree in ``m - differ``.  The fullest of
    those is among the ``differ + 1`` fullest of either set, because a segment
    that agrees also ranks by the same number and value on both sides.
    """
    n_segments = differ + 1 + (differ + 1) // 2
    values = mixed(shingles + np.uint64((band + 1) * GOLDEN % 2**64))
    place = ((values >> np.uint64(32)) * np.uint64(n_segments) >> np.uint64(32)).astype(np.int64)
    parity = np.zeros(n_segments, np.uint64)
    np.bitwise_xor.at(parity, place, values)
    keys = mixed(parity + np.uint64(band << 32) + np.arange(n_segments, dtype=np.uint64) * np.uint64(GOLDEN))
    return keys[np.lexsort((keys, np.bincount(place, minlength=n_segments)))[-differ - 1:]]


def join_keys(shingles: np.ndarray, similarity: float) -> np.ndarray:
    """Segment keys of one set; every similar but different set has one of them too."""
    n = len(shingles)
    if n == 0:
        return shingles
    edges = band_edges(n)
    band = home = len(edges) - 2
    out = [shingles[:0]]
    # A set also visits each later band in which larger partners of it can lie.
    while band == home or n >= similarity * edges[band]:
        differ = most_different(2 * (edges[band + 1] - 1), similarity)
        if differ > 0:
            out.append(_strongest_segments(shingles, band, differ))
        edges.append(_next_edge(edges[-1]))
        band += 1
    return np.concatenate(out)


def _node(shingles: np.ndarray) -> int | None:
    """One number per distinct set: a hash of all its elements."""
    if len(shingles) == 0:
        return None
    total = np.add.reduce(mixed(shingles), keepdims=True) * np.uint64(31) + np.bitwise_xor.reduce(shingles, keepdims=True)
    return int(mixed(total).view(np.int64)[0])


def _sketch_documents(width: int, similarity: float):
    """Arrow function giving each document's set size, node and join keys.

    A key met before in the same batch is not repeated: the document then
    notes the node that had it first, so a hot key leaves a batch once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, nodes, keys = [], [], []
            seen: set[int] = set()
            for text in batch.column(1):
                shingles = shingle_set(hashes.of(text.as_py()), width)
                node = _node(shingles)
                sizes.append(len(shingles))
                nodes.append(node)
                keys.append(shingles[:0] if node in seen else join_keys(shingles, similarity))
                seen.add(node)
            lengths = np.fromiter(map(len, keys), np.int64, len(keys))
            flat = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)
            owner = np.repeat(np.arange(len(keys)), lengths)
            values, first, which = np.unique(flat, return_index=True, return_inverse=True)
            once = np.zeros(len(flat), bool)
            once[first] = True
            partner = owner[first][which]
            met = np.unique(np.stack([owner, partner], 1)[owner != partner], axis=0)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                _lists(flat[once], np.bincount(owner[once], minlength=len(keys))),
                _lists(np.array([nodes[p] for p in met[:, 1]], np.int64), np.bincount(met[:, 0], minlength=len(keys))),
            ], ["doc_id", "n_shingles", "node", "keys", "met"])
    return run


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int64()))


def _distinct_sets(width: int):
    """Arrow function giving node, size, sorted shingle hashes and packed sketch of texts, repeats in a batch once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in small_batches(batches):
            sets = {}
            for text in batch.column(0):
                shingles = shingle_set(hashes.of(text.as_py()), width)
                sets.setdefault(_node(shingles), shingles.view(np.int64))
            lengths = np.fromiter(map(len, sets.values()), np.int64, len(sets))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sets), pa.int64()), pa.array(lengths),
                 _lists(np.concatenate([np.zeros(0, np.int64), *sets.values()]), lengths),
                 pa.array([packed_sketch(x) for x in sets.values()], pa.binary())], ["node", "n", "shingles", "sketch"])
    return run


def packed_sketch(shingles: np.ndarray) -> bytes:
    """The parity sketch of one set in ``SKETCH_WORDS`` 64-bit words."""
    places = (shingles.view(np.uint64) >> np.uint64(20)) % np.uint64(64 * SKETCH_WORDS)
    return np.packbits((np.bincount(places.astype(np.int64), minlength=64 * SKETCH_WORDS) & 1).astype(np.uint8)).tobytes()


def _linked(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common >= similarity * (len(a) + len(b) - common) - 1e-9


def links_between(part: pd.DataFrame, similarity: float) -> list[tuple[int, int]]:
    """Links among the sets of a block or between two, each joining parts not joined before.

    ``part`` is in ascending order of size ``n``.  Without a column
    ``shingles``, a link means that the sketches allow one.
    """
    nodes, sizes = part["node"].to_numpy(), part["n"].to_numpy()
    left = (part["block"] == part["left_block"]).to_numpy()
    sets = list(part["shingles"]) if "shingles" in part else None
    sketches = np.frombuffer(b"".join(part["sketch"]), np.uint64).reshape(len(part), SKETCH_WORDS)
    group, links = np.arange(len(part)), []
    for i in np.flatnonzero(left):
        rest = np.arange(i + 1, len(part)) if left.all() else np.flatnonzero(~left)
        low, high = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
        rest = rest[(low >= similarity * high - 1e-9) & (group[rest] != group[i])]
        allowed = (1 - similarity) / (1 + similarity) * (sizes[rest] + sizes[i]) + 1e-9
        for j in rest[np.bitwise_count(sketches[rest] ^ sketches[i]).sum(1, dtype=np.int64) <= allowed]:
            if group[j] != group[i] and (sets is None or _linked(sets[i], sets[j], similarity)):
                group[group == group[j]] = group[i]
                links.append((int(nodes[i]), int(nodes[j])))
    return links


def _compare(similarity: float):
    """Pandas function over the rows of one bin: whole clusters, or two blocks of a large one."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, part in rows.groupby(["cluster", "left_block", "right_block"], sort=False):
            links += links_between(part.drop_duplicates(["node", "block"]).sort_values(["n", "node"]), similarity)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run


def _node_links(candidates: DataFrame, clusters: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) among candidates (node, n, sketch, and shingles to verify them) of the same cluster.

    A cluster's sets are lined up by size and cut into blocks; a block meets
    itself and the later blocks whose smallest set is not too large for it.
    """
    load = F.col("n") if "shingles" in candidates.columns else F.lit(2 * SKETCH_WORDS)
    upto = Window.partitionBy("cluster").orderBy("n", "node").rowsBetween(Window.unboundedPreceding, -1)
    placed = (candidates.select("node", "n").distinct().join(clusters.select("node", F.col("root").alias("cluster")), "node")
              .withColumn("block", F.floor(F.coalesce(F.sum(load).over(upto), F.lit(0)) / BLOCK_SHINGLES)))
    placed = stored(placed, "near-blocks")
    blocks = placed.groupBy("cluster", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    pairs = (blocks.alias("x").join(blocks.alias("y"), F.expr(
                f"x.cluster = y.cluster AND x.block <= y.block AND y.low * {similarity} <= x.high + 1e-9"))
             .select("x.cluster", F.col("x.block").alias("left_block"), F.col("y.block").alias("right_block")))
    meets = F.explode(F.array_distinct(F.array("left_block", "right_block"))).alias("block")
    tasks = pairs.select("cluster", "left_block", "right_block", meets)
    total = placed.agg(F.coalesce(F.sum(load), F.lit(0))).first()[0]
    # Small clusters share a bin; every pair of blocks of a large one is a bin of its own.
    bins = max(1, 2 * total // BLOCK_SHINGLES)
    bin_key = F.when((F.col("left_block") == 0) & (F.col("right_block") == 0), F.pmod(F.xxhash64("cluster"), F.lit(bins))) \
        .otherwise(F.xxhash64("cluster", "left_block", "right_block"))
    work = placed.join(tasks, ["cluster", "block"]).withColumn("bin", bin_key)
    return (candidates.drop("n").join(broadcast_if_small(work, BROADCAST_IDS), "node")
            .groupBy("bin").applyInPandas(_compare(similarity), "a long, b long"))


def near_duplicates(docs: DataFrame, similarity: float, width: int) -> DataFrame:
    """Groups documents whose word shingle sets are linked by similarity.

    Words are lower-cased (A-Z) runs without ASCII white space, shingles runs
    of ``width`` of them (a shorter text is one shingle), and two documents
    link when the Jaccard similarity of their sets is at least ``similarity``.

    Returns one row per row of ``docs``: doc_id, n_shingles and component_id,
    the smallest doc_id reachable over links.  Null, empty and wordless texts
    have 0 shingles and link with nothing.  Rows with the same doc_id are
    documents of their own here.  A row with a null doc_id only joins
    documents whose set equals its own.
    """
    if not 0 < similarity <= 1:
        raise ValueError(f"similarity must be above 0 and at most 1, got {similarity}")
    seen = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _sketch_documents(width, similarity),
        "doc_id long, n_shingles long, node long, keys array<long>, met array<long>"), "near-sketches")
    same_key = Window.partitionBy("key")
    shared = (seen.select("node", F.explode("keys").alias("key"))
              .select("node", F.min("node").over(same_key).alias("low"), F.max("node").over(same_key).alias("high"))
              .filter("low < high").select(F.col("node").alias("a"), F.col("low").alias("b")))
    met = seen.select(F.col("node").alias("a"), F.explode("met").alias("b"))
    clusters = stored(connected_components(shared.unionByName(met)), "near-clusters")

    # One document stands for all that have the same set.
    wanted = stored(seen.join(clusters, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
                    .select("doc_id").distinct(), "near-candidates")
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .join(broadcast_if_small(wanted, BROADCAST_IDS), "doc_id", "left_semi").select("text"))
    candidates = stored(texts.mapInArrow(_distinct_sets(width), "node long, n long, shingles array<long>, sketch binary"), "near-sets")
    possible = connected_components(_node_links(candidates.drop("shingles"), clusters, similarity))
    groups = connected_components(_node_links(candidates, possible, similarity))

    with_root = seen.select("doc_id", "n_shingles", "node").join(groups, "node", "left") \
        .withColumn("root", F.coalesce("root", "node"))
    names = with_root.filter("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (with_root.join(names, "root", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 5) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id.

    All columns are kept, and so are all rows without words.  Rows are told
    apart by their place in the table, so rows that share an id or have none
    are judged by their texts alone; a row without an id gives way to others.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("place"), F.col("doc_id").cast("long").alias("id"),
                              F.struct("*").alias("row")), "near-rows")
    groups = near_duplicates(rows.select(F.col("place").alias("doc_id"), "row.text"), similarity, width)
    linked = stored(groups.filter("n_shingles > 0").join(rows.select(F.col("place").alias("doc_id"), "id"), "doc_id")
                    .select("component_id", F.struct(F.coalesce("id", F.lit(2**63 - 1)), "doc_id").alias("rank")), "near-ranks")
    kept = linked.groupBy("component_id").agg(F.min("rank").alias("best"))
    copies = stored(linked.join(kept, "component_id").filter("rank > best").select(F.col("rank.doc_id").alias("place")), "near-copies")
    return rows.join(broadcast_if_small(copies, BROADCAST_IDS), "place", "left_anti").select("row.*")

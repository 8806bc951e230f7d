"""Centroid clustering of vectors over a vector-approximation file.

Next to the full vectors lies a table of approximations: for each dimension
only the number of the cell that holds the component, ``CELL_BITS`` bits wide.
Tables of the cells' middles and half widths turn these into an interval for
the distance to every centroid.  Where the lowest interval overlaps no other,
the nearest centroid is known without the vector.

Centroids are means of whole clusters, so a round has to know only what
changed: it sets the old centroids against the new ones, and fetches the full
vectors of those rows alone whose cluster moved or whose intervals overlap.
Nothing is kept per row between rounds, and a lost task can always be redone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.session import stored

CELL_BITS = 6
# Cells of equal width span this many standard deviations to each side of the mean.
SPREAD = 4.0
# Scaled components are held within this range, so that squared distances fit 64 bits.
LARGEST = 2**27
# Row numbers shipped to every task to fetch their vectors, at most (8 bytes each).
FETCH_LIMIT = 2_000_000


def _whole_vectors(dims: int, scale: float):
    """Arrow function that keeps complete vectors and packs their scaled components as 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), dims), False))
            x = batch.column(1).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)
            finite = np.isfinite(x).all(1)
            cells = np.clip(np.floor(x[finite] * scale), -LARGEST, LARGEST).astype("<i4")
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(finite)), _packed(cells)], ["vec_id", "vector"])
    return run


def _packed(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    width = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(rows.tobytes())]).cast(pa.binary())


def _unpacked(column: pa.Array, dtype: str, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, dims)


class Grid:
    """Cells of every dimension, with the smallest and largest integer in each."""

    def __init__(self, low: np.ndarray, high: np.ndarray, mean: np.ndarray, deviation: np.ndarray):
        steps = np.linspace(-SPREAD, SPREAD, 2**CELL_BITS + 1)[1:-1]
        # First integer of every cell but the first; the outer cells reach to the ends of the data.
        self.starts = np.ceil(mean[:, None] + steps * deviation[:, None])
        first = np.clip(np.column_stack([low, self.starts]), low[:, None], high[:, None])
        last = np.clip(np.column_stack([self.starts - 1, high]), first, high[:, None])
        self.middle, self.half = (first + last) / 2, (last - first) / 2

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of every component."""
        return np.stack([np.searchsorted(s, x, "right") for s, x in zip(self.starts, vectors.T)], 1).astype(np.uint8)

    def nearest(self, cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """The nearest centroid of each row as far as its cells tell, else -1.

        Distances are taken relative to a part that all centroids share, which
        keeps their intervals narrow.
        """
        dims = np.arange(cells.shape[1])
        middle, half = self.middle[dims, cells], self.half[dims, cells]
        around = centroids - np.round(centroids.mean(0))
        length = (centroids.astype(float)**2).sum(1)
        distance = length - 2 * middle @ around.T
        reach = 2 * half @ abs(around).T
        # Doubles are exact here up to 2**53; beyond, the intervals are widened by their rounding.
        size = length + 2 * abs(middle) @ abs(around).T
        reach += np.where(size < 2**50, 0, size * 1e-12)
        possible = distance - reach <= (distance + reach).min(1, keepdims=True)
        return np.where(possible.sum(1) == 1, possible.argmax(1), -1)


def exact_nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    x, c = vectors.astype(np.int64), centroids.astype(np.int64)
    distance = (x**2).sum(1)[:, None] - 2 * x @ c.T + (c**2).sum(1)
    nearest = distance.argmin(1)
    return nearest, distance[np.arange(len(x)), nearest]


def _measure(vectors: DataFrame, dims: int) -> Grid:
    """The grid that fits all vectors, from one aggregate per dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _unpacked(batch.column(0), "<i4", dims).astype(float)
                yield pa.RecordBatch.from_pydict({"dim": np.arange(dims), "n": np.full(dims, len(x)), "low": x.min(0),
                                                  "high": x.max(0), "total": x.sum(0), "squares": (x**2).sum(0)})

    seen = (vectors.select("vector").mapInArrow(run, "dim long, n long, low double, high double, total double, squares double")
            .groupBy("dim").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"),
                                F.sum("total").alias("total"), F.sum("squares").alias("squares"))
            .orderBy("dim").toPandas())
    mean = (seen["total"] / seen["n"]).to_numpy()
    deviation = np.sqrt(np.maximum(0, (seen["squares"] / seen["n"]).to_numpy() - mean**2))
    return Grid(seen["low"].to_numpy(), seen["high"].to_numpy(), mean, deviation)


def _cluster_changes(vectors: DataFrame, before: np.ndarray | None, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How the clusters' component sums and sizes change between two sets of centroids.

    Rows that stay in their cluster change nothing, so any rows may be left
    out or included among them.
    """
    k, dims = after.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = np.zeros((k, dims + 1), np.int64)
        for batch in batches:
            x = _unpacked(batch.column(0), "<i4", dims).astype(np.int64)
            x = np.column_stack([x, np.ones(len(x), np.int64)])
            for sign, centroids in ((1, after), (-1, before)):
                if centroids is not None:
                    nearest, _ = exact_nearest(x[:, :-1], centroids)
                    for c in np.unique(nearest):
                        change[c] += sign * x[nearest == c].sum(0)
        place = np.flatnonzero(change)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(change.ravel()[place])], ["place", "change"])

    total = np.zeros(k * (dims + 1), np.int64)
    rows = (vectors.select("vector").mapInArrow(run, "place long, change long")
            .groupBy("place").agg(F.sum("change").alias("change")).toPandas())
    total[rows["place"].to_numpy(np.int64)] = rows["change"].to_numpy(np.int64)
    total = total.reshape(k, dims + 1)
    return total[:, :-1], total[:, -1]


def _unsettled(cells: DataFrame, grid: Grid, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """Rows whose cells do not prove that they keep their cluster."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _unpacked(batch.column(1), "u1", after.shape[1])
            old, new = grid.nearest(places, before), grid.nearest(places, after)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array((old < 0) | (old != new)))], ["row"])
    return cells.select("row", "cells").mapInArrow(run, "row long")


def _fetch(vectors: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full vectors of the wanted rows.

    Too many row numbers to ship are not worth a shuffle of the vectors: then
    all are read where they lie, which changes no result.
    """
    if wanted.limit(FETCH_LIMIT + 1).count() > FETCH_LIMIT:
        return vectors
    return vectors.join(F.broadcast(wanted), "row", "left_semi")


def fit_centroids(vectors: DataFrame, k: int, rounds: int, dims: int, seed: int) -> np.ndarray:
    """Centroids of packed ``vectors`` (row, vec_id, vector) after some rounds, as a matrix of integers.

    They start as the ``k`` vectors whose ids come first by SHA-256 with the
    seed.  Vectors without an id start no cluster.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.filter("vec_id IS NOT NULL").orderBy(order, "vector").select("vector").limit(k).collect()
    centroids = np.array([np.frombuffer(r[0], "<i4") for r in first], np.int64).reshape(-1, dims)
    if not len(centroids) or not rounds:
        return centroids
    grid = _measure(vectors, dims)

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = grid.cells(_unpacked(batch.column(1), "<i4", dims))
            yield pa.RecordBatch.from_arrays([batch.column(0), _packed(places)], ["row", "cells"])

    cells = stored(vectors.select("row", "vector").mapInArrow(approximate, "row long, cells binary"), "vector-cells")
    sums, sizes = _cluster_changes(vectors, None, centroids)
    for left in reversed(range(rounds)):
        moved = np.where(sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], centroids)
        if left:
            wanted = stored(_unsettled(cells, grid, centroids, moved), "vector-fetches")
            more, joined = _cluster_changes(_fetch(vectors, wanted), centroids, moved)
            sums, sizes = sums + more, sizes + joined
        centroids = moved
    return centroids


def cluster_vectors(embeddings: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: float = 64.0,
                    seed: int = 1) -> DataFrame:
    """Clusters the vectors in ``embedding`` around ``k`` centroids, all in exact integers.

    Only vectors of ``dims`` finite components take part; null and incomplete
    ones have no row in the result.  Each component becomes
    ``floor(scale * x)``, within plus and minus 2**27.  A round assigns every
    vector to the nearest centroid, the lower number where two are equally
    near, and moves each centroid to the floored mean of its vectors; one
    without vectors stays.  Fewer than ``k`` vectors make fewer centroids.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all; null if beyond 64 bits)
    and centroid_sha256 (of the centroid's components joined by commas).
    Repeated and null ids keep a row each.
    """
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    whole = embeddings.select("vec_id", "embedding").mapInArrow(_whole_vectors(dims, scale), f"vec_id {kind}, vector binary")
    vectors = stored(whole.withColumn("row", F.monotonically_increasing_id()), "vectors")
    centroids = fit_centroids(vectors, k, rounds, dims, seed)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and len(centroids):
                cluster, distance = exact_nearest(_unpacked(batch.column(1), "<i4", dims), centroids)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    placed = stored(vectors.select("vec_id", "vector").mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"),
                    "vector-clusters")
    by_cluster = placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    named = F.element_at(F.array(*map(F.lit, names)), F.col("cluster") + 1) if names else F.lit(None).cast("string")
    inertia = F.lit(placed.agg(F.try_sum("distance")).first()[0]).cast("long")
    # At most k rows are broadcast.
    return (placed.join(F.broadcast(by_cluster), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", inertia.alias("inertia"), named.alias("centroid_sha256")))

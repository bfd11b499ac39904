"""K-means clusters of vectors, with heaps of the vectors that may have to move.

A vector can only change its cluster once the gap between its two nearest centroids is
used up by what the centroids have moved since it was last looked at.  Every cluster
therefore keeps its vectors in a heap by the movement at which their gap expires
(Hamerly and Drake, "Accelerating Lloyd's Algorithm for k-Means Clustering", 2015).  A
round pops the expired ones and compares those alone with all centroids.

The vectors lie in blocks that are never shuffled, each with its own heaps.  Only sums
of the vectors that moved, one for each cluster, leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.batches import written

# Vectors in one block.
BLOCK = 4096

# The largest scaled component, so that squared distances fit 64 bits.
LARGEST = 1 << 27

BLOCKS = "ids binary, no_id binary, vectors binary, cluster binary, heap binary, expires binary, moved array<bigint>"


class Heaps(NamedTuple):
    """The heaps of one block: vectors by cluster, and in each cluster by ``expires``.

    An array in ascending order is a heap, so its expired vectors come first.
    """

    order: np.ndarray
    expires: np.ndarray


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to all centroids."""
    largest = max(int(np.abs(vectors).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    if vectors.shape[1] * 4 * largest * largest < 1 << 53:
        # Doubles hold integers of this size exactly, and multiply them faster.
        x, c = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(1) for c in centroids], axis=1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nearest centroid, gap to the second nearest) of each vector; of equally near ones the first."""
    distances = squared_distances(vectors, centroids)
    cluster = distances.argmin(axis=1)
    if len(centroids) == 1:
        return cluster, np.full(len(vectors), np.inf)
    roots = np.sqrt(np.partition(distances, 1, axis=1)[:, :2].astype(np.float64))
    # A little less than the gap, so that rounding never hides a move.
    return cluster, (roots[:, 1] - roots[:, 0]) * (1 - 1e-9) - 1e-6


def heaped(cluster: np.ndarray, expires: np.ndarray) -> Heaps:
    order = np.lexsort((expires, cluster))
    return Heaps(order.astype(np.int32), expires[order])


def expired(heaps: Heaps, cluster: np.ndarray, used: np.ndarray) -> np.ndarray:
    """The vectors popped from the heaps when each cluster has used up ``used`` of all gaps."""
    edges = np.searchsorted(cluster[heaps.order], np.arange(len(used) + 1))
    tops = [heaps.order[a:a + np.searchsorted(heaps.expires[a:b], u, "right")] for a, b, u in zip(edges, edges[1:], used)]
    return np.concatenate(tops)


def _moves(vectors: np.ndarray, before: np.ndarray | None, after: np.ndarray, k: int) -> list[int]:
    """Change of each cluster's count and sum of vectors, one cluster after the other."""
    rows = np.column_stack([np.ones(len(vectors), np.int64), vectors])
    change = np.stack([rows[after == c].sum(axis=0) for c in range(k)])
    if before is not None:
        change -= np.stack([rows[before == c].sum(axis=0) for c in range(k)])
    return change.ravel().tolist()


def integer_vectors(column: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, floor(scale * component)) of the vectors that take part."""
    positions, rows = [], []
    for position, value in enumerate(column):
        if value.is_valid and len(value.values) == dimensions and not value.values.null_count:
            row = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(row).all():
                positions.append(position)
                rows.append(row)
    table = np.floor(scale * np.array(rows, np.float64).reshape(len(rows), dimensions))
    return np.array(positions, np.int64), np.clip(table, -LARGEST, LARGEST).astype(np.int64)


def _row(ids: np.ndarray, no_id: np.ndarray, vectors: np.ndarray, cluster: np.ndarray, heaps: Heaps, moved: list[int]) -> pa.RecordBatch:
    parts = (ids, no_id, vectors.astype(np.int32), cluster.astype(np.int32), heaps.order, heaps.expires)
    return pa.RecordBatch.from_arrays([*(pa.array([part.tobytes()], pa.binary()) for part in parts), pa.array([moved], pa.list_(pa.int64()))],
                                      names=[field.split(" ")[0] for field in BLOCKS.split(", ")])


def _first_round(centroids: np.ndarray, scale: int):
    """Blocks of vectors with their clusters and heaps."""
    k, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, BLOCK) for b in batches for start in range(0, len(b), BLOCK)):
            positions, vectors = integer_vectors(batch.column("vector"), dimensions, scale)
            if len(positions):
                ids = batch.column("id").take(pa.array(positions))
                cluster, gap = nearest(vectors, centroids)
                yield _row(ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), vectors, cluster,
                           heaped(cluster, gap), _moves(vectors, None, cluster, k))
    return run


def _unpacked(row: dict, dimensions: int) -> tuple[np.ndarray, np.ndarray, Heaps]:
    return (np.frombuffer(row["vectors"], np.int32).reshape(-1, dimensions).astype(np.int64), np.frombuffer(row["cluster"], np.int32).astype(np.int64),
            Heaps(np.frombuffer(row["heap"], np.int32), np.frombuffer(row["expires"], np.float64)))


def _next_round(centroids: np.ndarray, used: np.ndarray):
    """The blocks after comparing the vectors whose gap has expired with all centroids."""
    k, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            vectors, cluster, heaps = _unpacked(row, dimensions)
            popped = expired(heaps, cluster, used)
            new, gap = nearest(vectors[popped], centroids)
            moved = _moves(vectors[popped], cluster[popped], new, k)
            expires = np.empty(len(cluster))
            expires[heaps.order] = heaps.expires
            cluster[popped] = new
            expires[popped] = gap + used[new]
            yield _row(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["no_id"], bool), vectors, cluster, heaped(cluster, expires), moved)
    return run


def _members(centroids: np.ndarray):
    """One row for each vector: its cluster and its squared distance to the centroid."""
    dimensions = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            vectors, cluster, _ = _unpacked(row, dimensions)
            ids, no_id = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["no_id"], bool)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, mask=no_id), pa.array(cluster.astype(np.int32)), pa.array(((vectors - centroids[cluster]) ** 2).sum(1))],
                names=["id", "cluster", "distance"])
    return run


def seeds(vectors: DataFrame, k: int, seed: int, dimensions: int, scale: int) -> np.ndarray:
    """The ``k`` vectors with the smallest SHA-256 of ``seed:id``; fewer if there are fewer."""
    sound = (F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chosen = vectors.where(sound).orderBy(digest, "vector").limit(k).select("vector").toArrow()
    return integer_vectors(chosen.column("vector").combine_chunks(), dimensions, scale)[1]


def cluster(df: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1,
            vector: str = "embedding", vec_id: str = "vec_id") -> tuple[DataFrame, np.ndarray]:
    """(``vec_id``, ``cluster`` and squared ``distance`` of every vector, the centroids).

    Components count as the integer floor(scale * x), so results are exact and do not
    depend on how the rows are dealt out.  Each round moves every centroid to the
    rounded-down mean of its vectors; one without vectors stays.  Vectors that are null,
    of another length than ``dimensions``, or hold null or non-finite components take no
    part.  Repeated rows count as often as they occur; null ids are kept.  Scaled
    components beyond 2**27 count as 2**27.  A table without vectors gives an empty
    result.
    """
    rows = df.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    centroids = seeds(rows, k, seed, dimensions, scale)
    if not len(centroids):
        return df.sparkSession.createDataFrame([], f"`{vec_id}` bigint, cluster int, distance bigint"), centroids
    blocks = written(rows.mapInArrow(_first_round(centroids, scale), BLOCKS), "clusters")
    totals = np.zeros((len(centroids), dimensions + 1), np.int64)
    used = np.zeros(len(centroids))
    for _ in range(rounds):
        # A count and a sum for each cluster and dimension, whatever the number of vectors.
        changes = blocks.select(F.posexplode("moved").alias("place", "change")).groupBy("place").agg(F.sum("change")).collect()
        for place, change in changes:
            totals.ravel()[place] += change
        filled = totals[:, 0] > 0
        before = centroids
        centroids = np.where(filled[:, None], totals[:, 1:] // np.maximum(totals[:, :1], 1), centroids)
        drift = np.sqrt(((centroids - before) ** 2).sum(1).astype(np.float64))
        others = np.array([np.delete(drift, c).max(initial=0) for c in range(len(drift))])
        used = used + drift + others
        blocks = written(blocks.mapInArrow(_next_round(centroids, used), BLOCKS), "clusters")
    return blocks.mapInArrow(_members(centroids), "id bigint, cluster int, distance bigint").withColumnRenamed("id", vec_id), centroids

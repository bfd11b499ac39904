"""Approximate nearest neighbours by cosine, with a forest of random-projection trees.

The trees are fitted to a bounded sample, but every vector is indexed: it belongs to
one leaf of each tree.  A query searches all trees through one shared priority queue,
nearest splitting planes first, and everything in the leaves it reaches is ranked by
its exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcraft.llm.batches import written

# Vectors that the trees are fitted to, taken by hash of their id.
SAMPLE_ROWS = 20_000
TREES = 8
# A tree node with this many sampled vectors or fewer is a leaf.
LEAF_ROWS = 400
# A query stops once the leaves it has reached hold this share of the sample, summed over all trees.
SEARCHED_SHARE = 1.6

# Vectors of one leaf that are compared in one piece; larger leaves are dealt out in blocks.
BLOCK = 4096


class Tree(NamedTuple):
    """Splitting planes by node; a child below zero is leaf number ``-child - 1``."""

    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    leaf_rows: np.ndarray


def unit_vectors(column: pa.Array, dimensions: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(positions, unit vectors in double precision) of the vectors that can be compared.

    Null and zero vectors are left out, those with null or non-finite components,
    and those of another length than ``dimensions`` (by default the first one's).
    """
    positions, rows = [], []
    for position, value in enumerate(column):
        if not value.is_valid or value.values.null_count or not len(value.values):
            continue
        row = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
        dimensions = dimensions or len(row)
        if len(row) == dimensions and np.isfinite(row).all() and row.any():
            positions.append(position)
            rows.append(row)
    table = np.array(rows).reshape(len(rows), dimensions or 0)
    largest = np.abs(table).max(axis=1, keepdims=True, initial=0)
    table = table / np.where(largest > 0, largest, 1)
    return np.array(positions, np.int64), table / np.sqrt((table * table).sum(axis=1, keepdims=True))


def grow_tree(rows: np.ndarray, random: np.random.Generator) -> Tree:
    """Split the sample by planes halfway between two random members until leaves are small."""
    planes, offsets, children, leaf_rows = [], [], [], []

    def grow(members: np.ndarray) -> int:
        if len(members) > LEAF_ROWS:
            a, b = rows[random.choice(members, 2, replace=False)]
            plane = a - b
            heights = rows[members] @ plane
            offset = float(np.median(heights))
            above = heights > offset
            if 0 < above.sum() < len(members):
                node = len(planes)
                planes.append(plane / (np.sqrt(plane @ plane) or 1))
                offsets.append(offset / (np.sqrt(plane @ plane) or 1))
                children.append([0, 0])
                children[node] = [grow(members[~above]), grow(members[above])]
                return node
        leaf_rows.append(len(members))
        return -len(leaf_rows)

    grow(np.arange(len(rows)))
    width = rows.shape[1]
    return Tree(np.array(planes).reshape(-1, width), np.array(offsets, float), np.array(children, int).reshape(-1, 2),
                np.array(leaf_rows))


def grow_forest(rows: np.ndarray, trees: int = TREES, seed: int = 7) -> list[Tree]:
    random = np.random.default_rng(seed)
    return [grow_tree(rows, random) for _ in range(trees)]


def leaves_of(tree: Tree, rows: np.ndarray) -> np.ndarray:
    """The leaf that each vector belongs to."""
    node = np.full(len(rows), 0 if len(tree.planes) else -1)
    while (inner := np.flatnonzero(node >= 0)).size:
        at = node[inner]
        above = (rows[inner] * tree.planes[at]).sum(1) > tree.offsets[at]
        node[inner] = tree.children[at, above.astype(int)]
    return -node - 1


def search(forest: list[Tree], query: np.ndarray, share: float = SEARCHED_SHARE) -> list[tuple[int, int]]:
    """(tree, leaf) of the leaves that a query reaches, nearest first.

    One queue holds the open branches of all trees; a branch is as near as the
    nearest plane that the query would have to cross on the way.
    """
    wanted, reached = share * forest[0].leaf_rows.sum(), 0
    queue = [(0.0, number, 0 if len(tree.planes) else -1) for number, tree in enumerate(forest)]
    heights = [tree.planes @ query - tree.offsets for tree in forest]
    found = []
    while queue and reached < wanted:
        crossed, number, node = heapq.heappop(queue)
        tree = forest[number]
        while node >= 0:
            height = heights[number][node]
            near, far = tree.children[node, ::1 if height <= 0 else -1]
            heapq.heappush(queue, (max(crossed, abs(height)), number, int(far)))
            node = int(near)
        found.append((number, -node - 1))
        reached += tree.leaf_rows[-node - 1]
    return found


def rank(ids: np.ndarray, rows: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` vectors with the largest cosine, ties to the smaller id, without the query's own."""
    scores = (rows * query).sum(axis=1)
    other = ids != query_id
    ids, scores = ids[other], scores[other]
    if len(ids) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[scores >= least], scores[scores >= least]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def nearest(vectors: DataFrame, is_query, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest.

    Queries are the rows for which the condition ``is_query`` holds; every other
    row is a candidate, and so are the other queries.  ``score`` is the cosine in
    double precision.  Vectors that cannot be compared take no part, nor do rows
    without an id; repeated ids count once.  An empty table gives an empty result.
    """
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where("vec_id is not null")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    _, fitted = unit_vectors(sample.column("vector").combine_chunks())
    dimensions = fitted.shape[1]
    shared = vectors.sparkSession.sparkContext.broadcast(grow_forest(fitted) if len(fitted) else [])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each leaf that a vector lies in, and for each leaf that a query reaches."""
        forest = shared.value
        for batch in batches if forest else ():
            at, units = unit_vectors(batch.column("vector"), dimensions)
            if not len(at):
                continue
            row, tree, leaf, asks = [], [], [], []
            for number, one in enumerate(forest):
                row.append(np.arange(len(at)))
                leaf.append(leaves_of(one, units))
                tree.append(np.full(len(at), number))
                asks.append(np.zeros(len(at), bool))
            for i in np.flatnonzero(batch.column("asks").to_numpy(zero_copy_only=False)[at]):
                reached = np.array(search(forest, units[i]))
                row.append(np.full(len(reached), i))
                tree.append(reached[:, 0])
                leaf.append(reached[:, 1])
                asks.append(np.ones(len(reached), bool))
            row, tree, leaf, asks = map(np.concatenate, (row, tree, leaf, asks))
            for start in range(0, len(row), 20_000):
                part = slice(start, start + 20_000)
                packed = pa.array([x.tobytes() for x in units[row[part]]], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tree[part].astype(np.int64) << 32 | leaf[part]), pa.array(asks[part]),
                     batch.column("vec_id").take(pa.array(at[row[part]])), packed],
                    names=["leaf", "asks", "vec_id", "vector"])

    placed = written(rows.mapInArrow(place, "leaf bigint, asks boolean, vec_id bigint, vector binary"), "leaves")
    sizes = placed.where("not asks").groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (placed.join(sizes, "leaf")
             .withColumn("block", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("blocks") - 1))
                                            .otherwise(F.array(F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")))))
             .select("leaf", "block", "asks", "vec_id", "vector"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rank the vectors of each block, which come first, for the queries that follow them."""
        block, held, table, ids = None, [], None, None
        for batch in batches:
            found = [[], [], []]
            columns = [batch.column(name).to_pylist() for name in ("leaf", "block", "asks", "vec_id", "vector")]
            for leaf, number, asks, vec, packed in zip(*columns):
                if (leaf, number) != block:
                    block, held, table = (leaf, number), [], None
                if not asks:
                    held.append((vec, packed))
                elif held:
                    if table is None:
                        ids = np.array([h[0] for h in held])
                        table = np.frombuffer(b"".join(h[1] for h in held)).reshape(len(held), -1)
                    near, scores = rank(ids, table, vec, np.frombuffer(packed), k)
                    found[0].append(np.full(len(near), vec))
                    found[1].append(near)
                    found[2].append(scores)
            if found[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(f)) for f in found],
                                                 names=["query_id", "vec_id", "score"])

    ranked = (dealt.repartition("leaf", "block").sortWithinPartitions("leaf", "block", "asks")
              .mapInArrow(compare, "query_id bigint, vec_id bigint, score double")
              .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

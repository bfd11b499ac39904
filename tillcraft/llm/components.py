"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.batches import written


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node with an edge.

    Rows are undirected edges; rows with a null end and loops are ignored.  Large
    stars and small stars alternate (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) until only stars are left: each round links every
    node to the smallest of its neighbours, so that paths shrink by a constant
    factor.  Every round is a written table; nothing passes through the driver but
    its row count and checksum.
    """
    pairs = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    pairs = written(pairs.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v"))).distinct(), "edges")
    before = None
    while True:
        mark = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if not mark[0] or mark == before:
            break
        before = mark
        pairs = written(_small_stars(_large_stars(pairs)), "edges")
    roots = pairs.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(roots)


def _large_stars(pairs: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    # The smallest neighbour of v among smaller nodes; v itself if it has none.
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "w")
    linked = pairs.join(least, pairs["v"] == least["w"], "left")
    return linked.select("u", F.coalesce("m", "v").alias("v")).distinct()


def _small_stars(pairs: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    linked = pairs.join(least, "u")
    return (linked.select("u", F.col("m").alias("v"))
            .unionAll(linked.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")))
            .distinct())

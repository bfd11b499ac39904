"""Mixing sources to target weights by repeating documents a Poisson number of times."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.batches import apart, document_order, with_columns, written

# Sources are weighted by their size to this power unless weights are given: below 1,
# small sources are repeated and large ones thinned out.
SIZE_POWER = 0.7


def cumulative_poisson(rate: float) -> np.ndarray:
    """P(count <= n) for n = 0, 1, ... up to where it is 1 in double precision."""
    last = int(rate + 12 * np.sqrt(rate) + 30)
    steps = np.arange(1, last + 1)
    logs = np.concatenate([[0.0], np.cumsum(np.log(max(rate, 1e-300)) - np.log(steps))]) - rate
    return np.minimum(np.cumsum(np.exp(logs)), 1.0)


def repetition_rates(df: DataFrame, weights: dict[str, float] | None = None, source: str = "source",
                     size_power: float = SIZE_POWER) -> DataFrame:
    """``mixed_source``, its mean repetition ``rate`` and the Poisson distribution for it.

    Rates bring each source to its share of the weights while the expected number of
    documents stays that of ``df``.  With ``weights``, a source without one gets none.
    A null source is a source of its own, named by the key None.
    """
    sizes = df.groupBy(F.col(source).alias("mixed_source")).agg(F.count("*").alias("n"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("n", F.lit(size_power)))
    else:
        given = df.sparkSession.createDataFrame(list(weights.items()), "name string, weight double")
        weighted = sizes.join(given, sizes["mixed_source"].eqNullSafe(given["name"]), "left").drop("name")
    total = weighted.agg(F.sum("n").alias("all"), F.sum("weight").alias("weights"))
    rates = (weighted.join(F.broadcast(total))
             .select("mixed_source", F.coalesce(F.col("weight") / F.col("weights") * F.col("all") / F.col("n"),
                                                F.lit(0.0)).alias("rate")))
    return with_columns(rates, "distribution array<double>", ["rate"],
                        lambda column: [pa.array([cumulative_poisson(r) for r in column.to_pylist()],
                                                 pa.list_(pa.float64()))])


def mix(df: DataFrame, weights: dict[str, float] | None = None, seed: int = 1, source: str = "source",
        doc_id: str = "doc_id") -> DataFrame:
    """The documents of the mixed corpus in random order, with ``copy`` numbering repetitions from 1.

    Each document is repeated as often as a Poisson variable with its source's rate
    says, which is 0 for some.  The variable is the inverse of the distribution at a
    number hashed from the seed and the id, so a rerun gives the same corpus; rows
    that share an id are repeated alike.  Rows are then dealt out by a hash and sorted
    by it, which shuffles the whole corpus.  A column ``copy`` of ``df`` is replaced.
    """
    return apart(df, [source, doc_id], lambda documents: _mixed(documents, weights, seed, source, doc_id))


def _mixed(df: DataFrame, weights: dict[str, float] | None, seed: int, source: str, doc_id: str) -> DataFrame:
    rates = written(repetition_rates(df, weights, source), "rates")
    # The highest 53 bits of the hash, as a number in (0, 1).
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), document_order(doc_id)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    count = F.size(F.filter("distribution", lambda reached: reached < F.col("chance")))
    repeated = (df.withColumn("chance", chance)
                .join(rates, df[source].eqNullSafe(rates["mixed_source"]))
                .withColumn("copies", count).where("copies > 0")
                .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
                .select(*df.columns, "copy"))
    place = F.xxhash64(F.lit(seed + 1), document_order(doc_id), "copy")
    return repeated.withColumn("shuffled", place).repartitionByRange("shuffled").sortWithinPartitions("shuffled").drop("shuffled")

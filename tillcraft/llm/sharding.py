"""Shards that can grow in number: jump consistent hashing.

The shard of a row follows from its key and the number of shards alone (Lamping and
Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm", 2014), so there is no
table of shards to keep.  With one more shard, only the rows that belong there move.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.batches import apart, with_columns
from tillcraft.operators.paging import number_all

# Rows in one file of a written shard.
FILE_ROWS = 100_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key.

    Every key jumps from shard to shard, ever farther, by its own sequence of random
    numbers; it stays in the last one below ``shards``.
    """
    keys, shard, reached = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = reached[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        stretch = float(1 << 31) / ((keys[moving] >> np.uint64(33)).astype(np.float64) + 1)
        reached[moving] = ((shard[moving] + 1) * stretch).astype(np.int64)
        moving = moving[reached[moving] < shards]
    return shard.astype(np.int32)


def assign(df: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``df`` with ``shard`` (from 0), ``slot`` and ``grown_shard``.

    ``slot`` numbers the rows of a shard without gaps from 0, in order of their keys.
    ``grown_shard`` is where the row belongs once there is one more shard: where it is
    now, or in the new one.  Rows with equal keys share a shard, as do all rows
    without a key; they are numbered by several tasks, however many there are.
    """
    if shards < 1:
        raise ValueError(f"shards must be 1 or more, got {shards}")
    return apart(df, [key], lambda rows: _assign(rows, shards, key))


def _assign(df: DataFrame, shards: int, key: str) -> DataFrame:
    def compute(hashes: pa.Array) -> list[pa.Array]:
        keys = hashes.to_numpy().view(np.uint64)
        return [pa.array(jump_hash(keys, count)) for count in (shards, shards + 1)]

    hashed = df.withColumns({"key_hash": F.xxhash64(key), "arrival": F.monotonically_increasing_id()})
    dealt = with_columns(hashed, "shard int, grown_shard int", ["key_hash"], compute).drop("key_hash")
    numbered = number_all(dealt, [F.col("shard"), F.col(key), F.col("arrival")], "slot_overall")
    # One row for each shard.
    starts = numbered.groupBy("shard").agg(F.min("slot_overall").alias("shard_start"))
    return (numbered.join(F.broadcast(starts), "shard").withColumn("slot", F.col("slot_overall") - F.col("shard_start"))
            .select(*df.columns, "shard", "slot", "grown_shard"))


def write_shards(sharded: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write rows that ``assign`` has dealt out as Parquet, one folder for each shard.

    Every file holds up to ``file_rows`` consecutive slots, in order, so that many
    tasks write a large shard.
    """
    part = (F.col("slot") / file_rows).cast("bigint")
    (sharded.repartition("shard", part).sortWithinPartitions("shard", "slot")
     .write.option("maxRecordsPerFile", file_rows).partitionBy("shard").parquet(path))

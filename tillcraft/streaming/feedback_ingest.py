"""Continuously ingest pushed feedback payloads into bronze feedback.

Each micro-batch validates payloads whole, keeps the first record per key
among the batch (in receipt order) and anti-joins it against every key
already stored, so the first write wins however late a repeat arrives.  The
stream keeps no per-key state: the stored table itself is the memory, which
also makes a replayed batch harmless.  Progress lives in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillcraft.config import kept
from tillcraft.operators import merge
from tillcraft.plans.feedback_jobs import ARRIVAL, numbered_by_arrival, pushed_records
from tillcraft.plans.loads import FEEDBACK_KEY
from tillcraft.sources.store import LayerStore

# The origin of a pushed row: this word, the batch (from 1), the payload and the place in it.
PUSHED = "push"


class FeedbackIngest:
    """Appends pushed records to the bronze feedback of ``store``, with new ids."""

    def __init__(self, store: LayerStore, checkpoint: str):
        self.store, self.checkpoint = store, checkpoint

    def stored(self) -> DataFrame:
        """The bronze rows that pushes created, with the batch, payload and position they came from.

        A landed file may have replaced a comment since.
        """
        rows, parts = self.store.rows("feedback"), F.split("origin", "/")
        return (rows.where(F.col("origin").startswith(f"{PUSHED}/"))
                .select("id", parts[1].cast("int").alias("batch"), parts[2].cast("bigint").alias("post_id"),
                        parts[3].cast("int").alias("position"), "username", "feedback_date", "campaign_id", "comment"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        _, records = pushed_records(batch)
        bronze = self.store.rows("feedback")
        with kept(records) as records:
            if not self.store.is_adopted("feedback"):
                # At most as many names as the table has parts.
                touched = [r[0] for r in records.select(self.store.bucket()).distinct().collect()]
                bronze = bronze.where(F.col("part").isin(touched)) if touched else bronze.limit(0)
            new = merge.insert_new(bronze, records, FEEDBACK_KEY, ARRIVAL)
            origin = F.concat_ws("/", F.lit(PUSHED), F.lit(batch_id + 1), "post_id", "position")
            self.store.append("feedback", numbered_by_arrival(new, merge.max_id(self.store.table("feedback"))).withColumn("origin", origin))

    def run_available(self, source: DataFrame) -> None:
        """Process everything available now and stop (restartable from the checkpoint)."""
        query = (source.writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def run_backlog(self, posts: DataFrame) -> None:
        """Ingest a backlog of payloads with one batch for each calendar quarter of receipt, the latest first.

        Recent feedback is in bronze first then, and where a key was pushed more than once
        its latest quarter wins.  Calling it again with the same payloads adds nothing.
        """
        spark, landing = self.store.spark, f"{self.store.location}/backlog"
        quarter = F.trunc("received_at", "quarter")
        quarters = [r[0] for r in posts.select(quarter.alias("q")).distinct().orderBy(F.desc("q")).collect()]
        for first_day in quarters:
            posts.where(quarter.eqNullSafe(F.lit(first_day))).write.mode("append").parquet(landing)
            self.run_available(landed_stream(spark, landing, "*.parquet", posts.schema))


def landed_stream(spark: SparkSession, folder: str, file_glob: str, schema) -> DataFrame:
    """Parquet files matching ``file_glob`` as they land in ``folder``."""
    return spark.readStream.schema(schema).option("pathGlobFilter", file_glob).parquet(folder)

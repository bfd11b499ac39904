"""Ingest landed sales CSV files continuously into bronze sales, and keep silver and gold current.

A file can land in several parts.  Each micro-batch stores its lines and judges every
file it touches again from all lines landed so far.  Rows that bronze does not have yet
are appended as one part of the table, named after the batch; their ids follow from the
parts before it.  A replayed batch, or one that stopped halfway, therefore writes the
same part again and neither repeats nor loses rows.  A restart resumes from the
checkpoint.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, functions as F

from tillcraft.config import kept, read_if_written
from tillcraft.operators import merge
from tillcraft.plans import loads, refresh, upkeep
from tillcraft.sources import csv_files
from tillcraft.sources.routing import file_kind
from tillcraft.sources.store import LayerStore

REGISTRY_SCHEMA = "file_name string, accepted boolean, rows_appended bigint, reason string, batch bigint"
LINES_SCHEMA = "file_name string, line_no int, line string, batch bigint"
GOLD_TABLES = ("gold_sales_by_month", "gold_sales_by_product")


class SalesFileIngest:
    """Appends landed sales files to the bronze sales of ``store``.

    With ``live``, every batch also updates silver sales and both gold sales tables,
    which must hold what their builds make of the bronze at the start.
    """

    def __init__(self, store: LayerStore, checkpoint: str, live: bool = False):
        self.store, self.checkpoint, self.live = store, checkpoint, live
        self.lines_path, self.registry_path = (f"{store.location}/sales_stream/{name}" for name in ("lines", "files"))

    def _verdicts(self) -> DataFrame:
        return read_if_written(self.store.spark, self.registry_path, REGISTRY_SCHEMA)

    def _latest(self, verdicts: DataFrame) -> DataFrame:
        return (verdicts.groupBy("file_name").agg(F.max(F.struct("batch", "accepted", "rows_appended", "reason")).alias("latest"))
                .select("file_name", "latest.*"))

    def registry(self) -> DataFrame:
        """The latest verdict on every file: one row per file."""
        return self._latest(self._verdicts())

    def sales(self) -> DataFrame:
        """The bronze rows that this stream appended, with the file they came from."""
        return self.store.rows("sales").where(F.col("part").startswith("stream-"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark, part, at, started = self.store.spark, f"stream-{batch_id}", datetime.now(), time.time()
        # Both folders belong to this batch alone: a replay writes them again.
        landed = f"{self.lines_path}/batch={batch_id}"
        batch.filter(file_kind(F.col("file_name")) == "sales").select("file_name", "line_no", "line").write.mode("overwrite").parquet(landed)
        names = spark.read.parquet(landed).select("file_name").distinct()
        lines = (spark.read.schema(LINES_SCHEMA).parquet(self.lines_path).where(F.col("batch") <= batch_id)
                 .join(names, "file_name", "left_semi"))
        before = self._latest(self._verdicts().where(F.col("batch") < batch_id)).filter("accepted").select("file_name")
        with kept(lines) as lines:
            rows, outcomes = csv_files.read_files(csv_files.sales_rows(lines), lines, "sales")
            known = lines.where(F.col("batch") < batch_id).join(before, "file_name", "left_semi").select("file_name", "line_no")
            new = rows.join(known, ["file_name", "line_no"], "left_anti").withColumn("origin", F.col("file_name"))
            start = merge.max_id(self.store.rows("sales").where(F.col("part") != part))
            self.store.append("sales", merge.assign_ids(new, "file_name", "line_no", start), part)
            (outcomes.select("file_name", "accepted", F.col("data_rows").alias("rows_appended"), "reason")
             .write.mode("overwrite").parquet(f"{self.registry_path}/batch={batch_id}"))
        verdicts = self._verdicts().where(F.col("batch") == batch_id)
        appended = self.sales().where(F.col("part") == part).groupBy(F.col("origin").alias("file_name")).agg(F.count("*").alias("data_rows"))
        loads.append_log(self.store, loads.file_log(
            verdicts.join(appended, "file_name", "left").select("file_name", "accepted", F.coalesce("data_rows", F.lit(0)).alias("data_rows"), "reason"),
            "sales", time.time() - started, at), f"sales-{part}")
        if self.live:
            self._step("silver_sales", lambda: upkeep.add_part(self.store, part, at), part, at)
        # A file that is rejected only now takes its earlier rows with it.
        spoilt = verdicts.where(~F.col("accepted")).join(before, "file_name", "left_semi").select("file_name")
        touched = self.store.rows("silver_sales").where(F.col("part") == part)
        if not spoilt.isEmpty():
            touched = touched.drop("part", "origin").unionByName(upkeep.withdraw_files(self.store, spoilt, at), allowMissingColumns=True)
        for table in GOLD_TABLES if self.live else ():
            self._step(table, lambda: upkeep.refresh_groups(self.store, table, touched, at), part, at)

    def _step(self, table: str, build, part: str, at: datetime) -> None:
        """Run and log one build step; a failure stops the stream, and the batch is repeated after a restart."""
        log = refresh.run_step(self.store, table.split("_")[0], table, build, at, f"{table}-{part}").first()
        if log["status"] == "FAILED":
            raise RuntimeError(log["error_message"])

    def run_available(self, source: DataFrame) -> None:
        query = (source.writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

"""Load landed files into bronze and account for every file in the run log.

Each loader is set-wise: all files of a kind are parsed together, checked per
file, merged into bronze with one join, and counted per file with grouped
aggregates.  A rejected file changes nothing and its log row says why.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from tillcraft.config import fresh_location, kept
from tillcraft.operators import merge
from tillcraft.sources import csv_files, feedback_json
from tillcraft.sources.store import LayerStore

LOG_COLUMNS = ["file_name", "table_name", "rows_inserted", "rows_updated", "rows_skipped", "status",
               "error_message", "duration_seconds", "ingested_at"]
FEEDBACK_KEY = ["username", "campaign_id", "feedback_date"]
MAP_KEY = ["campaign_id", "product"]


def _log_rows(counts: DataFrame, table: str | Column, seconds: float, at: datetime) -> DataFrame:
    """Log rows from per-file (file_name, accepted, inserted, updated, skipped, reason)."""
    ok = F.col("accepted")
    return counts.select(
        "file_name", F.lit(table).alias("table_name"),
        *[F.when(ok, F.col(c)).otherwise(0).cast("bigint").alias(f"rows_{c}")
          for c in ("inserted", "updated", "skipped")],
        F.when(ok, "SUCCESS").otherwise("FAILED").alias("status"),
        F.when(~ok, F.concat(F.lit("rejected: "), F.col("reason"))).alias("error_message"),
        F.lit(round(seconds, 2)).cast("decimal(12,2)").alias("duration_seconds"),
        F.lit(at).cast("timestamp_ntz").alias("ingested_at"))


def sales_load(bronze_sales: DataFrame, csv_lines: DataFrame,
               parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows to append with new ids and their file as ``origin``, per-file counts) for routed sales files.
    ``parsed`` may carry the already parsed lines (``csv_files.sales_rows``)."""
    parsed = parsed if parsed is not None else csv_files.sales_rows(csv_lines)
    rows, outcomes = csv_files.read_files(parsed, csv_lines, "sales")
    appended = merge.assign_ids(rows, "file_name", "line_no", merge.max_id(bronze_sales),
                                spans=outcomes.filter("accepted")).withColumn("origin", F.col("file_name"))
    counts = outcomes.select("file_name", "accepted", F.col("data_rows").alias("inserted"),
                             F.lit(0).alias("updated"), F.lit(0).alias("skipped"), "reason")
    return appended, counts


def campaign_load(bronze_map: DataFrame, csv_lines: DataFrame,
                  parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(map rows to insert with new ids, per-file counts) for routed map files."""
    parsed = parsed if parsed is not None else csv_files.campaign_rows(csv_lines)
    rows, outcomes = csv_files.read_files(parsed, csv_lines, "campaign_product")
    inserted = merge.insert_new(bronze_map, rows, MAP_KEY, ["file_name", "line_no"])
    with_ids = merge.assign_ids(inserted, "file_name", "line_no", merge.max_id(bronze_map))
    per_file = with_ids.groupBy("file_name").agg(F.count(F.lit(1)).alias("inserted"))
    counts = (outcomes.join(per_file, "file_name", "left")
              .select("file_name", "accepted", F.coalesce("inserted", F.lit(0)).alias("inserted"),
                      F.lit(0).alias("updated"),
                      (F.col("data_rows") - F.coalesce("inserted", F.lit(0))).alias("skipped"), "reason"))
    return with_ids, counts


def feedback_load(bronze_feedback: DataFrame, files: DataFrame, checked: DataFrame | None = None,
                  last_id: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(the merged bronze feedback with ids, per-file counts) for feedback files.

    The last record per complete key wins; a row keeps its first id and, if it has one,
    its ``origin``.  A new row's id follows its first record's (file_name, position) and
    lies above ``last_id``, by default the largest in ``bronze_feedback``.  ``checked``
    may carry the already parsed files (``feedback_json.validate_feedback_files``).
    """
    checked = checked if checked is not None else feedback_json.validate_feedback_files(files)
    records = feedback_json.records_of(checked.filter("accepted"), ["file_name"])
    carry = ("origin",) if "origin" in bronze_feedback.columns else ()
    merged = merge.upsert_last_wins(bronze_feedback, records, FEEDBACK_KEY, ["file_name", "position"],
                                    ["comment"], carry=carry)
    last_id = merge.max_id(bronze_feedback) if last_id is None else last_id
    bronze = with_row_ids(merged, last_id).select(
        "id", *FEEDBACK_KEY, "comment", "action", "first_file_name",
        *[F.when(F.col("action") == "inserted", F.col("first_file_name")).otherwise(F.col(c)).alias(c) for c in carry])
    inserted = (bronze.filter(F.col("action") == "inserted")
                .groupBy(F.col("first_file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("inserted")))
    sizes = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
    counts = (checked.select("file_name", "accepted").join(sizes, "file_name", "left")
              .join(inserted, "file_name", "left")
              .select("file_name", "accepted", F.coalesce("inserted", F.lit(0)).alias("inserted"),
                      (F.coalesce("records", F.lit(0)) - F.coalesce("inserted", F.lit(0))).alias("updated"),
                      F.lit(0).alias("skipped"),
                      F.when(~F.col("accepted"), F.lit(feedback_json.REJECTION)).alias("reason")))
    return bronze, counts


def with_row_ids(merged: DataFrame, start_after: int) -> DataFrame:
    """Merged feedback with ``id``: the one a row had, or a new one in arrival order."""
    new = merge.assign_ids(merged.filter(F.col("origin_id").isNull()), "first_file_name", "first_position", start_after)
    return merged.filter(F.col("origin_id").isNotNull()).withColumn("id", F.col("origin_id")).unionByName(new)


def append_log(store: LayerStore, log: DataFrame, part: str | None = None) -> None:
    """Append log rows with new ids, increasing in (file_name, table_name) order.

    With ``part``, a repeated call takes the place of the first one.
    """
    keyed = log.withColumn("_entry", F.struct("file_name", "table_name")).withColumn("_one", F.lit(1))
    earlier = store.rows("ingestion_log")
    start = merge.max_id(earlier.where(F.col("part") != part) if part else earlier)
    store.append("ingestion_log", merge.assign_ids(keyed, "_entry", "_one", start), part)


def file_log(outcomes: DataFrame, table: str, seconds: float, at: datetime) -> DataFrame:
    """Log rows of files whose accepted rows were all inserted: (file_name, accepted, data_rows, reason)."""
    nothing = [F.lit(0).alias(c) for c in ("updated", "skipped")]
    return _log_rows(outcomes.select("file_name", "accepted", F.col("data_rows").alias("inserted"), *nothing, "reason"), table, seconds, at)


def log_rejections(store: LayerStore, verdicts: DataFrame, started: datetime) -> None:
    """Log every rejected file of ``verdicts`` (file_name, kind, accepted, reason) as FAILED."""
    nothing = [F.lit(0).alias(c) for c in ("inserted", "updated", "skipped")]
    seconds = (datetime.now() - started).total_seconds()
    log = _log_rows(verdicts.filter(~F.col("accepted")).select("*", *nothing), F.col("kind"), seconds, started)
    append_log(store, log)


def _finish(store: LayerStore, counts: DataFrame, table: str, started: float, at: datetime) -> DataFrame:
    """The per-file log, written before bronze changes: its counts are computed against
    the bronze table that is about to be written."""
    log, path = _log_rows(counts, table, time.time() - started, at), fresh_location(store.spark, "load-log")
    log.write.parquet(path)
    return store.spark.read.schema(log.schema).parquet(path)


def load_sales_files(store: LayerStore, csv_lines: DataFrame, at: datetime) -> DataFrame:
    """Append accepted sales files to bronze sales; return and log one row per file."""
    started = time.time()
    with kept(csv_files.sales_rows(csv_lines)) as parsed:
        appended, counts = sales_load(store.table("sales"), csv_lines, parsed)
        log = _finish(store, counts, "sales", started, at)
        store.append("sales", appended)
    append_log(store, log)
    return log


def load_campaign_files(store: LayerStore, csv_lines: DataFrame, at: datetime) -> DataFrame:
    """Insert unseen campaign-product pairs; return and log one row per map file."""
    started = time.time()
    with kept(csv_files.campaign_rows(csv_lines)) as parsed:
        inserted, counts = campaign_load(store.table("campaign_product"), csv_lines, parsed)
        with kept(inserted) as inserted:
            log = _finish(store, counts, "campaign_product", started, at)
            store.append("campaign_product", inserted)
    append_log(store, log)
    return log


def upsert_feedback_files(store: LayerStore, files: DataFrame, checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bronze feedback rows to write, per-file counts): only the parts of the table that the files touch."""
    bronze = store.rows("feedback")
    last_id = merge.max_id(bronze)
    if not store.is_adopted("feedback"):
        # At most as many names as the table has parts.
        touched = [r[0] for r in feedback_json.records_of(checked.filter("accepted"), ["file_name"])
                   .select(store.bucket()).distinct().collect()]
        bronze = bronze.where(F.col("part").isin(touched)) if touched else bronze.limit(0)
    return feedback_load(bronze, files, checked, last_id)


def write_feedback(store: LayerStore, merged: DataFrame) -> int:
    """Write merged feedback: the touched parts, or the whole table while it lies outside the store."""
    return store.replace("feedback", merged) if store.is_adopted("feedback") else store.replace_parts("feedback", merged)


def load_feedback_files(store: LayerStore, files: DataFrame, at: datetime) -> DataFrame:
    """Upsert accepted feedback files, last comment winning; return and log one row per file.

    Bronze feedback is dealt to parts by its key, and only the parts that the files have
    records for are read and written.
    """
    started = time.time()
    with kept(feedback_json.validate_feedback_files(files)) as checked:
        merged, counts = upsert_feedback_files(store, files, checked)
        with kept(merged) as merged:
            log = _finish(store, counts, "feedback", started, at)
            write_feedback(store, merged)
    append_log(store, log)
    return log

"""The whole refresh: landed files to bronze, silver and gold, every step logged.

A failed file or step is logged as FAILED, leaves its table as it was, and
the run goes on.  Silver and gold are merged by key, so a rerun over the same
bronze leaves their values unchanged.
"""

from __future__ import annotations

import time
import traceback
from contextlib import nullcontext
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillcraft.config import kept
from tillcraft.functions.money import mean_score
from tillcraft.operators import merge
from tillcraft.plans import gold
from tillcraft.plans.loads import LOG_COLUMNS, append_log, load_campaign_files, load_feedback_files, load_sales_files
from tillcraft.plans.scoring import CommentScorer
from tillcraft.plans.silver_feedback import unscored_silver_feedback
from tillcraft.plans.silver_sales import build_silver_sales
from tillcraft.schemas import LAYER_TABLES, TABLE_KEYS
from tillcraft.sources.routing import file_kind
from tillcraft.sources.store import LayerStore, RuleBroken

UNSCORED = {"sentiment_score": None, "sentiment_label": None}


def step_log(spark: SparkSession, layer: str, table: str, rows: int, status: str, error: str | None,
              seconds: float, at: datetime) -> DataFrame:
    return spark.createDataFrame(
        [(layer, table, rows, 0, 0, status, error, round(seconds, 2), at)],
        "file_name string, table_name string, rows_inserted bigint, rows_updated bigint, "
        "rows_skipped bigint, status string, error_message string, duration_seconds double, "
        "ingested_at timestamp_ntz").withColumn("duration_seconds", F.col("duration_seconds").cast("decimal(12,2)"))


def run_step(store: LayerStore, layer: str, table: str, build, at: datetime, part: str | None = None) -> DataFrame:
    """Run one build step, log it, and keep going when it fails.

    With ``part``, the log row of a repeated step takes the place of the first one.
    """
    started = time.time()
    try:
        rows, status, error = build(), "SUCCESS", None
    except Exception:
        rows, status, error = 0, "FAILED", traceback.format_exc(limit=3)
    log = step_log(store.spark, layer, table, rows if status == "SUCCESS" else 0, status, error,
                    time.time() - started, at)
    append_log(store, log, part)
    return log


def merged_rows(store: LayerStore, table: str, fresh: DataFrame, at: datetime) -> DataFrame:
    """A silver or gold table after merging fresh rows by its key: new and matched rows
    carry the run's time, ``action`` says what happened to each row."""
    stamp = "transformed_at" if table.startswith("silver") else "aggregated_at"
    merged = merge.upsert_replace(store.table(table).drop("id"), fresh.withColumn(stamp, F.lit(at).cast("timestamp_ntz")),
                                  TABLE_KEYS[table], null_safe=table.startswith("gold"),
                                  reset=UNSCORED if table == "silver_feedback" else None)
    return merged.withColumn("id", F.col("source_id") if "source_id" in merged.columns else F.monotonically_increasing_id())


def write_silver_sales(store: LayerStore, at: datetime) -> int:
    return store.replace("silver_sales", merged_rows(store, "silver_sales", build_silver_sales(store.table("sales")), at))


def write_silver_feedback(store: LayerStore, scorer: CommentScorer, at: datetime) -> int:
    fresh = unscored_silver_feedback(store.table("feedback"), store.table("campaign_product"))
    merged = merged_rows(store, "silver_feedback", fresh, at).drop("action")
    # With inline scores one pass over the rows is enough; else they are read again for the distinct comments.
    with nullcontext(merged) if scorer.inline else kept(merged) as merged:
        return store.replace("silver_feedback", with_missing_scores(merged, scorer))


def with_missing_scores(silver: DataFrame, scorer: CommentScorer) -> DataFrame:
    """Silver feedback with scores for the rows that have none; other rows keep theirs."""
    todo = F.col("_score").isNull() & F.col("comment").isNotNull()
    scored = scorer.annotate(silver.withColumnsRenamed({"sentiment_score": "_score", "sentiment_label": "_label"})
                             .withColumn("_unscored", F.when(todo, F.col("comment"))), "_unscored")
    return scored.withColumns({"sentiment_score": F.when(todo, F.col("sentiment_score")).otherwise(F.col("_score")),
                               "sentiment_label": F.when(todo, F.col("sentiment_label")).otherwise(F.col("_label"))}).select(*silver.columns)


def write_gold(store: LayerStore, table: str, fresh: DataFrame, at: datetime) -> int:
    """Write the measures of all groups.  They are computed from all of silver, so they
    replace the earlier ones whole; a group no longer produced goes."""
    return store.replace(table, fresh.withColumn("aggregated_at", F.lit(at).cast("timestamp_ntz"))
                         .withColumn("id", F.monotonically_increasing_id()))


def write_gold_feedback(store: LayerStore, at: datetime) -> int:
    """Write the campaign measures; the table refuses them if clean feedback lacks a campaign id."""
    return write_gold(store, "gold_feedback_by_campaign", gold.feedback_by_campaign(store.table("silver_feedback")), at)


def refresh_all(store: LayerStore, csv_lines: DataFrame, feedback_files: DataFrame,
                scorer: CommentScorer, at: datetime | None = None) -> DataFrame:
    """Declare, load every routed file, build silver and gold; return the run's log rows."""
    at = at or datetime.now()
    store.declare()
    logs = []
    routed = csv_lines.filter(file_kind(F.col("file_name")).isin("sales", "campaign_product"))
    logs.append(load_sales_files(store, routed, at))
    logs.append(load_campaign_files(store, routed, at))
    logs.append(load_feedback_files(store, feedback_files, at))
    logs.append(run_step(store, "silver", "silver_sales", lambda: write_silver_sales(store, at), at))
    logs.append(run_step(store, "silver", "silver_feedback", lambda: write_silver_feedback(store, scorer, at), at))
    silver_sales = store.table("silver_sales")
    logs.append(run_step(store, "gold", "gold_sales_by_month",
                         lambda: write_gold(store, "gold_sales_by_month", gold.sales_by_month(silver_sales), at), at))
    logs.append(run_step(store, "gold", "gold_sales_by_product",
                         lambda: write_gold(store, "gold_sales_by_product", gold.sales_by_product(silver_sales), at), at))
    logs.append(run_step(store, "gold", "gold_feedback_by_campaign", lambda: write_gold_feedback(store, at), at))
    out = logs[0].select(*LOG_COLUMNS)
    for log in logs[1:]:
        out = out.unionByName(log.select(*LOG_COLUMNS))
    return out


def write_checked(store: LayerStore, table: str, rows: DataFrame, at: datetime) -> tuple[int, int, bool, int]:
    """Write a silver or gold table whole and log it: (candidate rows, violations, published, rows in the table afterwards).

    A write that breaks a rule of the table is logged as FAILED and leaves the table as it was.
    """
    outcome = []

    def build() -> int:
        try:
            count = store.replace(table, rows)
            outcome.extend((count, 0, True))
            return count
        except RuleBroken as refused:
            outcome.extend((refused.rows, sum(refused.violations.values()), False))
            raise

    log = run_step(store, table.split("_")[0], table, build, at).first()
    if not outcome:
        raise RuntimeError(log["error_message"])
    return (*outcome, store.table(table).count())


def table_digest(df: DataFrame) -> DataFrame:
    """(row_count, value_checksum) of a table: equal for equal rows in any order, repeats counted.

    Two 64-bit hashes of every row are summed up, nulls included; ids, run times and
    durations do not count.
    """
    volatile = {"id", "transformed_at", "aggregated_at", "ingested_at", "duration_seconds"}
    values = [part for c in df.columns if c not in volatile for part in (F.col(c), F.col(c).isNull())]
    sums = [F.coalesce(F.sum(F.xxhash64(F.lit(salt), *values).cast("decimal(20,0)")), F.lit(0)).cast("string") for salt in (1, 2)]
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.concat_ws(":", *sums).alias("value_checksum"))


def digests(store: LayerStore) -> DataFrame:
    """(table_name, row_count, value_checksum) of every layer table."""
    return reduce(DataFrame.unionByName, [table_digest(store.table(t)).select(F.lit(t).alias("table_name"), "*") for t in LAYER_TABLES])


def compare_runs(runs: list[list]) -> list[tuple]:
    """(run, table_name, row_count, value_checksum, unchanged) for the digests after each run; null in the first."""
    out, before = [], {}
    for run, tables in enumerate(runs, 1):
        now = {r["table_name"]: (r["row_count"], r["value_checksum"]) for r in tables}
        out += [(run, table, *state, before[table] == state if before else None) for table, state in now.items()]
        before = now
    return out


def pushed_share(store: LayerStore) -> DataFrame:
    """Silver feedback per campaign and product, with the rows that pushes created."""
    pushed = store.rows("feedback").where(F.col("origin").startswith("push/")).select(F.col("id").alias("source_id"), F.lit(True).alias("pushed"))
    return (store.table("silver_feedback").join(pushed, "source_id", "left").groupBy("campaign_id", "product")
            .agg(F.count(F.lit(1)).alias("feedback_count"), F.count_if("pushed").alias("pushed_count"),
                 mean_score(F.col("sentiment_score")).alias("avg_sentiment_score")))

"""Pushed feedback, score backfills and day-by-day replays of landed files."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, functions as F

from tillcraft.operators import merge
from tillcraft.operators.paging import number_all
from tillcraft.plans.loads import FEEDBACK_KEY, append_log, load_feedback_files
from tillcraft.plans.refresh import run_step, step_log, write_silver_feedback
from tillcraft.plans.scoring import CommentScorer
from tillcraft.sources import feedback_json
from tillcraft.sources.store import LayerStore

ARRIVAL = ["received_at", "post_id", "position"]


def pushed_records(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(checked payloads, records of accepted payloads with their receipt time)."""
    checked = feedback_json.validate_payloads(posts)
    records = (feedback_json.parse_feedback_payloads(posts)
               .join(posts.select("post_id", "received_at"), "post_id"))
    return checked, records


def numbered_by_arrival(records: DataFrame, start_after: int) -> DataFrame:
    """Pushed records with a new ``id`` above ``start_after``, increasing in order of arrival."""
    numbered = number_all(records, [F.col(c) for c in ARRIVAL], "_place")
    return numbered.withColumn("id", F.lit(start_after) + F.col("_place")).drop("_place")


def receive_feedback_posts(bronze_feedback: DataFrame, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-payload receipt report, records newly stored) for pushed payloads.

    Payloads count in (received_at, post_id) order and records in array order;
    a record is stored unless its exact key already exists in bronze or in an
    earlier record, so the first write wins and redeliveries store nothing.
    """
    checked, records = pushed_records(posts)
    stored = merge.insert_new(bronze_feedback, records, FEEDBACK_KEY, ARRIVAL)
    per_post = stored.groupBy("post_id").agg(F.count(F.lit(1)).alias("_stored"))
    report = (checked.select("post_id", "accepted", F.size("_records").alias("_size"))
              .join(per_post, "post_id", "left")
              .select("post_id", "accepted",
                      F.when(F.col("accepted"), F.col("_size")).cast("int").alias("records_received"),
                      F.when(F.col("accepted"), F.coalesce("_stored", F.lit(0))).otherwise(0)
                      .cast("int").alias("records_stored")))
    return report, stored


def backfill_sentiment(store: LayerStore, scorer: CommentScorer, at: datetime) -> DataFrame:
    """Score silver rows without a score from their comment as written (no language
    detection or translation), leave scored rows alone, and log the run."""
    started = time.time()
    silver = store.table("silver_feedback")
    todo = silver.filter(F.col("sentiment_score").isNull() & F.col("comment").isNotNull())
    scored = scorer.annotate(todo.select("source_id", "comment"), "comment", translate=False)
    scored = scored.select("source_id", "sentiment_score", "sentiment_label").cache()
    updated = scored.count()
    result = merge.update_where(silver, scored, "source_id", ["sentiment_score", "sentiment_label"])
    store.replace("silver_feedback", result)
    append_log(store, step_log(store.spark, "sentiment", "silver_feedback", 0, "SUCCESS", None,
                                time.time() - started, at)
               .withColumn("rows_updated", F.lit(updated).cast("bigint")))
    return store.table("silver_feedback").select("source_id", "sentiment_score", "sentiment_label")


def backfill_by_landing_day(store: LayerStore, files: DataFrame, scorer: CommentScorer) -> DataFrame:
    """Replay landed feedback files one landing day at a time.

    Each run loads that day's files into the bronze the previous run left and
    rebuilds silver feedback from it; both are written before the next run, so
    every run starts from persisted state.  Returns one report row per run.
    """
    days = [r[0] for r in files.select(F.to_date("landed_at").alias("d")).distinct().orderBy("d").collect()]
    reports = []
    for day in days:
        at = datetime.now()
        todays = files.filter(F.to_date("landed_at") == F.lit(day))
        log = load_feedback_files(store, todays, at)
        step = run_step(store, "silver", "silver_feedback",
                        lambda: write_silver_feedback(store, scorer, at), at).first()
        silver_rows = (step["rows_inserted"] if step["status"] == "SUCCESS"
                       else store.table("silver_feedback").count())
        totals = log.agg(F.count(F.lit(1)).alias("files"),
                         F.count_if(F.col("status") == "FAILED").alias("rejected"),
                         F.sum("rows_inserted").cast("bigint").alias("rows_inserted"),
                         F.sum("rows_updated").cast("bigint").alias("rows_updated")).first()
        reports.append((day, totals["files"], totals["rejected"], totals["rows_inserted"] or 0,
                        totals["rows_updated"] or 0, silver_rows))
    return store.spark.createDataFrame(
        reports, "run_date date, files bigint, rejected bigint, rows_inserted bigint, rows_updated bigint, "
                 "silver_rows bigint")

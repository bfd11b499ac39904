"""Runnable jobs over a folder of input tables.

Each function takes a SparkSession and the folder that holds the input tables
(``sale_entries.parquet``, ``feedback_entries.parquet`` and so on) and returns
the job's result as a DataFrame.  Jobs that write layer tables create them in
a fresh store below the session's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillcraft import schemas
from tillcraft.config import fresh_location, read_input
from tillcraft.functions import dates, money
from tillcraft.functions.language import LanguageModel
from tillcraft.operators import clean, merge
from tillcraft.operators.paging import LOG_PAGE_MAX, number_all, page
from tillcraft.plans import feedback_jobs, gold, insights, language_profiles, loads, refresh, reports, upkeep
from tillcraft.plans.scoring import CommentScorer
from tillcraft.plans.silver_feedback import SILVER_FEEDBACK_COLUMNS, unscored_silver_feedback
from tillcraft.plans.silver_sales import SILVER_SALES_COLUMNS, build_silver_sales
from tillcraft.sources import archive, csv_files, defects, feedback_json, routing
from tillcraft.sources.store import LayerStore
from tillcraft.streaming.feedback_ingest import FeedbackIngest, landed_stream
from tillcraft.streaming.sales_files import SalesFileIngest


def _silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_silver_sales(read_input(spark, data_dir, "sale_entries"))


# ---------------------------------------------------------------- sales


def filter_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of bronze sales that pass the validity rules of clean sales."""
    return clean.filter_valid_sales(read_input(spark, data_dir, "sale_entries")).select("id")


def dedupe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate groups of bronze sales: lowest id, copies, distinct stated totals."""
    return clean.duplicate_groups(read_input(spark, data_dir, "sale_entries"))


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales built from bronze sales."""
    return _silver_sales(spark, data_dir).select(*SILVER_SALES_COLUMNS)


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, quantity, mean price and transactions per country and product."""
    return gold.sales_by_month(_silver_sales(spark, data_dir))


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time revenue, quantity, mean price and transactions per product."""
    return gold.sales_by_product(_silver_sales(spark, data_dir))


def discrepancy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated totals that disagree with quantity x price, per month and product."""
    return reports.discrepancy_audit(_silver_sales(spark, data_dir))


def sales_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze sale accounted for as kept, duplicate or rejected by rule."""
    return reports.sales_rejection_reasons(read_input(spark, data_dir, "sale_entries"))


def sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, quantity and transactions by product, country and month."""
    return reports.sales_dashboard(_silver_sales(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per month and country."""
    return reports.approx_distinct_buyers(_silver_sales(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile unit price per product."""
    return reports.approx_price_quantiles(_silver_sales(spark, data_dir))


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze sale rendered as a JSON object."""
    return reports.rows_to_json(read_input(spark, data_dir, "sale_entries"))


def rank_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """All products by all-time revenue, highest first, numbered."""
    return number_all(sales_by_product(spark, data_dir),
                      [F.col("total_revenue").desc_nulls_first(), F.col("product").asc()]).withColumn(
                          "position", F.col("position").cast("int"))


# ---------------------------------------------------------------- pages


def page_sales(spark: SparkSession, data_dir: str, limit: int = 500, offset: int = 1000) -> DataFrame:
    """One page of bronze sales in id order."""
    return page(read_input(spark, data_dir, "sale_entries"), [F.col("id")], limit, offset)


def page_feedback(spark: SparkSession, data_dir: str, limit: int = 200, offset: int = 100) -> DataFrame:
    """One page of bronze feedback in id order."""
    return page(read_input(spark, data_dir, "feedback_entries"), [F.col("id")], limit, offset)


def page_campaign_products(spark: SparkSession, data_dir: str, limit: int = 10,
                           offset: int = 5) -> DataFrame:
    """One page of the bronze campaign map in id order."""
    links = read_input(spark, data_dir, "campaign_links").select("id", "campaign_id", "product")
    return page(links, [F.col("id")], limit, offset)


def page_silver_sales(spark: SparkSession, data_dir: str, limit: int = 500, offset: int = 500) -> DataFrame:
    """One page of clean sales by source id."""
    return page(silver_sales(spark, data_dir), [F.col("source_id")], limit, offset)


def page_sales_by_month(spark: SparkSession, data_dir: str, country: str | None = "France",
                        product: str | None = None, limit: int = 100, offset: int = 10) -> DataFrame:
    """One page of monthly aggregates, newest month first, optionally filtered by
    exact country and product (None or '' means no filter)."""
    rows = clean.optional_equals(sales_by_month(spark, data_dir), {"country": country, "product": product})
    order = [F.col("year").desc(), F.col("month").desc(), F.col("country").asc(), F.col("product").asc()]
    return page(rows, order, limit, offset)


def latest_runs(spark: SparkSession, data_dir: str, limit: int = 200) -> DataFrame:
    """The newest run-log rows, newest first."""
    log = read_input(spark, data_dir, "load_runs")
    return page(log, [F.col("ingested_at").desc_nulls_first(), F.col("id").desc()], limit, 0,
                max_limit=LOG_PAGE_MAX)


def failed_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, failures, loaded rows and time per target table and month."""
    return reports.failed_load_summary(read_input(spark, data_dir, "load_runs"))


# ---------------------------------------------------------------- feedback


def scorer(spark: SparkSession, data_dir: str, with_languages: bool = True) -> CommentScorer:
    """The comment scorer built from the lexicon and language word-list tables."""
    language_terms = read_input(spark, data_dir, "language_terms") if with_languages else None
    return CommentScorer(read_input(spark, data_dir, "lexicon_terms"), language_terms)


def filter_valid_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of bronze feedback with a user and a non-empty comment."""
    return clean.filter_valid_feedback(read_input(spark, data_dir, "feedback_entries")).select("id")


def enrich_feedback_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback joined to every map row of its campaign, unmatched feedback kept."""
    return clean.enrich_feedback_product(read_input(spark, data_dir, "feedback_entries"),
                                         read_input(spark, data_dir, "campaign_links"))


def one_product_per_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product each campaign resolves to (lowest map id) and its map row count."""
    return clean.one_product_per_campaign(read_input(spark, data_dir, "campaign_links"))


def _distinct_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return (read_input(spark, data_dir, "feedback_entries").select("comment")
            .filter(F.col("comment").isNotNull()).distinct())


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected language of each distinct bronze comment."""
    model = LanguageModel(read_input(spark, data_dir, "language_terms"))
    return model.detect(_distinct_comments(spark, data_dir), "comment").select("comment", "lang")


def translate_to_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-by-word English gloss of each distinct bronze comment."""
    model = LanguageModel(read_input(spark, data_dir, "language_terms"))
    found = model.detect(_distinct_comments(spark, data_dir), "comment")
    return model.translate(found, "comment", "lang").select("comment", "lang", "english")


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment score of each distinct bronze comment as written."""
    return (scorer(spark, data_dir, with_languages=False)
            .score_distinct(_distinct_comments(spark, data_dir), "comment", translate=False)
            .select("comment", "sentiment_score"))


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label of each distinct bronze comment as written."""
    return (scorer(spark, data_dir, with_languages=False)
            .score_distinct(_distinct_comments(spark, data_dir), "comment", translate=False)
            .select("comment", "sentiment_score", "sentiment_label"))


def _unscored_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return unscored_silver_feedback(read_input(spark, data_dir, "feedback_entries"),
                                    read_input(spark, data_dir, "campaign_links"))


def score_multilingual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language, English gloss, score and label of each distinct clean comment."""
    comments = _unscored_feedback(spark, data_dir).select("comment").distinct()
    return (scorer(spark, data_dir).score_distinct(comments, "comment")
            .select("comment", "lang", "english", "sentiment_score", "sentiment_label"))


def _scored_feedback(spark: SparkSession, data_dir: str, keep_lang: bool = False) -> DataFrame:
    rows = _unscored_feedback(spark, data_dir).drop("sentiment_score", "sentiment_label")
    scored = scorer(spark, data_dir).annotate(rows, "comment")
    return scored.select(*SILVER_FEEDBACK_COLUMNS, *(["lang"] if keep_lang else []))


def silver_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, enriched and scored feedback."""
    return _scored_feedback(spark, data_dir)


def page_silver_feedback(spark: SparkSession, data_dir: str, limit: int = 100, offset: int = 50) -> DataFrame:
    """One page of clean feedback by source id."""
    return page(silver_feedback(spark, data_dir), [F.col("source_id")], limit, offset)


def feedback_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback count and mean score per campaign and product, null groups included."""
    return gold.feedback_by_campaign(silver_feedback(spark, data_dir))


def rank_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All campaign feedback groups, most feedback first, numbered."""
    return number_all(feedback_by_campaign(spark, data_dir),
                      [F.col("feedback_count").desc(), F.col("campaign_id").asc_nulls_first(),
                       F.col("product").asc_nulls_first()]).withColumn("position", F.col("position").cast("int"))


def sentiment_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback volume, mean score and label counts by product and by campaign."""
    return reports.sentiment_dashboard(silver_feedback(spark, data_dir))


def comment_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language mix and mean score of clean feedback per product."""
    return reports.comment_language_mix(_scored_feedback(spark, data_dir, keep_lang=True))


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's sales beside its customers' sentiment."""
    return reports.product_scorecard(sales_by_product(spark, data_dir), silver_feedback(spark, data_dir))


def unmapped_campaign_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns whose feedback found no product, with near matches in the map."""
    return reports.unmapped_campaign_feedback(_unscored_feedback(spark, data_dir),
                                              read_input(spark, data_dir, "campaign_links"))


# ---------------------------------------------------------------- loads and refresh


def _seeded_store(spark: SparkSession, data_dir: str) -> LayerStore:
    """A fresh store whose bronze tables start as the input bronze tables (read in
    place, copied into the store with their first change)."""
    store = LayerStore(spark)
    store.adopt("sales", read_input(spark, data_dir, "sale_entries"))
    store.adopt("feedback", read_input(spark, data_dir, "feedback_entries"))
    store.adopt("campaign_product", read_input(spark, data_dir, "campaign_links"))
    store.declare()
    return store


def build_layer_table(store: LayerStore, table: str, write) -> DataFrame:
    """Run one build step over a store, log it and return the table's rows.

    A failed step is logged and raised.
    """
    log = refresh.run_step(store, table.split("_")[0], table, write, datetime.now()).first()
    if log["status"] == "FAILED":
        raise RuntimeError(log["error_message"])
    return store.table(table).drop("id", "transformed_at", "aggregated_at")


def write_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales merged into a fresh store's silver table, with a log row."""
    store = _seeded_store(spark, data_dir)
    return build_layer_table(store, "silver_sales", lambda: refresh.write_silver_sales(store, datetime.now()))


def write_silver_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, scored feedback merged into a fresh store's silver table, with a log row."""
    store = _seeded_store(spark, data_dir)
    return build_layer_table(store, "silver_feedback", lambda: refresh.write_silver_feedback(
        store, scorer(spark, data_dir), datetime.now()))


def write_gold_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales measures written to a fresh store's gold table, with a log row."""
    store = _seeded_store(spark, data_dir)
    return build_layer_table(store, "gold_sales_by_month", lambda: refresh.write_gold(
        store, "gold_sales_by_month", sales_by_month(spark, data_dir), datetime.now()))


def write_gold_sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sales measures written to a fresh store's gold table, with a log row."""
    store = _seeded_store(spark, data_dir)
    return build_layer_table(store, "gold_sales_by_product", lambda: refresh.write_gold(
        store, "gold_sales_by_product", sales_by_product(spark, data_dir), datetime.now()))


def write_gold_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign measures written to a fresh store's gold table, with a log row.

    Clean feedback without a campaign id would break the table's NOT NULL key: the
    step is then logged as FAILED and the table keeps its earlier rows, here none.
    """
    store = _seeded_store(spark, data_dir)
    store.adopt("silver_feedback", silver_feedback(spark, data_dir).withColumn("id", F.col("source_id")))
    refresh.run_step(store, "gold", "gold_feedback_by_campaign",
                     lambda: refresh.write_gold_feedback(store, datetime.now()), datetime.now())
    return store.table("gold_feedback_by_campaign").drop("id", "aggregated_at")


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind of every landed file: campaign map, sales, feedback or ignored."""
    return routing.route_files(read_input(spark, data_dir, "csv_lines"),
                               read_input(spark, data_dir, "feedback_files"))


def read_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the accepted sales CSV files."""
    return csv_files.read_sales_csv(read_input(spark, data_dir, "csv_lines"))


def read_campaign_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign-product pairs of the accepted map CSV files."""
    return csv_files.read_campaign_csv(read_input(spark, data_dir, "csv_lines"))


def read_feedback_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the accepted feedback JSON files."""
    return feedback_json.read_feedback_json(read_input(spark, data_dir, "feedback_files"))


def parse_feedback_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of the accepted pushed payloads."""
    return feedback_json.parse_feedback_payloads(read_input(spark, data_dir, "feedback_posts"))


def reject_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-or-reject outcome and row count of every routed landed file.

    Rejected files go into a fresh store's run log with their reasons.
    """
    store, started = _seeded_store(spark, data_dir), datetime.now()
    lines = read_input(spark, data_dir, "csv_lines")
    files = read_input(spark, data_dir, "feedback_files")
    _, sales = csv_files.read_files(csv_files.sales_rows(lines), lines, "sales")
    _, maps = csv_files.read_files(csv_files.campaign_rows(lines), lines, "campaign_product")
    checked = feedback_json.validate_feedback_files(files)
    feedback = checked.select("file_name", F.lit("feedback").alias("kind"), "accepted",
                             F.when(F.col("accepted"), F.size("_records")).otherwise(0).cast("bigint").alias("data_rows"),
                             F.when(~F.col("accepted"), F.lit(feedback_json.REJECTION)).alias("reason"))
    cols = ["file_name", "kind", "accepted", "data_rows", "reason"]
    verdicts = sales.select(*cols).unionByName(maps.select(*cols)).unionByName(feedback).cache()
    loads.log_rejections(store, verdicts, started)
    return verdicts.drop("reason")


def append_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed sales rows appended to bronze sales under new increasing ids."""
    store = _seeded_store(spark, data_dir)
    appended, _ = loads.sales_load(store.table("sales"), read_input(spark, data_dir, "csv_lines"))
    appended = appended.cache()
    store.append("sales", appended)
    return appended.select("file_name", "line_no", "id", *csv_files.SALES_COLUMNS)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New ids for feedback file records, above the bronze ids, in arrival order."""
    records = feedback_json.read_feedback_json(read_input(spark, data_dir, "feedback_files"))
    base = merge.max_id(read_input(spark, data_dir, "feedback_entries"))
    return merge.assign_ids(records, "file_name", "position", base).select("file_name", "position", "id")


def insert_new_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map rows inserted into the bronze map: pairs unseen there and earlier in the batch."""
    store = _seeded_store(spark, data_dir)
    inserted, _ = loads.campaign_load(read_input(spark, data_dir, "campaign_links"),
                                      read_input(spark, data_dir, "csv_lines"))
    inserted = inserted.cache()
    store.append("campaign_product", inserted)
    return inserted.select("file_name", "line_no", "campaign_id", "product")


def insert_new_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback records inserted into bronze feedback, the first write per key winning."""
    store = _seeded_store(spark, data_dir)
    bronze = read_input(spark, data_dir, "feedback_entries")
    records = feedback_json.read_feedback_json(read_input(spark, data_dir, "feedback_files"))
    new = merge.insert_new(bronze, records, loads.FEEDBACK_KEY, ["file_name", "position"]).cache()
    store.append("feedback", merge.assign_ids(new, "file_name", "position", merge.max_id(bronze)))
    return new.select("file_name", "position", "username", "feedback_date", "campaign_id", "comment")


def upsert_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze feedback after merging the feedback files, last comment winning."""
    store = _seeded_store(spark, data_dir)
    bronze = read_input(spark, data_dir, "feedback_entries")
    records = feedback_json.read_feedback_json(read_input(spark, data_dir, "feedback_files"))
    merged = merge.upsert_last_wins(bronze, records, loads.FEEDBACK_KEY, ["file_name", "position"], ["comment"]).cache()
    store.replace("feedback", loads.with_row_ids(merged, merge.max_id(bronze)))
    return merged.select("origin_id", F.col("first_file_name").alias("first_file"), "first_position",
                         "username", "feedback_date", "campaign_id", "comment", "action")


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted, updated and skipped rows per routed file for one load of all files."""
    lines = read_input(spark, data_dir, "csv_lines")
    _, sales = loads.sales_load(read_input(spark, data_dir, "sale_entries"), lines)
    _, maps = loads.campaign_load(read_input(spark, data_dir, "campaign_links"), lines)
    _, feedback = loads.feedback_load(read_input(spark, data_dir, "feedback_entries"),
                                      read_input(spark, data_dir, "feedback_files"))
    parts = [(sales, "sales"), (maps, "campaign_product"), (feedback, "feedback")]
    out = None
    for counts, table in parts:
        ok = F.col("accepted")
        rows = counts.select("file_name", F.lit(table).alias("table_name"),
                             *[F.when(ok, F.col(c)).otherwise(0).cast("bigint").alias(f"rows_{c}")
                               for c in ("inserted", "updated", "skipped")])
        out = rows if out is None else out.unionByName(rows)
    return out


def _load_job(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    store = _seeded_store(spark, data_dir)
    at = datetime.now()
    if kind == "sales":
        log = loads.load_sales_files(store, read_input(spark, data_dir, "csv_lines"), at)
    elif kind == "campaign_product":
        log = loads.load_campaign_files(store, read_input(spark, data_dir, "csv_lines"), at)
    else:
        log = loads.load_feedback_files(store, read_input(spark, data_dir, "feedback_files"), at)
    return log.select("file_name", "table_name", "rows_inserted", "rows_updated", "rows_skipped", "status")


def load_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load routed sales files into a fresh store's bronze sales; one log row per file."""
    return _load_job(spark, data_dir, "sales")


def load_campaign_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load routed map files into a fresh store's bronze map; one log row per file."""
    return _load_job(spark, data_dir, "campaign_product")


def load_feedback_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feedback files into a fresh store's bronze feedback; one log row per file."""
    return _load_job(spark, data_dir, "feedback")


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole refresh over a fresh store seeded with the bronze tables."""
    store = _seeded_store(spark, data_dir)
    log = refresh.refresh_all(store, read_input(spark, data_dir, "csv_lines"),
                              read_input(spark, data_dir, "feedback_files"), scorer(spark, data_dir))
    return log.select("file_name", "table_name", "rows_inserted", "rows_updated", "rows_skipped", "status")


# ---------------------------------------------------------------- tables and maintenance


def declare_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the nine layer tables over a store whose bronze already holds data,
    twice; report each table's column and row count."""
    store = _seeded_store(spark, data_dir)
    store.declare()
    store.declare()
    counts = store.row_counts()
    sizes = spark.createDataFrame([(t, len(s.fields)) for t, s in schemas.LAYER_TABLES.items()],
                                  "table_name string, column_count int")
    return sizes.join(counts, "table_name").select("table_name", "column_count", "row_count")


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every layer table for bronze as given and silver and gold as built."""
    sales = read_input(spark, data_dir, "sale_entries")
    silver = build_silver_sales(sales)
    feedback = _unscored_feedback(spark, data_dir)
    campaign_gold = gold.feedback_by_campaign(feedback)
    if feedback.filter(F.col("campaign_id").isNull()).limit(1).count():
        campaign_gold = spark.createDataFrame([], campaign_gold.schema)
    tables = [("sales", sales), ("feedback", read_input(spark, data_dir, "feedback_entries")),
              ("campaign_product", read_input(spark, data_dir, "campaign_links")),
              ("ingestion_log", read_input(spark, data_dir, "load_runs")),
              ("silver_sales", silver), ("silver_feedback", feedback),
              ("gold_sales_by_month", gold.sales_by_month(silver)),
              ("gold_sales_by_product", gold.sales_by_product(silver)),
              ("gold_feedback_by_campaign", campaign_gold)]
    out = None
    for name, df in tables:
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales written as a table partitioned by year and month, read back whole."""
    path = fresh_location(spark, "silver-sales-by-month")
    rows = silver_sales(spark, data_dir)
    (rows.withColumn("year", F.year("sale_date")).withColumn("month", F.month("sale_date"))
     .write.partitionBy("year", "month").parquet(path))
    back = spark.read.parquet(path)
    return back.select(*SILVER_SALES_COLUMNS, F.col("year").cast("int"), F.col("month").cast("int"))


def receive_feedback_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt report of every pushed payload: accepted, records received and stored."""
    store = _seeded_store(spark, data_dir)
    bronze = read_input(spark, data_dir, "feedback_entries")
    report, stored = feedback_jobs.receive_feedback_posts(bronze, read_input(spark, data_dir, "feedback_posts"))
    base = merge.max_id(bronze)
    store.append("feedback", feedback_jobs.numbered_by_arrival(stored, base))
    return report


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL and UNIQUE violations in the candidate silver and gold rows."""
    silver = _silver_sales(spark, data_dir)
    feedback = _unscored_feedback(spark, data_dir)
    candidates = {"silver_sales": silver, "silver_feedback": feedback, "gold_sales_by_month": gold.sales_by_month(silver),
                  "gold_sales_by_product": gold.sales_by_product(silver),
                  "gold_feedback_by_campaign": gold.feedback_by_campaign(feedback)}
    return reduce(DataFrame.unionByName, [merge.table_violations(rows, table) for table, rows in candidates.items()])


def backfill_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unscored clean feedback from the comment as written, and log the run."""
    store = _seeded_store(spark, data_dir)
    store.replace("silver_feedback", _unscored_feedback(spark, data_dir).withColumn("id", F.col("source_id")))
    return feedback_jobs.backfill_sentiment(store, scorer(spark, data_dir, with_languages=False), datetime.now())


def backfill_by_landing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay landed feedback files one landing day at a time into persisted state."""
    store = _seeded_store(spark, data_dir)
    return feedback_jobs.backfill_by_landing_day(store, read_input(spark, data_dir, "feedback_files"),
                                                 scorer(spark, data_dir))


# ---------------------------------------------------------------- streaming


def _push_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = read_input(spark, data_dir, "feedback_posts").schema
    return landed_stream(spark, data_dir, "feedback_posts.parquet", schema)


def stream_feedback_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pushed payloads into bronze feedback, run twice from the same
    checkpoint to show a restart adds nothing; the records stored."""
    store = _seeded_store(spark, data_dir)
    ingest = FeedbackIngest(store, f"{store.location}/checkpoint")
    for _ in range(2):
        ingest.run_available(_push_stream(spark, data_dir))
    return ingest.stored().select("post_id", "position", "username", "feedback_date", "campaign_id", "comment")


def stream_feedback_replay_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a backlog of pushed payloads into bronze feedback, one batch per quarter, the latest first;
    the records stored, with their batch."""
    store = _seeded_store(spark, data_dir)
    ingest = FeedbackIngest(store, f"{store.location}/checkpoint")
    ingest.run_backlog(read_input(spark, data_dir, "feedback_posts"))
    return ingest.stored().drop("id")


def _sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_stream(spark, data_dir, "csv_lines.parquet", read_input(spark, data_dir, "csv_lines").schema)


def stream_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed sales files into bronze sales, run twice from the same
    checkpoint; one registry row per file."""
    store = _seeded_store(spark, data_dir)
    ingest = SalesFileIngest(store, f"{store.location}/checkpoint")
    for _ in range(2):
        ingest.run_available(_sales_stream(spark, data_dir))
    return ingest.registry().select("file_name", "accepted", "rows_appended")


def _built_sales_store(spark: SparkSession, data_dir: str, load_files: bool = False) -> LayerStore:
    """A fresh store with bronze sales, and silver and gold sales built from them."""
    store, at = _seeded_store(spark, data_dir), datetime.now()
    if load_files:
        loads.load_sales_files(store, read_input(spark, data_dir, "csv_lines"), at)
    refresh.write_silver_sales(store, at)
    refresh.write_gold(store, "gold_sales_by_month", gold.sales_by_month(store.table("silver_sales")), at)
    refresh.write_gold(store, "gold_sales_by_product", gold.sales_by_product(store.table("silver_sales")), at)
    return store


def live_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep silver and gold sales current while sales files land; the monthly figures that are new or restated."""
    store = _built_sales_store(spark, data_dir)
    before = store.table("gold_sales_by_month")
    ingest = SalesFileIngest(store, f"{store.location}/checkpoint", live=True)
    ingest.run_available(_sales_stream(spark, data_dir))
    return upkeep.monthly_changes(before, store.table("gold_sales_by_month"))


def withdraw_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the loaded sales files that hold a negative price back out; the monthly figures that vanished or changed."""
    store, at = _built_sales_store(spark, data_dir, load_files=True), datetime.now()
    before = store.table("gold_sales_by_month")
    faulty = store.rows("sales").where("origin is not null and unit_price < 0").select(F.col("origin").alias("file_name"))
    touched = upkeep.withdraw_files(store, faulty, at)
    for table in ("gold_sales_by_month", "gold_sales_by_product"):
        upkeep.refresh_groups(store, table, touched, at)
    return upkeep.monthly_changes(before, store.table("gold_sales_by_month"))


def refresh_pushed_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pushed feedback, then load map and feedback files and rebuild silver and gold feedback;
    feedback and pushed rows per campaign and product.

    While clean feedback lacks a campaign id, the gold table refuses its rows and the step is logged as FAILED.
    """
    store, at = _seeded_store(spark, data_dir), datetime.now()
    FeedbackIngest(store, f"{store.location}/checkpoint").run_available(_push_stream(spark, data_dir))
    loads.load_campaign_files(store, read_input(spark, data_dir, "csv_lines"), at)
    loads.load_feedback_files(store, read_input(spark, data_dir, "feedback_files"), at)
    build_layer_table(store, "silver_feedback", lambda: refresh.write_silver_feedback(store, scorer(spark, data_dir), at))
    refresh.run_step(store, "gold", "gold_feedback_by_campaign", lambda: refresh.write_gold_feedback(store, at), at)
    return refresh.pushed_share(store)


def refresh_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole refresh twice over the same landed files: rows and digest of every table after each run."""
    store, comments, runs = _seeded_store(spark, data_dir), scorer(spark, data_dir), []
    for _ in range(2):
        refresh.refresh_all(store, read_input(spark, data_dir, "csv_lines"), read_input(spark, data_dir, "feedback_files"), comments)
        runs.append(refresh.digests(store).collect())
    return spark.createDataFrame(refresh.compare_runs(runs), "run int, table_name string, row_count bigint, value_checksum string, unchanged boolean")


def list_file_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every defect that keeps a landed file out of bronze; each such file gets a FAILED row in a fresh store's run log."""
    store, started = _seeded_store(spark, data_dir), datetime.now()
    found = defects.file_defects(read_input(spark, data_dir, "csv_lines"), read_input(spark, data_dir, "feedback_files"))
    loads.log_rejections(store, defects.verdicts(found), started)
    return found


def archive_feedback_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive accepted pushed feedback as one new JSON array file per receipt day."""
    posts = read_input(spark, data_dir, "feedback_posts")
    _, records = feedback_jobs.pushed_records(posts)
    counts = archive.archive_feedback(records, fresh_location(spark, "feedback-archive"))
    return counts.select("archive_date", "record_count")


def learn_language_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn language profiles from labelled documents; predict held-out ones."""
    training, held_out = language_profiles.held_out_split(read_input(spark, data_dir, "documents"))
    return language_profiles.LanguageProfiles(training).predict(held_out)


# ---------------------------------------------------------------- column functions and log


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze sales text with U+0020 spaces trimmed from both ends (tabs stay)."""
    sales = read_input(spark, data_dir, "sale_entries")
    return sales.select("id", *[F.trim(c).alias(c) for c in ("username", "country", "product")])


def recompute_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """quantity x unit_price to cents, halves away from zero, for every bronze sale."""
    sales = read_input(spark, data_dir, "sale_entries")
    return sales.select("id", "quantity", "unit_price",
                        money.line_amount(F.col("quantity"), F.col("unit_price")).alias("total_amount_calc"))


def amount_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """|stated total - quantity x unit_price| to cents for every bronze sale."""
    sales = read_input(spark, data_dir, "sale_entries")
    return sales.select("id", money.amount_gap(F.col("total_amount"), F.col("quantity"), F.col("unit_price"))
                        .alias("amount_discrepancy"))


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer year and month of every bronze sale date."""
    return read_input(spark, data_dir, "sale_entries").select("id", *money.year_month_columns("sale_date"))


def iso_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback dates and receipt times of pushed records rendered as ISO text."""
    _, records = feedback_jobs.pushed_records(read_input(spark, data_dir, "feedback_posts"))
    return records.select("post_id", "position", dates.iso_date(F.col("feedback_date")).alias("feedback_date"),
                          dates.iso_timestamp(F.col("received_at")).alias("received_at"))


def filter_unscored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean feedback rows still waiting for a score: source_id and comment."""
    silver = _unscored_feedback(spark, data_dir)
    return silver.filter(F.col("sentiment_score").isNull() & F.col("comment").isNotNull()) \
        .select("source_id", "comment")


def filter_optional_equals(spark: SparkSession, data_dir: str, country: str | None = "France",
                           product: str | None = None) -> DataFrame:
    """Monthly aggregates matching optional exact country and product filters."""
    return clean.optional_equals(sales_by_month(spark, data_dir), {"country": country, "product": product})


def append_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log after loading every routed file into a fresh store: one row per
    file with new increasing ids after the logged history."""
    store = _seeded_store(spark, data_dir)
    store.append("ingestion_log", read_input(spark, data_dir, "load_runs"))
    at = datetime.now()
    lines = read_input(spark, data_dir, "csv_lines")
    loads.load_sales_files(store, lines, at)
    loads.load_campaign_files(store, lines, at)
    loads.load_feedback_files(store, read_input(spark, data_dir, "feedback_files"), at)
    history = merge.max_id(read_input(spark, data_dir, "load_runs"))
    return store.table("ingestion_log").filter(F.col("id") > history) \
        .select("id", "file_name", "table_name", "rows_inserted", "rows_updated", "rows_skipped", "status")


def audit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales written to a store, each row stamped with the run's time."""
    store = _seeded_store(spark, data_dir)
    refresh.write_silver_sales(store, datetime.now())
    return store.table("silver_sales").select("source_id", "transformed_at")


def archive_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day archive read back: each file's day folder, base name and records."""
    posts = read_input(spark, data_dir, "feedback_posts")
    _, records = feedback_jobs.pushed_records(posts)
    path = fresh_location(spark, "feedback-archive")
    archive.archive_feedback(records, path)
    back = feedback_json.read_feedback_json(archive.read_archive(spark, path))
    day = F.regexp_extract("file_name", r"archive_date=([0-9-]+)/", 1).cast("date")
    return back.groupBy(day.alias("archive_date"), archive.file_basename(F.col("file_name")).alias("file_name")) \
        .agg(F.count(F.lit(1)).alias("records"))


def monthly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly feedback volume, mean score and label counts per product."""
    return reports.monthly_sentiment_trend(silver_feedback(spark, data_dir))


def buyer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-buyer transactions, revenue, quantity, first and last sale and active months."""
    return reports.buyer_activity(_silver_sales(spark, data_dir))


# ---------------------------------------------------------------- questions across the layers


def find_split_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries and products whose revenue is split over spellings that differ in case or outer spaces."""
    return insights.split_names(_silver_sales(spark, data_dir))


def find_lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of customer comments that the lexicon and the language lists lack."""
    return insights.lexicon_gaps(_scored_feedback(spark, data_dir, keep_lang=True), read_input(spark, data_dir, "lexicon_terms"),
                                 read_input(spark, data_dir, "language_terms"))


def find_stale_gold_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which dashboards showed outdated figures because a build step had failed."""
    return insights.stale_gold_periods(read_input(spark, data_dir, "load_runs"))


def find_products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that customers buy together more often than chance."""
    return insights.bought_together(_silver_sales(spark, data_dir))


def attribute_feedback_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign product that each customer bought before giving feedback."""
    return insights.attribute_to_purchases(_unscored_feedback(spark, data_dir), read_input(spark, data_dir, "campaign_links"),
                                           _silver_sales(spark, data_dir))


def compare_spending_after_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending in the 90 days before and after feedback, per campaign and sentiment."""
    return insights.spending_after_feedback(silver_feedback(spark, data_dir), _silver_sales(spark, data_dir))

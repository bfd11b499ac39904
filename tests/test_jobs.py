"""Loads, refresh, pages, streams and the archive over the sample tables."""

import pytest
from conftest import duck, rows, same_rows

from tillcraft import jobs
from tillcraft.operators import clean
from tillcraft.operators.paging import check_page
from tillcraft.sources import routing


@pytest.mark.parametrize("query, sql", [
    (jobs.one_product_per_feedback, clean.ONE_PRODUCT_SQL),
    (jobs.enrich_feedback_product, clean.ENRICH_SQL),
    (jobs.filter_valid_feedback, clean.VALID_FEEDBACK_SQL),
    (jobs.route_files, routing.ROUTE_FILES_SQL),
])
def test_matches_duckdb_statement(spark, sf001, query, sql):
    assert same_rows(rows(query(spark, sf001)), duck(sf001, sql))


def test_pages_are_bounded(spark, sf001):
    for bad in ((501, 0), (0, 0), (10, -1)):
        with pytest.raises(ValueError):
            check_page(*bad)
    page = jobs.page_sales(spark, sf001, limit=500, offset=1000).collect()
    ids = [r[0] for r in duck(sf001, "SELECT id FROM sale_entries ORDER BY id LIMIT 500 OFFSET 1000")]
    assert [r["id"] for r in page] == ids and [r["position"] for r in page] == list(range(1, 501))


def test_rank_positions_follow_the_order(spark, sf001):
    ranked = sorted(jobs.rank_campaigns(spark, sf001).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in ranked] == list(range(1, len(ranked) + 1))
    counts = [r["feedback_count"] for r in ranked]
    assert counts == sorted(counts, reverse=True)


def test_map_load_counts_add_up(spark, sf001):
    log = jobs.load_campaign_files(spark, sf001).collect()
    outcomes = {r["file_name"]: r for r in jobs.reject_bad_files(spark, sf001).collect()}
    for r in log:
        if r["status"] == "SUCCESS":
            assert r["rows_inserted"] + r["rows_skipped"] == outcomes[r["file_name"]]["data_rows"]


def test_refresh_steps_and_rerun(spark, sf0001):
    log = {(r["file_name"], r["table_name"]): r["status"] for r in jobs.refresh_all(spark, sf0001).collect()}
    assert log[("silver", "silver_sales")] == "SUCCESS"
    assert log[("gold", "gold_sales_by_month")] == "SUCCESS"
    from pyspark.sql import functions as F
    from tillcraft.config import read_input
    feedback = read_input(spark, sf0001, "feedback_entries")
    orphans = feedback.filter(F.col("campaign_id").isNull() & F.col("username").isNotNull()
                              & F.coalesce(F.col("comment") != "", F.lit(False))).count()
    assert log[("gold", "gold_feedback_by_campaign")] == ("FAILED" if orphans else "SUCCESS")


def test_streams_restart_without_duplicates(spark, sf0001):
    stored = jobs.stream_feedback_ingest(spark, sf0001)
    assert stored.count() == stored.select("post_id", "position").distinct().count()
    report = jobs.receive_feedback_posts(spark, sf0001)
    assert stored.count() == report.agg({"records_stored": "sum"}).first()[0]
    files = {r["file_name"]: (r["accepted"], r["rows_appended"]) for r in jobs.stream_sales_files(spark, sf0001).collect()}
    outcomes = {r["file_name"]: (r["accepted"], r["data_rows"]) for r in jobs.reject_bad_files(spark, sf0001).collect()
                if r["kind"] == "sales"}
    assert files == outcomes


def test_archive_reads_back_exactly(spark, sf0001):
    from tillcraft.config import fresh_location, read_input
    from tillcraft.plans.feedback_jobs import pushed_records
    from tillcraft.sources import archive, feedback_json
    _, records = pushed_records(read_input(spark, sf0001, "feedback_posts"))
    path = fresh_location(spark, "archive-test")
    archive.archive_feedback(records, path)
    back = feedback_json.read_feedback_json(archive.read_archive(spark, path))
    cols = ["username", "feedback_date", "campaign_id", "comment"]
    assert same_rows(rows(back.select(*cols)), rows(records.select(*cols)))


def test_roundtrip_keeps_values(spark, sf0001):
    back = jobs.table_roundtrip(spark, sf0001).drop("year", "month")
    assert same_rows(rows(back), rows(jobs.silver_sales(spark, sf0001)))


def test_second_refresh_leaves_sales_silver_and_gold_unchanged(spark, sf0001):
    from tillcraft.config import read_input
    from tillcraft.plans import refresh
    store = jobs._seeded_store(spark, sf0001)
    lines, files = read_input(spark, sf0001, "csv_lines"), read_input(spark, sf0001, "feedback_files")
    scorer = jobs.scorer(spark, sf0001)
    tables = ["silver_sales", "gold_sales_by_month", "gold_sales_by_product"]

    def snapshot():
        out = {}
        for t in tables:
            df = store.table(t)
            drop = [c for c in ("id", "transformed_at", "aggregated_at") if c in df.columns]
            out[t] = rows(df.drop(*drop))
        return out

    def scores():
        return {r[0]: (r[1], r[2]) for r in
                store.table("silver_feedback").select("source_id", "sentiment_score", "comment").collect()}

    refresh.refresh_all(store, lines, files, scorer).collect()
    sales_before = store.table("sales").count()
    first, first_scores = snapshot(), scores()
    refresh.refresh_all(store, lines, files, scorer).collect()
    second, second_scores = snapshot(), scores()
    assert store.table("sales").count() > sales_before
    for t in tables:
        assert same_rows(first[t], second[t]), t
    # Records with a null key part are inserted again; every other row keeps its score.
    assert all(second_scores[k] == v for k, v in first_scores.items())


def test_replayed_stream_batch_adds_nothing(spark, sf0001):
    from tillcraft.config import fresh_location, read_input
    from tillcraft.streaming.feedback_ingest import FeedbackIngest
    ingest = FeedbackIngest(jobs._seeded_store(spark, sf0001), fresh_location(spark, "replay-test"))
    posts = read_input(spark, sf0001, "feedback_posts")
    ingest.process(posts, 0)
    once = ingest.stored().count()
    ingest.process(posts, 0)
    assert ingest.stored().count() == once > 0


def test_sentiment_trend_adds_up_to_silver(spark, sf001):
    trend = jobs.monthly_sentiment_trend(spark, sf001)
    assert trend.agg({"feedback_count": "sum"}).first()[0] == jobs.silver_feedback(spark, sf001).count()


def test_stream_over_two_landed_files_matches_batch_receipt(spark, sf0001):
    from pyspark.sql import functions as F

    from tillcraft.config import fresh_location, read_input
    from tillcraft.plans.feedback_jobs import receive_feedback_posts
    from tillcraft.streaming.feedback_ingest import FeedbackIngest, landed_stream
    posts = read_input(spark, sf0001, "feedback_posts")
    times = sorted(r[0] for r in posts.select("received_at").collect())
    middle = times[len(times) // 2]
    landing = fresh_location(spark, "landing")
    bronze = read_input(spark, sf0001, "feedback_entries")
    ingest = FeedbackIngest(jobs._seeded_store(spark, sf0001), fresh_location(spark, "two-batches"))
    # The earlier half lands first and is ingested; the later half lands afterwards.
    for half in (F.col("received_at") <= middle, F.col("received_at") > middle):
        posts.filter(half).coalesce(1).write.mode("append").parquet(landing)
        ingest.run_available(landed_stream(spark, landing, "*.parquet", posts.schema))
    _, stored = receive_feedback_posts(bronze, posts)
    cols = ["post_id", "position", "username", "feedback_date", "campaign_id", "comment"]
    assert same_rows(rows(ingest.stored().select(*cols)), rows(stored.select(*cols)))


def test_roundtrip_month_filter_reads_that_month(spark, sf0001):
    from pyspark.sql import functions as F
    back = jobs.table_roundtrip(spark, sf0001)
    one = back.filter((F.col("year") == 2025) & (F.col("month") == 3)).drop("year", "month")
    silver = jobs.silver_sales(spark, sf0001)
    want = silver.filter((F.year("sale_date") == 2025) & (F.month("sale_date") == 3))
    assert one.count() > 0 and same_rows(rows(one), rows(want))


def test_backfill_by_day_ends_like_one_ordered_load(spark, sf0001):
    from pyspark.sql import functions as F

    from tillcraft.config import read_input
    from tillcraft.plans import feedback_jobs
    from tillcraft.sources import feedback_json
    files = read_input(spark, sf0001, "feedback_files")
    store = jobs._seeded_store(spark, sf0001)
    report = feedback_jobs.backfill_by_landing_day(store, files, jobs.scorer(spark, sf0001)).collect()
    assert sum(r["files"] for r in report) == files.count()

    model = {}
    loose = []
    for r in read_input(spark, sf0001, "feedback_entries").collect():
        key = (r["username"], r["campaign_id"], r["feedback_date"])
        if None in key:
            loose.append(r["comment"])
        else:
            model[key] = r["comment"]
    landed = {r["file_name"]: r["day"] for r in files.select("file_name", F.to_date("landed_at").alias("day")).collect()}
    records = feedback_json.read_feedback_json(files).collect()
    for r in sorted(records, key=lambda r: (landed[r["file_name"]], r["file_name"], r["position"])):
        key = (r["username"], r["campaign_id"], r["feedback_date"])
        if None in key:
            loose.append(r["comment"])
        else:
            model[key] = r["comment"]
    final = store.table("feedback").collect()
    got_keyed = {(r["username"], r["campaign_id"], r["feedback_date"]): r["comment"] for r in final
                 if None not in (r["username"], r["campaign_id"], r["feedback_date"])}
    got_loose = sorted((r["comment"] or "") for r in final
                       if None in (r["username"], r["campaign_id"], r["feedback_date"]))
    assert got_keyed == model
    assert got_loose == sorted(c or "" for c in loose)


def test_backfill_takes_a_day_without_records(spark, sf0001):
    from datetime import date, datetime

    from tillcraft.plans import feedback_jobs
    # Made up for the test: a whole file, and the next day a cut and an empty one.
    whole = '[{"username": "new", "feedback_date": "2024-01-02", "campaign_id": "new", "comment": "good"}]'
    files = spark.createDataFrame([("feedback_1.json", datetime(2024, 1, 1), whole), ("feedback_2.json", datetime(2024, 1, 2), "[{"),
                                   ("feedback_3.json", datetime(2024, 1, 2), "[]")], "file_name string, landed_at timestamp_ntz, body string")
    report = feedback_jobs.backfill_by_landing_day(jobs._seeded_store(spark, sf0001), files, jobs.scorer(spark, sf0001))
    first, second = sorted(tuple(r) for r in report.collect())
    assert first[:-1] == (date(2024, 1, 1), 1, 0, 1, 0)
    assert second == (date(2024, 1, 2), 2, 1, 0, 0, first[-1])


def test_only_missing_scores_are_filled_in_one_pass(spark, sf0001):
    from tillcraft.plans import refresh
    silver = spark.createDataFrame([(1, "good", None, None), (2, "good", "0.1", "old"), (3, None, None, None)],
                                   "source_id int, comment string, sentiment_score string, sentiment_label string")
    filled = refresh.with_missing_scores(silver, jobs.scorer(spark, sf0001))
    got = {r["source_id"]: (r["comment"], r["sentiment_label"]) for r in filled.collect()}
    assert got == {1: ("good", "positive"), 2: ("good", "old"), 3: (None, None)}
    assert filled.columns == silver.columns

"""Build and merge steps write their layer tables: rows, ids, stamps and log rows."""

from datetime import datetime

from conftest import duck, rows, same_rows
from pyspark.sql import functions as F

from tillcraft import jobs
from tillcraft.plans import feedback_jobs, gold, loads, refresh, silver_sales
from tillcraft.sources.store import LayerStore


def test_builds_match_their_statements(spark, sf001):
    assert same_rows(rows(jobs.write_silver_sales(spark, sf001)), duck(sf001, silver_sales.SILVER_SALES_SQL))
    assert same_rows(rows(jobs.write_gold_sales_by_month(spark, sf001)), duck(sf001, gold.SALES_BY_MONTH_SQL))
    assert same_rows(rows(jobs.write_gold_sales_by_product(spark, sf001)), duck(sf001, gold.SALES_BY_PRODUCT_SQL))


def test_feedback_build_writes_the_scored_rows(spark, sf0001):
    assert same_rows(rows(jobs.write_silver_feedback(spark, sf0001)), rows(jobs.silver_feedback(spark, sf0001)))


def test_missing_campaign_id_refuses_the_gold_write(spark):
    store = LayerStore(spark)
    store.declare()
    at = datetime(2026, 1, 2)

    def build(feedback):
        store.replace("silver_feedback", spark.createDataFrame(
            feedback, "id bigint, source_id bigint, username string, campaign_id string, sentiment_score double"))
        refresh.run_step(store, "gold", "gold_feedback_by_campaign", lambda: refresh.write_gold_feedback(store, at), at)
        return {(r["campaign_id"], r["feedback_count"]) for r in store.table("gold_feedback_by_campaign").collect()}

    assert build([(1, 1, "ann", "C1", 0.5), (2, 2, "bob", "C1", None)]) == {("C1", 2)}
    assert build([(1, 1, "ann", "C2", 0.5), (2, 2, "bob", None, 0.1)]) == {("C1", 2)}
    log = store.table("ingestion_log").orderBy("id").collect()
    assert [(r["status"], r["rows_inserted"]) for r in log] == [("SUCCESS", 1), ("FAILED", 0)]
    assert "campaign_id" in log[1]["error_message"]


def test_merge_stamps_only_changed_rows(spark):
    store = LayerStore(spark)
    columns = "product string, total_revenue double, total_quantity bigint, avg_unit_price double, num_transactions bigint"
    before, now = datetime(2026, 1, 1), datetime(2026, 2, 1)
    store.adopt("gold_sales_by_product", spark.createDataFrame([("a", 1.0, 1, 1.0, 1), ("b", 2.0, 1, 2.0, 1)], columns)
                .withColumn("aggregated_at", F.lit(before).cast("timestamp_ntz")))
    fresh = spark.createDataFrame([("b", 9.0, 3, 3.0, 2), ("c", 4.0, 1, 4.0, 1)], columns)
    store.replace("gold_sales_by_product", refresh.merged_rows(store, "gold_sales_by_product", fresh, now))
    got = {r["product"]: (float(r["total_revenue"]), r["aggregated_at"]) for r in store.table("gold_sales_by_product").collect()}
    assert got == {"a": (1.0, before), "b": (9.0, now), "c": (4.0, now)}


def test_append_writes_only_new_rows(spark, sf0001):
    store = jobs._seeded_store(spark, sf0001)
    before = store.table("campaign_product").count()
    store.append("campaign_product", spark.createDataFrame([(10**9, "C", "p")], "id bigint, campaign_id string, product string"))
    assert store.table("campaign_product").count() == before + 1
    assert spark.table(store.qualified("campaign_product")).count() == 1


def test_rejected_files_are_logged_with_their_reason(spark):
    store = LayerStore(spark)
    store.declare()
    verdicts = spark.createDataFrame(
        [("a.csv", "sales", True, None), ("b.csv", "sales", False, "invalid quantity"), ("c.json", "feedback", False, "no array")],
        "file_name string, kind string, accepted boolean, reason string")
    loads.log_rejections(store, verdicts, datetime.now())
    log = store.table("ingestion_log").orderBy("id").collect()
    assert [(r["file_name"], r["table_name"], r["status"], r["rows_inserted"], r["error_message"]) for r in log] == [
        ("b.csv", "sales", "FAILED", 0, "rejected: invalid quantity"),
        ("c.json", "feedback", "FAILED", 0, "rejected: no array")]


def test_pushed_records_are_numbered_in_order_of_arrival(spark):
    at = datetime(2025, 1, 1)
    records = spark.createDataFrame([(at, 7, 1), (at, 7, 0), (datetime(2024, 1, 1), 9, 0), (at, 3, 0)],
                                    "received_at timestamp_ntz, post_id bigint, position int")
    numbered = feedback_jobs.numbered_by_arrival(records, 100).orderBy("id").collect()
    assert [(r["id"], r["post_id"], r["position"]) for r in numbered] == [(101, 9, 0), (102, 3, 0), (103, 7, 0), (104, 7, 1)]

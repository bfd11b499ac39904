"""Layer tables in parts: refused writes, small upserts, and pushed rows that a refresh keeps."""

import os
from datetime import date, datetime

import pytest
from conftest import rows
from pyspark.sql import functions as F

from tillcraft import jobs
from tillcraft.config import fresh_location, read_input
from tillcraft.plans import loads, refresh
from tillcraft.sources.store import LayerStore, RuleBroken
from tillcraft.streaming.feedback_ingest import FeedbackIngest

SILVER = "id bigint, source_id bigint, username string, comment string"
FILE = '[{{"username": "{}", "feedback_date": "2025-01-02", "campaign_id": "{}", "comment": "{}"}}]'


def location(store, table):
    described = store.spark.sql(f"DESCRIBE FORMATTED {store.qualified(table)}").where("col_name = 'Location'")
    return described.first()["data_type"].replace("file:", "")


def files_of(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_a_bad_write_leaves_the_table_as_it_was(spark):
    store = LayerStore(spark)
    store.declare()
    store.replace("silver_feedback", spark.createDataFrame([(1, 1, "ann", "a")], SILVER))
    for bad, rule in (([(1, 1, "ann", "b"), (2, 1, "bob", "c")], "unique"), ([(1, 1, None, "b")], "not_null:username")):
        for write in (store.replace, lambda t, df: store.append(t, df.withColumn("source_id", F.col("source_id") + 7)) if rule != "unique" else store.append(t, df)):
            with pytest.raises(RuleBroken) as refused:
                write("silver_feedback", spark.createDataFrame(bad, SILVER))
            assert refused.value.violations[rule] >= 1
            assert rows(store.table("silver_feedback").select("source_id", "username", "comment")) == [(1, "ann", "a")]
    assert store.append("silver_feedback", spark.createDataFrame([(2, 2, "bob", "b")], SILVER)) == 1
    with pytest.raises(RuleBroken):
        store.append("silver_feedback", spark.createDataFrame([(2, 2, "eve", "x")], SILVER))


def test_a_part_written_twice_counts_once(spark):
    store = LayerStore(spark)
    store.declare()
    row = spark.createDataFrame([(1, "ann")], "id bigint, username string")
    for _ in range(2):
        store.append("sales", row, "stream-0")
        store.append("sales", row.withColumn("id", F.lit(2)), "stream-1")
    assert sorted(r["id"] for r in store.table("sales").collect()) == [1, 2]


def test_a_small_upsert_rewrites_only_its_parts(spark, sf0001):
    """The landed file is made up; it replaces one comment and adds one row."""
    store = LayerStore(spark, buckets=8)
    store.declare()
    old = read_input(spark, sf0001, "feedback_entries")
    store.replace("feedback", old)
    known = old.where("username is not null and campaign_id is not null and feedback_date = '2025-01-02'").first() or old.first()
    before = files_of(location(store, "feedback"))
    body = FILE.format("new_user", "C1", "hello")
    loads.load_feedback_files(store, spark.createDataFrame([("a.json", body)], "file_name string, body string"), datetime.now())
    after = files_of(location(store, "feedback"))
    assert 0 < len(before - after) <= len(before) / 4 and known
    assert store.table("feedback").count() == old.count() + 1
    assert store.table("feedback").where("username = 'new_user'").first()["id"] > old.agg({"id": "max"}).first()[0]


def pushes(*records):
    return [(n, datetime(2025, month, 1), FILE.format(*values)) for n, (month, values) in enumerate(records, 1)]


def test_pushed_rows_keep_their_mark_when_a_file_replaces_the_comment(spark):
    store = LayerStore(spark)
    store.declare()
    posts = spark.createDataFrame(pushes((1, ("ann", "C1", "first")), (2, ("bob", "C1", "ok"))), "post_id bigint, received_at timestamp_ntz, body string")
    FeedbackIngest(store, fresh_location(spark, "pushes")).process(posts, 0)
    files = spark.createDataFrame([("a.json", FILE.format("ann", "C1", "second")), ("b.json", FILE.format("cat", "C1", "x"))], "file_name string, body string")
    loads.load_feedback_files(store, files, datetime.now())
    got = {r["username"]: (r["comment"], r["origin"]) for r in store.rows("feedback").collect()}
    assert got == {"ann": ("second", "push/1/1/1"), "bob": ("ok", "push/1/2/1"), "cat": ("x", "b.json")}
    silver = store.table("feedback").select(F.col("id").alias("source_id"), "*").withColumn("product", F.lit("Tea"))
    store.replace("silver_feedback", silver)
    assert [tuple(r)[:4] for r in refresh.pushed_share(store).collect()] == [("C1", "Tea", 3, 2)]


def test_the_latest_quarter_of_a_backlog_wins(spark):
    store = LayerStore(spark)
    store.declare()
    posts = spark.createDataFrame(pushes((1, ("ann", "C1", "january")), (8, ("ann", "C1", "august")), (7, ("ann", "C1", "july")), (2, ("bob", "C1", "february"))),
                                  "post_id bigint, received_at timestamp_ntz, body string")
    ingest = FeedbackIngest(store, fresh_location(spark, "backlog"))
    for _ in range(2):
        ingest.run_backlog(posts)
        assert sorted(tuple(r)[1:] for r in ingest.stored().collect()) == [
            (1, 3, 1, "ann", date(2025, 1, 2), "C1", "july"), (2, 4, 1, "bob", date(2025, 1, 2), "C1", "february")]


def test_digests_tell_tables_apart(spark):
    def digest(values):
        return tuple(refresh.table_digest(spark.createDataFrame(values, "id bigint, a string, b string").repartition(3)).first())
    base = [(1, "x", None), (2, None, "x"), (3, "x", None)]
    assert digest(base) == digest([(9, None, "x"), (7, "x", None), (8, "x", None)])
    assert len({digest(base), digest(base[:2]), digest([(1, None, "x"), (2, None, "x"), (3, "x", None)]), digest([(1, "x", None)] * 3), digest([])}) == 5


def test_a_rerun_changes_what_it_should(spark, sf0001):
    got = {(r["run"], r["table_name"]): r for r in jobs.refresh_rerun(spark, sf0001).collect()}
    assert all(got[1, t]["unchanged"] is None for _, t in got)
    assert all(got[2, t]["unchanged"] for t in ("silver_sales", "gold_sales_by_month", "gold_sales_by_product"))
    given = read_input(spark, sf0001, "sale_entries").count()
    assert got[2, "sales"]["row_count"] - got[1, "sales"]["row_count"] == got[1, "sales"]["row_count"] - given > 0
    assert got[2, "ingestion_log"]["row_count"] == 2 * got[1, "ingestion_log"]["row_count"]

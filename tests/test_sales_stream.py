"""Sales files that land in parts, batches that are replayed, and layers that follow the stream."""

import pytest
from conftest import rows, same_rows
from pyspark.sql import functions as F

from tillcraft import jobs
from tillcraft.config import fresh_location, read_input
from tillcraft.plans import gold, silver_sales
from tillcraft.sources import csv_files
from tillcraft.streaming.feedback_ingest import landed_stream
from tillcraft.streaming.sales_files import SalesFileIngest

HEADER = ",".join(csv_files.SALES_COLUMNS)


def run(spark, ingest, batches):
    """Land each batch of lines and ingest it."""
    landing = fresh_location(spark, "landing")
    for batch in batches:
        batch.coalesce(1).write.mode("append").parquet(landing)
        ingest.run_available(landed_stream(spark, landing, "*.parquet", batch.schema))


def assert_layers_follow(store):
    """Silver and gold equal a full rebuild from the current bronze."""
    silver = silver_sales.build_silver_sales(store.table("sales"))
    assert same_rows(rows(store.table("silver_sales").select(*silver.columns)), rows(silver))
    for table, build in (("gold_sales_by_month", gold.sales_by_month), ("gold_sales_by_product", gold.sales_by_product)):
        fresh = build(silver)
        assert same_rows(rows(store.table(table).select(*fresh.columns)), rows(fresh)), table


def test_files_landing_in_parts_keep_all_rows(spark, sf0001):
    lines, bronze = read_input(spark, sf0001, "csv_lines"), read_input(spark, sf0001, "sale_entries")
    store = jobs._seeded_store(spark, sf0001)
    ingest = SalesFileIngest(store, fresh_location(spark, "sales-parts"))
    # The odd lines of every file land first, the even ones later.
    run(spark, ingest, [lines.filter(F.col("line_no") % 2 == part) for part in (1, 0)])
    first_ids = {r["id"] for r in ingest.sales().collect()}
    ingest.process(lines.filter(F.col("line_no") % 2 == 0), 1)  # replayed
    want = csv_files.read_sales_csv(lines)
    got = ingest.sales()
    columns = csv_files.SALES_COLUMNS
    assert want.count() > 0 and same_rows(rows(got.select("origin", *columns)), rows(want.select("file_name", *columns)))
    assert {r["id"] for r in got.collect()} == first_ids and len(first_ids) == want.count()
    assert store.table("sales").count() == bronze.count() + want.count()
    assert {r["file_name"]: r["rows_appended"] for r in ingest.registry().collect() if r["accepted"]} == {
        r["file_name"]: r["count"] for r in want.groupBy("file_name").count().collect()}


@pytest.mark.parametrize("share", [1, 3])
def test_silver_and_gold_follow_the_stream(spark, sf0001, share):
    """Whole files in one batch or several, the last one replayed."""
    lines = read_input(spark, sf0001, "csv_lines")
    store = jobs._built_sales_store(spark, sf0001)
    before = rows(store.table("gold_sales_by_month").drop("id", "aggregated_at"))
    ingest = SalesFileIngest(store, fresh_location(spark, "live"), live=True)
    batches = [lines.filter(F.pmod(F.xxhash64("file_name"), F.lit(share)) == n) for n in range(share)]
    run(spark, ingest, batches)
    assert_layers_follow(store)
    log = store.table("ingestion_log").count()
    ingest.process(batches[-1], share - 1)
    assert_layers_follow(store)
    assert store.table("ingestion_log").count() == log
    assert rows(store.table("gold_sales_by_month").drop("id", "aggregated_at")) != before


def test_a_file_that_turns_out_bad_takes_its_rows_back(spark):
    """Made-up files: a repeat of one of their rows takes the place of the withdrawn one."""
    store = jobs.LayerStore(spark)
    store.declare()
    ingest = SalesFileIngest(store, fresh_location(spark, "spoilt"), live=True)
    schema = "file_name string, line_no int, line string"
    first = [("sales_a.csv", 1, HEADER), ("sales_a.csv", 2, "ann,2025-01-02,FR,tea,2,1.5,3"), ("sales_a.csv", 3, "bob,2025-02-02,FR,tea,1,1.5,1.5"),
             ("sales_b.csv", 1, HEADER), ("sales_b.csv", 2, "ann,2025-01-02,FR,tea,2,1.5,9")]
    run(spark, ingest, [spark.createDataFrame(first, schema)])
    assert {r["total_amount_raw"] for r in store.table("silver_sales").collect()} == {3, 1.5}
    second = [("sales_a.csv", 4, "cat,2025-13-40,FR,tea,1,1,1"), ("sales_b.csv", 3, "dan,2025-01-05,FR,jam,1,2,2")]
    late = spark.createDataFrame(second, schema)
    ingest.process(late, 1)
    for _ in range(2):
        assert {r["total_amount_raw"] for r in store.table("silver_sales").collect()} == {9, 2}
        assert_layers_follow(store)
        ingest.process(late, 1)
    assert {r["file_name"]: r["accepted"] for r in ingest.registry().collect()} == {"sales_a.csv": False, "sales_b.csv": True}


def test_monthly_changes_of_the_live_refresh(spark, sf0001):
    changes = jobs.live_sales_refresh(spark, sf0001).collect()
    both = read_input(spark, sf0001, "sale_entries").unionByName(
        csv_files.read_sales_csv(read_input(spark, sf0001, "csv_lines")).withColumn("id", F.monotonically_increasing_id() + 10**12)
        .select("id", *csv_files.SALES_COLUMNS))
    old, new = ({tuple(r)[:4]: tuple(r)[4:] for r in gold.sales_by_month(silver_sales.build_silver_sales(s)).collect()}
                for s in (read_input(spark, sf0001, "sale_entries"), both))
    assert {(r["year"], r["month"], r["country"], r["product"]): r["change"] for r in changes} == {
        k: "restated" if k in old else "new" for k in new if old.get(k) != new[k]}
    for r in changes:
        key = (r["year"], r["month"], r["country"], r["product"])
        assert (r["new_revenue"], r["new_quantity"], r["new_transactions"]) == (new[key][0], new[key][1], new[key][3])
        assert r["old_revenue"] == (old[key][0] if key in old else None)

"""Values of pages, reports, loads and table jobs, worked out again in plain Python."""

import json
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from conftest import duck, rows, same_rows
from pyspark.sql import functions as F

from tillcraft import jobs
from tillcraft.config import read_input
from tillcraft.functions.dates import iso_date, iso_timestamp
from tillcraft.operators import merge
from tillcraft.plans import gold, silver_sales
from tillcraft.sources import csv_files


def grouped(silver, *key):
    """(rows, mean score, positive, neutral, negative) per group of scored feedback."""
    groups = {}
    for r in silver:
        groups.setdefault(tuple(r[k] for k in key), []).append(r)
    out = {}
    for group, members in groups.items():
        scores = [r["sentiment_score"] for r in members if r["sentiment_score"] is not None]
        mean = (sum(scores) / len(scores)).quantize(Decimal("1e-8"), ROUND_HALF_UP) if scores else None
        out[group] = (len(members), mean, *(sum(r["sentiment_label"] == x for r in members) for x in ("positive", "neutral", "negative")))
    return out


def test_feedback_reports(spark, sf001):
    silver = jobs._scored_feedback(spark, sf001, keep_lang=True).collect()
    assert {(r["campaign_id"], r["product"]): tuple(r)[2:] for r in jobs.feedback_by_campaign(spark, sf001).collect()} == {
        k: v[:2] for k, v in grouped(silver, "campaign_id", "product").items()}
    assert {(r["product"], r["lang"]): tuple(r)[2:] for r in jobs.comment_language_mix(spark, sf001).collect()} == {
        k: v[:2] for k, v in grouped(silver, "product", "lang").items()}
    dashboard = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.sentiment_dashboard(spark, sf001).collect()}
    assert dashboard == {("product", k): v for (k,), v in grouped(silver, "product").items()} | {
        ("campaign", k): v for (k,), v in grouped(silver, "campaign_id").items()}
    sales = {r[0]: r for r in duck(sf001, gold.SALES_BY_PRODUCT_SQL)}
    feedback = {k: v for (k,), v in grouped(silver, "product").items() if k is not None}
    assert {r["product"]: tuple(r)[1:] for r in jobs.product_scorecard(spark, sf001).collect()} == {
        p: (*((sales[p][1], sales[p][4]) if p in sales else (None, None)), *feedback.get(p, (0, None))[:2]) for p in sales.keys() | feedback.keys()}
    page = jobs.page_silver_feedback(spark, sf001, limit=7, offset=3).collect()
    assert [tuple(r)[1:3] for r in page] == [tuple(r)[:2] for r in sorted(silver, key=lambda r: r["source_id"])[3:10]]
    assert [r["position"] for r in page] == list(range(1, 8))


def test_sales_pages_and_filters(spark, sf001):
    clean = sorted(duck(sf001, silver_sales.SILVER_SALES_SQL))
    assert [tuple(r)[1:] for r in jobs.page_silver_sales(spark, sf001, limit=9, offset=4).collect()] == clean[4:13]
    months = [r for r in duck(sf001, gold.SALES_BY_MONTH_SQL) if r[2] == "France"]
    want = sorted(months, key=lambda r: (-r[0], -r[1], r[2], r[3]))
    assert [tuple(r)[1:] for r in jobs.page_sales_by_month(spark, sf001, limit=20, offset=2).collect()] == want[2:22]
    assert same_rows(rows(jobs.filter_optional_equals(spark, sf001)), months)
    one = want[0][3]
    assert same_rows(rows(jobs.filter_optional_equals(spark, sf001, country="", product=one)),
                     [r for r in duck(sf001, gold.SALES_BY_MONTH_SQL) if r[3] == one])


def test_tables_and_their_counts(spark, sf001):
    given = {t: read_input(spark, sf001, t).count() for t in ("sale_entries", "feedback_entries", "campaign_links", "load_runs")}
    declared = {r["table_name"]: (r["column_count"], r["row_count"]) for r in jobs.declare_tables(spark, sf001).collect()}
    assert declared == {"sales": (8, given["sale_entries"]), "feedback": (5, given["feedback_entries"]),
                        "campaign_product": (3, given["campaign_links"]), "ingestion_log": (10, 0), "silver_sales": (12, 0),
                        "silver_feedback": (10, 0), "gold_sales_by_month": (10, 0), "gold_sales_by_product": (7, 0),
                        "gold_feedback_by_campaign": (6, 0)}
    counts = dict(rows(jobs.layer_row_counts(spark, sf001)))
    orphans = any(r["campaign_id"] is None for r in jobs.silver_feedback(spark, sf001).collect())
    assert counts == {"sales": given["sale_entries"], "feedback": given["feedback_entries"], "campaign_product": given["campaign_links"],
                      "ingestion_log": given["load_runs"], "silver_sales": len(duck(sf001, silver_sales.SILVER_SALES_SQL)),
                      "silver_feedback": jobs.silver_feedback(spark, sf001).count(),
                      "gold_sales_by_month": len(duck(sf001, gold.SALES_BY_MONTH_SQL)),
                      "gold_sales_by_product": len(duck(sf001, gold.SALES_BY_PRODUCT_SQL)),
                      "gold_feedback_by_campaign": 0 if orphans else jobs.feedback_by_campaign(spark, sf001).count()}


def test_rows_as_json(spark, sf0001):
    given = {r["id"]: r.asDict() for r in read_input(spark, sf0001, "sale_entries").collect()}
    for r in jobs.rows_to_json(spark, sf0001).collect():
        want = given[r["id"]]
        got = json.loads(r["json"], parse_float=Decimal, parse_int=Decimal)
        assert got == want | {"sale_date": want["sale_date"] and want["sale_date"].isoformat()}


def test_campaign_files_bind_by_name(spark):
    """Made-up map files: columns in another order, quotes and padding."""
    lines = [("campaign_product_a.csv", 1, "note,product,campaign_id"), ("campaign_product_a.csv", 2, 'x,"Tea, black", C1'),
             ("campaign_product_a.csv", 3, "x,,C2"), ("campaign_product_b.csv", 1, "product"), ("campaign_product_b.csv", 2, "Tea")]
    got = csv_files.read_campaign_csv(spark.createDataFrame(lines, "file_name string, line_no int, line string")).collect()
    assert sorted(tuple(r)[1:] for r in got) == [(2, " C1", "Tea, black"), (3, "C2", None)]


def test_scores_are_set_on_chosen_rows_only(spark):
    target = spark.createDataFrame([(1, 0.5, "x"), (2, None, None), (3, 0.1, "y")], "source_id bigint, score double, label string")
    updates = spark.createDataFrame([(2, 0.9, "p"), (3, None, None), (9, 1.0, "q")], "source_id bigint, score double, label string")
    got = merge.update_where(target, updates, "source_id", ["score", "label"]).collect()
    assert sorted(map(tuple, got)) == [(1, 0.5, "x"), (2, 0.9, "p"), (3, None, None)]


def test_backfilled_scores_are_those_of_the_comment_as_written(spark, sf0001):
    as_written = {r["comment"]: (r["sentiment_score"], r["sentiment_label"]) for r in jobs.scorer(spark, sf0001, with_languages=False).score_distinct(
        jobs._unscored_feedback(spark, sf0001).select("comment").distinct(), "comment", translate=False).collect()}
    comments = dict(rows(jobs._unscored_feedback(spark, sf0001).select("source_id", "comment")))
    got = jobs.backfill_sentiment(spark, sf0001).collect()
    assert len(got) == len(comments)
    assert all((r["sentiment_score"], r["sentiment_label"]) == as_written[comments[r["source_id"]]] for r in got)


def test_file_loads_report_what_they_did(spark, sf001):
    sales = {r["file_name"]: (r["table_name"], r["rows_inserted"], r["rows_updated"], r["rows_skipped"], r["status"])
             for r in jobs.load_sales_files(spark, sf001).collect()}
    read = dict(rows(jobs.read_sales_csv(spark, sf001).groupBy("file_name").count()))
    assert sales == {f: ("sales", read.get(f, 0), 0, 0, "SUCCESS") for f in sales} and set(read) <= set(sales)
    records = dict(rows(jobs.read_feedback_json(spark, sf001).groupBy("file_name").count()))
    known = {tuple(r) for r in read_input(spark, sf001, "feedback_entries").select("username", "campaign_id", "feedback_date").collect() if None not in r}
    inserted = dict.fromkeys(records, 0)
    for r in sorted(jobs.read_feedback_json(spark, sf001).collect(), key=lambda r: (r["file_name"], r["position"])):
        key = (r["username"], r["campaign_id"], r["feedback_date"])
        inserted[r["file_name"]] += None in key or key not in known
        known |= {key} if None not in key else set()
    loads = {r["file_name"]: (r["rows_inserted"], r["rows_updated"]) for r in jobs.load_feedback_files(spark, sf001).collect() if r["status"] == "SUCCESS"}
    assert {f: loads[f] for f in records} == {f: (inserted[f], records[f] - inserted[f]) for f in records}


def test_archive_files_by_name(spark, sf0001):
    found = jobs.archive_roundtrip(spark, sf0001).collect()
    assert sum(r["records"] for r in found) == jobs.parse_feedback_payloads(spark, sf0001).count()
    assert all("/" not in r["file_name"] and r["file_name"].startswith("part-") for r in found)


def test_iso_text(spark, sf0001):
    df = spark.createDataFrame([(date(2025, 1, 3), datetime(2025, 1, 3, 4, 5, 6)), (None, datetime(2025, 1, 3, 4, 5, 6, 70))], "d date, t timestamp_ntz")
    assert rows(df.select(iso_date(F.col("d")), iso_timestamp(F.col("t")))) == [("2025-01-03", "2025-01-03T04:05:06"), (None, "2025-01-03T04:05:06.000070")]
    given = dict(rows(read_input(spark, sf0001, "feedback_posts").select("post_id", "received_at")))
    assert all(r["received_at"] == given[r["post_id"]].isoformat() for r in jobs.iso_dates(spark, sf0001).collect())

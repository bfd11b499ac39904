"""Set-wise loads against a sequential, record-at-a-time simulation of the same files."""

from tillcraft import jobs
from tillcraft.config import read_input
from tillcraft.sources import csv_files, feedback_json


def test_merge_counts_match_sequential_loads(spark, sf001):
    lines = read_input(spark, sf001, "csv_lines")
    files = read_input(spark, sf001, "feedback_files")
    expected = {}

    rows, outcomes = csv_files.read_files(csv_files.sales_rows(lines), lines, "sales")
    for v in outcomes.collect():
        expected[v["file_name"]] = ("sales", v["data_rows"], 0, 0)

    pairs = {(r["campaign_id"], r["product"]) for r in read_input(spark, sf001, "campaign_links").collect()
             if r["campaign_id"] is not None and r["product"] is not None}
    map_rows, map_file_outcomes = csv_files.read_files(csv_files.campaign_rows(lines), lines, "campaign_product")
    counts = {v["file_name"]: [0, 0] for v in map_file_outcomes.collect()}
    for r in sorted(map_rows.collect(), key=lambda r: (r["file_name"], r["line_no"])):
        key = (r["campaign_id"], r["product"])
        if None in key or key not in pairs:
            counts[r["file_name"]][0] += 1
            if None not in key:
                pairs.add(key)
        else:
            counts[r["file_name"]][1] += 1
    for name, (ins, skip) in counts.items():
        expected[name] = ("campaign_product", ins, 0, skip)

    keys = {(r["username"], r["campaign_id"], r["feedback_date"])
            for r in read_input(spark, sf001, "feedback_entries").collect()}
    checked = {r["file_name"]: r["accepted"] for r in feedback_json.validate_feedback_files(files).collect()}
    counts = {name: [0, 0] for name in checked}
    for r in sorted(feedback_json.read_feedback_json(files).collect(), key=lambda r: (r["file_name"], r["position"])):
        key = (r["username"], r["campaign_id"], r["feedback_date"])
        if None in key or key not in keys:
            counts[r["file_name"]][0] += 1
            if None not in key:
                keys.add(key)
        else:
            counts[r["file_name"]][1] += 1
    for name, (ins, upd) in counts.items():
        expected[name] = ("feedback", ins, upd, 0)

    got = {r["file_name"]: (r["table_name"], r["rows_inserted"], r["rows_updated"], r["rows_skipped"])
           for r in jobs.merge_counts(spark, sf001).collect()}
    assert got == expected


def test_push_receiver_matches_sequential_receipt(spark, sf001):
    posts = read_input(spark, sf001, "feedback_posts")
    keys = {(r["username"], r["campaign_id"], r["feedback_date"])
            for r in read_input(spark, sf001, "feedback_entries").collect()}
    accepted = {r["post_id"]: r["accepted"] for r in feedback_json.validate_payloads(posts).collect()}
    records = {}
    for r in feedback_json.parse_feedback_payloads(posts).collect():
        records.setdefault(r["post_id"], []).append(r)
    expected = {}
    for post in sorted(posts.collect(), key=lambda p: (p["received_at"], p["post_id"])):
        pid = post["post_id"]
        if not accepted[pid]:
            expected[pid] = (False, None, 0)
            continue
        stored = 0
        recs = sorted(records[pid], key=lambda r: r["position"])
        for r in recs:
            key = (r["username"], r["campaign_id"], r["feedback_date"])
            if key not in keys:
                keys.add(key)
                stored += 1
        expected[pid] = (True, len(recs), stored)
    got = {r["post_id"]: (r["accepted"], r["records_received"], r["records_stored"])
           for r in jobs.receive_feedback_posts(spark, sf001).collect()}
    assert got == expected

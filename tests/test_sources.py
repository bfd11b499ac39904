"""Landed CSV lines, JSON files and pushed payloads, including malformed ones."""

from tillcraft.sources import csv_files, feedback_json, routing

LINES = "file_name string, line_no int, line string"


def _lines(spark, files):
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, LINES)


def test_sales_csv_binding_quoting_and_rejection(spark):
    # Files made up for the test, several deliberately broken.
    lines = _lines(spark, {
        "sales_a.csv": ["product,username,sale_date,country,quantity,unit_price,total_amount,store_code",
                        '"Tenders, 6 pc",ann,2026-01-05, France ,2.7,4.50,9.00,S1\r',
                        '"Combo ""The Works""",,2026-01-06,NA,1,14.54,,S2', ""],
        "sales_b.csv": ["username,sale_date,country,product,quantity,unit_price,total_amount",
                        "bob,2025-02-30,Spain,Wings,1,6.00,6.00"],
        "sales_c.csv": ["username,sale_date,country,product,quantity,unit_price",
                        "bob,2025-02-03,Spain,Wings,1,6.00"],
        "sales_d.csv": ["username,sale_date,country,product,quantity,unit_price,total_amount",
                        "bob,2025-02-03,Spain,Wings,abc,6.00,6.00"],
        "SALES_e.csv": ["username", "x"],
        "sales_f.csv": ["username,sale_date,country,product,quantity,unit_price"],
        "sales_g.csv": ["username,sale_date,country,product,quantity,unit_price,total_amount", ""],
    })
    rows, outcomes = csv_files.read_files(csv_files.sales_rows(lines), lines, "sales")
    checked = {r["file_name"]: (r["accepted"], r["data_rows"]) for r in outcomes.collect()}
    assert checked == {"sales_a.csv": (True, 2), "sales_b.csv": (False, 0), "sales_c.csv": (False, 0),
                      "sales_d.csv": (False, 0), "sales_f.csv": (False, 0), "sales_g.csv": (True, 0)}
    got = {r["line_no"]: r for r in rows.collect()}
    assert got[2]["product"] == "Tenders, 6 pc" and got[2]["country"] == " France " and got[2]["quantity"] == 2
    assert got[3]["product"] == 'Combo "The Works"' and got[3]["username"] is None
    assert got[3]["country"] == "NA" and got[3]["total_amount"] is None


def test_routing_is_case_sensitive_and_map_first(spark):
    lines = _lines(spark, {"campaign_product_sales_7.csv": ["campaign_id,product"],
                           "SALES_2025.csv": ["a"], "daily-sales.csv": ["a"], "notes.csv": ["a"]})
    files = spark.createDataFrame([("f.json", None, "[]")], "file_name string, landed_at timestamp, body string")
    kinds = dict(routing.route_files(lines, files).collect())
    assert kinds == {"campaign_product_sales_7.csv": "campaign_product", "SALES_2025.csv": "ignored",
                     "daily-sales.csv": "sales", "notes.csv": "ignored", "f.json": "feedback"}


def test_feedback_files_whole_or_nothing(spark):
    # Bodies made up for the test, several deliberately malformed.
    good = '[{"username": "ann", "feedback_date": "2026-01-06", "campaign_id": "C1", "comment": "caf\\u00e9", "channel": "app"},' \
           ' {"username": null, "feedback_date": null, "campaign_id": "C2", "comment": null}]'
    bodies = {"good.json": good, "empty.json": "[]",
              "missing.json": '[{"username": "a", "feedback_date": "2026-01-06", "campaign_id": "C1"}]',
              "lone.json": '{"username": "a", "feedback_date": "2026-01-06", "campaign_id": "C1", "comment": "x"}',
              "baddate.json": '[{"username": "a", "feedback_date": "2025-13-45", "campaign_id": "C1", "comment": "x"}]',
              "cut.json": '[{"username": "a", "feedback_da'}
    files = spark.createDataFrame([(k, None, v) for k, v in bodies.items()],
                                  "file_name string, landed_at timestamp, body string")
    checked = {r["file_name"]: r["accepted"] for r in feedback_json.validate_feedback_files(files).collect()}
    assert checked == {"good.json": True, "empty.json": True, "missing.json": False, "lone.json": False,
                      "baddate.json": False, "cut.json": False}
    recs = feedback_json.read_feedback_json(files).orderBy("position").collect()
    assert [(r["position"], r["comment"]) for r in recs] == [(1, "café"), (2, None)]


def test_payloads_lone_objects_and_nulls(spark):
    # Payloads made up for the test, some deliberately invalid.
    bodies = [(1, '{"username": "a", "feedback_date": "2026-01-06", "campaign_id": "C1", "comment": ""}'),
              (2, '[{"username": "a", "feedback_date": "31/12/2025", "campaign_id": "C1", "comment": "x"}]'),
              (3, '[{"username": null, "feedback_date": "2026-01-06", "campaign_id": "C1", "comment": "x"}]'),
              (4, '[{"username": "b", "feedback_date": "2026-01-06", "campaign_id": "C1", "comment": "y"},'
                  ' {"username": "c", "feedback_date": "2026-01-07", "campaign_id": "C2", "comment": "z"}]')]
    posts = spark.createDataFrame([(i, None, b) for i, b in bodies], "post_id bigint, received_at timestamp, body string")
    checked = {r["post_id"]: r["accepted"] for r in feedback_json.validate_payloads(posts).collect()}
    assert checked == {1: True, 2: False, 3: False, 4: True}
    recs = sorted((r["post_id"], r["position"]) for r in feedback_json.parse_feedback_payloads(posts).collect())
    assert recs == [(1, 1), (4, 1), (4, 2)]

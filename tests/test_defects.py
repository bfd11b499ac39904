"""Defects of landed files, made up for these tests, and the agreement with the readers."""

import json

from conftest import rows
from pyspark.sql import functions as F

from tillcraft.config import read_input
from tillcraft.sources import csv_files, defects, feedback_json

GOOD = {"username": "ana", "feedback_date": "2025-01-02", "campaign_id": "C1", "comment": None}


def test_every_defect_is_listed(spark):
    header = "username,sale_date,country,product,quantity,unit_price,total_amount"
    csvs = {"sales_a.csv": [header, "a,2025-02-30,F,p,abc,1,x", "a,2025-02-03,F,p,1,1,1", "a,,F,p,2.7,,", 'a,"1,5",F,p,1,1,1\r', "a,b,c,d,e,f,g,h"],
            "sales_b.csv": ["username,sale_date,country,product,quantity", "a,2025-01-01,F,p,no", "a,2025-01-01,F,p,no", ""],
            "campaign_product_1.csv": ["campaign_id", "C1", "C1,p"], "other.csv": ["x"], "sales_ok.csv": [header]}
    lines = spark.createDataFrame([(f, n, line) for f, ls in csvs.items() for n, line in enumerate(ls, 1)],
                                  "file_name string, line_no int, line string")
    bodies = {"a.json": json.dumps([GOOD, {"username": 1, "feedback_date": "31/12/2025"}, 7, "{}", None]), "b.json": "[" + json.dumps(GOOD),
              "c.json": json.dumps(GOOD), "d.json": "[]", "e.json": json.dumps([GOOD]), "f.txt": "?",
              "g.json": '[{"username": "a", "username": "b"}]'}
    files = spark.createDataFrame(list(bodies.items()), "file_name string, body string")
    got = {tuple(r) for r in defects.file_defects(lines, files).collect()}
    assert got == {
        ("sales_a.csv", 2, "sale_date", "bad_date", "2025-02-30"), ("sales_a.csv", 2, "quantity", "bad_number", "abc"),
        ("sales_a.csv", 2, "total_amount", "bad_number", "x"), ("sales_a.csv", 5, "sale_date", "bad_date", "1,5"),
        ("sales_a.csv", 6, None, "extra_fields", None),
        ("sales_b.csv", 1, "unit_price", "missing_column", None), ("sales_b.csv", 1, "total_amount", "missing_column", None),
        ("sales_b.csv", 2, "quantity", "bad_number", "no"), ("sales_b.csv", 3, "quantity", "bad_number", "no"),
        ("campaign_product_1.csv", 1, "product", "missing_column", None), ("campaign_product_1.csv", 3, None, "extra_fields", None),
        ("a.json", 2, "feedback_date", "bad_date", "31/12/2025"), ("a.json", 2, "campaign_id", "missing_key", None),
        ("a.json", 2, "comment", "missing_key", None), ("a.json", 3, None, "not_an_object", None), ("a.json", 4, None, "not_an_object", None),
        ("a.json", 5, None, "not_an_object", None), ("b.json", None, None, "not_an_array", None), ("c.json", None, None, "not_an_array", None),
        ("g.json", 1, "feedback_date", "missing_key", None), ("g.json", 1, "campaign_id", "missing_key", None), ("g.json", 1, "comment", "missing_key", None)}
    reasons = {r["file_name"]: r["reason"] for r in defects.verdicts(defects.file_defects(lines, files)).collect()}
    assert reasons["b.json"] == "not_an_array" and reasons["sales_b.csv"] == "missing_column in total_amount at 1"


def test_files_with_defects_are_those_that_readers_reject(spark, data_root):
    lines, files = (read_input(spark, f"{data_root}/sf0.1", name) for name in ("csv_lines", "feedback_files"))
    rejected = set()
    for kind, parsed in (("sales", csv_files.sales_rows(lines)), ("campaign_product", csv_files.campaign_rows(lines))):
        rejected |= {r[0] for r in rows(csv_files.read_files(parsed, lines, kind)[1].filter(~F.col("accepted")).select("file_name"))}
    rejected |= {r[0] for r in rows(feedback_json.validate_feedback_files(files).filter(~F.col("accepted")).select("file_name"))}
    assert rejected and {r[0] for r in rows(defects.file_defects(lines, files).select("file_name").distinct())} == rejected

"""The Spark readers against plain-Python readers of the same landed files."""

import csv
import datetime
import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from tillcraft.config import read_input
from tillcraft.sources import csv_files, feedback_json

SALES = ["username", "sale_date", "country", "product", "quantity", "unit_price", "total_amount"]
KEYS = ["username", "feedback_date", "campaign_id", "comment"]
MICRO = Decimal("0.000001")


def _iso_date(text):
    if len(text) != 10:
        raise ValueError(text)
    return datetime.date.fromisoformat(text)


def _sales_file(lines):
    """(accepted, rows) for one file's (line_no, line) pairs, read row by row."""
    header, rows = None, []
    for line_no, line in sorted(lines):
        line = line[:-1] if line.endswith("\r") else line
        if line == "":
            continue
        fields = next(csv.reader([line]))
        if line_no == 1:
            header = fields
            if any(c not in header for c in SALES):
                return False, []
            continue
        if len(fields) > len(header):
            return False, []
        cell = {h: (fields[i] if i < len(fields) and fields[i] != "" else None) for i, h in enumerate(header)}
        try:
            quantity = None if cell["quantity"] is None else int(Decimal(cell["quantity"]))
            price = None if cell["unit_price"] is None else Decimal(cell["unit_price"]).quantize(MICRO, ROUND_HALF_UP)
            total = None if cell["total_amount"] is None else Decimal(cell["total_amount"]).quantize(MICRO, ROUND_HALF_UP)
            day = None if cell["sale_date"] is None else _iso_date(cell["sale_date"])
        except (InvalidOperation, ValueError):
            return False, []
        rows.append((line_no, cell["username"], day, cell["country"], cell["product"], quantity, price, total))
    return True, rows


def test_sales_reader_matches_row_by_row_reader(spark, sf001):
    lines = read_input(spark, sf001, "csv_lines")
    by_file = defaultdict(list)
    for name, line_no, line in lines.collect():
        if name.endswith(".csv") and "campaign_product" not in name and "sales" in name:
            by_file[name].append((line_no, line))
    expected_file_outcomes, expected_rows = {}, set()
    for name, file_lines in by_file.items():
        ok, rows = _sales_file(file_lines)
        expected_file_outcomes[name] = ok
        expected_rows |= {(name, *r) for r in rows}
    rows, outcomes = csv_files.read_files(csv_files.sales_rows(lines), lines, "sales")
    assert {r["file_name"]: r["accepted"] for r in outcomes.collect()} == expected_file_outcomes
    assert {tuple(r) for r in rows.collect()} == expected_rows


def _complete(record, nulls_allowed):
    if not isinstance(record, dict):
        return False
    for key in KEYS:
        if key not in record or (record[key] is None and not nulls_allowed):
            return False
        if record[key] is not None and not isinstance(record[key], str):
            return False
    try:
        return record["feedback_date"] is None or bool(_iso_date(record["feedback_date"]))
    except ValueError:
        return False


def _file_ok(body):
    try:
        value = json.loads(body)
    except ValueError:
        return False
    return isinstance(value, list) and all(_complete(r, True) for r in value)


def _payload_ok(body):
    try:
        value = json.loads(body)
    except ValueError:
        return False
    value = value if isinstance(value, list) else [value]
    return bool(value) and all(_complete(r, False) for r in value)


def test_json_decisions_match_a_strict_parser(spark, sf001):
    files = read_input(spark, sf001, "feedback_files")
    posts = read_input(spark, sf001, "feedback_posts")
    got_files = {r["file_name"]: r["accepted"] for r in feedback_json.validate_feedback_files(files).collect()}
    got_posts = {r["post_id"]: r["accepted"] for r in feedback_json.validate_payloads(posts).collect()}
    assert got_files == {r["file_name"]: _file_ok(r["body"]) for r in files.collect()}
    assert got_posts == {r["post_id"]: _payload_ok(r["body"]) for r in posts.collect()}

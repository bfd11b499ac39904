"""Readers and rounding on inputs made up to be hard: long cells, odd JSON, means near half a cent."""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from tillcraft.functions.money import mean_to_cents
from tillcraft.operators.lookup import TermLookup
from tillcraft.sources import csv_files, feedback_json

RECORD = {"username": "ana", "feedback_date": "2025-01-02", "campaign_id": "CMP1", "comment": "fine"}


def test_long_quoted_cells(spark):
    plain, doubled = "x" * 200_000, '""' * 20_000
    line = f'a,"{plain}","{doubled}","b,c",,d'
    fields = spark.createDataFrame([(line,)], "line string").select(csv_files.split_fields(F.col("line"))).first()[0]
    assert fields == ["a", plain, '"' * 20_000, "b,c", "", "d"]


def test_files_that_are_not_one_array(spark):
    one = json.dumps([RECORD])
    bodies = {"good": one, "spaced": f" {one}\n", "two": one + one, "after": one + " junk]", "object": json.dumps(RECORD),
              "empty": "[]", "nested": f"[{one}]"}
    files = spark.createDataFrame(list(bodies.items()), "file_name string, body string")
    accepted = {r["file_name"] for r in feedback_json.validate_feedback_files(files).where("accepted").collect()}
    assert accepted == {"good", "spaced", "empty"}


def test_payloads_need_texts_and_one_value(spark):
    one = json.dumps(RECORD)
    bodies = {1: one, 2: json.dumps([RECORD, RECORD]), 3: f"{one},{one}", 4: json.dumps(RECORD | {"username": 5}),
              5: json.dumps([RECORD, RECORD | {"comment": None}]), 6: json.dumps(RECORD | {"channel": 3}),
              7: json.dumps(RECORD | {"username": 5, "old_username": "ana"}),
              8: json.dumps(RECORD | {"username": 5, "sender": {"username": "ana"}}),
              9: json.dumps(RECORD)[:-1] + ', "channel": 1, "channel": 2}', 10: json.dumps([RECORD, RECORD | {"feedback_date": 20250102}]),
              11: json.dumps(RECORD | {"comment": ["fine"]}), 12: "[1]", 13: "[]", 14: json.dumps(RECORD | {"comment": "null"})}
    posts = spark.createDataFrame(list(bodies.items()), "post_id bigint, body string")
    accepted = {r["post_id"] for r in feedback_json.validate_payloads(posts).where("accepted").collect()}
    assert accepted == {1, 2, 6, 9, 13, 14}


def test_mean_price_is_rounded_once(spark):
    prices = spark.range(30_000).select(
        F.when(F.col("id") == 0, F.lit(Decimal("1.004999"))).otherwise(F.lit(Decimal("1.005000"))).cast("decimal(18,6)").alias("p"))
    assert prices.agg(mean_to_cents(F.col("p"))).first()[0] == Decimal("1.00")
    halves = spark.createDataFrame([("a", Decimal("0.005")), ("b", Decimal("-0.005")), ("c", None)], "k string, p decimal(18,6)")
    found = dict(halves.groupBy("k").agg(mean_to_cents(F.col("p"))).collect())
    assert found == {"a": Decimal("0.01"), "b": Decimal("-0.01"), "c": None}


def test_lookup_is_the_same_with_and_without_a_literal_map(spark):
    table = spark.createDataFrame([("good", 1), ("bad", 2)], "key string, value int")
    rows = spark.createDataFrame([("same", ["good", "x"]), ("same", ["bad"]), ("other", []), ("other", ["good", "x"])],
                                 "gloss string, words array<string>")
    small, large = (sorted(map(str, TermLookup(table, n).lookup(rows, "words", "found").collect())) for n in (10, 0))
    assert small == large


def test_every_term_of_a_long_table_is_found(spark):
    table = spark.range(500).select(F.concat(F.lit("t"), "id").alias("key"), F.struct("id").alias("value"))
    rows = spark.range(510).select("id", F.array(F.concat(F.lit("t"), "id"), F.lit(None)).alias("words"))
    found = {r["id"]: r["found"] for r in TermLookup(table).lookup(rows, "words", "found").collect()}
    assert all(found[n][0]["id"] == n for n in range(500))
    assert all(found[n][0] is None for n in range(500, 510)) and all(f[1] is None for f in found.values())

"""Clean sales and the sales gold tables: hand-worked rows and DuckDB statements."""

import datetime as dt
from decimal import Decimal

import pytest
from conftest import duck, rows, same_rows

from tillcraft import jobs
from tillcraft.operators import clean
from tillcraft.plans import gold, reports
from tillcraft.plans.silver_sales import SILVER_SALES_SQL, build_silver_sales

SALES = "id bigint, username string, sale_date date, country string, product string, quantity int, " \
        "unit_price decimal(18,6), total_amount decimal(18,6)"


def _sales(spark):
    """Sales lines made up for the test: repeats, padding, a half cent, bad rows."""
    d = dt.date
    data = [
        (1, "ann", d(2026, 1, 5), "France", "Wings", 2, "4.50", "9.00"),
        (2, "ann", d(2026, 1, 5), "France", "Wings", 2, "4.50", "99.00"),
        (3, "ann", d(2026, 1, 5), " France ", "Wings", 2, "4.50", "9.00"),
        (4, "bob", d(2026, 1, 20), "France", "Wings", 3, "1.005", "3.00"),
        (5, "bob", d(2026, 2, 1), "Spain", "Strips", 1, "6.00", "7.25"),
        (6, "cy", d(2026, 2, 2), "Spain", "Strips", 0, "6.00", "0.00"),
        (7, "cy", d(2026, 2, 3), "Spain", "Strips", 1, "-6.00", "-6.00"),
        (8, None, d(2026, 2, 4), "Spain", "Strips", 1, "6.00", "6.00"),
    ]
    typed = [(i, u, sd, c, p, q, Decimal(up), Decimal(t)) for i, u, sd, c, p, q, up, t in data]
    return spark.createDataFrame(typed, SALES)


def test_silver_rules_on_hand_written_rows(spark):
    silver = {r["source_id"]: r for r in build_silver_sales(_sales(spark)).collect()}
    assert sorted(silver) == [1, 3, 4, 5]
    assert silver[3]["country"] == "France"
    assert silver[4]["total_amount_calc"] == Decimal("3.02")
    assert silver[4]["amount_discrepancy"] == Decimal("0.02")
    assert silver[5]["amount_discrepancy"] == Decimal("1.25")


def test_monthly_gold_on_hand_written_rows(spark):
    out = rows(gold.sales_by_month(build_silver_sales(_sales(spark))))
    assert same_rows(out, [
        (2026, 1, "France", "Wings", Decimal("21.02"), 7, Decimal("3.34"), 3),
        (2026, 2, "Spain", "Strips", Decimal("6.00"), 1, Decimal("6.00"), 1),
    ])


def test_loading_twice_changes_no_silver_value(spark):
    once = _sales(spark)
    twice = once.unionByName(once.withColumn("id", once["id"] + 100))
    assert same_rows(rows(gold.sales_by_month(build_silver_sales(once))),
                     rows(gold.sales_by_month(build_silver_sales(twice))))


@pytest.mark.parametrize("query, sql", [
    (jobs.silver_sales, SILVER_SALES_SQL),
    (jobs.sales_by_month, gold.SALES_BY_MONTH_SQL),
    (jobs.sales_by_product, gold.SALES_BY_PRODUCT_SQL),
    (jobs.filter_valid_sales, clean.VALID_SALES_SQL),
    (jobs.dedupe_sales, clean.DUPLICATE_GROUPS_SQL),
    (jobs.failed_load_summary, reports.FAILED_LOAD_SUMMARY_SQL),
])
def test_matches_duckdb_statement(spark, sf001, query, sql):
    assert same_rows(rows(query(spark, sf001)), duck(sf001, sql))


def test_rejection_reasons_add_up(spark, sf001):
    counts = dict(rows(jobs.sales_rejection_reasons(spark, sf001)))
    total = duck(sf001, "SELECT count(*) FROM sale_entries")[0][0]
    assert counts["invalid"] + counts["duplicate"] + counts["kept"] == total
    assert counts["kept"] == jobs.silver_sales(spark, sf001).count()


def test_dashboard_dimensions_share_totals(spark, sf001):
    out = jobs.sales_dashboard(spark, sf001).groupBy("dimension").sum("total_revenue", "num_transactions")
    totals = {tuple(r[1:]) for r in out.collect()}
    assert len(totals) == 1


def test_sketches_within_stated_error(spark, sf001):
    silver = jobs.silver_sales(spark, sf001)
    est = reports.approx_distinct_buyers(silver).collect()
    from pyspark.sql import functions as F
    exact = {(r[0], r[1], r[2]): r[3] for r in silver.groupBy(
        F.year("sale_date"), F.month("sale_date"), "country").agg(F.count_distinct("username")).collect()}
    for r in est:
        truth = exact[(r["year"], r["month"], r["country"])]
        assert abs(r["buyers"] - truth) <= 0.05 * truth
    prices = {}
    for r in silver.select("product", "unit_price").collect():
        prices.setdefault(r[0], []).append(r[1])
    import math
    for r in reports.approx_price_quantiles(silver).collect():
        values = sorted(prices[r["product"]])
        n = len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            assert ranks and min(ranks) <= target + slack and max(ranks) >= target - slack


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from tillcraft.config import read_input
    sales = read_input(spark, sf0001, "sale_entries")
    outcomes = []
    for parts in (1, 7):
        silver = build_silver_sales(sales.repartition(parts))
        outcomes.append((rows(silver), rows(gold.sales_by_month(silver)), rows(gold.sales_by_product(silver))))
    for left, right in zip(*outcomes):
        assert same_rows(left, right)

"""Every query that has a DuckDB statement beside its code, compared with it."""

import os

import pytest
from conftest import duck, rows, same_rows

from tillcraft import jobs
from tillcraft.operators import clean, paging
from tillcraft.plans import gold, reports, silver_feedback, silver_sales
from tillcraft.sources import routing

CASES = [
    (jobs.page_sales, paging.PAGE_SALES_SQL),
    (jobs.page_feedback, paging.PAGE_FEEDBACK_SQL),
    (jobs.page_campaign_products, paging.PAGE_CAMPAIGN_PRODUCTS_SQL),
    (jobs.latest_runs, paging.LATEST_RUNS_SQL),
    (jobs.discrepancy_audit, reports.DISCREPANCY_AUDIT_SQL),
    (jobs.sales_dashboard, reports.SALES_DASHBOARD_SQL),
    (jobs.sales_rejection_reasons, reports.SALES_REJECTION_REASONS_SQL),
    (jobs.rank_products, gold.RANK_PRODUCTS_SQL),
    (jobs.filter_unscored, silver_feedback.FILTER_UNSCORED_SQL),
    (jobs.unmapped_campaign_feedback, silver_feedback.UNMAPPED_CAMPAIGN_FEEDBACK_SQL),
    (jobs.trim_text, silver_sales.TRIM_TEXT_SQL),
    (jobs.recompute_amount, silver_sales.RECOMPUTE_AMOUNT_SQL),
    (jobs.amount_discrepancy, silver_sales.AMOUNT_DISCREPANCY_SQL),
    (jobs.year_month, silver_sales.YEAR_MONTH_SQL),
    (jobs.one_product_per_feedback, clean.ONE_PRODUCT_SQL),
    (jobs.route_files, routing.ROUTE_FILES_SQL),
    (jobs.buyer_activity, reports.BUYER_ACTIVITY_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_statement(spark, data_root, scale, query, sql):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables in the test data folder")
    assert same_rows(rows(query(spark, folder)), duck(folder, sql))

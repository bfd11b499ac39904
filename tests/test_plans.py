"""Plan checks: everything stays in the JVM and filters reach the scan."""

import pytest

from tillcraft import jobs

PURE = [jobs.silver_sales, jobs.sales_by_month, jobs.sales_by_product, jobs.dedupe_sales,
        jobs.sales_dashboard, jobs.discrepancy_audit, jobs.sales_rejection_reasons, jobs.read_sales_csv,
        jobs.read_feedback_json, jobs.parse_feedback_payloads, jobs.silver_feedback, jobs.score_multilingual,
        jobs.sentiment_dashboard, jobs.unmapped_campaign_feedback, jobs.upsert_feedback,
        jobs.insert_new_campaigns, jobs.learn_language_profiles]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", PURE, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_validity_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.filter_valid_sales(spark, sf0001))
    assert "PushedFilters: [IsNotNull(username), IsNotNull(sale_date)" in plan


def test_gold_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.sales_by_product(spark, sf0001))
    assert "total_amount" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("query", [jobs.silver_sales, jobs.sales_by_month, jobs.sales_by_product, jobs.dedupe_sales,
                                   jobs.silver_feedback, jobs.feedback_by_campaign, jobs.sentiment_dashboard,
                                   jobs.sales_dashboard, jobs.one_product_per_feedback, jobs.upsert_feedback,
                                   jobs.insert_new_feedback], ids=lambda q: q.__name__)
def test_no_window_over_fact_rows(spark, sf0001, query):
    assert "Window" not in _plan(query(spark, sf0001))

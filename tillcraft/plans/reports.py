"""Dashboard and audit reports over the silver, gold and log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillcraft import schemas
from tillcraft.functions.money import mean_score
from tillcraft.operators.clean import SALES_DUPLICATE_KEY, valid_sales_condition
from tillcraft.plans.silver_sales import SILVER_SALES_SQL

# Rank error of the price quantile sketch: 1 / accuracy of the group's rows.
QUANTILE_ACCURACY = 10_000


def sales_dashboard(silver_sales: DataFrame) -> DataFrame:
    """Revenue, quantity and transactions by product, by country and by month.

    One grouping-sets aggregate: the silver rows are read once and expanded
    three ways before the partial aggregation.
    """
    sets = (silver_sales
            .withColumn("month", F.date_format("sale_date", "yyyy-MM"))
            .groupingSets([["product"], ["country"], ["month"]], "product", "country", "month")
            .agg(F.sum("total_amount_calc").cast(schemas.MONEY_SUM).alias("total_revenue"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"),
                 F.count(F.lit(1)).alias("num_transactions"),
                 F.grouping_id().alias("_gid")))
    # grouping_id bits follow (product, country, month): 3 = only month grouped, ...
    dimension = (F.when(F.col("_gid") == 3, "product").when(F.col("_gid") == 5, "country")
                 .otherwise("month"))
    value = F.when(F.col("_gid") == 3, F.col("product")).when(F.col("_gid") == 5, F.col("country")) \
        .otherwise(F.col("month"))
    return sets.select(dimension.alias("dimension"), value.alias("value"), "total_revenue",
                       "total_quantity", "num_transactions")


def sentiment_dashboard(silver_feedback: DataFrame) -> DataFrame:
    """Volume, mean score and label counts by product and by campaign (null values
    are rows of their own), computed from rows, never from group means."""
    sets = (silver_feedback
            .groupingSets([["product"], ["campaign_id"]], "product", "campaign_id")
            .agg(F.count(F.lit(1)).alias("feedback_count"),
                 mean_score(F.col("sentiment_score")).alias("avg_sentiment_score"),
                 F.count_if(F.col("sentiment_label") == "positive").alias("positive_count"),
                 F.count_if(F.col("sentiment_label") == "neutral").alias("neutral_count"),
                 F.count_if(F.col("sentiment_label") == "negative").alias("negative_count"),
                 F.grouping_id().alias("_gid")))
    by_product = F.col("_gid") == 1
    return sets.select(F.when(by_product, "product").otherwise("campaign").alias("dimension"),
                       F.when(by_product, F.col("product")).otherwise(F.col("campaign_id")).alias("value"),
                       "feedback_count", "avg_sentiment_score", "positive_count", "neutral_count",
                       "negative_count")


def comment_language_mix(silver_with_lang: DataFrame) -> DataFrame:
    """Rows and mean score per (product, detected language)."""
    return (silver_with_lang.groupBy("product", "lang")
            .agg(F.count(F.lit(1)).alias("feedback_count"),
                 mean_score(F.col("sentiment_score")).alias("avg_sentiment_score")))


def discrepancy_audit(silver_sales: DataFrame) -> DataFrame:
    """Per year, month and product: rows, rows whose stated total disagrees, missing
    totals, and the sum and maximum of the gaps."""
    return (silver_sales
            .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), "product")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("amount_discrepancy") > 0).alias("flagged_rows"),
                 F.count_if(F.col("total_amount_raw").isNull()).alias("missing_totals"),
                 F.coalesce(F.sum("amount_discrepancy"), F.lit(0)).cast(schemas.MONEY_SUM)
                 .alias("total_discrepancy"),
                 F.max("amount_discrepancy").cast(schemas.MONEY).alias("max_discrepancy")))


REJECTION_REASONS = ["null_username", "null_sale_date", "null_country", "null_product",
                     "bad_quantity", "bad_unit_price", "invalid", "duplicate", "kept"]


def sales_rejection_reasons(bronze_sales: DataFrame) -> DataFrame:
    """Every bronze sale counted as kept, duplicate or invalid, and under each
    validity rule it breaks.  One aggregate over bronze: the kept count is the
    number of distinct duplicate keys among valid rows."""
    valid = valid_sales_condition()
    key = F.struct(*SALES_DUPLICATE_KEY)
    counts = bronze_sales.agg(
        F.count_if(F.col("username").isNull()).alias("null_username"),
        F.count_if(F.col("sale_date").isNull()).alias("null_sale_date"),
        F.count_if(F.col("country").isNull()).alias("null_country"),
        F.count_if(F.col("product").isNull()).alias("null_product"),
        F.count_if(~F.coalesce(F.col("quantity") > 0, F.lit(False))).alias("bad_quantity"),
        F.count_if(~F.coalesce(F.col("unit_price") > 0, F.lit(False))).alias("bad_unit_price"),
        F.count_if(~valid).alias("invalid"),
        F.count_if(valid).alias("_valid"),
        F.count_distinct(F.when(valid, key)).alias("kept"))
    counts = counts.withColumn("duplicate", F.col("_valid") - F.col("kept"))
    stacked = ", ".join(f"'{r}', {r}" for r in REJECTION_REASONS)
    return counts.select(F.expr(f"stack({len(REJECTION_REASONS)}, {stacked}) AS (reason, row_count)"))


def product_scorecard(gold_by_product: DataFrame, silver_feedback: DataFrame) -> DataFrame:
    """Each product's sales next to its customers' sentiment (exact product text)."""
    feedback = (silver_feedback.filter(F.col("product").isNotNull())
                .groupBy("product")
                .agg(F.count(F.lit(1)).alias("feedback_count"),
                     mean_score(F.col("sentiment_score")).alias("avg_sentiment_score")))
    sales = gold_by_product.select("product", "total_revenue", "num_transactions")
    return (sales.join(feedback, "product", "full")
            .select("product", "total_revenue", "num_transactions",
                    F.coalesce("feedback_count", F.lit(0)).alias("feedback_count"),
                    "avg_sentiment_score"))


def _loose_id(c):
    """A campaign id up to surrounding spaces and letter case."""
    return F.lower(F.trim(c))


def unmapped_campaign_feedback(silver_feedback: DataFrame, campaign_map: DataFrame) -> DataFrame:
    """Campaigns whose clean feedback found no product, with whether the map holds
    the same id up to spaces and letter case."""
    unmapped = (silver_feedback.filter(F.col("product").isNull())
                .groupBy("campaign_id")
                .agg(F.count(F.lit(1)).alias("feedback_count"),
                     F.min("feedback_date").alias("first_date"),
                     F.max("feedback_date").alias("last_date")))
    known = (campaign_map.filter(F.col("campaign_id").isNotNull())
             .select(_loose_id(F.col("campaign_id")).alias("_norm")).distinct()
             .withColumn("_known", F.lit(True)))
    return (unmapped.join(known, _loose_id(F.col("campaign_id")) == F.col("_norm"), "left")
            .select("campaign_id", "feedback_count", "first_date", "last_date",
                    F.coalesce("_known", F.lit(False)).alias("near_match")))


def failed_load_summary(load_log: DataFrame) -> DataFrame:
    """Runs, failures, rows loaded by successful runs and seconds spent, per target
    table and month of the run."""
    ok = F.col("status") == "SUCCESS"
    return (load_log.groupBy("table_name", F.date_format("ingested_at", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(F.col("status") == "FAILED").alias("failed"),
                 F.coalesce(F.sum(F.when(ok, F.col("rows_inserted"))), F.lit(0)).cast("bigint").alias("rows_inserted"),
                 F.coalesce(F.sum(F.when(ok, F.col("rows_updated"))), F.lit(0)).cast("bigint").alias("rows_updated"),
                 F.sum("duration_seconds").cast("decimal(22,2)").alias("duration_seconds")))


def approx_distinct_buyers(silver_sales: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct buyers per year, month and country.

    By default the count is exact, from a two-phase distinct aggregate (pairs
    of group and buyer are combined before the shuffle), because a
    HyperLogLog++ sketch cannot keep every small group within a 5% error:
    two buyers sharing a register already cost 11% on a group of nine.
    Passing ``rsd`` uses the sketch instead, for very large groups.
    """
    groups = [F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), "country"]
    count = F.count_distinct("username") if rsd is None else F.approx_count_distinct("username", rsd)
    return silver_sales.groupBy(*groups).agg(count.alias("buyers"))


def approx_price_quantiles(silver_sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile unit price per product from a quantile sketch;
    the returned values are actual prices of the product."""
    q = F.percentile_approx("unit_price", [0.5, 0.9], accuracy)
    return (silver_sales.groupBy("product")
            .agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q"))
            .select("product", "row_count", F.col("_q")[0].cast(schemas.MONEY_IN).alias("p50"),
                    F.col("_q")[1].cast(schemas.MONEY_IN).alias("p90")))


def rows_to_json(df: DataFrame, key: str = "id") -> DataFrame:
    """Each row as a JSON object keyed by column name; nulls are written as null."""
    return df.select(key, F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("json"))


# DuckDB statement of the run-log summary over the ``load_runs`` view.
FAILED_LOAD_SUMMARY_SQL = """
SELECT table_name, strftime(ingested_at, '%Y-%m') AS month, count(*) AS runs,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       CAST(coalesce(sum(rows_inserted) FILTER (WHERE status = 'SUCCESS'), 0) AS BIGINT) AS rows_inserted,
       CAST(coalesce(sum(rows_updated) FILTER (WHERE status = 'SUCCESS'), 0) AS BIGINT) AS rows_updated,
       CAST(sum(duration_seconds) AS DECIMAL(22,2)) AS duration_seconds
FROM load_runs GROUP BY ALL
"""


def _over_silver_sales(statement: str) -> str:
    return f"WITH silver_sales AS ({SILVER_SALES_SQL})\n{statement}"


# DuckDB statements of the sales reports over the bronze ``sale_entries`` view.
DISCREPANCY_AUDIT_SQL = _over_silver_sales("""
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, product,
       count(*) AS row_count,
       count(*) FILTER (WHERE amount_discrepancy > 0) AS flagged_rows,
       count(*) FILTER (WHERE total_amount_raw IS NULL) AS missing_totals,
       CAST(coalesce(sum(amount_discrepancy), 0) AS DECIMAL(36,2)) AS total_discrepancy,
       CAST(max(amount_discrepancy) AS DECIMAL(26,2)) AS max_discrepancy
FROM silver_sales GROUP BY ALL
""")

SALES_DASHBOARD_SQL = _over_silver_sales("""
SELECT 'product' AS dimension, product AS value, CAST(sum(total_amount_calc) AS DECIMAL(36,2)) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS num_transactions
FROM silver_sales GROUP BY product
UNION ALL
SELECT 'country', country, CAST(sum(total_amount_calc) AS DECIMAL(36,2)), CAST(sum(quantity) AS BIGINT), count(*)
FROM silver_sales GROUP BY country
UNION ALL
SELECT 'month', strftime(sale_date, '%Y-%m'), CAST(sum(total_amount_calc) AS DECIMAL(36,2)),
       CAST(sum(quantity) AS BIGINT), count(*)
FROM silver_sales GROUP BY strftime(sale_date, '%Y-%m')
""")

SALES_REJECTION_REASONS_SQL = """
WITH flagged AS (
  SELECT *, username IS NOT NULL AND sale_date IS NOT NULL AND country IS NOT NULL AND product IS NOT NULL
              AND coalesce(quantity > 0, false) AND coalesce(unit_price > 0, false) AS valid
  FROM sale_entries),
counts AS (
  SELECT count(*) FILTER (WHERE username IS NULL) AS null_username,
         count(*) FILTER (WHERE sale_date IS NULL) AS null_sale_date,
         count(*) FILTER (WHERE country IS NULL) AS null_country,
         count(*) FILTER (WHERE product IS NULL) AS null_product,
         count(*) FILTER (WHERE NOT coalesce(quantity > 0, false)) AS bad_quantity,
         count(*) FILTER (WHERE NOT coalesce(unit_price > 0, false)) AS bad_unit_price,
         count(*) FILTER (WHERE NOT valid) AS invalid,
         count(*) FILTER (WHERE valid) AS valid_rows,
         (SELECT count(*) FROM (SELECT DISTINCT username, sale_date, country, product, quantity, unit_price
                                FROM flagged WHERE valid)) AS kept
  FROM flagged)
SELECT reason, row_count FROM (
  SELECT 'null_username' AS reason, null_username AS row_count FROM counts
  UNION ALL SELECT 'null_sale_date', null_sale_date FROM counts
  UNION ALL SELECT 'null_country', null_country FROM counts
  UNION ALL SELECT 'null_product', null_product FROM counts
  UNION ALL SELECT 'bad_quantity', bad_quantity FROM counts
  UNION ALL SELECT 'bad_unit_price', bad_unit_price FROM counts
  UNION ALL SELECT 'invalid', invalid FROM counts
  UNION ALL SELECT 'duplicate', valid_rows - kept FROM counts
  UNION ALL SELECT 'kept', kept FROM counts)
"""


def monthly_sentiment_trend(silver_feedback: DataFrame) -> DataFrame:
    """Per month of feedback_date and product: volume, mean score and label counts,
    the time axis of the sentiment dashboard.  Rows without a date form their own
    month (null)."""
    return (silver_feedback
            .groupBy(F.date_format("feedback_date", "yyyy-MM").alias("month"), "product")
            .agg(F.count(F.lit(1)).alias("feedback_count"),
                 mean_score(F.col("sentiment_score")).alias("avg_sentiment_score"),
                 F.count_if(F.col("sentiment_label") == "positive").alias("positive_count"),
                 F.count_if(F.col("sentiment_label") == "negative").alias("negative_count")))


def buyer_activity(silver_sales: DataFrame) -> DataFrame:
    """Per buyer (trimmed username): transactions, revenue, quantity, first and last
    sale date and the number of distinct months with a purchase.  A hot buyer such
    as ``guest`` is combined partially on every partition before the shuffle."""
    return (silver_sales.groupBy("username")
            .agg(F.count(F.lit(1)).alias("num_transactions"),
                 F.sum("total_amount_calc").cast(schemas.MONEY_SUM).alias("total_revenue"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"),
                 F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"),
                 F.count_distinct(F.date_format("sale_date", "yyyy-MM")).alias("active_months")))


BUYER_ACTIVITY_SQL = f"""
WITH silver_sales AS ({SILVER_SALES_SQL})
SELECT username, count(*) AS num_transactions, CAST(sum(total_amount_calc) AS DECIMAL(36,2)) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
       count(DISTINCT strftime(sale_date, '%Y-%m')) AS active_months
FROM silver_sales GROUP BY username
"""

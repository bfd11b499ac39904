"""Gold aggregates for the dashboards.

All three are plain grouped aggregates: Spark combines partial sums and
counts on each partition before the shuffle, so a hot group costs one
partial row per partition rather than one task holding its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillcraft import schemas
from tillcraft.functions.money import mean_score, mean_to_cents
from tillcraft.plans.silver_sales import SILVER_SALES_SQL

SALES_MEASURES = ["total_revenue", "total_quantity", "avg_unit_price", "num_transactions"]


def _sales_measures():
    return [F.sum("total_amount_calc").cast(schemas.MONEY_SUM).alias("total_revenue"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            mean_to_cents(F.col("unit_price")).alias("avg_unit_price"),
            F.count(F.lit(1)).alias("num_transactions")]


def sales_by_month(silver_sales: DataFrame) -> DataFrame:
    """Revenue, quantity, mean unit price and transactions per year, month,
    trimmed country and product.  Case variants are groups of their own."""
    return (silver_sales
            .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
                     "country", "product")
            .agg(*_sales_measures()))


def sales_by_product(silver_sales: DataFrame) -> DataFrame:
    """The same measures per product over all time, from silver rows (the mean
    price is over rows, never a mean of monthly means)."""
    return silver_sales.groupBy("product").agg(*_sales_measures())


def feedback_by_campaign(silver_feedback: DataFrame) -> DataFrame:
    """Rows and mean non-null score per (campaign_id, product); null values group
    on their own."""
    return (silver_feedback.groupBy("campaign_id", "product")
            .agg(F.count(F.lit(1)).alias("feedback_count"),
                 mean_score(F.col("sentiment_score")).alias("avg_sentiment_score")))


# DuckDB statements of the sales aggregates over a ``silver_sales`` view.  The
# mean price is rounded to cents in exact integer arithmetic (micro-units),
# because DuckDB averages decimals as doubles.
SALES_BY_MONTH_SILVER_SQL = """
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       country, product,
       CAST(sum(total_amount_calc) AS DECIMAL(36,2)) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(CAST((CAST(sum(unit_price * 1000000) AS HUGEINT) + count(*) * 5000) // (count(*) * 10000)
            AS DECIMAL(26,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(26,2)) AS avg_unit_price,
       count(*) AS num_transactions
FROM silver_sales GROUP BY ALL
"""

SALES_BY_PRODUCT_SILVER_SQL = """
SELECT product,
       CAST(sum(total_amount_calc) AS DECIMAL(36,2)) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(CAST((CAST(sum(unit_price * 1000000) AS HUGEINT) + count(*) * 5000) // (count(*) * 10000)
            AS DECIMAL(26,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(26,2)) AS avg_unit_price,
       count(*) AS num_transactions
FROM silver_sales GROUP BY ALL
"""


def _over_bronze(statement: str) -> str:
    return f"WITH silver_sales AS ({SILVER_SALES_SQL})\n{statement}"


# The same aggregates stated over the bronze ``sale_entries`` view.
SALES_BY_MONTH_SQL = _over_bronze(SALES_BY_MONTH_SILVER_SQL)
SALES_BY_PRODUCT_SQL = _over_bronze(SALES_BY_PRODUCT_SILVER_SQL)
RANK_PRODUCTS_SQL = _over_bronze(f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, product) AS INTEGER) AS position, *
FROM ({SALES_BY_PRODUCT_SILVER_SQL})
""")

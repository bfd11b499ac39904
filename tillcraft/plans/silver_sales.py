"""Clean sales: validity filter, duplicate removal, trimming and amount checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillcraft.functions.money import amount_gap, line_amount
from tillcraft.operators.clean import dedupe_sales, filter_valid_sales

SILVER_SALES_COLUMNS = ["source_id", "username", "sale_date", "country", "product", "quantity",
                        "unit_price", "total_amount_raw", "total_amount_calc",
                        "amount_discrepancy"]


def trim_spaces(c: str) -> Column:
    """Strip U+0020 spaces from both ends; tabs and line breaks stay."""
    return F.trim(F.col(c))


def build_silver_sales(bronze_sales: DataFrame) -> DataFrame:
    """Silver sales rows from bronze sales.

    Invalid rows are dropped first, duplicates are removed on the untrimmed
    values (so ``' France '`` and ``'France'`` both survive and later share a
    gold group), then text is trimmed and the line amount recomputed.  Rows
    whose stated total disagrees are kept; the gap is measured instead.
    """
    kept = dedupe_sales(filter_valid_sales(bronze_sales))
    return kept.select(
        F.col("id").alias("source_id"),
        trim_spaces("username").alias("username"),
        "sale_date",
        trim_spaces("country").alias("country"),
        trim_spaces("product").alias("product"),
        "quantity", "unit_price",
        F.col("total_amount").alias("total_amount_raw"),
        line_amount(F.col("quantity"), F.col("unit_price")).alias("total_amount_calc"),
        amount_gap(F.col("total_amount"), F.col("quantity"), F.col("unit_price"))
        .alias("amount_discrepancy"),
    )


# DuckDB statement of the clean-sales rules over the bronze ``sale_entries`` view.
SILVER_SALES_SQL = """
WITH valid AS (
  SELECT * FROM sale_entries
  WHERE username IS NOT NULL AND sale_date IS NOT NULL AND country IS NOT NULL
    AND product IS NOT NULL AND quantity > 0 AND unit_price > 0),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY username, sale_date, country, product, quantity,
                                            unit_price ORDER BY id) AS rn
  FROM valid)
SELECT id AS source_id, trim(username, ' ') AS username, sale_date,
       trim(country, ' ') AS country, trim(product, ' ') AS product, quantity, unit_price,
       total_amount AS total_amount_raw,
       CAST(round(quantity * unit_price, 2) AS DECIMAL(26,2)) AS total_amount_calc,
       CAST(round(abs(total_amount - quantity * unit_price), 2) AS DECIMAL(26,2))
         AS amount_discrepancy
FROM firsts WHERE rn = 1
"""

# DuckDB statements of the single-column functions over every bronze sale.
TRIM_TEXT_SQL = """
SELECT id, trim(username, ' ') AS username, trim(country, ' ') AS country, trim(product, ' ') AS product
FROM sale_entries
"""
RECOMPUTE_AMOUNT_SQL = """
SELECT id, quantity, unit_price, CAST(round(quantity * unit_price, 2) AS DECIMAL(26,2)) AS total_amount_calc
FROM sale_entries
"""
AMOUNT_DISCREPANCY_SQL = """
SELECT id, CAST(round(abs(total_amount - quantity * unit_price), 2) AS DECIMAL(26,2)) AS amount_discrepancy
FROM sale_entries
"""
YEAR_MONTH_SQL = """
SELECT id, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month FROM sale_entries
"""

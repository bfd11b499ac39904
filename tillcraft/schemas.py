"""Typed columns of the nine layer tables.

Every table starts with ``id``.  Money keeps exact decimals: input amounts are
``decimal(18,6)``, rounded line amounts ``decimal(26,2)`` and their sums
``decimal(36,2)``; scores have four places and their means eight.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DateType(), T.LongType(), T.IntegerType()
TS = T.TimestampNTZType()
MONEY_IN = T.DecimalType(18, 6)
MONEY = T.DecimalType(26, 2)
MONEY_SUM = T.DecimalType(36, 2)
SCORE = T.DecimalType(5, 4)
SCORE_MEAN = T.DecimalType(9, 8)
SECONDS = T.DecimalType(12, 2)


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in fields])


BRONZE_SALES = _schema(("id", L, False), ("username", S, True), ("sale_date", D, True),
                       ("country", S, True), ("product", S, True), ("quantity", I, True),
                       ("unit_price", MONEY_IN, True), ("total_amount", MONEY_IN, True))

BRONZE_FEEDBACK = _schema(("id", L, False), ("username", S, True), ("feedback_date", D, True),
                          ("campaign_id", S, True), ("comment", S, True))

BRONZE_CAMPAIGN_PRODUCT = _schema(("id", L, False), ("campaign_id", S, True), ("product", S, True))

INGESTION_LOG = _schema(("id", L, False), ("file_name", S, True), ("table_name", S, True),
                        ("rows_inserted", L, True), ("rows_updated", L, True),
                        ("rows_skipped", L, True), ("status", S, True),
                        ("error_message", S, True), ("duration_seconds", SECONDS, True),
                        ("ingested_at", TS, True))

SILVER_SALES = _schema(("id", L, False), ("source_id", L, False), ("username", S, False),
                       ("sale_date", D, False), ("country", S, False), ("product", S, False),
                       ("quantity", I, False), ("unit_price", MONEY_IN, False),
                       ("total_amount_raw", MONEY_IN, True), ("total_amount_calc", MONEY, True),
                       ("amount_discrepancy", MONEY, True), ("transformed_at", TS, True))

SILVER_FEEDBACK = _schema(("id", L, False), ("source_id", L, False), ("username", S, False),
                          ("feedback_date", D, True), ("campaign_id", S, True),
                          ("product", S, True), ("comment", S, True),
                          ("sentiment_score", SCORE, True), ("sentiment_label", S, True),
                          ("transformed_at", TS, True))

GOLD_SALES_BY_MONTH = _schema(("id", L, False), ("year", I, False), ("month", I, False),
                              ("country", S, False), ("product", S, False),
                              ("total_revenue", MONEY_SUM, True), ("total_quantity", L, True),
                              ("avg_unit_price", MONEY, True), ("num_transactions", L, True),
                              ("aggregated_at", TS, True))

GOLD_SALES_BY_PRODUCT = _schema(("id", L, False), ("product", S, False),
                                ("total_revenue", MONEY_SUM, True), ("total_quantity", L, True),
                                ("avg_unit_price", MONEY, True), ("num_transactions", L, True),
                                ("aggregated_at", TS, True))

GOLD_FEEDBACK_BY_CAMPAIGN = _schema(("id", L, False), ("campaign_id", S, False),
                                    ("product", S, True), ("feedback_count", L, True),
                                    ("avg_sentiment_score", SCORE_MEAN, True),
                                    ("aggregated_at", TS, True))

# The nine layer tables in declaration order.
LAYER_TABLES = {
    "sales": BRONZE_SALES,
    "feedback": BRONZE_FEEDBACK,
    "campaign_product": BRONZE_CAMPAIGN_PRODUCT,
    "ingestion_log": INGESTION_LOG,
    "silver_sales": SILVER_SALES,
    "silver_feedback": SILVER_FEEDBACK,
    "gold_sales_by_month": GOLD_SALES_BY_MONTH,
    "gold_sales_by_product": GOLD_SALES_BY_PRODUCT,
    "gold_feedback_by_campaign": GOLD_FEEDBACK_BY_CAMPAIGN,
}

# Unique keys that drive the merges into each table (none for append-only ones).
TABLE_KEYS = {
    "feedback": ["username", "campaign_id", "feedback_date"],
    "campaign_product": ["campaign_id", "product"],
    "silver_sales": ["source_id"],
    "silver_feedback": ["source_id"],
    "gold_sales_by_month": ["year", "month", "country", "product"],
    "gold_sales_by_product": ["product"],
    "gold_feedback_by_campaign": ["campaign_id", "product"],
}

# Rules that every write of a silver or gold table keeps: columns that are never null,
# and a key that no two rows share.  In ``NULLS_EQUAL`` tables null key parts are equal.
NOT_NULL = {
    "silver_sales": ["username", "sale_date", "country", "product", "quantity", "unit_price"],
    "silver_feedback": ["username"],
    "gold_sales_by_month": ["year", "month", "country", "product"],
    "gold_sales_by_product": ["product"],
    "gold_feedback_by_campaign": ["campaign_id"],
}
NULLS_EQUAL = {"gold_feedback_by_campaign"}

"""Clean feedback: validity filter, one campaign product, trimming and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillcraft.operators.clean import attach_product, filter_valid_feedback
from tillcraft.plans.scoring import CommentScorer

SILVER_FEEDBACK_COLUMNS = ["source_id", "username", "feedback_date", "campaign_id", "product",
                           "comment", "sentiment_score", "sentiment_label"]


def unscored_silver_feedback(bronze_feedback: DataFrame, campaign_map: DataFrame) -> DataFrame:
    """Clean feedback rows before scoring (score and label null).

    The product comes from the campaign's lowest-id map row, matched on the
    exact, untrimmed campaign id; comments are trimmed after the validity test,
    so a spaces-only comment is kept and stored empty.
    """
    kept = filter_valid_feedback(bronze_feedback)
    return (attach_product(kept, campaign_map)
            .select(F.col("id").alias("source_id"), F.trim("username").alias("username"),
                    "feedback_date", "campaign_id", "product",
                    F.trim("comment").alias("comment"),
                    F.lit(None).cast("decimal(5,4)").alias("sentiment_score"),
                    F.lit(None).cast("string").alias("sentiment_label")))


def score_silver_feedback(unscored: DataFrame, scorer: CommentScorer) -> DataFrame:
    """Fill score and label of every row from its trimmed comment."""
    scored = scorer.annotate(unscored.drop("sentiment_score", "sentiment_label"), "comment")
    return scored.select(*SILVER_FEEDBACK_COLUMNS)


# DuckDB statement of the unscored clean feedback over the bronze views.
UNSCORED_SILVER_FEEDBACK_SQL = """
WITH first_product AS (
  SELECT campaign_id, product FROM (
    SELECT campaign_id, product, row_number() OVER (PARTITION BY campaign_id ORDER BY id) AS rn
    FROM campaign_links WHERE campaign_id IS NOT NULL) WHERE rn = 1)
SELECT f.id AS source_id, trim(f.username, ' ') AS username, f.feedback_date, f.campaign_id, p.product,
       trim(f.comment, ' ') AS comment
FROM feedback_entries f LEFT JOIN first_product p ON f.campaign_id = p.campaign_id
WHERE f.username IS NOT NULL AND f.comment IS NOT NULL AND f.comment <> ''
"""

FILTER_UNSCORED_SQL = f"SELECT source_id, comment FROM ({UNSCORED_SILVER_FEEDBACK_SQL}) WHERE comment IS NOT NULL"

UNMAPPED_CAMPAIGN_FEEDBACK_SQL = f"""
WITH silver AS ({UNSCORED_SILVER_FEEDBACK_SQL}),
known AS (SELECT DISTINCT lower(trim(campaign_id, ' ')) AS id FROM campaign_links WHERE campaign_id IS NOT NULL)
SELECT s.campaign_id, count(*) AS feedback_count, min(s.feedback_date) AS first_date,
       max(s.feedback_date) AS last_date, bool_or(k.id IS NOT NULL) AS near_match
FROM silver s LEFT JOIN known k ON lower(trim(s.campaign_id, ' ')) = k.id
WHERE s.product IS NULL GROUP BY s.campaign_id
"""

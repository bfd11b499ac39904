"""Validity filters, first-row-per-group deduplication and campaign enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

SALES_DUPLICATE_KEY = ["username", "sale_date", "country", "product", "quantity", "unit_price"]
FEEDBACK_KEY = ["username", "campaign_id", "feedback_date"]


def valid_sales_condition():
    """A bronze sale is usable when its text keys are present and quantity and price are positive.

    Empty strings pass; the stated total is not tested.
    """
    return (F.col("username").isNotNull() & F.col("sale_date").isNotNull()
            & F.col("country").isNotNull() & F.col("product").isNotNull()
            & F.coalesce(F.col("quantity") > 0, F.lit(False))
            & F.coalesce(F.col("unit_price") > 0, F.lit(False)))


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    """Bronze sales rows that may enter silver."""
    return sales.filter(valid_sales_condition())


def valid_feedback_condition():
    """Feedback needs a user and a comment that is not null or exactly ''.

    The test is on the raw comment, so spaces-only comments pass.
    """
    return F.col("username").isNotNull() & F.coalesce(F.col("comment") != "", F.lit(False))


def filter_valid_feedback(feedback: DataFrame) -> DataFrame:
    """Bronze feedback rows that may enter silver."""
    return feedback.filter(valid_feedback_condition())


def first_per_group(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the smallest ``order`` tuple in each group of equal ``keys``.

    Nulls in keys compare equal.  Implemented as ``min(struct(order..., rest...))``
    so the reduction is a partial (map-side) aggregate: a group holding a third of
    all rows is combined on every partition before the shuffle instead of landing
    whole in one task, as a ``row_number`` window would.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = F.min(F.struct(*order, *rest)).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, "_first.*").select(*df.columns)


def dedupe_sales(valid_sales: DataFrame) -> DataFrame:
    """Keep the lowest id among sales equal in untrimmed user, date, country, product,
    quantity and price.  The stated total is not compared."""
    rest = [c for c in valid_sales.columns if c not in SALES_DUPLICATE_KEY and c != "id"]
    return (valid_sales.groupBy(*SALES_DUPLICATE_KEY)
            .agg(F.min("id").alias("id"), *(F.min_by(c, "id").alias(c) for c in rest))
            .select(*valid_sales.columns))


def duplicate_groups(sales: DataFrame) -> DataFrame:
    """One row per set of sales equal on the duplicate key (nulls equal): lowest id,
    number of copies and number of distinct non-null stated totals."""
    return (sales.groupBy(*SALES_DUPLICATE_KEY)
            .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("total_amount").alias("distinct_totals"))
            .select("id", "copies", "distinct_totals"))


def one_product_per_campaign(campaign_map: DataFrame) -> DataFrame:
    """The product of each campaign's lowest-id map row (even a null product) and
    the number of map rows of the campaign.  Reduces the map before the join so
    feedback never fans out."""
    return (campaign_map.groupBy("campaign_id")
            .agg(F.min(F.struct("id", "product")).alias("_first"),
                 F.count(F.lit(1)).alias("products"))
            .select("campaign_id", F.col("_first.product").alias("product"), "products"))


def attach_product(feedback: DataFrame, campaign_map: DataFrame) -> DataFrame:
    """Feedback with the product of its campaign (lowest map id), null when unmapped.

    Campaign ids compare exactly: untrimmed and case-sensitive.  The reduced map
    holds one row per campaign; adaptive execution broadcasts it when its runtime
    size allows and splits skewed campaign partitions otherwise.
    """
    products = (one_product_per_campaign(campaign_map.filter(F.col("campaign_id").isNotNull()))
                .select("campaign_id", F.col("product").alias("_product")))
    return (feedback.join(products, "campaign_id", "left")
            .withColumnRenamed("_product", "product"))


def enrich_feedback_product(feedback: DataFrame, campaign_map: DataFrame) -> DataFrame:
    """Left join of feedback to every matching map row, fanning out multi-product campaigns."""
    links = campaign_map.filter(F.col("campaign_id").isNotNull()).select(
        "campaign_id", F.col("id").alias("link_id"), "product")
    return (feedback.select(F.col("id").alias("feedback_id"), "campaign_id")
            .join(links, "campaign_id", "left")
            .select("feedback_id", "campaign_id", "link_id", "product"))


# DuckDB statements of the bronze filters and duplicate groups.
VALID_SALES_SQL = """
SELECT id FROM sale_entries
WHERE username IS NOT NULL AND sale_date IS NOT NULL AND country IS NOT NULL
  AND product IS NOT NULL AND quantity > 0 AND unit_price > 0
"""

VALID_FEEDBACK_SQL = """
SELECT id FROM feedback_entries WHERE username IS NOT NULL AND comment IS NOT NULL AND comment <> ''
"""

DUPLICATE_GROUPS_SQL = """
SELECT min(id) AS id, count(*) AS copies, count(DISTINCT total_amount) AS distinct_totals
FROM sale_entries GROUP BY username, sale_date, country, product, quantity, unit_price
"""

ONE_PRODUCT_SQL = """
SELECT campaign_id, product, products FROM (
  SELECT campaign_id, product, count(*) OVER (PARTITION BY campaign_id) AS products,
         row_number() OVER (PARTITION BY campaign_id ORDER BY id) AS rn
  FROM campaign_links) WHERE rn = 1
"""

ENRICH_SQL = """
SELECT f.id AS feedback_id, f.campaign_id, c.id AS link_id, c.product
FROM feedback_entries f LEFT JOIN campaign_links c ON f.campaign_id = c.campaign_id
"""


def optional_equals(df: DataFrame, filters: dict) -> DataFrame:
    """AND of exact, case-sensitive matches; a filter of None or '' does not apply."""
    for column, value in filters.items():
        if value:
            df = df.filter(F.col(column) == F.lit(value))
    return df

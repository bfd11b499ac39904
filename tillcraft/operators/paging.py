"""Bounded pages and globally numbered rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillcraft.config import scratch_root

PAGE_DEFAULT, PAGE_MAX = 50, 500
LOG_PAGE_DEFAULT, LOG_PAGE_MAX = 20, 200


def check_page(limit: int, offset: int = 0, max_limit: int = PAGE_MAX) -> None:
    """Refuse a limit outside [1, max_limit] or a negative offset."""
    if not isinstance(limit, int) or limit < 1 or limit > max_limit:
        raise ValueError(f"limit must be between 1 and {max_limit}, got {limit!r}")
    if not isinstance(offset, int) or offset < 0:
        raise ValueError(f"offset must be a non-negative integer, got {offset!r}")


def page(df: DataFrame, order: list[Column], limit: int = PAGE_DEFAULT, offset: int = 0,
         max_limit: int = PAGE_MAX) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of ``df`` in ``order`` plus their 1-based
    ``position`` in the page.

    The sort and the limit fuse into one top-k (each partition keeps at most
    ``offset+limit`` rows), so the whole table is never sorted; only the page
    itself, at most ``max_limit`` rows, is numbered in one task.
    """
    check_page(limit, offset, max_limit)
    rows = df.orderBy(*order).offset(offset).limit(limit) if offset else df.orderBy(*order).limit(limit)
    numbered = rows.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("position", *df.columns)


def number_all(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Every row of ``df`` with its 1-based place in ``order``, without a global window.

    The rows are range-partitioned by the sort, materialised in the shared
    checkpoint folder so that both passes see the same partitions, counted per
    partition, and numbered as partition offset + place within the partition.
    Only the per-partition counts (one row per partition) are broadcast.
    """
    scratch_root(df.sparkSession)
    ordered = (df.orderBy(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_row", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.withColumn(
        "_start", F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (ordered.join(F.broadcast(starts.select("_part", "_start")), "_part")
            .withColumn(name, F.col("_start") + within + 1)
            .select(name, *df.columns))


def page_sql(table: str, columns: str, order: str, limit: int, offset: int) -> str:
    """DuckDB statement of one numbered page of a table."""
    return (f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, {columns} "
            f"FROM (SELECT {columns} FROM {table} ORDER BY {order} LIMIT {limit} OFFSET {offset})")


# DuckDB statements of the bronze pages and the run-log page, with their default arguments.
PAGE_SALES_SQL = page_sql("sale_entries", "id, username, sale_date, country, product, quantity, unit_price, "
                          "total_amount", "id", 500, 1000)
PAGE_FEEDBACK_SQL = page_sql("feedback_entries", "id, username, feedback_date, campaign_id, comment", "id", 200, 100)
PAGE_CAMPAIGN_PRODUCTS_SQL = page_sql("campaign_links", "id, campaign_id, product", "id", 10, 5)
LATEST_RUNS_SQL = page_sql("load_runs", "id, file_name, table_name, rows_inserted, rows_updated, rows_skipped, "
                           "status, error_message, duration_seconds, ingested_at",
                           "ingested_at DESC NULLS FIRST, id DESC", 200, 0)

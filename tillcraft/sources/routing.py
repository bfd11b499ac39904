"""Classify landed files by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def file_kind(name: Column) -> Column:
    """'campaign_product', 'sales' or 'ignored' for ``.csv`` names (case-sensitive,
    map first), 'feedback' for ``.json`` names, else 'ignored'."""
    return (F.when(name.endswith(".csv"),
                   F.when(name.contains("campaign_product"), "campaign_product")
                   .when(name.contains("sales"), "sales").otherwise("ignored"))
            .when(name.endswith(".json"), "feedback")
            .otherwise("ignored"))


def route_files(csv_lines: DataFrame, feedback_files: DataFrame) -> DataFrame:
    """One row per landed file name with its kind."""
    names = (csv_lines.select("file_name").distinct()
             .unionByName(feedback_files.select("file_name").distinct()).distinct())
    return names.select("file_name", file_kind(F.col("file_name")).alias("kind"))


def files_of_kind(csv_lines: DataFrame, kind: str) -> DataFrame:
    """The CSV lines of files routed to ``kind``."""
    return csv_lines.filter(file_kind(F.col("file_name")) == kind)


# DuckDB statement of the routing rule over the ``csv_lines`` and ``feedback_files`` views.
ROUTE_FILES_SQL = """
SELECT file_name,
       CASE WHEN file_name LIKE '%.csv' THEN
              CASE WHEN contains(file_name, 'campaign_product') THEN 'campaign_product'
                   WHEN contains(file_name, 'sales') THEN 'sales' ELSE 'ignored' END
            WHEN file_name LIKE '%.json' THEN 'feedback' ELSE 'ignored' END AS kind
FROM (SELECT file_name FROM csv_lines UNION SELECT file_name FROM feedback_files)
"""

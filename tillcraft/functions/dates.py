"""Dates and timestamps as ISO 8601 text, for files and reports."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def iso_date(date: Column) -> Column:
    """A date as ``2025-01-31``."""
    return F.date_format(date, "yyyy-MM-dd")


def iso_timestamp(at: Column) -> Column:
    """A timestamp as ``2025-01-31T09:30:00``, with six more digits if it has a fraction of a second."""
    return F.regexp_replace(F.date_format(at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), r"\.000000$", "")

"""Exact decimal money arithmetic for sales lines.

Amounts stay decimals end to end: doubles get cents wrong (3 x 1.005 must
round to 3.02).  Spark's decimal ``round`` rounds halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tillcraft import schemas


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit_price rounded to cents, halves away from zero."""
    return F.round(quantity * unit_price, 2).cast(schemas.MONEY)


def amount_gap(total: Column, quantity: Column, unit_price: Column) -> Column:
    """|stated total - quantity x unit_price| on the unrounded product, to cents.

    Null when the stated total is null.
    """
    return F.round(F.abs(total - quantity * unit_price), 2).cast(schemas.MONEY)


def mean_to_cents(values: Column) -> Column:
    """Plain mean of decimal prices rounded to cents, halves away from zero.

    Rounded once, in whole millionths: an average is already rounded to ten places,
    and rounding that again can carry a mean just below half a cent upwards.
    """
    total, count = F.sum(values), F.count(values)
    millionths = (F.abs(total) * 1_000_000).cast("decimal(38,0)")
    cents = F.call_function("div", 2 * millionths + 10_000 * count, 20_000 * F.nullif(count, F.lit(0)))
    return (F.signum(total).cast("int") * cents / 100).cast(schemas.MONEY)


def mean_score(scores: Column) -> Column:
    """Mean of the non-null four-place scores to eight places, halves away from zero."""
    return F.avg(scores).cast(schemas.SCORE_MEAN)


def year_month_columns(date_col: str) -> list[Column]:
    """Integer year and month of a date column."""
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]

"""Numeric expression helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c) -> Column:
    """NaN marks "no value" in delivered data; Spark orders NaN above every
    number, so it must become NULL before any comparison."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round_away(c, digits: int) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, digits)


def safe_div(num, den) -> Column:
    """num / den, NULL when den is 0 or NULL (ANSI-safe)."""
    return F.try_divide(num, den)

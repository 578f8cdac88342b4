"""Ratios that tolerate a zero or missing divisor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator, denominator) -> Column:
    """``numerator / denominator``; NULL for a zero or NULL divisor."""
    return F.try_divide(_col(numerator), _col(denominator))

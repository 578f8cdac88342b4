"""Calendar fields of wall-clock timestamps and fixed-width buckets.

All are built-in expressions, so they run inside whole-stage code generation.
For ``timestamp_ntz`` input none of them depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_number(ts) -> Column:
    return F.year(_col(ts))


def month_number(ts) -> Column:
    """Month 1-12; different years share a number."""
    return F.month(_col(ts))


def day_of_month(ts) -> Column:
    return F.dayofmonth(_col(ts))


def day_of_year(ts) -> Column:
    return F.dayofyear(_col(ts))


def hour_of_day(ts) -> Column:
    return F.hour(_col(ts))


def weekday_name(ts) -> Column:
    """Three-letter English weekday name, ``Mon`` to ``Sun``."""
    return F.date_format(_col(ts), "E")


def days_since(ts, origin: dt.date | str) -> Column:
    """Whole calendar days from ``origin`` to the date of ``ts``."""
    return F.datediff(F.to_date(_col(ts)), F.lit(dt.date.fromisoformat(str(origin))))


def fixed_bucket(value, width: int) -> Column:
    """Bucket number ``floor(value / width)`` as an integer."""
    return F.floor(_col(value) / F.lit(width)).cast("int")

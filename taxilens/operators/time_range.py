"""Pickup-time ranges that also prune month-partitioned trip tables.

A trip table written by the month-partitioned writer carries ``pickup_year``
and ``pickup_month`` partition columns. A range on ``pickup_ts`` alone does
not prune folders (and ``timestamp_ntz`` statistics do not skip row
groups), so when those columns are present the same range is also stated on
them; Spark then lists and reads only the matching month folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION_COLUMNS = ("pickup_year", "pickup_month")


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime(value.year, value.month, value.day)


def _wall_clock(value: dt.datetime) -> Column:
    """A literal without a time zone; a datetime literal would be read in the host's zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _month_index(year, month):
    return year * 12 + month - 1


def where_pickup_between(trips: DataFrame, start=None, end=None, ts: str = "pickup_ts") -> DataFrame:
    """Trips with ``start <= pickup < end`` (either bound optional).

    NULL pickups never qualify. On a month-partitioned table the bounds are
    repeated on the partition columns, which prunes whole months.
    """
    cond = F.col(ts).isNotNull()
    month_cond = None
    has_partitions = all(c in trips.columns for c in PARTITION_COLUMNS)
    index = _month_index(F.col("pickup_year"), F.col("pickup_month"))
    if start is not None:
        start = _as_datetime(start)
        cond = cond & (F.col(ts) >= _wall_clock(start))
        month_cond = index >= F.lit(_month_index(start.year, start.month))
    if end is not None:
        end = _as_datetime(end)
        cond = cond & (F.col(ts) < _wall_clock(end))
        last = end - dt.timedelta(microseconds=1)
        upper = index <= F.lit(_month_index(last.year, last.month))
        month_cond = upper if month_cond is None else month_cond & upper
    if has_partitions and month_cond is not None:
        trips = trips.where(month_cond)
    return trips.where(cond)


def where_pickup_month(trips: DataFrame, month: int, ts: str = "pickup_ts") -> DataFrame:
    """Trips picked up in month number ``month`` of any year (NULL pickups drop out).

    On a month-partitioned table only that month's folders of every year are read.
    """
    if "pickup_month" in trips.columns:
        trips = trips.where(F.col("pickup_month") == F.lit(month))
    return trips.where(F.month(F.col(ts)) == F.lit(month))

"""Fixed-width time windows over wall-clock timestamps.

Both forms use Spark's ``window`` expression; the bounds come out as the
columns ``window_start`` and ``window_end`` (half-open).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1)


def _window(df: DataFrame, ts: str, days: int, start_seconds: int = 0) -> DataFrame:
    width = f"{days} days"
    w = F.window(F.col(ts), width, width, f"{start_seconds} seconds") if start_seconds else F.window(F.col(ts), width)
    return df.withColumn("_w", w).withColumn("window_start", F.col("_w.start")).withColumn(
        "window_end", F.col("_w.end")
    ).drop("_w")


def tumbling_windows(df: DataFrame, ts: str, days: int) -> DataFrame:
    """Assign each row to ``[1970-01-01 + k*days, 1970-01-01 + (k+1)*days)``.

    Rows with a NULL time get no window and are dropped.
    """
    return _window(df, ts, days)


def anchored_windows(df: DataFrame, ts: str, days: int, anchor) -> DataFrame:
    """Assign each row to ``[anchor + k*days, anchor + (k+1)*days)``.

    The anchor's distance from the epoch, modulo the width, becomes the
    window offset, so windows line up with the anchor for every k.
    """
    if isinstance(anchor, str):
        anchor = dt.datetime.fromisoformat(anchor)
    elif isinstance(anchor, dt.date) and not isinstance(anchor, dt.datetime):
        anchor = dt.datetime(anchor.year, anchor.month, anchor.day)
    width = days * 86400
    offset = int((anchor - _EPOCH).total_seconds()) % width
    return _window(df, ts, days, offset)

"""Fixed-width windows: anchored at any instant, or at the epoch."""

from __future__ import annotations

import datetime as dt

from taxilens.operators.windows import anchored_windows, tumbling_windows


def _frame(spark, times):
    return spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")


def test_anchored_windows_start_at_the_anchor(spark):
    anchor = dt.datetime(2022, 1, 1, 6, 30)
    times = [anchor, anchor + dt.timedelta(days=14, hours=23), anchor + dt.timedelta(days=15), anchor - dt.timedelta(seconds=1)]
    rows = anchored_windows(_frame(spark, times), "ts", 15, anchor).orderBy("ts").collect()
    got = {r["ts"]: (r["window_start"], r["window_end"]) for r in rows}
    assert got[anchor] == (anchor, anchor + dt.timedelta(days=15))
    assert got[anchor + dt.timedelta(days=14, hours=23)][0] == anchor
    assert got[anchor + dt.timedelta(days=15)][0] == anchor + dt.timedelta(days=15)
    assert got[anchor - dt.timedelta(seconds=1)][0] == anchor - dt.timedelta(days=15)


def test_epoch_windows_cover_stray_years(spark):
    times = [dt.datetime(2002, 12, 31, 0, 11), dt.datetime(2041, 1, 1, 0, 9), None]
    rows = tumbling_windows(_frame(spark, times), "ts", 15).collect()
    assert len(rows) == 2
    for r in rows:
        start = r["window_start"]
        assert (start - dt.datetime(1970, 1, 1)).total_seconds() % (15 * 86400) == 0
        assert start <= r["ts"] < r["window_end"] == start + dt.timedelta(days=15)

"""Forecast of the pickups of every zone and hour, to place taxis ahead of demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.operators.lookup import bounded_broadcast
from taxilens.operators.time_range import where_pickup_between
from taxilens.sources import TableFolder

#: Weeks of past trips that a forecast learns from.
WEEKS = 52
#: How many pickups a zone needs in an hour of the week before its own count weighs as much as what is expected of it.
PRIOR_PICKUPS = 4.0
#: The recorded hour that forecasts are compared with lies this many days back, on the same weekday.
DAYS_BACK = 35


def _month(start: str) -> tuple[dt.date, dt.date]:
    first = dt.date.fromisoformat(start).replace(day=1)
    return first, (first + dt.timedelta(days=31)).replace(day=1)


def _hour_of_week(ts) -> Column:
    return (F.weekday(ts) * 24 + F.hour(ts)).alias("week_hour")


def hourly_rates(trips: DataFrame, before: dt.date, weeks: int = WEEKS) -> DataFrame:
    """``pickup_id, week_hour, rate``: expected pickups per hour of the week, from the trips of the last ``weeks``.

    The count of a zone in that hour of the week is drawn towards what the
    zone's total and the hour's share of all trips suggest, the more so the
    fewer pickups there are. So quiet zones follow the common daily and weekly
    rhythm and busy ones their own. Hours in which a zone had no pickup are in
    the result as well.
    """
    past = where_pickup_between(trips, before - dt.timedelta(weeks=weeks), before)
    counts = past.groupBy("pickup_id", _hour_of_week("pickup_ts")).agg(F.count(F.lit(1)).alias("pickups"))
    zones = counts.groupBy("pickup_id").agg(F.sum("pickups").alias("zone_pickups"))
    rhythm = counts.groupBy("week_hour").agg(F.sum("pickups").alias("hour_pickups"))
    # 168 rows at most.
    share = F.col("hour_pickups") / F.sum("hour_pickups").over(Window.partitionBy())
    rhythm = F.broadcast(rhythm.select("week_hour", share.alias("share")))
    expected = zones.withColumn("week_hour", F.explode(F.sequence(F.lit(0), F.lit(167)))).join(rhythm, "week_hour")
    own = expected.join(counts, ["pickup_id", "week_hour"], "left")
    prior = F.col("zone_pickups") * F.col("share") / F.lit(float(weeks))
    rate = (F.coalesce("pickups", F.lit(0)) + PRIOR_PICKUPS) / (F.lit(float(weeks)) + PRIOR_PICKUPS / prior)
    return own.select("pickup_id", "week_hour", rate.alias("rate"))


def forecast_zone_hour_demand(trips: DataFrame, zones: DataFrame, month: str = "2023-12-01", weeks: int = WEEKS) -> DataFrame:
    """One row per zone and clock hour of a month: recorded ``trips``, those ``DAYS_BACK`` days before, ``forecast``.

    The forecast uses trips picked up before the month only. Trips without a
    pickup time or with an unknown zone are left out, repeated rows count each
    time. A zone without past trips is forecast 0.
    """
    start, end = _month(month)
    back = F.make_dt_interval(days=F.lit(DAYS_BACK))
    hour = F.date_trunc("hour", F.col("pickup_ts")).cast("timestamp_ntz")
    recent = where_pickup_between(trips, start - dt.timedelta(days=DAYS_BACK), end).select("pickup_id", hour.alias("hour"))
    # Each pickup counts for its own hour and for the one that is compared with it.
    both = recent.select("pickup_id", F.inline(F.array(
        F.struct(F.col("hour").alias("hour_start"), F.lit(1).alias("now"), F.lit(0).alias("earlier")),
        F.struct((F.col("hour") + back).alias("hour_start"), F.lit(0).alias("now"), F.lit(1).alias("earlier")),
    )))
    recorded = both.groupBy("pickup_id", "hour_start").agg(F.sum("now").alias("trips"), F.sum("earlier").alias("trips_before"))

    wall = lambda day: F.lit(f"{day} 00:00:00").cast("timestamp_ntz")
    hours = F.sequence(wall(start), wall(end) - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    grid = zones.select("location_id", F.explode(hours).alias("hour_start"))
    grid = grid.withColumns({"pickup_id": F.col("location_id").cast("long"), "week_hour": _hour_of_week("hour_start")})
    rates = bounded_broadcast(hourly_rates(trips, start, weeks))
    joined = grid.join(rates, ["pickup_id", "week_hour"], "left").join(recorded, ["pickup_id", "hour_start"], "left")
    number = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return joined.select(
        "location_id", "hour_start", number("trips"), number("trips_before"), F.coalesce("rate", F.lit(0.0)).alias("forecast")
    )


def run_forecast_zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableFolder(spark, data_dir)
    return forecast_zone_hour_demand(tables.trips(), tables.zones(), "2023-12-01")

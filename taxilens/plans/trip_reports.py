"""The core trip questions: tips to a zone, top tolls, period statistics,
peak hours and tip ratios, with their variants.

Conventions shared by all reports here:

* Trips carry library column names (``pickup_ts``, ``pickup_id`` ...).
* A month is a month number, so different years merge, unless a report
  says it keeps years apart.
* Zones are looked up before any ranking, so a trip with an unknown zone at
  either end can never win.
* Ties are broken on every output column, so results are deterministic.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.functions import (
    day_of_month,
    day_of_year,
    days_since,
    fixed_bucket,
    hour_of_day,
    month_number,
    safe_ratio,
    weekday_name,
    year_number,
)
from taxilens.operators.dedupe import first_trip_per_unordered_pair
from taxilens.operators.lookup import attach_both_zones
from taxilens.operators.ranking import rows_at_group_max, sort_rows, top_k, top_n_per_group
from taxilens.operators.time_range import where_pickup_between, where_pickup_month
from taxilens.operators.windows import anchored_windows, tumbling_windows
from taxilens.sources import TRIP_COLUMNS, TableFolder

log = logging.getLogger(__name__)


def _between_different_zones(trips: DataFrame) -> DataFrame:
    """Trips whose two zone ids are both known and different."""
    return trips.where(
        F.col("pickup_id").isNotNull() & F.col("dropoff_id").isNotNull() & (F.col("pickup_id") != F.col("dropoff_id"))
    )


# ---------------------------------------------------------------------------
# Largest tips to a named zone


def tips_to_zone(trips: DataFrame, zones: DataFrame, month: int = 3, zone: str = "Harbor Point", n: int | None = 1):
    """Trips picked up in ``month`` (any year) and dropped off in zone ``zone``.

    Sorted by tip descending (NULL last), then pickup and dropoff id. With
    ``n`` the first ``n`` rows (a global top-k); with ``n=None`` all of them.
    The name match is exact: case, spaces and accents count.
    """
    joined = attach_both_zones(where_pickup_month(trips, month), zones, columns=("zone_name",))
    rows = joined.where(F.col("dropoff_zone") == F.lit(zone)).select(
        "pickup_id", "pickup_zone", "dropoff_id", "dropoff_zone", "tip"
    )
    order = [F.col("tip").desc_nulls_last(), F.col("pickup_id"), F.col("dropoff_id")]
    return sort_rows(rows, order) if n is None else top_k(rows, order, n)


def top_tip_to_zone(trips: DataFrame, zones: DataFrame, month: int = 3, zone: str = "Harbor Point", n: int = 1):
    """The largest tip among trips of ``month`` ending in ``zone`` (top ``n``)."""
    return tips_to_zone(trips, zones, month, zone, n)


TOP_TIP_TO_ZONE_SQL = """
SELECT t.PULocationID AS pickup_id, pz.Zone AS pickup_zone,
       t.DOLocationID AS dropoff_id, dz.Zone AS dropoff_zone, t.tip_amount AS tip
FROM taxi_trips t
JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
WHERE month(t.tpep_pickup_datetime) = 3 AND dz.Zone = 'Harbor Point'
ORDER BY tip DESC NULLS LAST, pickup_id, dropoff_id
LIMIT 1
"""

TIPS_TO_ZONE_ALL_SQL = TOP_TIP_TO_ZONE_SQL.replace("LIMIT 1\n", "")


def run_top_tip_to_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableFolder(spark, data_dir)
    return top_tip_to_zone(t.trips(), t.zones(), month=3, zone="Harbor Point", n=1)


def run_tips_to_zone_all(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableFolder(spark, data_dir)
    return tips_to_zone(t.trips(), t.zones(), month=3, zone="Harbor Point", n=None)


# ---------------------------------------------------------------------------
# Trips with the highest toll of each month


def monthly_max_toll_trips(trips: DataFrame, zones: DataFrame, by_year: bool = False) -> DataFrame:
    """Every trip whose toll equals its month's highest non-zero toll.

    Months are month numbers (years merge) unless ``by_year``. Zero and NULL
    tolls never count; a negative maximum is allowed; ties and repeated
    trips are all returned. One scan: ``rank() = 1`` per month, trimmed per
    task before the shuffle.
    """
    joined = attach_both_zones(trips, zones, columns=("zone_name",))
    keyed = joined.where(F.col("pickup_ts").isNotNull() & (F.col("tolls") != F.lit(0.0))).withColumn(
        "month", month_number("pickup_ts")
    )
    groups = ["month"]
    if by_year:
        keyed = keyed.withColumn("year", year_number("pickup_ts"))
        groups = ["year", "month"]
    top = rows_at_group_max(keyed, groups, "tolls", name="max_tolls")
    cols = ["pickup_id", "pickup_zone", "dropoff_id", "dropoff_zone", "month", "max_tolls"]
    if by_year:
        cols = ["year", "month", "pickup_id", "pickup_zone", "dropoff_id", "dropoff_zone", "max_tolls"]
    return top.select(*cols).orderBy(*groups, "pickup_id", "dropoff_id")


MONTHLY_MAX_TOLL_TRIPS_SQL = """
WITH big AS (
  SELECT t.PULocationID AS pickup_id, pz.Zone AS pickup_zone,
         t.DOLocationID AS dropoff_id, dz.Zone AS dropoff_zone,
         CAST(month(t.tpep_pickup_datetime) AS INTEGER) AS month, t.tolls_amount AS tolls
  FROM taxi_trips t
  JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
  JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
  WHERE t.tpep_pickup_datetime IS NOT NULL
),
maxima AS (
  SELECT month, max(tolls) AS max_tolls FROM big WHERE tolls <> 0 GROUP BY month
)
SELECT b.pickup_id, b.pickup_zone, b.dropoff_id, b.dropoff_zone, b.month, m.max_tolls
FROM big b JOIN maxima m ON b.month = m.month AND b.tolls = m.max_tolls
ORDER BY b.month, b.pickup_id, b.dropoff_id
"""

MAX_TOLL_TRIPS_BY_YEAR_MONTH_SQL = """
WITH big AS (
  SELECT t.PULocationID AS pickup_id, pz.Zone AS pickup_zone,
         t.DOLocationID AS dropoff_id, dz.Zone AS dropoff_zone,
         CAST(year(t.tpep_pickup_datetime) AS INTEGER) AS year,
         CAST(month(t.tpep_pickup_datetime) AS INTEGER) AS month, t.tolls_amount AS tolls
  FROM taxi_trips t
  JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
  JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
  WHERE t.tpep_pickup_datetime IS NOT NULL
),
maxima AS (
  SELECT year, month, max(tolls) AS max_tolls FROM big WHERE tolls <> 0 GROUP BY year, month
)
SELECT b.year, b.month, b.pickup_id, b.pickup_zone, b.dropoff_id, b.dropoff_zone, m.max_tolls
FROM big b JOIN maxima m ON b.year = m.year AND b.month = m.month AND b.tolls = m.max_tolls
ORDER BY b.year, b.month, b.pickup_id, b.dropoff_id
"""


def run_monthly_max_toll_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableFolder(spark, data_dir)
    return monthly_max_toll_trips(t.trips(), t.zones())


def run_max_toll_trips_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableFolder(spark, data_dir)
    return monthly_max_toll_trips(t.trips(), t.zones(), by_year=True)


# ---------------------------------------------------------------------------
# Mean distance and cost per 15-day period


def period_stats_day_of_year(
    trips: DataFrame, since="2022-01-01", days: int = 15, with_trips: bool = False
) -> DataFrame:
    """Per ``floor(day_of_year / days)`` bucket of trips from ``since`` on.

    Only trips between two different known zone ids count. There is no upper
    date bound, so later years fold into the same buckets: 1-14 January is
    bucket 0 and 15 January starts bucket 1. Returns first and last pickup,
    mean distance and mean total, ordered by first pickup, and on request the
    number of ``trips``.
    """
    rows = _between_different_zones(where_pickup_between(trips, start=since))
    return (
        rows.groupBy(fixed_bucket(day_of_year("pickup_ts"), days).alias("bucket"))
        .agg(
            F.min("pickup_ts").alias("first_pickup"),
            F.max("pickup_ts").alias("last_pickup"),
            F.avg("distance").alias("avg_distance"),
            F.avg("total").alias("avg_cost"),
            F.count(F.lit(1)).alias("trips"),
        )
        .select("first_pickup", "last_pickup", "avg_distance", "avg_cost", *["trips"] * with_trips)
        .orderBy("first_pickup")
    )


PERIOD_STATS_DAY_OF_YEAR_SQL = f"""
SELECT min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
       avg(trip_distance) AS avg_distance,
       avg(total_amount) AS avg_cost
FROM taxi_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2022-01-01 00:00:00'
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND PULocationID <> DOLocationID
GROUP BY floor(dayofyear(tpep_pickup_datetime) / 15)
ORDER BY first_pickup
"""


def run_period_stats_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = TableFolder(spark, data_dir).trips()
    # The report is preceded by a count of all trip rows (read from file
    # metadata where the format allows), logged for the operator.
    log.info("trip rows: %d", trips.count())
    return period_stats_day_of_year(trips, since="2022-01-01", days=15)


def period_stats_elapsed_days(
    trips: DataFrame, year: int = 2022, days: int = 15, with_trips: bool = False
) -> DataFrame:
    """Per ``days`` whole days since 1 January of ``year``, for trips of that year.

    1-15 January is bucket 0. Only trips between two different known zone
    ids count. The year is a range on the pickup time; on a month-partitioned
    trip table it also prunes month folders. ``with_trips`` adds the number of ``trips``.
    """
    start = dt.date(year, 1, 1)
    rows = _between_different_zones(where_pickup_between(trips, start, dt.date(year + 1, 1, 1)))
    return (
        rows.groupBy(fixed_bucket(days_since("pickup_ts", start), days).alias("bucket"))
        .agg(F.avg("distance").alias("avg_distance"), F.avg("total").alias("avg_cost"), F.count(F.lit(1)).alias("trips"))
        .select("bucket", "avg_distance", "avg_cost", *["trips"] * with_trips)
        .orderBy("bucket")
    )


PERIOD_STATS_ELAPSED_DAYS_SQL = f"""
SELECT CAST(floor(date_diff('day', DATE '2022-01-01', CAST(tpep_pickup_datetime AS DATE)) / 15) AS INTEGER) AS bucket,
       avg(trip_distance) AS avg_distance,
       avg(total_amount) AS avg_cost
FROM taxi_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2022-01-01' AND tpep_pickup_datetime < TIMESTAMP '2023-01-01'
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND PULocationID <> DOLocationID
GROUP BY 1
ORDER BY bucket
"""


def run_period_stats_elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_stats_elapsed_days(TableFolder(spark, data_dir).trips(), year=2022, days=15)


def period_means_day_of_year(trips: DataFrame, days: int = 15) -> DataFrame:
    """Mean distance and total per day-of-year bucket over all years.

    Trips between different known zones only; NULL pickups form one group
    with a NULL bucket.
    """
    rows = _between_different_zones(trips)
    return (
        rows.groupBy(fixed_bucket(day_of_year("pickup_ts"), days).alias("bucket"))
        .agg(F.avg("distance").alias("avg_distance"), F.avg("total").alias("avg_cost"))
        .orderBy(F.col("bucket").asc_nulls_last())
    )


PERIOD_MEANS_DAY_OF_YEAR_SQL = f"""
SELECT CAST(floor(dayofyear(tpep_pickup_datetime) / 15) AS INTEGER) AS bucket,
       avg(trip_distance) AS avg_distance,
       avg(total_amount) AS avg_cost
FROM taxi_trips
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND PULocationID <> DOLocationID
GROUP BY 1
ORDER BY bucket NULLS LAST
"""


def run_period_means_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_means_day_of_year(TableFolder(spark, data_dir).trips(), days=15)


def period_stats_anchored_window(trips: DataFrame, since="2022-01-01", days: int = 15) -> DataFrame:
    """Mean distance and total in half-open windows ``[since + k*days, ...)``.

    Trips from ``since`` on, between different known zones; no upper bound.
    """
    rows = _between_different_zones(where_pickup_between(trips, start=since))
    return (
        anchored_windows(rows, "pickup_ts", days, since)
        .groupBy("window_start", "window_end")
        .agg(F.avg("distance").alias("avg_distance"), F.avg("total").alias("avg_cost"))
        .orderBy("window_start")
    )


PERIOD_STATS_ANCHORED_WINDOW_SQL = f"""
SELECT time_bucket(INTERVAL '15 days', tpep_pickup_datetime, TIMESTAMP '2022-01-01') AS window_start,
       time_bucket(INTERVAL '15 days', tpep_pickup_datetime, TIMESTAMP '2022-01-01') + INTERVAL '15 days' AS window_end,
       avg(trip_distance) AS avg_distance,
       avg(total_amount) AS avg_cost
FROM taxi_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2022-01-01'
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND PULocationID <> DOLocationID
GROUP BY 1, 2
ORDER BY window_start
"""


def run_period_stats_anchored_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_stats_anchored_window(TableFolder(spark, data_dir).trips(), since="2022-01-01", days=15)


def tumbling_window_stats(trips: DataFrame, days: int = 15) -> DataFrame:
    """Trip count and mean distance per half-open window counted from 1970-01-01."""
    rows = trips.where(F.col("pickup_ts").isNotNull())
    return (
        tumbling_windows(rows, "pickup_ts", days)
        .groupBy("window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("distance").alias("avg_distance"))
        .orderBy("window_start")
    )


TUMBLING_WINDOW_15D_SQL = f"""
SELECT time_bucket(INTERVAL '15 days', tpep_pickup_datetime, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL '15 days', tpep_pickup_datetime, TIMESTAMP '1970-01-01') + INTERVAL '15 days' AS window_end,
       count(*) AS trips,
       avg(trip_distance) AS avg_distance
FROM taxi_trips
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2
ORDER BY window_start
"""


def run_tumbling_window_15d(spark: SparkSession, data_dir: str) -> DataFrame:
    return tumbling_window_stats(TableFolder(spark, data_dir).trips(), days=15)


def route_window_stats(trips: DataFrame, days: int = 15) -> DataFrame:
    """One trip per unordered zone pair, then mean distance and fare per window.

    The survivor of each pair is its earliest trip (see
    ``first_trip_per_unordered_pair``); survivors without a pickup time are
    left out; windows are counted from 1970-01-01.
    """
    survivors = first_trip_per_unordered_pair(trips).where(F.col("pickup_ts").isNotNull())
    return (
        tumbling_windows(survivors, "pickup_ts", days)
        .groupBy("window_start", "window_end")
        .agg(F.avg("distance").alias("avg_distance"), F.avg("fare").alias("avg_cost"))
        .orderBy("window_start")
    )


ROUTE_WINDOW_STATS_SQL = f"""
WITH k AS (
  SELECT *, list_sort([PULocationID, DOLocationID], 'ASC', 'NULLS LAST') AS pair FROM taxi_trips
), r AS (
  SELECT *, row_number() OVER (PARTITION BY pair ORDER BY tpep_pickup_datetime ASC NULLS LAST,
           {', '.join(n + ' ASC NULLS LAST' for n, _ in TRIP_COLUMNS)}) AS rn
  FROM k
), s AS (SELECT * FROM r WHERE rn = 1 AND tpep_pickup_datetime IS NOT NULL)
SELECT time_bucket(INTERVAL '15 days', tpep_pickup_datetime, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL '15 days', tpep_pickup_datetime, TIMESTAMP '1970-01-01') + INTERVAL '15 days' AS window_end,
       CAST(SUM(CAST(ROUND(trip_distance * 100) AS BIGINT)) AS DOUBLE) / (CAST(COUNT(trip_distance) AS DOUBLE) * 100) AS avg_distance,
       CAST(SUM(CAST(ROUND(fare_amount * 100) AS BIGINT)) AS DOUBLE) / (CAST(COUNT(fare_amount) AS DOUBLE) * 100) AS avg_cost
FROM s GROUP BY 1, 2 ORDER BY window_start
"""


def run_route_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_window_stats(TableFolder(spark, data_dir).trips(), days=15)


# ---------------------------------------------------------------------------
# Peak hours


def peak_hours_by_weekday(trips: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` hours of each weekday by the largest passenger count seen.

    ``max_passengers`` is a maximum, not a sum or a count. NULL pickups form
    one group with NULL weekday and hour. Ties: hour ascending.
    """
    per_hour = trips.groupBy(weekday_name("pickup_ts").alias("weekday"), hour_of_day("pickup_ts").alias("hour")).agg(
        F.max("passengers").alias("max_passengers")
    )
    top = top_n_per_group(per_hour, "weekday", [F.col("max_passengers").desc_nulls_last(), F.col("hour").asc()], n)
    return top.select("hour", "weekday", "max_passengers", "rn").orderBy(
        F.col("weekday").asc_nulls_last(), "rn"
    )


PEAK_HOURS_BY_WEEKDAY_SQL = """
WITH per_hour AS (
  SELECT strftime(tpep_pickup_datetime, '%a') AS weekday,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
         max(passenger_count) AS max_passengers
  FROM taxi_trips GROUP BY 1, 2
),
ranked AS (
  SELECT hour, weekday, max_passengers,
         CAST(row_number() OVER (PARTITION BY weekday ORDER BY max_passengers DESC NULLS LAST, hour ASC) AS INTEGER) AS rn
  FROM per_hour
)
SELECT * FROM ranked WHERE rn <= 3 ORDER BY weekday NULLS LAST, rn
"""


def run_peak_hours_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_hours_by_weekday(TableFolder(spark, data_dir).trips(), n=3)


def peak_hours_overall(trips: DataFrame) -> DataFrame:
    """Largest passenger count per pickup hour, descending, then by hour."""
    return (
        trips.groupBy(hour_of_day("pickup_ts").alias("hour"))
        .agg(F.max("passengers").alias("max_passengers"))
        .orderBy(F.col("max_passengers").desc_nulls_last(), F.col("hour").asc_nulls_last())
    )


PEAK_HOURS_OVERALL_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, max(passenger_count) AS max_passengers
FROM taxi_trips GROUP BY 1
ORDER BY max_passengers DESC NULLS LAST, hour NULLS LAST
"""


def run_peak_hours_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_hours_overall(TableFolder(spark, data_dir).trips())


# ---------------------------------------------------------------------------
# Tip and fare ratios


def top_tip_ratio_by_month(trips: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` trips of each month number with the highest tip / fare.

    Trips with a zero or NULL fare or a NULL tip have no ratio and drop out.
    A refund (both negative) has a positive ratio. Trips are not aggregated.
    NULL pickups form their own month group.
    """
    rows = (
        trips.withColumn("tip_ratio", safe_ratio("tip", "fare"))
        .where(F.col("tip_ratio").isNotNull() & ~F.isnan("tip_ratio"))
        .withColumn("month", month_number("pickup_ts"))
        .withColumn("day", day_of_month("pickup_ts"))
    )
    order = [F.col("tip_ratio").desc(), F.col("day").asc(), F.col("fare").asc(), F.col("tip").asc()]
    top = top_n_per_group(rows, "month", order, n)
    return top.select("month", "day", "rn", "tip_ratio", "fare", "tip").orderBy(F.col("month").asc_nulls_last(), "rn")


TOP_TIP_RATIO_BY_MONTH_SQL = """
WITH r AS (
  SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
         CAST(dayofmonth(tpep_pickup_datetime) AS INTEGER) AS day,
         tip_amount / NULLIF(fare_amount, 0) AS tip_ratio, fare_amount AS fare, tip_amount AS tip
  FROM taxi_trips
),
ranked AS (
  SELECT month, day,
         CAST(row_number() OVER (PARTITION BY month ORDER BY tip_ratio DESC, day ASC NULLS FIRST,
                                 fare ASC NULLS FIRST, tip ASC NULLS FIRST) AS INTEGER) AS rn,
         tip_ratio, fare, tip
  FROM r WHERE tip_ratio IS NOT NULL AND NOT isnan(tip_ratio)
)
SELECT * FROM ranked WHERE rn <= 5 ORDER BY month NULLS LAST, rn
"""


def run_top_tip_ratio_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tip_ratio_by_month(TableFolder(spark, data_dir).trips(), n=5)


def top_fare_to_tip_by_month(trips: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` trips of each month number with the highest fare / tip.

    A zero or NULL tip gives no ratio, so untipped trips never appear.
    """
    rows = (
        trips.withColumn("fare_ratio", safe_ratio("fare", "tip"))
        .where(F.col("fare_ratio").isNotNull() & ~F.isnan("fare_ratio"))
        .withColumn("month", month_number("pickup_ts"))
        .withColumn("day", day_of_month("pickup_ts"))
    )
    order = [F.col("fare_ratio").desc(), F.col("day").asc(), F.col("fare").asc(), F.col("tip").asc()]
    top = top_n_per_group(rows, "month", order, n)
    return top.select("month", "day", "rn", "fare_ratio").orderBy(F.col("month").asc_nulls_last(), "rn")


TOP_FARE_TO_TIP_BY_MONTH_SQL = """
WITH r AS (
  SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
         CAST(dayofmonth(tpep_pickup_datetime) AS INTEGER) AS day,
         fare_amount / NULLIF(tip_amount, 0) AS fare_ratio, fare_amount AS fare, tip_amount AS tip
  FROM taxi_trips
),
ranked AS (
  SELECT month, day,
         CAST(row_number() OVER (PARTITION BY month ORDER BY fare_ratio DESC, day ASC NULLS FIRST,
                                 fare ASC NULLS FIRST, tip ASC NULLS FIRST) AS INTEGER) AS rn,
         fare_ratio
  FROM r WHERE fare_ratio IS NOT NULL AND NOT isnan(fare_ratio)
)
SELECT * FROM ranked WHERE rn <= 3 ORDER BY month NULLS LAST, rn
"""


def run_top_fare_to_tip_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_fare_to_tip_by_month(TableFolder(spark, data_dir).trips(), n=3)


def top_days_by_mean_ratio(trips: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` days of the month with the highest mean tip / fare.

    Trips without a ratio drop out; NULL pickups form a NULL day, ranked
    last among equal means.
    """
    rows = trips.withColumn("ratio", safe_ratio("tip", "fare")).where(F.col("ratio").isNotNull() & ~F.isnan("ratio"))
    return (
        rows.groupBy(day_of_month("pickup_ts").alias("day"))
        .agg(F.avg("ratio").alias("avg_ratio"))
        .orderBy(F.col("avg_ratio").desc(), F.col("day").asc_nulls_last())
        .limit(n)
    )


TOP_DAYS_BY_MEAN_RATIO_SQL = """
SELECT CAST(dayofmonth(tpep_pickup_datetime) AS INTEGER) AS day,
       avg(tip_amount / NULLIF(fare_amount, 0)) AS avg_ratio
FROM taxi_trips
WHERE tip_amount / NULLIF(fare_amount, 0) IS NOT NULL AND NOT isnan(tip_amount / NULLIF(fare_amount, 0))
GROUP BY 1
ORDER BY avg_ratio DESC, day ASC NULLS LAST
LIMIT 5
"""


def run_top_days_by_mean_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_days_by_mean_ratio(TableFolder(spark, data_dir).trips(), n=5)

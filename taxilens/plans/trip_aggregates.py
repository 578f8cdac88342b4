"""Trip aggregates: origin-destination matrices, money per borough and month,
time-of-day profiles, distributions and approximate statistics.

Every report is one scan of the trips with map-side partial aggregation; a
hot zone or month is collapsed in each task before the shuffle. Windows and
rankings run on the aggregated rows, never on raw trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.functions import (
    hour_of_day,
    month_number,
    weekday_name,
    year_number,
)
from taxilens.operators.lookup import attach_zone, bounded_broadcast
from taxilens.operators.quantiles import lower_median_by_group
from taxilens.operators.ranking import top_k, top_n_per_group
from taxilens.sources import TableFolder

def _pickup_known():
    return F.col("pickup_ts").isNotNull()


def _pickup_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with ``pickup_borough``; trips without a matching zone drop out."""
    return attach_zone(trips, zones, "pickup_id", "pickup", columns=("borough",))


# ---------------------------------------------------------------------------


def zone_pair_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips and mean total per ordered (pickup_id, dropoff_id); NULL ids are values."""
    return trips.groupBy("pickup_id", "dropoff_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("total").alias("avg_total")
    )


ZONE_PAIR_TRIP_COUNTS_SQL = f"""
SELECT PULocationID AS pickup_id, DOLocationID AS dropoff_id, count(*) AS trips,
       avg(total_amount) AS avg_total
FROM taxi_trips GROUP BY 1, 2
"""


def run_zone_pair_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_pair_trip_counts(TableFolder(spark, data_dir).trips())


def borough_month_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and money per pickup borough and calendar (year, month)."""
    rows = _pickup_borough(trips.where(_pickup_known()), zones)
    return rows.groupBy(
        F.col("pickup_borough").alias("borough"),
        year_number("pickup_ts").alias("year"),
        month_number("pickup_ts").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare").alias("fare_sum"),
        F.sum("tip").alias("tip_sum"),
        F.sum("total").alias("total_sum"),
    )


BOROUGH_MONTH_REVENUE_SQL = f"""
SELECT z.Borough AS borough, CAST(year(t.tpep_pickup_datetime) AS INTEGER) AS year,
       CAST(month(t.tpep_pickup_datetime) AS INTEGER) AS month, count(*) AS trips,
       sum(t.fare_amount) AS fare_sum, sum(t.tip_amount) AS tip_sum,
       sum(t.total_amount) AS total_sum
FROM taxi_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3
"""


def run_borough_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableFolder(spark, data_dir)
    return borough_month_revenue(t.trips(), t.zones())


def top_dropoffs_per_pickup_zone(trips: DataFrame, n: int = 5) -> DataFrame:
    """For each pickup zone, the ``n`` most frequent dropoff zones (ties: lower id)."""
    pairs = (
        trips.where(F.col("pickup_id").isNotNull() & F.col("dropoff_id").isNotNull())
        .groupBy("pickup_id", "dropoff_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    top = top_n_per_group(pairs, "pickup_id", [F.col("trips").desc(), F.col("dropoff_id").asc()], n)
    return top.select("pickup_id", "rn", "dropoff_id", "trips")


TOP_DROPOFFS_PER_PICKUP_ZONE_SQL = """
WITH p AS (
  SELECT PULocationID AS pickup_id, DOLocationID AS dropoff_id, count(*) AS trips
  FROM taxi_trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT pickup_id, CAST(row_number() OVER (PARTITION BY pickup_id ORDER BY trips DESC, dropoff_id) AS INTEGER) AS rn,
         dropoff_id, trips FROM p
)
SELECT * FROM r WHERE rn <= 5
"""


def run_top_dropoffs_per_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_dropoffs_per_pickup_zone(TableFolder(spark, data_dir).trips(), n=5)


def busiest_hour_per_zone(trips: DataFrame) -> DataFrame:
    """For each pickup zone, the hour of day with most pickups (ties: earlier hour)."""
    per_hour = (
        trips.where(F.col("pickup_id").isNotNull() & _pickup_known())
        .groupBy("pickup_id", hour_of_day("pickup_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    top = top_n_per_group(per_hour, "pickup_id", [F.col("trips").desc(), F.col("hour").asc()], 1)
    return top.select("pickup_id", "hour", "trips")


BUSIEST_HOUR_PER_ZONE_SQL = """
WITH h AS (
  SELECT PULocationID AS pickup_id, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips
  FROM taxi_trips WHERE PULocationID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
)
SELECT pickup_id, hour, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_id ORDER BY trips DESC, hour) AS rn FROM h
) WHERE rn = 1
"""


def run_busiest_hour_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_hour_per_zone(TableFolder(spark, data_dir).trips())


def trip_duration_by_hour(trips: DataFrame) -> DataFrame:
    """Per pickup hour: trips, mean duration in minutes and overall speed in mph.

    Only trips whose dropoff is after the pickup. Speed is total distance
    over total time, both over trips with a recorded distance.
    """
    rows = trips.where(
        _pickup_known() & F.col("tpep_dropoff_datetime").isNotNull() & (F.col("tpep_dropoff_datetime") > F.col("pickup_ts"))
    ).withColumn("_secs", F.timestamp_diff("SECOND", F.col("pickup_ts"), F.col("tpep_dropoff_datetime")))
    agg = rows.groupBy(hour_of_day("pickup_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("_secs").alias("_secs"),
        F.sum("distance").alias("_miles"),
        F.sum(F.when(F.col("distance").isNotNull(), F.col("_secs"))).alias("_dist_secs"),
    )
    return agg.select(
        "hour",
        "trips",
        (F.col("_secs").cast("double") / (F.col("trips") * F.lit(60.0))).alias("avg_minutes"),
        F.try_divide(F.col("_miles") * F.lit(3600.0), F.col("_dist_secs").cast("double")).alias("mph"),
    )


TRIP_DURATION_BY_HOUR_SQL = """
WITH r AS (
  SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
         date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS secs, trip_distance
  FROM taxi_trips
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND tpep_dropoff_datetime > tpep_pickup_datetime
)
SELECT hour, count(*) AS trips,
       CAST(sum(secs) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * 60) AS avg_minutes,
       sum(trip_distance) * 3600
         / CAST(sum(secs) FILTER (WHERE trip_distance IS NOT NULL) AS DOUBLE) AS mph
FROM r GROUP BY hour
"""


def run_trip_duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_duration_by_hour(TableFolder(spark, data_dir).trips())


def payment_mix_by_month(trips: DataFrame) -> DataFrame:
    """Share of trips per payment type in each calendar month (NULL type is a value)."""
    counts = (
        trips.where(_pickup_known())
        .groupBy(year_number("pickup_ts").alias("year"), month_number("pickup_ts").alias("month"), "payment_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    month_total = F.sum("trips").over(Window.partitionBy("year", "month"))
    return counts.withColumn("share", F.col("trips") / month_total)


PAYMENT_MIX_BY_MONTH_SQL = """
WITH c AS (
  SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
         payment_type, count(*) AS trips
  FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
)
SELECT year, month, payment_type, trips,
       CAST(trips AS DOUBLE) / CAST(sum(trips) OVER (PARTITION BY year, month) AS DOUBLE) AS share
FROM c
"""


def run_payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_mix_by_month(TableFolder(spark, data_dir).trips())


def tip_rate_by_payment_type(trips: DataFrame) -> DataFrame:
    """Per payment type: trips, tipped trips and total tip over total fare.

    The rate uses trips with a positive fare and a recorded tip.
    """
    fair = (F.col("fare") > 0) & F.col("tip").isNotNull()
    agg = trips.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("tip") > 0).alias("tipped"),
        F.sum(F.when(fair, F.col("tip"))).alias("_tip"),
        F.sum(F.when(fair, F.col("fare"))).alias("_fare"),
    )
    return agg.select(
        "payment_type",
        "trips",
        "tipped",
        F.try_divide("_tip", "_fare").alias("tip_to_fare"),
    )


TIP_RATE_BY_PAYMENT_TYPE_SQL = """
SELECT payment_type, count(*) AS trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped,
       sum(tip_amount) FILTER (WHERE fare_amount > 0 AND tip_amount IS NOT NULL)
       / sum(fare_amount) FILTER (WHERE fare_amount > 0 AND tip_amount IS NOT NULL) AS tip_to_fare
FROM taxi_trips GROUP BY payment_type
"""


def run_tip_rate_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return tip_rate_by_payment_type(TableFolder(spark, data_dir).trips())


def airport_trips_by_month(trips: DataFrame, zones: DataFrame, service_zone: str = "Airports") -> DataFrame:
    """Monthly trips starting or ending in an airport zone, with their mean total.

    Airport ids come from the zone dimension (``service_zone``); the id set
    is broadcast after a size check and looked up for both trip ends.
    """
    airports = bounded_broadcast(
        zones.where(F.col("service_zone") == F.lit(service_zone)).select(F.col("location_id").cast("long").alias("_id"))
    )
    pick = airports.select(F.col("_id").alias("_pid"), F.lit(True).alias("from_ap"))
    drop = airports.select(F.col("_id").alias("_did"), F.lit(True).alias("to_ap"))
    rows = (
        trips.where(_pickup_known())
        .join(pick, F.col("pickup_id") == F.col("_pid"), "left")
        .join(drop, F.col("dropoff_id") == F.col("_did"), "left")
        .where(F.col("from_ap").isNotNull() | F.col("to_ap").isNotNull())
    )
    return rows.groupBy(year_number("pickup_ts").alias("year"), month_number("pickup_ts").alias("month")).agg(
        F.count_if(F.col("from_ap").isNotNull()).alias("from_airport"),
        F.count_if(F.col("to_ap").isNotNull()).alias("to_airport"),
        F.count(F.lit(1)).alias("airport_trips"),
        F.avg("total").alias("avg_total"),
    )


AIRPORT_TRIPS_BY_MONTH_SQL = f"""
WITH a AS (SELECT LocationID FROM taxi_zones WHERE service_zone = 'Airports'),
r AS (
  SELECT t.*, t.PULocationID IN (SELECT LocationID FROM a) AS f,
         t.DOLocationID IN (SELECT LocationID FROM a) AS d
  FROM taxi_trips t WHERE t.tpep_pickup_datetime IS NOT NULL
)
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       count(*) FILTER (WHERE f) AS from_airport, count(*) FILTER (WHERE d) AS to_airport, count(*) AS airport_trips,
       avg(total_amount) AS avg_total
FROM r WHERE coalesce(f, false) OR coalesce(d, false)
GROUP BY 1, 2
"""


def run_airport_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableFolder(spark, data_dir)
    return airport_trips_by_month(t.trips(), t.zones())


def daily_trip_totals(trips: DataFrame) -> DataFrame:
    """Per pickup date: trips, passengers, distance and money collected."""
    return trips.where(_pickup_known()).groupBy(F.to_date("pickup_ts").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passengers").alias("passengers"),
        F.sum("distance").alias("distance"),
        F.sum("total").alias("total"),
    )


DAILY_TRIP_TOTALS_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       sum(passenger_count) AS passengers, sum(trip_distance) AS distance,
       sum(total_amount) AS total
FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
"""


def run_daily_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_trip_totals(TableFolder(spark, data_dir).trips())


def rolling_7day_trips_by_borough(trips: DataFrame, zones: DataFrame, days: int = 7) -> DataFrame:
    """Daily pickups per borough and the trailing ``days``-day total.

    The trailing sum is a range window over calendar days, so dates without
    trips add nothing. It runs on the daily counts, not on trips.
    """
    daily = (
        _pickup_borough(trips.where(_pickup_known()), zones)
        .groupBy(F.col("pickup_borough").alias("borough"), F.to_date("pickup_ts").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    day_no = F.unix_date(F.col("pickup_date"))
    w = Window.partitionBy("borough").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.withColumn("trips_7d", F.sum("trips").over(w))


ROLLING_7DAY_TRIPS_BY_BOROUGH_SQL = """
WITH d AS (
  SELECT z.Borough AS borough, CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
  FROM taxi_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
  WHERE t.tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
)
SELECT borough, pickup_date, trips,
       CAST(sum(trips) OVER (PARTITION BY borough ORDER BY pickup_date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS trips_7d
FROM d
"""


def run_rolling_7day_trips_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableFolder(spark, data_dir)
    return rolling_7day_trips_by_borough(t.trips(), t.zones())


def month_over_month_borough_change(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Money per pickup borough and month, against the previous calendar month.

    One scan: the monthly totals are aggregated, then ``lag`` over each
    borough's months (a handful of rows per borough) finds the month before;
    it counts only when it is the immediately preceding calendar month, so a
    gap gives a NULL ``prev_total``.
    """
    monthly = (
        _pickup_borough(trips.where(_pickup_known()), zones)
        .groupBy(
            F.col("pickup_borough").alias("borough"),
            year_number("pickup_ts").alias("year"),
            month_number("pickup_ts").alias("month"),
        )
        .agg(F.sum("total").alias("total"))
        .withColumn("_idx", F.col("year") * 12 + F.col("month") - 1)
    )
    w = Window.partitionBy("borough").orderBy("_idx")
    prev = F.when(F.lag("_idx").over(w) == F.col("_idx") - 1, F.lag("total").over(w))
    with_prev = monthly.withColumn("prev_total", prev)
    return with_prev.select(
        "borough",
        "year",
        "month",
        "total",
        "prev_total",
        (F.try_divide(F.col("total"), F.col("prev_total")) - F.lit(1.0)).alias("change"),
    )


MONTH_OVER_MONTH_BOROUGH_CHANGE_SQL = f"""
WITH m AS (
  SELECT z.Borough AS borough, CAST(year(t.tpep_pickup_datetime) AS INTEGER) AS year,
         CAST(month(t.tpep_pickup_datetime) AS INTEGER) AS month,
         sum(t.total_amount) AS total
  FROM taxi_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
  WHERE t.tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.borough, a.year, a.month, a.total, b.total AS prev_total,
       a.total / NULLIF(b.total, 0) - 1 AS change
FROM m a LEFT JOIN m b
  ON a.borough = b.borough AND a.year * 12 + a.month - 1 = b.year * 12 + b.month
"""


def run_month_over_month_borough_change(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableFolder(spark, data_dir)
    return month_over_month_borough_change(t.trips(), t.zones())


def revenue_rollup_borough_payment(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and totals per (borough, payment type), borough subtotals and a grand total.

    ``level`` is ``detail``, ``borough`` or ``total``; it tells a NULL payment
    type apart from a subtotal row.
    """
    rows = _pickup_borough(trips, zones).withColumnRenamed("pickup_borough", "borough")
    agg = rows.rollup("borough", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total").alias("total"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "borough").otherwise("total")
    return agg.select(level.alias("level"), "borough", "payment_type", "trips", "total")


REVENUE_ROLLUP_BOROUGH_PAYMENT_SQL = f"""
SELECT CASE grouping(z.Borough, t.payment_type) WHEN 0 THEN 'detail' WHEN 1 THEN 'borough' ELSE 'total' END AS level,
       z.Borough AS borough, t.payment_type, count(*) AS trips, sum(t.total_amount) AS total
FROM taxi_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY ROLLUP (z.Borough, t.payment_type)
"""


def run_revenue_rollup_borough_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableFolder(spark, data_dir)
    return revenue_rollup_borough_payment(t.trips(), t.zones())


HOURS = list(range(24))


def weekday_hour_pivot(trips: DataFrame) -> DataFrame:
    """One row per weekday, one column ``hNN`` per hour, holding pickup counts.

    The 24 hour values are given to ``pivot``, so no extra job looks them up.
    """
    pivoted = (
        trips.where(_pickup_known())
        .select(weekday_name("pickup_ts").alias("weekday"), hour_of_day("pickup_ts").alias("hour"))
        .groupBy("weekday")
        .pivot("hour", HOURS)
        .count()
    )
    return pivoted.select(
        "weekday", *[F.coalesce(F.col(str(h)), F.lit(0)).cast("long").alias(f"h{h:02d}") for h in HOURS]
    )


WEEKDAY_HOUR_PIVOT_SQL = (
    "SELECT strftime(tpep_pickup_datetime, '%a') AS weekday, "
    + ", ".join(f"count(*) FILTER (WHERE hour(tpep_pickup_datetime) = {h}) AS h{h:02d}" for h in HOURS)
    + " FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1"
)


def run_weekday_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_hour_pivot(TableFolder(spark, data_dir).trips())


def same_zone_trip_share(trips: DataFrame) -> DataFrame:
    """Per pickup zone, the share of trips ending where they started."""
    agg = trips.where(F.col("pickup_id").isNotNull()).groupBy("pickup_id").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.col("dropoff_id") == F.col("pickup_id")).alias("same_zone")
    )
    return agg.withColumn("share", F.col("same_zone") / F.col("trips"))


SAME_ZONE_TRIP_SHARE_SQL = """
SELECT PULocationID AS pickup_id, count(*) AS trips,
       count(*) FILTER (WHERE DOLocationID = PULocationID) AS same_zone,
       CAST(count(*) FILTER (WHERE DOLocationID = PULocationID) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS share
FROM taxi_trips WHERE PULocationID IS NOT NULL GROUP BY 1
"""


def run_same_zone_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return same_zone_trip_share(TableFolder(spark, data_dir).trips())


def zone_name_collisions(zones: DataFrame) -> DataFrame:
    """Zone names used by two or more ids (exact, case-sensitive comparison)."""
    return (
        zones.groupBy("zone_name")
        .agg(F.count(F.lit(1)).alias("ids"), F.min("location_id").alias("min_id"), F.max("location_id").alias("max_id"))
        .where(F.col("ids") >= 2)
    )


ZONE_NAME_COLLISIONS_SQL = """
SELECT Zone AS zone_name, count(*) AS ids, min(LocationID) AS min_id, max(LocationID) AS max_id
FROM taxi_zones GROUP BY Zone HAVING count(*) >= 2
"""


def run_zone_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_name_collisions(TableFolder(spark, data_dir).zones())


def median_fare_by_pickup_zone(trips: DataFrame) -> DataFrame:
    """Exact lower median fare per pickup zone (no interpolation)."""
    rows = trips.where(F.col("pickup_id").isNotNull() & F.col("fare").isNotNull())
    med = lower_median_by_group(rows, "pickup_id", "fare")
    return med.select("pickup_id", F.col("n").alias("fares"), F.col("median").alias("median_fare"))


MEDIAN_FARE_BY_PICKUP_ZONE_SQL = """
WITH r AS (
  SELECT PULocationID AS pickup_id, fare_amount,
         row_number() OVER (PARTITION BY PULocationID ORDER BY fare_amount) AS pos,
         count(*) OVER (PARTITION BY PULocationID) AS n
  FROM taxi_trips WHERE PULocationID IS NOT NULL AND fare_amount IS NOT NULL
)
SELECT pickup_id, n AS fares, fare_amount AS median_fare FROM r WHERE pos = (n + 1) // 2
"""


def run_median_fare_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return median_fare_by_pickup_zone(TableFolder(spark, data_dir).trips())


def trip_distance_histogram(trips: DataFrame, width: float = 1.0, open_from: int = 50) -> DataFrame:
    """Trips per one-mile distance bin; ``open_from`` miles and more share one bin, negatives bin -1."""
    d = F.col("distance")
    bin_ = (
        F.when(d < 0, F.lit(-1))
        .when(d >= F.lit(open_from * width), F.lit(open_from))
        .otherwise(F.floor(d / F.lit(width)).cast("int"))
    )
    return trips.where(d.isNotNull()).groupBy(bin_.alias("bin")).agg(F.count(F.lit(1)).alias("trips"))


TRIP_DISTANCE_HISTOGRAM_SQL = """
SELECT CAST(CASE WHEN trip_distance < 0 THEN -1 WHEN trip_distance >= 50 THEN 50 ELSE floor(trip_distance) END AS INTEGER) AS bin,
       count(*) AS trips
FROM taxi_trips WHERE trip_distance IS NOT NULL GROUP BY 1
"""


def run_trip_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_distance_histogram(TableFolder(spark, data_dir).trips())


def top_routes_overall(trips: DataFrame, zones: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent ordered zone pairs, with zone names (NULL when unknown).

    The global top-n is taken on the pair counts (``TakeOrderedAndProject``);
    names are looked up for those ``n`` rows only.
    """
    pairs = (
        trips.where(F.col("pickup_id").isNotNull() & F.col("dropoff_id").isNotNull())
        .groupBy("pickup_id", "dropoff_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    top = top_k(pairs, [F.col("trips").desc(), F.col("pickup_id").asc(), F.col("dropoff_id").asc()], n)
    named = attach_zone(top, zones, "pickup_id", "pickup", "left", ("zone_name",))
    named = attach_zone(named, zones, "dropoff_id", "dropoff", "left", ("zone_name",))
    ranked = named.withColumn(
        "rn",
        F.row_number().over(
            Window.orderBy(F.col("trips").desc(), F.col("pickup_id").asc(), F.col("dropoff_id").asc())
        ),
    )
    return ranked.select("rn", "pickup_id", "pickup_zone", "dropoff_id", "dropoff_zone", "trips").orderBy("rn")


TOP_ROUTES_OVERALL_SQL = """
WITH p AS (
  SELECT PULocationID AS pickup_id, DOLocationID AS dropoff_id, count(*) AS trips
  FROM taxi_trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_id, dropoff_id) AS INTEGER) AS rn, * FROM p
)
SELECT r.rn, r.pickup_id, pz.Zone AS pickup_zone, r.dropoff_id, dz.Zone AS dropoff_zone, r.trips
FROM r LEFT JOIN taxi_zones pz ON r.pickup_id = pz.LocationID
       LEFT JOIN taxi_zones dz ON r.dropoff_id = dz.LocationID
WHERE r.rn <= 20 ORDER BY r.rn
"""


def run_top_routes_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableFolder(spark, data_dir)
    return top_routes_overall(t.trips(), t.zones(), n=20)


def approx_distinct_routes_by_month(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordered zone pairs per (year, month), by HyperLogLog++.

    ``rsd`` is the relative standard deviation of the estimate; sketches are
    merged across tasks, so no month's pairs meet in one place.
    """
    rows = trips.where(_pickup_known() & F.col("pickup_id").isNotNull() & F.col("dropoff_id").isNotNull())
    return rows.groupBy(year_number("pickup_ts").alias("year"), month_number("pickup_ts").alias("month")).agg(
        F.approx_count_distinct(F.struct("pickup_id", "dropoff_id"), rsd).alias("routes")
    )


def run_approx_distinct_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_routes_by_month(TableFolder(spark, data_dir).trips())


def approx_fare_quantiles_by_borough(
    trips: DataFrame, zones: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate fare quantiles per pickup borough (mergeable sketches).

    Each returned value is a recorded fare whose rank is within
    ``1 / accuracy`` of the target rank, relative to the number of fares.
    """
    rows = _pickup_borough(trips.where(F.col("fare").isNotNull()), zones)
    agg = rows.groupBy(F.col("pickup_borough").alias("borough")).agg(
        F.count(F.lit(1)).alias("fares"), F.percentile_approx("fare", list(quantiles), accuracy).alias("_q")
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select("borough", "fares", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def run_approx_fare_quantiles_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableFolder(spark, data_dir)
    return approx_fare_quantiles_by_borough(t.trips(), t.zones())


CHARGE_PARTS = [
    "fare",
    "extra",
    "mta_tax",
    "tip",
    "tolls",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
]


def total_mismatch_by_month(trips: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per pickup (year, month), trips whose total differs from the sum of charges.

    A NULL charge counts as 0. Differences up to ``tolerance`` are rounding.
    """
    parts = sum(F.coalesce(F.col(p), F.lit(0.0)) for p in CHARGE_PARTS)
    gap = F.abs(F.col("total") - parts)
    rows = trips.where(_pickup_known()).withColumn("_gap", F.when(gap > F.lit(tolerance), gap))
    return rows.groupBy(year_number("pickup_ts").alias("year"), month_number("pickup_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.count("_gap").alias("mismatched"), F.max("_gap").alias("max_gap")
    )


TOTAL_MISMATCH_BY_MONTH_SQL = """
WITH r AS (
  SELECT tpep_pickup_datetime AS ts,
         abs(total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
           + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
           + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0))) AS gap
  FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL
)
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS trips,
       count(*) FILTER (WHERE gap > 0.005) AS mismatched, max(gap) FILTER (WHERE gap > 0.005) AS max_gap
FROM r GROUP BY 1, 2
"""


def run_total_mismatch_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_mismatch_by_month(TableFolder(spark, data_dir).trips())


def zone_flow_stationary_share(trips: DataFrame, zones: DataFrame, damping: float = 0.85) -> DataFrame:
    """Long-run share of taxis in each zone under the damped walk over trip flows.

    Flows count trips whose both ends are zone ids (same-zone trips
    included); a zone without outgoing trips jumps uniformly. The flow
    matrix is one aggregation over the trips; the walk then iterates over at
    most (number of zones)^2 edges.
    """
    from taxilens.operators.graph import stationary_distribution
    from taxilens.operators.lookup import zone_ids

    ids = bounded_broadcast(zone_ids(zones))
    pu = ids.select(F.col("location_id").alias("src"))
    do = ids.select(F.col("location_id").alias("dst"))
    flows = (
        trips.select(F.col("pickup_id").alias("src"), F.col("dropoff_id").alias("dst"))
        .join(pu, "src", "left_semi")
        .join(do, "dst", "left_semi")
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    shares = stationary_distribution(ids.select(F.col("location_id").alias("node")), flows, damping)
    return shares.select(F.col("node").cast("int").alias("location_id"), "share")


def run_zone_flow_stationary_share(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableFolder(spark, data_dir)
    return zone_flow_stationary_share(t.trips(), t.zones())


def fare_per_mile_by_borough_month(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Total fare over total distance per pickup borough and calendar month.

    Uses all trips with a positive fare and a positive distance.
    """
    rows = _pickup_borough(trips.where(_pickup_known() & (F.col("fare") > 0) & (F.col("distance") > 0)), zones)
    agg = rows.groupBy(
        F.col("pickup_borough").alias("borough"),
        year_number("pickup_ts").alias("year"),
        month_number("pickup_ts").alias("month"),
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("_fare"), F.sum("distance").alias("_dist"))
    return agg.select(
        "borough",
        "year",
        "month",
        "trips",
        (F.col("_fare") / F.col("_dist")).alias("fare_per_mile"),
    )


FARE_PER_MILE_BY_BOROUGH_MONTH_SQL = """
SELECT z.Borough AS borough, CAST(year(t.tpep_pickup_datetime) AS INTEGER) AS year,
       CAST(month(t.tpep_pickup_datetime) AS INTEGER) AS month, count(*) AS trips,
       sum(t.fare_amount) / sum(t.trip_distance) AS fare_per_mile
FROM taxi_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.tpep_pickup_datetime IS NOT NULL AND t.fare_amount > 0 AND t.trip_distance > 0
GROUP BY 1, 2, 3
"""


def run_fare_per_mile_by_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableFolder(spark, data_dir)
    return fare_per_mile_by_borough_month(t.trips(), t.zones())


def pickup_zone_concentration(trips: DataFrame) -> DataFrame:
    """Pickup zones ranked by trips, with their share and the cumulative share.

    Shows how concentrated pickups are (how few zones hold half of all
    trips), which decides where keys need salting. NULL pickup ids are a
    zone of their own. The ranking runs over the per-zone counts, one row
    per zone id, not over trips.
    """
    per_zone = trips.groupBy("pickup_id").agg(F.count(F.lit(1)).alias("trips"))
    order = [F.col("trips").desc(), F.col("pickup_id").asc_nulls_last()]
    ranked = Window.orderBy(*order)
    running = ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return per_zone.select(
        F.row_number().over(ranked).alias("rn"),
        "pickup_id",
        "trips",
        (F.col("trips") / F.sum("trips").over(everything)).alias("share"),
        (F.sum("trips").over(running) / F.sum("trips").over(everything)).alias("cumulative_share"),
    )


PICKUP_ZONE_CONCENTRATION_SQL = """
WITH z AS (SELECT PULocationID AS pickup_id, count(*) AS trips FROM taxi_trips GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_id ASC NULLS LAST) AS INTEGER) AS rn, pickup_id, trips,
       CAST(trips AS DOUBLE) / CAST(sum(trips) OVER () AS DOUBLE) AS share,
       CAST(sum(trips) OVER (ORDER BY trips DESC, pickup_id ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / CAST(sum(trips) OVER () AS DOUBLE) AS cumulative_share
FROM z
"""


def run_pickup_zone_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickup_zone_concentration(TableFolder(spark, data_dir).trips())


def zone_pair_concentration(trips: DataFrame) -> DataFrame:
    """Ordered zone pairs ranked by trips, with their share and the cumulative share.

    Trips with an unknown end do not count. The ranking runs over the counts,
    one row per pair, not over trips.
    """
    pairs = trips.where(F.col("pickup_id").isNotNull() & F.col("dropoff_id").isNotNull())
    pairs = pairs.groupBy("pickup_id", "dropoff_id").agg(F.count(F.lit(1)).alias("trips"))
    ranked = Window.orderBy(F.col("trips").desc(), "pickup_id", "dropoff_id")
    running = ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = F.sum("trips").over(Window.partitionBy())
    return pairs.select(
        F.row_number().over(ranked).cast("long").alias("rn"),
        "pickup_id",
        "dropoff_id",
        "trips",
        (F.col("trips") / everything).alias("share"),
        (F.sum("trips").over(running) / everything).alias("cumulative_share"),
    )


ZONE_PAIR_CONCENTRATION_SQL = """
WITH p AS (
  SELECT PULocationID AS pickup_id, DOLocationID AS dropoff_id, count(*) AS trips FROM taxi_trips
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY trips DESC, pickup_id, dropoff_id) AS rn, pickup_id, dropoff_id, trips,
       trips / CAST(sum(trips) OVER () AS DOUBLE) AS share,
       CAST(sum(trips) OVER (ORDER BY trips DESC, pickup_id, dropoff_id ROWS UNBOUNDED PRECEDING) AS DOUBLE)
         / CAST(sum(trips) OVER () AS DOUBLE) AS cumulative_share
FROM p
"""


def run_zone_pair_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_pair_concentration(TableFolder(spark, data_dir).trips())


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """For every date with a pickup, the most trips under way at one moment, and the first such moment.

    A trip runs from its pickup up to, but not including, its dropoff.
    Starts and ends are first summed per moment, so a date has at most one
    row per second. Dates then run side by side; what they carry over from
    earlier dates comes from one net number per date.
    """
    runs = trips.where(F.col("tpep_dropoff_datetime") > F.col("pickup_ts"))
    midnight = F.date_trunc("day", "pickup_ts").cast("timestamp_ntz")
    changes = F.array(
        F.struct(F.col("pickup_ts").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("starts")),
        F.struct(F.col("tpep_dropoff_datetime").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("starts")),
        F.struct(midnight.alias("at"), F.lit(0).alias("change"), F.lit(0).alias("starts")),
    )
    moments = runs.select(F.inline(changes)).groupBy("at").agg(
        F.sum("change").alias("change"), F.sum("starts").alias("starts")
    ).withColumn("trip_date", F.to_date("at"))
    dates = moments.groupBy("trip_date").agg(F.sum("change").alias("net"), F.sum("starts").alias("date_starts"))
    earlier = Window.orderBy("trip_date").rowsBetween(Window.unboundedPreceding, -1)
    dates = dates.withColumn("carried", F.coalesce(F.sum("net").over(earlier), F.lit(0))).where("date_starts > 0")
    so_far = Window.partitionBy("trip_date").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = moments.withColumn("running", F.sum("change").over(so_far)).join(dates, "trip_date")
    under_way = F.col("carried") + F.col("running")
    into_date = F.timestamp_diff("MICROSECOND", F.to_date("at").cast("timestamp_ntz"), F.col("at"))
    return running.groupBy("trip_date").agg(
        F.max(under_way).alias("peak"), F.max_by("at", F.struct(under_way, -into_date)).alias("peak_at")
    )


PEAK_TRIPS_UNDER_WAY_SQL = """
WITH t AS (
  SELECT tpep_pickup_datetime AS s, tpep_dropoff_datetime AS e FROM taxi_trips
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime
), m AS (
  SELECT moment, sum(d) AS d FROM (
    SELECT s AS moment, 1 AS d FROM t UNION ALL SELECT e, -1 FROM t UNION ALL SELECT date_trunc('day', s), 0 FROM t
  ) GROUP BY moment
), r AS (SELECT moment, sum(d) OVER (ORDER BY moment) AS n FROM m)
SELECT CAST(moment AS DATE) AS trip_date, CAST(max(n) AS BIGINT) AS peak, arg_max(moment, (n, -epoch_us(moment))) AS peak_at
FROM r WHERE CAST(moment AS DATE) IN (SELECT CAST(s AS DATE) FROM t) GROUP BY 1
"""


def run_peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_trips_under_way(TableFolder(spark, data_dir).trips())

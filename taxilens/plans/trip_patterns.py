"""Questions across trips: unusual fares, taxis a zone needs, shared rides, fare quotes, fastest chains of rides.

Groups that may hold a large share of all trips, such as a busy zone or route,
are first counted per distinct value or moment, so that what a window or a
median works on is much smaller than the trips themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.operators.lookup import attach_both_zones, bounded_broadcast
from taxilens.session import checkpoint_root
from taxilens.sources import TRIP_COLUMNS, TableFolder

ROUTE = ["pickup_id", "dropoff_id"]


# ---------------------------------------------------------------------------
# Unusual fares


def find_unusual_fares(trips: DataFrame, limit: float = 3.5) -> DataFrame:
    """Trips whose fare lies far from the median of their route.

    The distance is measured in median absolute deviations, scaled to standard
    deviations; above ``limit`` a fare is unusual. Where more than half of a
    route's fares are equal, every other fare there is. Only positive fares
    and trips with both ids count; the ids need not be known zones.
    """
    rows = trips.where((F.col("fare") > 0) & F.col("pickup_id").isNotNull() & F.col("dropoff_id").isNotNull())
    rows = rows.select(*ROUTE, "pickup_ts", "fare")
    medians = rows.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("route_trips"), F.median("fare").alias("route_median"))
    distance = F.abs(F.col("fare") - F.col("route_median"))
    medians = bounded_broadcast(medians)
    spreads = rows.join(medians, ROUTE).groupBy(*ROUTE, "route_trips", "route_median").agg(
        F.median(distance).alias("route_spread")
    )
    judged = rows.join(bounded_broadcast(spreads), ROUTE)
    return judged.where(F.lit(0.6745) * distance > F.lit(limit) * F.col("route_spread")).select(
        *ROUTE, "pickup_ts", "fare", "route_trips", "route_median", "route_spread"
    )


FIND_UNUSUAL_FARES_SQL = """
WITH t AS (
  SELECT PULocationID AS pickup_id, DOLocationID AS dropoff_id, tpep_pickup_datetime AS pickup_ts, fare_amount AS fare
  FROM taxi_trips WHERE fare_amount > 0 AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
), m AS (
  SELECT *, count(*) OVER r AS route_trips, median(fare) OVER r AS route_median FROM t
  WINDOW r AS (PARTITION BY pickup_id, dropoff_id)
), s AS (
  SELECT *, median(abs(fare - route_median)) OVER (PARTITION BY pickup_id, dropoff_id) AS route_spread FROM m
)
SELECT * FROM s WHERE 0.6745 * abs(fare - route_median) > 3.5 * route_spread
"""


def run_find_unusual_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_unusual_fares(TableFolder(spark, data_dir).trips())


# ---------------------------------------------------------------------------
# Taxis a zone needs


def stage_taxis_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone and date, the taxis that must stand there at midnight so that every pickup finds one.

    A dropoff adds a taxi to its zone, on the date it ends; one that arrives at
    the moment of a pickup can serve it. ``taxis_left`` stand there at the end.
    Trips need both known zones and a dropoff after their pickup.
    """
    rows = attach_both_zones(trips.where("tpep_dropoff_datetime > pickup_ts"), zones, columns=())
    moment = lambda zone, ts, taken, brought: F.struct(
        F.col(zone).alias("location_id"), F.col(ts).alias("moment"), F.lit(taken).alias("taken"), F.lit(brought).alias("brought")
    )
    ends = rows.select(F.inline(F.array(
        moment("pickup_id", "pickup_ts", 1, 0), moment("dropoff_id", "tpep_dropoff_datetime", 0, 1)
    )))
    moments = ends.groupBy("location_id", "moment").agg(F.sum("taken").alias("taken"), F.sum("brought").alias("brought"))
    moments = moments.withColumn("day", F.to_date("moment"))
    so_far = Window.partitionBy("day", "location_id").orderBy("moment")
    missing = F.sum(F.col("taken") - F.col("brought")).over(so_far)
    days = moments.withColumn("missing", missing).groupBy("day", "location_id").agg(
        F.sum("taken").alias("pickups"), F.sum("brought").alias("dropoffs"),
        F.greatest(F.max("missing"), F.lit(0)).cast("long").alias("taxis_needed"),
    )
    return days.select(
        "day", F.col("location_id").cast("int").alias("location_id"), "pickups", "dropoffs", "taxis_needed",
        (F.col("taxis_needed") + F.col("dropoffs") - F.col("pickups")).alias("taxis_left"),
    )


STAGE_TAXIS_BY_ZONE_SQL = """
WITH t AS (
  SELECT * FROM taxi_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime
    AND PULocationID IN (SELECT LocationID FROM taxi_zones) AND DOLocationID IN (SELECT LocationID FROM taxi_zones)
), e AS (
  SELECT PULocationID AS z, tpep_pickup_datetime AS ts, -1 AS step FROM t
  UNION ALL SELECT DOLocationID, tpep_dropoff_datetime, 1 FROM t
), c AS (
  SELECT *, CAST(ts AS DATE) AS day,
         sum(step) OVER (PARTITION BY z, CAST(ts AS DATE) ORDER BY ts, step DESC ROWS UNBOUNDED PRECEDING) AS there FROM e
)
SELECT day, CAST(z AS INTEGER) AS location_id, count(*) FILTER (WHERE step < 0) AS pickups,
       count(*) FILTER (WHERE step > 0) AS dropoffs, CAST(greatest(0, -min(there)) AS BIGINT) AS taxis_needed,
       CAST(greatest(0, -min(there)) + sum(step) AS BIGINT) AS taxis_left
FROM c GROUP BY day, z
"""


def run_stage_taxis_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableFolder(spark, data_dir)
    return stage_taxis_by_zone(tables.trips(), tables.zones())


# ---------------------------------------------------------------------------
# Shared rides


def pool_shared_trips(trips: DataFrame, zones: DataFrame, minutes: int = 5) -> DataFrame:
    """Per route: trips of one or two passengers, and the most pairs of them that could share a taxi.

    Two trips can share if they start at most ``minutes`` apart. In a series of
    trips of which each starts that soon after the one before, pairing
    neighbours is best, so a series of n trips gives half of n pairs, rounded
    down. Rows equal in all columns are one trip. Places named ``Unknown`` are
    left out.
    """
    places = zones.where(F.col("borough") != "Unknown")
    small = trips.where(F.col("pickup_ts").isNotNull() & F.col("passengers").isin(1.0, 2.0)).distinct()
    starts = attach_both_zones(small, places, columns=()).groupBy(*ROUTE, "pickup_ts").agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy(*ROUTE).orderBy("pickup_ts")
    gap = F.timestamp_diff("SECOND", F.lag("pickup_ts").over(in_order), F.col("pickup_ts"))
    series = F.count_if(F.col("gap") > minutes * 60).over(in_order)
    sizes = starts.withColumn("gap", gap).withColumn("series", series).groupBy(*ROUTE, "series").agg(F.sum("n").alias("n"))
    return sizes.groupBy(*ROUTE).agg(F.sum("n").alias("trips"), F.sum(F.floor(F.col("n") / 2)).cast("long").alias("pairs"))


POOL_SHARED_TRIPS_SQL = f"""
WITH known AS (SELECT LocationID FROM taxi_zones WHERE Borough <> 'Unknown'), t AS (
  SELECT DISTINCT {', '.join(name for name, _ in TRIP_COLUMNS)} FROM taxi_trips
  WHERE tpep_pickup_datetime IS NOT NULL AND passenger_count IN (1, 2)
    AND PULocationID IN (FROM known) AND DOLocationID IN (FROM known)
), g AS (
  SELECT PULocationID AS pickup_id, DOLocationID AS dropoff_id, tpep_pickup_datetime AS ts,
         coalesce(ts - lag(ts) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime)
                  > INTERVAL 5 MINUTE, false) AS new FROM t
), s AS (
  SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY pickup_id, dropoff_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS series
  FROM g
), n AS (SELECT pickup_id, dropoff_id, series, count(*) AS n FROM s GROUP BY ALL)
SELECT pickup_id, dropoff_id, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS pairs FROM n GROUP BY ALL
"""


def run_pool_shared_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableFolder(spark, data_dir)
    return pool_shared_trips(tables.trips(), tables.zones())


# ---------------------------------------------------------------------------
# Fare quotes


def _distance_class() -> Column:
    """Half miles up to 20 miles, then ever wider steps; 0 for unlikely distances."""
    miles = F.col("distance")
    steps = F.when(miles < 20, F.floor(miles * 2)).otherwise(F.floor(F.log(miles / 20) * 10) + 40)
    return F.when((miles > 0) & (miles < 1000), steps + 1).otherwise(0).alias("distance_class")


#: What a median fare is learned for, finest first; the next one answers where too few trips are known.
_LEVELS = (("rate_code", "distance_class", "pickup_id"), ("rate_code", "distance_class"), ("distance_class",), ())
#: Trips that a median fare needs.
LEAST_TRIPS = 20


def quote_fares(trips: DataFrame, learn_before: str = "2023-07-01") -> DataFrame:
    """The trips from a date on, each with the fare that earlier trips suggest for it.

    A quote is the median fare of the earlier trips with the same rate code
    and about the same distance, from the same zone if there are enough of
    them. It depends on nothing else, and NULLs and unknown ids get one too.
    """
    known = trips.where((F.col("fare") > 0) & F.col("pickup_ts").isNotNull() & F.col("distance").isNotNull()).select(
        "pickup_ts", "passengers", "distance", F.col("RatecodeID").alias("rate_code"), *ROUTE, "fare", _distance_class()
    )
    split = F.col("pickup_ts") < F.lit(f"{dt.date.fromisoformat(learn_before)} 00:00:00").cast("timestamp_ntz")
    past, quoted, names = known.where(split), known.where(~split), []
    for level, keys in enumerate(_LEVELS):
        names.append(f"quote{level}")
        counted = past.groupBy(*(F.col(k).alias(f"_{k}") for k in keys), F.lit(1).alias("_all"))
        learned = counted.agg(F.median("fare").alias(names[-1]), F.count(F.lit(1)).alias("_n"))
        learned = learned.where(F.col("_n") >= (LEAST_TRIPS if keys else 1)).drop("_n")
        same = F.lit(1) == F.col("_all")
        for key in keys:
            same &= F.col(key).eqNullSafe(F.col(f"_{key}"))
        how = "left" if keys else "inner"
        quoted = quoted.join(bounded_broadcast(learned), same, how).drop("_all", *(f"_{k}" for k in keys))
    return quoted.select(
        "pickup_ts", "passengers", "distance", "rate_code", *ROUTE, "fare", F.coalesce(*names).alias("quote")
    )


def run_quote_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_fares(TableFolder(spark, data_dir).trips())


# ---------------------------------------------------------------------------
# Fastest chains of rides


def direct_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``from_id, to_id, seconds``: median duration of the trips between two different places."""
    places = zones.where(F.col("borough") != "Unknown")
    rides = trips.where((F.col("pickup_id") != F.col("dropoff_id")) & (F.col("tpep_dropoff_datetime") > F.col("pickup_ts")))
    seconds = F.timestamp_diff("MICROSECOND", F.col("pickup_ts"), F.col("tpep_dropoff_datetime")) / 1e6
    return attach_both_zones(rides, places, columns=()).groupBy(
        F.col("pickup_id").cast("int").alias("from_id"), F.col("dropoff_id").cast("int").alias("to_id")
    ).agg(F.median(seconds).alias("seconds"))


#: A chain's cost is one whole number: its time in half microseconds, then its legs in the last bits.
_LEG_BITS = 9


def fastest_chains(rides: DataFrame) -> DataFrame:
    """``from_id, to_id, fastest_seconds, legs``: the least time of any chain of ``rides``, then the fewest legs.

    Each round joins the chains found so far with each other, so their
    possible length doubles; it ends when no chain gets better. A round is one
    join and one hash aggregation of pairs of places, stored before the next.
    """
    checkpoint_root(rides.sparkSession)
    cost = F.round(F.col("seconds") * 2e6).cast("long") * (1 << _LEG_BITS) + 1
    chains = rides.select("from_id", "to_id", cost.alias("cost")).checkpoint()
    before = None
    while True:
        state = chains.agg(F.count(F.lit(1)), F.sum(F.col("cost").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        onward = chains.select(F.col("from_id").alias("to_id"), F.col("to_id").alias("end_id"), F.col("cost").alias("onward"))
        longer = chains.join(bounded_broadcast(onward), "to_id").where("from_id != end_id").select(
            "from_id", F.col("end_id").alias("to_id"), (F.col("cost") + F.col("onward")).alias("cost")
        )
        chains = chains.unionByName(longer).groupBy("from_id", "to_id").agg(F.min("cost").alias("cost")).checkpoint()
    return chains.select(
        "from_id", "to_id", (F.shiftright("cost", _LEG_BITS) / 2e6).alias("fastest_seconds"),
        (F.col("cost") % (1 << _LEG_BITS)).cast("int").alias("legs"),
    )


def fastest_zone_chains(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """For every ordered pair of different places: direct and fastest travel time, and the rides of the fastest chain.

    NULL without a direct trip, or without any chain. Places named ``Unknown`` are left out.
    """
    checkpoint_root(trips.sparkSession)
    rides = direct_times(trips, zones).checkpoint()
    places = zones.where(F.col("borough") != "Unknown").select("location_id")
    all_places = places.agg(F.sort_array(F.collect_set("location_id"))).first()[0]
    # The zone dimension is small and of fixed size.
    ids = F.array(*map(F.lit, all_places)) if all_places else F.array().cast("array<int>")
    pairs = places.select(F.col("location_id").alias("from_id"), F.explode(ids).alias("to_id")).where("from_id != to_id")
    found = pairs.join(rides, ["from_id", "to_id"], "left").join(fastest_chains(rides), ["from_id", "to_id"], "left")
    return found.select("from_id", "to_id", F.col("seconds").alias("direct_seconds"), "fastest_seconds", "legs")


def run_fastest_zone_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableFolder(spark, data_dir)
    return fastest_zone_chains(tables.trips(), tables.zones())

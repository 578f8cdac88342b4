"""Streaming reports over the ingested trip table.

The trip table written by the feed ingest is read as a file stream, so each
report sees every counted, well-formed trip exactly once. Reports keep their
results in snapshot tables under a root folder; each has its own stream
checkpoint, so a restart resumes without counting a trip twice.

* Window counts use Spark's stateful streaming aggregation in update mode;
  each micro-batch merges the changed groups into a keyed result table;
  large results are bucketed by month, so a merge rewrites only the months
  its updates touch.
  No watermark is set: the reports promise that no trip is dropped for
  arriving late.
* The monthly maximum-toll and top tip-ratio reports keep their own result
  as state: a micro-batch combines the previous result with its new trips
  and commits the new result under its batch id, which is exact because a
  trip outside the previous result can never enter it later.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from taxilens.functions import day_of_month, month_number, safe_ratio
from taxilens.operators.keyed_table import BucketedKeyedTable, KeyedTable, SnapshotTable, open_table
from taxilens.operators.lookup import attach_both_zones
from taxilens.operators.ranking import rows_at_group_max, top_n_per_group
from taxilens.session import shuffle_partitions
from taxilens.sources.feed import FEED_SCHEMA
from taxilens.sources.trips import TRIP_SCHEMA
from taxilens.streaming.ingest import STORED_TRIP_COLUMNS

STORED_TRIP_SCHEMA = T.StructType(
    [f for f in FEED_SCHEMA.fields if f.name in ("msg_key", "msg_offset", "feed_partition", "received_at")]
    + list(TRIP_SCHEMA.fields)
)
STORED_TRIP_SCHEMA = T.StructType([STORED_TRIP_SCHEMA[c] for c in STORED_TRIP_COLUMNS])


def trip_stream(spark: SparkSession, trips_path: str, files_per_trigger: int = 64) -> DataFrame:
    """The ingested trip table as a stream, oldest files first."""
    return spark.readStream.schema(STORED_TRIP_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(
        trips_path
    )


def _run(spark: SparkSession, query_writer, checkpoint: str, available_now: bool, partitions: int | None):
    writer = query_writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with shuffle_partitions(spark, partitions):
        return writer.start()


def _merge_updates(table) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, version=batch_id)

    return handle


# ---------------------------------------------------------------------------
# Stateful aggregations


def window_stats_updates(trips: DataFrame, days: int = 15) -> DataFrame:
    """Trips, mean distance and mean fare per 15-day pickup window (from 1970-01-01)."""
    rows = trips.where(F.col("tpep_pickup_datetime").isNotNull())
    agg = rows.groupBy(F.window("tpep_pickup_datetime", f"{days} days").alias("w")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("fare_amount").alias("avg_fare"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips", "avg_distance", "avg_fare"
    )


def hourly_zone_count_updates(trips: DataFrame, allowed_delay_hours: int = 24) -> DataFrame:
    """Trips per pickup zone and clock hour, counting messages that arrive at
    most ``allowed_delay_hours`` after the end of the hour."""
    rows = trips.where(F.col("tpep_pickup_datetime").isNotNull() & F.col("PULocationID").isNotNull())
    w = F.window("tpep_pickup_datetime", "1 hour")
    on_time = F.col("received_at") <= F.col("_w.end") + F.make_interval(hours=F.lit(allowed_delay_hours))
    return (
        rows.withColumn("_w", w)
        .where(on_time)
        .groupBy(F.col("_w.start").alias("window_start"), F.col("PULocationID").alias("pickup_id"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def late_arrival_updates(trips: DataFrame, late_minutes: int = 60) -> DataFrame:
    """Per arrival date: trips with a dropoff time, those later than ``late_minutes``, longest delay."""
    rows = trips.where(F.col("tpep_dropoff_datetime").isNotNull()).withColumn(
        "_delay_us", F.timestamp_diff("MICROSECOND", F.col("tpep_dropoff_datetime"), F.col("received_at"))
    )
    return rows.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("_delay_us") > F.lit(late_minutes * 60_000_000)).alias("late"),
        (F.max("_delay_us").cast("double") / F.lit(60_000_000.0)).alias("max_delay_minutes"),
    )


# Each aggregation: how to build it, its key, and the bucket of its result
# table (None: the result is small and rewritten whole at each merge).
AGGREGATIONS: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str], Callable[[], F.Column] | None]] = {
    "window_stats": (window_stats_updates, ["window_start"], None),
    "hourly_zone_counts": (
        hourly_zone_count_updates,
        ["window_start", "pickup_id"],
        lambda: F.date_format("window_start", "yyyyMM"),
    ),
    "late_arrivals": (late_arrival_updates, ["received_date"], lambda: F.date_format("received_date", "yyyyMM")),
}


def aggregation_table(spark: SparkSession, name: str, result_path: str):
    """The result table of one of ``AGGREGATIONS``."""
    _, keys, bucket = AGGREGATIONS[name]
    if bucket is None:
        return KeyedTable(spark, result_path, keys)
    return BucketedKeyedTable(spark, result_path, keys, bucket())


def start_aggregation(
    spark: SparkSession,
    name: str,
    trips_path: str,
    result_path: str,
    checkpoint: str,
    available_now: bool = True,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start one of ``AGGREGATIONS`` over the trip stream, merging updates into ``result_path``.

    ``partitions`` sets the number of state partitions (fixed at the first
    start); by default the session's shuffle partitions.
    """
    build = AGGREGATIONS[name][0]
    table = aggregation_table(spark, name, result_path)
    writer = build(trip_stream(spark, trips_path)).writeStream.outputMode("update").foreachBatch(_merge_updates(table))
    return _run(spark, writer, checkpoint, available_now, partitions)


def read_result(spark: SparkSession, result_path: str) -> DataFrame | None:
    """The committed rows of a result table of any kind, or None before the first commit."""
    return open_table(spark, result_path).read()


# ---------------------------------------------------------------------------
# Results kept as state


def _trip_shape(trips: DataFrame) -> DataFrame:
    return trips.select(
        "msg_key",
        F.col("tpep_pickup_datetime").alias("pickup_ts"),
        F.col("PULocationID").alias("pickup_id"),
        F.col("DOLocationID").alias("dropoff_id"),
        F.col("fare_amount").alias("fare"),
        F.col("tip_amount").alias("tip"),
        F.col("tolls_amount").alias("tolls"),
    )


def max_toll_step(previous: DataFrame | None, batch: DataFrame, zones: DataFrame) -> DataFrame:
    """The monthly maximum-toll result after adding ``batch`` trips to ``previous``.

    Rows are msg_key, pickup_id, pickup_zone, dropoff_id, dropoff_zone,
    month, max_tolls. Only trips with both zones known, a pickup time and a
    non-zero toll compete; ties are all kept.
    """
    rows = attach_both_zones(_trip_shape(batch), zones, columns=("zone_name",))
    rows = rows.where(F.col("pickup_ts").isNotNull() & (F.col("tolls") != F.lit(0.0))).select(
        "msg_key",
        "pickup_id",
        "pickup_zone",
        "dropoff_id",
        "dropoff_zone",
        month_number("pickup_ts").alias("month"),
        "tolls",
    )
    if previous is not None:
        rows = rows.unionByName(previous.withColumnRenamed("max_tolls", "tolls"))
    top = rows_at_group_max(rows, "month", "tolls", name="max_tolls")
    return top.select("msg_key", "pickup_id", "pickup_zone", "dropoff_id", "dropoff_zone", "month", "max_tolls")


def top_tip_ratio_step(previous: DataFrame | None, batch: DataFrame, n: int = 5) -> DataFrame:
    """The top-``n`` tip-ratio result per month after adding ``batch`` trips.

    Ties are broken by day, fare, tip and msg_key, so the result is unique.
    """
    rows = _trip_shape(batch).withColumn("tip_ratio", safe_ratio("tip", "fare")).where(F.col("tip_ratio").isNotNull())
    rows = rows.select(
        month_number("pickup_ts").alias("month"),
        "msg_key",
        day_of_month("pickup_ts").alias("day"),
        "tip_ratio",
        "fare",
        "tip",
    )
    if previous is not None:
        rows = rows.unionByName(previous.drop("rn"))
    order = [F.col(c).asc() if c != "tip_ratio" else F.col(c).desc() for c in ("tip_ratio", "day", "fare", "tip", "msg_key")]
    top = top_n_per_group(rows, "month", order, n)
    return top.select("month", "rn", "msg_key", "day", "tip_ratio", "fare", "tip")


def start_result_state(
    spark: SparkSession,
    step: Callable[[DataFrame | None, DataFrame], DataFrame],
    trips_path: str,
    result_path: str,
    checkpoint: str,
    available_now: bool = True,
    partitions: int | None = None,
) -> StreamingQuery:
    """Run ``step(previous_result, batch)`` for each micro-batch, committing by batch id.

    ``partitions`` sets the shuffle partitions of the micro-batch jobs; by
    default the session's.
    """
    table = SnapshotTable(spark, result_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = table.read(before=batch_id)
        table.commit(step(previous, batch), version=batch_id)

    writer = trip_stream(spark, trips_path).writeStream.foreachBatch(handle)
    return _run(spark, writer, checkpoint, available_now, partitions)

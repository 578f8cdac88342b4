"""A clean trip table kept by month from deliveries that may correct each other.

A delivery holds the trips of whole pickup months. Loading it replaces those
months and leaves the others as they are. Trips that were delivered several
times are stored once; trips that cannot be right go to a quarantine table
with the reasons.

Trips and quarantine are written by one job into a folder of their own per
load. A small table of months then points to the load that counts for each
month, and is replaced in one step. So readers see both tables before a load
or after it, never in between, and a load that fails or is repeated neither
loses nor doubles a trip.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.functions import month_number, year_number
from taxilens.operators.keyed_table import KeyedTable
from taxilens.operators.lookup import attach_both_zones
from taxilens.operators.quality import flag_trips
from taxilens.sources.trips import TRIP_SCHEMA

TRIP_NAMES = TRIP_SCHEMA.names
ZONE_NAMES = ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"]
MONTH = ["pickup_year", "pickup_month"]

_STORED = T.StructType(
    [*TRIP_SCHEMA.fields, *(T.StructField(name, T.StringType()) for name in ZONE_NAMES)]
    + [T.StructField("times_received", T.LongType()), T.StructField("reasons", T.ArrayType(T.StringType()))]
    + [T.StructField("load", T.StringType()), T.StructField("outcome", T.StringType())]
    + [T.StructField(name, T.IntegerType()) for name in MONTH]
)
_REPORT = (
    "pickup_year int, pickup_month int, delivery int, received long, copies long, rejected long, stored long, total double"
)


class DeliveredTrips:
    """The trip and quarantine tables under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._loads = f"{path.rstrip('/')}/loads"
        self._months = KeyedTable(spark, f"{path.rstrip('/')}/months", "month")

    def load(self, delivery: int, raw_trips: DataFrame, zones: DataFrame) -> None:
        """Replace the months of which ``raw_trips`` (file column names) holds rows.

        ``delivery`` numbers the deliveries in their order: a month that came
        with a later one already stays, so deliveries may be loaded again or
        late. Trips without a pickup time form a month of their own.
        """
        load = uuid.uuid4().hex
        received = raw_trips.select(*TRIP_NAMES).groupBy(*TRIP_NAMES).agg(F.count(F.lit(1)).alias("times_received"))
        named = attach_both_zones(
            flag_trips(received, zones), zones, "left", ("borough", "zone_name"), "PULocationID", "DOLocationID"
        )
        rows = named.select(
            *TRIP_NAMES, *ZONE_NAMES, "times_received", "reasons",
            F.when(F.size("reasons") == 0, "stored").otherwise("rejected").alias("outcome"),
            year_number("tpep_pickup_datetime").alias("pickup_year"),
            month_number("tpep_pickup_datetime").alias("pickup_month"),
        )
        rows.hint("rebalance", *MONTH).write.partitionBy("outcome", *MONTH).parquet(f"{self._loads}/load={load}")
        self._months.merge(self._not_older(self._month_counts(load, delivery)))

    def _month_counts(self, load: str, delivery: int) -> DataFrame:
        """One row per month of a load, from what it wrote."""
        stored = F.col("outcome") == "stored"
        rows = self._read([f"{self._loads}/load={load}"])
        return rows.groupBy(*MONTH).agg(
            F.lit(delivery).alias("delivery"),
            F.lit(load).alias("load"),
            F.sum("times_received").alias("received"),
            F.sum(F.col("times_received") - 1).alias("copies"),
            F.count_if(~stored).alias("rejected"),
            F.count_if(stored).alias("stored"),
            F.sum(F.when(stored, F.col("total_amount"))).alias("total"),
        ).withColumn("month", F.coalesce(F.concat("pickup_year", F.lit("-"), "pickup_month"), F.lit("none")))

    def _not_older(self, months: DataFrame) -> DataFrame:
        current = self._months.read()
        if current is None:
            return months
        later = current.select("month", F.col("delivery").alias("counts")).join(months.select("month", "delivery"), "month")
        return months.join(later.where("counts > delivery").select("month"), "month", "left_anti")

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(_STORED).option("basePath", self._loads).parquet(*paths)

    def _current(self, outcome: str) -> DataFrame:
        months = self._months.read()
        # One row per month.
        rows = [] if months is None else months.where(F.col(outcome) > 0).select("load", *MONTH).collect()
        value = lambda number: "__HIVE_DEFAULT_PARTITION__" if number is None else number
        paths = [
            f"{self._loads}/load={r['load']}/outcome={outcome}/pickup_year={value(r['pickup_year'])}"
            f"/pickup_month={value(r['pickup_month'])}"
            for r in rows
        ]
        found = self._read(paths) if paths else self.spark.createDataFrame([], _STORED)
        return found.drop("load", "outcome")

    def trips(self) -> DataFrame:
        """The clean trips with zone names, partitioned by pickup year and month."""
        return self._current("stored").drop("reasons")

    def quarantine(self) -> DataFrame:
        """The rejected trips with their ``reasons``."""
        return self._current("rejected").drop(*ZONE_NAMES)

    def report(self) -> DataFrame:
        """Per month: the delivery that counts, its rows, and what became of them."""
        months = self._months.read()
        if months is None:
            return self.spark.createDataFrame([], _REPORT)
        return months.select(*(field.split()[0] for field in _REPORT.split(", ")))


def load_delivery(raw_trips: DataFrame, zones: DataFrame, path: str, delivery: int = 1) -> DataFrame:
    """Load one delivery into the tables under ``path`` and report all months."""
    store = DeliveredTrips(raw_trips.sparkSession, path)
    store.load(delivery, raw_trips, zones)
    return store.report()

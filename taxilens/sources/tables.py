"""A folder holding the project's tables as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from taxilens.sources.trips import load_trip_parquet, read_trip_parquet
from taxilens.sources.zones import load_zone_table


@dataclass(frozen=True)
class TableFolder:
    """Reads the tables of one folder: trips, zones, feed, runs and inputs."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def trips(self) -> DataFrame:
        """Trips with library names for the nine used columns."""
        return load_trip_parquet(self.spark, self.path("taxi_trips"), every_file=False)

    def raw_trips(self) -> DataFrame:
        """Trips with the 19 file column names."""
        return read_trip_parquet(self.spark, self.path("taxi_trips"))

    def zones(self) -> DataFrame:
        return load_zone_table(self.spark, self.path("taxi_zones"))

    def feed(self) -> DataFrame:
        return self.spark.read.parquet(self.path("trip_feed"))

    def trajectories(self) -> DataFrame:
        return self.spark.read.parquet(self.path("trajectories"))

    def control_inputs(self) -> DataFrame:
        return self.spark.read.parquet(self.path("control_inputs"))

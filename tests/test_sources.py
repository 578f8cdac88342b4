"""Trip reader: both timestamp types, every file of a folder, and the library names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from taxilens.sources import USED_TRIP_COLUMNS, load_trip_parquet
from taxilens.sources.trips import TRIP_SCHEMA


def test_local_timestamps_keep_their_wall_clock(spark, scratch):
    row = tuple(dt.datetime(2022, 3, 1, 8, 30) if f.name.endswith("datetime") else None for f in TRIP_SCHEMA.fields)
    df = spark.createDataFrame([row], TRIP_SCHEMA)
    stored = df.withColumn("tpep_pickup_datetime", F.col("tpep_pickup_datetime").cast("timestamp"))
    stored.write.parquet(f"{scratch}/ltz")
    trips = load_trip_parquet(spark, f"{scratch}/ltz")
    assert dict(trips.dtypes)["pickup_ts"] == "timestamp_ntz"
    assert trips.first()["pickup_ts"] == dt.datetime(2022, 3, 1, 8, 30)


def test_folder_of_files_is_read_whole(spark, sf_small, scratch):
    raw = spark.read.parquet(f"{sf_small}/taxi_trips.parquet")
    raw.repartition(3).write.parquet(f"{scratch}/many")
    trips = load_trip_parquet(spark, f"{scratch}/many")
    assert trips.count() == raw.count()
    assert set(USED_TRIP_COLUMNS.values()) <= set(trips.columns)
    assert not set(USED_TRIP_COLUMNS) & set(trips.columns)
    assert {"VendorID", "payment_type", "airport_fee"} <= set(trips.columns)

"""Trip files of different layouts in one folder."""

import datetime as dt

from taxilens.sources.drifted import load_drifted_trip_files
from taxilens.sources.trips import TRIP_SCHEMA


def test_layouts_become_one_table(spark, scratch):
    own = {"tpep_pickup_datetime": dt.datetime(2022, 1, 1), "PULocationID": 2**53, "fare_amount": 5.0, "airport_fee": 1.0}
    whole = spark.createDataFrame([tuple(own.get(name) for name in TRIP_SCHEMA.names)] * 2, TRIP_SCHEMA)
    whole.coalesce(1).write.parquet(f"{scratch}/trips/a")
    changed = whole.withColumn("PULocationID", whole["PULocationID"].cast("double")).drop("airport_fee").limit(1)
    changed = changed.selectExpr("'x' AS remark", *(f"`{name}` AS `{name.upper()}`" for name in reversed(changed.columns)))
    changed.coalesce(1).write.parquet(f"{scratch}/trips/b")
    whole.drop("tip_amount", "total_amount").coalesce(1).write.parquet(f"{scratch}/trips/c")
    trips, turned_away = load_drifted_trip_files(spark, f"{scratch}/trips")
    assert trips.schema.names == TRIP_SCHEMA.names and [f.dataType for f in trips.schema] == [f.dataType for f in TRIP_SCHEMA]
    assert sorted((r["PULocationID"], r["fare_amount"], r["airport_fee"] or 0) for r in trips.collect()) == [
        (2**53, 5.0, 0), (2**53, 5.0, 1.0), (2**53, 5.0, 1.0)
    ]
    found = turned_away.first()
    assert turned_away.count() == 1 and "/trips/c/" in found["file"] and found["missing"] == ["tip_amount", "total_amount"]

"""Values, files and messages that a careless reader would accept, round or lose."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from taxilens.plans.feed_reports import feed_quality_by_partition
from taxilens.plans.trip_aggregates import peak_trips_under_way, total_mismatch_by_month
from taxilens.plans.trip_reports import period_means_day_of_year, top_tip_ratio_by_month
from taxilens.sources import TRIP_COLUMNS
from taxilens.sources.feed import FEED_SCHEMA, parse_feed
from taxilens.sources.trips import TRIP_SCHEMA, TripSchemaError, load_trip_parquet, to_library_names
from taxilens.streaming.reports import read_result
from taxilens.operators.graph import stationary_distribution
from taxilens.operators.keyed_table import BucketedKeyedTable
from tests.test_plans import plan_of

NOON = dt.datetime(2022, 1, 1, 12)


def trips_of(spark, *rows):
    names = [name for name, _ in TRIP_COLUMNS]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], TRIP_SCHEMA)


def trip(**values):
    return {"tpep_pickup_datetime": NOON, "PULocationID": 1, "DOLocationID": 2} | values


def test_means_keep_small_and_missing_values(spark):
    rows = trips_of(spark, trip(trip_distance=0.004, total_amount=1.0), trip(trip_distance=0.006, total_amount=float("nan")))
    row = period_means_day_of_year(to_library_names(rows)).first()
    assert row["avg_distance"] == pytest.approx(0.005) and math.isnan(row["avg_cost"])


def test_nan_ratios_do_not_rank(spark):
    rows = trips_of(spark, trip(fare_amount=10.0, tip_amount=float("nan")), trip(fare_amount=10.0, tip_amount=2.0))
    assert [r["tip_ratio"] for r in top_tip_ratio_by_month(to_library_names(rows)).collect()] == [0.2]


def test_mismatches_above_half_a_cent_count(spark):
    rows = trips_of(spark, trip(fare_amount=1.0, total_amount=1.004), trip(fare_amount=1.0, extra=0.5, total_amount=1.75))
    row = total_mismatch_by_month(to_library_names(rows)).first()
    assert (row["trips"], row["mismatched"], row["max_gap"]) == (2, 1, 0.25)


def test_time_ranges_do_not_depend_on_the_host_time_zone():
    code = """
import datetime as dt
from taxilens.operators.time_range import where_pickup_between
from taxilens.session import local_session
spark = local_session(1, 1)
hours = spark.sql("SELECT timestamp_ntz'2021-12-31 22:00:00' + make_interval(0, 0, 0, 0, id) AS pickup_ts FROM range(5)")
print("HOURS", [r[0].hour for r in where_pickup_between(hours, "2022-01-01", dt.date(2022, 1, 2)).collect()])
"""
    env = os.environ | {"TZ": "EST5", "PYTHONPATH": os.getcwd()}
    ran = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True)
    assert "HOURS [0, 1, 2]" in ran.stdout, ran.stderr[-2000:]


@pytest.mark.parametrize(
    "payload,good",
    [
        ('{"VendorID": 2}', True),
        ('{"VendorID": 2} xyz', False),
        ('{"VendorID": 2}{"VendorID": 2}', False),
        ('{"VendorID": 2},{"VendorID": 2}', False),
        ("{'VendorID': 2}", False),
        ('{"fare_amount": NaN}', False),
        ('{"fare_amount": "NaN"}', False),
        ('{"fare_amount": "Infinity"}', False),
        ('{"note": {"store_and_fwd_flag": 1}}', True),
        ('{"store_and_fwd_flag": 1}', False),
        ('{"store_and_fwd_flag": null}', True),
    ],
)
def test_only_whole_json_objects_pass(spark, payload, good):
    feed = spark.createDataFrame([(1, 0, NOON, "k", payload)], FEED_SCHEMA)
    assert parse_feed(feed).first()["well_formed"] is good


def test_redeliveries_are_counted_without_moving_payloads(spark):
    rows = [(1, 0, NOON, "a", "{}"), (2, 1, NOON, "a", "{}"), (3, 1, NOON, "b", None), (4, 1, NOON, "b", "{")]
    report = feed_quality_by_partition(spark.createDataFrame(rows, FEED_SCHEMA))
    assert sorted(map(tuple, report.collect())) == [(0, 1, 0, 0, 0), (1, 3, 2, 1, 1)]
    assert not [line for line in plan_of(report).splitlines() if "Exchange" in line and "payload" in line]


def test_a_file_without_a_used_column_is_named(spark, scratch):
    rows = trips_of(spark, trip(tip_amount=1.0))
    rows.write.parquet(f"{scratch}/trips/a")
    rows.drop("tip_amount").write.parquet(f"{scratch}/trips/b")
    files = [name for part in "ab" for name in glob.glob(f"{scratch}/trips/{part}/*.parquet")]
    os.makedirs(f"{scratch}/one")
    for i, name in enumerate(files):
        os.link(name, f"{scratch}/one/part-{i}.parquet")
    with pytest.raises(TripSchemaError, match=r"part-\d+\.parquet: trip column 'tip_amount' is missing"):
        load_trip_parquet(spark, f"{scratch}/one")


def test_bucketed_results_are_read_whole(spark, scratch):
    table = BucketedKeyedTable(spark, f"{scratch}/t", "k", F.substring("k", 1, 1))
    assert table.merge(spark.createDataFrame([], "k string, v int")).collect() == []
    table.merge(spark.createDataFrame([("a1", 1), ("b1", 1)], "k string, v int"))
    table.merge(spark.createDataFrame([("b1", 2)], "k string, v int"))
    assert sorted(map(tuple, read_result(spark, f"{scratch}/t").collect())) == [("a1", 1), ("b1", 2)]


def test_a_walk_that_has_not_settled_is_an_error(spark):
    nodes = spark.range(3).toDF("node")
    weights = spark.createDataFrame([(0, 1, 1.0), (1, 2, 1.0), (2, 0, 2.0), (0, 2, 1.0)], "src long, dst long, w double")
    with pytest.raises(RuntimeError, match="not settled"):
        stationary_distribution(nodes, weights, tolerance=1e-15, max_steps=2, block=2)


def test_trips_under_way_carry_over_midnight(spark):
    at = lambda day, hour: dt.datetime(2022, 1, day, hour)
    runs = [(at(1, 22), at(2, 3)), (at(1, 23), at(2, 1)), (at(2, 1), at(2, 2)), (at(4, 5), at(4, 6)), (at(4, 6), at(4, 7)), (at(5, 5), at(5, 5))]
    rows = [trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=end) for start, end in runs]
    found = peak_trips_under_way(to_library_names(trips_of(spark, *rows))).orderBy("trip_date").collect()
    assert [tuple(r) for r in found] == [
        (dt.date(2022, 1, 1), 2, at(1, 23)), (dt.date(2022, 1, 2), 2, at(2, 0)), (dt.date(2022, 1, 4), 1, at(4, 5))
    ]

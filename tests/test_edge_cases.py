"""Edge cases of the trip reports, on small rows built here.

Zone names, ids and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from taxilens.functions import sorted_pair
from taxilens.plans import trip_aggregates, trip_reports
from taxilens.sources import TRIP_SCHEMA, load_zone_csv, to_library_names

ZONES = [
    (1, "North", "Harbor Point", "Core Zone"),
    (2, "North", "Harbor Point City", "Core Zone"),
    (3, "South", "Millbrook Park", "Outer Zone"),
    (4, "South", "Millbrook Park", "Outer Zone"),
    (5, "East", "Kestrel Airport", "Airports"),
    (6, "Unknown", "NA", "N/A"),
]


def trip(pickup=None, pu=1, do=1, tip=1.0, fare=10.0, tolls=0.0, total=11.0, dist=1.0, passengers=1.0, dropoff=None):
    """A trip row with the 19 file columns; unset columns are NULL."""
    row = {n.name: None for n in TRIP_SCHEMA.fields}
    row.update(
        tpep_pickup_datetime=pickup,
        tpep_dropoff_datetime=dropoff,
        PULocationID=pu,
        DOLocationID=do,
        tip_amount=tip,
        fare_amount=fare,
        tolls_amount=tolls,
        total_amount=total,
        trip_distance=dist,
        passenger_count=passengers,
    )
    return tuple(row[f.name] for f in TRIP_SCHEMA.fields)


@pytest.fixture()
def zones(spark):
    return spark.createDataFrame(ZONES, "location_id int, borough string, zone_name string, service_zone string")


def trips_df(spark, rows):
    return to_library_names(spark.createDataFrame(rows, TRIP_SCHEMA))


def ts(*a):
    return dt.datetime(*a)


def test_top_tip_matches_zone_name_exactly(spark, zones):
    rows = [
        trip(ts(2022, 3, 1, 8), 3, 1, tip=5.0),
        trip(ts(2022, 3, 1, 8), 3, 2, tip=50.0),  # 'Harbor Point City' is another zone
        trip(ts(2023, 3, 9, 8), 4, 1, tip=7.0),  # March of another year counts
        trip(ts(2022, 4, 1, 8), 3, 1, tip=90.0),  # April does not
        trip(ts(2022, 3, 1, 8), 99, 1, tip=95.0),  # unknown pickup zone drops out
        trip(None, 3, 1, tip=99.0),  # NULL pickup drops out
        trip(ts(2022, 3, 2, 8), 3, 1, tip=None),  # NULL tip sorts last
    ]
    out = trip_reports.tips_to_zone(trips_df(spark, rows), zones, 3, "Harbor Point", None).collect()
    assert [r["tip"] for r in out] == [7.0, 5.0, None]
    assert out[0]["pickup_zone"] == "Millbrook Park" and out[0]["dropoff_zone"] == "Harbor Point"
    top = trip_reports.top_tip_to_zone(trips_df(spark, rows), zones, 3, "Harbor Point", 1).collect()
    assert [r["tip"] for r in top] == [7.0]


def test_monthly_max_toll_keeps_ties_and_negative_maxima(spark, zones):
    rows = [
        trip(ts(2022, 1, 1), 1, 3, tolls=6.5),
        trip(ts(2023, 1, 5), 3, 1, tolls=6.5),  # same month number, other year: a tie
        trip(ts(2022, 1, 2), 1, 3, tolls=2.0),
        trip(ts(2022, 1, 3), 99, 3, tolls=80.0),  # unknown zone cannot win
        trip(ts(2022, 2, 1), 1, 3, tolls=-3.0),  # refunds only: the negative maximum wins
        trip(ts(2022, 2, 2), 1, 3, tolls=-5.0),
        trip(ts(2022, 3, 1), 1, 3, tolls=0.0),  # only zero tolls: no row for March
        trip(None, 1, 3, tolls=99.0),
    ]
    out = trip_reports.monthly_max_toll_trips(trips_df(spark, rows), zones).collect()
    assert sorted((r["month"], r["max_tolls"]) for r in out) == [(1, 6.5), (1, 6.5), (2, -3.0)]
    by_year = trip_reports.monthly_max_toll_trips(trips_df(spark, rows), zones, by_year=True).collect()
    assert sorted((r["year"], r["month"], r["max_tolls"]) for r in by_year) == [
        (2022, 1, 6.5),
        (2022, 2, -3.0),
        (2023, 1, 6.5),
    ]


def test_q3_buckets_differ_for_mid_january(spark):
    rows = [
        trip(ts(2022, 1, 14, 12), 1, 2, dist=1.0, total=10.0),
        trip(ts(2022, 1, 15, 12), 1, 2, dist=3.0, total=30.0),
        trip(ts(2022, 1, 15, 13), 2, 2, dist=99.0),  # same zone: left out
        trip(ts(2022, 1, 16, 12), 1, None, dist=99.0),  # NULL zone: left out
        trip(ts(2021, 12, 31, 12), 1, 2, dist=99.0),  # before the start
    ]
    doy = trip_reports.period_stats_day_of_year(trips_df(spark, rows), "2022-01-01", 15).collect()
    assert [(r["avg_distance"], r["first_pickup"].day) for r in doy] == [(1.0, 14), (3.0, 15)]
    elapsed = trip_reports.period_stats_elapsed_days(trips_df(spark, rows), 2022, 15).collect()
    assert [(r["bucket"], r["avg_distance"]) for r in elapsed] == [(0, 2.0)]


def test_ratios_skip_zero_fares_and_keep_refunds(spark):
    rows = [
        trip(ts(2022, 5, 1), tip=1.0, fare=0.0),  # no ratio: zero fare
        trip(ts(2022, 5, 2), tip=-2.0, fare=-4.0),  # refund: ratio 0.5
        trip(ts(2022, 5, 3), tip=1.0, fare=4.0),
        trip(ts(2022, 5, 3), tip=1.0, fare=4.0),  # repeated trip counts twice
        trip(None, tip=3.0, fare=3.0),  # NULL pickup: its own month group
    ]
    out = trip_reports.top_tip_ratio_by_month(trips_df(spark, rows), 5).collect()
    may = [(r["rn"], r["day"], r["tip_ratio"]) for r in out if r["month"] == 5]
    assert may == [(1, 2, 0.5), (2, 3, 0.25), (3, 3, 0.25)]
    assert [(r["month"], r["tip_ratio"]) for r in out if r["month"] is None] == [(None, 1.0)]
    fare_tip = trip_reports.top_fare_to_tip_by_month(trips_df(spark, rows + [trip(ts(2022, 5, 9), tip=0.0)]), 3)
    assert all(r["fare_ratio"] is not None for r in fare_tip.collect())


def test_peak_hours_use_maximum_not_count(spark):
    monday = ts(2022, 1, 3)
    rows = [trip(monday.replace(hour=8), passengers=1.0) for _ in range(5)] + [
        trip(monday.replace(hour=9), passengers=4.0),
        trip(monday.replace(hour=10), passengers=None),
        trip(monday.replace(hour=11), passengers=4.0),
    ]
    out = trip_reports.peak_hours_by_weekday(trips_df(spark, rows), 3).collect()
    assert [(r["weekday"], r["hour"], r["max_passengers"], r["rn"]) for r in out] == [
        ("Mon", 9, 4.0, 1),
        ("Mon", 11, 4.0, 2),
        ("Mon", 8, 1.0, 3),
    ]


def test_sorted_pair_keeps_null_last(spark):
    df = spark.createDataFrame([(9, 5), (5, 9), (None, 9), (9, None), (None, None)], "a long, b long")
    got = [r[0] for r in df.select(sorted_pair("a", "b")).collect()]
    assert got == [[5, 9], [5, 9], [9, None], [9, None], [None, None]]


def test_rolling_window_counts_calendar_days(spark, zones):
    rows = [trip(ts(2022, 1, d, 9), 1, 2) for d in (1, 2, 2, 8, 9)]
    out = trip_aggregates.rolling_7day_trips_by_borough(trips_df(spark, rows), zones).orderBy("pickup_date").collect()
    assert [(r["pickup_date"].day, r["trips"], r["trips_7d"]) for r in out] == [(1, 1, 1), (2, 2, 3), (8, 1, 3), (9, 1, 2)]


def test_month_over_month_needs_the_previous_calendar_month(spark, zones):
    rows = [trip(ts(2022, 1, 5), 1, 2, total=10.0), trip(ts(2022, 2, 5), 1, 2, total=15.0), trip(ts(2022, 4, 5), 1, 2)]
    out = {(r["year"], r["month"]): r for r in trip_aggregates.month_over_month_borough_change(trips_df(spark, rows), zones).collect()}
    assert out[(2022, 2)]["change"] == pytest.approx(0.5)
    assert out[(2022, 4)]["prev_total"] is None and out[(2022, 4)]["change"] is None


def test_median_is_the_lower_median(spark):
    rows = [trip(ts(2022, 1, 1), 1, 2, fare=f) for f in (4.0, 1.0, 3.0, 2.0)] + [trip(ts(2022, 1, 1), 2, 2, fare=-5.0)]
    out = {r["pickup_id"]: (r["fares"], r["median_fare"]) for r in trip_aggregates.median_fare_by_pickup_zone(trips_df(spark, rows)).collect()}
    assert out == {1: (4, 2.0), 2: (1, -5.0)}


def test_histogram_bins(spark):
    rows = [trip(dist=d) for d in (-0.5, 0.0, 0.99, 1.0, 49.99, 50.0, 900.0, None)]
    out = dict(trip_aggregates.trip_distance_histogram(trips_df(spark, rows)).collect())
    assert out == {-1: 1, 0: 2, 1: 1, 49: 1, 50: 2}


def test_rollup_levels(spark, zones):
    rows = [trip(pu=1, total=1.0), trip(pu=1, total=2.0), trip(pu=3, total=4.0)]
    rows[0] = rows[0][:9] + (1,) + rows[0][10:]
    out = trip_aggregates.revenue_rollup_borough_payment(trips_df(spark, rows), zones).collect()
    levels = {(r["level"], r["borough"], r["payment_type"], r["trips"], r["total"]) for r in out}
    assert ("total", None, None, 3, 7.0) in levels
    assert ("borough", "North", None, 2, 3.0) in levels
    assert ("detail", "North", None, 1, 2.0) in levels and ("detail", "North", 1, 1, 1.0) in levels


def test_zone_csv_with_inferred_types(spark, scratch):
    path = f"{scratch}/zones_inferred.csv"
    with open(path, "w", newline="") as fh:
        fh.write('"LocationID","Borough","Zone","service_zone"\r\n1,"North","Harbor Point","Core Zone"\r\n2,"Unknown","NA","N/A"\r\n')
    df = load_zone_csv(spark, path, infer_schema=True)
    assert dict(df.dtypes)["location_id"] == "int"
    assert [tuple(r) for r in df.orderBy("location_id").collect()] == [
        (1, "North", "Harbor Point", "Core Zone"),
        (2, "Unknown", "NA", "N/A"),
    ]

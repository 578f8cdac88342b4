"""Trips that arrive in deliveries: replaced months, repeated and late loads, stored sums, published reports."""

from __future__ import annotations

import datetime as dt

from taxilens.plans.deliveries import DeliveredTrips, load_delivery
from taxilens.plans.period_state import PeriodState
from taxilens.plans.publishing import publish_trip_reports, published_report
from taxilens.plans.trip_reports import period_stats_day_of_year, period_stats_elapsed_days
from taxilens.sources import TableFolder, to_library_names
from taxilens.sources.trips import TRIP_SCHEMA


def trips_of(spark, *rows):
    """Trips with a pickup time, total and ids; they last ten minutes."""
    names = ["tpep_pickup_datetime", "total_amount", "PULocationID", "DOLocationID", "tpep_dropoff_datetime", "trip_distance"]
    values = []
    for pickup, total, *ids in rows:
        pickup = pickup and dt.datetime.fromisoformat(pickup)
        pu, do = ids or (1, 2)
        row = dict(zip(names, (pickup, total, pu, do, pickup and pickup + dt.timedelta(minutes=10), 2.0), strict=True))
        values.append(tuple(row.get(name) for name in TRIP_SCHEMA.names))
    return spark.createDataFrame(values, TRIP_SCHEMA)


def zones_of(spark):
    return spark.createDataFrame([(1, "North", "Pier", "a"), (2, "South", "Mill", "a")], "location_id int, borough string, zone_name string, service_zone string")


def months(report):
    return {(r["pickup_year"], r["pickup_month"]): tuple(r)[2:] for r in report.collect()}


def test_a_delivery_replaces_its_months_only(spark, scratch):
    zones, store = zones_of(spark), DeliveredTrips(spark, scratch)
    first = trips_of(
        spark, ("2023-01-05", 10.0), ("2023-01-05", 10.0), ("2023-01-06", 5.0, 1, 99), ("2023-02-01", 7.0), (None, 1.0)
    )
    found = months(load_delivery(first, zones, scratch, 1))
    assert found == {(2023, 1): (1, 3, 1, 1, 1, 10.0), (2023, 2): (1, 1, 0, 0, 1, 7.0), (None, None): (1, 1, 0, 1, 0, None)}
    second = trips_of(spark, ("2023-01-07", 20.0))
    for _ in range(2):
        found = months(load_delivery(second, zones, scratch, 2))
        assert found[2023, 1] == (2, 1, 0, 0, 1, 20.0) and found[2023, 2] == (1, 1, 0, 0, 1, 7.0)
        assert sorted(r["total_amount"] for r in store.trips().collect()) == [7.0, 20.0]
        assert [r["reasons"] for r in store.quarantine().collect()] == [["null_pickup"]]
    # The first delivery comes again, late: the month that was corrected stays.
    assert months(load_delivery(first, zones, scratch, 1)) == found
    trip = store.trips().where("pickup_year = 2023 and pickup_month = 1").first()
    assert (trip["pickup_borough"], trip["dropoff_zone"]) == ("North", "Mill")


def test_an_empty_delivery_changes_nothing(spark, scratch):
    store = DeliveredTrips(spark, scratch)
    assert store.report().collect() == store.trips().collect() == []
    assert load_delivery(trips_of(spark), zones_of(spark), scratch).collect() == []
    load_delivery(trips_of(spark, ("2023-02-01", 7.0)), zones_of(spark), scratch)
    assert len(months(load_delivery(trips_of(spark), zones_of(spark), scratch, 2))) == 1


def test_reports_from_stored_sums_equal_a_full_scan(spark, sf_small, scratch):
    trips = TableFolder(spark, sf_small).trips()
    state = PeriodState(spark, scratch)
    assert state.reports().collect() == []
    state.load(trips)
    state.load(trips.where("month(pickup_ts) = 3"))
    for report, whole in (
        ("day_of_year", period_stats_day_of_year(trips, "2022-01-01", with_trips=True)),
        ("elapsed_days", period_stats_elapsed_days(trips, 2022, with_trips=True)),
    ):
        found = state.reports().where(f"report = '{report}'").orderBy("first_pickup").select(*whole.columns)
        for own, wanted in zip(found.toPandas().itertuples(index=False), whole.toPandas().itertuples(index=False), strict=True):
            assert all(a == b or abs(a - b) < 1e-9 for a, b in zip(own, wanted, strict=True))


def test_a_month_without_its_trips_leaves_the_sums(spark, scratch):
    state = PeriodState(spark, scratch)
    state.load(to_library_names(trips_of(spark, ("2022-01-05", 10.0), ("2022-02-05", 30.0))))
    state.load(to_library_names(trips_of(spark, ("2022-01-09", 10.0, 1, 1))))
    assert [(r["report"], r["trips"], r["avg_cost"]) for r in state.reports().orderBy("report").collect()] == [
        ("day_of_year", 1, 30.0), ("elapsed_days", 1, 30.0)
    ]


def test_publishing_again_doubles_nothing(spark, scratch):
    trips_of(spark, ("2022-03-05", 10.0), ("2022-03-06", 12.0)).repartition(2).write.parquet(f"{scratch}/trips")
    with open(f"{scratch}/zones.csv", "w") as file:
        file.write('"LocationID","Borough","Zone","service_zone"\r\n1,"North","Pier","a"\r\n2,"South","Mill","a"\r\n')
    for _ in range(2):
        found = publish_trip_reports(spark, f"{scratch}/trips", f"{scratch}/zones.csv", f"{scratch}/out", zone="Mill")
        assert [tuple(r) for r in found.collect()] == [
            ("tips_to_zone_all", 2, None), ("monthly_max_toll_trips", 0, None), ("period_stats_day_of_year", 1, 2.0),
            ("period_stats_elapsed_days", 1, 2.0), ("peak_hours_by_weekday", 2, None), ("top_tip_ratio_by_month", 0, None),
        ]
    assert published_report(spark, f"{scratch}/out", "period_stats_elapsed_days").first()["avg_cost"] == 11.0
    assert published_report(spark, f"{scratch}/out", "never_written") is None

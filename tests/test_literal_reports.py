"""Reports on a few rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from taxilens.plans import run_reports, trip_reports
from taxilens.sources import to_library_names
from taxilens.sources.trips import TRIP_SCHEMA

RUNS = [
    (1, "train", "x1", 0, 0.5, 0.5), (1, "train", "x1", 1, 1.5, 0.5), (1, "train", "x1", 1, 1.5, 0.5),
    (1, "train", "x2", 0, -0.5, 0.5), (1, "train", "x2", 1, 0.6, 0.5), (1, "train", "x2", 2, None, 0.5),
    (2, "dev", "x1", 0, 0.5, 0.5), (2, "dev", "x1", 1, 0.505, 0.5),
]
FIELDS = [
    "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "tip_amount", "total_amount", "payment_type",
]
TRIPS = [
    ("2022-01-01 08:00", "2022-01-01 08:30", 1, 2, 1.0, 6.0, 10.0, 2.0, 12.0, 1),
    ("2022-01-02 09:00", "2022-01-02 09:10", 2, 1, 4.0, 2.0, 20.0, 1.0, 21.0, 1),
    ("2022-01-20 08:10", "2022-01-20 08:20", 1, 1, 2.0, 1.0, 5.0, 0.0, 5.0, 2),
    ("2022-02-02 08:00", "2022-02-02 09:00", 3, 2, None, 9.0, 30.0, 3.0, 33.0, 2),
    (None, None, 1, 9, 5.0, 1.0, 8.0, 4.0, 12.0, 1),
]


@pytest.fixture(scope="module")
def runs(spark):
    return spark.createDataFrame(RUNS, "run_id long, split string, channel string, step int, state double, setpoint double")


@pytest.fixture(scope="module")
def raw_trips(spark):
    time = lambda text: text and dt.datetime.fromisoformat(text)
    rows = [dict(zip(FIELDS, (time(row[0]), time(row[1]), *row[2:]), strict=True)) for row in TRIPS]
    return spark.createDataFrame([tuple(row.get(name) for name in TRIP_SCHEMA.names) for row in rows], TRIP_SCHEMA)


@pytest.fixture(scope="module")
def zones(spark):
    rows = [(1, "N", "a", "Airports"), (2, "S", "b", "s"), (3, "S", "c", "s")]
    return spark.createDataFrame(rows, "location_id int, borough string, zone_name string, service_zone string")


def check(found, *wanted):
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(wanted)
    key = lambda row: str(row[:3])
    for row, expected in zip(sorted(rows, key=key), sorted(wanted, key=key), strict=True):
        for value, hand_made in zip(row, expected, strict=True):
            assert value == (pytest.approx(hand_made) if isinstance(hand_made, float) else hand_made)


def test_scores_of_runs(runs):
    check(run_reports.tracking_error(runs), (1, 2.01 / 4), (2, 0.005**2 / 2))
    check(run_reports.bound_violations(runs), (1, 0.125, 0.125), (2, 0.0, 0.0))
    check(run_reports.terminal_band_violations(runs), (1, 0.0, (0.99 + 0.09) / 2), (2, 0.0, 0.0))
    check(run_reports.penalty_score(runs), (1, 10.4125), (2, 6.25e-5))
    check(run_reports.score_by_split(runs), ("train", 1, 10.4125, 10.4125), ("dev", 1, 6.25e-5, 6.25e-5))
    check(run_reports.worst_runs(runs, 1), (1, 1, "train", 10.4125))


def test_steps_of_runs(spark, runs):
    check(run_reports.settling_step(runs), (1, "x1", None), (1, "x2", None), (2, "x1", 0))
    check(
        run_reports.violation_rate_by_step(runs),
        ("x1", 0, 2, 0, 0.0), ("x1", 1, 2, 1, 0.5), ("x2", 0, 1, 1, 1.0), ("x2", 1, 1, 0, 0.0),
    )
    check(run_reports.trajectory_gaps(runs, last_step=1), (2, 2, 1))
    inputs = [(1, 0, 1.2, 0.5), (1, 0, 1.2, 0.5), (1, 1, None, -0.1), (2, 0, 0.5, 0.5)]
    inputs = spark.createDataFrame(inputs, "run_id long, step int, pump double, valve double")
    check(run_reports.control_bound_violations(inputs), (1, 2, 2, 1, 0.2), (2, 1, 0, 0, 0.0))


def test_longest_violations_end_at_gaps(spark):
    states = {0: 1.5, 1: -0.25, 2: None, 3: 2.0, 5: 1.25, 6: 1.5, 7: 1.0, 8: 3.0}
    rows = [(1, "x1", step, state, 0.5) for step, state in states.items()] * 2 + [(1, "x2", 0, None, 0.5), (2, "x1", 0, 1.0, 0.5)]
    runs = spark.createDataFrame(rows, "run_id long, channel string, step int, state double, setpoint double")
    check(run_reports.longest_bound_violation(runs), (1, "x1", 2, 0, 0.5), (2, "x1", 0, None, 0.0))


def test_levels_have_the_last_command(spark, runs):
    inputs = spark.createDataFrame([(1, 0, 0.1, 0.2), (1, 1, None, 0.3)], "run_id long, step int, pump double, valve double")
    found = run_reports.levels_with_inputs(runs.where("run_id = 2 or channel = 'x2'"), inputs)
    check(
        found.select("run_id", "channel", "step", "pump", "pump_step", "valve", "valve_step"),
        (1, "x2", 0, 0.1, 0, 0.2, 0), (1, "x2", 1, 0.1, 0, 0.3, 1), (1, "x2", 2, 0.1, 0, 0.3, 1),
        (2, "x1", 0, None, None, None, None), (2, "x1", 1, None, None, None, None),
    )


def test_rankings_and_windows_of_trips(raw_trips):
    trips = to_library_names(raw_trips)
    day = lambda *date: dt.datetime(*date)
    check(
        trip_reports.route_window_stats(trips),
        (day(2021, 12, 29), day(2022, 1, 13), 6.0, 10.0), (day(2022, 1, 13), day(2022, 1, 28), 1.0, 5.0),
        (day(2022, 1, 28), day(2022, 2, 12), 9.0, 30.0),
    )
    assert [tuple(r) for r in trip_reports.peak_hours_overall(trips).collect()] == [(None, 5.0), (9, 4.0), (8, 2.0)]
    check(trip_reports.top_fare_to_tip_by_month(trips), (1, 2, 1, 20.0), (1, 1, 2, 5.0), (2, 2, 1, 10.0), (None, None, 1, 2.0))
    check(trip_reports.top_days_by_mean_ratio(trips), (None, 0.5), (1, 0.2), (2, 0.075), (20, 0.0))

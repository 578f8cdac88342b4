"""Patterns across trips against exact solvers and small tables; forecasts and policies against their error bounds."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from taxilens.operators.regression import linear_fit
from taxilens.plans.control_policy import command_samples, compare_policy
from taxilens.plans.demand import forecast_zone_hour_demand
from taxilens.plans.trip_patterns import fastest_chains, fastest_zone_chains, find_unusual_fares, pool_shared_trips, quote_fares
from taxilens.sources import TableFolder
from pyspark.sql import functions as F

ZONES = "location_id int, borough string, zone_name string, service_zone string"


def test_fastest_chains_equal_an_exact_solver(spark):
    chance = random.Random(3)
    rides = {(a, b): chance.choice([30.0, 45.5, 60.0, 90.0]) for a in range(12) for b in range(10) if a != b and chance.random() < 0.2}
    best = {pair: (seconds, 1) for pair, seconds in rides.items()}
    for middle in range(12):
        for a in range(12):
            for b in range(12):
                if a != b and (a, middle) in best and (middle, b) in best:
                    onward = tuple(map(sum, zip(best[a, middle], best[middle, b], strict=True)))
                    best[a, b] = min(best.get((a, b), onward), onward)
    rows = spark.createDataFrame([(*pair, s) for pair, s in rides.items()], "from_id int, to_id int, seconds double")
    assert {(r[0], r[1]): (r[2], r[3]) for r in fastest_chains(rows).collect()} == best


def test_places_without_a_chain_have_no_time(spark, sf_small):
    trips = TableFolder(spark, sf_small).trips().where("false")
    zones = spark.createDataFrame([(1, "N", "a", "s"), (2, "N", "b", "s"), (3, "Unknown", "c", "s")], ZONES)
    assert sorted(map(tuple, fastest_zone_chains(trips, zones).collect())) == [(1, 2, None, None, None), (2, 1, None, None, None)]


def trips_at(spark, *rows):
    names = "pickup_id long, dropoff_id long, pickup_ts timestamp_ntz, fare double, passengers double"
    return spark.createDataFrame(rows, names)


def test_series_of_trips_share_taxis_in_pairs(spark):
    zones = spark.createDataFrame([(1, "N", "a", "s"), (2, "N", "b", "s")], ZONES)
    minute = lambda m: dt.datetime(2022, 1, 1, 23, 50) + dt.timedelta(minutes=m)
    rows = [(1, 2, minute(m), 1.0, 1.0) for m in (0, 4, 8)]
    count = lambda rows: tuple(pool_shared_trips(trips_at(spark, *rows), zones).first())[2:]
    assert count(rows) == (3, 1)
    assert count([*rows, (1, 2, minute(12), 1.0, 2.0)]) == (4, 2)
    assert count([*rows, (1, 2, minute(13), 1.0, 2.0), (1, 2, minute(19), 1.0, 2.0), rows[0]]) == (5, 2)


def test_unusual_fares_of_a_route(spark):
    rows = [(1, 2, None, fare, 1.0) for fare in (10.0, 11.0, 12.0, 13.0, 90.0)] + [(2, 1, None, f, 1.0) for f in (5.0, 5.0, 5.01)]
    found = sorted(tuple(r)[3:] for r in find_unusual_fares(trips_at(spark, *rows)).collect())
    assert found == [(5.01, 3, 5.0, 0.0), (90.0, 5, 12.0, 1.0)]


def test_quotes_are_closer_than_the_median_fare(spark, sf_mid):
    trips = TableFolder(spark, sf_mid).trips()
    past = trips.where("fare > 0 and distance is not null and pickup_ts < '2023-07-01'")
    median = past.agg(F.median("fare")).first()[0]
    errors = quote_fares(trips).agg(
        F.sum(F.abs(F.col("quote") - F.col("fare"))), F.sum(F.abs(F.lit(median) - F.col("fare"))), F.count_if(~(F.col("quote") > 0))
    ).first()
    assert errors[0] <= 0.6 * errors[1] and errors[2] == 0
    assert quote_fares(trips.where("pickup_ts >= '2023-07-01'")).collect() == []


def test_forecast_beats_the_hour_five_weeks_before(spark, sf_mid):
    tables = TableFolder(spark, sf_mid)
    trips, zones = tables.trips(), tables.zones()
    found = forecast_zone_hour_demand(trips, zones).cache()
    missed = lambda name: F.sum((F.col(name) - F.col("trips")) ** 2)
    own, before, rows, recorded = found.agg(missed("forecast"), missed("trips_before"), F.count("forecast"), F.sum("trips")).first()
    assert rows == 744 * zones.count() and own <= 0.7 * before
    assert recorded == trips.where("date_format(pickup_ts, 'yyyy-MM') = '2023-12'").join(
        zones, trips["pickup_id"] == zones["location_id"]
    ).count()
    earlier = forecast_zone_hour_demand(trips.where("pickup_ts < '2023-12-01'"), zones)
    changed = found.join(earlier.withColumnRenamed("forecast", "other"), ["location_id", "hour_start"])
    assert changed.where("abs(forecast - other) > 1e-12").count() == 0


def test_policy_halves_the_error_of_constant_commands(spark, sf_mid):
    tables = TableFolder(spark, sf_mid)
    runs, inputs = tables.trajectories(), tables.control_inputs()
    means = command_samples(runs, inputs).where("split = 'train'").agg(F.mean("pump"), F.mean("valve")).first()
    missed = lambda pump, valve: F.sum((pump - F.col("pump")) ** 2 + (valve - F.col("valve")) ** 2)
    found = compare_policy(runs, inputs)
    own, constant = found.agg(missed(F.col("policy_pump"), F.col("policy_valve")), missed(*map(F.lit, means))).first()
    assert own <= 0.5 * constant
    assert compare_policy(runs.where("split = 'dev'"), inputs).collect() == []


def test_linear_fit_finds_known_weights(spark):
    rows = [(float(x), float(y)) for x in range(6) for y in range(5)]
    samples = spark.createDataFrame(rows, "x double, y double")
    terms = [F.lit(1.0), F.col("x"), F.col("y")]
    fitted = linear_fit(samples, terms, [2 * F.col("x") - F.col("y") + 3, F.col("y")], ridge=1e-12)
    for found, wanted in zip(fitted, ([3, 2, -1], [0, 0, 1]), strict=True):
        assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(found, wanted, strict=True))
    assert linear_fit(samples.where("false"), terms, [F.col("x")]) is None


@pytest.mark.parametrize("x", [2.5])
def test_fit_is_exact_for_one_sample(spark, x):
    assert linear_fit(spark.createDataFrame([(x,)], "x double"), [F.lit(1.0)], [F.col("x")])[0][0] == pytest.approx(x, rel=1e-5)

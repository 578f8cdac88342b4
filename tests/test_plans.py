"""Physical plans: what should run where, and results that do not depend on partitioning."""

from __future__ import annotations

from taxilens.plans import run_reports, trip_aggregates, trip_reports
from taxilens.sources import TableFolder
from tests.catalog import SQL_CHECKED
from tests.oracle import same_value


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_anywhere(spark, sf_small):
    for name, job, _, _ in SQL_CHECKED:
        plan = plan_of(job(spark, sf_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_group_limits_trim_before_the_shuffle(spark, sf_small):
    for job in (
        trip_reports.run_monthly_max_toll_trips,
        trip_reports.run_peak_hours_by_weekday,
        trip_reports.run_top_tip_ratio_by_month,
    ):
        plan = plan_of(job(spark, sf_small))
        assert plan.count("WindowGroupLimit") >= 2, job.__name__


def test_zones_are_broadcast_and_trips_scanned_once(spark, sf_small):
    df = trip_reports.run_monthly_max_toll_trips(spark, sf_small)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2
    assert plan.count("taxi_trips.parquet") == 1
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_used_columns_and_pushes_filters(spark, sf_small):
    df = trip_reports.run_period_stats_elapsed_days(spark, sf_small)
    plan = plan_of(df)
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,trip_distance:double,PULocationID:bigint" in plan
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan


def test_global_top_k_is_not_a_full_sort(spark, sf_small):
    plan = plan_of(trip_reports.run_top_tip_to_zone(spark, sf_small))
    assert "TakeOrderedAndProject" in plan


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    t = TableFolder(spark, sf_small)
    trips = t.trips()
    for build in (
        lambda tr: trip_reports.period_stats_day_of_year(tr),
        lambda tr: trip_reports.monthly_max_toll_trips(tr, t.zones()),
        lambda tr: trip_aggregates.median_fare_by_pickup_zone(tr),
        lambda tr: trip_aggregates.zone_pair_trip_counts(tr),
    ):
        once = sorted(map(tuple, build(trips).collect()), key=repr)
        spread = sorted(map(tuple, build(trips.repartition(7)).collect()), key=repr)
        assert len(once) == len(spread)
        # Sums of doubles may differ in their last bits with the order of the rows.
        assert all(same_value(a, b, rel=1e-12) for x, y in zip(once, spread) for a, b in zip(x, y))
    runs = t.trajectories()
    a = sorted(map(tuple, run_reports.run_scores(runs).collect()))
    b = sorted(map(tuple, run_reports.run_scores(runs.repartition(5)).collect()))
    assert len(a) == len(b) and all(x[0] == y[0] and abs(x[-1] - y[-1]) < 1e-9 for x, y in zip(a, b))

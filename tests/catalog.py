"""The library queries that have a DuckDB statement, for the tests."""

from taxilens.plans import feed_reports, run_reports, trip_aggregates, trip_patterns, trip_reports

# (name, job of (spark, folder), DuckDB statement, whether row order is part of the result)
SQL_CHECKED = [
    ("top_tip_to_zone", trip_reports.run_top_tip_to_zone, trip_reports.TOP_TIP_TO_ZONE_SQL, True),
    ("tips_to_zone_all", trip_reports.run_tips_to_zone_all, trip_reports.TIPS_TO_ZONE_ALL_SQL, True),
    ("monthly_max_toll_trips", trip_reports.run_monthly_max_toll_trips, trip_reports.MONTHLY_MAX_TOLL_TRIPS_SQL, False),
    (
        "max_toll_trips_by_year_month",
        trip_reports.run_max_toll_trips_by_year_month,
        trip_reports.MAX_TOLL_TRIPS_BY_YEAR_MONTH_SQL,
        False,
    ),
    (
        "period_stats_day_of_year",
        trip_reports.run_period_stats_day_of_year,
        trip_reports.PERIOD_STATS_DAY_OF_YEAR_SQL,
        True,
    ),
    (
        "period_stats_elapsed_days",
        trip_reports.run_period_stats_elapsed_days,
        trip_reports.PERIOD_STATS_ELAPSED_DAYS_SQL,
        True,
    ),
    (
        "period_means_day_of_year",
        trip_reports.run_period_means_day_of_year,
        trip_reports.PERIOD_MEANS_DAY_OF_YEAR_SQL,
        True,
    ),
    (
        "period_stats_anchored_window",
        trip_reports.run_period_stats_anchored_window,
        trip_reports.PERIOD_STATS_ANCHORED_WINDOW_SQL,
        True,
    ),
    ("tumbling_window_15d", trip_reports.run_tumbling_window_15d, trip_reports.TUMBLING_WINDOW_15D_SQL, True),
    ("route_window_stats", trip_reports.run_route_window_stats, trip_reports.ROUTE_WINDOW_STATS_SQL, True),
    ("peak_hours_by_weekday", trip_reports.run_peak_hours_by_weekday, trip_reports.PEAK_HOURS_BY_WEEKDAY_SQL, True),
    ("peak_hours_overall", trip_reports.run_peak_hours_overall, trip_reports.PEAK_HOURS_OVERALL_SQL, True),
    ("top_tip_ratio_by_month", trip_reports.run_top_tip_ratio_by_month, trip_reports.TOP_TIP_RATIO_BY_MONTH_SQL, True),
    (
        "top_fare_to_tip_by_month",
        trip_reports.run_top_fare_to_tip_by_month,
        trip_reports.TOP_FARE_TO_TIP_BY_MONTH_SQL,
        True,
    ),
    ("top_days_by_mean_ratio", trip_reports.run_top_days_by_mean_ratio, trip_reports.TOP_DAYS_BY_MEAN_RATIO_SQL, True),
    ("feed_quality_by_partition", feed_reports.run_feed_quality_by_partition, feed_reports.FEED_QUALITY_BY_PARTITION_SQL, False),
]

for _name in [
    "zone_pair_trip_counts",
    "borough_month_revenue",
    "top_dropoffs_per_pickup_zone",
    "busiest_hour_per_zone",
    "trip_duration_by_hour",
    "payment_mix_by_month",
    "tip_rate_by_payment_type",
    "airport_trips_by_month",
    "daily_trip_totals",
    "rolling_7day_trips_by_borough",
    "month_over_month_borough_change",
    "revenue_rollup_borough_payment",
    "weekday_hour_pivot",
    "same_zone_trip_share",
    "zone_name_collisions",
    "median_fare_by_pickup_zone",
    "trip_distance_histogram",
    "top_routes_overall",
    "total_mismatch_by_month",
    "fare_per_mile_by_borough_month",
    "pickup_zone_concentration",
    "zone_pair_concentration",
    "peak_trips_under_way",
]:
    SQL_CHECKED.append(
        (_name, getattr(trip_aggregates, f"run_{_name}"), getattr(trip_aggregates, f"{_name.upper()}_SQL"), False)
    )

for _name in [
    "tracking_error",
    "bound_violations",
    "terminal_band_violations",
    "penalty_score",
    "score_by_split",
    "worst_runs",
    "settling_step",
    "violation_rate_by_step",
    "control_bound_violations",
    "trajectory_gaps",
    "score_drift_by_setpoint",
    "levels_with_inputs",
    "longest_bound_violation",
]:
    SQL_CHECKED.append(
        (_name, getattr(run_reports, f"run_{_name}"), getattr(run_reports, f"{_name.upper()}_SQL"), _name == "worst_runs")
    )

for _name in ["find_unusual_fares", "stage_taxis_by_zone", "pool_shared_trips"]:
    SQL_CHECKED.append((_name, getattr(trip_patterns, f"run_{_name}"), getattr(trip_patterns, f"{_name.upper()}_SQL"), False))

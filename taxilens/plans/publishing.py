"""All trip reports from one zone file and one folder of trip files, written to a target folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.operators.keyed_table import SnapshotTable
from taxilens.plans.trip_reports import (
    monthly_max_toll_trips,
    peak_hours_by_weekday,
    period_stats_day_of_year,
    period_stats_elapsed_days,
    tips_to_zone,
    top_tip_ratio_by_month,
)
from taxilens.sources import load_trip_parquet, load_zone_csv


def trip_reports(
    trips: DataFrame, zones: DataFrame, month: int, zone: str, since: str, year: int
) -> dict[str, tuple[DataFrame, str]]:
    """Each report by name, with the column whose largest value sums it up."""
    return {
        "tips_to_zone_all": (tips_to_zone(trips, zones, month, zone, n=None), "tip"),
        "monthly_max_toll_trips": (monthly_max_toll_trips(trips, zones), "max_tolls"),
        "period_stats_day_of_year": (period_stats_day_of_year(trips, since, with_trips=True), "trips"),
        "period_stats_elapsed_days": (period_stats_elapsed_days(trips, year, with_trips=True), "trips"),
        "peak_hours_by_weekday": (peak_hours_by_weekday(trips), "max_passengers"),
        "top_tip_ratio_by_month": (top_tip_ratio_by_month(trips), "tip_ratio"),
    }


def publish_trip_reports(
    spark: SparkSession, trips: str, zones: str, target: str,
    month: int = 3, zone: str = "Harbor Point", since: str = "2022-01-01", year: int = 2022,
) -> DataFrame:
    """Write all trip reports and return ``report, rows, top_value``, one row per report in a fixed order.

    ``trips`` is a folder of trip Parquet files, each of which is checked, and
    ``zones`` a headed CSV file. Every report becomes a table of its own under
    ``target`` (``published_report`` reads it). Its content is replaced in one
    step, so a rerun doubles nothing and readers never see half a report.
    """
    tables = load_trip_parquet(spark, trips), load_zone_csv(spark, zones)
    published = []
    for name, (report, value) in trip_reports(*tables, month, zone, since, year).items():
        written = SnapshotTable(spark, f"{target.rstrip('/')}/{name}").commit(report)
        rows, top = written.agg(F.count(F.lit(1)), F.max(F.col(value).cast("double"))).first()
        published.append((name, rows, top))
    return spark.createDataFrame(published, "report string, rows long, top_value double").coalesce(1)


def published_report(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    """The current content of a published report; None before it is first written."""
    return SnapshotTable(spark, f"{target.rstrip('/')}/{name}").read()

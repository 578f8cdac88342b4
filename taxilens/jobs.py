"""Named jobs: every report that reads a table folder, by name.

Batch jobs take ``(spark, folder)``. The streaming jobs are started from
``taxilens.streaming`` with a landing folder and are not listed here.
"""

from __future__ import annotations

import inspect
import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from taxilens.plans import (
    control_policy,
    deliveries,
    demand,
    feed_reports,
    run_reports,
    trip_aggregates,
    trip_patterns,
    trip_reports,
    trip_tables,
)
from taxilens.plans.publishing import publish_trip_reports
from taxilens.sources import load_trip_parquet, load_zone_csv
from taxilens.sources.trips import read_trip_parquet
from taxilens.sources.zones import load_zone_table


#: Where a trip report is looked up by name.
TRIP_PLANS = (trip_reports, trip_aggregates, trip_tables, trip_patterns, demand, deliveries)


def _jobs_of(module) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {name[len("run_") :]: getattr(module, name) for name in dir(module) if name.startswith("run_")}


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    jobs: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (*TRIP_PLANS, run_reports, control_policy, feed_reports):
        jobs.update(_jobs_of(module))
    return jobs


def run_report(
    spark: SparkSession, name: str, trips: str, zones: str | None = None, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """A trip report or table job on a folder of trip files, with its own parameters.

    ``zones`` is a CSV or Parquet file. ``settings`` holds parameters of the
    report function by name, such as ``month``, ``zone``, ``since``, ``year``
    or the target ``path`` of a writer; numbers are written as in JSON.
    ``publish_trip_reports`` writes all trip reports to its ``target`` folder.
    """
    if name == "publish_trip_reports":
        return publish_trip_reports(spark, trips, str(zones), **{k: _parsed(text) for k, text in (settings or {}).items()})
    function = next((getattr(module, name) for module in TRIP_PLANS if hasattr(module, name)), None)
    known = inspect.signature(function).parameters if function else {}
    if not {"trips", "raw_trips"} & set(known):
        raise ValueError(f"no trip report named {name!r}")
    tables = {
        "trips": lambda: load_trip_parquet(spark, trips),
        "raw_trips": lambda: read_trip_parquet(spark, trips, every_file=True),
        "zones": lambda: (load_zone_csv if str(zones).endswith(".csv") else load_zone_table)(spark, zones),
    }
    values = {parameter: tables[parameter]() for parameter in known if parameter in tables}
    for parameter, text in (settings or {}).items():
        if parameter not in known or parameter in tables:
            raise ValueError(f"{name} has no parameter {parameter!r}; it has {sorted(set(known) - set(tables))}")
        values[parameter] = _parsed(text)
    return function(**values)


def _parsed(text: str):
    """A number, or the text as it is."""
    try:
        return json.loads(text)
    except ValueError:
        return text

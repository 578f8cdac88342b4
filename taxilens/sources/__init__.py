"""Readers for the trip, zone, feed and run tables."""

from taxilens.sources.trips import (
    TRIP_COLUMNS,
    TRIP_SCHEMA,
    USED_TRIP_COLUMNS,
    load_trip_parquet,
    read_trip_parquet,
    to_library_names,
)
from taxilens.sources.zones import ZONE_SCHEMA, load_zone_csv, load_zone_table, to_zone_names
from taxilens.sources.tables import TableFolder

__all__ = [
    "TRIP_COLUMNS",
    "TRIP_SCHEMA",
    "USED_TRIP_COLUMNS",
    "ZONE_SCHEMA",
    "TableFolder",
    "load_zone_table",
    "read_trip_parquet",
    "to_library_names",
    "to_zone_names",
]

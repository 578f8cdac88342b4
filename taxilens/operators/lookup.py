"""Dimension lookups: attach zone attributes to trip ends.

The zone dimension is small and of fixed size, so it is broadcast. Because a
derived dimension can have a poor size estimate, the broadcast hint is only
given after counting the dimension against a row bound; past the bound the
join is left to Spark's planner (sort-merge, or a runtime broadcast by
adaptive execution).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast without asking the planner.
BROADCAST_ROW_LIMIT = 1_000_000


def rows_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows (reads at most limit + 1)."""
    return df.limit(limit + 1).count() <= limit


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint if its row count is within ``limit``."""
    return F.broadcast(df) if rows_at_most(df, limit) else df


def role_columns(zones: DataFrame, role: str, columns=("borough", "zone_name", "service_zone")) -> DataFrame:
    """The zone dimension with columns renamed for one trip end, e.g. ``pickup_zone``.

    ``zone_name`` becomes ``<role>_zone``; other attributes become
    ``<role>_<attribute>``; the id becomes ``<role>_location_id``.
    """
    out = [F.col("location_id").cast("long").alias(f"{role}_location_id")]
    for c in columns:
        out.append(F.col(c).alias(f"{role}_zone" if c == "zone_name" else f"{role}_{c}"))
    return zones.select(*out)


def attach_zone(
    trips: DataFrame,
    zones: DataFrame,
    id_col: str,
    role: str,
    how: str = "inner",
    columns=("borough", "zone_name", "service_zone"),
    broadcast: bool = True,
) -> DataFrame:
    """Join zone attributes for the trip end in ``id_col``.

    An inner join drops trips whose id is NULL or has no zone row; a left
    join keeps them with NULL attributes. Zone ids are unique, so the join
    never multiplies trips.
    """
    dim = role_columns(zones, role, columns)
    if broadcast:
        dim = bounded_broadcast(dim)
    key = f"{role}_location_id"
    cond: Column = trips[id_col] == dim[key]
    return trips.join(dim, cond, how).drop(key)


def attach_both_zones(
    trips: DataFrame,
    zones: DataFrame,
    how: str = "inner",
    columns=("borough", "zone_name", "service_zone"),
    pickup_col: str = "pickup_id",
    dropoff_col: str = "dropoff_id",
) -> DataFrame:
    """Attach pickup and dropoff zone attributes (``pickup_zone``, ``dropoff_borough`` ...).

    The dimension is checked once and broadcast to both joins.
    """
    dim = bounded_broadcast(zones.select("location_id", *columns))
    out = attach_zone(trips, dim, dropoff_col, "dropoff", how, columns, broadcast=False)
    return attach_zone(out, dim, pickup_col, "pickup", how, columns, broadcast=False)


def zone_ids(zones: DataFrame) -> DataFrame:
    """The set of known ids as a one-column ``location_id`` (long) table."""
    return zones.select(F.col("location_id").cast("long").alias("location_id")).distinct()

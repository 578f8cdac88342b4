"""Deduplication: one survivor per unordered zone pair, and groups of copies.

A pair or a group of copies that holds a large share of all rows is collapsed
in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.pairs import sorted_pair
from taxilens.operators.lookup import bounded_broadcast


def _survivor_key(df: DataFrame, first: str, columns: list[str]):
    """A struct ordering rows by ``first`` then every column, NULLs last.

    Each value is preceded by its NULL flag, so the struct's natural
    ascending order puts NULLs after values.
    """
    fields = [F.col(first).isNull().alias("_first_null"), F.col(first).alias("_first")]
    for i, c in enumerate(columns):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(c))
    return F.struct(*fields)


def first_trip_per_unordered_pair(
    trips: DataFrame, a: str = "pickup_id", b: str = "dropoff_id", first: str = "pickup_ts"
) -> DataFrame:
    """One trip per unordered pair ``{a, b}``, whatever the direction.

    The pair key is the sorted pair with a NULL placed last, so ``{5, 9}``
    and ``{9, 5}`` are one pair, ``{NULL, 9}`` gives ``(9, NULL)`` and
    same-zone pairs stay. The survivor is the trip with the earliest
    ``first`` (NULLs last), ties broken by all columns in table order,
    ascending with NULLs last. Output: ``zone_a``, ``zone_b``, ``trips`` (all
    trips of the pair) and the survivor's own columns.

    The earliest time per pair comes from a hash aggregation of two columns.
    Only the trips that tie at it are compared column by column.
    """
    columns = list(trips.columns)
    pair = sorted_pair(a, b)
    keyed = trips.withColumn("_a", pair.getItem(0)).withColumn("_b", pair.getItem(1))
    pairs = keyed.groupBy(F.col("_a").alias("zone_a"), F.col("_b").alias("zone_b")).agg(
        F.count(F.lit(1)).alias("trips"), F.min(first).alias("_earliest")
    )
    pairs = bounded_broadcast(pairs)
    tied = keyed.join(
        pairs,
        keyed["_a"].eqNullSafe(pairs["zone_a"])
        & keyed["_b"].eqNullSafe(pairs["zone_b"])
        & keyed[first].eqNullSafe(pairs["_earliest"]),
    )
    best = tied.groupBy("zone_a", "zone_b", "trips").agg(F.min(_survivor_key(trips, first, columns)).alias("_best"))
    return best.select("zone_a", "zone_b", "trips", *[F.col("_best")[c].alias(c) for c in columns])


def copy_groups(df: DataFrame, min_copies: int = 2, name: str = "copies") -> DataFrame:
    """Distinct rows occurring at least ``min_copies`` times, with their count.

    Rows are copies when all columns are equal, NULL equal to NULL (grouping
    semantics).
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) >= F.lit(min_copies))

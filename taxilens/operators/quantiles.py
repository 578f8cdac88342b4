"""Exact order statistics per group without gathering a group in one place.

Values are first counted per (group, value) with map-side partial
aggregation; the running count then walks the distinct values of each group.
The work per group grows with its number of distinct values, not with its
number of rows, so a zone holding a large share of all trips stays cheap when
its values repeat (money amounts do).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_median_by_group(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: ``n`` (non-NULL values) and ``median``, the value at position
    ``ceil(n / 2)`` of the ascending order."""
    return nth_value_by_group(df, group, value, lambda n: F.ceil(n / F.lit(2)))


def nth_value_by_group(df: DataFrame, group: str, value: str, position) -> DataFrame:
    """Per group, the value at 1-based ``position(n)`` of the ascending order.

    ``position`` maps the group's count column to the wanted position.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    walked = counts.withColumn("_cum", F.sum("_c").over(ordered)).withColumn("n", F.sum("_c").over(whole))
    target = position(F.col("n"))
    hit = walked.where((F.col("_cum") >= target) & (F.col("_cum") - F.col("_c") < target))
    return hit.select(group, "n", F.col(value).alias("median"))

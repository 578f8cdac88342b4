"""Period reports kept current from stored daily sums.

Both period reports need only sums, counts and the first and last pickup of
each day. These are stored per calendar month, so a delivery of trips replaces
the months it holds and the reports never read trips again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.functions import day_of_year, days_since, fixed_bucket
from taxilens.operators.keyed_table import KeyedTable

_MONTHS = (
    "month string, days array<struct<day:date,first_pickup:timestamp_ntz,last_pickup:timestamp_ntz,trips:long,"
    "distance:double,distances:long,cost:double,costs:long>>"
)


def daily_sums(trips: DataFrame) -> DataFrame:
    """``month`` and its ``days`` with sums over the trips between two different known zone ids.

    A month appears if ``trips`` holds any row of it. Trips without a pickup time are left out.
    """
    counts = F.coalesce(F.col("pickup_id") != F.col("dropoff_id"), F.lit(False))
    own = lambda name: F.when(counts, F.col(name))
    days = trips.where("pickup_ts is not null").groupBy(F.to_date("pickup_ts").alias("day")).agg(
        F.min(own("pickup_ts")).alias("first_pickup"), F.max(own("pickup_ts")).alias("last_pickup"),
        F.count_if(counts).alias("trips"),
        F.sum(own("distance")).alias("distance"), F.count(own("distance")).alias("distances"),
        F.sum(own("total")).alias("cost"), F.count(own("total")).alias("costs"),
    )
    # At most 31 days each.
    return days.groupBy(F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.sort_array(F.collect_list(F.struct(*days.columns))).alias("days")
    )


class PeriodState:
    """The stored daily sums at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._table = KeyedTable(spark, path, "month")

    def load(self, trips: DataFrame) -> None:
        """Replace the months that ``trips`` (library column names) holds; the same trips again change nothing."""
        self._table.merge(daily_sums(trips))

    def reports(self, since="2022-01-01", year: int = 2022, days: int = 15) -> DataFrame:
        """Both period reports, told apart by ``report``: ``day_of_year`` from ``since`` on, ``elapsed_days`` of ``year``."""
        months = self._table.read()
        if months is None:
            months = self.spark.createDataFrame([], _MONTHS)
        stored = months.select(F.inline("days")).where("trips > 0")
        start = dt.date(year, 1, 1)
        from_since = stored.where(F.col("day") >= F.lit(str(since)).cast("date"))
        of_year = stored.where((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(dt.date(year + 1, 1, 1))))
        bucketed = from_since.withColumns({
            "report": F.lit("day_of_year"), "bucket": fixed_bucket(day_of_year("day"), days)
        }).unionByName(of_year.withColumns({
            "report": F.lit("elapsed_days"), "bucket": fixed_bucket(days_since("day", start), days)
        }))
        return bucketed.groupBy("report", "bucket").agg(
            F.min("first_pickup").alias("first_pickup"), F.max("last_pickup").alias("last_pickup"),
            F.sum("trips").alias("trips"),
            F.try_divide(F.sum("distance"), F.sum("distances")).alias("avg_distance"),
            F.try_divide(F.sum("cost"), F.sum("costs")).alias("avg_cost"),
        )

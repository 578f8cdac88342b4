"""Row checks for trips: reasons a row is rejected, and unknown zone ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.operators.lookup import bounded_broadcast, zone_ids

# Every reason a trip row can be rejected for, in report order.
REJECT_REASONS = ["null_pickup", "unknown_pickup_zone", "unknown_dropoff_zone", "dropoff_before_pickup"]


def flag_trips(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``reasons``: the array of reasons that apply to each row (empty if none).

    Uses the file column names. Zone ids are looked up with two left joins
    against the broadcast id set; a NULL id never matches.
    """
    ids = bounded_broadcast(zone_ids(zones))
    pu = ids.select(F.col("location_id").alias("_pu_known"))
    do = ids.select(F.col("location_id").alias("_do_known"))
    joined = raw_trips.join(pu, raw_trips["PULocationID"] == pu["_pu_known"], "left").join(
        do, raw_trips["DOLocationID"] == do["_do_known"], "left"
    )
    checks = {
        "null_pickup": F.col("tpep_pickup_datetime").isNull(),
        "unknown_pickup_zone": F.col("_pu_known").isNull(),
        "unknown_dropoff_zone": F.col("_do_known").isNull(),
        "dropoff_before_pickup": F.coalesce(
            F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime"), F.lit(False)
        ),
    }
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]), lambda x: x.isNotNull()
    )
    return joined.withColumn("reasons", reasons).drop("_pu_known", "_do_known")


def unknown_zone_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per (side, zone id) for ids with no zone row; NULL is one such id.

    Both trip ends are stacked into one column in a single scan and checked
    with one anti join against the broadcast id set.
    """
    ends = trips.select(
        F.inline(
            F.array(
                F.struct(F.lit("pickup").alias("side"), F.col("pickup_id").alias("location_id")),
                F.struct(F.lit("dropoff").alias("side"), F.col("dropoff_id").alias("location_id")),
            )
        )
    )
    ids = bounded_broadcast(zone_ids(zones).withColumnRenamed("location_id", "_known"))
    unknown = ends.join(ids, ends["location_id"] == ids["_known"], "left_anti")
    return unknown.groupBy("side", "location_id").agg(F.count(F.lit(1)).alias("trips"))

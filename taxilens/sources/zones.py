"""The zone dimension: one row per zone id with borough, name and service zone.

Zone names are not unique and the strings ``NA`` and ``N/A`` are real values,
so the CSV reader sets no null marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType(), True),
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)

ZONE_NAMES = {
    "LocationID": "location_id",
    "Borough": "borough",
    "Zone": "zone_name",
    "service_zone": "service_zone",
}


def to_zone_names(df: DataFrame) -> DataFrame:
    """Library names: location_id, borough, zone_name, service_zone."""
    return df.select(*[df[k].alias(v) for k, v in ZONE_NAMES.items()])


def load_zone_csv(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """Read a quoted, headed zone CSV (LF or CRLF line ends) with library names.

    The schema is declared unless ``infer_schema`` is set. No string turns
    into NULL: ``nullValue`` is a marker that never occurs in the file, so
    empty fields, ``NA`` and ``N/A`` keep their text.
    """
    reader = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
    )
    if infer_schema:
        df = reader.option("inferSchema", "true").csv(path)
    else:
        df = reader.schema(ZONE_SCHEMA).option("enforceSchema", "false").csv(path)
    # A CRLF file leaves no trailing carriage return in the last field:
    # Spark's CSV reader strips it as part of the line separator.
    return to_zone_names(df)


def load_zone_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone dimension stored as Parquet, with library names."""
    df = spark.read.parquet(path)
    return to_zone_names(df.withColumn("LocationID", df["LocationID"].cast(T.IntegerType())))

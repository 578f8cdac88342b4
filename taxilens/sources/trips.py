"""The trip fact table: 19 nullable columns delivered as a folder of Parquet files.

Reports work on library names for the nine columns they use; the other ten
columns pass through under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The trip record layout, in file order, with its types.
TRIP_COLUMNS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
]

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_COLUMNS])

# The nine columns the reports use: file name -> library name.
USED_TRIP_COLUMNS: dict[str, str] = {
    "tpep_pickup_datetime": "pickup_ts",
    "passenger_count": "passengers",
    "trip_distance": "distance",
    "PULocationID": "pickup_id",
    "DOLocationID": "dropoff_id",
    "fare_amount": "fare",
    "tip_amount": "tip",
    "tolls_amount": "tolls",
    "total_amount": "total",
}

_EXPECTED = dict(TRIP_COLUMNS)
_TIMESTAMPS = (T.TimestampNTZType(), T.TimestampType())


class TripSchemaError(ValueError):
    """A used trip column is missing or has another type."""


def check_trip_columns(schema: T.StructType, columns=None) -> None:
    """Fail unless each used column exists with its declared type.

    Pickup and dropoff times may be stored as ``timestamp`` or
    ``timestamp_ntz``; both carry the same wall-clock value.
    """
    fields = {f.name: f.dataType for f in schema.fields}
    for name in columns or USED_TRIP_COLUMNS:
        if name not in fields:
            raise TripSchemaError(f"trip column {name!r} is missing")
        want, got = _EXPECTED[name], fields[name]
        if want in _TIMESTAMPS and got in _TIMESTAMPS:
            continue
        if got != want:
            raise TripSchemaError(f"trip column {name!r} is {got.simpleString()}, expected {want.simpleString()}")


def check_every_file(spark: SparkSession, files: list[str]) -> None:
    """Fail, naming the file, unless each one has the used columns with their types.

    Spark takes a folder's schema from one file and reads a column that
    another file lacks as NULL. The footers are read by the tasks.
    """

    def problems(batches):
        import pandas as pd
        import pyarrow.fs
        import pyarrow.parquet
        from pyspark.sql.pandas.types import from_arrow_schema

        for batch in batches:
            found = []
            for name in batch["file"]:
                system, place = pyarrow.fs.FileSystem.from_uri(name)
                schema = from_arrow_schema(pyarrow.parquet.read_schema(place, filesystem=system))
                try:
                    check_trip_columns(schema)
                except TripSchemaError as error:
                    found.append((name, str(error)))
            yield pd.DataFrame(found, columns=["file", "problem"], dtype=object)

    listed = spark.createDataFrame([(name,) for name in files], "file string")
    first = listed.repartition(min(len(files), 200)).mapInPandas(problems, "file string, problem string").first()
    if first is not None:
        raise TripSchemaError(f"{first['file']}: {first['problem']}")


def read_trip_parquet(spark: SparkSession, path: str, every_file: bool = False) -> DataFrame:
    """All rows of every Parquet file under ``path``, with file column names.

    The used columns are checked, in the folder's schema or in ``every_file``; a wall-clock ``timestamp`` pickup is
    turned into ``timestamp_ntz`` so calendar fields never depend on the
    session time zone.
    """
    df = spark.read.parquet(path)
    check_trip_columns(df.schema)
    files = df.inputFiles() if every_file else []
    if len(files) > 1:
        check_every_file(spark, files)
    for name in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
        if name in df.columns and df.schema[name].dataType == T.TimestampType():
            df = df.withColumn(name, df[name].cast(T.TimestampNTZType()))
    return df


def to_library_names(df: DataFrame) -> DataFrame:
    """Rename the nine used columns; the others keep their names."""
    return df.withColumnsRenamed({k: v for k, v in USED_TRIP_COLUMNS.items() if k in df.columns})


def load_trip_parquet(spark: SparkSession, path: str, every_file: bool = True) -> DataFrame:
    """Read a trip Parquet folder, check the used columns and rename them."""
    return to_library_names(read_trip_parquet(spark, path, every_file))

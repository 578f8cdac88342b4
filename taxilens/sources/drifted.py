"""Trip files whose layout changed over the years, read as one trip table.

Column names match whatever their case and order, extra columns are dropped,
numbers are turned into the types of the trip table, and a missing column that
no report uses is NULL. A file that lacks a used column is turned away as a
whole and reported, because its trips would enter reports with NULLs.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.sources.trips import TRIP_COLUMNS, TRIP_SCHEMA, USED_TRIP_COLUMNS


def file_layouts(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The Parquet files under ``path`` by their layout (column names and types as text).

    The tasks read the footers; only names and layouts reach the driver.
    """

    def footers(batches):
        import pyarrow.fs
        import pyarrow.parquet

        for batch in batches:
            layouts = []
            for name in batch["path"]:
                system, place = pyarrow.fs.FileSystem.from_uri(name)
                schema = pyarrow.parquet.read_schema(place, filesystem=system)
                layouts.append("\n".join(f"{field.name}: {field.type}" for field in schema))
            yield pd.DataFrame({"path": batch["path"], "layout": layouts})

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    found: dict[str, list[str]] = defaultdict(list)
    for row in files.load(path).select("path").mapInPandas(footers, "path string, layout string").collect():
        found[row["layout"]].append(row["path"])
    return {layout: sorted(files) for layout, files in sorted(found.items())}


def _matched(columns: list[str]) -> dict[str, str]:
    """The column of a file for each trip column that it has; the exact name wins over other cases."""
    by_lower = {name.lower(): name for name in reversed(columns)}
    names = (name for name, _ in TRIP_COLUMNS)
    return {name: name if name in columns else by_lower[name.lower()] for name in names if name.lower() in by_lower}


def load_drifted_trip_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """All trips of the files that have the used columns, and the files turned away.

    Trips have the nineteen columns of the trip table with its types, repeated
    rows included; ids stored as ``double`` are whole numbers again. The second
    table holds ``file`` and ``missing``, the used columns that it lacks.
    """
    trips, turned_away = spark.createDataFrame([], TRIP_SCHEMA), []
    for files in file_layouts(spark, path).values():
        rows = spark.read.parquet(*files)
        own = _matched(rows.columns)
        missing = [name for name in USED_TRIP_COLUMNS if name not in own]
        if missing:
            turned_away += [(name, missing) for name in files]
            continue
        columns = [
            (rows[f"`{own[name]}`"] if name in own else F.lit(None)).cast(kind).alias(name) for name, kind in TRIP_COLUMNS
        ]
        trips = trips.unionAll(rows.select(*columns))
    return trips, spark.createDataFrame(turned_away, "file string, missing array<string>")

"""Batch reports over the raw trip message feed, and the DuckDB statements
that state what the feed ingest and the streaming reports return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.sources import TableFolder
from taxilens.sources.feed import parse_feed
from taxilens.sources.trips import TRIP_COLUMNS


def feed_quality_by_partition(feed: DataFrame) -> DataFrame:
    """Per feed partition: messages, redeliveries, NULL payloads and malformed payloads.

    A redelivery is a message whose key also occurs at a lower offset
    anywhere in the feed: all messages of a partition but the keys that were
    seen there first. No payload leaves the task that reads it.
    """
    counts = parse_feed(feed).groupBy("feed_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("payload").isNull()).alias("null_payloads"),
        F.count_if(F.col("payload").isNotNull() & ~F.col("well_formed")).alias("malformed"),
    )
    first = feed.groupBy("msg_key").agg(F.min_by("feed_partition", "msg_offset").alias("feed_partition"))
    first = first.groupBy(F.col("feed_partition").alias("_partition")).agg(F.count(F.lit(1)).alias("_first"))
    return counts.join(first, counts["feed_partition"].eqNullSafe(first["_partition"]), "left").select(
        "feed_partition",
        "messages",
        (F.col("messages") - F.coalesce("_first", F.lit(0))).alias("redeliveries"),
        "null_payloads",
        "malformed",
    )


def run_feed_quality_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality_by_partition(TableFolder(spark, data_dir).feed())


def _kind_check(name: str, kinds: str) -> str:
    return f"coalesce(json_type(j, '$.{name}') IN ({kinds}), true)"


def _well_formed_sql() -> str:
    checks = ["j IS NOT NULL", "json_type(j) = 'OBJECT'"]
    for name, dtype in TRIP_COLUMNS:
        kind = dtype.simpleString()
        if kind == "bigint":
            checks.append(_kind_check(name, "'UBIGINT', 'BIGINT', 'NULL'"))
        elif kind == "double":
            checks.append(_kind_check(name, "'UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'"))
        elif kind == "timestamp_ntz":
            checks.append(
                f"coalesce(json_type(j, '$.{name}') = 'NULL' OR (json_type(j, '$.{name}') = 'VARCHAR' "
                f"AND regexp_full_match(json_extract_string(j, '$.{name}'), '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}') "
                f"AND TRY_CAST(json_extract_string(j, '$.{name}') AS TIMESTAMP) IS NOT NULL), true)"
            )
        else:
            checks.append(_kind_check(name, "'VARCHAR', 'NULL'"))
    return " AND ".join(checks)


def _field_sql(name: str, kind: str) -> str:
    if kind == "timestamp_ntz":
        return f"TRY_CAST(json_extract_string(j, '$.{name}') AS TIMESTAMP) AS {name}"
    if kind == "string":
        return f"json_extract_string(j, '$.{name}') AS {name}"
    return f"CAST(json_extract(j, '$.{name}') AS {kind.upper()}) AS {name}"


_FIELDS = ", ".join(_field_sql(n, t.simpleString()) for n, t in TRIP_COLUMNS)

# Parsed messages (column ``ok`` for well formed) and the trips of counted,
# well-formed first deliveries, as CTEs.
FEED_TRIPS_CTE = f"""
WITH f AS (
  SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j FROM trip_feed
), parsed AS (
  SELECT msg_offset, feed_partition, received_at, msg_key, payload, {_well_formed_sql()} AS ok, j FROM f
), firsts AS (
  SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_offset) = 1
), feed_trips AS (
  SELECT msg_key, msg_offset, feed_partition, received_at, {_FIELDS} FROM firsts WHERE ok
)
"""

FEED_QUALITY_BY_PARTITION_SQL = (
    FEED_TRIPS_CTE
    + """
, mins AS (SELECT msg_key, min(msg_offset) AS m FROM trip_feed GROUP BY msg_key)
SELECT p.feed_partition, count(*) AS messages, count(*) FILTER (WHERE p.msg_offset > mins.m) AS redeliveries,
       count(*) FILTER (WHERE p.payload IS NULL) AS null_payloads,
       count(*) FILTER (WHERE p.payload IS NOT NULL AND NOT p.ok) AS malformed
FROM parsed p JOIN mins ON p.msg_key = mins.msg_key
GROUP BY p.feed_partition
"""
)

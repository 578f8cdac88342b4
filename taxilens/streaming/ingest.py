"""Ingest the trip message feed with Structured Streaming.

Messages are read as a stream from a folder of Parquet files (the landing
folder a feed collector writes to, in arrival order). Each micro-batch is
handled by ``foreachBatch``:

1. parse every payload with the trip schema;
2. keep, per ``msg_key``, the lowest-offset message of the batch;
3. drop keys already stored by earlier batches (the stored keys of the trip
   and quarantine tables are scanned with the batch's keys broadcast, so
   they are never shuffled), so a redelivery is never counted and a key
   already in the trip table is never written again;
4. append well-formed counted messages to the trip table and every
   malformed message (with its offset, text and problem) to the quarantine
   table, skipping offsets already quarantined.

Steps 3 and 4 make a batch idempotent: if the job stops after writing but
before the stream checkpoint records the batch, the rerun finds the rows
already stored and writes nothing twice; rows of a batch that was only
partly written are completed. Restarting from the checkpoint resumes after
the last recorded batch without loss.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from taxilens.operators.lookup import BROADCAST_ROW_LIMIT, rows_at_most
from taxilens.session import shuffle_partitions
from taxilens.sources.feed import FEED_SCHEMA, first_deliveries, parse_feed
from taxilens.sources.trips import TRIP_COLUMNS

TRIP_NAMES = [n for n, _ in TRIP_COLUMNS]
# Columns of the stored trip table: the key and offset of the counted
# message, its arrival, and the 19 trip fields.
STORED_TRIP_COLUMNS = ["msg_key", "msg_offset", "feed_partition", "received_at", *TRIP_NAMES]
QUARANTINE_COLUMNS = ["msg_offset", "msg_key", "feed_partition", "received_at", "payload", "problem", "counted"]


def feed_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = 1) -> DataFrame:
    """The landing folder as a stream of feed messages, oldest files first.

    With ``files_per_trigger`` None a micro-batch takes all files that have
    landed. Use it where one delivery is several files written side by side:
    their times say nothing about the order of their messages.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", "false")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


@dataclass(frozen=True)
class FeedStore:
    """Where ingested trips and quarantined messages are kept."""

    root: str

    @property
    def trips_path(self) -> str:
        return f"{self.root.rstrip('/')}/trips"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine"

    def _read(self, spark: SparkSession, path: str) -> DataFrame | None:
        try:
            return spark.read.parquet(path)
        except AnalysisException:
            return None

    def trips(self, spark: SparkSession) -> DataFrame | None:
        return self._read(spark, self.trips_path)

    def quarantine(self, spark: SparkSession) -> DataFrame | None:
        return self._read(spark, self.quarantine_path)

    def counted_keys(self, spark: SparkSession) -> DataFrame | None:
        """Keys whose counted message is stored, in either table."""
        parts = []
        trips = self.trips(spark)
        if trips is not None:
            parts.append(trips.select("msg_key"))
        quarantine = self.quarantine(spark)
        if quarantine is not None:
            parts.append(quarantine.where(F.col("counted")).select("msg_key"))
        if not parts:
            return None
        keys = parts[0]
        for p in parts[1:]:
            keys = keys.unionByName(p)
        return keys

    def _not_stored(self, first: DataFrame) -> DataFrame:
        """The messages of ``first``, one per key, whose key is not stored yet.

        The stored keys are read once. A cached result that reads the tables
        is dropped and computed again when one of them is written to, so the
        matches, at most one per key of the batch, are kept apart from the
        tables, on two executors.
        """
        # The count also fills the caches below ``first`` in one job, so that no
        # two later jobs parse the batch side by side.
        few = rows_at_most(first, BROADCAST_ROW_LIMIT)
        seen = self.counted_keys(first.sparkSession)
        if seen is None:
            return first
        # Few keys are broadcast into the scan, so that the stored keys are not shuffled.
        sized = F.broadcast if few else lambda keys: keys
        stored = seen.join(sized(first.select("msg_key")), "msg_key", "left_semi")
        stored = stored.localCheckpoint(eager=False, storageLevel=StorageLevel.MEMORY_AND_DISK_2)
        return first.join(sized(stored), "msg_key", "left_anti")

    def ingest_batch(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Store one micro-batch of feed messages (see the module description)."""
        spark = batch.sparkSession
        parsed = parse_feed(batch).persist()
        first = first_deliveries(parsed).persist()
        try:
            counted = self._not_stored(first).persist()
            trips = counted.where(F.col("well_formed")).select(*STORED_TRIP_COLUMNS)

            counted_offsets = counted.where(~F.col("well_formed")).select(
                F.col("msg_offset").alias("_counted_offset")
            )
            bad = parsed.where(~F.col("well_formed")).join(
                counted_offsets, F.col("msg_offset") == F.col("_counted_offset"), "left"
            )
            bad = bad.withColumn("counted", F.col("_counted_offset").isNotNull()).select(*QUARANTINE_COLUMNS)
            stored_bad = self.quarantine(spark)
            if stored_bad is not None:
                bad = bad.join(stored_bad.select("msg_offset"), "msg_offset", "left_anti")
            bad.write.mode("append").parquet(self.quarantine_path)
            trips.write.mode("append").parquet(self.trips_path)
            counted.unpersist()
        finally:
            first.unpersist()
            parsed.unpersist()


def start_ingest(
    spark: SparkSession,
    landing: str,
    store: FeedStore,
    checkpoint: str,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
    processing_time: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops when the landing folder is drained.

    ``partitions`` sets the shuffle partitions of the micro-batch jobs (and
    so the files each batch appends); by default the session's.
    """
    writer = feed_stream(spark, landing, files_per_trigger).writeStream.foreachBatch(store.ingest_batch).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with shuffle_partitions(spark, partitions):
        return writer.start()


def ingested_trips(spark: SparkSession, store: FeedStore) -> DataFrame:
    """The stored trips in the ingest report shape: msg_key, msg_offset and the 19 fields."""
    trips = store.trips(spark)
    if trips is None:
        schema = parse_feed(spark.createDataFrame([], FEED_SCHEMA)).select(
            "msg_key", "msg_offset", *TRIP_NAMES
        ).schema
        return spark.createDataFrame([], schema)
    return trips.select("msg_key", "msg_offset", *TRIP_NAMES)

"""Parquet tables that are replaced or merged as a whole, with atomic commits.

Plain Parquet has neither MERGE nor atomic replacement, so every change
writes a complete new snapshot into a folder of its own and then commits it
by appending one row to a small log table. Readers use the latest logged
snapshot. A change that fails before its log row is written leaves an
uncommitted folder that no reader sees, and snapshot folders carry a unique
name, so a retry never mixes with leftovers. One writer at a time.

Snapshots carry a version. Stream consumers use the micro-batch id, so a
batch that is run again after a failure reads the same previous snapshot and
commits the same rows again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from taxilens.operators.lookup import bounded_broadcast

_LOG_SCHEMA = "seq long, version long, snapshot string, committed_at timestamp_ntz"


def _arriving_keys(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The keys of ``updates``, broadcast when their number is within the row bound.

    Merges often run inside a micro-batch, where adaptive execution is off;
    broadcasting the arriving keys keeps the current table from being
    shuffled by the anti join.
    """
    arriving = updates.select(*keys)
    return bounded_broadcast(arriving)


class SnapshotTable:
    """A table at ``path`` whose content is replaced by committed snapshots."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def _log_path(self) -> str:
        return f"{self.path}/_commits"

    @property
    def _data_path(self) -> str:
        return f"{self.path}/snapshots"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path)
        except AnalysisException:
            return None

    def latest(self, before: int | None = None):
        """The log row (seq, version, snapshot) of the newest snapshot, optionally below a version."""
        log = self._log()
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("version") < F.lit(before))
        return log.orderBy(F.col("version").desc(), F.col("seq").desc()).select("seq", "version", "snapshot").first()

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest committed snapshot (below version ``before``), or None."""
        row = self.latest(before)
        if row is None:
            return None
        return self.spark.read.parquet(f"{self._data_path}/{row['snapshot']}")

    def commit(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the new content and commit it; return the committed rows."""
        log = self._log()
        last = None if log is None else log.agg(F.max("seq").alias("s"), F.max("version").alias("v")).first()
        seq = 1 if last is None or last["s"] is None else last["s"] + 1
        if version is None:
            version = 1 if last is None or last["v"] is None else last["v"] + 1
        snapshot = f"v{version:012d}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._data_path}/{snapshot}")
        entry = self.spark.createDataFrame(
            [(seq, version, snapshot, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], _LOG_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self._log_path)
        return self.spark.read.parquet(f"{self._data_path}/{snapshot}")


class KeyedTable(SnapshotTable):
    """A snapshot table with one row per value of ``keys``, kept current by merges."""

    def __init__(self, spark: SparkSession, path: str, keys: str | Sequence[str]):
        super().__init__(spark, path)
        self.keys = [keys] if isinstance(keys, str) else list(keys)

    def merge(self, updates: DataFrame, version: int | None = None) -> DataFrame:
        """Insert rows of new keys and replace rows of known keys.

        ``updates`` must hold at most one row per key; merging the same
        updates again gives the same rows. The merge is an anti join of the
        current rows against the arriving keys plus a union.
        """
        current = self.read()
        if current is None:
            return self.commit(updates, version)
        updates = updates.persist()
        try:
            kept = current.join(_arriving_keys(updates, self.keys), self.keys, "left_anti")
            return self.commit(kept.unionByName(updates.select(*current.columns)), version)
        finally:
            updates.unpersist()


_MANIFEST_SCHEMA = "bucket string, folder string"


class BucketedKeyedTable(SnapshotTable):
    """A keyed table split into buckets, where a merge rewrites only the
    buckets its updates touch.

    ``bucket`` is a column expression over the key columns giving a short
    text bucket name (letters and digits), such as the month of a time key.
    Each commit writes the touched buckets into a new folder and a manifest
    naming the folder of every bucket; untouched buckets keep their earlier
    folders. Buckets should stay small (for example one month of hourly
    counts per zone): a touched bucket is rewritten whole.
    """

    def __init__(self, spark: SparkSession, path: str, keys: str | Sequence[str], bucket):
        super().__init__(spark, path)
        self.keys = [keys] if isinstance(keys, str) else list(keys)
        self.bucket = bucket

    @property
    def _manifest_path(self) -> str:
        return f"{self.path}/manifests"

    def _bucket_name(self):
        """The bucket of a row as text; a NULL bucket is named ``none``."""
        return F.coalesce(self.bucket.cast("string"), F.lit("none"))

    def _manifest(self, before: int | None = None) -> dict[str, str]:
        row = self.latest(before)
        if row is None:
            return {}
        manifest = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self._manifest_path}/{row['snapshot']}")
        # One row per bucket: bounded by the number of buckets, not by rows.
        return {r["bucket"]: r["folder"] for r in manifest.collect()}

    def read(self, before: int | None = None) -> DataFrame | None:
        folders = sorted(self._manifest(before).values())
        if not folders:
            return None
        return self.spark.read.parquet(*folders)

    def merge(self, updates: DataFrame, version: int | None = None) -> DataFrame:
        """Insert rows of new keys and replace rows of known keys, bucket by bucket."""
        keyed = updates.withColumn("_bucket", self._bucket_name()).persist()
        try:
            return self._merge(keyed, version)
        finally:
            keyed.unpersist()

    def _merge(self, keyed: DataFrame, version: int | None) -> DataFrame:
        touched = sorted(r[0] for r in keyed.select("_bucket").distinct().collect())
        manifest = self._manifest()
        old = [manifest[b] for b in touched if b in manifest]
        merged = keyed
        if old:
            current = self.spark.read.parquet(*old).withColumn("_bucket", self._bucket_name())
            kept = current.join(_arriving_keys(keyed, self.keys), self.keys, "left_anti")
            merged = kept.unionByName(keyed.select(*current.columns))
        log = self._log()
        last = None if log is None else log.agg(F.max("seq").alias("s"), F.max("version").alias("v")).first()
        seq = 1 if last is None or last["s"] is None else last["s"] + 1
        if version is None:
            version = 1 if last is None or last["v"] is None else last["v"] + 1
        snapshot = f"v{version:012d}-{uuid.uuid4().hex}"
        folder = f"{self._data_path}/{snapshot}"
        merged.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(folder)
        manifest.update({b: f"{folder}/_bucket={b}" for b in touched})
        self.spark.createDataFrame(sorted(manifest.items()), _MANIFEST_SCHEMA).coalesce(1).write.parquet(
            f"{self._manifest_path}/{snapshot}"
        )
        entry = self.spark.createDataFrame(
            [(seq, version, snapshot, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], _LOG_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self._log_path)
        if not manifest:
            return self.spark.createDataFrame([], keyed.drop("_bucket").schema)
        return self.spark.read.parquet(*sorted(manifest.values()))


def open_table(spark: SparkSession, path: str) -> SnapshotTable:
    """The table at ``path`` for reading, whichever kind wrote it."""
    plain, bucketed = SnapshotTable(spark, path), BucketedKeyedTable(spark, path, [], None)
    try:
        bucketed._manifest()
    except AnalysisException:
        return plain
    return bucketed

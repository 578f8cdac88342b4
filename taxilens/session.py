"""Session helpers: a local session for tools and tests, and scratch space.

Jobs that write tables or checkpoints put them under the shared folder that
the cluster names in ``spark.checkpoint.dir``. On a cluster that setting must
point at shared storage (HDFS, S3, ...). Only a local session without the
setting gets a folder of its own under the system temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "taxilens") -> SparkSession:
    """A local session with settings suited to small data and UTC calendar fields."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a fresh temporary folder; a cluster
    session without one is an error, because a machine-local folder would be
    lost with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so that checkpoints and written tables survive executor loss"
            )
        root = tempfile.mkdtemp(prefix="taxilens-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/taxilens/{name}/{uuid.uuid4().hex}"


@contextmanager
def shuffle_partitions(spark: SparkSession, partitions: int | None):
    """Use ``partitions`` shuffle partitions while a streaming query starts.

    A streaming query copies the session settings when it starts and keeps
    the number of state partitions in its checkpoint, so the setting is
    restored right after the start; the caller's session is left as it was.
    ``None`` leaves the session setting in place.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def sizing(input_bytes: int, total_cores: int, partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Session settings for a job reading about ``input_bytes`` on ``total_cores`` cores.

    Shuffle partitions start at the larger of three waves of tasks and one
    partition per ``partition_bytes`` of input (adaptive execution then
    coalesces the small ones and splits skewed ones); scans split files at
    ``partition_bytes``. Pass the result to the session builder or to
    ``spark-submit --conf``.
    """
    partitions = max(3 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }

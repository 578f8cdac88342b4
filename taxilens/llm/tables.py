"""Input tables, word counts and lineage cuts shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.session import checkpoint_root

#: A word is a run of anything but a space, a tab or a line break.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of rows that a Python worker gets at once.
BATCH_BYTES = 8 * 1024 * 1024
#: Narrow rows, such as ids or links, from which a step takes more tasks than there are cores.
ROWS_PER_TASK = 100_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def small_batches(batches: Iterable[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The batches of a task cut small, so what a text turns into is never in memory for many texts at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]


def limit_batches(spark: SparkSession) -> None:
    """Lets texts reach Python workers in batches of at most ``BATCH_BYTES``.

    Spark's default is eight times as much, and several copies of a batch
    exist at a time on both sides. The limit stays in the session, because
    results are computed after the operators return. One that is set already
    is kept.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if key not in spark.conf.getAll:
        spark.conf.set(key, str(BATCH_BYTES))


def settle(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the shared checkpoint folder.

    Later steps read the stored rows, so work that several of them need is
    not repeated and a lost executor costs only its own tasks.
    """
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def tasks_for(spark: SparkSession, rows: int, each: int = ROWS_PER_TASK) -> int:
    """How many tasks a step over so many rows needs: one for each core, and more if those had over ``each`` rows.

    Steps that repeat over small tables are coalesced to it, whatever the
    number of shuffle partitions: each task costs time, and files if it shuffles.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // each))

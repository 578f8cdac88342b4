"""Documents dealt to shards by a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) of a hash ring. A document goes
to the owner of the first point clockwise of its own hash. A shard takes only
as many documents as its bound allows; what it cannot take continues
clockwise to the next shard with room. With no slack the bounds add up to the
number of documents, so the shards' counts differ by one at most; adding a
shard still moves few documents, because most stay within their bounds.

Only the number of documents per arc of the ring (a fixed number of arcs)
reaches the driver. The documents are then ranked inside their arcs and look
up their shard and slot in a table that is as small as the ring.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.llm.tables import documents

SHARDS = 40
VIRTUAL_NODES = 512
#: Bytes that a stored document takes beside its text.
ROW_OVERHEAD = 16


def ring(shards: int, virtual_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ring points and the shard that owns each; a shard's points never depend on the others."""
    points = [np.random.default_rng([7, s]).integers(-(2**63), 2**63 - 1, virtual_nodes) for s in range(shards)]
    owners = np.repeat(np.arange(shards), virtual_nodes)
    points = np.concatenate(points)
    order = np.lexsort((owners, points))
    return points[order], owners[order]


def bounds(rows: int, shards: int, slack: float) -> list[int]:
    """How many documents each shard may hold; without slack exactly ``rows`` in total."""
    if slack > 0:
        return [int(-(-rows * (1 + slack) // shards))] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def spread(counts: Sequence[int], owners: Sequence[int], room: Sequence[int]) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(arc, first rank, documents, shard, first slot)`` that place every document.

    Each shard first takes the documents of its own arcs up to its bound. The
    rest walks the ring clockwise and fills the room that is left.
    """
    room, used = list(room), [0] * len(room)
    runs: list[tuple[int, int, int, int, int]] = []
    left: list[tuple[int, int] | None] = []

    def take(arc: int, rank: int, rows: int, shard: int) -> int:
        rows = min(rows, room[shard] - used[shard])
        if rows > 0:
            runs.append((arc, rank, rows, shard, used[shard]))
            used[shard] += rows
        return rows

    for arc, rows in enumerate(counts):
        taken = take(arc, 0, rows, owners[arc])
        left.append((taken, rows - taken) if taken < rows else None)
    walking: deque[tuple[int, int, int]] = deque()
    for step in range(2 * len(owners)):
        arc = step % len(owners)
        if step < len(owners) and left[arc]:
            walking.append((arc, *left[arc]))
        while walking and used[owners[arc]] < room[owners[arc]]:
            origin, rank, rows = walking.popleft()
            taken = take(origin, rank, rows, owners[arc])
            if taken < rows:
                walking.appendleft((origin, rank + taken, rows - taken))
    return runs


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, virtual_nodes: int = VIRTUAL_NODES, slack: float = 0.0
) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs`` (``doc_id``, ``text``).

    ``size`` is the UTF-8 length of the text plus a fixed overhead. ``slot``
    counts from 0 without gaps inside a shard. A NULL text counts as empty.
    Rows with a NULL or repeated ``doc_id`` are placed like any other, and
    columns beside these two are ignored. An empty table gives no rows.
    """
    points, owners = ring(shards, virtual_nodes)

    @F.pandas_udf("int")
    def arc_of(position: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(points, position.to_numpy()) % len(points))

    position = F.xxhash64("doc_id")
    counts = [0] * len(points)
    for arc, rows in docs.select(arc_of(position).alias("arc")).groupBy("arc").count().collect():
        counts[arc] = rows
    runs = spread(counts, owners.tolist(), bounds(sum(counts), shards, slack))
    placed = docs.sparkSession.createDataFrame(
        runs, "arc int, first_rank long, run_rows long, shard int, first_slot long"
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        position.alias("position"),
        arc_of(position).alias("arc"),
    )
    in_arc = Window.partitionBy("arc").orderBy("position", "doc_id", "size", "text_crc32")
    rows = rows.withColumn("rank", F.row_number().over(in_arc).cast("long") - 1)
    # One run per arc plus one per cut: bounded by the ring, whatever the number of documents.
    return (
        rows.join(F.broadcast(placed), "arc")
        .where((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("run_rows")))
        .select(
            "doc_id", "size", "text_crc32", "shard",
            (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot"),
        )
    )


def run_shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards whose counts differ by one at most."""
    placed = shard_documents(documents(spark, folder))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

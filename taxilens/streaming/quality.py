"""Quality counts per feed partition, kept current as messages land.

A message is a redelivery if its key also came at a lower offset, however long
ago and in whatever partition. So the stream keeps the offset and partition of
the first delivery of every message key. Keys are spread over a fixed number of
groups by their hash, and a group keeps one state for all its keys: a batch then
costs at most one state update per group, not one per message. Each batch turns into
changes of the counts per partition, which are added to the last result and
committed under the number of the batch. A batch that runs again after a stop
therefore gives the same result, and so does any other cut of the feed into
batches, also if messages land out of order.

The state grows with the number of keys. For large feeds use the RocksDB state
store (``spark.sql.streaming.stateStore.providerClass``), which keeps it on disk.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from taxilens.operators.keyed_table import SnapshotTable
from taxilens.session import shuffle_partitions
from taxilens.sources.feed import parse_feed
from taxilens.streaming.ingest import feed_stream

COUNTS = ["messages", "null_payloads", "malformed", "first_deliveries"]
_CHANGES = "feed_partition int, " + ", ".join(f"{name} long" for name in COUNTS)
# Fixed for the life of a checkpoint.
KEY_GROUPS = 4_096


def _group_changes(group: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the new messages of one group of keys change in the counts of each partition.

    The state lists the keys, the offsets and the partitions of their first deliveries.
    """
    changes: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
    keys, *places = json.loads(state.get[0]) if state.exists else ([], [], [])
    firsts = dict(zip(keys, zip(*places, strict=True), strict=True))
    changed = False
    for batch in batches:
        columns = (batch[c].tolist() for c in ("msg_key", "msg_offset", "feed_partition", "empty", "malformed"))
        for key, offset, partition, empty, malformed in zip(*columns, strict=True):
            own = changes[partition]
            own[0] += 1
            own[1] += empty
            own[2] += malformed
            known = firsts.get(key)
            if known is None or (offset, partition) < known:
                own[3] += 1
                if known is not None:
                    changes[known[1]][3] -= 1
                firsts[key] = (offset, partition)
                changed = True
    if changed:
        state.update((json.dumps([list(firsts), *zip(*firsts.values(), strict=True)]),))
    yield pd.DataFrame([(p, *counts) for p, counts in changes.items()], columns=["feed_partition", *COUNTS])


def quality_changes(feed: DataFrame) -> DataFrame:
    """The stream of changes to the counts per partition, from a stream of feed messages."""
    empty = F.col("payload").isNull()
    messages = parse_feed(feed).select(
        F.pmod(F.xxhash64("msg_key"), F.lit(KEY_GROUPS)).alias("key_group"),
        "msg_key", "msg_offset", "feed_partition", empty.cast("int").alias("empty"),
        (~empty & ~F.col("well_formed")).cast("int").alias("malformed"),
    )
    return messages.groupBy("key_group").applyInPandasWithState(
        _group_changes, _CHANGES, "firsts string", "append", GroupStateTimeout.NoTimeout
    )


def start_feed_quality(
    spark: SparkSession, landing: str, result_path: str, checkpoint: str, files_per_trigger: int | None = 1,
    available_now: bool = True, partitions: int | None = None,
) -> StreamingQuery:
    """Count the messages of the ``landing`` folder into ``result_path``; see ``feed_quality``.

    ``partitions`` sets the number of state partitions (fixed at the first start); by default the session's.
    """
    table = SnapshotTable(spark, result_path)

    def add(batch: DataFrame, batch_id: int) -> None:
        before = table.read(before=batch_id)
        changes = batch.groupBy("feed_partition").agg(*(F.sum(name).alias(name) for name in COUNTS))
        if before is not None:
            changes = changes.unionByName(before).groupBy("feed_partition").agg(*(F.sum(c).alias(c) for c in COUNTS))
        table.commit(changes.coalesce(1), version=batch_id)

    changes = quality_changes(feed_stream(spark, landing, files_per_trigger))
    writer = changes.writeStream.outputMode("append").foreachBatch(add).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with shuffle_partitions(spark, partitions):
        return writer.start()


def feed_quality(spark: SparkSession, result_path: str) -> DataFrame:
    """Per feed partition: messages, redeliveries, NULL payloads and malformed payloads so far."""
    found = SnapshotTable(spark, result_path).read()
    if found is None:
        found = spark.createDataFrame([], _CHANGES)
    return found.select(
        "feed_partition", "messages", (F.col("messages") - F.col("first_deliveries")).alias("redeliveries"),
        "null_payloads", "malformed",
    )

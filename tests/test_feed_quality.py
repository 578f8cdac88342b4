"""Streamed quality counts do not depend on how the feed is cut or ordered. Messages are made up for the tests."""

import datetime as dt
import random
from unittest import mock

from taxilens.plans.feed_reports import feed_quality_by_partition
from taxilens.sources.feed import FEED_SCHEMA
from taxilens.streaming.quality import feed_quality, start_feed_quality

PAYLOADS = ['{"VendorID": 1}', '{"VendorID": "x"}', "{cut", None]


def test_counts_do_not_depend_on_the_batches(spark, scratch):
    chance = random.Random(5)
    now = dt.datetime(2022, 3, 1)
    rows = [(i, chance.randrange(3), now, f"k{chance.randrange(40)}", PAYLOADS[chance.randrange(4)]) for i in range(120)]
    wanted = sorted(map(tuple, feed_quality_by_partition(spark.createDataFrame(rows, FEED_SCHEMA)).collect()))
    mixed = chance.sample(rows, len(rows))
    cuts = {"one": [rows], "halves": [rows[:50], rows[50:]], "out_of_order": [mixed[:30], mixed[30:70], mixed[70:]]}
    for name, parts in cuts.items():
        root = f"{scratch}/{name}"
        for part in parts:
            spark.createDataFrame(part, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
            # Each start resumes from the checkpoint; the second finds nothing new.
            for _ in range(2):
                start_feed_quality(spark, f"{root}/landing", f"{root}/result", f"{root}/state", partitions=2).awaitTermination()
        assert sorted(map(tuple, feed_quality(spark, f"{root}/result").collect())) == wanted, name


def test_no_messages_yet(spark, scratch):
    assert feed_quality(spark, f"{scratch}/never").collect() == []


def test_keys_share_states(spark, scratch):
    rows = [(i, i % 3, dt.datetime(2022, 3, 1), f"k{i % 2000}", None) for i in range(4000)]
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(f"{scratch}/landing")
    with mock.patch("taxilens.streaming.quality.KEY_GROUPS", 16):
        query = start_feed_quality(
            spark, f"{scratch}/landing", f"{scratch}/result", f"{scratch}/state", files_per_trigger=None, partitions=2
        )
        query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 16
    wanted = sorted(map(tuple, feed_quality_by_partition(spark.createDataFrame(rows, FEED_SCHEMA)).collect()))
    assert sorted(map(tuple, feed_quality(spark, f"{scratch}/result").collect())) == wanted

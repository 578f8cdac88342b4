"""The feed parser, the streaming ingest and the streaming reports.

Payloads, keys and offsets below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from taxilens.operators.keyed_table import KeyedTable, SnapshotTable
from taxilens.sources.feed import FEED_SCHEMA, first_deliveries, parse_feed
from taxilens.streaming import ingest
from taxilens.streaming.ingest import FeedStore, ingested_trips, start_ingest
from taxilens.streaming.reports import (
    aggregation_table,
    read_result,
    start_aggregation,
    start_result_state,
    top_tip_ratio_step,
)

GOOD = {
    "VendorID": 2,
    "tpep_pickup_datetime": "2022-03-01T08:00:00",
    "tpep_dropoff_datetime": "2022-03-01T08:20:00",
    "passenger_count": 1.0,
    "trip_distance": 2.5,
    "PULocationID": 12,
    "DOLocationID": 13,
    "payment_type": 1,
    "fare_amount": 12.0,
    "tip_amount": 3,
    "store_and_fwd_flag": "N",
}


def payload(**changes):
    body = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


def msg(offset, key, text, received=dt.datetime(2022, 3, 1, 9)):
    return (offset, offset % 4, received, key, text)


def test_parser_kinds(spark):
    rows = [
        msg(0, "a", payload()),
        msg(1, "b", payload(fare_amount="12.0")),  # number sent as text
        msg(2, "c", payload(VendorID=2.5)),  # not a whole number
        msg(3, "d", payload(tpep_pickup_datetime="03/01/2022 08:00")),  # other time format
        msg(4, "e", payload()[:40]),  # cut off
        msg(5, "f", None),
        msg(6, "g", payload(airport_fee=None, trip_distance=..., note={"fare_amount": "x"})),  # nulls, missing, nested extra
        msg(7, "h", "[1, 2]"),
        msg(8, "i", payload(store_and_fwd_flag=1)),
        msg(9, "j", payload(tpep_dropoff_datetime="2022-13-01T08:00:00")),  # no such month
    ]
    out = {r["msg_key"]: r for r in parse_feed(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    assert {k for k, r in out.items() if r["well_formed"]} == {"a", "g"}
    assert out["a"]["fare_amount"] == 12.0 and out["a"]["tip_amount"] == 3.0 and out["a"]["VendorID"] == 2
    assert out["a"]["tpep_pickup_datetime"] == dt.datetime(2022, 3, 1, 8)
    assert out["g"]["airport_fee"] is None and out["g"]["trip_distance"] is None
    assert out["b"]["problem"] == "fare_amount" and out["c"]["problem"] == "VendorID"
    assert out["f"]["problem"] == "null_payload" and out["e"]["problem"] == "not_a_json_object"
    assert out["h"]["problem"] == "not_a_json_object" and out["i"]["problem"] == "store_and_fwd_flag"
    assert out["j"]["problem"] == "tpep_dropoff_datetime"


def _land(spark, rows, landing):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_ingest_counts_first_delivery_and_survives_restart(spark, scratch):
    landing, store, ckpt = f"{scratch}/landing", FeedStore(f"{scratch}/store"), f"{scratch}/ckpt"
    first = [
        msg(0, "k1", payload(tip_amount=1.0)),
        msg(1, "k2", payload(fare_amount="bad")),  # malformed first delivery: the key never counts
        msg(2, "k1", payload(tip_amount=9.0)),  # redelivery in the same file
    ]
    second = [
        msg(3, "k2", payload()),  # later good copy of a key whose first delivery was bad
        msg(4, "k1", payload(tip_amount=7.0)),  # redelivery in a later file
        msg(5, "k3", payload(tip_amount=2.0)),
        msg(6, "k4", None),
    ]
    _land(spark, first, landing)
    start_ingest(spark, landing, store, ckpt).awaitTermination()
    _land(spark, second, landing)
    start_ingest(spark, landing, store, ckpt).awaitTermination()
    # Running the last batch again (as after a stop before its checkpoint) writes nothing twice.
    store.ingest_batch(spark.createDataFrame(second, FEED_SCHEMA), 99)
    trips = {r["msg_key"]: r for r in ingested_trips(spark, store).collect()}
    assert set(trips) == {"k1", "k3"}
    assert trips["k1"]["msg_offset"] == 0 and trips["k1"]["tip_amount"] == 1.0
    quarantine = store.quarantine(spark).collect()
    assert sorted(r["msg_offset"] for r in quarantine) == [1, 6]


@pytest.mark.parametrize("limit", [10, 0])
def test_stored_keys_are_read_once_per_batch(spark, scratch, monkeypatch, limit):
    monkeypatch.setattr(ingest, "BROADCAST_ROW_LIMIT", limit)
    store = FeedStore(f"{scratch}/store")
    store.ingest_batch(spark.createDataFrame([msg(1, "a", payload()), msg(2, "b", "{"), msg(3, None, payload())], FEED_SCHEMA))
    again = [msg(4, "a", payload()), msg(5, "b", payload()), msg(6, "c", payload()), msg(7, "d", "{"), msg(8, None, payload())]
    batch = spark.createDataFrame(again, FEED_SCHEMA)
    new = store._not_stored(first_deliveries(parse_feed(batch)))
    # A result that reads the stored files would be computed again after each write to them.
    assert new.inputFiles() == []
    assert {r["msg_offset"] for r in new.collect()} == {6, 7, 8}
    for _ in range(2):
        store.ingest_batch(batch.where("msg_key is not null"))
    assert sorted(r["msg_offset"] for r in store.trips(spark).collect()) == [1, 3, 6]
    assert sorted((r["msg_offset"], r["counted"]) for r in store.quarantine(spark).collect()) == [(2, True), (7, True)]


def test_stream_reports_restart_without_double_counting(spark, scratch):
    landing, store = f"{scratch}/landing", FeedStore(f"{scratch}/store")
    day = dt.datetime(2022, 3, 1, 8)
    batches = [
        [msg(i, f"k{i}", payload(tip_amount=float(i))) for i in range(3)],
        [msg(i, f"k{i}", payload(tip_amount=float(i))) for i in range(3, 8)] + [msg(8, "k0", payload(tip_amount=99.0))],
    ]
    for rows in batches:
        _land(spark, rows, landing)
        start_ingest(spark, landing, store, f"{scratch}/ingest_ckpt").awaitTermination()
        start_aggregation(spark, "window_stats", store.trips_path, f"{scratch}/ws", f"{scratch}/ws_ckpt").awaitTermination()
        start_aggregation(
            spark, "hourly_zone_counts", store.trips_path, f"{scratch}/hz", f"{scratch}/hz_ckpt"
        ).awaitTermination()
        start_result_state(
            spark, top_tip_ratio_step, store.trips_path, f"{scratch}/top", f"{scratch}/top_ckpt"
        ).awaitTermination()
    ws = read_result(spark, f"{scratch}/ws").collect()
    assert [(r["trips"], r["avg_fare"]) for r in ws] == [(8, 12.0)]
    hz = aggregation_table(spark, "hourly_zone_counts", f"{scratch}/hz").read().collect()
    assert [(r["window_start"], r["pickup_id"], r["trips"]) for r in hz] == [(day, 12, 8)]
    top = read_result(spark, f"{scratch}/top").orderBy("rn").collect()
    assert [r["msg_key"] for r in top] == ["k7", "k6", "k5", "k4", "k3"]


def test_keyed_table_merge_inserts_and_replaces(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", "k")
    a = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    b = spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string")
    table.merge(a)
    table.merge(b)
    assert sorted(map(tuple, table.merge(b).collect())) == [(1, "a"), (2, "B"), (3, "c")]
    snap = SnapshotTable(spark, f"{scratch}/s")
    snap.commit(a, version=1)
    snap.commit(b, version=2)
    assert sorted(map(tuple, snap.read(before=2).collect())) == [(1, "a"), (2, "b")]
    assert os.path.isdir(f"{scratch}/s/_commits")


def test_bucketed_table_rewrites_only_touched_buckets(spark, scratch):
    from pyspark.sql import functions as F

    from taxilens.operators.keyed_table import BucketedKeyedTable

    table = BucketedKeyedTable(spark, f"{scratch}/b", "k", F.pmod(F.col("k"), F.lit(3)))
    table.merge(spark.createDataFrame([(i, "a") for i in range(6)], "k long, v string"))
    before = table._manifest()
    table.merge(spark.createDataFrame([(4, "B"), (7, "c")], "k long, v string"))
    after = table._manifest()
    assert after["0"] == before["0"] and after["1"] != before["1"] and after["2"] == before["2"]
    assert sorted(map(tuple, table.read().collect())) == [(0, "a"), (1, "a"), (2, "a"), (3, "a"), (4, "B"), (5, "a"), (7, "c")]
    assert sorted(map(tuple, table.merge(spark.createDataFrame([(4, "B")], "k long, v string")).collect()))[4] == (4, "B")

import zlib
from collections import Counter

from taxilens.llm.sharding import bounds, ring, shard_documents, spread


def test_every_document_has_one_slot(spark):
    docs = spark.range(1000).selectExpr("id AS doc_id", "repeat('é', int(id % 7)) AS text")
    rows = shard_documents(docs, shards=7, virtual_nodes=32).collect()
    counts = Counter(r["shard"] for r in rows)
    assert len(rows) == 1000 and max(counts.values()) - min(counts.values()) <= 1
    for shard, size in counts.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(size))
    for r in rows:
        text = ("é" * (r["doc_id"] % 7)).encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))


def test_one_more_shard_moves_few_documents(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'x' AS text")
    before, after = (
        {r["doc_id"]: r["shard"] for r in shard_documents(docs, n, slack=0.1).collect()} for n in (20, 21)
    )
    moved = sum(before[i] != after[i] for i in before)
    assert moved < 0.15 * len(before)


def test_overflow_continues_clockwise():
    # Shard 0 has room for 2 of its 5 documents; the next shards on the ring take the rest in turn.
    runs = spread([5, 0, 0], [0, 1, 2], [2, 2, 2])
    assert runs == [(0, 0, 2, 0, 0), (0, 2, 2, 1, 0), (0, 4, 1, 2, 0)]
    assert sum(bounds(10, 4, 0)) == 10
    points, owners = ring(3, 8)
    assert (points[1:] >= points[:-1]).all() and Counter(owners.tolist()) == {0: 8, 1: 8, 2: 8}


def test_odd_rows(odd_docs, no_docs):
    rows = shard_documents(odd_docs, shards=3).collect()
    assert len(rows) == 9 and {r["size"] for r in rows if r["doc_id"] in (1, 2)} == {16}
    assert shard_documents(no_docs).collect() == []

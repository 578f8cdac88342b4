import pytest

from taxilens.llm.mixing import mix_documents, schedule, targets


def test_targets_share_the_excess_again():
    # 150 words by 5:2:1 give 93.75, 37.5 and 18.75; the first stops at 20 and the rest goes 2:1.
    assert targets([10, 80, 60], [5, 2, 1], 150, 2) == pytest.approx([20, 2 * 130 / 3, 130 / 3])
    assert targets([0, 10], [5, 2], 15, 2) == [0, 15]
    assert targets([], [], 0, 2) == []


def test_taken_words_meet_the_targets(spark):
    rows = [(i, "w " * (i % 13), f"s{i % 5}") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = schedule(docs).collect()
    assert {(r["doc_id"], r["size"]) for r in plan} == {(i, i % 13) for i in range(500)}
    for source in {r["source"] for r in plan}:
        own = [r for r in plan if r["source"] == source]
        assert 0 <= own[0]["target"] - sum(r["taken"] for r in own) < 1
    assert all(r["taken"] <= 2 * r["size"] for r in plan)
    assert sorted(map(str, schedule(docs.repartition(9)).collect())) == sorted(map(str, plan))


def test_documents_come_in_the_order_of_their_finish_times(spark):
    rows = [(i, f"d{i} b c", "a" if i < 40 else "b") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {r["doc_id"]: r["taken"] for r in schedule(docs).collect()}
    mixed = mix_documents(docs).collect()
    words = dict.fromkeys(taken, 0)
    for row in mixed:
        words[row["doc_id"]] += len(row["text"].split())
    assert words == taken
    # Both sources are served throughout, not one after the other.
    first = [row["source"] for row in mixed[: len(mixed) // 3]]
    assert {"a", "b"} == set(first)


def test_odd_rows(odd_docs, no_docs):
    plan = {r["doc_id"]: r for r in schedule(odd_docs).collect()}
    assert plan[1]["taken"] == plan[2]["taken"] == 0 and plan[6]["size"] == 60_000
    assert mix_documents(odd_docs).columns == odd_docs.columns and mix_documents(odd_docs).count() > 0
    assert schedule(no_docs).collect() == [] and mix_documents(no_docs).collect() == []

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from taxilens.llm.fingerprints import fingerprint, following_documents, likeness, with_edited_texts


def weighted_jaccard(first, second):
    first, second = (Counter(re.findall(r"[^ \t-\r]+", text)) for text in (first, second))
    return sum((first & second).values()) / sum((first | second).values())


def test_collisions_estimate_weighted_jaccard(spark):
    bags = ["a{0} " * 6 + "b{0} " * 3 + "c{0} d{0} e{0}", "a{0} " * 3 + "b{0} " * 6 + "c{0} d{0} f{0}", "x{0} y{0} z{0}"]
    texts = [(3 * i + j, bag.format(i)) for i in range(60) for j, bag in enumerate(bags)]
    rows = fingerprint(spark.createDataFrame(texts, "doc_id long, text string"), places=8).collect()
    found = {r["doc_id"]: r["samples"] for r in rows}
    share = lambda i, j: sum(a == b for n in range(60) for a, b in zip(found[3 * n + i], found[3 * n + j])) / 480
    # Four standard deviations of 480 trials.
    assert share(0, 1) == pytest.approx(weighted_jaccard(texts[0][1], texts[1][1]), abs=0.09)
    assert share(0, 2) == 0


def test_edited_texts_take_from_the_next_document(spark):
    texts = {5: "abcdefgh", 9: "XY", 12: None, 40: "123456789é12"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    rows = {r["doc_id"]: r for r in with_edited_texts(docs, following_documents(docs)).collect()}
    assert {i: r["next_id"] for i, r in rows.items()} == {5: 9, 9: 12, 12: 40, 40: 5}
    assert {i: r["edited"] for i, r in rows.items()} == {5: "abcdefXY", 9: "XY", 12: "", 40: "123456789abc"}


def test_odd_rows(spark, odd_docs, no_docs):
    rows = {r["doc_id"]: r["samples"] for r in fingerprint(odd_docs).collect()}
    assert rows[1] is None and rows[2] is None and rows[3] is None and rows[4] == rows[5]
    assert fingerprint(no_docs).collect() == [] and following_documents(no_docs).collect() == []
    alike = spark.createDataFrame([(None, None), ([1], None), ([1, 2], [1, 3])], "a array<int>, b array<int>")
    assert [r[0] for r in alike.select(likeness(F.col("a"), F.col("b"))).collect()] == [1.0, 0.0, 0.5]

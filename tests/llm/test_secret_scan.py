"""All keys and passwords here are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from taxilens.llm.secret_scan import find_secrets, redact_secrets, spans_text

RULES = [
    ("assign", re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]


def plain_search(text):
    spans = []
    for rank, (kind, pattern, group, least) in enumerate(RULES):
        spans += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return ",".join(span for _, _, span in sorted(spans))


def scan(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_secrets(docs).select("doc_id", spans_text(F.col("known_spans")), spans_text(F.col("random_spans")))
    return [row[1:] for row in rows.orderBy("doc_id").collect()]


def test_known_patterns_match_a_plain_search(spark):
    pieces = ["secret: ", "token: ", "TOKEN='", "é😀", "api_key=abc.def", " ", "AKIA", "A1" * 9, "0a" * 13, "x", "password", "=", "\n"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(300)]
    assert [known for known, _ in scan(spark, texts)] == [plain_search(text) for text in texts]


def test_random_keys_are_told_from_identifiers(spark):
    rng = random.Random(5)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["key " + "".join(rng.choices(symbols, k=44)) for _ in range(60)]
    names = [f"/usr/local/lib/python3/site-packages/module{i}/file_name_{i}" for i in range(60)]
    found = ["random" in other for _, other in scan(spark, keys + names)]
    assert sum(found[:60]) >= 54 and sum(found[60:]) == 0


def test_keys_of_letters_or_digits_are_told_from_words(spark):
    rng = random.Random(6)
    alphabets = ["ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", "abcdefghijklmnopqrstuvwxyz", "0123456789"]
    keys = ["".join(rng.choices(symbols, k=size)) for symbols, size in zip(alphabets, (40, 40, 22), strict=True) for _ in range(20)]
    words = "under standing inter national ization contra distinction Verantwortung Geschwindigkeit gouvernement responsabilidad".split()
    names = [rng.choice(["", "-", "_", "/"]).join(rng.choices(words, k=4)) for _ in range(100)] + ["-" * 40, "_" * 20]
    found = ["random" in other for _, other in scan(spark, keys + names)]
    assert sum(found[:40]) >= 34 and sum(found[40:60]) >= 15 and sum(found[60:]) <= 2


def test_redaction_keeps_the_rest(spark):
    text = "é a password=abcdef12 b token: " + "0a" * 14 + " c"
    docs = spark.createDataFrame([(1, text, 5), (2, None, None), (3, "clean", 5)], "doc_id long, text string, n_chars long")
    rows = {r["doc_id"]: r for r in redact_secrets(spark, docs, "").collect()}
    assert rows[1]["text"] == "é a [SECRET] b [SECRET] c" and rows[1]["n_chars"] == 25
    assert rows[2]["text"] is None and rows[3] == (3, "clean", 5)


def test_odd_rows(spark, odd_docs, no_docs):
    assert redact_secrets(spark, odd_docs, "").exceptAll(odd_docs).count() == 0
    assert find_secrets(no_docs).collect() == []

"""Periodic runs against a comparison of each text with itself at every distance."""

import hashlib

import numpy as np
import pytest

from taxilens.llm.periodic_runs import find_runs, periodic_runs, summarise_runs
from taxilens.llm.words import word_hashes


def brute(words, least=12):
    found = {}
    for q in range(len(words) // 2, 0, -1):
        at = 0
        while at < len(words) - q:
            start = at
            while at < len(words) - q and words[at] == words[at + q]:
                at += 1
            if at - start >= q and at - start + q >= least:
                found[start, at - start + q] = q
            at += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def texts(seed):
    """Random words of small vocabularies with repeated parts, and texts that repeat themselves on several levels."""
    rng = np.random.default_rng(seed)
    for _ in range(150):
        words = list(rng.integers(0, rng.integers(1, 6), rng.integers(0, 120)))
        for _ in range(rng.integers(0, 4)):
            at, size = rng.integers(0, len(words) + 1), rng.integers(1, 40)
            words[at:at] = words[at : at + size] * rng.integers(1, 9)
        yield words[:400]
    a, b = [0], [0, 1]
    for _ in range(10):
        a, b = b, b + a
    yield b
    for left in range(30, 50, 3):
        for gap in ([], [0], [1], [0, 0], [2]):
            yield [0, 1] * left + gap + [0, 1] * 40
            yield ([0, 0, 1] * left + gap) * 3 + [1, 0, 0] * 30


@pytest.mark.parametrize("seed", range(4))
def test_runs_match_brute_force(seed):
    for words in texts(seed):
        hashes, _ = word_hashes([" ".join(map(str, words)).encode()])
        assert [tuple(run) for run in periodic_runs(hashes).tolist()] == brute(words), words


def test_documents_and_their_summary(spark):
    line = "buy this fine red hat now"
    rows = [(1, f"see {line}  {line}\n{line} or leave"), (2, None), (3, ""), (4, "no repeats here"), (None, "so " * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs", "2 AS collapsed")
    found = {r["doc_id"]: r for r in find_runs(docs).collect()}
    assert [tuple(run) for run in found[1]["runs"]] == [(1, 18, 6)]
    assert found[1]["collapsed"] == f"see {line} or leave"
    assert found[None]["collapsed"] == "so" and [tuple(run) for run in found[None]["runs"]] == [(0, 12, 1)]
    assert all(found[i]["runs"] == [] for i in (2, 3, 4)) and found[2]["collapsed"] == found[3]["collapsed"] == ""
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    summary = {r["doc_id"]: tuple(r)[1:] for r in summarise_runs(find_runs(docs)).collect()}
    assert summary[1] == (1, 1, 18, 6, 3000, digest("1,18,6\n"), digest(f"see {line} or leave"))
    assert summary[4] == (0, None, None, None, None, digest(""), digest("no repeats here"))


def test_odd_and_empty_tables(odd_docs, no_docs):
    assert find_runs(odd_docs).count() == odd_docs.count()
    long = summarise_runs(find_runs(odd_docs.where("doc_id = 6"))).first()
    assert (long["n_runs"], long["start"], long["length"], long["period"]) == (1, 0, 60_000, 1)
    assert summarise_runs(find_runs(no_docs)).collect() == []

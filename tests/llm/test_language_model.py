"""Scores of the word-pair model against plain counting, and the sum of its probabilities."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from taxilens.llm import count_table, language_model
from taxilens.llm.language_model import discounts, run_score_documents, score_documents, train


def plain_model(texts):
    """Probability of a word after another one, by dictionaries."""
    split = lambda text: [*(text or "").lower().split(), "</s>"]
    pairs = Counter(pair for text in texts for pair in zip(["<s>", *split(text)], split(text)))
    words = Counter(word for text in texts for word in split(text))
    before, after = defaultdict(set), defaultdict(list)
    for (first, second), times in pairs.items():
        before[second].add(first)
        after[first].append(times)
    classes = lambda counts: tuple(sum(c == k for c in counts) for k in (1, 2, 3, 4))
    off, lower_off = discounts(classes(pairs.values())), discounts(classes([len(b) for b in before.values()]))

    def lower(word):
        left = sum(lower_off[min(len(b), 3)] for b in before.values())
        own = len(before.get(word, ()))
        return (own - lower_off[min(own, 3)]) / len(pairs) + left / len(pairs) / (len(words) + 1)

    def chance(word, first):
        if first not in after:
            return lower(word)
        total, own = sum(after[first]), pairs.get((first, word), 0)
        left = sum(off[min(c, 3)] for c in after[first])
        return (own - off[min(own, 3)]) / total + left / total * lower(word)

    return words, chance, split


def made_up(seed, rows=60):
    rng = np.random.default_rng(seed)
    words = [f"w{i}" for i in range(30)]
    chances = 1 / np.arange(1, 31)
    return [" ".join(rng.choice(words, rng.integers(0, 40), p=chances / chances.sum())) for _ in range(rows)]


@pytest.mark.parametrize("part_bytes", [1 << 25, 200])
def test_scores_match_plain_counting(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(language_model, "PART_BYTES", part_bytes)
    texts = [*made_up(1), None, "", "W1 w2"]
    words, chance, split = plain_model(texts)
    model = train(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert (model.words.total, model.words.keys) == (sum(words.values()), len(words))
    for first in ("<s>", "w0", "w29", "never"):
        assert math.isclose(sum(chance(w, first) for w in [*words, "never"]), 1.0)
    asked = [*made_up(2, 20), "w1 never seen w3", None, "W0\tW1\n w2"]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string").selectExpr("*", "1 AS score")
    for row in score_documents(docs, model).collect():
        own = split(asked[row["doc_id"]])
        score = sum(math.log10(chance(w, v)) for v, w in zip(["<s>", *own], own))
        base = sum(math.log10((words[w] + 1) / (sum(words.values()) + len(words) + 1)) for w in own)
        assert (row["n_tokens"], row["n_known"]) == (len(own), sum(w in words for w in own))
        assert math.isclose(row["score"], score) and math.isclose(row["base_score"], base)
        assert math.isclose(row["perplexity"], 10 ** (-score / len(own)))


def test_counts_survive_packing():
    keys = np.sort(np.random.default_rng(0).integers(0, 2**64, 1000, dtype=np.uint64))
    counts = np.arange(1000, dtype=np.uint64)
    for found, wanted in zip(count_table._unpack(count_table._pack(keys, counts)), (keys, counts), strict=True):
        assert np.array_equal(found, wanted)


def test_held_out_texts_of_a_table(spark, sf_small):
    found = run_score_documents(spark, sf_small).toPandas()
    held_out = found[found["held_out"]]
    assert 0 < len(held_out) < len(found) and found["train_tokens"].nunique() == 1
    assert held_out["score"].sum() > held_out["base_score"].sum()
    assert np.isfinite(found["score"]).all() and isinstance(found, pd.DataFrame)


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    model = train(odd_docs)
    assert score_documents(odd_docs, model).where("score < 0").count() == odd_docs.count()
    assert score_documents(no_docs, model).collect() == []
    untrained = score_documents(odd_docs.where("doc_id = 4"), train(no_docs)).first()
    assert (untrained["n_known"], untrained["score"]) == (0, 0.0)

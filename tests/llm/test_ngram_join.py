import random

import pytest

from taxilens.llm import ngram_join
from taxilens.llm.components import components
from taxilens.llm.ngram_join import keep_one_of_each, link_near_duplicates


def brute_force(docs):
    """Shingle count and smallest connected ``doc_id`` of every text, by comparing all pairs."""
    sets = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in range(len(sets)):
        changed = False
        for a in sets:
            for b in sets:
                if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least = min(root[a], root[b])
                    changed |= root[a] != root[b]
                    root[a] = root[b] = least
        if not changed:
            break
    return {i: (len(s), root[i]) for i, s in sets.items()}


def edited_texts(seed, families=6, copies=25, words=(4, 150)):
    """Families of near copies, some just above and some just below the threshold, with a shared passage."""
    rng = random.Random(seed)
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for _ in range(families):
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(*words))]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randint(0, max(1, len(text) // 25))):
                text[rng.randrange(len(text))] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(text + (passage if rng.random() < 0.2 else [])))
    return list(enumerate([*texts, None, "", " \n", "A b", "a B", "a b c d e", texts[0]]))


@pytest.mark.parametrize(
    "tries,queries,sample,pivots", [(1000, 250, 64, 200), (7, 3, 64, 4), (1000, 250, 16, 200), (1000, 250, 64, 1), (50, 9, 64, 2)]
)
def test_matches_brute_force(spark, monkeypatch, tries, queries, sample, pivots):
    monkeypatch.setattr(ngram_join, "PIVOTS", pivots)
    monkeypatch.setattr(ngram_join, "TRIE_SETS", tries)
    monkeypatch.setattr(ngram_join, "QUERY_SETS", queries)
    monkeypatch.setattr(ngram_join, "SAMPLE", sample)
    docs = edited_texts(tries + sample + pivots)
    found = link_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_force(docs)


def test_links_grow_with_the_texts_and_join_close_groups(spark, monkeypatch):
    """Two large groups of near copies that share a phrase, and two that only their outermost texts connect."""
    monkeypatch.setattr(ngram_join, "PIVOTS", 5)
    counted, search = [], ngram_join.search_clusters

    def counting(*args, **options):
        found = ngram_join.settle(search(*args, **options))
        counted.append(found.count())
        return found

    monkeypatch.setattr(ngram_join, "search_clusters", counting)
    phrase = [f"p{i}" for i in range(12)]
    for size in (40, 160):
        counted.clear()
        group = lambda name, i: " ".join([*phrase, *(f"{name}{j}" if j != i % 110 else f"x{i}" for j in range(110))])
        texts = [group(name, i) for name in "ab" for i in range(size)]
        # The words change one by one, so each text is like the next one only.
        chain = [" ".join(f"c{j}" for j in range(i, i + 60)) for i in range(0, 60, 5)]
        docs = list(enumerate(texts + chain))
        found = link_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
        assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: c for i, (_, c) in brute_force(docs).items()}
        assert sum(counted) < 4 * len(docs)


def test_one_of_each_group_stays(spark, odd_docs, no_docs):
    kept = keep_one_of_each(spark, odd_docs, "")
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 4, 4, 6, 7, 8]
    assert link_near_duplicates(no_docs).collect() == []


def test_components_of_a_long_path(spark):
    links = spark.range(1, 60).selectExpr("id AS a", "id + 1 AS b").unionAll(spark.createDataFrame([(90, 80), (80, 80)], "a long, b long"))
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {i: 1 for i in range(2, 61)} | {90: 80}


def test_small_tables_take_few_tasks(spark):
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        links = spark.range(30).selectExpr("id as a", "id + 1 as b")
        found = components(links)
        assert found.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism < 64
        assert {(r["node"], r["component"]) for r in found.collect()} == {(node, 0) for node in range(1, 31)}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)

import numpy as np
import pytest

from taxilens.llm import embedding_graph
from taxilens.llm.embedding_graph import audit_recall, link_embeddings, roots, unit_rows


def clustered(seed, groups, size, spread=0.25):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, 16))
    return np.repeat(centres, size, axis=0) + spread * rng.normal(size=(groups * size, 16))


def as_table(spark, rows):
    return spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")


def test_one_shard_finds_every_link(spark):
    rows = np.concatenate([clustered(1, 60, 8), np.random.default_rng(2).normal(size=(600, 16))])
    near = unit_rows(rows) @ unit_rows(rows).T >= 0.9
    found = link_embeddings(as_table(spark, rows)).toPandas().sort_values("vec_id")
    assert (found["n_links"] == near.sum(axis=1) - 1).all()


def test_a_large_group_hides_no_other(spark):
    rows = np.concatenate([clustered(4, 1, 300, spread=0.02), clustered(5, 50, 4, spread=0.02)])
    near = unit_rows(rows) @ unit_rows(rows).T >= 0.9
    found = link_embeddings(as_table(spark, rows)).toPandas().sort_values("vec_id")
    assert (found["n_links"] == near.sum(axis=1) - 1).all() and (found["n_links"] > 0).all()


def test_the_audit_counts_vectors_not_links(spark):
    nodes = spark.createDataFrame(
        [(i, 1, [1.0, i / 1e6]) for i in range(30)] + [(i, 1, [-1.0, i / 1e6]) for i in range(30, 40)],
        "node long, copies long, vector array<double>",
    )
    only_large = spark.createDataFrame([(i, 29) for i in range(30)], "node long, links long")
    assert audit_recall(nodes, only_large, 0.9) == pytest.approx(0.75)


@pytest.mark.parametrize("block", [2000, 60])
def test_links_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_graph, "BLOCK", block)
    rows = clustered(3, 40, 6)
    rows = np.concatenate([rows, np.tile(rows[:1], (50, 1)), 3 * rows[1:2]])
    found = link_embeddings(as_table(spark, rows)).toPandas().sort_values("vec_id")
    near = unit_rows(rows) @ unit_rows(rows).T >= 0.9
    np.fill_diagonal(near, False)
    recall = np.minimum(found["n_links"], near.sum(axis=1)).sum() / near.sum()
    assert recall > 0.97 and (found["n_links"] <= near.sum(axis=1)).all()
    assert (found["component_id"] == roots(len(rows), *np.nonzero(near))).mean() > 0.97
    assert (found["kept"] == (found["vec_id"] == found["component_id"])).all()


def test_odd_vectors_link_with_nothing(spark):
    rows = [(1, None), (2, [0.0, 0.0]), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0])]
    rows += [(6, [1.0, 0.0]), (7, [1.0, 0.0]), (8, [2.0, 0.1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "'x' AS node", "'x' AS vector")
    found = {r["vec_id"]: tuple(r)[1:] for r in link_embeddings(table).collect()}
    assert found == {i: (0, i, True) for i in range(1, 6)} | {6: (2, 6, True), 7: (2, 6, False), 8: (2, 6, False)}
    assert link_embeddings(table.limit(0)).collect() == []
    assert link_embeddings(table.where("vec_id < 3")).count() == 2

"""Near-duplicate embeddings by exact comparison within overlapping shards.

1. Equal vectors become one node that remembers its number of copies.
2. Nodes are dealt to overlapping shards, those of their nearest centroids. A
   shard with too many nodes is cut into blocks, and each pair of blocks is a
   task of its own, so no task holds an unbounded group.
3. The two blocks of a task are compared in full, so no link between vectors
   of one shard is missed, however large or dense a group of near copies is.
4. The components that the pairs of all shards form are verified: inside each
   one, which holds all links of its members, links are counted exactly.
5. The links of a random set of vectors are compared with brute force over all
   vectors. If a vector lacks too many of its own on average, the search runs
   again with more overlap, in the end with every vector in every shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.clustering import spherical_kmeans
from taxilens.llm.components import components
from taxilens.llm.tables import settle

THRESHOLD = 0.9
#: Shards that each vector belongs to at first, and nodes per block.
OVERLAP = 4
BLOCK = 2000
#: Vectors that the centroids are fitted on, and that audit the result.
SAMPLE, AUDITED = 20_000, 1_000
WANTED_RECALL = 0.97


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    rows = np.asarray(vectors, dtype=np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def roots(size: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Smallest member of each one's component under the links ``first``-``second``."""
    root = np.arange(size)
    while True:
        before = root.copy()
        np.minimum.at(root, first, root[second])
        np.minimum.at(root, second, root[first])
        root = root[root]
        if (root == before).all():
            return root


def distinct_vectors(embeddings: DataFrame) -> DataFrame:
    """``node, copies, vector`` of the usable vectors, named by their smallest ``vec_id``."""
    value = F.col("embedding")
    usable = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = embeddings.where(value.isNotNull() & usable & F.exists(value, lambda x: x != 0))
    return vectors.groupBy(value.cast("array<double>").alias("vector")).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )


def deal_to_shards(nodes: DataFrame, centroids: np.ndarray, overlap: int) -> DataFrame:
    """``nodes`` with ``shards``, the numbers of their nearest centroids."""

    @F.pandas_udf("array<int>")
    def nearest(vectors: pd.Series) -> pd.Series:
        near = unit_rows(np.stack(vectors)) @ centroids.T
        kept = np.argsort(-near, axis=1, kind="stable")[:, :overlap]
        return pd.Series(list(np.sort(kept, axis=1).astype(np.int32)))

    return nodes.withColumn("shards", nearest("vector"))


def in_blocks(members: DataFrame, group: str) -> DataFrame:
    """``members`` once for each pair (``low``, ``high``) of its group's blocks that has their own ``block``."""
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = members.join(sizes, group).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")),
    )
    return members.withColumn("pair", F.explode(pairs)).select("*", "pair.*").drop("pair", "blocks")


def block_rows(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the rows in the task's low and high block."""
    low, high = (np.flatnonzero(group["block"] == group[side].iloc[0]) for side in ("low", "high"))
    return low, high


def search_shards(dealt: DataFrame, threshold: float) -> DataFrame:
    """``node, root`` for nodes that a shard's search connects to a smaller node of the same component."""
    members = dealt.select("node", "vector", F.explode("shards").alias("shard"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        rows, root = unit_rows(np.stack(group["vector"])), np.arange(len(group))
        low, high = block_rows(group)
        if len(low) and len(high):
            query, row = np.nonzero(rows[low] @ rows[high].T >= threshold)
            root = roots(len(group), low[query], high[row])
        node = group["node"].to_numpy()
        return pd.DataFrame({"node": node, "root": node[root]})[root != np.arange(len(root))]

    tasks = in_blocks(members, "shard").repartition("shard", "low", "high").groupBy("shard", "low", "high")
    return tasks.applyInPandas(search, "node long, root long")


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """``node, links``: copies of other nodes within range, for ``members`` (``component, node, copies, vector``)."""

    def count(group: pd.DataFrame) -> pd.DataFrame:
        rows, copies = unit_rows(np.stack(group["vector"])), group["copies"].to_numpy()
        low, high = block_rows(group)
        links = np.zeros(len(group), dtype=np.int64)
        near = rows[low] @ rows[high].T >= threshold
        if group["low"].iloc[0] == group["high"].iloc[0]:
            np.fill_diagonal(near, False)
        else:
            links[high] = copies[low] @ near
        links[low] += near @ copies[high]
        return pd.DataFrame({"node": group["node"], "links": links})

    # Without the explicit deal, the blocks of a large component would stay together in one task.
    tasks = in_blocks(members, "component").repartition("component", "low", "high").groupBy("component", "low", "high")
    return tasks.applyInPandas(count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def audit_recall(nodes: DataFrame, found: DataFrame, threshold: float, audited: int = AUDITED) -> float:
    """Part of its true links that ``found`` (``node``, ``links``) has for a node, on average over random ones.

    Every node with links counts the same, so a large group cannot hide what small ones lack.
    """
    chosen = nodes.orderBy(F.xxhash64("node"), "node").limit(audited).select("node", "copies", "vector").collect()
    if not chosen:
        return 1.0
    ids, queries = np.array([row["node"] for row in chosen]), unit_rows([row["vector"] for row in chosen])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(ids), dtype=np.int64)
        for batch in batches:
            near = queries @ unit_rows(np.stack(batch["vector"])).T >= threshold
            total += (near & (ids[:, None] != batch["node"].to_numpy())) @ batch["copies"].to_numpy()
        yield pd.DataFrame({"node": ids, "true_links": total})

    true = nodes.mapInPandas(count, "node long, true_links long").groupBy("node").agg(F.sum("true_links").alias("true"))
    part = F.least("true", F.coalesce("links", F.lit(0))) / F.col("true")
    recall = true.where(F.col("true") > 0).join(found, "node", "left").agg(F.avg(part)).first()[0]
    return 1.0 if recall is None else recall


def link_embeddings(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings`` (``vec_id``, ``embedding``).

    Vectors link if their cosine is at least ``threshold``. Vectors that are
    NULL, zero or hold a NULL or non-finite component link with nothing. The
    others must have equal lengths. Other columns are ignored; an empty table
    gives no rows.
    """
    nodes = settle(distinct_vectors(embeddings))
    count = nodes.count()
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("vector").collect() if count else []
    overlap = OVERLAP
    while True:
        shards = min(-(-count * overlap // BLOCK), -(-len(sample) // 10)) if count > BLOCK else 1
        centroids = spherical_kmeans(unit_rows([row[0] for row in sample]), shards) if sample else np.zeros((1, 1))
        if not count:
            break
        merged = components(search_shards(deal_to_shards(nodes, centroids, overlap), threshold), with_smallest=True)
        links = settle(count_links(nodes.join(merged, "node"), threshold))
        if overlap >= shards or audit_recall(nodes, links, threshold) >= WANTED_RECALL:
            break
        overlap += 2
    own = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    if not count:
        return own.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
            F.lit(True).alias("kept"),
        )
    nodes = nodes.join(links, "node", "left").join(merged, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    return own.join(nodes, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def run_link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all embeddings, whatever their labels."""
    return link_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))

"""Stationary distribution of a damped random walk over a weighted graph.

The walk is the one behind PageRank: from node i it follows an edge to j
with probability ``damping * w(i, j) / W(i)`` and jumps to any node with
probability ``(1 - damping) / N``; a node without outgoing weight jumps
uniformly. The distribution is found by power iteration, written as
DataFrame joins and aggregations:

* edges carry their transition probability; the rank vector (one row per
  node) is broadcast into them each step and summed per destination;
* a small edge table is kept in one partition, so a step plans without any
  shuffle; a larger one is partitioned by destination once;
* every ``block`` steps the vector is checkpointed to the session's
  checkpoint folder, which cuts the growing lineage, and the L1 change over
  the block decides whether to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.operators.lookup import BROADCAST_ROW_LIMIT, bounded_broadcast, rows_at_most
from taxilens.session import checkpoint_root


def transition_edges(weights: DataFrame) -> DataFrame:
    """(src, dst, p) with ``p = w(src, dst) / W(src)`` for nodes with outgoing weight."""
    out = weights.groupBy("src").agg(F.sum("w").alias("_out"))
    return weights.join(out, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))


def stationary_distribution(
    nodes: DataFrame,
    weights: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_steps: int = 1000,
    block: int = 6,
) -> DataFrame:
    """Columns ``node`` and ``share`` (summing to 1) for the damped walk.

    ``nodes`` has one column ``node``; ``weights`` has ``src``, ``dst``
    and ``w`` (positive), restricted to known nodes.

    Besides the transition edges, every node gets a zero-probability edge
    to itself (so it appears in each step's sum) and every node without
    outgoing weight an edge to a NULL destination (which collects the mass
    that jumps uniformly). A step therefore reads the previous vector once,
    and the plan of a block grows linearly.

    Raises ``RuntimeError`` when the vector has not settled after ``max_steps``.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    node_list = nodes.select("node").distinct().checkpoint()
    n = node_list.count()
    moves = transition_edges(weights)
    has_out = moves.select(F.col("src").alias("node")).distinct()
    node_type = moves.schema["dst"].dataType
    stays = node_list.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"))
    jumps = node_list.join(bounded_broadcast(has_out), "node", "left_anti").select(
        F.col("node").alias("src"), F.lit(None).cast(node_type).alias("dst"), F.lit(1.0).alias("p")
    )
    edges = moves.unionByName(stays).unionByName(jumps).checkpoint()
    edges = _one_partition(edges) if rows_at_most(edges, BROADCAST_ROW_LIMIT) else edges.repartition("dst").cache()

    rank = _one_partition(node_list.select("node", F.lit(1.0 / n).alias("share"))) if n else node_list
    steps, change = 0, 0.0 if n == 0 else float("inf")
    while change >= tolerance:
        if steps >= max_steps:
            raise RuntimeError(f"the walk has not settled after {steps} steps: it still changes by {change}")
        start = rank
        for _ in range(block):
            rank = _step(rank, edges, damping, n)
        steps += block
        rank = _one_partition(rank.checkpoint())
        change = (
            rank.alias("a")
            .join(start.alias("b"), "node")
            .agg(F.sum(F.abs(F.col("a.share") - F.col("b.share"))).alias("d"))
            .first()["d"]
        )
        start.unpersist()
    edges.unpersist()
    return rank if n else node_list.select("node", F.lit(None).cast("double").alias("share"))


def _one_partition(df: DataFrame) -> DataFrame:
    """A small table as one cached partition (its lineage is a checkpoint)."""
    return df.coalesce(1).cache()


def _step(rank: DataFrame, edges: DataFrame, damping: float, n: int) -> DataFrame:
    """One step: mass along edges, plus the uniform jump and the dangling mass.

    While the edges are one partition and the vector is broadcast into them,
    the sum per destination and the window over all rows need no exchange.
    """
    vec = rank.select(F.col("node").alias("src"), F.col("share").alias("_v"))
    vec = F.broadcast(vec) if n <= BROADCAST_ROW_LIMIT else vec
    inflow = edges.join(vec, "src").groupBy("dst").agg(F.sum(F.col("_v") * F.col("p")).alias("_in"))
    dangling_mass = F.coalesce(F.max(F.when(F.col("dst").isNull(), F.col("_in"))).over(Window.partitionBy()), F.lit(0.0))
    spread = (F.lit(1.0 - damping) + F.lit(damping) * dangling_mass) / F.lit(float(n))
    return (
        inflow.withColumn("_jump", spread)
        .where(F.col("dst").isNotNull())
        .select(F.col("dst").alias("node"), (F.lit(damping) * F.col("_in") + F.col("_jump")).alias("share"))
    )

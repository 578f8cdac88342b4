"""Least squares as aggregations.

The normal equations need only a handful of sums over the samples, so a fit is
one aggregation with map-side partial sums. ``linear_fit`` solves them for any
terms; only the sums reach the driver. For the two-tank level model, with two
unknown coefficients, the solve and the error on held-out runs are column
expressions on the one-row result, and nothing is collected.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.operators.runs import distinct_points


def tank_samples(trajectories: DataFrame, control_inputs: DataFrame) -> DataFrame:
    """One row per run and step k with both levels at k and k+1 and the inputs at k.

    Columns: run_id, split, step, x1, x2, x1_next, x2_next, pump, valve.
    Copies in either table count once; NULL levels or inputs drop the sample.
    """
    points = distinct_points(trajectories, require=("state",))
    levels = points.groupBy("run_id", "step", "split").agg(
        F.max(F.when(F.col("channel") == "x1", F.col("state"))).alias("x1"),
        F.max(F.when(F.col("channel") == "x2", F.col("state"))).alias("x2"),
    ).where(F.col("x1").isNotNull() & F.col("x2").isNotNull())
    nxt = levels.select(
        F.col("run_id").alias("_run"),
        (F.col("step") - 1).alias("_step"),
        F.col("x1").alias("x1_next"),
        F.col("x2").alias("x2_next"),
    )
    inputs = (
        control_inputs.where(F.col("pump").isNotNull() & F.col("valve").isNotNull())
        .groupBy("run_id", "step")
        .agg(F.first("pump").alias("pump"), F.first("valve").alias("valve"))
        .withColumnsRenamed({"run_id": "_crun", "step": "_cstep"})
    )
    joined = levels.join(nxt, (levels["run_id"] == nxt["_run"]) & (levels["step"] == nxt["_step"])).join(
        inputs, (levels["run_id"] == inputs["_crun"]) & (levels["step"] == inputs["_cstep"])
    )
    return joined.select("run_id", "split", "step", "x1", "x2", "x1_next", "x2_next", "pump", "valve")


def _equations(samples: DataFrame) -> DataFrame:
    """Per sample, the two equations ``y = f1 * c1 + f2 * c2`` as columns."""
    a = F.sqrt(F.greatest(F.col("x1"), F.lit(0.0)))
    b = F.sqrt(F.greatest(F.col("x2"), F.lit(0.0)))
    p, v = F.col("pump"), F.col("valve")
    return samples.select(
        "split",
        ((F.lit(1.0) - v) * p).alias("u1"),
        (-a).alias("g1"),
        (F.col("x1_next") - F.col("x1")).alias("y1"),
        (v * p).alias("u2"),
        (a - b).alias("g2"),
        (F.col("x2_next") - F.col("x2")).alias("y2"),
    )


def fit_two_tank(samples: DataFrame, train: str = "train", held_out: str = "dev") -> DataFrame:
    """Fit c1, c2 on ``train`` samples and report the RMSE on ``held_out`` samples.

    One row: c1, c2, train_samples, dev_samples, dev_rmse (over both
    residuals of every held-out sample).
    """
    eq = _equations(samples)
    u1, g1, y1, u2, g2, y2 = (F.col(c) for c in ("u1", "g1", "y1", "u2", "g2", "y2"))
    terms = {
        "a11": u1 * u1 + u2 * u2,
        "a12": u1 * g1 + u2 * g2,
        "a22": g1 * g1 + g2 * g2,
        "b1": u1 * y1 + u2 * y2,
        "b2": g1 * y1 + g2 * y2,
        "yy": y1 * y1 + y2 * y2,
    }
    aggs = []
    for tag, split in (("t", train), ("d", held_out)):
        inside = F.col("split") == F.lit(split)
        aggs.append(F.count_if(inside).alias(f"n_{tag}"))
        aggs += [F.sum(F.when(inside, e)).alias(f"{k}_{tag}") for k, e in terms.items()]
    s = eq.agg(*aggs)
    det = F.col("a11_t") * F.col("a22_t") - F.col("a12_t") * F.col("a12_t")
    c1 = F.try_divide(F.col("b1_t") * F.col("a22_t") - F.col("a12_t") * F.col("b2_t"), det)
    c2 = F.try_divide(F.col("a11_t") * F.col("b2_t") - F.col("a12_t") * F.col("b1_t"), det)
    fitted = s.select("*", c1.alias("c1"), c2.alias("c2"))
    c1, c2 = F.col("c1"), F.col("c2")
    sse = (
        F.col("yy_d")
        - F.lit(2.0) * (c1 * F.col("b1_d") + c2 * F.col("b2_d"))
        + c1 * c1 * F.col("a11_d")
        + F.lit(2.0) * c1 * c2 * F.col("a12_d")
        + c2 * c2 * F.col("a22_d")
    )
    rmse = F.sqrt(F.try_divide(F.greatest(sse, F.lit(0.0)), F.lit(2.0) * F.col("n_d")))
    return fitted.select(
        "c1",
        "c2",
        F.col("n_t").cast("long").alias("train_samples"),
        F.col("n_d").cast("long").alias("dev_samples"),
        rmse.alias("dev_rmse"),
    )


def linear_fit(
    samples: DataFrame, terms: list[Column], targets: list[Column], ridge: float = 1e-6
) -> list[list[float]] | None:
    """For each target the weights of ``terms`` with the least squared error; None without samples.

    ``ridge`` keeps the weights small where terms depend on each other, as two
    equal inputs do.
    """
    size = len(terms)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = [F.sum(terms[i] * terms[j]) for i, j in pairs] + [F.sum(term * y) for y in targets for term in terms]
    count, *found = samples.agg(F.count(F.lit(1)), *(s.alias(f"s{i}") for i, s in enumerate(sums))).first()
    if not count:
        return None
    matrix = np.zeros((size, size))
    for (i, j), value in zip(pairs, found, strict=False):
        matrix[i, j] = matrix[j, i] = value / count
    rights = np.array(found[len(pairs) :]).reshape(len(targets), size) / count
    return np.linalg.solve(matrix + ridge * np.eye(size), rights.T).T.tolist()

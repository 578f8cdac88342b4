"""Building blocks for recorded controller runs.

A run is a long table ``(run_id, split, channel, step, state, setpoint)``.
Rows equal in ``(run_id, channel, step)`` are copies; they are collapsed
with a map-side partial aggregation before any shuffle, so a group of copies
holding a large share of all rows never reaches one task whole. After that a
run has at most one point per channel and step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POINT_KEY = ["run_id", "channel", "step"]


def distinct_points(trajectories: DataFrame, require=("state", "setpoint")) -> DataFrame:
    """One row per (run_id, channel, step) among rows whose ``require`` columns are set.

    Copies are equal rows, so ``split`` can be part of the grouping key; the
    remaining buffers are fixed-width and the aggregation stays hash-based.
    """
    rows = trajectories
    for c in require:
        rows = rows.where(F.col(c).isNotNull())
    keys = POINT_KEY + (["split"] if "split" in rows.columns else [])
    keep = [c for c in ("state", "setpoint") if c in rows.columns]
    return rows.groupBy(*keys).agg(*[F.first(c).alias(c) for c in keep])


def _fold(array: str, field: str):
    """Sum of ``field`` over an array of structs, left to right from 0.0."""
    return F.aggregate(F.col(array), F.lit(0.0), lambda acc, x: acc + x[field])


def channel_stats(points: DataFrame, lower: float, upper: float, tolerance: float) -> DataFrame:
    """Per (run_id, channel, split): sums for the run means and the last point's band distances.

    ``n`` points, ``sq`` sum of squared tracking errors, ``below``/``above``
    sums of distances outside ``[lower, upper]``, and for the highest-step
    point its distances below and above ``setpoint +- tolerance``.

    A channel has at most one point per step, so its points are gathered in
    step order and summed left to right: the sums do not depend on how the
    rows were partitioned, and any engine summing in step order agrees to
    the last bit.
    """
    err = F.col("state") - F.col("setpoint")
    point = F.struct(
        F.col("step"),
        (err * err).alias("sq"),
        F.greatest(F.lit(lower) - F.col("state"), F.lit(0.0)).alias("below"),
        F.greatest(F.col("state") - F.lit(upper), F.lit(0.0)).alias("above"),
        F.col("state"),
        F.col("setpoint"),
    )
    gathered = points.groupBy("run_id", "channel", "split").agg(F.array_sort(F.collect_list(point)).alias("_pts"))
    last = F.element_at(F.col("_pts"), -1)
    stats = gathered.select(
        "run_id",
        "channel",
        "split",
        F.size("_pts").cast("long").alias("n"),
        _fold("_pts", "sq").alias("sq"),
        _fold("_pts", "below").alias("below"),
        _fold("_pts", "above").alias("above"),
        last["state"].alias("last_state"),
        last["setpoint"].alias("last_setpoint"),
    )
    return stats.withColumn(
        "end_below", F.greatest(F.col("last_setpoint") - F.lit(tolerance) - F.col("last_state"), F.lit(0.0))
    ).withColumn("end_above", F.greatest(F.col("last_state") - F.col("last_setpoint") - F.lit(tolerance), F.lit(0.0)))


def run_score_table(
    trajectories: DataFrame,
    lower: float = 0.0,
    upper: float = 1.0,
    tolerance: float = 0.01,
    tracking_weight: float = 5.0,
    penalty_weight: float = 10.0,
) -> DataFrame:
    """Per run: split, mse, below, above, end_below, end_above and score.

    ``mse``, ``below`` and ``above`` are means over all the run's points
    (both channels); ``end_below``/``end_above`` are averaged over the run's
    channels; ``score = tracking_weight * mse + penalty_weight * (below +
    above + end_below + end_above)``. A run at its setpoint throughout scores 0.
    Channel sums are combined in channel order, so results are exact
    functions of the input.
    """
    stats = channel_stats(distinct_points(trajectories), lower, upper, tolerance)
    channel = F.struct("channel", "sq", "below", "above", "end_below", "end_above")
    per_run = stats.groupBy("run_id", "split").agg(
        F.sum("n").alias("_n"), F.array_sort(F.collect_list(channel)).alias("_ch")
    )
    per_run = per_run.select(
        "run_id",
        "split",
        (_fold("_ch", "sq") / F.col("_n")).alias("mse"),
        (_fold("_ch", "below") / F.col("_n")).alias("below"),
        (_fold("_ch", "above") / F.col("_n")).alias("above"),
        (_fold("_ch", "end_below") / F.size("_ch")).alias("end_below"),
        (_fold("_ch", "end_above") / F.size("_ch")).alias("end_above"),
    )
    penalty = F.col("below") + F.col("above") + F.col("end_below") + F.col("end_above")
    return per_run.withColumn("score", F.lit(tracking_weight) * F.col("mse") + F.lit(penalty_weight) * penalty)

"""A control policy for the two tanks, learned from recorded runs.

Both commands are quadratic functions of the levels and their setpoints,
fitted by least squares. The fit needs only sums over the training samples, so
it is one aggregation however many runs there are; the policy itself is a
column expression.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.operators.regression import linear_fit
from taxilens.operators.runs import distinct_points
from taxilens.sources import TableFolder

INPUTS = ("x1", "x2", "setpoint1", "setpoint2")


def command_samples(trajectories: DataFrame, control_inputs: DataFrame) -> DataFrame:
    """One row per run and step with both levels, their setpoints and both commands; incomplete steps are left out.

    Copies in either table count once.
    """
    points = distinct_points(trajectories, require=("state",))
    of = lambda channel, name: F.max(F.when(F.col("channel") == channel, F.col(name)))
    levels = points.groupBy("run_id", "step", "split").agg(
        of("x1", "state").alias("x1"), of("x2", "state").alias("x2"),
        of("x1", "setpoint").alias("setpoint1"), of("x2", "setpoint").alias("setpoint2"),
    )
    inputs = control_inputs.groupBy("run_id", "step").agg(F.first("pump").alias("pump"), F.first("valve").alias("valve"))
    return levels.join(inputs, ["run_id", "step"]).dropna(subset=[*INPUTS, "pump", "valve"])


def quadratic_terms() -> list[Column]:
    """1, the inputs, and their products."""
    columns = [F.lit(1.0), *map(F.col, INPUTS)]
    return [a * b for a, b in combinations_with_replacement(columns, 2)]


def learn_control_policy(samples: DataFrame, train: str = "train") -> tuple[Column, Column] | None:
    """The pump and valve command as column expressions within [0, 1]; None without training samples."""
    fitted = linear_fit(samples.where(F.col("split") == train), quadratic_terms(), [F.col("pump"), F.col("valve")])
    if fitted is None:
        return None

    def command(weights: list[float]) -> Column:
        total = sum((F.lit(w) * term for w, term in zip(weights, quadratic_terms(), strict=True)), F.lit(0.0))
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), total))

    pump, valve = map(command, fitted)
    return pump, valve


def compare_policy(trajectories: DataFrame, control_inputs: DataFrame, train: str = "train", held_out: str = "dev") -> DataFrame:
    """Recorded and learned commands at every complete step of the ``held_out`` runs; no rows without training samples."""
    samples = command_samples(trajectories, control_inputs)
    policy = learn_control_policy(samples, train)
    pump, valve = policy or (F.lit(None).cast("double"), F.lit(None).cast("double"))
    rows = samples.where((F.col("split") == held_out) & F.lit(policy is not None))
    return rows.select("run_id", "step", "pump", "valve", pump.alias("policy_pump"), valve.alias("policy_valve"))


def run_learn_control_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableFolder(spark, data_dir)
    return compare_policy(tables.trajectories(), tables.control_inputs())

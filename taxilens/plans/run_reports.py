"""Scores of recorded runs of a two-tank level controller.

Each run is scored against its setpoint and the admissible band 0 to 1:
tracking error, mean shortfall and excess outside the band, the distance of
each tank's last level from ``setpoint +- tolerance``, and a weighted score.
Further reports look at when levels settle, how often each step violates
the band, control inputs out of range, incomplete runs, and a least-squares
fit of the tank model.

Every report starts by collapsing copies per (run, channel, step) with a
map-side partial aggregation; runs are bounded in size, so later per-run
aggregations never meet an oversized group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.operators.ranking import top_k
from taxilens.operators.regression import fit_two_tank, tank_samples
from taxilens.operators.runs import distinct_points, run_score_table
from taxilens.sources import TableFolder

# DuckDB statement for the per-run score table; the reports below select from it.
RUN_SCORES_SQL = """
WITH p AS (
  SELECT DISTINCT run_id, split, channel, step, state, setpoint FROM trajectories
  WHERE state IS NOT NULL AND setpoint IS NOT NULL
), c AS (
  SELECT run_id, channel, split, count(*) AS n,
         list_reduce(list((state - setpoint) * (state - setpoint) ORDER BY step), lambda a, b: a + b) AS sq,
         list_reduce(list(greatest(0 - state, 0) ORDER BY step), lambda a, b: a + b) AS below,
         list_reduce(list(greatest(state - 1, 0) ORDER BY step), lambda a, b: a + b) AS above,
         arg_max(state, step) AS ls, arg_max(setpoint, step) AS lsp
  FROM p GROUP BY run_id, channel, split
), r AS (
  SELECT run_id, split,
         list_reduce(list(sq ORDER BY channel), lambda a, b: a + b) / sum(n) AS mse,
         list_reduce(list(below ORDER BY channel), lambda a, b: a + b) / sum(n) AS below,
         list_reduce(list(above ORDER BY channel), lambda a, b: a + b) / sum(n) AS above,
         list_reduce(list(greatest(lsp - 0.01 - ls, 0) ORDER BY channel), lambda a, b: a + b) / count(*) AS end_below,
         list_reduce(list(greatest(ls - lsp - 0.01, 0) ORDER BY channel), lambda a, b: a + b) / count(*) AS end_above
  FROM c GROUP BY run_id, split
), scores AS (
  SELECT run_id, split, mse, below, above, end_below, end_above,
         5 * mse + 10 * (below + above + end_below + end_above) AS score
  FROM r
)
"""


def tracking_error(trajectories: DataFrame) -> DataFrame:
    """Per run, the mean squared distance between levels and setpoint."""
    return run_score_table(trajectories).select("run_id", "mse")


TRACKING_ERROR_SQL = RUN_SCORES_SQL + "SELECT run_id, mse FROM scores"


def run_tracking_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking_error(TableFolder(spark, data_dir).trajectories())


def bound_violations(trajectories: DataFrame, lower: float = 0.0, upper: float = 1.0) -> DataFrame:
    """Per run, mean shortfall below ``lower`` and mean excess above ``upper``."""
    return run_score_table(trajectories, lower=lower, upper=upper).select("run_id", "below", "above")


BOUND_VIOLATIONS_SQL = RUN_SCORES_SQL + "SELECT run_id, below, above FROM scores"


def run_bound_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return bound_violations(TableFolder(spark, data_dir).trajectories(), 0.0, 1.0)


def terminal_band_violations(trajectories: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per run, the last level's distance outside ``setpoint +- tolerance``, averaged over tanks."""
    return run_score_table(trajectories, tolerance=tolerance).select("run_id", "end_below", "end_above")


TERMINAL_BAND_VIOLATIONS_SQL = RUN_SCORES_SQL + "SELECT run_id, end_below, end_above FROM scores"


def run_terminal_band_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return terminal_band_violations(TableFolder(spark, data_dir).trajectories(), 0.01)


def penalty_score(trajectories: DataFrame, tracking_weight: float = 5.0, penalty_weight: float = 10.0) -> DataFrame:
    """Per run, ``tracking_weight * mse + penalty_weight * (all violations)``."""
    return run_score_table(trajectories, tracking_weight=tracking_weight, penalty_weight=penalty_weight).select(
        "run_id", "score"
    )


PENALTY_SCORE_SQL = RUN_SCORES_SQL + "SELECT run_id, score FROM scores"


def run_penalty_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return penalty_score(TableFolder(spark, data_dir).trajectories())


def score_by_split(trajectories: DataFrame) -> DataFrame:
    """Runs, mean and worst score per split (training, development)."""
    return (
        run_score_table(trajectories)
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("runs"), F.avg("score").alias("avg_score"), F.max("score").alias("max_score"))
    )


SCORE_BY_SPLIT_SQL = (
    RUN_SCORES_SQL + "SELECT split, count(*) AS runs, avg(score) AS avg_score, max(score) AS max_score "
    "FROM scores GROUP BY split"
)


def run_score_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_by_split(TableFolder(spark, data_dir).trajectories())


def worst_runs(trajectories: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` runs with the highest score (ties: lower run id), numbered from 1."""
    order = [F.col("score").desc(), F.col("run_id").asc()]
    top = top_k(run_score_table(trajectories), order, n)
    ranked = top.withColumn("rn", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rn", "run_id", "split", "score").orderBy("rn")


WORST_RUNS_SQL = (
    RUN_SCORES_SQL
    + "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY score DESC, run_id) AS INTEGER) AS rn, "
    "run_id, split, score FROM scores) WHERE rn <= 10 ORDER BY rn"
)


def run_worst_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return worst_runs(TableFolder(spark, data_dir).trajectories(), n=10)


def settling_step(trajectories: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per run and tank, the first step from which the level stays within
    ``setpoint +- tolerance``; NULL when the last point is outside the band.

    Steps without a point are ignored.
    """
    points = distinct_points(trajectories)
    bad = F.abs(F.col("state") - F.col("setpoint")) > F.lit(tolerance)
    w = Window.partitionBy("run_id", "channel")
    marked = points.withColumn("_last_bad", F.max(F.when(bad, F.col("step"))).over(w))
    return marked.groupBy("run_id", "channel").agg(
        F.min(F.when(F.col("step") > F.coalesce(F.col("_last_bad"), F.lit(-1)), F.col("step"))).alias("settling_step")
    )


SETTLING_STEP_SQL = """
WITH p AS (
  SELECT DISTINCT run_id, channel, step, state, setpoint FROM trajectories
  WHERE state IS NOT NULL AND setpoint IS NOT NULL
), b AS (
  SELECT *, max(CASE WHEN abs(state - setpoint) > 0.01 THEN step END) OVER (PARTITION BY run_id, channel) AS last_bad
  FROM p
)
SELECT run_id, channel, CAST(min(step) FILTER (WHERE step > coalesce(last_bad, -1)) AS INTEGER) AS settling_step
FROM b GROUP BY run_id, channel
"""


def run_settling_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return settling_step(TableFolder(spark, data_dir).trajectories(), 0.01)


def violation_rate_by_step(trajectories: DataFrame, lower: float = 0.0, upper: float = 1.0) -> DataFrame:
    """For each tank and step, the share of runs whose level is outside ``[lower, upper]``."""
    points = distinct_points(trajectories, require=("state",))
    outside = (F.col("state") < F.lit(lower)) | (F.col("state") > F.lit(upper))
    agg = points.groupBy("channel", "step").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(outside).alias("violations")
    )
    return agg.withColumn("rate", F.col("violations") / F.col("runs"))


VIOLATION_RATE_BY_STEP_SQL = """
WITH p AS (SELECT DISTINCT run_id, channel, step, state FROM trajectories WHERE state IS NOT NULL)
SELECT channel, step, count(*) AS runs, count(*) FILTER (WHERE state < 0 OR state > 1) AS violations,
       CAST(count(*) FILTER (WHERE state < 0 OR state > 1) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS rate
FROM p GROUP BY channel, step
"""


def run_violation_rate_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return violation_rate_by_step(TableFolder(spark, data_dir).trajectories())


def control_bound_violations(control_inputs: DataFrame, lower: float = 0.0, upper: float = 1.0) -> DataFrame:
    """Per run: control steps, steps out of ``[lower, upper]``, steps with a
    missing input, and the largest distance outside the range (0 if none)."""
    steps = control_inputs.groupBy("run_id", "step").agg(F.first("pump").alias("pump"), F.first("valve").alias("valve"))

    def outside(c):
        return F.col(c).isNotNull() & ((F.col(c) < F.lit(lower)) | (F.col(c) > F.lit(upper)))

    def excess(c):
        return F.greatest(F.col(c) - F.lit(upper), F.lit(lower) - F.col(c), F.lit(0.0))

    return steps.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if(outside("pump") | outside("valve")).alias("out_of_bounds"),
        F.count_if(F.col("pump").isNull() | F.col("valve").isNull()).alias("null_inputs"),
        F.coalesce(F.max(F.greatest(excess("pump"), excess("valve"))), F.lit(0.0)).alias("max_excess"),
    )


CONTROL_BOUND_VIOLATIONS_SQL = """
WITH c AS (SELECT DISTINCT run_id, step, pump, valve FROM control_inputs)
SELECT run_id, count(*) AS steps,
       count(*) FILTER (WHERE (pump IS NOT NULL AND (pump < 0 OR pump > 1))
                           OR (valve IS NOT NULL AND (valve < 0 OR valve > 1))) AS out_of_bounds,
       count(*) FILTER (WHERE pump IS NULL OR valve IS NULL) AS null_inputs,
       coalesce(max(greatest(greatest(pump - 1, 0 - pump, 0), greatest(valve - 1, 0 - valve, 0))), 0) AS max_excess
FROM c GROUP BY run_id
"""


def run_control_bound_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return control_bound_violations(TableFolder(spark, data_dir).control_inputs())


def trajectory_gaps(trajectories: DataFrame, channels=("x1", "x2"), last_step: int = 50) -> DataFrame:
    """Runs missing level points, with the number missing and the run's last step.

    A complete run has a level for every channel at every step 0 to
    ``last_step``. A point is present when some row for it has a level.
    """
    expected = len(channels) * (last_step + 1)
    per_point = trajectories.groupBy("run_id", "channel", "step").agg(
        F.max(F.col("state").isNotNull()).alias("present")
    )
    counted = F.col("present") & F.col("channel").isin(*channels) & F.col("step").between(0, last_step)
    per_run = per_point.groupBy("run_id").agg(
        (F.lit(expected) - F.count_if(counted)).alias("missing_points"), F.max("step").alias("last_step")
    )
    return per_run.where(F.col("missing_points") > 0)


TRAJECTORY_GAPS_SQL = """
WITH k AS (
  SELECT run_id, channel, step, bool_or(state IS NOT NULL) AS present FROM trajectories GROUP BY 1, 2, 3
), r AS (
  SELECT run_id, 102 - count(*) FILTER (WHERE present AND channel IN ('x1', 'x2') AND step BETWEEN 0 AND 50)
           AS missing_points,
         CAST(max(step) AS INTEGER) AS last_step
  FROM k GROUP BY run_id
)
SELECT * FROM r WHERE missing_points > 0
"""


def run_trajectory_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return trajectory_gaps(TableFolder(spark, data_dir).trajectories())


def fit_tank_dynamics(trajectories: DataFrame, control_inputs: DataFrame) -> DataFrame:
    """Fit the tank model's two coefficients on training runs; RMSE on development runs."""
    return fit_two_tank(tank_samples(trajectories, control_inputs), "train", "dev")


def run_fit_tank_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableFolder(spark, data_dir)
    return fit_tank_dynamics(t.trajectories(), t.control_inputs())


def run_scores(trajectories: DataFrame) -> DataFrame:
    """The full per-run score table (as kept by the score table merge)."""
    return run_score_table(trajectories).select(
        "run_id", "split", "mse", "below", "above", "end_below", "end_above", "score"
    )



def merge_run_scores(spark: SparkSession, table_path: str, trajectories: DataFrame) -> DataFrame:
    """Score the runs in ``trajectories`` and merge them into the score table.

    New runs are inserted and runs scored before are replaced, so the table
    holds one row per run with its latest score whatever the number or order
    of batches. Rerunning a batch leaves the rows unchanged. One writer at a
    time.
    """
    from taxilens.operators.keyed_table import KeyedTable

    return KeyedTable(spark, table_path, "run_id").merge(run_scores(trajectories))


def score_drift_by_setpoint(trajectories: DataFrame) -> DataFrame:
    """Runs and their mean score per tenth of the target level.

    A run's target is its largest setpoint, so a controller that degrades at
    high targets shows in the upper bands.
    """
    points = trajectories.where(F.col("state").isNotNull() & F.col("setpoint").isNotNull())
    targets = points.groupBy("run_id").agg(F.floor(F.max("setpoint") * 10).cast("int").alias("band"))
    return run_score_table(trajectories).join(targets, "run_id").groupBy("band").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("score").alias("avg_score")
    )


SCORE_DRIFT_BY_SETPOINT_SQL = (
    RUN_SCORES_SQL + "SELECT CAST(floor(10 * target) AS INTEGER) AS band, count(*) AS runs, avg(score) AS avg_score "
    "FROM scores JOIN (SELECT run_id, max(setpoint) AS target FROM p GROUP BY run_id) USING (run_id) GROUP BY band"
)


def run_score_drift_by_setpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_drift_by_setpoint(TableFolder(spark, data_dir).trajectories())


# ---------------------------------------------------------------------------
# Commands in force, and lasting violations


def levels_with_inputs(trajectories: DataFrame, control_inputs: DataFrame) -> DataFrame:
    """Every recorded level with the last pump and valve command of its run, up to and including its step.

    The two commands are found independently; a NULL is no new command. Levels
    and commands of a run are put in one order by step, commands first, and
    the last command is carried along; a run has few steps, so this needs no
    range join. Copies count once. Runs without commands keep their levels.
    """
    points = distinct_points(trajectories, require=())
    commands = control_inputs.groupBy("run_id", "step").agg(F.first("pump").alias("pump"), F.first("valve").alias("valve"))
    given = lambda name: F.when(F.col(name).isNotNull(), F.struct(name, "step")).alias(f"{name}_command")
    both = points.withColumn("is_level", F.lit(True)).unionByName(
        commands.select("run_id", "step", given("pump"), given("valve"), F.lit(False).alias("is_level")), allowMissingColumns=True
    )
    so_far = Window.partitionBy("run_id").orderBy("step", "is_level").rowsBetween(Window.unboundedPreceding, 0)
    for name in ("pump", "valve"):
        both = both.withColumn(f"{name}_command", F.last(f"{name}_command", ignorenulls=True).over(so_far))
    return both.where("is_level").select(
        "run_id", "channel", "step", "split", "state", "setpoint",
        "pump_command.pump", F.col("pump_command.step").alias("pump_step"),
        "valve_command.valve", F.col("valve_command.step").alias("valve_step"),
    )


LEVELS_WITH_INPUTS_SQL = """
WITH t AS (SELECT DISTINCT run_id, channel, step, split, state, setpoint FROM trajectories),
p AS (SELECT DISTINCT run_id, step, pump FROM control_inputs WHERE pump IS NOT NULL),
v AS (SELECT DISTINCT run_id, step, valve FROM control_inputs WHERE valve IS NOT NULL)
SELECT t.*, p.pump, p.step AS pump_step, v.valve, v.step AS valve_step
FROM t ASOF LEFT JOIN p ON t.run_id = p.run_id AND t.step >= p.step
ASOF LEFT JOIN v ON t.run_id = v.run_id AND t.step >= v.step
"""


def run_levels_with_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableFolder(spark, data_dir)
    return levels_with_inputs(t.trajectories(), t.control_inputs())


def longest_bound_violation(trajectories: DataFrame, lower: float = 0.0, upper: float = 1.0) -> DataFrame:
    """Per run and tank, the longest stretch of consecutive steps with the level outside its bounds.

    ``longest`` steps from ``first_step`` on (the earliest such stretch), with
    the largest distance from the bounds in it. A level within the bounds, a
    NULL or a missing step ends a stretch. Tanks without any level are left out.
    """
    excess = F.greatest(F.lit(lower) - F.col("state"), F.col("state") - F.lit(upper), F.lit(0.0))
    points = distinct_points(trajectories, require=("state",)).withColumn("excess", excess)
    # Steps that follow each other keep their distance to their place among the violations.
    place = F.row_number().over(Window.partitionBy("run_id", "channel", F.col("excess") > 0).orderBy("step"))
    stretches = points.withColumn("stretch", F.when(F.col("excess") > 0, F.col("step") - place)).groupBy(
        "run_id", "channel", "stretch"
    ).agg(F.count(F.lit(1)).alias("steps"), F.min("step").alias("first_step"), F.max("excess").alias("max_excess"))
    outside = F.col("stretch").isNotNull()
    longest = F.max_by(
        F.struct("steps", "first_step", "max_excess"), F.when(outside, F.struct("steps", -F.col("first_step")))
    )
    return stretches.groupBy("run_id", "channel").agg(longest.alias("worst")).select(
        "run_id", "channel", F.coalesce("worst.steps", F.lit(0)).alias("longest"), "worst.first_step",
        F.coalesce("worst.max_excess", F.lit(0.0)).alias("max_excess"),
    )


LONGEST_BOUND_VIOLATION_SQL = """
WITH t AS (SELECT DISTINCT run_id, channel, step, state FROM trajectories WHERE state IS NOT NULL),
bad AS (SELECT *, greatest(-state, state - 1) AS excess,
          step - row_number() OVER (PARTITION BY run_id, channel ORDER BY step) AS stretch FROM t WHERE state < 0 OR state > 1),
s AS (SELECT run_id, channel, stretch, count(*) AS longest, min(step) AS first_step, max(excess) AS max_excess FROM bad GROUP BY ALL),
w AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY run_id, channel ORDER BY longest DESC, first_step) = 1)
SELECT run_id, channel, coalesce(longest, 0) AS longest, first_step, coalesce(max_excess, 0) AS max_excess
FROM (SELECT DISTINCT run_id, channel FROM t) LEFT JOIN w USING (run_id, channel)
"""


def run_longest_bound_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_bound_violation(TableFolder(spark, data_dir).trajectories())

"""Queries without an exact SQL statement, checked against brute force."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from taxilens.operators.graph import stationary_distribution
from taxilens.plans import run_reports, trip_aggregates
from tests.oracle import duck


def test_distinct_routes_within_five_percent(spark, sf_mid):
    got = {(r["year"], r["month"]): r["routes"] for r in trip_aggregates.run_approx_distinct_routes_by_month(spark, sf_mid).collect()}
    exact = duck(
        """SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) y, CAST(month(tpep_pickup_datetime) AS INTEGER) m,
                  count(DISTINCT (PULocationID, DOLocationID)) n
           FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
             AND DOLocationID IS NOT NULL GROUP BY 1, 2""",
        sf_mid,
    )
    want = {(int(r.y), int(r.m)): int(r.n) for r in exact.itertuples()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_fare_quantiles_within_one_percent_of_rank(spark, sf_mid):
    got = trip_aggregates.run_approx_fare_quantiles_by_borough(spark, sf_mid).collect()
    fares = duck(
        """SELECT z.Borough b, t.fare_amount f FROM taxi_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
           WHERE t.fare_amount IS NOT NULL""",
        sf_mid,
    )
    for row in got:
        values = np.sort(fares[fares.b == row["borough"]].f.to_numpy())
        n = len(values)
        assert row["fares"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            lo = np.searchsorted(values, row[name], side="left") + 1
            hi = np.searchsorted(values, row[name], side="right")
            assert lo <= hi, "returned value is not a fare of the borough"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (row["borough"], name)


def test_tank_fit_matches_least_squares(spark, sf_mid):
    got = run_reports.run_fit_tank_dynamics(spark, sf_mid).first()
    samples = duck(
        """WITH p AS (SELECT DISTINCT run_id, split, channel, step, state FROM trajectories WHERE state IS NOT NULL),
           l AS (SELECT run_id, step, any_value(split) split, max(state) FILTER (WHERE channel = 'x1') x1,
                        max(state) FILTER (WHERE channel = 'x2') x2 FROM p GROUP BY 1, 2),
           c AS (SELECT DISTINCT run_id, step, pump, valve FROM control_inputs WHERE pump IS NOT NULL AND valve IS NOT NULL)
           SELECT a.split, a.x1, a.x2, b.x1 x1n, b.x2 x2n, c.pump, c.valve
           FROM l a JOIN l b ON a.run_id = b.run_id AND b.step = a.step + 1
           JOIN c ON c.run_id = a.run_id AND c.step = a.step
           WHERE a.x1 IS NOT NULL AND a.x2 IS NOT NULL AND b.x1 IS NOT NULL AND b.x2 IS NOT NULL""",
        sf_mid,
    )

    def design(df):
        a = np.sqrt(np.maximum(df.x1, 0))
        b = np.sqrt(np.maximum(df.x2, 0))
        rows1 = np.column_stack([(1 - df.valve) * df.pump, -a])
        rows2 = np.column_stack([df.valve * df.pump, a - b])
        return np.vstack([rows1, rows2]), np.concatenate([df.x1n - df.x1, df.x2n - df.x2])

    train, dev = samples[samples.split == "train"], samples[samples.split == "dev"]
    X, y = design(train)
    coef = np.linalg.lstsq(X, y, rcond=None)[0]
    Xd, yd = design(dev)
    rmse = float(np.sqrt(np.mean((yd - Xd @ coef) ** 2)))
    assert got["train_samples"] == len(train) and got["dev_samples"] == len(dev)
    assert math.isclose(got["c1"], coef[0], rel_tol=1e-6) and math.isclose(got["c2"], coef[1], rel_tol=1e-6)
    assert math.isclose(got["dev_rmse"], rmse, rel_tol=1e-6)


def _exact_stationary(n_nodes, edges, damping=0.85):
    W = np.zeros((n_nodes, n_nodes))
    for s, t, w in edges:
        W[s, t] += w
    P = np.zeros_like(W)
    for i in range(n_nodes):
        P[i] = damping * W[i] / W[i].sum() + (1 - damping) / n_nodes if W[i].sum() > 0 else 1.0 / n_nodes
    A = P.T - np.eye(n_nodes)
    A[-1] = 1.0
    b = np.zeros(n_nodes)
    b[-1] = 1.0
    return np.linalg.solve(A, b)


def test_stationary_distribution_small_graph(spark):
    # Node 3 has no outgoing weight; node 4 has no edges at all.
    edges = [(0, 1, 2.0), (1, 2, 1.0), (2, 0, 1.0), (2, 3, 3.0), (0, 0, 1.0)]
    nodes = spark.range(5).select(F.col("id").alias("node"))
    weights = spark.createDataFrame(edges, "src long, dst long, w double")
    got = {r["node"]: r["share"] for r in stationary_distribution(nodes, weights).collect()}
    want = _exact_stationary(5, edges)
    assert all(math.isclose(got[i], want[i], rel_tol=1e-9) for i in range(5))


def test_zone_flow_share_matches_exact_solution(spark, sf_small):
    got = {r["location_id"]: r["share"] for r in trip_aggregates.run_zone_flow_stationary_share(spark, sf_small).collect()}
    ids = sorted(duck("SELECT LocationID FROM taxi_zones", sf_small).LocationID.tolist())
    index = {v: i for i, v in enumerate(ids)}
    flows = duck(
        """SELECT PULocationID s, DOLocationID t, count(*) c FROM taxi_trips
           WHERE PULocationID IN (SELECT LocationID FROM taxi_zones) AND DOLocationID IN (SELECT LocationID FROM taxi_zones)
           GROUP BY 1, 2""",
        sf_small,
    )
    want = _exact_stationary(len(ids), [(index[s], index[t], c) for s, t, c in flows.itertuples(index=False)])
    assert set(got) == set(ids)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-12)
    assert all(math.isclose(got[v], want[index[v]], rel_tol=1e-8) for v in ids)

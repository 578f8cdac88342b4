"""Property tests of the core expressions on random inputs."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from taxilens.functions import sorted_pair
from taxilens.operators.quantiles import lower_median_by_group

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(pairs=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 300)), st.one_of(st.none(), st.integers(0, 300))), min_size=1, max_size=20))
def test_sorted_pair_ignores_direction(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    forward = [r[0] for r in df.select(sorted_pair("a", "b")).collect()]
    backward = [r[0] for r in df.select(sorted_pair("b", "a")).collect()]
    assert forward == backward
    for (a, b), got in zip(pairs, forward):
        known = sorted(v for v in (a, b) if v is not None)
        assert got == known + [None] * (2 - len(known))


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 4), st.integers(-50, 50).map(float)), min_size=1, max_size=60))
def test_lower_median_matches_sorting(spark, rows):
    df = spark.createDataFrame(rows, "g long, v double")
    got = {r["g"]: (r["n"], r["median"]) for r in lower_median_by_group(df, "g", "v").collect()}
    for g in {g for g, _ in rows}:
        values = sorted(v for k, v in rows if k == g)
        assert got[g] == (len(values), values[math.ceil(len(values) / 2) - 1])

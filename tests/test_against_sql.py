"""Every library query equals its DuckDB statement on the test tables."""

from __future__ import annotations

import os

import pytest

from tests.catalog import SQL_CHECKED
from tests.conftest import data_root
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name,job,sql,ordered", SQL_CHECKED, ids=[c[0] for c in SQL_CHECKED])
def test_matches_sql_mid(spark, sf_mid, name, job, sql, ordered):
    assert_same_rows(job(spark, sf_mid), sql, sf_mid, ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", SQL_CHECKED, ids=[c[0] for c in SQL_CHECKED])
def test_matches_sql_odd(spark, name, job, sql, ordered):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same_rows(job(spark, odd), sql, odd, ordered=ordered)

"""Sorting, top-n per group and arg-max with ties.

Per-group limits are written as a rank filter with a literal bound, which
Spark plans as ``WindowGroupLimit``: each task trims its rows to the top n
per group before the shuffle, so a group holding a large share of all rows
never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    if cols is None:
        return []
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def row_number_in_group(df: DataFrame, group_by, order_by, name: str = "rn") -> DataFrame:
    """Number each group's rows from 1 in the given order (ties broken by order_by)."""
    w = Window.partitionBy(*_cols(group_by)).orderBy(*_cols(order_by))
    return df.withColumn(name, F.row_number().over(w))


def top_n_per_group(df: DataFrame, group_by, order_by, n: int, name: str = "rn") -> DataFrame:
    """At most ``n`` rows per group, numbered ``1..n`` in ``name``."""
    return row_number_in_group(df, group_by, order_by, name).where(F.col(name) <= F.lit(n))


def rows_at_group_max(df: DataFrame, group_by, value: str, name: str = "group_max") -> DataFrame:
    """Every row whose ``value`` equals the maximum of its group, ties kept.

    Rows with a NULL ``value`` never qualify. The group maximum is added as
    ``name``. Planned as ``rank() = 1`` with a group limit, so each task keeps
    only its local ties before the shuffle.
    """
    rows = df.where(F.col(value).isNotNull())
    w = Window.partitionBy(*_cols(group_by)).orderBy(F.col(value).desc())
    ranked = rows.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == F.lit(1))
    return ranked.drop("_rank").withColumn(name, F.col(value))


def top_k(df: DataFrame, order_by, k: int) -> DataFrame:
    """First ``k`` rows of a global sort, planned as ``TakeOrderedAndProject``."""
    return df.orderBy(*_cols(order_by)).limit(k)


def sort_rows(df: DataFrame, order_by) -> DataFrame:
    """A global sort (range shuffle)."""
    return df.orderBy(*_cols(order_by))


def preview_rows(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a total order: all columns ascending, NULLs first."""
    cols = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)

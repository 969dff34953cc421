"""Joins that handle key skew on the larger side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tramlake.runtime import is_small


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``summary`` that was aggregated on the join key, splitting hot keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    An aggregate on the join key does not, because the join reuses its partitioning, so all rows
    of a hot key would end up in one task. Rebalancing the summary prevents that reuse.
    """
    return rows.join(summary if is_small(rows) else summary.hint("rebalance"), on, how)

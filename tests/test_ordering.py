"""Tests that the helpers for very large groups match standard window functions and percentiles."""

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, expr

from tests.builders import make_dataframe
from tests.compare import assert_same_rows
from tramlake.operators.ordering import (
    with_distributed_row_number,
    with_preceding_max,
    with_previous,
)
from tramlake.operators.quantiles import summarize_histogram


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with about half its rows in group 0 and duplicate, unevenly spaced positions."""
    return spark.range(3000).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 7) AS key",
        "bigint(pow(id DIV 4, 5)) AS position",
        "hash(id) AS value",
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_distributed_row_number_matches_window_function(spark, skewed, keys):
    df = skewed.withColumn("key", expr("nullif(key, 3)"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = with_distributed_row_number(df, keys, [desc("value"), "id"], "n")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    window_expr = f"row_number() OVER ({'PARTITION BY key' if keys else ''} ORDER BY value DESC, id)"
    assert_same_rows(actual, df.selectExpr("*", window_expr))


@pytest.mark.parametrize("block_size", [1, 40])
def test_with_previous_matches_lag_across_blocks(skewed, block_size):
    window_expr = "lag(value) OVER (PARTITION BY key ORDER BY id)"
    actual = with_previous(
        skewed, ["key"], ["id"], expr(f"id DIV {block_size}"), "value", "last"
    )
    assert_same_rows(actual, skewed.selectExpr("*", window_expr))


def test_preceding_max_spans_blocks_and_excludes_ties(skewed):
    window_expr = """max(value) OVER (PARTITION BY key ORDER BY position
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    actual = with_preceding_max(skewed, ["key"], "position", "value", "greatest")
    assert_same_rows(actual, skewed.selectExpr("*", window_expr))


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@example([[1.0], [1.0, 1.0, 7.0, 7.0], [0.1, 0.2, 0.3], [*map(float, range(11))]])
@given(
    st.lists(
        st.lists(st.floats(-50, 50, width=16), min_size=1), min_size=20, max_size=40
    )
)
def test_bucketed_percentiles_are_exact(spark, groups):
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    df = make_dataframe(spark, {"key": "int", "value": "double"}, rows)
    expected = [
        (
            key,
            len(values),
            float(np.mean(values)),
            *np.quantile(values, [0.5, 0.9]).tolist(),
        )
        for key, values in enumerate(groups)
    ]
    histogram = df.groupBy("key", "value").count()
    actual = summarize_histogram(
        histogram, ["key"], "value", 2, {"median": 0.5, "high": 0.9}
    )
    assert_same_rows(actual, expected)

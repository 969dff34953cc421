"""Skew-tolerant operations on ordered groups.

A window function processes a whole group in one task, which stalls the job when the data is
skewed toward one vehicle, route or shape. These helpers either pre-aggregate before the shuffle,
or split each group into blocks and exchange only per-block summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tramlake.runtime import SHUFFLE_PARTITIONS_SETTING, is_small, materialize

# More blocks would make the quantile sketch too large to merge cheaply.
_MAX_BLOCKS = 8192


def _select_row_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    columns = df.columns
    values_sql = ", ".join(name for name in columns if name not in keys)
    selected_row = expr(
        f"{agg_func}(struct({values_sql}), struct({', '.join(order)})) AS chosen"
    )
    output_columns = (name if name in keys else f"chosen.{name}" for name in columns)
    return df.groupBy(*keys).agg(selected_row).selectExpr(*output_columns)


def last_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row of each group by ``order``. Each task shuffles one row per group."""
    return _select_row_per_group(df, keys, order, "max_by")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group by ``order``. Each task shuffles one row per group."""
    return _select_row_per_group(df, keys, order, "min_by")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    bounded_by: DataFrame,
) -> DataFrame:
    """Add a 1-based row number within each group as column ``name``.

    ``bounded_by`` is a table with at least as many rows as the largest group. If it is small, a
    plain window function is used; otherwise groups are range-partitioned across the cluster.
    """
    if not is_small(bounded_by):
        return with_distributed_row_number(df, keys, order, name)
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, row_number().over(window).cast("bigint"))


def with_distributed_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add per-group row numbers by numbering sorted range partitions and adding their offsets."""
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    index_columns = {
        "_block": struct(*keys, spark_partition_id().alias("_range")),
        "_serial": monotonically_increasing_id(),
    }
    indexed = materialize(sorted_df.withColumns(index_columns), "numbering")
    window = Window.partitionBy(*(f"_block.{key}" for key in keys)).orderBy(
        "_block._range"
    )
    offsets = (
        indexed.groupBy("_block")
        .agg(expr("count(*) AS size"), expr("max(_serial) AS last_serial"))
        .select(
            "_block", (F.sum("size").over(window) - col("last_serial")).alias("_shift")
        )
    )
    return indexed.join(offsets, "_block").selectExpr(
        *df.columns, f"_serial + _shift AS {name}"
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add the previous row's non-null ``value`` as column ``name``.

    ``block`` splits each group into consecutive ranges, such as days. Only the first and last row
    of each block go into the window partition that spans the group's blocks.
    """
    block_window = Window.partitionBy(*keys, block).orderBy(*order)
    boundary_window = Window.partitionBy(*keys, "_inner_block").orderBy(*order)
    prev_value = lag(value).over(block_window)
    next_value = lead(value).over(block_window)
    inner_block = when(prev_value.isNotNull() & next_value.isNotNull(), block)
    return (
        df.withColumns({name: prev_value, "_inner_block": inner_block})
        .withColumn(name, coalesce(name, lag(value).over(boundary_window)))
        .drop("_inner_block")
    )


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], position: str, value: str, name: str
) -> DataFrame:
    """Add the maximum ``value`` over the group's rows with a strictly smaller ``position``.

    ``position`` is bucketed by quantile, so blocks are similar in size however its values are
    spaced. Each block is joined to the maximum of the preceding blocks. Keys must not be null.
    """
    num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    num_blocks = min(2 * num_partitions, _MAX_BLOCKS)
    probabilities = [i / num_blocks for i in range(1, num_blocks)]
    quantiles = sorted(
        set(df.approxQuantile(position, probabilities, 0.25 / num_blocks))
    ) or [0.0]
    splits = [float("-inf"), *quantiles, float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol=position, outputCol="_block"
    ).transform(df)

    start = Window.unboundedPreceding
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(start, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_block").orderBy(position).rangeBetween(start, -1)
    )
    preceding_block_max = (
        bucketed.groupBy(*keys, "_block")
        .agg(F.max(value).alias(value))
        .select(
            *keys, "_block", F.max(value).over(preceding_blocks).alias("_inherited")
        )
    )
    return (
        bucketed.withColumn(name, F.max(value).over(preceding_rows))
        .join(preceding_block_max, [*keys, "_block"])
        .selectExpr(*df.columns, f"greatest({name}, _inherited) AS {name}")
    )

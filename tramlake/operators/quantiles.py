"""Exact percentiles of groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def summarize_histogram(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    bucket_width: float,
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Compute the ``total`` count, ``mean`` and exact, interpolated ``percentiles`` per group.

    ``histogram`` has a ``count`` for each non-null ``value``; keys must not be null. Spark's
    built-in ``percentile`` holds all distinct values of a group in one task's memory. This
    function instead uses per-bucket counts to locate the buckets containing the target ranks,
    and sorts only those buckets.
    """
    keys_sql = ", ".join(keys)
    bucketed = histogram.withColumn("bucket", expr(f"floor({value} / {bucket_width}D)"))
    ranks = {
        name: f"{quantile}D * (total - 1)" for name, quantile in percentiles.items()
    }

    contains_target_rank = " OR ".join(
        f"(below <= ceil({rank}) AND floor({rank}) < below + size)"
        for rank in ranks.values()
    )
    target_buckets = (
        bucketed.groupBy(*keys, "bucket")
        .agg(expr("sum(count) AS size"), expr(f"sum(count * {value}) AS amount"))
        .selectExpr(
            *keys,
            "bucket",
            "size",
            f"sum(size) OVER (PARTITION BY {keys_sql} ORDER BY bucket) - size AS below",
            f"sum(size) OVER (PARTITION BY {keys_sql}) AS total",
            f"sum(amount) OVER (PARTITION BY {keys_sql}) AS amount",
        )
        .filter(contains_target_rank)
    )
    running_count = (
        f"below + sum(count) OVER (PARTITION BY {keys_sql}, bucket ORDER BY {value})"
    )
    ranked = bucketed.join(target_buckets, [*keys, "bucket"]).withColumn(
        "through", expr(running_count)
    )

    def build_interpolation_sql(rank: str) -> str:
        lower = f"min(if(floor({rank}) < through, {value}, NULL))"
        upper = f"min(if(ceil({rank}) < through, {value}, NULL))"
        return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"

    return ranked.groupBy(*keys).agg(
        expr("max(total) AS total"),
        expr("max(amount / total) AS mean"),
        *(
            expr(f"{build_interpolation_sql(rank)} AS {name}")
            for name, rank in ranks.items()
        ),
    )

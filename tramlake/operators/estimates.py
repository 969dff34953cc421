"""Approximate aggregations over the full history, where a small, known error is acceptable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tramlake.functions.clock import has_time, week_start
from tramlake.functions.text import non_empty
from tramlake.functions.transit import MAX_PLAUSIBLE_SPEED
from tramlake.schemas import Schema

FLEET_SKETCHES: Schema = {
    "route_id": "string",
    "week_start": "date",
    "vehicles": "binary",
    "trips": "binary",
}

# 2^13 registers: a standard error of about 1.1 percent in at most 8 KB.
_SKETCH_BITS = 13
# The rank error is at most 0.1 percent of the group size.
_QUANTILE_ACCURACY = 1_000
BUSY_STOP_SHARE = 0.00175


def fleet_sketches(positions: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct vehicles and trips per route and week."""
    return (
        positions.filter(non_empty("route_id"))
        .groupBy("route_id", week_start().alias("week_start"))
        .agg(
            expr(f"hll_sketch_agg(nullif(vehicle_id, ''), {_SKETCH_BITS}) AS vehicles"),
            expr(f"hll_sketch_agg(nullif(trip_id, ''), {_SKETCH_BITS}) AS trips"),
        )
    )


def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge the sketches from ``fleet_sketches``, grouped by ``keys``."""
    return sketches.groupBy(*keys).agg(
        expr("hll_union_agg(vehicles) AS vehicles"),
        expr("hll_union_agg(trips) AS trips"),
    )


def fleet_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles and trips per route, weekly and overall (null ``week_start``)."""
    all_weeks = merge_sketches(sketches, "route_id")
    return sketches.unionByName(all_weeks, allowMissingColumns=True).selectExpr(
        "route_id",
        "week_start",
        "hll_sketch_estimate(vehicles) AS vehicle_estimate",
        "hll_sketch_estimate(trips) AS trip_estimate",
    )


def speed_quantiles(positions: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 speeds of moving vehicles per route and hour of day."""
    quantiles = (
        f"percentile_approx(speed_mph, array(0.1, 0.5, 0.9), {_QUANTILE_ACCURACY})"
    )
    is_moving = expr(f"speed_mph > 0 AND speed_mph <= {MAX_PLAUSIBLE_SPEED}")
    return (
        positions.filter(has_time() & non_empty("route_id") & is_moving)
        .groupBy("route_id", expr("hour(timestamp) AS report_hour"))
        .agg(
            expr("count(*) AS reports"),
            expr(f"{quantiles}[0] AS p10_speed"),
            expr(f"{quantiles}[1] AS p50_speed"),
            expr(f"{quantiles}[2] AS p90_speed"),
        )
    )


def busiest_stops(
    positions: DataFrame, stops: DataFrame, min_share: float = BUSY_STOP_SHARE
) -> DataFrame:
    """Return stops that account for at least ``min_share`` of all reports with a ``stop_id``.

    Each task shuffles one counter per stop, which costs about as much as a heavy-hitter sketch,
    so the counts are computed exactly.
    """
    counts = (
        positions.filter("stop_id IS NOT NULL")
        .groupBy("stop_id")
        .agg(expr("count(*) AS report_estimate"))
    )
    stop_names = stops.selectExpr("stop_id AS stop_key", "name")
    return (
        counts.withColumn(
            "total_reports", counts.selectExpr("sum(report_estimate)").scalar()
        )
        .filter(f"report_estimate >= {min_share}D * total_reports")
        .join(stop_names, expr("string(stop_id) = stop_key"), "left")
        .select("stop_id", "name", "report_estimate", "total_reports")
    )

"""Traffic, speed and occupancy aggregates by route, time and location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tramlake.functions.clock import has_time
from tramlake.functions.geo import map_cell, valid_coordinates
from tramlake.functions.text import non_empty
from tramlake.functions.transit import FULL, STANDING_ROOM_ONLY, plausible_speed
from tramlake.operators.quantiles import summarize_histogram

HEAT_LAYERS = (64, 256, 1024)

_SPEED_BUCKET = 0.125


def route_activity_rollup(positions: DataFrame) -> DataFrame:
    """Roll up reports, vehicles, trips and speed by route and hour, by day, by route and in total.

    Distinct counts are exact at every level. The history is pre-aggregated to one row per vehicle,
    trip and hour, so the rollup expands those rows instead of the raw reports.
    """
    rollup_keys = ["route_id", "report_date", "report_hour"]
    hourly_activity = (
        positions.filter(has_time() & non_empty("route_id"))
        .groupBy(
            "route_id",
            expr("CAST(timestamp AS date) AS report_date"),
            expr("hour(timestamp) AS report_hour"),
            "vehicle_id",
            expr("nullif(trip_id, '') AS trip_id"),
        )
        .agg(
            expr("count(*) AS reports"),
            F.sum(plausible_speed()).alias("speed_sum"),
            count(plausible_speed()).alias("speeds"),
        )
    )
    level = "decode(grouping_id(), 0, 'hour', 1, 'day', 3, 'route', 'total')"
    return (
        hourly_activity.rollup(*rollup_keys)
        .agg(
            expr(f"{level} AS level"),
            expr("sum(reports) AS reports"),
            expr("count(DISTINCT vehicle_id) AS vehicle_count"),
            expr("count(DISTINCT trip_id) AS trip_count"),
            expr("try_divide(sum(speed_sum), sum(speeds)) AS avg_speed"),
        )
        .select(
            "level", *rollup_keys, "reports", "vehicle_count", "trip_count", "avg_speed"
        )
    )


def occupancy_profile(hot: DataFrame, archive: DataFrame) -> DataFrame:
    """Compute how often each route and direction is crowded, by hour and weekday or weekend.

    Reports are deduplicated by vehicle and timestamp, preferring hot rows, then the highest id.
    """
    columns = [
        "vehicle_id",
        "timestamp",
        "id",
        "struct(route_id, direction_id, occupancy) AS load",
    ]
    readings = (
        hot.selectExpr(*columns, "true AS is_hot")
        .unionByName(archive.selectExpr(*columns, "false AS is_hot"))
        .filter(has_time())
        .groupBy("timestamp", "vehicle_id")
        .agg(expr("max_by(load, (is_hot, id)) AS load"))
        .select("timestamp", "load.*")
        .filter(f"route_id <> '' AND occupancy BETWEEN 0 AND {FULL}")
    )
    crowded_count = f"count_if(occupancy >= {STANDING_ROOM_ONLY})"
    histogram = f"array({', '.join(f'count_if(occupancy = {code})' for code in range(FULL + 1))})"
    return readings.groupBy(
        "route_id",
        "direction_id",
        expr("weekday(CAST(timestamp AS date)) >= 5 AS weekend"),
        expr("hour(timestamp) AS report_hour"),
    ).agg(
        expr("count(*) AS reports"),
        expr(f"{crowded_count} AS crowded_reports"),
        expr(f"{crowded_count} / count(*) AS crowded_share"),
        expr(
            f"smallint(array_position({histogram}, array_max({histogram})) - 1) AS usual_occupancy"
        ),
    )


def _explode_grid_layers(
    finest_cells: DataFrame, layers: Sequence[int], *extra_columns: str
) -> DataFrame:
    max_resolution = max(layers)
    cells = ", ".join(
        f"({layer}, int(floor(cell_x / {max_resolution // layer})), int(floor(cell_y / {max_resolution // layer})))"
        for layer in layers
    )
    explode_expr = f"inline(array({cells})) AS (cells_per_degree, cell_x, cell_y)"
    return finest_cells.selectExpr(explode_expr, *extra_columns)


def speed_grid(positions: DataFrame, layers: Sequence[int] = HEAT_LAYERS) -> DataFrame:
    """Build heatmap layers of active vehicles: reports, vehicles, mean and median speed per cell.

    Reports are counted on the finest grid only; coarser layers are rolled up from those counts.
    """
    if any(max(layers) % layer for layer in layers):
        raise ValueError(
            "every layer's cells per degree must divide those of the finest layer"
        )
    cell_key = ["cells_per_degree", "cell_x", "cell_y"]
    binned = positions.filter(col("active") & valid_coordinates()).select(
        *map_cell(max(layers)), "vehicle_id", plausible_speed().alias("speed")
    )
    report_counts = binned.groupBy("cell_x", "cell_y", "vehicle_id").count()
    traffic = (
        _explode_grid_layers(report_counts, layers, "vehicle_id", "count")
        .groupBy(*cell_key)
        .agg(
            expr("sum(count) AS reports"),
            expr("count(DISTINCT vehicle_id) AS vehicle_count"),
        )
    )
    speed_histogram = (
        binned.filter("speed IS NOT NULL").groupBy("cell_x", "cell_y", "speed").count()
    )
    speed_stats = summarize_histogram(
        _explode_grid_layers(speed_histogram, layers, "speed", "count"),
        keys=cell_key,
        value="speed",
        bucket_width=_SPEED_BUCKET,
        percentiles={"median_speed": 0.5},
    )
    return traffic.join(speed_stats, cell_key, "left").selectExpr(
        *cell_key, "reports", "vehicle_count", "mean AS avg_speed", "median_speed"
    )

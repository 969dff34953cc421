"""Proximity searches: nearest stops, vehicle bunching and layover zones.

All searches are exact and use equi-joins on grid cells instead of all-pairs comparisons.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, explode, expr

from tramlake.functions import geo
from tramlake.functions.clock import floor_time, has_time
from tramlake.functions.text import non_empty
from tramlake.operators.components import component_roots
from tramlake.operators.joins import join_summary
from tramlake.operators.movement import deduplicate_positions
from tramlake.runtime import materialize, repartition_if_small

STOP_RADIUS_M = 150
BUNCHING_RADIUS_M = 200
LAYOVER_CELLS_PER_DEGREE = 8192
DENSE_CELL_REPORTS = 3

_BUNCHING_KEY = ["timestamp", "route_id", "direction_id"]


def with_nearest_stop(
    positions: DataFrame, stops: DataFrame, radius_m: float = STOP_RADIUS_M
) -> DataFrame:
    """Add ``nearest_stop_id`` and ``distance_m`` to valid positions; null if no stop is in range.

    Candidate stops are collected per 3D grid cell, so each position joins to at most one row and
    positions never need to be grouped. Ties are broken by the lowest stop id.
    """
    cell_size_m = math.floor(2 * radius_m) + 25
    candidates = (
        stops.filter(geo.valid_coordinates())
        .groupBy("lat", "lon")
        .agg(expr("min(stop_id) AS stop_id"))
        .withColumn("point", geo.to_ecef())
        .withColumn(
            "cube", explode(geo.nearby_cube_ids("point", radius_m, cell_size_m))
        )
        .groupBy("cube")
        .agg(expr("collect_list(struct(stop_id, lat, lon)) AS candidates"))
    )
    distance = geo.great_circle_sql("lat", "lon", "stop.lat", "stop.lon")
    distances = f"transform(candidates, stop -> struct({distance} AS metres, stop.stop_id AS id))"
    nearest = f"array_min(filter({distances}, stop -> stop.metres <= {radius_m}))"
    return (
        positions.filter(geo.valid_coordinates())
        .withColumn("point", geo.to_ecef())
        .withColumn("cube", geo.containing_cube_id("point", cell_size_m))
        .transform(join_summary, candidates, "cube", "left")
        .withColumn("nearest", expr(nearest))
        .selectExpr(
            *positions.columns,
            "nearest.id AS nearest_stop_id",
            "nearest.metres AS distance_m",
        )
    )


def nearest_stop(
    positions: DataFrame, stops: DataFrame, radius_m: float = STOP_RADIUS_M
) -> DataFrame:
    """Find each position's nearest stop; ``agrees`` flags whether it matches the reported stop."""
    reports = repartition_if_small(positions).select(
        "id", "timestamp", "lat", "lon", "stop_id"
    )
    return with_nearest_stop(reports, stops, radius_m).selectExpr(
        "id",
        "timestamp",
        "nearest_stop_id",
        "distance_m",
        "nearest_stop_id = string(stop_id) AS agrees",
    )


def _find_bunched_fixes(fixes: DataFrame, radius_m: float) -> DataFrame:
    """Return the distinct bunching keys and vehicles of GPS fixes within ``radius_m`` of another.

    Each fix is replicated to the coarse cells (``area``) within half the radius, so two bunched
    fixes share the cell containing their midpoint. Fine cells (``spot``) are small enough that
    any two fixes in one are bunched. Fixes are compared only with those alone in their fine cell,
    whose number is bounded by the grid geometry, so the cost stays linear even in a full depot.
    """
    fine_size_m = math.floor(0.999 * radius_m / math.sqrt(3))
    coarse_size_m = math.ceil(8 * radius_m)
    coarse_window = Window.partitionBy(*_BUNCHING_KEY, "area")
    fine_window = Window.partitionBy(*_BUNCHING_KEY, "area", "spot")
    # Recomputing the ECEF points after the shuffle is cheaper than shuffling them.
    gridded_fixes = (
        fixes.withColumn("point", geo.to_ecef())
        .withColumn(
            "area", explode(geo.nearby_cube_ids("point", radius_m / 2, coarse_size_m))
        )
        .drop("point")
        .repartition(*_BUNCHING_KEY, "area")
        .withColumn("point", geo.to_ecef())
        .withColumn("spot", geo.containing_cube_id("point", fine_size_m))
    )
    fix = "struct(vehicle_id, lat, lon)"
    # Each fix flags the other lone fixes in range as bunched, and itself if it shares a fine cell.
    candidates = (
        f"if(alone, array_remove(lone_fixes, {fix}), array_append(lone_fixes, {fix}))"
    )
    distance = geo.great_circle_sql("lat", "lon", "near.lat", "near.lon")
    return (
        gridded_fixes.withColumn("alone", count("*").over(fine_window) == 1)
        .withColumn(
            "lone_fixes",
            expr(f"collect_list(if(alone, {fix}, NULL))").over(coarse_window),
        )
        .withColumn("near", expr(f"explode({candidates})"))
        .filter(f"{distance} <= {radius_m}")
        .select(*_BUNCHING_KEY, "near.vehicle_id")
        .distinct()
    )


def vehicle_bunching(
    positions: DataFrame, radius_m: float = BUNCHING_RADIUS_M
) -> DataFrame:
    """Count total and bunched GPS fixes per route, direction and hour.

    A fix is bunched if another vehicle on the same route and direction is within ``radius_m`` at
    the same timestamp.
    """
    is_valid = (
        has_time() & non_empty("vehicle_id", "route_id") & geo.valid_coordinates()
    )
    reports = positions.filter(is_valid & expr("direction_id IS NOT NULL"))
    fixes = materialize(
        deduplicate_positions(reports, "route_id", "direction_id", "lat", "lon"),
        "fixes",
    )
    group_keys = [
        "route_id",
        "direction_id",
        floor_time("timestamp", 3600).alias("hour_start"),
    ]
    totals = fixes.groupBy(*group_keys).agg(expr("count(*) AS fixes"))
    bunched = (
        _find_bunched_fixes(fixes, radius_m)
        .groupBy(*group_keys)
        .agg(
            expr("count(*) AS bunched_fixes"),
            expr("count(DISTINCT vehicle_id) AS bunched_vehicles"),
        )
    )
    return totals.join(
        bunched, ["route_id", "direction_id", "hour_start"], "left"
    ).fillna(0)


def layover_zones(
    positions: DataFrame,
    cells_per_degree: int = LAYOVER_CELLS_PER_DEGREE,
    min_reports: int = DENSE_CELL_REPORTS,
) -> DataFrame:
    """Find layover zones: connected components of grid cells with many out-of-service reports."""
    # Column-major cell ids with an oversized stride put each neighbour at a fixed offset.
    stride = 1 << 32
    forward_offsets = [1, stride - 1, stride, stride + 1]
    idle_stats = materialize(
        positions.filter(expr("NOT active") & geo.valid_coordinates())
        .groupBy(*geo.map_cell(cells_per_degree), "vehicle_id")
        .agg(
            expr("count(*) AS reports"),
            expr("sum(lat) AS lats"),
            expr("sum(lon) AS lons"),
        )
        .withColumn("cell", expr(f"cell_x * {stride} + cell_y")),
        "idle-cells",
    )
    dense_cells = (
        idle_stats.groupBy("cell")
        .agg(expr("sum(reports) AS total"))
        .filter(f"total >= {min_reports}")
        .select("cell")
    )
    neighbours = ", ".join(f"cell + {offset}" for offset in forward_offsets)
    adjacent = dense_cells.selectExpr(
        "cell AS other", f"explode(array({neighbours})) AS cell"
    )
    edges = adjacent.join(dense_cells, "cell")
    return (
        join_summary(idle_stats, dense_cells, "cell")
        .join(component_roots(edges), expr("cell = node"), "left")
        .groupBy(expr("coalesce(root, cell) AS zone"))
        .agg(
            expr("min(cell_x) AS zone_x"),
            expr("min_by(cell_y, cell) AS zone_y"),
            expr("count(DISTINCT cell) AS cells"),
            expr("sum(reports) AS reports"),
            expr("count(DISTINCT vehicle_id) AS vehicle_count"),
            expr("sum(lats) / sum(reports) AS lat"),
            expr("sum(lons) / sum(reports) AS lon"),
        )
        .drop("zone")
    )

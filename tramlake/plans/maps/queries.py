"""Map layer and proximity queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramlake.operators import activity, movement, proximity, shapes
from tramlake.sources.inputs import read_table, read_tables


def fleet_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the position history into five-minute map frames."""
    return movement.fleet_replay(read_table(spark, data_dir, "vehicles"))


def speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build traffic and speed heatmap layers at three grid resolutions."""
    return activity.speed_grid(read_table(spark, data_dir, "vehicles"))


def nearest_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest stop and the reported stop for each position."""
    return proximity.nearest_stop(*read_tables(spark, data_dir, "vehicles", "stops"))


def vehicle_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of vehicle bunching per route and direction."""
    return proximity.vehicle_bunching(read_table(spark, data_dir, "vehicles"))


def layover_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the zones where vehicles wait between trips."""
    return proximity.layover_zones(read_table(spark, data_dir, "vehicles"))


def off_route_positions(
    spark: SparkSession, data_dir: str, publisher: str | None = None
) -> DataFrame:
    """Compute the distance from each position to its trip's scheduled shape."""
    tables = read_tables(
        spark, data_dir, "vehicles", "trips", "shape_points", publisher=publisher
    )
    return shapes.off_route_positions(*tables)


def simplify_shapes(
    spark: SparkSession,
    data_dir: str,
    tolerance_m: float = shapes.DISPLAY_TOLERANCE_M,
    publisher: str | None = None,
) -> DataFrame:
    """Simplify route polylines for map display."""
    points = read_table(spark, data_dir, "shape_points", publisher)
    return shapes.simplify_shapes(points, tolerance_m)

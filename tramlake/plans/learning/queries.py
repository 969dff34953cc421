"""Queries that train models and run inference on the position history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tramlake.models import (
    crowding,
    route_labels,
    route_shapes,
    stop_types,
    travel_times,
    trip_matching,
)
from tramlake.operators.delivery import service_days
from tramlake.sources.inputs import read_table, read_tables

EXAMPLE_CUTOFF = date(2026, 1, 12)


def predict_travel_times(
    spark: SparkSession, data_dir: str, cutoff: date = EXAMPLE_CUTOFF
) -> DataFrame:
    """Predict travel time in seconds to a downstream stop, training on weeks before ``cutoff``."""
    positions, stop_times = read_tables(spark, data_dir, "vehicles", "stop_times")
    return travel_times.predict_travel_times(positions, stop_times, cutoff)


def predict_crowding(
    spark: SparkSession, data_dir: str, cutoff: date = EXAMPLE_CUTOFF
) -> DataFrame:
    """Predict crowding probability at a downstream stop, training on weeks before ``cutoff``."""
    return crowding.predict_crowding(read_table(spark, data_dir, "vehicles"), cutoff)


def classify_run_routes(
    spark: SparkSession, data_dir: str, cutoff: date = EXAMPLE_CUTOFF
) -> DataFrame:
    """Predict each run's route from its coordinates, training on runs before ``cutoff``."""
    return route_labels.classify_run_routes(
        read_table(spark, data_dir, "vehicles"), cutoff
    )


def cluster_stop_profiles(
    spark: SparkSession, data_dir: str, clusters: int = stop_types.NUM_STOP_TYPES
) -> DataFrame:
    """Cluster stops by approach speed, dwell time and occupancy."""
    return stop_types.cluster_stop_profiles(
        read_table(spark, data_dir, "vehicles"), clusters
    )


def match_runs_to_trips(
    spark: SparkSession,
    data_dir: str,
    earliest_delay: int = trip_matching.DELAY_BAND[0],
    latest_delay: int = trip_matching.DELAY_BAND[1],
) -> DataFrame:
    """Match each run that has no known trip to the most likely scheduled trip."""
    tables = read_tables(
        spark, data_dir, "vehicles", "trips", "stop_times", "stops", "routes"
    )
    days = service_days(*read_tables(spark, data_dir, "calendar", "calendar_dates"))
    delay_band = earliest_delay, latest_delay
    return trip_matching.match_runs_to_trips(*tables, days, delay_band=delay_band)


def infer_route_shapes(
    spark: SparkSession,
    data_dir: str,
    shapes: str = "shape_points",
    publisher: str | None = None,
) -> DataFrame:
    """Infer the path of each route variant and compare it with the table named by ``shapes``."""
    hot, archive, trips, points = read_tables(
        spark,
        data_dir,
        "vehicles",
        "vehicle_archive",
        "trips",
        shapes,
        publisher=publisher,
    )
    return route_shapes.infer_route_shapes(hot.unionByName(archive), trips, points)

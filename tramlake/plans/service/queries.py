"""Observed service metrics: activity, occupancy, trip runs, punctuality and travel times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramlake.jobs.summaries import store_fleet_sketches
from tramlake.operators import activity, delivery, estimates, movement, runs
from tramlake.operators.tiers import merge_tiers
from tramlake.runtime import scratch_path
from tramlake.sources.inputs import read_table, read_tables


def route_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vehicles, trips and speed by route and hour, with subtotals and a grand total."""
    return activity.route_activity_rollup(read_table(spark, data_dir, "vehicles"))


def occupancy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize occupancy over time per route and direction, using hot and archived history."""
    return activity.occupancy_profile(
        *read_tables(spark, data_dir, "vehicles", "vehicle_archive")
    )


def vehicle_route_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's route assignments as validity intervals."""
    return movement.vehicle_route_assignments(read_table(spark, data_dir, "vehicles"))


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distance per vehicle, excluding implausible position jumps."""
    return movement.vehicle_daily_distance(read_table(spark, data_dir, "vehicles"))


def trip_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed trip runs and their coverage of the scheduled trip."""
    return runs.trip_runs(*read_tables(spark, data_dir, "vehicles", "stop_times"))


def schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay of each observed stop arrival."""
    return runs.schedule_adherence(
        *read_tables(spark, data_dir, "vehicles", "stop_times")
    )


def on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time performance per route and service day."""
    return runs.on_time_performance(
        *read_tables(spark, data_dir, "vehicles", "stop_times")
    )


def observed_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed headways and the expected rider wait time at each stop."""
    return runs.observed_headways(read_table(spark, data_dir, "vehicles"))


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and upper-tail travel times between pairs of stops."""
    return runs.segment_travel_times(read_table(spark, data_dir, "vehicles"))


def approx_fleet_counts(
    spark: SparkSession, data_dir: str, target_path: str | None = None
) -> DataFrame:
    """Estimate distinct vehicle and trip counts per route and week from stored sketches."""
    hot, archive = read_tables(spark, data_dir, "vehicles", "vehicle_archive")
    table_path = target_path or scratch_path(spark, "fleet-sketches")
    return estimates.fleet_counts(
        store_fleet_sketches(hot.unionByName(archive), table_path)
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed quantiles per route and hour of day."""
    history = merge_tiers(*read_tables(spark, data_dir, "vehicles", "vehicle_archive"))
    return estimates.speed_quantiles(history)


def approx_busiest_stops(
    spark: SparkSession, data_dir: str, least_share: float = estimates.BUSY_STOP_SHARE
) -> DataFrame:
    """Find the stops that appear most frequently in vehicle reports."""
    return estimates.busiest_stops(
        *read_tables(spark, data_dir, "vehicles", "stops"), least_share
    )


def service_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize operated, missed and unobserved scheduled trips per route and calendar day."""
    trips, stop_times = read_tables(spark, data_dir, "trips", "stop_times")
    days = delivery.service_days(
        *read_tables(spark, data_dir, "calendar", "calendar_dates")
    )
    hot, archive = read_tables(spark, data_dir, "vehicles", "vehicle_archive")
    return delivery.service_delivery(trips, stop_times, days, hot.unionByName(archive))

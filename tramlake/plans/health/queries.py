"""Queries for feed completeness, data quality and consistency with the schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramlake.operators import coverage, feed_health, fleet
from tramlake.operators.tiers import merge_tiers
from tramlake.runtime import repartition_if_small
from tramlake.sources.feed import decode_feeds
from tramlake.sources.inputs import read_table, read_tables


def snapshot_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly time coverage and snapshot sizes across hot and archived history."""
    history = merge_tiers(*read_tables(spark, data_dir, "vehicles", "vehicle_archive"))
    return feed_health.snapshot_size_stats(history)


def feed_outages(
    spark: SparkSession, data_dir: str, longer_than: int = feed_health.OUTAGE_SECONDS
) -> DataFrame:
    """Find gaps in hot and archived history during which no vehicle reported."""
    history = merge_tiers(*read_tables(spark, data_dir, "vehicles", "vehicle_archive"))
    return feed_health.feed_outages(history, longer_than)


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly freshness metrics for each feed's polls."""
    polls = repartition_if_small(read_table(spark, data_dir, "feed_polls"))
    return feed_health.feed_freshness(decode_feeds(polls))


def position_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, late-arriving rows, invalid coordinates and unknown ids per day."""
    positions, stops, trips = read_tables(spark, data_dir, "vehicles", "stops", "trips")
    return feed_health.position_quality_daily(positions, stops, trips)


def system_stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute system-wide statistics for every timestamp in the history."""
    return fleet.system_stats_history(read_table(spark, data_dir, "vehicles"))


def route_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each route id in the feed resolves against the routes table."""
    return coverage.route_key_audit(*read_tables(spark, data_dir, "vehicles", "routes"))


def observed_route_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the stops of each route in the feed using only vehicle reports."""
    return coverage.observed_route_stops(read_table(spark, data_dir, "vehicles"))


def scheduled_vs_observed_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scheduled and observed stops for each of the home agency's routes."""
    tables = read_tables(spark, data_dir, "vehicles", "routes", "trips", "stop_times")
    return coverage.scheduled_vs_observed_stops(*tables)


def trip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each route's scheduled trips that have been observed in the feed."""
    trips, hot, archive = read_tables(
        spark, data_dir, "trips", "vehicles", "vehicle_archive"
    )
    return coverage.trip_coverage(trips, hot.unionByName(archive))


def stop_location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stop's published coordinates with the positions of vehicles stopped there."""
    return coverage.stop_location_audit(
        *read_tables(spark, data_dir, "vehicles", "stops")
    )

"""Queries for the live map and for vehicle, route and stop lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramlake.operators import boards, fleet, network
from tramlake.sources.inputs import read_recent_positions, read_table, read_tables

EXAMPLE_ROUTE = "40"
EXAMPLE_ROUTE_LIST = " 40,\t7 ,,SF:12,2R,none,40"

_NETWORK_TABLES = ["routes", "trips", "stop_times", "stops"]


def current_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles in the latest snapshot, with their next stop and route."""
    stops, routes = read_tables(spark, data_dir, "stops", "routes")
    return fleet.current_vehicles(read_recent_positions(spark, data_dir), stops, routes)


def current_vehicles_on_route(
    spark: SparkSession, data_dir: str, route: str = EXAMPLE_ROUTE
) -> DataFrame:
    """Return the vehicles on the given route in the latest snapshot."""
    stops, routes = read_tables(spark, data_dir, "stops", "routes")
    return fleet.current_vehicles(
        read_recent_positions(spark, data_dir), stops, routes, route
    )


def vehicle_details(
    spark: SparkSession, data_dir: str, vehicle_id: str | None = None
) -> DataFrame:
    """Return the latest report for one or all vehicles, with stop coordinates and route."""
    positions, stops, routes = read_tables(
        spark, data_dir, "vehicles", "stops", "routes"
    )
    return fleet.vehicle_details(positions, stops, routes, vehicle_id)


def stale_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles excluded from the live map because their latest report is stale."""
    return fleet.stale_vehicles(read_table(spark, data_dir, "vehicles"))


def system_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle and route counts, mean speed and update time for the latest snapshot."""
    return fleet.system_stats(read_recent_positions(spark, data_dir))


def active_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes with at least one vehicle in the latest snapshot."""
    routes = read_table(spark, data_dir, "routes")
    return network.active_routes(read_recent_positions(spark, data_dir), routes)


def route_details(
    spark: SparkSession,
    data_dir: str,
    route: str | None = None,
    publisher: str | None = None,
) -> DataFrame:
    """Look up the route and its vehicle count for one or all route IDs and short names."""
    routes = read_table(spark, data_dir, "routes", publisher)
    return network.route_details(read_recent_positions(spark, data_dir), routes, route)


def route_stops(
    spark: SparkSession,
    data_dir: str,
    route: str | None = None,
    publisher: str | None = None,
) -> DataFrame:
    """Return the scheduled stops for one or all route IDs and short names."""
    schedule = read_tables(spark, data_dir, *_NETWORK_TABLES, publisher=publisher)
    return network.route_stops(*schedule, route)


def stops_for_routes(
    spark: SparkSession,
    data_dir: str,
    route_list: str = EXAMPLE_ROUTE_LIST,
    publisher: str | None = None,
) -> DataFrame:
    """Return the stops served by any route in a comma-separated list of IDs or short names."""
    schedule = read_tables(spark, data_dir, *_NETWORK_TABLES, publisher=publisher)
    return network.stops_for_routes(*schedule, route_list)


def stop_details(
    spark: SparkSession,
    data_dir: str,
    stop_id: str | None = None,
    publisher: str | None = None,
) -> DataFrame:
    """Return one or all stops, with the number of vehicles currently approaching each."""
    stops = read_table(spark, data_dir, "stops", publisher)
    return network.stop_details(read_recent_positions(spark, data_dir), stops, stop_id)


def all_stops(
    spark: SparkSession, data_dir: str, publisher: str | None = None
) -> DataFrame:
    """List all stops by name, including those with no service."""
    return network.all_stops(read_table(spark, data_dir, "stops", publisher))


def arrival_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upcoming arrivals at each stop, with times adjusted for vehicle delays."""
    positions = read_recent_positions(spark, data_dir, weeks=2)
    return boards.arrival_boards(positions, read_table(spark, data_dir, "stop_times"))

"""Current fleet state: the latest snapshot and each vehicle's last known position."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tramlake.functions.clock import whole_seconds_between
from tramlake.operators.ordering import last_per_group
from tramlake.schemas import POSITIONS

RouteKey = Literal["route_id", "route_short_name"]

POLL_INTERVAL_SECONDS = 60
RECENCY_ORDER = ["timestamp", "id"]

_REPORT_FIELDS = [
    "timestamp",
    "vehicle_id",
    "route_id",
    "lat",
    "lon",
    "bearing",
    "speed_mph",
    "active",
    "trip_id",
    "occupancy",
    "stop_id AS next_stop_id",
    "next_stop_name",
]
_ROUTE_FIELDS = ["route_short_name", "route_long_name", "route_color", "route_type"]


def lookup_by_key(df: DataFrame, key: str, value: str | None) -> DataFrame:
    """Return rows whose ``key`` equals ``value`` exactly, or all rows if ``value`` is None."""
    return df if value is None else df.filter(col(key) == value)


def last_update(positions: DataFrame) -> DataFrame:
    """Return one row with the table's latest timestamp, which is null if the table is empty."""
    return positions.selectExpr("max(timestamp) AS last_update")


def latest_snapshot(positions: DataFrame) -> DataFrame:
    """Return the rows at the latest timestamp, excluding vehicles even one second behind."""
    return positions.filter(col("timestamp") == last_update(positions).scalar())


def latest_position(positions: DataFrame, vehicle_id: str | None = None) -> DataFrame:
    """Return the latest row, of any age, for one or every vehicle. Break ties by highest id."""
    return last_per_group(
        lookup_by_key(positions, "vehicle_id", vehicle_id),
        ["vehicle_id"],
        RECENCY_ORDER,
    )


def with_next_stop(positions: DataFrame, stops: DataFrame) -> DataFrame:
    """Add the name and coordinates of the stop that each report references.

    The integer ``stop_id`` is cast to a string so that 7 does not match the distinct stop ``007``.
    """
    stop_lookup = stops.selectExpr(
        "stop_id AS stop_key",
        "name AS next_stop_name",
        "lat AS next_stop_lat",
        "lon AS next_stop_lon",
    )
    return positions.join(stop_lookup, expr("string(stop_id) = stop_key"), "left").drop(
        "stop_key"
    )


def with_route(
    positions: DataFrame, routes: DataFrame, route_key: RouteKey
) -> DataFrame:
    """Add route attributes by joining the reported route to the ``route_key`` column.

    Agencies share short names, so joining on them can duplicate a report; the route id is unique.
    """
    route_lookup = routes.selectExpr(f"{route_key} AS route_key", *_ROUTE_FIELDS)
    return positions.join(route_lookup, expr("route_id = route_key"), "left").drop(
        "route_key"
    )


def current_vehicles(
    positions: DataFrame,
    stops: DataFrame,
    routes: DataFrame,
    route: str | None = None,
    route_key: RouteKey = "route_short_name",
) -> DataFrame:
    """Return the latest snapshot with next stop and route details, optionally for one route.

    The snapshot is taken before the route filter, so a route that has stopped running shows no
    vehicles. An empty ``route`` means no filter.
    """
    snapshot = lookup_by_key(latest_snapshot(positions), "route_id", route or None)
    enriched = with_route(with_next_stop(snapshot, stops), routes, route_key)
    return enriched.selectExpr(*_REPORT_FIELDS, *_ROUTE_FIELDS)


def vehicle_details(
    positions: DataFrame,
    stops: DataFrame,
    routes: DataFrame,
    vehicle_id: str | None = None,
    route_key: RouteKey = "route_id",
) -> DataFrame:
    """Return the latest report for one or every vehicle, with stop coordinates and route."""
    projected = positions.drop(
        "direction_id", "current_stop_sequence", "current_status"
    )
    latest = latest_position(projected, vehicle_id)
    enriched = with_route(with_next_stop(latest, stops), routes, route_key)
    return enriched.selectExpr(
        *_REPORT_FIELDS, "next_stop_lat", "next_stop_lon", *_ROUTE_FIELDS
    )


def vehicles_per_route(snapshot: DataFrame) -> DataFrame:
    """Count distinct vehicles per reported route, including those not in service."""
    vehicle_count = expr("count(DISTINCT vehicle_id) AS active_vehicles")
    return snapshot.groupBy("route_id").agg(vehicle_count)


def vehicles_per_stop(snapshot: DataFrame) -> DataFrame:
    """Count distinct vehicles per stop, casting ``stop_id`` to a string to match the schedule."""
    vehicle_count = expr("count(DISTINCT vehicle_id) AS vehicles_approaching")
    return snapshot.groupBy(expr("string(stop_id) AS stop_id")).agg(vehicle_count)


def _system_measures() -> list[Column]:
    return [
        expr("count(DISTINCT vehicle_id) AS total_vehicles"),
        expr("count(DISTINCT route_id) AS total_routes"),
        expr("avg(speed_mph) AS avg_speed"),
    ]


def system_stats(positions: DataFrame) -> DataFrame:
    """Summarize the latest snapshot in one row: vehicles, routes, mean speed and update time."""
    update_time = expr("max(timestamp) AS last_update")
    return latest_snapshot(positions).agg(*_system_measures(), update_time)


def system_stats_history(positions: DataFrame) -> DataFrame:
    """Compute the system summary and row count for each timestamp."""
    return positions.groupBy("timestamp").agg(
        expr("count(*) AS row_count"), *_system_measures()
    )


def stale_vehicles(positions: DataFrame) -> DataFrame:
    """Return the vehicles missing from the latest snapshot.

    A vehicle is ``lagging`` if it is at most one poll interval behind, and ``silent`` otherwise.
    """
    location_columns = ["route_id", "trip_id", "lat", "lon"]
    return (
        latest_position(
            positions.select("vehicle_id", *RECENCY_ORDER, *location_columns)
        )
        .withColumn("last_update", last_update(positions).scalar())
        .filter("timestamp < last_update")
        .withColumn("lag_seconds", whole_seconds_between("timestamp", "last_update"))
        .selectExpr(
            "vehicle_id",
            "timestamp AS last_seen",
            "lag_seconds",
            f"if(lag_seconds <= {POLL_INTERVAL_SECONDS}, 'lagging', 'silent') AS state",
            *location_columns,
        )
    )


def merge_latest(existing: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert ``reports`` into a table of one row per vehicle; late rows never replace newer ones.

    ``action`` records whether each vehicle's row was ``inserted``, ``updated`` or ``kept``.
    """
    row_struct = f"struct({', '.join(POSITIONS)})"
    stored = existing.selectExpr("vehicle_id", f"{row_struct} AS stored")
    incoming = latest_position(reports).selectExpr(
        "vehicle_id", f"{row_struct} AS incoming"
    )
    action = """CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN (incoming.timestamp, incoming.id) >= (stored.timestamp, stored.id) THEN 'updated'
        ELSE 'kept' END"""
    return (
        stored.join(incoming, "vehicle_id", "full")
        .withColumn("action", expr(action))
        .selectExpr("if(action = 'kept', stored, incoming) AS winner", "action")
        .select("winner.*", "action")
    )

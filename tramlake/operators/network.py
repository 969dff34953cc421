"""Route and stop lookups, for a single key or for all keys at once."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr

from tramlake.functions.transit import route_type_name
from tramlake.operators.fleet import (
    latest_snapshot,
    lookup_by_key,
    vehicles_per_route,
    vehicles_per_stop,
)
from tramlake.operators.ordering import first_per_group, with_row_number
from tramlake.schemas import STOPS

_ROUTE_NAMES = ["route_id", "route_short_name", "route_long_name"]
_ROUTE_STATUS = [
    "route_type",
    "route_color",
    "route_text_color",
    "active_vehicles",
    "route_type_name",
]


def split_route_list(route_list: str) -> list[str]:
    """Split a comma-separated list and strip whitespace, keeping empty items."""
    return [item.strip() for item in route_list.split(",")]


def match_routes(routes: DataFrame, terms: Collection[str]) -> DataFrame:
    """Return the routes, across all agencies, whose id or short name is in ``terms``."""
    return routes.filter(
        col("route_id").isin(*terms) | col("route_short_name").isin(*terms)
    )


def route_terms(routes: DataFrame, term: str | None = None) -> DataFrame:
    """Explode each route into one row per distinct lookup ``term`` (id and short name)."""
    terms_sql = "array_compact(array_distinct(array(route_id, route_short_name)))"
    return lookup_by_key(
        routes.selectExpr(f"explode({terms_sql}) AS term", "*"), "term", term
    )


def first_route_match(routes: DataFrame, term: str | None = None) -> DataFrame:
    """Resolve each term to one route, preferring id over short name matches, then the lowest id."""
    return first_per_group(
        route_terms(routes, term), ["term"], ["term <> route_id", "route_id"]
    )


def routes_with_snapshot(routes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add ``route_type_name`` and ``active_vehicles`` (0 for a route with no vehicles)."""
    return routes.join(vehicles_per_route(snapshot), "route_id", "left").withColumns(
        {
            "active_vehicles": expr("coalesce(active_vehicles, 0)"),
            "route_type_name": route_type_name(),
        }
    )


def stops_with_snapshot(stops: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add ``vehicles_approaching``, the count of vehicles reporting the stop at any distance."""
    stops_with_counts = stops.join(vehicles_per_stop(snapshot), "stop_id", "left")
    return stops_with_counts.fillna(0, "vehicles_approaching")


def order_routes(subset: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``list_position`` to a subset of ``routes``, sorted by short name as text, nulls last."""
    order = [asc_nulls_last("route_short_name"), "route_id"]
    return with_row_number(subset, [], order, "list_position", bounded_by=routes)


def order_stops(subset: DataFrame, stops: DataFrame, *group_keys: str) -> DataFrame:
    """Add a per-group ``list_position`` to a subset of ``stops``, sorted by name, nulls last."""
    order = [asc_nulls_last("name"), "stop_id"]
    return with_row_number(subset, group_keys, order, "list_position", bounded_by=stops)


def active_routes(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the routes with a vehicle in the latest snapshot, numbered in display order."""
    active = routes_with_snapshot(routes, latest_snapshot(positions)).filter(
        "active_vehicles > 0"
    )
    return order_routes(active.select(*_ROUTE_NAMES, *_ROUTE_STATUS), routes)


def route_details(
    positions: DataFrame, routes: DataFrame, term: str | None = None
) -> DataFrame:
    """Look up a route by id or short name, with its type name and current vehicle count."""
    matches = routes_with_snapshot(
        first_route_match(routes, term), latest_snapshot(positions)
    )
    return matches.select("term", *_ROUTE_NAMES, "route_desc", *_ROUTE_STATUS)


def stop_details(
    positions: DataFrame, stops: DataFrame, stop_id: str | None = None
) -> DataFrame:
    """Look up a stop, with the number of vehicles currently approaching it."""
    matches = lookup_by_key(stops.select(*STOPS), "stop_id", stop_id)
    return stops_with_snapshot(matches, latest_snapshot(positions))


def route_stop_links(
    routes: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return ``(route_id, trip_id, stop_id)`` for each scheduled stop time of ``routes``.

    Stop times of other routes are filtered out before any shuffle. The ``scope`` columns, such as
    the publisher, are part of every join key.
    """
    route_trips = trips.join(routes, [*scope, "route_id"], "left_semi")
    route_trips = route_trips.select(*scope, "route_id", "trip_id").distinct()
    trip_stops = stop_times.filter("stop_id IS NOT NULL").select(
        *scope, "trip_id", "stop_id"
    )
    return trip_stops.join(route_trips, [*scope, "trip_id"])


def route_stops(
    routes: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    term: str | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the scheduled stops of all routes matching an id or short name, numbered by name."""
    matches = route_terms(routes.select(*scope, "route_id", "route_short_name"), term)
    served_stops = (
        route_stop_links(matches, trips, stop_times, scope)
        .select(*scope, "route_id", "stop_id")
        .distinct()
        .join(matches, [*scope, "route_id"])
        .select(*scope, "term", "stop_id")
        .distinct()
        .join(stops, [*scope, "stop_id"])
    )
    return order_stops(
        served_stops.select(*scope, "term", *STOPS), stops, *scope, "term"
    )


def route_lines(
    routes: DataFrame, trips: DataFrame, shapes: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each route's shapes, including missing ones, with trip counts and service ids."""
    return (
        trips.groupBy(*scope, "route_id", "shape_id")
        .agg(
            expr("count(*) AS trip_count"),
            expr("sort_array(collect_set(service_id)) AS service_ids"),
        )
        .join(routes, [*scope, "route_id"], "left_semi")
        .join(shapes, [*scope, "shape_id"], "left")
        .selectExpr(
            *scope,
            "route_id",
            "shape_id",
            "trip_count",
            "service_ids",
            "coalesce(points, array()) AS points",
            "total_distance",
        )
    )


def all_stops(stops: DataFrame) -> DataFrame:
    """Return all stops, including unserved ones, numbered in name order."""
    return order_stops(stops.select(*STOPS), stops)


def stops_for_routes(
    routes: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    route_list: str,
) -> DataFrame:
    """Return the stops served by any route in a comma-separated list, or all stops if empty."""
    if not route_list:
        return all_stops(stops)
    matches = match_routes(routes, split_route_list(route_list))
    trip_stops = stop_times.join(
        trips.join(matches, "route_id", "left_semi"), "trip_id", "left_semi"
    )
    served_stops = stops.join(trip_stops.select("stop_id").distinct(), "stop_id")
    return order_stops(served_stops.select(*STOPS), stops)

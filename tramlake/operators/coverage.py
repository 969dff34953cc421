"""Reconcile the realtime feed against the published schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tramlake.functions.clock import has_time
from tramlake.functions.geo import great_circle_m, valid_coordinates
from tramlake.functions.text import non_empty
from tramlake.functions.transit import STOPPED_AT, scheduled_trip_id
from tramlake.operators.network import route_stop_links, route_terms
from tramlake.operators.quantiles import summarize_histogram
from tramlake.schemas import HOME_AGENCY

# Report and vehicle counts must exceed these thresholds for observations to be trusted.
LOW_SUPPORT_REPORTS = 5
LOW_SUPPORT_VEHICLES = 1
MISPLACED_THRESHOLD_M = 50


def observed_route_stops(positions: DataFrame) -> DataFrame:
    """Return each route's observed stops in numeric order, excluding routes with low support.

    A single pass aggregates the history by (route, stop) and by (route, vehicle).
    Only each route's distinct stops, which form the output, are collected into an array.
    """
    report_counts = (
        positions.filter("stop_id IS NOT NULL")
        .groupingSets(
            [["route_id", "stop_id"], ["route_id", "vehicle_id"]],
            "route_id",
            "stop_id",
            "vehicle_id",
        )
        .count()
    )
    return (
        report_counts.groupBy("route_id")
        .agg(
            expr("CAST(sort_array(collect_list(stop_id)) AS array<string>) AS stops"),
            expr("sum(count) FILTER (WHERE stop_id IS NOT NULL) AS reports"),
            expr("count(vehicle_id) AS vehicle_count"),
        )
        .filter(
            f"reports > {LOW_SUPPORT_REPORTS} AND vehicle_count > {LOW_SUPPORT_VEHICLES}"
        )
    )


def update_route_stops(routes: DataFrame, positions: DataFrame) -> DataFrame:
    """Replace route stop lists with observed ones; ``updated`` is false if the old list is kept."""
    observed = observed_route_stops(positions).selectExpr(
        "route_id", "stops AS observed"
    )
    updates = {
        "stops": expr("coalesce(observed, stops)"),
        "updated": expr("observed IS NOT NULL"),
    }
    return (
        routes.join(observed, "route_id", "left").withColumns(updates).drop("observed")
    )


def route_key_audit(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Classify how each route id in the feed matches the route table, by id and by short name."""
    reported = (
        positions.filter("route_id IS NOT NULL")
        .groupBy("route_id")
        .agg(
            expr("count(*) AS reports"),
            expr("count(DISTINCT vehicle_id) AS vehicle_count"),
        )
    )
    route_lookup = (
        route_terms(routes)
        .groupBy("term")
        .agg(
            expr("count(*) AS reached"),
            expr("bool_or(route_id = term) AS by_id"),
            expr(
                "collect_list(if(route_short_name = term, route_id, NULL)) AS by_short_name"
            ),
        )
    )
    return reported.join(route_lookup, expr("route_id = term"), "left").selectExpr(
        "route_id",
        "reports",
        "vehicle_count",
        "coalesce(by_id, false) AS matches_id",
        "coalesce(sort_array(by_short_name), array()) AS short_name_routes",
        """CASE WHEN reached IS NULL THEN 'unknown'
                WHEN reached > 1 THEN 'ambiguous'
                WHEN NOT by_id THEN 'short_name_only'
                WHEN size(by_short_name) = 0 THEN 'id_only'
                ELSE 'both' END AS verdict""",
    )


def scheduled_vs_observed_stops(
    positions: DataFrame,
    routes: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    agency: str = HOME_AGENCY,
) -> DataFrame:
    """Classify each stop on an agency's routes as scheduled only, observed only, or both."""
    agency_routes = routes.filter(col("agency_id") == agency).select(
        "route_id", "route_short_name"
    )
    scheduled = (
        route_stop_links(agency_routes, trips, stop_times)
        .groupBy("route_id", "stop_id")
        .agg(expr("count(DISTINCT trip_id) AS scheduled_trips"))
    )
    observed = (
        positions.filter("stop_id IS NOT NULL")
        .groupBy(expr("route_id AS term"), "stop_id")
        .count()
        .join(route_terms(agency_routes), "term")
        .groupBy("route_id", expr("string(stop_id) AS stop_id"))
        .agg(expr("sum(count) AS reports"))
    )
    return scheduled.join(observed, ["route_id", "stop_id"], "full").selectExpr(
        "route_id",
        "stop_id",
        """CASE WHEN reports IS NULL THEN 'scheduled_only'
                WHEN scheduled_trips IS NULL THEN 'observed_only'
                ELSE 'both' END AS status""",
        "coalesce(scheduled_trips, 0) AS scheduled_trips",
        "coalesce(reports, 0) AS reports",
    )


def trip_coverage(
    trips: DataFrame, positions: DataFrame, agency: str = HOME_AGENCY
) -> DataFrame:
    """Compute, per route, the fraction of an agency's scheduled trips that appear in the feed."""
    scheduled = (
        trips.filter(col("trip_id").startswith(f"{agency}:"))
        .select("route_id", "trip_id")
        .distinct()
    )
    observed = (
        positions.filter(has_time() & non_empty("trip_id"))
        .groupBy("trip_id")
        .agg(expr("max(timestamp) AS seen_at"))
        .withColumn("trip_id", scheduled_trip_id(agency))
    )
    return (
        scheduled.join(observed, "trip_id", "left")
        .groupBy("route_id")
        .agg(
            expr("count(*) AS scheduled_trips"),
            expr("count(seen_at) AS observed_trips"),
            expr("count(seen_at) / count(*) AS coverage"),
            expr("max(seen_at) AS last_seen"),
        )
    )


def stop_location_audit(positions: DataFrame, stops: DataFrame) -> DataFrame:
    """Compare each stop's published coordinates with the positions of vehicles stopped there.

    The observed location is the median of each coordinate, which is robust to GPS outliers.
    Every published and every reported stop has a row. Its ``verdict`` is the first that applies of
    ``unknown_stop``, ``unobserved``, ``unlocated``, ``thin_evidence``, ``misplaced`` and
    ``confirmed``.
    """
    stopped = positions.filter(
        expr(f"current_status = {STOPPED_AT} AND stop_id IS NOT NULL")
        & valid_coordinates()
    )
    coordinates = stopped.unpivot("stop_id", ["lat", "lon"], "axis", "degrees")
    histogram = coordinates.groupBy("stop_id", "axis", "degrees").count()
    observed = (
        summarize_histogram(
            histogram, ["stop_id", "axis"], "degrees", 1e-5, {"median": 0.5}
        )
        .groupBy(expr("string(stop_id) AS stop_id"))
        .agg(
            expr("max(total) AS reports"),
            expr("max(if(axis = 'lat', median, NULL)) AS observed_lat"),
            expr("max(if(axis = 'lon', median, NULL)) AS observed_lon"),
        )
    )
    offset = great_circle_m("observed_lat", "observed_lon", "lat", "lon")
    verdict = f"""CASE WHEN listed IS NULL THEN 'unknown_stop'
                       WHEN reports = 0 THEN 'unobserved'
                       WHEN offset_m IS NULL THEN 'unlocated'
                       WHEN reports <= {LOW_SUPPORT_REPORTS} THEN 'thin_evidence'
                       WHEN offset_m > {MISPLACED_THRESHOLD_M} THEN 'misplaced'
                       ELSE 'confirmed' END"""
    return (
        observed.join(stops.withColumn("listed", lit(True)), "stop_id", "full")
        .fillna(0, "reports")
        .withColumn(
            "offset_m", when(valid_coordinates() & (col("reports") > 0), offset)
        )
        .selectExpr(*observed.columns, "name", "offset_m", f"{verdict} AS verdict")
    )

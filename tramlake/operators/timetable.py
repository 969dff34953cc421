"""Derive stop times, service frequencies and stop patterns from the timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr

from tramlake.functions.clock import timetable_seconds
from tramlake.operators.ordering import with_row_number


def timed_calls(stop_times: DataFrame) -> DataFrame:
    """Return one row per trip and stop sequence, with ``due`` in seconds into the service day.

    Timetables often publish times only at timepoints. Missing times are linearly interpolated from
    the previous timepoint's departure to the next one's arrival, ignoring gaps in sequence numbers.
    If a stop has only an arrival or a departure time, that value is used for both.
    """
    trip_window = "OVER (PARTITION BY trip_id ORDER BY stop_sequence)"
    arrival = F.min(timetable_seconds("arrival_time"))
    departure = F.min(timetable_seconds("departure_time"))
    timepoint = "if(due IS NULL, NULL, struct(due, leaves, place))"
    segment_count = "(after.place - before.place)"
    elapsed = (
        f"(after.due - before.leaves) * (place - before.place) DIV {segment_count}"
    )
    return (
        stop_times.dropna(subset=["trip_id", "stop_sequence"])
        .groupBy("stop_sequence", "trip_id")
        .agg(
            F.min("stop_id").alias("stop_id"),
            coalesce(arrival, departure).alias("due"),
            coalesce(departure, arrival).alias("leaves"),
        )
        .selectExpr("*", f"bigint(row_number() {trip_window}) AS place")
        .selectExpr(
            "*",
            f"lag({timepoint}) IGNORE NULLS {trip_window} AS before",
            f"lead({timepoint}) IGNORE NULLS {trip_window} AS after",
        )
        .selectExpr(
            "trip_id",
            "stop_sequence",
            "stop_id",
            f"coalesce(due, int(before.leaves + {elapsed})) AS due",
            "due IS NOT NULL AS published",
        )
    )


def scheduled_frequency(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Count departures per stop, service and service-day hour. Hours can exceed 24."""
    departures = (
        stop_times.filter("stop_id IS NOT NULL")
        .select(
            "trip_id", "stop_id", timetable_seconds("departure_time").alias("seconds")
        )
        .filter("seconds IS NOT NULL")
        .distinct()
    )
    # A trip listed under several routes counts for each route, but as only one departure.
    trip_routes = (
        trips.select("trip_id", "service_id", "route_id")
        .distinct()
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY trip_id, service_id ORDER BY route_id) AS listing",
        )
    )
    return (
        departures.join(trip_routes, "trip_id")
        .groupBy("stop_id", "service_id", expr("int(seconds DIV 3600) AS service_hour"))
        .agg(
            expr("count_if(listing = 1) AS departures"),
            expr("count(DISTINCT route_id) AS route_count"),
            expr("min(seconds) AS first_seconds"),
            expr("max(seconds) AS last_seconds"),
        )
    )


def trip_patterns(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the distinct stop sequences per route and direction, ranked by trip count."""
    route_keys = ["route_id", "direction_id"]
    sorted_stops = "sort_array(collect_list(struct(stop_sequence, stop_id)))"
    patterns = (
        stop_times.dropna(subset=["trip_id", "stop_sequence", "stop_id"])
        .groupBy("stop_sequence", "trip_id")
        .agg(expr("min(stop_id) AS stop_id"))
        .groupBy("trip_id")
        .agg(expr(f"{sorted_stops}.stop_id AS stop_ids"))
        .join(trips.select("trip_id", *route_keys).distinct(), "trip_id")
        .groupBy(*route_keys, "stop_ids")
        .agg(expr("count(*) AS trip_count"), expr("min(trip_id) AS first_trip_id"))
    )
    order_by = [desc("trip_count"), "first_trip_id"]
    return with_row_number(
        patterns, route_keys, order_by, "place", bounded_by=trips
    ).selectExpr(
        *route_keys,
        "int(place) AS pattern_rank",
        "stop_ids",
        "trip_count",
        "first_trip_id",
    )

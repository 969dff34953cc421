"""Graph algorithms on the timetable: connected components, fewest rides and earliest arrivals.

Searches traverse the bipartite stop-trip graph, one ride per iteration, to avoid enumerating stop
pairs within a trip. Each iteration is materialized to shared scratch storage until convergence.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tramlake.functions.clock import timetable_seconds
from tramlake.operators.components import component_roots
from tramlake.operators.joins import join_summary
from tramlake.runtime import materialize, materialize_and_count

_CALL_COLUMNS = ["trip_id", "stop_id", "stop_sequence"]


def network_components(stop_times: DataFrame) -> DataFrame:
    """Return each stop's connected component, identified by its minimum stop id, and its size."""
    trip_stops = stop_times.select("trip_id", "stop_id").dropna()
    anchors = trip_stops.groupBy("trip_id").agg(expr("min(stop_id) AS anchor"))
    # Link each stop to the minimum stop id of each of its trips to build a stop-only graph.
    edges = materialize(
        trip_stops.distinct()
        .join(anchors, "trip_id")
        .groupBy("stop_id", "anchor")
        .count(),
        "stop-links",
    )
    roots = component_roots(edges.select("stop_id", "anchor"))
    stops = (
        edges.groupBy("stop_id")
        .agg(expr("sum(if(stop_id = anchor, count, 0)) AS trips_anchored"))
        .join(roots, expr("stop_id = node"), "left")
        .selectExpr(
            "stop_id", "coalesce(root, stop_id) AS component_id", "trips_anchored"
        )
    )
    component_sizes = stops.groupBy("component_id").agg(
        expr("count(*) AS component_stops"),
        expr("sum(trips_anchored) AS component_trips"),
    )
    return join_summary(stops, component_sizes, "component_id").select(
        "stop_id", "component_id", "component_stops", "component_trips"
    )


def _build_origin_row(stop_times: DataFrame, origin: str, *columns: str) -> DataFrame:
    one_row = stop_times.sparkSession.range(1, numPartitions=1)
    return one_row.select(lit(origin).alias("stop_id"), *map(expr, columns))


def _deduplicate_trip_patterns(trip_stops: DataFrame) -> DataFrame:
    """Keep the rows of one representative trip per distinct stop pattern.

    Most trips repeat another trip's pattern at a later time. Patterns are fingerprinted by two
    sums of 64-bit hashes, which allows partial aggregation without collecting any trip's stops.
    """
    hash_sums = ", ".join(
        f"sum(CAST(xxhash64({seed}, stop_id, stop_sequence) AS decimal(20)))"
        for seed in (1, 2)
    )
    representative_trips = (
        trip_stops.groupBy("trip_id")
        .agg(expr(f"struct({hash_sums}) AS pattern"))
        .groupBy("pattern")
        .agg(expr("min(trip_id) AS trip_id"))
    )
    return trip_stops.join(representative_trips, "trip_id", "left_semi")


def fewest_rides(stop_times: DataFrame, origin: str) -> DataFrame:
    """Compute the minimum number of ``rides`` to each stop reachable from ``origin``."""
    trip_stops = materialize(
        _deduplicate_trip_patterns(stop_times.select(*_CALL_COLUMNS).dropna()),
        "patterns",
    )
    reached = _build_origin_row(stop_times, origin, "0 AS rides")
    for rides in count(1):
        boardings = (
            trip_stops.join(reached.filter(f"rides = {rides - 1}"), "stop_id")
            .groupBy("trip_id")
            .agg(expr("min(stop_sequence) AS boarded_at"))
        )
        candidates = (
            join_summary(trip_stops, boardings, "trip_id")
            .filter("stop_sequence > boarded_at")
            .selectExpr("stop_id", f"{rides} AS rides")
        )
        min_rides = (
            reached.unionByName(candidates)
            .groupBy("stop_id")
            .agg(expr("min(rides) AS rides"))
        )
        reached, new_stop_count = materialize_and_count(
            min_rides, f"rides = {rides}", "fewest-rides"
        )
        if not new_stop_count:
            return reached


def _find_newly_reachable_boardings(
    trip_stops: DataFrame, labels: DataFrame
) -> DataFrame:
    """Find the departures that became reachable in the previous iteration.

    Later departures from a stop were evaluated in earlier iterations. A boarding is pruned unless
    it departs earlier than every boarding at a preceding stop of the same trip.
    """
    min_preceding_departure = """min(departs) OVER (PARTITION BY trip_id ORDER BY boarded_at
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        trip_stops.join(labels.filter("NOT earliest <=> previous"), "stop_id")
        .filter("departure >= earliest AND (previous IS NULL OR departure < previous)")
        .groupBy("trip_id", expr("stop_sequence AS boarded_at"))
        .agg(expr("min(departure) AS departs"))
        .selectExpr("*", f"{min_preceding_departure} AS rival")
        .filter("rival IS NULL OR departs < rival")
    )


def earliest_arrival(
    stop_times: DataFrame, origin: str, start_seconds: int
) -> DataFrame:
    """Compute each stop's earliest scheduled arrival from ``origin`` at ``start_seconds``.

    Assumes that every trip runs, transfers take no time and there is no walking between stops.
    """
    parsed_stop_times = stop_times.dropna(subset=_CALL_COLUMNS).select(
        *_CALL_COLUMNS,
        timetable_seconds("arrival_time").alias("arrival"),
        timetable_seconds("departure_time").alias("departure"),
    )
    trip_stops = materialize(
        parsed_stop_times.filter(f"greatest(arrival, departure) >= {start_seconds:d}"),
        "calls",
    )
    labels = _build_origin_row(
        stop_times, origin, f"{start_seconds:d} AS earliest", "int(NULL) AS previous"
    )
    improved_count = 1
    while improved_count:
        candidates = (
            trip_stops.join(labels, "stop_id", "left")
            .filter("arrival < earliest OR earliest IS NULL")
            .transform(
                join_summary,
                _find_newly_reachable_boardings(trip_stops, labels),
                "trip_id",
            )
            .filter("stop_sequence > boarded_at AND arrival >= departs")
            .selectExpr("stop_id", "arrival AS earliest", "int(NULL) AS previous")
        )
        updated_labels = (
            labels.selectExpr("stop_id", "earliest", "earliest AS previous")
            .unionByName(candidates)
            .groupBy("stop_id")
            .agg(expr("min(earliest) AS earliest"), expr("min(previous) AS previous"))
        )
        labels, improved_count = materialize_and_count(
            updated_labels, "NOT earliest <=> previous", "arrivals"
        )
    return labels.selectExpr(
        "stop_id",
        "earliest AS arrival_seconds",
        f"earliest - {start_seconds:d} AS travel_seconds",
    )

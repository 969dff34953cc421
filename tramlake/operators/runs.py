"""Observed trip metrics: runs, stop arrivals, delays, headways and travel times.

A run is one vehicle on one trip on one service day. An arrival is a run's first ``STOPPED_AT``
report for a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tramlake.functions import clock
from tramlake.functions.text import non_empty
from tramlake.functions.transit import STOPPED_AT, scheduled_trip_id
from tramlake.operators.fleet import RECENCY_ORDER
from tramlake.operators.joins import join_summary
from tramlake.operators.ordering import first_per_group
from tramlake.operators.quantiles import summarize_histogram
from tramlake.schemas import HOME_AGENCY

RUN_KEY = ["vehicle_id", "trip_id", "service_date"]

EARLY_BELOW_SECONDS = -60
LATE_ABOVE_SECONDS = 300
SERVICE_BREAK_SECONDS = 3600

_SCHEDULED_CALL_KEY = ["schedule_trip", "stop_sequence"]
_TRAVEL_BUCKET_SECONDS = 60
_MIN_ID = -(1 << 63)


def run_reports(positions: DataFrame) -> DataFrame:
    """Filter to the reports that belong to a run and add their ``service_date``."""
    has_run_key = clock.has_time() & non_empty("vehicle_id", "trip_id")
    return positions.filter(has_run_key).withColumn(
        "service_date", clock.service_date()
    )


def arrivals(positions: DataFrame, *columns: str) -> DataFrame:
    """Return one arrival per run and ``stop_sequence``, with its id, timestamp and ``columns``."""
    is_stopped = f"current_status = {STOPPED_AT} AND current_stop_sequence IS NOT NULL"
    reports = run_reports(positions.filter(is_stopped)).selectExpr(
        *RUN_KEY, "current_stop_sequence AS stop_sequence", *RECENCY_ORDER, *columns
    )
    return first_per_group(reports, [*RUN_KEY, "stop_sequence"], RECENCY_ORDER)


def with_next_arrival(stop_arrivals: DataFrame, *columns: str) -> DataFrame:
    """Add a ``next`` struct with the sequence, time and ``columns`` of the run's next arrival."""
    fields = ", ".join(["stop_sequence", "timestamp", *columns])
    run_window = f"PARTITION BY {', '.join(RUN_KEY)} ORDER BY stop_sequence"
    return stop_arrivals.selectExpr(
        "*", f"lead(struct({fields})) OVER ({run_window}) AS next"
    )


def with_scheduled_time(
    stop_arrivals: DataFrame, stop_times: DataFrame, agency: str
) -> DataFrame:
    """Add ``scheduled_seconds``, the earliest valid scheduled time for each arrival."""
    earliest = F.min(clock.timetable_seconds("arrival_time")).alias("scheduled_seconds")
    times = stop_times.groupBy(expr("trip_id AS schedule_trip"), "stop_sequence").agg(
        earliest
    )
    keyed_arrivals = stop_arrivals.withColumn(
        "schedule_trip", scheduled_trip_id(agency)
    )
    return join_summary(keyed_arrivals, times, _SCHEDULED_CALL_KEY, "left").drop(
        "schedule_trip"
    )


def _collect_stop_sequences(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Collect each group's distinct non-null ``stop_sequence`` values into array ``name``.

    Rows are deduplicated first, so a group buffers each value once, however often it repeats. This
    also uses less memory than ``collect_set``, which would sort each task's entire input.
    """
    return (
        df.filter("stop_sequence IS NOT NULL")
        .select(*keys, "stop_sequence")
        .distinct()
        .groupBy(*keys)
        .agg(expr(f"sort_array(collect_list(stop_sequence)) AS {name}"))
    )


def trip_runs(
    positions: DataFrame, stop_times: DataFrame, agency: str = HOME_AGENCY
) -> DataFrame:
    """Summarize each run: start, end, report count and how many scheduled stops were observed.

    Reports are first deduplicated by timestamp, because ``count(DISTINCT timestamp)`` would
    shuffle the state of every other aggregate with each report. The joins then process only one
    row per run or trip.
    """
    reports = run_reports(positions).withColumn(
        "stop_sequence", col("current_stop_sequence")
    )
    # Sort null ids first; without the coalesce, ``min_by`` would skip them.
    first_route = expr(f"min_by(route_id, coalesce(id, {_MIN_ID})) AS route_id")
    deduplicated = reports.groupBy(*RUN_KEY, "timestamp").agg(first_route)
    runs = deduplicated.groupBy(*RUN_KEY).agg(
        expr("min_by(route_id, timestamp) AS route_id"),
        expr("min(timestamp) AS started_at"),
        expr("max(timestamp) AS ended_at"),
        clock.whole_seconds_between("min(timestamp)", "max(timestamp)").alias(
            "duration_seconds"
        ),
        expr("count(*) AS reports"),
    )
    agency_stop_times = stop_times.filter(
        col("trip_id").startswith(f"{agency}:")
    ).selectExpr("trip_id AS schedule_trip", "stop_sequence")
    scheduled_stops = _collect_stop_sequences(
        agency_stop_times, ["schedule_trip"], "scheduled"
    )
    join_condition = scheduled_trip_id(agency) == col("schedule_trip")
    return (
        runs.join(_collect_stop_sequences(reports, RUN_KEY, "seen"), RUN_KEY, "left")
        .transform(join_summary, scheduled_stops, join_condition, "left")
        .selectExpr(
            *runs.columns,
            "coalesce(array_size(scheduled), 0L) AS scheduled_calls",
            "coalesce(array_size(array_intersect(scheduled, seen)), 0L) AS seen_calls",
        )
    )


def _with_delay(
    stop_arrivals: DataFrame, stop_times: DataFrame, agency: str
) -> DataFrame:
    return (
        with_scheduled_time(stop_arrivals, stop_times, agency)
        .withColumn("second", clock.second_of_day("timestamp"))
        .withColumn(
            "delay_seconds", clock.nearest_day_offset("second - scheduled_seconds")
        )
    )


def schedule_adherence(
    positions: DataFrame, stop_times: DataFrame, agency: str = HOME_AGENCY
) -> DataFrame:
    """Compute each arrival's delay against the schedule; positive is late, null is unscheduled."""
    return _with_delay(arrivals(positions, "stop_id"), stop_times, agency).selectExpr(
        *RUN_KEY,
        "stop_sequence",
        "stop_id",
        "timestamp AS arrived_at",
        "scheduled_seconds",
        "delay_seconds",
    )


def on_time_performance(
    positions: DataFrame, stop_times: DataFrame, agency: str = HOME_AGENCY
) -> DataFrame:
    """Compute on-time performance per route and service day.

    Delays are whole seconds within one day, so the exact percentiles never hold more than 86,400
    counters for a group.
    """
    on_time = f"count_if(delay_seconds BETWEEN {EARLY_BELOW_SECONDS} AND {LATE_ABOVE_SECONDS})"
    percentiles = "percentile(delay_seconds, array(0.5, 0.9))"
    return (
        _with_delay(arrivals(positions, "route_id"), stop_times, agency)
        .filter("scheduled_seconds IS NOT NULL")
        .groupBy("route_id", "service_date")
        .agg(
            expr("count(*) AS arrivals"),
            expr(f"count_if(delay_seconds < {EARLY_BELOW_SECONDS}) AS early"),
            expr(f"{on_time} AS on_time"),
            expr(f"count_if(delay_seconds > {LATE_ABOVE_SECONDS}) AS late"),
            expr(f"{on_time} / count(*) AS on_time_share"),
            expr(f"{percentiles}[0] AS median_delay"),
            expr(f"{percentiles}[1] AS p90_delay"),
        )
    )


def observed_headways(positions: DataFrame) -> DataFrame:
    """Compute headways at each stop and the expected wait for a rider arriving at random.

    Simultaneous arrivals are pre-aggregated, so only each day's distinct timestamps are sorted.
    """
    group_keys = ["route_id", "direction_id", "stop_id", "service_date"]
    prev_arrival = (
        f"lag(timestamp) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY timestamp)"
    )
    return (
        arrivals(positions, "route_id", "direction_id", "stop_id")
        .filter("route_id <> '' AND stop_id IS NOT NULL")
        .groupBy(*group_keys, "timestamp")
        .count()
        .withColumn("gap", clock.seconds_between(prev_arrival, "timestamp"))
        .withColumn("gap", expr(f"if(gap <= {SERVICE_BREAK_SECONDS}, gap, NULL)"))
        .groupBy(*group_keys)
        .agg(
            expr("count(gap) + sum(count - 1) AS headways"),
            expr("coalesce(sum(gap), 0) AS total"),
            expr("coalesce(max(gap), 0) AS max_headway"),
            expr("sum(gap * gap) AS squares"),
        )
        .filter("headways > 0")
        .selectExpr(
            *group_keys,
            "headways",
            "total / headways AS mean_headway",
            "max_headway",
            "try_divide(squares, 2 * total) AS expected_wait",
        )
    )


def segment_travel_times(positions: DataFrame) -> DataFrame:
    """Compute mean, median and p90 travel time in seconds between consecutively observed stops."""
    keys = ["from_stop_id", "to_stop_id"]
    histogram = (
        with_next_arrival(arrivals(positions, "stop_id"), "stop_id")
        .filter(
            "stop_id IS NOT NULL AND next.stop_id IS NOT NULL AND next.timestamp > timestamp"
        )
        .groupBy(
            expr("stop_id AS from_stop_id"),
            expr("next.stop_id AS to_stop_id"),
            clock.seconds_between("timestamp", "next.timestamp").alias("seconds"),
        )
        .count()
    )
    percentiles = {"median_seconds": 0.5, "p90_seconds": 0.9}
    stats = summarize_histogram(
        histogram, keys, "seconds", _TRAVEL_BUCKET_SECONDS, percentiles
    )
    return stats.selectExpr(
        *keys, "total AS traversals", "mean AS mean_seconds", *percentiles
    )

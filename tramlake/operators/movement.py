"""Per-vehicle time series: route assignments, map replay frames and distance driven.

No window partition sorts more than one day of a vehicle's distinct timestamps, so a heavily skewed
vehicle id does not stall the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tramlake.functions.clock import ceil_time, has_time, seconds_between
from tramlake.functions.geo import great_circle_m, valid_coordinates
from tramlake.functions.text import non_empty
from tramlake.functions.transit import MAX_PLAUSIBLE_SPEED
from tramlake.operators.fleet import RECENCY_ORDER
from tramlake.operators.ordering import last_per_group

FRAME_SECONDS = 300
FRAMES_SHOWN = 2
MAX_STEP_SECONDS = 300


def deduplicate_positions(
    positions: DataFrame, *columns: str, day: str | None = None
) -> DataFrame:
    """Deduplicate by vehicle and timestamp, taking ``columns`` from the row with the highest id.

    Input already partitioned by vehicle and the column named by ``day`` is not shuffled again.
    """
    latest_values = (expr(f"max_by({name}, id) AS {name}") for name in columns)
    dedup_keys = (
        ["vehicle_id", day, "timestamp"] if day else ["timestamp", "vehicle_id"]
    )
    return positions.groupBy(*dedup_keys).agg(*latest_values)


def _stretches_by_day(positions: DataFrame) -> DataFrame:
    """Group a vehicle's consecutive reports on one route into intervals, split at midnight.

    ``valid_to`` is null for the last interval of each day.
    """
    daily_window = "OVER (PARTITION BY vehicle_id, day ORDER BY {})".format
    route_changed = (
        f"route_id IS DISTINCT FROM lag(route_id) {daily_window('timestamp')}"
    )
    return (
        deduplicate_positions(positions.filter(has_time()), "route_id")
        .selectExpr("*", "CAST(timestamp AS date) AS day")
        .selectExpr("*", f"{route_changed} AS changed")
        .selectExpr("*", f"count_if(changed) {daily_window('timestamp')} AS stretch")
        .groupBy("vehicle_id", "day", "stretch", "route_id")
        .agg(
            expr("min(timestamp) AS valid_from"),
            expr("max(timestamp) AS last_seen"),
            expr("count(*) AS reports"),
        )
        .selectExpr(
            "*",
            f"lead(valid_from) {daily_window('valid_from')} AS valid_to",
            f"row_number() {daily_window('valid_from')} = 1 AS opens_day",
        )
    )


def vehicle_route_assignments(positions: DataFrame) -> DataFrame:
    """Build contiguous validity intervals for each vehicle's assigned route, if any.

    Intervals are computed per day. Only a day's first and last intervals can extend into another
    day, so only these two enter the window over the vehicle's full history.
    """
    window = "OVER (PARTITION BY vehicle_id, inner_day ORDER BY valid_from)"
    is_continuation = (
        f"lag(valid_to) {window} IS NULL AND route_id <=> lag(route_id) {window}"
    )
    return (
        _stretches_by_day(positions)
        .selectExpr("*", "if(opens_day OR valid_to IS NULL, NULL, day) AS inner_day")
        .selectExpr(
            "*",
            f"{is_continuation} AS continues",
            f"coalesce(valid_to, lead(valid_from) {window}) AS ends",
        )
        .selectExpr("*", f"count_if(NOT continues) {window} AS assignment")
        .groupBy("vehicle_id", "inner_day", "assignment", "route_id")
        .agg(
            expr("min(valid_from) AS valid_from"),
            expr("max_by(ends, last_seen) AS valid_to"),
            expr("max(last_seen) AS last_seen"),
            expr("sum(reports) AS reports"),
        )
        .select(
            "vehicle_id", "valid_from", "valid_to", "last_seen", "route_id", "reports"
        )
    )


def fleet_replay(
    positions: DataFrame,
    frame_seconds: int = FRAME_SECONDS,
    frames_shown: int = FRAMES_SHOWN,
) -> DataFrame:
    """Resample reports into fixed-interval map frames with each vehicle's last known position.

    A position is forward-filled to span ``frames_shown`` frames unless a newer one replaces it.
    """
    frame_keys = ["frame_time", "vehicle_id"]
    display_columns = ["route_id", "lat", "lon", "bearing"]
    reports = positions.filter(has_time() & valid_coordinates()).select(
        ceil_time("timestamp", frame_seconds).alias("frame_time"),
        "vehicle_id",
        *RECENCY_ORDER,
        *display_columns,
    )
    frame_times = ", ".join(
        f"frame_time + INTERVAL {offset * frame_seconds} SECONDS"
        for offset in range(frames_shown)
    )
    forward_filled = last_per_group(reports, frame_keys, RECENCY_ORDER).withColumn(
        "frame_time", expr(f"explode(array({frame_times}))")
    )
    return last_per_group(forward_filled, frame_keys, RECENCY_ORDER).selectExpr(
        *frame_keys, "timestamp AS reported_at", *display_columns
    )


def vehicle_daily_distance(positions: DataFrame) -> DataFrame:
    """Compute metres driven per vehicle and day. Implausibly fast steps count as jumps instead.

    Positions from a day's last minutes are also copied into the next day's window partition, so
    that steps crossing midnight are included.
    """
    valid_positions = positions.filter(
        has_time() & non_empty("vehicle_id") & valid_coordinates()
    )
    event_date = "CAST(timestamp AS date)"
    lookahead_date = f"CAST(timestamp + INTERVAL {MAX_STEP_SECONDS} SECONDS AS date)"
    daily_window = "OVER (PARTITION BY vehicle_id, report_date ORDER BY timestamp)"
    steps = (
        deduplicate_positions(valid_positions, "lat", "lon")
        .selectExpr(
            "*",
            f"explode(array_distinct(array({event_date}, {lookahead_date}))) AS report_date",
        )
        .selectExpr("*", f"lag(struct(timestamp, lat, lon)) {daily_window} AS before")
        .filter(f"report_date = {event_date}")
        .withColumns(
            {
                "seconds": seconds_between("before.timestamp", "timestamp"),
                "metres": great_circle_m("before.lat", "before.lon", "lat", "lon"),
            }
        )
    )
    within_max_gap = f"seconds <= {MAX_STEP_SECONDS}"
    is_valid_step = f"{within_max_gap} AND metres <= {MAX_PLAUSIBLE_SPEED} * seconds"
    return steps.groupBy("vehicle_id", "report_date").agg(
        expr("count(*) AS fixes"),
        expr(
            f"count_if({within_max_gap} AND metres > {MAX_PLAUSIBLE_SPEED} * seconds) AS jumps"
        ),
        expr(f"sum(if({is_valid_step}, metres, 0)) AS distance_m"),
        expr(f"sum(if({is_valid_step}, seconds, 0)) AS tracked_seconds"),
    )

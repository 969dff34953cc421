"""Live arrival boards: upcoming vehicles and their expected arrival times at each stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, floor, lit

from tramlake.functions.clock import (
    nearest_occurrence,
    seconds_between,
    timetable_seconds,
)
from tramlake.functions.text import non_empty
from tramlake.functions.transit import STOPPED_AT
from tramlake.operators.fleet import RECENCY_ORDER, last_update, latest_position
from tramlake.operators.joins import join_summary
from tramlake.operators.ordering import first_per_group, last_per_group, with_row_number
from tramlake.runtime import materialize
from tramlake.schemas import HOME_AGENCY

LIVE_SECONDS = 300
DELAY_LOOKBACK_SECONDS = 3600

_CALL_KEY = ["vehicle_id", "trip_id", "stop_sequence"]


def _join_trip_calls(live: DataFrame, stop_times: DataFrame, agency: str) -> DataFrame:
    """Join live vehicles to their trips' timed calls, resolving times to the day nearest to now."""
    live_trips = live.withColumn("scheduled_trip", concat(lit(f"{agency}:"), "trip_id"))
    live_stop_times = (
        stop_times.withColumnRenamed("trip_id", "scheduled_trip")
        .join(live_trips, "scheduled_trip", "left_semi")
        .withColumn("seconds", timetable_seconds("arrival_time"))
        .select("scheduled_trip", "stop_sequence", "stop_id", "seconds")
        .dropna()
    )
    calls = first_per_group(
        live_stop_times, ["scheduled_trip", "stop_sequence"], ["seconds", "stop_id"]
    )
    scheduled_at = nearest_occurrence("seconds", "now")
    return live_trips.join(calls, "scheduled_trip").withColumn(
        "scheduled_at", scheduled_at
    )


def _get_latest_delays(recent_reports: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each vehicle's delay at its latest ``STOPPED_AT`` report on its current trip."""
    stopped = recent_reports.filter(f"current_status = {STOPPED_AT}")
    matched = stopped.withColumnRenamed("current_stop_sequence", "stop_sequence").join(
        calls.select(*_CALL_KEY, "scheduled_at"), _CALL_KEY
    )
    delay = floor(seconds_between("scheduled_at", "timestamp")).cast("int")
    delays = matched.select("vehicle_id", *RECENCY_ORDER, delay.alias("delay_seconds"))
    return last_per_group(delays, ["vehicle_id"], RECENCY_ORDER).drop(*RECENCY_ORDER)


def arrival_boards(
    positions: DataFrame, stop_times: DataFrame, agency: str = HOME_AGENCY
) -> DataFrame:
    """Return one row per live vehicle and upcoming call, ranked at each stop by expected time.

    "Now" is the latest timestamp in ``positions``. A vehicle is live if its latest report has a
    stop sequence and is at most five minutes old. Its latest delay within the last hour is carried
    forward, defaulting to zero. Expected times are clamped to be no earlier than now.
    """
    columns = [
        "vehicle_id",
        "route_id",
        "trip_id",
        "current_stop_sequence",
        "current_status",
    ]
    recent_reports = (
        positions.select(
            *RECENCY_ORDER, *columns, last_update(positions).scalar().alias("now")
        )
        .filter(f"timestamp >= now - INTERVAL {DELAY_LOOKBACK_SECONDS} SECONDS")
        .filter(non_empty("vehicle_id"))
    )
    recent_reports = materialize(recent_reports, "recent-reports")
    live = latest_position(recent_reports).filter(
        f"timestamp >= now - INTERVAL {LIVE_SECONDS} SECONDS"
    )
    calls = _join_trip_calls(live, stop_times, agency)
    upcoming = (
        calls.filter("stop_sequence >= current_stop_sequence")
        .transform(
            join_summary,
            _get_latest_delays(recent_reports, calls),
            "vehicle_id",
            "left",
        )
        .fillna(0, "delay_seconds")
        .selectExpr(
            "stop_id",
            "vehicle_id",
            "route_id",
            "trip_id",
            "stop_sequence",
            "scheduled_at",
            "delay_seconds",
            "greatest(scheduled_at + INTERVAL 1 SECOND * delay_seconds, now) AS expected_at",
        )
    )
    upcoming = materialize(upcoming, "coming-calls")
    order_by = ["expected_at", "vehicle_id", "stop_sequence"]
    board = with_row_number(
        upcoming, ["stop_id"], order_by, "board_position", bounded_by=upcoming
    )
    return board.select("stop_id", "board_position", *upcoming.columns[1:])

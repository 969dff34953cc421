"""Completeness and data quality metrics for the recorded feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tramlake.functions.clock import (
    floor_time,
    has_time,
    week_start,
    whole_seconds_between,
)
from tramlake.functions.geo import valid_coordinates
from tramlake.functions.transit import scheduled_trip_id
from tramlake.operators.joins import join_summary
from tramlake.operators.ordering import with_preceding_max, with_previous
from tramlake.operators.positions import LATE_AFTER_SECONDS
from tramlake.schemas import HOME_AGENCY, REPORT_COLUMNS

OUTAGE_SECONDS = 180

SIZE_STATISTICS = [
    "mean_rows",
    "stddev_rows",
    "min_rows",
    "p25_rows",
    "p50_rows",
    "p75_rows",
    "max_rows",
]
TIME_COVERAGE = ["min_timestamp", "max_timestamp", "span_seconds"]

_REPORT_DATE = "CAST(timestamp AS date) AS report_date"


def rows_per_timestamp(positions: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each snapshot (distinct non-null timestamp)."""
    row_count = expr("count(*) AS row_count")
    return positions.filter("timestamp IS NOT NULL").groupBy("timestamp").agg(row_count)


def describe_snapshots(snapshot_sizes: DataFrame, *keys: str) -> DataFrame:
    """Compute time coverage and snapshot size statistics from ``rows_per_timestamp`` output.

    Exact quartiles need one counter per distinct size. Since sizes sum to the total row count n,
    there are at most sqrt(2n) counters: about a million for a trillion rows.
    """
    quartiles = "percentile(row_count, array(0.25, 0.5, 0.75))"
    return snapshot_sizes.groupBy(*keys).agg(
        expr("coalesce(sum(row_count), 0) AS total_rows"),
        expr("count(*) AS snapshots"),
        expr("min(timestamp) AS min_timestamp"),
        expr("max(timestamp) AS max_timestamp"),
        whole_seconds_between("min(timestamp)", "max(timestamp)").alias("span_seconds"),
        expr("avg(row_count) AS mean_rows"),
        expr("stddev_samp(row_count) AS stddev_rows"),
        expr("min(row_count) AS min_rows"),
        expr(f"{quartiles}[0] AS p25_rows"),
        expr(f"{quartiles}[1] AS p50_rows"),
        expr(f"{quartiles}[2] AS p75_rows"),
        expr("max(row_count) AS max_rows"),
    )


def snapshot_size_stats(positions: DataFrame) -> DataFrame:
    """Compute time coverage and snapshot size statistics per week."""
    snapshot_sizes = rows_per_timestamp(positions).withColumn(
        "week_start", week_start()
    )
    return describe_snapshots(snapshot_sizes, "week_start")


def feed_outages(
    positions: DataFrame, threshold_seconds: int = OUTAGE_SECONDS
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` in which no vehicle reported.

    No such gap fits inside a time bucket of that length, so each bucket is reduced to its first
    and last snapshot before consecutive buckets are compared.
    """
    buckets = (
        positions.filter(has_time())
        .groupBy("timestamp")
        .agg(expr("count(DISTINCT vehicle_id) AS vehicles"))
        .groupBy(floor_time("timestamp", threshold_seconds).alias("slot"))
        .agg(
            expr("min(timestamp) AS gap_end"),
            expr("min_by(vehicles, timestamp) AS vehicles_after"),
            expr(
                "(max(timestamp) AS at, max_by(vehicles, timestamp) AS vehicles) AS closing"
            ),
        )
    )
    day = expr("CAST(slot AS date)")
    return (
        with_previous(
            buckets, keys=[], order=["slot"], block=day, value="closing", name="before"
        )
        .filter(f"gap_end - before.at > INTERVAL {threshold_seconds} SECONDS")
        .select(
            expr("before.at AS gap_start"),
            "gap_end",
            whole_seconds_between("before.at", "gap_end").alias("gap_seconds"),
            expr("before.vehicles AS vehicles_before"),
            "vehicles_after",
        )
    )


def feed_freshness(polls: DataFrame) -> DataFrame:
    """Compute poll counts, distinct snapshots and data age per feed and hour from decoded polls.

    A poll's age is the time from its latest position timestamp to ``polled_at``. A stalled feed
    still responds to every poll, but shows many ``polls`` with few ``distinct_snapshots``.
    """
    is_plausible = (
        f"sent -> sent BETWEEN 1 AND unix_seconds(polled_at) + {LATE_AFTER_SECONDS}"
    )
    latest_timestamp = f"array_max(filter(entities.vehicle.timestamp, {is_plausible}))"
    hour_start = "timestamp_seconds(unix_seconds(polled_at) DIV 3600 * 3600)"
    return (
        polls.selectExpr(
            "*", "entities IS NULL AS malformed", f"{latest_timestamp} AS newest"
        )
        .selectExpr("*", "unix_seconds(polled_at) - newest AS age")
        .groupBy("feed", expr(f"{hour_start} AS hour_start"))
        .agg(
            expr("count(*) AS polls"),
            expr("count_if(malformed) AS malformed_polls"),
            expr("count(DISTINCT newest) AS distinct_snapshots"),
            expr(f"count_if(age > {LATE_AFTER_SECONDS}) AS stale_polls"),
            expr("avg(age) AS mean_age_seconds"),
            expr("max(age) AS max_age_seconds"),
        )
    )


def _late_rows_daily(positions: DataFrame) -> DataFrame:
    """Count rows per day arriving over ``LATE_AFTER_SECONDS`` out of order for their vehicle."""
    with_running_max = with_preceding_max(
        positions.select("vehicle_id", "id", "timestamp"),
        keys=["vehicle_id"],
        position="id",
        value="timestamp",
        name="newest_before",
    )
    late_rows = with_running_max.filter(
        f"newest_before - timestamp > INTERVAL {LATE_AFTER_SECONDS} SECONDS"
    )
    return late_rows.groupBy(expr(_REPORT_DATE)).agg(expr("count(*) AS late_rows"))


def _flag_unknown_keys(
    rows: DataFrame, known: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a boolean column ``name`` flagging non-null ``key`` values missing from ``known``."""
    known_keys = known.selectExpr(key, f"false AS {name}").distinct()
    is_unknown = expr(f"coalesce({name}, {key} IS NOT NULL)")
    return join_summary(rows, known_keys, key, "left").withColumn(name, is_unknown)


def position_quality_daily(
    positions: DataFrame, stops: DataFrame, trips: DataFrame, agency: str = HOME_AGENCY
) -> DataFrame:
    """Count duplicate and late rows, missing and invalid coordinates, and unknown ids per day.

    All metrics except late rows come from one scan, pre-aggregated by day, stop and trip before
    any join.
    """
    missing_coordinates = expr("lat IS NULL OR lon IS NULL")
    quality_flags = ["no_position", "bad_position", "unknown_stop", "unknown_trip"]
    return (
        positions.groupBy(*REPORT_COLUMNS)
        .count()
        .groupBy(
            expr(_REPORT_DATE),
            expr("string(stop_id) AS stop_id"),
            scheduled_trip_id(agency).alias("trip_id"),
            missing_coordinates.alias("no_position"),
            (~missing_coordinates & ~valid_coordinates()).alias("bad_position"),
        )
        .agg(expr("sum(count) AS rows"), expr("sum(count - 1) AS repeats"))
        .transform(_flag_unknown_keys, stops, "stop_id", "unknown_stop")
        .transform(_flag_unknown_keys, trips, "trip_id", "unknown_trip")
        .groupBy("report_date")
        .agg(
            expr("sum(rows) AS row_count"),
            expr("sum(repeats) AS repeated_rows"),
            *(expr(f"sum(if({flag}, rows, 0)) AS {flag}") for flag in quality_flags),
        )
        .join(_late_rows_daily(positions), "report_date", "left")
        .fillna(0, "late_rows")
        .select(
            "report_date", "row_count", "repeated_rows", "late_rows", *quality_flags
        )
    )

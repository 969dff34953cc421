"""Service calendar expansion and scheduled versus operated trip metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    least,
    lit,
)

from tramlake.functions import clock
from tramlake.operators.joins import join_summary
from tramlake.runtime import materialize
from tramlake.schemas import HOME_AGENCY, WEEKDAYS

_DATE_ADDED, _DATE_REMOVED = 1, 2
# Timetable hours have two digits, so a trip ends within this many days after its service date.
_MAX_DAY_OFFSET = 4
# Trips with the same key run on the same dates and depart at the same second.
_DEPARTURE_KEY = ["services", "starts"]


def service_days(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Return one row per ``service_id`` and active ``service_date``, applying exceptions."""
    regular_dates = (
        calendar.filter("start_date <= end_date")
        .selectExpr(
            "*", "explode(sequence(unix_date(start_date), unix_date(end_date))) AS day"
        )
        .withColumn("service_date", date_from_unix_date("day"))
        .filter(f"array({', '.join(WEEKDAYS)})[weekday(service_date)] = 1")
        .selectExpr("service_id", "service_date", f"{_DATE_ADDED} AS exception_type")
    )
    return (
        regular_dates.unionByName(
            calendar_dates.withColumnRenamed("date", "service_date")
        )
        .filter(col("exception_type").isin(_DATE_ADDED, _DATE_REMOVED))
        .groupBy("service_id", "service_date")
        .agg(expr(f"bool_and(exception_type = {_DATE_ADDED}) AS runs"))
        .filter("runs")
        .drop("runs")
    )


def _compute_trip_spans(stop_times: DataFrame) -> DataFrame:
    times = [
        clock.timetable_seconds(name) for name in ("arrival_time", "departure_time")
    ]
    spans = stop_times.groupBy("trip_id").agg(
        least(*map(F.min, times)).alias("starts"),
        greatest(*map(F.max, times)).alias("ends"),
    )
    return spans.filter("starts IS NOT NULL")


def _find_next_reports(departures: DataFrame, reports: DataFrame) -> DataFrame:
    """Find the time of the first report from any vehicle at or after each departure.

    Reports are first reduced to one per second, which bounds the rows sorted per window partition.
    """
    midnight = "CAST(service_date AS timestamp_ntz)"
    report_times = (
        reports.groupBy(clock.floor_time("timestamp", 1))
        .agg(F.min("timestamp").alias("timestamp"))
        .selectExpr(
            "timestamp", f"explode(sequence(0, {_MAX_DAY_OFFSET})) AS days_later"
        )
        .selectExpr("timestamp", "CAST(timestamp AS date) - days_later AS service_date")
        .select(
            "service_date", clock.seconds_between(midnight, "timestamp").alias("heard")
        )
    )
    descending_window = (
        "OVER (PARTITION BY service_date ORDER BY coalesce(heard, starts) DESC)"
    )
    return (
        departures.unionByName(report_times, allowMissingColumns=True)
        .selectExpr(
            *departures.columns, f"min(heard) {descending_window} AS next_heard"
        )
        .filter("starts IS NOT NULL")
    )


def _expand_departures_by_date(
    timetable: DataFrame, service_dates: DataFrame, reports: DataFrame
) -> DataFrame:
    """Expand departures to every date on which any of their services runs; add ``next_heard``."""
    active_dates = (
        timetable.select("services")
        .distinct()
        .withColumn("service_id", explode("services"))
        .join(service_dates, "service_id")
        .select("services", "service_date")
        .distinct()
    )
    departures = (
        timetable.select(*_DEPARTURE_KEY).distinct().join(active_dates, "services")
    )
    # Force a sort-merge join: these rows compress too well to judge broadcast safety by file size.
    return materialize(_find_next_reports(departures, reports), "departures").hint(
        "merge"
    )


def _compute_daily_totals(dated_trips: DataFrame) -> DataFrame:
    """Sum trips and durations per route and date, overall and for trips with feed coverage."""
    has_coverage = "next_heard <= ends"
    trip_seconds = "trips * (ends - starts)"
    return dated_trips.groupBy("route_id", "service_date").agg(
        expr("sum(trips) AS trips"),
        expr(f"sum({trip_seconds}) AS seconds"),
        expr(f"sum(if({has_coverage}, trips, 0)) AS alive_trips"),
        expr(f"sum(if({has_coverage}, {trip_seconds}, 0)) AS alive_seconds"),
    )


def service_delivery(
    trips: DataFrame,
    stop_times: DataFrame,
    service_dates: DataFrame,
    reports: DataFrame,
    agency: str = HOME_AGENCY,
) -> DataFrame:
    """Count scheduled trips by outcome for each route and date from :func:`service_days`.

    A trip is ``operated`` if a report from that service day references it. Otherwise it is
    ``missed`` if any vehicle reported during its scheduled time span, and ``unknown`` if none did.

    The full trip-by-date expansion is aggregated map-side and never materialized or shuffled.
    Operated trips are derived from the reports and subtracted from the trips with feed coverage.
    """
    is_agency_trip = col("trip_id").startswith(f"{agency}:")
    timetable = (
        trips.filter(is_agency_trip)
        .groupBy("trip_id", "route_id")
        .agg(expr("sort_array(collect_set(service_id)) AS services"))
        .join(_compute_trip_spans(stop_times.filter(is_agency_trip)), "trip_id")
    )
    timetable = materialize(timetable, "trip-spans")
    departures = _expand_departures_by_date(timetable, service_dates, reports)
    reported_trips = reports.select(
        concat(lit(f"{agency}:"), "trip_id").alias("trip_id"),
        clock.service_date().alias("service_date"),
    )
    scheduled = (
        timetable.groupBy("route_id", *_DEPARTURE_KEY, "ends")
        .agg(expr("count(*) AS trips"))
        .join(departures, _DEPARTURE_KEY)
    )
    operated = (
        join_summary(timetable, reported_trips.distinct(), "trip_id")
        .join(departures, [*_DEPARTURE_KEY, "service_date"])
        .withColumn("trips", lit(1))
    )
    join_condition = expr(
        "due.route_id <=> ran.route_id AND due.service_date = ran.service_date"
    )
    operated_count = "coalesce(ran.trips, 0)"
    missed_count = "(due.alive_trips - coalesce(ran.alive_trips, 0))"
    return (
        _compute_daily_totals(scheduled)
        .alias("due")
        .join(_compute_daily_totals(operated).alias("ran"), join_condition, "left")
        .selectExpr(
            "due.route_id",
            "due.service_date",
            "due.trips AS scheduled_trips",
            f"{operated_count} AS operated_trips",
            f"{missed_count} AS missed_trips",
            f"due.trips - {operated_count} - {missed_count} AS unknown_trips",
            "due.seconds AS scheduled_seconds",
            "due.alive_seconds - coalesce(ran.alive_seconds, 0) AS missed_seconds",
        )
    )

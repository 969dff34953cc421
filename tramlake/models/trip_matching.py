"""Match position reports with a missing or unknown trip id to scheduled trips.

Reports are sessionized into stretches. A stretch's candidates are the trips that serve its stops
at about the observed times. Candidates are scored by how typical their implied start is, using
timing priors estimated from runs with known trips.

The timetable is split by line and time of day into search partitions of bounded size. A stretch
is routed to the partitions that have a matching call (scheduled stop), and each partition returns
its best trip and a summed likelihood.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from tramlake.functions import clock
from tramlake.functions.text import non_empty
from tramlake.functions.transit import MAX_PLAUSIBLE_SPEED, scheduled_trip_id
from tramlake.models.trip_search import (
    CANDIDATES_SCHEMA,
    PENALTY,
    PUNCTUAL_SCALE_SECONDS,
    STRETCH_KEY,
    search_trips,
)
from tramlake.operators.joins import join_summary
from tramlake.operators.movement import deduplicate_positions
from tramlake.operators.ordering import first_per_group, with_row_number
from tramlake.operators.proximity import with_nearest_stop
from tramlake.operators.timetable import timed_calls
from tramlake.runtime import materialize, materialize_and_count
from tramlake.schemas import HOME_AGENCY, to_ddl

REPORT_GAP_SECONDS = 600
# Minimum and maximum delay, in seconds, at which a report can still match a trip.
DELAY_BAND = (-600, 1800)

# Below the first threshold a delay probably carries over the break; above the second, the
# vehicle is probably on other duties.
_RESTED_SECONDS = 180
_OFF_DUTY_SECONDS = 1800

TRIPS_PER_SEARCH = 8192
SIGHTINGS_PER_SEARCH = 100_000

_SLOT_SECONDS = 1200
_IS_MOVING = f"speed_mph BETWEEN 1 AND {MAX_PLAUSIBLE_SPEED}"
# Join keys between observations and scheduled calls, from strictest to loosest.
_LOCATION_JOIN_KEYS = [
    ["term", "stop_id", "stop_sequence"],
    ["term", "stop_id"],
    ["stop_id", "stop_sequence"],
    ["stop_id"],
]


class _TimingPriors(NamedTuple):
    """Median delay at the start of a trip and median scheduled layover before it, in seconds."""

    start_delay: int
    layover: int | None


def _sessionize_reports(
    positions: DataFrame, trips: DataFrame, agency: str
) -> DataFrame:
    """Number stretches per vehicle and service day, and add context from adjacent reports.

    A stretch ends at a reporting gap, a trip change or a stop sequence reset.
    """
    columns = [
        "trip_id",
        "direction_id",
        "current_stop_sequence",
        "stop_id",
        "speed_mph",
    ]
    window = "OVER (PARTITION BY vehicle_id, service_date ORDER BY timestamp)"
    near_prev = (
        f"timestamp - lag(timestamp) {window} <= INTERVAL {REPORT_GAP_SECONDS} SECONDS"
    )
    near_next = (
        f"lead(timestamp) {window} - timestamp <= INTERVAL {REPORT_GAP_SECONDS} SECONDS"
    )
    trip_state = "struct(known_trip, trip_id IS NULL AND stop_id IS NULL)"
    is_stretch_start = f"""NOT {near_prev}
        OR {trip_state} IS DISTINCT FROM lag({trip_state}) {window}
        OR named <> lag(named) {window}
        OR current_stop_sequence < lag(current_stop_sequence) IGNORE NULLS {window} / 3"""
    active_report = f"""if(coalesce(trip_id, string(stop_id)) IS NOT NULL OR {_IS_MOVING},
                     struct(timestamp, known_trip, current_stop_sequence), NULL)"""
    day_key = ["vehicle_id", "service_date"]
    valid = positions.filter(clock.has_time() & non_empty("vehicle_id"))
    valid = valid.withColumn("service_date", clock.service_date())
    # Look up trip ids once per vehicle and day so that the reports are shuffled only once.
    known_trips = (
        valid.select(*day_key, scheduled_trip_id(agency).alias("trip_id"))
        .distinct()
        .join(trips, "trip_id", "left_semi")
        .groupBy(*day_key)
        .agg(expr("collect_list(trip_id) AS known_trips"))
    )
    return (
        deduplicate_positions(
            valid.repartition(*day_key),
            *columns,
            "route_id",
            "lat",
            "lon",
            day=day_key[1],
        )
        .join(known_trips.hint("shuffle_hash"), day_key, "left")
        .withColumn("named", scheduled_trip_id(agency))
        .withColumn(
            "known_trip", expr("if(array_contains(known_trips, named), named, NULL)")
        )
        .drop("known_trips")
        .selectExpr(
            "*",
            f"({is_stretch_start}) IS TRUE AS opens",
            f"if({near_prev}, lag(known_trip) {window}, NULL) AS trip_before",
            f"if({near_next}, lead(known_trip) {window}, NULL) AS trip_after",
            f"lag({active_report}) IGNORE NULLS {window} AS last_work",
        )
        .selectExpr("*", f"count_if(opens) {window} AS stretch")
    )


def _with_scheduled_seconds(
    rows: DataFrame, calls: DataFrame, prefix: str, name: str
) -> DataFrame:
    """Add the scheduled time, in seconds, of the current stop of each report on a known trip."""
    scheduled = calls.selectExpr(
        "trip_id AS due_trip", "stop_sequence AS due_call", f"due AS {name}"
    )
    join_condition = (
        f"{prefix}known_trip = due_trip AND {prefix}current_stop_sequence = due_call"
    )
    return rows.join(scheduled, expr(join_condition), "left").drop(
        "due_trip", "due_call"
    )


def _estimate_timing_priors(
    first_reports: DataFrame, calls: DataFrame
) -> _TimingPriors:
    on_duty = f"timestamp - last_work.timestamp <= INTERVAL {_OFF_DUTY_SECONDS} SECONDS"
    trip_starts = (
        _with_scheduled_seconds(first_reports, calls, "", "due")
        .filter("last_work IS NULL OR last_work.known_trip <> known_trip")
        .withColumn("second", clock.second_of_day("timestamp"))
    )
    start_delay, layover = trip_starts.agg(
        percentile_approx(clock.nearest_day_offset("second - due"), 0.5),
        expr(f"percentile_approx(if({on_duty}, due - due_before, NULL), 0.5)"),
    ).first()
    return _TimingPriors(start_delay or 0, layover)


def _summarize_stretches(reports: DataFrame) -> DataFrame:
    is_parked = (
        f"count(stop_id) = 0 AND count(speed_mph) > 0 AND count_if({_IS_MOVING}) = 0"
    )
    return reports.groupBy(*STRETCH_KEY).agg(
        expr("min(timestamp) AS started_at"),
        expr("max(timestamp) AS ended_at"),
        expr("nullif(max(trip_id), '') AS reported_trip_id"),
        expr("nullif(max(route_id), '') AS reported_route"),
        expr("count(*) AS reports"),
        expr("max(direction_id) AS reported_direction"),
        expr("max(trip_before) AS trip_before"),
        expr("max(trip_after) AS trip_after"),
        expr("min_by(last_work.timestamp, timestamp) AS worked_until"),
        expr("min_by(due_before, timestamp) AS due_before"),
        expr(f"""CASE WHEN max(trip_before) = max(trip_after) THEN 'continuity'
                     WHEN {is_parked} THEN 'parked' END AS settled_by"""),
    )


def _build_stop_observations(reports: DataFrame, stops: DataFrame) -> DataFrame:
    """Return each report's stop and time, using the nearest stop if none was reported."""
    columns = [*STRETCH_KEY, "timestamp", "route_id", "current_stop_sequence"]
    reported = reports.filter("stop_id IS NOT NULL").selectExpr(
        *columns, "string(stop_id) AS stop_id"
    )
    inferred = (
        with_nearest_stop(
            reports.filter("stop_id IS NULL").select(*columns, "lat", "lon"), stops
        )
        .filter("nearest_stop_id IS NOT NULL")
        .selectExpr(*columns, "nearest_stop_id AS stop_id")
    )
    day_start = "CAST(service_date AS timestamp_ntz)"
    return (
        reported.unionByName(inferred)
        .withColumnsRenamed(
            {"current_stop_sequence": "stop_sequence", "route_id": "term"}
        )
        .withColumn("second", clock.whole_seconds_between(day_start, "timestamp"))
    )


def _build_timetable(
    calls: DataFrame, agency_trips: DataFrame, known: DataFrame
) -> DataFrame:
    """Return one row per trip with its calls, the days it was reported and its search partition.

    Each ``search`` partition holds consecutive trips of one ``line`` (route, direction, service).
    """
    reported_days = known.groupBy(col("known_trip").alias("trip_id")).agg(
        expr("collect_set(unix_date(service_date)) AS taken_days")
    )
    trips = (
        calls.dropna(subset=["stop_id", "due"])
        .groupBy("trip_id")
        .agg(
            expr(
                "collect_list(struct(stop_id, stop_sequence, int(due) AS due)) AS calls"
            )
        )
        .join(agency_trips, "trip_id")
        .join(reported_days, "trip_id", "left")
        .selectExpr(
            "trip_id",
            "struct(terms, direction_id, service_id) AS line",
            "coalesce(taken_days, array()) AS taken_days",
            "array_min(calls.due) AS starts",
            *(
                f"calls.{name} AS {name}"
                for name in ("stop_id", "stop_sequence", "due")
            ),
        )
    )
    trips = materialize(trips, "trip-calls")
    starts = trips.selectExpr("to_json(line) AS line", "starts", "trip_id")
    ranked = with_row_number(
        starts, ["line"], ["starts", "trip_id"], "number", bounded_by=agency_trips
    )
    search_id = f"xxhash64(line, (number - 1) DIV {TRIPS_PER_SEARCH}) AS search"
    return materialize(
        trips.join(ranked.selectExpr("trip_id", search_id), "trip_id"), "timetable"
    )


def _build_search_index(timetable: DataFrame, lines: DataFrame) -> DataFrame:
    """Index search partitions by the stops and time slots of their calls, with route ``terms``."""
    slots_per_day = clock.SECONDS_PER_DAY // _SLOT_SECONDS
    slot = f"pmod(due DIV {_SLOT_SECONDS}, {slots_per_day}) AS slot"
    entries = (
        timetable.selectExpr(
            "search", "inline(arrays_zip(stop_id, stop_sequence, due))"
        )
        .selectExpr("search", "stop_id", "stop_sequence", slot)
        .distinct()
        .join(lines.select("search", "terms"), "search")
    )
    return materialize(entries, "search-directory")


def _build_stretch_context(
    unresolved: DataFrame, observations: DataFrame, priors: _TimingPriors
) -> DataFrame:
    """Build the per-stretch scoring features that do not depend on the candidate trip.

    ``usual_due`` is the expected scheduled start: the vehicle's last known scheduled time plus the
    median layover. ``follows_match`` is true if the previous trip has yet to be matched itself.
    """
    idle_time = expr("started_at - worked_until")
    layover = lit(priors.layover).cast("bigint")
    on_duty = (
        idle_time <= expr(f"INTERVAL {_OFF_DUTY_SECONDS} SECONDS")
    ) & layover.isNotNull()
    stretch_ends = unresolved.selectExpr(
        "vehicle_id", "ended_at AS worked_until", "true AS is_open"
    )
    context = (
        unresolved.join(
            observations.groupBy(*STRETCH_KEY).agg(expr("count(*) AS sightings")),
            STRETCH_KEY,
        )
        .join(stretch_ends, ["vehicle_id", "worked_until"], "left")
        .select(
            *STRETCH_KEY,
            "ended_at",
            "worked_until",
            "reported_direction",
            "reported_route",
            "sightings",
            expr("array(trip_before, trip_after) AS adjoining"),
            (idle_time < expr(f"INTERVAL {_RESTED_SECONDS} SECONDS")).alias("hurried"),
            when(on_duty, col("due_before") + layover).alias("usual_due"),
            (on_duty & expr("is_open AND due_before IS NULL")).alias("follows_match"),
        )
        .fillna(False, "follows_match")
    )
    return materialize(context, "circumstances")


def _build_search_requests(
    observations: DataFrame,
    search_index: DataFrame,
    join_keys: list[str],
    delay_band: tuple[int, int],
) -> DataFrame:
    """Join observations to the index on ``join_keys`` and slot, grouped by search and stretch."""
    slots_per_day = clock.SECONDS_PER_DAY // _SLOT_SECONDS
    last_slot, first_slot = (
        f"floor((second - ({delay})) / {_SLOT_SECONDS})" for delay in delay_band
    )
    entries = (
        search_index.selectExpr("*", "explode(terms) AS term")
        if "term" in join_keys
        else search_index
    )
    stop_key = ", ".join(name for name in join_keys if name != "term")
    observations_agg = (
        f"collect_set(struct(timestamp, second, xxhash64({stop_key}) AS place)) AS seen"
    )
    return (
        observations.selectExpr(
            "*", f"explode(sequence({first_slot}, {last_slot})) AS unwrapped"
        )
        .selectExpr("*", f"pmod(unwrapped, {slots_per_day}) AS slot")
        .join(entries, [*join_keys, "slot"])
        .groupBy(*STRETCH_KEY, "search")
        .agg(expr(observations_agg))
        .selectExpr(
            *STRETCH_KEY, "search", "seen.place AS places", "seen.second AS seconds"
        )
    )


def _run_searches(
    requests: DataFrame,
    timetable: DataFrame,
    join_keys: list[str],
    delay_band: tuple[int, int],
    start_delay: int,
) -> DataFrame:
    """Run the trip search per partition, salting skewed partitions across several tasks."""
    salt_counts = requests.groupBy("search").agg(
        expr(f"ceil(sum(size(seconds)) / {SIGHTINGS_PER_SEARCH}) AS shares")
    )
    stop_key = "stop, number" if "stop_sequence" in join_keys else "stop"
    trips = timetable.join(salt_counts, "search").selectExpr(
        "search",
        "trip_id",
        "taken_days",
        f"zip_with(stop_id, stop_sequence, (stop, number) -> xxhash64({stop_key})) AS places",
        "due AS dues",
        "explode(sequence(0, shares - 1)) AS share",
    )
    salt = pmod(xxhash64(*STRETCH_KEY), "shares")
    salted_requests = (
        requests.join(salt_counts, "search").withColumn("share", salt).drop("shares")
    )
    cogrouped = salted_requests.groupBy("search", "share").cogroup(
        trips.groupBy("search", "share")
    )
    return cogrouped.applyInArrow(
        lambda left, right: search_trips(left, right, delay_band, start_delay),
        to_ddl(CANDIDATES_SCHEMA),
    )


def _find_candidate_trips(
    observations: DataFrame,
    stretches: DataFrame,
    timetable: DataFrame,
    service_days: DataFrame,
    priors: _TimingPriors,
    delay_band: tuple[int, int],
) -> DataFrame:
    """Find each stretch's candidates using the strictest ``_LOCATION_JOIN_KEYS`` that yield any."""
    mismatch_penalties = """array(int((direction_id <> reported_direction) IS TRUE),
                      int(array_contains(terms, reported_route) IS FALSE),
                      3 * int(runs_that_day IS NULL)) AS doubts"""
    features = [
        "places",
        "seconds",
        "sightings",
        "adjoining",
        "hurried",
        "usual_due",
        "follows_match",
    ]
    active_services = service_days.withColumn("runs_that_day", lit(True))
    lines = materialize(timetable.select("search", "line.*").distinct(), "search-lines")
    search_index = _build_search_index(timetable, lines)
    results = []
    for join_keys in _LOCATION_JOIN_KEYS:
        requests = (
            _build_search_requests(observations, search_index, join_keys, delay_band)
            .join(stretches, STRETCH_KEY)
            .join(lines, "search")
            .transform(
                join_summary, active_services, ["service_id", "service_date"], "left"
            )
            .selectExpr(
                "search",
                *STRETCH_KEY,
                "unix_date(service_date) AS day",
                *features,
                mismatch_penalties,
            )
        )
        requests = materialize(requests, "search-requests")
        candidates = _run_searches(
            requests, timetable, join_keys, delay_band, priors.start_delay
        )
        results.append(materialize(candidates, "options"))
        observations = observations.join(
            results[-1].select(*STRETCH_KEY).distinct(), STRETCH_KEY, "left_anti"
        )
    return reduce(DataFrame.unionByName, results).join(stretches, STRETCH_KEY)


def _select_best_matches(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy(*STRETCH_KEY, "ended_at").agg(
        expr("min_by(struct(trip_id, last_due), (-score, trip_id)) AS best"),
        expr("try_divide(exp(max(score)), sum(exp(score) * weight)) AS confidence"),
    )


def _select_chained_matches(candidates: DataFrame, priors: _TimingPriors) -> DataFrame:
    """Select matches, preferring trips that start a typical layover after the previous trip.

    This distinguishes a late vehicle from an on-time one on a later trip. The previous trip may
    itself be a match, so each iteration propagates the evidence one trip further until convergence.
    """
    if priors.layover is None:
        return _select_best_matches(candidates)
    pending = (
        candidates.filter("follows_match")
        .groupBy(*STRETCH_KEY, "ended_at", "worked_until", "first_due")
        .agg(
            expr("min_by(trip_id, (-score, trip_id)) AS trip_id"),
            expr("min_by(last_due, (-score, trip_id)) AS last_due"),
            expr("max(score) AS score"),
            expr("try_divide(sum(exp(score) * weight), exp(max(score))) AS weight"),
        )
    )
    pending = materialize(pending, "waiting-options")
    layover_deviation = (
        f"abs(first_due - matched_due - ({priors.layover})) / {PUNCTUAL_SCALE_SECONDS}"
    )
    score = expr(f"score - least({layover_deviation}, {PENALTY})")
    matches = _select_best_matches(candidates).withColumn("changed", lit(True))
    matches, changed_count = materialize_and_count(matches, "changed", "winners")
    while changed_count:
        stretch_ends = matches.filter("changed").selectExpr(
            "vehicle_id", "ended_at AS worked_until", "best.last_due AS matched_due"
        )
        rescored = pending.join(
            stretch_ends, ["vehicle_id", "worked_until"]
        ).withColumn("score", score)
        revised = _select_best_matches(rescored).selectExpr(
            *STRETCH_KEY, "struct(best, confidence) AS revised"
        )
        merged = matches.join(revised, STRETCH_KEY, "left").selectExpr(
            *STRETCH_KEY,
            "ended_at",
            "(revised.best <> best) IS TRUE AS changed",
            "if(revised IS NULL, best, revised.best) AS best",
            "if(revised IS NULL, confidence, revised.confidence) AS confidence",
        )
        matches, changed_count = materialize_and_count(merged, "changed", "winners")
    return matches


def _get_agency_trips(trips: DataFrame, routes: DataFrame, agency: str) -> DataFrame:
    """Return one row per agency trip, with the route aliases (``terms``) a feed may use."""
    trip_columns = ["route_id", "direction_id", "service_id"]
    agency_trips = trips.filter(col("trip_id").startswith(f"{agency}:")).select(
        "trip_id", *trip_columns
    )
    terms = "array(route_id, substring_index(route_id, ':', -1), route_short_name)"
    return (
        first_per_group(agency_trips, ["trip_id"], ["route_id IS NULL", *trip_columns])
        .join(routes, "route_id", "left")
        .selectExpr(
            "trip_id", *trip_columns, f"array_compact(array_distinct({terms})) AS terms"
        )
    )


def match_runs_to_trips(
    positions: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    routes: DataFrame,
    service_days: DataFrame,
    agency: str = HOME_AGENCY,
    delay_band: tuple[int, int] = DELAY_BAND,
) -> DataFrame:
    """Return one row per stretch of reports without a known trip, with its most likely trip.

    ``method`` is ``continuity`` if the vehicle reported the same trip just before and after,
    ``timetable`` if the stretch was matched on stops and times, ``parked`` if the vehicle was
    stationary, and otherwise ``unmatched``. ``confidence`` is the best match's share of the total
    likelihood of all candidates.

    Candidates are the agency's trips on which the vehicle would be within ``delay_band`` seconds
    of the timetable, restricted to the reported route if it has any. A candidate is penalized if
    any vehicle reported it that day, or if ``service_days`` does not schedule it for that day.
    """
    agency_trips = materialize(_get_agency_trips(trips, routes, agency), "own-trips")
    calls = timed_calls(stop_times.filter(col("trip_id").startswith(f"{agency}:")))
    calls = materialize(
        calls.select("trip_id", "stop_sequence", "stop_id", "due"), "timed-calls"
    )
    # For stretches with a known trip, only the first report is needed.
    reports = _sessionize_reports(positions, agency_trips, agency).filter(
        "known_trip IS NULL OR opens"
    )
    reports = materialize(
        _with_scheduled_seconds(reports, calls, "last_work.", "due_before"), "stretches"
    )
    known = reports.filter("known_trip IS NOT NULL")
    unknown = reports.filter("known_trip IS NULL")
    priors = _estimate_timing_priors(known, calls)

    stretches = materialize(_summarize_stretches(unknown), "stretch-summaries")
    unresolved = stretches.filter("settled_by IS NULL")
    observations = _build_stop_observations(
        unknown.join(unresolved, STRETCH_KEY, "left_semi"), stops
    )
    observations = materialize(observations, "sightings")
    context = _build_stretch_context(unresolved, observations, priors)
    timetable = _build_timetable(calls, agency_trips, known)
    candidates = _find_candidate_trips(
        observations, context, timetable, service_days, priors, delay_band
    )
    matches = _select_chained_matches(candidates, priors)
    return (
        stretches.join(matches.drop("ended_at"), STRETCH_KEY, "left")
        .withColumn(
            "trip_id", expr("if(settled_by = 'continuity', trip_before, best.trip_id)")
        )
        .join(agency_trips, "trip_id", "left")
        .selectExpr(
            "vehicle_id",
            "service_date",
            "started_at",
            "ended_at",
            "reports",
            "reported_trip_id",
            "trip_id AS matched_trip_id",
            "route_id",
            "direction_id",
            "coalesce(settled_by, if(trip_id IS NULL, 'unmatched', 'timetable')) AS method",
            "if(settled_by = 'continuity', 1D, confidence) AS confidence",
        )
    )

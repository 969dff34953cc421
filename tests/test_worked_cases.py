"""Edge-case tests for each query, with hand-calculated expected results."""

from datetime import date

import pytest

from tests.builders import at, make_position, write_input_tables
from tests.compare import assert_same_rows
from tramlake.plans.catalog import discover_queries

DAY = date(2026, 1, 13)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_input_tables(tmp_path, **tables)
    )


def timestamp_at(time):
    return at(f"{DAY} {time}")


def seen(vehicle, time, **columns):
    return make_position(vehicle, f"{DAY} {time}", **columns)


def make_stopped_position(vehicle, time, sequence, trip_id="t", **columns):
    stop_fields = dict(
        trip_id=trip_id, current_status=1, current_stop_sequence=sequence
    )
    return seen(vehicle, time, **stop_fields | columns)


def test_delay_uses_first_report_at_stop_and_handles_midnight(run):
    vehicles = [
        make_stopped_position("v", "00:11", 1),
        make_stopped_position("v", "00:12", 1),
        make_stopped_position("v", "00:30", 2),
    ]
    stop_times = [
        ("SF:t", "1", 1, "24:10:00"),
        ("SF:t", "1", 1, "24:15:00"),
        ("SF:t", "2", 2, "0:5"),
    ]
    arrivals_df = run("schedule_adherence", vehicles=vehicles, stop_times=stop_times)
    assert_same_rows(
        arrivals_df.select("service_date", "scheduled_seconds", "delay_seconds"),
        [(date(2026, 1, 12), 87_000, 60), (date(2026, 1, 12), None, None)],
    )


def test_on_time_includes_one_minute_early_and_five_minutes_late(run):
    vehicles = [
        make_stopped_position(time, time, 1)
        for time in ("07:58:59", "07:59", "08:05", "08:05:01")
    ]
    metrics_df = run(
        "on_time_performance",
        vehicles=vehicles,
        stop_times=[("SF:t", "1", 1, "8:00:00")],
    )
    assert_same_rows(metrics_df, [(None, DAY, 4, 1, 2, 1, 0.5, 120.0, 300.7)])


def test_trip_runs_split_at_4am_service_day_boundary(run):
    vehicles = [
        make_stopped_position("v", "03:59:59", 1),
        make_stopped_position("v", "04:00", 2),
        make_stopped_position("v", "04:01", 9),
    ]
    stop_times = [("SF:t", "1", sequence) for sequence in (1, 2, 2, 3)]
    runs_df = run("trip_runs", vehicles=vehicles, stop_times=stop_times)
    assert_same_rows(
        runs_df.select(
            "service_date",
            "duration_seconds",
            "reports",
            "scheduled_calls",
            "seen_calls",
        ),
        [(date(2026, 1, 12), 0, 1, 3, 1), (DAY, 60, 2, 3, 1)],
    )


def test_trip_runs_use_route_of_first_report_even_if_null(run):
    vehicles = [
        make_stopped_position("tied", "08:01", 1, id=1, route_id="later"),
        make_stopped_position("tied", "08:00", 1, id=3, route_id="a second"),
        *[make_stopped_position("tied", "08:00", 1, id=2, route_id="first")] * 2,
        make_stopped_position("no route", "08:00", 1, id=4),
        make_stopped_position("no route", "08:00", 1, id=5, route_id="a second"),
        make_stopped_position("no route", "08:01", 1, id=6, route_id="later"),
        make_stopped_position("no id", "08:00", 1, id=None, route_id="first"),
        make_stopped_position("no id", "08:00", 1, id=-7, route_id="a second"),
    ]
    assert_same_rows(
        run("trip_runs", vehicles=vehicles).select("vehicle_id", "route_id", "reports"),
        [("tied", "first", 2), ("no route", None, 2), ("no id", "first", 1)],
    )


def test_trip_runs_count_distinct_stop_sequences_and_skip_missing_keys(run):
    vehicles = [
        make_stopped_position("v", "08:00", sequence) for sequence in (1, 1, 5, 6, None)
    ]
    vehicles += [
        make_stopped_position("w", "08:00", None),
        make_stopped_position("", "08:00", 1),
    ]
    vehicles += [
        make_stopped_position("v", "08:00", 1, trip_id)
        for trip_id in ("foreign", "blank", "", None)
    ]
    stop_times = [("SF:t", "1", sequence) for sequence in (1, 1, 5, 9, None)]
    stop_times += [
        ("SFX:foreign", "1", 1),
        ("SF:blank", "1", None),
        ("SF:", "1", 1),
        (None, "1", 1),
    ]
    runs_df = run("trip_runs", vehicles=vehicles, stop_times=stop_times)
    assert_same_rows(
        runs_df.select("vehicle_id", "trip_id", "scheduled_calls", "seen_calls"),
        [
            ("v", "t", 3, 2),
            ("w", "t", 3, 0),
            ("v", "foreign", 0, 0),
            ("v", "blank", 0, 0),
        ],
    )


def test_bunching_ignores_duplicate_superseded_and_incomplete_reports(run):
    def make_report(vehicle, **columns):
        return seen(
            vehicle,
            "08:10",
            **dict(route_id="7", direction_id=0, lat=37, lon=9) | columns,
        )

    missing_fields = [
        dict(route_id=None),
        dict(route_id=""),
        dict(direction_id=None),
        dict(lat=None),
    ]
    incomplete = [
        make_report(f"{name} {fields}", **fields)
        for fields in missing_fields
        for name in "xy"
    ] + [make_report("")]
    duplicates = [make_report("repeated")] * 2 + [make_report("repeated")]
    superseded = [
        make_report("moved"),
        make_report("moved", lat=38),
        make_report("rerouted"),
        make_report("rerouted", route_id="8"),
    ]
    vehicles = [
        *incomplete,
        *duplicates,
        *superseded,
        make_report("beside moved", lat=38.0015),
    ]
    assert_same_rows(
        run("vehicle_bunching", vehicles=vehicles),
        [
            ("7", 0, timestamp_at("08:00"), 3, 2, 2),
            ("8", 0, timestamp_at("08:00"), 1, 0, 0),
        ],
    )


def test_daily_quality_counts_each_issue_type(run):
    vehicles = [
        seen("v", "08:05:01", lat=0, lon=0, stop_id=7, trip_id="t"),
        seen("v", "08:05:01", lat=0, lon=0, stop_id=7, trip_id="t"),
        seen("v", "08:00:01", lat=90, lon=180, stop_id=8, trip_id=""),
        seen("v", "08:00:00", lat=1, trip_id="unknown"),
    ]
    lookup_tables = dict(stops=[("007",), ("8",)], trips=[("SF:t",), ("SF:t",)])
    quality_df = run("position_quality_daily", vehicles=vehicles, **lookup_tables)
    assert_same_rows(quality_df, [(DAY, 4, 1, 1, 1, 2, 2, 1)])


def test_detects_outages_over_three_minutes_across_storage_tiers(run):
    archive_rows = [seen("a", "08:00"), seen("a", "08:03"), seen("b", "08:03")]
    outages_df = run(
        "feed_outages", vehicles=[seen("a", "08:06:01")], vehicle_archive=archive_rows
    )
    assert_same_rows(
        outages_df, [(timestamp_at("08:03"), timestamp_at("08:06:01"), 181, 2, 1)]
    )


def test_reconciliation_distinguishes_empty_string_from_null(run):
    hot_rows = [seen("v", "08:00", id=1), seen("v", "08:00", id=2, route_id="")]
    hot_rows.append(seen("v", "09:00", id=3))
    archive_rows = [seen("v", "08:00", id=key) for key in (1, 2, 3)]
    weeks_df = run("reconcile_archive", vehicles=hot_rows, vehicle_archive=archive_rows)
    assert_same_rows(weeks_df, [(date(2026, 1, 12), 1, 1, 1, 1, False)])


def test_nearest_stop_is_within_150_metres_and_breaks_ties_by_min_id(run):
    vehicles = [
        seen("v", "08:00", lat=37 + m / 111_195, lon=10, stop_id=9)
        for m in (149.9, 150.1)
    ]
    stops = [("9", None, 37.0, 10.0), ("10", None, 37.0, 10.0)]
    nearest_df = run("nearest_stop", vehicles=vehicles, stops=stops)
    assert_same_rows(
        nearest_df.select("nearest_stop_id", "agrees"), [("10", False), (None, None)]
    )


def test_fleet_replay_expires_positions_at_ten_minutes(run):
    vehicles = [seen("a", "08:00", lat=1, lon=1), seen("b", "08:00:01", lat=1, lon=1)]
    frames_df = run("fleet_replay", vehicles=vehicles).selectExpr(
        "vehicle_id", "minute(frame_time)"
    )
    assert_same_rows(frames_df, [("a", 0), ("a", 5), ("b", 5), ("b", 10)])


def test_route_assignments_use_event_time_order_and_last_row_per_timestamp(run):
    routes = [
        ("09:00", "7"),
        ("09:00", None),
        ("08:00", "7"),
        ("08:30", "7"),
        ("10:00", ""),
    ]
    vehicles = [seen("v", time, route_id=route_id) for time, route_id in routes]
    assert_same_rows(
        run("vehicle_route_assignments", vehicles=vehicles).drop("vehicle_id"),
        [
            (
                timestamp_at("08:00"),
                timestamp_at("09:00"),
                timestamp_at("08:30"),
                "7",
                2,
            ),
            (
                timestamp_at("09:00"),
                timestamp_at("10:00"),
                timestamp_at("09:00"),
                None,
                1,
            ),
            (timestamp_at("10:00"), None, timestamp_at("10:00"), "", 1),
        ],
    )


def test_scheduled_frequency_deduplicates_parsed_times_and_allows_hours_over_24(run):
    times = ["8:05:00", "08:05:00", "08:59:59", "25:10:00", "08:60:00"]
    stop_times = [
        ("t", "1", sequence, None, time) for sequence, time in enumerate(times)
    ]
    hourly_df = run(
        "scheduled_frequency", stop_times=stop_times, trips=[("t", "a"), ("t", "b")]
    )
    expected = [
        ("1", None, 8, 2, 2, 29_100, 32_399),
        ("1", None, 25, 1, 2, 90_600, 90_600),
    ]
    assert_same_rows(hourly_df, expected)


def test_interpolates_stop_times_evenly_between_departure_and_next_arrival(run):
    times = {
        1: (None, "8:00:00"),
        2: (),
        100: ("8:10:00", "8:20:00"),
        101: (),
        107: ("8:30:00",),
    }
    stop_times = [
        ("t", "1", sequence, *published) for sequence, published in times.items()
    ]
    interpolated_df = run("interpolate_stop_times", stop_times=stop_times)
    assert_same_rows(
        interpolated_df.selectExpr(
            "stop_sequence", "(arrival_seconds - 28800) / 60", "published"
        ),
        [
            (1, 0.0, True),
            (2, 5.0, False),
            (100, 10.0, True),
            (101, 25.0, False),
            (107, 30.0, True),
        ],
    )


def test_location_audit_classifies_every_published_or_reported_stop(run):
    reports_per_stop = {1: 6, 2: 6, 3: 5, 5: 6, 6: 1}
    stops = [
        (stop_id, "", 1.001 if stop_id == "2" else 1.0, 1.0) for stop_id in "1234"
    ] + [("5",)]
    vehicles = [
        make_stopped_position("v", "08:00", 1, stop_id=stop_id, lat=1, lon=1)
        for stop_id, report_count in reports_per_stop.items()
        for _ in range(report_count)
    ]
    audit_df = run("stop_location_audit", vehicles=vehicles, stops=stops).select(
        "stop_id", "verdict"
    )
    verdicts = (
        "confirmed misplaced thin_evidence unobserved unlocated unknown_stop".split()
    )
    assert_same_rows(audit_df, zip("123456", verdicts))


def test_arrival_boards_propagate_latest_delay_and_never_predict_past_times(run):
    vehicles = [
        make_stopped_position("late", "00:02", 1),
        make_stopped_position("late", "00:10", 2, current_status=2),
        make_stopped_position("unmeasured", "00:05", 2, current_status=2),
        make_stopped_position("stale", "00:04:59", 2),
    ]
    stop_times = [
        ("SF:t", "A", 1, "23:55:00"),
        ("SF:t", "B", 2, "24:05:00"),
        ("SF:t", "C", 3, "bad"),
    ]
    boards_df = run("arrival_boards", vehicles=vehicles, stop_times=stop_times).drop(
        "route_id", "trip_id"
    )
    assert_same_rows(
        boards_df,
        [
            ("B", 1, "unmeasured", 2, timestamp_at("00:05"), 0, timestamp_at("00:10")),
            ("B", 2, "late", 2, timestamp_at("00:05"), 420, timestamp_at("00:12")),
        ],
    )


def test_trip_is_missed_only_if_feed_was_active_during_scheduled_interval(run):
    intervals = {
        "ran": ("7:00:00", "7:10:00"),
        "missed": ("7:40:00", "8:00:00"),
        "dark": ("8:00:01", "8:00:01"),
    }
    daily_df = run(
        "service_delivery",
        trips=[
            (f"SF:{trip_id}", "7", None, 0, "s") for trip_id in [*intervals, "untimed"]
        ],
        stop_times=[
            (f"SF:{trip_id}", "1", 1, *interval)
            for trip_id, interval in intervals.items()
        ],
        calendar=[("s", 1, 0, 1, 0, 0, 0, 0, date(2026, 1, 12), date(2026, 1, 14))],
        calendar_dates=[("s", DAY, 1), ("s", date(2026, 1, 12), 2)],
        vehicles=[seen("v", "08:00", trip_id="ran")],
    )
    no_feed_row = ("7", date(2026, 1, 14), 3, 0, 0, 3, 1800, 0)
    assert_same_rows(daily_df, [("7", DAY, 3, 1, 1, 1, 1800, 1200), no_feed_row])


def test_service_delivery_aggregates_full_year_without_materialising_trip_dates(
    run, rows_stored
):
    trip_ids = [f"SF:{i}" for i in range(200)]
    date_range = (date(2026, 1, 1), date(2026, 12, 31))
    daily_rows = run(
        "service_delivery",
        trips=[
            (trip_id, None, None, 0, service_id)
            for trip_id in trip_ids
            for service_id in ("daily", "tue")
        ],
        stop_times=[(trip_id, "1", 1, "7:50:00", "8:00:00") for trip_id in trip_ids],
        calendar=[
            ("daily", 1, 1, 1, 1, 1, 1, 1, *date_range),
            ("tue", 0, 1, 0, 0, 0, 0, 0, *date_range),
        ],
        vehicles=[seen(vehicle, "08:00", trip_id="7") for vehicle in "ab"],
    ).collect()
    assert len(daily_rows) == 365
    for route_id, day, *totals in daily_rows:
        expected = (
            [1, 199, 0, 120_000, 119_400] if day == DAY else [0, 0, 200, 120_000, 0]
        )
        assert route_id is None and totals == [200, *expected]
    assert rows_stored() <= 2 * (len(trip_ids) + len(daily_rows))

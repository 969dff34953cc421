"""Tests that evaluate the models on held-out data."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from tests.builders import at, make_dataframe, make_position
from tests.compare import assert_same_rows, collect_records, run_sql
from tests.geometry import project_to_plane, distance_to_segment
from tramlake.models import trip_matching
from tramlake.models.crowding import predict_crowding
from tramlake.models.route_shapes import infer_route_shapes
from tramlake.models.stop_types import PROFILE_COLUMNS, cluster_stop_profiles
from tramlake.models.travel_times import predict_travel_times
from tramlake.models.trip_matching import match_runs_to_trips
from tramlake.operators.delivery import service_days
from tramlake.plans.catalog import read_sibling_sql
from tramlake.plans.learning import queries
from tramlake.sources.inputs import read_table, read_tables

CUTOFF = at("2026-01-12")
SERVICE_DAY_SCHEMA = {"service_id": "string", "service_date": "date"}

ARRIVAL_HOPS_SQL = read_sibling_sql(queries, "arrival_hops")
LABELLED_RUNS_SQL = read_sibling_sql(queries, "labelled_runs")
STOP_PROFILES_SQL = read_sibling_sql(queries, "stop_profiles")


def test_travel_time_model_beats_median_baseline(spark, data_dir, sample_dir):
    hops = [
        hop
        for hop in run_sql(ARRIVAL_HOPS_SQL, data_dir).to_pylist()
        if 1 <= hop["seconds"] <= 3600
    ]
    train_labels = [hop["seconds"] for hop in hops if hop["ends"] < CUTOFF]
    held_out = [[*hop.values()][:4] for hop in hops if hop["timestamp"] >= CUTOFF]
    rows = collect_records(queries.predict_travel_times(spark, data_dir))
    assert_same_rows([[*row.values()][:4] for row in rows], held_out)
    assert all(0 <= row["predicted_seconds"] <= 3600 for row in rows)
    if data_dir == sample_dir:
        assert len(train_labels) >= 2000
        mae = fmean(
            abs(row["predicted_seconds"] - row["actual_seconds"]) for row in rows
        )
        baseline = median(train_labels)
        assert mae <= 0.6 * fmean(abs(baseline - row["actual_seconds"]) for row in rows)


def test_crowding_model_beats_class_prior_baseline(spark, data_dir, sample_dir):
    hops = [
        hop
        for hop in run_sql(ARRIVAL_HOPS_SQL, data_dir).to_pylist()
        if hop["load"] in range(6)
    ]
    train_labels = [hop["load"] > 2 for hop in hops if hop["ends"] < CUTOFF]
    held_out = [
        (h["id"], h["timestamp"], h["load"] > 2)
        for h in hops
        if h["timestamp"] >= CUTOFF
    ]
    rows = collect_records(queries.predict_crowding(spark, data_dir))
    assert_same_rows([[*row.values()][:3] for row in rows], held_out)
    assert all(0 <= row["probability"] <= 1 for row in rows)
    if data_dir == sample_dir:
        assert len(train_labels) >= 2000
        brier_score = fmean((row["probability"] - row["crowded"]) ** 2 for row in rows)
        baseline = fmean(train_labels)
        assert brier_score <= 0.5 * fmean(
            (baseline - row["crowded"]) ** 2 for row in rows
        )


@pytest.mark.parametrize(
    ("days", "seconds", "chance"), [("12", None, None), ("11 12", 60, 0)]
)
def test_predictions_use_only_training_hops(spark, days, seconds, chance):
    def make_arrival(time, sequence, occupancy):
        state = dict(
            current_status=1, current_stop_sequence=sequence, occupancy=occupancy
        )
        return make_position("v", f"2026-01-{time}", trip_id="t", **state)

    hops = {
        "11": [make_arrival("11 08:00", 1, 0), make_arrival("11 08:01", 2, 0)],
        "12": [make_arrival("12 08:00", 1, 0), make_arrival("12 08:30", 2, 5)],
    }
    positions = make_dataframe(
        spark, "vehicles", [row for day in days.split() for row in hops[day]]
    )
    empty_stop_times = make_dataframe(spark, "stop_times", [])
    (time_prediction,) = collect_records(
        predict_travel_times(positions, empty_stop_times, CUTOFF.date())
    )
    (crowding_prediction,) = collect_records(predict_crowding(positions, CUTOFF.date()))
    assert time_prediction["predicted_seconds"] == pytest.approx(seconds)
    assert crowding_prediction["probability"] == chance


def test_routes_are_classified_from_coordinates(spark, data_dir, sample_dir):
    runs = run_sql(LABELLED_RUNS_SQL, data_dir).to_pylist()
    train_counts = Counter(
        run["label"] for run in runs if run["service_date"] < CUTOFF.date()
    )
    rows = collect_records(queries.classify_run_routes(spark, data_dir))
    held_out = [run for run in runs if run["service_date"] >= CUTOFF.date()]
    assert_same_rows([[*row.values()][:4] for row in rows], held_out)
    assert all(row["predicted_route_id"] in train_counts for row in rows)
    is_correct = [
        r["predicted_route_id"] == r["route_id"]
        for r in rows
        if train_counts[r["route_id"]] >= 5
    ]
    if data_dir == sample_dir:
        assert len(is_correct) >= 50 and fmean(is_correct) >= 0.9


def squared_distances_to_centroids(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_stop_clustering_cost_is_close_to_best_kmeans_restart(spark, sample_dir):
    stops = queries.cluster_stop_profiles(spark, sample_dir).toArrow()
    expected = run_sql(STOP_PROFILES_SQL, sample_dir)
    assert_same_rows(stops.drop_columns("cluster_id").to_pylist(), expected.to_pylist())

    points = stops.select(PROFILE_COLUMNS).to_pandas().to_numpy()
    labels = stops["cluster_id"].to_numpy()
    distances = squared_distances_to_centroids(points, labels)
    assert set(labels) == set(range(5))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    for seed in range(20):
        baseline_labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(50):
            baseline_labels = squared_distances_to_centroids(
                points, baseline_labels
            ).argmin(axis=1)
        baseline_cost = (
            squared_distances_to_centroids(points, baseline_labels).min(axis=1).sum()
        )
        assert distances[np.arange(len(points)), labels].sum() <= 1.1 * baseline_cost


@pytest.mark.parametrize("speeds", [[3, 3, 3], [0, 0, 1e-4, 2e-4, 25, 50, 50]])
def test_few_distinct_profiles_get_one_cluster_each(spark, speeds):
    rows = [
        make_position(
            "v",
            "2026-01-01",
            stop_id=stop,
            speed_mph=speed,
            current_status=1,
            occupancy=0,
        )
        for stop, speed in [*enumerate(speeds)] * 10
    ]
    stops = collect_records(
        cluster_stop_profiles(make_dataframe(spark, "vehicles", rows))
    )
    pairs = {(speeds[stop["stop_id"]], stop["cluster_id"]) for stop in stops}
    assert len(pairs) == len({cluster for _, cluster in pairs}) == len(set(speeds))


def test_masked_trip_ids_are_recovered(spark, sample_dir):
    positions = read_table(spark, sample_dir, "vehicles")
    schedule = read_tables(spark, sample_dir, "trips", "stop_times", "stops", "routes")
    days = service_days(*read_tables(spark, sample_dir, "calendar", "calendar_dates"))
    should_mask = expr(
        "trip_id <> '' AND pmod(hash(vehicle_id, CAST(timestamp AS date)), 4) = 0"
    )
    masked = positions.withColumn(
        "trip_id", when(should_mask, "?").otherwise(col("trip_id"))
    )
    scored = (
        match_runs_to_trips(masked, *schedule, days)
        .where("reported_trip_id = '?' OR method = 'parked'")
        .join(positions, "vehicle_id")
        .where("timestamp BETWEEN started_at AND ended_at")
        .selectExpr("method", "matched_trip_id <=> concat('SF:', trip_id)")
    )
    outcomes = Counter(map(tuple, scored.collect()))
    assert outcomes["timetable", True] >= 9 * outcomes["timetable", False]
    assert outcomes["timetable", True] > 10 * outcomes["unmatched", False]
    assert outcomes["parked", True] > 99 * outcomes["parked", False]


def test_runs_are_matched_by_continuity_or_coordinates_or_left_unmatched(spark):
    services = {"SF:owl": "weekday", "SF:party": "weekend", "SF:noon": "daily"}
    midnight_stop_times = [("1", 1, "23:58:00"), ("2", 2, "24:03:00")]
    stop_times = [
        (trip, *stop_time)
        for trip in ("SF:owl", "SF:party")
        for stop_time in midnight_stop_times
    ]
    reports = [
        make_position("blink", "2026-01-13 12:00", trip_id="noon"),
        make_position("blink", "2026-01-13 12:01", trip_id=""),
        make_position("blink", "2026-01-13 12:02", trip_id="noon"),
        make_position("silent", "2026-01-11 23:59", lat=37.0, lon=-122.0, speed_mph=8),
        make_position("silent", "2026-01-12 00:04", lat=37.02, lon=-122.0, speed_mph=8),
        make_position("stray", "2026-01-13 15:00", stop_id=1),
        make_position("asleep", "2026-01-13 23:59", lat=37.0, lon=-122.0, speed_mph=0),
    ]
    matched = match_runs_to_trips(
        make_dataframe(spark, "vehicles", reports),
        make_dataframe(
            spark, "trips", [(trip, "7", None, 0, services[trip]) for trip in services]
        ),
        make_dataframe(spark, "stop_times", stop_times),
        make_dataframe(
            spark,
            "stops",
            [("1", "South", 37.0, -122.0), ("2", "North", 37.02, -122.0)],
        ),
        make_dataframe(spark, "routes", []),
        make_dataframe(
            spark,
            SERVICE_DAY_SCHEMA,
            [("weekend", date(2026, 1, 11)), ("weekday", CUTOFF.date())],
        ),
    )
    assert_same_rows(
        matched.select("vehicle_id", "reports", "matched_trip_id", "method"),
        [
            ("blink", 1, "SF:noon", "continuity"),
            ("silent", 2, "SF:party", "timetable"),
            ("stray", 1, None, "unmatched"),
            ("asleep", 1, None, "parked"),
        ],
    )


def matched_trips(spark, reports, trips, stop_times, **options):
    matched = match_runs_to_trips(
        make_dataframe(spark, "vehicles", reports),
        make_dataframe(
            spark,
            "trips",
            [(trip, route, None, 0, "daily") for trip, route in trips.items()],
        ),
        make_dataframe(spark, "stop_times", stop_times),
        make_dataframe(spark, "stops", []),
        make_dataframe(spark, "routes", [("SF:1207", "SF", "7")]),
        make_dataframe(spark, SERVICE_DAY_SCHEMA, [("daily", date(2026, 1, 13))]),
        **options,
    )
    return [
        row.matched_trip_id
        for row in matched.orderBy("vehicle_id", "started_at").collect()
    ]


def test_route_and_agency_break_timetable_ties_within_delay_band(spark):
    trips = {"AC:other": "AC:7", "SF:a": "SF:99", "SF:seven": "SF:1207"}
    stop_times = [(trip, "1", 1, "08:00:00") for trip in trips]
    reports = [
        make_position("labelled", "2026-01-13 08:00", route_id="7", stop_id=1),
        make_position("late", "2026-01-13 08:50", route_id="7", stop_id=1),
        make_position("later", "2026-01-13 09:01", route_id="7", stop_id=1),
        make_position("unlabelled", "2026-01-13 08:00", stop_id=1),
    ]
    actual = matched_trips(spark, reports, trips, stop_times, delay_band=(-60, 3600))
    assert actual == ["SF:seven", "SF:seven", None, "SF:a"]


def test_delay_is_tracked_across_consecutive_trips(spark):
    """The vehicle runs five minutes late, so its reports coincide with the following trip's schedule."""
    start = at("2026-01-13 06:00")
    reports = []
    stop_times = []
    for index in range(8):
        for stop in (1, 4):
            scheduled_at = start + timedelta(minutes=10 * index + 8 * (stop == 4))
            observed_at = scheduled_at + timedelta(
                minutes=5 * (index > 1 or (index, stop) == (1, 4))
            )
            trip_fields = dict(
                trip_id=f"t{index}" if index < 2 else "?", current_stop_sequence=stop
            )
            reports.append(
                make_position(
                    "v", str(observed_at), stop_id=10 * index + stop, **trip_fields
                )
            )
            stop_times.append(
                (f"SF:t{index}", str(10 * index + stop), stop, f"{scheduled_at:%T}")
            )
            stop_times.append(
                (f"SF:next{index}", str(10 * index + stop), stop, f"{observed_at:%T}")
            )
    trips = {stop_time[0]: "SF:1207" for stop_time in stop_times}
    assert matched_trips(spark, reports, trips, stop_times) == [
        f"SF:t{n}" for n in range(2, 8)
    ]


@pytest.mark.parametrize("search_size", [60, 1000])
def test_all_trips_at_busy_stop_are_scored_without_materializing_pairs(
    spark, monkeypatch, rows_stored, search_size
):
    monkeypatch.setattr(trip_matching, "TRIPS_PER_SEARCH", search_size, raising=False)
    monkeypatch.setattr(
        trip_matching, "SIGHTINGS_PER_SEARCH", search_size, raising=False
    )
    times = [
        at("2026-01-13 08:00") + timedelta(seconds=3 * index) for index in range(150)
    ]
    stop_times = [
        (f"SF:{index}", "1", 1, f"{time:%T}") for index, time in enumerate(times)
    ]
    reports = [
        make_position(str(index), str(time), stop_id=1)
        for index, time in enumerate(times)
    ]
    matched = match_runs_to_trips(
        make_dataframe(spark, "vehicles", reports),
        make_dataframe(
            spark,
            "trips",
            [(stop_time[0], "7", None, 0, "daily") for stop_time in stop_times],
        ),
        make_dataframe(spark, "stop_times", stop_times),
        make_dataframe(spark, "stops", []),
        make_dataframe(spark, "routes", []),
        make_dataframe(spark, SERVICE_DAY_SCHEMA, [("daily", date(2026, 1, 13))]),
    ).collect()
    assert len(matched) == len(times)
    for row in matched:
        delays = 3 * (int(row.vehicle_id) - np.arange(len(times)))
        scores = -np.where(
            delays < 0, -delays / 60, np.minimum(delays / 60, delays / 300 + 4)
        )
        assert row.matched_trip_id == f"SF:{row.vehicle_id}"
        assert row.confidence == pytest.approx(1 / np.exp(scores).sum())
    assert rows_stored() < len(reports) * len(stop_times) / 5


def test_inferred_sample_paths_match_held_out_shapes(spark, sample_dir):
    paths = collect_records(
        queries.infer_route_shapes(spark, sample_dir).where("runs >= 5")
    )
    compared = [
        path for path in paths if path["shape_status"] in ("current", "outdated")
    ]
    assert len(compared) >= 40
    assert median(path["mean_offset_m"] for path in compared) <= 10
    assert fmean(path["shape_status"] == "current" for path in compared) >= 0.8


def test_path_is_inferred_from_sparse_noisy_runs_and_outdated_shape_is_flagged(spark):
    corners = [(10.0, 1.0), (10.02, 1.0), (10.02, 1.02), (10.0, 1.02)]
    rng, rows = random.Random(1), []
    for day in range(40):
        for minute, progress in enumerate(np.arange(rng.uniform(0, 0.15), 3, 0.15)):
            lon, lat = (np.interp(progress, range(4), axis) for axis in zip(*corners))
            noise_std = 0.05 if rng.random() < 0.02 else 5e-5
            coords = dict(lon=rng.gauss(lon, noise_std), lat=rng.gauss(lat, noise_std))
            time = str(at("2026-01-01 08:00") + timedelta(day, minutes=minute))
            rows += [
                make_position(r, time, trip_id=r, route_id=r, direction_id=0, **coords)
                for r in "ab"
            ]
    outdated_shape = make_dataframe(
        spark, "shape_points", [("old", 1.0, 10.0, 1), ("old", 1.02, 10.0, 2)]
    )
    trips = make_dataframe(spark, "trips", [("SF:a", "a", "old")])
    paths = collect_records(
        infer_route_shapes(
            make_dataframe(spark, "vehicles", rows), trips, outdated_shape
        )
    )

    assert {p["route_id"]: p["shape_status"] for p in paths} == {
        "a": "outdated",
        "b": "missing",
    }
    expected = [project_to_plane(*corner, 1) for corner in corners]
    actual = [
        project_to_plane(point["lon"], point["lat"], 1) for point in paths[0]["points"]
    ]
    assert all(
        min(distance_to_segment(point, *segment) for segment in pairwise(expected)) < 40
        for point in actual
    )
    assert abs(actual[0] - expected[0]) < 150 and abs(actual[-1] - expected[-1]) < 150
    assert paths[0]["length_m"] == pytest.approx(3 * 0.02 * 111195, rel=0.06)


def test_each_branch_is_compared_to_its_shape_and_short_or_rare_routes_are_included(
    spark,
):
    def make_runs(route, trip, num_days, lon_delta, lat_delta):
        return [
            make_position(
                trip,
                str(at("2026-01-01 08:00") + timedelta(day, minutes=step)),
                trip_id=trip,
                route_id=route,
                direction_id=0,
                lon=10 + lon_delta * (step + day / num_days) / 10,
                lat=1 + lat_delta * (step + day / num_days) / 10,
            )
            for day in range(num_days)
            for step in range(10)
        ]

    rows = make_runs("a", "trunk", 20, 0.03, 0) + make_runs("a", "branch", 10, 0, 0.03)
    rows += (
        make_runs("b", "shuttle", 28, 0.008, 0) + make_runs("c", "rare", 1, 0.03, 0)[:1]
    )
    endpoints = {
        "trunk": (1.0, 10.03),
        "branch": (1.03, 10.03),
        "shuttle": (1.0, 10.008),
    }
    shapes = [
        row
        for name, end in endpoints.items()
        for row in [(name, 1.0, 10.0, 1), (name, *end, 2)]
    ]
    paths = infer_route_shapes(
        make_dataframe(spark, "vehicles", rows),
        make_dataframe(
            spark, "trips", [(f"SF:{name}", None, name) for name in endpoints]
        ),
        make_dataframe(spark, "shape_points", shapes),
    )
    assert_same_rows(
        paths.select("scheduled_shape_id", "runs", "shape_status"),
        [
            ("trunk", 20, "current"),
            ("branch", 10, "outdated"),
            ("shuttle", 28, "current"),
            (None, 1, "thin_evidence"),
        ],
    )

"""Tests for the live lookup queries, using a network small enough to verify by hand."""

import pytest

from tests.builders import at, make_dataframe, make_position, write_input_tables
from tests.compare import assert_same_rows
from tramlake.plans.live import queries
from tramlake.sources.tables import hot_table

ROUTES = [
    ("SF:1", "SF", "1", "Hill Line", None, 3),
    ("AC:1", "AC", "1", "Bay Line", None, 3),
    ("N", "SF", "N", "Coast Line", None, 0),
    ("X", "SF", "X", "Shuttle", None, 11),
    ("Z", "SF", "Z", "Idle Line", None, 5),
]
STOPS = [("10", "Alder St"), ("11", "Birch St"), ("12", "Alder St"), ("13", None)]
TRIPS = [("SF:t1", "SF:1"), ("SF:t2", "SF:1"), ("SF:t3", "N")]
STOP_TIMES = [
    ("SF:t1", "10"),
    ("SF:t1", "11"),
    ("SF:t2", "11"),
    ("SF:t3", "12"),
    ("SF:t3", "13"),
]
VEHICLES = [
    make_position(
        vehicle, f"2025-10-09 {time}", route_id=route, stop_id=stop, speed_mph=speed
    )
    for vehicle, route, stop, speed, time in [
        ("a", "N", 12, 6, "11:59"),
        ("e", "Z", 11, 1, "11:59"),
        ("a", "N", 13, 10, "12:00"),
        ("b", "N", 13, None, "12:00"),
        ("c", "1", 10, 4, "12:00"),
        ("d", None, None, 0, "12:00"),
        ("f", "X", 99, 6, "12:00"),
    ]
]


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory):
    tables = dict(
        routes=ROUTES,
        stops=STOPS,
        trips=TRIPS,
        stop_times=STOP_TIMES,
        vehicles=VEHICLES,
    )
    return write_input_tables(tmp_path_factory.mktemp("network"), **tables)


def listed(stops):
    return [row.stop_id for row in stops.orderBy("list_position").collect()]


@pytest.mark.parametrize(
    ("route", "shown"), [("", "abccdf"), ("1", "cc"), ("Z", ""), ("SF:1", "")]
)
def test_map_shows_latest_snapshot_once_per_matching_route(
    spark, network, route, shown
):
    vehicles = queries.current_vehicles_on_route(spark, network, route).collect()
    assert sorted(row.vehicle_id for row in vehicles) == list(shown)


@pytest.mark.parametrize(
    ("vehicle", "expected"),
    [
        ("e", [("Birch St", "Idle Line")]),
        ("c", [("Alder St", None)]),
        ("nobody", []),
        ("", []),
    ],
)
def test_vehicle_lookup_includes_stale_reports_and_joins_routes_by_id(
    spark, network, vehicle, expected
):
    actual = queries.vehicle_details(spark, network, vehicle)
    assert_same_rows(actual.select("next_stop_name", "route_long_name"), expected)


@pytest.mark.parametrize(
    ("term", "expected"),
    [("N", [("N", 2, "Tram/Light Rail")]), ("1", [("AC:1", 0, "Bus")]), ("n", [])],
)
def test_route_lookup_resolves_one_route(spark, network, term, expected):
    actual = queries.route_details(spark, network, term)
    assert_same_rows(
        actual.select("route_id", "active_vehicles", "route_type_name"), expected
    )


def test_stop_lists_are_sorted_by_name_with_nulls_last(spark, network):
    assert listed(queries.route_stops(spark, network, "1")) == ["10", "11"]
    assert listed(queries.stops_for_routes(spark, network, ",\tN ")) == ["12", "13"]
    assert listed(queries.stops_for_routes(spark, network, "")) == [
        "10",
        "12",
        "11",
        "13",
    ]


@pytest.mark.parametrize(
    ("stop", "expected"), [("13", [(2,)]), ("11", [(0,)]), ("99", [])]
)
def test_stop_lookup_counts_only_latest_snapshot(spark, network, stop, expected):
    actual = queries.stop_details(spark, network, stop)
    assert_same_rows(actual.select("vehicles_approaching"), expected)


def test_queries_read_hot_table_from_data_directory(spark, tmp_path):
    history = [*VEHICLES, make_position("retired", "2025-09-01")]
    hot_table(spark, f"{tmp_path}/vehicles").append(
        make_dataframe(spark, "vehicles", history)
    )
    summary = queries.system_stats(spark, str(tmp_path))
    assert_same_rows(summary, [(5, 3, 5.0, at("2025-10-09 12:00"))])
    assert len(summary.inputFiles()) == 1
    stale = queries.stale_vehicles(spark, str(tmp_path))
    assert_same_rows(
        stale.select("vehicle_id", "state"), [("e", "lagging"), ("retired", "silent")]
    )

"""Tests for connected components and journey planning against brute-force searches."""

import math
import random
import re
from collections import defaultdict
from itertools import count, pairwise, product
from statistics import fmean

from tests.builders import make_dataframe
from tests.compare import assert_same_rows, read_table_records
from tests.geometry import is_valid
from tramlake.operators import journeys
from tramlake.operators.components import component_roots
from tramlake.plans.maps.queries import layover_zones
from tramlake.plans.schedule import queries

ORIGIN = queries.EXAMPLE_ORIGIN
START = queries.EXAMPLE_START_SECONDS


def flood_fill(nodes, get_neighbours):
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(get_neighbours(node))
            unvisited -= discovered
            component.extend(discovered)
        yield component


def calls_by_trip(data_dir, *required_columns):
    trips = defaultdict(list)
    for stop_time in read_table_records(data_dir, "stop_times"):
        if all(
            stop_time[column] is not None
            for column in ("trip_id", "stop_id", *required_columns)
        ):
            trips[stop_time["trip_id"]].append(stop_time)
    return trips.values()


def all_rides(data_dir):
    return [
        (board, alight)
        for stop_times in calls_by_trip(data_dir, "stop_sequence")
        for board, alight in product(stop_times, stop_times)
        if board["stop_sequence"] < alight["stop_sequence"]
    ]


def seconds(gtfs_time):
    parts = re.fullmatch("([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])", gtfs_time or "")
    return (
        int(parts[1]) * 3600 + int(parts[2]) * 60 + int(parts[3]) if parts else math.nan
    )


def test_finds_long_chain_and_large_star_components_with_small_edge_batches(spark):
    chain = random.Random(1).sample(range(600), 600)
    leaves = range(1000, 1300)
    edges = [*pairwise(chain), *((2000, leaf) for leaf in leaves), (7, 7), (5000, 5000)]
    roots_df = component_roots(
        make_dataframe(spark, {"a": "int", "b": "int"}, edges), edges_at_once=16
    )
    expected_star = [(node, 1000) for node in [*leaves[1:], 2000]]
    assert_same_rows(roots_df, [(node, 0) for node in range(1, 600)] + expected_star)


def test_network_components(spark, data_dir):
    trips = [
        {stop_time["stop_id"] for stop_time in stop_times}
        for stop_times in calls_by_trip(data_dir)
    ]
    adjacency = defaultdict(set)
    for stops in trips:
        for stop in stops:
            adjacency[stop] |= stops
    expected = []
    for stops in map(set, flood_fill(adjacency, adjacency.get)):
        component_stats = min(stops), len(stops), sum(trip <= stops for trip in trips)
        expected += [(stop, *component_stats) for stop in stops]
    assert_same_rows(queries.network_components(spark, data_dir), expected)


def test_fewest_rides(spark, data_dir):
    rides = {
        (board["stop_id"], alight["stop_id"]) for board, alight in all_rides(data_dir)
    }
    min_rides = {ORIGIN: 0}
    for ride_count in count(1):
        frontier = {
            dst: ride_count
            for src, dst in rides
            if src in min_rides and dst not in min_rides
        }
        if not frontier:
            break
        min_rides |= frontier
    assert_same_rows(queries.fewest_rides(spark, data_dir), min_rides.items())


def test_earliest_arrival(spark, data_dir):
    rides = {
        (
            board["stop_id"],
            seconds(board["departure_time"]),
            alight["stop_id"],
            seconds(alight["arrival_time"]),
        )
        for board, alight in all_rides(data_dir)
    }
    earliest, previous = {ORIGIN: START}, None
    while earliest != previous:
        previous = dict(earliest)
        for src, departure, dst, arrival in rides:
            if (
                earliest.get(src, math.inf)
                <= departure
                <= arrival
                < earliest.get(dst, math.inf)
            ):
                earliest[dst] = arrival
    expected = [(stop, time, time - START) for stop, time in earliest.items()]
    assert_same_rows(queries.earliest_arrival(spark, data_dir), expected)


def test_earliest_arrival_uses_faster_transfers_and_ignores_negative_durations(spark):
    trips = {
        "slow": [("a", "8:00:00"), ("c", "25:00:00")],
        "first": [("a", "8:00:00"), ("past", "7:30:00"), ("b", "8:10:00")],
        "second": [("b", "08:10:00"), ("c", "8:20:00")],
        "third": [("c", "8:30:00"), ("d", "8:40:00")],
    }
    stop_times = [
        (trip, stop, seq, time, time)
        for trip in trips
        for seq, (stop, time) in enumerate(trips[trip])
    ]
    arrivals_df = journeys.earliest_arrival(
        make_dataframe(spark, "stop_times", stop_times), "a", 7 * 3600
    )
    travel_times = [("a", 0), ("b", 4200), ("c", 4800), ("d", 6000)]
    assert_same_rows(arrivals_df.drop("arrival_seconds"), travel_times)


def test_layover_zones(spark, data_dir):
    cells = defaultdict(list)
    for row in read_table_records(data_dir, "vehicles"):
        if row["active"] is False and is_valid(row["lat"], row["lon"]):
            cells[math.floor(row["lon"] * 8192), math.floor(row["lat"] * 8192)].append(
                row
            )

    def get_neighbours(cell):
        return product(range(cell[0] - 1, cell[0] + 2), range(cell[1] - 1, cell[1] + 2))

    expected = []
    for zone in flood_fill(
        [cell for cell in cells if len(cells[cell]) >= 3], get_neighbours
    ):
        rows = [row for cell in zone for row in cells[cell]]
        centroid = (fmean(row[axis] for row in rows) for axis in ("lat", "lon"))
        vehicle_ids = {row["vehicle_id"] for row in rows}
        expected.append((*min(zone), len(zone), len(rows), len(vehicle_ids), *centroid))
    assert_same_rows(layover_zones(spark, data_dir), expected)

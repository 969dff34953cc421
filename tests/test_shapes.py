"""Tests for point-to-shape distances, shape simplification and proximity search on dense data."""

import math
import random
from collections import defaultdict
from itertools import pairwise

import pytest

from tests.builders import make_dataframe, make_position
from tests.compare import assert_same_rows, collect_records, read_table_records
from tests.geometry import project_to_plane, is_valid, distance_to_segment
from tramlake.operators.proximity import vehicle_bunching
from tramlake.operators.shapes import offsets_from_shapes, simplify_shapes
from tramlake.plans.maps import queries

SPIRAL = [
    (10 + n * 2e-5 * math.cos(n / 20), 60 + n * 1e-5 * math.sin(n / 20))
    for n in range(401)
]
SHAPE_POSITION_SCHEMA = {
    "n": "int",
    "shape_id": "string",
    "lat": "double",
    "lon": "double",
}


def make_shape_points_df(spark, **shapes):
    rows = [
        (name, lat, lon, n)
        for name in shapes
        for n, (lon, lat) in enumerate(shapes[name])
    ]
    return make_dataframe(spark, "shape_points", rows)


def douglas_peucker(points, reference_lat):
    projected = [project_to_plane(*point, reference_lat) for point in points]
    distances = [
        distance_to_segment(point, projected[0], projected[-1]) for point in projected
    ]
    if max(distances) <= 15:
        return points[:1] + points[1:][-1:]
    split_index = distances.index(max(distances))
    head = points[: split_index + 1]
    tail = points[split_index:]
    return douglas_peucker(head, reference_lat)[:-1] + douglas_peucker(
        tail, reference_lat
    )


def test_simplification_matches_recursive_douglas_peucker(spark, data_dir):
    shapes = defaultdict(list)
    for record in read_table_records(data_dir, "shape_points"):
        shape_id, lat, lon, sequence, _ = record.values()
        if shape_id is not None and sequence is not None and is_valid(lat, lon):
            shapes[shape_id].append((sequence, lon, lat))
    expected = []
    for shape_id, sequenced_points in shapes.items():
        points = [point[1:] for point in sorted(sequenced_points)]
        expected.append((shape_id, len(points), douglas_peucker(points, points[0][1])))
    assert_same_rows(queries.simplify_shapes(spark, data_dir), expected)


def test_chunked_simplification_stays_within_tolerance(spark):
    (shape,) = collect_records(
        simplify_shapes(
            make_shape_points_df(spark, long=SPIRAL), segments_per_chunk=100
        )
    )
    indices = [SPIRAL.index((point["lon"], point["lat"])) for point in shape["points"]]
    assert shape["point_count"] == len(SPIRAL)
    assert (
        indices == sorted(set(indices))
        and (indices[0], indices[-1]) == (0, 400)
        and len(indices) < 60
    )
    projected = [project_to_plane(*point, 60) for point in SPIRAL]
    for start, end in pairwise(indices):
        assert all(
            distance_to_segment(point, projected[start], projected[end]) <= 15
            for point in projected[start:end]
        )


@pytest.mark.parametrize(("segments", "share"), [(1000, 1000), (100, 2)])
def test_offsets_are_exact_for_near_and_far_points_regardless_of_partitioning(
    spark, segments, share
):
    rng = random.Random(1)
    shapes = {
        "spiral": SPIRAL,
        "dot": [(10.0, 60.0)],
        "pair": [(9.0, 60.0), (11.0, 60.0)],
    }
    rows = [
        (n, rng.choice(list(shapes)), rng.gauss(60, stddev), rng.gauss(10, stddev))
        for n, stddev in enumerate([0.003, 0.003, 3] * 400)
    ]
    expected = []
    for row_id, name, lat, lon in rows:
        line = [
            project_to_plane(x - lon, y - lat, lat)
            for x, y in shapes[name] + shapes[name][-1:]
        ]
        expected.append(
            (
                row_id,
                name,
                min(distance_to_segment(0j, *segment) for segment in pairwise(line)),
            )
        )
    positions = make_dataframe(spark, SHAPE_POSITION_SCHEMA, rows)
    points = make_shape_points_df(spark, **shapes)
    assert_same_rows(offsets_from_shapes(positions, points, segments, share), expected)


def test_bunching_in_dense_cluster_avoids_all_pairs_comparison(spark):
    def make_offset_position(vehicle, metres_north):
        lat = 37 + metres_north / 111195
        return make_position(
            str(vehicle), "2026-01-01", route_id="7", direction_id=0, lat=lat, lon=-122
        )

    depot_rows = [
        make_offset_position(vehicle, -vehicle / 1000) for vehicle in range(60_000)
    ]
    positions = make_dataframe(
        spark,
        "vehicles",
        [
            *depot_rows,
            make_offset_position("near", 199.9),
            make_offset_position("apart", 400.1),
        ],
    )
    assert vehicle_bunching(positions).first()[3:] == (60_002, 60_001, 60_001)


@pytest.mark.parametrize(("metres", "bunched"), [(199.99, 4000), (200.01, 0)])
def test_bunching_is_independent_of_bearing_and_grid_cell_boundaries(
    spark, metres, bunched
):
    rng, positions = random.Random(1), []
    for pair in range(2000):
        lat = rng.uniform(-70, 70)
        lon = pair / 6 - 170
        bearing = rng.uniform(0, math.tau)
        delta_lat = metres * math.cos(bearing) / 111195
        delta_lon = metres * math.sin(bearing) / 111195 / math.cos(math.radians(lat))
        for side in (-0.5, 0.5):
            fields = dict(
                route_id="7",
                direction_id=0,
                lat=lat + side * delta_lat,
                lon=lon + side * delta_lon,
            )
            positions.append(make_position(f"{pair} {side}", "2026-01-01", **fields))
    assert vehicle_bunching(make_dataframe(spark, "vehicles", positions)).first()[
        3:
    ] == (4000, bunched, bunched)


def test_chunked_simplification_matches_single_task_result(spark):
    straight_points = [(10 + n * 1e-6, 60.0) for n in range(100_000)]
    (line,) = collect_records(
        simplify_shapes(make_shape_points_df(spark, straight=straight_points))
    )
    assert (line["point_count"], len(line["points"])) == (100_000, 2)
    spiral_df = make_shape_points_df(spark, spiral=SPIRAL)
    assert_same_rows(
        simplify_shapes(spiral_df, segments_per_chunk=150), simplify_shapes(spiral_df)
    )

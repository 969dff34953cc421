"""Tests that route fitting is vectorized and gives the same results for any batch size."""

import cProfile
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from tests.builders import at, make_dataframe, make_position
from tests.geometry import distance_to_segment
from tramlake.models import route_shapes


def test_projection_onto_long_polyline_is_vectorized():
    rng = np.random.default_rng(1)
    line = (rng.normal(20, 30, 2000) + 1j * rng.normal(0, 30, 2000)).cumsum()
    points = line[::100] + 25j
    with cProfile.Profile() as profile:
        offsets, _ = route_shapes._project_onto_line(points, line)
    expected = [
        min(distance_to_segment(point, *segment) for segment in pairwise(line))
        for point in points
    ]
    assert offsets == pytest.approx(expected)
    assert sum(entry.callcount for entry in profile.getstats()) < len(line) / 10


@pytest.mark.parametrize("paths_at_once", [1, 64])
def test_paths_in_same_batch_are_fitted_independently(
    spark, monkeypatch, paths_at_once
):
    monkeypatch.setattr(route_shapes, "_PATHS_AT_ONCE", paths_at_once)
    lat_by_route = {str(index): 1 + index / 4096 for index in range(12)}
    rows = [
        make_position(
            route, str(at("2026-01-01 08:00") + timedelta(minutes=step)), trip_id=route
        )
        | dict(route_id=route, direction_id=0, lon=10 + step / 1000, lat=lat)
        for route, lat in lat_by_route.items()
        for step in range(10 if int(route) % 2 else 1)
    ]
    tables = make_dataframe(spark, "trips", []), make_dataframe(
        spark, "shape_points", []
    )
    paths = route_shapes.infer_route_shapes(
        make_dataframe(spark, "vehicles", rows), *tables
    ).collect()
    assert len(paths) == len(lat_by_route)
    for path in paths:
        expected = [lat_by_route[path.route_id]] * (10 if int(path.route_id) % 2 else 0)
        assert [point.lat for point in path.points] == pytest.approx(expected, abs=1e-9)

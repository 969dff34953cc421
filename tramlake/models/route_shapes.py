"""Reconstruct the path actually driven by each variant of a route and direction.

One representative run provides the vertex order and an initial outline. GPS fixes from all runs are
aggregated into a fine grid of weighted cells, which refine the outline into a principal curve.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, monotonically_increasing_id

from tramlake.functions.clock import seconds_between
from tramlake.functions.geo import (
    METRES_PER_DEGREE,
    great_circle_m,
    linestring_wkt,
    map_cell,
    valid_coordinates,
)
from tramlake.functions.transit import MAX_PLAUSIBLE_SPEED, scheduled_trip_id
from tramlake.operators.joins import join_summary
from tramlake.operators.ordering import first_per_group
from tramlake.operators.runs import RUN_KEY, run_reports
from tramlake.operators.shapes import OFF_ROUTE_M, offsets_from_shapes, trip_shapes
from tramlake.runtime import (
    materialize,
    materialize_and_count,
    register_pickle_by_value,
)
from tramlake.schemas import HOME_AGENCY, SHAPES, Schema, to_ddl

# A scheduled shape is outdated if more than this share of the driven path deviates from it.
OUTDATED_SHARE = 0.05
# Minimum number of runs needed to assess a scheduled shape.
MIN_RUNS = 3
DETOUR_SHARE = 0.15

# Trips without a shape form a separate variant with an empty shape_id. The highest-cardinality
# column comes first, because that makes sorting on these keys much cheaper.
_VARIANT_KEY = ["shape_id", "route_id", "direction_id"]
_BLOCK_KEY = [*_VARIANT_KEY, "cell_x", "cell_y"]
_PATHS_SCHEMA: Schema = {
    "shape_id": "string",
    "route_id": "string",
    "direction_id": "smallint",
    "points": SHAPES["points"],
    "length_m": "double",
}
_BLOCK_CELLS_PER_DEGREE = 256
_FINE_CELLS_PER_DEGREE = 8192
_VERTEX_SPACING_M = 50.0
# Maximum distance from the outline at which a cell contributes to each refinement pass.
_REFINEMENT_RADII_M = (400.0, 200.0, 100.0, 60.0)
# Vertices with less than this share of the median support are dropped as outliers.
_MIN_SUPPORT = 0.1
_DISTANCE_BATCH_SIZE = 8000
_PATHS_AT_ONCE = 64


def _project_onto_line(
    points: np.ndarray, line: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's distance from and along a polyline; points are x + iy in metres."""
    if len(line) < 2:
        return np.abs(points - line[0]), np.zeros(len(points))
    segments = line[1:] - line[:-1]
    lengths = np.hypot(segments.real, segments.imag)
    cum_lengths = np.concatenate([[0.0], lengths.cumsum()])
    conjugates = segments.conj()
    squared_lengths = np.maximum(lengths**2, 1e-9)
    offset, dist_along = np.empty((2, len(points)))
    batch_size = max(_DISTANCE_BATCH_SIZE // len(segments), 1)
    for start in range(0, len(points), batch_size):
        batch = slice(start, start + batch_size)
        deltas = points[batch, None] - line[:-1]
        fractions = ((deltas * conjugates).real / squared_lengths).clip(0, 1)
        distances = np.abs(deltas - fractions * segments)
        rows = np.arange(len(deltas))
        nearest = distances.argmin(axis=1)
        offset[batch] = distances[rows, nearest]
        dist_along[batch] = (
            cum_lengths[nearest] + fractions[rows, nearest] * lengths[nearest]
        )
    return offset, dist_along


def _remove_spikes(line: np.ndarray) -> np.ndarray:
    """Apply a rolling median to remove outlier vertices while preserving corners."""
    windows = line.take(np.arange(len(line))[:, None] + np.arange(-2, 3), mode="clip")
    medians = np.sort(windows.real)[:, 2] + 1j * np.sort(windows.imag)[:, 2]
    return medians[np.concatenate([[True], medians[1:] != medians[:-1]])]


def _extend_line(line: np.ndarray, metres: float) -> np.ndarray:
    """Linearly extrapolate both ends of the line so the fit can extend beyond its outline."""
    if len(line) < 2:
        return line
    endpoints = line[[0, -1]] + metres * np.exp(
        1j * np.angle(line[[0, -1]] - line[[1, -2]])
    )
    return np.concatenate([endpoints[:1], line, endpoints[1:]])


def _refine_line(
    line: np.ndarray, points: np.ndarray, weights: np.ndarray, radius: float
) -> np.ndarray:
    """Bin nearby points by distance along the line and return each bin's weighted centroid."""
    offset, dist_along = _project_onto_line(
        points, _extend_line(_remove_spikes(line), radius)
    )
    in_radius = offset < radius
    if not in_radius.any():
        return line
    bin_ids = np.unique(
        np.rint(dist_along[in_radius] / _VERTEX_SPACING_M), return_inverse=True
    )[1]
    kernel_weights = weights[in_radius] * (1 - (offset[in_radius] / radius) ** 2) ** 2
    weighted_sums = np.zeros(bin_ids.max() + 1, dtype=complex)
    np.add.at(weighted_sums, bin_ids, kernel_weights * points[in_radius])
    support = np.bincount(bin_ids, kernel_weights)
    return (weighted_sums / support)[support >= _MIN_SUPPORT * np.median(support)]


def _fit_path(
    outline: np.ndarray, cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit a path to rows of lon, lat and weight; return its longitudes, latitudes and length."""
    lon_scale = np.cos(np.radians(outline[1, 0]))
    line, points = (
        METRES_PER_DEGREE * (xy[0] * lon_scale + 1j * xy[1]) for xy in (outline, cells)
    )
    for radius in _REFINEMENT_RADII_M:
        line = _refine_line(line, points, cells[2], radius)
    degrees = line / METRES_PER_DEGREE
    return degrees.real / lon_scale, degrees.imag, float(np.abs(np.diff(line)).sum())


def _fit_paths(outlines: pa.Table, cells: pa.Table) -> pa.Table:
    """Fit a batch of paths, since the overhead of a UDF call is about the cost of one fit."""
    if not len(outlines):
        return pa.table({})
    outlines = outlines.sort_by([("variant", "ascending"), ("timestamp", "ascending")])
    cells = cells.sort_by("variant")
    variants, first_indices = np.unique(
        outlines["variant"].to_numpy(), return_index=True
    )
    fixes = np.array([outlines[name].to_numpy() for name in ("lon", "lat")])
    centroids = np.array([cells[name].to_numpy() for name in ("lon", "lat", "fixes")])
    bounds = cells["variant"].to_numpy().searchsorted([variants, variants + 1])
    inputs = zip(np.hsplit(fixes, first_indices[1:]), *bounds)
    lon, lat, lengths = zip(
        *(_fit_path(run, centroids[:, start:end]) for run, start, end in inputs)
    )
    points = pa.StructArray.from_arrays(
        [np.concatenate(lon), np.concatenate(lat)], ["lon", "lat"]
    )
    paths = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, lon)], dtype=np.int32), points
    )
    key_cols = outlines.select(_VARIANT_KEY).take(first_indices).columns
    return pa.table([*key_cols, paths, pa.array(lengths)], names=list(_PATHS_SCHEMA))


def _score_blocks(
    visits: DataFrame, variants: DataFrame, detour_share: float
) -> DataFrame:
    """Compute ``merit``: the share of a variant's runs visiting a block, minus ``detour_share``."""
    visit_counts = visits.groupBy(*_BLOCK_KEY).count().join(variants, _VARIANT_KEY)
    score = expr("count / runs") - detour_share
    return visit_counts.select(*_BLOCK_KEY, "variant", score.alias("merit"))


def _drop_gps_jumps(outline: DataFrame) -> DataFrame:
    """Drop each GPS fix that is implausibly far from both the previous and the next fix."""
    window = "OVER (PARTITION BY variant ORDER BY timestamp)"
    fix = "struct(timestamp, lat, lon)"
    with_neighbours = outline.selectExpr(
        "*", f"lag({fix}) {window} AS before", f"lead({fix}) {window} AS after"
    )
    reachable = [
        great_circle_m("lat", "lon", f"{side}.lat", f"{side}.lon")
        <= F.abs(seconds_between("timestamp", f"{side}.timestamp"))
        * (MAX_PLAUSIBLE_SPEED / 2)
        for side in ("before", "after")
    ]
    return with_neighbours.filter(reachable[0] | reachable[1]).drop("before", "after")


def _select_representative_runs(visits: DataFrame, blocks: DataFrame) -> DataFrame:
    """Select each variant's run with the highest total ``merit``, breaking ties by most fixes."""
    runs = (
        visits.join(blocks, _BLOCK_KEY)
        .groupBy(*_VARIANT_KEY, *RUN_KEY)
        .agg(expr("sum(fixes) AS fixes"), expr("bround(sum(merit), 6) AS merit"))
    )
    return first_per_group(runs, _VARIANT_KEY, ["-merit", "-fixes", *RUN_KEY]).select(
        *_VARIANT_KEY, *RUN_KEY
    )


def _infer_driven_paths(
    fixes: DataFrame, blocks: DataFrame, representative_runs: DataFrame, batches: int
) -> DataFrame:
    """Fit each variant's path and return its ``points`` and ``length_m``.

    A path is fitted from a single run and the grid cells in frequently visited blocks, so the input
    size scales with route length rather than with the number of runs.
    """
    frequent_blocks = blocks.filter("merit > 0").drop("merit")
    outlines = (
        fixes.join(representative_runs, [*_VARIANT_KEY, *RUN_KEY], "left_semi")
        .join(frequent_blocks, _BLOCK_KEY)
        .groupBy("variant", *_VARIANT_KEY, "timestamp")
        .agg(expr("max(struct(id, lat, lon)) AS fix"))
        .select("variant", *_VARIANT_KEY, "timestamp", "fix.lat", "fix.lon")
    )
    outlines = materialize(_drop_gps_jumps(outlines), "route-outlines")
    fine_x, fine_y = map_cell(_FINE_CELLS_PER_DEGREE)
    # Fine cells nest within blocks, so the aggregation can reuse the join's partitioning.
    cells = (
        fixes.join(frequent_blocks, _BLOCK_KEY)
        .groupBy("variant", *_BLOCK_KEY, fine_x.alias("fine_x"), fine_y.alias("fine_y"))
        .agg(
            expr("count(*) AS fixes"), expr("avg(lat) AS lat"), expr("avg(lon) AS lon")
        )
        .select("variant", "fixes", "lat", "lon")
    )
    batch_expr = f"pmod(xxhash64(variant), {batches}) AS batch"
    outlines, cells = (
        df.selectExpr("*", batch_expr).groupBy("batch") for df in (outlines, cells)
    )
    return outlines.cogroup(cells).applyInArrow(_fit_paths, to_ddl(_PATHS_SCHEMA))


def _measure_shape_agreement(paths: DataFrame, shape_points: DataFrame) -> DataFrame:
    """Measure how closely each path follows the scheduled shape for its ``shape_id``."""
    vertices = paths.selectExpr(*_VARIANT_KEY, "posexplode(points) AS (vertex, point)")
    return (
        offsets_from_shapes(vertices.select("*", "point.*").drop("point"), shape_points)
        .groupBy(*_VARIANT_KEY)
        .agg(
            expr("avg(offset_m) AS mean_offset_m"),
            expr(f"avg(int(offset_m > {OFF_ROUTE_M})) AS off_shape_share"),
        )
    )


def infer_route_shapes(
    positions: DataFrame,
    trips: DataFrame,
    shape_points: DataFrame,
    agency: str = HOME_AGENCY,
    detour_share: float = DETOUR_SHARE,
) -> DataFrame:
    """Infer the driven path for each reported route, direction and scheduled shape (if any).

    Each branch and short turn gets its own row. Blocks visited by less than ``detour_share`` of a
    variant's runs are excluded from the fit. ``off_shape_share`` is the share of path points that
    deviate from the shape. ``shape_status`` is ``thin_evidence`` if the path has too few runs or
    fixes, and otherwise indicates whether the shape is ``missing``, ``outdated`` or ``current``.
    """
    has_route_and_direction = expr("route_id <> '' AND direction_id IS NOT NULL")
    fixes = (
        run_reports(positions.filter(has_route_and_direction & valid_coordinates()))
        .withColumn("trip_id", scheduled_trip_id(agency))
        .transform(join_summary, trip_shapes(trips), "trip_id", "left")
        .fillna("", "shape_id")
        .select(*_VARIANT_KEY, *RUN_KEY, "id", "timestamp", "lat", "lon")
        .select("*", *map_cell(_BLOCK_CELLS_PER_DEGREE))
    )
    fixes = materialize(fixes, "route-fixes")
    visits = materialize(
        fixes.groupBy(*_BLOCK_KEY, *RUN_KEY).agg(expr("count(*) AS fixes")), "visits"
    )
    variants = visits.groupBy(*_VARIANT_KEY).agg(count_distinct(*RUN_KEY).alias("runs"))
    variants = variants.withColumn("variant", monotonically_increasing_id())
    variants, count = materialize_and_count(variants, "true", "route-variants")
    blocks = materialize(_score_blocks(visits, variants, detour_share), "route-blocks")
    paths = _infer_driven_paths(
        fixes,
        blocks,
        _select_representative_runs(visits, blocks),
        1 + count // _PATHS_AT_ONCE,
    )
    paths = materialize(paths, "driven-paths")

    status = f"""CASE WHEN runs < {MIN_RUNS} OR size(points) < 2 THEN 'thin_evidence'
                      WHEN off_shape_share IS NULL THEN 'missing'
                      WHEN off_shape_share > {OUTDATED_SHARE}D THEN 'outdated'
                      ELSE 'current' END"""
    return (
        variants.join(paths, _VARIANT_KEY, "left")
        .join(_measure_shape_agreement(paths, shape_points), _VARIANT_KEY, "left")
        .withColumn("points", expr("coalesce(points, array())"))
        .select(
            "route_id",
            "direction_id",
            expr("nullif(shape_id, '') AS scheduled_shape_id"),
            "runs",
            "points",
            linestring_wkt("points").alias("route_line"),
            "length_m",
            "mean_offset_m",
            "off_shape_share",
            expr(f"{status} AS shape_status"),
        )
    )


register_pickle_by_value(__name__)

"""Route shape geometry: off-route detection and line simplification for display.

Spark orders the points, splits shapes into chunks and partitions the positions. The geometry is
computed in NumPy, one bounded chunk at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tramlake.functions.geo import METRES_PER_DEGREE, valid_coordinates
from tramlake.functions.transit import scheduled_trip_id
from tramlake.operators.joins import join_summary
from tramlake.operators.ordering import with_row_number
from tramlake.runtime import (
    materialize,
    materialize_and_count,
    register_pickle_by_value,
)
from tramlake.schemas import HOME_AGENCY

OFF_ROUTE_M = 100
ON_LINE_M = 0.01
DISPLAY_TOLERANCE_M = 15.0

SEGMENTS_PER_SEARCH = 250_000
POSITIONS_PER_SEARCH = 50_000
SEGMENTS_PER_SIMPLIFICATION = 16_384

_DISTANCE_BATCH_SIZE = 16_384
_EXACT_SPLITTING_STEPS = 32


def ordered_points(shape_points: DataFrame) -> DataFrame:
    """Return each shape's valid ``lon`` and ``lat`` points with a 1-based ``ordinal``."""
    valid_points = shape_points.selectExpr(
        "shape_id",
        "shape_pt_sequence AS sequence",
        "shape_pt_lon AS lon",
        "shape_pt_lat AS lat",
    ).filter(
        expr("shape_id IS NOT NULL AND sequence IS NOT NULL") & valid_coordinates()
    )
    order_by = ["sequence", "lon", "lat"]
    return with_row_number(
        valid_points, ["shape_id"], order_by, "ordinal", bounded_by=shape_points
    )


def shape_pieces(shape_points: DataFrame, chunk_size: int) -> DataFrame:
    """Split shapes into ``points`` arrays of at most ``chunk_size`` segments, indexed by ``piece``.

    Each chunk starts with the last point of the previous chunk.
    """
    last = f"(ordinal - 1) DIV {chunk_size}"
    first = f"greatest(ordinal - 2, 0) DIV {chunk_size}"
    sorted_points = (
        "sort_array(collect_list(struct(ordinal, struct(lon, lat) AS point)))"
    )
    return (
        ordered_points(shape_points)
        .withColumn("piece", expr(f"explode(sequence({first}, {last}))"))
        .groupBy("shape_id", "piece")
        .agg(expr(f"{sorted_points}.point AS points"))
    )


def trip_shapes(trips: DataFrame) -> DataFrame:
    """Return one ``shape_id`` per trip, taking the minimum if its records conflict."""
    trips_with_shape = trips.filter("shape_id IS NOT NULL")
    return trips_with_shape.groupBy("trip_id").agg(expr("min(shape_id) AS shape_id"))


def _squared_segment_distances(
    lon: np.ndarray, lat: np.ndarray, segments: np.ndarray
) -> np.ndarray:
    """Return the squared distance, in square metres, from each position to each segment.

    Distances use a local planar projection centred on each position. The rows of ``segments``
    are start longitude, start latitude, longitude delta and latitude delta, in degrees.
    """
    lon_scale = np.cos(np.radians(lat))[:, None]
    x = METRES_PER_DEGREE * (segments[0] - lon[:, None]) * lon_scale
    y = METRES_PER_DEGREE * (segments[1] - lat[:, None])
    dx = METRES_PER_DEGREE * segments[2] * lon_scale
    dy = METRES_PER_DEGREE * segments[3]
    t = (-(x * dx + y * dy) / np.maximum(dx * dx + dy * dy, 1e-30)).clip(0, 1)
    return (x + t * dx) ** 2 + (y + t * dy) ** 2


def _nearest_segment_distances(
    lon: np.ndarray, lat: np.ndarray, segments: np.ndarray
) -> np.ndarray:
    """Return the exact distance in metres from each position to its nearest segment.

    Positions are bisected recursively to avoid comparing all pairs. By the triangle inequality,
    each cluster can prune segments that are much farther from its centre than the nearest one.
    """
    if len(lon) == 1 or len(lon) * segments.shape[1] <= _DISTANCE_BATCH_SIZE:
        return np.sqrt(_squared_segment_distances(lon, lat, segments).min(axis=1))
    centre = [np.array([(axis.min() + axis.max()) / 2]) for axis in (lon, lat)]
    radius = METRES_PER_DEGREE * np.hypot(np.ptp(lon), np.ptp(lat)) / 2 + 1e-6
    lon_scales = np.cos(np.radians(np.append(lat, centre[1])))
    distortion = lon_scales.max() / lon_scales.min()
    centre_dists = np.sqrt(_squared_segment_distances(*centre, segments)[0])
    candidates = segments[
        :, centre_dists <= distortion * (centre_dists.min() + radius) + radius
    ]

    offsets, mid = np.empty(len(lon)), len(lon) // 2
    order = np.argpartition(lon if np.ptp(lon) > np.ptp(lat) else lat, mid)
    for indices in (order[:mid], order[mid:]):
        offsets[indices] = _nearest_segment_distances(
            lon[indices], lat[indices], candidates
        )
    return offsets


def _append_offsets(positions: pa.Table, piece: pa.Table) -> pa.Table:
    points = np.array([axis.to_numpy() for axis in piece["points"][0].values.flatten()])
    deltas = np.diff(points, append=points[:, -1:])
    # Drop zero-length segments, but keep the last so a single-point shape still has a segment.
    keep_mask = np.append(deltas[:, :-1].any(axis=0), True)
    lon = positions["lon"].to_numpy()
    lat = positions["lat"].to_numpy()
    offsets = _nearest_segment_distances(
        lon, lat, np.vstack([points, deltas])[:, keep_mask]
    )
    result = positions.drop_columns(["lat", "lon", "share", "piece"])
    return result.append_column("offset_m", pa.array(offsets))


def offsets_from_shapes(
    positions: DataFrame,
    shape_points: DataFrame,
    segments_per_search: int = SEGMENTS_PER_SEARCH,
    positions_per_search: int = POSITIONS_PER_SEARCH,
) -> DataFrame:
    """Replace ``lat`` and ``lon`` with ``offset_m``, the exact distance to the row's shape.

    The remaining columns must uniquely identify a row. To handle skew on ``shape_id``, positions
    are salted into buckets based on each shape's row count, and each bucket is searched separately.
    """
    key_cols = [name for name in positions.columns if name not in ("lat", "lon")]
    lines = shape_pieces(shape_points, segments_per_search)
    chunks, extra_chunk_count = materialize_and_count(
        lines, "piece > 0", "shape-pieces"
    )
    layout = (
        positions.groupBy("shape_id")
        .agg(expr(f"ceil(count(*) / {positions_per_search}) AS shares"))
        .join(
            chunks.groupBy("shape_id").agg(expr("max(piece) AS last_piece")), "shape_id"
        )
    )
    layout = materialize(layout, "shape-layout")
    salted = positions.join(layout, "shape_id").selectExpr(
        *positions.columns,
        f"pmod(xxhash64({', '.join(key_cols)}), shares) AS share",
        "explode(sequence(0, last_piece)) AS piece",
    )
    replicated = chunks.join(layout, "shape_id").selectExpr(
        "shape_id", "piece", "points", "explode(sequence(0, shares - 1)) AS share"
    )

    group_keys = ["shape_id", "share", "piece"]
    schema = positions.selectExpr(*key_cols, "double(NULL) AS offset_m").schema
    offsets = (
        salted.groupBy(*group_keys)
        .cogroup(replicated.groupBy(*group_keys))
        .applyInArrow(_append_offsets, schema)
    )
    if not extra_chunk_count:
        return offsets
    return offsets.groupBy(*key_cols).agg(expr("min(offset_m) AS offset_m"))


def off_route_positions(
    positions: DataFrame,
    trips: DataFrame,
    shape_points: DataFrame,
    agency: str = HOME_AGENCY,
) -> DataFrame:
    """Compute each position's distance from its trip's shape and flag off-route positions."""
    positions_with_shape = (
        positions.filter(valid_coordinates())
        .withColumn("trip_id", scheduled_trip_id(agency))
        .transform(join_summary, trip_shapes(trips), "trip_id")
        .select("id", "timestamp", "vehicle_id", "shape_id", "lat", "lon")
    )
    return offsets_from_shapes(positions_with_shape, shape_points).withColumns(
        {
            "offset_m": expr(f"if(offset_m < {ON_LINE_M}D, 0, offset_m)"),
            "off_route": expr(f"offset_m > {OFF_ROUTE_M}"),
        }
    )


def _douglas_peucker(
    points: np.ndarray, is_endpoint: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run vectorized Douglas-Peucker on multiple lines and return a mask of the points to keep.

    Each iteration splits all pending spans at once. ``points`` are complex coordinates in metres;
    ``is_endpoint`` marks the first and last point of each line.
    """
    keep_mask = is_endpoint.copy()
    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        anchors = np.flatnonzero(keep_mask)
        span = np.searchsorted(anchors, pending)
        offset = points[pending] - points[anchors[span - 1]]
        chord = points[anchors[span]] - points[anchors[span - 1]]
        t = (offset * chord.conj()).real / np.maximum(np.abs(chord) ** 2, 1e-18)
        distance = np.abs(offset - t.clip(0, 1) * chord)

        max_distance = np.zeros(len(anchors))
        np.maximum.at(max_distance, span, distance)
        needs_split = max_distance[span] > tolerance
        farthest = np.flatnonzero(needs_split & (distance == max_distance[span]))
        keep_mask[
            pending[farthest[np.unique(span[farthest], return_index=True)[1]]]
        ] = True
        pending = pending[needs_split & ~keep_mask[pending]]
    return keep_mask


def _simplify_batches(
    tolerance_m: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        lines = batch["points"]
        points, sizes = lines.flatten(), lines.value_lengths().to_numpy()
        lon, lat = (axis.to_numpy() for axis in points.flatten())
        lon_scale = np.repeat(np.cos(np.radians(batch["first_lat"].to_numpy())), sizes)
        end_offsets = np.cumsum(sizes)
        is_endpoint = np.zeros(len(points), dtype=bool)
        is_endpoint[end_offsets - sizes] = is_endpoint[end_offsets - 1] = True
        keep_mask = _douglas_peucker(
            METRES_PER_DEGREE * (lon * lon_scale + 1j * lat), is_endpoint, tolerance_m
        )
        offsets = np.concatenate([[0], np.cumsum(keep_mask)[end_offsets - 1]])
        simplified = pa.ListArray.from_arrays(
            offsets, points.filter(keep_mask), lines.type
        )
        yield batch.set_column(
            batch.schema.get_field_index("points"), "points", simplified
        )


def _join_points_to_spans(
    points: DataFrame, spans: DataFrame, bin_size: int
) -> DataFrame:
    """Range-join each ``point`` to the spans containing it, binned to limit candidate pairs."""
    bins = f"explode(sequence(start.ordinal DIV {bin_size}, end.ordinal DIV {bin_size})) AS block"
    return (
        points.selectExpr("*", f"point.ordinal DIV {bin_size} AS block")
        .join(spans.selectExpr("*", bins), ["shape_id", "block"])
        .filter("point.ordinal BETWEEN start.ordinal AND end.ordinal")
    )


def _split_spans(
    points: DataFrame,
    spans: DataFrame,
    tolerance_m: float,
    bin_size: int,
    use_midpoint: bool,
) -> DataFrame:
    """Run one Douglas-Peucker iteration as an aggregation.

    Spans within tolerance are marked ``is_flat``. The rest are split at their farthest point, or
    at their midpoint if ``use_midpoint`` is set.
    """
    x, y, chord_x, chord_y = (
        f"(({end}.{axis} - start.{axis}){scale})"
        for end in ("point", "end")
        for axis, scale in (("lon", " * cos(radians(first_lat))"), ("lat", ""))
    )
    length_sq = f"greatest({chord_x} * {chord_x} + {chord_y} * {chord_y}, 1e-30)"
    t = f"least(greatest(({x} * {chord_x} + {y} * {chord_y}) / {length_sq}, 0), 1)"
    distance = (
        f"{METRES_PER_DEGREE} * hypot({x} - {t} * {chord_x}, {y} - {t} * {chord_y})"
    )
    centrality = "-abs(2 * point.ordinal - start.ordinal - end.ordinal), point.ordinal"
    sort_key = centrality if use_midpoint else f"{distance}, {centrality}"
    subspans = "array(struct(start, cut AS end), struct(cut AS start, end))"
    return (
        _join_points_to_spans(points, spans, bin_size)
        .groupBy("shape_id", "first_lat", "start", "end")
        .agg(
            (expr(f"max({distance})") <= tolerance_m).alias("is_flat"),
            expr(f"max_by(point, ({sort_key})) AS cut"),
        )
        .selectExpr(
            "shape_id",
            "first_lat",
            "is_flat",
            f"inline(if(is_flat, array((start, end)), {subspans}))",
        )
    )


def _split_into_task_spans(
    points: DataFrame, tolerance_m: float, max_segments: int
) -> DataFrame:
    """Apply Douglas-Peucker splits until each span is within tolerance or fits in one task."""
    needs_split = f"NOT is_flat AND end.ordinal - start.ordinal > {max_segments}"
    spans = points.groupBy("shape_id").agg(
        expr("min(point).lat AS first_lat"),
        expr("false AS is_flat"),
        expr("min(point) AS start"),
        expr("max(point) AS end"),
    )
    for step in count():
        spans, pending_count = materialize_and_count(spans, needs_split, "shape-spans")
        if not pending_count:
            return spans
        use_midpoint = step >= _EXACT_SPLITTING_STEPS
        subspans = _split_spans(
            points, spans.filter(needs_split), tolerance_m, max_segments, use_midpoint
        )
        spans = spans.filter(f"NOT ({needs_split})").unionByName(subspans)


def simplify_shapes(
    shape_points: DataFrame,
    tolerance_m: float = DISPLAY_TOLERANCE_M,
    segments_per_chunk: int = SEGMENTS_PER_SIMPLIFICATION,
) -> DataFrame:
    """Simplify shapes with Douglas-Peucker, dropping only points within ``tolerance_m``.

    The initial splits of very long shapes are distributed across tasks. Spans that are still too
    long after ``_EXACT_SPLITTING_STEPS`` iterations, such as tight spirals, fall back to bisection.
    """
    points = ordered_points(shape_points).selectExpr(
        "shape_id", "(ordinal, lon, lat) AS point"
    )
    points = materialize(points, "shape-points")
    spans = _split_into_task_spans(points, tolerance_m, segments_per_chunk)
    line = "transform(sort_array(collect_list(point)), p -> struct(p.lon AS lon, p.lat AS lat))"
    chunks = (
        _join_points_to_spans(points, spans, segments_per_chunk)
        .filter("NOT is_flat OR point.ordinal IN (start.ordinal, end.ordinal)")
        .groupBy("shape_id", "first_lat", expr("start.ordinal AS first"))
        .agg(expr("max(end.ordinal) AS last"), expr(f"{line} AS points"))
    )
    deduped_points = "if(first = 1, points, slice(points, 2, size(points)))"
    sorted_chunks = (
        f"sort_array(collect_list(struct(first, {deduped_points} AS points)))"
    )
    return (
        chunks.mapInArrow(partial(_simplify_batches, tolerance_m), chunks.schema)
        .groupBy("shape_id")
        .agg(
            expr("max(last) AS point_count"),
            expr(f"flatten({sorted_chunks}.points) AS points"),
        )
    )


register_pickle_by_value(__name__)

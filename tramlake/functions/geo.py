"""Geospatial helpers for coordinates, distances, grid indexing and WKT."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = 111_195

_CELLS_PER_AXIS = 1 << 20
_TOLERANCE_M = 0.001


def valid_coordinates(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that coordinates are in range and not (0, 0), the sentinel for a missing GPS fix."""
    return expr(
        f"{lat} >= -90 AND {lat} <= 90 AND {lon} >= -180 AND {lon} <= 180"
        f" AND ({lat} <> 0 OR {lon} <> 0)"
    )


def great_circle_sql(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    """Return ``great_circle_m`` as a SQL string, for use inside a SQL lambda."""
    return f"""{2 * EARTH_RADIUS_M} * asin(sqrt(least(1,
        pow(sin(radians({other_lat} - {lat}) / 2), 2)
        + cos(radians({lat})) * cos(radians({other_lat}))
          * pow(sin(radians({other_lon} - {lon}) / 2), 2))))"""


def great_circle_m(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Return the haversine distance in metres between two points. Both must be non-null."""
    return expr(great_circle_sql(lat, lon, other_lat, other_lon))


def map_cell(cells_per_degree: int, lat: str = "lat", lon: str = "lon") -> list[Column]:
    """Return the ``cell_x`` and ``cell_y`` indices in a regular longitude/latitude grid."""
    return [
        expr(f"int(floor({lon} * {cells_per_degree})) AS cell_x"),
        expr(f"int(floor({lat} * {cells_per_degree})) AS cell_y"),
    ]


def to_ecef(lat: str = "lat", lon: str = "lon") -> Column:
    """Convert a point to spherical Earth-centred (ECEF) coordinates, ``struct<x, y, z>`` in metres.

    Proximity searches index this space with a grid of cubes. Unlike longitude/latitude cells,
    cubes have a uniform size and need no special handling at the poles or the antimeridian.
    """
    return expr(f"""named_struct(
                'x', {EARTH_RADIUS_M} * cos(radians({lat})) * cos(radians({lon})),
                'y', {EARTH_RADIUS_M} * cos(radians({lat})) * sin(radians({lon})),
                'z', {EARTH_RADIUS_M} * sin(radians({lat})))""")


def _cube_id_sql(x: str, y: str, z: str, side_m: int) -> str:
    if side_m * _CELLS_PER_AXIS < 4 * EARTH_RADIUS_M:
        raise ValueError(f"cubes of {side_m} m are too small to number in 64 bits")
    return (
        f"(floor(({x}) / {side_m}) * {_CELLS_PER_AXIS} + floor(({y}) / {side_m})) * {_CELLS_PER_AXIS}"
        f" + floor(({z}) / {side_m})"
    )


def containing_cube_id(point: str, side_m: int) -> Column:
    """Return the ID of the grid cube containing a ``to_ecef`` point."""
    return expr(_cube_id_sql(f"{point}.x", f"{point}.y", f"{point}.z", side_m))


def nearby_cube_ids(point: str, radius_m: float, side_m: int) -> Column:
    """Return up to eight candidate cube IDs for a search within ``radius_m`` of a point."""
    padded_radius_m = radius_m + _TOLERANCE_M
    if side_m < 2 * padded_radius_m:
        raise ValueError("cubes must be wider than the search circle")
    offsets = (f"- {padded_radius_m}D", f"+ {padded_radius_m}D")
    corners = [
        _cube_id_sql(f"{point}.x {dx}", f"{point}.y {dy}", f"{point}.z {dz}", side_m)
        for dx in offsets
        for dy in offsets
        for dz in offsets
    ]
    return expr(f"array_distinct(array({', '.join(corners)}))")


def _format_decimal_sql(column: str) -> str:
    """Format a double without the scientific notation Spark uses for very small or large values."""
    return (
        f"if(abs({column}) >= 1e-3 AND abs({column}) < 1e7,"
        f" string({column}), format_string('%.10f', {column}))"
    )


def linestring_wkt(points: str) -> Column:
    """Build a WKT LINESTRING from a ``struct<lon, lat>`` array; null if fewer than two points."""
    point_sql = (
        f"concat({_format_decimal_sql('p.lon')}, ' ', {_format_decimal_sql('p.lat')})"
    )
    coordinates_sql = f"array_join(transform({points}, p -> {point_sql}), ', ')"
    return expr(
        f"if(size({points}) >= 2, concat('LINESTRING(', {coordinates_sql}, ')'), NULL)"
    )

"""Transform raw GTFS records into the five schedule tables.

The loaders accept ``scope`` columns, such as ``zip_id``, that identify each record's release.
This lets a single query plan load multiple releases at once.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, when

from tramlake.functions.geo import linestring_wkt
from tramlake.functions.text import is_finite, parse_as
from tramlake.schemas import (
    HOME_AGENCY,
    SCHEDULE_FILES,
    TRIPS_WITH_SERVICE,
    SHAPES,
    STOP_TIMES,
)


def get_table_file_name(table: str) -> str:
    """Return the GTFS file name for a schedule table."""
    return f"{table}.txt"


def with_typed_fields(
    records: DataFrame, tables: Collection[str] = SCHEDULE_FILES
) -> DataFrame:
    """Replace the ``record`` map with typed columns for ``tables``, matching fields by name.

    Unparsable numbers and columns that belong to other files are null.
    """
    fields = {
        name: dtype for table in tables for name, dtype in SCHEDULE_FILES[table].items()
    }
    typed_columns = {
        name: parse_as(f"record['{name}']", dtype) for name, dtype in fields.items()
    }
    return records.withColumns(typed_columns).drop("record")


def file_records(typed_records: DataFrame, table: str) -> DataFrame:
    """Select one table's records, with ``zip_id``, from the output of :func:`with_typed_fields`."""
    file_filter = f"member = '{get_table_file_name(table)}' AND record_no > 0"
    return typed_records.filter(file_filter).select("zip_id", *SCHEDULE_FILES[table])


def observed_stop_ids(positions: DataFrame) -> DataFrame:
    """Return the distinct stop ids reported by vehicles, cast to string."""
    stop_ids = positions.filter("stop_id IS NOT NULL").select("stop_id").distinct()
    return stop_ids.selectExpr("string(stop_id) AS stop_id")


def keep_observed_stops(stops: DataFrame, positions: DataFrame) -> DataFrame:
    """Filter to stops reported by vehicles, or return all stops if none have been reported."""
    if positions.filter("stop_id IS NOT NULL").isEmpty():
        return stops
    return stops.join(observed_stop_ids(positions), "stop_id", "left_semi").select(
        *stops.columns
    )


def load_routes(raw: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Load routes for all agencies, initializing ``stops`` to null."""
    return raw.selectExpr(
        *scope, *SCHEDULE_FILES["routes"], "CAST(NULL AS array<string>) AS stops"
    )


def load_stops(
    raw: DataFrame, positions: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Load the stops reported by vehicles, since stop ids have no agency prefix to filter on."""
    aliases = ["stop_name AS name", "stop_lat AS lat", "stop_lon AS lon"]
    return keep_observed_stops(raw.selectExpr(*scope, "stop_id", *aliases), positions)


def load_trips(
    raw: DataFrame, prefix: str = HOME_AGENCY, scope: Sequence[str] = ()
) -> DataFrame:
    """Load trips whose id starts with ``prefix`` (case-sensitive), including their service ids."""
    return raw.filter(col("trip_id").startswith(prefix)).select(
        *scope, *TRIPS_WITH_SERVICE
    )


def load_stop_times(
    raw: DataFrame, prefix: str = HOME_AGENCY, scope: Sequence[str] = ()
) -> DataFrame:
    """Load stop times for trips whose id starts with ``prefix``. Times remain strings."""
    return raw.filter(col("trip_id").startswith(prefix)).select(*scope, *STOP_TIMES)


def load_shapes(
    raw: DataFrame, prefix: str = HOME_AGENCY, scope: Sequence[str] = ()
) -> DataFrame:
    """Load the ordered points, WKT line and published length of each shape matching ``prefix``.

    The output has one row per shape, so ``collect_list`` only ever holds a single shape's points.
    """
    is_valid = expr("shape_pt_sequence IS NOT NULL") & is_finite(
        "shape_pt_lat", "shape_pt_lon"
    )
    point = expr("struct(shape_pt_sequence, shape_pt_lon AS lon, shape_pt_lat AS lat)")
    return (
        raw.filter(col("shape_id").startswith(prefix))
        .groupBy(*scope, "shape_id")
        .agg(
            sort_array(collect_list(when(is_valid, point))).alias("path"),
            expr("max(nanvl(shape_dist_traveled, NULL)) AS total_distance"),
        )
        .withColumns(
            {
                "points": expr(
                    "transform(path, p -> struct(p.lon AS lon, p.lat AS lat))"
                ),
                "route_line": linestring_wkt("path"),
            }
        )
        .select(*scope, *SHAPES)
    )


def explode_shape_points(shapes: DataFrame) -> DataFrame:
    """Explode loaded shapes into one row per point, with the total distance on the last point."""
    is_last = "place IS NULL OR place = size(points) - 1"
    return shapes.selectExpr(
        "*", "posexplode_outer(points) AS (place, point)"
    ).selectExpr(
        "shape_id",
        "point.lat AS shape_pt_lat",
        "point.lon AS shape_pt_lon",
        "place + 1 AS shape_pt_sequence",
        f"if({is_last}, total_distance, NULL) AS shape_dist_traveled",
    )


def load_schedule(
    files: Mapping[str, DataFrame],
    positions: DataFrame,
    prefix: str = HOME_AGENCY,
    scope: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Load each table for which ``files`` has typed records."""
    loaders = {
        "routes": load_routes,
        "stops": partial(load_stops, positions=positions),
        "trips": partial(load_trips, prefix=prefix),
        "stop_times": partial(load_stop_times, prefix=prefix),
        "shapes": partial(load_shapes, prefix=prefix),
    }
    return {table: loaders[table](raw, scope=scope) for table, raw in files.items()}


def load_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``."""
    counts = (
        df.agg(lit(name).alias("table_name"), expr("count(*) AS row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)

"""Flatten and validate decoded feed entities for the position table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tramlake.functions.clock import epoch_to_timestamp, epoch_to_local_time, week_start
from tramlake.functions.text import parse_as
from tramlake.functions.transit import active_flag
from tramlake.schemas import HOME_TIME_ZONE, POSITIONS, STORED_POSITIONS, Schema

MAX_ID_LENGTH = 50
LATE_AFTER_SECONDS = 300

REJECTS: Schema = {
    "source": "int",
    "poll_id": "bigint",
    "entity_index": "int",
    "reason": "string",
    "vehicle_id": "string",
    "raw_stop_id": "string",
    "polled_at": "timestamp",
    "content": "binary",
}
REJECT_KEY = ["source", "poll_id", "entity_index"]

_NARROWED_COLUMNS = [
    "direction_id",
    "current_stop_sequence",
    "current_status",
    "occupancy",
]
_SOURCE_BITS, _POLL_BITS, _ENTITY_BITS = 4, 38, 20


def vehicle_entities(feeds: DataFrame) -> DataFrame:
    """Return one row per entity with a vehicle position; ``entity_index`` counts all entities."""
    return (
        feeds.selectExpr(
            "poll_id", "polled_at", "posexplode(entities) AS (entity_index, entity)"
        )
        .filter("entity.vehicle IS NOT NULL")
        .select("poll_id", "entity_index", "polled_at", "entity.*")
    )


def _nested_field_expr(parent: str, field: str, default: str) -> str:
    """Build SQL for a nested field: null if its parent is null, else its value or wire default."""
    return f"if(vehicle.{parent} IS NULL, NULL, coalesce(vehicle.{parent}.{field}, {default}))"


def _position_columns(time_zone: str) -> dict[str, Column]:
    epoch = "coalesce(vehicle.timestamp, 0)"
    return {
        "vehicle_id": expr(_nested_field_expr("vehicle", "id", "''")),
        "route_id": expr(_nested_field_expr("trip", "route_id", "''")),
        "lat": expr(_nested_field_expr("position", "latitude", "0D")),
        "lon": expr(_nested_field_expr("position", "longitude", "0D")),
        "bearing": expr("double(vehicle.position.bearing)"),
        "speed_mph": expr("double(vehicle.position.speed)"),
        "timestamp": epoch_to_local_time(epoch, time_zone),
        "active": active_flag("vehicle.trip.trip_id"),
        "trip_id": expr(_nested_field_expr("trip", "trip_id", "''")),
        "direction_id": expr(_nested_field_expr("trip", "direction_id", "0")),
        "current_stop_sequence": expr("vehicle.current_stop_sequence"),
        "current_status": expr("vehicle.current_status"),
        "stop_id": expr("vehicle.stop_id"),
        "occupancy": expr("vehicle.occupancy_status"),
        "event_time": epoch_to_timestamp(epoch),
    }


def flatten_positions(
    entities: DataFrame,
    time_zone: str = HOME_TIME_ZONE,
    passthrough: Sequence[str] = ("poll_id", "entity_index"),
) -> DataFrame:
    """Flatten vehicle positions into columns, keeping the feed's types and skipping validation.

    A missing time defaults to epoch 0. ``timestamp`` is the local time in ``time_zone``, and
    ``event_time`` is the corresponding instant.
    """
    columns = _position_columns(time_zone)
    return (
        entities.filter("vehicle IS NOT NULL")
        .withColumns(columns)
        .selectExpr(*passthrough, *columns)
    )


def conform_positions(positions: DataFrame) -> DataFrame:
    """Cast flattened positions to the table schema and set ``reject_reason`` on invalid rows.

    Values that cannot be cast become null; ``raw_stop_id`` preserves the original stop id.
    """
    too_long_sql = " OR ".join(
        f"length({name}) > {MAX_ID_LENGTH}"
        for name in ("vehicle_id", "route_id", "trip_id")
    )
    casts = {
        name: f"try_cast({name} AS {POSITIONS[name]})" for name in _NARROWED_COLUMNS
    }
    overflow_sql = " OR ".join(
        f"{name} IS DISTINCT FROM {cast}" for name, cast in casts.items()
    )
    reason_sql = f"""CASE
        WHEN vehicle_id IS NULL THEN 'missing_vehicle'
        WHEN {too_long_sql} THEN 'too_long'
        WHEN raw_stop_id IS NOT NULL AND stop_id IS NULL THEN 'bad_stop_id'
        WHEN {overflow_sql} OR event_time IS NULL THEN 'out_of_range' END"""
    stop_id_columns = {
        "raw_stop_id": col("stop_id"),
        "stop_id": parse_as("stop_id", "int"),
    }
    columns = {
        name: expr(sql) for name, sql in {**casts, "reject_reason": reason_sql}.items()
    }
    return positions.withColumns(stop_id_columns).withColumns(columns)


def assign_position_ids(positions: DataFrame, source: int = 0) -> DataFrame:
    """Derive a deterministic ``id`` from the poll and entity, so ids are stable across reruns.

    ``source``, poll id and entity index are bit-packed above the range of a database sequence,
    so ids are unique and increase in arrival order. Independently numbered polls must use
    different sources. Values too large to pack are hashed to a negative id.
    """
    if not 0 <= source < 1 << _SOURCE_BITS:
        raise ValueError(f"source must be from 0 to {(1 << _SOURCE_BITS) - 1}")
    base_id = ((1 << _SOURCE_BITS) + source) << (_POLL_BITS + _ENTITY_BITS)
    id_sql = f"""if(
        shiftright(poll_id, {_POLL_BITS}) = 0 AND shiftright(entity_index, {_ENTITY_BITS}) = 0,
        {base_id} + shiftleft(poll_id, {_ENTITY_BITS}) + entity_index,
        xxhash64({source}, poll_id, entity_index) | shiftleft(1L, 63))"""
    return positions.withColumn("id", expr(id_sql))


def _validate_positions(entities: DataFrame, time_zone: str, source: int) -> DataFrame:
    conformed = conform_positions(entities.withColumns(_position_columns(time_zone)))
    audit_columns = {
        "source": lit(source),
        "raw_vehicle_id": expr("vehicle.vehicle.id"),
        "content": expr("if(reject_reason IS NULL, NULL, binary(to_json(vehicle)))"),
    }
    return (
        assign_position_ids(conformed, source)
        .withColumns(audit_columns)
        .drop("vehicle")
    )


def validate_entities(
    entities: DataFrame, time_zone: str = HOME_TIME_ZONE, source: int = 0
) -> DataFrame:
    """Flatten, conform and assign ids to positions. Rejects keep their JSON in ``content``."""
    columns = ["poll_id", "entity_index", "polled_at", "vehicle"]
    return _validate_positions(
        entities.filter("vehicle IS NOT NULL").select(*columns), time_zone, source
    )


def validate_feeds(
    feeds: DataFrame, time_zone: str = HOME_TIME_ZONE, source: int = 0
) -> DataFrame:
    """Validate decoded polls like :func:`validate_entities`, adding a reject per malformed poll."""
    entities = feeds.selectExpr(
        "poll_id",
        "polled_at",
        "entities IS NULL AS is_malformed",
        "malformed_payload",
        "posexplode_outer(entities.vehicle) AS (entity_index, vehicle)",
    ).filter("is_malformed OR vehicle IS NOT NULL")
    malformed_overrides = {
        "reject_reason": expr("if(is_malformed, 'malformed_payload', reject_reason)"),
        "content": expr("if(is_malformed, malformed_payload, content)"),
    }
    validated = _validate_positions(entities, time_zone, source).withColumns(
        malformed_overrides
    )
    return validated.drop("is_malformed", "malformed_payload")


def accepted_positions(validated: DataFrame) -> DataFrame:
    """Return the positions that passed validation, projected to the position table's columns."""
    return validated.filter("reject_reason IS NULL").selectExpr(*STORED_POSITIONS)


def rejected_positions(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with the feed's raw vehicle and stop ids."""
    renamed = {"reason": col("reject_reason"), "vehicle_id": col("raw_vehicle_id")}
    return (
        validated.filter("reject_reason IS NOT NULL")
        .withColumns(renamed)
        .select(*REJECTS)
    )


def ingest_report(feeds: DataFrame, time_zone: str = HOME_TIME_ZONE) -> DataFrame:
    """Count the skipped, rejected and written entities of each decoded poll."""
    entities = feeds.selectExpr(
        "poll_id",
        "feed",
        "array_size(entities) AS entity_count",
        "explode_outer(entities.vehicle) AS vehicle",
    )
    poll_counts = (
        conform_positions(entities.withColumns(_position_columns(time_zone)))
        .withColumn("week", when(expr("reject_reason IS NULL"), week_start()))
        .groupBy("poll_id", "feed", "entity_count")
        .agg(
            expr("count(vehicle) AS positions"),
            expr("count_if(reject_reason IS NULL) AS written"),
            expr("count(DISTINCT week) AS weeks"),
        )
    )
    return poll_counts.selectExpr(
        "poll_id",
        "feed",
        """CASE WHEN entity_count IS NULL THEN 'malformed'
                WHEN positions = 0 THEN 'empty'
                ELSE 'loaded' END AS status""",
        "coalesce(entity_count, 0L) AS entities",
        "coalesce(entity_count, 0L) - positions AS skipped",
        "positions - written AS rejected",
        "written",
        "weeks",
    )


def late_arrivals(
    stored_positions: DataFrame, time_zone: str = HOME_TIME_ZONE
) -> DataFrame:
    """Count ingested and late-arriving rows by event week and poll week."""
    poll_epoch = "floor(unix_micros(polled_at) / 1000000BD)"
    return (
        stored_positions.filter("polled_at IS NOT NULL")
        .withColumn("polled_local", epoch_to_local_time(poll_epoch, time_zone))
        .groupBy("week_start", week_start("polled_local").alias("poll_week_start"))
        .agg(
            expr("count(*) AS row_count"),
            expr(
                "count_if(unix_micros(polled_at) - unix_micros(event_time)"
                f" > {LATE_AFTER_SECONDS * 1_000_000}) AS late_rows"
            ),
            expr("min(timestamp) AS first_timestamp"),
            expr("max(timestamp) AS last_timestamp"),
        )
    )

"""Decode GTFS-Realtime payloads in Arrow batches on the executors.

Spark's ``from_protobuf`` needs an extra jar, so the ``protobuf`` package does the decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tramlake.runtime import register_pickle_by_value
from tramlake.schemas import FEED_POLLS, VEHICLE_POSITION_TYPE, Schema, to_ddl

DECODED_FEEDS: Schema = {
    "poll_id": "bigint",
    "feed": "string",
    "polled_at": "timestamp",
    "entities": f"array<struct<id:string,is_deleted:boolean,vehicle:{VEHICLE_POSITION_TYPE}>>",
    "malformed_payload": "binary",
}

# The subset of the GTFS-Realtime schema that is read: field number, name and type per message.
# All fields are treated as optional. Trip updates and alerts are only checked to be well formed.
_MESSAGES = {
    "FeedMessage": [(1, "header", "FeedHeader"), (2, "entity", "FeedEntity")],
    "FeedHeader": [(1, "gtfs_realtime_version", "string"), (3, "timestamp", "uint64")],
    "FeedEntity": [
        (1, "id", "string"),
        (2, "is_deleted", "bool"),
        (3, "trip_update", "Skipped"),
        (4, "vehicle", "VehiclePosition"),
        (5, "alert", "Skipped"),
    ],
    "VehiclePosition": [
        (1, "trip", "TripDescriptor"),
        (2, "position", "Position"),
        (3, "current_stop_sequence", "uint32"),
        (4, "current_status", "VehicleStopStatus"),
        # Spark has no unsigned long. Read as signed, an overflowing value is still out of range.
        (5, "timestamp", "int64"),
        (7, "stop_id", "string"),
        (8, "vehicle", "VehicleDescriptor"),
        (9, "occupancy_status", "OccupancyStatus"),
    ],
    "TripDescriptor": [
        (1, "trip_id", "string"),
        (5, "route_id", "string"),
        (6, "direction_id", "uint32"),
    ],
    "Position": [
        (1, "latitude", "float"),
        (2, "longitude", "float"),
        (3, "bearing", "float"),
        (5, "speed", "float"),
    ],
    "VehicleDescriptor": [(1, "id", "string")],
    "Skipped": [],
}
# Enum values start at 0. An out-of-range value is decoded as unset.
_ENUM_SIZES = {"VehicleStopStatus": 3, "OccupancyStatus": 9}


def _build_feed_message_class() -> type:
    try:
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    except ImportError as error:
        raise ImportError(
            "decoding feeds needs the protobuf package on the executors"
        ) from error

    field_proto = descriptor_pb2.FieldDescriptorProto
    file_proto = descriptor_pb2.FileDescriptorProto(name="feed.proto", syntax="proto2")
    for name, size in _ENUM_SIZES.items():
        enum_values = [
            {"name": f"{name}_{code}", "number": code} for code in range(size)
        ]
        file_proto.enum_type.add(name=name, value=enum_values)
    for message_name, fields in _MESSAGES.items():
        message = file_proto.message_type.add(name=message_name)
        for number, name, field_type in fields:
            label = (
                field_proto.LABEL_REPEATED
                if name == "entity"
                else field_proto.LABEL_OPTIONAL
            )
            field = message.field.add(number=number, name=name, label=label)
            if field_type in _MESSAGES or field_type in _ENUM_SIZES:
                field.type = (
                    field_proto.TYPE_MESSAGE
                    if field_type in _MESSAGES
                    else field_proto.TYPE_ENUM
                )
                field.type_name = f".{field_type}"
            else:
                field.type = field_proto.Type.Value(f"TYPE_{field_type.upper()}")
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("FeedMessage"))


def _message_to_dict(message) -> dict:
    """Convert a protobuf message to nested dictionaries, omitting unset fields."""
    fields = {}
    for field, value in message.ListFields():
        if field.message_type is not None:
            value = _message_to_dict(value)
        elif isinstance(value, bytes):
            value = value.decode(errors="replace")
        fields[field.name] = value
    return fields


def _decode_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    feed_message_class = _build_feed_message_class()
    from google.protobuf.message import DecodeError

    def decode_entities(payload: pa.Scalar) -> list[dict] | None:
        try:
            feed = feed_message_class.FromString(payload.as_py() or b"")
        except DecodeError:
            return None
        return [_message_to_dict(entity) for entity in feed.entity]

    for batch in batches:
        # Python objects are far larger than wire data, so convert about a megabyte at a time.
        rows_per_chunk = max(1, (len(batch) << 20) // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_chunk):
            *metadata_columns, payloads = batch.slice(start, rows_per_chunk).columns
            entities = pa.array(
                map(decode_entities, payloads), schema.field("entities").type
            )
            malformed_payloads = [
                None if decoded.is_valid else payload.as_py()
                for decoded, payload in zip(entities, payloads)
            ]
            yield pa.record_batch(
                [*metadata_columns, entities, malformed_payloads], schema=schema
            )


def decode_feeds(polls: DataFrame) -> DataFrame:
    """Return one row per poll with its decoded ``entities``. Unset fields are null.

    A payload that is not valid protobuf has null ``entities`` and is preserved in
    ``malformed_payload``, so one bad poll does not fail the job.
    """
    schema = StructType.fromDDL(to_ddl(DECODED_FEEDS))
    return polls.select(*FEED_POLLS).mapInArrow(
        partial(_decode_batches, to_arrow_schema(schema)), schema
    )


register_pickle_by_value(__name__)

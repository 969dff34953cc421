"""Builders for small test inputs: rows, feed payloads, ZIP archives and Parquet files."""

from __future__ import annotations

import io
import struct
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tramlake.schemas import INPUT_TABLES, Schema, to_ddl

POLLED_AT = datetime(2026, 1, 22, 20, tzinfo=UTC)
POLLED_EPOCH = int(POLLED_AT.timestamp())

_ids = count(1)


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a wall-clock datetime."""
    return datetime.fromisoformat(text)


def make_arrow_table(schema: Schema | str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table for a schema or an input table name. Omitted columns are null."""
    schema = INPUT_TABLES[schema] if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def make_dataframe(
    spark: SparkSession, schema: Schema | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from rows using ``make_arrow_table``."""
    schema = INPUT_TABLES[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def write_input_tables(path: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), path / f"{name}.parquet"
        )
    return str(path)


def make_position(vehicle_id: str, timestamp: str, **columns) -> dict:
    """Build a position row with an auto-incrementing ID."""
    return {
        "id": next(_ids),
        "vehicle_id": vehicle_id,
        "timestamp": at(timestamp),
        **columns,
    }


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def encode_protobuf(fields: Mapping[int, object]) -> bytes:
    """Encode field numbers and values in protobuf wire format; lists become repeated fields."""
    encoded = b""
    for field_number, values in fields.items():
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                encoded += _encode_varint(field_number << 3) + _encode_varint(value)
            elif isinstance(value, float):
                encoded += _encode_varint(field_number << 3 | 5) + struct.pack(
                    "<f", value
                )
            elif value is not None:
                body = encode_protobuf(value) if isinstance(value, Mapping) else value
                body = body.encode() if isinstance(body, str) else body
                encoded += (
                    _encode_varint(field_number << 3 | 2)
                    + _encode_varint(len(body))
                    + body
                )
    return encoded


def entity(
    vehicle_id: str | bytes | None = "v",
    epoch: int | None = POLLED_EPOCH,
    trip: Mapping | None = None,
    position: Mapping | None = None,
    sequence: int | None = None,
    status: int | None = None,
    stop_id: str | None = None,
    occupancy: int | None = None,
) -> dict:
    """Build the protobuf fields of a vehicle position feed entity."""
    descriptor = None if vehicle_id is None else {1: vehicle_id or None}
    fields = {1: trip, 2: position, 3: sequence, 4: status, 5: epoch}
    return {1: "e", 4: {**fields, 7: stop_id, 8: descriptor, 9: occupancy}}


def payload(*entities: Mapping) -> bytes:
    """Encode a feed message containing the given entities."""
    return encode_protobuf({1: {1: "2.0", 3: POLLED_EPOCH}, 2: list(entities)})


def poll(poll_id: int, content: bytes) -> tuple:
    """Build a raw feed poll row."""
    return poll_id, "test-feed", POLLED_AT, content


def make_zip(**members: str) -> bytes:
    """Build an uncompressed ZIP archive with one ``NAME.txt`` per keyword argument."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(f"{name}.txt", text)
    return buffer.getvalue()


def make_release(zip_id: int, day: int, content: bytes, publisher: str = "p") -> tuple:
    """Build a row for a schedule ZIP fetched on the given day of January 2026."""
    return zip_id, publisher, datetime(2026, 1, day, tzinfo=UTC), content


def make_parquet(**columns: pa.Array | list) -> bytes:
    """Build an in-memory Parquet file with one row group per row."""
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer, row_group_size=1)
    return buffer.getvalue()

"""Unpack zipped schedule releases on the executors into one row per CSV record.

Zip files are not splittable, so each is read by a single task. Members are streamed through Arrow's
CSV reader in one pass and converted to records without materializing Python objects.
"""

from __future__ import annotations

import csv
import io
import lzma
import zipfile
import zlib
from collections.abc import Collection, Iterator
from functools import partial
from itertools import batched, chain, islice, zip_longest
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tramlake.runtime import (
    coalesce_batches,
    register_pickle_by_value,
    repartition_if_small,
)
from tramlake.schemas import Schema, to_ddl

ZIP_RECORDS: Schema = {
    "zip_id": "bigint",
    "member": "string",
    "record_no": "bigint",
    "record": "map<string,string>",
    "unreadable": "boolean",
}

_BATCH_RECORDS = 10_000
_MAX_FIELD_SIZE = 2**31 - 1
_ZIP_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _open_validated_zip(content: bytes) -> zipfile.ZipFile | None:
    """Open a zip, validating all members to avoid partial output. Return ``None`` if unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return archive if archive.testzip() is None else None
    except _ZIP_READ_ERRORS:
        return None


def _read_columns_strict(file: BinaryIO, num_columns: int) -> Iterator[list[pa.Array]]:
    """Yield column batches, including the header. Fail on ragged, oversized or non-UTF-8 rows."""
    names = [str(position) for position in range(num_columns)]
    options = (
        arrow_csv.ReadOptions(column_names=names, use_threads=False),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string())),
    )
    with arrow_csv.open_csv(file, *options) as reader:
        yield from (batch.columns for batch in reader)


def _read_columns(archive: zipfile.ZipFile, member: str) -> Iterator[list[pa.Array]]:
    """Yield a member's column batches, truncating or padding ragged rows to match the header."""
    with io.TextIOWrapper(
        archive.open(member), "utf-8-sig", "replace", newline=""
    ) as text_stream:
        rows = filter(None, csv.reader(text_stream))
        header, rows_read = next(rows, None), 0
        if header is None:
            return
        with archive.open(member) as file:
            try:
                for columns in _read_columns_strict(file, len(header)):
                    yield columns
                    rows_read += len(columns[0])
                return
            except pa.ArrowInvalid:
                remaining_rows = islice(chain([header], rows), rows_read, None)
        for batch in batched(remaining_rows, _BATCH_RECORDS):
            padded_columns = islice(zip_longest(header, *batch), len(header))
            yield [pa.array(column[1:], pa.string()) for column in padded_columns]


def _read_records(archive: zipfile.ZipFile, member: str) -> Iterator[pa.MapArray]:
    """Yield batches of header-to-value maps, keeping the last column for duplicate header names."""
    column_indices = None
    for columns in _read_columns(archive, member):
        if column_indices is None and len(columns[0]):
            column_indices = {
                column[0].as_py(): index for index, column in enumerate(columns)
            }
            columns = [column[1:] for column in columns]
        if num_rows := len(columns[0]):
            row_major_indices = np.arange(num_rows)[:, None] + num_rows * np.array(
                list(column_indices.values())
            )
            fields = pa.concat_arrays(columns).take(row_major_indices.ravel())
            keys = pa.array(list(column_indices)).take(
                np.tile(np.arange(len(column_indices)), num_rows)
            )
            offsets = np.arange(num_rows + 1, dtype=np.int32) * len(column_indices)
            values = pc.if_else(pc.equal(fields, ""), None, fields)
            yield pa.MapArray.from_arrays(offsets, keys, values)


def _read_zip_batches(
    schema: pa.Schema, members: Collection[str] | None, zip_id: int, content: bytes
) -> Iterator[pa.RecordBatch]:
    archive = _open_validated_zip(content)
    if archive is None:
        yield pa.RecordBatch.from_pylist(
            [{"zip_id": zip_id, "unreadable": True}], schema
        )
        return
    names = [
        name for name in dict.fromkeys(archive.namelist()) if name.endswith(".txt")
    ]
    names = [name for name in names if members is None or name in members]
    marker_row = {"zip_id": zip_id, "record_no": 0, "unreadable": False}
    yield pa.RecordBatch.from_pylist(
        [marker_row | {"member": name} for name in names], schema
    )
    for member in names:
        rows_read = 0
        for records in _read_records(archive, member):
            num_rows = len(records)
            metadata_columns = [
                np.full(num_rows, zip_id),
                pa.repeat(member, num_rows),
                rows_read + 1 + np.arange(num_rows),
            ]
            yield pa.record_batch(
                [*metadata_columns, records, np.zeros(num_rows, bool)], schema=schema
            )
            rows_read += num_rows


def _unpack_batches(
    schema: pa.Schema,
    members: Collection[str] | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(_MAX_FIELD_SIZE)
    unpacked_batches = (
        records
        for batch in batches
        for zip_id, content in zip(*batch.columns)
        for records in _read_zip_batches(
            schema, members, zip_id.as_py(), content.as_py()
        )
    )
    return coalesce_batches(_BATCH_RECORDS, unpacked_batches)


def unpack_with_headers(
    zips: DataFrame, members: Collection[str] | None = None
) -> DataFrame:
    """Unpack like ``unpack_schedules``, adding a marker row with ``record_no`` 0 for each member.

    The marker distinguishes a member with no records from a missing one.
    """
    schema = StructType.fromDDL(to_ddl(ZIP_RECORDS))
    unpack = partial(_unpack_batches, to_arrow_schema(schema), members and set(members))
    return repartition_if_small(zips.select("zip_id", "content")).mapInArrow(
        unpack, schema
    )


def unpack_schedules(
    zips: DataFrame, members: Collection[str] | None = None
) -> DataFrame:
    """Return one row per record of the given ``.txt`` members (all of them by default).

    ``record`` maps header names to raw string values; an empty field is null. An unreadable
    zip produces a single row with ``unreadable`` set.
    """
    return unpack_with_headers(zips, members).where("unreadable OR record_no > 0")


def read_schedule_zips(spark: SparkSession, path: str) -> DataFrame:
    """Read releases saved as ``PUBLISHER/NAME.zip``. A rewritten file counts as a new release."""
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.zip", recursiveFileLookup=True
    )
    return files.selectExpr(
        "xxhash64(path, modificationTime) AS zip_id",
        "split_part(path, '/', -2) AS publisher",
        "modificationTime AS fetched_at",
        "content",
    )


register_pickle_by_value(__name__)

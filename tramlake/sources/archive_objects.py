"""Readers for legacy Parquet exports that handle schema drift and corrupt files.

Spark's Parquet source requires one schema per scan, rejects nanosecond timestamps and untyped
columns, and does not report skipped files, so each object is read with Arrow on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tramlake.functions.transit import ARCHIVE_YEAR_FORMAT
from tramlake.runtime import (
    SHUFFLE_PARTITIONS_SETTING,
    coalesce_batches,
    register_pickle_by_value,
    repartition_if_small,
)
from tramlake.schemas import POSITIONS, Schema, to_ddl
from tramlake.sources.files import Folder

OBJECT_SUMMARY: Schema = {
    "path": "string",
    "size_bytes": "bigint",
    "status": "string",
    "row_count": "bigint",
    "column_names": "array<string>",
}

BYTES_PER_SPLIT = 128 << 20

# Maps Hadoop URI schemes to their Arrow equivalents, for the file systems Arrow supports.
_ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}
_MAX_ROW_GROUPS = 2**31
_BATCH_ROWS = 65_536
_PARQUET_READ_ERRORS = (pa.ArrowException, OSError, ValueError)
# Require a full date, since Spark's cast would also accept a bare year such as "2025".
_PARSED_TIME = r"""coalesce(timestamp, if(
    time_text RLIKE r'^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}', try_cast(time_text AS timestamp_ntz), NULL
))"""


def _is_string_type(data_type: pa.DataType) -> bool:
    return pa.types.is_string(data_type) or pa.types.is_large_string(data_type)


def _cast_to_integer(values: pa.Array, target: pa.DataType) -> pa.Array:
    """Cast to an integer type, replacing fractional and out-of-range values with null."""
    numbers = values.fill_null(0).to_numpy()
    limit = 2 ** (target.bit_width - 1)
    is_not_null = values.is_valid().to_numpy(zero_copy_only=False)
    is_castable = is_not_null & (numbers >= -limit) & (numbers < limit)
    if pa.types.is_floating(values.type):
        is_castable &= numbers == np.floor(numbers)
    return pa.array(
        np.where(is_castable, numbers, 0).astype(np.int64), target, mask=~is_castable
    )


def _cast_to_timestamp(values: pa.Array, target: pa.DataType) -> pa.Array:
    """Cast to a timestamp, flooring nanoseconds first so pre-1970 values are not rounded up."""
    if pa.types.is_timestamp(values.type) and values.type.unit == "ns":
        values = pc.floor_temporal(values.cast(pa.timestamp("ns")), unit="microsecond")
    return values.cast(target)


def _cast_column(values: pa.Array, target: pa.DataType) -> pa.Array:
    """Cast a column to the target type, returning all nulls if it cannot be converted."""
    source_type = values.type
    if source_type == target:
        return values
    if pa.types.is_floating(source_type) and not pa.types.is_floating(target):
        values = pc.if_else(pc.is_nan(values), None, values)
    elif _is_string_type(source_type) and pa.types.is_integer(target):
        is_integer_string = pc.match_substring_regex(values, "^-?[0-9]{1,18}$")
        values = pc.if_else(is_integer_string, values, None).cast(pa.int64())

    is_numeric = pa.types.is_integer(values.type) or pa.types.is_floating(values.type)
    is_temporal = pa.types.is_timestamp(source_type) or pa.types.is_date(source_type)
    try:
        if pa.types.is_integer(target) and is_numeric:
            return _cast_to_integer(values, target)
        if pa.types.is_timestamp(target):
            return (
                _cast_to_timestamp(values, target)
                if is_temporal
                else pa.nulls(len(values), target)
            )
        return values.cast(target, safe=not is_numeric)
    except pa.ArrowException:
        return pa.nulls(len(values), target)


def _conform_to_schema(
    columns: dict[str, pa.Array], num_rows: int, schema: pa.Schema
) -> pa.RecordBatch:
    arrays = [
        (
            _cast_column(columns[field.name], field.type)
            if field.name in columns
            else pa.nulls(num_rows, field.type)
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _open_input_file(path: str) -> pa.NativeFile:
    scheme, _, location = path.partition(":")
    file_system, file_path = FileSystem.from_uri(
        f"{_ARROW_SCHEMES[scheme]}:{quote(location, '/:@')}"
    )
    return file_system.open_input_file(file_path)


def _find_split_starts(path: str, piece_bytes: int) -> list[int]:
    """Return the first row group of each split of about ``piece_bytes``, using only the footer."""
    with _open_input_file(path) as source, suppress(*_PARQUET_READ_ERRORS):
        footer = pq.read_metadata(source)
        sizes = [
            footer.row_group(group).total_byte_size
            for group in range(footer.num_row_groups)
        ]
        byte_offsets = np.cumsum([0, *sizes[:-1]])
        return np.unique(byte_offsets // piece_bytes, return_index=True)[1].tolist()
    return [0]


def _plan_splits(
    piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield pa.RecordBatch.from_pylist(
            [
                file_info | {"first_group": start, "end_group": end}
                for file_info in batch.to_pylist()
                for start, end in pairwise(
                    [
                        *_find_split_starts(file_info["path"], piece_bytes),
                        _MAX_ROW_GROUPS,
                    ]
                )
            ]
        )


def _pieces(objects: DataFrame, piece_bytes: int) -> DataFrame:
    """Build input splits: one per object with inline ``content``, otherwise by row group range."""
    if "content" in objects.columns:
        split_exprs = ["bigint(length(content)) AS size_bytes", "0 AS first_group"]
        return repartition_if_small(objects).selectExpr(
            "path", *split_exprs, f"{_MAX_ROW_GROUPS} AS end_group", "content"
        )
    split_schema = (
        "path string, size_bytes bigint, first_group bigint, end_group bigint"
    )
    splits = objects.select("path", "size_bytes").mapInArrow(
        partial(_plan_splits, piece_bytes), split_schema
    )
    return splits.repartition(
        int(objects.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    )


def find_time_column(column_names: Sequence[str]) -> str | None:
    """Return the first column name containing "time" (case-insensitive), or None."""
    return next((name for name in column_names if "time" in name.lower()), None)


@dataclass(frozen=True)
class _SplitReader:
    """Reads each split in one pass, emitting its rows and then a summary with the read status."""

    schema: pa.Schema
    any_time_column: bool
    head: int | None

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return coalesce_batches(
            _BATCH_ROWS, chain.from_iterable(map(self._read_pieces, batches))
        )

    def _read_pieces(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        summaries = batch.select(["path", "size_bytes"]).to_pylist()
        group_slices = map(
            slice, batch["first_group"].to_pylist(), batch["end_group"].to_pylist()
        )
        if "content" in batch.column_names:
            sources = (
                pa.BufferReader(content.as_buffer()) for content in batch["content"]
            )
        else:
            sources = (_open_input_file(summary["path"]) for summary in summaries)
        for summary, group_slice, source in zip(summaries, group_slices, sources):
            summary["status"] = "unreadable"
            with source, suppress(*_PARQUET_READ_ERRORS):
                file = pq.ParquetFile(source)
                yield from self._rows(
                    summary["path"], file, range(file.num_row_groups)[group_slice]
                )
                num_rows, names = file.metadata.num_rows, file.schema_arrow.names
                summary.update(
                    status="ok" if num_rows else "empty",
                    row_count=num_rows,
                    column_names=names,
                )
        yield pa.RecordBatch.from_pylist(summaries, self.schema)

    def _rows(
        self, path: str, file: pq.ParquetFile, row_groups: range
    ) -> Iterator[pa.RecordBatch]:
        row_counts = [
            file.metadata.row_group(group).num_rows
            for group in range(file.num_row_groups)
        ]
        offset = sum(row_counts[: row_groups.start])
        for batch in file.iter_batches(_BATCH_ROWS, row_groups, use_threads=False):
            batch.validate(full=True)
            output_batch = (
                batch
                if self.head is None
                else batch.slice(0, max(self.head - offset, 0))
            )
            if len(output_batch):
                yield self._converted(path, output_batch, offset)
            offset += len(batch)
        if (offset, sum(row_counts)) != (
            sum(row_counts[: row_groups.stop]),
            file.metadata.num_rows,
        ):
            raise ValueError(f"{path} does not hold the rows that its footer promises")

    def _converted(
        self, path: str, batch: pa.RecordBatch, offset: int
    ) -> pa.RecordBatch:
        source_columns = batch.column_names
        column_mapping = {
            name: name
            for name in self.schema.names
            if name in POSITIONS and name in source_columns
        }
        if self.any_time_column and find_time_column(source_columns):
            column_mapping["timestamp"] = find_time_column(source_columns)
        columns = {
            name: pc.dictionary_decode(batch.column(source_columns.index(source_name)))
            for name, source_name in column_mapping.items()
        }
        if "timestamp" in columns and _is_string_type(columns["timestamp"].type):
            columns["time_text"] = columns.pop("timestamp")
        columns["path"] = pa.repeat(path, len(batch))
        columns["row_index"] = pa.array(np.arange(offset, offset + len(batch)))
        return _conform_to_schema(columns, len(batch), self.schema)


def filter_parquet_objects(objects: DataFrame, year: int | None = None) -> DataFrame:
    """Filter objects by ``.parquet`` extension and, optionally, by the year in their path."""
    parquet_objects = objects.where("endswith(path, '.parquet')")
    if year is None:
        return parquet_objects
    return parquet_objects.where(col("path").contains(ARCHIVE_YEAR_FORMAT % year))


def open_objects(
    objects: DataFrame,
    columns: Sequence[str] = tuple(POSITIONS),
    any_time_column: bool = False,
    head: int | None = None,
    piece_bytes: int = BYTES_PER_SPLIT,
) -> DataFrame:
    """Read objects into a DataFrame for ``object_summaries`` and ``object_rows``.

    Materialize the result to avoid reading the objects more than once.

    ``columns`` are position columns, matched by name and cast to the positions table's types.
    ``any_time_column`` reads ``timestamp`` from the column that ``find_time_column`` selects for
    each object. ``head`` limits the rows per object, for previews.
    """
    position_fields = {
        name: POSITIONS[name] for name in dict.fromkeys([*columns, "timestamp"])
    }
    fields = {
        **OBJECT_SUMMARY,
        "row_index": "bigint",
        **position_fields,
        "time_text": "string",
    }
    schema = StructType.fromDDL(to_ddl(fields))
    reader = _SplitReader(to_arrow_schema(schema), any_time_column, head)
    scan_df = _pieces(objects, piece_bytes).mapInArrow(reader.read, schema)
    return scan_df.withColumn("timestamp", expr(_PARSED_TIME)).drop("time_text")


def object_summaries(scan_df: DataFrame) -> DataFrame:
    """Return one summary row per object.

    ``status`` is ``unreadable`` if any split failed to read, otherwise ``ok`` or ``empty``.
    """
    all_readable = "bool_and(status <> 'unreadable')"
    return (
        scan_df.where("status IS NOT NULL")
        .groupBy("path", "size_bytes")
        .agg(
            expr(
                f"if({all_readable}, if(max(row_count) = 0, 'empty', 'ok'), 'unreadable') status"
            ),
            expr(f"if({all_readable}, max(row_count), NULL) AS row_count"),
            expr(f"if({all_readable}, max(column_names), NULL) AS column_names"),
        )
    )


def object_rows(scan_df: DataFrame) -> DataFrame:
    """Return the rows of fully readable objects, each with its ``path`` and ``row_index``."""
    rows = scan_df.where("status IS NULL").drop(*(set(OBJECT_SUMMARY) - {"path"}))
    return rows.join(
        scan_df.where("status = 'unreadable'").select("path"), "path", "left_anti"
    )


def read_archive(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """List the exported objects under a directory or bucket so tasks can read them by row group.

    If Arrow does not support the file system, Spark loads each object's ``content`` instead.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    size_or_content = (
        "length AS size_bytes"
        if Folder(spark, path).scheme() in _ARROW_SCHEMES
        else "content"
    )
    return filter_parquet_objects(
        files.selectExpr("path", "modificationTime AS modified_at", size_or_content),
        year,
    )


register_pickle_by_value(__name__)

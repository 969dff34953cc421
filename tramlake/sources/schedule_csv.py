"""Read extracted schedule CSV files in parallel splits, resolving columns by header name."""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_csv

from tramlake.functions.text import parse_as
from tramlake.schemas import SCHEDULE_FILES, Schema
from tramlake.sources.csv_records import read_data_records, has_quoted_line_break
from tramlake.sources.files import Folder

_BYTE_ORDER_MARK = "\ufeff"
_HEADER_READER_THREADS = 32
_CSV_OPTIONS = {"escape": '"'}


def _group_files_by_header(folder: Folder) -> dict[tuple[str, ...], list[str]]:
    """Group files by header for separate scans, since Spark applies a CSV schema by position."""
    file_names = folder.children() if folder.is_folder() else [""]
    files_by_header = defaultdict(list)
    with ThreadPoolExecutor(_HEADER_READER_THREADS) as pool:
        for name, line in zip(file_names, pool.map(folder.first_line, file_names)):
            if line:
                header = next(csv.reader([line.removeprefix(_BYTE_ORDER_MARK)]))
                files_by_header[tuple(header)].append(name)
    return files_by_header


def _scan_csv(
    spark: SparkSession, paths: list[str], header: tuple[str, ...], schema: Schema
) -> DataFrame:
    """Parse files with Spark's CSV parser, first reassembling multiline records if any exist."""
    fields = [f"field_{position}" for position in range(len(header))]
    schema_ddl = ", ".join(f"{field} string" for field in fields)
    if has_quoted_line_break(spark, paths):
        parsed = from_csv("record", schema_ddl, _CSV_OPTIONS).alias("parsed")
        records = read_data_records(spark, paths).select(parsed).select("parsed.*")
    else:
        records = spark.read.csv(paths, schema_ddl, header=True, **_CSV_OPTIONS)
    string_exprs = {name: f"nullif({field}, '')" for name, field in zip(header, fields)}
    return records.select(
        *(
            parse_as(string_exprs.get(name, "string(NULL)"), schema[name]).alias(name)
            for name in schema
        )
    )


def read_schedule_csv(
    spark: SparkSession, release_dir: str, table: str
) -> DataFrame | None:
    """Read ``TABLE.txt``, one CSV file or a folder of them, as typed columns.

    Column order may differ between files. A missing column is null, and a missing file returns
    ``None``. Line endings may be mixed, and blank lines are skipped. Strings are preserved
    verbatim, including quoted line breaks, except that empty fields become null.
    """
    folder = Folder(spark, f"{release_dir}/{table}.txt")
    if not folder.exists():
        return None
    scans = [
        _scan_csv(
            spark,
            [folder.path_of(name) for name in file_names],
            header,
            SCHEDULE_FILES[table],
        )
        for header, file_names in _group_files_by_header(folder).items()
    ]
    return reduce(DataFrame.unionByName, scans) if scans else None

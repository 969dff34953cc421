"""Tests for the JSON Lines and JDBC sinks, which overwrite any previous export."""

import json
import math
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id

from tests.builders import make_dataframe, make_position
from tests.compare import assert_same_rows
from tramlake.schemas import POSITIONS
from tramlake.sources import jdbc
from tramlake.sources.json_lines import export_json


def test_json_export_includes_null_fields(spark, tmp_path):
    export_json(
        make_dataframe(spark, "vehicles", [make_position("earlier", "2026-01-01")]),
        str(tmp_path),
    )
    row = make_position(
        "01003",
        "2026-01-21 08:30",
        id=1,
        lat=math.nan,
        lon=1.5,
        trip_id="",
        active=False,
    )
    output_dir = export_json(make_dataframe(spark, "vehicles", [row]), str(tmp_path))
    assert output_dir == f"{tmp_path}/current"
    assert spark.read.text(str(tmp_path), recursiveFileLookup=True).count() == 1
    (line,) = "".join(
        file.read_text() for file in Path(output_dir).glob("*.json")
    ).splitlines()
    expected = (
        dict.fromkeys(POSITIONS)
        | row
        | {"timestamp": "2026-01-21T08:30:00", "lat": None}
    )
    assert list(json.loads(line).items()) == list(expected.items())


def test_jdbc_transfer_overwrites_table_only_on_success(spark):
    database = jdbc.Database.from_settings(spark)
    jdbc.write_positions(
        make_dataframe(spark, "vehicles", [make_position("earlier", "2026-01-01")]),
        database,
    )
    df = make_dataframe(
        spark,
        "vehicles",
        [make_position("é ", "2025-03-09 02:30:00.000001", id=2**63 - 1)],
    )
    assert_same_rows(jdbc.jdbc_transfer(df, database), df)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        jdbc.write_positions(df.unionByName(df), database)
    assert_same_rows(jdbc.read_positions(spark, database), df)


def test_special_doubles_round_trip_without_changing_column_types(spark):
    database = jdbc.Database.from_settings(spark)
    values = [math.nan, -math.inf, -0.0, 0.0, 1.5, None]
    rows = [
        make_position("v", "2026-01-01", id=n, lat=value)
        for n, value in enumerate(values)
    ]
    stored_df = jdbc.jdbc_transfer(make_dataframe(spark, "vehicles", rows), database)
    assert [repr(row.lat) for row in stored_df.orderBy("id").collect()] == [
        *map(repr, values)
    ]
    assert dict(spark.read.jdbc(database.url, '"vehicles"').dtypes)["lat"] == "double"


def test_jdbc_read_partitions_are_balanced_across_imported_and_ingested_ids(spark):
    database = jdbc.Database.from_settings(spark)
    ids = [
        start_id + n for start_id in (0, 2**62) for n in range(2 * database.connections)
    ]
    df = make_dataframe(
        spark, "vehicles", [make_position("v", "2026-01-01", id=key) for key in ids]
    )
    partition_counts = (
        jdbc.jdbc_transfer(df, database).groupBy(spark_partition_id()).count()
    )
    assert [row["count"] for row in partition_counts.collect()] == [
        4
    ] * database.connections


def test_database_reads_spark_conf_and_omits_password_from_repr(spark):
    # The URL and credentials are dummy values; no connection is opened.
    session = spark.newSession()
    session.conf.set(jdbc.URL_SETTING, "jdbc:postgresql://db.example/transit")
    session.conf.set(jdbc.PASSWORD_SETTING, "made-up")
    database = jdbc.Database.from_settings(session)
    assert database.url.endswith("transit") and database.credentials == {
        "password": "made-up"
    }
    assert "made-up" not in repr(database)

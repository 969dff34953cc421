"""Validation and change detection for schedule releases."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from tramlake.operators.integrity import PRIMARY_KEYS
from tramlake.operators.ordering import last_per_group, with_previous

# The business key used to report changes to each file.
CHANGE_KEYS = {
    "routes.txt": "route_id",
    "stops.txt": "stop_id",
    "trips.txt": "trip_id",
    "stop_times.txt": "trip_id",
    "shapes.txt": "shape_id",
}

_RELEASE_ORDER = ["fetched_at", "zip_id"]


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _find_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a ``fault`` for each null or duplicate primary key in a zip, using one shuffle."""
    key_dfs = (
        df.selectExpr(
            "zip_id",
            f"'{name}' AS table_name",
            f"array({', '.join(f'string({column})' for column in PRIMARY_KEYS[name])}) AS key",
            f"{' OR '.join(f'{column} IS NULL' for column in PRIMARY_KEYS[name])} AS has_null",
        )
        for name, df in tables.items()
    )
    violation_sql = (
        "table_name || if(has_null, ': null_key', ': repeated_key') AS fault"
    )
    key_counts = (
        _union_by_name(key_dfs)
        .groupBy("zip_id", "table_name", "key", "has_null")
        .count()
    )
    return key_counts.filter("count > 1 OR has_null").selectExpr(
        "zip_id", violation_sql
    )


def validate_releases(
    zips: DataFrame, records: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per zip with the tables it contains and any rejection reasons.

    ``records`` must be unpacked with headers, and ``tables`` loaded with ``zip_id`` as scope.
    """
    contents = records.filter("unreadable OR record_no = 0").selectExpr(
        "zip_id",
        "substring_index(member, '.', 1) AS present",
        "if(unreadable, 'unreadable', NULL) AS fault",
    )
    validation_inputs = [
        zips.select("publisher", *_RELEASE_ORDER),
        contents,
        _find_key_violations(
            {name: tables[name] for name in PRIMARY_KEYS if name in tables}
        ),
    ]
    return (
        _union_by_name(validation_inputs)
        .groupBy("zip_id")
        .agg(
            expr("max(publisher) AS publisher"),
            expr("max(fetched_at) AS fetched_at"),
            expr("sort_array(collect_set(present)) AS table_names"),
            expr("sort_array(collect_set(fault)) AS refused_because"),
        )
    )


def table_sources(releases: DataFrame) -> DataFrame:
    """Return the latest accepted release containing each table, per publisher."""
    candidates = releases.filter("size(refused_because) = 0").selectExpr(
        "publisher", "explode(table_names) AS table_name", *_RELEASE_ORDER
    )
    return last_per_group(candidates, ["publisher", "table_name"], _RELEASE_ORDER).drop(
        "fetched_at"
    )


def refresh_report(
    releases: DataFrame, sources: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Report each publisher's rejected release count and each table's source zip and row count."""
    table_names = explode(lit(list(tables))).alias("table_name")
    report_inputs = [
        releases.select(
            "publisher", table_names, expr("size(refused_because) > 0 AS refused")
        ),
        sources.filter(col("table_name").isin(*tables)),
        *(
            df.selectExpr("publisher", f"'{name}' AS table_name", "true AS stored")
            for name, df in tables.items()
        ),
    ]
    return (
        _union_by_name(report_inputs)
        .groupBy("publisher", "table_name")
        .agg(
            expr("max(zip_id) AS zip_id"),
            expr("count(stored) AS row_count"),
            expr("count_if(refused) AS refused_zips"),
        )
    )


def schedule_changes(zips: DataFrame, records: DataFrame) -> DataFrame:
    """Return the keys that each release ``added``, ``removed`` or ``changed``, per file.

    Each file is compared with its previous version from the same publisher. ``records`` must be
    unpacked with headers. Each record's named, non-null fields are hashed and the hashes are
    compared between versions, so the records for a key never have to be collected.
    """
    files = (
        records.filter("record_no = 0").select("zip_id", "member").join(zips, "zip_id")
    )
    version_pairs = with_previous(
        files.select("publisher", "member", *_RELEASE_ORDER),
        keys=["publisher", "member"],
        order=_RELEASE_ORDER,
        block=expr("unix_seconds(fetched_at) DIV 86400"),
        value="zip_id",
        name="previous_zip_id",
    ).filter("previous_zip_id IS NOT NULL")
    diff_sides = version_pairs.selectExpr(
        "*", "explode(array(previous_zip_id, zip_id)) AS side"
    )

    key_cases = " ".join(
        f"WHEN '{name}' THEN record['{key}']" for name, key in CHANGE_KEYS.items()
    )
    fields = "sort_array(filter(map_entries(record), field -> field.value IS NOT NULL))"
    record_hashes = records.selectExpr(
        "zip_id AS side",
        "member",
        f"CASE member {key_cases} END AS key_value",
        f"unhex(sha2(to_json({fields}), 256)) AS digest",
    ).filter("key_value IS NOT NULL")

    group_keys = ["publisher", "zip_id", "previous_zip_id", "member", "key_value"]
    return (
        record_hashes.join(diff_sides, ["side", "member"])
        .groupBy(*group_keys, "digest")
        .agg(
            expr("bool_or(side <> zip_id) AS was"),
            expr("bool_or(side = zip_id) AS remains"),
        )
        .groupBy(*group_keys)
        .agg(
            expr(
                """CASE WHEN NOT bool_or(was) THEN 'added'
                        WHEN NOT bool_or(remains) THEN 'removed'
                        WHEN bool_or(was <> remains) THEN 'changed' END AS change_type"""
            )
        )
        .filter("change_type IS NOT NULL")
    )

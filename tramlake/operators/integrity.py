"""Key checks on schedule tables, reported as rows instead of failed inserts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tramlake.operators.joins import join_summary
from tramlake.operators.schedule import load_counts

PRIMARY_KEYS = {
    "routes": ["route_id"],
    "stops": ["stop_id"],
    "trips": ["trip_id"],
    "stop_times": ["trip_id", "stop_sequence"],
    "shape_points": ["shape_id", "shape_pt_sequence"],
}

# (child table, foreign key column, parent table)
FOREIGN_KEYS = [
    ("trips", "route_id", "routes"),
    ("stop_times", "trip_id", "trips"),
    ("stop_times", "stop_id", "stops"),
]


def _find_invalid_keys(
    table_name: str, key_counts: DataFrame, *extra_columns: str
) -> DataFrame:
    key_id, *key_sequence = PRIMARY_KEYS[table_name]
    has_null = " OR ".join(f"{column} IS NULL" for column in PRIMARY_KEYS[table_name])
    return key_counts.filter(f"row_count > 1 OR {has_null}").selectExpr(
        f"'{table_name}' AS table_name",
        f"{key_id} AS key_id",
        f"int({key_sequence[0] if key_sequence else 'NULL'}) AS key_sequence",
        f"if({has_null}, 'null_key', 'repeated_key') AS problem",
        "row_count",
        *extra_columns,
    )


def key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find null and duplicate primary keys. Only key columns are shuffled."""
    row_count = expr("count(*) AS row_count")
    violations = (
        _find_invalid_keys(
            table_name, df.groupBy(*PRIMARY_KEYS[table_name]).agg(row_count)
        )
        for table_name, df in tables.items()
        if table_name in PRIMARY_KEYS
    )
    return reduce(DataFrame.unionByName, violations)


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find null and duplicate primary keys; ``versions`` above 1 indicates conflicting records."""
    violations = []
    for table_name, df in tables.items():
        key_counts = (
            df.groupBy(*df.columns)
            .count()
            .groupBy(*PRIMARY_KEYS[table_name])
            .agg(expr("sum(count) AS row_count"), expr("count(*) AS versions"))
        )
        violations.append(_find_invalid_keys(table_name, key_counts, "versions"))
    return reduce(DataFrame.unionByName, violations)


def orphan_rows(
    tables: Mapping[str, DataFrame],
    scope: Sequence[str] = (),
    unique_keys: bool = False,
) -> DataFrame:
    """Return one row per record and violated foreign key. Null foreign keys are not violations.

    Set ``unique_keys`` to avoid a shuffle when the primary keys have already been validated.
    """
    join = DataFrame.join if unique_keys else join_summary
    violations = []
    for table_name, column, parent in FOREIGN_KEYS:
        parent_keys = tables[parent].select(*scope, column)
        orphans = (
            tables[table_name]
            .filter(f"{column} IS NOT NULL")
            .transform(
                join,
                parent_keys if unique_keys else parent_keys.distinct(),
                [*scope, column],
                "left_anti",
            )
            .selectExpr(
                *scope,
                f"'{table_name}.{column}' AS relation",
                f"{column} AS missing_key",
                "trip_id",
                (
                    "stop_sequence"
                    if table_name == "stop_times"
                    else "int(NULL) AS stop_sequence"
                ),
            )
        )
        violations.append(orphans)
    return reduce(DataFrame.unionByName, violations)


def schedule_preflight(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and primary and foreign key violations per loaded table before publishing."""
    invalid_key_counts = (
        key_violations(tables)
        .groupBy("table_name")
        .agg(expr("count(*) AS faulty_keys"))
    )
    orphan_counts = (
        orphan_rows(tables)
        .groupBy(expr("substring_index(relation, '.', 1) AS table_name"))
        .agg(expr("count(*) AS broken_links"))
    )
    return (
        load_counts(tables)
        .join(invalid_key_counts, "table_name", "left")
        .join(orphan_counts, "table_name", "left")
        .fillna(0)
        .withColumn("publishable", expr("faulty_keys = 0"))
    )

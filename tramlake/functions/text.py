"""Strict numeric parsing and value validation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Spark's casts also accept tabs, "NaN", "1d" and hexadecimal, so validate the format first.
_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL = r"^ *[+-]?(0*[0-9]{1,200}(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,2})? *\z"
_NUMERIC_PATTERNS = {"int": _INTEGER, "double": _DECIMAL}


def parse_as(column: str, data_type: str) -> Column:
    """Parse a string column as ``string``, ``int`` or ``double``; invalid numbers become null."""
    if data_type == "string":
        return expr(column)
    return expr(
        f"if({column} RLIKE r'{_NUMERIC_PATTERNS[data_type]}', try_cast({column} AS {data_type}), NULL)"
    )


def non_empty(*columns: str) -> Column:
    """Build a filter predicate requiring all ``columns`` to be non-null and non-empty."""
    return expr(" AND ".join(f"{column} <> ''" for column in columns))


def is_finite(*columns: str) -> Column:
    """Check that none of ``columns`` is NaN or infinite."""
    return expr(" AND ".join(f"abs({column}) < double('inf')" for column in columns))

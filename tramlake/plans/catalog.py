"""Discover named queries and their reference SQL."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

from tramlake import plans

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    packages = [
        info.name for info in pkgutil.iter_modules(plans.__path__) if info.ispkg
    ]
    modules = [
        import_module(f"{plans.__name__}.{package}.queries") for package in packages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def read_sibling_sql(module: ModuleType, name: str) -> str | None:
    """Read ``<name>.sql`` from the module's directory, or return None if it does not exist."""
    file = resources.files(module) / f"{name}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None


def get_query_sql(query: Query) -> str | None:
    """Return the reference DuckDB SQL for a query with its default parameters, if available."""
    return read_sibling_sql(inspect.getmodule(query), query.__name__)

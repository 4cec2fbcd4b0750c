"""Catalog of named queries: the package's public functions that take ``(spark, data_dir, ...)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tillsift import jobs, models, plans, streaming

Query = Callable[..., DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by function name, in alphabetical order."""
    queries = {}
    for package in (plans, jobs, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = list(inspect.signature(function).parameters)
                if (
                    parameters[:2] == ["spark", "data_dir"]
                    and function.__module__ == module_info.name
                ):
                    queries[name] = function
    return dict(sorted(queries.items()))


def equivalent_sql(query: Query) -> str | None:
    """Return a query's DuckDB equivalent from ``<name>.sql`` next to its module, or None if absent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None

"""Look up predefined queries and their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's public ``(spark, folder) -> DataFrame`` functions, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), _is_query
        ):
            if function.__module__ == module.name and not name.startswith("_"):
                queries[name] = function
    return queries


def get_query_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    has_query_params = list(signature.parameters) == ["spark", "folder"]
    return has_query_params and signature.return_annotation == "DataFrame"

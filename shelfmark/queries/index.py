"""Discovery of the built-in queries."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from shelfmark import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all functions in :mod:`shelfmark.queries` taking ``(spark, folder)``, by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            if list(inspect.signature(function).parameters) == ["spark", "folder"]:
                queries_by_name[name] = function
    return queries_by_name

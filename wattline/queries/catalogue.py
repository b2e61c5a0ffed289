"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattline.queries import (
    dashboard,
    energy,
    health,
    messages,
    models,
    reports,
    rollups,
    storage,
    streams,
)

_QUERY_MODULES = (
    storage,
    rollups,
    dashboard,
    reports,
    messages,
    energy,
    health,
    streams,
    models,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

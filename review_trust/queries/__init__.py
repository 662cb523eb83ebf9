"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that publish a table also accept a `store`, defaulting to a new folder in the cluster's
shared directory. The `sql` folder contains equivalent DuckDB queries used to validate results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def available_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        if module_info.name not in ("common", "sql"):
            module = importlib.import_module(f"{__name__}.{module_info.name}")
            queries |= {
                name: function
                for name, function in inspect.getmembers(module, inspect.isfunction)
                if function.__module__ == module.__name__ and not name.startswith("_")
            }
    return queries

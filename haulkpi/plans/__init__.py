"""Predefined queries.

Each query takes ``(spark, tables)`` and returns a DataFrame, where ``tables`` is a directory of
Parquet tables or a warehouse. Inputs are read-only: queries that run a job use a scratch
warehouse seeded from those tables.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_SUPPORT_MODULES = ("inputs", "sql")


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.name not in _SUPPORT_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

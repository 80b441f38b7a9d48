"""Catalog of predefined analyses, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fraglens import queries


def analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public functions with the signature `(spark, tables)`, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name.startswith("_"):
            continue
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            ) == ["spark", "tables"]:
                registry[name] = function
    return registry

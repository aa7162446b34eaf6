"""All ready-made queries by name. A query is a function of a session and the location of its input tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "reports",
    "audits",
    "incremental",
    "analytics",
    "learning",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """The public functions of each area's `queries` module."""
    modules = [import_module(f"tillhouse.{area}.queries") for area in QUERY_PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

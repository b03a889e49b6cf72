"""The ready-made queries on the policy book, by name. Each takes a session and a data folder."""

import importlib
import importlib.util
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "audit",
    "book",
    "feed",
    "ingest",
    "intake",
    "lapse",
    "models",
    "plans",
    "policy",
    "quality",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """The public functions of the packages' ``queries`` and ``steps`` modules."""
    names = [
        f"surebook.{package}.{module}"
        for package in _PACKAGES
        for module in ("queries", "steps")
    ]
    modules = [
        importlib.import_module(name)
        for name in names
        if importlib.util.find_spec(name)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

"""Discovers the named queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = (
    "ingest",
    "models",
    "quality",
    "plans",
    "analytics",
    "network",
    "learning",
    "streaming",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name. Each takes a session and a directory of input tables, and returns a DataFrame."""
    modules = [import_module(f"pedalake.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Catalog of named queries, used by the CLI and other tools that look up queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = (
    "layers",
    "plans",
    "reports",
    "quality",
    "landing",
    "incremental",
    "analytics",
    "models",
    "steps",
)


def get_public_functions(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_package_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a package's named queries: the public functions of its `queries` module."""
    return get_public_functions(import_module(f"revlake.{package}.queries"))


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all named queries. Each takes a SparkSession and a data directory, and returns a DataFrame."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }

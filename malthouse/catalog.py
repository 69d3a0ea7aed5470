"""Query registry. A query is a public function taking ``(spark, data_dir)`` in a package's ``queries`` module."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "layers",
    "audits",
    "dashboard",
    "history",
    "monitoring",
    "streaming",
    "sketches",
    "places",
    "models",
)


def get_all_queries() -> dict[str, Query]:
    """Return the queries of all packages, keyed by name in definition order."""
    modules = [import_module(f"malthouse.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

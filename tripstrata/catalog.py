"""Discover the built-in queries of all packages by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "ingest",
    "maintenance",
    "quality",
    "reports",
    "sketches",
    "graphs",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every ``(spark, data_dir) -> DataFrame`` function in the packages' ``queries`` modules, keyed by name."""
    return {
        name: function
        for package in PACKAGES
        for name, function in inspect.getmembers(
            import_module(f"tripstrata.{package}.queries"), _is_query
        )
    }


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or not member.__module__.endswith(".queries"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )

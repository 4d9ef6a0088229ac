"""Discovery of built-in queries: public job functions that take ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adloom import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by function name, in module order."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_query(
                    name, function
                ):
                    queries[name] = function
    return queries


def _is_query(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_query_params
        and signature.return_annotation is DataFrame
        and not name.startswith("_")
    )

"""Query discovery and lookup by name, for the CLI and the tests."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from civitally import queries


class Query(NamedTuple):
    """A query function and its optional DuckDB reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the query function's docstring."""
        return self.run.__doc__.splitlines()[0]


def all_queries() -> dict[str, Query]:
    """Return all public query functions in this package, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module_info.name and _is_query(function):
                queries_by_name[name] = Query(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return queries_by_name


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )

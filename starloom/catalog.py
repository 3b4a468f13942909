"""The ready-made queries by name: every public function that takes a session and a source folder."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

QUERY_MODULES = (
    "sources.queries",
    "plans.queries",
    "warehouse.queries",
    "quality.queries",
    "incremental.queries",
    "streaming.queries",
    "reports.queries",
    "mining.queries",
    "models.queries",
    "steps.checks",
    "steps.lookups",
    "steps.groups",
    "steps.columns",
)


def get_all_queries() -> dict[str, Query]:
    """Every query under the name of its function."""
    modules = [import_module(f"starloom.{name}") for name in QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and has_parameter(function, "source_dir")
    }


def has_parameter(function: Callable[..., object], parameter: str) -> bool:
    """Whether a function has a parameter, such as ``target`` for the queries that store tables."""
    return parameter in inspect.signature(function).parameters


def get_query_summary(query: Query) -> str:
    """What a query returns, in one line."""
    return inspect.getdoc(query).splitlines()[0]

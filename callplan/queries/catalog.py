"""Look up query functions and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from callplan.queries import (
    candidates,
    features,
    intake,
    learning,
    profiles,
    schedules,
    scoring,
    streams,
)

QUERY_MODULES = (
    intake,
    profiles,
    features,
    scoring,
    learning,
    candidates,
    schedules,
    streams,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_sql_statements() -> dict[str, str]:
    """Return the DuckDB statement of each query that has one, keyed by query name."""
    return {
        name.removesuffix("_SQL").lower(): statement
        for module in QUERY_MODULES
        for name, statement in vars(module).items()
        if name.endswith("_SQL")
    }

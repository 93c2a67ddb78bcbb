"""Predefined queries: functions that take a session and a data directory and return a DataFrame.

Queries that publish tables also accept a ``target`` directory. If it is omitted, they publish to
scratch storage, which exists for the lifetime of the application.

Each query that can be expressed in SQL has a matching ``<NAME>_SQL`` constant: the equivalent
DuckDB SQL over the data directory's tables, which the tests use to verify the query's result.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from indicator_mart.queries import (
    analyses,
    audits,
    drilldowns,
    estimates,
    feed_audits,
    loads,
    maintenance,
    series,
    streams,
)

_MODULES = (
    loads,
    feed_audits,
    audits,
    drilldowns,
    analyses,
    series,
    maintenance,
    streams,
    estimates,
)


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the reference DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)

"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from patronage.queries import (
    clusters,
    deliveries,
    history,
    ledger,
    prediction,
    reports,
    scoring,
    steps,
    streams,
    warehouse,
)

QUERY_MODULES = (
    warehouse,
    scoring,
    clusters,
    reports,
    deliveries,
    ledger,
    history,
    streams,
    prediction,
    steps,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }

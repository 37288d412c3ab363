"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starcast.plans import (
    evaluation,
    features,
    files,
    models,
    neighborhood,
    ratings,
    refresh,
    streams,
)

QUERY_MODULES = [
    files,
    refresh,
    ratings,
    neighborhood,
    features,
    evaluation,
    models,
    streams,
]


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and inspect.getmodule(query) is module
        and name[0] != "_"
    }

"""Discovery of named queries and their reference SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from viewledger.queries import (
    activity,
    audience,
    distribution,
    estimates,
    lifecycle,
    loading,
    log_quality,
    maintenance,
    models,
    monthly,
    segments,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    loading,
    log_quality,
    maintenance,
    monthly,
    distribution,
    segments,
    lifecycle,
    activity,
    audience,
    estimates,
    streams,
    models,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: value
        for module in _QUERY_MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)

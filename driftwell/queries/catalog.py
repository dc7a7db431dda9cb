"""Catalog of the standard queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from driftwell.queries import (
    drift,
    models,
    preparation,
    profiling,
    records,
    resampling,
    streams,
)


def standard_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            preparation,
            profiling,
            resampling,
            drift,
            models,
            records,
            streams,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }

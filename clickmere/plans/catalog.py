"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickmere.plans import (
    enrichment,
    events,
    hosted,
    knowledge,
    models,
    reviews,
    scores,
    sessions,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = (
        events,
        sessions,
        streams,
        models,
        scores,
        knowledge,
        enrichment,
        reviews,
        hosted,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

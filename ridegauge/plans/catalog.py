"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridegauge.plans import (
    audits,
    estimates,
    fleet,
    heatmaps,
    ingest,
    lookups,
    models,
    rates,
    requests,
    store,
    streams,
    trends,
    zoning,
)

_QUERY_MODULES = (
    ingest,
    rates,
    store,
    lookups,
    trends,
    heatmaps,
    zoning,
    requests,
    fleet,
    audits,
    estimates,
    models,
    streams,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }

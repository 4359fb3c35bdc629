"""Query registry: the public functions of this package's query modules, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fareline.queries import (
    cleaning,
    events,
    ingestion,
    insights,
    marts,
    models,
    reports,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingestion,
        cleaning,
        marts,
        reports,
        insights,
        events,
        streams,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

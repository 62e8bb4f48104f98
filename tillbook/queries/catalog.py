"""Registry of queries by name, used by the CLI."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries import (
    ingest,
    profiles,
    publish,
    quality,
    revenue,
    serving,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (ingest, publish, serving, revenue, profiles, quality, streams)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

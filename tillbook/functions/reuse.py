"""Caching of column expressions.

Every column operation is a call into the JVM, and a feed reader makes thousands. Without caching,
a streaming query would repeat them in each micro-batch.
"""

from collections.abc import Callable, Hashable
from functools import cache, wraps

from pyspark import SparkContext


def built_once[T](builder: Callable[..., T]) -> Callable[..., T]:
    """Cache the expressions that a function builds, keyed by Spark context and arguments."""

    @cache
    def build_cached(_context: SparkContext, *args: Hashable) -> T:
        return builder(*args)

    @wraps(builder)
    def wrapper(*args: Hashable) -> T:
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper

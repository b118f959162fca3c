"""Named queries, each taking a Spark session and ``sf_dir``, the source data directory.

Each query runs end to end from the raw tables and writes intermediate results to a new directory
under the session's ``spark.checkpoint.dir``. Each ``*_sql`` module holds the DuckDB reference SQL
that the tests use to verify the corresponding query module.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans import (
    exploration,
    models,
    preparation,
    quality,
    streaming,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (quality, preparation, exploration, models, streaming)


def get_named_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by function name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }

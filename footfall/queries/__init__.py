"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new
working directory under ``spark.checkpoint.dir``. The ``*_SQL`` constant next to each query holds the
equivalent DuckDB SQL; the tests compare their results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.queries import audience, files, metrics, profiles, stores, streams


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries, keyed by name. Queries are the public functions of this package's topic modules."""
    return {
        name: function
        for module in (metrics, files, profiles, audience, stores, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }

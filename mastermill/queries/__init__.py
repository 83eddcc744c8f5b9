"""Predefined queries that run each job and report against a data directory.

A query takes a Spark session and a directory containing the Parquet tables listed in
``mastermill.sources.tables``. The directory is never modified: jobs run against a new table store
under ``spark.checkpoint.dir``, which makes them safe to try on production data.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mastermill.queries import audits, documents, insights, targets

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            documents,
            audits,
            targets,
            insights,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

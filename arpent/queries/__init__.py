"""Predefined jobs and analyses over a directory of input tables.

Every public function of the modules in ``TOPICS`` takes ``(spark, data_dir)`` and returns a DataFrame.
Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the data read back from it.
Each companion ``<module>_sql`` module provides DuckDB reference queries for the tests, where SQL can express them.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "runs",
    "ingest",
    "warehouse",
    "cleaning",
    "quality",
    "prices",
    "trends",
    "sales",
    "places",
    "sketches",
    "models",
)
# The year that single-year queries report on.
REPORT_YEAR = 2023


def catalog() -> dict[str, Query]:
    """Return all queries keyed by name, in ``TOPICS`` order."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platewise.queries import (
    file_jobs,
    intake,
    learning,
    recommending,
    relations,
    searching,
    serving,
    streams,
    text,
)

MODULES = (
    file_jobs,
    intake,
    learning,
    recommending,
    relations,
    searching,
    serving,
    streams,
    text,
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

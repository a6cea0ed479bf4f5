"""Discover built-in queries and run them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tastemap.plans.result import Result, finish
from tastemap.queries import (
    accounts,
    cell_table,
    files,
    matrix,
    profiles,
    scores,
    serving,
    streams,
    structure,
    training,
)
from tastemap.runtime.files import require_new_path
from tastemap.sources.tables import write_table

_QUERY_MODULES = (
    files,
    profiles,
    cell_table,
    matrix,
    scores,
    training,
    serving,
    structure,
    streams,
    accounts,
)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> Result:
    """Run a built-in query on a data directory and write the result to a new Parquet table."""
    queries = available_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(queries))}."
        )
    require_new_path(spark, output)
    return finish(
        name, write_table(queries[name](spark, data_dir), output), output=output
    )

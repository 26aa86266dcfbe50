"""Query catalog: discovers every public ``(spark, tables)`` function that returns a job's result."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickmill import jobs, models, reports, streaming

Query = Callable[[SparkSession, str], DataFrame]


def table_queries() -> dict[str, Query]:
    """Return the batch, streaming, report and model queries, keyed by function name."""
    modules = [
        importlib.import_module(module.name)
        for package in (jobs, streaming, reports, models)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "tables"]
    }

"""Commands for named queries: library functions with the signature `(spark, data_dir)`."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from quayside import models, plans, reports, streaming
from quayside.errors import JobFailed

Query = Callable[[SparkSession, str], DataFrame]


def get_query_registry() -> dict[str, Query]:
    """Discover the library's query functions and return them keyed by name."""
    modules = (
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming, reports, models)
        for module in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and [*inspect.signature(function).parameters] == ["spark", "data_dir"]
    }


def queries() -> str:
    """List the named queries with their descriptions."""
    entries = sorted(get_query_registry().items())
    return "\n".join(
        f"{name:28}{inspect.getdoc(query).splitlines()[0]}" for name, query in entries
    )


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame | None:
    """Run a named query on a folder of datasets and show the result or write it to a new folder."""
    if not (query_fn := get_query_registry().get(name)):
        raise JobFailed(f"There is no query {name}; `quayside queries` lists them")
    result = query_fn(spark, data_dir)
    return result.write.parquet(output) if output else result


COMMANDS = (queries, query)

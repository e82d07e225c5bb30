"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

A query that wraps a job runs it in a new directory under `spark.checkpoint.dir`. To keep the
job's tables, call the job directly with an output directory.

Each module's `<module>_sql.py` holds equivalent DuckDB SQL, written for clarity rather than
speed. The tests compare the two implementations.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_AREAS = (
    "polling",
    "live",
    "fetching",
    "curated",
    "broadcasters",
    "tag_share",
    "timelines",
    "estimates",
)


def get_named_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in `QUERY_AREAS` order."""
    modules = [import_module(f"{__name__}.{area}") for area in QUERY_AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_sql_statements() -> dict[str, str]:
    """Return the DuckDB statement for every query that has an exact SQL equivalent."""
    statements = {}
    for name, query in get_named_queries().items():
        if find_spec(module_name := f"{query.__module__}_sql"):
            statements[name] = getattr(import_module(module_name), name.upper(), None)
    return {name: sql for name, sql in statements.items() if sql}

"""Helpers that avoid re-evaluating an expensive expression that is referenced several times."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return transform(array(value), func)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap a select expression so that predicate pushdown cannot inline it into later filters.

    Spark pushes a filter below a projection by inlining the projection's expressions, which
    repeats any parsing for every reference. It does not push filters through a generator.
    """
    return explode(array(value))
